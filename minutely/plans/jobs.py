"""Ready-to-run jobs over a folder of input tables.

Each job takes a Spark session and the folder holding the ``<name>.parquet``
tables (``raw_messages``, ``stats_updates``, ``stats_snapshot``,
``name_pools``) and returns a DataFrame. Jobs that must write (streams,
archives, topic folders, the keyed table) write under the session's shared
checkpoint folder and return what they wrote, read back.

All jobs work in UTC.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from minutely.functions.messages import decode_stats, encode_stats, event_value
from minutely.functions.payload import parse_events
from minutely.functions.text import decode_utf8
from minutely.functions.times import utc_day
from minutely.operators import answers, curation, delivery, privacy, quality, reports, runs, sketches, traffic
from minutely.operators.reconcile import reconcile
from minutely.operators.upsert import changelog_items, latest_per_field
from minutely.operators.windows import window_stats, window_sums
from minutely.plans.backfill import backfill_in_slices
from minutely.plans.erasure import erase
from minutely.schemas import STATS_SCHEMA
from minutely.session import materialize, run_dir, stable_dir, use_utc
from minutely.sources import snapshot as snap
from minutely.sources import tables
from minutely.sources.synthetic import DEFAULT_START, generate_events
from minutely.sources.topics import envelopes, read_topic, stream_location, stream_topic, write_kafka_topic, write_topic
from minutely.streaming import jobs as streams
from minutely.streaming import table as stats_table

STATS_KEYS = ("window_start", "city")
STATS_FIELDS = ("avg_age", "event_count")


def _events(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    use_utc(spark)
    return parse_events(tables.raw_messages(spark, data_dir), **kw)


def _topic_stream(spark: SparkSession, folder: str, file_glob: str | None = None) -> DataFrame:
    """A file topic as a stream."""
    use_utc(spark)
    return stream_topic(spark, folder, file_glob)


def _raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    folder, name = stream_location(spark, tables.table_path(data_dir, tables.RAW_TOPIC_TABLE))
    return _topic_stream(spark, folder, name)


def _changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    folder, name = stream_location(spark, tables.table_path(data_dir, tables.CHANGELOG_TABLE))
    return _topic_stream(spark, folder, name)


def _decoded_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return decode_stats(tables.stats_updates(spark, data_dir))


def _stored_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return snap.scan_stats(tables.stats_snapshot(spark, data_dir))


# ---------------------------------------------------------------- wire format


def decode_message_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw message's value bytes as text; invalid UTF-8 becomes U+FFFD, never an error."""
    raw = tables.raw_messages(spark, data_dir)
    return raw.select("partition", "offset", decode_utf8("value").alias("text"))


def parse_resident_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw message parsed against the fixed resident schema, plus its event time."""
    return _events(spark, data_dir)


def encode_stats_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute city statistics rendered as changelog messages (key text and JSON value)."""
    return encode_stats(window_stats(_events(spark, data_dir), "1 minute"))


def changelog_decode_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the changelog topic as a stream and decode each record into typed statistics."""
    out = run_dir(spark, "changelog_decode_stream")
    decoded = decode_stats(_changelog_stream(spark, data_dir), keep=())
    query = decoded.writeStream.format("parquet").option("path", f"{out}/decoded").option(
        "checkpointLocation", f"{out}/checkpoint"
    )
    streams.run(streams.Trigger().apply(query).start())
    return spark.read.schema(decoded.schema).parquet(f"{out}/decoded")


def publish_resident_events(spark: SparkSession, data_dir: str, kafka_servers: str | None = None) -> DataFrame:
    """Republish every raw record with an object payload in the producer's wire format, gzip-compressed.

    Values hold the parsed fields under their wire names, non-ASCII escaped as
    the producer does; the key is null, and timestamp and position are the
    input's. The topic is a folder of full records that the window job can
    stream; with ``kafka_servers`` it goes to that Kafka cluster as well.
    """
    events = _events(spark, data_dir, with_object=True).where(F.col("is_object"))
    records = envelopes(events.withColumn("value", event_value()), "raw_topic", timestamp="ts")
    out = f"{run_dir(spark, 'publish_resident_events')}/raw_topic"
    write_topic(records, out, compression="gzip")
    published = read_topic(spark, out)
    if kafka_servers:
        write_kafka_topic(published, kafka_servers, "raw_topic")
    return published.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "key", "value", "timestamp"
    )


# ---------------------------------------------------------------- window statistics


def window_city_stats(spark: SparkSession, data_dir: str, length: str = "1 minute") -> DataFrame:
    """Mean age and event count per tumbling window and city over every raw message."""
    return window_stats(_events(spark, data_dir), length)


def daily_city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age and event count per UTC day and city."""
    return window_city_stats(spark, data_dir, "1 day")


def window_stats_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute city statistics counting each sent event once (redeliveries removed)."""
    use_utc(spark)
    return window_stats(delivery.first_deliveries(tables.raw_messages(spark, data_dir)), "1 minute")


def busiest_windows(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` (minute, city) pairs with the most events."""
    stats = window_stats(_events(spark, data_dir), "1 minute").where(F.col("city").isNotNull())
    order = [F.col("event_count").desc(), F.col("window_start").asc(), F.col("city").asc()]
    top = stats.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "window_start", "city", "event_count", "avg_age")


def peak_window_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each city, the minute with the most events (earliest on ties)."""
    stats = window_stats(_events(spark, data_dir), "1 minute").where(F.col("city").isNotNull())
    best = F.struct(F.col("event_count"), (-F.unix_micros("window_start")).alias("earliest"))
    peak = stats.groupBy("city").agg(F.max_by(F.struct("window_start", "event_count", "avg_age"), best).alias("p"))
    return peak.select("city", "p.window_start", "p.event_count", "p.avg_age")


# ---------------------------------------------------------------- raw-message reports


def exact_average_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plain mean of every non-null age, with the number of such events."""
    return _events(spark, data_dir).agg(
        F.count("age").alias("events_with_age"), F.avg(F.col("age").cast("double")).alias("average")
    )


def average_age_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, records with an age, and mean age per UTC day."""
    return _events(spark, data_dir).groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.count("age").alias("with_age"), F.avg("age").alias("average")
    )


def average_age_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service's count-weighted average beside the plain mean of ages, and their difference.

    Null ages still add to the service's weights, which pulls its figure away
    from the plain mean.
    """
    sums = window_sums(_events(spark, data_dir).where(F.col("city").isNotNull()), "1 minute")
    product = F.when(F.col("age_count") > 0, F.col("age_sum") / F.col("age_count") * F.col("event_count"))
    totals = sums.groupBy(F.lit(1).alias("one")).agg(
        F.coalesce(F.sum(product), F.lit(0.0)).alias("numerator"),
        F.sum("event_count").alias("records"),
        F.sum("age_sum").alias("age_sum"),
        F.sum("age_count").alias("age_count"),
    )
    out = totals.select(
        reports.ratio("numerator", "records").alias("service_average"),
        reports.ratio("age_sum", "age_count").alias("plain_average"),
    )
    return out.withColumn("difference", F.col("service_average") - F.col("plain_average"))


def top_cities_per_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` cities with the most events on each UTC day."""
    counts = (
        _events(spark, data_dir)
        .where(F.col("city").isNotNull())
        .groupBy(utc_day("ts").alias("day"), "city")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    return reports.top_per_group(counts, ["day"], k, "city", "events").select("day", "rank", "city", "events")


def city_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: first and last seen, active minutes and events."""
    return traffic.activity_span(_events(spark, data_dir))


def age_distribution_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per ten-year age band and city (ages 10 to 99)."""
    ev = _events(spark, data_dir).where(F.col("city").isNotNull() & F.col("age").between(10, 99))
    return ev.groupBy("city", (F.floor(F.col("age") / 10) * 10).cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("events")
    )


def distinct_residents_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct (first name, last name) pairs per city beside its event count."""
    return sketches.residents_by_city(_events(spark, data_dir))


def approx_distinct_residents_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct residents per city, with exact event counts."""
    return sketches.approx_residents_by_city(_events(spark, data_dir))


def approx_age_quantiles_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile age per city."""
    return sketches.approx_age_quantiles(_events(spark, data_dir))


def approx_top_cities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent cities estimated with a frequent-items sketch of bounded memory."""
    ev = _events(spark, data_dir).where(F.col("city").isNotNull())
    return sketches.approx_top_items(ev, "city", k)


def hourly_event_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: records, cities seen and the busiest city."""
    return traffic.hourly_volume(_events(spark, data_dir))


def city_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """(city, hour) pairs at least three standard deviations above the city's hourly mean."""
    return traffic.traffic_anomalies(_events(spark, data_dir))


def forecast_city_events(spark: SparkSession, data_dir: str, horizon: int = 24) -> DataFrame:
    """Seasonal hour-of-day forecast of events per city for the hours after the data ends."""
    return traffic.forecast_hourly(_events(spark, data_dir), horizon)


def payload_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payload field: valid, null, mistyped and missing counts over object payloads."""
    use_utc(spark)
    return quality.field_quality(tables.raw_messages(spark, data_dir))


def daily_ingest_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: records, and those without an object payload, a city or an age, or with a negative age."""
    return quality.daily_ingest(_events(spark, data_dir, with_object=True))


def oversized_message_report(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """Raw messages larger than ``limit`` bytes, with their city."""
    use_utc(spark)
    return quality.oversized(tables.raw_messages(spark, data_dir), limit)


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """City spellings that differ only in outer white space, letter case or Unicode form."""
    return quality.name_variants(_events(spark, data_dir))


def folded_city_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population per folded city name (outer white space, Unicode form and case ignored), ranked."""
    return quality.folded_population(_events(spark, data_dir))


def topic_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition of both topics: records, offset and time ranges, tombstones."""
    use_utc(spark)
    both = tables.raw_messages(spark, data_dir).unionByName(tables.stats_updates(spark, data_dir))
    return quality.partition_summary(both)


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages delivered more than once: equal value bytes and timestamp."""
    use_utc(spark)
    return delivery.redeliveries(tables.raw_messages(spark, data_dir))


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages arriving after their minute window would be closed under a 2-minute watermark."""
    use_utc(spark)
    return delivery.late_records(tables.raw_messages(spark, data_dir))


def archive_parsed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every raw message, parsed, to an archive partitioned by UTC day; return it read back.

    A rerun over the same input replaces the days it writes, so the archive
    never holds a record twice.
    """
    events = _events(spark, data_dir).withColumn("day", utc_day("ts"))
    digest = hashlib.sha1(tables.table_path(data_dir, tables.RAW_TOPIC_TABLE).encode()).hexdigest()[:16]
    out = stable_dir(spark, "archive_parsed_events", digest)
    events.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(out)
    return spark.read.schema(events.schema).parquet(out).select(*events.columns)


def erase_residents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every raw message by day, then erase residents who asked for it; return the archive read back.

    The requests name one resident for each position of the name pools: its
    first name and its last name. Any spelling of these names is erased.
    """
    events = _events(spark, data_dir).withColumn("day", utc_day("ts"))
    out = run_dir(spark, "erase_residents")
    events.write.partitionBy("day").parquet(out)
    pools = tables.name_pools(spark, data_dir)
    first, last = (
        pools.where(F.col("pool") == name).select("position", F.col("value").alias(name)) for name in privacy.NAMES
    )
    erase(spark, out, events.schema, first.join(last, "position"))
    return spark.read.schema(events.schema).parquet(out).select(*events.columns)


def deidentified_events(spark: SparkSession, data_dir: str, secret: str | None = None, k: int = 10) -> DataFrame:
    """The event history for analysts: residents as codes, and no age band and city that fewer than ``k`` share.

    Codes stay the same from run to run with the same ``secret``. Without one,
    each run draws its own, so its codes can't be matched with another run's.
    """
    return privacy.deidentify(_events(spark, data_dir), secret or secrets.token_hex(32), k)


def canonical_city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute statistics with all spellings of a city counted under its most frequent one."""
    return curation.canonical_stats(materialize(window_sums(_events(spark, data_dir), "1 minute")))


def residence_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each resident's home cities, with the time each one held; respellings are no moves."""
    located = materialize(_events(spark, data_dir).drop("age").where(F.col("city").isNotNull()))
    return runs.residence_history(curation.canonical_cities(located, curation.city_counts(located)))


def curated_resident_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean event table, and the records without any usable field apart with their original value.

    Redeliveries are removed and fields repaired; each city goes by its most
    frequent spelling. Both tables lie in the run's folder, as ``events`` and
    ``parsed/usable=false``; the events are returned.
    """
    use_utc(spark)
    out = run_dir(spark, "curated_resident_events")
    parsed = curation.repaired_events(delivery.first_copies(tables.raw_messages(spark, data_dir)))
    split = parsed.withColumn("usable", curation.is_usable()).withColumn("value", F.when(~F.col("usable"), F.col("value")))
    split.write.partitionBy("usable").parquet(f"{out}/parsed")
    usable = spark.read.schema(split.schema).parquet(f"{out}/parsed").where("usable").drop("usable", "value")
    curation.canonical_cities(usable, curation.city_counts(usable)).write.parquet(f"{out}/events")
    return spark.read.schema(usable.schema).parquet(f"{out}/events")


# ---------------------------------------------------------------- changelog reports


def repair_lost_state_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window statistics restored where the aggregating job restarted without its state and counted anew."""
    return runs.repaired_stats(_decoded_changelog(spark, data_dir))


def reject_keyless_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog records the upsert cannot key, with the reason and the value text."""
    use_utc(spark)
    rows = streams.with_reject_reason(decode_stats(tables.stats_updates(spark, data_dir), keep=("value",)))
    return streams.rejected(rows)


def service_answer_history(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Both service answers, average age and largest cities, at the end of each hour in which updates were published."""
    return answers.answer_history(materialize(_decoded_changelog(spark, data_dir)), k)


def changelog_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per changelog key: versions, publish span and final values."""
    return delivery.version_history(_decoded_changelog(spark, data_dir))


def changelog_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog updates whose count fell below the previous update of the same key."""
    return delivery.count_regressions(_decoded_changelog(spark, data_dir))


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the changelog alone into a keyed statistics table; rejected records are written apart."""
    use_utc(spark)
    out = run_dir(spark, "keyed_upsert")
    rows = streams.with_reject_reason(decode_stats(tables.stats_updates(spark, data_dir), keep=("value",))).persist()
    try:
        streams.rejected(rows).write.mode("overwrite").parquet(f"{out}/rejects")
        stats_table.write_items(changelog_items(rows.where(F.col("reason").isNull())), f"{out}/table", "changelog")
    finally:
        rows.unpersist()
    return stats_table.read_table(spark, f"{out}/table")


# ---------------------------------------------------------------- stored statistics


def snapshot_time_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document with its window start as a UTC instant and its written zone offset."""
    use_utc(spark)
    return snap.normalize_times(tables.stats_snapshot(spark, data_dir))


def scan_stats_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored collection with exactly one row per (window start, city)."""
    return _stored_stats(spark, data_dir)


def snapshot_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys the stored collection holds in more than one document."""
    use_utc(spark)
    return snap.duplicate_keys(tables.stats_snapshot(spark, data_dir))


def compact_stats_history(spark: SparkSession, data_dir: str, keep_hours: int = 24) -> DataFrame:
    """Write the stored collection with its old per-minute documents merged into hours; both service answers stay the same."""
    use_utc(spark)
    out = run_dir(spark, "compact_stats_history")
    compacted = snap.compact(tables.stats_snapshot(spark, data_dir), keep_hours)
    compacted.write.parquet(out)
    return spark.read.schema(compacted.schema).parquet(out)


def average_age_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """The average-age answer over every stored document as stored."""
    use_utc(spark)
    docs = tables.stats_snapshot(spark, data_dir)
    return reports.weighted_mean(docs, value="avg_wiek", weight="event_count")


def top_cities_service(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most-populated-cities answer over every stored document as stored."""
    use_utc(spark)
    docs = tables.stats_snapshot(spark, data_dir).withColumnRenamed("miasto_zamieszkania", "city")
    return reports.top_keys(docs, k)


def global_age_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numerator and denominator of the average-age answer over the resolved table."""
    return reports.weighted_totals(_stored_stats(spark, data_dir))


def weighted_average_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count-weighted average age over the resolved table (each key counted once)."""
    return reports.weighted_mean(_stored_stats(spark, data_dir))


def average_age_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-weighted mean age and population per city over the resolved table."""
    return reports.weighted_mean_by(_stored_stats(spark, data_dir)).select("city", "population", "average")


def city_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population of every city over the resolved table, ranked."""
    return reports.rank_all(reports.totals_by_key(_stored_stats(spark, data_dir)))


def city_population_in_period(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime = dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc),
    end: dt.datetime = dt.datetime(2024, 5, 7, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Population per city over windows starting in ``[start, end)``, ranked."""
    stats = _stored_stats(spark, data_dir)
    lo, hi = int(start.timestamp() * 1e6), int(end.timestamp() * 1e6)
    inside = stats.where((F.unix_micros("window_start") >= lo) & (F.unix_micros("window_start") < hi))
    return reports.rank_all(reports.totals_by_key(inside))


def reconcile_snapshot_with_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored statistics against statistics recomputed from the raw messages, key by key."""
    computed = window_stats(_events(spark, data_dir), "1 minute").where(F.col("city").isNotNull())
    return reconcile(_stored_stats(spark, data_dir), computed, "stored")


def reconcile_changelog_with_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published changelog (resolved) against statistics recomputed from the raw messages."""
    use_utc(spark)
    decoded = decode_stats(tables.stats_updates(spark, data_dir))
    published = latest_per_field(
        changelog_items(decoded.where(F.col("window_start").isNotNull() & F.col("city").isNotNull())),
        STATS_KEYS,
        STATS_FIELDS,
        "seq",
    )
    computed = window_stats(_events(spark, data_dir), "1 minute").where(F.col("city").isNotNull())
    return reconcile(published, computed, "published")


def upsert_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key the changelog touches: whether applying it inserts, updates or leaves the stored row.

    One grouped aggregation over snapshot and changelog items together: the
    "before" values come from snapshot items only, the "after" values from
    all of them.
    """
    use_utc(spark)
    before_items = snap.snapshot_items(tables.stats_snapshot(spark, data_dir)).withColumn("from_changelog", F.lit(False))
    decoded = decode_stats(tables.stats_updates(spark, data_dir))
    change_items = changelog_items(
        decoded.where(F.col("window_start").isNotNull() & F.col("city").isNotNull())
    ).withColumn("from_changelog", F.lit(True))
    items = before_items.unionByName(change_items)

    def latest(c: str, only_before: bool):
        usable = F.col(c).isNotNull() & (~F.col("from_changelog") if only_before else F.lit(True))
        return F.max_by(F.col(c), F.when(usable, F.col("seq")))

    grouped = items.groupBy(*STATS_KEYS).agg(
        F.max(F.col("from_changelog").cast("int")).alias("touched"),
        F.max((~F.col("from_changelog")).cast("int")).alias("stored"),
        latest("event_count", True).alias("count_before"),
        latest("event_count", False).alias("count_after"),
        latest("avg_age", True).alias("avg_before"),
        latest("avg_age", False).alias("avg_after"),
    )
    changed = ~F.col("count_before").eqNullSafe(F.col("count_after")) | ~F.col("avg_before").eqNullSafe(F.col("avg_after"))
    action = F.when(F.col("stored") == 0, F.lit("insert")).when(changed, F.lit("update")).otherwise(F.lit("unchanged"))
    return grouped.where(F.col("touched") == 1).select(
        *STATS_KEYS, action.alias("action"), "count_before", "count_after", "avg_before", "avg_after"
    )


# ---------------------------------------------------------------- generation and backfill


def synthetic_event_generation(
    spark: SparkSession,
    data_dir: str,
    n: int | None = None,
    seed: int = 42,
    start: dt.datetime = DEFAULT_START,
) -> DataFrame:
    """Reproducible fake resident events drawn from the producer's value pools.

    Without ``n``, makes as many events as the raw topic holds, so the run
    scales with the data.
    """
    use_utc(spark)
    if n is None:
        n = tables.raw_messages(spark, data_dir).count()
    return generate_events(spark, tables.name_pools(spark, data_dir), n, seed, start)


def produce_resident_events(
    spark: SparkSession,
    data_dir: str,
    n: int | None = None,
    seed: int = 42,
    partitions: int = 6,
    kafka_servers: str | None = None,
) -> DataFrame:
    """Make fake resident events and publish them to the raw topic, as the producer does.

    Events are dealt to the topic's partitions in turn, so offsets rise with
    time without any sorting. The topic is a folder; with ``kafka_servers`` the
    events go to that Kafka cluster as well. Returns the published records.
    """
    events = synthetic_event_generation(spark, data_dir, n, seed)
    placed = events.select(
        event_value().alias("value"),
        F.col("ts").alias("timestamp"),
        F.pmod("event_id", F.lit(partitions)).alias("partition"),
        F.floor(F.col("event_id") / partitions).alias("offset"),
    )
    out = f"{run_dir(spark, 'produce_resident_events')}/raw_topic"
    write_topic(envelopes(placed, "raw_topic"), out, compression="gzip")
    published = read_topic(spark, out)
    if kafka_servers:
        write_kafka_topic(published, kafka_servers, "raw_topic")
    return published.select("topic", "partition", "offset", "key", "value", "timestamp")


def backfill_window_stats_in_slices(
    spark: SparkSession,
    data_dir: str,
    slice_size: int = 100_000,
    work_dir: str | None = None,
) -> DataFrame:
    """Rebuild per-minute city statistics from the topic history in offset slices.

    Slice ``k`` holds offsets ``[k*slice_size, (k+1)*slice_size)`` of every
    partition. Each slice's additive partial statistics are stored under
    ``slice=k`` and the number of the last completed slice is recorded, so a
    restarted backfill resumes after it; the table is the merge of all stored
    slices. Late records of earlier windows simply add to them.
    """
    use_utc(spark)
    folder = work_dir or run_dir(spark, "backfill_window_stats_in_slices")
    return backfill_in_slices(spark, tables.raw_messages(spark, data_dir), folder, slice_size)


# ---------------------------------------------------------------- streaming jobs


def resident_window_stream(spark: SparkSession, data_dir: str, console_rows: int = 20) -> DataFrame:
    """The main streaming job over the raw topic; returns each group's last published value.

    Publishes every touched group to a changelog topic folder (key and JSON
    value) and copies the updates to the console, with offsets, watermark and
    state checkpointed.
    """
    out = run_dir(spark, "resident_window_stream")
    q = streams.start_window_job(
        _raw_stream(spark, data_dir), f"{out}/checkpoint", changelog_dir=f"{out}/changelog", console_rows=console_rows
    )
    streams.run(q)
    return latest_published(spark, f"{out}/changelog")


def publish_changelog_topic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, kafka_servers: str | None = None
) -> DataFrame:
    """Run the window stream and return the changelog topic that it publishes.

    With the ``work_dir`` of an earlier run it goes on after the last record
    which that run read; later updates of a group get higher offsets.
    """
    out = work_dir or run_dir(spark, "publish_changelog_topic")
    q = streams.start_window_job(
        _raw_stream(spark, data_dir), f"{out}/checkpoint", changelog_dir=f"{out}/changelog", kafka_servers=kafka_servers
    )
    streams.run(q)
    return read_topic(spark, f"{out}/changelog").select("topic", "partition", "offset", "key", "value", "timestamp")


def latest_published(spark: SparkSession, changelog_dir: str) -> DataFrame:
    """The last published value of each (window start, city) in a changelog topic folder."""
    decoded = decode_stats(read_topic(spark, changelog_dir))
    items = decoded.select(*STATS_KEYS, *STATS_FIELDS, "offset")
    return items.groupBy(*STATS_KEYS).agg(
        *[F.max_by(c, "offset").alias(c) for c in STATS_FIELDS]
    ).select("window_start", "city", "avg_age", "event_count")


def print_window_updates(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Print window updates to the console as key and JSON value text, truncated.

    Returns the same key/value messages, read back from the changelog the run
    published, with their micro-batch number.
    """
    out = run_dir(spark, "print_window_updates")
    q = streams.start_window_job(
        _raw_stream(spark, data_dir), f"{out}/checkpoint", changelog_dir=f"{out}/changelog", console_rows=rows
    )
    streams.run(q)
    log = read_topic(spark, f"{out}/changelog")
    return log.select(streams.published_batch().alias("batch_id"), F.col("key").cast("string").alias("key"), decode_utf8("value").alias("value"))


def changelog_upsert_receiver(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The receiver: stored snapshot plus the changelog stream, upserted per key and field.

    With the ``work_dir`` of an earlier run it goes on after the last record
    which that run applied.
    """
    use_utc(spark)
    out = work_dir or run_dir(spark, "changelog_upsert_receiver")
    table_dir = f"{out}/table"
    stats_table.write_items(snap.snapshot_items(tables.stats_snapshot(spark, data_dir)), table_dir, "a_snapshot")
    q = streams.start_receiver(_changelog_stream(spark, data_dir), table_dir, f"{out}/rejects", f"{out}/checkpoint")
    streams.run(q)
    return stats_table.read_table(spark, table_dir)


def run_stats_chain(topic: DataFrame, out: str, published_at: dt.datetime | None = None) -> None:
    """Run the window job and the receiver over what is new in a topic stream, then stop.

    Under ``out`` lie the ``changelog`` topic, the keyed ``table``, its
    ``rejects`` and both streams' ``checkpoints``; the next run goes on from them.
    """
    window_q = streams.start_window_job(
        topic, f"{out}/checkpoints/window", changelog_dir=f"{out}/changelog", published_at=published_at
    )
    streams.run(window_q)
    changelog = _topic_stream(topic.sparkSession, f"{out}/changelog")
    streams.run(streams.start_receiver(changelog, f"{out}/table", f"{out}/rejects", f"{out}/checkpoints/receiver"))


def resident_stats_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw topic to changelog to keyed table to both answers, as two checkpointed streams.

    The answers are written beside the table under ``answers/``; the table is
    returned.
    """
    out = run_dir(spark, "resident_stats_end_to_end")
    run_stats_chain(_raw_stream(spark, data_dir), out)
    stats_table.read_table(spark, f"{out}/table").write.mode("overwrite").parquet(f"{out}/resolved")
    table = spark.read.schema(STATS_SCHEMA).parquet(f"{out}/resolved")
    reports.weighted_mean(table).write.mode("overwrite").parquet(f"{out}/answers/average_age")
    reports.top_keys(table).write.mode("overwrite").parquet(f"{out}/answers/top_cities")
    return table


def fused_stream_to_stats_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stream from the raw topic straight into the keyed table; null-city groups kept apart."""
    out = run_dir(spark, "fused_stream_to_stats_table")
    handler = streams.stats_upsert(f"{out}/table", rejects_dir=f"{out}/null_city")
    streams.run(streams.start_window_job(_raw_stream(spark, data_dir), f"{out}/checkpoint", on_batch=handler))
    return stats_table.read_table(spark, f"{out}/table")


def stream_daily_city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The window stream with one-day windows, null city included, as a keyed table."""
    out = run_dir(spark, "stream_daily_city_stats")
    handler = streams.stats_upsert(f"{out}/table")
    streams.run(
        streams.start_window_job(_raw_stream(spark, data_dir), f"{out}/checkpoint", length="1 day", on_batch=handler)
    )
    return stats_table.read_table(spark, f"{out}/table")


def stream_average_age_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """The average-age answer kept current straight from the raw topic stream."""
    out = run_dir(spark, "stream_average_age_live")
    handler = streams.average_age_upsert(spark, f"{out}/table", f"{out}/null_city", f"{out}/answers")
    streams.run(streams.start_window_job(_raw_stream(spark, data_dir), f"{out}/checkpoint", on_batch=handler))
    return streams.latest_answer(spark, f"{out}/answers", "metric string, average double")


def stream_top_cities_live(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """A running top-``k`` of cities by event count straight from the raw topic stream."""
    out = run_dir(spark, "stream_top_cities_live")
    streams.run(streams.start_live_top_cities(_raw_stream(spark, data_dir), f"{out}/answers", f"{out}/checkpoint", k))
    return streams.latest_answer(spark, f"{out}/answers", "rank int, city string, population bigint")


def stream_dedup_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop redelivered raw messages from the stream: one record per (value, timestamp)."""
    out = run_dir(spark, "stream_dedup_redeliveries")
    streams.run(streams.start_dedup(_raw_stream(spark, data_dir), f"{out}/firsts", f"{out}/checkpoint"))
    return streams.read_dedup(spark, f"{out}/firsts")


def stream_parse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set raw messages without a usable payload apart from the rest of the stream; return those set apart."""
    out = run_dir(spark, "stream_parse_quarantine")
    streams.run(streams.start_quarantine(_raw_stream(spark, data_dir), f"{out}/records", f"{out}/checkpoint"))
    schema = "partition int, offset bigint, timestamp timestamp, reason string, value binary, outcome string"
    quarantined = spark.read.schema(schema).parquet(f"{out}/records").where("outcome = 'quarantined'")
    return quarantined.select("partition", "offset", "timestamp", "reason", decode_utf8("value").alias("text"))
