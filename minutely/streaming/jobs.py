"""Structured Streaming jobs.

Every job reads a topic stream, keeps its state in Spark's state store and
checkpoints offsets, watermark and state under the folder it is given, so a
restarted job continues where it stopped. Tables written from
``foreachBatch`` replace the folder of the batch they write, so a micro-batch
replayed after a failure leaves the same result. So does the changelog topic
folder. In a Kafka topic a replayed micro-batch may publish its updates twice,
which its consumers (upserts keyed by window and city) absorb.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from minutely.functions.messages import decode_stats, encode_stats
from minutely.functions.payload import has_known_field, is_object, parse_events, parse_once, payload_keys
from minutely.functions.text import decode_utf8
from minutely.functions.times import floor_time
from minutely.operators import reports
from minutely.operators.delivery import first_copies
from minutely.operators.upsert import changelog_items, latest_per_field, reject_reason
from minutely.operators.traffic import with_row
from minutely.operators.windows import window_stats
from minutely.schemas import AVERAGE_AGE_METRIC
from minutely.session import path_exists
from minutely.sources.topics import envelopes, write_kafka_topic
from minutely.streaming import table as stats_table

DEFAULT_WINDOW = "1 minute"
DEFAULT_WATERMARK = "2 minutes"
CHANGELOG_TOPIC = "computed_data"
CHANGELOG_PARTITIONS = 4
# Bits of a changelog offset below the micro-batch number (40), of which the
# lowest count the rows of a task (24): 65,536 tasks of 16 million groups each.
BATCH_SHIFT = 40
TASK_ROW_BITS = 24


@dataclass(frozen=True)
class Trigger:
    """When micro-batches run.

    By default a run drains the backlog present at start and stops
    (``availableNow``); with ``processing_time`` (e.g. ``"30 seconds"``) the
    query keeps running and starts a micro-batch at that interval.
    """

    processing_time: str | None = None

    def apply(self, writer):
        if self.processing_time:
            return writer.trigger(processingTime=self.processing_time)
        return writer.trigger(availableNow=True)


def run(query: StreamingQuery, wait: bool = True) -> StreamingQuery:
    """Wait for a query to finish (an ``available_now`` run) and surface its failure."""
    if wait:
        query.awaitTermination()
        err = query.exception()
        if err is not None:
            raise RuntimeError(f"streaming query {query.name or query.id} failed: {err}")
    return query


def window_updates(
    topic_stream: DataFrame,
    length: str = DEFAULT_WINDOW,
    watermark: str = DEFAULT_WATERMARK,
) -> DataFrame:
    """Parse resident events and keep mean age and count per window and city.

    Events are judged late against a watermark ``watermark`` behind the
    largest event time seen; a window's state is evicted once the watermark
    passes its end, and later records for it are dropped.
    """
    events = parse_events(topic_stream)
    return window_stats(events.withWatermark("ts", watermark), length)


def changelog_records(
    stats: DataFrame, batch_id: int, partitions: int = CHANGELOG_PARTITIONS, published_at: dt.datetime | None = None
) -> DataFrame:
    """Window statistics as changelog topic records.

    The key is the window start, so all versions of a group land in one
    partition. The offset holds the micro-batch, the task and the row, so it is
    unique and rises with the micro-batches. A replayed micro-batch gets the
    same offsets, as its groups are hashed and sorted the same way. Records are
    stamped with ``published_at``, or with the current time.
    """
    now = F.lit(published_at) if published_at else F.current_timestamp()
    msgs = encode_stats(stats).sortWithinPartitions("window_start", "city")
    row = F.monotonically_increasing_id().bitwiseAND((1 << TASK_ROW_BITS) - 1)
    task = F.shiftleft(F.spark_partition_id().cast("bigint"), TASK_ROW_BITS)
    return envelopes(
        msgs.withColumn("offset", F.lit(batch_id << BATCH_SHIFT).cast("bigint") + task + row)
        .withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(partitions)))
        .withColumn("timestamp", now),
        CHANGELOG_TOPIC,
        key="key",
    )


def published_batch(offset: str = "offset") -> Column:
    """The micro-batch that published a changelog record."""
    return F.shiftright(offset, BATCH_SHIFT)


def start_window_job(
    topic_stream: DataFrame,
    checkpoint: str,
    changelog_dir: str | None = None,
    console_rows: int = 0,
    length: str = DEFAULT_WINDOW,
    watermark: str = DEFAULT_WATERMARK,
    on_batch: Callable[[DataFrame, int], None] | None = None,
    trigger: Trigger = Trigger(),
    name: str | None = None,
    kafka_servers: str | None = None,
    published_at: dt.datetime | None = None,
) -> StreamingQuery:
    """The main window job: publish every touched group's current value.

    One aggregation feeds all sinks: each micro-batch's updates are persisted
    once, written to the changelog topic folder (a subfolder for each
    micro-batch, replaced if it is published again), published to the changelog
    topic of ``kafka_servers``, printed to the console as
    key and JSON text (``console_rows`` rows, truncated) and passed to
    ``on_batch``. ``published_at`` stamps the changelog records of a run that
    stands for a certain time.
    """
    updates = window_updates(topic_stream, length, watermark)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        records = changelog_records(batch, batch_id, published_at=published_at)
        try:
            if changelog_dir:
                records.write.mode("overwrite").parquet(f"{changelog_dir}/{batch_id:012d}")
            if kafka_servers:
                write_kafka_topic(records, kafka_servers, CHANGELOG_TOPIC)
            if console_rows:
                print(f"-------- window updates, batch {batch_id} --------")
                encode_stats(batch).select("key", "value").show(console_rows, truncate=True)
            if on_batch is not None:
                on_batch(batch, batch_id)
        finally:
            batch.unpersist()

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    if name:
        writer = writer.queryName(name)
    return trigger.apply(writer).start()


def stats_upsert(
    table_dir: str, rejects_dir: str | None = None
) -> Callable[[DataFrame, int], None]:
    """A batch handler that upserts window updates into a keyed table.

    Groups without a city cannot be keyed; they go to ``rejects_dir`` when
    given, else they are kept in the table under a null city.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        items = batch.select(
            "window_start",
            "city",
            "avg_age",
            "event_count",
            F.struct(F.lit(1).alias("source"), F.lit("").alias("doc_id"), F.lit(batch_id).cast("bigint").alias("offset")).alias("seq"),
        )
        if rejects_dir:
            items.where(F.col("city").isNull()).drop("seq").write.mode("overwrite").parquet(f"{rejects_dir}/batch_id={batch_id}")
            items = items.where(F.col("city").isNotNull())
        stats_table.write_items(items, table_dir, f"b{batch_id:012d}")

    return handle


def start_receiver(
    changelog_stream: DataFrame,
    table_dir: str,
    rejects_dir: str,
    checkpoint: str,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """The receiver: fold changelog records into the keyed statistics table.

    Records that cannot be keyed are written to ``rejects_dir`` with the
    reason, never to the table. Per key and field the latest record where the
    field is set wins, so replaying a batch changes nothing.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = with_reject_reason(decode_stats(batch, keep=("timestamp", "value"))).persist()
        try:
            rejected(rows).write.mode("overwrite").parquet(f"{rejects_dir}/batch_id={batch_id}")
            stats_table.write_items(changelog_items(rows.where(F.col("reason").isNull())), table_dir, f"b{batch_id:012d}")
        finally:
            rows.unpersist()

    writer = changelog_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    return trigger.apply(writer).start()


def with_reject_reason(decoded: DataFrame) -> DataFrame:
    """Decoded changelog records (keeping ``value``) with the reason they cannot be keyed, or null."""
    return decoded.withColumn("reason", reject_reason(is_object(decode_utf8("value"))))


def rejected(rows: DataFrame) -> DataFrame:
    """The rejected records of :func:`with_reject_reason`, with their value as text."""
    return rows.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "reason", decode_utf8("value").alias("value_text")
    )


def start_dedup(topic_stream: DataFrame, table_dir: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Drop redelivered records: keep the first (partition, offset) of each (value, timestamp).

    Each micro-batch keeps its own first copies; readers settle copies of
    different micro-batches (see :func:`read_dedup`), so the stream has no state.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        first_copies(batch).write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")

    writer = topic_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return trigger.apply(writer).start()


def read_dedup(spark: SparkSession, table_dir: str) -> DataFrame:
    """The kept records: one per distinct (value, timestamp), from its first occurrence."""
    schema = "partition int, offset bigint, value binary, timestamp timestamp"
    return first_copies(spark.read.schema(schema).parquet(table_dir))


def with_quarantine_reason(records: DataFrame, value: str = "value") -> DataFrame:
    """Add ``reason``: why a record carries no usable resident payload, or null when it does."""
    once = parse_once(records, [F.col(c) for c in records.columns], _k=payload_keys(decode_utf8(value)))
    keys = F.col("_k")
    reason = (
        F.when(F.col(value).isNull(), F.lit("null_value"))
        .when(keys.isNull(), F.lit("not_object"))
        .when(~has_known_field(keys), F.lit("no_known_field"))
    )
    return once.withColumn("reason", reason).drop("_k")


def start_quarantine(topic_stream: DataFrame, out_dir: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Split records by whether they carry a usable payload, in one pass over each micro-batch.

    Records are written unchanged, with ``reason``, under ``outcome=passed`` or
    ``outcome=quarantined`` of their micro-batch's folder.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        outcome = F.when(F.col("reason").isNull(), "passed").otherwise("quarantined")
        split = with_quarantine_reason(batch).withColumn("outcome", outcome)
        split.write.mode("overwrite").partitionBy("outcome").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = topic_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return trigger.apply(writer).start()


def start_drop_report(
    topic_stream: DataFrame,
    report_dir: str,
    checkpoint: str,
    batch_seconds: int,
    delay_seconds: int = 120,
    window_seconds: int = 60,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """Write down the records that the window job drops as late, with the watermark that drops them.

    A micro-batch is judged by the watermark that the ones before it left: the
    largest timestamp in them, less the delay, in whole milliseconds. Records
    go to ``report_dir/dropped``; ``report_dir/latest`` keeps each micro-batch's
    largest timestamp, so the report goes on after a restart. ``batch_seconds``
    is the length of the time slots that micro-batches are made of.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.agg(F.max("timestamp").alias("latest")).write.mode("overwrite").parquet(f"{report_dir}/latest/batch_id={batch_id}")
        latest = spark.read.schema("latest timestamp, batch_id bigint").parquet(f"{report_dir}/latest")
        seen = latest.agg(
            F.max(F.when(F.col("batch_id") < batch_id, F.col("latest"))).alias("before"),
            F.max(F.when(F.col("batch_id") == batch_id, F.col("latest"))).alias("now"),
        )
        watermark = F.timestamp_millis(F.unix_millis("before") - F.lit(delay_seconds * 1000))
        horizon = seen.select(watermark.alias("watermark"), floor_time("now", batch_seconds).alias("batch_start"))
        window_start = floor_time("timestamp", window_seconds)
        judged = with_row(batch.select("partition", "offset", "timestamp", window_start.alias("window_start")), horizon)
        closed = F.unix_micros("window_start") + F.lit(window_seconds * 1_000_000) <= F.unix_micros("watermark")
        dropped = judged.where(closed).select("partition", "offset", "timestamp", "window_start", "batch_start", "watermark")
        dropped.write.mode("overwrite").parquet(f"{report_dir}/dropped/batch_id={batch_id}")

    writer = topic_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return trigger.apply(writer).start()


def start_live_top_cities(
    topic_stream: DataFrame,
    answers_dir: str,
    checkpoint: str,
    k: int = 10,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """Keep a running top-``k`` of cities by event count and write it after every micro-batch.

    The state is one count per city (no window, so nothing is late). Complete
    output hands each micro-batch every city's current count, from which the
    top ``k`` is taken.
    """
    counts = parse_events(topic_stream).where(F.col("city").isNotNull()).groupBy("city").agg(
        F.count(F.lit(1)).alias("population")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        top = reports.top_by_total(batch, k, "city", "population")
        top.write.mode("overwrite").parquet(f"{answers_dir}/batch_id={batch_id}")

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(handle)
    return trigger.apply(writer).start()


def latest_answer(spark: SparkSession, answers_dir: str, schema: str) -> DataFrame:
    """The answer written by the last micro-batch; no rows if no micro-batch wrote one."""
    if not path_exists(spark, answers_dir):
        return spark.createDataFrame([], schema)
    answers = spark.read.parquet(answers_dir)
    last = answers.agg(F.max("batch_id").alias("batch_id"))
    return answers.join(last, "batch_id").drop("batch_id")


def average_age_upsert(spark: SparkSession, table_dir: str, rejects_dir: str, answers_dir: str) -> Callable[[DataFrame, int], None]:
    """A batch handler that upserts window updates and keeps the average-age answer current.

    The answer is maintained incrementally: a micro-batch looks up the
    previous values of the groups it touched (in earlier table parts, pruned
    to windows no older than the batch's earliest window), adds the change of
    each group's mean x count and count to the previous totals, and writes
    the new totals and answer. Its cost follows the batch, not the table.
    Replaying batch ``n`` reads only parts before ``n`` and the totals of
    ``n - 1``, so it writes the same result again.
    """
    upsert = stats_upsert(table_dir, rejects_dir)
    totals_dir = f"{answers_dir}_totals"

    def handle(batch: DataFrame, batch_id: int) -> None:
        groups = batch.where(F.col("city").isNotNull()).select("window_start", "city", "avg_age", "event_count").persist()
        try:
            totals = _next_totals(spark, groups, table_dir, f"{totals_dir}/batch_id={batch_id - 1}", batch_id)
            upsert(batch, batch_id)
            totals.write.mode("overwrite").parquet(f"{totals_dir}/batch_id={batch_id}")
        finally:
            groups.unpersist()
        current = spark.read.parquet(f"{totals_dir}/batch_id={batch_id}")
        answer = current.where(F.col("keys") > 0).select(
            F.lit(AVERAGE_AGE_METRIC).alias("metric"), reports.ratio("numerator", "denominator").alias("average")
        )
        answer.write.mode("overwrite").parquet(f"{answers_dir}/batch_id={batch_id}")

    return handle


def _product(avg: F.Column, count: F.Column) -> F.Column:
    return F.coalesce(avg * count, F.lit(0.0))


def _next_totals(spark: SparkSession, groups: DataFrame, table_dir: str, previous_dir: str, batch_id: int) -> DataFrame:
    """One row ``(numerator, denominator, keys)`` after applying ``groups`` to the previous totals."""
    earliest = groups.agg(F.min("window_start")).first()[0]
    keys = groups.select("window_start", "city")
    old = None
    if earliest is not None and batch_id > 0:
        prior = stats_table.read_items(spark, table_dir, before=f"b{batch_id:012d}").where(
            F.col("window_start") >= F.lit(earliest)
        )
        old = latest_per_field(prior.join(keys, ["window_start", "city"], "left_semi"), ("window_start", "city"), ("avg_age", "event_count"), "seq")
    if old is None:
        old = spark.createDataFrame([], "window_start timestamp, city string, avg_age double, event_count bigint")
    joined = groups.alias("n").join(old.alias("o"), ["window_start", "city"], "left")
    new_avg = F.coalesce(F.col("n.avg_age"), F.col("o.avg_age"))
    new_count = F.coalesce(F.col("n.event_count"), F.col("o.event_count"))
    delta = joined.agg(
        F.coalesce(F.sum(_product(new_avg, new_count) - _product(F.col("o.avg_age"), F.col("o.event_count"))), F.lit(0.0)).alias("d_num"),
        F.coalesce(F.sum(F.coalesce(new_count, F.lit(0)) - F.coalesce(F.col("o.event_count"), F.lit(0))), F.lit(0)).alias("d_den"),
        F.count(F.when(F.col("o.city").isNull(), 1)).alias("d_keys"),
    )
    if batch_id > 0 and path_exists(spark, previous_dir):
        previous = spark.read.parquet(previous_dir)
    else:
        previous = spark.createDataFrame([(0.0, 0, 0)], "numerator double, denominator bigint, keys bigint")
    both = with_row(previous, delta)
    return both.select(
        (F.col("numerator") + F.col("d_num")).alias("numerator"),
        (F.col("denominator") + F.col("d_den")).cast("bigint").alias("denominator"),
        (F.col("keys") + F.col("d_keys")).cast("bigint").alias("keys"),
    )

