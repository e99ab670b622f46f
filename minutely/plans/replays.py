"""Jobs that replay a stored topic in parts, as it once arrived.

A stored topic is read as one micro-batch. These jobs copy it part by part into
a topic folder, oldest first, and run a stream after each: that shows how the
stream behaves over restarts, with late records, and from batch to batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from minutely.functions.messages import decode_stats
from minutely.functions.times import floor_time
from minutely.operators.delivery import max_seen_before
from minutely.plans.jobs import latest_published, run_stats_chain
from minutely.session import run_dir, use_utc
from minutely.sources import tables
from minutely.sources.topics import ENVELOPE_COLUMNS, read_topic, stream_topic
from minutely.streaming import jobs as streams
from minutely.streaming.table import STATS_KEYS, read_table


def run_pieces(spark: SparkSession, records: DataFrame, out: str, pieces: int) -> None:
    """Add offset ranges of ``records`` to a topic folder, oldest first, and run the window job after each.

    Every run goes on from the same checkpoint, as if the job had been stopped and started again.
    """
    top = records.agg(F.max("offset")).first()[0] or 0
    step = top // pieces + 1
    for i in range(pieces):
        part = records.where((F.col("offset") >= i * step) & (F.col("offset") < (i + 1) * step))
        part.write.parquet(f"{out}/topic/piece={i:04d}")
        topic = stream_topic(spark, f"{out}/topic/*")
        streams.run(streams.start_window_job(topic, f"{out}/checkpoint", f"{out}/changelog"))


def stream_restart_resume(spark: SparkSession, data_dir: str, pieces: int = 2) -> DataFrame:
    """Run the window job over half the topic, stop, add the rest, restart on the same checkpoint."""
    use_utc(spark)
    out = run_dir(spark, "stream_restart_resume")
    run_pieces(spark, tables.raw_messages(spark, data_dir), out, pieces)
    return latest_published(spark, f"{out}/changelog")


def watermark_late_drop(spark: SparkSession, data_dir: str, pieces: int = 8) -> DataFrame:
    """The window job over the topic in arrival order; records for closed windows drop."""
    use_utc(spark)
    out = run_dir(spark, "watermark_late_drop")
    run_pieces(spark, tables.raw_messages(spark, data_dir), out, pieces)
    return latest_published(spark, f"{out}/changelog")


def update_changelog_batches(spark: SparkSession, data_dir: str, pieces: int = 4) -> DataFrame:
    """Every update the window job emits, with the micro-batch that emitted it."""
    use_utc(spark)
    out = run_dir(spark, "update_changelog_batches")
    run_pieces(spark, tables.raw_messages(spark, data_dir), out, pieces)
    log = read_topic(spark, f"{out}/changelog")
    return decode_stats(log, keep=()).select(
        streams.published_batch().alias("batch_id"), "window_start", "city", "avg_age", "event_count"
    )


def topic_by_slot(spark: SparkSession, records: DataFrame, out: str) -> Iterator[int]:
    """Add ``records`` to the folder ``out/topic`` slot by slot, giving the number of each ``slot`` once it is there."""
    records.select(*ENVELOPE_COLUMNS, "slot").write.partitionBy("slot").parquet(f"{out}/staged")
    staged = spark.read.parquet(f"{out}/staged")
    for (number,) in staged.select("slot").distinct().orderBy("slot").collect():
        staged.where(F.col("slot") == number).select(*ENVELOPE_COLUMNS).write.parquet(f"{out}/topic/{number}")
        yield number


def replay_by_arrival(
    spark: SparkSession, records: DataFrame, out: str, slot_seconds: int, start: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Feed ``records`` to a stream in the time slots in which they arrived, one micro-batch for each slot.

    A record arrives at the largest timestamp that its partition holds up to
    its offset. ``start`` starts the stream over the topic folder it is given,
    each time from the same checkpoint.
    """
    seen = max_seen_before(records)
    slot = F.unix_seconds(floor_time(F.greatest("timestamp", "max_seen"), slot_seconds))
    for _ in topic_by_slot(spark, seen.withColumn("slot", slot), out):
        streams.run(start(stream_topic(spark, f"{out}/topic")))


def watermark_drop_report(spark: SparkSession, data_dir: str, slot_hours: int = 3) -> DataFrame:
    """The records that the window stream drops as late, if it runs every ``slot_hours`` hours."""
    use_utc(spark)
    out, seconds = run_dir(spark, "watermark_drop_report"), slot_hours * 3600
    replay_by_arrival(
        spark,
        tables.raw_messages(spark, data_dir),
        out,
        seconds,
        lambda topic: streams.start_drop_report(topic, f"{out}/report", f"{out}/checkpoint", seconds),
    )
    schema = "partition int, offset bigint, timestamp timestamp, window_start timestamp, batch_start timestamp, watermark timestamp"
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{out}/report/dropped")


def scheduled_stats_runs(spark: SparkSession, data_dir: str, start_time: dt.time = dt.time(12, 0, 30)) -> DataFrame:
    """The statistics table of a chain that runs once a day at ``start_time`` (UTC) and ends each time.

    A run reads the records from before its start that no earlier run has read,
    and goes on from the positions, windows and table that the last one left.
    ``updated_in`` is the start of the last run that changed a row.
    """
    use_utc(spark)
    out = run_dir(spark, "scheduled_stats_runs")
    day, offset = 24 * 3600, (start_time.hour * 60 + start_time.minute) * 60 + start_time.second
    next_start = (F.floor((F.unix_seconds("timestamp") - offset) / day) + 1) * day + offset
    for start in topic_by_slot(spark, tables.raw_messages(spark, data_dir).withColumn("slot", next_start), out):
        began = dt.datetime.fromtimestamp(start, dt.timezone.utc)
        run_stats_chain(stream_topic(spark, f"{out}/topic"), out, published_at=began)
    changes = decode_stats(read_topic(spark, f"{out}/changelog")).where(F.col("city").isNotNull())
    updated = changes.groupBy(*STATS_KEYS).agg(F.max("timestamp").alias("updated_in"))
    return read_table(spark, f"{out}/table").join(updated, list(STATS_KEYS))
