"""Delivery reports over topic records: redeliveries, late arrivals and changelog history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutely.functions.payload import parse_events
from minutely.functions.times import floor_time

# Offsets per block when scanning a topic partition in offset order. Blocks
# bound the rows any one task sorts, however long a partition grows.
DEFAULT_OFFSET_BLOCK = 1 << 20


def payload_digest(value: str = "value") -> Column:
    """A digest that tells payloads apart without moving them; null for a tombstone."""
    return F.sha2(value, 256)


def redeliveries(records: DataFrame) -> DataFrame:
    """Groups of records with equal value bytes and equal timestamp, two or more records each.

    Per group: the first occurrence by (partition, offset), the timestamp, the
    number of copies, and the largest offset among copies in the first
    occurrence's partition. One grouped aggregation, combined map-side, so a
    group holding a large share of all rows is merged before the shuffle; a
    digest stands for the payload, so payloads are not moved.
    """
    grouped = records.groupBy(payload_digest().alias("digest"), "timestamp").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("partition", "offset")).alias("first"),
        # Smallest partition first, then its largest offset.
        F.max(F.struct((-F.col("partition")).alias("neg_partition"), F.col("offset"))).alias("last"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        F.col("first.partition").alias("partition"),
        F.col("first.offset").alias("offset"),
        "timestamp",
        F.col("copies").cast("bigint").alias("copies"),
        F.col("last.offset").alias("last_offset"),
    )


def first_deliveries(records: DataFrame) -> DataFrame:
    """The event of each distinct (payload, timestamp), once: ``ts``, ``city`` and ``age``."""
    events = parse_events(records.withColumn("digest", payload_digest()), keep=("digest",))
    # Copies hold the same payload, so any of them gives the same event.
    return events.groupBy("digest", "ts").agg(F.first("city").alias("city"), F.first("age").alias("age"))


def first_copies(records: DataFrame) -> DataFrame:
    """One record per distinct (payload, timestamp): ``partition, offset, value`` of its first occurrence, and ``timestamp``."""
    first = F.min(F.struct("partition", "offset", "value")).alias("first")
    return records.groupBy(payload_digest().alias("digest"), "timestamp").agg(first).select("first.*", "timestamp")


def max_seen_before(records: DataFrame, block: int = DEFAULT_OFFSET_BLOCK) -> DataFrame:
    """Add ``max_seen``: the largest timestamp among earlier offsets of the same partition.

    A running maximum over a whole topic partition would put the partition in
    one task. Instead offsets are cut into blocks: a small table of per-block
    maxima gives the maximum before each block, and a window inside the block
    gives the rest. Null for a partition's first record.
    """
    rec = records.withColumn("block", F.floor(F.col("offset") / F.lit(block)).cast("bigint"))
    per_block = rec.groupBy("partition", "block").agg(F.max("timestamp").alias("block_max"))
    earlier_blocks = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before_block = per_block.select("partition", "block", F.max("block_max").over(earlier_blocks).alias("before_block"))
    earlier_rows = Window.partitionBy("partition", "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    in_block = rec.withColumn("in_block", F.max("timestamp").over(earlier_rows))
    joined = in_block.join(before_block, ["partition", "block"], "left")
    return joined.withColumn("max_seen", F.greatest("before_block", "in_block")).drop("block", "before_block", "in_block")


def late_records(
    records: DataFrame,
    window_seconds: int = 60,
    delay_seconds: int = 120,
    block: int = DEFAULT_OFFSET_BLOCK,
) -> DataFrame:
    """Records that arrive after their window would be closed under the watermark, per partition.

    A record is late when its window end is at or before ``max_seen`` minus
    the delay, where ``max_seen`` is the largest earlier timestamp in its
    partition. Payloads are not read.
    """
    seen = max_seen_before(records.select("partition", "offset", "timestamp"), block)
    window_end = F.timestamp_seconds(F.unix_seconds(floor_time("timestamp", window_seconds)) + F.lit(window_seconds))
    horizon = F.timestamp_micros(F.unix_micros("max_seen") - F.lit(delay_seconds * 1_000_000))
    late = seen.where(F.col("max_seen").isNotNull() & (window_end <= horizon))
    return late.select(
        "partition",
        "offset",
        "timestamp",
        "max_seen",
        ((F.unix_micros("max_seen") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)).alias("lateness_seconds"),
    )


def keyed_changes(decoded: DataFrame) -> DataFrame:
    """Decoded changelog records that carry a window start and a city."""
    return decoded.where(F.col("window_start").isNotNull() & F.col("city").isNotNull())


def count_regressions(decoded: DataFrame, block: int = DEFAULT_OFFSET_BLOCK) -> DataFrame:
    """Changelog updates whose count is below the previous update of the same key.

    Records of a key are ordered by (partition, offset); redeliveries equal to
    their predecessor are not regressions. A key's history grows with the
    data, so it is cut into offset blocks: ``lag`` runs inside each block, and
    a small table of each block's last count supplies the predecessor of a
    block's first record.
    """
    keys = ["window_start", "city"]
    valid = (
        keyed_changes(decoded)
        .where(F.col("event_count").isNotNull())
        .withColumn("block", F.floor(F.col("offset") / F.lit(block)).cast("bigint"))
    )
    per_block = valid.groupBy(*keys, "partition", "block").agg(F.max_by("event_count", "offset").alias("last_count"))
    earlier = Window.partitionBy(*keys).orderBy("partition", "block")
    before = per_block.select(*keys, "partition", "block", F.lag("last_count").over(earlier).alias("before_block"))
    inside = Window.partitionBy(*keys, "partition", "block").orderBy("offset")
    with_prev = valid.withColumn("in_block", F.lag("event_count").over(inside)).join(before, [*keys, "partition", "block"])
    with_prev = with_prev.withColumn("previous_count", F.coalesce("in_block", "before_block"))
    return with_prev.where(F.col("event_count") < F.col("previous_count")).select(
        "partition", "offset", "window_start", "city", "event_count", "previous_count"
    )


def version_history(decoded: DataFrame) -> DataFrame:
    """Per changelog key: versions published, publish time span, and the final values."""
    last = F.struct("offset", "partition")
    return keyed_changes(decoded).groupBy("window_start", "city").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("timestamp").alias("first_published"),
        F.max("timestamp").alias("last_published"),
        F.max("offset").alias("last_offset"),
        F.max_by("event_count", last).alias("final_count"),
        F.max_by("avg_age", last).alias("final_avg"),
        F.max("event_count").alias("max_count"),
    )
