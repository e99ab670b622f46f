"""Runs: stretches of a key's history between two changes.

A key's history grows with the data, so it is never put in one task. It is cut
into blocks; runs are found inside each block, and a small table with one row
per key and block tells how many runs began before it and what the history
looked like just then.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutely.functions.times import floor_time
from minutely.operators.delivery import DEFAULT_OFFSET_BLOCK, keyed_changes

#: Seconds of a resident's history that one task sorts.
DEFAULT_TIME_BLOCK = 600


def number_runs(
    rows: DataFrame,
    keys: Sequence[str],
    blocks: dict[str, Column],
    order: Sequence[str],
    value: str,
    begins: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add ``run``: the number, from 1, of the run that a row belongs to within its key.

    Rows of a key are ordered by ``blocks`` (whose columns cut the history, in
    order), then ``order``. The first row begins a run, and so does each one for
    which ``begins(previous value, value)`` holds. Keys and ``value`` must not be null.
    """
    names = list(blocks)
    cut = rows.withColumns(blocks)
    inside = Window.partitionBy(*keys, *names).orderBy(*order)
    new = F.coalesce(begins(F.lag(value).over(inside), F.col(value)), F.lit(False)).cast("long")
    marked = cut.withColumn("_new", new)
    at = F.struct(*order)
    per_block = marked.groupBy(*keys, *names).agg(
        F.min_by(value, at).alias("_first"), F.max_by(value, at).alias("_last"), F.sum("_new").alias("_inside")
    )
    history = Window.partitionBy(*keys).orderBy(*names)
    at_border = F.coalesce(begins(F.lag("_last").over(history), F.col("_first")), F.lit(True)).cast("long")
    counted = per_block.withColumn("_at_border", at_border)
    before = F.sum(F.col("_inside") + F.col("_at_border")).over(history) - F.col("_inside")
    earlier = counted.select(*keys, *names, before.alias("_before"))
    within = F.sum("_new").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    joined = marked.withColumn("_within", within).join(earlier, [*keys, *names])
    return joined.select(*rows.columns, (F.col("_before") + F.col("_within")).alias("run"))


def repaired_stats(decoded: DataFrame, block: int = DEFAULT_OFFSET_BLOCK) -> DataFrame:
    """Window statistics restored from a changelog whose job at times lost its state.

    A job that lost its state counts a window again from nothing, so the
    published count falls. Each fall begins a new run of updates, and the runs
    counted different events: their last counts add up, and their last means
    are weighted by them. Returns ``window_start, city, avg_age, event_count``
    and the number of ``runs``.
    """
    keys = ["window_start", "city"]
    valid = keyed_changes(decoded).where(F.col("event_count").isNotNull())
    valid = valid.select(*keys, "partition", "offset", "event_count", "avg_age")
    # Within a key, offsets order records of one partition, so a block never mixes partitions.
    blocks = {"_partition": F.col("partition"), "_block": F.floor(F.col("offset") / F.lit(block)).cast("bigint")}
    numbered = number_runs(valid, keys, blocks, ["offset"], "event_count", lambda previous, count: count < previous)
    last = F.struct("partition", "offset")
    runs = numbered.groupBy(*keys, "run").agg(
        F.max_by("event_count", last).alias("event_count"),
        F.max_by("avg_age", F.when(F.col("avg_age").isNotNull(), last)).alias("avg_age"),
    )
    weight = F.sum(F.when(F.col("avg_age").isNotNull(), F.col("event_count")))
    return runs.groupBy(*keys).agg(
        F.try_divide(F.sum(F.col("avg_age") * F.col("event_count")), weight.cast("double")).alias("avg_age"),
        F.sum("event_count").alias("event_count"),
        F.count(F.lit(1)).alias("runs"),
    )


def residence_history(events: DataFrame, block_seconds: int = DEFAULT_TIME_BLOCK) -> DataFrame:
    """Each resident's stays: successive home cities with the time each one held.

    ``events`` are parsed; those without a first name, last name or city are
    left out. A resident is a distinct (first name, last name) pair. A stay
    ends when the next one begins; the last is open (``valid_to`` null).
    """
    keys = ["first_name", "last_name"]
    known = events.select(*keys, "city", "ts", "partition", "offset").dropna(subset=[*keys, "city"])
    numbered = number_runs(
        known,
        keys,
        {"_block": floor_time("ts", block_seconds)},
        ["ts", "partition", "offset"],
        "city",
        lambda previous, city: city != previous,
    )
    stays = numbered.groupBy(*keys, F.col("run").alias("stay")).agg(
        F.first("city").alias("city"), F.min("ts").alias("valid_from"), F.count(F.lit(1)).alias("events")
    )
    # Each stay also tells the one before it when it ended, so no task needs all stays of a resident.
    own = F.struct("stay", "city", "valid_from", F.lit(None).cast("timestamp").alias("valid_to"), "events")
    ended = F.struct(
        (F.col("stay") - 1).alias("stay"),
        F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("timestamp").alias("valid_from"),
        F.col("valid_from").alias("valid_to"),
        F.lit(None).cast("bigint").alias("events"),
    )
    told = stays.select(*keys, F.inline(F.array(own, ended))).where("stay > 0")
    return told.groupBy(*keys, "stay").agg(*[F.max(c).alias(c) for c in ("city", "valid_from", "valid_to", "events")])
