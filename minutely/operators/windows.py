"""Tumbling-window statistics per city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutely.functions.times import duration_seconds, floor_time


def window_stats(
    events: DataFrame,
    length: str = "1 minute",
    ts: str = "ts",
    key: str = "city",
    value: str = "age",
) -> DataFrame:
    """Mean of non-null ``value`` and count of all rows per tumbling window and ``key``.

    Windows are aligned to the Unix epoch in UTC and hold times from their
    start inclusive to their end exclusive. A null key is its own group. Works
    on batch and streaming DataFrames alike; on a stream, put a watermark on
    ``ts`` first. Both aggregates combine map-side, so a hot city costs one
    partial row per task before the shuffle. A batch groups on the window
    start itself, so its output is hash-partitioned on ``(window_start,
    city)`` and joins on those keys need no further shuffle.
    """
    return _grouped(events, ts, length, key).agg(
        F.avg(value).alias("avg_age"), F.count(F.lit(1)).alias("event_count")
    ).select(_start(events), "city", "avg_age", "event_count")


def _grouped(events: DataFrame, ts: str, length: str, key: str, by: tuple[str, ...] = ()):
    # A stream groups on the window itself: only then does the watermark
    # close windows and drop late records.
    if events.isStreaming:
        return events.groupBy(F.window(ts, length).alias("window"), F.col(key).alias("city"), *by)
    return events.groupBy(floor_time(ts, duration_seconds(length)).alias("window_start"), F.col(key).alias("city"), *by)


def _start(events: DataFrame):
    return F.col("window.start").alias("window_start") if events.isStreaming else F.col("window_start")


def window_sums(
    events: DataFrame,
    length: str = "1 minute",
    ts: str = "ts",
    key: str = "city",
    value: str = "age",
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Additive window statistics: sum and count of non-null ``value`` and count of rows.

    Unlike means, these add up across slices of input, so partial results
    can be stored and merged later. Columns in ``by`` split the groups
    further and come last in the result.
    """
    return _grouped(events, ts, length, key, by).agg(
        F.sum(F.col(value).cast("bigint")).alias("age_sum"),
        F.count(value).alias("age_count"),
        F.count(F.lit(1)).alias("event_count"),
    ).select(_start(events), "city", "age_sum", "age_count", "event_count", *by)


def merge_window_sums(parts: DataFrame) -> DataFrame:
    """Merge additive window statistics into means and counts."""
    return parts.groupBy("window_start", "city").agg(
        F.try_divide(F.sum("age_sum").cast("double"), F.sum("age_count").cast("double")).alias("avg_age"),
        F.sum("event_count").alias("event_count"),
    )
