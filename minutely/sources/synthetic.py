"""Reproducible fake resident events drawn from the producer's value pools.

Every value is a hash of (seed, field, event id), so the same parameters give
the same rows on any cluster layout, and rows can be made in parallel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Pools the producer draws from, as named in the pool table.
FIRST_NAME_POOL = "first_name"
LAST_NAME_POOL = "last_name"
CITY_POOL = "city"

DEFAULT_START = dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc)
# Events per block when accumulating the time steps.
DEFAULT_BLOCK = 1 << 20


def _draw(seed: int, field: str, modulus: int) -> F.Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), F.col("event_id")), F.lit(modulus))


def _pool(pools: DataFrame, name: str, column: str) -> DataFrame:
    """One value per position of a pool; a position listed twice keeps its smallest entry."""
    one = pools.where(F.col("pool") == name).groupBy("position").agg(F.min_by("value", "entry_id").alias(column))
    return F.broadcast(one.withColumnRenamed("position", f"{column}_pos"))


def check_pools(pools: DataFrame, size: int) -> None:
    """Raise an error if a pool lacks a position, since events drawn from there would be lost."""
    positions = F.size(F.collect_set(F.when(F.col("position").between(0, size - 1) & F.col("value").isNotNull(), F.col("position"))))
    held = {row["pool"]: row["positions"] for row in pools.groupBy("pool").agg(positions.alias("positions")).collect()}
    short = [name for name in (FIRST_NAME_POOL, LAST_NAME_POOL, CITY_POOL) if held.get(name, 0) < size]
    if short:
        raise ValueError(f"each value pool needs positions 0 to {size - 1}; incomplete: {', '.join(short)}")


def generate_events(
    spark: SparkSession,
    pools: DataFrame,
    n: int,
    seed: int,
    start: dt.datetime = DEFAULT_START,
    pool_size: int = 100,
    min_age: int = 10,
    max_age: int = 99,
    max_step_ms: int = 1000,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """``n`` events ``(event_id, first_name, last_name, age, city, ts)``.

    Names and cities are drawn uniformly over the ``pool_size`` positions of
    their pool, so a value held at two positions is twice as likely; ages are
    uniform in ``[min_age, max_age]``; times start at ``start`` and grow by 0
    to ``max_step_ms`` milliseconds per event. The pools are a few hundred
    rows and are broadcast. The running sum of time steps is computed per
    block of events plus a prefix over block totals, so no task holds more
    than one block.
    """
    check_pools(pools, pool_size)
    ids = spark.range(0, n).withColumnRenamed("id", "event_id")
    drawn = ids.select(
        "event_id",
        _draw(seed, "first_name", pool_size).alias("first_name_pos"),
        _draw(seed, "last_name", pool_size).alias("last_name_pos"),
        _draw(seed, "city", pool_size).alias("city_pos"),
        (F.lit(min_age) + _draw(seed, "age", max_age - min_age + 1)).cast("int").alias("age"),
        # The step into event i; event 0 sits at the start.
        F.when(F.col("event_id") == 0, F.lit(0)).otherwise(_draw(seed, "step", max_step_ms + 1)).alias("step_ms"),
        F.floor(F.col("event_id") / F.lit(block)).alias("block"),
    )
    totals = drawn.groupBy("block").agg(F.sum("step_ms").alias("block_ms"))
    before = totals.select(
        "block",
        F.coalesce(
            F.sum("block_ms").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("before_ms"),
    )
    in_block = Window.partitionBy("block").orderBy("event_id").rowsBetween(Window.unboundedPreceding, 0)
    timed = drawn.withColumn("within_ms", F.sum("step_ms").over(in_block)).join(before, "block")
    start_us = int(start.timestamp() * 1_000_000)
    timed = timed.withColumn(
        "ts", F.timestamp_micros(F.lit(start_us) + (F.col("before_ms") + F.col("within_ms")) * F.lit(1000))
    )
    out = (
        timed.join(_pool(pools, FIRST_NAME_POOL, "first_name"), "first_name_pos")
        .join(_pool(pools, LAST_NAME_POOL, "last_name"), "last_name_pos")
        .join(_pool(pools, CITY_POOL, "city"), "city_pos")
    )
    return out.select("event_id", "first_name", "last_name", "age", "city", "ts")
