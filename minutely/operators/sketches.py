"""Approximate answers with bounded error: distinct residents, age quantiles, frequent cities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _name_pair() -> F.Column:
    """The (first name, last name) pair, or null unless both names are set."""
    return F.when(F.col("first_name").isNotNull() & F.col("last_name").isNotNull(), F.struct("first_name", "last_name"))


def residents_by_city(events: DataFrame) -> DataFrame:
    """Exact events and distinct (first name, last name) pairs per city.

    Grouping by (city, first name, last name) first spreads a hot city over
    many tasks and removes repeats map-side; the second step only counts.
    """
    with_city = events.where(F.col("city").isNotNull())
    pairs = with_city.groupBy("city", "first_name", "last_name").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("city").agg(
        F.sum("n").cast("bigint").alias("events"),
        F.count(_name_pair()).cast("bigint").alias("residents"),
    )


def approx_residents_by_city(events: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Events per city (exact) and a HyperLogLog++ estimate of distinct name pairs.

    The sketch depends only on the set of distinct pairs, so repeats and
    order do not change it; its memory is fixed by ``relative_sd`` however
    many records a city holds, and partial sketches merge map-side.
    """
    with_city = events.where(F.col("city").isNotNull())
    return with_city.groupBy("city").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.approx_count_distinct(_name_pair(), relative_sd).cast("bigint").alias("residents_estimate"),
    )


def approx_age_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 90th-percentile age per city.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group; its rank
    error is at most ``1 / accuracy`` of the group size, and the answers are
    ages that occur in the group.
    """
    valid = events.where(F.col("city").isNotNull() & F.col("age").isNotNull())
    q = F.percentile_approx("age", [0.5, 0.9], accuracy)
    return (
        valid.groupBy("city")
        .agg(F.count(F.lit(1)).cast("bigint").alias("ages"), q.alias("q"))
        .select("city", "ages", F.col("q")[0].cast("int").alias("median_age"), F.col("q")[1].cast("int").alias("p90_age"))
    )


def approx_top_items(df: DataFrame, column: str, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent values and their estimated counts: ``(rank, column, estimate)``.

    A frequent-items sketch keeps at most ``tracked`` values whatever the input
    size; counts are exact while there are fewer distinct values than that.
    """
    top = df.agg(F.call_function("approx_top_k", F.col(column), F.lit(k), F.lit(tracked)).alias("top"))
    # Most frequent first; ties by value.
    order = F.transform("top", lambda x: F.struct((-x["count"]).alias("n"), x["item"].alias("item")))
    listed = top.select(F.posexplode(F.array_sort(order)).alias("place", "found"))
    return listed.select((F.col("place") + 1).alias("rank"), F.col("found.item").alias(column), (-F.col("found.n")).alias("estimate"))
