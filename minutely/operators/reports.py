"""Answers computed from a statistics table: populations, rankings and averages.

The two service answers are the count-weighted average age (each window's
mean times its count, summed, over the summed counts) and the ten cities with
the largest summed counts. Both follow document-store semantics: an empty
table gives no rows, a sum over only missing values is 0, and a window whose
mean is missing still adds its count to the denominator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutely.schemas import AVERAGE_AGE_METRIC
from minutely.session import materialize


def weighted_totals(stats: DataFrame, value: str = "avg_age", weight: str = "event_count", label: str = AVERAGE_AGE_METRIC) -> DataFrame:
    """The two totals behind the average: sum of value x weight, and sum of weight.

    ``numerator`` only counts rows where both are set and is 0.0 when there is
    none; ``denominator`` sums non-null weights and is 0 when there is none.
    Grouping by a constant label gives no row for an empty table.
    """
    product = F.when(F.col(value).isNotNull() & F.col(weight).isNotNull(), F.col(value) * F.col(weight))
    return stats.groupBy(F.lit(label).alias("metric")).agg(
        F.coalesce(F.sum(product), F.lit(0.0)).alias("numerator"),
        F.coalesce(F.sum(weight), F.lit(0)).cast("bigint").alias("denominator"),
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; null when the denominator is 0 or null."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double"), d.cast("double"))


def weighted_mean(stats: DataFrame, value: str = "avg_age", weight: str = "event_count", label: str = AVERAGE_AGE_METRIC) -> DataFrame:
    """Count-weighted mean of window means: ``(metric, average)``, one row, none if empty."""
    totals = weighted_totals(stats, value, weight, label)
    return totals.select("metric", ratio("numerator", "denominator").alias("average"))


def weighted_mean_by(stats: DataFrame, key: str = "city", value: str = "avg_age", weight: str = "event_count") -> DataFrame:
    """The weighted mean per key, with the key's population (sum of non-null weights)."""
    product = F.when(F.col(value).isNotNull() & F.col(weight).isNotNull(), F.col(value) * F.col(weight))
    grouped = stats.groupBy(F.col(key)).agg(
        F.coalesce(F.sum(product), F.lit(0.0)).alias("numerator"),
        F.coalesce(F.sum(weight), F.lit(0)).cast("bigint").alias("population"),
    )
    return grouped.select(key, "population", ratio("numerator", "population").alias("average"))


def totals_by_key(stats: DataFrame, key: str = "city", count: str = "event_count", total: str = "population") -> DataFrame:
    """Sum of counts per key; a key whose counts are all missing has 0."""
    return stats.groupBy(F.col(key)).agg(F.coalesce(F.sum(count), F.lit(0)).cast("bigint").alias(total))


def _order(total: str, key: str) -> list[Column]:
    # Largest first; ties by key ascending (binary order equals code point order).
    return [F.col(total).desc(), F.col(key).asc()]


def top_by_total(totals: DataFrame, k: int = 10, key: str = "city", total: str = "population") -> DataFrame:
    """The ``k`` keys with the largest totals as ``(rank, key, total)``.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by one merge
    of at most ``k`` rows per task, so no stage ever sorts the whole input.
    """
    top = totals.orderBy(*_order(total, key)).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*_order(total, key))).cast("int"))
    return ranked.select("rank", key, total)


def top_keys(stats: DataFrame, k: int = 10, key: str = "city", count: str = "event_count") -> DataFrame:
    """The most-populated-keys answer: ``k`` keys with the largest summed counts."""
    return top_by_total(totals_by_key(stats, key, count), k, key)


def rank_all(totals: DataFrame, key: str = "city", total: str = "population") -> DataFrame:
    """Rank every key by total (descending), ties by key; positions are unique and 1-based.

    Returns the input's columns plus ``rank``.

    No task sees all rows: the rows are range-partitioned in rank order and
    stored once (so partition numbers stay fixed if a task is retried), each
    range partition numbers its own rows, and a table with one row per range
    partition supplies how many rows come before it.
    """
    order = _order(total, key)
    spark = totals.sparkSession
    try:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except ValueError:
        parts = spark.sparkContext.defaultParallelism
    placed = materialize(totals.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    local = placed.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    ranked = local.join(F.broadcast(offsets), "_part")
    return ranked.select(*totals.columns, (F.col("_local") + F.col("_before")).cast("int").alias("rank"))


def top_per_group(counts: DataFrame, group: Sequence[str], k: int, key: str, total: str) -> DataFrame:
    """The ``k`` keys with the largest totals within each group, with 1-based ranks.

    A ``row_number() <= k`` filter lets Spark keep only the top rows per group
    before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*_order(total, key))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k)
