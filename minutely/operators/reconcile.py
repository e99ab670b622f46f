"""Key-by-key comparison of two statistics tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RELATIVE_TOLERANCE = 1e-9


def means_agree(a: Column, b: Column, tolerance: float = RELATIVE_TOLERANCE) -> Column:
    """Both null, or both set and within ``tolerance`` of each other, relative to the larger."""
    close = F.abs(a - b) <= F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b))
    return (a.isNull() & b.isNull()) | (a.isNotNull() & b.isNotNull() & close)


def reconcile(
    left: DataFrame,
    right: DataFrame,
    left_name: str,
    right_name: str = "computed",
    keys: tuple[str, ...] = ("window_start", "city"),
) -> DataFrame:
    """Full outer comparison of two ``(window_start, city, avg_age, event_count)`` tables.

    ``status`` is ``<left>_only`` or ``<right>_only`` when one side lacks the
    key, else ``match`` when the counts are equal and the means agree, else
    ``mismatch``. Both sides are aggregates keyed the same way, so the join
    reuses their hash partitioning.
    """
    lc, rc = f"{left_name}_count", f"{right_name}_count"
    la, ra = f"{left_name}_avg", f"{right_name}_avg"
    l = left.select(*keys, F.col("event_count").alias(lc), F.col("avg_age").alias(la), F.lit(True).alias("_l"))
    r = right.select(*keys, F.col("event_count").alias(rc), F.col("avg_age").alias(ra), F.lit(True).alias("_r"))
    j = l.join(r, list(keys), "full")
    status = (
        F.when(F.col("_r").isNull(), F.lit(f"{left_name}_only"))
        .when(F.col("_l").isNull(), F.lit(f"{right_name}_only"))
        .when((F.col(lc) == F.col(rc)) & means_agree(F.col(la), F.col(ra)), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return j.select(*keys, lc, rc, la, ra, status.alias("status"))
