"""Keyed upserts: fold a stream of partial updates into one row per key.

An update sets the fields it carries and leaves the others as stored, and the
last write wins. Resolving that is a grouped aggregation: per key and field,
take the value of the latest item where the field is not null. Spark plans
``max_by`` with a partial (map-side) step, so a hot key is merged before the
shuffle and never gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_per_field(
    items: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    order: Column | str,
) -> DataFrame:
    """One row per key; each field from the latest item (by ``order``) where it is not null.

    A field no item sets stays null. Applying the same items twice changes
    nothing, and the split of items into batches does not matter.
    """
    seq = _col(order)
    aggs = [F.max_by(F.col(f), F.when(F.col(f).isNotNull(), seq)).alias(f) for f in fields]
    return items.groupBy(*keys).agg(*aggs)


def split_keyed(changes: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split updates into those every key column is set for and the rest."""
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    return changes.where(keyed), changes.where(~keyed)


def changelog_items(decoded: DataFrame) -> DataFrame:
    """Decoded changelog records as upsert items, ordered after every snapshot document.

    Within a key, records apply in offset order; a key's records all lie in
    one topic partition.
    """
    return decoded.select(
        "window_start",
        "city",
        "avg_age",
        "event_count",
        F.struct(
            F.lit(1).alias("source"),
            F.lit("").alias("doc_id"),
            F.col("offset").alias("offset"),
        ).alias("seq"),
    )


def reject_reason(is_object: Column) -> Column:
    """Why a decoded changelog record cannot be keyed, or null when it can.

    ``is_object`` tells whether the value held a JSON object at all. It is
    only evaluated for records without a window start (a record with one
    was an object), so callers may pass an expensive expression.
    """
    return (
        F.when(F.col("window_start").isNull(), F.when(is_object, F.lit("no_window")).otherwise(F.lit("unparsable")))
        .when(F.col("city").isNull(), F.lit("no_city"))
    )
