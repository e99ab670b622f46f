"""The stored statistics collection: one document per (window, city), as written.

Documents store the window start as JSON text, sometimes in a UTC+02:00
spelling, and a few keys are stored twice. Reading the collection normalises
the time and resolves each key to one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutely.functions.times import parse_instant, utc_hour, zone_offset_minutes
from minutely.operators.traffic import with_row
from minutely.operators.upsert import latest_per_field


def normalize_times(documents: DataFrame) -> DataFrame:
    """Every document with its window start as a UTC instant and the zone offset it was written in."""
    return documents.select(
        "doc_id",
        parse_instant("event_time").alias("window_start"),
        zone_offset_minutes("event_time").alias("zone_offset_minutes"),
        F.col("avg_wiek").alias("avg_age"),
        "event_count",
        F.col("miasto_zamieszkania").alias("city"),
    )


def snapshot_items(documents: DataFrame) -> DataFrame:
    """Documents as keyed items ready for an upsert, ordered by ``doc_id``.

    Documents whose time does not parse are left out. The ``seq`` column
    orders items: snapshot documents come before any changelog record, and
    among themselves by ``doc_id`` as text.
    """
    docs = normalize_times(documents).where(F.col("window_start").isNotNull())
    return docs.select(
        "window_start",
        "city",
        "avg_age",
        "event_count",
        F.struct(F.lit(0).alias("source"), F.col("doc_id").alias("doc_id"), F.lit(0).cast("bigint").alias("offset")).alias("seq"),
    )


def scan_stats(documents: DataFrame) -> DataFrame:
    """The stored collection as a table with exactly one row per (window start, city).

    Where several documents share a key, each field comes from the document
    with the greatest ``doc_id`` among those where the field is not null.
    """
    return latest_per_field(snapshot_items(documents), ("window_start", "city"), ("avg_age", "event_count"), "seq")


def compact(documents: DataFrame, keep_hours: int = 24) -> DataFrame:
    """Merge the collection's old per-minute documents into one row per UTC hour and city.

    Documents of the last ``keep_hours`` before the latest window, rounded down
    to the hour, stay as they are, and so do those without a mean or a count,
    which can't be merged without changing an answer. Merged means are weighted
    by their counts, so sums of counts and of mean x count are the same before
    and after. ``window_minutes`` tells both kinds apart.
    """
    docs = normalize_times(documents).select("window_start", "city", "avg_age", "event_count")
    latest = docs.agg(F.max("window_start").alias("latest"))
    cutoff = utc_hour(F.timestamp_micros(F.unix_micros("latest") - F.lit(keep_hours * 3_600_000_000)))
    flagged = with_row(docs, latest.select(cutoff.alias("cutoff")))
    old = F.coalesce(
        (F.col("window_start") < F.col("cutoff")) & F.col("avg_age").isNotNull() & F.col("event_count").isNotNull(), F.lit(False)
    )
    merged = (
        flagged.where(old)
        .groupBy(utc_hour("window_start").alias("window_start"), F.lit(60).alias("window_minutes"), "city")
        .agg(
            F.try_divide(F.sum(F.col("avg_age") * F.col("event_count")), F.sum("event_count").cast("double")).alias("avg_age"),
            F.sum("event_count").alias("event_count"),
        )
    )
    rest = flagged.where(~old).select("window_start", F.lit(1).alias("window_minutes"), "city", "avg_age", "event_count")
    return merged.unionByName(rest)


def duplicate_keys(documents: DataFrame) -> DataFrame:
    """Keys that the collection holds in more than one document."""
    docs = normalize_times(documents).where(F.col("window_start").isNotNull())
    return (
        docs.groupBy("window_start", "city")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.sort_array(F.collect_list("doc_id")).alias("ids"),
            F.sum("event_count").alias("total_count"),
        )
        .where(F.col("documents") >= 2)
    )
