"""A keyed statistics table on plain Parquet.

Parquet files cannot be updated in place, so the table is a log: each
micro-batch writes its items to its own folder ``part=<name>``, replacing
that folder if the batch is replayed, and readers resolve the log to one row
per key with :func:`minutely.operators.upsert.latest_per_field`. A write
costs the size of the batch, not of the table. Part names sort in the order
the parts were written.

A table format with ``MERGE`` can replace this log where one is available.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from minutely.operators.upsert import latest_per_field
from minutely.schemas import STATS_SCHEMA

SEQ_TYPE = StructType(
    [
        StructField("source", IntegerType()),
        StructField("doc_id", StringType()),
        StructField("offset", LongType()),
    ]
)

ITEM_SCHEMA = StructType([*STATS_SCHEMA.fields, StructField("seq", SEQ_TYPE), StructField("part", StringType())])

STATS_FIELDS = ("avg_age", "event_count")
STATS_KEYS = ("window_start", "city")


def write_items(items: DataFrame, table_dir: str, part: str) -> None:
    """Write one batch of upsert items; a rerun of the same part replaces it."""
    cols = [f.name for f in ITEM_SCHEMA.fields if f.name != "part"]
    items.select(*cols).write.mode("overwrite").parquet(f"{table_dir}/part={part}")


def read_items(spark: SparkSession, table_dir: str, before: str | None = None) -> DataFrame:
    """The items of all parts, or of those whose names sort before ``before``."""
    items = spark.read.schema(ITEM_SCHEMA).parquet(table_dir)
    return items if before is None else items.where(F.col("part") < F.lit(before))


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table resolved to one row per (window_start, city), latest value per field."""
    resolved = latest_per_field(read_items(spark, table_dir), STATS_KEYS, STATS_FIELDS, "seq")
    return resolved.select("window_start", "city", "avg_age", "event_count")
