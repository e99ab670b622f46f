"""Loading the input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from minutely.schemas import ENVELOPE_SCHEMA

RAW_TOPIC_TABLE = "raw_messages"
CHANGELOG_TABLE = "stats_updates"
SNAPSHOT_TABLE = "stats_snapshot"
NAME_POOLS_TABLE = "name_pools"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str, min_partitions: int | None = None) -> DataFrame:
    """Load one table; topic tables get the fixed envelope schema.

    ``min_partitions`` spreads a topic that is stored as a few large row groups
    over that many tasks, at the cost of a shuffle; it hashes on the record's
    position, so a retried task receives the same rows.
    """
    if name not in (RAW_TOPIC_TABLE, CHANGELOG_TABLE):
        return spark.read.parquet(table_path(data_dir, name))
    df = spark.read.schema(ENVELOPE_SCHEMA).parquet(table_path(data_dir, name))
    return df.repartition(min_partitions, "partition", "offset") if min_partitions else df


def raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the raw event topic."""
    return load(spark, data_dir, RAW_TOPIC_TABLE)


def stats_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the aggregate changelog topic."""
    return load(spark, data_dir, CHANGELOG_TABLE)


def stats_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the stored statistics collection."""
    return load(spark, data_dir, SNAPSHOT_TABLE)


def name_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value pools the event producer draws names and cities from."""
    return load(spark, data_dir, NAME_POOLS_TABLE)
