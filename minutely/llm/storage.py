"""Intermediate tables of the corpus operators, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from minutely.session import run_dir


def stored(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return the table read from there.

    Later steps read the files instead of recomputing them, so a lost executor
    costs one task and not the whole lineage.
    """
    folder = run_dir(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
