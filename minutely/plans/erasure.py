"""Erasure of residents from an event archive that is partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from minutely.operators.privacy import NAMES, spellings_of
from minutely.session import materialize


def erase(spark: SparkSession, archive_dir: str, schema: StructType, requests: DataFrame) -> None:
    """Rewrite the days of the archive that hold events of the requested residents, without those events.

    ``requests`` holds a ``first_name`` and a ``last_name`` in any spelling.
    Days without such events keep their files. Spark replaces a day's files only
    after it has written all new ones, and erasing again changes nothing, so an
    erasure that was cut off can be run again.
    """
    archive = spark.read.schema(schema).parquet(archive_dir)
    names = materialize(spellings_of(archive, requests))
    marked = archive.select("day", *NAMES).join(names.withColumn("erased", F.lit(True)), list(NAMES), "left")
    counts = marked.groupBy("day").agg(F.count(F.lit(1)).alias("records"), F.count("erased").alias("erased"))
    days = counts.where("erased > 0").collect()
    kept = archive.where(F.col("day").isin([d.day for d in days if d.erased < d.records])).join(names, list(NAMES), "left_anti")
    kept.select(*schema.names).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(archive_dir)
    nothing = spark.createDataFrame([], schema).drop("day")
    for day in (d.day for d in days if d.erased == d.records):
        nothing.write.mode("overwrite").parquet(f"{archive_dir}/day={day}")
