"""From raw documents to packed training windows.

Each stage takes the documents that the one before kept, as a table in the
shared folder, and returns documents with the same columns; the last returns
the pieces of the training windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutely.llm import jobs, language, mixing, near_duplicates, packing, quality
from minutely.llm.storage import stored
from minutely.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Give each document the language that its text is written in; drop those without any (no letters)."""
    model = language.fit(docs.where(~jobs.held_out()))
    found = language.identify(docs, model).where(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove bad lines, and documents that fail the quality rules."""
    return quality.clean(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Rows that share an id are one document, of which the longest text stays.
    Documents without an id are compared like all others; a hash of the text
    stands for the id, in the upper half of the positive numbers, so that a copy
    with an ordinary id is preferred.
    """
    unnamed = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    keyed = docs.withColumn("_key", F.coalesce("doc_id", unnamed))
    groups = near_duplicates.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_key"))
    longest = F.max(F.struct(F.length("text").alias("length"), F.struct(*docs.columns).alias("row")))
    return keyed.join(copies, "_key", "left_anti").groupBy("_key").agg(longest.alias("longest")).select("longest.row.*")


def target_mixture(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Use each document as often as the target mixture asks for; only good text is wanted here."""
    mixed = mixing.mix(docs, jobs.labelled_domains(spark, tables), {"good": 1.0})
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(*docs.columns)


def training_windows(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents into training windows with an even mixture of sources."""
    return packing.pack(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


STAGES = [
    ("language identification", known_language),
    ("quality rules", good_quality),
    ("near duplicates", one_of_each),
    ("mixture", target_mixture),
    ("packing", training_windows),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
