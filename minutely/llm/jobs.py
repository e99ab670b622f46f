"""Ready-to-run corpus jobs: each takes a session and a folder of tables and returns its full result.

The folder holds ``documents``, ``labels``, ``embeddings`` and ``pages`` as
``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minutely.llm import (
    html_text,
    language,
    licenses,
    mixing,
    near_duplicates,
    nearest,
    packing,
    phrases,
    quality,
    resharding,
    token_counts,
    whole_packing,
)
from minutely.sources.tables import table_path

SHARDS = 8
#: One labelled document in this many is kept back to measure the language model.
FOLDS = 5
#: Shares of the mixed corpus; text labelled toxic is to have none.
TARGETS = {"good": 0.95, "poor": 0.05}
#: One vector in this many asks for its neighbours.
QUERY_STEP = 20


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def reshard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Move documents that were sharded by source, and so unevenly, into eight shards of equal bytes."""
    by_source = F.pmod(F.crc32(F.coalesce("source", F.lit("")).cast("binary")), F.lit(SHARDS))
    placed = resharding.reshard(_table(spark, tables, "documents"), by_source, SHARDS, SHARDS)
    return placed.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "old_shard",
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents whose sets of 5-word shingles have a Jaccard similarity of at least 0.8."""
    return near_duplicates.near_duplicates(_table(spark, tables, "documents"))


def labelled_domains(spark: SparkSession, tables: str) -> DataFrame:
    """The domain of every labelled document: toxic, good or poor."""
    toxic, quality_label = F.col("toxic") == 1, F.col("quality")
    domain = F.when(toxic, "toxic").when(quality_label == 1, "good").when(quality_label == 0, "poor")
    return _table(spark, tables, "labels").select("doc_id", domain.alias("domain"))


def document_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How often to use each document so that the corpus is nearly all good text and holds none that is toxic."""
    return mixing.mix(_table(spark, tables, "documents"), labelled_domains(spark, tables), TARGETS, columns=["doc_id"])


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Judge every document by its lines, with the measures behind the verdict."""
    judged = quality.measure(_table(spark, tables, "documents"))
    return judged.select(
        "row.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.length("clean_text").cast("long").alias("clean_chars"),
    )


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into full training windows with the corpus's mixture of sources."""
    pieces = packing.pack(_table(spark, tables, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept back from training the language model."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict every document's language from models trained on the documents that aren't held out."""
    docs = _table(spark, tables, "documents")
    model = language.fit(docs.where(~held_out()))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts.count_tokens(_table(spark, tables, "documents"))


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Every license notice inside a document, with its place."""
    return licenses.scan_licenses(_table(spark, tables, "documents"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vector, by inner product."""
    return nearest.nearest(_table(spark, tables, "embeddings"), F.col("vec_id") % QUERY_STEP == 0, k=20)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(_table(spark, tables, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def pack_whole_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents, uncut where they fit, into as few sequences as possible."""
    pieces = whole_packing.pack_whole(_table(spark, tables, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def language_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most firmly."""
    return phrases.collocations(_table(spark, tables, "documents"))
