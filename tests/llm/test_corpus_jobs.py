"""The corpus jobs and the pipeline's stages over whole tables: their columns, and what must hold between them."""

from __future__ import annotations

import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from minutely.llm import jobs

PIECE = "start:bigint length:bigint ids_crc32:bigint sequence_id:bigint offset:bigint"
COLUMNS = {
    jobs.reshard_documents: "doc_id:bigint size:bigint text_crc32:bigint law:string shard:int slot:bigint grown_shard:int",
    jobs.near_duplicate_groups: "doc_id:bigint n_shingles:bigint component_id:bigint",
    jobs.document_mixture: "doc_id:bigint",
    jobs.document_quality: "doc_id:bigint n_words:bigint word_chars:bigint n_symbols:bigint n_dup_lines:bigint "
    "n_repeat_words:bigint base_failed:boolean kept:boolean",
    jobs.document_token_counts: "doc_id:bigint",
    jobs.document_languages: "doc_id:bigint held_out:boolean lang_pred:string score:double",
    jobs.pack_documents: f"doc_id:bigint doc_tokens:bigint {PIECE}",
    jobs.pack_whole_documents: f"doc_id:bigint piece:int {PIECE}",
    jobs.license_notices: "doc_id:bigint license:string first_word:bigint last_word:bigint containment:double",
    jobs.nearest_vectors: "query_id:bigint rank:int vec_id:bigint score:double",
    jobs.page_texts: "page_id:bigint url:string text:string n_chars:bigint",
    jobs.language_phrases: "lang:string rank:bigint phrase:string a:bigint l:bigint r:bigint n:bigint score:bigint",
}
ONE_ROW_EACH = (
    jobs.reshard_documents,
    jobs.near_duplicate_groups,
    jobs.document_mixture,
    jobs.document_quality,
    jobs.document_token_counts,
    jobs.document_languages,
)


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def documents(tables):
    return {d["doc_id"]: d for d in pq.read_table(f"{tables}/documents.parquet").to_pylist()}


@pytest.mark.parametrize("job", COLUMNS, ids=lambda job: job.__name__)
def test_columns_and_rows(spark, tables, documents, job):
    result = job(spark, tables)
    assert set(COLUMNS[job].split()) <= {f"{name}:{kind}" for name, kind in result.dtypes}
    rows = result.collect()
    if job in ONE_ROW_EACH:
        assert sorted(r["doc_id"] for r in rows) == sorted(documents)
    if job is jobs.reshard_documents:
        slots = defaultdict(list)
        for r in rows:
            text = (documents[r["doc_id"]]["text"] or "").encode()
            assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(text) + 1, zlib.crc32(text), "bytes", None)
            slots[r["shard"]].append(r["slot"])
        assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(8))
    if job is jobs.document_languages:
        assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
        assert all(0 <= r["score"] <= 1 for r in rows)
    if job in (jobs.pack_documents, jobs.pack_whole_documents):
        for own, place in (("doc_id", "start"), ("sequence_id", "offset")):
            filled = defaultdict(int)
            for r in sorted(rows, key=lambda r: (r[own], r[place])):
                assert r[place] == filled[r[own]]
                filled[r[own]] += r["length"]
        assert {r["doc_id"] for r in rows} == set(documents)


def test_stages_hand_on_documents(spark, tables, documents):
    """Each stage keeps the columns and adds no document; the windows hold all documents that the stages keep."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, left = docs.dtypes, set(documents)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).checkpoint()
        ids = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert docs.dtypes == columns and ids and ids <= left, name
        left = ids
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert {r["doc_id"] for r in pieces.select("doc_id").collect()} == left
