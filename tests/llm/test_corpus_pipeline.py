"""Single stages of the corpus pipeline, on small rows made up for the tests."""

from __future__ import annotations

import corpus_pipeline

DOCS = "doc_id long, text string, lang string"


def test_a_wrong_language_is_corrected(spark):
    english = "the house and the garden are near the old river, where they often walk in the evening"
    german = "das Haus und der Garten sind nicht weit vom alten Fluss, an dem sie abends oft gehen"
    rows = [(i, f"{german if i % 2 else english} {i}", "de" if i % 2 else "en") for i in range(40)]
    rows += [(40, f"{german} 40", "en"), (41, f"{german} 41", None), (42, "12 + 30", "en")]
    found = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert {r["doc_id"]: r["lang"] for r in found} == {i: "de" if i % 2 or i == 40 else "en" for i in range(42)}


def test_one_document_of_each_group_stays(spark):
    """A batch that was loaded twice, and copies without an id."""
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in ("river", "garden", "street", "market")]
    rows = [(1, texts[0]), (2, texts[0]), (3, texts[1])] * 2
    rows += [(3, texts[1] + " more"), (None, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[2] + " more"), (None, texts[3])]
    docs = spark.createDataFrame([(*row, "en") for row in rows], DOCS)
    found = [tuple(r) for r in corpus_pipeline.one_of_each(spark, docs, "").collect()]
    named = sorted(row for row in found if row[0] is not None)
    assert named == [(1, texts[0], "en"), (3, texts[1] + " more", "en")]
    unnamed = sorted(row[1].split()[0] for row in found if row[0] is None)
    assert unnamed == ["market0", "street0"]
