"""Run detection, phrase mining and whole-document packing against plain-Python versions, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from minutely.llm import periodic_runs, phrases, whole_packing, words

DOCS = "doc_id long, text string, lang string, runs int, ids string, task int"


def plain_runs(w: list[str], min_length: int = 6, min_copies: int = 4) -> list[tuple[int, int, int]]:
    found = []
    for p in range(1, len(w) // min_copies + 1):
        i = 0
        while i + p < len(w):
            start = i
            while i + p < len(w) and w[i] == w[i + p]:
                i += 1
            n = i - start + p
            smaller = any(w[start : start + n - q] == w[start + q : start + n] for q in range(1, p))
            if n >= max(min_length, min_copies * p) and not smaller:
                found.append((start, n, p))
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(chance: random.Random) -> list[str]:
    w = []
    for _ in range(chance.randint(0, 6)):
        unit = [f"w{chance.randrange(chance.choice([1, 2, 3, 30]))}" for _ in range(chance.randint(1, 9))]
        w += unit * chance.randint(1, 8) + unit[: chance.randint(0, len(unit))]
    return w


@pytest.mark.parametrize("least", [(6, 4), (2, 2), (10, 3)])
def test_runs_equal_those_of_a_plain_scan(least):
    chance = random.Random(5)
    for _ in range(60):
        texts = [repetitive(chance) for _ in range(chance.randint(1, 9))]
        found = periodic_runs.find_runs(words.words(pa.array([" ".join(w) for w in texts])), *least)
        assert [tuple(r) for r in found.tolist()] == [(i, *r) for i, w in enumerate(texts) for r in plain_runs(w, *least)]


def test_a_long_text_of_one_word_is_one_run():
    assert periodic_runs.find_runs(words.words(pa.array(["x " * 50_000]))).tolist() == [[0, 0, 50_000, 1]]


def test_collapsed_texts_keep_one_copy(spark):
    texts = {None: "", " \n": "", "a b": "a b", "go " * 9 + "on": "go on", "A a\ta\x0ba a a a é": "A a é", "x y " * 4 + "x z": "x y z"}
    rows = [(i, text, None, 1, "x", 2) for i, text in enumerate(texts)] + [(None, "q " * 6, None, 1, "x", 2)] * 2
    found = periodic_runs.collapse_runs(spark.createDataFrame(rows, DOCS)).collect()
    assert [r["text"] for r in found] == [*texts.values(), "q", "q"]
    assert [[tuple(run) for run in r["runs"]] for r in found[3:6]] == [[(0, 9, 1)], [(1, 6, 1)], [(0, 9, 2)]]
    assert periodic_runs.collapse_runs(spark.createDataFrame([], DOCS)).count() == 0


def plain_phrases(rows: list[tuple[str | None, str | None]], least: int, top: int) -> list[tuple]:
    count, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(w)
            for size in range(1, 5):
                count[lang].update(tuple(w[i : i + size]) for i in range(len(w) - size + 1))
    found = []
    for lang, all_counts in count.items():
        c = {p: a for p, a in all_counts.items() if a >= least}
        ranked = []
        for p, a in c.items():
            inside = [b for q, b in c.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if len(p) > 1 and all(100 * b < 80 * a for b in inside):
                score, k = min((2_000_000 * a // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top]):
            found.append((lang, i + 1, p.decode(), -a, left, right, n[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("counting", [{}, {"bins": 64}, {"bins": 1 << 12, "task_words": 40}])
def test_phrases_equal_plain_counts(spark, counting):
    """Few bins let infrequent pairs through; small tasks spread very frequent pairs over several."""
    chance = random.Random(3)
    vocabulary = ["the", "The", "old", "river", "é", "bank", "of", "a.b", "x\ty", "end.", "go!\n", "\x0b", "'s", "  "]
    texts = [" ".join(chance.choices(vocabulary, k=chance.randint(0, 60))) for _ in range(150)] + [None, "", " . "]
    texts += ["Once upon a time, once upon a time"] * 9
    rows = [(chance.choice(["en", "de", None]), text) for text in texts]
    docs = spark.createDataFrame([(1, text, lang, 1, "x", 2) for lang, text in rows], DOCS).repartition(5)
    found = phrases.collocations(docs, top=25, min_count=6, **counting).collect()
    assert sorted(map(tuple, found)) == plain_phrases(rows, 6, 25)


def test_phrases_of_nothing(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).count() == 0
    assert phrases.collocations(spark.createDataFrame([(1, None, None, 1, "x", 2)], DOCS)).count() == 0


def test_whole_packing_keeps_every_token_and_cuts_only_long_documents(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], whole_packing.TOKENIZER_FILE))
    chance = random.Random(8)
    vocabulary = ["Haus", "haus,", "don't", "é", "12,5", "　x", "日本語", "\n\n", "a b", "İ", "é", "#!"]
    texts = [None, "", " \t", "Ab " * 300] + [" ".join(chance.choices(vocabulary, k=chance.randint(0, 90))) for _ in range(80)]
    docs = spark.createDataFrame([(i, text, None, 1, "x", 2) for i, text in enumerate(texts)], DOCS).repartition(2)
    rows = whole_packing.pack_whole(docs, window=128, group_tokens=3000).collect()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert b"".join(bytes(r["ids"]) for r in own) == ids.tobytes()
        assert [(r["piece"], r["start"], r["doc_tokens"]) for r in own] == [(k, 128 * k, len(ids)) for k in range(-(-len(ids) // 128))]
        assert all(r["length"] == min(128, len(ids) - r["start"]) for r in own)
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 128
    assert whole_packing.pack_whole(spark.createDataFrame([], DOCS)).count() == 0


def test_items_go_where_the_squares_grow_least():
    chance = np.random.default_rng(2)
    lengths = chance.integers(1, 21, 300)
    sequence, _ = whole_packing.place(lengths, 20)
    gaps: dict[int, int] = {}

    def squares(changed: int, gap: int) -> int:
        count = Counter(g for s, g in (gaps | {changed: gap}).items() if g)
        return sum(n * n for n in count.values())

    for item in np.argsort(-lengths, kind="stable").tolist():
        size, to = int(lengths[item]), int(sequence[item])
        choices = [squares(s, g - size) for s, g in gaps.items() if g >= size] + [squares(len(gaps), 20 - size)]
        gaps[to] = gaps.get(to, 20) - size
        assert squares(to, gaps[to]) == min(choices)


def test_few_sequences_are_left_with_a_gap():
    lengths = np.minimum(np.random.default_rng(4).lognormal(6, 1, 5000).astype(np.int64) + 1, 4096)
    sequence, _ = whole_packing.place(lengths, 4096)
    assert sequence.max() + 1 <= -(-lengths.sum() // 4096) + 2
