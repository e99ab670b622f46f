"""Phrases whose words stand together more often than their parts would suggest.

Phrases are counted exactly, by sorting suffixes of the texts only as deep as a
phrase is long:

1. One pass counts words, pairs and triples in a fixed number of bins. What is
   in a bin with too few entries is infrequent for certain, and so is any phrase
   around it.
2. One pass cuts the suffix behind every word to the phrase that may still be
   frequent, merges equal ones, and routes them by their two leading words. A
   pair with a large share of all text is routed by all of its words instead.
3. Tasks sort what they get by multikey quicksort: split by one word into
   smaller, equal and larger suffixes, go on with the next word where they are
   equal, and abandon a part once it is too small to hold a frequent phrase. The
   size of each equal part is the count of its phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutely.llm import words
from minutely.llm.storage import stored

MAX_WORDS = 4
MIN_COUNT = 30
#: Bins of the first count, of a byte each on every executor. More bins leave out more suffixes of larger corpora.
BINS = 1 << 25
_BLOCK = 1 << 16
#: Words of text for each task that sorts suffixes.
TASK_WORDS = 1 << 20
#: Unnamed language of documents without one.
UNKNOWN = "und"

_BREAKS = b".,;:!?\n\x0b\x0c\r"
#: A-Z become a-z, a tab a space, and all that ends a phrase a line feed.
_PLAIN = bytes.maketrans(
    bytes(range(ord("A"), ord("Z") + 1)) + b"\t" + _BREAKS, bytes(range(ord("a"), ord("z") + 1)) + b" " + b"\n" * len(_BREAKS)
)
_INFREQUENT, _FREQUENT, _HEAVY = 0, 1, 2


class _Text:
    """Words of several texts of one language: their hashes, their places in ``data`` and the phrase border behind each."""

    def __init__(self, texts: list[str]):
        text = np.frombuffer("\n".join(texts).encode().translate(_PLAIN) + b"\n", np.uint8)
        gap = (text == ord(" ")) | (text == ord("\n"))
        # One space stands for every gap.
        first_gap = gap.copy()
        first_gap[1:] &= ~gap[:-1]
        first_gap[0] = False
        last = np.flatnonzero(first_gap)
        self.data = text[~gap | first_gap].copy()
        self.ends = np.flatnonzero((self.data == ord(" ")) | (self.data == ord("\n")))
        self.data[self.ends] = ord(" ")
        self.starts = np.concatenate(([0], self.ends[:-1] + 1)) if len(self.ends) else self.ends
        breaks = np.concatenate(([0], np.cumsum(text == ord("\n"))))
        begin = np.flatnonzero(~gap & np.concatenate(([True], gap[:-1])))
        # Whether each word and the next lie in one piece.
        self.joined = np.zeros(len(last), bool)
        self.joined[:-1] = breaks[begin[1:]] == breaks[last[:-1]]
        self.hashes = words.spans(self.data, self.starts, self.ends)

    def grams(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Hashes of each word, of it with the next, and with the next two; and whether these lie in one piece."""
        pair = words.mix(self.hashes + words.mix(np.roll(self.hashes, -1)))
        triple = words.mix(pair + words.mix(np.roll(self.hashes, -2)))
        return [(self.hashes, np.ones(len(pair), bool)), (pair, self.joined), (triple, self.joined & np.roll(self.joined, -1))]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Text]]:
    """The words of each language of each slice of documents."""
    for batch in words.slices(batches):
        lang, texts = batch.column("lang").to_pylist(), batch.column("text").to_pylist()
        for name in dict.fromkeys(lang):
            found = _Text([text for text, own in zip(texts, lang, strict=True) if own == name and text])
            if len(found.hashes):
                yield name, found


def _bins(lang: str, hashes: np.ndarray, size: int, bins: int) -> np.ndarray:
    """The bins of a language's words, or of its pairs or triples, which common words would hide in shared bins."""
    name = np.frombuffer(lang.encode() or b"\0", np.uint8)
    key, few = words.mix(hashes ^ words.spans(name, np.array([0]), np.array([len(name)]))), bins // 8
    return (key % np.uint64(few) if size == 1 else key % np.uint64(bins - few) + np.uint64(few)).astype(np.int64)


def _frequencies(docs: DataFrame, min_count: int, bins: int, task_words: int) -> tuple[np.ndarray, int]:
    """For each bin whether it may hold a frequent one, or a very frequent one; and the number of words."""
    block = min(bins, _BLOCK)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(bins, np.uint32), 0
        for lang, found in _texts(batches):
            for size, (hashes, whole) in enumerate(found.grams(), 1):
                at, often = np.unique(_bins(lang, hashes[whole], size, bins), return_counts=True)
                total[at] += often.astype(np.uint32)
            n += len(found.hashes)
        parts = total.reshape(-1, block)
        used = np.flatnonzero(parts.any(axis=1))
        rows = {"block": pa.array(used), "words": pa.array([n] + [0] * (len(used) - 1) if len(used) else [], pa.int64())}
        yield pa.RecordBatch.from_pydict(rows | {"counts": pa.array([parts[i].tobytes() for i in used], pa.binary())})

    def add(rows: pa.Table) -> pa.Table:
        total = np.zeros(block, np.int64)
        for counts in rows.column("counts"):
            total += np.frombuffer(counts.as_buffer(), np.uint32)
        level = (total >= min_count).astype(np.uint8) + (total > max(task_words // 4, min_count))
        n = sum(rows.column("words").to_pylist())
        return pa.table({"block": rows.column("block")[:1], "words": pa.array([n]), "counts": pa.array([level.tobytes()], pa.binary())})

    schema = "block long, words long, counts binary"
    levels, n = np.zeros(bins, np.uint8), 0
    for row in docs.mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema).collect():
        levels[row["block"] * block :][:block] = np.frombuffer(row["counts"], np.uint8)
        n += row["words"]
    return levels, n


def _suffixes(docs: DataFrame, levels, tasks: int, max_words: int) -> DataFrame:
    """Suffixes cut to what may be a frequent phrase: ``lang``, ``task``, ``suffix``, ``count``. The empty one counts all words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, found in _texts(batches):
            n, grams = len(found.hashes), found.grams()
            own, pair, triple = (
                np.where(whole, levels.value[_bins(lang, hashes, size, len(levels.value))], _INFREQUENT)
                for size, (hashes, whole) in enumerate(grams, 1)
            )
            # Every frequent word counts by itself, and again as the head of a phrase.
            alone, head = np.flatnonzero(own), np.flatnonzero(pair)
            size, goes_on, route = np.full(len(head), 2), np.ones(len(head), bool), grams[1][0][head]
            total = route
            for more in range(2, max_words):
                goes_on = goes_on & (triple[np.minimum(head + more - 2, n - 1)] > _INFREQUENT)
                size += goes_on
                total = np.where(goes_on, words.mix(total + found.hashes[np.minimum(head + more, n - 1)]), total)
            heavy = pair[head] == _HEAVY
            route = np.where(heavy, total, route)
            begin, size = np.concatenate((alone, head)), np.concatenate((np.ones(len(alone), np.int64), size))
            key = np.concatenate((found.hashes[alone], total + size[len(alone) :].astype(np.uint64)))
            task = np.concatenate((found.hashes[alone], route)) % np.uint64(tasks)
            task = np.where(np.concatenate((np.zeros(len(alone), bool), heavy)), -1 - task.astype(np.int64), task.astype(np.int64))
            _, first, count = np.unique(key, return_index=True, return_counts=True)
            begin, end = found.starts[begin[first]], found.ends[begin[first] + size[first] - 1]
            length = end - begin
            borders = np.concatenate(([0], np.cumsum(length)))
            text = found.data[np.arange(borders[-1]) + np.repeat(begin - borders[:-1], length)]
            suffix = pa.Array.from_buffers(
                pa.string(), len(first), [None, pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(text)]
            )
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": pa.array([lang] * (len(first) + 1)),
                    "task": pa.array(np.append(task[first], 0)),
                    "suffix": pa.concat_arrays([suffix, pa.array([""])]),
                    "count": pa.array(np.append(count, n)),
                }
            )

    return docs.mapInArrow(cut, "lang string, task long, suffix string, count long")


def frequent_prefixes(keys: np.ndarray, weight: np.ndarray, floor: int) -> Iterator[tuple[int, int, int]]:
    """Sort rows of ``keys`` (0 behind a row's end) by multikey quicksort; yield each frequent prefix as (a row, its length, its count)."""
    parts = [(np.arange(len(keys)), 0)]
    while parts:
        rows, depth = parts.pop()
        if weight[rows].sum() < floor:
            continue
        key = keys[rows, depth]
        pivot = key[len(key) // 2]
        parts += [(part, depth) for part in (rows[key < pivot], rows[key > pivot]) if len(part)]
        equal = rows[key == pivot]
        count = int(weight[equal].sum())
        if pivot and count >= floor:
            yield int(equal[0]), depth + 1, count
            if depth + 1 < keys.shape[1]:
                parts.append((equal, depth + 1))


def count_phrases(
    docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, bins: int = BINS, task_words: int = TASK_WORDS
) -> DataFrame:
    """Every phrase of up to ``max_words`` words that occurs ``min_count`` times or more in its language.

    Returns ``lang``, ``phrase``, ``size`` (its words) and ``count``. The empty
    phrase of each language, of size 0, counts all words.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), "text")
    levels, n = _frequencies(docs, min_count, bins, task_words)
    tasks = max(1, n // task_words)
    suffixes = _suffixes(docs, docs.sparkSession.sparkContext.broadcast(levels), tasks, max_words)

    def count(rows: pa.Table) -> pa.Table:
        suffix, weight = rows.column("suffix"), rows.column("count").to_numpy()
        keys, n_words, done = np.zeros((len(suffix), max_words), np.uint64), np.zeros(len(suffix), np.int64), 0
        for batch in words.slices(rows.select(["suffix"]).to_batches(), "suffix"):
            found = words.words(batch.column("suffix"))
            size = np.diff(found.first)
            at = np.repeat(np.arange(len(size)), size)
            keys[done + at, np.arange(len(at)) - found.first[at]] = found.hashes
            n_words[done : done + len(size)] = size
            done += len(size)
        # What a very frequent pair begins is spread over tasks, so each reports all that it has.
        floor = 1 if rows.column("task")[0].as_py() < 0 else min_count
        phrases = [("", 0, int(weight[n_words == 0].sum()))]
        # Suffixes of one word count the word, all others only phrases of two words and more.
        for part, least in ((np.flatnonzero(n_words == 1), 1), (np.flatnonzero(n_words > 1), 2)):
            for row, length, total in frequent_prefixes(keys[part], weight[part], floor):
                if length >= least:
                    phrases.append((" ".join(suffix[int(part[row])].as_py().split(" ")[:length]), length, total))
        phrase, length, total = zip(*phrases, strict=True)
        return pa.table(
            {
                "lang": pa.array([rows.column("lang")[0].as_py()] * len(phrase), pa.string()),
                "phrase": pa.array(phrase, pa.string()),
                "size": pa.array(length, pa.int32()),
                "count": pa.array(total, pa.int64()),
            }
        )

    parts = suffixes.groupBy("lang", "task").applyInArrow(count, "lang string, phrase string, size int, count long")
    phrases = parts.groupBy("lang", "phrase", "size").agg(F.sum("count").alias("count"))
    return phrases.where((F.col("count") >= min_count) | (F.col("size") == 0))


def collocations(docs: DataFrame, top: int = 2000, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, **counting) -> DataFrame:
    """The ``top`` phrases of each language that stand together most firmly.

    ``docs`` needs ``text`` and ``lang`` (null: ``und``); other columns are
    ignored, and repeated rows count each. A-Z are read as a-z; a phrase ends at
    ``.,;:!?`` and line breaks. A phrase of 2 to ``max_words`` words that occurs
    ``a >= min_count`` times scores ``floor(2000000 * a / (l + r))`` for the
    counts ``l`` and ``r`` of its two parts, wherever it is cut; its lowest score
    counts, and of equal ones the first cut. A phrase inside a longer one that
    occurs at least 80 % as often is left out. Returns ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and
    ``score``; ties go to the larger ``a``, then to the smaller phrase in byte
    order. Null and empty texts count as no words.
    """
    phrases = stored(count_phrases(docs, max_words, min_count, **counting), "phrases")
    totals = phrases.where("size = 0").select("lang", F.col("count").alias("n"))
    longer = phrases.where("size > 1").withColumnRenamed("count", "a")
    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).withColumn(
        "left", F.expr("substring_index(phrase, ' ', k)")
    )
    cuts = cuts.withColumn("right", F.expr("substring_index(phrase, ' ', k - size)"))
    left = phrases.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r"))
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 div (l + r)")
    scored = (
        cuts.join(left, ["lang", "left"])
        .join(right, ["lang", "right"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    # Every phrase of two words and more inside a longer one.
    inner = F.expr(
        "flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), "
        "i -> array_join(slice(split(phrase, ' '), i, m), ' '))))"
    )
    around = (
        longer.where("size > 2")
        .select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("around"))
        .groupBy("lang", "phrase")
        .agg(F.max("around").alias("around"))
    )
    kept = scored.join(around, ["lang", "phrase"], "left").where("around IS NULL OR 100 * around < 80 * a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
