"""Language identification by cross-parsing entropy.

Each language is known by a suffix automaton of a bounded sample of labelled
text. A text is cut greedily into the longest phrases that occur in that
sample; a text needs few phrases under its own language and many under others.
The phrase count is normalised to bits per letter, and the language with the
fewest wins.

All runs of a batch walk an automaton in step, one numpy lookup for each
character position, so no Python code runs per character.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from minutely.llm import words

UNKNOWN = "und"
#: Symbols parsed in one go. A phrase ends there, in every language alike.
RUN = 256
#: Distinct letters told apart; rarer ones share the symbols by their code point.
ALPHABET = 60
_PAD, _GAP, _LETTERS = 0, 1, 2


class LanguageModel(NamedTuple):
    """Symbols of code points and, per language, a parsing table and the bits of one phrase."""

    symbols: np.ndarray
    languages: list[str]
    tables: list[np.ndarray]
    phrase_bits: list[float]


def suffix_automaton(sequence: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``sequence``; state 0 is the start."""
    follow: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for symbol in sequence:
        new = len(follow)
        follow.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state >= 0 and symbol not in follow[state]:
            follow[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = follow[state][symbol]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(follow)
                follow.append(dict(follow[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                while state >= 0 and follow[state].get(symbol) == target:
                    follow[state][symbol] = copy
                    state = link[state]
                link[target] = link[new] = copy
        last = new
    return follow


def _parsing_table(follow: list[dict[int, int]], width: int) -> np.ndarray:
    """Next state * 2 + 1 if a phrase begins, for each state and symbol."""
    begin = np.ones(width, np.int32)
    for symbol, target in follow[0].items():
        begin[symbol] = target * 2 + 1
    table = np.tile(begin, (len(follow), 1))
    for state, moves in enumerate(follow[1:], 1):
        for symbol, target in moves.items():
            table[state, symbol] = target * 2
    table[:, _PAD] = 0
    return table


def _symbol_table(texts: list[str]) -> np.ndarray:
    """The symbol of every code point: one for all that isn't a letter, else the letter's, in either case."""
    points = np.arange(0x110000, dtype=np.uint32)
    points[0xD800:0xE000] = 0
    letters = np.char.isalpha(points.view("<U1"))
    symbols = np.where(letters, _LETTERS + np.arange(0x110000) % ALPHABET, _GAP).astype(np.uint8)
    common = Counter(c for text in texts for c in text.lower() if c.isalpha()).most_common(ALPHABET)
    for number, (letter, _) in enumerate(common):
        for form in {letter, letter.upper()}:
            if len(form) == 1:
                symbols[ord(form)] = _LETTERS + number
    return symbols


def _symbols(text: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts, runs of other characters as one, and the text that each belongs to."""
    data, offsets = words.utf8(text)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    lead = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(lead[offsets]))
    found = table[points]
    keep = np.ones(len(found), bool)
    keep[1:] = (found[1:] != _GAP) | (found[:-1] != _GAP) | (owner[1:] != owner[:-1])
    return found[keep], owner[keep]


def fit(docs: DataFrame, chars_per_language: int = 20_000, chars_per_text: int = 400) -> LanguageModel:
    """Learn from labelled rows (``text``, ``lang``), at most ``chars_per_language`` characters of each language.

    The sample is the same in every run: excerpts of at most ``chars_per_text``
    characters, taken from the rows with the smallest hashes of their text.
    """
    rows = -(-chars_per_language // chars_per_text) * 2
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    sample = (
        docs.where("lang IS NOT NULL AND text IS NOT NULL")
        .select("lang", F.left("text", F.lit(chars_per_text)).alias("text"))
        .distinct()
        .withColumn("n", F.row_number().over(order))
        .where(F.col("n") <= rows)
        .orderBy("lang", "n")
        .collect()
    )
    texts: dict[str, list[str]] = {}
    for row in sample:
        texts.setdefault(row["lang"], []).append(row["text"])
    symbols = _symbol_table([t for group in texts.values() for t in group])
    languages, tables, bits = [], [], []
    for language, group in texts.items():
        sequence = _symbols(pa.array(["\n".join(group)]), symbols)[0][:chars_per_language]
        if (sequence >= _LETTERS).any():
            languages.append(language)
            tables.append(_parsing_table(suffix_automaton(sequence.tolist()), _LETTERS + ALPHABET))
            bits.append(math.log2(len(sequence) + 1))
    return LanguageModel(symbols, languages, tables, bits)


def _phrases(runs: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Phrases that each column of ``runs`` (positions x runs) needs."""
    state = np.zeros(runs.shape[1], np.int32)
    count = np.ones(runs.shape[1], np.int32)
    flat, width = table.ravel(), table.shape[1]
    for symbols in runs:
        found = flat[state * width + symbols]
        count += found & 1
        state = found >> 1
    return count


def _bits(batch: pa.RecordBatch, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Letters of each text, and bits per letter (texts x languages)."""
    found, owner = _symbols(batch.column("text"), model.symbols)
    n = batch.num_rows
    letters = np.bincount(owner[found >= _LETTERS], minlength=n)
    begin = np.searchsorted(owner, np.arange(n + 1))
    runs_of = -(-np.diff(begin) // RUN)
    first = np.concatenate(([0], np.cumsum(runs_of)))
    runs = np.zeros((RUN, first[-1]), np.uint8)
    place = np.arange(len(found)) - begin[owner]
    runs[place % RUN, first[owner] + place // RUN] = found
    text = np.repeat(np.arange(n), runs_of)
    bits = np.zeros((n, len(model.languages)))
    for k, table in enumerate(model.tables):
        bits[:, k] = np.bincount(text, _phrases(runs, table), minlength=n) * model.phrase_bits[k]
    return letters, bits / np.maximum(letters, 1)[:, None]


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, which needs ``text``; nothing else is read.

    ``score`` (0 to 1) is how far the best language lies ahead of the next, as
    a share of the next one's bits; with one known language it is 1. A text
    that is null or has no letter, or a model without languages, gives ``und``
    and 0. Ties go to the language learned first, in alphabetical order. Input
    columns named like the results are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in words.slices(batches):
            if model.languages:
                letters, bits = _bits(batch, model)
                best = np.where(letters > 0, bits.argmin(axis=1), -1)
                ranked = np.sort(bits, axis=1)
                score = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-12) if len(names) > 2 else np.ones(len(best))
                score = np.where(best >= 0, score, 0.0)
            else:
                best, score = np.full(batch.num_rows, -1), np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[best], pa.string()), pa.array(score)],
                names=[*batch.schema.names, "lang_pred", "score"],
            )

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    schema = StructType([*kept.schema.fields, *added])
    return kept.mapInArrow(predict, schema)
