"""Find stretches of text that repeat one sequence of words over and over, and cut them down to one copy.

A run of period ``p`` is a longest stretch in which words ``p`` apart are equal.
Its first word and the word ``p`` later begin suffixes that agree for all of the
run but ``p`` words, more than with any suffix that begins between them. So the
runs come from the suffixes of a text, as in Kruskal's algorithm: neighbours in
suffix order are united by falling length of their common prefix, each class
keeps its positions in order, and two positions that become neighbours there, no
further apart than the common prefix allows, seed a run.

Only suffixes whose first few words occur again in the text can begin a run that
is long enough; the others are left out before sorting.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from minutely.llm import words

MIN_LENGTH = 6
MIN_COPIES = 4


def _repeated(symbols: np.ndarray, width: int) -> np.ndarray:
    """Positions whose next ``width`` symbols occur at another position as well."""
    total = np.zeros(max(len(symbols) - width + 1, 0), np.uint64)
    for j in range(width):
        total = words.mix(total + symbols[j : j + len(total)])
    order = np.argsort(total)
    same = np.flatnonzero(total[order[1:]] == total[order[:-1]])
    found = np.zeros(len(total), bool)
    found[order[same]] = found[order[same + 1]] = True
    return np.flatnonzero(found)


def _suffixes(symbols: np.ndarray, begins: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and how many symbols each shares with the next one, if ``width`` or more (else 0).

    ``begins`` are the positions whose next ``width`` symbols are repeated.
    Their order by ``width`` symbols is doubled until all suffixes differ.
    """
    n = len(symbols)
    near = np.zeros(n + width + 1, bool)
    for j in range(width + 1):
        near[begins + j] = True
    order = np.flatnonzero(near[:n])
    padded = np.concatenate((symbols, np.zeros(width, np.uint64)))
    order = order[np.lexsort([padded[order + j] for j in reversed(range(width))])]
    new = np.ones(len(order), bool)
    new[1:] = np.any([padded[order[1:] + j] != padded[order[:-1] + j] for j in range(width)], axis=0)
    rank = np.full(n + 1, -1, np.int32)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    levels, length = [(width, rank)], width
    while True:
        tied = np.zeros(len(order) + 1, bool)
        tied[1:-1] = rank[order[1:]] == rank[order[:-1]]
        slots = np.flatnonzero(tied[1:] | tied[:-1])
        if not len(slots):
            break
        suffix = order[slots]
        group, later = rank[suffix], rank[suffix + length]
        by = np.lexsort((later, group))
        suffix, group, later = suffix[by], group[by], later[by]
        new = np.ones(len(slots), bool)
        new[1:] = (group[1:] != group[:-1]) | (later[1:] != later[:-1])
        order[slots] = suffix
        rank = rank.copy()
        rank[suffix] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        length *= 2
        levels.append((length, rank))
    a, b = order[:-1], order[1:]
    shared = np.zeros(len(a), np.int64)
    close = np.flatnonzero(levels[0][1][a] == levels[0][1][b])
    a, b, common = a[close], b[close], np.zeros(len(close), np.int64)
    for length, rank in reversed(levels):
        common += length * (rank[a + common] == rank[b + common])
    more = np.ones(len(close), bool)
    for _ in range(width - 1):
        more &= padded[a + common] == padded[b + common]
        common += more
    shared[close] = common
    return order, shared


def _seeds(order: np.ndarray, shared: np.ndarray, min_length: int, min_copies: int) -> list[tuple[int, int, int]]:
    """Unite neighbouring suffixes by falling common prefix; return the seeds of runs as ``(position, period, length)``."""
    positions = [[p] for p in order.tolist()]
    # A class is a stretch of the suffix order. Each of its ends knows the other, and the first one its positions.
    other_end = list(range(len(order)))
    edges = np.flatnonzero(shared)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    found = []

    def seed(p: int, later: int, common: int) -> None:
        period = later - p
        if common >= (min_copies - 1) * period and common + period >= min_length:
            found.append((p, period, common + period))

    for left, common in zip(edges.tolist(), shared[edges].tolist(), strict=True):
        first, last = other_end[left], other_end[left + 1]
        other_end[first], other_end[last] = last, first
        large, small = positions[first], positions[left + 1]
        positions[left + 1] = None
        if len(large) < len(small):
            large, small = small, large
        after = None
        for i in range(len(small) - 1, -1, -1):
            p = small[i]
            at = bisect(large, p)
            if at < len(large) and large[at] != after:
                seed(p, large[at], common)
            if at and (not i or small[i - 1] < large[at - 1]):
                seed(large[at - 1], p, common)
            large.insert(at, p)
            after = p
        positions[first] = large
    return found


def find_runs(found: words.Words, min_length: int = MIN_LENGTH, min_copies: int = MIN_COPIES) -> np.ndarray:
    """The runs of several texts: columns text, start (its first word's number there), length and period, in this order.

    A run has ``min_length`` words and ``min_copies`` periods or more.
    """
    text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    # Equal words of different texts differ, so nothing is shared across a border.
    symbols = words.mix(found.hashes ^ words.mix(text.astype(np.uint64) + np.uint64(1)))
    width = min(max(min_length, min_copies * p) - p for p in range(1, min_length + 1))
    begins = _repeated(symbols, width)
    if not len(begins):
        return np.zeros((0, 4), np.int64)
    seeds = np.array(_seeds(*_suffixes(symbols, begins, width), min_length, min_copies), np.int64).reshape(-1, 3)
    start, period, length = seeds.T
    whole = (start == 0) | (symbols[start - 1] != symbols[start - 1 + period])
    start, period, length = start[whole], period[whole], length[whole]
    runs = np.stack((text[start], start - found.first[text[start]], length, period), axis=1)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def collapse_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_copies: int = MIN_COPIES) -> DataFrame:
    """List the runs of every text and remove all copies but the first of each.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Words are split at ASCII white space and compared exactly. Returns one row
    per input row, repeated rows and rows without an id included: ``doc_id``,
    ``runs`` (``start``, ``length`` and ``period`` in words, by start, then
    period) and ``text``, its words joined by one space, without those that
    some run contains after its first period. A null or blank text has no runs
    and becomes empty.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            found = words.words(batch.column("text"))
            runs = find_runs(found, min_length, min_copies)
            begin = found.first[runs[:, 0]] + runs[:, 1]
            covered = np.zeros(len(found.hashes) + 1, np.int64)
            np.add.at(covered, begin + runs[:, 3], 1)
            np.add.at(covered, begin + runs[:, 2], -1)
            keep = (np.cumsum(covered) == 0).tolist()
            cut = set(runs[:, 0].tolist())
            data, at = words.utf8(batch.column("text"))
            texts = []
            for i in range(batch.num_rows):
                parts = data[at[i] : at[i + 1]].tobytes().split()
                texts.append(b" ".join(compress(parts, keep[found.first[i] : found.first[i + 1]]) if i in cut else parts))
            ends = np.searchsorted(runs[:, 0], np.arange(batch.num_rows + 1)).astype(np.int32)
            fields = [pa.array(runs[:, i]) for i in (1, 2, 3)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                ],
                names=["doc_id", "runs", "text"],
            )

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"
    return docs.select("doc_id", "text").mapInArrow(collapse, schema)
