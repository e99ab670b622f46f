"""Words of whole columns of texts at once, as numpy arrays of 64-bit hashes.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Hashing every word of an Arrow column takes a
few passes over its bytes instead of one Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
#: Bytes of text handled at once; a longer text is still handled whole.
SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Words of several texts: one entry per word, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one function)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = _VALUES.copy()
_LOWER[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]
_IS_SPACE = np.isin(np.arange(256), list(SPACES))


def _powers(base: int, n: int, cache: dict = {}) -> np.ndarray:
    known = cache.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= SLICE_BYTES + 1:
            cache[base] = known
    return known[:n]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each text in them; a null text is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(data, np.uint8)[low:high] if high > low else np.zeros(0, np.uint8)
    return data, offsets - low


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``SLICE_BYTES`` of text, or one longer text."""
    for batch in batches:
        at = utf8(batch.column(column))[1]
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(at, at[begin] + SLICE_BYTES, side="right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash the bytes from each start to its end; equal bytes have equal hashes wherever they stand."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER if lower else _VALUES)[data] * _powers(_BASE, n), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, n + 1)[starts] + np.uint64(1))


def words(column: pa.Array, lower: bool = False) -> Words:
    """Hash every word of every text; ``lower`` reads A-Z as a-z."""
    data, offsets = utf8(column)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64), data)
    solid = ~_IS_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], solid[:-1]))
    starts = np.flatnonzero(solid & (~before | edge[:n]))
    after = np.concatenate((solid[1:], [False]))
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return Words(spans(data, starts, ends, lower), starts, ends, np.searchsorted(starts, offsets), data)


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width``-word run and the text each lies in.

    A text with fewer words gives one hash, of all its words; a text without
    words gives none.
    """
    n = len(found.hashes)
    text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    end = found.first[text + 1]
    here = np.arange(n)
    total = np.zeros(n, np.uint64)
    for j in range(width):
        inside = here + j < end
        part = found.hashes[np.minimum(here + j, n - 1)] * np.uint64(_BASE) + np.uint64(j)
        total += np.where(inside, mix(part), np.uint64(0))
    whole = (here + width <= end) | (here == found.first[text])
    return mix(total[whole]), text[whole]
