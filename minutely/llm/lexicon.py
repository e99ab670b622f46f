"""A memory of words already worked out, so each distinct word is handled once per Python worker."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd

#: Words kept before a worker starts afresh, which bounds its memory to some 50 MB.
LIMIT = 1_500_000


class Lexicon:
    """Maps 64-bit word hashes to rows of integers that ``explain`` works out for unseen words."""

    def __init__(self, explain: Callable[[list[bytes]], list[list[int]]], limit: int = LIMIT):
        self._explain, self._limit = explain, limit
        self._clear()

    def _clear(self) -> None:
        self._known = np.zeros(0, np.uint64)  # sorted
        self._row = np.zeros(0, np.int32)
        self._flat = np.zeros(1 << 16, np.int32)
        self._ends = np.zeros(1 << 16, np.int64)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each hash is or would be, and whether it is known."""
        at = np.searchsorted(self._known, hashes)
        if not len(self._known):
            return at, np.zeros(len(hashes), bool)
        return at, self._known[np.minimum(at, len(self._known) - 1)] == hashes

    def _add(self, hashes: np.ndarray, texts: list[bytes]) -> None:
        found = self._explain(texts)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        n = len(self._known)
        used = int(self._ends[n - 1]) if n else 0
        total = int(sizes.sum())
        self._flat = _room(self._flat, used + total)
        self._flat[used : used + total] = np.fromiter((v for row in found for v in row), np.int32, total)
        self._ends = _room(self._ends, n + len(found))
        self._ends[n : n + len(found)] = used + np.cumsum(sizes)
        order = np.argsort(hashes)
        at = np.searchsorted(self._known, hashes[order])
        self._known = np.insert(self._known, at, hashes[order])
        self._row = np.insert(self._row, at, (n + order).astype(np.int32))

    def look_up(self, hashes: np.ndarray, text_of: Callable[[np.ndarray], list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """The rows of all words, end to end, and the length of each.

        ``text_of`` gives the bytes of the words at some positions of
        ``hashes``; it is asked only for words not seen before.
        """
        codes, distinct = pd.factorize(hashes)
        if len(self._known) > self._limit:
            self._clear()
        new = ~self._find(distinct)[1]
        if new.any():
            first = np.zeros(len(distinct), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            self._add(distinct[new], text_of(first[new]))
        row = self._row[self._find(distinct)[0]][codes]
        end = self._ends[row]
        begin = np.where(row > 0, self._ends[row - 1], 0)
        size = end - begin
        shift = begin - (np.cumsum(size) - size)
        return self._flat[np.arange(int(size.sum())) + np.repeat(shift, size)], size


def _room(array: np.ndarray, n: int) -> np.ndarray:
    return array if n <= len(array) else np.concatenate((array, np.zeros(max(n - len(array), len(array)), array.dtype)))
