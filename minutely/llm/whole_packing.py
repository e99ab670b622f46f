"""Pack whole documents into as few token sequences as possible.

Every document stays in one piece if it fits a sequence. A document goes where
the sum of squares is smallest: of all sequences with room for it, and a new
one, the choice that leaves the smallest total of squared counts of open
sequences per residual gap. This keeps gaps of many sizes at hand, so later
documents find one that they fill exactly. The large documents of a group go
first, so that the small ones can close its last gaps.

Groups are cut from the rows of a task as they come. Nothing is shuffled, and a
task holds the token ids of one group.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutely.llm import words
from minutely.llm.lexicon import Lexicon

TOKENIZER_FILE = "word_bpe_49k.json"
WINDOW = 4096
END_ID = 1
#: Tokens of the documents that are packed together; a task holds them in memory.
GROUP_TOKENS = 1 << 23
#: Bytes of text that a task should have at least, so that few sequences end up half empty.
TASK_BYTES = 1 << 24

_lexicons: dict[str, Lexicon] = {}


def _lexicon(path: str) -> Lexicon:
    """One lexicon per tokenizer file and Python worker."""
    if path not in _lexicons:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)

        def explain(texts: list[bytes]) -> list[list[int]]:
            found = tokenizer.encode_batch_fast([t.decode("utf-8") for t in texts], add_special_tokens=False)
            return [e.ids for e in found]

        _lexicons[path] = Lexicon(explain)
    return _lexicons[path]


def token_ids(column: pa.Array, tokenizer_path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts of a column, end to end, and how many each text has.

    The tokenizer drops white space and reads A-Z as a-z, so each word is
    looked up by itself, whatever its case.
    """
    found = words.words(column, lower=True)

    def text_of(at: np.ndarray) -> list[bytes]:
        return [found.data[i:j].tobytes() for i, j in zip(found.starts[at], found.ends[at], strict=True)]

    if not len(found.hashes):
        return np.zeros(0, np.int32), np.zeros(len(column), np.int64)
    ids, size = _lexicon(tokenizer_path).look_up(found.hashes, text_of)
    return ids, np.diff(np.concatenate(([0], np.cumsum(size)))[found.first])


def place(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Place items of ``lengths`` (1 to ``window``) into sequences: the number of each one's sequence, and its offset there."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    # How many sequences have each gap. A new sequence has the gap ``window``; closed ones don't count.
    count = np.zeros(window + 1, np.int64)
    with_gap: list[list[int]] = [[] for _ in range(window + 1)]
    made = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        before, after = count[size:], count[: window + 1 - size]
        # What the squares grow by if the item goes to a sequence with each gap; the last stands for a new one.
        added = 2 * (after - before + 1)
        added[0] -= 1
        added[before == 0] = 4 * len(lengths)
        added[-1] = 2 * after[-1] + 1
        gap = size + int(added.argmin())
        if gap == window:
            chosen, made = made, made + 1
        else:
            chosen = with_gap[gap].pop()
            count[gap] -= 1
        sequence[item], offset[item] = chosen, window - gap
        if gap > size:
            with_gap[gap - size].append(chosen)
            count[gap - size] += 1
    return sequence, offset


def pack_whole(docs: DataFrame, tokenizer_path: str | None = None, window: int = WINDOW, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Pack every document (``doc_id``, ``text``) into sequences of at most ``window`` tokens.

    A text is followed by the id 1; a null or empty text is that id alone. Only
    a document longer than ``window`` is cut, into full sequences and a last
    piece. Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start``
    (tokens of the document before it), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence and ``ids`` (little-endian
    unsigned 32-bit). Repeated rows and rows that share a doc_id, or have none,
    are packed each; other columns are ignored; no documents give no rows.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for doc_ids, sizes, ids in _groups(batches, path, group_tokens):
            packed, made = _packed(doc_ids, sizes, ids, window, number)
            number += made
            yield packed

    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return docs.select(F.col("doc_id").cast("long"), "text").coalesce(max(1, total // TASK_BYTES)).mapInArrow(
        pack,
        "doc_id long, piece int, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )


def _groups(batches: Iterator[pa.RecordBatch], path: str, group_tokens: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Documents that are packed together: their doc_ids, how many tokens each has, and all their token ids."""
    parts, held = [], 0
    for batch in words.slices(batches):
        ids, size = token_ids(batch.column("text"), path)
        parts.append((batch.column("doc_id"), size + 1, np.insert(ids, np.cumsum(size), END_ID).astype("<u4")))
        held += len(parts[-1][2])
        if held >= group_tokens:
            yield _joined(parts)
            parts, held = [], 0
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[pa.Array, np.ndarray, np.ndarray]]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    doc_ids, sizes, ids = zip(*parts, strict=True)
    return pa.concat_arrays(doc_ids), np.concatenate(sizes), np.concatenate(ids)


def _packed(doc_ids: pa.Array, sizes: np.ndarray, ids: np.ndarray, window: int, number: int) -> tuple[pa.RecordBatch, int]:
    """The pieces of a group of documents, whose sequences are counted from ``number``, and how many sequences it takes."""
    pieces = -(-sizes // window)
    doc = np.repeat(np.arange(len(sizes)), pieces)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    length = np.minimum(sizes[doc] - piece * window, window)
    sequence, offset = place(length, window)
    # The pieces of a document follow one another, so their ids are the documents' ids unchanged.
    borders = np.concatenate(([0], np.cumsum(length))) * 4
    columns = {
        "doc_id": doc_ids.take(pa.array(doc)),
        "piece": pa.array(piece.astype(np.int32)),
        "start": pa.array(piece * window),
        "length": pa.array(length),
        "doc_tokens": pa.array(sizes[doc]),
        "sequence_id": pa.array(number + sequence),
        "offset": pa.array(offset),
        "ids": pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(ids)]),
    }
    return pa.RecordBatch.from_pydict(columns), int(sequence.max()) + 1
