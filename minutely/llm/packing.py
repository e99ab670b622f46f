"""Pack documents into token windows whose mixture of sources follows a target.

Every source is a queue. Deficit round-robin gives each queue a quantum of
tokens per round, its target share of one window, and lets it send its next
packet (a document, or a part of a long one) once the quanta it has saved up
cover it. What a queue could not send stays to its credit, so a window that is
short of one source is made up for in later windows.

While a queue has packets, the round that sends a packet depends only on the
packet's place in the queue: ``ceil(tokens up to its end / quantum)``. So the
whole schedule is a running total per source and one per block of rounds, which
Spark computes over all partitions at once, and no task walks the queues.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutely.llm import words
from minutely.llm.lexicon import Lexicon
from minutely.llm.storage import stored

TOKENIZER_FILE = "byte_bpe_50k.json"
WINDOW = 2048
#: Tokens that a queue sends at once, at most.
PACKET = 256
END_ID = 1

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


def _pieces(found: words.Words, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Borders of pieces that a byte-level tokenizer splits apart anyway, and the first piece of each text.

    Its rules never join white space to what stands before it, so a piece runs
    from the end of a word to the end of the next one. Where a character that
    may be Unicode white space ends a word, the piece goes on.
    """
    data = found.data
    last = found.ends - 1
    two, three = data[np.maximum(last - 1, 0)], data[np.maximum(last - 2, 0)]
    doubtful = (data[last] >= 0x80) & ((two == 0xC2) | ((three >= 0xE1) & (three <= 0xE3)))
    is_border = np.zeros(len(data) + 1, bool)
    is_border[found.ends[~doubtful]] = is_border[offsets] = True
    borders = np.flatnonzero(is_border)
    return borders, np.searchsorted(borders, offsets)


def token_ids(column: pa.Array, tokenizer_path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts of a column, end to end, and how many each text has."""
    data, offsets = words.utf8(column)
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(column), np.int64)
    borders, first = _pieces(words.words(column), offsets)
    begins, ends = borders[:-1], borders[1:]

    def text_of(at: np.ndarray) -> list[bytes]:
        return [data[i:j].tobytes() for i, j in zip(begins[at], ends[at], strict=True)]

    ids, size = _lexicon(tokenizer_path).look_up(words.spans(data, begins, ends), text_of)
    total = np.concatenate(([0], np.cumsum(size)))[first]
    return ids, np.diff(total)


def id_type(tokenizer_path: str) -> str:
    """The smallest unsigned type that holds every id of a tokenizer."""
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_file(tokenizer_path).get_vocab_size() <= 1 << 16 else "<u4"


def tokenize(docs: DataFrame, tokenizer_path: str, kind: str, end_id: int = END_ID) -> DataFrame:
    """Token ids of every document and its place in the queue of its source.

    Returns ``doc_id``, ``source`` ('' for null), ``row_id`` (partition and row), ``part``, ``n_tokens``,
    ``ahead`` (tokens of the same source before it in the partition) and
    ``ids`` (of type ``kind``, see ``id_type``; ``end_id`` last).
    """
    width = int(kind[-1])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, row, sent = TaskContext.get().partitionId(), 0, {}
        for batch in words.slices(batches):
            ids, size = token_ids(batch.column("text"), tokenizer_path)
            n = batch.num_rows
            after = np.cumsum(size)
            ids = np.insert(ids, after, end_id).astype(kind)
            size = size + 1
            sources = batch.column("source").fill_null("").to_pylist()
            ahead = []
            for source, tokens in zip(sources, size.tolist(), strict=True):
                ahead.append(sent.get(source, 0))
                sent[source] = ahead[-1] + tokens
            ends = np.concatenate(([0], np.cumsum(size))) * width
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sources, pa.string()),
                    pa.array((part << 40) + row + np.arange(n)),
                    pa.array(np.full(n, part)),
                    pa.array(size),
                    pa.array(ahead, pa.int64()),
                    pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)]),
                ],
                names=["doc_id", "source", "row_id", "part", "n_tokens", "ahead", "ids"],
            )
            row += n

    schema = "doc_id long, source string, row_id long, part long, n_tokens long, ahead long, ids binary"
    return docs.select("doc_id", F.col("source").cast("string").alias("source"), "text").mapInArrow(encode, schema)


def _schedule(tokens: DataFrame, window: int, packet: int, targets: Mapping[str, float] | None) -> DataFrame:
    """Where each packet goes: ``row_id``, ``start``, ``length`` and ``position`` in the sequence of all windows."""
    total = tokens.agg(F.sum("n_tokens")).first()[0] or 0
    # As many blocks as rounds in a block, so neither level outgrows one task.
    rounds_per_block = max(1, math.isqrt(total // window + 1))
    source = Window.partitionBy("source")
    share = F.col("queued") / F.lit(float(max(total, 1)))
    if targets:
        named = F.create_map(*[F.lit(x) for pair in targets.items() for x in (pair[0], float(pair[1]))])
        share = F.coalesce(named[F.col("source")], share)
    queues = (
        tokens.groupBy("source", "part")
        .agg(F.sum("n_tokens").alias("own"))
        .select(
            "source",
            "part",
            (F.sum("own").over(source.orderBy("part")) - F.col("own")).alias("offset"),
            F.sum("own").over(source).alias("queued"),
        )
        .withColumn("quantum", share * window)
        # Queues start with different credits, else all small ones would send in the same rounds.
        .withColumn("credit", F.pmod(F.xxhash64("source"), F.lit(1000)) / 1000 * F.least("queued", F.lit(packet)))
        .drop("queued")
    )
    packets = (
        tokens.select("row_id", "source", "part", "n_tokens", "ahead")
        .join(queues, ["source", "part"])
        .withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(packet).cast("long"))))
        .withColumn("length", F.least(F.lit(packet), F.col("n_tokens") - F.col("start")))
        .withColumn("queue_end", F.col("offset") + F.col("ahead") + F.col("start") + F.col("length"))
        .withColumn("round", F.greatest(F.lit(0), F.ceil((F.col("queue_end") - F.col("credit")) / F.col("quantum"))))
        .select("row_id", "source", "start", "length", "queue_end", "round")
        .withColumn("block", F.floor(F.col("round") / rounds_per_block))
    )
    blocks = packets.groupBy("block").agg(F.sum("length").alias("own"))
    before = blocks.select("block", (F.sum("own").over(Window.orderBy("block")) - F.col("own")).alias("before"))
    within = Window.partitionBy("block").orderBy("round", "source", "queue_end").rowsBetween(Window.unboundedPreceding, -1)
    return (
        packets.withColumn("earlier", F.coalesce(F.sum("length").over(within), F.lit(0)))
        .join(before, "block")
        .select("row_id", "start", "length", (F.col("before") + F.col("earlier")).alias("position"))
    )


def pack(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    window: int = WINDOW,
    packet: int = PACKET,
    targets: Mapping[str, float] | None = None,
) -> DataFrame:
    """Pack every document (``doc_id``, ``text``, ``source``) into sequences of ``window`` tokens.

    ``targets`` gives shares of a window by source; a source without one keeps
    its share of the corpus, which makes all queues end together. When a queue
    ends, the others go on by their quanta. A text is followed by the id 1; a
    null or empty text is that id alone. Every sequence but the last is full.

    Returns one row per piece of a document in one sequence: ``doc_id``,
    ``source``, ``start`` (tokens of the document before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``ids``
    (little-endian unsigned 32-bit). Repeated rows and rows with the same
    doc_id are packed each; a null source shares the queue of ''.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    kind = id_type(path)
    tokens = stored(tokenize(docs, path, kind), "token-ids")
    plan = _schedule(tokens, window, packet, targets).groupBy("row_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "position", "length"))).alias("packets")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packets = batch.column("packets")
            count = np.diff(packets.offsets.to_numpy())
            start, position, length = (packets.flatten().field(i).to_numpy() for i in range(3))
            row = np.repeat(np.arange(batch.num_rows), count)
            # Split packets at the borders of windows, then join neighbours in the same window.
            spill = np.maximum(position % window + length - window, 0)
            two = np.repeat(np.arange(len(row)), 1 + (spill > 0))
            second = np.concatenate(([False], two[1:] == two[:-1]))
            first_part = (length - spill)[two]
            row, start, position = row[two], start[two] + second * first_part, position[two] + second * first_part
            new = np.ones(len(row), bool)
            shift = position - start
            new[1:] = (row[1:] != row[:-1]) | (shift[1:] != shift[:-1]) | (position[1:] // window != position[:-1] // window)
            row, start, position = row[new], start[new], position[new]
            size = batch.column("n_tokens").to_numpy()
            end = np.where(np.append(row[1:] != row[:-1], True), size[row], np.append(start[1:], 0))
            # The pieces of a document follow one another, so their ids are the documents' ids unchanged.
            borders = np.concatenate(([0], np.cumsum(end - start))) * 4
            joined = np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind).astype("<u4")
            at = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(at),
                    batch.column("source").take(at),
                    pa.array(start),
                    pa.array(end - start),
                    pa.array(size[row]),
                    pa.array(position // window),
                    pa.array(position % window),
                    pa.Array.from_buffers(
                        pa.binary(), len(row), [None, pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(joined)]
                    ),
                ],
                names=["doc_id", "source", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    return (
        tokens.select("row_id", "doc_id", "source", "n_tokens", "ids")
        .join(plan, "row_id")
        .select("doc_id", "source", "n_tokens", "ids", "packets")
        .mapInArrow(
            cut,
            "doc_id long, source string, start long, length long, doc_tokens long, "
            "sequence_id long, offset long, ids binary",
        )
    )
