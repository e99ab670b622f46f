"""Near-duplicate documents by the Jaccard similarity of their word-shingle sets.

The groups are exact: every two documents whose sets reach the threshold are in
one group. ``similar_sets`` lists all such pairs. Grouping runs in five steps,
none of which holds a group of documents whole.

1. One pass counts shingles in a fixed number of bins, which gives all sets the
   same order from rare to frequent.
2. One pass turns each text into its set size, a digest of the set, a parity
   bitmap, and the first shingles of that order. Two sets that are similar
   enough must share one of these (the prefix rule), so a passage that many
   documents share brings documents together only if little else is in them.
   Documents with equal sets are represented by the smallest id.
3. Sets that share one of these shingles form a tile. Each set is compared
   first with the tile leader that it shares most shingles with, in a few rounds
   with other leaders; this joins groups of copies through few links.
4. Sets of a tile that are still in different groups are compared as well, each
   with those in its band of sizes: first no more pairs than can join all groups
   that may belong together, then every pair that is still between two groups.
5. A comparison first bounds the overlap from above by the bits in which the
   bitmaps differ, and only pairs that pass it intersect their sorted sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutely.llm import words
from minutely.llm.components import components
from minutely.llm.storage import stored

#: Bins of the frequency count. More bins tell frequent shingles apart in larger corpora.
COUNT_BINS = 1 << 18
_BLOCK = 1 << 12
#: Times that every set is compared with a leader of its tiles before all pairs that are left.
STAR_ROUNDS = 2
#: Times that the groups of a tile are joined through few pairs before all pairs that are left.
JOIN_ROUNDS = 2
#: Sets of a tile that are compared in one task; larger tiles are cut.
TILE = 2048
#: Places of sets in tiles that a task handles, on average.
TASK_ROWS = 16 * TILE
#: Rows of the features that can have links.
_NAMED = "n_shingles > 0 AND doc_id IS NOT NULL"


def shingle_counts(docs: DataFrame, width: int, bins: int = COUNT_BINS) -> np.ndarray:
    """How many shingles of all texts fall in each of ``bins`` bins (a power of two)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(bins, np.int64)
        for batch in words.slices(batches):
            found, _ = words.shingles(words.words(batch.column("text"), lower=True), width)
            total += np.bincount((found & np.uint64(bins - 1)).astype(np.int64), minlength=bins)
        blocks = [total[i : i + _BLOCK] for i in range(0, bins, _BLOCK)]
        yield pa.RecordBatch.from_pydict({"block": range(len(blocks)), "counts": [b.astype("<u4").tobytes() for b in blocks]})

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(b, "<u4").astype(np.int64) for b in rows.column("counts").to_pylist())
        return pa.table({"block": [rows.column("block")[0].as_py()], "counts": [total.astype("<i8").tobytes()]})

    schema = "block long, counts binary"
    parts = docs.select("text").mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema).collect()
    total = np.zeros(bins, np.int64)
    for block, counts in parts:
        total[block * _BLOCK : block * _BLOCK + _BLOCK] = np.frombuffer(counts, "<i8")
    return total


def _needed(size: np.ndarray, percent: int) -> np.ndarray:
    """The smallest overlap of a set of ``size`` with a set that is similar enough."""
    return -(-size * percent // 100)


def _features(docs: DataFrame, width: int, percent: int, counts) -> DataFrame:
    """Per document: set size, set digest, parity bitmap and rare-first prefix."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = counts.value
        for batch in words.slices(batches):
            found, text = words.shingles(words.words(batch.column("text"), lower=True), width)
            rank = often[(found & np.uint64(len(often) - 1)).astype(np.int64)]
            order = np.lexsort((found, rank, text))
            found, text = found[order], text[order]
            new = np.ones(len(found), bool)
            new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
            found, text = found[new], text[new]
            size = np.bincount(text, minlength=batch.num_rows).astype(np.int64)
            begin = np.concatenate(([0], np.cumsum(size)))
            keep = np.where(size > 0, size - _needed(size, percent) + 1, 0)
            digests = []
            for salt in (1, 2):
                total = np.concatenate(([np.uint64(0)], np.cumsum(words.mix(found + np.uint64(salt)))))
                digests.append((total[begin[1:]] - total[begin[:-1]]).view(np.int64))
            prefix = found[np.arange(len(found)) - begin[text] < keep[text]].view(np.int64)
            bits = [_bitmap(found[i:j]) for i, j in zip(begin[:-1], begin[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(size),
                    pa.array(digests[0]),
                    pa.array(digests[1]),
                    pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(keep))).astype(np.int32), pa.array(prefix)),
                    pa.array(bits, pa.binary()),
                ],
                names=["doc_id", "n_shingles", "d1", "d2", "prefix", "bits"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        features, "doc_id long, n_shingles long, d1 long, d2 long, prefix array<long>, bits binary"
    )


def _bitmap(shingles: np.ndarray) -> bytes:
    """A parity bitmap with at least two bits for each shingle: bit i tells if an odd number fell in bin i."""
    bits = max(256, 1 << (2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles >> np.uint64(20)).astype(np.int64) & (bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _may_overlap(a: bytes, b: bytes, size_a: int, size_b: int, need: int) -> bool:
    """Whether the bitmaps allow an overlap of ``need``: each differing bit is a shingle in one set only."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    if len(x) > len(y):
        x, y = y, x
    y = np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)
    return (size_a + size_b - int(np.bitwise_count(x ^ y).sum())) // 2 >= need


def _possible(pairs: DataFrame, features: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs ``(a, b)`` whose set sizes and bitmaps allow the similarity."""

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pydict()
            good = []
            for size_a, size_b, p, q in zip(rows["m"], rows["n"], rows["p"], rows["q"], strict=True):
                need = -(-percent * (size_a + size_b) // (100 + percent))
                good.append(min(size_a, size_b) >= need and _may_overlap(p, q, size_a, size_b, need))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    left = features.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("m"), F.col("bits").alias("p"))
    right = features.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("n"), F.col("bits").alias("q"))
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "m", "n", "p", "q")
    return joined.mapInArrow(bounded, "a long, b long").distinct()


def _similar(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Keep the pairs ``(a, b)`` whose shingle sets reach the similarity; only their texts are read again."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            found, text = words.shingles(words.words(batch.column("text"), lower=True), width)
            begin = np.searchsorted(text, np.arange(batch.num_rows + 1))
            each = [np.unique(found[i:j]).tobytes() for i, j in zip(begin[:-1], begin[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(each, pa.binary())], names=["doc_id", "shingles"])

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist(), strict=True):
                both = np.sort(np.concatenate((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64))), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                good.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "pair-ids")
    chosen = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    shingles = stored(chosen.mapInArrow(sets, "doc_id long, shingles binary"), "shingle-sets")
    left = shingles.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    right = shingles.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(intersect, "a long, b long")


def _open_tiles(tiles: DataFrame, groups: DataFrame) -> DataFrame:
    """The tiles whose sets are in several groups still, with each set's ``group``."""
    grouped = tiles.join(groups.withColumnRenamed("vertex", "rep"), "rep", "left").select(
        "shingle", "rep", "size", F.coalesce("component", "rep").alias("group")
    )
    mixed = grouped.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return grouped.join(mixed.select("shingle"), "shingle", "left_semi")


def _compare_tile(
    size: np.ndarray, group: np.ndarray, bits: list[bytes], percent: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each set of a tile, sorted by size, the later sets of other groups that may be similar to it.

    Also yields which share of both differs at least.    """
    length = np.array([len(x) for x in bits])
    for width in np.unique(length):
        # Similar sets have bitmaps of one length or of twice that, which fold to the shorter one.
        near = np.flatnonzero((length == width) | (length == 2 * width))
        words_of = [np.frombuffer(bits[i], np.uint64).reshape(-1, width // 8) for i in near]
        table = np.array([np.bitwise_xor.reduce(w, axis=0) for w in words_of])
        for row in np.flatnonzero(length[near] == width):
            i = near[row]
            end = np.searchsorted(size[near], size[i] * 100 // percent, side="right")
            later = slice(row + 1, max(end, row + 1))
            total = size[i] + size[near[later]]
            differ = np.bitwise_count(table[later] ^ table[row]).sum(axis=1, dtype=np.int64)
            fits = ((total - differ) // 2 >= -(-percent * total // (100 + percent))) & (group[near[later]] != group[i])
            yield i, near[later][fits], differ[fits] / total[fits]


def _joining(
    tile: np.ndarray, size: np.ndarray, group: np.ndarray, bits: list[bytes], percent: int, attempt: int
) -> Iterator[tuple[int, int]]:
    """Pairs of a tile that would join all of its groups that may belong together: fewer than it has groups.

    Each is taken as similar, so its groups become one in ``group``. The first
    attempt names the pair of two groups that looks most alike, later ones
    take chance pairs, since some turn out not to be similar.
    """
    found = [(np.full(len(others), i), others, apart) for i, others, apart in _compare_tile(size[tile], group[tile], bits, percent)]
    if not found:
        return
    a, b, apart = (np.concatenate(column) for column in zip(*found, strict=True))
    a, b = tile[a], tile[b]
    if attempt:
        apart = words.mix((a * len(size) + b + attempt * len(size) ** 2).astype(np.uint64))
    order = np.argsort(apart, kind="stable")
    both = np.sort(np.stack((group[a], group[b]), axis=1)[order], axis=1)
    first = np.sort(np.unique(both, axis=0, return_index=True)[1])
    for i, j in zip(a[order[first]], b[order[first]], strict=True):
        if group[i] != group[j]:
            yield i, j
            group[group == group[j]] = group[i]


def _tile_pairs(open_tiles: DataFrame, features: DataFrame, percent: int, attempt: int | None = None) -> DataFrame:
    """Pairs of different groups that share a tile and whose bitmaps allow the similarity.

    With the number of an ``attempt``, each task names only as many as can join its groups.

    Tiles are compared inside tasks, so only possible pairs leave them. Tiles
    with the same smallest member (by hash) mostly hold the same sets, so they go
    to one task, which reads each set's bitmap once and names a pair once. Their
    share of a task is limited, and a large tile is cut into chunks, of which
    each two meet in a task.
    """

    def compare(rows: pa.Table) -> pa.Table:
        size, rep, group = (rows.column(c).to_numpy() for c in ("size", "rep", "group"))
        bits = rows.column("bits").to_pylist()
        shared = rows.column("tiles").combine_chunks()
        row = np.repeat(np.arange(rows.num_rows), np.diff(shared.offsets.to_numpy()))
        key = np.stack([shared.flatten().field(c).to_numpy() for c in ("second", "first", "shingle")])
        group = group.copy()
        order = np.lexsort((row, size[row], *key))
        cuts = np.flatnonzero((np.diff(key[:, order], axis=1) != 0).any(axis=0)) + 1
        found: set[tuple[int, int]] = set()
        for members in {tile.tobytes() for tile in np.split(row[order], cuts)}:
            tile = np.frombuffer(members, row.dtype)
            own = [bits[j] for j in tile]
            if attempt is None:
                for i, others, _ in _compare_tile(size[tile], group[tile], own, percent):
                    found.update((int(rep[tile[i]]), int(x)) for x in rep[tile[others]])
            else:
                found.update((int(rep[i]), int(rep[j])) for i, j in _joining(tile, size, group, own, percent, attempt))
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    tiles = stored(
        open_tiles.groupBy("shingle").agg(
            F.ceil(F.count("*") / TILE).cast("int").alias("chunks"),
            (F.count("*") * F.ceil(F.count("*") / TILE)).alias("rows"),
            F.min(F.xxhash64("rep")).alias("home"),
        ),
        "tile-sizes",
    )
    tasks = max(1, (tiles.agg(F.sum("rows")).first()[0] or 0) // TASK_ROWS)
    homes = tiles.groupBy("home").agg(F.ceil(F.sum("rows") / TASK_ROWS).alias("parts"))
    split = tiles.join(homes, "home").select("shingle", "chunks", "home", F.pmod(F.xxhash64("shingle"), "parts").alias("part"))
    chunk = F.pmod(F.xxhash64("rep"), F.col("chunks")).cast("int")
    placed = (
        open_tiles.join(split, "shingle")
        .withColumn("chunk", chunk)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .withColumn("first", F.least("chunk", "other"))
        .withColumn("second", F.greatest("chunk", "other"))
        .withColumn("bucket", F.pmod(F.xxhash64("home", "part", "first", "second"), F.lit(tasks)))
        .groupBy("rep", "bucket", "size", "group")
        .agg(F.collect_list(F.struct("shingle", "first", "second")).alias("tiles"))
    )
    signed = placed.join(features.select(F.col("doc_id").alias("rep"), "bits"), "rep")
    return signed.groupBy("bucket").applyInArrow(compare, "a long, b long").distinct()


def _features_and_tiles(docs: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The features of all documents, and the tiles of different sets that share a shingle of their prefixes."""
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, width))
    features = stored(_features(docs, width, percent, counts), "shingle-features")
    distinct = (
        features.where(_NAMED)
        .groupBy("d1", "d2", "n_shingles")
        .agg(F.min("doc_id").alias("rep"), F.first("prefix").alias("prefix"))
    )
    tiles = (
        distinct.select(F.explode("prefix").alias("shingle"), "rep", F.col("n_shingles").alias("size"))
        .withColumn("members", F.count("*").over(Window.partitionBy("shingle")))
        .where("members > 1")
        .drop("members")
    )
    return features, stored(tiles, "shingle-tiles")


def similar_sets(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Every pair of different shingle sets with a Jaccard similarity of ``percent`` or more.

    Takes the same ``docs`` as ``near_duplicates``, which compares only as many
    pairs as its groups need. Returns ``a`` and ``b`` with ``a < b``, each pair
    once; a set goes by its ``representative``. The result grows with the square
    of a group's different sets.
    """
    features, tiles = _features_and_tiles(docs, width, percent)
    possible = stored(_tile_pairs(tiles.withColumn("group", F.col("rep")), features, percent), "possible-links")
    found = _similar(possible, docs, width, percent)
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    A-Z count as a-z, words are split at ASCII white space, and a text with
    fewer than ``width`` words is one shingle. Returns one row per input row:
    ``doc_id``, ``n_shingles`` (set size), ``representative`` (smallest
    doc_id with an equal set) and ``component_id`` (smallest doc_id reachable
    by links, itself included). A null, empty or blank text has size 0 and no
    links; a null doc_id takes no part and has a null component. Rows that
    share a doc_id count as one document with the links of each.
    """
    features, tiles = _features_and_tiles(docs, width, percent)
    same = ["d1", "d2", "n_shingles"]
    classes = features.where(_NAMED).groupBy(*same).agg(F.min("doc_id").alias("rep"))

    by_shingle = Window.partitionBy("shingle")
    open_tiles, groups = tiles.withColumn("group", F.col("rep")), None
    for number in range(STAR_ROUNDS):
        # Another leader each time, so a set that isn't like one of them meets others of its group.
        leader = F.min(F.struct(F.xxhash64("rep", F.lit(number)).alias("chance"), "rep", "group")).over(by_shingle)
        star = (
            open_tiles.withColumn("leader", leader)
            .where("leader.group != group")
            .groupBy(F.col("rep").alias("a"), F.col("leader.rep").alias("b"))
            .count()
            .groupBy("a")
            .agg(F.max_by("b", F.struct("count", -F.col("b"))).alias("b"))
        )
        found = _similar(stored(_possible(star, features, percent), "possible-links"), docs, width, percent)
        groups = components(found if groups is None else found.union(groups))
        open_tiles = stored(_open_tiles(tiles, groups), "open-tiles")
    # Last, without the number of an attempt, all pairs that are left.
    for attempt in (*range(JOIN_ROUNDS), None):
        possible = stored(_tile_pairs(open_tiles, features, percent, attempt), "possible-links")
        if possible.isEmpty():
            break
        groups = components(_similar(possible, docs, width, percent).union(groups))
        if attempt is not None:
            open_tiles = stored(_open_tiles(tiles, groups), "open-tiles")
    final = groups.withColumnRenamed("vertex", "rep")
    members = classes.join(final, "rep", "left").select(*same, "rep", F.coalesce("component", "rep").alias("component"))
    return features.select("doc_id", *same).join(members, same, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("rep", "doc_id")).alias("representative"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )
