"""Approximate nearest neighbours by inner product, with a neighbour graph built by joins.

Distinct vectors are spread over segments of bounded size. NN-descent improves
all segments' graphs at once: a join brings the neighbours of a vector, and the
vectors it is a neighbour of, together; they are compared with each other, and
each keeps the best it has met. A query then walks each segment's graph
greedily, always on from the best vectors found so far, and the segments'
answers are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutely.llm.storage import stored

#: Vectors in a segment, about; a task holds one segment and one block of queries.
SEGMENT = 16_384
QUERY_BLOCK = 1024
NEIGHBOURS = 24
#: Neighbours of each kind that meet around a vector in one round.
SAMPLE = 12
ROUNDS = 5
#: Best vectors that a search keeps and goes on from. More raise recall and cost.
BREADTH = 640
_AT_ONCE = 32
_BUCKET = 1024


def _usable(vector: Column) -> Column:
    """Whether a vector is complete, finite and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The vectors as little-endian doubles."""
    for batch in batches:
        vectors = [np.asarray(v, "<f8").tobytes() for v in batch.column("vector").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(vectors, pa.binary())], names=["node", "vector"])


def _matrix(column: pa.ChunkedArray, dtype=np.float32) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), "<f8").reshape(len(rows), -1).astype(dtype)


def _best(owner: np.ndarray, other: np.ndarray, score: np.ndarray, keep: int) -> np.ndarray:
    """Positions of the ``keep`` best distinct others of each owner, ordered by owner and score."""
    order = np.lexsort((other, owner))
    new = np.ones(len(order), bool)
    new[1:] = (owner[order][1:] != owner[order][:-1]) | (other[order][1:] != other[order][:-1])
    order = order[new]
    order = order[np.lexsort((other[order], -score[order], owner[order]))]
    owner = owner[order]
    first = np.searchsorted(owner, owner)
    return order[np.arange(len(order)) - first < keep]


_EDGES = "node long, other long, score float"


def _edges(node: np.ndarray, other: np.ndarray, score: np.ndarray) -> pa.Table:
    return pa.table({"node": node, "other": other, "score": score.astype(np.float32)})


def _random_graph(neighbours: int):
    """Links each vector of a segment to the ones that follow it in a few random orders."""

    def start(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("node")
        node, vectors = rows.column("node").to_numpy(), _matrix(rows.column("vector"))
        chance = np.random.default_rng(len(node))
        ring = [chance.permutation(len(node)) for _ in range(min(neighbours, len(node) - 1))]
        a = np.concatenate([np.zeros(0, np.int64), *ring])
        b = np.concatenate([np.zeros(0, np.int64), *[np.roll(r, 1) for r in ring]])
        return _edges(node[a], node[b], np.einsum("ij,ij->i", vectors[a], vectors[b]))

    return start


def _meet(neighbours: int):
    """Compares the vectors that meet around each centre; each takes its best few along."""

    def meet(rows: pa.Table) -> pa.Table:
        centre, other = rows.column("centre").to_numpy(), rows.column("other").to_numpy()
        vectors = _matrix(rows.column("vector"))
        order = np.argsort(centre, kind="stable")
        cuts = np.flatnonzero(np.diff(centre[order])) + 1
        found = []
        for group in np.split(order, cuts):
            if len(group) > 1:
                score = vectors[group] @ vectors[group].T
                np.fill_diagonal(score, -np.inf)
                keep = min(6, len(group) - 1)
                best = np.argpartition(-score, keep - 1, axis=1)[:, :keep]
                found.append((np.repeat(group, keep), group[best.ravel()], np.take_along_axis(score, best, 1).ravel()))
        if not found:
            return _edges(other[:0], other[:0], np.zeros(0))
        a, b, score = (np.concatenate(x) for x in zip(*found, strict=True))
        a, b = other[a], other[b]
        different = a != b
        a, b, score = a[different], b[different], score[different]
        best = _best(a, b, score, neighbours)
        return _edges(a[best], b[best], score[best])

    return meet


def _keep_best(neighbours: int):
    def keep(rows: pa.Table) -> pa.Table:
        node, other, score = (rows.column(c).to_numpy() for c in ("node", "other", "score"))
        best = _best(node, other, score, neighbours)
        return _edges(node[best], other[best], score[best])

    return keep


def build_graph(nodes: DataFrame, count: int, neighbours: int = NEIGHBOURS, rounds: int = ROUNDS) -> DataFrame:
    """Neighbour graph (``node``, ``other``, ``score``) of ``nodes`` (``node``, ``segment``, ``vector``), by NN-descent."""
    buckets = -(-count // _BUCKET)
    bucket = lambda column: F.pmod(F.xxhash64(column), F.lit(buckets)).alias("bucket")
    graph = stored(nodes.groupBy("segment").applyInArrow(_random_graph(neighbours), _EDGES), "neighbours")
    for number in range(rounds):
        chance = F.xxhash64("node", "other", F.lit(number))
        sample = lambda side: F.row_number().over(Window.partitionBy(side).orderBy(chance))
        ahead = graph.withColumn("n", sample("node")).where(F.col("n") <= SAMPLE).select(F.col("node").alias("centre"), "other")
        back = graph.withColumn("n", sample("other")).where(F.col("n") <= SAMPLE).select(F.col("other").alias("centre"), F.col("node").alias("other"))
        around = ahead.union(back).distinct().join(nodes.select(F.col("node").alias("other"), "vector"), "other")
        met = around.groupBy(bucket("centre")).applyInArrow(_meet(neighbours), _EDGES)
        graph = stored(graph.union(met).groupBy(bucket("node")).applyInArrow(_keep_best(neighbours), _EDGES), "neighbours")
    return graph


def _links(graph: np.ndarray, n: int, width: int) -> np.ndarray:
    """Neighbours of each vector in both directions, as rows padded with ``n``; links back are cut at ``width``."""
    table = np.full((n, 2 * width), n, np.int32)
    for side, (a, b) in enumerate((graph, graph[::-1])):
        order = np.argsort(a, kind="stable")
        place = np.arange(len(a)) - np.searchsorted(a[order], a[order])
        fits = place < width
        table[a[order][fits], side * width + place[fits]] = b[order][fits]
    return table


def _walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, breadth: int) -> np.ndarray:
    """Greedy search of all queries at once: positions of the best vectors found, padded with ``len(vectors)``."""
    n, q = len(vectors), len(queries)
    padded = np.vstack([vectors, np.zeros((1, vectors.shape[1]), vectors.dtype)])
    seen = np.zeros((q, n + 1), bool)
    seen[:, n] = True
    start = np.unique(np.linspace(0, n - 1, min(n, 2 * _AT_ONCE)).astype(np.int64))
    found = np.tile(start, (q, 1))
    seen[:, start] = True
    score = queries @ vectors[start].T
    fresh = np.ones(found.shape, bool)
    while fresh.any():
        at_once = min(_AT_ONCE, found.shape[1])
        order = np.argpartition(-np.where(fresh, score, -np.inf), at_once - 1, axis=1)[:, :at_once]
        chosen = np.where(np.take_along_axis(fresh, order, 1), np.take_along_axis(found, order, 1), n)
        np.put_along_axis(fresh, order, False, 1)
        near = np.vstack([links, np.full((1, links.shape[1]), n, links.dtype)])[chosen].reshape(q, -1)
        near.sort(axis=1)
        new = ~np.take_along_axis(seen, near, 1)
        new[:, 1:] &= near[:, 1:] != near[:, :-1]
        np.put_along_axis(seen, near, True, 1)
        row, column = np.nonzero(new)
        added = np.full(near.shape, -np.inf, np.float32)
        added[row, column] = np.einsum("ij,ij->i", padded[near[row, column]], queries[row])
        found = np.concatenate([found, np.where(new, near, n)], axis=1)
        score = np.concatenate([score, added], axis=1)
        fresh = np.concatenate([fresh, new], axis=1)
        if found.shape[1] > breadth:
            best = np.argpartition(-score, breadth - 1, axis=1)[:, :breadth]
            found, score, fresh = (np.take_along_axis(x, best, 1) for x in (found, score, fresh))
    return found


def _search(k: int, neighbours: int, breadth: int):
    """Searches one segment for one block of queries and gives each the ``k`` best, scored in double precision."""

    def search(segment: pa.Table, queries: pa.Table) -> pa.Table:
        nodes = segment.filter(pa.compute.is_valid(segment.column("vector"))).sort_by("node")
        ids = nodes.column("node").to_numpy()
        if not len(ids) or not queries.num_rows:
            return pa.table({"query": ids[:0], "node": ids[:0], "score": np.zeros(0)})
        exact = _matrix(nodes.column("vector"), np.float64)
        edges = segment.filter(pa.compute.is_valid(segment.column("other")))
        graph = np.searchsorted(ids, np.stack([edges.column("node").to_numpy(), edges.column("other").to_numpy()]))
        links = _links(graph, len(ids), neighbours)
        asked, wanted = queries.column("asked").to_numpy(), _matrix(queries.column("wanted"), np.float64)
        parts = []
        for begin in range(0, len(asked), 256):
            block = wanted[begin : begin + 256]
            found = _walk(exact.astype(np.float32), links, block.astype(np.float32), breadth)
            row, column = np.nonzero(found < len(ids))
            place = found[row, column]
            score = np.einsum("ij,ij->i", exact[place], block[row])
            best = _best(row, ids[place], score, k)
            parts.append((asked[begin + row[best]], ids[place[best]], score[best]))
        query, node, score = (np.concatenate(x) for x in zip(*parts, strict=True))
        return pa.table({"query": query, "node": node, "score": score})

    return search


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    neighbours: int = NEIGHBOURS,
    rounds: int = ROUNDS,
    breadth: int = BREADTH,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` (``vec_id``, ``embedding``) with the largest inner product for each query row.

    Queries are the rows where ``is_query`` holds; all other rows are their
    candidates. Equal vectors are searched once and listed by id. Vectors that
    are null or zero, or that hold null or non-finite components, take no part; all others must have one
    length. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``;
    ties go to the smaller id, and a query gets fewer rows if there are fewer
    candidates. Every vector is in the graph; the search may miss some of the
    nearest (see ``breadth``).
    """
    valid = vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks")
    )
    # Adding 0 makes negative zeros equal to positive ones.
    valid = valid.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))
    key = F.sha2(F.to_binary(F.to_json("vector"), F.lit("utf-8")), 256)
    ids = stored(valid.select("vec_id", "asks", key.alias("key")), "vector-keys")
    firsts = ids.groupBy("key").agg(F.min("vec_id").alias("node"), F.bool_or("asks").alias("asks"))
    firsts = stored(firsts, "vector-nodes")
    count = firsts.count()
    segments = max(1, -(-count // SEGMENT))
    packed = valid.select(F.col("vec_id").alias("node"), "vector").join(firsts.select("node"), "node", "left_semi")
    nodes = stored(
        packed.mapInArrow(_packed, "node long, vector binary")
        .dropDuplicates(["node"])
        .withColumn("segment", F.pmod(F.xxhash64("node"), F.lit(segments)).cast("int")),
        "vectors",
    )
    graph = build_graph(nodes, count, neighbours, rounds)

    asked = firsts.where("asks").count()
    blocks = max(1, -(-asked // QUERY_BLOCK))
    block = F.pmod(F.xxhash64("node", F.lit("block")), F.lit(blocks)).cast("int")
    queries = nodes.join(firsts.where("asks").select("node"), "node", "left_semi").select(
        F.col("node").alias("asked"), F.col("vector").alias("wanted"), block.alias("block")
    )
    queries = queries.withColumn("segment", F.explode(F.sequence(F.lit(0), F.lit(segments - 1))))
    segment = F.pmod(F.xxhash64("node"), F.lit(segments)).cast("int")
    parts = (
        nodes.select("segment", "node", "vector", F.lit(None).cast("long").alias("other"))
        .union(graph.select(segment, "node", F.lit(None).cast("binary"), "other"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    )
    found = (
        parts.groupBy("segment", "block")
        .cogroup(queries.groupBy("segment", "block"))
        # One more than asked for, as a query may find itself.
        .applyInArrow(_search(k + 1, neighbours, breadth), "query long, node long, score double")
    )
    by_query = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    found = found.withColumn("n", F.row_number().over(by_query)).where(F.col("n") <= k + 1).drop("n")

    named = ids.join(firsts.select("key", "node"), "key").select("node", "vec_id", "asks")
    listed = named.withColumn("n", F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))).where(F.col("n") <= k + 1)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.join(listed.select("node", "vec_id"), "node")
        .join(named.where("asks").select(F.col("node").alias("query"), F.col("vec_id").alias("query_id")), "query")
        .where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
