"""Connected components of a link table, by alternating star steps on joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutely.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Label each linked vertex with the smallest vertex it can reach.

    ``links`` has columns ``a`` and ``b`` (long; order and repeats don't
    matter). Returns ``(vertex, component)`` for every vertex of a link. Each
    round points all larger neighbours of a vertex, then all smaller ones, to
    the smallest; the link count never grows and the rounds are logarithmic in
    practice. Only a count reaches the Spark driver.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(), "links"
    )
    while not _settled(edges):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = _star(both, larger=True)
        edges = stored(_star(edges, larger=False), "links")
    return edges.select(F.col("u").alias("vertex"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct()
    )


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or else the smaller) neighbours of each ``u`` to its smallest one."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    linked = edges.join(least, "u")
    if larger:
        found = linked.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        found = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", "m"))
    return found.where("u > v").distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every vertex links to one smaller vertex at most, and that one to none."""
    ends = edges.select("u", F.lit(1).alias("down"), F.lit(0).alias("up")).union(edges.select("v", F.lit(0), F.lit(1)))
    between = ends.groupBy("u").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where("down + up > 1 AND down > 0")
    return between.count() == 0
