"""Move documents between shards so that sizes fit new capacities, moving the fewest bytes.

Each old shard is cut into blocks by a hash of document id and text, so blocks
are small and of like size even where one source or one repeated text fills a
shard, or many documents have no id. A minimum-cost flow from old shard sizes to new capacities says how many
bytes must move between which shards; whole blocks are then chosen to carry it.
Only the shards that gain or lose a block are written anew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutely.llm.storage import stored

#: Blocks of an old shard, at least; a larger corpus has more, of about so many rows, as a task sorts whole blocks.
BLOCKS_PER_SHARD = 1024
ROWS_PER_BLOCK = 1 << 15
# Columns that exist only while shards are filled.
_BLOCK, _FIRST_SLOT = "_resharding_block", "_resharding_first_slot"


def text_bytes(text: Column) -> Column:
    """Stored size of a text: its UTF-8 bytes (none for null) and one for its end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def min_cost_flow(supply: Sequence[int], capacity: Sequence[int], cost: Sequence[Sequence[int]]) -> list[list[int]]:
    """Send all of ``supply`` to ``capacity`` (at least as much in total) at the lowest total cost.

    Returns the amount sent from each old shard to each new one. Each step
    sends as much as fits along the cheapest path that is left, which may take
    back what an earlier step sent.
    """
    n, m = len(supply), len(capacity)
    flow = [[0] * m for _ in range(n)]
    left, room = list(supply), list(capacity)
    while any(left):
        # Bellman-Ford: old shards are 0..n-1, new shards n..n+m-1.
        far: list[float] = [0 if x else float("inf") for x in left] + [float("inf")] * m
        via = [-1] * (n + m)
        changed = True
        while changed:
            changed = False
            for i in range(n):
                for j in range(m):
                    if far[i] + cost[i][j] < far[n + j]:
                        far[n + j], via[n + j], changed = far[i] + cost[i][j], i, True
                    if flow[i][j] and far[n + j] - cost[i][j] < far[i]:
                        far[i], via[i], changed = far[n + j] - cost[i][j], n + j, True
        end = min((j for j in range(m) if room[j]), key=lambda j: far[n + j], default=None)
        if end is None:
            raise ValueError("the new capacities hold less than the old shards")
        path, node = [n + end], via[n + end]
        while node >= 0:
            path.append(node)
            node = via[node]
        path.reverse()
        steps = list(zip(path, path[1:], strict=False))
        amount = min([left[path[0]], room[end], *(flow[b][a - n] for a, b in steps if a >= n)])
        for a, b in steps:
            if a < n:
                flow[a][b - n] += amount
            else:
                flow[b][a - n] -= amount
        left[path[0]] -= amount
        room[end] -= amount
    return flow


def assign_blocks(sizes: dict[tuple[int, int], int], old: int, new: int) -> dict[tuple[int, int], int]:
    """The new shard of each block ``(old shard, block)``, given block sizes, for shards of equal size."""
    supply = [0] * old
    for (shard, _), size in sizes.items():
        supply[shard] += size
    total = sum(supply)
    capacity = [total // new + (j < total % new) for j in range(new)]
    cost = [[int(i != j) for j in range(new)] for i in range(old)]
    flow = min_cost_flow(supply, capacity, cost)
    place, debt = {}, [0] * new
    for i in range(old):
        # Largest blocks first, each to the shard that is owed most, so small blocks even out the rest.
        owed = {j: flow[i][j] + debt[j] for j in range(new) if flow[i][j]}
        for size, key in sorted(((s, k) for k, s in sizes.items() if k[0] == i), reverse=True):
            j = max(owed, key=lambda j: (owed[j], j == i, -j))
            place[key] = j
            owed[j] -= size
        for j, rest in owed.items():
            debt[j] = rest
    return place


def reshard(docs: DataFrame, old_shard: Column, old: int, new: int, blocks: int | None = None) -> DataFrame:
    """Spread ``docs`` over ``new`` shards of nearly equal bytes and write the shards that change.

    ``docs`` needs ``doc_id`` and ``text``; ``old_shard`` gives each row's
    present shard, 0 to ``old`` - 1. Each is cut into ``blocks`` blocks, by
    default as many as the number of rows asks for; the Spark driver gets one
    size for each block, about 30 for a million rows. Returns the columns of ``docs`` with ``size`` (UTF-8 bytes
    plus 1), ``old_shard``, ``shard`` and ``slot`` (the row's place in its
    shard, from 0 without gaps), read from the written files for changed shards. Columns of
    ``docs`` with these names are replaced. Repeated rows, and rows without an id or
    a text, are placed each; no documents give no rows. Shards stay within about one block
    of each other; a single document larger than a share cannot be split.
    """
    spark = docs.sparkSession
    if blocks is None:
        blocks = max(BLOCKS_PER_SHARD, docs.count() // (old * ROWS_PER_BLOCK))
    cut = docs.withColumns(
        {
            "size": text_bytes(F.col("text")),
            "old_shard": old_shard.cast("int"),
            _BLOCK: F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"),
        }
    )
    rows = cut.groupBy("old_shard", _BLOCK).agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    place = assign_blocks({(r["old_shard"], r[_BLOCK]): r["size"] for r in rows}, old, new)
    filled = [0] * new
    moves = []
    for r in sorted(rows, key=lambda r: (r["old_shard"], r[_BLOCK])):
        shard = place[r["old_shard"], r[_BLOCK]]
        moves.append((r["old_shard"], r[_BLOCK], shard, filled[shard]))
        filled[shard] += r["n"]
    changed = {s for i, _, j, _ in moves if i != j for s in (i, j)}
    plan = spark.createDataFrame(moves, f"old_shard int, {_BLOCK} int, shard int, {_FIRST_SLOT} long")
    order = Window.partitionBy("old_shard", _BLOCK).orderBy("doc_id", F.xxhash64("text"))
    placed = (
        cut.drop("shard", "slot")
        .join(F.broadcast(plan), ["old_shard", _BLOCK])
        .withColumn("slot", F.col(_FIRST_SLOT) + F.row_number().over(order) - 1)
        .drop(_BLOCK, _FIRST_SLOT)
    )
    written = stored(placed.where(F.col("shard").isin(sorted(changed))), "shards", ("shard",))
    if len(changed) == new:
        return written
    return written.unionByName(placed.where(~F.col("shard").isin(sorted(changed))))
