"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

The ring has ``RING`` cells. Each shard stands on it ``nodes`` times, and a row belongs to the next shard
clockwise from the hash of its key. No shard takes more than its even part of all rows: what a full shard
can't hold goes on clockwise to the next one with room. Row counts therefore differ by one at most, and most
rows stay where they are when a shard is added.

Only the number of rows per cell (``RING`` numbers, whatever the table's size) reaches the driver, which
plans the overflow. Rows are then numbered inside their cell and read their shard and slot off the plan.
Rows with a null key share one cell. Repeated rows are placed one by one. Column names ``shard`` and ``slot``
are overwritten.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RING = 1 << 14


def ring_nodes(shards: int, nodes: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise."""
    at = lambda shard, node: int.from_bytes(hashlib.md5(f"{shard}/{node}".encode()).digest()[:4], "big") % RING
    return sorted((at(shard, node), shard) for shard in range(shards) for node in range(nodes))


def plan_overflow(rows: dict[int, int], shards: int, nodes: int) -> list[tuple[int, int, int, int, int]]:
    """(cell, first row, end row, shard, first slot) for the rows of every cell."""
    total = sum(rows.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    ring = ring_nodes(shards, nodes)
    cells = [cell for cell, _ in ring]
    plan, over = [], []

    def place(cell: int, start: int, end: int, shard: int) -> int:
        n = min(end - start, room[shard] - used[shard])
        if n:
            plan.append((cell, start, start + n, shard, used[shard]))
            used[shard] += n
        return start + n

    for cell in sorted(rows):
        node = bisect_left(cells, cell) % len(ring)
        start = place(cell, 0, rows[cell], ring[node][1])
        if start < rows[cell]:
            over.append((cell, start, node))
    for cell, start, node in over:
        while start < rows[cell]:
            node = (node + 1) % len(ring)
            start = place(cell, start, rows[cell], ring[node][1])
    return plan


def assign_shards(rows: DataFrame, key: str, shards: int = 40, nodes: int = 64) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the gapless place in the shard."""
    spark = rows.sparkSession
    place = F.xxhash64(key)
    rows = rows.drop("shard", "slot")
    celled = rows.withColumns({"_place": place, "_cell": F.pmod(place, F.lit(RING)).cast("int")})
    counts = {r["_cell"]: r["n"] for r in celled.groupBy("_cell").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = spark.createDataFrame(plan_overflow(counts, shards, nodes) if counts else [],
                                 "_cell int, _from long, _to long, shard int, _slot long")
    ties = [c for c, kind in rows.dtypes if not kind.startswith(("map", "variant"))]
    local = F.row_number().over(Window.partitionBy("_cell").orderBy("_place", *ties)) - 1
    return (celled.withColumn("_row", local).join(plan, "_cell")
            .where("_row >= _from AND _row < _to")
            .select(*rows.columns, "shard", (F.col("_slot") + F.col("_row") - F.col("_from")).alias("slot")))
