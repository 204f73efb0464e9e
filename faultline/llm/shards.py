"""Shards of near-equal size that never split a group, by best-fit-decreasing bin packing.

Groups are taken by falling size; each goes to the shard with the least room
that still holds it, found in a balanced search tree over the shards' rooms.

The packing itself sees a bounded number of units, whatever the table's size.
A group above ``1 / GRAIN`` of a fair share is a unit of its own (there are at
most ``GRAIN * shards`` of them); all smaller groups are combined by a hash of
their key into ``GRAIN * shards`` units, each far below a shard's size.
"""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.words import stored

GRAIN = 256


class RoomTree:
    """A treap of (room, shard) pairs: a search tree that random priorities keep balanced."""

    def __init__(self) -> None:
        self.root: list | None = None
        self.random = random.Random(5)

    def _split(self, node: list | None, key: tuple[int, int]) -> tuple[list | None, list | None]:
        """The keys below ``key``, and the others."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], right = self._split(node[3], key)
            return node, right
        left, node[2] = self._split(node[2], key)
        return left, node

    def _join(self, left: list | None, right: list | None) -> list | None:
        if left is None or right is None:
            return left or right
        if left[1] > right[1]:
            left[3] = self._join(left[3], right)
            return left
        right[2] = self._join(left, right[2])
        return right

    def add(self, room: int, shard: int) -> None:
        left, right = self._split(self.root, (room, shard))
        self.root = self._join(self._join(left, [(room, shard), self.random.random(), None, None]), right)

    def take(self, size: int) -> tuple[int, int] | None:
        """Removes and returns the pair with the least room that is at least ``size``."""
        left, right = self._split(self.root, (size, -1))
        if right is None:
            self.root = left
            return None
        node = right
        while node[2] is not None:
            node = node[2]
        _, right = self._split(right, (node[0][0], node[0][1] + 1))
        self.root = self._join(left, right)
        return node[0]


def best_fit_decreasing(sizes: Iterable[tuple[int, int]], capacity: int) -> tuple[dict[int, int], int]:
    """Packs (unit, size) pairs into as few shards of ``capacity`` as this order gives: the shard per unit, and their number."""
    tree, placed, n = RoomTree(), {}, 0
    for unit, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        found = tree.take(size)
        if found is None:
            found, n = (max(capacity, size), n), n + 1
        placed[unit] = found[1]
        tree.add(found[0] - size, found[1])
    return placed, n


def even_shards(sizes: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """A shard for every unit, such that the fullest shard is as small as best-fit-decreasing can make it.

    A unit above the fair share of what is left takes a shard alone. For the others the least capacity that needs
    no more than the remaining shards is found by bisection.
    """
    rest = sorted(sizes, key=lambda x: (-x[1], x[0]))
    total, alone = sum(s for _, s in rest), 0
    while alone < min(shards - 1, len(rest)) and rest[alone][1] * (shards - alone) > total:
        total -= rest[alone][1]
        alone += 1
    placed = {unit: k for k, (unit, _) in enumerate(rest[:alone])}
    rest, left = rest[alone:], shards - alone
    low, high = -(-total // left), total
    best = {unit: 0 for unit, _ in rest}
    while low <= high:
        capacity = (low + high) // 2
        found, n = best_fit_decreasing(rest, capacity)
        if n <= left:
            best, high = found, capacity - 1
        else:
            low = capacity + 1
    return placed | {unit: k + alone for unit, k in best.items()}


def shard_by_size(docs: DataFrame, key: Column, size: Column, shards: int, keep: dict[str, Column]) -> DataFrame:
    """Adds ``shard`` and ``slot`` to the columns of ``keep``, with all rows of a ``key`` in one shard.

    Shards differ in their sum of ``size`` by a fraction of a percent, unless a single group exceeds a fair share;
    such a group has its shard for itself. ``slot`` numbers a shard's rows from 0 without gaps. Keys may be null:
    null is a key like any other. Repeated rows each keep a slot of their own. An empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = stored(docs.select(*[c.alias(f"kept_{n}") for n, c in keep.items()], F.xxhash64(key).alias("group"),
                              size.cast("long").alias("size"), F.spark_partition_id().alias("part")))
    groups = stored(rows.groupBy("group").agg(F.sum("size").alias("size")))
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") * (GRAIN * shards) > F.lit(total)
    unit = F.when(large, F.col("group")).otherwise(F.pmod("group", F.lit(GRAIN * shards)))
    units = groups.groupBy(large.alias("large"), unit.alias("unit")).agg(F.sum("size").alias("size")).collect()
    shard = even_shards([(k, u["size"]) for k, u in enumerate(units)], shards)
    known = [(u["large"], u["unit"], shard[k]) for k, u in enumerate(units)]

    # Both lists hold at most GRAIN * shards short rows.
    schema = "unit long, shard int"
    alone = spark.createDataFrame([(u, s) for is_large, u, s in known if is_large], schema)
    mixed = spark.createDataFrame([(u, s) for is_large, u, s in known if not is_large], schema)
    placed = (rows.join(F.broadcast(alone.withColumnsRenamed({"unit": "group", "shard": "own"})), "group", "left")
              .withColumn("unit", F.pmod("group", F.lit(GRAIN * shards)))
              .join(F.broadcast(mixed), "unit", "left")
              .withColumn("shard", F.coalesce("own", "shard")))

    # Rows are numbered within the part of the table that they were read from, then shifted by the earlier parts.
    counts = placed.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("part", "shard").orderBy("group", *[f"kept_{n}" for n in keep])
    return (placed.withColumn("nth", F.row_number().over(within) - 1).join(starts, ["part", "shard"])
            .select(*[F.col(f"kept_{n}").alias(n) for n in keep], "shard",
                    (F.col("start") + F.col("nth")).cast("long").alias("slot")))


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shards of near-equal bytes, with equal texts together: id, size, text_crc32, shard, slot.

    ``size`` is the length of the UTF-8 text plus 8 for the id. A null text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = F.octet_length(text).cast("long") + 8
    return shard_by_size(docs, text, size, shards, {id_col: F.col(id_col), "size": size, "text_crc32": F.crc32(text)})
