"""Placing rows on shards by descending a weighted hash tree.

The tree has regions, racks and shards. At each level a row draws a number
for every branch from a hash of its id and the branch's name, scaled by the
branch's weight, and follows the lowest. A branch whose weight does not
change keeps its draws, so rows move only into or out of the subtrees whose
weights do.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflux.llm.staging import with_total_before


@dataclass(frozen=True)
class Node:
    """A branch of the tree; a leaf has a ``shard`` and a weight of its own."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def balanced_tree(shards: int, per_rack: int = 2, racks: int = 2) -> Node:
    """A tree of equal shards, numbered from 0 and filled region by region.

    Where all regions are full, one more shard opens a region of its own and
    takes rows only into itself.
    """
    def level(name: str, numbers: list[int], widths: list[int]) -> Node:
        if not widths:
            return Node(name, shard=numbers[0])
        step = widths[0]
        parts = [numbers[i:i + step] for i in range(0, len(numbers), step)]
        return Node(name, tuple(level(f"{name}/{i}", p, widths[1:]) for i, p in enumerate(parts)))

    return level("", list(range(shards)), [per_rack * racks, per_rack, 1])


def shard_of(key: Column, tree: Node) -> Column:
    """Shard that ``key`` reaches; all null keys reach the same one."""
    if not tree.children:
        return F.lit(tree.shard)

    def draw(node: Node) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(node.name), key), 11)
        return -F.log((bits + 0.5) / float(1 << 53)) / node.weight

    if len(tree.children) == 1:
        return shard_of(key, tree.children[0])
    chosen = F.array_min(F.array(*[F.struct(draw(c).alias("draw"), F.lit(i).alias("branch"))
                                   for i, c in enumerate(tree.children)]))["branch"]
    out = None
    for i, child in enumerate(tree.children):
        below = shard_of(key, child)
        out = F.when(chosen == i, below) if out is None else out.when(chosen == i, below)
    return out


def placed(rows: DataFrame, key: str, tree: Node, buckets: int = 1024) -> DataFrame:
    """``rows`` with their ``shard`` and ``slot``, gapless from 0 in each shard.

    Slots follow hash buckets of the key, then the key, so that no shard is
    numbered in a single task. Repeated rows get slots of their own; columns
    ``shard`` and ``slot`` of ``rows`` are replaced.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    out = rows.select(*kept, shard_of(F.col(key), tree).alias("shard"))
    return with_total_before(out, ["shard"], F.pmod(F.xxhash64(F.lit("slot"), key), F.lit(buckets)),
                             [key], F.lit(1).cast("long"), "slot")
