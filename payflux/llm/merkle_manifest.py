"""A Merkle tree over the rows of a dataset, one subtree per group of rows.

Leaves are numbered in order within their group. Every node carries the
interval of leaf numbers that it covers: ``lo`` included, ``hi`` excluded. A
node's ancestor at a level is the one whose interval contains its own, and
both lie in the same bucket of that level, so ancestors are attached by plain
joins of bounded buckets. The siblings of a node are the children of its
parent whose intervals lie before or after its own.

The groups' roots are the leaves of one more tree, whose root stands for the
whole dataset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payflux.llm.staging import staged

#: Siblings before and after a node, as joined digests, from its level up to the root.
_PATH = "array<struct<left: string, right: string>>"


def row_digest(*values: Column) -> Column:
    """Hex SHA-256 of a row: each value as its length in bytes, ``:`` and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
        for t in texts]), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's ``digest`` and the siblings on its ``path``."""
    return F.aggregate(path, digest, lambda below, siblings: F.sha2(
        F.concat(siblings["left"], below, siblings["right"]), 256))


def siblings_digest(path: Column) -> Column:
    """Hex SHA-256 of all siblings on a ``path``, level by level."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _numbered(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Leaves with ``lo``, their number within ``tree``; ``hi``; and ``leaves``, the tree's size.

    They are sorted once over all tasks. Each task's share of a tree is then
    counted, which tells where its numbers start.
    """
    keys = ["tree", *order, "digest"]
    rows = leaves.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = staged(rows.withColumn("at", F.monotonically_increasing_id()), "leaves")
    task = F.shiftright("at", 33)
    shares = rows.groupBy(F.col("tree").alias("of"), task.alias("task")) \
        .agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("held"))
    tree = Window.partitionBy("of")
    shares = shares.select("of", "task", (F.sum("held").over(tree.orderBy("task")) - F.col("held")
                                          - F.col("first")).alias("shift"),
                           F.sum("held").over(tree).alias("leaves"))
    lo = F.col("at") + F.col("shift")
    return rows.join(shares, F.col("tree").eqNullSafe(F.col("of")) & (task == F.col("task"))) \
        .withColumns({"lo": lo, "hi": lo + 1}).drop("of", "task", "at", "shift")


def _parents(nodes: DataFrame, span: int) -> DataFrame:
    """The nodes above ``nodes``; each covers up to ``span`` leaves."""
    children = F.sort_array(F.collect_list(F.struct("lo", "hi", "digest")))
    runs = nodes.groupBy("tree", "leaves", F.expr(f"lo div {span}").alias("run")) \
        .agg(children.alias("children"))
    return runs.select("tree", "leaves", F.col("children")[0]["lo"].alias("lo"),
                       F.element_at("children", -1)["hi"].alias("hi"), "children",
                       F.sha2(F.array_join("children.digest", ""), 256).alias("digest"))


def _is_top() -> Column:
    return (F.col("lo") == 0) & (F.col("hi") == F.col("leaves"))


def _levels(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """All nodes level by level, ``leaves`` first; a tree ends where one node is left."""
    most = leaves.agg(F.max("leaves")).first()[0] or 0
    levels, span = [leaves], 1
    while span < most:
        below = levels[-1].filter(F.col("leaves") > span)
        span *= arity
        levels.append(staged(_parents(below, span), "nodes"))
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The root of every tree: ``tree`` and ``digest``."""
    tops = [nodes.filter(_is_top()).select("tree", "digest") for nodes in levels]
    out = tops[0]
    for more in tops[1:]:
        out = out.unionByName(more)
    return out


def _with_paths(levels: list[DataFrame], crowns: DataFrame, arity: int) -> DataFrame:
    """Leaves with their ``path``, from the top level down.

    ``crowns`` has the path of each tree's root (``of``, ``path``) and further
    columns, which the leaves get too.
    """
    carried = [c for c in crowns.columns if c not in ("of", "path")]
    found = None
    for level in range(len(levels) - 1, -1, -1):
        nodes, span = levels[level], arity ** (level + 1)
        top = nodes.filter(_is_top()).join(crowns, F.col("tree").eqNullSafe(F.col("of"))).drop("of")
        if found is not None:
            above = found.select(
                F.col("tree").alias("of"), F.col("lo").alias("from"), F.col("hi").alias("to"),
                F.col("children").alias("run"), F.col("path").alias("upper"), *carried)
            contained = F.col("tree").eqNullSafe(F.col("of")) \
                & (F.expr(f"lo div {span}") == F.expr(f"`from` div {span}")) \
                & (F.col("from") <= F.col("lo")) & (F.col("hi") <= F.col("to"))
            before = F.filter("run", lambda c: c["hi"] <= F.col("lo"))
            after = F.filter("run", lambda c: c["lo"] >= F.col("hi"))
            step = F.struct(F.array_join(before["digest"], "").alias("left"),
                            F.array_join(after["digest"], "").alias("right"))
            inner = nodes.filter(~_is_top()).join(above, contained) \
                .withColumn("path", F.concat(F.array(step), F.col("upper"))) \
                .drop("of", "from", "to", "run", "upper")
            top = top.unionByName(inner)
        found = top
    return found


def proved(rows: DataFrame, group: str, order: Sequence[str], digest: str,
           arity: int = 16) -> DataFrame:
    """``rows`` with their place in the tree: ``subroot``, ``root`` and ``path``.

    ``digest`` names the column with each row's digest. Within a ``group``
    (text; null is a group of its own) rows stand in the ``order`` of the
    given columns, nulls first, then of their digests. Every ``arity``
    consecutive nodes become one, until one is left; the groups' roots, in
    the order of their groups, become the leaves of the last tree. ``path``
    holds the siblings that :func:`folded` needs to compute ``root`` from a
    digest. Repeated rows are leaves of their own. No rows give no rows.
    """
    leaves = rows.select(F.col(group).cast("string").alias("tree"), F.col(digest).alias("digest"),
                         F.struct(*[F.col(c) for c in rows.columns]).alias("row"),
                         *[F.col(c).alias(f"key{i}") for i, c in enumerate(order)])
    # Written first, as sorting reads its input twice.
    leaves = _numbered(staged(leaves, "digests"), [f"key{i}" for i in range(len(order))])
    levels = _levels(staged(leaves, "leaves"), arity)
    groups = _tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    upper = _levels(staged(_numbered(groups, ["group"]), "leaves"), arity)
    crown = _tops(upper).select(F.col("tree").alias("of"), F.col("digest").alias("root"),
                                F.array().cast(_PATH).alias("path"))
    crowns = _with_paths(upper, crown, arity).select(
        F.col("group").alias("of"), F.col("digest").alias("subroot"), "root", "path")
    found = _with_paths(levels, staged(crowns, "crowns"), arity)
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    return found.select(*[F.col("row")[c].alias(c) for c in kept], "subroot", "root", "path")
