"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payflux.llm.staging import staged


def _nearest(links: DataFrame) -> DataFrame:
    """Least neighbour of each node ``u``, or the node itself if it is less."""
    return links.groupBy(F.col("u").alias("node")) \
        .agg(F.least(F.min("v"), F.first("u")).alias("least"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (u, v); the root is the least node.

    Alternates two steps until nothing changes: each node passes its larger
    neighbours to its least one, then all smaller ones. Links then form stars
    around the roots. A node with very many links is only ever aggregated and
    joined, never collected. Links of a node to itself keep it in the result.
    """
    nodes = links.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    now = staged(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                 .filter("u != v").distinct(), "links")
    before = None
    while True:
        state = tuple(now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % (1 << 40))).first())
        if state == before or state[0] == 0:
            break
        before = state
        both = now.union(now.select("v", "u"))
        large = both.join(_nearest(both), F.col("u") == F.col("node")).filter("v > u") \
            .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        least = _nearest(large)
        small = large.join(least, F.col("u") == F.col("node")) \
            .select(F.explode(F.array(F.col("u"), F.col("v"))).alias("u"), F.col("least").alias("v")) \
            .filter("u != v").distinct()
        now = staged(small, "links")
    return nodes.join(now, F.col("node") == F.col("u"), "left") \
        .select("node", F.coalesce("v", "node").alias("root"))
