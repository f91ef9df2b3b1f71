"""Lookups against small dimension tables.

A dimension is broadcast only after its size is checked; above the bound
the join is left to the planner (sort-merge, or a runtime broadcast chosen
by adaptive execution from real sizes).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) that is hinted for broadcast. Institution-level
# tables hold tens to thousands of rows.
MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The check counts at most ``max_rows + 1`` rows.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def enrich(df: DataFrame, dim: DataFrame, key: str, dim_key: str,
           attrs: Mapping[str, str], check_size: bool = True) -> DataFrame:
    """Left-join ``attrs`` (dim column -> output name) of a key-unique dimension.

    Never drops or repeats a row of ``df``: the dimension's key is unique,
    and an unknown key yields NULL attributes.
    """
    side = dim.select(F.col(dim_key).alias("_dim_key"),
                      *[F.col(c).alias(name) for c, name in attrs.items()])
    if check_size:
        side = broadcast_if_small(side)
    out = df.join(side, df[key] == side["_dim_key"], "left")
    return out.drop("_dim_key")


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Combine one-row summaries into one row, without a join.

    Each frame holds a single row of distinct columns; they are stacked
    (missing columns NULL) and folded with one global aggregate.
    """
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    cols = list(dict.fromkeys(c for f in frames for c in f.columns))
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])
