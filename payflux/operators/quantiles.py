"""Exact continuous percentiles without gathering a group in one place.

``percentile()`` keeps every distinct value of a group in one aggregation
buffer, so a hot group (one institution can hold a large share of all rows)
or a global percentile would land in a single task. This operator selects
the ranks it needs in two bounded passes instead:

1. collapse rows to ``(group, value, frequency)`` with a partial aggregate;
2. put values into buckets on a logarithmic scale and count per bucket; the
   running counts locate the bucket that holds each wanted rank. A bucket
   spans a fixed share of its values' magnitude, so one extreme value does
   not widen those where most values lie;
3. rank values only inside the located buckets and read the two neighbours
   of each position ``p * (n - 1)``; interpolate exactly in decimal.

The result equals the textbook definition (linear interpolation between
the values at 0-based ranks ``floor(p*(n-1))`` and the next one).
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payflux.operators.dimensions import broadcast_if_small

_D0 = "decimal(38,0)"
#: Buckets between a value and its double.
BUCKETS_PER_DOUBLING = 4096


def frequencies(df: DataFrame, value: str, groups: Sequence[str] = ()) -> DataFrame:
    """``groups``, each distinct ``value`` as ``_v`` (NULL included) and its rows ``_c``.

    Checkpointed in the session's shared folder: counts, sums, extremes and
    percentiles can all be taken from it without reading ``df`` again.
    """
    return (df.groupBy(*groups, F.col(value).cast(_D0).alias("_v"))
            .agg(F.count(F.lit(1)).alias("_c")).checkpoint(eager=True))


def exact_percentiles(df: DataFrame, value: str, groups: Sequence[str],
                      probs: Sequence[float], names: Sequence[str], scale: int = 6) -> DataFrame:
    """Per group, exact interpolated percentiles of an integral ``value``.

    ``value`` must be integral (long or decimal with scale 0); callers
    scale decimals and times to integers first. Returns ``groups`` plus one
    ``decimal(38, scale)`` column per name in ``names``; groups whose values
    are all NULL are absent.
    """
    return percentiles_of(frequencies(df, value, groups), groups, probs, names, scale)


def log_bucket(value: Column) -> Column:
    """Bucket of an integer: values within about 0.02 % of each other share one."""
    size = F.floor(F.log2(F.abs(value).cast("double") + 1) * BUCKETS_PER_DOUBLING)
    return F.when(value < 0, -size - 1).otherwise(size).cast("long")


def percentiles_of(vals: DataFrame, groups: Sequence[str], probs: Sequence[float],
                   names: Sequence[str], scale: int = 6) -> DataFrame:
    """:func:`exact_percentiles` from a table made by :func:`frequencies`."""
    g = list(groups)
    vals = vals.where(F.col("_v").isNotNull())
    if not g:
        # One global group: a constant key keeps every step an equi-join.
        vals = vals.withColumn("_all", F.lit(0))
        g = ["_all"]
    keys = [F.col(c) for c in g]
    # One size check on the per-group table; everything derived from it
    # below has at most 2 * len(probs) rows per group, so the same bound holds.
    stats = vals.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    small = broadcast_if_small(stats) is not stats

    def dim(frame):
        return F.broadcast(frame) if small else frame

    with_b = vals.withColumn("_b", log_bucket(F.col("_v")))

    # Pass 2: running counts over buckets, whose number per group is bounded.
    per_bucket = with_b.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"))
    wb = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    per_bucket = (per_bucket.withColumn("_bhi", F.sum("_bc").over(wb))
                  .withColumn("_blo", F.col("_bhi") - F.col("_bc")))

    # Wanted ranks: floor(p*(n-1)) and the next one, per group and p.
    targets = stats.select(*keys, "_n").withColumn(
        "_p", F.explode(F.array(*[F.struct(F.lit(i).alias("i"),
                                           F.lit(Decimal(str(p))).cast("decimal(10,8)").alias("p"))
                                  for i, p in enumerate(probs)])))
    pos = (F.col("_p.p") * (F.col("_n") - 1).cast(_D0))
    targets = (targets.withColumn("_pi", F.col("_p.i"))
               .withColumn("_pos", pos)
               .withColumn("_k", F.floor(F.col("_pos")).cast("long"))
               .withColumn("_frac", F.col("_pos") - F.col("_k"))
               .withColumn("_side", F.explode(F.array(F.lit(0), F.lit(1))))
               .withColumn("_rank", F.least(F.col("_k") + F.col("_side"), F.col("_n") - 1))
               .drop("_p"))
    targets_b = dim(targets)

    # Right-hand sides carry their group keys under other names, so every
    # join condition names its columns unambiguously.
    tk = {c: f"_tk{i}" for i, c in enumerate(g)}
    targets_r = targets_b.select(*[F.col(c).alias(tk[c]) for c in g], "_pi", "_side",
                                 "_frac", "_rank")
    cond = [F.col(c).eqNullSafe(F.col(tk[c])) for c in g]
    cond += [F.col("_blo") <= F.col("_rank"), F.col("_rank") < F.col("_bhi")]
    located = per_bucket.join(targets_r, cond, "inner").select(
        *[F.col(tk[c]) for c in g], "_pi", "_side", "_frac", F.col("_b").alias("_lb"),
        (F.col("_rank") - F.col("_blo")).alias("_r"))
    located_b = dim(located)

    # Pass 3: rank values inside the located buckets only.
    needed = located_b.select(*[F.col(tk[c]).alias(c) for c in g],
                              F.col("_lb").alias("_b")).distinct()
    inside = with_b.join(dim(needed), [*g, "_b"], "left_semi")
    wv = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    inside = (inside.withColumn("_vhi", F.sum("_c").over(wv))
              .withColumn("_vlo", F.col("_vhi") - F.col("_c")))
    cond2 = [F.col(c).eqNullSafe(F.col(tk[c])) for c in g] + [F.col("_b") == F.col("_lb")]
    cond2 += [F.col("_vlo") <= F.col("_r"), F.col("_r") < F.col("_vhi")]
    picked = inside.join(located_b, cond2, "inner").select(
        *[F.col(c) for c in g], "_pi", "_side", "_frac", "_v")

    # One aggregation assembles every percentile of a group: the two
    # neighbouring values and the fraction between them, per probability.
    parts = []
    for i, _ in enumerate(probs):
        this = F.col("_pi") == i
        parts += [F.max(F.when(this & (F.col("_side") == 0), F.col("_v"))).alias(f"_lo{i}"),
                  F.max(F.when(this & (F.col("_side") == 1), F.col("_v"))).alias(f"_hi{i}"),
                  F.max(F.when(this, F.col("_frac"))).alias(f"_f{i}")]
    res = picked.groupBy(*keys).agg(*parts)
    out = res.select(*keys, *[
        (F.col(f"_lo{i}") + F.col(f"_f{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}")))
        .cast(f"decimal(38,{scale})").alias(name) for i, name in enumerate(names)])
    if "_all" in g:
        out = out.drop("_all")
    return out
