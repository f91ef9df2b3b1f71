"""Exact quantiles over any span of days, from mergeable daily states.

The state of a day, institution and rail is the set of its different amounts
with their frequencies; states merge by adding frequencies. A quantile is
found by its rank: amounts fall into size classes, whose counts tell the class
that holds the rank, and only the amounts of that class are read.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payflux.functions.numeric import unscaled

GROUP = ("source_institution", "type")
#: Size classes between an amount and its double. A class holds few enough
#: different amounts (at most 4.5 % of its largest one, in cents) for one task.
CLASSES_PER_DOUBLING = 16


def amount_states(current: DataFrame) -> DataFrame:
    """One row per day, institution, rail and amount in cents: its frequency and size class."""
    cents = unscaled(F.col("amount")).cast("long")
    size = F.floor(F.log2(F.greatest(F.col("cents"), F.lit(1)).cast("double")) * CLASSES_PER_DOUBLING)
    return current.groupBy(F.to_date("created_at").alias("day"), *GROUP, cents.alias("cents")) \
        .agg(F.count(F.lit(1)).alias("times")).withColumn("size", size.cast("int"))


def rolling_percentile(states: DataFrame, length: int = 30, p: float = 0.95) -> DataFrame:
    """Count, total and exact ``p`` quantile of the amounts of the ``length`` days up to each day.

    One row per institution, rail and calendar day from the first to the last
    day of ``states`` whose period holds a payment.
    """
    first, last = states.agg(F.min("day"), F.max("day")).first()
    end = F.lit(last or dt.date(1970, 1, 1))

    def covering(rows: DataFrame) -> DataFrame:
        """Each row once for every period that its day lies in."""
        until = F.least(F.date_add("day", length - 1), end)
        return rows.withColumn("period", F.explode(F.sequence(F.col("day"), until)))

    key = ["period", *GROUP]
    classes = states.groupBy("day", *GROUP, "size").agg(
        F.sum("times").alias("times"), F.sum(F.col("times") * F.col("cents").cast("decimal(28,0)")).alias("cents"))
    classes = covering(classes).groupBy(*key, "size").agg(F.sum("times").alias("times"), F.sum("cents").alias("cents"))
    whole = Window.partitionBy(*key)
    up_to = whole.orderBy("size").rowsBetween(Window.unboundedPreceding, 0)
    classes = classes.withColumns({
        "tx_count": F.sum("times").over(whole), "total": F.sum("cents").over(whole),
        "before": F.sum("times").over(up_to) - F.col("times")})
    at = F.lit(Decimal(str(p))) * (F.col("tx_count") - 1).cast("decimal(20,0)")
    lower = F.floor(at).cast("long")
    ranks = F.array_distinct(F.array(lower, F.least(lower + 1, F.col("tx_count") - 1)))
    within = F.filter(ranks, lambda r: (r >= F.col("before")) & (r < F.col("before") + F.col("times")))
    wanted = classes.withColumns({"ranks": within, "share": (at - lower).cast("double"), "lower": lower}) \
        .filter(F.size("ranks") > 0).select(*key, "size", "tx_count", "total", "before", "ranks", "share", "lower")

    # Only amounts of the classes found are read again, from the days of each period.
    days = F.sequence(F.greatest(F.date_sub("period", length - 1), F.lit(first or dt.date(1970, 1, 1))), F.col("period"))
    amounts = wanted.select(*key, "size", F.explode(days).alias("day")) \
        .join(states, ["day", *GROUP, "size"]).groupBy(*key, "size", "cents").agg(F.sum("times").alias("times"))
    inside = Window.partitionBy(*key, "size").orderBy("cents").rowsBetween(Window.unboundedPreceding, 0)
    amounts = amounts.withColumn("until", F.sum("times").over(inside)).join(wanted, [*key, "size"])
    start = F.col("before") + F.col("until") - F.col("times")
    found = amounts.withColumn("hit", F.filter("ranks", lambda r: (r >= start) & (r < start + F.col("times")))) \
        .filter(F.size("hit") > 0)
    # An amount that holds both ranks, or the last one, is its own neighbour.
    low = F.min("cents").cast("double")
    high = F.max("cents").cast("double")
    return found.groupBy(*key).agg(
        F.first("tx_count").alias("tx_count"),
        (F.first("total") / 100).cast("decimal(28,2)").alias("total_amount"),
        ((low + F.first("share") * (high - low)) / 100).alias("p95_amount")).withColumnRenamed("period", "day")
