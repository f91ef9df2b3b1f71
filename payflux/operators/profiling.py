"""Data-profiling reports over ledger rows and reconciliation events."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payflux.functions.columns import latency_micros
from payflux.functions.numeric import round_ratio, unscaled
from payflux.operators.dimensions import side_by_side
from payflux.operators.ledger_reports import reconciliation_events
from payflux.operators.quantiles import frequencies, percentiles_of

_D0 = "decimal(38,0)"


def volume_by_weekday(ledger: DataFrame) -> DataFrame:
    """Rows per UTC day of week: ``dow`` 0 (Sunday) to 6, three-letter name."""
    return (ledger.groupBy((F.dayofweek("created_at") - 1).alias("dow"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("dow").cast("int").alias("dow"),
                    F.element_at(F.array(*[F.lit(d) for d in
                                           ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")]),
                                 F.col("dow") + 1).alias("weekday"),
                    "n").orderBy("dow"))


def volume_by_hour(ledger: DataFrame) -> DataFrame:
    """Rows per UTC hour of day."""
    return (ledger.groupBy(F.hour("created_at").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n")).orderBy("hour"))


def amount_stats(ledger: DataFrame) -> DataFrame:
    """Count, min, exact median, mean, exact p95 and max of ``amount``."""
    seen = frequencies(ledger.select(unscaled(F.col("amount")).alias("_cents")), "_cents")
    base = seen.agg(F.coalesce(F.sum("_c"), F.lit(0)).alias("n"), F.min("_v").alias("_min"),
                    F.max("_v").alias("_max"), F.sum(F.col("_v") * F.col("_c")).alias("_sum"))
    out = side_by_side(base, percentiles_of(seen, [], [0.5, 0.95], ["_median", "_p95"]))

    def money(c, digits=0):
        exact = round_ratio(unscaled(F.col(c), digits), F.lit(10 ** (digits + 2)), 2, "half_up")
        return exact.cast("decimal(18,2)")

    return out.select(
        "n", money("_min").alias("min_amount"), money("_median", 6).alias("median"),
        round_ratio(F.col("_sum"), F.col("n").cast(_D0) * 100, 2, "half_up")
        .cast("decimal(22,2)").alias("avg_amount"),
        money("_p95", 6).alias("p95"), money("_max").alias("max_amount"))


def latency_by_type(ledger: DataFrame) -> DataFrame:
    """Per rail: rows with ``settled_at`` and their mean latency (1 dp)."""
    lat = F.when(F.col("settled_at").isNotNull(), latency_micros())
    agg = ledger.groupBy("type").agg(F.count("settled_at").alias("settled"),
                                     F.sum(lat.cast("decimal(20,0)")).alias("_sum"))
    return agg.select(
        "type", "settled",
        round_ratio(F.col("_sum"), F.col("settled").cast(_D0) * 10 ** 6, 1, "half_up")
        .cast("decimal(20,1)").alias("avg_latency_s")
    ).orderBy(F.col("avg_latency_s").asc_nulls_last(), "type")


def reconciliation_summary(recon: DataFrame) -> DataFrame:
    """Per event type: events, divergent events (> 0.01) and net difference."""
    ev = reconciliation_events(recon)
    return (ev.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.abs("difference") > F.lit(Decimal("0.01"))).alias("divergent"),
        F.sum("difference").cast("decimal(28,2)").alias("sum_difference"))
        .orderBy(F.col("n").desc(), "event_type"))


def share_of_total(ledger: DataFrame, by: str) -> DataFrame:
    """Count and percentage share of all rows per value of ``by``.

    The grand total is a window over the already aggregated rows (one row
    per value), so the only wide step is the partial-then-final count.
    """
    agg = ledger.groupBy(by).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return (agg.withColumn("_all", total)
            .select(by, "n", round_ratio(F.col("n") * 100, F.col("_all"), 2, "half_up")
                    .cast("decimal(5,2)").alias("pct"))
            .orderBy(F.col("n").desc(), by))
