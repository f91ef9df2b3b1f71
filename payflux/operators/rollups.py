"""Time-bucketed rollups and the reports served from them.

Rollups hold additive columns only (counts, sums, maxima), so a report
over any set of buckets re-aggregates them exactly and a partial refresh
can replace whole buckets. Latency sums are carried as exact decimals of
seconds with microseconds; they are summed as decimals so billions of rows
cannot overflow a 64-bit counter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payflux.functions.columns import day_bucket, hour_bucket, latency_micros, latency_whole_seconds
from payflux.functions.numeric import micros_to_seconds, round_ratio, unscaled
from payflux.operators.dimensions import enrich
from payflux.operators.quantiles import exact_percentiles

_D0 = "decimal(38,0)"

# KLL sketch size for amount quantiles: k=1000 keeps the normalized rank
# error well under 1% (it is about 1.33% at the default k=200).
KLL_K = 1000


def volume_hourly(ledger: DataFrame) -> DataFrame:
    """Per (hour, type, status): ``tx_count`` and ``total_amount``."""
    return ledger.groupBy(hour_bucket().alias("bucket"), "type", "status").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"))


def settlement_daily(ledger: DataFrame) -> DataFrame:
    """Per (UTC day, source institution): outcome counts, volume, latency."""
    settled = F.col("status") == "settled"
    lat = F.when(settled & F.col("settled_at").isNotNull(), latency_micros())
    return ledger.groupBy(day_bucket().alias("bucket"), "source_institution").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.count_if(settled).alias("settled_count"),
        F.count_if(F.col("status") == "failed").alias("failed_count"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        micros_to_seconds(F.sum(lat.cast("decimal(20,0)"))).alias("sum_latency_s"),
        micros_to_seconds(F.max(lat)).alias("max_latency_s"))


def month_start(as_of: dt.datetime, months_back: int) -> dt.datetime:
    """First instant of the UTC month ``months_back`` months before ``as_of``'s."""
    y, m = as_of.year, as_of.month - months_back
    while m <= 0:
        y, m = y - 1, m + 12
    return dt.datetime(y, m, 1)


def monthly_volume(hourly: DataFrame, as_of: dt.datetime, months: int = 6) -> DataFrame:
    """Re-sum the hourly rollup per (month, type, status) from ``months`` back."""
    lo = month_start(as_of, months)
    return (hourly.filter(F.col("bucket") >= F.lit(lo))
            .groupBy(F.date_trunc("month", "bucket").alias("month"), "type", "status")
            .agg(F.sum("tx_count").cast("bigint").alias("tx_count"),
                 F.sum("total_amount").cast("decimal(28,2)").alias("total_amount"))
            .orderBy("month", "type", "status"))


def top_institutions(daily: DataFrame, configs: DataFrame, as_of: dt.datetime,
                     days: int = 90, limit: int = 20) -> DataFrame:
    """Rank institutions by volume over the buckets of the last ``days``.

    The average latency is pooled: summed latency over summed settled rows.
    """
    lo = as_of - dt.timedelta(days=days)
    agg = (daily.filter(F.col("bucket") >= F.lit(lo))
           .groupBy("source_institution")
           .agg(F.sum("total_amount").cast("decimal(28,2)").alias("volume"),
                F.sum("sum_latency_s").alias("_lat"),
                F.sum("settled_count").alias("_settled"),
                F.sum("failed_count").alias("_failed"),
                F.sum("tx_count").alias("_tx")))
    out = agg.select(
        "source_institution", "volume",
        round_ratio(unscaled(F.col("_lat"), 6), F.col("_settled").cast(_D0) * 10 ** 6, 1,
                    "half_up").cast("decimal(20,1)").alias("avg_latency_s"),
        round_ratio(F.col("_failed") * 100, F.col("_tx"), 2, "half_up")
        .cast("decimal(7,2)").alias("failure_rate_pct"))
    top = out.orderBy(F.col("volume").desc(), F.col("source_institution")).limit(limit)
    top = enrich(top, configs, "source_institution", "institution_code",
                 {"short_name": "short_name"})
    return top.select("source_institution", "short_name", "volume", "avg_latency_s",
                      "failure_rate_pct").orderBy(F.col("volume").desc(),
                                                  F.col("source_institution"))


def rollup_coverage(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """First and last bucket of each rollup, one row per rollup."""
    def span(df, name):
        return df.agg(F.lit(name).alias("rollup"), F.min("bucket").alias("min_bucket"),
                      F.max("bucket").alias("max_bucket"))
    return span(hourly, "volume_hourly").unionByName(span(daily, "settlement_daily"))


def daily_summary_state(current: DataFrame, k: int = KLL_K) -> DataFrame:
    """Mergeable per (day, institution, rail) states of ``amount``.

    Count and exact sum form the average state; ``p95_state`` is a KLL
    quantile sketch (binary), merged with ``kll_merge_agg_double``.
    """
    return current.groupBy(F.to_date("created_at").alias("day"), "source_institution",
                           "type").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        F.kll_sketch_agg_double(F.col("amount").cast("double"), k).alias("p95_state"))


def daily_summary_report(state: DataFrame, configs: DataFrame, limit: int = 10) -> DataFrame:
    """Merge daily states per (institution, rail); the busiest ``limit`` pairs."""
    agg = state.groupBy("source_institution", "type").agg(
        F.sum("tx_count").cast("bigint").alias("tx"),
        F.sum("total_amount").cast("decimal(28,2)").alias("total_amount"),
        F.kll_merge_agg_double("p95_state").alias("_sketch"))
    top = agg.orderBy(F.col("tx").desc(), "source_institution", "type").limit(limit)
    top = top.select(
        "source_institution", "type", "tx", "total_amount",
        round_ratio(unscaled(F.col("total_amount")), F.col("tx").cast(_D0) * 100, 2,
                    "half_up").cast("decimal(22,2)").alias("avg_amount"),
        F.round(F.kll_sketch_get_quantile_double("_sketch", F.lit(0.95)), 2).alias("p95_amount"))
    top = enrich(top, configs, "source_institution", "institution_code",
                 {"institution_name": "institution"})
    return top.select("source_institution", "institution", "type", "tx", "total_amount",
                      "avg_amount", "p95_amount").orderBy(F.col("tx").desc(),
                                                          "source_institution", "type")


def daily_summary_exact(current: DataFrame, configs: DataFrame, limit: int = 10) -> DataFrame:
    """The daily summary report with the exact interpolated 95th percentile.

    Same rows as :func:`daily_summary_report`, but ``p95_amount`` is the
    exact continuous percentile of the current rows' amounts (selected with
    the distributed rank search), for checking the sketch.
    """
    agg = current.groupBy("source_institution", "type").agg(
        F.count(F.lit(1)).alias("tx"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"))
    top = agg.orderBy(F.col("tx").desc(), "source_institution", "type").limit(limit)
    cents = current.join(F.broadcast(top.select("source_institution", "type")),
                         ["source_institution", "type"], "left_semi").select(
        "source_institution", "type", unscaled(F.col("amount")).alias("_c"))
    pct = exact_percentiles(cents, "_c", ["source_institution", "type"], [0.95], ["_p95"])
    out = top.join(pct, ["source_institution", "type"], "left").select(
        "source_institution", "type", "tx", "total_amount",
        round_ratio(unscaled(F.col("total_amount")), F.col("tx").cast(_D0) * 100, 2,
                    "half_up").cast("decimal(22,2)").alias("avg_amount"),
        F.round((F.col("_p95") / 100).cast("double"), 2).alias("p95_amount"))
    out = enrich(out, configs, "source_institution", "institution_code",
                 {"institution_name": "institution"})
    return out.select("source_institution", "institution", "type", "tx", "total_amount",
                      "avg_amount", "p95_amount").orderBy(F.col("tx").desc(),
                                                          "source_institution", "type")


def status_funnel_state(current: DataFrame) -> DataFrame:
    """Per (day, rail, status): count and whole-second latency sum/count."""
    has = F.col("settled_at").isNotNull()
    lat = F.when(has, latency_whole_seconds())
    return current.groupBy(F.to_date("created_at").alias("day"), "type", "status").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum(lat.cast("decimal(20,0)")).cast("bigint").alias("latency_sum_s"),
        F.count(lat).alias("latency_count"))


def status_funnel_report(state: DataFrame) -> DataFrame:
    """Merge funnel states per (rail, status): count and mean settle seconds."""
    agg = state.groupBy("type", "status").agg(
        F.sum("tx_count").cast("bigint").alias("tx"),
        F.sum("latency_sum_s").alias("_sum"),
        F.sum("latency_count").alias("_n"))
    return agg.select(
        "type", "status", "tx",
        round_ratio(F.col("_sum"), F.col("_n"), 1, "half_up").cast("decimal(20,1)")
        .alias("avg_settle_seconds")).orderBy("type", F.col("tx").desc(), "status")


def merge_states(*frames: DataFrame) -> DataFrame:
    """Union state tables that share a schema (inputs to a later merge)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
