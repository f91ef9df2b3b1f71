"""Reports over the current state of the analytical copy.

All of them first reduce the append-only version table to one row per
transaction (``current_copy``), so a re-delivered or updated transaction
counts once, in its latest state. Filters on key columns (``type``,
``created_at``) are applied before that reduction: every version of a key
shares them, so the result is the same and the scan reads less.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payflux.functions.numeric import round_ratio
from payflux.operators.dimensions import enrich
from payflux.operators.ledger import created_between, current_copy
from payflux.sources.schemas import VERSION_COLUMNS

_D0 = "decimal(38,0)"


def newest_created_at(versions: DataFrame) -> dt.datetime | None:
    """Greatest ``created_at`` of the copy (the same for the current view).

    Resolved to a literal so later time filters reach the Parquet scan. Of a
    stored copy only the last month is read.
    """
    if "month" in versions.columns:
        versions = versions.filter(F.col("month") == F.lit(versions.agg(F.max("month")).first()[0]))
    return versions.agg(F.max("created_at")).first()[0]


def latest_version(versions: DataFrame) -> DataFrame:
    """One row per copy key, the greatest ``(version, ingest_seq)`` winning."""
    return current_copy(versions).select(*VERSION_COLUMNS)


def pix_success_day_over_day(versions: DataFrame, configs: DataFrame,
                             rail: str = "pix", hours: int = 24,
                             anchor: dt.datetime | None = None) -> DataFrame:
    """Hourly settled share per institution, today against a day earlier.

    ``T`` is the newest ``created_at``. Today covers ``(T - hours, T]`` and
    yesterday ``(T - 2*hours, T - hours]``. A yesterday row is credited to
    the hour ``hours`` later, so one aggregation lines both sides up without
    a self-join.
    """
    t = anchor if anchor is not None else newest_created_at(versions)
    if t is None:
        t = dt.datetime(1970, 1, 1)
    span = dt.timedelta(hours=hours)
    recent = created_between(versions, t - 2 * span).filter(
        (F.col("type") == rail)
        & (F.col("created_at") > F.lit(t - 2 * span))
        & (F.col("created_at") <= F.lit(t)))
    cur = current_copy(recent, ["status"])
    today = F.col("created_at") > F.lit(t - span)
    hour = F.date_trunc("hour", F.col("created_at"))
    target = F.when(today, hour).otherwise(hour + F.expr(f"INTERVAL {hours} HOURS"))
    settled = F.col("status") == "settled"
    agg = cur.groupBy("source_institution", target.alias("hour")).agg(
        F.count_if(today).alias("tx_today"),
        F.count_if(today & settled).alias("settled_today"),
        F.count_if(~today).alias("tx_yesterday"),
        F.count_if(~today & settled).alias("settled_yesterday"),
    ).filter(F.col("tx_today") > 0)

    n1, s1 = F.col("tx_today"), F.col("settled_today")
    n0, s0 = F.col("tx_yesterday"), F.col("settled_yesterday")
    pct_today = round_ratio(s1 * 100, n1, 2, "half_even").cast("decimal(5,2)")
    pct_yest = F.when(n0 > 0, round_ratio(s0 * 100, n0, 2, "half_even")).cast("decimal(5,2)")
    delta_num = (s1.cast(_D0) * n0.cast(_D0) - s0.cast(_D0) * n1.cast(_D0)) * 100
    delta_den = n1.cast(_D0) * s0.cast(_D0)
    delta = F.when((n0 > 0) & (s0 > 0),
                   round_ratio(delta_num, delta_den, 1, "half_even")).cast("decimal(12,1)")
    out = agg.select("source_institution", "hour", "tx_today",
                     pct_today.alias("success_pct_today"),
                     pct_yest.alias("success_pct_yesterday"),
                     delta.alias("delta_pct"))
    out = enrich(out, configs, "source_institution", "institution_code",
                 {"institution_name": "institution"})
    return out.select("source_institution", "institution", "hour", "tx_today",
                      "success_pct_today", "success_pct_yesterday", "delta_pct"
                      ).orderBy("source_institution", "hour")


def realtime_volume(versions: DataFrame, window_minutes: int = 5) -> DataFrame:
    """Count and volume per rail over the last minutes, plus a total row."""
    if not isinstance(window_minutes, int) or not 1 <= window_minutes <= 1440:
        raise ValueError("window_minutes must be an integer from 1 to 1440")
    t = newest_created_at(versions)
    if t is None:
        t = dt.datetime(1970, 1, 1)
    start = t - dt.timedelta(minutes=window_minutes)
    recent = created_between(versions, start).filter(F.col("created_at") > F.lit(start))
    cur = current_copy(recent, ["amount"])
    out = cur.rollup("type").agg(
        F.count(F.lit(1)).alias("tx"),
        F.sum("amount").cast("decimal(28,2)").alias("sum_amount"),
        F.grouping("type").alias("_total"))
    return (out.filter((F.col("_total") == 1) | F.col("type").isNotNull())
            .withColumn("as_of", F.lit(t).cast("timestamp"))
            .withColumn("window_minutes", F.lit(window_minutes).cast("int"))
            .orderBy(F.col("_total").desc(), F.col("tx").desc(), F.col("type"))
            .select("type", "tx", "sum_amount", "as_of", "window_minutes"))


def institution_health(versions: DataFrame, configs: DataFrame,
                       window_minutes: int = 60, code: str | None = None) -> DataFrame:
    """Recent success and failure rates per source institution."""
    if not isinstance(window_minutes, int) or not 1 <= window_minutes <= 10080:
        raise ValueError("window_minutes must be an integer from 1 to 10080")
    t = newest_created_at(versions)
    if t is None:
        t = dt.datetime(1970, 1, 1)
    start = t - dt.timedelta(minutes=window_minutes)
    recent = created_between(versions, start).filter(F.col("created_at") > F.lit(start))
    if code is not None:
        recent = recent.filter(F.col("source_institution") == code)
    cur = current_copy(recent, ["status"])
    agg = cur.groupBy(F.col("source_institution").alias("code")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "settled").alias("settled"),
        F.count_if(F.col("status") == "failed").alias("failed"))
    out = agg.select(
        "code", F.lit(window_minutes).cast("int").alias("window_minutes"),
        "total", "settled", "failed",
        round_ratio(F.col("settled"), F.col("total"), 4, "half_even")
        .cast("decimal(5,4)").alias("success_rate"),
        round_ratio(F.col("failed"), F.col("total"), 4, "half_even")
        .cast("decimal(5,4)").alias("failure_rate"))
    out = enrich(out, configs, "code", "institution_code", {"institution_name": "name"})
    return out.select("code", "name", "window_minutes", "total", "settled", "failed",
                      "success_rate", "failure_rate").orderBy("code")


def top_pix_institutions(versions: DataFrame, configs: DataFrame,
                         limit: int = 10, rail: str = "pix") -> DataFrame:
    """Institutions with the most current transactions of one rail."""
    keys = current_copy(versions.filter(F.col("type") == rail), [])
    top = (keys.groupBy(F.col("source_institution").alias("code"))
           .agg(F.count(F.lit(1)).alias("pix_tx"))
           .orderBy(F.col("pix_tx").desc(), F.col("code")).limit(limit))
    out = enrich(top, configs, "code", "institution_code",
                 {"institution_name": "institution_name",
                  "settlement_window": "settlement_window",
                  "type": "institution_type"})
    return out.select("code", "institution_name", "settlement_window",
                      "institution_type", "pix_tx"
                      ).orderBy(F.col("pix_tx").desc(), F.col("code"))


def institution_enrichment(versions: DataFrame, configs: DataFrame) -> DataFrame:
    """Every current row with its institution's name, window and type."""
    keys = current_copy(versions, [])
    out = enrich(keys, configs, "source_institution", "institution_code",
                 {"institution_name": "institution_name",
                  "settlement_window": "settlement_window",
                  "type": "institution_type"})
    return out.select("id", "created_at", "type", "source_institution",
                      "institution_name", "settlement_window", "institution_type")

