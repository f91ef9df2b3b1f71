"""Jobs that build the rollups and the reports served from them.

The hourly volume rollup is stored partitioned by the day of its bucket
and the daily settlement rollup by the month of its bucket, so a refresh or
a retention check touches only the partitions it needs. Reports accept a
stored rollup path; without one they build the rollup from the ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payflux.operators import amount_states
from payflux.operators import rollups as ops
from payflux.operators.ledger import created_between
from payflux.plans.common import as_of_or_default, current, ledger, load
from payflux.session import new_work_dir
from payflux.sources.writers import read_back, replace_table

HOURLY_COLUMNS = ("bucket", "type", "status", "tx_count", "total_amount")
DAILY_COLUMNS = ("bucket", "source_institution", "tx_count", "settled_count", "failed_count",
                 "total_amount", "sum_latency_s", "max_latency_s")


def build_volume_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.volume_hourly(ledger(spark, data_dir, ["amount", "type", "status"]))


def build_settlement_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.settlement_daily(ledger(spark, data_dir, ["amount", "status", "settled_at",
                                                         "source_institution"]))


def store_volume_hourly(rollup: DataFrame, path: str) -> None:
    """Store the hourly rollup partitioned by the UTC day of its bucket."""
    replace_table(rollup.withColumn("day", F.to_date("bucket")), path, ["day"],
                  ["bucket", "type", "status"])


def store_settlement_daily(rollup: DataFrame, path: str) -> None:
    """Store the daily rollup partitioned by the month (yyyymm) of its bucket."""
    month = F.date_format("bucket", "yyyyMM").cast("int")
    replace_table(rollup.withColumn("month", month), path, ["month"],
                  ["bucket", "source_institution"])


def volume_hourly(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Build and store the hourly volume rollup; returns the stored rows."""
    path = out or new_work_dir(spark, "volume_hourly")
    store_volume_hourly(build_volume_hourly(spark, data_dir), path)
    return read_back(spark, path, HOURLY_COLUMNS)


def settlement_daily(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Build and store the daily settlement rollup; returns the stored rows."""
    path = out or new_work_dir(spark, "settlement_daily")
    store_settlement_daily(build_settlement_daily(spark, data_dir), path)
    return read_back(spark, path, DAILY_COLUMNS)


def _hourly(spark, data_dir, rollup_path):
    if rollup_path:
        return read_back(spark, rollup_path, HOURLY_COLUMNS)
    return build_volume_hourly(spark, data_dir)


def _daily(spark, data_dir, rollup_path):
    if rollup_path:
        return read_back(spark, rollup_path, DAILY_COLUMNS)
    return build_settlement_daily(spark, data_dir)


def monthly_volume_from_ledger(ledger: DataFrame, as_of, months: int = 6) -> DataFrame:
    """Monthly report over raw ledger rows, building only the hourly buckets it needs.

    The month bound is applied to ``created_at`` before the rollup, so the
    scan skips older data; the result equals re-summing the full rollup.
    """
    lo = ops.month_start(as_of, months)
    recent = created_between(ledger, lo)
    return ops.monthly_volume(ops.volume_hourly(recent), as_of, months)


def top_institutions_from_ledger(ledger: DataFrame, configs: DataFrame, as_of, days: int = 90,
                                 limit: int = 20) -> DataFrame:
    """Top institutions over raw ledger rows, building only the days it needs."""
    lo = (as_of - dt.timedelta(days=days)).replace(hour=0, minute=0, second=0, microsecond=0)
    recent = created_between(ledger, lo)
    return ops.top_institutions(ops.settlement_daily(recent), configs, as_of, days, limit)


def monthly_volume(spark: SparkSession, data_dir: str, as_of=None, months: int = 6,
                   rollup_path: str | None = None) -> DataFrame:
    """Monthly count and volume by rail and status, from the hourly rollup."""
    as_of = as_of_or_default(as_of)
    if rollup_path:
        return ops.monthly_volume(_hourly(spark, data_dir, rollup_path), as_of, months)
    return monthly_volume_from_ledger(ledger(spark, data_dir, ["amount", "type", "status"]),
                                      as_of, months)


def top_institutions(spark: SparkSession, data_dir: str, as_of=None, days: int = 90,
                     limit: int = 20, rollup_path: str | None = None) -> DataFrame:
    """Institutions ranked by recent volume, from the daily rollup."""
    configs = load(spark, data_dir, "institution_configs")
    as_of = as_of_or_default(as_of)
    if rollup_path:
        return ops.top_institutions(_daily(spark, data_dir, rollup_path), configs, as_of, days,
                                    limit)
    tx = ledger(spark, data_dir, ["amount", "status", "settled_at", "source_institution"])
    return top_institutions_from_ledger(tx, configs, as_of, days, limit)


def rollup_coverage(spark: SparkSession, data_dir: str, hourly_path: str | None = None,
                    daily_path: str | None = None) -> DataFrame:
    """First and last bucket held by each rollup."""
    return ops.rollup_coverage(_hourly(spark, data_dir, hourly_path),
                               _daily(spark, data_dir, daily_path))


def daily_summary_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mergeable per-day amount states over the current analytical copy."""
    return ops.daily_summary_state(current(spark, data_dir, ["amount"]))


def daily_summary_report(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Busiest institution/rail pairs, merged from the daily summary states."""
    state = ops.daily_summary_state(current(spark, data_dir, ["amount"]))
    return ops.daily_summary_report(state, load(spark, data_dir, "institution_configs"), limit)


def status_funnel_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mergeable per-day count and latency states by rail and status."""
    return ops.status_funnel_state(current(spark, data_dir, ["status", "settled_at"]))


def status_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean settlement seconds per rail and status, from the states."""
    state = ops.status_funnel_state(current(spark, data_dir, ["status", "settled_at"]))
    return ops.status_funnel_report(state)


def rolling_amount_percentiles(spark: SparkSession, data_dir: str, length: int = 30,
                               out: str | None = None) -> DataFrame:
    """Exact 95th percentile amount per institution and rail over trailing days, for every day.

    The daily states that it is read from are kept below ``out``, by month.
    """
    out = out or new_work_dir(spark, "amount_states")
    states = amount_states.amount_states(current(spark, data_dir, ["amount"]))
    replace_table(states.withColumn("month", F.date_format("day", "yyyyMM").cast("int")), out,
                  ["month"], ["day", "source_institution", "type", "size"])
    return amount_states.rolling_percentile(spark.read.parquet(out).drop("month"), length)
