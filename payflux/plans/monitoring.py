"""Monitoring jobs over the sync's run log, the ledger and the query log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payflux.functions.columns import is_ledger_row
from payflux.operators import monitoring as ops
from payflux.plans.common import as_of_or_default, ledger, load


def sync_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sync job: runs, errors, latest status and lag, last success."""
    return ops.sync_health(load(spark, data_dir, "sync_runs"))


def last_sync_runs(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """The latest runs of the sync, newest first."""
    return ops.last_runs(load(spark, data_dir, "sync_runs"), limit)


def sync_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows that the sync could not deliver, per day and rule."""
    return ops.dead_letter_report(load(spark, data_dir, "dead_letters"))


def sync_lag_series(spark: SparkSession, data_dir: str, lo=None, hi=None) -> DataFrame:
    """Per-minute lag and throughput of each sync job."""
    return ops.sync_lag_series(load(spark, data_dir, "sync_runs"), lo, hi)


def lag_alert(spark: SparkSession, data_dir: str, threshold: float = 300.0,
              lookback_minutes: int = 60, hold_minutes: int = 5) -> DataFrame:
    """Episodes where the past hour's highest sync lag stayed above the threshold."""
    return ops.lag_alert(load(spark, data_dir, "sync_runs"), threshold, lookback_minutes,
                         hold_minutes)


def zero_volume_alert(spark: SparkSession, data_dir: str, minutes: int = 10,
                      from_hour: int = 0, to_hour: int = 24) -> DataFrame:
    """Stretches without any ledger transaction inside business hours."""
    return ops.zero_volume_alert(ledger(spark, data_dir, []), minutes, from_hour, to_hour)


def failure_rate_anomaly(spark: SparkSession, data_dir: str, n_sigma: float = 3.0,
                         baseline_hours: int = 24) -> DataFrame:
    """Hours whose failed share rises N standard deviations above the baseline."""
    return ops.failure_rate_anomaly(ledger(spark, data_dir, ["status"]), n_sigma,
                                    baseline_hours)


def query_minute_load(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Mean query duration and inserted rows per minute of the last hour."""
    return ops.query_minute_load(load(spark, data_dir, "query_log"), as_of_or_default(as_of))


def slowest_queries(spark: SparkSession, data_dir: str, limit: int = 15) -> DataFrame:
    """Statements with the highest mean duration."""
    return ops.slowest_queries(load(spark, data_dir, "query_log"), limit)


def statement_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged statements grouped by what they do, whatever their constants."""
    return ops.statement_families(load(spark, data_dir, "query_log"))


def recent_query_failures(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """The most recent failed queries with their error text."""
    return ops.recent_query_failures(load(spark, data_dir, "query_log"), limit)


def sync_outages(spark: SparkSession, data_dir: str, as_of=None, limit_s: float = 300) -> DataFrame:
    """When the sync delivered nothing, and the payments the copy went without."""
    payments = load(spark, data_dir, "ledger_transactions").filter(is_ledger_row()) \
        .select("id", "created_at", "amount")
    return ops.sync_outages(load(spark, data_dir, "sync_runs"), payments,
                            as_of_or_default(as_of), limit_s)
