"""Data-profiling jobs and gap-filled series over the ledger.

Reports on a period also take the folder of a loaded ledger (``stored_at``), of
which they read only the days they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payflux.operators import profiling as ops
from payflux.operators import timeseries as ts
from payflux.plans.common import as_of_or_default, ledger, load


def volume_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows per day of week (0 = Sunday)."""
    return ops.volume_by_weekday(ledger(spark, data_dir, []))


def volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows per hour of day."""
    return ops.volume_by_hour(ledger(spark, data_dir, []))


def amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, median, mean, p95 and max of ledger amounts."""
    return ops.amount_stats(ledger(spark, data_dir, ["amount"]))


def latency_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a settlement time and their mean latency, per rail."""
    return ops.latency_by_type(ledger(spark, data_dir, ["type", "settled_at"]))


def reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, divergent events and net difference per event type."""
    return ops.reconciliation_summary(load(spark, data_dir, "reconciliation_events"))


def share_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of ledger rows per rail."""
    return ops.share_of_total(ledger(spark, data_dir, ["type"]), "type")


def share_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of ledger rows per status."""
    return ops.share_of_total(ledger(spark, data_dir, ["status"]), "status")


def gapfill_zero(spark: SparkSession, data_dir: str, as_of=None, hours: int = 48,
                 rail: str | None = None,
                 stored_at: str | None = None) -> DataFrame:
    """Hourly counts and amounts of the last ``hours``, empty hours as zero."""
    return ts.gapfill_zero(ledger(spark, data_dir, ["amount", "type"], stored_at),
                           as_of_or_default(as_of), hours, rail)


def gapfill_locf(spark: SparkSession, data_dir: str, as_of=None, hours: int = 48,
                 rail: str | None = None,
                 stored_at: str | None = None) -> DataFrame:
    """Hourly counts of the last ``hours``, empty hours carrying the last count."""
    return ts.gapfill_locf(ledger(spark, data_dir, ["amount", "type"], stored_at),
                           as_of_or_default(as_of), hours, rail)


def gapfill_interpolate(spark: SparkSession, data_dir: str, as_of=None, hours: int = 48,
                        rail: str | None = None,
                        stored_at: str | None = None) -> DataFrame:
    """Hourly counts of the last ``hours``, empty hours interpolated."""
    return ts.gapfill_interpolate(ledger(spark, data_dir, ["amount", "type"], stored_at),
                                  as_of_or_default(as_of), hours, rail)
