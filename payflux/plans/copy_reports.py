"""Jobs reporting on the current state of the analytical copy.

Each job takes ``(spark, data_dir, **params)``, reads the tables it needs
from ``data_dir`` and returns the report as a DataFrame. Reports on a recent
period also take the folder of a loaded copy (``stored_at``), of which they
read only the months they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payflux.operators import copy_reports as ops
from payflux.session import prepare
from payflux.sources.tables import read_table
from payflux.sources.writers import stored


def _inputs(spark, data_dir, with_configs=True, stored_at=None):
    prepare(spark)
    versions = stored(spark, stored_at) if stored_at else read_table(spark, data_dir, "transaction_versions")
    if not with_configs:
        return versions
    return versions, read_table(spark, data_dir, "institution_configs")


def pix_success_day_over_day(spark: SparkSession, data_dir: str, rail: str = "pix",
                             hours: int = 24, stored_at: str | None = None) -> DataFrame:
    """Hourly Pix settled share per institution over the last day vs. the day before."""
    versions, configs = _inputs(spark, data_dir, stored_at=stored_at)
    return ops.pix_success_day_over_day(versions, configs, rail=rail, hours=hours)


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analytical copy with only each transaction's newest version."""
    return ops.latest_version(_inputs(spark, data_dir, with_configs=False))


def realtime_volume(spark: SparkSession, data_dir: str, window_minutes: int = 5,
                    stored_at: str | None = None) -> DataFrame:
    """Count and volume per rail over the last minutes, with a total row."""
    return ops.realtime_volume(_inputs(spark, data_dir, False, stored_at), window_minutes)


def institution_health(spark: SparkSession, data_dir: str, window_minutes: int = 60,
                       code: str | None = None, stored_at: str | None = None) -> DataFrame:
    """Recent success and failure rates per institution (or for one code)."""
    versions, configs = _inputs(spark, data_dir, stored_at=stored_at)
    return ops.institution_health(versions, configs, window_minutes, code)


def top_pix_institutions(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """The institutions with the most Pix transactions of all time."""
    versions, configs = _inputs(spark, data_dir)
    return ops.top_pix_institutions(versions, configs, limit)


def institution_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current copy rows with institution name, settlement window and type."""
    versions, configs = _inputs(spark, data_dir)
    return ops.institution_enrichment(versions, configs)
