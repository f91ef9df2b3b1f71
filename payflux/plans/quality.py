"""Data-quality jobs: declared rules, references, copy parity and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payflux.functions.columns import is_ledger_row
from payflux.operators import quality as ops
from payflux.plans.common import current, ledger, load

AUDITED_TABLES = ("ledger_transactions", "reconciliation_events", "accounts",
                  "institution_configs", "institution_partners", "users", "legacy_accounts",
                  "account_limits")


def ledger_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw ledger export breaking each declared rule."""
    return ops.ledger_constraint_audit(load(spark, data_dir, "ledger_transactions"))


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of every declared rule across the ledger and legacy tables."""
    return ops.constraint_audit({t: load(spark, data_dir, t) for t in AUDITED_TABLES})


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose declared or soft foreign key matches no parent, per relation."""
    return ops.orphan_references({t: load(spark, data_dir, t) for t in AUDITED_TABLES})


def copy_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the analytical copy's current state agree with the ledger?"""
    cols = list(ops.PARITY_COLUMNS)
    return ops.copy_parity(ledger(spark, data_dir, cols), current(spark, data_dir, cols))


def hourly_volume_drift(spark: SparkSession, data_dir: str, lo=None, hi=None) -> DataFrame:
    """Hours where the copy's counts or sums differ from the ledger's."""
    cols = ["amount", "type", "status"]
    return ops.hourly_volume_drift(ledger(spark, data_dir, cols), current(spark, data_dir, cols),
                                   lo, hi)


def freshness_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest transaction time in the ledger vs. the copy, to the second."""
    source = load(spark, data_dir, "ledger_transactions").filter(is_ledger_row())
    return ops.freshness_gap(source, load(spark, data_dir, "transaction_versions"))
