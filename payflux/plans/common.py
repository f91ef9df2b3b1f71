"""Helpers shared by the job modules."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from payflux.operators.ledger import LEDGER_KEY, current_copy, ledger_rows
from payflux.session import prepare
from payflux.sources.tables import read_table
from payflux.sources.writers import stored

# Reporting instant the jobs default to: the cut-off of the ledger snapshot
# they are run against (midnight UTC). Pass ``as_of`` to report on another
# instant; jobs never read the wall clock, so reruns are reproducible.
SNAPSHOT_AS_OF = dt.datetime(2026, 6, 21, 0, 0, 0)


def as_of_or_default(as_of: dt.datetime | str | None) -> dt.datetime:
    if as_of is None:
        return SNAPSHOT_AS_OF
    if isinstance(as_of, str):
        return dt.datetime.fromisoformat(as_of).replace(tzinfo=None)
    return as_of.replace(tzinfo=None) if as_of.tzinfo else as_of


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, name)


def ledger(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None,
           stored_at: str | None = None) -> DataFrame:
    """Distinct valid ledger rows of ``data_dir``'s ledger export.

    ``stored_at`` names a loaded ledger instead. Its rows are valid and
    distinct already, and reports on a period read only the days they need.
    """
    if stored_at is not None:
        rows = stored(prepare(spark), stored_at)
        return rows if columns is None else rows.select(*dict.fromkeys([*LEDGER_KEY, *columns, "day"]))
    return ledger_rows(load(spark, data_dir, "ledger_transactions"), columns)


def current(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The current state of ``data_dir``'s analytical copy."""
    return current_copy(load(spark, data_dir, "transaction_versions"), columns)
