"""Comparing the analytical copy with the ledger, payment by payment, by stored digests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payflux.operators import parity as ops
from payflux.operators.ledger import current_copy
from payflux.plans.common import load
from payflux.plans.loads import read_copy_table, read_ledger_table, store_ledger, store_versions
from payflux.session import new_work_dir, prepare
from payflux.sources.storage import exists, list_partitions


def keep_digests(rows: DataFrame, path: str) -> None:
    """Add digests of ``rows``, which must be all rows of their days, to those at ``path``.

    Earlier digests of these days stay on disk and are no longer read, so a
    load only has to digest the days that it changed.
    """
    known = list_partitions(rows.sparkSession, path, "run")
    run = max(map(int, known), default=0) + 1
    ops.range_digests(rows).write.mode("errorifexists").parquet(f"{path}/run={run}")


def stored_digests(spark: SparkSession, path: str) -> DataFrame:
    """The latest digests of every day."""
    rows = spark.read.parquet(path)
    last = rows.groupBy(F.col("day").alias("of")).agg(F.max("run").alias("last"))
    return rows.join(last, (F.col("day") == F.col("of")) & (F.col("run") == F.col("last"))) \
        .drop("of", "last", "run")


def _months(days: list[dt.date]) -> list[int]:
    return sorted({d.year * 100 + d.month for d in days})


def differences(spark: SparkSession, out: str) -> DataFrame:
    """Payments on which the stored ledger and copy below ``out`` disagree.

    Only the days whose digests differ are read, and of these only the
    differing hours and key ranges are joined.
    """
    sides = [stored_digests(spark, f"{out}/{t}_digests") for t in ("ledger", "copy")]
    days = [r.day for r in ops.differing_days(*sides).collect()]
    ranges = ops.differing_ranges(*[s.filter(F.col("day").isin(days)) for s in sides])
    ledger = read_ledger_table(spark, f"{out}/ledger").filter(F.col("day").isin(days))
    copy = read_copy_table(spark, f"{out}/copy").filter(
        F.col("month").isin(_months(days)) & F.to_date("created_at").isin(days))
    return ops.row_differences(ledger, current_copy(copy), ranges)


def copy_differences(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """List the payments on which ledger and analytical copy disagree, and in which columns.

    Loads both tables into ``out`` with their digests. If ``out`` has them
    already, they are compared as stored.
    """
    prepare(spark)
    out = out or new_work_dir(spark, "copy_differences")
    if not exists(spark, f"{out}/copy_digests"):
        store_ledger(load(spark, data_dir, "ledger_transactions"), out)
        store_versions(load(spark, data_dir, "transaction_versions"), out)
        keep_digests(read_ledger_table(spark, f"{out}/ledger"), f"{out}/ledger_digests")
        keep_digests(current_copy(read_copy_table(spark, f"{out}/copy")), f"{out}/copy_digests")
    return differences(spark, out)
