"""Lifecycle jobs: rollup refresh, retention, compaction, delete, restore,
snapshots and partition statistics.

Jobs act on the tables kept in their ``out`` folder, whenever these were
stored, and rewrite only the partitions they touch. Tables that the folder
lacks are loaded first; by default it is a new one under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payflux.operators import lifecycle as ops
from payflux.operators import rollups
from payflux.operators.ledger import ledger_rows
from payflux.operators.loads import table_digest
from payflux.plans.common import as_of_or_default, load
from payflux.plans.loads import LEDGER_SORT, read_ledger_table, store_ledger, store_versions
from payflux.plans.rollups import (
    DAILY_COLUMNS, HOURLY_COLUMNS, store_settlement_daily, store_volume_hourly,
)
from payflux.session import new_work_dir, prepare
from payflux.sources.schemas import LEGACY_TABLES, VERSION_COLUMNS
from payflux.sources.storage import exists, list_partitions
from payflux.sources.writers import (
    drop_partitions, replace_table, rewrite_partitions, stored, stored_parts, write_new, write_partitioned,
)


#: Tables that a snapshot copies by default: payments, reference data and the sync's control tables.
SNAPSHOT_TABLES = ("ledger_transactions", "transaction_versions", "reconciliation_events", "accounts",
                   *LEGACY_TABLES, "sync_runs", "sync_cursors", "query_log")


class RefreshRefused(ValueError):
    """A refresh range reaches before the oldest retained raw data."""


def _stored_ledger(spark, data_dir, out):
    """The ledger kept in ``out``, loaded first if there is none."""
    if not exists(spark, f"{out}/ledger"):
        store_ledger(load(spark, data_dir, "ledger_transactions"), out)
    return read_ledger_table(spark, f"{out}/ledger")


def refresh_hourly(spark: SparkSession, ledger: DataFrame, rollup_path: str, lo, hi,
                   staging: str, oldest: dt.datetime | None = None) -> DataFrame:
    """Recompute the hourly buckets in ``[lo, hi)`` of a stored rollup.

    The day partitions holding those buckets are rewritten with their other
    buckets unchanged; buckets that became empty disappear. ``oldest`` is
    when retained raw data starts, by default the ledger's first row.
    """
    if oldest is None:
        oldest = ledger.agg(F.min("created_at")).first()[0]
    if oldest is not None and lo < oldest.replace(hour=0, minute=0, second=0, microsecond=0):
        raise RefreshRefused(f"refresh from {lo} reaches before retained raw data ({oldest})")
    fresh = rollups.volume_hourly(ledger.filter(ops.in_range("created_at", lo, hi)))
    days = sorted({(lo + dt.timedelta(hours=i)).date().isoformat()
                   for i in range(int((hi - lo).total_seconds() // 3600))})
    keep = stored(spark, rollup_path).filter(F.col("day").isin(*days) & ~ops.in_range("bucket", lo, hi)) \
        .select(*HOURLY_COLUMNS)
    new = keep.unionByName(fresh.select(*HOURLY_COLUMNS)).withColumn("day", F.to_date("bucket"))
    rewrite_partitions(new, rollup_path, "day", days, staging, ["bucket", "type", "status"])
    return stored(spark, rollup_path).filter(ops.in_range("bucket", lo, hi)) \
        .select(*HOURLY_COLUMNS)


def refresh_daily(spark: SparkSession, ledger: DataFrame, rollup_path: str, lo, hi,
                  staging: str, oldest: dt.datetime | None = None) -> DataFrame:
    """Recompute the UTC days in ``[lo, hi)`` of a stored daily rollup."""
    if oldest is None:
        oldest = ledger.agg(F.min("created_at")).first()[0]
    if oldest is not None and lo < oldest.replace(hour=0, minute=0, second=0, microsecond=0):
        raise RefreshRefused(f"refresh from {lo} reaches before retained raw data ({oldest})")
    fresh = rollups.settlement_daily(ledger.filter(ops.in_range("created_at", lo, hi)))
    months = sorted({int((lo + dt.timedelta(days=i)).strftime("%Y%m"))
                     for i in range((hi - lo).days)})
    keep = stored(spark, rollup_path).filter(F.col("month").isin(*months) & ~ops.in_range("bucket", lo, hi)) \
        .select(*DAILY_COLUMNS)
    new = keep.unionByName(fresh.select(*DAILY_COLUMNS)).withColumn(
        "month", F.date_format("bucket", "yyyyMM").cast("int"))
    rewrite_partitions(new, rollup_path, "month", months, staging,
                       ["bucket", "source_institution"])
    return stored(spark, rollup_path).filter(ops.in_range("bucket", lo, hi)) \
        .select(*DAILY_COLUMNS)


def hourly_rollup_refresh(spark: SparkSession, data_dir: str, as_of=None,
                          start_offset_h: int = 72, end_offset_h: int = 1, start=None, end=None,
                          out: str | None = None) -> DataFrame:
    """Refresh the hourly rollup over its trailing window (3 days to 1 hour back)."""
    prepare(spark)
    out = out or new_work_dir(spark, "hourly_rollup_refresh")
    tx = ledger_rows(load(spark, data_dir, "ledger_transactions"), ["amount", "type", "status"])
    if not exists(spark, f"{out}/volume_hourly"):
        store_volume_hourly(rollups.volume_hourly(tx), f"{out}/volume_hourly")
    lo, hi = ops.refresh_window(as_of_or_default(as_of), dt.timedelta(hours=start_offset_h),
                                dt.timedelta(hours=end_offset_h), start, end, "hour")
    return refresh_hourly(spark, tx, f"{out}/volume_hourly", lo, hi, f"{out}/staging")


def daily_rollup_refresh(spark: SparkSession, data_dir: str, as_of=None,
                         start_offset_d: int = 7, end_offset_d: int = 1, start=None, end=None,
                         out: str | None = None) -> DataFrame:
    """Refresh the daily settlement rollup over its trailing window (7 to 1 days back)."""
    prepare(spark)
    out = out or new_work_dir(spark, "daily_rollup_refresh")
    tx = ledger_rows(load(spark, data_dir, "ledger_transactions"),
                     ["amount", "status", "settled_at", "source_institution"])
    if not exists(spark, f"{out}/settlement_daily"):
        store_settlement_daily(rollups.settlement_daily(tx), f"{out}/settlement_daily")
    lo, hi = ops.refresh_window(as_of_or_default(as_of), dt.timedelta(days=start_offset_d),
                                dt.timedelta(days=end_offset_d), start, end, "day")
    return refresh_daily(spark, tx, f"{out}/settlement_daily", lo, hi, f"{out}/staging")


def retention_apply(spark: SparkSession, data_dir: str, as_of=None, keep_days: int = 90,
                    dry_run: bool = True, out: str | None = None) -> DataFrame:
    """Plan (and, with ``dry_run=False``, apply) raw-ledger retention by day.

    Only day partitions that are expired and covered by both rollups are
    dropped; the rollups are verified unchanged afterwards.
    """
    prepare(spark)
    out = out or new_work_dir(spark, "retention")
    ledger = _stored_ledger(spark, data_dir, out)
    if not exists(spark, f"{out}/volume_hourly"):
        store_volume_hourly(rollups.volume_hourly(ledger), f"{out}/volume_hourly")
    if not exists(spark, f"{out}/settlement_daily"):
        store_settlement_daily(rollups.settlement_daily(ledger), f"{out}/settlement_daily")
    hourly = stored(spark, f"{out}/volume_hourly").select(*HOURLY_COLUMNS)
    daily = stored(spark, f"{out}/settlement_daily").select(*DAILY_COLUMNS)
    plan = ops.retention_plan(ledger, hourly, daily, as_of_or_default(as_of), keep_days)
    replace_table(plan, f"{out}/retention_plan")
    plan = stored(spark, f"{out}/retention_plan")
    if not dry_run:
        before = (table_digest(hourly).first().checksum, table_digest(daily).first().checksum)
        expired = [r.day.isoformat() for r in plan.filter(F.col("action") == "drop").select("day").collect()]
        drop_partitions(spark, f"{out}/ledger", "day", expired)
        after = (table_digest(hourly).first().checksum, table_digest(daily).first().checksum)
        if before != after:
            raise RuntimeError("rollups changed while dropping raw partitions")
    return plan.orderBy("day")


def compact_copy(spark: SparkSession, table: str, cutoff: dt.datetime, staging: str) -> list[int]:
    """Compact the months of a stored copy that hold rows older than ``cutoff``.

    Each such month is rewritten on its own, newest first: superseded versions
    of cold rows are removed, recent rows are kept, and rows are ordered by
    (type, source_institution). Returns the months rewritten.
    """
    cold_months = [r.month for r in stored(spark, table)
                   .filter(F.col("created_at") < F.lit(cutoff))
                   .select("month").distinct().orderBy(F.col("month").desc()).collect()]
    for month in cold_months:
        rows = stored(spark, table).filter(F.col("month") == month).select(*VERSION_COLUMNS)
        new = ops.compact_versions(rows, cutoff).withColumn("month", F.lit(month))
        rewrite_partitions(new, table, "month", [month], f"{staging}-{month}",
                           ["type", "source_institution"])
    return cold_months


def compaction_report(spark: SparkSession, data_dir: str, as_of=None, older_than_days: int = 7,
                      out: str | None = None) -> DataFrame:
    """Compact the analytical copy; rows and bytes of every month before and after.

    The compacted copy is left in ``copy`` and the report in
    ``compaction_report`` below ``out``.
    """
    prepare(spark)
    out = out or new_work_dir(spark, "compaction")
    table = f"{out}/copy"
    if not exists(spark, table):
        store_versions(load(spark, data_dir, "transaction_versions"), out)
    cutoff = as_of_or_default(as_of) - dt.timedelta(days=older_than_days)

    def sizes(suffix: str) -> DataFrame:
        stats = stored_partition_stats(spark, table, "month", "copy")
        return stats.select(F.col("partition").cast("int").alias("month"),
                            F.col("rows").alias(f"rows_{suffix}"),
                            F.col("bytes").alias(f"bytes_{suffix}"))

    before = write_new(sizes("before"), f"{new_work_dir(spark, 'sizes')}/before")
    cold_months = compact_copy(spark, table, cutoff, f"{out}/staging")
    report = before.join(sizes("after"), "month").select(
        "month", F.col("month").isin(*cold_months).alias("rewritten"), "rows_before", "rows_after",
        "bytes_before", "bytes_after")
    replace_table(report, f"{out}/compaction_report")
    return stored(spark, f"{out}/compaction_report")


def partition_compaction(spark: SparkSession, data_dir: str, as_of=None,
                         older_than_days: int = 7, out: str | None = None) -> DataFrame:
    """The analytical copy after compacting its cold months (see :func:`compact_copy`)."""
    prepare(spark)
    out = out or new_work_dir(spark, "compaction")
    compaction_report(spark, data_dir, as_of, older_than_days, out)
    return stored(spark, f"{out}/copy").select(*VERSION_COLUMNS)


def _delete_from_ledger(spark, out, predicate) -> DataFrame:
    """Delete matching rows from the stored ledger, touched days only."""
    table = f"{out}/ledger"
    ledger = read_ledger_table(spark, table)
    marked = ledger.withColumn("_del", predicate)
    stats = marked.groupBy("day").agg(F.count(F.lit(1)).alias("rows_before"),
                                      F.count_if("_del").alias("rows_deleted")) \
        .filter(F.col("rows_deleted") > 0)
    replace_table(stats, f"{out}/delete_stats")
    stats = stored(spark, f"{out}/delete_stats")
    touched = [r.day.isoformat() for r in stats.select("day").collect()]
    if touched:
        remaining = read_ledger_table(spark, table).filter(
            F.col("day").isin(*touched)).filter(~predicate)
        rewrite_partitions(remaining, table, "day", touched, f"{out}/staging", LEDGER_SORT)
    return stats.select("day", F.col("rows_before").cast("bigint"),
                        F.col("rows_deleted").cast("bigint"),
                        (F.col("rows_before") - F.col("rows_deleted")).cast("bigint")
                        .alias("rows_after")).orderBy("day")


def _default_day(as_of):
    hi = as_of_or_default(as_of).replace(hour=0, minute=0, second=0, microsecond=0)
    return hi - dt.timedelta(days=1), hi


def range_delete(spark: SparkSession, data_dir: str, lo=None, hi=None,
                 marker_key: str | None = None, marker_value: str | None = None,
                 as_of=None, out: str | None = None) -> DataFrame:
    """Delete ledger rows by time range and/or metadata marker, per touched day.

    Without a range or marker the day before ``as_of`` is deleted.
    """
    prepare(spark)
    if lo is None and hi is None and marker_key is None:
        lo, hi = _default_day(as_of)
    out = out or new_work_dir(spark, "range_delete")
    _stored_ledger(spark, data_dir, out)
    return _delete_from_ledger(spark, out, ops.delete_predicate(lo, hi, marker_key,
                                                                marker_value))


def range_export_restore(spark: SparkSession, data_dir: str, lo=None, hi=None, as_of=None,
                         out: str | None = None) -> DataFrame:
    """Export a period, delete it, restore it; report the counts at each step."""
    prepare(spark)
    if lo is None or hi is None:
        lo, hi = _default_day(as_of)
    out = out or new_work_dir(spark, "export_restore")
    ledger = _stored_ledger(spark, data_dir, out)
    window = ops.in_range("created_at", lo, hi)

    def counts():
        t = read_ledger_table(spark, f"{out}/ledger")
        r = t.agg(F.count(F.lit(1)).alias("total"), F.count_if(window).alias("window")).first()
        return r.total, r.window

    total_before, window_before = counts()
    export = f"{new_work_dir(spark, 'export')}/ledger"
    write_partitioned(ledger.filter(window), export, ["day"], LEDGER_SORT)
    exported = read_ledger_table(spark, export).count()
    _delete_from_ledger(spark, out, F.coalesce(window, F.lit(False)))
    _, window_after_delete = counts()
    restore_from_export(spark, f"{out}/ledger", export)
    total_after, window_after_restore = counts()
    return spark.createDataFrame(
        [(exported, window_before, window_after_delete, window_after_restore, total_before,
          total_after)],
        "exported bigint, window_before bigint, window_after_delete bigint, "
        "window_after_restore bigint, total_before bigint, total_after bigint")


def restore_from_export(spark: SparkSession, table: str, export: str) -> int:
    """Put exported rows whose (id, created_at) is absent back into the table's days."""
    days = list_partitions(spark, export, "day")
    current = read_ledger_table(spark, table).filter(F.col("day").isin(days))
    rows = read_ledger_table(spark, export).join(current, ["id", "created_at"], "left_anti")
    restored = rows.count()
    if restored:
        rewrite_partitions(current.unionByName(rows), table, "day", days,
                           f"{new_work_dir(spark, 'restore')}/staging", LEDGER_SORT)
    return restored


def table_snapshot(spark: SparkSession, data_dir: str, tables=SNAPSHOT_TABLES,
                   dest: str | None = None) -> DataFrame:
    """Copy tables into a timestamped folder, verify them, write a manifest."""
    prepare(spark)
    dest = dest or new_work_dir(spark, "snapshot")
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    root = f"{dest}/{stamp}"
    rows = []
    for name in tables:
        src = load(spark, data_dir, name)
        src.write.mode("errorifexists").parquet(f"{root}/{name}")
        copy = spark.read.schema(src.schema).parquet(f"{root}/{name}")
        s = table_digest(src).first()
        c = table_digest(copy).first()
        rows.append((name, s.rows, c.rows, s.checksum,
                     s.rows == c.rows and s.checksum == c.checksum))
    manifest = spark.createDataFrame(
        rows, "table_name string, rows bigint, copied_rows bigint, checksum string, "
              "matches boolean")
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{root}/_manifest")
    bad = [r[0] for r in rows if not r[4]]
    if bad:
        raise RuntimeError(f"snapshot copies do not match their sources: {bad}")
    return spark.read.parquet(f"{root}/_manifest")


def stored_partition_stats(spark: SparkSession, table: str, column: str, name: str,
                           fmt=str) -> DataFrame:
    """Rows, files and bytes per partition of a stored table."""
    parts = [part.select(F.col(column).alias("_p"), F.col("_metadata.file_path").alias("_f"),
                         F.col("_metadata.file_size").alias("_s")) for part in stored_parts(spark, table)]
    df = reduce(DataFrame.unionByName, parts)
    per_file = df.groupBy("_p", "_f").agg(F.count(F.lit(1)).alias("_n"), F.max("_s").alias("_s"))
    part = F.date_format("_p", "yyyy-MM-dd") if fmt == "date" else F.col("_p").cast("string")
    return per_file.groupBy("_p").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("files"),
        F.sum("_s").cast("bigint").alias("bytes")).select(
        F.lit(name).alias("table_name"), part.alias("partition"), "rows", "files", "bytes")


def partition_stats(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rows, files and bytes per stored partition of the ledger and the copy."""
    prepare(spark)
    out = out or new_work_dir(spark, "partition_stats")
    store_ledger(load(spark, data_dir, "ledger_transactions"), out)
    store_versions(load(spark, data_dir, "transaction_versions"), out)
    ledger = stored_partition_stats(spark, f"{out}/ledger", "day", "ledger", "date")
    copy = stored_partition_stats(spark, f"{out}/copy", "month", "copy")
    return ledger.unionByName(copy).orderBy("table_name", "partition")


def partition_counts(stats: DataFrame) -> DataFrame:
    """Number of partitions, rows and bytes per table from :func:`partition_stats`."""
    return stats.groupBy("table_name").agg(F.count(F.lit(1)).alias("partitions"),
                                           F.sum("rows").cast("bigint").alias("rows"),
                                           F.sum("bytes").cast("bigint").alias("bytes")
                                           ).orderBy("table_name")


def stored_partition_counts(spark: SparkSession, data_dir: str,
                            out: str | None = None) -> DataFrame:
    """Partitions, rows and bytes of the stored ledger and copy, and of the copy
    after compaction (``copy_compacted``).

    The copy is loaded once; it is measured, compacted in place and measured again.
    """
    prepare(spark)
    out = out or new_work_dir(spark, "partition_counts")
    stats = write_new(partition_stats(spark, data_dir, out=out), f"{new_work_dir(spark, 'sizes')}/before")
    partition_compaction(spark, data_dir, out=out)
    after = stored_partition_stats(spark, f"{out}/copy", "month", "copy_compacted")
    return partition_counts(stats.unionByName(after))
