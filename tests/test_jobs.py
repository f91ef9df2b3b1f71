"""Laws of the jobs that write: replays, refreshes, deletes, restores, streams."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from payflux.operators import rollups
from payflux.operators.ledger import current_copy, ledger_rows
from payflux.plans import (
    lifecycle, loads, privacy, rollups as rollup_jobs,
)
from payflux.plans.common import load
from payflux.session import new_work_dir
from payflux.sources.schemas import LEGACY_TABLES, VERSION_COLUMNS
from payflux.sources.storage import list_partitions
from tests import oracle


def _rows(df):
    return oracle.rows(df.toPandas())


def test_hourly_rollup_is_stored_by_day_and_sums_to_ledger(spark, sf001):
    out = new_work_dir(spark, "test-hourly")
    stored = rollup_jobs.volume_hourly(spark, sf001, out=out)
    n = ledger_rows(load(spark, sf001, "ledger_transactions")).count()
    assert stored.agg(F.sum("tx_count")).first()[0] == n
    assert len(list_partitions(spark, out, "day")) > 300


def test_hourly_refresh_equals_full_rollup_in_window(spark, sf001):
    got = lifecycle.hourly_rollup_refresh(spark, sf001)
    lo, hi = dt.datetime(2026, 6, 18, 0, 0), dt.datetime(2026, 6, 20, 23, 0)
    full = rollup_jobs.build_volume_hourly(spark, sf001).filter(
        (F.col("bucket") >= F.lit(lo)) & (F.col("bucket") < F.lit(hi)))
    assert _rows(got) == _rows(full.select(*rollup_jobs.HOURLY_COLUMNS))


def test_refresh_refuses_ranges_before_raw_data(spark, sf001):
    import pytest
    with pytest.raises(lifecycle.RefreshRefused):
        lifecycle.daily_rollup_refresh(spark, sf001, start=dt.datetime(2020, 1, 1),
                                       end=dt.datetime(2020, 1, 5))


def test_export_delete_restore_round_trip(spark, sf001):
    r = lifecycle.range_export_restore(spark, sf001, lo=dt.datetime(2026, 6, 1),
                                       hi=dt.datetime(2026, 6, 8)).first()
    assert r.window_after_delete == 0
    assert r.window_after_restore == r.window_before == r.exported > 0
    assert r.total_after == r.total_before


def test_range_delete_by_marker_and_empty_days(spark, sf001):
    out = new_work_dir(spark, "test-delete")
    res = lifecycle.range_delete(spark, sf001, marker_key="channel", marker_value="branch",
                                 out=out).collect()
    assert res and all(r.rows_before - r.rows_deleted == r.rows_after for r in res)
    left = loads.read_ledger_table(spark, f"{out}/ledger")
    assert left.filter(F.get_json_object("metadata", "$.channel") == "branch").count() == 0
    empty = [r.day.isoformat() for r in res if r.rows_after == 0]
    assert not set(empty) & set(list_partitions(spark, f"{out}/ledger", "day"))


def test_erasure_rerun_finds_nothing(spark, sf001):
    out = new_work_dir(spark, "test-erase")
    docs = [r.holder_document for r in load(spark, sf001, "accounts").limit(3).collect()]
    first = privacy.subject_erasure(spark, sf001, docs, out=out)
    assert first.count() >= 3
    acc = spark.read.parquet(f"{out}/accounts")
    usr = spark.read.parquet(f"{out}/users")
    again = privacy.erase(spark, acc, usr, privacy.as_requests(spark, docs),
                          new_work_dir(spark, "test-erase-2"))
    assert again.count() == 0
    assert acc.count() == load(spark, sf001, "accounts").count()


def test_metadata_scrub_second_run_is_empty(spark, sf001):
    out = new_work_dir(spark, "test-scrub")
    docs = [r.holder_document for r in load(spark, sf001, "accounts").collect()]
    first = privacy.metadata_scrub(spark, sf001, docs, out=out)
    assert first.count() > 0
    assert first.filter(F.col("metadata").contains('"cpf"')).count() == 0
    again = privacy.scrub(spark, f"{out}/ledger", load(spark, sf001, "accounts"),
                          privacy.as_requests(spark, docs), ("cpf", "holder_name"), out)
    assert again.count() == 0


def test_compaction_keeps_current_view(spark, sf001):
    out = new_work_dir(spark, "test-compact")
    compacted = lifecycle.partition_compaction(spark, sf001, out=out)
    before = current_copy(load(spark, sf001, "transaction_versions")).select(*VERSION_COLUMNS)
    assert _rows(current_copy(compacted).select(*VERSION_COLUMNS)) == _rows(before)
    assert compacted.count() < load(spark, sf001, "transaction_versions").distinct().count()


def test_snapshot_manifest_matches(spark, sf0001):
    m = lifecycle.table_snapshot(spark, sf0001)
    assert m.count() == 12 and m.filter(~F.col("matches")).count() == 0


def test_legacy_load_accounts_for_every_row(spark, data_root):
    odd = f"{data_root}/odd"
    data = odd if os.path.isdir(odd) else f"{data_root}/sf0.01"
    res = {r.table_name: r for r in loads.legacy_load(spark, data).collect()}
    for t in LEGACY_TABLES:
        assert res[t].rows_loaded + res[t].rows_rejected == load(spark, data, t).count()


def test_retention_drops_only_expired_covered_days(spark, sf001):
    out = new_work_dir(spark, "test-retention")
    plan = lifecycle.retention_apply(spark, sf001, dry_run=False, out=out)
    dropped = {r.day.isoformat() for r in plan.filter(F.col("action") == "drop").collect()}
    kept = set(list_partitions(spark, f"{out}/ledger", "day"))
    assert dropped and not dropped & kept
    assert plan.filter(F.col("action") == "drop").filter(~F.col("expired")).count() == 0


def _backlog(spark, data_dir, data, table):
    """``table`` in 70 files of mixed order."""
    load(spark, data_dir, table).repartition(70).write.parquet(f"{data}/{table}.parquet")


def _is_one_batch_by_day(spark, table):
    """One batch wrote the table, with one file for each day."""
    files = spark.read.parquet(table).inputFiles()
    days = {f.split("/day=")[1].split("/")[0] for f in files}
    return len({f.split("/batch=")[1].split("/")[0] for f in files}) == 1 and len(files) == len(days) > 1


def test_refresh_window_applies_the_late_data_rule(spark):
    from decimal import Decimal

    from payflux.operators.lifecycle import refresh_window
    from payflux.sources.schemas import SCHEMAS
    # made-up ledger: one row 2 days back and one 5 days back, both pending
    as_of = dt.datetime(2026, 6, 21)
    t2, t5 = as_of - dt.timedelta(days=2, hours=3), as_of - dt.timedelta(days=5, hours=3)

    def ledger(status2, status5):
        rows = [("a", "ea", Decimal("10.00"), "BRL", status2, "pix", "1", "2", None, None, t2,
                 None, "{}"),
                ("b", "eb", Decimal("20.00"), "BRL", status5, "pix", "1", "2", None, None, t5,
                 None, "{}")]
        return ledger_rows(spark.createDataFrame(rows, SCHEMAS["ledger_transactions"]))

    out = new_work_dir(spark, "test-late")
    rollup_jobs.store_volume_hourly(rollups.volume_hourly(ledger("pending", "pending")),
                                    f"{out}/rollup")
    lo, hi = refresh_window(as_of, dt.timedelta(days=3), dt.timedelta(hours=1), None, None,
                            "hour")
    lifecycle.refresh_hourly(spark, ledger("failed", "failed"), f"{out}/rollup", lo, hi,
                             f"{out}/staging")
    got = {(r.bucket, r.status) for r in spark.read.parquet(f"{out}/rollup").collect()}
    assert got == {(t2.replace(minute=0), "failed"), (t5.replace(minute=0), "pending")}
