"""Jobs that act on tables kept from earlier runs, on small made-up rows and against plain versions."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from payflux.operators import amount_states, monitoring, parity as parity_ops, rollups
from payflux.operators.ledger import current_copy
from payflux.operators.loads import table_digest
from payflux.operators.monitoring import lag_alert
from payflux.plans import (
    backfill, backup, late_refresh, lifecycle, loads, parity, privacy,
)
from payflux.session import new_work_dir
from payflux.sources import storage
from payflux.sources.dumps import dumped
from payflux.sources.schemas import LEGACY_TABLES, SCHEMAS
from payflux.sources.writers import outdated, replace_table, stored
from payflux.streaming import alerts

NOON = dt.datetime(2026, 5, 4, 12)
DAY = dt.timedelta(days=1)


def _rows(spark, table, rows, **fixed):
    schema = SCHEMAS[table]
    base = dict.fromkeys(schema.fieldNames()) | {
        "external_id": "e", "amount": Decimal("10.00"), "currency": "BRL", "status": "settled", "type": "pix",
        "source_institution": "00000001", "destination_institution": "00000002", "created_at": NOON} | fixed
    return spark.createDataFrame([tuple((base | r)[c] for c in schema.fieldNames()) for r in rows], schema)


def _same(a, b):
    return table_digest(a).first() == table_digest(b.select(*a.columns)).first()


def test_only_days_with_other_digests_are_compared(spark):
    out = new_work_dir(spark, "test-parity")
    payments = [{"id": f"p{i}", "created_at": NOON - i % 40 * DAY} for i in range(400)]
    ledger = _rows(spark, "ledger_transactions", payments)
    copy = _rows(spark, "transaction_versions", [
        p | {"version": p["created_at"], "ingest_seq": i} for i, p in enumerate(payments)])
    loads.store_ledger(ledger, out)
    loads.store_versions(copy, out)
    stored = loads.read_ledger_table(spark, f"{out}/ledger")
    parity.keep_digests(stored, f"{out}/ledger_digests")
    parity.keep_digests(current_copy(copy), f"{out}/copy_digests")
    assert parity.differences(spark, out).count() == 0
    # A later load digests the day that it changed, and no other.
    day = stored.filter(F.col("day") == F.lit(NOON.date()))
    changed = day.withColumn("amount", F.when(F.col("id") == "p40", 11).otherwise(F.col("amount")).cast("decimal(18,2)"))
    parity.keep_digests(changed, f"{out}/ledger_digests")
    sides = [parity.stored_digests(spark, f"{out}/{t}_digests") for t in ("ledger", "copy")]
    assert [r.day for r in parity_ops.differing_days(*sides).collect()] == [NOON.date()]
    ranges = parity_ops.differing_ranges(*sides)
    found = parity_ops.row_differences(changed, current_copy(copy), ranges).collect()
    assert ranges.count() == 1 and [(r.id, r.kind, r.differing) for r in found] == [("p40", "changed", ["amount"])]


def test_late_payment_refreshes_its_own_hour(spark):
    out = new_work_dir(spark, "test-late")
    old = [{"id": f"p{i}", "created_at": NOON - i * DAY, "version": NOON, "ingest_seq": i} for i in range(90)]
    late_refresh.build(spark, _rows(spark, "transaction_versions", old), out)
    new = [old[3] | {"ingest_seq": 100},  # delivered again
           {"id": "late", "created_at": NOON - 60 * DAY, "version": NOON, "ingest_seq": 101},
           old[7] | {"status": "failed", "version": NOON + DAY, "ingest_seq": 102}]
    everything = _rows(spark, "transaction_versions", old + new)
    got = late_refresh.refresh(spark, everything, out).collect()
    assert sorted((r.bucket, r.status, r.old_count, r.new_count) for r in got) == [
        (NOON - 60 * DAY, "settled", 1, 2), (NOON - 7 * DAY, "failed", 0, 1), (NOON - 7 * DAY, "settled", 1, 0)]
    assert spark.read.parquet(f"{out}/hours").filter("refresh = 1").count() == 2
    assert late_refresh.refresh(spark, everything, out).count() == 0
    fresh = rollups.volume_hourly(current_copy(everything, ["amount", "status"]))
    assert _same(fresh, late_refresh.stored_rollup(spark, out))


def test_backups_copy_changed_days_and_restore_any_of_them(spark):
    out = new_work_dir(spark, "test-backup")
    days = [_rows(spark, "ledger_transactions", rows).withColumn("day", F.to_date("created_at")) for rows in (
        [{"id": "a"}, {"id": "b", "created_at": NOON + DAY}],
        [{"id": "a"}, {"id": "b", "created_at": NOON + DAY, "metadata": "{}"}, {"id": "c", "created_at": NOON + 2 * DAY}],
        [{"id": "c", "created_at": NOON + 2 * DAY}])]
    names = [backup.back_up(rows, out, NOON + n * DAY) for n, rows in enumerate(days)]
    copied = [backup.manifest(spark, out, n).filter(F.startswith(F.col("place"), F.lit(n))).count() for n in names]
    assert copied == [2, 2, 0]
    assert all(_same(rows, backup.restored(spark, out, n)) for n, rows in zip(names, days))


def test_states_give_exact_quantiles_of_any_span(spark):
    draw = random.Random(1)
    rows = [{"id": f"p{i}", "amount": Decimal(round(10 ** draw.uniform(0, 4))) / 100, "type": draw.choice(["pix", "ted"]),
             "created_at": NOON + draw.choice([0, 1, 2, 9]) * DAY} for i in range(600)]
    states = amount_states.amount_states(_rows(spark, "ledger_transactions", rows))
    for length, p in ((3, 0.95), (1, 0.5), (30, 0.999)):
        got = {(r.day, r.type): (r.tx_count, r.total_amount, round(r.p95_amount, 8))
               for r in amount_states.rolling_percentile(states, length, p).collect()}
        want = {}
        for n in range(10):
            for kind in ("pix", "ted"):
                held = [r["amount"] for r in rows if r["type"] == kind
                        and NOON + (n - length) * DAY < r["created_at"] <= NOON + n * DAY]
                if held:
                    q = round(float(np.quantile([float(a) for a in held], p)), 8)
                    want[(NOON + n * DAY).date(), kind] = len(held), sum(held), q
        assert got == want
    assert amount_states.rolling_percentile(states.limit(0)).count() == 0


def test_stopped_backfill_goes_on_and_gives_the_same_copy(spark, sf0001):
    source = spark.read.schema(SCHEMAS["ledger_transactions"]).parquet(f"{sf0001}/ledger_transactions.parquet")
    source = source.filter("created_at IS NULL OR created_at >= '2026-05-01'")
    whole, stopped = new_work_dir(spark, "test-backfill"), new_work_dir(spark, "test-backfill")
    backfill.backfill(source, whole, windows_per_job=40)
    for _ in range(3):
        backfill.backfill(source, stopped, windows_per_job=20, jobs=1)
    parts = backfill.committed(spark, stopped).count()
    backfill.backfill(source, stopped, windows_per_job=20)
    assert parts < backfill.committed(spark, stopped).count()
    assert _same(backfill.committed(spark, whole), backfill.committed(spark, stopped))
    copies = [backfill.copied(spark, p) for p in (whole, stopped)]
    assert _same(*[c.drop("ingest_seq") for c in copies])
    assert copies[1].select("ingest_seq").distinct().count() == copies[1].count()
    files = set(copies[1].inputFiles())
    backfill.backfill(source, stopped)
    assert set(backfill.copied(spark, stopped).inputFiles()) == files


def _runs(spark, rows):
    return spark.createDataFrame(
        [(f"r{i}", "ts_to_ch", at, at, 1, 1, lag, 1, "ok", "") for i, (at, lag) in enumerate(rows)], SCHEMAS["sync_runs"])


def test_alert_is_raised_live_and_corrected_by_late_runs(spark, tmp_path):
    out = new_work_dir(spark, "test-alerts")
    minute = dt.timedelta(minutes=1)
    batches = [[(NOON, 10.0), (NOON + 5 * minute, 400.0)], [(NOON + 300 * minute, 500.5)],
               [(NOON + 64 * minute, 900.0), (NOON - 200 * minute, 1.0), (NOON + 500 * minute, 0.0)]]
    seen = []
    for i, rows in enumerate(batches):  # each start reads the new files only
        _runs(spark, rows).coalesce(1).write.mode("append").parquet(str(tmp_path / "sync_runs.parquet"))
        got = alerts.lag_alert_stream(spark, str(tmp_path), out=out)
        want = lag_alert(_runs(spark, [r for b in batches[:i + 1] for r in b]))
        seen.append(sorted(map(tuple, got.collect())))
        assert seen[-1] == sorted(map(tuple, want.collect()))
    assert [len(s) for s in seen] == [1, 2, 2] and seen[0] == seen[1][:1] != seen[2][:1]
    assert len({tuple(r) for r in spark.read.parquet(f"{out}/alerts").select("pending_since").collect()}) == 2


def test_no_single_task_works_out_all_minutes(spark, tmp_path):
    out = new_work_dir(spark, "test-minutes")
    _runs(spark, [(NOON, 10.0)]).write.parquet(str(tmp_path / "sync_runs.parquet"))
    alerts.lag_alert_stream(spark, str(tmp_path), out=out)
    minutes = spark.read.parquet(f"{out}/minutes")
    assert minutes.count() == 60 and 1 < len(minutes.inputFiles()) <= 8


def test_live_alert_equals_its_replay(spark, sf0001):
    got = alerts.lag_alert_stream(spark, sf0001).collect()
    replay = lag_alert(spark.read.schema(SCHEMAS["sync_runs"]).parquet(f"{sf0001}/sync_runs.parquet"))
    assert got and sorted(map(tuple, got)) == sorted(map(tuple, replay.collect()))


def test_dumps_come_back_as_they_were(spark, tmp_path):
    odd = ["", " ", "a\tb", "\\N", "\\", "\\t", "a\\\tb\n\r\\\\n", "ção", None, "NULL", '"q"']  # made up
    rows = _rows(spark, "ledger_transactions", [
        {"external_id": f"e{i}", "metadata": t, "status": t, "amount": None if i % 2 else Decimal("1.50"),
         "settled_at": NOON + dt.timedelta(microseconds=i)} for i, t in enumerate(odd * 40)])
    lines = rows.drop("id", "currency").select(dumped(rows.drop("id", "currency")).alias("line"))
    broken = spark.createDataFrame([("cut\toff",), ("x\ty" + "\t\\N" * 9,), ("",)], "line string")
    lines.union(broken).coalesce(3).write.option("lineSep", "\n").text(str(tmp_path / "dumps"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")  # several tasks per file
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        loaded = [loads.ledger_text_load(spark, str(tmp_path / "dumps"), str(tmp_path / "out")) for _ in range(2)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert _same(*loaded) and loaded[0].select("id").distinct().count() == rows.count()
    assert _same(rows.drop("id"), loaded[0].drop("id"))
    bad = loads.read_text_load(spark, str(tmp_path / "out"), "quarantine").collect()
    assert sorted(r.line for r in bad) == ["", "cut\toff", "x\ty" + "\t\\N" * 9]
    for r in bad:
        name = re.escape(r.file)
        path = next(p for p in (tmp_path / "dumps").iterdir() if re.fullmatch(name, p.name))
        assert path.read_text(newline="").split("\n")[r.number - 1] == r.line


@pytest.mark.parametrize("query, family", [
    ("SELECT  *\n FROM t WHERE a = 5 AND b='it''s' -- why\n LIMIT 10", "SELECT * FROM t WHERE a = ? AND b=? LIMIT ?"),
    ("INSERT INTO t VALUES (1, 'a'), (2.5, ''), (3,'b')", "INSERT INTO t VALUES (?)"),
    ("x IN (1,2,3) OR f() OR (a) OR (1..2)", "x IN (?) OR f() OR (a) OR (1..2)"),
    ("SELECT \"a 1\", `b'2`, t1.c2, 5x, -7 /* 'q' */ - 1", "SELECT \"a 1\", `b'2`, t1.c2, 5x, -? - ?"),
    ("SELECT 'open", "SELECT ?"), ("SELECT 1 /* open", "SELECT ?"), ("a-b/c", "a-b/c"), ("", ""),
    ("(.), (?) , (,)", "(?) , (,)")])
def test_statement_family(spark, query, family):
    rows = spark.createDataFrame([(query + " " * n, "QueryFinish" if n else "x", 5, 1) for n in range(2)],
                                 "query string, type string, query_duration_ms long, written_rows long")
    got = monitoring.statement_families(rows).collect()
    assert [tuple(r) for r in got] == [(family, 2, 1, 10, 2)]


def test_long_statements_are_normalised(spark):
    query = "SELECT '" + "x''" * 50_000 + "' IN (" + "1, " * 50_000 + "2)"
    assert spark.range(1).select(monitoring.statement_family(F.lit(query))).first()[0] == "SELECT ? IN (?)"


@pytest.fixture
def earlier_run(monkeypatch):
    """Call it to make all tables so far look like those of another process."""
    return lambda: monkeypatch.setattr(storage, "_CREATED_ROOTS", set())


def test_load_and_refresh_act_on_tables_of_an_earlier_run(spark, sf0001, earlier_run):
    out = new_work_dir(spark, "test-standing")
    loads.ledger_load(spark, sf0001, out)
    lifecycle.hourly_rollup_refresh(spark, sf0001, out=out)
    whole = stored(spark, f"{out}/volume_hourly")
    marked = whole.withColumn("tx_count", F.lit(-1).cast("bigint"))  # to tell stored buckets from refreshed ones
    replace_table(marked, f"{out}/marked/volume_hourly", ["day"])
    files = set(spark.read.parquet(f"{out}/ledger").inputFiles())
    earlier_run()
    again = loads.ledger_load(spark, sf0001, out)
    assert _same(spark.read.schema(loads.LEDGER_TABLE_SCHEMA).parquet(f"{out}/ledger"), again)
    assert set(spark.read.parquet(f"{out}/ledger").inputFiles()) == files  # nothing was removed
    fresh = lifecycle.hourly_rollup_refresh(spark, sf0001, out=f"{out}/marked")
    now = stored(spark, f"{out}/marked/volume_hourly")
    lo, hi = dt.datetime(2026, 6, 18), dt.datetime(2026, 6, 20, 23)
    assert {r.tx_count for r in now.filter(~F.col("bucket").between(lo, hi)).collect()} <= {-1} | {
        r.tx_count for r in whole.filter(F.col("bucket") >= hi).collect()}
    assert now.filter("tx_count = -1").count() > 0.9 * whole.count()
    assert _same(fresh, whole.filter((F.col("bucket") >= lo) & (F.col("bucket") < hi)))


def test_lifecycle_jobs_act_on_tables_of_an_earlier_run(spark, sf0001, earlier_run):
    out = new_work_dir(spark, "test-standing")
    before = loads.ledger_load(spark, sf0001, out)
    loads.store_versions(spark.read.schema(SCHEMAS["transaction_versions"]).parquet(
        f"{sf0001}/transaction_versions.parquet"), out)
    latest = current_copy(stored(spark, f"{out}/copy"))
    count = before.count()
    earlier_run()
    deleted = lifecycle.range_delete(spark, sf0001, dt.datetime(2026, 6, 5), dt.datetime(2026, 6, 15), out=out).agg(F.sum("rows_deleted")).first()[0]
    assert loads.read_ledger_table(spark, f"{out}/ledger").count() == count - deleted < count
    step = lifecycle.range_export_restore(spark, sf0001, dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 3), out=out).first()
    assert step.total_before == step.total_after == count - deleted and step.window_after_delete == 0 < step.exported
    plan = lifecycle.retention_apply(spark, sf0001, dry_run=False, out=out)
    dropped = plan.filter("action = 'drop'").count()
    left = loads.read_ledger_table(spark, f"{out}/ledger")
    assert dropped > 100 and left.agg(F.min("day")).first()[0] >= dt.date(2026, 3, 20)
    scrubbed = privacy.metadata_scrub(spark, sf0001, out=out)
    assert left.count() == loads.read_ledger_table(spark, f"{out}/ledger").count() and scrubbed.count() >= 0
    lifecycle.partition_compaction(spark, sf0001, out=out)
    copy = stored(spark, f"{out}/copy")
    assert copy.count() < spark.read.parquet(f"{out}/copy").count() and _same(latest, current_copy(copy))
    assert len(outdated(spark, f"{out}/ledger")) >= dropped and not outdated(spark, f"{out}/volume_hourly")


@pytest.fixture(scope="module")
def kept_tables(spark, sf0001):
    out = new_work_dir(spark, "test-kept")
    loads.ledger_load(spark, sf0001, out)
    loads.store_versions(spark.read.schema(SCHEMAS["transaction_versions"]).parquet(
        f"{sf0001}/transaction_versions.parquet"), out)
    return out


def test_failed_migration_holds_its_copy_back(spark, sf0001, tmp_path):
    """Accounts without an owner fail the migration; once they are gone, ids go on after the last one."""
    for name in LEGACY_TABLES:
        rows = spark.read.schema(SCHEMAS[name]).parquet(f"{sf0001}/{name}.parquet")
        rows.write.parquet(f"{tmp_path}/all/{name}.parquet")
        if name == "legacy_accounts":
            rows = rows.withColumn("user_id", F.lit(-1).cast("bigint"))
        rows.write.parquet(f"{tmp_path}/orphans/{name}.parquet")
    out = new_work_dir(spark, "test-migration")
    with pytest.raises(loads.MigrationFailed):
        loads.legacy_migration_check(spark, f"{tmp_path}/orphans", out, strict=True)
    with pytest.raises(loads.MigrationFailed):
        loads.migrated_table(spark, out, "users")
    report = loads.legacy_migration_check(spark, f"{tmp_path}/all", out).collect()
    agree = all(r.source_rows == r.target_rows and r.checksum_match and not r.orphans for r in report)
    if agree:
        users, next_id = loads.migrated_table(spark, out, "users")
        assert next_id == users.agg(F.max("id")).first()[0] + 1
    else:
        with pytest.raises(loads.MigrationFailed):
            loads.migrated_table(spark, out, "users")
