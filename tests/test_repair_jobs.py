"""Netting, outages, repair, replay, erasure and the nightly cycle on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from payflux.operators import monitoring, repair as repair_ops, settlement
from payflux.operators.loads import table_digest
from payflux.plans import lifecycle, maintenance, privacy, repair
from payflux.plans.common import load
from payflux.plans.loads import read_ledger_table
from payflux.session import new_work_dir
from payflux.sources.schemas import ANONYMIZED, SCHEMAS
from payflux.sources.writers import stored

NOON = dt.datetime(2026, 5, 4, 12)


def _payment(i, source="00000001", destination="00000002", amount="10.00", **other):
    row = dict.fromkeys(SCHEMAS["ledger_transactions"].fieldNames())
    row |= {"id": i, "external_id": f"e-{i}", "amount": Decimal(amount), "status": "settled",
            "type": "pix", "source_institution": source, "destination_institution": destination,
            "created_at": NOON} | other
    return tuple(row.values())


def _ledger(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMAS["ledger_transactions"])


def test_net_settlement_restores_codes_and_lists_undated(spark):
    configs = spark.createDataFrame([("1", "D+2"), ("00000002", "weekly")],
                                    "institution_code string, settlement_window string")
    tx = _ledger(spark, _payment("a"), _payment("b", "1", "1", "5.00"),
                 _payment("c", "2", "1"), _payment("d", "99999999"), _payment("e", status="failed"))
    got = {r.institution_code: (r.due_date, r.sent, r.received, r.net)
           for r in settlement.net_settlement(tx, configs).collect()}
    due = dt.date(2026, 5, 6)
    assert got == {"00000001": (due, Decimal("15.00"), Decimal("5.00"), Decimal("-10.00")),
                   "00000002": (due, Decimal("0.00"), Decimal("10.00"), Decimal("10.00"))}
    assert {r.id for r in settlement.without_due_date(tx, configs).collect()} == {"c", "d"}


def test_outages_count_repeated_payments_once(spark):
    def run(minute, status):
        return "ts_to_ch", status, NOON + dt.timedelta(minutes=minute)
    runs = spark.createDataFrame([run(0, "ok"), run(5, "ok"), run(70, "error"), run(90, "ok")],
                                 "pipeline string, status string, finished_at timestamp")
    late = {"created_at": NOON + dt.timedelta(minutes=89)}
    tx = _ledger(spark, _payment("a", **late), _payment("a", **late), _payment("b"))
    rows = monitoring.sync_outages(runs, tx.select("id", "created_at", "amount"),
                                   NOON + dt.timedelta(minutes=100)).collect()
    assert [(r.duration_s, r.up_at is None, r.failed_runs, r.payments, r.amount) for r in rows] == [
        (Decimal("5100.000000"), False, 1, 1, Decimal("10.00")),
        (Decimal("600.000000"), True, 0, 0, Decimal("0.00"))]


def test_letters_name_a_source_only_in_whole_json(spark):
    # Payloads made up for the test, some of them deliberately corrupted.
    payloads = {'{"id": "a"}': "a", '{"id": "a"': None, '{"id": "a"} x': None, '{"id": 5}': None,
                '{"id": "a"}} x': None, "[1]": None, "": None, '{"id": "a"}, {"id": "b"}': None}
    df = spark.createDataFrame([(p,) for p in payloads], "payload string")
    got = df.select("payload", repair_ops.letter_source(F.col("payload")).alias("id")).collect()
    assert {r.payload: r.id for r in got} == payloads


def test_second_repair_and_replay_find_nothing(spark, sf001):
    root = new_work_dir(spark, "test-repair")
    first = repair.copy_repair(spark, sf001, root).agg(F.sum("missing"), F.sum("changed")).first()
    assert sum(first) > 0
    second = repair.copy_repair(spark, sf001, root).agg(F.sum("missing"), F.sum("changed")).first()
    assert tuple(second) == (0, 0)

    root = new_work_dir(spark, "test-replay")
    repair.dead_letter_replay(spark, sf001, root)
    assert repair.dead_letter_replay(spark, sf001, root).filter("outcome = 'replayed'").count() == 0


def test_erasure_batch_removes_only_personal_data(spark):
    # People and tax ids are made up for the test.
    requests = spark.createDataFrame(
        [("r1", "111.222", "pending", NOON, None), ("r2", "-", "pending", NOON, None),
         ("r3", "333", "withdrawn", NOON, None)], SCHEMAS["erasure_requests"])
    accounts = spark.createDataFrame(
        [(a, "1", "00000001", doc, "Name", "checking", "active", NOON)
         for a, doc in (("x", "111222"), ("y", "333"), ("z", ""))], SCHEMAS["accounts"])
    users = spark.createDataFrame([(1, "Name", "11-12-22", "e", "active", NOON)], SCHEMAS["users"])
    ledger = _ledger(
        spark, _payment("a", source_account_id="x", metadata='{"holder_name":"N","n":1}'),
        _payment("b", metadata='{"cpf":"111222"}', created_at=None, amount="-1.00"),
        _payment("c", source_account_id="x", metadata='{"n":1}'),
        _payment("d", source_account_id="y", metadata='{"cpf":"333"}'))
    out = new_work_dir(spark, "test-erasure-batch")
    audit = privacy.erase_batch(requests, accounts, users, ledger, out)
    assert {tuple(r) for r in audit.collect()} == {("r1", 1, 1, 2, "erased"), ("r2", 0, 0, 0, "not_found")}
    days = spark.read.parquet(f"{out}/ledger_days")
    assert {(r.id, r.metadata) for r in days.collect()} == {
        ("a", '{"n":1}'), ("b", "{}"), ("c", '{"n":1}'), ("d", '{"cpf":"333"}')}
    held = spark.read.parquet(f"{out}/accounts")
    assert {(r.id, r.holder_document) for r in held.collect()} == {
        ("x", ANONYMIZED), ("y", "333"), ("z", "")}
    again = privacy.erase_batch(spark.read.parquet(f"{out}/erasure_requests"), accounts, users,
                                ledger, new_work_dir(spark, "test-erasure-batch"))
    assert again.count() == 0


def test_repeated_night_changes_nothing(spark, sf0001):
    out = new_work_dir(spark, "test-nights")
    maintenance.nightly_maintenance(spark, sf0001, nights=1, out=out)

    def digests():
        tables = [read_ledger_table(spark, f"{out}/ledger"), spark.read.parquet(f"{out}/volume_hourly"),
                  spark.read.parquet(f"{out}/settlement_daily")]
        return [table_digest(t).first().checksum for t in tables]

    before = digests()
    arrived, _ = maintenance.split_ledger(load(spark, sf0001, "ledger_transactions"))
    maintenance.run_night(spark, arrived, out, dt.datetime(2026, 6, 21), 90)
    assert digests() == before


def test_compaction_report_matches_the_compacted_copy(spark, sf0001):
    out = new_work_dir(spark, "test-compaction")
    report = lifecycle.compaction_report(spark, sf0001, out=out).collect()
    left = {r.month: r["count"] for r in spark.read.parquet(f"{out}/copy").groupBy("month").count().collect()}
    assert {r.month: r.rows_after for r in report} == left
    assert any(r.rows_after < r.rows_before for r in report)


def test_partition_counts_load_the_copy_once(spark, sf0001, monkeypatch):
    loaded = []
    store = lifecycle.store_versions
    monkeypatch.setattr(lifecycle, "store_versions", lambda rows, out: (loaded.append(out), store(rows, out)))
    out = new_work_dir(spark, "test-counts")
    counts = {r.table_name: r for r in lifecycle.stored_partition_counts(spark, sf0001, out=out).collect()}
    assert loaded == [out] and set(counts) == {"ledger", "copy", "copy_compacted"}
    versions = load(spark, sf0001, "transaction_versions")
    assert counts["copy"].rows == versions.select("ingest_seq").distinct().count()
    assert counts["copy_compacted"].rows == stored(spark, f"{out}/copy").count() < counts["copy"].rows
    assert counts["copy_compacted"].partitions == counts["copy"].partitions
