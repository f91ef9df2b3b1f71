"""Small hand-built cases with known answers, and brute-force cross-checks.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from payflux.functions.numeric import round_ratio
from payflux.operators import copy_reports, monitoring, rollups, timeseries
from payflux.operators.ledger import current_copy, ledger_rows
from payflux.operators.quantiles import exact_percentiles, log_bucket
from payflux.sources.schemas import SCHEMAS

T0 = dt.datetime(2026, 6, 20, 10, 0, 0)


def ledger_row(i, created_at, amount="10.00", status="settled", type_="pix", src="00000001",
               dst="00000002", settled_at=None, metadata=None, currency="BRL"):
    return (f"id-{i}", f"ext-{i}", Decimal(amount) if amount is not None else None, currency,
            status, type_, src, dst, None, None, created_at, settled_at, metadata)


def ledger_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["ledger_transactions"])


def version_row(i, created_at, status, version, seq, src="00000001", type_="pix",
                amount="10.00", settled_at=None):
    return (f"id-{i}", f"ext-{i}", Decimal(amount), "BRL", status, type_, src, "00000002", None,
            None, created_at, settled_at, version, seq)


def versions_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["transaction_versions"])


def test_round_ratio_exact_ties(spark):
    df = spark.createDataFrame([(1, 8), (3, 8), (-1, 8), (5, 1000), (7, 0)], "n long, d long")
    got = df.select(round_ratio(F.col("n"), F.col("d"), 2, "half_even").alias("e"),
                    round_ratio(F.col("n"), F.col("d"), 2, "half_up").alias("u")).collect()
    assert [r.e for r in got] == [Decimal("0.12"), Decimal("0.38"), Decimal("-0.12"),
                                  Decimal("0.00"), None]
    assert [r.u for r in got] == [Decimal("0.13"), Decimal("0.38"), Decimal("-0.13"),
                                  Decimal("0.01"), None]


def test_latest_version_keeps_newest(spark):
    t = dt.datetime(2026, 6, 20, 10, 0, 0)
    rows = [version_row(1, t, "pending", t, 1),
            version_row(1, t, "settled", t + dt.timedelta(seconds=12), 2,
                        settled_at=t + dt.timedelta(seconds=12)),
            version_row(1, t, "settled", t + dt.timedelta(seconds=12), 2,
                        settled_at=t + dt.timedelta(seconds=12)),
            version_row(2, t, "reversed", t, 5), version_row(2, t, "settled", t, 4)]
    out = copy_reports.latest_version(versions_df(spark, rows)).orderBy("id").collect()
    assert [(r.id, r.status) for r in out] == [("id-1", "settled"), ("id-2", "reversed")]
    again = copy_reports.latest_version(copy_reports.latest_version(versions_df(spark, rows)))
    assert again.count() == 2


def _brute_duplicates(rows, within):
    groups = {}
    for r in rows:
        groups.setdefault((r[2], r[6], r[7]), []).append(r)
    out = []
    for g in groups.values():
        g.sort(key=lambda r: (r[10], r[0]))
        for prev, cur in zip(g, g[1:]):
            if (cur[10] - prev[10]).total_seconds() <= within:
                out.append((cur[10], prev[10]))
    return sorted(out)


def test_gap_fill_known_series(spark):
    as_of = dt.datetime(2026, 6, 20, 5, 30)
    base = dt.datetime(2026, 6, 20, 0, 0)
    rows = ([ledger_row(i, base + dt.timedelta(hours=1, minutes=i)) for i in range(2)]
            + [ledger_row(10 + i, base + dt.timedelta(hours=3, minutes=i)) for i in range(6)])
    tx = ledger_rows(ledger_df(spark, rows))
    z = [r.tx_count for r in timeseries.gapfill_zero(tx, as_of, hours=5).collect()]
    lo = [r.tx_count_locf for r in timeseries.gapfill_locf(tx, as_of, hours=5).collect()]
    it = [r.tx_count_interp for r in timeseries.gapfill_interpolate(tx, as_of, hours=5).collect()]
    assert z == [0, 2, 0, 6, 0]
    assert lo == [None, 2, 2, 6, 6]
    assert it == [None, 2.0, 4.0, 6.0, None]


def test_day_over_day_known_case(spark):
    t = dt.datetime(2026, 6, 20, 12, 30)
    rows = []
    for i, st in enumerate(["settled", "settled", "settled", "failed"]):
        rows.append(version_row(i, t - dt.timedelta(minutes=i), st, t, i))
    for i, st in enumerate(["settled", "pending"]):
        rows.append(version_row(10 + i, t - dt.timedelta(hours=24, minutes=i), st, t, 10 + i))
    configs = spark.createDataFrame([], SCHEMAS["institution_configs"])
    out = copy_reports.pix_success_day_over_day(versions_df(spark, rows), configs).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.tx_today, r.success_pct_today, r.success_pct_yesterday, r.delta_pct) == \
        (4, Decimal("75.00"), Decimal("50.00"), Decimal("50.0"))


def test_pooled_latency_is_not_mean_of_means(spark):
    d1, d2 = dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 2)
    rows = [(d1, "00000001", 1, 1, 0, Decimal("1.00"), Decimal("10"), Decimal("10")),
            (d2, "00000001", 3, 3, 0, Decimal("1.00"), Decimal("90"), Decimal("40"))]
    daily = spark.createDataFrame(rows, "bucket timestamp, source_institution string, "
                                        "tx_count bigint, settled_count bigint, failed_count bigint, "
                                        "total_amount decimal(28,2), sum_latency_s decimal(28,6), "
                                        "max_latency_s decimal(28,6)")
    configs = spark.createDataFrame([], SCHEMAS["institution_configs"])
    out = rollups.top_institutions(daily, configs, dt.datetime(2026, 6, 3)).first()
    assert out.avg_latency_s == Decimal("25.0")


def test_funnel_without_settlements_has_null_latency(spark):
    rows = [version_row(i, T0, "pending", T0, i) for i in range(3)]
    state = rollups.status_funnel_state(current_copy(versions_df(spark, rows)))
    out = rollups.status_funnel_report(state).first()
    assert (out.tx, out.avg_settle_seconds) == (3, None)


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_percentiles_match_numpy(spark, seed):
    rnd = np.random.default_rng(seed)
    groups = np.where(rnd.random(3000) < 0.6, "hot", rnd.choice(["a", "b", "c"], 3000))
    values = rnd.integers(-50, 10_000_000, 3000)
    values[:40] = 7  # repeated values
    df = spark.createDataFrame([(str(g), int(v)) for g, v in zip(groups, values)],
                               "g string, v long")
    got = {r.g: (float(r.p50), float(r.p95), float(r.p99))
           for r in exact_percentiles(df, "v", ["g"], [0.5, 0.95, 0.99],
                                      ["p50", "p95", "p99"]).collect()}
    for g in set(groups.tolist()):
        vs = values[groups == g]
        want = np.quantile(vs, [0.5, 0.95, 0.99], method="linear")
        assert got[g] == pytest.approx(tuple(want), rel=1e-12, abs=1e-6)
    glob = exact_percentiles(df, "v", [], [0.95], ["p95"]).first().p95
    assert float(glob) == pytest.approx(float(np.quantile(values, 0.95)), abs=1e-6)


def test_extreme_values_leave_percentile_buckets_small(spark):
    values = [*np.random.default_rng(5).integers(1, 10_000_000, 5000).tolist(), 10 ** 17, -10 ** 17]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    largest = df.groupBy(log_bucket(F.col("v"))).count().agg(F.max("count")).first()[0]
    assert largest <= 10
    got = exact_percentiles(df, "v", [], [0.0, 0.5, 1.0], ["low", "mid", "high"]).first()
    assert [float(x) for x in got] == [-1e17, float(np.quantile(values, 0.5)), 1e17]


def test_amount_sketch_within_rank_error(spark):
    rnd = np.random.default_rng(3)
    amounts = np.round(np.exp(rnd.normal(4.2, 1.0, 20000)), 2)
    rows = [version_row(i, T0 + dt.timedelta(seconds=i), "settled", T0, i, amount=f"{a:.2f}")
            for i, a in enumerate(amounts)]
    state = rollups.daily_summary_state(current_copy(versions_df(spark, rows)))
    configs = spark.createDataFrame([], SCHEMAS["institution_configs"])
    rep = rollups.daily_summary_report(state, configs).first()
    lo, hi = np.quantile(amounts, [0.94, 0.96])
    assert lo - 0.01 <= rep.p95_amount <= hi + 0.01
    assert rep.tx == 20000


def test_lag_alert_fires_once_for_a_planted_episode(spark):
    base = dt.datetime(2026, 6, 10, 14, 0)
    rows = [(f"r{i}", "ts_to_ch", base + dt.timedelta(minutes=i), base + dt.timedelta(minutes=i),
             1, 1, 400.0 if 5 <= i < 40 else 0.0, 10, "ok", "") for i in range(0, 200, 1)]
    runs = spark.createDataFrame(rows, SCHEMAS["sync_runs"])
    out = monitoring.lag_alert(runs).collect()
    assert len(out) == 1
    assert out[0].pending_since == base + dt.timedelta(minutes=5)
    assert out[0].resolved_at == base + dt.timedelta(minutes=39 + 60)


def test_zero_volume_alert_cuts_at_business_hours(spark):
    base = dt.datetime(2026, 6, 18, 8, 0)
    times = [base, base + dt.timedelta(minutes=30), base + dt.timedelta(hours=26)]
    rows = [ledger_row(i, t) for i, t in enumerate(times)]
    tx = ledger_rows(ledger_df(spark, rows))
    whole = monitoring.zero_volume_alert(tx).collect()
    assert [(r.start, r.empty_minutes) for r in whole] == [
        (base + dt.timedelta(minutes=1), 29), (base + dt.timedelta(minutes=31), 26 * 60 - 31)]
    business = monitoring.zero_volume_alert(tx, 10, 9, 18).collect()
    assert [(r.start, r.end) for r in business] == [
        (dt.datetime(2026, 6, 18, 9, 0), dt.datetime(2026, 6, 18, 18, 0)),
        (dt.datetime(2026, 6, 19, 9, 0), dt.datetime(2026, 6, 19, 10, 0))]


def test_sketch_report_agrees_with_exact_mode(spark, sf001):
    from payflux.plans.common import current, load
    cur = current(spark, sf001, ["amount"])
    configs = load(spark, sf001, "institution_configs")
    sketch = {(r.source_institution, r.type): r for r in
              rollups.daily_summary_report(rollups.daily_summary_state(cur), configs).collect()}
    exact = {(r.source_institution, r.type): r for r in
             rollups.daily_summary_exact(cur, configs).collect()}
    assert sketch.keys() == exact.keys()
    for k, e in exact.items():
        s = sketch[k]
        assert (s.tx, s.total_amount, s.avg_amount) == (e.tx, e.total_amount, e.avg_amount)
        amounts = np.array(sorted(float(r.amount) for r in cur.filter(
            (F.col("source_institution") == k[0]) & (F.col("type") == k[1])).collect()))
        lo, hi = np.quantile(amounts, [0.94, 0.96])
        assert lo - 0.01 <= s.p95_amount <= hi + 0.01
        assert e.p95_amount == pytest.approx(round(float(np.quantile(amounts, 0.95)), 2), abs=0.011)
