"""Sources and sinks: delimited round trip, pruned time-range scans, writers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from payflux.plans.loads import store_ledger
from payflux.plans.common import load
from payflux.session import new_work_dir
from payflux.sources.bulk import read_delimited, write_delimited
from payflux.sources.schemas import LEDGER_COLUMNS, SCHEMAS
from payflux.sources.tables import scan_time_range
from tests import oracle


def test_delimited_round_trip_and_defaults(spark, sf0001):
    src = load(spark, sf0001, "ledger_transactions")
    out = new_work_dir(spark, "test-tsv")
    write_delimited(src, f"{out}/full")
    back = read_delimited(spark, f"{out}/full", "ledger_transactions")
    fill = src.select(*[F.coalesce("currency", F.lit("BRL")).alias("currency")
                        if c == "currency" else
                        F.coalesce("metadata", F.lit("{}")).alias("metadata")
                        if c == "metadata" else F.col(c) for c in LEDGER_COLUMNS])
    assert oracle.diff(back.toPandas(), fill.toPandas()) == []
    partial = [c for c in LEDGER_COLUMNS if c not in ("id", "currency", "metadata")]
    write_delimited(src.select(*partial), f"{out}/partial")
    loaded = read_delimited(spark, f"{out}/partial", "ledger_transactions", partial)
    assert [(f.name, f.dataType) for f in loaded.schema.fields] == \
        [(f.name, f.dataType) for f in SCHEMAS["ledger_transactions"].fields]
    assert loaded.filter(F.col("id").isNull() | (F.col("currency") != "BRL")
                         | (F.col("metadata") != "{}")).count() == 0
    assert loaded.select("id").distinct().count() == src.count()


def test_time_range_scan_prunes_partitions(spark, sf001):
    out = new_work_dir(spark, "test-scan")
    store_ledger(load(spark, sf001, "ledger_transactions"), out)
    lo, hi = dt.datetime(2026, 6, 1, 12), dt.datetime(2026, 6, 3)
    df = scan_time_range(spark, f"{out}/ledger", None, lo, hi)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    full = spark.read.parquet(f"{out}/ledger")
    want = full.filter((F.col("created_at") >= F.lit(lo)) & (F.col("created_at") < F.lit(hi)))
    assert df.count() == want.count() > 0
