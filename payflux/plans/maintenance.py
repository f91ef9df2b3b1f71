"""The nightly cycle over the standing ledger and its rollups.

Tables below ``out``: ``ledger`` (by day), ``volume_hourly`` (by day) and
``settlement_daily`` (by month), in the layout that the rollup reports read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payflux.operators import lifecycle as ops
from payflux.operators import rollups
from payflux.operators.ledger import created_between
from payflux.operators.loads import split_ledger
from payflux.plans.common import as_of_or_default, load
from payflux.plans.lifecycle import refresh_daily, refresh_hourly
from payflux.plans.loads import LEDGER_SORT, read_ledger_table
from payflux.plans.rollups import (
    DAILY_COLUMNS, HOURLY_COLUMNS, store_settlement_daily, store_volume_hourly,
)
from payflux.session import new_work_dir, prepare
from payflux.sources.writers import drop_partitions, replace_table, rewrite_partitions, stored

DAY, HOUR = dt.timedelta(days=1), dt.timedelta(hours=1)


def _midnight(t: dt.datetime) -> dt.datetime:
    return t.replace(hour=0, minute=0, second=0, microsecond=0)


def add_day(spark: SparkSession, arrived: DataFrame, out: str, t: dt.datetime) -> None:
    """Put the rows of ``[t - 1 day, t)`` into the stored ledger; again changes nothing."""
    lo = t - DAY
    touched = sorted({lo.date().isoformat(), (t - dt.timedelta(microseconds=1)).date().isoformat()})
    days = read_ledger_table(spark, f"{out}/ledger").filter(F.col("day").isin(*touched))
    kept = days.filter(~ops.in_range("created_at", lo, t))
    new = kept.unionByName(created_between(arrived, lo, t))
    rewrite_partitions(new, f"{out}/ledger", "day", touched, f"{out}/staging", LEDGER_SORT)


def drop_expired(spark: SparkSession, out: str, t: dt.datetime, keep_days: int) -> None:
    """Drop raw days that ended ``keep_days`` before ``t`` and that both rollups cover."""
    end = _midnight(t - keep_days * DAY)
    old = created_between(read_ledger_table(spark, f"{out}/ledger"), hi=end)
    hourly = stored(spark, f"{out}/volume_hourly").filter(F.col("bucket") < F.lit(end))
    daily = stored(spark, f"{out}/settlement_daily").filter(F.col("bucket") < F.lit(end))
    plan = ops.retention_plan(old, hourly, daily, t, keep_days)
    expired = [r.day.isoformat() for r in plan.filter("action = 'drop'").select("day").collect()]
    drop_partitions(spark, f"{out}/ledger", "day", expired)


def run_night(spark: SparkSession, arrived: DataFrame, out: str, t: dt.datetime,
              keep_days: int) -> None:
    """One night ending at ``t``: add the day, refresh both rollups, drop expired days.

    Refreshes start no earlier than the raw days that the night before kept.
    """
    add_day(spark, arrived, out, t)
    oldest = _midnight(t - DAY - keep_days * DAY)
    for refresh, name, back, lag, grain in (
            (refresh_hourly, "volume_hourly", 3 * DAY, HOUR, "hour"),
            (refresh_daily, "settlement_daily", 7 * DAY, DAY, "day")):
        lo, hi = ops.whole_buckets(max(t - back, oldest), t - lag, grain)
        if lo < hi:
            ledger = created_between(read_ledger_table(spark, f"{out}/ledger"), lo, hi)
            refresh(spark, ledger, f"{out}/{name}", lo, hi, f"{out}/staging", oldest)
    drop_expired(spark, out, t, keep_days)


def nightly_maintenance(spark: SparkSession, data_dir: str, as_of=None, nights: int = 7,
                        keep_days: int = 90, out: str | None = None) -> DataFrame:
    """Run the last ``nights`` nights up to ``as_of``; what each table holds afterwards."""
    prepare(spark)
    out = out or new_work_dir(spark, "nightly_maintenance")
    end = as_of_or_default(as_of)
    start = end - nights * DAY
    arrived, _ = split_ledger(load(spark, data_dir, "ledger_transactions"))
    replace_table(created_between(arrived, hi=start), f"{out}/ledger", ["day"], LEDGER_SORT)
    ledger = read_ledger_table(spark, f"{out}/ledger")
    store_volume_hourly(rollups.volume_hourly(ledger), f"{out}/volume_hourly")
    store_settlement_daily(rollups.settlement_daily(ledger), f"{out}/settlement_daily")
    for night in range(1, nights + 1):
        run_night(spark, arrived, out, start + night * DAY, keep_days)

    def held(name: str, rows: DataFrame, at: str, count, amount: str) -> DataFrame:
        return rows.agg(F.to_date(F.min(at)).alias("first_day"), F.to_date(F.max(at)).alias("last_day"),
                        F.coalesce(count, F.lit(0)).cast("bigint").alias("tx_count"),
                        F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)").alias("total_amount")) \
            .select(F.lit(name).alias("table_name"), "*")

    hourly = stored(spark, f"{out}/volume_hourly").select(*HOURLY_COLUMNS)
    daily = stored(spark, f"{out}/settlement_daily").select(*DAILY_COLUMNS)
    return held("ledger", read_ledger_table(spark, f"{out}/ledger"), "created_at",
                F.count(F.lit(1)), "amount") \
        .unionByName(held("volume_hourly", hourly, "bucket", F.sum("tx_count"), "total_amount")) \
        .unionByName(held("settlement_daily", daily, "bucket", F.sum("tx_count"), "total_amount"))
