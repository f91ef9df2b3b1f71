"""Gap-filled hourly series.

The grid of buckets is generated (``sequence`` + ``explode``) and joined to
the aggregated counts, so windows only ever run over the grid: one row per
bucket, a size fixed by the ``hours`` parameter and not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payflux.operators.ledger import created_between


def _hour_floor(t: dt.datetime) -> dt.datetime:
    return t.replace(minute=0, second=0, microsecond=0)


def hourly_grid(spark: SparkSession, end: dt.datetime, hours: int) -> DataFrame:
    """``hours`` hourly buckets ending before the hour of ``end``."""
    hi = _hour_floor(end)
    lo = hi - dt.timedelta(hours=hours)
    return spark.range(hours).select(
        (F.lit(lo) + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("bucket"))


def hourly_counts(ledger: DataFrame, as_of: dt.datetime, hours: int = 48,
                  rail: str | None = None) -> DataFrame:
    """Observed hourly counts and sums inside the window (empty hours absent)."""
    hi = _hour_floor(as_of)
    lo = hi - dt.timedelta(hours=hours)
    rows = created_between(ledger, lo, hi)
    if rail is not None:
        rows = rows.filter(F.col("type") == rail)
    return rows.groupBy(F.date_trunc("hour", "created_at").alias("bucket")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amt"))


def _series(ledger, as_of, hours, rail):
    spark = ledger.sparkSession
    grid = hourly_grid(spark, as_of, hours)
    counts = hourly_counts(ledger, as_of, hours, rail)
    # The grid is bounded by `hours`; the counts side has at most that many rows.
    return grid.join(F.broadcast(counts), "bucket", "left")


def gapfill_zero(ledger: DataFrame, as_of: dt.datetime, hours: int = 48,
                 rail: str | None = None) -> DataFrame:
    """Every bucket of the window; empty buckets get 0 and 0.00."""
    s = _series(ledger, as_of, hours, rail)
    return s.select("bucket", F.coalesce("_n", F.lit(0)).cast("bigint").alias("tx_count"),
                    F.coalesce("_amt", F.lit(0)).cast("decimal(28,2)").alias("total_amount")
                    ).orderBy("bucket")


def gapfill_locf(ledger: DataFrame, as_of: dt.datetime, hours: int = 48,
                 rail: str | None = None) -> DataFrame:
    """Empty buckets carry the last observed count forward (NULL before any)."""
    s = _series(ledger, as_of, hours, rail)
    w = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    return s.select("bucket", F.last("_n", ignorenulls=True).over(w).cast("bigint")
                    .alias("tx_count_locf")).orderBy("bucket")


def gapfill_interpolate(ledger: DataFrame, as_of: dt.datetime, hours: int = 48,
                        rail: str | None = None) -> DataFrame:
    """Empty buckets on the straight line between the nearest observed ones."""
    s = _series(ledger, as_of, hours, rail)
    s = s.withColumn("_t", F.when(F.col("_n").isNotNull(), F.unix_seconds("bucket")))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.orderBy("bucket").rowsBetween(0, Window.unboundedFollowing)
    s = (s.withColumn("_c0", F.last("_n", True).over(before))
         .withColumn("_t0", F.last("_t", True).over(before))
         .withColumn("_c1", F.first("_n", True).over(after))
         .withColumn("_t1", F.first("_t", True).over(after)))
    t = F.unix_seconds("bucket")
    interp = F.col("_c0") + (F.col("_c1") - F.col("_c0")) * (t - F.col("_t0")) / (
        F.col("_t1") - F.col("_t0"))
    value = F.when(F.col("_n").isNotNull(), F.col("_n").cast("double")).otherwise(
        interp.cast("double"))
    return s.select("bucket", value.alias("tx_count_interp")).orderBy("bucket")
