"""Filling a new analytical copy from the whole ledger, window by window.

Every window of 24 hours is committed on its own, after its rows are written.
A backfill that was stopped goes on with the windows that have no commit.
Several windows share a Spark job, and a job that failed midway writes its own
windows again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payflux.operators import sync as ops
from payflux.plans.common import load
from payflux.plans.sync import RUN_PIPELINE
from payflux.session import new_work_dir, prepare
from payflux.sources.schemas import VERSION_COLUMNS
from payflux.sources.storage import exists

WINDOW = dt.timedelta(hours=24)
#: Number of the part that holds rows without a creation time.
UNDATED = -1

_COMMIT = "part int, window_start timestamp, window_end timestamp, rows_read bigint, " \
          "rows_written bigint, amount_written decimal(28,2), dead_lettered bigint"


def committed(spark: SparkSession, path: str) -> DataFrame:
    """The committed windows of the backfill at ``path``."""
    if not exists(spark, f"{path}/windows"):
        return spark.createDataFrame([], _COMMIT)
    return spark.read.schema(_COMMIT).parquet(f"{path}/windows").dropDuplicates(["part"])


def copied(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the new copy in committed windows."""
    rows = spark.read.parquet(f"{path}/copy")
    return rows.join(committed(spark, path).select("part"), "part", "left_semi").select(*VERSION_COLUMNS)


def _part(first: dt.datetime) -> Column:
    """Number of the window that a row was created in."""
    since = F.unix_micros("created_at") - F.unix_micros(F.lit(first).cast("timestamp"))
    return F.floor(since / F.lit(WINDOW // dt.timedelta(microseconds=1))).cast("int")


def _put(rows: DataFrame, path: str) -> None:
    """Write the partitions present in ``rows``, over what a failed attempt left of them."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path)


def _fill(source: DataFrame, path: str, parts: list[int], first: dt.datetime | None) -> None:
    """Copy the rows of consecutive windows, then commit each of them."""
    spark = source.sparkSession
    if parts == [UNDATED]:
        rows = source.filter(F.col("created_at").isNull()).withColumn("part", F.lit(UNDATED))
    else:
        rows = source.filter((F.col("created_at") >= F.lit(first + parts[0] * WINDOW))
                             & (F.col("created_at") < F.lit(first + (parts[-1] + 1) * WINDOW))) \
            .withColumn("part", _part(first))
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    valid, bad = ops.route(ops.distinct_source_rows(rows), RUN_PIPELINE, now, keep=["part"])
    if parts != [UNDATED]:
        # Row numbers start above those of all earlier windows.
        numbered = ops.number_rows(ops.to_versioned(valid), (parts[0] + 1) << 43)
        # Sorted by time, so that a window is a few files, and a busy one several.
        _put(numbered.withColumn("part", _part(first)).repartitionByRange("part", "created_at"), f"{path}/copy")
    _put(bad.repartitionByRange("part"), f"{path}/dead_letters")

    windows = spark.createDataFrame(
        [(p, first and first + p * WINDOW, first and first + (p + 1) * WINDOW) if p != UNDATED else (p, None, None)
         for p in parts], "part int, window_start timestamp, window_end timestamp")
    mine = F.col("part").between(parts[0], parts[-1])
    written = _rows(spark, f"{path}/copy", "part int, amount decimal(18,2)").filter(mine).groupBy("part").agg(
        F.count(F.lit(1)).alias("rows_written"), F.sum("amount").alias("amount_written"))
    lost = _rows(spark, f"{path}/dead_letters", "part int").filter(mine).groupBy("part") \
        .agg(F.count(F.lit(1)).alias("dead_lettered"))
    counts = windows.join(written, "part", "left").join(lost, "part", "left").na.fill(0)
    counts.withColumn("rows_read", F.col("rows_written") + F.col("dead_lettered")).select(
        *[F.col(f.name).cast(f.dataType) for f in committed(spark, path).schema.fields]) \
        .coalesce(1).write.mode("append").parquet(f"{path}/windows")


def _rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def backfill(source: DataFrame, path: str, windows_per_job: int = 64, jobs: int | None = None) -> None:
    """Copy all windows of ``source`` that the backfill at ``path`` has not committed.

    With ``jobs``, it stops after so many. The first start fixes where the
    windows begin. Once complete, a further run reads no window.
    """
    spark = source.sparkSession
    done = {r.part: r.window_start for r in committed(spark, path).select("part", "window_start").collect()}
    first, last = source.agg(F.min("created_at"), F.max("created_at")).first()
    if done.get(0):
        first = done[0]
    count = (last - first) // WINDOW + 1 if first is not None else 0
    open_parts = [p for p in range(count) if p not in done]
    groups = [] if UNDATED in done else [[UNDATED]]
    for p in open_parts:
        if groups and groups[-1][-1] == p - 1 and p and len(groups[-1]) < windows_per_job:
            groups[-1].append(p)
        else:
            groups.append([p])
    for parts in groups[:jobs]:
        _fill(source, path, parts, first)


def copy_backfill(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Fill a new analytical copy from the ledger; one line per window of 24 hours.

    With the same ``out``, a stopped backfill goes on where it broke off.
    """
    prepare(spark)
    out = out or new_work_dir(spark, "copy_backfill")
    backfill(load(spark, data_dir, "ledger_transactions"), out)
    return committed(spark, out).filter(F.col("part") != UNDATED).drop("part")
