"""Refreshing the hourly rollup of the analytical copy wherever deliveries changed it.

The trailing refresh window leaves older hours as stored, so a payment that
arrives weeks late never reaches its bucket. Here the deliveries since the
last refresh tell which hours to look at, however old.

The rollup is kept as one folder per refresh with the hours that it rewrote,
and a log of these hours. Readers take each hour from its last refresh, so
nothing is ever replaced or removed, and a refresh that failed midway is
invisible until its log is written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from payflux.functions.columns import hour_bucket
from payflux.operators import rollups
from payflux.operators.ledger import current_copy
from payflux.plans.common import load
from payflux.plans.rollups import HOURLY_COLUMNS
from payflux.session import new_work_dir, prepare
from payflux.sources.storage import exists

KEY = ["bucket", "type", "status"]
#: Deliveries of payments created from here on count as new by default.
NEW_SINCE = dt.datetime(2026, 3, 23)


def stored_rollup(spark: SparkSession, path: str) -> DataFrame:
    """The rollup as of its last refresh."""
    hours = spark.read.parquet(f"{path}/hours").groupBy(F.col("bucket").alias("of")) \
        .agg(F.max("refresh").alias("last"))
    return spark.read.parquet(f"{path}/rows") \
        .join(hours, (F.col("bucket") == F.col("of")) & (F.col("refresh") == F.col("last"))) \
        .select(*HOURLY_COLUMNS)


def _keep(rows: DataFrame, path: str, refresh: int) -> DataFrame:
    """Write one refresh's part of a table, replacing what a failed attempt left; read it back."""
    rows.withColumn("refresh", F.lit(refresh)).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("refresh").parquet(path)
    written = rows.sparkSession.read.schema(StructType([*rows.schema, StructField("refresh", IntegerType())])) \
        .parquet(path)
    return written.filter(F.col("refresh") == refresh).drop("refresh")


def _commit(spark: SparkSession, path: str, refresh: int, hours: DataFrame, last_seq: int) -> None:
    """Make a refresh valid for the ``hours`` that it rewrote."""
    line = spark.createDataFrame([(refresh, last_seq)], "refresh int, last_seq long")
    _keep(hours.select("bucket").distinct(), f"{path}/hours", refresh)
    line.coalesce(1).write.mode("append").parquet(f"{path}/refreshes")


def _hourly(versions: DataFrame) -> DataFrame:
    return rollups.volume_hourly(current_copy(versions, ["amount", "status"]))


def build(spark: SparkSession, versions: DataFrame, path: str) -> None:
    """Start a rollup at ``path`` from the deliveries in ``versions``."""
    last_seq = versions.agg(F.max("ingest_seq")).first()[0]
    rows = _keep(_hourly(versions), f"{path}/rows", 0)
    _commit(spark, path, 0, rows, -1 if last_seq is None else last_seq)


def refresh(spark: SparkSession, versions: DataFrame, path: str) -> DataFrame:
    """Bring the rollup at ``path`` up to date with ``versions``; returns the changed rows.

    Reads the deliveries since the last refresh, then all versions of the
    hours that they touch. Only hours whose figures changed are written, and
    an hour left without payments disappears.
    """
    number, seen = spark.read.parquet(f"{path}/refreshes") \
        .agg(F.max("refresh") + 1, F.max("last_seq")).first()
    new = versions.filter(F.col("ingest_seq") > seen)
    last_seq, first, last = new.agg(F.max("ingest_seq"), F.min("created_at"), F.max("created_at")).first()
    touched = new.select(hour_bucket().alias("bucket")).distinct()
    # The bounds reach the scan; the join then leaves only the touched hours.
    first, last = (F.lit(t).cast("timestamp") for t in (first, last))
    rows = versions.filter((F.col("created_at") >= F.date_trunc("hour", first))
                           & (F.col("created_at") < last + F.expr("INTERVAL 1 HOUR")))
    fresh = _hourly(rows.withColumn("bucket", hour_bucket()).join(touched, "bucket", "left_semi"))

    def side(rollup: DataFrame, name: str) -> DataFrame:
        return rollup.select(*KEY, F.col("tx_count").alias(f"{name}_count"),
                             F.col("total_amount").alias(f"{name}_amount"))

    stored = stored_rollup(spark, path).join(touched, "bucket", "left_semi")
    compared = side(stored, "old").join(side(fresh, "new"), KEY, "full_outer").select(*KEY, *[
        F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in (
            ("old_count", "bigint"), ("new_count", "bigint"),
            ("old_amount", "decimal(28,2)"), ("new_amount", "decimal(28,2)"))])
    compared = _keep(compared, f"{path}/comparisons", number)
    changed = compared.filter("old_count != new_count OR old_amount != new_amount")
    if last_seq is not None:
        rows = compared.join(changed.select("bucket").distinct(), "bucket", "left_semi")
        _keep(rows.filter("new_count > 0").select(
            *KEY, F.col("new_count").alias("tx_count"), F.col("new_amount").alias("total_amount")),
            f"{path}/rows", number)
        _commit(spark, path, number, changed, last_seq)
    return changed


def late_rollup_refresh(spark: SparkSession, data_dir: str, from_seq: int | None = None,
                        out: str | None = None) -> DataFrame:
    """Refresh the hourly volume buckets that deliveries from ``from_seq`` on changed.

    A rollup already kept in ``out`` is refreshed with what it has not seen
    yet; otherwise one is built first from the deliveries below ``from_seq``.
    """
    prepare(spark)
    versions = load(spark, data_dir, "transaction_versions")
    out = out or new_work_dir(spark, "late_rollup_refresh")
    if not exists(spark, f"{out}/refreshes"):
        if from_seq is None:
            from_seq = versions.filter(F.col("created_at") >= F.lit(NEW_SINCE)) \
                .agg(F.min("ingest_seq")).first()[0]
        build(spark, versions if from_seq is None else versions.filter(F.col("ingest_seq") < from_seq), out)
    return refresh(spark, versions, out)
