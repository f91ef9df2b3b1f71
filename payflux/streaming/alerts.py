"""The sync lag alert, raised while the run log streams in.

Sliding windows keep the highest lag of the past hour for every minute. Late
log entries change the windows they belong to as long as these are within the
watermark. Each batch works out the alert's episodes anew from the minutes
above the threshold and publishes those that are new, changed or withdrawn, so
an alert appears when it fires and is corrected later if need be.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payflux.operators.monitoring import alert_episodes
from payflux.session import new_work_dir, prepare
from payflux.sources.schemas import SCHEMAS
from payflux.sources.storage import exists
from payflux.sources.tables import table_path
from payflux.streaming.jobs import run_stream, stream_table

EPISODE = ("pending_since", "fired_at", "resolved_at", "peak_lag_s")
_PUBLISHED = "pending_since timestamp, fired_at timestamp, resolved_at timestamp, peak_lag_s double, " \
             "withdrawn boolean"
_TICKS = "tick timestamp, value double, newest timestamp"
_FILES = 8  # of a batch's part of a table, at most


def lag_by_minute(runs: DataFrame, lookback_minutes: int = 60, lateness: str = "31 days") -> DataFrame:
    """Highest lag of the runs that finished in the ``lookback_minutes`` up to each minute.

    A window includes its end but not its start, so times move back by the
    smallest step. ``newest`` is the latest finish among the runs. Runs that
    finished longer than ``lateness`` before the newest one seen are ignored.
    """
    at = F.col("finished_at") - F.expr("INTERVAL 1 MICROSECOND")
    window = F.window("at", f"{lookback_minutes} minutes", "1 minute")
    return runs.select(at.alias("at"), "lag_seconds", "finished_at").withWatermark("at", lateness) \
        .groupBy(window.alias("w")) \
        .agg(F.max("lag_seconds").alias("value"), F.max("finished_at").alias("newest")) \
        .select(F.col("w.end").alias("tick"), "value", "newest")


def _put(rows: DataFrame, path: str, batch: int, key: str) -> None:
    """Write a batch's part of a table; a repeated batch replaces its own part only.

    Rows are dealt to a few files by ``key`` only once they are worked out, which
    is left to as many tasks as the stream has.
    """
    rows.withColumn("batch", F.lit(batch)).repartition(_FILES, key).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)


def _kept(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    if not exists(spark, path):
        return spark.createDataFrame([], f"{schema}, batch int")
    rows = spark.read.schema(f"{schema}, batch int").parquet(path)
    return rows if before is None else rows.filter(F.col("batch") < before)


def standing_alerts(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The alerts below ``out`` as last published."""
    last = F.max_by(F.struct(*EPISODE[1:], "withdrawn"), "batch").alias("last")
    return _kept(spark, f"{out}/alerts", _PUBLISHED, before).groupBy("pending_since").agg(last) \
        .filter("NOT last.withdrawn").select("pending_since", *[f"last.{c}" for c in EPISODE[1:]])


def publish_alerts(spark: SparkSession, out: str, threshold: float, lookback_minutes: int,
                   hold_minutes: int) -> Callable[[DataFrame, int], None]:
    """Handler that keeps changed minutes and publishes changed alerts."""
    def handle(changed: DataFrame, batch: int) -> None:
        _put(changed, f"{out}/minutes", batch, "tick")
        minutes = _kept(spark, f"{out}/minutes", _TICKS, batch + 1)
        newest = minutes.agg(F.max("newest")).first()[0]
        if newest is None:
            return
        last = newest.replace(second=0, microsecond=0) + dt.timedelta(minutes=lookback_minutes)
        # The highest lag of a minute only ever grows.
        high = minutes.groupBy("tick").agg(F.max("value").alias("value")).filter(F.col("value") > threshold)
        now = alert_episodes(high, last, hold_minutes)
        then = standing_alerts(spark, out, batch)
        new = now.exceptAll(then).withColumn("withdrawn", F.lit(False))
        gone = then.join(now, "pending_since", "left_anti").withColumn("withdrawn", F.lit(True))
        _put(new.unionByName(gone), f"{out}/alerts", batch, "pending_since")
    return handle


def lag_alert_stream(spark: SparkSession, data_dir: str, threshold: float = 300.0,
                     lookback_minutes: int = 60, hold_minutes: int = 5, lateness: str = "31 days",
                     out: str | None = None, trigger: str = "once") -> DataFrame:
    """Raise the lag alert over the run log as a stream; returns the alerts as they stand.

    With the same ``out``, a new start goes on where the last one stopped.
    """
    prepare(spark)
    out = out or new_work_dir(spark, "lag_alert_stream")
    runs = stream_table(spark, table_path(data_dir, "sync_runs"), SCHEMAS["sync_runs"])
    run_stream(lag_by_minute(runs, lookback_minutes, lateness),
               publish_alerts(spark, out, threshold, lookback_minutes, hold_minutes),
               f"{out}/_checkpoint", trigger, mode="update")
    return standing_alerts(spark, out)
