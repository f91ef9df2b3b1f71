"""Table lifecycle as DataFrame steps: refresh windows, retention plans,
compaction, deletes and restores.

The file-level work (which partitions to rewrite, staging, removal of
emptied partitions) lives in :mod:`payflux.plans.lifecycle`; these
functions only say which rows a partition holds afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflux.operators.ledger import current_copy
from payflux.sources.schemas import VERSION_COLUMNS


def _floor(t: dt.datetime, grain: str) -> dt.datetime:
    if grain == "hour":
        return t.replace(minute=0, second=0, microsecond=0)
    return t.replace(hour=0, minute=0, second=0, microsecond=0)


def whole_buckets(lo: dt.datetime, hi: dt.datetime, grain: str) -> tuple[dt.datetime, dt.datetime]:
    """First and end (exclusive) bucket lying wholly inside ``[lo, hi)``."""
    step = dt.timedelta(hours=1) if grain == "hour" else dt.timedelta(days=1)
    first = _floor(lo, grain)
    if first < lo:
        first += step
    end = _floor(hi, grain)
    return first, max(first, end)


def refresh_window(as_of: dt.datetime, start_offset: dt.timedelta, end_offset: dt.timedelta,
                   start: dt.datetime | None, end: dt.datetime | None,
                   grain: str) -> tuple[dt.datetime, dt.datetime]:
    """The buckets a refresh recomputes: an explicit range or trailing offsets."""
    lo = start if start is not None else as_of - start_offset
    hi = end if end is not None else as_of - end_offset
    return whole_buckets(lo, hi, grain)


def in_range(col: str, lo, hi) -> Column:
    return (F.col(col) >= F.lit(lo)) & (F.col(col) < F.lit(hi))


def retention_plan(ledger: DataFrame, hourly: DataFrame, daily: DataFrame,
                   as_of: dt.datetime, keep_days: int) -> DataFrame:
    """One row per day holding ledger rows: rows, expired, covered, action.

    A day is covered when both rollups account for all its ledger rows
    (their ``tx_count`` sums for the day equal the day's row count).
    """
    cutoff = as_of - dt.timedelta(days=keep_days)
    days = ledger.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"))
    h = hourly.groupBy(F.to_date("bucket").alias("day")).agg(F.sum("tx_count").alias("_h"))
    d = daily.groupBy(F.to_date("bucket").alias("day")).agg(F.sum("tx_count").alias("_d"))
    plan = days.join(h, "day", "left").join(d, "day", "left")
    day_end = F.to_timestamp(F.date_add("day", 1))
    expired = day_end <= F.lit(cutoff)
    covered = F.coalesce((F.col("_h") == F.col("rows")) & (F.col("_d") == F.col("rows")),
                         F.lit(False))
    return plan.select("day", F.col("rows").cast("bigint").alias("rows"),
                       expired.alias("expired"), covered.alias("covered"),
                       F.when(expired & covered, "drop").otherwise("keep").alias("action")
                       ).orderBy("day")


def compact_versions(rows: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Cold rows keep only their current version; newer rows are all kept.

    Exact repeats (same ``ingest_seq``) are kept once in both parts.
    """
    rows = rows.dropDuplicates(["ingest_seq"])
    cold = rows.filter(F.col("created_at") < F.lit(cutoff))
    hot = rows.filter(~(F.col("created_at") < F.lit(cutoff)) | F.col("created_at").isNull())
    kept = current_copy(cold).select(*VERSION_COLUMNS)
    return kept.unionByName(hot.select(*VERSION_COLUMNS))


def delete_predicate(lo=None, hi=None, marker_key: str | None = None,
                     marker_value: str | None = None) -> Column:
    """Rows to delete: time range and/or a top-level metadata marker.

    A NULL predicate (for example NULL metadata) keeps the row.
    """
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("created_at") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("created_at") < F.lit(hi))
    if marker_key is not None:
        keys = F.from_json("metadata", "map<string, string>")
        cond = cond & (keys.getItem(marker_key) == F.lit(marker_value))
    return F.coalesce(cond, F.lit(False))

