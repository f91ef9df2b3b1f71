"""Incremental backups of the ledger: a chain of manifests over changed days.

A backup writes only the days that differ from the one before. Its manifest
lists every day of the ledger with the day's digest and the backup that holds
its rows, so any backup is restored in full from the folders it names, and no
folder is ever changed. Rows are sorted by day, so reading a few days of a
large backup skips the files of the others.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payflux.functions.columns import row_digest
from payflux.operators.ledger import ledger_rows
from payflux.plans.common import as_of_or_default, load
from payflux.session import new_work_dir, prepare
from payflux.sources.schemas import LEDGER_COLUMNS
from payflux.sources.storage import list_partitions
from payflux.sources.writers import write_new, write_partitioned

_NAME = "%Y%m%dT%H%M%S%f"


def ledger_at(ledger: DataFrame, at: dt.datetime) -> DataFrame:
    """The ledger as it was at ``at``: later payments missing, later settlements still pending."""
    pending = F.col("settled_at") >= F.lit(at)
    return ledger.filter(F.col("created_at") < F.lit(at)).withColumns({
        "status": F.when(pending, F.lit("pending")).otherwise(F.col("status")),
        "settled_at": F.when(~pending, F.col("settled_at"))})


def day_digests(ledger: DataFrame) -> DataFrame:
    """Rows and two order-independent digests of all values per day."""
    first, second = row_digest(list(LEDGER_COLUMNS))
    return ledger.groupBy("day").agg(
        F.count(F.lit(1)).alias("held"), F.sum(first.cast("decimal(20,0)")).alias("first"),
        F.sum(second.cast("decimal(20,0)")).alias("second"))


def manifest(spark: SparkSession, path: str, backup: str) -> DataFrame:
    """Days of a backup with rows, digests and the backup that holds them (``place``)."""
    return spark.read.parquet(f"{path}/manifests/backup={backup}")


def back_up(ledger: DataFrame, path: str, at: dt.datetime) -> str:
    """Add a backup of ``ledger`` (with its ``day``) to the chain at ``path``; returns its name.

    The manifest is written last, so a backup that failed midway is not part
    of the chain and can be taken again.
    """
    spark, name = ledger.sparkSession, at.strftime(_NAME)
    place = f"{name}-{uuid.uuid4().hex[:8]}"  # a new one for each attempt
    earlier = [b for b in list_partitions(spark, f"{path}/manifests", "backup") if b < name]
    days = day_digests(ledger)
    if earlier:
        before = manifest(spark, path, earlier[-1]).select(
            F.col("day").alias("of"), *[F.col(c).alias(f"old_{c}") for c in ("held", "first", "second", "place")])
        same = F.col("day") == F.col("of")
        for c in ("held", "first", "second"):
            same = same & (F.col(c) == F.col(f"old_{c}"))
        days = days.join(before, same, "left").select(
            "day", "held", "first", "second", F.coalesce("old_place", F.lit(place)).alias("place"))
    else:
        days = days.withColumn("place", F.lit(place))
    planned = write_new(days.coalesce(1), f"{path}/planned/{place}")
    changed = [r.day for r in planned.filter(F.col("place") == place).select("day").collect()]
    rows = ledger.filter(F.col("day").isin(changed))
    write_partitioned(rows, f"{path}/days/place={place}", sort_by=["day", "created_at", "id"])
    write_new(planned, f"{path}/manifests/backup={name}")
    return name


def restored(spark: SparkSession, path: str, backup: str) -> DataFrame:
    """The whole ledger as a backup found it, read from the folders that its manifest names."""
    places: dict[str, list[dt.date]] = {}
    for r in manifest(spark, path, backup).select("place", "day").collect():
        places.setdefault(r.place, []).append(r.day)
    wanted = [(F.col("place") == place) & F.col("day").isin(days) for place, days in places.items()]
    return spark.read.parquet(f"{path}/days").filter(reduce(or_, wanted, F.lit(False))) \
        .select(*LEDGER_COLUMNS, "day")


def incremental_backup(spark: SparkSession, data_dir: str, as_of=None, nights: int = 7,
                       out: str | None = None) -> DataFrame:
    """Back up the ledger on the ``nights`` before ``as_of``, then restore and compare each night."""
    prepare(spark)
    out = out or new_work_dir(spark, "backup")
    last = as_of_or_default(as_of)
    taken = [last - dt.timedelta(days=n) for n in range(nights - 1, -1, -1)]
    rows = ledger_rows(load(spark, data_dir, "ledger_transactions")).withColumn("day", F.to_date("created_at"))
    write_partitioned(rows, f"{out}/ledger", sort_by=["day", "created_at", "id"])
    ledger = spark.read.parquet(f"{out}/ledger")
    names = [back_up(ledger_at(ledger, at), out, at) for at in taken]

    lines = None
    for name, at in zip(names, taken):
        kept = manifest(spark, out, name)
        again = day_digests(restored(spark, out, name)).select(
            F.col("day").alias("of"), *[F.col(c).alias(f"again_{c}") for c in ("held", "first", "second")])
        equal = F.lit(True)
        for c in ("held", "first", "second"):
            equal = equal & F.col(c).eqNullSafe(F.col(f"again_{c}"))
        copied = F.startswith(F.col("place"), F.lit(name))
        line = kept.join(again, F.col("day") == F.col("of"), "full_outer").agg(
            F.lit(at).cast("timestamp").alias("taken_at"), F.count("day").alias("ledger_days"),
            F.coalesce(F.sum("held"), F.lit(0)).alias("ledger_rows"), F.count_if(copied).alias("copied_days"),
            F.coalesce(F.sum(F.when(copied, F.col("held"))), F.lit(0)).alias("copied_rows"),
            F.coalesce(F.sum("again_held"), F.lit(0)).alias("restored_rows"),
            F.coalesce(F.bool_and(equal), F.lit(True)).alias("matches"))
        lines = line if lines is None else lines.unionByName(line)
    return lines
