"""Load jobs: ledger, analytical copy, legacy tables and the reference snapshot.

Every job writes below ``out`` (default: a fresh folder under the session's
``spark.checkpoint.dir``) and returns what it reads back from storage.
Layout of an ``out`` folder::

    ledger/day=YYYY-MM-DD/...        ledger_quarantine/
    copy/month=YYYYMM/...            daily_summary_state/day=...  status_funnel_state/day=...
    legacy/<table>/                  legacy_quarantine/
    ref_institutions/<run>/          pipeline_runs/
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payflux.operators import loads as ops
from payflux.operators import rollups
from payflux.operators.dimensions import side_by_side
from payflux.operators.ledger import current_copy
from payflux.plans.common import load
from payflux.session import new_work_dir, prepare
from payflux.sources import dumps as dumps_source
from payflux.sources.schemas import (
    DEFAULT_CURRENCY, LEDGER_COLUMNS, LEGACY_TABLES, SCHEMAS, VERSION_COLUMNS,
)
from payflux.sources.storage import exists, list_partitions, partition_path
from payflux.sources.writers import replace_table, stored

LEDGER_SORT = ("source_institution", "type", "created_at", "id")
# Run-log rows are written partitioned by run, so re-running a step
# replaces its own row instead of adding another.
RUN_LOG_SCHEMA = T.StructType([*SCHEMAS["sync_runs"].fields,
                               T.StructField("run", T.StringType(), True)])


def store_ledger(raw: DataFrame, out: str) -> None:
    """Validate a raw ledger export and store it partitioned by day."""
    good, bad = ops.split_ledger(raw)
    replace_table(good, f"{out}/ledger", ["day"], LEDGER_SORT)
    replace_table(bad, f"{out}/ledger_quarantine")


def ledger_load_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load the raw ledger export and return the line written to the load's audit log."""
    raw = load(spark, data_dir, "ledger_transactions")
    out = out or new_work_dir(spark, "ledger_load_report")
    store_ledger(raw, out)
    counts = side_by_side(
        raw.agg(F.count(F.lit(1)).alias("rows_read")),
        read_ledger_table(spark, f"{out}/ledger").agg(F.count(F.lit(1)).alias("loaded")),
        stored(spark, f"{out}/ledger_quarantine").agg(F.count(F.lit(1)).alias("quarantined")))
    repeats = (F.col("rows_read") - F.col("loaded") - F.col("quarantined")).alias("repeats")
    line = counts.select("rows_read", repeats, "loaded", "quarantined").first()
    report = spark.createDataFrame(
        [line], "rows_read bigint, repeats bigint, loaded bigint, quarantined bigint")
    report.write.mode("append").parquet(f"{out}/load_audit")
    return report


LEDGER_TABLE_SCHEMA = T.StructType([*SCHEMAS["ledger_transactions"].fields,
                                    T.StructField("day", T.DateType(), True)])


def read_ledger_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored day-partitioned ledger (13 columns plus ``day``)."""
    return stored(spark, path, LEDGER_TABLE_SCHEMA).select(*LEDGER_COLUMNS, "day")


def ledger_load(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load the raw ledger export into a day-partitioned, validated ledger table."""
    raw = load(spark, data_dir, "ledger_transactions")
    out = out or new_work_dir(spark, "ledger_load")
    store_ledger(raw, out)
    return read_ledger_table(spark, f"{out}/ledger")


def store_states(current: DataFrame, out: str) -> None:
    """Rebuild both aggregate-state tables from ``current``."""
    replace_table(rollups.daily_summary_state(current), f"{out}/daily_summary_state",
                  ["day"], ["source_institution", "type"])
    replace_table(rollups.status_funnel_state(current), f"{out}/status_funnel_state",
                  ["day"], ["type", "status"])


def store_versions(versions: DataFrame, out: str) -> None:
    """Store delivered versions by month."""
    replace_table(ops.versions_with_month(versions), f"{out}/copy", ["month"], LEDGER_SORT)


def store_copy(versions: DataFrame, out: str) -> None:
    """Store delivered versions by month and rebuild the states of loaded days."""
    store_versions(versions, out)
    spark = versions.sparkSession
    copy = read_copy_table(spark, f"{out}/copy")
    store_states(current_copy(copy, ["amount", "status", "settled_at"]), out)


def read_copy_table(spark: SparkSession, path: str) -> DataFrame:
    return stored(spark, path).select(*VERSION_COLUMNS, "month")


def analytical_load(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Bulk-load delivered versions into the month-partitioned analytical copy."""
    versions = load(spark, data_dir, "transaction_versions")
    out = out or new_work_dir(spark, "analytical_load")
    store_copy(versions, out)
    return read_copy_table(spark, f"{out}/copy")


def store_legacy(tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Write the loaded legacy tables and their quarantine; return counts."""
    tagged = ops.validate_legacy(tables)
    spark = next(iter(tables.values())).sparkSession
    rejected = []
    for name, df in tagged.items():
        df = df.cache()
        replace_table(df.filter(F.col("rule").isNull()).drop("rule"), f"{out}/legacy/{name}")
        bad = df.filter(F.col("rule").isNotNull())
        rejected.append(bad.select(F.lit(name).alias("table_name"), "rule",
                                   F.to_json(F.struct(*tables[name].columns),
                                             {"ignoreNullFields": "false"}).alias("payload")))
        df.unpersist()
    q = rejected[0]
    for r in rejected[1:]:
        q = q.unionByName(r)
    replace_table(q, f"{out}/legacy_quarantine")
    parts = []
    qt = stored(spark, f"{out}/legacy_quarantine")
    for i, name in enumerate(tables):
        loaded = stored(spark, f"{out}/legacy/{name}").count()
        parts.append((name, loaded, i))
    counts = spark.createDataFrame(parts, "table_name string, rows_loaded bigint, _o int")
    rej = qt.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_rejected"))
    return (counts.join(rej, "table_name", "left")
            .select("table_name", "rows_loaded",
                    F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected"),
                    "_o").orderBy("_o").drop("_o"))


def legacy_load(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load the five legacy tables, rejecting rows that break declared rules."""
    tables = {t: load(spark, data_dir, t) for t in LEGACY_TABLES}
    out = out or new_work_dir(spark, "legacy_load")
    return store_legacy(tables, out)


def read_legacy_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    return stored(spark, f"{out}/legacy/{name}", SCHEMAS[name])


def refresh_reference(configs: DataFrame, out: str,
                      now: dt.datetime | None = None) -> DataFrame:
    """Publish a new institution snapshot and log the run.

    The snapshot is written to a new folder named after the run; readers
    take the newest complete folder (Spark writes ``_SUCCESS`` last), so
    they never see a partial snapshot.
    """
    spark = configs.sparkSession
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    synced = now or started
    snap = configs.select("institution_code", "institution_name", "short_name", "type",
                          "settlement_window",
                          F.when(F.col("active"), 1).otherwise(0).cast("int").alias("active"),
                          F.lit(synced).cast("timestamp").alias("synced_at"))
    run = synced.strftime("%Y%m%dT%H%M%S%f")
    snap.write.mode("errorifexists").parquet(f"{out}/ref_institutions/run={run}")
    current = read_reference(spark, f"{out}/ref_institutions")
    rows_read = configs.count()
    rows_written = current.count()
    finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    log = spark.createDataFrame(
        [(str(uuid.uuid4()), "pg_refs", started, finished, rows_read, rows_written, 0.0,
          int((finished - started).total_seconds() * 1000), "ok", "", run)],
        RUN_LOG_SCHEMA)
    log.write.mode("overwrite").partitionBy("run").option("partitionOverwriteMode", "dynamic") \
        .parquet(f"{out}/pipeline_runs")
    return current


def read_reference(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete institution snapshot under ``root``."""
    runs = [r for r in list_partitions(spark, root, "run")
            if exists(spark, f"{partition_path(root, 'run', r)}/_SUCCESS")]
    if not runs:
        raise FileNotFoundError(f"no complete snapshot under {root}")
    return spark.read.parquet(partition_path(root, "run", runs[-1]))


def reference_refresh(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Replace the institution reference snapshot from the legacy configs."""
    out = out or new_work_dir(spark, "reference_refresh")
    return refresh_reference(load(spark, data_dir, "institution_configs"), out)


IDENTITY_TABLES = ("institution_partners", "users", "legacy_accounts")
LEGACY_PARENTS = {
    "legacy_accounts": [("user_id", "users", "id"),
                        ("institution_code", "institution_configs", "institution_code")],
    "account_limits": [("account_id", "legacy_accounts", "id")],
    "institution_partners": [("institution_code", "institution_configs", "institution_code")],
}


def migration_report(source: dict[str, DataFrame], target: dict[str, DataFrame]) -> DataFrame:
    """Per table: counts, distinct keys, next identity, orphans and digest match."""
    spark = next(iter(source.values())).sparkSession
    parts = []
    for i, name in enumerate(source):
        s, t = source[name], target[name]
        key = s.columns[0]
        sd = ops.table_digest(s).withColumnRenamed("rows", "source_rows") \
            .withColumnRenamed("checksum", "_cs")
        td = ops.table_digest(t.select(*s.columns)).withColumnRenamed("rows", "target_rows") \
            .withColumnRenamed("checksum", "_ct")
        keys = s.agg(F.count_distinct(key).alias("distinct_keys"),
                     (F.max(key) + 1).alias("_next"))
        if name not in IDENTITY_TABLES:
            keys = keys.withColumn("_next", F.lit(None).cast("bigint"))
        orphan_cnt = F.lit(0).cast("bigint")
        cond = None
        marked = s
        for j, (col, parent, pcol) in enumerate(LEGACY_PARENTS.get(name, [])):
            pk = source[parent].select(F.col(pcol).alias(f"_p{j}")).distinct()
            marked = marked.join(pk, marked[col] == pk[f"_p{j}"], "left")
            miss = F.col(col).isNotNull() & F.col(f"_p{j}").isNull()
            cond = miss if cond is None else (cond | miss)
        orphans = marked.agg((F.count_if(cond) if cond is not None else orphan_cnt)
                             .cast("bigint").alias("orphans"))
        row = side_by_side(sd, td, keys, orphans)
        parts.append(row.select(F.lit(name).alias("table_name"), "source_rows", "target_rows",
                                F.col("distinct_keys").cast("bigint"),
                                F.col("_next").cast("bigint").alias("next_identity"),
                                "orphans", (F.col("_cs") == F.col("_ct")).alias("checksum_match"),
                                F.lit(i).alias("_o")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_o").drop("_o")


class MigrationFailed(ValueError):
    """The copy of the legacy tables doesn't agree with its source."""


def _record_migration(spark: SparkSession, report: DataFrame, out: str) -> list[str]:
    """Log the outcome of a check and where each copy's ids go on; returns the tables that fail."""
    lines = report.withColumn("failed", (F.col("source_rows") != F.col("target_rows")) | (F.col("orphans") > 0)
                              | ~F.col("checksum_match")).collect()
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    failed = [r.table_name for r in lines if r.failed]
    spark.createDataFrame(
        [(now, r.table_name, r.next_identity, r.failed, not failed) for r in lines],
        "checked_at timestamp, table_name string, next_identity bigint, failed boolean, released boolean") \
        .coalesce(1).write.mode("append").parquet(f"{out}/migrations")
    return failed


def migrated_table(spark: SparkSession, out: str, name: str) -> tuple[DataFrame, int | None]:
    """A migrated legacy table and the next id to give out in it.

    The copy is held back, with an error, unless the last check found that
    all tables agree with their source.
    """
    last = spark.read.parquet(f"{out}/migrations").filter(F.col("table_name") == name) \
        .orderBy(F.col("checked_at").desc()).first()
    if last is None or not last.released:
        raise MigrationFailed(f"the copy of {name!r} is held back: its migration failed")
    return read_legacy_table(spark, out, name), last.next_identity


def legacy_migration_check(spark: SparkSession, data_dir: str, out: str | None = None,
                           strict: bool = False) -> DataFrame:
    """Verify the legacy copy made by the legacy load against its source.

    The outcome is recorded, and :func:`migrated_table` gives the copy out only
    if no table differs or has orphans. With ``strict=True`` a failed migration
    also raises :class:`MigrationFailed`.
    """
    prepare(spark)
    source = {t: load(spark, data_dir, t) for t in LEGACY_TABLES}
    out = out or new_work_dir(spark, "legacy_migration")
    store_legacy(source, out)
    target = {t: read_legacy_table(spark, out, t) for t in LEGACY_TABLES}
    report = migration_report(source, target)
    failed = _record_migration(spark, report, out)
    if strict and failed:
        raise MigrationFailed(f"migration check failed for {failed}")
    return report


def ledger_text_load(spark: SparkSession, dumps: str, out: str | None = None) -> DataFrame:
    """Load the ledger from the text dumps in the folder ``dumps``; returns the stored table.

    Dumps leave out ``id`` and ``currency``: ids are made from the place of a
    line, and the currency is the declared default. Broken lines go to
    ``quarantine`` with file and line number. Each load is a new folder below
    ``out``, and readers take the last complete one, so it replaces earlier
    contents without removing a file that may still be in use.
    """
    prepare(spark)
    out = out or new_work_dir(spark, "ledger_text_load")
    schema = SCHEMAS["ledger_transactions"]
    load_dir = f"{out}/load={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    rows, broken = dumps_source.read_dump(
        spark, dumps, schema, [c for c in LEDGER_COLUMNS if c not in ("id", "currency")], f"{load_dir}/lines",
        {"id": dumps_source.place_uuid(F.col("file"), F.col("number")), "currency": F.lit(DEFAULT_CURRENCY)})
    broken.write.parquet(f"{load_dir}/quarantine")
    rows.write.parquet(f"{load_dir}/ledger")
    return read_text_load(spark, out)


def read_text_load(spark: SparkSession, out: str, table: str = "ledger") -> DataFrame:
    """The ledger, or its ``quarantine``, as of the last complete text load below ``out``."""
    loads = [v for v in list_partitions(spark, out, "load") if exists(spark, f"{out}/load={v}/ledger/_SUCCESS")]
    return spark.read.parquet(f"{out}/load={loads[-1]}/{table}")
