"""Erasure jobs: mask data subjects and scrub personal keys from metadata.

Both jobs take the erasure requests as a DataFrame with a ``document``
column or a list of tax ids; by default they work off the pending rows of the
``erasure_requests`` table. They rewrite tables stored by this run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payflux.functions.columns import row_digest
from payflux.operators import erasure
from payflux.operators import privacy as ops
from payflux.operators.sync import distinct_source_rows
from payflux.plans.common import load
from payflux.plans.loads import LEDGER_SORT, read_ledger_table, store_ledger
from payflux.session import new_work_dir, prepare
from payflux.sources.schemas import ANONYMIZED, LEDGER_COLUMNS
from payflux.sources.storage import exists
from payflux.sources.writers import replace_table, rewrite_partitions, stored, write_new, write_partitioned


def pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax ids of the erasure requests that are still open."""
    return load(spark, data_dir, "erasure_requests").filter(F.col("status") == "pending") \
        .select("document")


def as_requests(spark: SparkSession, documents) -> DataFrame:
    """Erasure requests as a one-column DataFrame (``document``)."""
    if isinstance(documents, DataFrame):
        return documents.select(F.col(documents.columns[0]).cast("string").alias("document"))
    return spark.createDataFrame([(d,) for d in documents], "document string")


def _audit(spark, out, rows):
    stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(*r, stamp) for r in rows],
                          "table_name string, rows_changed bigint, requested_at timestamp") \
        .write.mode("append").parquet(f"{out}/erasure_audit")


def erase(spark: SparkSession, accounts: DataFrame, users: DataFrame, requests: DataFrame,
          out: str) -> DataFrame:
    """Mask matching subjects in both tables; write them and an audit row."""
    acc_new, acc_hits = ops.erase_subjects(accounts, requests, "id", "holder_document",
                                           "holder_name")
    usr_new, usr_hits = ops.erase_subjects(users, requests, "id", "document", "full_name")
    hits = acc_hits.select(F.lit("accounts").alias("table_name"), "row_id").unionByName(
        usr_hits.select(F.lit("users").alias("table_name"), "row_id"))
    replace_table(hits, f"{out}/erasure_matches")
    replace_table(acc_new, f"{out}/accounts")
    replace_table(usr_new, f"{out}/users")
    matches = stored(spark, f"{out}/erasure_matches")
    counts = {r.table_name: r.n for r in matches.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    _audit(spark, out, [("accounts", counts.get("accounts", 0)),
                        ("users", counts.get("users", 0))])
    return matches.orderBy("table_name", "row_id")


def subject_erasure(spark: SparkSession, data_dir: str, documents=None,
                    out: str | None = None) -> DataFrame:
    """Anonymize the requested subjects in accounts and legacy users."""
    prepare(spark)
    out = out or new_work_dir(spark, "subject_erasure")
    if documents is None:
        documents = pending_requests(spark, data_dir)
    return erase(spark, load(spark, data_dir, "accounts"), load(spark, data_dir, "users"),
                 as_requests(spark, documents), out)


def scrub(spark: SparkSession, ledger_table: str, accounts: DataFrame, requests: DataFrame,
          keys: Sequence[str], out: str) -> DataFrame:
    """Scrub personal keys in the stored ledger, rewriting affected days once.

    Days that an earlier run wrote stay on disk, personal data included, until
    the folders named by :func:`payflux.sources.writers.outdated` are removed.
    """
    ledger = read_ledger_table(spark, ledger_table)
    before = ops.holding_keys(ledger, keys).first().rows_with_keys
    affected = ops.scrub_rows(ledger, accounts, requests, keys)
    replace_table(affected.select("id", "created_at", "metadata", "day"),
                  f"{out}/scrubbed_rows")
    fixed = stored(spark, f"{out}/scrubbed_rows")
    days = [r.day.isoformat() for r in fixed.select("day").distinct().collect()]
    if days:
        cur = read_ledger_table(spark, ledger_table).filter(F.col("day").isin(*days))
        patch = fixed.select("id", "created_at", F.col("metadata").alias("_new"))
        new = cur.join(patch, ["id", "created_at"], "left").select(
            *[F.coalesce("_new", "metadata").alias("metadata") if c == "metadata" else F.col(c)
              for c in LEDGER_COLUMNS], "day")
        rewrite_partitions(new, ledger_table, "day", days, f"{out}/staging", LEDGER_SORT)
    after = ops.holding_keys(read_ledger_table(spark, ledger_table), keys).first().rows_with_keys
    stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(before, after, len(days), stamp)],
                          "rows_with_keys_before bigint, rows_with_keys_after bigint, "
                          "partitions_rewritten int, scrubbed_at timestamp") \
        .write.mode("append").parquet(f"{out}/scrub_audit")
    return fixed.select("id", "created_at", "metadata").orderBy("created_at", "id")


def metadata_scrub(spark: SparkSession, data_dir: str, documents=None,
                   keys: Sequence[str] = ops.DEFAULT_KEYS, out: str | None = None) -> DataFrame:
    """Remove the requested subjects' personal keys from ledger metadata."""
    prepare(spark)
    out = out or new_work_dir(spark, "metadata_scrub")
    if not exists(spark, f"{out}/ledger"):
        store_ledger(load(spark, data_dir, "ledger_transactions"), out)
    if documents is None:
        documents = pending_requests(spark, data_dir)
    return scrub(spark, f"{out}/ledger", load(spark, data_dir, "accounts"),
                 as_requests(spark, documents), keys, out)


def erase_batch(requests: DataFrame, accounts: DataFrame, users: DataFrame, ledger: DataFrame,
                out: str) -> DataFrame:
    """Work off the pending ``requests``; returns an audit line for each.

    The inputs stay as they are. Below ``out`` are the tables to use from now
    on: ``accounts``, ``users``, ``erasure_requests`` and, in ``ledger_days``,
    the whole new content of each ledger day that held personal data; and the
    ``audit`` lines.
    """
    pending = requests.filter("status = 'pending'")
    account_hits = write_new(erasure.holders(accounts, pending, "holder_document"),
                             f"{out}/matches/accounts")
    user_hits = write_new(erasure.holders(users, pending, "document"), f"{out}/matches/users")
    rows = distinct_source_rows(ledger).withColumns({
        "row": F.struct("id", "created_at", row_digest(LEDGER_COLUMNS)[0].alias("digest")),
        "day": F.to_date("created_at")})
    payment_hits = write_new(erasure.payments_about(rows, account_hits, pending),
                             f"{out}/matches/payments")

    write_new(erasure.masked(accounts, account_hits, ["holder_document", "holder_name"]),
              f"{out}/accounts")
    write_new(erasure.masked(users, user_hits, ["document", "full_name"]), f"{out}/users")
    touched = payment_hits.withColumn("day", F.to_date("row.created_at"))
    write_partitioned(erasure.scrubbed_days(rows, touched), f"{out}/ledger_days", ["day"], LEDGER_SORT)
    audit = write_new(erasure.audit_lines(pending, {
        "accounts_masked": account_hits, "users_masked": user_hits,
        "payments_scrubbed": payment_hits}), f"{out}/audit")
    handled = F.col("status") == "pending"
    write_new(requests.withColumns({
        "document": F.when(handled, ANONYMIZED).otherwise(F.col("document")),
        "completed_at": F.when(handled, F.current_timestamp()).otherwise(F.col("completed_at")),
        "status": F.when(handled, "done").otherwise(F.col("status"))}), f"{out}/erasure_requests")
    return audit


def erasure_batch(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Erase the subjects of all pending requests from accounts, users and payments."""
    tables = [load(spark, data_dir, t)
              for t in ("erasure_requests", "accounts", "users", "ledger_transactions")]
    return erase_batch(*tables, out or new_work_dir(spark, "erasure_batch"))
