"""Personal-data erasure: masking subjects and scrubbing transaction metadata.

Requests are a DataFrame of tax ids, so a batch of any size is joined
rather than collected; documents match on their digits only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payflux.functions.columns import digits_only
from payflux.operators.dimensions import broadcast_if_small
from payflux.sources.schemas import ANONYMIZED

DEFAULT_KEYS = ("cpf", "holder_name")


def request_digits(requests: DataFrame, column: str = "document") -> DataFrame:
    """Distinct non-empty digit strings of the requested documents."""
    d = requests.select(digits_only(F.col(column)).alias("_digits")).where("_digits != ''")
    return broadcast_if_small(d.distinct())


def erase_subjects(df: DataFrame, requests: DataFrame, id_col: str, doc_col: str,
                   name_col: str) -> tuple[DataFrame, DataFrame]:
    """(rewritten table, matched ids): mask name and document of matching rows."""
    req = request_digits(requests)
    tagged = df.join(req, digits_only(F.col(doc_col)) == req["_digits"], "left") \
        .withColumn("_hit", F.col("_digits").isNotNull()).drop("_digits")
    out = tagged.select(*[
        F.when(F.col("_hit"), F.lit(ANONYMIZED)).otherwise(F.col(c)).alias(c)
        if c in (doc_col, name_col) else F.col(c) for c in df.columns])
    hits = tagged.filter("_hit").select(F.col(id_col).cast("string").alias("row_id"))
    return out, hits


def subject_accounts(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Ids of the accounts held by the requested subjects."""
    req = request_digits(requests)
    return accounts.join(req, digits_only(F.col("holder_document")) == req["_digits"],
                         "left_semi").select(F.col("id").alias("_acc"))


def parsed_metadata(col: str = "metadata"):
    """Metadata as ``map<string, variant>``; NULL for NULL or non-object JSON."""
    return F.from_json(F.col(col), "map<string,variant>")


def scrub_rows(ledger: DataFrame, accounts: DataFrame, requests: DataFrame,
               keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Ledger rows to scrub, with ``metadata`` minus the personal ``keys``.

    A row is affected when it belongs to a subject (through either account
    or the digits of its metadata ``cpf``) and its metadata object holds one
    of ``keys`` at the top level. Other keys and values are kept as parsed
    JSON, types included.
    """
    req = request_digits(requests)
    acc = subject_accounts(accounts, requests)
    acc = broadcast_if_small(acc)
    m = parsed_metadata()
    has_key = F.exists(F.map_keys(m), lambda k: k.isin(*keys))
    cpf = digits_only(F.try_variant_get(F.element_at(m, F.lit("cpf")), "$", "string"))
    rows = ledger.withColumn("_m", m).filter(F.coalesce(has_key, F.lit(False)))
    by_src = rows.join(acc, rows["source_account_id"] == acc["_acc"], "left_semi")
    by_dst = rows.join(acc, rows["destination_account_id"] == acc["_acc"], "left_semi")
    by_cpf = rows.withColumn("_cpf", cpf).join(req, F.col("_cpf") == req["_digits"], "left_semi") \
        .drop("_cpf")
    hit = by_src.unionByName(by_dst).unionByName(by_cpf).dropDuplicates(["id", "created_at"])
    scrubbed = F.to_json(F.map_filter(F.col("_m"), lambda k, v: ~k.isin(*keys)))
    return hit.withColumn("metadata", scrubbed).drop("_m")


def holding_keys(ledger: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Count of rows whose metadata holds any of ``keys`` (audit figure)."""
    m = parsed_metadata()
    return ledger.agg(F.count_if(F.coalesce(F.exists(F.map_keys(m), lambda k: k.isin(*keys)),
                                            F.lit(False))).alias("rows_with_keys"))
