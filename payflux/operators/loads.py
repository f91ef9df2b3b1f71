"""Validating loads: ledger, analytical copy and legacy reference tables.

Each load splits its input into rows that meet the declared rules and a
quarantine that records the first rule a rejected row breaks, so that
loaded plus quarantined rows always account for the whole input.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payflux.functions.columns import ledger_rule_broken, row_digest
from payflux.sources.schemas import (
    DEFAULT_CURRENCY, DEFAULT_METADATA, LEDGER_COLUMNS, VERSION_COLUMNS,
)


def split_ledger(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loaded, quarantined) rows of a raw ledger export.

    Loaded rows pass every ledger rule, are unique per (id, created_at) and
    get the declared defaults (currency BRL, metadata ``{}``) plus ``day``.
    Quarantined rows are the distinct failing rows with their first rule.
    """
    tagged = raw.withColumn("rule", ledger_rule_broken())
    good = tagged.filter(F.col("rule").isNull()).drop("rule").dropDuplicates(["id", "created_at"])
    good = good.select(
        *[F.coalesce(F.col("currency"), F.lit(DEFAULT_CURRENCY)).alias("currency")
          if c == "currency" else
          F.coalesce(F.col("metadata"), F.lit(DEFAULT_METADATA)).alias("metadata")
          if c == "metadata" else F.col(c) for c in LEDGER_COLUMNS],
        F.to_date("created_at").alias("day"))
    bad = tagged.filter(F.col("rule").isNotNull()).dropDuplicates()
    return good, bad


def versions_with_month(versions: DataFrame) -> DataFrame:
    """Delivered versions, one row per ``ingest_seq``, plus ``month`` (yyyymm)."""
    return versions.dropDuplicates(["ingest_seq"]).select(
        *VERSION_COLUMNS, F.date_format("created_at", "yyyyMM").cast("int").alias("month"))


def _domain(col: str, values) -> Column:
    return F.coalesce(F.col(col).isin(*values), F.lit(False))


def legacy_rules() -> dict[str, list[tuple[str, Column]]]:
    """Per legacy table, ordered (rule, row passes) pairs besides key and references."""
    def not_null(*cols):
        return [(f"not_null_{c}", F.col(c).isNotNull()) for c in cols]
    return {
        "institution_configs": not_null(
            "institution_name", "short_name", "type", "settlement_window", "fee_schedule",
            "max_tx_per_day", "supports_pix", "active", "created_at", "updated_at") + [
            ("type_domain", _domain("type", ("bank", "fintech", "payment_institution",
                                             "credit_union"))),
            ("settlement_window_domain", _domain("settlement_window", ("D+0", "D+1", "D+2"))),
            ("max_tx_per_day_positive", F.coalesce(F.col("max_tx_per_day") > 0, F.lit(False)))],
        "institution_partners": not_null(
            "institution_code", "partner_name", "partnership_type", "contract_status",
            "fee_share", "since") + [
            ("partnership_type_domain", _domain("partnership_type",
                                                ("acquirer", "issuer", "correspondent"))),
            ("contract_status_domain", _domain("contract_status",
                                               ("active", "suspended", "terminated"))),
            ("fee_share_range", F.coalesce(F.col("fee_share").between(0, 1), F.lit(False)))],
        "users": not_null("full_name", "document", "email", "status", "created_at") + [
            ("status_domain", _domain("status", ("active", "suspended", "closed")))],
        "legacy_accounts": not_null(
            "user_id", "institution_code", "account_number", "account_type", "status",
            "balance", "created_at", "updated_at") + [
            ("account_type_domain", _domain("account_type", ("checking", "savings", "payment"))),
            ("status_domain", _domain("status", ("active", "blocked", "closed")))],
        "account_limits": not_null(
            "daily_limit", "monthly_limit", "per_tx_limit", "updated_at") + [
            ("limits_non_negative", F.coalesce(
                (F.col("daily_limit") >= 0) & (F.col("monthly_limit") >= 0)
                & (F.col("per_tx_limit") >= 0), F.lit(False)))],
    }


# Declared references: table -> [(child column, parent table, parent column)].
LEGACY_REFERENCES = {
    "institution_partners": [("institution_code", "institution_configs", "institution_code")],
    "legacy_accounts": [("institution_code", "institution_configs", "institution_code"),
                        ("user_id", "users", "id")],
    "account_limits": [("account_id", "legacy_accounts", "id")],
}


def validate_legacy(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Tag every legacy row with the first declared rule it breaks (or NULL).

    Rules in order: key set and unique in the input (a repeated key rejects
    all its rows), then NOT NULL, domains and checks, then references
    resolving in the input parent table.
    """
    rules = legacy_rules()
    out = {}
    for name, df in tables.items():
        key = df.columns[0]
        n_key = F.count(F.lit(1)).over(Window.partitionBy(key))
        tagged = df.withColumn("_kn", n_key)
        chain = F.when(F.col(key).isNull(), F.lit("key_missing")).when(
            F.col("_kn") > 1, F.lit("key_repeated"))
        for rule, ok in rules[name]:
            chain = chain.when(~ok, F.lit(rule))
        for i, (col, parent, pcol) in enumerate(LEGACY_REFERENCES.get(name, [])):
            keys = tables[parent].select(F.col(pcol).alias(f"_ref{i}")).where(
                F.col(f"_ref{i}").isNotNull()).distinct()
            tagged = tagged.join(keys, tagged[col] == keys[f"_ref{i}"], "left")
            chain = chain.when(F.col(col).isNotNull() & F.col(f"_ref{i}").isNull(),
                               F.lit(f"reference_{col}"))
        tagged = tagged.withColumn("rule", chain)
        out[name] = tagged.select(*df.columns, "rule")
    return out


def table_digest(df: DataFrame, columns=None) -> DataFrame:
    """Row count and an order-independent digest of all values (one row)."""
    cols = list(columns or df.columns)
    h1, h2 = row_digest(cols)
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.sum(h1.cast("decimal(20,0)")).alias("_s1"),
                  F.sum(h2.cast("decimal(20,0)")).alias("_s2")).select(
        "rows", F.concat_ws(":", F.col("rows").cast("string"),
                            F.coalesce(F.col("_s1").cast("string"), F.lit("0")),
                            F.coalesce(F.col("_s2").cast("string"), F.lit("0"))
                            ).alias("checksum"))
