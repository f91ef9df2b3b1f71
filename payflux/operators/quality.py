"""Data-quality checks: declared rules, references, copy parity and drift.

Rule counts are one global aggregate per table (partial aggregation in each
task). Key uniqueness and references are aggregated per key *before* any
join, so a key that holds a large share of the rows is reduced to one row
before it meets the other side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflux.functions.columns import hour_bucket, null_safe_differs, row_digest
from payflux.operators.dimensions import side_by_side
from payflux.sources.schemas import STATUSES, TYPES


@dataclass
class TableRules:
    """Declared rules of one table: NOT NULL columns, CHECKs and keys."""

    not_null: Sequence[str] = ()
    checks: Mapping[str, Column] = field(default_factory=dict)  # rule -> violation
    keys: Mapping[str, Sequence[str]] = field(default_factory=dict)  # rule -> columns


def _broken_check(cond: Column) -> Column:
    """A CHECK is broken only when its violation test is true (NULL passes)."""
    return F.coalesce(cond, F.lit(False))


def audit(df: DataFrame, rules: TableRules, table: str | None = None) -> DataFrame:
    """Violations per rule, zero counts included, in declaration order.

    Key rules count rows beyond the first per key among rows whose key
    columns are all set.
    """
    aggs = [F.count_if(F.col(c).isNull()).alias(f"not_null_{c}") for c in rules.not_null]
    aggs += [F.count_if(_broken_check(v)).alias(name) for name, v in rules.checks.items()]
    order = [f"not_null_{c}" for c in rules.not_null] + list(rules.checks)
    parts = []
    if aggs:
        one = df.agg(*aggs)
        parts.append(one.unpivot([], order, "rule", "violations"))
    for name, cols in rules.keys.items():
        set_ = F.lit(True)
        for c in cols:
            set_ = set_ & F.col(c).isNotNull()
        per_key = df.filter(set_).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_key.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("violations"))
                     .select(F.lit(name).alias("rule"), "violations"))
        order.append(name)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rank = F.array_position(F.array(*[F.lit(r) for r in order]), F.col("rule"))
    out = out.select("rule", F.col("violations").cast("bigint").alias("violations"),
                     rank.alias("_o"))
    if table is not None:
        out = out.withColumn("table_name", F.lit(table))
    return out


def ledger_rules() -> TableRules:
    """Declared rules of the ledger table."""
    return TableRules(
        not_null=("id", "external_id", "amount", "currency", "status", "type",
                  "source_institution", "destination_institution", "created_at", "metadata"),
        checks={
            "amount_positive": F.col("amount") <= 0,
            "status_domain": _domain("status", STATUSES),
            "type_domain": _domain("type", TYPES),
        },
        keys={"primary_key": ("id", "created_at"),
              "external_id_unique": ("external_id", "created_at")},
    )


def ledger_constraint_audit(raw: DataFrame) -> DataFrame:
    """Violations of the ledger's declared rules over the raw export."""
    return audit(raw, ledger_rules()).orderBy("_o").drop("_o")


def _domain(col: str, values: Sequence[str]) -> Column:
    return F.col(col).isNotNull() & ~F.col(col).isin(*values)


def table_rules() -> dict[str, TableRules]:
    """Declared rules of every ledger, reconciliation and legacy table."""
    return {
        "ledger_transactions": ledger_rules(),
        "reconciliation_events": TableRules(
            not_null=("id", "transaction_id", "transaction_created_at", "event_type",
                      "amount_expected", "amount_received", "difference", "reconciled_at"),
            checks={
                "event_type_domain": _domain("event_type",
                                             ("match", "mismatch", "missing", "duplicate")),
                "difference_generated": F.col("difference")
                != F.col("amount_received") - F.col("amount_expected"),
            },
            keys={"primary_key": ("id",)}),
        "accounts": TableRules(
            not_null=("id", "account_number", "institution_code", "holder_document",
                      "holder_name", "account_type", "status", "created_at"),
            checks={"account_type_domain": _domain("account_type",
                                                   ("checking", "savings", "payment")),
                    "status_domain": _domain("status", ("active", "blocked", "closed"))},
            keys={"primary_key": ("id",)}),
        "institution_configs": TableRules(
            not_null=("institution_code", "institution_name", "short_name", "type",
                      "settlement_window", "fee_schedule", "max_tx_per_day", "supports_pix",
                      "active", "created_at", "updated_at"),
            checks={"type_domain": _domain("type", ("bank", "payment_institution",
                                                    "credit_union", "fintech")),
                    "settlement_window_domain": _domain("settlement_window",
                                                        ("D+0", "D+1", "D+2")),
                    "max_tx_per_day_positive": F.col("max_tx_per_day") <= 0},
            keys={"primary_key": ("institution_code",)}),
        "institution_partners": TableRules(
            not_null=("id", "institution_code", "partner_name", "partnership_type",
                      "contract_status", "fee_share", "since"),
            checks={"partnership_type_domain": _domain("partnership_type",
                                                       ("acquirer", "issuer", "correspondent")),
                    "contract_status_domain": _domain("contract_status",
                                                      ("active", "suspended", "terminated")),
                    "fee_share_range": (F.col("fee_share") < 0) | (F.col("fee_share") > 1)},
            keys={"primary_key": ("id",)}),
        "users": TableRules(
            not_null=("id", "full_name", "document", "email", "status", "created_at"),
            checks={"status_domain": _domain("status", ("active", "suspended", "closed"))},
            keys={"primary_key": ("id",)}),
        "legacy_accounts": TableRules(
            not_null=("id", "user_id", "institution_code", "account_number", "account_type",
                      "status", "balance", "created_at", "updated_at"),
            checks={"account_type_domain": _domain("account_type",
                                                   ("checking", "savings", "payment")),
                    "status_domain": _domain("status", ("active", "blocked", "closed"))},
            keys={"primary_key": ("id",)}),
        "account_limits": TableRules(
            not_null=("account_id", "daily_limit", "monthly_limit", "per_tx_limit",
                      "updated_at"),
            checks={"daily_limit_non_negative": F.col("daily_limit") < 0,
                    "monthly_limit_non_negative": F.col("monthly_limit") < 0,
                    "per_tx_limit_non_negative": F.col("per_tx_limit") < 0},
            keys={"primary_key": ("account_id",)}),
    }


def constraint_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violations per (table, rule) across all audited tables."""
    rules = table_rules()
    parts = [audit(df, rules[name], name).withColumn("_t", F.lit(i))
             for i, (name, df) in enumerate(tables.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_t", "_o").select("table_name", "rule", "violations")


@dataclass(frozen=True)
class Reference:
    """A declared or soft foreign key: child columns -> parent columns."""

    name: str
    child: str
    child_cols: tuple[str, ...]
    parent: str
    parent_cols: tuple[str, ...]


REFERENCES = (
    Reference("accounts.institution_code", "accounts", ("institution_code",),
              "institution_configs", ("institution_code",)),
    Reference("legacy_accounts.institution_code", "legacy_accounts", ("institution_code",),
              "institution_configs", ("institution_code",)),
    Reference("institution_partners.institution_code", "institution_partners",
              ("institution_code",), "institution_configs", ("institution_code",)),
    Reference("ledger_transactions.source_institution", "ledger_transactions",
              ("source_institution",), "institution_configs", ("institution_code",)),
    Reference("ledger_transactions.destination_institution", "ledger_transactions",
              ("destination_institution",), "institution_configs", ("institution_code",)),
    Reference("ledger_transactions.source_account_id", "ledger_transactions",
              ("source_account_id",), "accounts", ("id",)),
    Reference("ledger_transactions.destination_account_id", "ledger_transactions",
              ("destination_account_id",), "accounts", ("id",)),
    Reference("reconciliation_events.transaction_id", "reconciliation_events",
              ("transaction_id", "transaction_created_at"), "ledger_transactions",
              ("id", "created_at")),
    Reference("legacy_accounts.user_id", "legacy_accounts", ("user_id",), "users", ("id",)),
    Reference("account_limits.account_id", "account_limits", ("account_id",),
              "legacy_accounts", ("id",)),
)


def _key_text(cols: Sequence[str]) -> Column:
    """A (possibly composite) key as one comparable text value."""
    return F.concat_ws("\u0001", *[F.col(c).cast("string") for c in cols])


def _all_set(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def orphan_references(tables: Mapping[str, DataFrame],
                      references: Sequence[Reference] = REFERENCES) -> DataFrame:
    """One row per reference: distinct child rows pointing at no parent.

    Each child table is reduced once to its distinct rows, represented by
    the reference columns and a 128-bit digest of the whole row, so wide
    rows are not shuffled whole and a table with several references is
    read once. The (relation, key) pairs are counted per key before one
    anti-join against the union of all parent keys, so a key carried by a
    large share of the rows meets the parents as a single row.
    """
    spark = next(iter(tables.values())).sparkSession
    by_child: dict[str, list[tuple[int, Reference]]] = {}
    for i, ref in enumerate(references):
        by_child.setdefault(ref.child, []).append((i, ref))
    keyed = None
    for child, refs in by_child.items():
        df = tables[child]
        cols = sorted({c for _, r in refs for c in r.child_cols})
        h1, h2 = row_digest(df.columns)
        narrow = df.select(*cols, h1.alias("_h1"), h2.alias("_h2")).distinct()
        pairs = F.explode(F.array(*[
            F.struct(F.lit(i).alias("rel"),
                     F.when(_all_set(r.child_cols), _key_text(r.child_cols)).alias("key"))
            for i, r in refs])).alias("_p")
        part = narrow.select(pairs).select("_p.rel", "_p.key").where("key IS NOT NULL")
        keyed = part if keyed is None else keyed.unionByName(part)
    counted = keyed.groupBy("rel", "key").agg(F.count(F.lit(1)).alias("_n"))
    parents = None
    for i, ref in enumerate(references):
        pk = tables[ref.parent].where(_all_set(ref.parent_cols)).select(
            F.lit(i).alias("rel"), _key_text(ref.parent_cols).alias("key"))
        parents = pk if parents is None else parents.unionByName(pk)
    lost = counted.join(parents.distinct(), ["rel", "key"], "left_anti")
    per_rel = lost.groupBy("rel").agg(F.sum("_n").alias("_o"))
    names = spark.createDataFrame([(i, r.name) for i, r in enumerate(references)],
                                  "rel int, relation string")
    return (names.join(per_rel, "rel", "left")
            .select("relation", F.coalesce("_o", F.lit(0)).cast("bigint").alias("orphans"), "rel")
            .orderBy("rel").drop("rel"))


PARITY_COLUMNS = ("amount", "status", "type", "source_institution", "destination_institution",
                  "source_account_id", "destination_account_id", "settled_at")


def copy_parity(source: DataFrame, target: DataFrame) -> DataFrame:
    """Counts, missing and extra keys and differing values, copy vs. ledger.

    ``source`` holds ledger rows and ``target`` the current copy; rows match
    on (id, created_at). One full outer join on the key.
    """
    s = source.select("id", "created_at", *[F.col(c).alias(f"s_{c}") for c in PARITY_COLUMNS],
                      F.lit(True).alias("_in_s"))
    t = target.select("id", "created_at", *[F.col(c).alias(f"t_{c}") for c in PARITY_COLUMNS],
                      F.lit(True).alias("_in_t"))
    j = s.join(t, ["id", "created_at"], "full_outer")
    differs = F.lit(False)
    for c in PARITY_COLUMNS:
        differs = differs | null_safe_differs(F.col(f"s_{c}"), F.col(f"t_{c}"))
    in_s = F.col("_in_s").isNotNull()
    in_t = F.col("_in_t").isNotNull()
    key = F.struct("id", "created_at")
    out = j.agg(
        F.count_distinct(F.when(in_s, key)).alias("source_rows"),
        F.count_if(in_t).alias("target_rows"),
        F.count_if(in_s & ~in_t).alias("missing_in_target"),
        F.count_if(in_t & ~in_s).alias("extra_in_target"),
        F.count_distinct(F.when(in_s & in_t & differs, key)).alias("differing"))
    return out.select(
        *[F.col(c).cast("bigint").alias(c) for c in
          ("source_rows", "target_rows", "missing_in_target", "extra_in_target", "differing")],
        ((F.col("missing_in_target") == 0) & (F.col("extra_in_target") == 0)
         & (F.col("differing") == 0)).alias("in_sync"))


def hourly_volume_drift(source: DataFrame, target: DataFrame, lo=None, hi=None) -> DataFrame:
    """Hours whose count or sum by (type, status) differs between two sides."""
    def side(df, p):
        if lo is not None:
            df = df.filter(F.col("created_at") >= F.lit(lo))
        if hi is not None:
            df = df.filter(F.col("created_at") < F.lit(hi))
        return df.groupBy(hour_bucket().alias("bucket"), "type", "status").agg(
            F.count(F.lit(1)).alias(f"{p}_count"),
            F.sum("amount").cast("decimal(28,2)").alias(f"{p}_amount"))
    j = side(source, "ledger").join(side(target, "copy"), ["bucket", "type", "status"],
                                    "full_outer")
    zero = F.lit(0).cast("decimal(28,2)")
    j = j.select("bucket", "type", "status",
                 F.coalesce("ledger_count", F.lit(0)).cast("bigint").alias("ledger_count"),
                 F.coalesce("copy_count", F.lit(0)).cast("bigint").alias("copy_count"),
                 F.coalesce("ledger_amount", zero).alias("ledger_amount"),
                 F.coalesce("copy_amount", zero).alias("copy_amount"))
    return j.filter((F.col("ledger_count") != F.col("copy_count"))
                    | (F.col("ledger_amount") != F.col("copy_amount"))
                    ).orderBy("bucket", "type", "status")


def freshness_gap(source: DataFrame, target: DataFrame) -> DataFrame:
    """Newest ``created_at`` on both sides and their gap in whole seconds."""
    j = side_by_side(source.agg(F.max("created_at").alias("source_max")),
                     target.agg(F.max("created_at").alias("target_max")))
    gap = F.unix_seconds("source_max") - F.unix_seconds("target_max")
    return j.select("source_max", "target_max", gap.alias("gap_s"),
                    (gap == 0).alias("converged"))

