"""Column expressions shared by many jobs.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from payflux.sources.schemas import STATUSES, TYPES

# Names of the ledger's row rules, in the order they are checked; a row is
# reported under the first rule it breaks.
RULE_AMOUNT = "amount_not_positive"
RULE_STATUS = "status_out_of_domain"
RULE_TYPE = "type_out_of_domain"
RULE_CREATED_AT = "created_at_missing"
LEDGER_RULES = (RULE_AMOUNT, RULE_STATUS, RULE_TYPE, RULE_CREATED_AT)


def in_domain(col: Column, values: Sequence[str]) -> Column:
    """Exact membership; NULL counts as outside the domain."""
    return F.coalesce(col.isin(*values), F.lit(False))


def ledger_rule_broken(amount: str = "amount", status: str = "status",
                       type_: str = "type", created_at: str = "created_at") -> Column:
    """The first ledger rule a row breaks, or NULL for a valid row.

    Rules: amount set and > 0; status and type in their domains, compared
    exactly (case and spaces count); created_at set.
    """
    a = F.col(amount)
    return (
        F.when(a.isNull() | (a <= 0), F.lit(RULE_AMOUNT))
        .when(~in_domain(F.col(status), STATUSES), F.lit(RULE_STATUS))
        .when(~in_domain(F.col(type_), TYPES), F.lit(RULE_TYPE))
        .when(F.col(created_at).isNull(), F.lit(RULE_CREATED_AT))
    )


def is_ledger_row() -> Column:
    """True for rows that pass every ledger rule."""
    return (
        F.col("amount").isNotNull() & (F.col("amount") > 0)
        & F.col("status").isin(*STATUSES)
        & F.col("type").isin(*TYPES)
        & F.col("created_at").isNotNull()
    )


def latency_micros(end: str | Column = "settled_at",
                   start: str | Column = "created_at") -> Column:
    """``end - start`` in whole microseconds (exact, may be negative)."""
    end = F.col(end) if isinstance(end, str) else end
    start = F.col(start) if isinstance(start, str) else start
    return F.unix_micros(end) - F.unix_micros(start)


def latency_whole_seconds(end: str = "settled_at", start: str = "created_at") -> Column:
    """Unix seconds of ``end`` minus unix seconds of ``start``, each truncated."""
    return F.unix_seconds(F.col(end)) - F.unix_seconds(F.col(start))


def hour_bucket(col: str = "created_at") -> Column:
    return F.date_trunc("hour", F.col(col))


def day_bucket(col: str = "created_at") -> Column:
    return F.date_trunc("day", F.col(col))


def digits_only(col: Column) -> Column:
    """Keep only the digits of a document number."""
    return F.regexp_replace(col, r"[^0-9]", "")


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, two NULLs counting as equal."""
    return ~a.eqNullSafe(b)


def row_digest(columns: Sequence[str]) -> list[Column]:
    """Two independent 64-bit hashes of a row, NULL-aware.

    Summed over a table they give an order-independent digest: a multiset
    of rows maps to the same pair however it is partitioned or ordered.
    """
    cols = [F.col(c) for c in columns]
    mask = F.concat(*[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    h1 = F.xxhash64(mask, *cols)
    h2 = F.xxhash64(F.lit("payflux-digest"), mask, *cols)
    return [h1, h2]
