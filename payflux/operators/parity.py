"""Finding the rows on which two large tables disagree, by digests.

Each side keeps one digest per hour and key range. A day's digest is the sum
of those below it. Days that agree are settled by one comparison; in the
others, hours and key ranges narrow down where rows have to be read at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflux.functions.columns import hour_bucket, null_safe_differs, row_digest
from payflux.sources.schemas import COPY_KEY

#: Columns compared besides the key, in alphabetical order.
COMPARED = ("amount", "currency", "destination_account_id", "destination_institution",
            "external_id", "settled_at", "source_account_id", "status")
#: Key ranges per hour: a single differing payment costs a comparison of one of them.
KEY_RANGES = 16
RANGE = ("day", "hour", "key_range")


def with_range(rows: DataFrame) -> DataFrame:
    """``rows`` with the day, hour and key range that they are digested in."""
    return rows.withColumns({
        "day": F.to_date("created_at"), "hour": hour_bucket(),
        "key_range": F.pmod(F.hash("id"), F.lit(KEY_RANGES))})


def range_digests(rows: DataFrame) -> DataFrame:
    """Rows and two order-independent digests per (day, hour, key range)."""
    first, second = row_digest([*COPY_KEY, *COMPARED])
    return with_range(rows).groupBy(*RANGE).agg(
        F.count(F.lit(1)).alias("held"),
        F.sum(first.cast("decimal(20,0)")).alias("first"),
        F.sum(second.cast("decimal(20,0)")).alias("second"))


def _unequal(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` whose summed digests differ or that only one side has."""
    sides = left.select("*", F.lit(1).alias("side")).unionByName(right.select("*", F.lit(-1).alias("side")))
    difference = [F.sum(F.col(c) * F.col("side")) for c in ("held", "first", "second")]
    unequal = difference[0] != 0
    for d in difference[1:]:
        unequal = unequal | (d != 0)
    return sides.groupBy(*keys).agg(unequal.alias("unequal")).filter("unequal").select(*keys)


def differing_days(left: DataFrame, right: DataFrame) -> DataFrame:
    """Days on which the digests of two tables differ."""
    return _unequal(left, right, ["day"])


def differing_ranges(left: DataFrame, right: DataFrame) -> DataFrame:
    """Hours and key ranges in which the digests of two tables differ."""
    return _unequal(left, right, list(RANGE))


def row_differences(ledger: DataFrame, copy: DataFrame, ranges: DataFrame) -> DataFrame:
    """Payments in ``ranges`` that one side lacks or that differ, and in which columns."""
    def side(rows: DataFrame, prefix: str) -> DataFrame:
        rows = with_range(rows).join(ranges, list(RANGE), "left_semi")
        return rows.select(*COPY_KEY, F.struct(*COMPARED).alias(prefix))

    def differs(column: str) -> Column:
        return null_safe_differs(F.col("ledger")[column], F.col("copy")[column])

    both = F.col("ledger").isNotNull() & F.col("copy").isNotNull()
    differing = F.filter(F.array(*[F.when(differs(c), F.lit(c)) for c in COMPARED]),
                         lambda c: c.isNotNull())
    kind = F.when(F.col("copy").isNull(), "missing").when(F.col("ledger").isNull(), "extra") \
        .otherwise("changed")
    return side(ledger, "ledger").join(side(copy, "copy"), list(COPY_KEY), "full_outer").select(
        *COPY_KEY, kind.alias("kind"),
        F.when(both, differing).otherwise(F.array().cast("array<string>")).alias("differing")) \
        .filter((F.col("kind") != "changed") | (F.size("differing") > 0))
