"""Matching a batch of erasure requests against accounts, users and payments.

Matches carry the request's id instead of a tax id, so the tables made from
them hold no personal data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payflux.functions.columns import digits_only
from payflux.operators.privacy import DEFAULT_KEYS, parsed_metadata
from payflux.sources.schemas import ANONYMIZED


def asked_for(requests: DataFrame) -> DataFrame:
    """(request_id, digits) of each request whose tax id has any digit."""
    return requests.select("request_id", digits_only(F.col("document")).alias("digits")) \
        .filter("digits != ''")


def holders(people: DataFrame, requests: DataFrame, document: str) -> DataFrame:
    """(request_id, id) of the rows of ``people`` that each request is about."""
    rows = people.select("id", digits_only(F.col(document)).alias("theirs"))
    return rows.join(asked_for(requests), F.col("theirs") == F.col("digits")).select("request_id", "id")


def masked(people: DataFrame, found: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``people`` with ``columns`` overwritten in the rows that ``found`` names."""
    ids = found.select(F.col("id").alias("_hit")).distinct()
    return people.join(ids, F.col("id") == F.col("_hit"), "left").select(*[
        F.when(F.col("_hit").isNotNull(), ANONYMIZED).otherwise(F.col(c)).alias(c)
        if c in columns else F.col(c) for c in people.columns])


def payments_about(ledger: DataFrame, accounts: DataFrame, requests: DataFrame,
                   keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """(request_id, row) of the payments whose metadata holds personal data of a request.

    ``ledger`` has distinct rows with a ``row`` key. They count if one of
    ``keys`` is in the metadata, and its ``cpf`` or one of the payment's
    ``accounts`` (request_id, id) belongs to the request.
    """
    holding = ledger.withColumn("_m", parsed_metadata()).filter(holds_any(keys))
    cpf = digits_only(F.try_variant_get(F.element_at("_m", F.lit("cpf")), "$", "string"))
    by_cpf = holding.select("row", cpf.alias("theirs")) \
        .join(asked_for(requests), F.col("theirs") == F.col("digits")).select("request_id", "row")
    sides = holding.select("row", F.explode(F.array_distinct(
        F.array("source_account_id", "destination_account_id"))).alias("account"))
    by_account = sides.join(accounts, F.col("account") == F.col("id")).select("request_id", "row")
    return by_cpf.unionByName(by_account).distinct()


def holds_any(keys: Sequence[str], parsed: str = "_m"):
    """Whether parsed metadata has one of ``keys`` at the top level."""
    return F.coalesce(F.exists(F.map_keys(parsed), lambda k: k.isin(*keys)), F.lit(False))


def scrubbed_days(ledger: DataFrame, found: DataFrame,
                  keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """All rows of the days that ``found`` (``row``, ``day``) touches, without ``keys`` in its rows."""
    days = found.select(F.col("day").alias("_day")).distinct()
    rows = found.select(F.col("row").alias("_row")).distinct()
    clean = F.to_json(F.map_filter(parsed_metadata(), lambda k, v: ~k.isin(*keys)))
    return ledger.join(days, F.col("day").eqNullSafe(F.col("_day")), "left_semi") \
        .join(rows, F.col("row") == F.col("_row"), "left") \
        .withColumn("metadata", F.when(F.col("_row").isNotNull(), clean).otherwise(F.col("metadata"))) \
        .drop("row", "_row")


def audit_lines(requests: DataFrame, counts: dict[str, DataFrame]) -> DataFrame:
    """One line per request with how many rows of each match table it has."""
    out, total = requests.select("request_id"), F.lit(0)
    for name, found in counts.items():
        n = found.groupBy(F.col("request_id").alias(f"_{name}")).agg(F.count(F.lit(1)).alias(name))
        out = out.join(n, F.col("request_id") == F.col(f"_{name}"), "left").drop(f"_{name}") \
            .withColumn(name, F.coalesce(name, F.lit(0)).cast("bigint"))
        total = total + F.col(name)
    return out.withColumn("outcome", F.when(total > 0, "erased").otherwise("not_found"))
