"""Finding what the analytical copy lacks: drift from the ledger, and dead letters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflux.functions.columns import is_ledger_row, null_safe_differs
from payflux.operators.sync import to_versioned
from payflux.sources.schemas import COPY_KEY, DEFAULT_CURRENCY, LEDGER_COLUMNS

#: Columns that the ledger and the copy share besides the key.
COMPARED = tuple(c for c in LEDGER_COLUMNS if c not in (*COPY_KEY, "metadata"))


def differences(ledger: DataFrame, current: DataFrame) -> DataFrame:
    """Keys on which the ledger and the current copy disagree, with ``kind``.

    ``missing`` and ``changed`` rows carry the ledger's values and the version
    that makes them current; ``extra`` rows are those of the copy.
    """
    ours = to_versioned(ledger).withColumn("_ours", F.lit(True))
    theirs = current.select(*COPY_KEY, F.lit(True).alias("_theirs"), *[
        (F.coalesce(F.col(c), F.lit(DEFAULT_CURRENCY)) if c == "currency" else F.col(c)).alias(f"_{c}")
        for c in (*COMPARED, "version")])
    both = ours.join(theirs, list(COPY_KEY), "full_outer")
    differs = F.lit(False)
    for c in COMPARED:
        differs = differs | null_safe_differs(F.col(c), F.col(f"_{c}"))
    kind = F.when(F.col("_theirs").isNull(), "missing").when(F.col("_ours").isNull(), "extra") \
        .when(differs, "changed")
    values = [F.when(F.col("kind") == "extra", F.col(f"_{c}")).otherwise(F.col(c)).alias(c)
              for c in COMPARED]
    return both.withColumn("kind", kind).filter("kind is not null").select(
        "kind", *COPY_KEY, *values, F.greatest("version", "_version").alias("version"))


def letter_source(payload: Column) -> Column:
    """Text field ``id`` of a JSON object, or NULL if ``payload`` is not wholly valid JSON.

    The payload is parsed inside another object: text after its end then
    breaks that object instead of being ignored.
    """
    parsed = F.try_parse_json(F.concat(F.lit('{"letter":'), payload, F.lit(',"whole":true}')))
    found = F.try_variant_get(parsed, "$.letter.id", "variant")
    whole = F.try_variant_get(parsed, "$.whole", "boolean") & (F.schema_of_variant(found) == "STRING")
    return F.when(whole, F.try_variant_get(found, "$", "string"))


def replayable(letters: DataFrame, ledger: DataFrame, versions: DataFrame) -> DataFrame:
    """Ledger rows named by ``letters`` (``source_id``), marked ``valid`` and ``lacking``.

    ``lacking`` rows are valid and in no version of the copy.
    """
    named = letters.select("source_id").distinct()
    rows = ledger.join(named, F.col("id") == F.col("source_id"), "left_semi") \
        .withColumn("valid", F.coalesce(is_ledger_row(), F.lit(False)))
    rows = rows.dropDuplicates(["id", "created_at", "valid"])
    held = versions.join(named, F.col("id") == F.col("source_id"), "left_semi") \
        .select(F.col("id").alias("_id"), F.col("created_at").alias("_at")).distinct()
    return rows.join(held, (F.col("id") == F.col("_id")) & (F.col("created_at") == F.col("_at")), "left") \
        .withColumn("lacking", F.col("valid") & F.col("_id").isNull()).drop("_id", "_at")


def letter_outcomes(letters: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per source row named by ``letters``, with what became of it."""
    named = letters.groupBy("source_id").agg(F.count(F.lit(1)).alias("letters"),
                                             F.max("failed_at").alias("last_failed_at"))
    state = rows.groupBy("id").agg(F.bool_or("valid").alias("valid"), F.bool_or("lacking").alias("lacking"))
    outcome = F.when(F.col("valid").isNull(), "missing").when(~F.col("valid"), "rejected") \
        .when(F.col("lacking"), "replayed").otherwise("present")
    return named.join(state, F.col("source_id") == F.col("id"), "left") \
        .select(F.col("source_id").alias("id"), "letters", "last_failed_at", outcome.alias("outcome"))
