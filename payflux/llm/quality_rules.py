"""Quality rules whose cutoffs keep false rejections below a set risk.

A document is measured once. For each measure, a ladder of ever stricter
cutoffs is tried on the documents labelled good, separately per stratum: a
cutoff holds when the exact binomial test shows, at the corrected error
level, that it rejects less than the allowed share of good documents. The
ladder ends at the first cutoff that fails (fixed-sequence testing), so only
strata and measures, not cutoffs, share the error level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payflux.llm.staging import staged

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"

#: Share of a document above which a rule rejects it, from lax to strict.
CUTOFFS = {
    "symbol_share": (0.5, 0.3, 0.2, 0.1, 0.05, 0.03),
    "capital_share": (0.9, 0.7, 0.5, 0.3, 0.2),
    "repeat_line_share": (0.8, 0.6, 0.5, 0.4, 0.3, 0.2),
    "repeat_word_share": (0.45, 0.4, 0.3, 0.25, 0.2),
}


def _repeat_words(words: Column) -> Column:
    """Words in three-word windows that occur at least twice in the array."""
    n = F.size(words) - 2
    windows = F.arrays_zip(F.slice(words, F.lit(1), n), F.slice(words, F.lit(2), n),
                           F.slice(words, F.lit(3), n), F.sequence(F.lit(1), n))
    return F.when(n > 0, F.sort_array(windows))


def measures(docs: DataFrame, stratum: Column) -> DataFrame:
    """Per row of ``docs``: its id, stratum, counts and base verdict.

    A null or empty text has no words and fails the base rules. Rows are kept
    as they are, repeated ones too; columns other than ``doc_id``, ``text``
    and those in ``stratum`` are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", F.coalesce(stratum.cast("string"), F.lit("")).alias("stratum"),
        F.array_remove(F.split(text, SPACES), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))
    rows = rows.select(
        "*", _repeat_words(F.col("words")).alias("windows"))

    def same(a: Column, b: Column) -> Column:
        return (a["0"] == b["0"]) & (a["1"] == b["1"]) & (a["2"] == b["2"])

    w = F.col("windows")
    found = F.filter(w, lambda x, i: F.coalesce(same(x, F.get(w, i + 1)), F.lit(False))
                     | F.coalesce(same(x, F.get(w, i - 1)), F.lit(False)))
    # Each repeated window adds the words that the one before it did not cover.
    covered = F.aggregate(
        F.array_sort(F.transform(found, lambda x: x["3"])),
        F.struct(F.lit(-2).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda acc, p: F.struct(p.alias("last"),
                                (acc["n"] + F.least(F.lit(3), p - acc["last"])).alias("n")),
        lambda acc: acc["n"])
    rows = rows.select(
        "doc_id", "stratum", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        "n_capitals", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))

    return rows.select(
        "*", failed.alias("base_failed"), share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_capitals", "word_chars").alias("capital_share"),
        share("n_dup_lines", "n_lines").alias("repeat_line_share"),
        share("n_repeat_words", "n_words").alias("repeat_word_share"))


def at_most(k: Column, n: Column, p: float) -> Column:
    """Exact binomial probability of ``k`` or fewer hits in ``n`` draws of chance ``p``.

    Summed term by term in logarithms. From ``k = n * p`` on it is reported as
    1: such a count never shows a chance below ``p``.
    """
    first = n * F.log(F.lit(1 - p))
    odds = F.log(F.lit(p / (1 - p)))
    total = F.aggregate(
        F.sequence(F.lit(0).cast("long"), k.cast("long")),
        F.struct(first.alias("log_term"), F.lit(0.0).alias("total")),
        lambda acc, i: F.struct(
            (acc["log_term"] + F.log((n - i) / (i + 1)) + odds).alias("log_term"),
            (acc["total"] + F.exp(acc["log_term"])).alias("total")),
        lambda acc: acc["total"])
    return F.when(k >= n * p, F.lit(1.0)).otherwise(total)


def certified_cutoffs(good: DataFrame, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """Strictest safe cutoff of every measure per stratum of the ``good`` documents.

    With probability ``1 - error``, no stratum loses more than ``risk`` of its
    good documents to all rules together. One row per stratum; a cutoff is
    null where too few labelled documents vouch for it.
    """
    names = [(m, c, f"{m}_{i}") for m, ladder in CUTOFFS.items() for i, c in enumerate(ladder)]
    counts = good.filter(~F.col("base_failed")).groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(m) > c).alias(name) for m, c, name in names])
    # One row per stratum: the window only counts them.
    strata = counts.withColumn("strata", F.count(F.lit(1)).over(Window.partitionBy(F.lit(0))))
    level = F.lit(error / len(CUTOFFS)) / F.col("strata")
    best = []
    for measure, ladder in CUTOFFS.items():
        holds, cutoff = F.lit(True), F.lit(None).cast("double")
        for i, c in enumerate(ladder):
            passed = at_most(F.col(f"{measure}_{i}"), F.col("n"), risk / len(CUTOFFS)) <= level
            holds = holds & passed
            cutoff = F.when(holds, F.lit(c)).otherwise(cutoff)
        best.append(cutoff.alias(f"most_{measure}"))
    return strata.select(F.col("stratum").alias("of"), *best)


def judged(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.02,
           error: float = 0.05) -> DataFrame:
    """Measures of every document with the verdict ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1: good). Documents of a
    stratum without labels, and all documents when ``labels`` is empty, are
    judged by the base rules alone. A null stratum is a stratum of its own.
    """
    rows = staged(measures(docs, F.col(stratum)), "measures")
    marked = labels.filter(F.col("quality") == 1).select(F.col("doc_id").alias("good_id")) \
        .distinct()
    good = rows.join(marked, F.col("doc_id") == F.col("good_id"), "left_semi")
    cutoffs = staged(certified_cutoffs(good, risk, error), "cutoffs")
    out = rows.join(cutoffs, F.col("stratum") == F.col("of"), "left")
    rejected = F.lit(False)
    for measure in CUTOFFS:
        rejected = rejected | F.coalesce(F.col(measure) > F.col(f"most_{measure}"), F.lit(False))
    return out.withColumn("kept", ~F.col("base_failed") & ~rejected).drop("of")
