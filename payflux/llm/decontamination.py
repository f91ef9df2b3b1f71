"""Finding benchmark passages in documents by a prefix-filtered set join.

Every run of 13 words of a benchmark item is a window, taken as the set of
its three-word shingles with their places. A document holds the window only
if it holds every shingle of it, so the rarest one is enough to find all
candidates. Its place fixes where the window would start; candidates that
would not fit into the document are dropped, and the words of the others are
compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflux.llm.staging import staged, with_row

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Words of a text: runs of digits, letters a-z and characters beyond ASCII."""
    lower = F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _shingles(of: Column, n: int) -> Column:
    """Array of (place, words) for each run of ``n`` words."""
    count = F.size(of) - (n - 1)
    parts = [F.slice(of, F.lit(i + 1), count) for i in range(n)]
    return F.when(count > 0, F.arrays_zip(F.sequence(F.lit(0), count - 1), *parts))


def _shingle_rows(df: DataFrame, keep: list[str], n: int) -> DataFrame:
    rows = df.select(*keep, F.explode(_shingles(F.col("words"), n)).alias("s"))
    return rows.select(*keep, F.col("s")["0"].alias("place"),
                       F.xxhash64(*[F.col("s")[str(i + 1)] for i in range(n)]).alias("shingle"))


def benchmark_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Distinct windows of all items with the ids of the items they occur in."""
    rows = items.select(F.col("item_id").cast("string").alias("item"),
                        words(F.col("text")).alias("all")).filter(F.size("all") > 0)
    last = F.greatest(F.size("all") - window_words, F.lit(0))
    rows = rows.select("item", F.explode(F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.slice(F.col("all"), i + 1, F.lit(window_words)))).alias("words"))
    return rows.groupBy("words").agg(F.collect_set("item").alias("items")) \
        .withColumn("length", F.size("words"))


def contaminated(docs: DataFrame, items: DataFrame, window_words: int = 13,
                 shingle_words: int = 3) -> DataFrame:
    """Words and benchmark hits of every document.

    ``docs`` and ``items`` have ``doc_id`` or ``item_id``, and ``text``; other
    columns are not read. Returns ``doc_id``, ``n_words``, ``hits`` (places of
    the windows found: start and length in words), ``n_hit`` (words inside
    any) and ``items`` (sorted ids as text). Null and empty texts have no
    words; with no items nothing is hit; items without an id are searched for
    but not listed. Repeated documents, and those without an id, each get a row.
    """
    docs = with_row(docs.select("doc_id", "text"), "row")
    windows = staged(benchmark_windows(items, window_words), "windows")
    # Every window needs a shingle, so none is longer than the shortest item.
    shortest = windows.agg(F.min("length")).first()[0] or 1
    n = min(shingle_words, shortest)
    placed = staged(_shingle_rows(windows, ["words", "items", "length"], n), "shingles")
    wanted = staged(placed.select(F.col("shingle").alias("wanted")).distinct(), "wanted")

    texts = docs.select("row", words(F.col("text")).alias("words"))
    texts = texts.withColumn("n_words", F.size("words"))
    seen = _shingle_rows(texts, ["row", "n_words"], n)
    seen = staged(seen.join(wanted, F.col("shingle") == F.col("wanted"), "left_semi"), "seen")

    rarity = seen.groupBy(F.col("shingle").alias("counted")).agg(F.count(F.lit(1)).alias("found"))
    prefixes = placed.join(rarity, F.col("shingle") == F.col("counted"), "left") \
        .groupBy("words").agg(
            F.min(F.struct(F.coalesce("found", F.lit(0)).alias("found"), "shingle", "place"))
            .alias("rarest"), F.any_value("items").alias("items"),
            F.any_value("length").alias("length")) \
        .filter(F.col("rarest.found") > 0) \
        .select("words", "items", "length", F.col("rarest.shingle").alias("prefix"),
                F.col("rarest.place").alias("offset"))
    prefixes = staged(prefixes, "prefixes")

    start = F.col("place") - F.col("offset")
    fits = (start >= 0) & (start + F.col("length") <= F.col("n_words"))
    candidates = seen.join(prefixes, (F.col("shingle") == F.col("prefix")) & fits) \
        .groupBy(F.col("row").alias("of")) \
        .agg(F.collect_set(F.struct(start.alias("start"), "length", "words", "items"))
             .alias("candidates"))
    candidates = staged(candidates, "candidates")

    checked = docs.join(candidates, F.col("row") == F.col("of"), "left") \
        .select("doc_id", words(F.col("text")).alias("words"), "candidates")
    hits = F.filter("candidates", lambda c: F.slice(
        F.col("words"), c["start"] + 1, c["length"]) == c["words"])
    checked = checked.select("doc_id", F.size("words").cast("long").alias("n_words"),
                             F.coalesce(hits, F.array()).alias("found"))
    places = F.array_sort(F.transform(
        "found", lambda c: F.struct(c["start"].alias("start"), c["length"].alias("length"))))
    covered = F.aggregate(
        places, F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda acc, p: F.struct(
            F.greatest(acc["end"], p["start"] + p["length"]).alias("end"),
            (acc["n"] + F.greatest(F.lit(0), p["start"] + p["length"]
                                   - F.greatest(acc["end"], p["start"]))).alias("n")),
        lambda acc: acc["n"])
    return checked.select(
        "doc_id", "n_words", places.alias("hits"), covered.alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.transform("found", lambda c: c["items"]))))
        .alias("items"))
