"""Corpus jobs over a data folder: ``job(spark, data_dir)`` returns a DataFrame.

They read ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payflux.llm import (
    decontamination, digest_index, language_id, lexical_search, merkle_manifest, ngram_join, packing,
    quality_classifier, quality_rules, sharding, substring_dedup, toxicity, url_filter,
)
from payflux.llm.staging import ascii_lower
from payflux.session import new_work_dir, prepare
from payflux.sources.tables import table_path

#: Hosts and paths with a fixed verdict; all other pages are judged by the URL list.
URL_RULES = (
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(table_path(data_dir, name))


def _fold(key: str, folds: int) -> Column:
    """Fold of a row, from the checksum of its id as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; the labels of fold 0 are held out."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").filter(_fold("doc_id", 5) != 0) \
        .select("doc_id", F.col("quality").alias("label"))
    return quality_classifier.scored(docs, labels).select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return piece_digests(packing.packed(table(spark, data_dir, "documents")))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their token ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset", "source")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items hit."""
    found = decontamination.contaminated(table(spark, data_dir, "documents"),
                                         table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"))


def is_contaminated() -> Column:
    """At least a twentieth of the words lie in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def url_verdicts(spark: SparkSession, data_dir: str, listed: DataFrame) -> DataFrame:
    """Verdict on every page's URL, by ``URL_RULES`` and the ``listed`` URLs (``url``)."""
    return url_filter.judged(table(spark, data_dir, "pages"), listed, URL_RULES)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without repeated passages, and the spans cut out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return substring_dedup.without_repeats(docs)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    rows = table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = sharding.placed(rows, "doc_id", sharding.balanced_tree(shards))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        sharding.shard_of(F.col("doc_id"), sharding.balanced_tree(shards + 1)).alias("grown_shard"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    found = quality_rules.judged(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        "n_repeat_words", "base_failed", "kept")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return ngram_join.near_duplicates(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; fold 2 of four is held out."""
    docs = table(spark, data_dir, "documents")
    found = language_id.identified(docs, docs.filter(_fold("doc_id", 4) != 2))
    return found.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score",
                        "rejected")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    labels = table(spark, data_dir, "labels").select("doc_id", "toxic")
    return toxicity.graded(table(spark, data_dir, "documents"), labels)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    index = lexical_search.indexed(table(spark, data_dir, "documents"))
    return lexical_search.ranked(index, table(spark, data_dir, "benchmark"))


def exact_copies(spark: SparkSession, data_dir: str, index: str | None = None) -> DataFrame:
    """The document that stays of all with the same text, but for the case of A-Z.

    ``index`` is the folder of the digest index, by default a new one. The
    documents enter it in two loads, later ids first, so that the latest of
    all copies stays.
    """
    docs = table(spark, data_dir, "documents")
    path = index or f"{new_work_dir(spark, 'digest-index')}/index"
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    later = F.coalesce(F.col("doc_id") > ((low or 0) + (high or 0)) // 2, F.lit(False))
    rows = digest_index.entries(docs, ascii_lower(F.col("text")),
                                F.when(later, "later ids").otherwise("earlier ids"))
    for load in ("later ids", "earlier ids"):
        digest_index.add(rows.filter(F.col("load") == load), path)
    return digest_index.judged(rows, path).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the Merkle tree of the table, and a check of its proof.

    To show that the proof tells changed rows, a fifth of the documents are
    checked with the capitals of their text in lower case.
    """
    def leaf(text: Column) -> Column:
        return merkle_manifest.row_digest(
            *[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text)

    changed = F.when(_fold("doc_id", 5) == 0, leaf(ascii_lower(F.col("text"))))
    rows = table(spark, data_dir, "documents").select(
        "doc_id", "source", leaf(F.col("text")).alias("leaf"), changed.alias("changed"))
    proofs = merkle_manifest.proved(rows, "source", ["doc_id"], "leaf").withColumn(
        "folded_root", merkle_manifest.folded(F.coalesce("changed", "leaf"), F.col("path")))
    return proofs.select(
        "doc_id", "leaf", "subroot", "root",
        merkle_manifest.siblings_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
