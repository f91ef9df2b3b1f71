"""Turning raw documents into packed training sequences.

``STAGES`` lists the steps in order. Each takes what the one before it kept,
and the data folder for its other tables. All but the last return the columns
of ``documents``. Every result is written to the shared folder and read back,
so a lost executor repeats one stage at most.

Documents are told apart by ``doc_id``. One without an id can be neither
labelled nor traced, and leaves with the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payflux.llm import decontamination, jobs, ngram_join, packing, quality_rules, substring_dedup
from payflux.llm.staging import staged


def _with_ids_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is in ``ids`` (one column)."""
    chosen = ids.toDF("__chosen")
    return docs.join(chosen, F.col("doc_id") == F.col("__chosen"), "left_semi")


def drop_poor_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    verdicts = quality_rules.judged(docs, jobs.table(spark, data_dir, "labels"))
    return _with_ids_in(docs, verdicts.filter("kept").select("doc_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of every near-duplicate class; of repeated rows, one stays."""
    first = ngram_join.near_duplicates(docs).filter("doc_id = class_id")
    first = staged(first.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")), "first-of-class")
    # Written apart, so that whole documents are compared only where an id repeats.
    repeated = staged(first.filter("rows > 1").select("doc_id"), "repeated-ids")
    once = _with_ids_in(docs, first.filter("rows = 1").select("doc_id"))
    return once.union(_with_ids_in(docs, repeated).distinct())


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those left without words go."""
    cut = substring_dedup.without_repeats(docs)
    return cut.filter((F.size("removed") == 0) | F.col("text").rlike(r"\S")) \
        .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no telling share of any benchmark's passages."""
    found = decontamination.contaminated(docs, jobs.table(spark, data_dir, "benchmark"))
    return _with_ids_in(docs, found.filter(~jobs.is_contaminated()).select("doc_id"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the remaining documents in sequences of 2048 tokens, with their ids."""
    return packing.packed(docs)


STAGES = [
    ("quality rules", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
