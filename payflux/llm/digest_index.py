"""Removing exact copies against a persistent index of text digests.

The index is a Parquet table with one row per different text, bucketed and
sorted by digest. A new load is first reduced to one row per digest; those
that the index lacks, found by a sort-merge anti-join that moves no row of
the index, are appended. Loads can go on for years without reading an old
text again.
"""

from __future__ import annotations

import math
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payflux.llm.staging import staged, with_group_values
from payflux.sources.storage import list_partitions

#: Different texts per bucket, as of the first load.
BUCKET_ROWS = 2_000_000


def entries(docs: DataFrame, text: Column, load: Column) -> DataFrame:
    """One row per document: ``doc_id``, ``digest`` of ``text`` (null: empty), ``load`` and ``row``.

    ``row`` tells repeated rows of a load apart, and rows without an id.
    """
    digest = F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)
    return staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), digest.alias("digest"),
                              load.cast("string").alias("load"),
                              F.monotonically_increasing_id().alias("row")), "digests")


def opened(spark: SparkSession, path: str, rows: int = 0) -> DataFrame:
    """The index below ``path``; a new one gets buckets for ``rows`` texts."""
    return spark.table(_table(spark, path, rows))


def _table(spark: SparkSession, path: str, rows: int) -> str:
    """Name of the index in the session's catalog, entered there if need be."""
    known = list_partitions(spark, path, "buckets")
    buckets = int(known[0]) if known else max(16, math.ceil(rows / BUCKET_ROWS))
    name = f"digests_{sha256(path.encode()).hexdigest()[:16]}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} "
              "(digest STRING, keep_id BIGINT, keep_row BIGINT, keep_load STRING) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
              f"LOCATION '{path}/buckets={buckets}'")
    return name


def add(load: DataFrame, path: str) -> None:
    """Append the texts of a load (see :func:`entries`) that the index below ``path`` lacks.

    Of equal texts in the load, the row with the greatest ``doc_id`` is
    entered. Adding the same load again changes nothing.
    """
    spark = load.sparkSession
    name = _table(spark, path, load.count())
    best = load.groupBy("digest").agg(F.max(F.struct("doc_id", "row", "load")).alias("best"))
    new = best.join(spark.table(name).select("digest").hint("merge"), "digest", "left_anti")
    new.select("digest", "best.doc_id", "best.row", "best.load").write.insertInto(name)


def judged(load: DataFrame, path: str) -> DataFrame:
    """Rows of :func:`entries` with the document that the index keeps for their text.

    Adds ``keep_id``, ``group_size`` (rows with that text in ``load``) and
    ``kept``, which is true for one row of each text. Rows whose text was
    never added are left out.
    """
    sizes = load.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
    groups = staged(opened(load.sparkSession, path).join(sizes, "digest"), "groups")
    kept = (F.col("row") == F.col("keep_row")) & F.col("load").eqNullSafe(F.col("keep_load"))
    return with_group_values(load, groups, "digest", "group_size") \
        .select("doc_id", "keep_id", "group_size", kept.alias("kept"), "digest")
