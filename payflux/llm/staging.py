"""Intermediate tables and running totals shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payflux.session import new_work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return it read back.

    Cuts the lineage, so a lost executor costs no more than the files it was
    writing, and gives the planner the true size of the table: joins with it
    are broadcast only when it is small.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, f'corpus-{name}')}/table"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_texts(docs: DataFrame, function: Callable, returns: str, *more: Column) -> DataFrame:
    """``function`` applied to pandas batches of ``doc_id``, ``text`` and ``more`` columns.

    It yields ``doc_id`` and the columns of ``returns``. Ids travel as text:
    pandas turns integers with a null among them into floats, which can't
    tell large ids apart.
    """
    rows = docs.select(F.col("doc_id").cast("long").cast("string").alias("doc_id"), "text", *more)
    return rows.mapInPandas(function, f"doc_id string, {returns}") \
        .withColumn("doc_id", F.col("doc_id").cast("long"))


def with_row(docs: DataFrame, name: str = "__row") -> DataFrame:
    """``docs`` with a number that no other row has, in the order of ``doc_id``, nulls last.

    Ids serve as they are where each is there once. Otherwise the rows are
    numbered in a written table, so that unlike texts with one id, and rows
    without an id, can be told apart.
    """
    rows = docs.withColumn(name, F.col("doc_id").cast("long"))
    shared = rows.groupBy(name).agg(F.count(F.lit(1)).alias("rows"))
    if shared.filter((F.col("rows") > 1) | F.col(name).isNull()).isEmpty():
        return rows
    order = F.col("doc_id").asc_nulls_last()
    ordered = docs.repartitionByRange(order, F.xxhash64("text")).sortWithinPartitions(order)
    return staged(ordered.withColumn(name, F.monotonically_increasing_id()), "rows")


def with_total_before(df: DataFrame, groups: Sequence[str], bucket: Column,
                      order: Sequence[str], amount: Column, name: str) -> DataFrame:
    """Add the total of ``amount`` over all earlier rows of the same group.

    Rows are ordered by ``bucket``, then by ``order``. Buckets are summed
    first and each is then numbered on its own, so one large group is spread
    over as many tasks as it has buckets.
    """
    rows = df.withColumns({"_bucket": bucket, "_amount": amount})
    keys = [*groups, "_bucket"]
    totals = rows.groupBy(*keys).agg(F.sum("_amount").alias("_total"))
    earlier = Window.partitionBy(*groups).orderBy("_bucket")
    starts = totals.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                           (F.sum("_total").over(earlier) - F.col("_total")).alias("_start"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)])
    numbered = rows.withColumn("_within", F.sum("_amount").over(within) - F.col("_amount"))
    return numbered.join(starts, same) \
        .withColumn(name, F.col("_start") + F.col("_within")) \
        .drop("_bucket", "_amount", "_within", "_start", *[f"_k{i}" for i in range(len(keys))])


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters as they are."""
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    plain = F.octet_length(text) == F.length(text)  # lower() is fast and exact there
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, capitals, small))


def with_group_values(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` joined with the values of their group (``key``, unique in ``groups``).

    ``groups`` states each group's number of rows in ``size``. Those that hold
    a thousandth of all rows or more, a thousand at most, are broadcast, so a
    very large group stays spread over the tasks that read it.
    """
    large = F.broadcast(groups.filter(F.col(size) * 1000 >= rows.count()))
    small = groups.filter(F.col(size) * 1000 < rows.count())
    others = rows.join(large.select(key), key, "left_anti")
    return rows.join(large, key).unionByName(others.join(small, key))


def sampled_by_hash(df: DataFrame, key: str, rows: int, groups: Sequence[str] = ()) -> DataFrame:
    """About ``rows`` rows per group (all, if it has fewer), chosen by a hash of ``key``.

    The same rows are chosen on every evaluation, and nothing but the group
    counts is shuffled.
    """
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    if not groups:
        return df.filter(draw * df.count() < rows)
    counts = staged(df.groupBy(*[F.col(g).alias(f"_{g}") for g in groups])
                    .agg(F.count(F.lit(1)).alias("_rows")), "group-sizes")
    same = reduce(and_, [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups])
    return df.join(counts, same).filter(draw * F.col("_rows") < rows).select(*df.columns)
