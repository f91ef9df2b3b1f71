"""Writing partitioned Parquet tables.

Rows are range-partitioned on ``(partition columns, sort columns)`` before
the write: each task then holds a contiguous, sorted slice, so a large
partition (one busy day) is spread over several tasks and files instead of
one, and every file carries tight min/max statistics on the sort columns
for later filter pushdown.

A run removes no file that an earlier one wrote. What it changes in a table
stored earlier goes beside it: the new partitions to ``_changes/rows`` and their
names to ``_changes/log``, which is written last and makes the change valid.
:func:`stored` reads every partition as of its last change.
"""

from __future__ import annotations

from collections.abc import Sequence

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from payflux.sources.storage import (
    check_replaceable, exists, is_own, list_partitions, partition_path, remove_tree,
)

_LOG = "value string, partitioned_by string, change int"


def stored_parts(spark: SparkSession, table: str, schema: StructType | None = None) -> list[DataFrame]:
    """The table at ``table`` as its base and its changes, each without what is out of date."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if not exists(spark, f"{table}/_changes/log"):
        return [reader.parquet(table)]
    log = spark.read.schema(_LOG).parquet(f"{table}/_changes/log").orderBy("change").collect()
    last, whole = {}, None
    for r in log:
        if r.value is None:  # the whole table was replaced
            last, whole = {}, r.change
        else:
            last[r.value] = r.change
    column = next((r.partitioned_by for r in log if r.partitioned_by), None)
    value = F.col(column).cast("string") if column else F.lit("")
    unchanged = ~value.isin(list(last))
    parts = [] if whole is not None else [reader.parquet(table).filter(unchanged)]
    if exists(spark, f"{table}/_changes/rows"):
        if schema is not None:
            reader = spark.read.schema(StructType([*schema.fields]).add("change", IntegerType()))
        changes = reader.parquet(f"{table}/_changes/rows")
        current = F.concat_ws("/", "change", value).isin([f"{n}/{v}" for v, n in last.items()])
        if whole is not None:
            current = current | ((F.col("change") == whole) & unchanged)
        parts.append(changes.filter(current).drop("change"))
    return parts


def stored(spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame:
    """The table at ``table`` with all changes that later runs made to it."""
    return reduce(DataFrame.unionByName, stored_parts(spark, table, schema))


def outdated(spark: SparkSession, table: str) -> list[str]:
    """Partition folders of a table that :func:`stored` no longer reads, for its owner to remove."""
    if not exists(spark, f"{table}/_changes/log"):
        return []
    log = spark.read.schema(_LOG).parquet(f"{table}/_changes/log").orderBy("change").collect()
    column = next((r.partitioned_by for r in log if r.partitioned_by), None)
    folders = [(0, table), *[(r.change, f"{table}/_changes/rows/change={r.change}") for r in log]]
    replaced = {}  # the last change of each partition, and of the whole table
    for r in log:
        replaced[r.value] = r.change
    return sorted({partition_path(folder, column, value) for number, folder in folders if column
                   for value in list_partitions(spark, folder, column)
                   if number < max(replaced.get(value, 0), replaced.get(None, 0))})


def _change(spark: SparkSession, table: str, column: str | None, touched: Sequence[str] | None,
            rows: DataFrame | None = None, sort_by: Sequence[str] = ()) -> None:
    """Put new contents of ``touched`` partitions (None: of all) beside a table stored earlier."""
    done = [int(v) for name in ("rows", "log") for v in list_partitions(spark, f"{table}/_changes/{name}", "change")]
    number = max(done, default=0) + 1
    if rows is not None:
        order = [c for c in (column, *sort_by) if c]
        if order:
            rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
        writer = rows.write.option("compression", "zstd")
        (writer.partitionBy(column) if column else writer).parquet(f"{table}/_changes/rows/change={number}")
    values = [(None, column)] if touched is None else [(str(v), column) for v in touched]
    spark.createDataFrame(values, "value string, partitioned_by string").coalesce(1) \
        .write.parquet(f"{table}/_changes/log/change={number}")


def drop_partitions(spark: SparkSession, table: str, column: str, values: Sequence[str]) -> None:
    """Remove partitions of a table; files of an earlier run stay and are no longer read."""
    if not is_own(table):
        if values:
            _change(spark, table, column, values)
        return
    for value in values:
        remove_tree(spark, partition_path(table, column, value))


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                      sort_by: Sequence[str] = (), mode: str = "overwrite",
                      num_partitions: int | None = None) -> None:
    """Write ``df`` as Parquet under ``path``, partitioned and sorted.

    ``mode='overwrite'`` with dynamic partition overwrite (set by
    :func:`payflux.session.prepare`) replaces only the partitions present
    in ``df``; :func:`replace_table` replaces the whole table.
    """
    if mode == "overwrite":
        check_replaceable(df.sparkSession, path)
    order = [*partition_by, *sort_by]
    out = df
    if order:
        if num_partitions:
            out = out.repartitionByRange(num_partitions, *[F.col(c) for c in order])
        else:
            out = out.repartitionByRange(*[F.col(c) for c in order])
        out = out.sortWithinPartitions(*order)
    writer = out.write.mode(mode).option("compression", "zstd") \
        .option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  sort_by: Sequence[str] = ()) -> None:
    """Replace every partition of the table at ``path`` with ``df``."""
    if exists(df.sparkSession, path) and not is_own(path):
        _change(df.sparkSession, path, next(iter(partition_by), None), None, df, sort_by)
        return
    order = [*partition_by, *sort_by]
    out = df
    if order:
        out = out.repartitionByRange(*[F.col(c) for c in order]).sortWithinPartitions(*order)
    writer = out.write.mode("overwrite").option("compression", "zstd") \
        .option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_new(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a path that does not exist yet and return it read back."""
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_back(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a written table and project it to ``columns``."""
    return stored(spark, path).select(*columns)


def rewrite_partitions(new_rows: DataFrame, table: str, column: str, touched,
                       staging: str, sort_by: Sequence[str] = ()) -> None:
    """Replace the ``touched`` partitions of ``table`` with ``new_rows``.

    ``new_rows`` holds the complete new content of the touched partitions
    (and nothing else). It is written to ``staging`` first, because a job
    may not overwrite the files it is reading; the staged partitions then
    replace the old ones through dynamic partition overwrite, and touched
    partitions left without rows are removed. Untouched partitions keep
    their files.
    """
    spark = new_rows.sparkSession
    if not is_own(table):
        _change(spark, table, column, touched, new_rows, sort_by)
        return
    write_partitioned(new_rows, staging, [column], sort_by, mode="overwrite")
    staged = spark.read.schema(new_rows.schema).parquet(staging)
    present = {str(r[0]) for r in staged.select(column).distinct().collect()}
    if present:
        # The staged files are already range-partitioned and sorted, so the
        # copy into place needs no second shuffle.
        (staged.sortWithinPartitions(column, *sort_by).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
         .partitionBy(column).parquet(table))
    for value in touched:
        if str(value) not in present:
            path = partition_path(table, column, value)
            if exists(spark, path):
                remove_tree(spark, path)
    remove_tree(spark, staging)
