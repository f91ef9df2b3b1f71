"""Loading tables from tab-separated text dumps of any size and quality.

A dump has one row per line, its fields in column order and separated by tabs.
``\\N`` stands for NULL. Tabs, line breaks and backslashes inside a value are
written as ``\\t``, ``\\n``, ``\\r`` and ``\\\\``. Files are split over tasks, and
every line still knows its number: tasks count their lines, and the counts of
the file's earlier parts are added.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL = "\\N"
_ESCAPES = (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"))


def dumped(rows: DataFrame) -> Column:
    """The line of each of ``rows``."""
    def field(column: str) -> Column:
        text = F.replace(F.col(column).cast("string"), F.lit("\\"), F.lit("\\\\"))
        for raw, escaped in _ESCAPES:
            text = F.replace(text, F.lit(raw), F.lit(escaped))
        return F.coalesce(text, F.lit(NULL))
    return F.concat_ws("\t", *[field(c) for c in rows.columns])


def _value(field: Column) -> Column:
    """The text that a dumped field stands for."""
    def restored(part: Column) -> Column:
        for raw, escaped in _ESCAPES:
            part = F.replace(part, F.lit(escaped), F.lit(raw))
        return part
    # Escaped backslashes come first, so that one before a "t" isn't taken for a tab.
    text = F.array_join(F.transform(F.split(field, r"\\\\"), restored), "\\")
    return F.when(field != NULL, text)


def _numbered_lines(spark: SparkSession, path: str, staging: str) -> DataFrame:
    """All lines (``line``) below ``path`` with their ``file`` and ``number`` in it, from 1."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"))
    lines.write.mode("errorifexists").parquet(staging)
    lines = spark.read.schema(lines.schema).parquet(staging)
    blocks = lines.groupBy(F.col("file").alias("of"), F.col("block").alias("part")) \
        .agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("held"))
    before = F.sum("held").over(Window.partitionBy("of").orderBy("part")) - F.col("held")
    blocks = blocks.select("of", "part", "first", before.alias("before"))
    return lines.join(blocks, (F.col("file") == F.col("of")) & (F.col("block") == F.col("part"))) \
        .select("line", "file", (F.col("at") - F.col("first") + F.col("before") + 1).alias("number"))


def place_uuid(file: Column, number: Column) -> Column:
    """A UUID made from a line's place, so that loading the same dump again gives the same ids."""
    digest = F.md5(F.concat(file, F.lit(":"), number.cast("string")).cast("binary"))
    ends = (1, 8), (9, 4), (13, 4), (17, 4), (21, 12)
    return F.concat_ws("-", *[F.substring(digest, start, length) for start, length in ends])


def read_dump(spark: SparkSession, path: str, schema: T.StructType, columns: Sequence[str], staging: str,
              defaults: Mapping[str, Column | None] | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows, broken lines) of the dump files in the folder ``path``.

    The lines hold ``columns``; the other columns of ``schema`` get their
    ``defaults``, which may use ``file`` (a name within the folder) and
    ``number``. A line with another number of fields, or with a value that
    its column's type doesn't take, is returned with its file and number.
    ``staging`` is a new folder for the numbered lines.
    """
    defaults = defaults or {}
    lines = _numbered_lines(spark, path, staging)
    lines = lines.withColumn("fields", F.split("line", "\t", -1))
    whole = F.size("fields") == len(columns)
    texts = {c: _value(F.get("fields", F.lit(i))) for i, c in enumerate(columns)}
    values = {c: t.try_cast(schema[c].dataType) for c, t in texts.items()}
    for c in columns:
        whole = whole & (texts[c].isNull() | values[c].isNotNull())
    lines = lines.withColumn("whole", F.coalesce(whole, F.lit(False)))
    rows = lines.filter("whole").select(*[
        (values[f.name] if f.name in values else defaults.get(f.name, F.lit(None))).cast(f.dataType).alias(f.name)
        for f in schema.fields])
    return rows, lines.filter("NOT whole").select("file", "number", "line")
