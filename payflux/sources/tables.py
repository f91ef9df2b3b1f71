"""Reading the platform's tables from a folder of Parquet datasets.

A table named ``t`` lives at ``<data_dir>/t.parquet``: a single file for
small extracts, a directory of files (possibly partitioned) in production.
Reads always use the declared schema so nothing is inferred and Catalyst
can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payflux.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def scan_time_range(spark: SparkSession, path: str, schema, lo, hi, column: str = "created_at",
                    partition_column: str | None = "day") -> DataFrame:
    """Rows of a time-partitioned table with ``lo <= column < hi``.

    A filter on the timestamp alone prunes no partition, so the matching
    predicate on the derived date partition column is added as well; Spark
    then lists and reads only the partitions in range and pushes the
    timestamp bounds into the Parquet scan.
    """
    from pyspark.sql import functions as F

    df = spark.read.schema(schema).parquet(path) if schema is not None else \
        spark.read.parquet(path)
    cond = (F.col(column) >= F.lit(lo)) & (F.col(column) < F.lit(hi))
    if partition_column is not None and partition_column in df.columns:
        cond = cond & (F.col(partition_column) >= F.lit(lo.date())) \
            & (F.col(partition_column) <= F.lit(hi.date()))
    return df.filter(cond)


def footer_max(spark: SparkSession, path: str, column: str, where=None, schema=None):
    """Greatest value of a numeric ``column`` under ``path``, from file footers.

    Parquet files record min/max per row group, so with aggregate pushdown
    (a DataSource V2 read) the maximum is answered from the footers without
    reading the column itself. ``where`` may only filter partition columns.
    """
    from pyspark.sql import functions as F

    keys = ("spark.sql.parquet.aggregatePushdown", "spark.sql.sources.useV1SourceList")
    saved = {k: spark.conf.get(k, None) for k in keys}
    spark.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    v1 = [s for s in (saved[keys[1]] or "").split(",") if s.strip() and s.strip() != "parquet"]
    spark.conf.set("spark.sql.sources.useV1SourceList", ",".join(v1))
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        if where is not None:
            df = df.filter(where)
        return df.agg(F.max(column)).first()[0]
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
