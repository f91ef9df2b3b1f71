"""Bulk loads from delimited text exports.

Exports are tab-separated with ``\\N`` for NULL and no header, one column per
declared field. Columns an export omits take the table's defaults: a fresh
UUID for ``id`` and ``external_id``, ``BRL`` for ``currency`` and ``{}`` for
``metadata``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payflux.sources.schemas import DEFAULT_CURRENCY, DEFAULT_METADATA, SCHEMAS

def _defaults() -> dict:
    """Column defaults of the ledger export (built lazily: they are Columns)."""
    return {
        "id": F.expr("uuid()"),
        "external_id": F.expr("uuid()"),
        "currency": F.lit(DEFAULT_CURRENCY),
        "metadata": F.lit(DEFAULT_METADATA),
    }


def read_delimited(spark: SparkSession, path: str, table: str,
                   columns: Sequence[str] | None = None, sep: str = "\t",
                   null_value: str = "\\N") -> DataFrame:
    """Read a delimited export of ``table`` holding ``columns`` (default: all).

    Declared columns missing from the export are added with their defaults
    (NULL when the table declares none); the result has the table's schema.
    """
    schema = SCHEMAS[table]
    present = list(columns) if columns is not None else schema.fieldNames()
    file_schema = T.StructType([schema[c] for c in present])
    raw = (spark.read.schema(file_schema).option("sep", sep).option("nullValue", null_value)
           .option("header", "false").option("mode", "FAILFAST").csv(path))
    defaults = _defaults()
    cols = []
    for f in schema.fields:
        if f.name in present:
            col = F.col(f.name)
            if f.name in defaults:
                col = F.coalesce(col, defaults[f.name])
        else:
            col = defaults.get(f.name, F.lit(None))
        cols.append(col.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def write_delimited(df: DataFrame, path: str, sep: str = "\t", null_value: str = "\\N") -> None:
    """Write ``df`` as a delimited export that :func:`read_delimited` reads back."""
    (df.write.mode("overwrite").option("sep", sep).option("nullValue", null_value)
     .option("emptyValue", "").option("header", "false")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))
