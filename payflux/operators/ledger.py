"""The ledger and its analytical copy as the jobs see them.

*Ledger rows* are the distinct rows of the raw ledger that pass the
ledger's rules. The raw export repeats some rows exactly; two rows with the
same ``(id, created_at)`` are always copies, so de-duplicating on that key
is the same as a full ``DISTINCT`` while letting the scan read only the
columns a job needs.

The *current copy* keeps, per ``(source_institution, type, created_at, id)``,
the version with the greatest ``(version, ingest_seq)``. It is computed with
a hash aggregate (``max_by``) rather than a window sort, so each task
pre-aggregates before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payflux.functions.columns import is_ledger_row
from payflux.sources.schemas import COPY_KEY, VERSION_COLUMNS

LEDGER_KEY = ("id", "created_at")


def _unique(cols):
    return list(dict.fromkeys(cols))


def ledger_rows(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct valid ledger rows, keeping ``columns`` (default: all).

    The validity filter is applied first so it reaches the Parquet scan;
    only the needed columns travel through the de-duplicating shuffle.
    With a column list the rows are de-duplicated on every kept column
    (copies are identical, so this equals de-duplicating on the key), which
    lets Catalyst push a caller's later filters on any of those columns below
    the de-duplication and into the scan.
    """
    df = raw.filter(is_ledger_row())
    if columns is not None:
        return df.select(*_unique([*LEDGER_KEY, *columns])).distinct()
    return df.dropDuplicates(list(LEDGER_KEY))


def current_copy(versions: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest state of every transaction in the analytical copy.

    Per copy key the row with the greatest ``version`` wins, ties going to
    the greatest ``ingest_seq``. ``columns`` limits the value columns carried
    (the key columns are always returned).
    """
    if columns is None:
        columns = [c for c in VERSION_COLUMNS if c not in COPY_KEY]
    values = [c for c in _unique(columns) if c not in COPY_KEY]
    order = F.struct(F.col("version"), F.col("ingest_seq"))
    if values:
        latest = F.max_by(F.struct(*[F.col(c) for c in values]), order).alias("_v")
        out = versions.groupBy(*COPY_KEY).agg(latest)
        return out.select(*COPY_KEY, *[F.col(f"_v.{c}").alias(c) for c in values])
    return versions.select(*COPY_KEY).distinct()


def created_between(df: DataFrame, lo=None, hi=None) -> DataFrame:
    """Rows with ``lo <= created_at < hi`` (either bound optional).

    When ``df`` is the stored ledger or copy, the same bounds are also stated
    on its partition column (``day``, or ``month`` as yyyymm): a timestamp
    filter alone prunes no partition, the derived one does.
    """
    cond = F.lit(True)
    has_day, has_month = "day" in df.columns, "month" in df.columns
    if lo is not None:
        cond = cond & (F.col("created_at") >= F.lit(lo))
        if has_day:
            cond = cond & (F.col("day") >= F.lit(lo.date()))
        if has_month:
            cond = cond & (F.col("month") >= lo.year * 100 + lo.month)
    if hi is not None:
        cond = cond & (F.col("created_at") < F.lit(hi))
        if has_day:
            cond = cond & (F.col("day") <= F.lit(hi.date()))
        if has_month:
            cond = cond & (F.col("month") <= hi.year * 100 + hi.month)
    return df.filter(cond)
