"""Helpers comparing a job's output with the DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import decimal
import importlib
import math
import pkgutil
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

import payflux.plans
import payflux.streaming

SQL_DIRS = (Path(payflux.plans.__file__).resolve().parent,
            Path(payflux.streaming.__file__).resolve().parent)
TABLES = ("ledger_transactions", "transaction_versions", "reconciliation_events", "accounts",
          "institution_configs", "institution_partners", "users", "legacy_accounts",
          "account_limits", "sync_runs", "sync_cursors", "query_log",
          "dead_letters", "erasure_requests")


def _sql_file(name: str) -> Path:
    for d in SQL_DIRS:
        if (d / f"{name}.sql").exists():
            return d / f"{name}.sql"
    raise KeyError(name)


def oracle_names() -> list[str]:
    return sorted(p.stem for d in SQL_DIRS for p in d.glob("*.sql"))


def job(name: str):
    """The job of that name among the plan modules."""
    mods = [f"payflux.plans.{m.name}" for m in pkgutil.iter_modules(payflux.plans.__path__)]
    mods += [f"payflux.streaming.{m.name}" for m in pkgutil.iter_modules(payflux.streaming.__path__)]
    for mod in mods:
        m = importlib.import_module(mod)
        fn = getattr(m, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == m.__name__:
            return fn
    raise KeyError(name)


def run_sql(name: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(_sql_file(name).read_text()).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df.astype(object).itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) and isinstance(a, (int, float)):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


def diff(spark_df: pd.DataFrame, sql_df: pd.DataFrame) -> list[str]:
    """Differences between two results compared as multisets of rows."""
    problems = []
    if list(spark_df.columns) != list(sql_df.columns):
        problems.append(f"columns {list(spark_df.columns)} != {list(sql_df.columns)}")
        return problems
    a, b = rows(spark_df), rows(sql_df)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(close(p, q) for p, q in zip(x, y)):
            problems.append(f"{x} != {y}")
            if len(problems) > 5:
                break
    return problems
