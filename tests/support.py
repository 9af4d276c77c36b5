"""Helpers comparing a Spark result with a DuckDB reference query or with Python rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, Row


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table under ``base`` as a view."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(base, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, Decimal)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, Row):
        return {k: norm(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [norm(x) for x in v]
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, repr(x) if not isinstance(x, (float, str, dt.date)) else x) for x in row)


def close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(close(a[k], b[k], tol) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same(got_rows: list[tuple], want_rows: list[tuple], key_idx: list[int] | None = None, tol: float = 1e-9):
    def k(r):
        return _sort_key([r[i] for i in key_idx] if key_idx else r)

    got = sorted(got_rows, key=k)
    want = sorted(want_rows, key=k)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(close(x, y, tol) for x, y in zip(g, w)), f"\n got {g}\nwant {w}"


def assert_matches_sql(df: DataFrame, sql: str, base: str, key: list[str] | None = None, tol: float = 1e-9):
    """The Spark result equals the DuckDB query's rows, column by column by name."""
    con = duck(base)
    rel = con.sql(sql)
    want_cols = rel.columns
    want = [tuple(norm(x) for x in r) for r in rel.fetchall()]
    assert set(want_cols) == set(df.columns), f"columns {df.columns} vs {want_cols}"
    got = spark_rows(df.select(*want_cols))
    key_idx = [want_cols.index(c) for c in key] if key else None
    assert_same(got, want, key_idx, tol)
