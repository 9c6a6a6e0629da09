"""Helpers that the tests share: the data folders and comparison with DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

PROJECT_TABLES = ["invoice_lines", "legacy_lines", "users", "purchases", "new_users"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.10e}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except (ValueError, AttributeError):
            pass
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def assert_same_rows(spark_df, con, sql, rel=1e-6):
    """Order-insensitive comparison of a Spark result with SQL run in DuckDB."""
    got = sorted(rows_of_spark(spark_df), key=_key)
    want = sorted(rows_of_duck(con, sql), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (g, w)
            else:
                assert a == b, (g, w)
