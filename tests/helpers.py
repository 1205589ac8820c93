"""Comparison helpers: Spark results against DuckDB reference SQL."""

import math
import os

import duckdb

TABLES = ("trip_lines", "trip_feed", "feed_export", "payment_types")


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.9e}")
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def sort_key(row):
    return tuple((x is None, str(type(x)), _norm(x) if x is not None else 0) for x in row)


def assert_same_rows(spark_rows, duck, ordered=False):
    """Rows of equal multiset (or sequence), floats within 1e-9 relative."""
    a = [tuple(r) for r in spark_rows]
    b = list(duck)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if not ordered:
        a = sorted(a, key=sort_key)
        b = sorted(b, key=sort_key)
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            assert _close(u, v), f"{x} != {y}"
