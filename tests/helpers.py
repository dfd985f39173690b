"""Shared test helpers: a DuckDB connection over the stored tables and a result comparer."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with one view per Parquet table under ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, f"{v:.6g}"))
        else:
            out.append((0, repr(v)))
    return tuple(out)


def same_value(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_rows_match(actual, expected, key_idx=None, rel=1e-9, abs_tol=1e-6, label=""):
    """Compare two row lists as multisets, sorting by ``key_idx`` columns (or all)."""
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    if key_idx is None:
        ka, kb = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    else:
        def k(r):
            return _sort_key([r[i] for i in key_idx])
        ka, kb = sorted(actual, key=k), sorted(expected, key=k)
    for ra, rb in zip(ka, kb):
        assert len(ra) == len(rb), f"{label}: width {len(ra)} vs {len(rb)}"
        for i, (x, y) in enumerate(zip(ra, rb)):
            assert same_value(x, y, rel, abs_tol), f"{label}: column {i}: {x!r} != {y!r}\n{ra}\n{rb}"


def assert_matches_sql(df, con, sql, key=None, rel=1e-9, abs_tol=1e-6):
    cols = df.columns
    key_idx = [cols.index(k) for k in key] if key else None
    exp_cols = [d[0] for d in con.execute(sql).description]
    assert cols == exp_cols, f"columns {cols} != {exp_cols}"
    assert_rows_match(rows_of_spark(df), rows_of_duck(con, sql), key_idx, rel, abs_tol, label=",".join(cols[:3]))
