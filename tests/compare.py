"""Compare a Spark result with reference SQL run on DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

from budgetmart.schemas import LANDING_TABLES


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in LANDING_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except (AttributeError, ValueError):
            return v
    return v


def normalized(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def _sort_key(row) -> tuple:
    return tuple((v is None, "" if v is None else (f"{v:.4g}" if isinstance(v, float) else str(v)))
                 for v in row)


def assert_same_rows(df, tables_dir: str, sql: str, digits: int = 9) -> None:
    """Same columns and the same multiset of rows (doubles equal within a relative 1e-6)."""
    cols, expected = duck_rows(tables_dir, sql)
    assert list(df.columns) == cols, (list(df.columns), cols)
    got = [tuple(_norm(v, 17) for v in r) for r in df.collect()]
    expected = [tuple(_norm(v, 17) for v in r) for r in expected]
    if normalized(got, digits) == normalized(expected, digits):
        return
    assert len(got) == len(expected), f"{len(got)} rows vs {len(expected)} expected"
    for g, e in zip(sorted(got, key=_sort_key), sorted(expected, key=_sort_key)):
        if not all(_close(a, b) for a, b in zip(g, e)):
            raise AssertionError(f"row differs: got {g}, expected {e}")
