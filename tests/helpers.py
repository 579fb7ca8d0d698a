"""Comparison helpers: DuckDB over the same parquet tables, and tolerant frame equality."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(f"{root}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _isnull(x) -> bool:
    try:
        return x is None or (not isinstance(x, (list, tuple, dict, bytes, bytearray))
                             and not hasattr(x, "__len__") and bool(pd.isna(x)))
    except (TypeError, ValueError):
        return False


def norm(x):
    if _isnull(x):
        return None
    if hasattr(x, "asDict"):
        return norm(x.asDict())
    if hasattr(x, "tolist"):
        x = x.tolist()
    if isinstance(x, (list, tuple)):
        return [norm(v) for v in x]
    if isinstance(x, dict):
        return {k: norm(v) for k, v in x.items()}
    if isinstance(x, (bytes, bytearray, memoryview)):
        return bytes(x).hex()
    if hasattr(x, "item"):
        x = x.item()
    return x


def same(x, y, tol: float = 1e-9) -> bool:
    x, y = norm(x), norm(y)
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, float) and math.isnan(x):
        return isinstance(y, float) and math.isnan(y)
    if isinstance(x, int) and isinstance(y, int):
        return x == y
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        if x == y:
            return True
        return abs(x - y) <= tol * max(1.0, abs(x))
    if isinstance(x, list) and isinstance(y, list):
        return len(x) == len(y) and all(same(a, b, tol) for a, b in zip(x, y))
    if isinstance(x, dict) and isinstance(y, dict):
        return x.keys() == y.keys() and all(same(x[k], y[k], tol) for k in x)
    return str(x) == str(y)


def assert_frames_equal(a: pd.DataFrame, b: pd.DataFrame, key: list[str], tol: float = 1e-9) -> None:
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    a = a.sort_values(key).reset_index(drop=True)
    b = b.sort_values(key).reset_index(drop=True)
    for col in a.columns:
        assert col in b.columns, f"missing column {col}"
        bad = [i for i, (x, y) in enumerate(zip(a[col], b[col])) if not same(x, y, tol)]
        assert not bad, f"column {col}: {len(bad)} rows differ, first at key {a.loc[bad[0], key].tolist()}: " \
                        f"{a[col][bad[0]]!r} vs {b[col][bad[0]]!r}"
