"""Shared test helpers: comparing Spark results with DuckDB expected-result SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from airspark import schemas


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), f"sf{sf}")


def norm_value(v, places: int = 9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x, places) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def norm_rows(rows, places: int = 9):
    return Counter(tuple(norm_value(v, places) for v in r) for r in rows)


def duck_connection(data_dir: str, tables=schemas.INPUT_TABLES):
    con = duckdb.connect()
    for name in tables:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(data_dir: str, sql: str):
    con = duck_connection(data_dir)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = round(v, 6)
        out.append((v is None, str(type(v)), v if v is not None else 0))
    return tuple(out)


def _close(a, b, rel: float = 1e-9, abs_tol: float = 1e-8) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int, decimal.Decimal)):
        return math.isclose(a, float(b), rel_tol=rel, abs_tol=abs_tol) or (
            math.isnan(a) and math.isnan(float(b)))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def same_rows(got, want) -> tuple[bool, str]:
    """Multiset equality of two row lists, floats compared with a tolerance."""
    g = sorted((tuple(norm_value(v, 12) for v in r) for r in got), key=_sort_key)
    w = sorted((tuple(norm_value(v, 12) for v in r) for r in want), key=_sort_key)
    if len(g) != len(w):
        gc, wc = Counter(norm_rows(got, 6)), Counter(norm_rows(want, 6))
        return False, (f"{len(g)} rows, want {len(w)}; e.g. missing {list(wc - gc)[:3]} "
                       f"extra {list(gc - wc)[:3]}")
    for a, b in zip(g, w):
        if not (len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))):
            return False, f"first difference: got {a} want {b}"
    return True, ""


def assert_same_rows(df, data_dir: str, sql: str):
    """The DataFrame and the DuckDB query return the same multiset of rows."""
    ok, why = same_rows(spark_rows(df), duck_rows(data_dir, sql))
    assert ok, why
