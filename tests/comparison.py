"""Comparing Spark results with rows worked out by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

RAW_NAMES = ("customers", "products", "shop_orders", "order_items")


def run_duckdb(sql: str, folder: str, star_folder: str | None = None) -> list[tuple]:
    """Rows of ``sql`` over the raw tables and, if given, the tables of a built warehouse."""
    paths = {name: os.path.join(folder, f"{name}.parquet") for name in RAW_NAMES}
    if star_folder:
        paths |= {name: os.path.join(star_folder, name, "*.parquet") for name in os.listdir(star_folder)}
    con = duckdb.connect()
    for name, path in paths.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, oracle_rows, context: str = ""):
    """Compare two row multisets, ignoring order; doubles compared to 1e-9."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in oracle_rows), key=_sort_key)
    assert len(left) == len(right), f"{context}: {len(left)} rows vs oracle {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"{context}: width {len(a)} vs {len(b)}"
        assert all(_close(x, y) for x, y in zip(a, b)), f"{context}: row {i}: {a} != {b}"


def assert_matches_sql(df, sql: str, folder: str, star_folder: str | None = None, context: str = ""):
    assert_same_rows([tuple(r) for r in df.collect()], run_duckdb(sql, folder, star_folder), context)
