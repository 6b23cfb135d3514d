"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

RAW_TABLES = (
    "raw_customers",
    "raw_products",
    "raw_orders",
    "raw_order_items",
    "order_feed",
    "customer_extracts",
    "order_payments",
    "web_events",
)


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every raw table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {name} as select * from read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(value):
    if value is None:
        return (1, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (0, "nan")
        return (0, f"{value:.6e}")
    if isinstance(value, Decimal):
        return (0, format(value.normalize(), "f") if value == value.to_integral() else str(value))
    if isinstance(value, dt.datetime):
        return (0, value.replace(tzinfo=None).isoformat())
    if isinstance(value, bool):
        return (0, str(value))
    return (0, str(value))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(str(a)) == Decimal(str(b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(df, sql: str, data_dir: str, ordered: bool = False) -> int:
    """Assert ``df`` holds the same rows (as a bag) as ``sql`` over ``data_dir``."""
    cols, expected = duck_rows(sql, data_dir)
    assert df.columns == cols, (df.columns, cols)
    actual = [tuple(r) for r in df.collect()]
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        actual = sorted(actual, key=lambda r: tuple(_norm(v) for v in r))
        expected = sorted(expected, key=lambda r: tuple(_norm(v) for v in r))
    for i, (a, e) in enumerate(zip(actual, expected)):
        for j, (x, y) in enumerate(zip(a, e)):
            assert _close(x, y), f"row {i} column {cols[j]}: spark={x!r} duckdb={y!r}\n{a}\n{e}"
    return len(actual)


def schema_of(df) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
