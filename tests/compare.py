"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["meter_readings", "history_requests", "history_payloads", "csv_exports", "table_specs"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(x):
    if isinstance(x, float):
        if math.isnan(x):
            return "nan"
        return x
    if isinstance(x, dt.datetime):
        if x.tzinfo is not None:
            x = x.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return x
    if isinstance(x, (list, tuple)):
        return tuple(norm(e) for e in x)
    if isinstance(x, dict):
        return tuple(sorted((k, norm(v)) for k, v in x.items()))
    return x


def bag(rows) -> Counter:
    return Counter(tuple(_coarse(norm(v)) for v in r) for r in rows)


def duck_rows(folder: str, sql: str):
    con = duck(folder)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()


def _coarse(x):
    if isinstance(x, float):
        return float(f"{x:.5g}")
    if isinstance(x, tuple):
        return tuple(_coarse(e) for e in x)
    return x


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((1, "", 0))
        elif isinstance(v, (int, float, str, dt.date, dt.datetime, bool)):
            key.append((0, type(v).__name__, v))
        else:
            key.append((0, type(v).__name__, repr(v)))
    return tuple(key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck_rows_):
    a = sorted((tuple(norm(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(norm(v) for v in r) for r in duck_rows_), key=_sort_key)
    if len(a) != len(b):
        only_a = list((bag(a) - bag(b)).items())[:5]
        only_b = list((bag(b) - bag(a)).items())[:5]
        raise AssertionError(
            f"{len(a)} rows against {len(b)}: spark-only {only_a} ... reference-only {only_b}"
        )
    for x, y in zip(a, b):
        if not _close(x, y):
            raise AssertionError(f"row differs: {x} against {y}")
