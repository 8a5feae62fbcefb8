"""Comparison helpers for the tests: run expected-result SQL in DuckDB over the same Parquet tables and
compare multisets of rows, with a tolerance for floating-point values."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["behavior_log", "access_lines", "login_events", "order_events", "receipt_events", "ad_clicks",
          "app_log_lines", "db_changes", "sensor_readings", "visit_actions", "social_actions", "city_info", "marketing_events"]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _coarse(v):
    if isinstance(v, float):
        return round(v, 2)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _key(row):
    return repr(_coarse(row))


def rows_of(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def sql_rows(con, sql):
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, con, sql):
    got = rows_of(df)
    exp = sql_rows(con, sql)
    assert len(got) == len(exp), (len(got), len(exp), got[:3], exp[:3])
    diff = [(a, b) for a, b in zip(got, exp) if not _close(a, b)][:5]
    if diff:
        raise AssertionError(f"rows differ: {diff}")


def bucket_files(path):
    """The Parquet files of a stored table."""
    return {os.path.join(base, f) for base, _, files in os.walk(path) for f in files if f.endswith(".parquet")}
