"""Compare a Spark result with the same result stated in SQL and run in DuckDB.

Rows are compared as multisets after normalising values: timestamps to epoch
microseconds, doubles rounded, decimals to strings, nested values recursively.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLE_NAMES = [
    "user_interactions", "products", "users", "interaction_messages", "api_requests",
    "metric_samples", "prediction_log", "cache_entries",
]

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def norm(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits) + 0.0
    if isinstance(value, decimal.Decimal):
        return str(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        delta = value - _EPOCH
        return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
    if hasattr(value, "asDict"):
        return tuple(sorted((k, norm(v, digits)) for k, v in value.asDict().items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v, digits)) for k, v in value.items()))
    return value


def duck_connection(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(sf_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(sf_dir: str, sql: str, digits: int = 6):
    con = duck_connection(sf_dir)
    try:
        return Counter(tuple(norm(v, digits) for v in row) for row in con.execute(sql).fetchall())
    finally:
        con.close()


def spark_rows(df, digits: int = 6):
    return Counter(tuple(norm(v, digits) for v in row) for row in df.collect())


def assert_same(df, sf_dir: str, sql: str, digits: int = 6):
    got = spark_rows(df, digits)
    want = duck_rows(sf_dir, sql, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}")
    return sum(got.values())
