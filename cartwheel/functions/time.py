"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def elapsed_seconds(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, each side first cut to its whole second.

    0.9 s to 30.1 s is 30 s, not 29.2 s.
    """
    return F.unix_seconds(end) - F.unix_seconds(start)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_timestamp(value: str | dt.datetime) -> Column:
    """A timestamp literal read as UTC: ``'2026-12-01 00:00:00'`` or a datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def utc_date_literal(value: str | dt.date) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.date_from_unix_date(F.lit((value - dt.date(1970, 1, 1)).days))


def on_utc_days(ts: Column, first: str | dt.date, end: str | dt.date | None = None) -> Column:
    """Whether a timestamp falls on the UTC date ``first``, or on one from it up to before ``end``.

    The column itself is compared with two bounds, so the filter reaches a Parquet scan.
    """
    first, end = (dt.date.fromisoformat(d) if isinstance(d, str) else d for d in (first, end))
    end = end or first + dt.timedelta(days=1)
    start, stop = (utc_timestamp(dt.datetime(d.year, d.month, d.day)) for d in (first, end))
    return (ts >= start) & (ts < stop)
