"""Ledger period and UTC calendar helpers that ignore the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_

PERIOD_START = dt.date(2025, 1, 1)
PERIOD_MONTHS = 6


def epoch_seconds(d: dt.date) -> int:
    return int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp())


def add_months(d: dt.date, months: int) -> dt.date:
    y, m = divmod(d.month - 1 + months, 12)
    return dt.date(d.year + y, m + 1, 1)


def period_bounds(start: dt.date = PERIOD_START, months: int = PERIOD_MONTHS) -> tuple[int, int]:
    """[start, start + months) as epoch seconds (UTC)."""
    return epoch_seconds(start), epoch_seconds(add_months(start, months))


def secs(c) -> Column:
    """Epoch seconds (fractional) of a timestamp."""
    return F.unix_micros(col_(c)) / F.lit(1_000_000)


def in_period(c, start: dt.date = PERIOD_START, months: int = PERIOD_MONTHS) -> Column:
    lo, hi = period_bounds(start, months)
    us = F.unix_micros(col_(c))
    return (us >= F.lit(lo * 1_000_000)) & (us < F.lit(hi * 1_000_000))


def utc_date(c) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(c)) / F.lit(86_400_000_000)).cast("int"))


def utc_month(c) -> Column:
    return F.trunc(utc_date(c), "month")


def monday_of(date_col) -> Column:
    """Monday of the week holding a date."""
    d = col_(date_col)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)))


def ts_lit(d: dt.date) -> Column:
    """A UTC midnight instant as a timestamp literal."""
    return F.timestamp_micros(F.lit(epoch_seconds(d) * 1_000_000))
