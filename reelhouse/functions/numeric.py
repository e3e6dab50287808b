"""Exact rounding and calendar helpers that do not depend on session settings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def div_round_half_up(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to an integer, in exact long arithmetic.

    ``den`` must be positive. Used to round averages and percentages computed
    from exact integer sums, where float division would make ties depend on
    summation order.
    """
    mag = floor_div(F.abs(num) * 2 + den, den * 2)
    return F.when(num < 0, -mag).otherwise(mag)


def floor_div(num: Column, den: Column) -> Column:
    """Integer division rounding down, exact for longs (``den`` positive)."""
    return ((num - F.pmod(num, den)) / den).cast("long")


def score_cents(score: Column) -> Column:
    """A two-decimal score as an exact integer number of hundredths."""
    return F.round(score * 100).cast("long")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def utc_year(ts: Column) -> Column:
    """Calendar year of an instant in UTC (null stays null)."""
    return F.year(utc_date(ts))


def utc_hour(ts: Column) -> Column:
    """An instant truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / 3_600_000_000) * 3_600_000_000)
