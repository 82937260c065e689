"""Scalar helpers used across the gold tables and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money(c: Column | str, places: int = 2) -> Column:
    """Round half away from zero, as reports show money (not banker's rounding)."""
    return F.round(F.col(c) if isinstance(c, str) else c, places)


def month_start(c: Column | str) -> Column:
    """First instant of the month (a timestamp, 00:00 UTC), also for a date input."""
    return F.date_trunc("month", F.col(c) if isinstance(c, str) else c)


def start_of_day(c: Column | str) -> Column:
    """A date as the instant 00:00 UTC of that day."""
    return (F.col(c) if isinstance(c, str) else c).cast("timestamp")


def is_current(end: Column | str) -> Column:
    """True when a version's end bound is null, otherwise false; never null."""
    return (F.col(end) if isinstance(end, str) else end).isNull()


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """A double ratio that is null instead of failing when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
