"""Date and time expressions: event times from parts, epoch dates and ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(day) -> dt.date:
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def _part(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("int")


def timestamp_from_parts(yy, mm, dd, hh, mi, ss, century: int = 2000) -> Column:
    """Event time from six two-digit strings; null when a part is missing or impossible."""
    return F.try_make_timestamp_ntz(
        _part(yy) + F.lit(century), _part(mm), _part(dd), _part(hh), _part(mi), _part(ss))


def date_from_parts(yy, mm, dd, century: int = 2000) -> Column:
    """Event date from two-digit strings; null when impossible (for example day 32)."""
    return F.to_date(F.try_make_timestamp_ntz(
        _part(yy) + F.lit(century), _part(mm), _part(dd), F.lit(0), F.lit(0), F.lit(0)))


def date_from_epoch_ms(col: str | Column) -> Column:
    """UTC calendar date of an epoch-milliseconds value, independent of the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_add(F.lit(dt.date(1970, 1, 1)), F.floor(c / F.lit(86_400_000)).cast("int"))


def age_in_days(run_day, date_col: str | Column) -> Column:
    """Whole days from ``date_col`` to the run day (1 = yesterday)."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.datediff(F.lit(as_date(run_day)), c)


def in_window(age: Column, n: int, lo: int = 1) -> Column:
    """Trailing window n: lo <= age <= n (null ages are outside)."""
    return F.coalesce((age >= lo) & (age <= n), F.lit(False))


def previous_run_day(run_day, skip_weekdays=(6,)) -> dt.date:
    """Previous scheduled run day; by default the schedule skips Sundays (weekday 6)."""
    day = as_date(run_day) - dt.timedelta(days=1)
    while day.weekday() in skip_weekdays:
        day -= dt.timedelta(days=1)
    return day
