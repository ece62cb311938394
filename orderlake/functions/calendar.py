"""Calendar helpers on timestamp_ntz and date columns.

All of them are pure column arithmetic, independent of the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month", "quarter", "year")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date_literal(value: dt.date | str | None) -> Column:
    """A date literal; ``None`` means the session's current date."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def report_date(ts: Column | str) -> Column:
    """The calendar day of an order time."""
    return F.to_date(_col(ts))


def week_start(ts: Column | str) -> Column:
    """The Sunday on or before the calendar day of ``ts``.

    ``dayofweek`` numbers Sunday as 1, so stepping back ``dayofweek - 1`` days
    lands on Sunday. (``date_trunc('week')`` would give Monday.)
    """
    day = F.to_date(_col(ts))
    return F.date_sub(day, F.dayofweek(day) - 1)


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month."""
    return F.trunc(F.to_date(_col(ts)), "month")


def period_start(ts: Column | str, grain: str) -> Column:
    """First day of the day, Sunday week, month, quarter or year holding ``ts``."""
    day = F.to_date(_col(ts))
    if grain == "day":
        return day
    if grain == "week":
        return week_start(day)
    if grain in ("month", "quarter", "year"):
        return F.trunc(day, grain)
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed time in days, as a double: seconds / 86400."""
    return seconds_between(start, end).cast("double") / F.lit(86400.0)


def months_between_starts(start: Column | str, end: Column | str) -> Column:
    """Whole calendar months from the month of ``start`` to the month of ``end``."""
    s, e = F.to_date(_col(start)), F.to_date(_col(end))
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("int")
