"""Strict typing of landed text.

The export writes every value as text, and some of it is dirt: ``2024``,
``15/03/2024 08:30:00``, ``n/a``, ``1.234.567,5``, ``mười``. Each function here
accepts exactly one shape, checked with a regular expression first, and only
then lets Spark's ``try_cast`` do the calendar or range check. Everything else
becomes NULL. The guard matters because the bare casts are lenient: they accept
``2024`` as a date, a trailing newline, or exponents such as ``1e5``.

All functions are built-in expressions, so they stay inside whole-stage codegen
and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes. \z anchors at the true end of text: $ would also match
# before a final line break.
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INTEGER_SHAPE = r"^-?[0-9]+\z"
DECIMAL_SHAPE = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` naming a real time, as timestamp_ntz; else NULL."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_SHAPE), c.try_cast("timestamp_ntz"))


def strict_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` naming a real day, as a date; else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_SHAPE), c.try_cast("date"))


def strict_int(c: Column | str) -> Column:
    """An optional minus sign and digits, within int range; else NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_SHAPE), c.try_cast("int"))


def strict_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """A plain decimal number, surrounding white space ignored.

    The value is rounded half away from zero to ``scale``; a value that does not
    fit ``precision`` becomes NULL, as do exponents, NaN and grouped digits.
    """
    c = _col(c)
    # The cast itself ignores surrounding white space once the shape is right.
    return F.when(c.rlike(DECIMAL_SHAPE), c.try_cast(f"decimal({precision},{scale})"))


def is_blank(c: Column | str) -> Column:
    """NULL, empty, or only white space."""
    c = _col(c)
    return c.isNull() | c.rlike(r"^\s*\z")
