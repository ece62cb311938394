"""Customer ages and age bands.

Two definitions of age are in use and both are kept, because the published
tables depend on them:

* the insight table's age: whole days since birth over 365, truncated toward
  zero, banded on half-open ranges with NULL staying NULL;
* the dashboard's age: completed calendar years, banded on inclusive ranges
  with everything outside them (a NULL age included) in the oldest band.

They differ around birthdays and leap days, so a customer can fall in
different bands under the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.calendar import as_date_literal

# Band labels, youngest first. The insight table writes the first label in
# lower case, the dashboard capitalizes it.
INSIGHT_BANDS = ["under 18", "18-24", "25-34", "35-44", "45-54", "55-64", "65 and over"]
DASHBOARD_BANDS = ["Under 18", "18-24", "25-34", "35-44", "45-54", "55-64", "65 and over"]
# Lower bounds of the middle bands; each band ends one year before the next.
BAND_BOUNDS = [18, 25, 35, 45, 55, 65]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_days365(birth: Column | str, as_of: dt.date | str | None = None) -> Column:
    """Whole days from birth to ``as_of``, over 365, truncated toward zero."""
    days = F.datediff(as_date_literal(as_of), _col(birth))
    # Integer division truncates toward zero for negative spans as well.
    return F.when(days >= 0, F.floor(days / 365)).otherwise(-F.floor(-days / 365)).cast("int")


def _completed_years(start: Column, end: Column) -> Column:
    """Calendar years from ``start`` to a later or equal ``end``.

    A year is complete once ``end``'s (month, day) reaches ``start``'s, so a
    29 February birth completes its year on 1 March in a common year.
    """
    start_md = F.month(start) * 100 + F.dayofmonth(start)
    end_md = F.month(end) * 100 + F.dayofmonth(end)
    return F.year(end) - F.year(start) - F.when(end_md < start_md, 1).otherwise(0)


def age_calendar(birth: Column | str, as_of: dt.date | str | None = None) -> Column:
    """Completed calendar years from birth to ``as_of``; negative for a later birth."""
    b = F.to_date(_col(birth))
    a = as_date_literal(as_of)
    return F.when(b <= a, _completed_years(b, a)).otherwise(-_completed_years(a, b)).cast("int")


def band_insight(age: Column | str) -> Column:
    """Half-open bands; a NULL age stays NULL."""
    age = _col(age)
    expr = F.when(age < BAND_BOUNDS[0], INSIGHT_BANDS[0])
    for label, lo, hi in zip(INSIGHT_BANDS[1:-1], BAND_BOUNDS[:-1], BAND_BOUNDS[1:]):
        expr = expr.when((age >= lo) & (age < hi), label)
    return expr.when(age >= BAND_BOUNDS[-1], INSIGHT_BANDS[-1])


def band_dashboard(age: Column | str) -> Column:
    """Inclusive bands; anything else, a NULL age included, is the oldest band."""
    age = _col(age)
    expr = F.when(age < BAND_BOUNDS[0], DASHBOARD_BANDS[0])
    for label, lo, hi in zip(DASHBOARD_BANDS[1:-1], BAND_BOUNDS[:-1], BAND_BOUNDS[1:]):
        expr = expr.when(age.between(lo, hi - 1), label)
    return expr.otherwise(DASHBOARD_BANDS[-1])
