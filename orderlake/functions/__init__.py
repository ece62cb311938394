"""Column expressions used by the operators: typing, calendar, ages, economics."""

from orderlake.functions.ages import (
    age_calendar,
    age_days365,
    band_dashboard,
    band_insight,
)
from orderlake.functions.calendar import (
    days_between,
    month_start,
    period_start,
    report_date,
    seconds_between,
    week_start,
)
from orderlake.functions.economics import economics_columns
from orderlake.functions.parsing import (
    is_blank,
    strict_date,
    strict_decimal,
    strict_int,
    strict_timestamp,
)

__all__ = [
    "age_calendar", "age_days365", "band_dashboard", "band_insight",
    "days_between", "month_start", "period_start", "report_date", "seconds_between",
    "week_start", "economics_columns", "is_blank", "strict_date", "strict_decimal",
    "strict_int", "strict_timestamp",
]
