"""Column expressions shared by the operators; all are Spark built-ins."""

from revlane.functions.dates import (
    calendar_months_between,
    days_between,
    month_end,
    month_ends_before,
    utc_date,
)
from revlane.functions.draws import keyed_uniform

__all__ = [
    "calendar_months_between",
    "days_between",
    "month_end",
    "month_ends_before",
    "utc_date",
    "keyed_uniform",
]
