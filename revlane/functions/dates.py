"""Date arithmetic used by the revenue and cohort operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def as_col(value) -> Column:
    """A column name, a Column or a Python date/number as a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(value)


def to_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_end(d) -> Column:
    """Last day of the month of ``d``."""
    return F.last_day(as_col(d))


def days_between(later, earlier) -> Column:
    """Whole days from ``earlier`` to ``later`` (``later - earlier``)."""
    return F.datediff(as_col(later), as_col(earlier))


def calendar_months_between(later, earlier) -> Column:
    """Month boundaries crossed: 12 * year difference + month difference.

    2025-01-28 to 2025-02-07 is 1; two dates in the same month give 0.
    """
    a, b = as_col(later), as_col(earlier)
    return (F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))


def month_ends_before(end_date) -> Column:
    """The last month end strictly before ``end_date``."""
    return F.date_sub(F.trunc(as_col(end_date), "MM"), 1)


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(as_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts) -> Column:
    """Start of the UTC hour holding ``ts``."""
    micros = F.unix_micros(as_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))
