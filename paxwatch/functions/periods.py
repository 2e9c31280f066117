"""Reporting periods (``YYYYMM``) and month arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_PERIOD = r"^(?!0000)[0-9]{4}(?:0[1-9]|1[0-2])\z"


def is_valid_period(period: Column) -> Column:
    """Check that the period is a valid six-digit ``YYYYMM``. The result is never null."""
    return period.isNotNull() & period.cast("string").rlike(_PERIOD)


def period_start(period: Column) -> Column:
    """Return the first day of the period's month, or null if the period is invalid."""
    period_str = period.cast("string")
    first_day = F.make_date(
        period_str.substr(1, 4).cast("int"),
        period_str.substr(5, 2).cast("int"),
        F.lit(1),
    )
    return F.when(is_valid_period(period), first_day)


def format_period(date: Column | str) -> Column:
    """Format a date as ``YYYYMM``, the period format used in raw records."""
    return F.date_format(date, "yyyyMM")


def month_number(date: Column | str) -> Column:
    """Return the number of months since January of year 0, so that consecutive months differ by 1."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(month_index: Column) -> Column:
    """Convert a :func:`month_number` to the first day of that month."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"),
        F.pmod(month_index, F.lit(12)) + 1,
        F.lit(1),
    )


def month_diff(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the number of calendar months from ``start_date`` to ``end_date``."""
    return month_number(end_date) - month_number(start_date)


def format_month(date: Column | str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.date_format(date, "yyyy-MM")
