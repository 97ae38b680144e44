"""Helpers for dates, report periods and load timestamps, all independent of the session time zone."""

from calendar import monthrange
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallbook.model import TIMESTAMP


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a literal. ``F.lit`` alone would shift it by the system time zone."""
    if timestamp.tzinfo is not None:
        raise ValueError(
            f"load times carry no time zone, but got {timestamp.isoformat()}"
        )
    return F.lit(timestamp.isoformat(" ")).cast(TIMESTAMP)


def format_period(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``. Formatting is slow, so group by ``month_start`` first."""
    return F.date_format(date_col, "yyyy-MM")


def period_bounds(first_period: str, last_period: str) -> tuple[date, date]:
    """Return the first and last dates of an inclusive range of ``yyyy-MM`` periods."""
    start, end = (
        date.fromisoformat(f"{period}-01") for period in (first_period, last_period)
    )
    if end < start:
        raise ValueError(f"the period {last_period} lies before {first_period}")
    return start, end.replace(day=monthrange(end.year, end.month)[1])


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since year zero, for computing differences in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def months_after(start_date: date, months: int) -> Column:
    """Add whole months to a literal date. Negative ``months`` subtracts them."""
    return F.add_months(F.lit(start_date), months)


def completed_years(birth_date: Column | str, as_of_date: Column | str) -> Column:
    """Return the age in whole years as of a date. A 29 February birthday falls on 1 March in non-leap years."""

    def to_month_day(column: Column | str) -> Column:
        return F.month(column) * 100 + F.dayofmonth(column)

    return (
        F.year(as_of_date)
        - F.year(birth_date)
        - (to_month_day(as_of_date) < to_month_day(birth_date)).cast("int")
    )
