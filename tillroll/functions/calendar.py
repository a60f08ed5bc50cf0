"""Calendar expressions over ``timestamp_ntz`` invoice dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(ts: str | Column) -> Column:
    """Date of the Monday on or before ``ts`` (weeks run Monday to Sunday)."""
    return F.trunc(F.to_date(ts), "week")


def iso_week(ts: str | Column) -> Column:
    """ISO-8601 week number (1..53)."""
    return F.weekofyear(ts)


def weekday_name(ts: str | Column) -> Column:
    """English weekday name, 'Monday'..'Sunday'."""
    return F.date_format(ts, "EEEE")


def year_month(ts: str | Column) -> Column:
    """Calendar month as 'yyyy-MM'."""
    return F.date_format(ts, "yyyy-MM")


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Whole elapsed 24-hour periods from ``start`` to ``end`` (floored).

    Unlike ``datediff``, a two-hour gap over midnight is 0 days, not 1.
    """
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("DAY", start, end)
