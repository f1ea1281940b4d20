"""Calendar months and statement dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/year with one- or two-digit month and day and a four-digit year.
MDY_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def period_start(period) -> dt.date:
    """Day 1 of a report period.

    ``period`` may be ``"YYYY-MM"``, ``"YYYY-MM-DD"``, a ``(year, month)``
    pair or a ``datetime.date``.
    """
    if isinstance(period, dt.date):
        return period.replace(day=1)
    if isinstance(period, (tuple, list)):
        year, month = period
        return dt.date(int(year), int(month), 1)
    parts = str(period).split("-")
    return dt.date(int(parts[0]), int(parts[1]), 1)


def next_month(day1: dt.date) -> dt.date:
    """Day 1 of the month after ``day1``'s month."""
    return dt.date(day1.year + (day1.month // 12), day1.month % 12 + 1, 1)


def month_bounds(period) -> tuple[dt.date, dt.date]:
    """``[start, end)`` of a period, as literals a scan filter can push down."""
    start = period_start(period)
    return start, next_month(start)


def in_period(date_col: Column, period) -> Column:
    """``date_col`` falls in the period; a plain range so that Parquet prunes."""
    start, end = month_bounds(period)
    return (date_col >= F.lit(start)) & (date_col < F.lit(end))


def month_of(date_col: Column) -> Column:
    """Day 1 of the date's month, as a DATE."""
    return F.trunc(date_col, "month")


def parse_mdy(text: Column) -> Column:
    """month/day/year text as a DATE; NULL for any other shape or an impossible date."""
    return F.when(text.rlike(MDY_TEXT), F.try_to_date(text, "M/d/yyyy"))


def to_date_value(value) -> dt.date:
    """A ``datetime.date`` from an ISO string or a date."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
