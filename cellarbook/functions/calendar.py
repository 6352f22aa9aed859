"""Calendar helpers: ISO week windows and calendar parts of a day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_week_window(iso_year: int, weeks: int) -> tuple[dt.date, dt.date]:
    """First and last day (Monday of week 1, Sunday of week ``weeks``) of an ISO year's weeks.

    Week 1 may start in the previous December. Filtering a date column with this range lets the
    predicate reach the Parquet scan, which ``weekofyear(date) <= n`` would not.
    """
    if weeks < 1:
        raise ValueError("weeks must be at least 1")
    return dt.date.fromisocalendar(iso_year, 1, 1), dt.date.fromisocalendar(iso_year, weeks, 7)


def iso_year(day: Column) -> Column:
    """The ISO-8601 week-numbering year of a date: the year of the Thursday of its week."""
    return F.year(F.date_add(day, 3 - (F.dayofweek(day) + 5) % 7))


def iso_week(day: Column) -> Column:
    """The ISO-8601 week number (1 to 53) of a date."""
    return F.weekofyear(day)
