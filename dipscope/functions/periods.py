"""Date arithmetic that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dipscope.schema import CALENDAR_START

DAYS_PER_WEEK = 7
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def date_literal(value: date) -> Column:
    """Build a date literal. ``lit`` fails on years below 1000, which typos can introduce."""
    return F.expr(f"DATE '{value.isoformat()}'")


def distinct_dates(df: DataFrame) -> Column:
    """Return a scalar subquery with the distinct ``date`` values as a sorted array."""
    return df.agg(F.sort_array(F.collect_set("date"))).scalar()


def period_number(
    date_col: Column | str,
    start: date = CALENDAR_START,
    period_days: int = DAYS_PER_WEEK,
) -> Column:
    """Return a date's period number, counting from 1 at ``start``; earlier dates get 0 or less."""
    return F.floor(F.datediff(date_col, date_literal(start)) / period_days) + 1


def format_week_label(week_number: Column | str) -> Column:
    """Format a period number as a ``Week_<n>`` label."""
    return F.concat(F.lit("Week_"), week_number)


def week_label(
    date_col: Column | str,
    start: date = CALENDAR_START,
    period_days: int = DAYS_PER_WEEK,
) -> Column:
    """Return a date's period label, such as ``Week_2``."""
    return format_week_label(period_number(date_col, start, period_days))


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return (F.weekday(date_col) + 1).cast("bigint")
