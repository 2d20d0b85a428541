"""Calendar keys: weekday numbers and names, week and month labels, calendar spines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hailstat.functions.cleaning import col_of

# Full English weekday names, Monday first (Monday is weekday 0).
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def weekday_number(ts: str | Column) -> Column:
    """Monday 0 to Sunday 6 (Spark's ``weekday``; ``dayofweek`` would give Sunday 1)."""
    return F.weekday(col_of(ts))


def weekday_name(ts: str | Column) -> Column:
    """Full English day name, independent of the session locale."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.get(names, F.weekday(col_of(ts)))


def week_end_sunday(ts: str | Column) -> Column:
    """The Sunday closing the Monday-to-Sunday week holding the date."""
    d = F.to_date(col_of(ts))
    return F.date_add(d, F.lit(6) - F.weekday(d))


def month_end(ts: str | Column) -> Column:
    return F.last_day(F.to_date(col_of(ts)))


def month_start(ts: str | Column) -> Column:
    return F.trunc(F.to_date(col_of(ts)), "month")


def date_spine(first: Column, last: Column, step_days: int = 1) -> Column:
    """Array of dates from ``first`` to ``last`` inclusive; empty when ``last < first``."""
    return F.when(
        last >= first, F.sequence(first, last, F.expr(f"INTERVAL {step_days} DAY"))
    ).otherwise(F.array().cast("array<date>"))


def month_spine(first: Column, last: Column) -> Column:
    """Array of month-end dates from the month of ``first`` to that of ``last``."""
    starts = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))
    return F.transform(starts, lambda d: F.last_day(d))
