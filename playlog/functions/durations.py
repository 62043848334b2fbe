"""Played-time measures.

A group's milliseconds are summed first, turned into a double and divided
step by step (1000, then 60, then 60); rounding comes last and is half away
from zero on the double's shortest decimal text, which is what ``F.round``
does. Dividing once by 3,600,000 would round some half-way totals the other
way, so the steps are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def minutes_of(ms_total: Column, scale: int) -> Column:
    return F.round(ms_total.cast("double") / 1000 / 60, scale)


def hours_of(ms_total: Column, scale: int) -> Column:
    return F.round(ms_total.cast("double") / 1000 / 60 / 60, scale)


def played_minutes(scale: int, column: str = "ms_played") -> Column:
    """Aggregate: the group's played minutes; NULL when no value is present."""
    return minutes_of(F.sum(column), scale)


def played_hours(scale: int, column: str = "ms_played") -> Column:
    """Aggregate: the group's played hours; NULL when no value is present."""
    return hours_of(F.sum(column), scale)
