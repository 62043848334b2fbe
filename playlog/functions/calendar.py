"""Parsing ``ts`` text and deriving calendar columns from it.

Every calendar column comes from one parsed wall-clock value, in UTC unless
another zone is asked for (``timestamp_ntz``), so results never depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlog.schema import TS_LOCAL_PART


def utc_wall_time(ts: Column | str = "ts") -> Column:
    """``ts`` text as a UTC ``timestamp_ntz``; NULL when the text is not readable.

    Accepts 'T' or a space between date and time, an optional fraction and an
    optional 'Z' or '+00:00'. Impossible dates such as 30 February give NULL.
    One regular expression keeps the accepted text, or gives '' for any other
    text, which the cast turns into NULL.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.regexp_extract(c, TS_LOCAL_PART, 1).try_cast("timestamp_ntz")


def wall_time(ts: Column | str = "ts", tz: str = "UTC") -> Column:
    """The wall-clock time in ``tz``, an IANA region name, at the instant ``ts``; NULL when unreadable."""
    utc = utc_wall_time(ts)
    return utc if tz == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def utc_instant(ts: Column | str = "ts") -> Column:
    """``ts`` text as an instant (``timestamp``) read in UTC, whatever the session zone; NULL when unreadable.

    Event-time operators (watermarks, windows) need this type.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.concat(F.regexp_extract(c, TS_LOCAL_PART, 1), F.lit("Z")).try_cast("timestamp")


def calendar_columns(wall: Column) -> dict[str, Column]:
    """The seven calendar columns of a wall-clock ``timestamp_ntz``."""
    date = F.to_date(wall)
    return {
        "date": date,
        "year": F.year(date),
        "month": F.date_format(date, "MMMM"),
        "day": F.date_format(date, "EEEE"),
        "month_num": F.month(wall),
        "day_num": F.dayofweek(date),
        "hour": F.hour(wall),
    }


def day_label(date: Column | str = "date") -> Column:
    """A date as text like '3-March-2024'."""
    return F.date_format(date, "d-MMMM-y")
