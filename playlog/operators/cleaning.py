"""From the raw history to the 17-column ``plays`` table.

Each step takes and returns a DataFrame and adds only projections or one
filter, so the whole flow runs as a single stage with no shuffle, inside
whole-stage code generation, and the NULL-name filter reaches the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.functions.calendar import calendar_columns, wall_time
from playlog.functions.platforms import platform_label
from playlog.schema import NAME_COLUMNS, PLATFORM_RULES, PLAY_COLUMNS, PLAYS_COLUMNS, RENAMES

INT_COLUMNS = ["year", "month_num", "hour"]


def rename_columns(df: DataFrame, mapping: Mapping[str, str] = RENAMES) -> DataFrame:
    """Shorten the metadata column names; names not present are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def normalize_platform(
    df: DataFrame, column: str = "platform", rules: Sequence[tuple[str, str]] = PLATFORM_RULES
) -> DataFrame:
    """Replace free-text platform with 'Windows', 'Android' or NULL; rows are kept."""
    return df.withColumn(column, platform_label(column, rules))


def select_columns(df: DataFrame, columns: Sequence[str] = PLAY_COLUMNS) -> DataFrame:
    return df.select(*columns)


def drop_incomplete(df: DataFrame, required: Sequence[str] = NAME_COLUMNS) -> DataFrame:
    """Drop rows where any required column is NULL; empty strings stay.

    Written as ``IS NOT NULL`` conditions so the Parquet scan receives them.
    """
    keep = F.lit(True)
    for c in required:
        keep = keep & F.col(c).isNotNull()
    return df.where(keep)


def fill_flag(df: DataFrame, column: str = "skipped", value: bool = False) -> DataFrame:
    """NULL flag becomes ``value``; text flags (from inferred schemas) are cast first."""
    return df.withColumn(column, F.coalesce(F.col(column).try_cast("boolean"), F.lit(value)))


def add_date(df: DataFrame, tz: str = "UTC") -> DataFrame:
    """The calendar date in ``tz``; give ``add_month_num`` and ``add_hour`` the same zone."""
    return df.withColumn("date", F.to_date(wall_time("ts", tz)))


def add_calendar_labels(df: DataFrame) -> DataFrame:
    """Year, full month name and full weekday name of ``date``."""
    return df.withColumns(
        {"year": F.year("date"), "month": F.date_format("date", "MMMM"), "day": F.date_format("date", "EEEE")}
    )


def add_month_num(df: DataFrame, tz: str = "UTC") -> DataFrame:
    return df.withColumn("month_num", F.month(wall_time("ts", tz)))


def add_day_num(df: DataFrame) -> DataFrame:
    """Weekday number of ``date``, Sunday = 1 to Saturday = 7."""
    return df.withColumn("day_num", F.dayofweek("date"))


def add_hour(df: DataFrame, tz: str = "UTC") -> DataFrame:
    return df.withColumn("hour", F.hour(wall_time("ts", tz)))


def cast_columns(df: DataFrame, columns: Iterable[str] = INT_COLUMNS, to: str = "int") -> DataFrame:
    """Cast columns, NULL where a value does not convert."""
    return df.withColumns({c: F.col(c).try_cast(to) for c in columns})


def curate(raw: DataFrame, extra: Sequence[str] = (), tz: str = "UTC") -> DataFrame:
    """Clean the raw history into ``plays``: the 17 columns, then any ``extra`` raw columns.

    Renames the metadata columns, normalizes the platform, drops rows missing a
    name, makes NULL ``skipped`` false and derives the calendar columns from
    ``ts``, read as UTC and shown on the clocks of ``tz``. Unreadable ``ts``
    leaves the calendar columns NULL.
    """
    df = (
        raw.transform(rename_columns)
        .transform(normalize_platform)
        .transform(lambda d: select_columns(d, PLAY_COLUMNS + list(extra)))
        .transform(drop_incomplete)
        .transform(fill_flag)
    )
    # The parsed time is its own column so the text is parsed once per row, not once per calendar column.
    timed = df.withColumn("_wall", wall_time("ts", tz))
    return timed.withColumns(calendar_columns(F.col("_wall"))).select(*PLAYS_COLUMNS, *extra)
