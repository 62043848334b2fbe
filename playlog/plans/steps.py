"""The cleaning flow one step at a time, each step applied to the output of the one before.

Useful for looking at the history between steps; ``curate_plays`` runs them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlog.operators import cleaning as c
from playlog.plans.common import SQL_PLATFORM, SQL_WALL, history

_STEPS = [
    c.rename_columns,
    c.normalize_platform,
    c.select_columns,
    c.drop_incomplete,
    c.fill_flag,
    c.add_date,
    c.add_calendar_labels,
    c.add_month_num,
    c.add_day_num,
    c.add_hour,
]


def _through(spark: SparkSession, data_dir: str, last: int) -> DataFrame:
    df = history(spark, data_dir)
    for step in _STEPS[: last + 1]:
        df = step(df)
    return df


def rename_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return _through(spark, data_dir, 0)


def normalize_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return _through(spark, data_dir, 1)


def select_play_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _through(spark, data_dir, 2)


def drop_incomplete_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return _through(spark, data_dir, 3)


def fill_skipped(spark: SparkSession, data_dir: str) -> DataFrame:
    return _through(spark, data_dir, 4)


def derive_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _through(spark, data_dir, 5)


def derive_calendar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _through(spark, data_dir, 6)


def derive_month_num(spark: SparkSession, data_dir: str) -> DataFrame:
    return _through(spark, data_dir, 7)


def derive_day_num(spark: SparkSession, data_dir: str) -> DataFrame:
    return _through(spark, data_dir, 8)


def derive_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return _through(spark, data_dir, 9)


_KEPT = (
    "SELECT master_metadata_album_album_name AS album_name, master_metadata_album_artist_name AS artist_name,"
    f" master_metadata_track_name AS track_name, ms_played, {SQL_PLATFORM} AS platform, reason_end, reason_start,"
    " shuffle, coalesce(skipped, false) AS skipped, ts, {SQL_WALL} AS w FROM listen_events"
    " WHERE master_metadata_album_album_name IS NOT NULL AND master_metadata_album_artist_name IS NOT NULL"
    " AND master_metadata_track_name IS NOT NULL"
).replace("{SQL_WALL}", SQL_WALL)

# DuckDB: the rows after the last step, before the final column order of plays.
DERIVE_HOUR_SQL = f"""
SELECT album_name, artist_name, track_name, ms_played, platform, reason_end, reason_start, shuffle, skipped, ts,
       CAST(w AS DATE) AS date, CAST(year(w) AS INTEGER) AS year, monthname(w) AS month, dayname(w) AS day,
       CAST(month(w) AS INTEGER) AS month_num, CAST(dayofweek(w) + 1 AS INTEGER) AS day_num,
       CAST(hour(w) AS INTEGER) AS hour
FROM ({_KEPT})
"""
