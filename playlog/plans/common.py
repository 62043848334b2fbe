"""Inputs shared by the jobs, and the DuckDB form of the cleaning step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlog.operators.cleaning import curate
from playlog.schema import LISTEN_EVENTS, TS_PATTERN
from playlog.sources.tables import read_table


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LISTEN_EVENTS)


def plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned plays of every account, pooled."""
    return curate(history(spark, data_dir))


def plays_with_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate(history(spark, data_dir), extra=["account_id"])


def sql_hours(total: str, scale: int) -> str:
    """DuckDB: a millisecond total as hours, rounded as Spark rounds doubles."""
    return f"round(CAST(CAST(CAST({total} AS DOUBLE) / 1000 / 60 / 60 AS VARCHAR) AS DECIMAL(38,20)), {scale})::DOUBLE"


def sql_minutes(total: str, scale: int) -> str:
    return f"round(CAST(CAST(CAST({total} AS DOUBLE) / 1000 / 60 AS VARCHAR) AS DECIMAL(38,20)), {scale})::DOUBLE"


SQL_WALL = (
    f"CASE WHEN regexp_matches(ts, '{TS_PATTERN}') THEN try_cast(regexp_extract(ts, '{TS_PATTERN}', 1)"
    f" || ' ' || regexp_extract(ts, '{TS_PATTERN}', 2) AS TIMESTAMP) END"
)

SQL_PLATFORM = (
    "CASE WHEN contains(lower(platform), 'windows') THEN 'Windows'"
    " WHEN contains(lower(platform), 'android') THEN 'Android' END"
)

# DuckDB: the cleaned plays, with account_id as an 18th column.
PLAYS_SQL = f"""
WITH plays AS (
  SELECT album_name, artist_name, track_name, ms_played, platform, reason_end, reason_start, shuffle, skipped, ts,
         CAST(w AS DATE) AS date, CAST(year(w) AS INTEGER) AS year, monthname(w) AS month, dayname(w) AS day,
         CAST(month(w) AS INTEGER) AS month_num, CAST(dayofweek(w) + 1 AS INTEGER) AS day_num,
         CAST(hour(w) AS INTEGER) AS hour, account_id
  FROM (
    SELECT master_metadata_album_album_name AS album_name, master_metadata_album_artist_name AS artist_name,
           master_metadata_track_name AS track_name, ms_played, {SQL_PLATFORM} AS platform,
           reason_end, reason_start, shuffle, coalesce(skipped, false) AS skipped, ts, {SQL_WALL} AS w, account_id
    FROM listen_events
    WHERE master_metadata_album_album_name IS NOT NULL AND master_metadata_album_artist_name IS NOT NULL
      AND master_metadata_track_name IS NOT NULL
  )
)
"""
