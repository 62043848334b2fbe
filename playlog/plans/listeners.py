"""Per-listener jobs over plays that keep their ``account_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlog.operators import listeners as ls
from playlog.plans.common import PLAYS_SQL, plays, plays_with_account, sql_hours


def per_account_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.per_account_top_artists(plays_with_account(spark, data_dir))


PER_ACCOUNT_TOP_ARTISTS_SQL = PLAYS_SQL + """
SELECT account_id, rank, artist_name, cnt FROM (
  SELECT account_id, artist_name, cnt,
         CAST(row_number() OVER (PARTITION BY account_id ORDER BY cnt DESC, artist_name) AS INTEGER) AS rank
  FROM (SELECT account_id, artist_name, count(*) AS cnt FROM plays GROUP BY ALL))
WHERE rank <= 10
"""


def top_artists_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.top_artists_per_year(plays(spark, data_dir))


TOP_ARTISTS_PER_YEAR_SQL = PLAYS_SQL + """
SELECT year, rank, artist_name, cnt FROM (
  SELECT year, artist_name, cnt,
         CAST(row_number() OVER (PARTITION BY year ORDER BY cnt DESC, artist_name) AS INTEGER) AS rank
  FROM (SELECT year, artist_name, count(*) AS cnt FROM plays WHERE year IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
"""


def per_account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.per_account_summary(plays_with_account(spark, data_dir))


PER_ACCOUNT_SUMMARY_SQL = PLAYS_SQL + f"""
SELECT account_id, count(*) AS tracks_played,
       count(DISTINCT (artist_name, track_name)) AS songs_played,
       count(DISTINCT artist_name) AS total_artists, {sql_hours('sum(ms_played)', 0)} AS time_played_hr
FROM plays GROUP BY account_id
"""


def yearly_listener_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.yearly_listener_summary(plays_with_account(spark, data_dir))


YEARLY_LISTENER_SUMMARY_SQL = PLAYS_SQL + f"""
, t AS (SELECT account_id, year, count(*) AS plays, {sql_hours('sum(ms_played)', 1)} AS hours
        FROM plays WHERE year IS NOT NULL GROUP BY ALL),
a AS (SELECT account_id, year, artist_name, row_number() OVER (PARTITION BY account_id, year
        ORDER BY count(*) DESC, artist_name) AS rn FROM plays WHERE year IS NOT NULL GROUP BY account_id, year, artist_name),
s AS (SELECT account_id, year, artist_name || ' - ' || track_name AS song, row_number() OVER (
        PARTITION BY account_id, year ORDER BY count(*) DESC, artist_name, track_name) AS rn
      FROM plays WHERE year IS NOT NULL GROUP BY account_id, year, artist_name, track_name)
SELECT t.account_id, t.year, t.plays, t.hours, a.artist_name AS top_artist, s.song AS top_song
FROM t JOIN a ON a.account_id = t.account_id AND a.year = t.year AND a.rn = 1
       JOIN s ON s.account_id = t.account_id AND s.year = t.year AND s.rn = 1
"""


def listener_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.listener_activity_span(plays_with_account(spark, data_dir))


LISTENER_ACTIVITY_SPAN_SQL = PLAYS_SQL + """
SELECT account_id, count(*) AS plays, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS active_days FROM plays GROUP BY account_id
"""


def longest_daily_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.longest_daily_streak(plays_with_account(spark, data_dir))


LONGEST_DAILY_STREAK_SQL = PLAYS_SQL + """
, d AS (SELECT DISTINCT account_id, date FROM plays WHERE date IS NOT NULL),
g AS (SELECT account_id, date, date - CAST(row_number() OVER (PARTITION BY account_id ORDER BY date) AS INTEGER) AS run FROM d),
runs AS (SELECT account_id, CAST(count(*) AS INTEGER) AS streak_days, min(date) AS streak_start FROM g GROUP BY account_id, run)
SELECT account_id, streak_days, streak_start FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY streak_days DESC, streak_start) AS rn FROM runs)
WHERE rn = 1
"""


def artist_discovery_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.artist_discovery_by_month(plays_with_account(spark, data_dir))


ARTIST_DISCOVERY_BY_MONTH_SQL = PLAYS_SQL + """
SELECT CAST(year(first_date) AS INTEGER) AS year, CAST(month(first_date) AS INTEGER) AS month_num,
       count(*) AS new_artists
FROM (SELECT account_id, artist_name, min(date) AS first_date FROM plays WHERE date IS NOT NULL GROUP BY ALL)
GROUP BY ALL ORDER BY year, month_num
"""
