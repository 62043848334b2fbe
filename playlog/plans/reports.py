"""The listening reports, each over the cleaned plays of all accounts pooled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlog.operators import reports as r
from playlog.plans.common import PLAYS_SQL, plays, sql_hours, sql_minutes

_H = "sum(ms_played)"


def _label(d: str) -> str:
    return f"strftime({d}, '%-d-%B-%Y')"


def total_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.total_plays(plays(spark, data_dir))


TOTAL_PLAYS_SQL = PLAYS_SQL + "SELECT count(*) AS tracks_played FROM plays"


def distinct_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.distinct_songs(plays(spark, data_dir))


DISTINCT_SONGS_SQL = PLAYS_SQL + (
    "SELECT count(*) AS songs_played FROM (SELECT artist_name, track_name FROM plays GROUP BY ALL)"
)


def distinct_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.distinct_artists(plays(spark, data_dir))


DISTINCT_ARTISTS_SQL = PLAYS_SQL + "SELECT count(DISTINCT artist_name) AS total_artists FROM plays"


def top_artists_by_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.top_artists_by_plays(plays(spark, data_dir))


TOP_ARTISTS_BY_PLAYS_SQL = PLAYS_SQL + (
    "SELECT artist_name, count(*) AS cnt FROM plays GROUP BY artist_name ORDER BY cnt DESC, artist_name LIMIT 10"
)


def top_artists_by_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.top_artists_by_songs(plays(spark, data_dir))


TOP_ARTISTS_BY_SONGS_SQL = PLAYS_SQL + (
    "SELECT artist_name, count(DISTINCT track_name) AS songs FROM plays GROUP BY artist_name"
    " ORDER BY songs DESC, artist_name LIMIT 10"
)


def top_songs_by_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.top_songs_by_plays(plays(spark, data_dir))


TOP_SONGS_BY_PLAYS_SQL = PLAYS_SQL + (
    "SELECT song, times_played FROM (SELECT artist_name || ' - ' || track_name AS song, artist_name, track_name,"
    " count(*) AS times_played FROM plays GROUP BY artist_name, track_name"
    " ORDER BY times_played DESC, artist_name, track_name LIMIT 10)"
)


def top_artists_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.top_artists_by_time(plays(spark, data_dir))


TOP_ARTISTS_BY_TIME_SQL = PLAYS_SQL + (
    f"SELECT artist_name, {sql_hours(_H, 1)} AS time_played_hr FROM plays GROUP BY artist_name"
    " ORDER BY time_played_hr DESC NULLS LAST, artist_name LIMIT 10"
)


def top_songs_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.top_songs_by_time(plays(spark, data_dir))


TOP_SONGS_BY_TIME_SQL = PLAYS_SQL + (
    "SELECT song, time_played_min, time_played_hr FROM (SELECT artist_name || ' - ' || track_name AS song,"
    f" artist_name, track_name, {sql_minutes(_H, 3)} AS time_played_min, {sql_hours(_H, 2)} AS time_played_hr"
    " FROM plays GROUP BY artist_name, track_name"
    " ORDER BY time_played_min DESC NULLS LAST, artist_name, track_name LIMIT 10)"
)


def unique_song_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.unique_song_counts(plays(spark, data_dir))


UNIQUE_SONG_COUNTS_SQL = PLAYS_SQL + (
    "SELECT 'Total Records' AS description, count(*) AS value FROM plays UNION ALL"
    " SELECT 'Unique Songs', count(*) FROM (SELECT artist_name, track_name FROM plays GROUP BY ALL)"
)


def total_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.total_hours(plays(spark, data_dir))


TOTAL_HOURS_SQL = PLAYS_SQL + f"SELECT {sql_hours(_H, 0)} AS time_played_hr FROM plays"


def plays_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.plays_by_year(plays(spark, data_dir))


PLAYS_BY_YEAR_SQL = PLAYS_SQL + (
    "SELECT year, count(*) AS songs_count FROM plays GROUP BY year ORDER BY year NULLS FIRST"
)


def hours_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.hours_by_year(plays(spark, data_dir))


HOURS_BY_YEAR_SQL = PLAYS_SQL + (
    f"SELECT year, {sql_hours(_H, 0)} AS ms_played_hr FROM plays GROUP BY year ORDER BY year NULLS FIRST"
)


def peak_day_by_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.peak_day_by_plays(plays(spark, data_dir))


PEAK_DAY_BY_PLAYS_SQL = PLAYS_SQL + (
    f"SELECT {_label('date')} AS date, tracks_played FROM (SELECT date, count(track_name) AS tracks_played"
    " FROM plays GROUP BY date ORDER BY tracks_played DESC, date ASC NULLS LAST LIMIT 1)"
)


def peak_day_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.peak_day_by_time(plays(spark, data_dir))


PEAK_DAY_BY_TIME_SQL = PLAYS_SQL + (
    f"SELECT {_label('date')} AS date, day, ms_played_hr FROM (SELECT date, day, {sql_hours(_H, 2)} AS ms_played_hr"
    " FROM plays GROUP BY date, day ORDER BY ms_played_hr DESC NULLS LAST, date ASC NULLS LAST LIMIT 1)"
)


def daily_hours_in_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.daily_hours_in_years(plays(spark, data_dir))


DAILY_HOURS_IN_YEARS_SQL = PLAYS_SQL + (
    f"SELECT date, {sql_hours(_H, 2)} AS ms_played_hr FROM plays WHERE year IN (2023, 2024)"
    " GROUP BY date ORDER BY date"
)


def plays_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.plays_by_weekday(plays(spark, data_dir))


PLAYS_BY_WEEKDAY_SQL = PLAYS_SQL + (
    "SELECT day, count(*) AS tracksplayed FROM plays GROUP BY day_num, day ORDER BY day_num NULLS FIRST"
)


def hours_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.hours_by_weekday(plays(spark, data_dir))


HOURS_BY_WEEKDAY_SQL = PLAYS_SQL + (
    f"SELECT day, {sql_hours(_H, 1)} AS timeplayed FROM plays GROUP BY day_num, day ORDER BY day_num NULLS FIRST"
)


def plays_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.plays_by_month(plays(spark, data_dir))


PLAYS_BY_MONTH_SQL = PLAYS_SQL + (
    "SELECT month, count(*) AS tracksplayed FROM plays GROUP BY month_num, month ORDER BY month_num NULLS FIRST"
)


def hours_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.hours_by_month(plays(spark, data_dir))


HOURS_BY_MONTH_SQL = PLAYS_SQL + (
    f"SELECT month, {sql_hours(_H, 1)} AS timeplayed FROM plays GROUP BY month_num, month"
    " ORDER BY month_num NULLS FIRST"
)


def plays_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.plays_by_platform(plays(spark, data_dir))


PLAYS_BY_PLATFORM_SQL = PLAYS_SQL + (
    "SELECT platform, count(*) AS tracks_played FROM plays GROUP BY platform"
    " ORDER BY tracks_played DESC, platform NULLS FIRST"
)


def hours_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.hours_by_platform(plays(spark, data_dir))


HOURS_BY_PLATFORM_SQL = PLAYS_SQL + (
    f"SELECT platform, {sql_hours(_H, 1)} AS time_hr FROM plays GROUP BY platform"
    " ORDER BY time_hr DESC NULLS LAST, platform NULLS FIRST"
)


def minutes_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.minutes_by_weekday_hour(plays(spark, data_dir))


MINUTES_BY_WEEKDAY_HOUR_SQL = PLAYS_SQL + (
    f"SELECT day, hour, {sql_minutes(_H, 0)} AS min_played FROM plays GROUP BY day_num, day, hour"
    " ORDER BY day_num NULLS FIRST, hour NULLS FIRST"
)


def minutes_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.minutes_by_hour(plays(spark, data_dir))


MINUTES_BY_HOUR_SQL = PLAYS_SQL + (
    f"SELECT hour, {sql_minutes(_H, 0)} AS min_played FROM plays GROUP BY hour ORDER BY hour NULLS FIRST"
)


def hours_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.hours_by_year_month(plays(spark, data_dir))


HOURS_BY_YEAR_MONTH_SQL = PLAYS_SQL + (
    f"SELECT year, month_num, month, count(*) AS plays, {sql_hours(_H, 1)} AS hours FROM plays"
    " WHERE date IS NOT NULL GROUP BY year, month_num, month ORDER BY year, month_num"
)


def platform_hours_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.platform_hours_by_year(plays(spark, data_dir))


PLATFORM_HOURS_BY_YEAR_SQL = PLAYS_SQL + (
    f"SELECT year, platform, count(*) AS plays, {sql_hours(_H, 1)} AS hours FROM plays"
    " GROUP BY year, platform ORDER BY year NULLS FIRST, platform NULLS FIRST"
)


def skip_share_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.skip_share_by_artist(plays(spark, data_dir))


SKIP_SHARE_BY_ARTIST_SQL = PLAYS_SQL + (
    "SELECT artist_name, count(*) AS plays, count(*) FILTER (WHERE skipped) AS skipped_plays,"
    " CAST(count(*) FILTER (WHERE skipped) AS DOUBLE) / count(*) AS skip_share FROM plays GROUP BY artist_name"
)
