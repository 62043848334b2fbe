"""Reports over ``plays``: totals, rankings and calendar and platform patterns.

Every report is one aggregation: Spark pre-aggregates inside each task
(partial hash aggregate) before the shuffle, so even an artist holding a large
share of all plays sends one row per task across the network. Rankings keep
sort and limit adjacent so Spark plans a top-k (``TakeOrderedAndProject``)
instead of a full sort. Ties are broken by the grouping key, ascending.

The rows may also be sums over plays, as ``operators.summaries`` makes them: a
column ``plays`` then says how many plays a row stands for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.functions.calendar import day_label
from playlog.functions.durations import played_hours, played_minutes

SONG = ["artist_name", "track_name"]


def song_label() -> Column:
    """'artist - track'; two different songs may share one label."""
    return F.concat("artist_name", F.lit(" - "), "track_name").alias("song")


def _plays(p: DataFrame, column: str | None = None) -> Column:
    """Aggregate: the number of plays; of those with ``column`` present, when rows are single plays."""
    if "plays" in p.columns:
        return F.coalesce(F.sum("plays"), F.lit(0)).cast("bigint")
    return F.count(column or F.lit(1))


def total_plays(p: DataFrame) -> DataFrame:
    return p.agg(_plays(p).alias("tracks_played"))


def distinct_songs(p: DataFrame) -> DataFrame:
    """Number of distinct (artist, track) pairs, counted as groups."""
    return p.select(*SONG).distinct().agg(F.count(F.lit(1)).alias("songs_played"))


def distinct_artists(p: DataFrame) -> DataFrame:
    return p.agg(F.count_distinct("artist_name").alias("total_artists"))


def top_artists_by_plays(p: DataFrame, k: int = 10) -> DataFrame:
    return (
        p.groupBy("artist_name").agg(_plays(p).alias("cnt"))
        .orderBy(F.desc("cnt"), "artist_name").limit(k)
    )


def top_artists_by_songs(p: DataFrame, k: int = 10) -> DataFrame:
    """Artists by distinct track names; pairs are de-duplicated first, which splits hot artists."""
    return (
        p.select(*SONG).distinct()
        .groupBy("artist_name").agg(F.count("track_name").alias("songs"))
        .orderBy(F.desc("songs"), "artist_name").limit(k)
    )


def top_songs_by_plays(p: DataFrame, k: int = 10) -> DataFrame:
    return (
        p.groupBy(*SONG).agg(_plays(p).alias("times_played"))
        .orderBy(F.desc("times_played"), *SONG).limit(k)
        .select(song_label(), "times_played")
    )


def top_artists_by_time(p: DataFrame, k: int = 10) -> DataFrame:
    """Artists by hours at 1 decimal, ranked on the rounded value."""
    return (
        p.groupBy("artist_name").agg(played_hours(1).alias("time_played_hr"))
        .orderBy(F.desc_nulls_last("time_played_hr"), "artist_name").limit(k)
    )


def top_songs_by_time(p: DataFrame, k: int = 10) -> DataFrame:
    return (
        p.groupBy(*SONG).agg(played_minutes(3).alias("time_played_min"), played_hours(2).alias("time_played_hr"))
        .orderBy(F.desc_nulls_last("time_played_min"), *SONG).limit(k)
        .select(song_label(), "time_played_min", "time_played_hr")
    )


def unique_song_counts(p: DataFrame) -> DataFrame:
    """Plays and distinct songs as two labelled rows; no ratio.

    Both come from one song-level aggregation, so the plays are read once.
    """
    songs = p.groupBy(*SONG).agg(_plays(p).alias("n"))
    both = songs.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("Total Records"),
        F.count(F.lit(1)).alias("Unique Songs"),
    )
    return both.unpivot([], ["Total Records", "Unique Songs"], "description", "value")


def total_hours(p: DataFrame) -> DataFrame:
    return p.agg(played_hours(0).alias("time_played_hr"))


def plays_by_year(p: DataFrame) -> DataFrame:
    return p.groupBy("year").agg(_plays(p).alias("songs_count")).orderBy(F.asc_nulls_first("year"))


def hours_by_year(p: DataFrame) -> DataFrame:
    return p.groupBy("year").agg(played_hours(0).alias("ms_played_hr")).orderBy(F.asc_nulls_first("year"))


def peak_day_by_plays(p: DataFrame, k: int = 1) -> DataFrame:
    """Dates by plays with a track name; the label is built after ranking on the real date."""
    return (
        p.groupBy("date").agg(_plays(p, "track_name").alias("tracks_played"))
        .orderBy(F.desc("tracks_played"), F.asc_nulls_last("date")).limit(k)
        .select(day_label("date").alias("date"), "tracks_played")
    )


def peak_day_by_time(p: DataFrame, k: int = 1) -> DataFrame:
    """The date with the most hours and its weekday name, formatted only for the rows kept."""
    return (
        p.groupBy("date").agg(played_hours(2).alias("ms_played_hr"))
        .orderBy(F.desc_nulls_last("ms_played_hr"), F.asc_nulls_last("date")).limit(k)
        .select(day_label("date").alias("date"), F.date_format("date", "EEEE").alias("day"), "ms_played_hr")
    )


def daily_hours_in_years(p: DataFrame, years: Sequence[int] = (2023, 2024)) -> DataFrame:
    """Hours per date in ``years``; the year filter is on the stored column so it can prune."""
    return (
        p.where(F.col("year").isin(*years)).groupBy("date")
        .agg(played_hours(2).alias("ms_played_hr")).orderBy("date")
    )


def _by_bucket(p: DataFrame, order_key: str, label: str, measure: Column, name: str) -> DataFrame:
    """Aggregate per calendar number, then name it.

    Grouping on the number alone and formatting one date per group keeps the
    name formatting out of the per-row work; every date of a group has the
    same weekday or month name.
    """
    fmt = {"day": "EEEE", "month": "MMMM"}[label]
    return (
        p.groupBy(order_key).agg(measure.alias(name), F.any_value("date").alias("_date"))
        .orderBy(F.asc_nulls_first(order_key))
        .select(F.date_format("_date", fmt).alias(label), name)
    )


def plays_by_weekday(p: DataFrame) -> DataFrame:
    return _by_bucket(p, "day_num", "day", _plays(p), "tracksplayed")


def hours_by_weekday(p: DataFrame) -> DataFrame:
    return _by_bucket(p, "day_num", "day", played_hours(1), "timeplayed")


def plays_by_month(p: DataFrame) -> DataFrame:
    return _by_bucket(p, "month_num", "month", _plays(p), "tracksplayed")


def hours_by_month(p: DataFrame) -> DataFrame:
    return _by_bucket(p, "month_num", "month", played_hours(1), "timeplayed")


def plays_by_platform(p: DataFrame) -> DataFrame:
    return (
        p.groupBy("platform").agg(_plays(p).alias("tracks_played"))
        .orderBy(F.desc("tracks_played"), F.asc_nulls_first("platform"))
    )


def hours_by_platform(p: DataFrame) -> DataFrame:
    return (
        p.groupBy("platform").agg(played_hours(1).alias("time_hr"))
        .orderBy(F.desc_nulls_last("time_hr"), F.asc_nulls_first("platform"))
    )


def minutes_by_weekday_hour(p: DataFrame) -> DataFrame:
    """Total minutes per weekday and hour, for a heat map (not an average)."""
    return (
        p.groupBy("day_num", "hour").agg(played_minutes(0).alias("min_played"), F.any_value("date").alias("_date"))
        .orderBy(F.asc_nulls_first("day_num"), F.asc_nulls_first("hour"))
        .select(F.date_format("_date", "EEEE").alias("day"), "hour", "min_played")
    )


def minutes_by_hour(p: DataFrame) -> DataFrame:
    return p.groupBy("hour").agg(played_minutes(0).alias("min_played")).orderBy(F.asc_nulls_first("hour"))


def hours_by_year_month(p: DataFrame) -> DataFrame:
    return (
        p.where(F.col("date").isNotNull())
        .groupBy("year", "month_num")
        .agg(_plays(p).alias("plays"), played_hours(1).alias("hours"), F.any_value("date").alias("_date"))
        .orderBy("year", "month_num")
        .select("year", "month_num", F.date_format("_date", "MMMM").alias("month"), "plays", "hours")
    )


def platform_hours_by_year(p: DataFrame) -> DataFrame:
    return (
        p.groupBy("year", "platform").agg(_plays(p).alias("plays"), played_hours(1).alias("hours"))
        .orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("platform"))
    )


def skip_share_by_artist(p: DataFrame) -> DataFrame:
    return p.groupBy("artist_name").agg(
        _plays(p).alias("plays"),
        F.count_if(F.col("skipped")).alias("skipped_plays"),
    ).withColumn("skip_share", F.col("skipped_plays").cast("double") / F.col("plays"))
