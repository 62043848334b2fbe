"""Per-listener analyses of ``plays`` carrying ``account_id``.

Play counts per account can differ by orders of magnitude, and one account may
hold a large share of all rows. So no operator here puts one account's plays
into one task: plays are first aggregated to bounded keys (account and artist,
account and date, account and hour), whose size is capped by the artist
catalogue or the calendar, and only those summaries are ranked per account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.functions.durations import hours_of


def top_k_per_group(counts: DataFrame, group: list[str], order: list, k: int) -> DataFrame:
    """Rows ranked 1..k within each group; Spark limits each group inside tasks before shuffling."""
    w = Window.partitionBy(*group).orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def per_account_top_artists(p: DataFrame, k: int = 10) -> DataFrame:
    counts = p.groupBy("account_id", "artist_name").agg(F.count(F.lit(1)).alias("cnt"))
    ranked = top_k_per_group(counts, ["account_id"], [F.desc("cnt"), "artist_name"], k)
    return ranked.select("account_id", "rank", "artist_name", "cnt")


def top_artists_per_year(p: DataFrame, k: int = 10) -> DataFrame:
    counts = (
        p.where(F.col("year").isNotNull())
        .groupBy("year", "artist_name").agg(F.count(F.lit(1)).alias("cnt"))
    )
    ranked = top_k_per_group(counts, ["year"], [F.desc("cnt"), "artist_name"], k)
    return ranked.select("year", "rank", "artist_name", "cnt")


def per_account_summary(p: DataFrame) -> DataFrame:
    """Plays, distinct songs, distinct artists and hours of every account.

    Aggregated on coarser keys in turn (song, artist, account), so distinct
    songs and artists are plain row counts of the level below.
    """
    songs = p.groupBy("account_id", "artist_name", "track_name").agg(
        F.count(F.lit(1)).alias("plays"), F.sum("ms_played").alias("ms")
    )
    artists = songs.groupBy("account_id", "artist_name").agg(
        F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("songs"), F.sum("ms").alias("ms")
    )
    return artists.groupBy("account_id").agg(
        F.sum("plays").alias("tracks_played"),
        F.sum("songs").alias("songs_played"),
        F.count(F.lit(1)).alias("total_artists"),
        hours_of(F.sum("ms"), 0).alias("time_played_hr"),
    )


def yearly_listener_summary(p: DataFrame) -> DataFrame:
    """Year in review per account: plays, hours, most played artist and song (ties by name).

    One chain of aggregations on coarser keys: songs, then artists (each
    keeping its best song), then account and year, where the best of the
    artists' best songs is the year's best song. One scan, no join.
    """
    songs = (
        p.where(F.col("year").isNotNull())
        .groupBy("account_id", "year", "artist_name", "track_name")
        .agg(F.count(F.lit(1)).alias("plays"), F.sum("ms_played").alias("ms"))
    )
    artists = songs.groupBy("account_id", "year", "artist_name").agg(
        F.sum("plays").alias("plays"),
        F.sum("ms").alias("ms"),
        F.min(F.struct((-F.col("plays")).alias("neg"), "artist_name", "track_name")).alias("best_song"),
    )
    totals = artists.groupBy("account_id", "year").agg(
        F.sum("plays").alias("plays"),
        hours_of(F.sum("ms"), 1).alias("hours"),
        F.min(F.struct((-F.col("plays")).alias("neg"), "artist_name")).alias("a"),
        F.min("best_song").alias("s"),
    )
    return totals.select(
        "account_id", "year", "plays", "hours",
        F.col("a.artist_name").alias("top_artist"),
        F.concat(F.col("s.artist_name"), F.lit(" - "), F.col("s.track_name")).alias("top_song"),
    )


def listener_activity_span(p: DataFrame) -> DataFrame:
    days = p.groupBy("account_id", "date").agg(F.count(F.lit(1)).alias("plays"))
    return days.groupBy("account_id").agg(
        F.sum("plays").alias("plays"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("date").alias("active_days"),
    )


def longest_daily_streak(p: DataFrame) -> DataFrame:
    """Longest run of consecutive play days per account, earliest run on ties.

    Days are numbered within each account; consecutive days share
    ``date - number``, which labels each run. The window sees one row per
    active day, never individual plays.
    """
    days = p.where(F.col("date").isNotNull()).select("account_id", "date").distinct()
    w = Window.partitionBy("account_id").orderBy("date")
    runs = (
        days.withColumn("run", F.date_sub("date", F.row_number().over(w).cast("int")))
        .groupBy("account_id", "run")
        .agg(F.count(F.lit(1)).cast("int").alias("streak_days"), F.min("date").alias("streak_start"))
    )
    best = runs.groupBy("account_id").agg(
        F.min(F.struct((-F.col("streak_days")).alias("neg"), "streak_start")).alias("b")
    )
    return best.select("account_id", (-F.col("b.neg")).alias("streak_days"), F.col("b.streak_start").alias("streak_start"))


def artist_discovery_by_month(p: DataFrame) -> DataFrame:
    first = (
        p.where(F.col("date").isNotNull())
        .groupBy("account_id", "artist_name").agg(F.min("date").alias("first_date"))
    )
    return (
        first.groupBy(F.year("first_date").alias("year"), F.month("first_date").alias("month_num"))
        .agg(F.count(F.lit(1)).alias("new_artists"))
        .orderBy("year", "month_num")
    )
