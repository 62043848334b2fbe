"""Streaming jobs run over a data folder: the raw history file is read as a stream of appended rows.

Each job processes all rows available now and stops. Results and progress stay
under ``base``: called again with the same folder, a job picks up only files
added since. Without one it starts over in a fresh folder.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions.durations import hours_of, minutes_of
from playlog.plans.common import PLAYS_SQL, SQL_WALL, sql_hours
from playlog.schema import HISTORY_COLUMNS, LISTEN_EVENTS, PLAYS_COLUMNS
from playlog.sources.tables import work_dir
from playlog.streaming import alerts, jobs
from playlog.streaming.io import history_stream, latest_snapshot


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table as a stream, whether it is one file or a folder of part files."""
    return history_stream(spark, posixpath.join(data_dir, f"{LISTEN_EVENTS}.parquet*"))


def _dirs(spark: SparkSession, purpose: str, base: str | None) -> tuple[str, str]:
    base = base or work_dir(spark, purpose)
    return posixpath.join(base, "out"), posixpath.join(base, "checkpoint")


def stream_curate_plays(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Plays cleaned as raw rows arrive, appended to a plays folder."""
    out, ck = _dirs(spark, "stream-plays", base)
    jobs.append_to_folder(jobs.curated(_raw(spark, data_dir)), out, ck)
    return spark.read.parquet(out)


STREAM_CURATE_PLAYS_SQL = PLAYS_SQL + f"SELECT {', '.join(PLAYS_COLUMNS)}, account_id FROM plays"


def stream_artist_play_counts(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Running plays and milliseconds per artist, updated in place per artist."""
    out, ck = _dirs(spark, "stream-artists", base)
    jobs.upsert_to_snapshot(jobs.artist_play_counts(jobs.curated(_raw(spark, data_dir))), ["artist_name"], out, ck)
    return latest_snapshot(spark, out).select("artist_name", "cnt", "ms_total")


STREAM_ARTIST_PLAY_COUNTS_SQL = PLAYS_SQL + (
    "SELECT artist_name, count(*) AS cnt, CAST(sum(ms_played) AS BIGINT) AS ms_total FROM plays GROUP BY artist_name"
)


def stream_daily_hours(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Plays and hours per day, kept current; late offline plays revise their day."""
    out, ck = _dirs(spark, "stream-daily", base)
    jobs.upsert_to_snapshot(jobs.daily_totals(jobs.curated(_raw(spark, data_dir))), ["date"], out, ck)
    snap = latest_snapshot(spark, out)
    return snap.select("date", "plays", hours_of(F.col("ms_total"), 2).alias("ms_played_hr"))


STREAM_DAILY_HOURS_SQL = PLAYS_SQL + (
    f"SELECT date, count(*) AS plays, {sql_hours('sum(ms_played)', 2)} AS ms_played_hr FROM plays"
    " WHERE date IS NOT NULL GROUP BY date"
)


def stream_dedupe_plays(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """The first copy of every play record, as records arrive; seen identities survive restarts."""
    out, ck = _dirs(spark, "stream-dedupe", base)
    jobs.keep_distinct_records(_raw(spark, data_dir), out, ck)
    return spark.read.parquet(out).select(*HISTORY_COLUMNS)


def stream_hourly_minutes_watermark(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Minutes per UTC hour; ``closed`` once a play arrived from over an hour after the hour's end.

    A late play still revises a closed hour: exports arrive per account and span years.
    """
    out, ck = _dirs(spark, "stream-hourly", base)
    jobs.upsert_to_snapshot(jobs.hourly_totals(jobs.curated(_raw(spark, data_dir))), ["hour_start"], out, ck)
    snap = latest_snapshot(spark, out)
    newest = snap.agg(F.max("hour_start").alias("newest"))
    return snap.join(F.broadcast(newest), F.lit(True)).select(
        "hour_start",
        "plays",
        minutes_of(F.col("ms_total"), 0).alias("min_played"),
        (F.col("newest") >= F.col("hour_start") + F.expr("INTERVAL 2 HOURS")).alias("closed"),
    )


def stream_listening_sessions(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Sessions per listener, kept current as plays arrive, late ones included."""
    out, ck = _dirs(spark, "stream-sessions", base)
    jobs.keep_sessions_current(jobs.curated(_raw(spark, data_dir)), out, ck)
    return latest_snapshot(spark, posixpath.join(out, "sessions"))


def stream_country_alerts(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Alerts for accounts that play in two countries at once, a sign that a password is shared or stolen.

    All files available at the first call form one batch, in which no play is late.
    """
    out, ck = _dirs(spark, "stream-alerts", base)
    alerts.keep_country_alerts(_raw(spark, data_dir), out, ck)
    utc = [F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col(c).cast("timestamp_ntz")).alias(c) for c in ("overlap_start", "overlap_end")]
    return spark.read.parquet(out).select("account_id", "country", "other_country", *utc)


STREAM_COUNTRY_ALERTS_SQL = f"""
WITH x AS (
  SELECT DISTINCT account_id, conn_country AS country, epoch_ms(w) - ms_played AS s, epoch_ms(w) AS e
  FROM (SELECT account_id, conn_country, ms_played, {SQL_WALL} AS w FROM listen_events)
  WHERE w IS NOT NULL AND conn_country <> 'ZZ' AND ms_played BETWEEN 1 AND 12 * 3600000)
SELECT a.account_id, a.country, b.country AS other_country,
       make_timestamp(greatest(a.s, b.s) * 1000) AS overlap_start, make_timestamp(least(a.e, b.e) * 1000) AS overlap_end
FROM x a JOIN x b ON a.account_id = b.account_id AND a.country < b.country AND a.s < b.e AND b.s < a.e
"""
