"""Profiles of the raw history and of the cleaned plays, and the cleaning job itself."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from playlog.operators import profiling as pr
from playlog.operators.cleaning import curate
from playlog.plans.common import PLAYS_SQL, SQL_PLATFORM, SQL_WALL, history, plays
from playlog.schema import PLAYS_COLUMNS
from playlog.sources.tables import work_dir


def curate_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17-column plays table the reports read."""
    return plays(spark, data_dir)


CURATE_PLAYS_SQL = PLAYS_SQL + f"SELECT {', '.join(PLAYS_COLUMNS)} FROM plays"


def curate_plays_in_zone(spark: SparkSession, data_dir: str, tz: str = "Australia/Adelaide") -> DataFrame:
    """The plays table with every calendar column on the clocks of one time zone, daylight saving included."""
    return curate(history(spark, data_dir), tz=tz)


CURATE_PLAYS_IN_ZONE_SQL = CURATE_PLAYS_SQL.replace(
    f"{SQL_WALL} AS w", f"timezone('Australia/Adelaide', timezone('UTC', {SQL_WALL})) AS w"
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.column_profile(history(spark, data_dir))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.row_count(history(spark, data_dir))


ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM listen_events"


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten raw rows, whichever are read first."""
    return pr.preview(history(spark, data_dir), 10)


def distinct_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.distinct_values(history(spark, data_dir), "platform")


DISTINCT_PLATFORMS_SQL = "SELECT DISTINCT platform FROM listen_events"

_KEPT = ["album_name", "artist_name", "track_name", "ms_played", "platform",
         "reason_end", "reason_start", "shuffle", "skipped", "ts"]
_KEPT_SQL = (
    "WITH kept AS (SELECT master_metadata_album_album_name AS album_name,"
    " master_metadata_album_artist_name AS artist_name, master_metadata_track_name AS track_name, ms_played,"
    f" {SQL_PLATFORM} AS platform, reason_end, reason_start, shuffle, skipped, ts FROM listen_events) "
)


def null_counts_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per kept column before rows are dropped, as one row."""
    return pr.null_counts(pr.kept_columns(history(spark, data_dir)))


NULL_COUNTS_WIDE_SQL = _KEPT_SQL + "SELECT " + ", ".join(
    f"count(*) - count({c}) AS {c}" for c in _KEPT
) + " FROM kept"


def null_counts_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.null_counts_long(pr.kept_columns(history(spark, data_dir)))


NULL_COUNTS_LONG_SQL = _KEPT_SQL + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count FROM kept" for c in _KEPT
)


def end_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.value_counts(plays(spark, data_dir), "reason_end")


END_REASON_COUNTS_SQL = PLAYS_SQL + (
    "SELECT reason_end, count(*) AS count FROM plays GROUP BY reason_end ORDER BY count DESC, reason_end NULLS FIRST"
)


def shuffle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.value_counts(plays(spark, data_dir), "shuffle")


SHUFFLE_COUNTS_SQL = PLAYS_SQL + (
    "SELECT shuffle, count(*) AS count FROM plays GROUP BY shuffle ORDER BY count DESC, shuffle NULLS FIRST"
)


def validate_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each quality rule; the breaking rows are kept in a quarantine table first."""
    flagged = pr.flag_rule_breaks(history(spark, data_dir))
    folder = posixpath.join(work_dir(spark, "quality"), "rule_breaks")
    flagged.write.mode("overwrite").parquet(folder)
    return pr.rule_counts(spark.read.parquet(folder))


VALIDATE_RAW_HISTORY_SQL = f"""
WITH r AS (SELECT
  count(*) FILTER (WHERE master_metadata_album_album_name IS NULL OR master_metadata_album_artist_name IS NULL
                   OR master_metadata_track_name IS NULL) AS missing_metadata,
  count(*) FILTER (WHERE ({SQL_WALL}) IS NULL) AS unreadable_ts,
  count(*) FILTER (WHERE ms_played IS NULL) AS null_ms_played,
  count(*) FILTER (WHERE ms_played < 0) AS negative_ms_played,
  count(*) FILTER (WHERE ({SQL_PLATFORM}) IS NULL) AS unmatched_platform
  FROM listen_events)
SELECT 'missing_metadata' AS rule, missing_metadata AS rows FROM r UNION ALL
SELECT 'unreadable_ts', unreadable_ts FROM r UNION ALL
SELECT 'null_ms_played', null_ms_played FROM r UNION ALL
SELECT 'negative_ms_played', negative_ms_played FROM r UNION ALL
SELECT 'unmatched_platform', unmatched_platform FROM r
"""
