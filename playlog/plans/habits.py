"""Jobs on listening habits: totals for every combination of year, platform and weekday, unusual days, changed habits."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions.durations import hours_of
from playlog.operators import combinations
from playlog.operators import habit_changes as changes
from playlog.operators import unusual_days
from playlog.plans.common import PLAYS_SQL, plays, plays_with_account, sql_hours
from playlog.sources.tables import work_dir


def listening_totals_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, hours and distinct artists for each combination of year, platform and weekday, with all subtotals.

    ``grouped_by`` names the columns a row is about, so a dashboard filters for the totals it shows.
    """
    by = ["year", "platform", "day_num"]
    folder = posixpath.join(work_dir(spark, "combinations"), "artists")
    combinations.names_per_combination(plays(spark, data_dir), by, "artist_name").write.parquet(folder)
    totals = combinations.totals_of_all_combinations(spark.read.parquet(folder), by, "artist_name")
    return totals.select(*by, "grouped_by", "plays", hours_of(F.col("ms_played"), 2).alias("ms_played_hr"), F.col("names").alias("artists"))


LISTENING_TOTALS_CUBE_SQL = PLAYS_SQL + f"""
SELECT year, platform, day_num,
       list_filter([CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(platform) = 0 THEN 'platform' END,
                    CASE WHEN grouping(day_num) = 0 THEN 'day_num' END], lambda c: c IS NOT NULL) AS grouped_by,
       count(*) AS plays, {sql_hours('sum(ms_played)', 2)} AS ms_played_hr, count(DISTINCT artist_name) AS artists
FROM plays GROUP BY CUBE (year, platform, day_num)
"""


def unusual_listening_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which an account listened far more or less than it does at that time and on that weekday."""
    return unusual_days.unusual_days(plays_with_account(spark, data_dir), around=28, deviations=5.0)


UNUSUAL_LISTENING_DAYS_SQL = PLAYS_SQL + """
, sums AS (SELECT account_id, date, sum(greatest(coalesce(ms_played, 0), 0)) AS ms FROM plays WHERE date IS NOT NULL GROUP BY ALL),
calendar AS (SELECT account_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
             FROM sums GROUP BY account_id),
days AS (SELECT c.account_id, c.date, CAST(coalesce(s.ms, 0) AS BIGINT) AS ms
         FROM calendar c LEFT JOIN sums s ON c.account_id IS NOT DISTINCT FROM s.account_id AND c.date = s.date),
t AS (SELECT *, median(ms) OVER (PARTITION BY account_id ORDER BY date ROWS BETWEEN 28 PRECEDING AND 28 FOLLOWING) AS trend FROM days),
e AS (SELECT *, greatest(trend + median(ms - trend) OVER (PARTITION BY account_id, dayofweek(date)), 0) AS expected FROM t),
s AS (SELECT *, median(abs(ms - expected)) OVER (PARTITION BY account_id) * CAST(1.4826 AS DOUBLE) AS spread FROM e)
SELECT account_id, date, ms AS listened_ms, expected AS expected_ms, (ms - expected) / spread AS score
FROM s WHERE spread > 0 AND abs((ms - expected) / spread) >= 5
"""


def listening_habit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When an account's weekly hours changed for good, such as after a move, a new job or a cancelled plan."""
    return changes.habit_changes(plays_with_account(spark, data_dir))
