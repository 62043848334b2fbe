"""Sums over plays from which every report can be answered, and which add up from load to load.

Two tables are enough: one row per song, and one per date, hour and platform.
Both hold the number of plays and the milliseconds played, so the tables of two
loads need only be put together: the reports sum over them, and songs or
artists in both still count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

MEASURES = [StructField("plays", LongType()), StructField("ms_played", LongType())]
SONGS_SCHEMA = StructType([StructField("artist_name", StringType()), StructField("track_name", StringType()), *MEASURES])
CALENDAR_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        *[StructField(c, IntegerType()) for c in ("year", "month_num", "day_num", "hour")],
        StructField("platform", StringType()),
        *MEASURES,
    ]
)


def _summed(plays: DataFrame, schema: StructType) -> DataFrame:
    keys = [c for c in schema.fieldNames() if c not in ("plays", "ms_played")]
    # The total of a group without any length stays NULL, as in the reports.
    return plays.groupBy(*keys).agg(F.count(F.lit(1)).alias("plays"), F.sum("ms_played").alias("ms_played"))


def song_totals(plays: DataFrame) -> DataFrame:
    """Plays and milliseconds of each artist and track name."""
    return _summed(plays, SONGS_SCHEMA)


def calendar_totals(plays: DataFrame) -> DataFrame:
    """Plays and milliseconds per date, hour and platform; at most three rows for each hour of the history."""
    return _summed(plays, CALENDAR_SCHEMA)
