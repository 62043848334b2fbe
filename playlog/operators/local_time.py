"""Listening by hour of the listener's own clock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.functions.calendar import utc_wall_time
from playlog.functions.durations import minutes_of


def account_zones(listeners: DataFrame, zones: DataFrame) -> DataFrame:
    """``(account_id, tz)``: the listener's zone when it is a known region name, else 'UTC'."""
    known = F.broadcast(zones.select(F.col("zone").alias("time_zone")).withColumn("_ok", F.lit(True)))
    return listeners.select("account_id", "time_zone").join(known, "time_zone", "left").select(
        "account_id", F.when(F.col("_ok"), F.col("time_zone")).otherwise(F.lit("UTC")).alias("tz")
    )


def local_hour_minutes(p: DataFrame, listeners: DataFrame, zones: DataFrame) -> DataFrame:
    """Plays and minutes per local hour of day, each play in its account's zone (UTC if unknown).

    Plays are first summed per account and UTC minute, so the join with the
    listeners moves at most one row per account and minute; every zone offset
    in use is a whole number of minutes, so a minute falls in one local hour.
    """
    per_minute = (
        p.select("account_id", F.date_trunc("minute", utc_wall_time("ts")).alias("_m"), "ms_played")
        .groupBy("account_id", "_m").agg(F.count(F.lit(1)).alias("plays"), F.sum("ms_played").alias("ms"))
    )
    tz = F.coalesce(F.col("tz"), F.lit("UTC"))
    local = per_minute.join(account_zones(listeners, zones), "account_id", "left").select(
        F.hour(F.convert_timezone(F.lit("UTC"), tz, F.col("_m"))).alias("hour"), "plays", "ms"
    )
    return (
        local.groupBy("hour").agg(F.sum("plays").alias("plays"), minutes_of(F.sum("ms"), 0).alias("min_played"))
        .orderBy(F.asc_nulls_first("hour"))
    )
