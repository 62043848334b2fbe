"""Days on which an account listened far more or less than its recent habit and the weekday suggest.

Plays are summed per account and date first. What follows works on one row per
day of an account's calendar, however many plays a day has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The median distance from the median, times this, estimates the standard deviation of normal values.
MAD_TO_DEVIATION = 1.4826


def daily_listening(p: DataFrame) -> DataFrame:
    """``account_id, date, listened_ms`` for every day from an account's first to its last play, silent days with 0."""
    days = p.where(F.col("date").isNotNull()).groupBy("account_id", "date").agg(F.sum(F.greatest("ms_played", F.lit(0))).alias("ms"))
    following = F.lead("date").over(Window.partitionBy("account_id").orderBy("date"))
    # Each day brings the silent days after it, so no calendar is joined.
    spans = days.withColumn("upto", F.coalesce(F.date_sub(following, 1), F.col("date")))
    filled = spans.select("account_id", "ms", F.posexplode(F.sequence("date", "upto")).alias("silent", "date"))
    return filled.select("account_id", "date", F.when(F.col("silent") == 0, F.col("ms")).otherwise(0).alias("listened_ms"))


def unusual_days(p: DataFrame, around: int = 28, deviations: float = 5.0) -> DataFrame:
    """``(account_id, date, listened_ms, expected_ms, score)``: days at least ``deviations`` away from what was expected.

    Expected is the median of the days up to ``around`` before and after, plus the account's
    median difference from it on that weekday, at least 0. ``score`` is the
    difference in robust standard deviations of the account, below 0 for days with less.
    Medians keep the unusual days themselves from shifting what is expected.

    Accounts that differ from the expected on less than half of their days, such
    as those that are mostly silent, have no scale to measure by and are left
    out. Plays without a date are ignored; missing and negative lengths count as 0.
    """
    calendar = Window.partitionBy("account_id").orderBy("date").rowsBetween(-around, around)
    weekday = Window.partitionBy("account_id", F.dayofweek("date"))
    account = Window.partitionBy("account_id")
    x = daily_listening(p).withColumn("trend", F.percentile("listened_ms", F.lit(0.5)).over(calendar))
    x = x.withColumn("season", F.percentile(F.col("listened_ms") - F.col("trend"), F.lit(0.5)).over(weekday))
    x = x.withColumn("expected_ms", F.greatest(F.col("trend") + F.col("season"), F.lit(0.0)))
    x = x.withColumn("apart", F.col("listened_ms") - F.col("expected_ms"))
    x = x.withColumn("spread", F.percentile(F.abs("apart"), F.lit(0.5)).over(account) * MAD_TO_DEVIATION).where("spread > 0")
    scored = x.select("account_id", "date", "listened_ms", "expected_ms", (F.col("apart") / F.col("spread")).alias("score"))
    return scored.where(F.abs("score") >= deviations)
