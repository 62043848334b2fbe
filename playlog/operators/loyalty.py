"""How long listeners stay with an artist, when many are still listening."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def loyalty_curve(p: DataFrame, silent_days: int = 90) -> DataFrame:
    """``(days, followed, ended, staying)``: the Kaplan-Meier estimate of the days from first to last play of an artist.

    A listener has left an artist when the last play lies more than
    ``silent_days`` before the latest date of all plays; the others count as
    followed up to their last play. There is one row per length at which
    someone left; ``staying`` is the estimated share that stays longer.
    """
    pairs = p.where(F.col("date").isNotNull()).groupBy("account_id", "artist_name").agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    # At most one row per two dates of the calendar remains, however many listeners there are.
    lengths = pairs.groupBy(F.date_diff("last", "first").alias("days"), "last").agg(F.count(F.lit(1)).alias("n"))
    latest = F.max("last").over(Window.partitionBy())
    left = F.when(F.date_diff("latest", "last") > silent_days, F.col("n")).otherwise(0)
    each = lengths.withColumn("latest", latest).groupBy("days").agg(F.sum("n").alias("n"), F.sum(left).alias("ended"))
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    upto = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    followed = each.withColumn("followed", F.sum("n").over(longer)).where("ended > 0")
    return followed.select("days", "followed", "ended", F.product(1 - F.col("ended") / F.col("followed")).over(upto).alias("staying"))
