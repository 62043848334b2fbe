"""Operators that need each listener's plays in time order: sessions, transitions and time covered.

Ordering all plays of an account in one window would put a heavy account
into one task. Instead plays are windowed within (account, hour) buckets, and
buckets are linked through a few rows each (parts of sessions, first and last
play, latest end), ordered per account. The size of these is bounded by the
calendar, not by how many plays an account has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.functions.calendar import utc_instant, utc_wall_time

_UNBOUNDED = Window.unboundedPreceding
HOUR_MS = 3_600_000


def timed_plays(p: DataFrame, bucket: str = "hour") -> DataFrame:
    """Plays with a readable ``ts``, with ``_t`` (UTC wall time) and ``_b`` (its bucket)."""
    t = utc_wall_time("ts")
    return (
        p.withColumn("_t", t).where(F.col("_t").isNotNull())
        .withColumn("_b", F.date_trunc(bucket, F.col("_t")))
    )


def listening_sessions(p: DataFrame, gap_minutes: int = 30, bucket: str = "hour") -> DataFrame:
    """Sessions per account: a play more than ``gap_minutes`` after the previous one starts a new one.

    Plays at the same instant share a session. Returns ``(account_id,
    session_start, session_end, plays, listened_ms)`` with UTC wall times.

    Plays are summed into parts of sessions inside each bucket first, two at
    most in an hour with the default gap; parts that follow each other
    closely enough are then joined per account.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    in_bucket = Window.partitionBy("account_id", "_b").orderBy("_t")
    across = Window.partitionBy("account_id").orderBy("_b", "_from")

    x = timed_plays(p, bucket).select("account_id", "_t", "_b", "ms_played")
    x = x.withColumn("_new", ((F.col("_t") - F.lag("_t").over(in_bucket)) > gap).cast("int"))
    # The default range frame includes every play at the same instant, whatever order peers are in.
    x = x.withColumn("_part", F.coalesce(F.sum("_new").over(in_bucket), F.lit(0)))
    parts = x.groupBy("account_id", "_b", "_part").agg(
        F.min("_t").alias("_from"),
        F.max("_t").alias("_to"),
        F.count(F.lit(1)).alias("_plays"),
        F.sum("ms_played").alias("_ms"),
    )
    parts = parts.withColumn("_new", ((F.col("_from") - F.lag("_to").over(across)) > gap).cast("int"))
    parts = parts.withColumn("_session", F.coalesce(F.sum("_new").over(across), F.lit(0)))
    return parts.groupBy("account_id", "_session").agg(
        F.min("_from").alias("session_start"),
        F.max("_to").alias("session_end"),
        F.sum("_plays").alias("plays"),
        F.sum("_ms").alias("listened_ms"),
    ).drop("_session")


def artist_transitions(p: DataFrame, bucket: str = "hour") -> DataFrame:
    """Weighted edges ``(src, dst, weight)``: how often an account played ``dst`` right after ``src``.

    Plays are ordered by time, then artist, then track; consecutive plays of
    the same artist add nothing. Edges inside a bucket come from its own
    plays, those between buckets from the first and last play of each.
    """
    x = timed_plays(p, bucket).select("account_id", "_t", "_b", "artist_name", "track_name")
    in_bucket = Window.partitionBy("account_id", "_b").orderBy("_t", "artist_name", "track_name")
    across = Window.partitionBy("account_id").orderBy("_b")
    inside = x.select(F.lag("artist_name").over(in_bucket).alias("src"), F.col("artist_name").alias("dst"))
    play = F.struct("_t", "artist_name", "track_name")
    ends = x.groupBy("account_id", "_b").agg(F.min(play).alias("_first"), F.max(play).alias("_last"))
    between = ends.select(
        F.lag(F.col("_last.artist_name")).over(across).alias("src"), F.col("_first.artist_name").alias("dst")
    )
    return (
        inside.union(between)
        .where(F.col("src").isNotNull() & (F.col("src") != F.col("dst")))
        .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))
    )


def elapsed_time(p: DataFrame) -> DataFrame:
    """``(account_id, played_ms, elapsed_ms)``: listening time with repeats, and time covered by at least one play.

    A play covers the ``ms_played`` milliseconds before ``ts``. Plays without a
    readable time or a positive length are left out. In order of their
    beginnings, each play adds what reaches beyond the latest end so far:
    that of earlier plays in its hour, or of earlier hours.
    """
    end = F.unix_millis(utc_instant("ts"))
    x = p.select("account_id", end.alias("_end"), "ms_played").where("_end IS NOT NULL AND ms_played > 0")
    x = x.select("account_id", (F.col("_end") - F.col("ms_played")).alias("_start"), "_end", "ms_played")
    x = x.withColumn("_b", F.floor(F.col("_start") / HOUR_MS))
    in_bucket = Window.partitionBy("account_id", "_b").orderBy("_start").rowsBetween(_UNBOUNDED, -1)
    across = Window.partitionBy("account_id").orderBy("_b").rowsBetween(_UNBOUNDED, -1)
    earlier = (
        x.groupBy("account_id", "_b").agg(F.max("_end").alias("_last"))
        .select("account_id", "_b", F.max("_last").over(across).alias("_before"))
    )
    x = x.withColumn("_inside", F.max("_end").over(in_bucket))
    # NULL accounts count as one listener, so the join takes NULLs as equal.
    x, e = x.alias("x"), earlier.alias("e")
    same = F.col("x.account_id").eqNullSafe(F.col("e.account_id")) & (F.col("x._b") == F.col("e._b"))
    covered = F.greatest("_start", "_inside", "_before")
    return x.join(e, same).groupBy("x.account_id").agg(
        F.sum("ms_played").alias("played_ms"),
        F.sum(F.greatest(F.col("_end") - covered, F.lit(0))).alias("elapsed_ms"),
    )
