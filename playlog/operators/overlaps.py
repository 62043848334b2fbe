"""Time in which an account plays on several devices at once.

Plays are cut at full hours, so that each hour of an account is settled by
itself and an account with a large share of all plays is spread over the
calendar. Most hours know one device only and are left out at once. Stretches
that reach the end of an hour are joined with the next one in the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.functions.calendar import utc_instant
from playlog.operators.sequences import HOUR_MS

CELL = ["account_id", "hour"]

# Plays that one task puts in order. Its sorts and windows hold about 1 KB for each.
PLAYS_PER_TASK = 250_000


def _instant(ms: Column) -> Column:
    """Milliseconds since 1970 as UTC wall time."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=ms.cast("decimal(18,3)") / 1000)


def _before(keys: list[str], at: str) -> Column:
    """Rows of the same ``keys`` up to and with this one, by ``at``."""
    return Window.partitionBy(*keys).orderBy(at).rowsBetween(Window.unboundedPreceding, 0)


def _hourly_pieces(p: DataFrame, device: str) -> DataFrame:
    """``account_id, hour, device, start, end`` in milliseconds: each play cut at full hours."""
    end = F.unix_millis(utc_instant("ts"))
    x = p.select("account_id", F.col(device).alias("device"), (end - F.col("ms_played")).alias("from"), end.alias("to"), "ms_played")
    x = x.where("to IS NOT NULL AND device IS NOT NULL AND ms_played > 0")
    hours = F.sequence(F.floor(F.col("from") / HOUR_MS), F.floor((F.col("to") - 1) / HOUR_MS))
    return x.select("account_id", F.explode(hours).alias("hour"), "device", "from", "to").select(
        *CELL,
        "device",
        F.greatest("from", F.col("hour") * HOUR_MS).alias("start"),
        F.least("to", (F.col("hour") + 1) * HOUR_MS).alias("end"),
    )


def simultaneous_use(p: DataFrame, device: str = "device") -> DataFrame:
    """``(account_id, overlap_start, overlap_end, platforms)``: each unbroken stretch with two or more devices playing.

    ``p`` has ``account_id``, ``ts``, ``ms_played`` and the column ``device``. A
    play covers the ``ms_played`` milliseconds before ``ts``, its end excluded. Plays
    without a readable time, a device or a positive length are left out. Repeated
    plays change nothing. ``platforms`` are all devices playing at any moment
    of the stretch, in order.
    """
    # All windows and groups up to the last step lie inside an hour of an account, so rows are shuffled once.
    # More plays make more tasks, not larger ones.
    tasks = p.count() // PLAYS_PER_TASK + 1
    whole = Window.partitionBy(*CELL)
    pieces = _hourly_pieces(p, device).repartition(tasks, *CELL).withColumns({"first": F.min("device").over(whole), "last": F.max("device").over(whole)})
    shared = pieces.where("first < last").withColumn("devices", F.array_sort(F.collect_set("device").over(whole)))
    # Devices have numbers: when one is left, the running total of numbers names it.
    shared = shared.withColumn("number", F.array_position("devices", F.col("device")))

    borders = F.array(F.struct(F.col("start").alias("t"), F.lit(1).alias("plays")), F.struct(F.col("end").alias("t"), F.lit(-1).alias("plays")))
    events = shared.select(*CELL, "number", "devices", F.inline(borders)).groupBy(*CELL, "number", "t").agg(
        F.sum("plays").alias("plays"), F.first("devices").alias("devices")
    )
    # A device joins when it had no play running, and leaves when none is left.
    running = F.sum("plays").over(_before([*CELL, "number"], "t"))
    joins = (F.col("running") > 0).cast("int") - (F.col("running") > F.col("plays")).cast("int")
    changes = events.withColumn("running", running).withColumn("joins", joins).where("joins <> 0")
    moments = changes.groupBy(*CELL, "t").agg(
        F.sum("joins").alias("more"),
        F.sum(F.col("joins") * F.col("number")).alias("numbers"),
        F.collect_list(F.when(F.col("joins") > 0, F.col("number"))).alias("joined"),
        F.collect_list(F.when(F.col("joins") < 0, F.col("number"))).alias("left"),
        F.first("devices").alias("devices"),
    )
    so_far = _before(CELL, "t")
    moments = moments.withColumns({"now": F.sum("more").over(so_far), "sum": F.sum("numbers").over(so_far)})
    before = F.col("now") - F.col("more")
    # The one device that was playing before and plays on.
    alone = F.when(before == 1, F.col("sum") - F.col("numbers"))
    stayed = F.array_compact(F.array(F.when(~F.array_contains("left", alone), alone)))
    opens = (before < 2) & (F.col("now") >= 2)
    used = F.when(opens, F.concat("joined", stayed)).when(F.col("now") >= 2, F.col("joined"))
    marked = moments.where((before >= 2) | (F.col("now") >= 2)).select(*CELL, "t", "devices", used.alias("used"), opens.cast("int").alias("opens"))
    stretches = marked.withColumn("stretch", F.sum("opens").over(so_far)).groupBy(*CELL, "stretch").agg(
        F.min("t").alias("start"), F.max("t").alias("end"), F.flatten(F.collect_list("used")).alias("used"), F.first("devices").alias("devices")
    )

    # Of an hour at most two stretches touch its ends; only these are put in order over the whole account.
    touches = (F.col("start") == F.col("hour") * HOUR_MS) | (F.col("end") == (F.col("hour") + 1) * HOUR_MS)
    names = F.transform(F.array_distinct("used"), lambda n: F.element_at("devices", n.cast("int")))
    parts = stretches.select("account_id", F.when(~touches, F.col("hour")).alias("apart"), "start", "end", names.alias("names"))
    in_order = Window.partitionBy("account_id", "apart").orderBy("start")
    parts = parts.withColumn("opens", F.when(F.lag("end").over(in_order) == F.col("start"), 0).otherwise(1))
    parts = parts.withColumn("stretch", F.sum("opens").over(_before(["account_id", "apart"], "start")))
    return parts.groupBy("account_id", "apart", "stretch").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("names")))).alias("platforms")
    ).select("account_id", _instant(F.col("start")).alias("overlap_start"), _instant(F.col("end")).alias("overlap_end"), "platforms")
