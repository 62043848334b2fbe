"""Alerts while plays arrive: an account that plays in two countries at the same time."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from playlog.functions.calendar import utc_instant
from playlog.operators.sequences import HOUR_MS
from playlog.sources.tables import hadoop_path
from playlog.streaming.io import batch_writer, run_available, state_on_disk

UNKNOWN_COUNTRY = "ZZ"
CELL = ["account_id", "slot", "country"]
ALERT = ["account_id", "country", "other_country", "overlap_start", "overlap_end"]

# Plays are compared within slots of this length.
SLOT_HOURS = 6
SLOT = SLOT_HOURS * HOUR_MS * 1000

# Arriving plays that a task gathers by slot at a time.
PLAYS_AT_ONCE = 1_000_000


def _gathered(plays: DataFrame) -> DataFrame:
    """``CELL, plays, last``: the different plays of an account in a slot and a country in one row, and their latest end.

    Of a stream, only plays that arrive together are gathered, so a cell can have several rows.
    """
    if not plays.isStreaming:
        return plays.groupBy(*CELL).agg(F.collect_set(F.struct("start", "end")).alias("plays"), F.max("end").alias("last"))

    def gather(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        different = pa.Table.from_batches(rows).group_by([*CELL, "start", "end"], use_threads=False).aggregate([])
        cells = different.group_by(CELL, use_threads=False).aggregate([("start", "list"), ("end", "list"), ("end", "max")])
        yield from cells.select([*CELL, "start_list", "end_list", "end_max"]).rename_columns([*CELL, "start", "end", "last"]).to_batches(10_000)

    def gather_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n = [], 0
        for batch in batches:
            rows.append(batch)
            n += batch.num_rows
            if n >= PLAYS_AT_ONCE:
                yield from gather(rows)
                rows, n = [], 0
        if n:
            yield from gather(rows)

    cells = plays.select(*CELL, "start", "end").repartition("account_id", "slot").mapInArrow(
        gather_all, "account_id long, slot long, country string, start array<long>, end array<long>, last long"
    )
    return cells.select(*CELL, F.arrays_zip("start", "end").alias("plays"), "last")


def _overlaps(raw: DataFrame, delay: str, longest_hours: int) -> DataFrame:
    """``ALERT`` and the two plays of each alert. Records that arrive again in a stream give their alerts again."""
    length = F.col("ms_played").between(1, longest_hours * HOUR_MS)
    x = raw.select("account_id", F.col("conn_country").alias("country"), utc_instant("ts").alias("at"), "ms_played")
    x = x.where((F.col("country") != UNKNOWN_COUNTRY) & F.col("account_id").isNotNull() & F.col("at").isNotNull() & length)
    # Microseconds since 1970.
    x = x.select("account_id", "country", ((F.unix_millis("at") - F.col("ms_played")) * 1000).alias("start"), F.unix_micros("at").alias("end"))
    # Plays under each slot they touch, so that only plays of the same slots are compared.
    slots = F.sequence(*(F.floor(F.col(c) / SLOT) for c in ("start", "end")))
    cells = _gathered(x.select("*", F.explode(slots).alias("slot"))).withColumn("last", F.timestamp_micros("last")).withWatermark("last", delay)

    same_slot = (F.col("a.account_id") == F.col("b.account_id")) & (F.col("a.slot") == F.col("b.slot"))
    # Follows from the common slot, but tells Spark how long plays must be kept.
    kept = f"INTERVAL {longest_hours + SLOT_HOURS} HOURS"
    near = F.expr(f"a.last >= b.last - {kept} AND a.last <= b.last + {kept}")
    both = cells.alias("a").join(cells.alias("b"), same_slot & (F.col("a.country") < F.col("b.country")) & near)
    pairs = both.select(
        "a.account_id", "a.slot", "a.country", F.col("b.country").alias("other_country"), F.explode("a.plays").alias("play"), F.col("b.plays").alias("others")
    ).select("account_id", "slot", "country", "other_country", "play", F.explode("others").alias("other"))
    start, end = F.greatest("play.start", "other.start"), F.least("play.end", "other.end")
    # Two plays may share several slots; they are reported in the first.
    first_slot = F.col("slot") == F.floor(start / SLOT)
    return pairs.where((start < end) & first_slot).select(
        "account_id", "country", "other_country", F.timestamp_micros(start).alias("overlap_start"), F.timestamp_micros(end).alias("overlap_end"), "play", "other"
    )


def country_alerts(raw: DataFrame, longest_hours: int = 12) -> DataFrame:
    """``(account_id, country, other_country, overlap_start, overlap_end)``: two plays of an account that overlap in two countries.

    ``raw`` is the raw history as a table. A play covers the ``ms_played``
    milliseconds before ``ts``; repeated records count once. Plays without
    account, country, readable time or positive length are left out, and so are those above
    ``longest_hours``, which are errors of the export. ``country`` is the
    alphabetically first of the two.
    """
    return _overlaps(raw, "1 day", longest_hours).select(*ALERT)


def keep_country_alerts(raw: DataFrame, out: str, checkpoint: str, every: str | None = None, delay: str = "1 day", longest_hours: int = 12):
    """Append the ``country_alerts`` of a stream to the Parquet folder ``out`` as plays arrive, each alert once.

    Plays wait for others on disk, until newer ones are more than ``delay`` and the longest
    play ahead. Plays that arrive later than ``delay`` raise no alert: for whole
    histories delivered in turn, call ``country_alerts`` with the table. Rows of ``out`` also
    tell the two plays, in microseconds since 1970, and the batch.
    """
    write = batch_writer(out)

    def append(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates()
        files, path = hadoop_path(batch.sparkSession, out)
        if files.exists(path):
            earlier = batch.sparkSession.read.schema(StructType([*batch.schema, StructField("batch", LongType())])).parquet(out).where(F.col("batch") < batch_id)
            new = new.join(earlier, batch.columns, "left_anti")
        write(new, batch_id)

    with state_on_disk(raw.sparkSession):
        return run_available(_overlaps(raw, delay, longest_hours).writeStream.foreachBatch(append), checkpoint, every)
