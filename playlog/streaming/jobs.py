"""Streaming jobs over arriving raw history rows and landing export files.

The transformations are the batch operators applied to streaming frames:
cleaning is row-local, aggregates keep running state in the checkpoint, and
de-duplication remembers every identity it has seen.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions.calendar import utc_wall_time
from playlog.operators import ingest as ing
from playlog.operators.cleaning import curate
from playlog.operators.sequences import listening_sessions
from playlog.schema import IDENTITY_COLUMNS
from playlog.sources.landing import plain_path
from playlog.streaming.io import batch_writer, file_text_stream, latest_snapshot, run_available, state_on_disk, upsert_snapshot

# Storage partitions of plays kept for sessions.
ACCOUNT_PARTS = 64


def curated(raw: DataFrame) -> DataFrame:
    """Each arriving raw row cleaned on its own, keeping its account."""
    return curate(raw, extra=["account_id"])


def artist_play_counts(plays: DataFrame) -> DataFrame:
    return plays.groupBy("artist_name").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("ms_played").alias("ms_total")
    )


def daily_totals(plays: DataFrame) -> DataFrame:
    """Plays and played milliseconds per date; late rows update their date, none is dropped."""
    return (
        plays.where(F.col("date").isNotNull())
        .groupBy("date").agg(F.count(F.lit(1)).alias("plays"), F.sum("ms_played").alias("ms_total"))
    )


def distinct_records(raw: DataFrame) -> DataFrame:
    """The first copy of each play record (account and all export fields), with no time limit."""
    return raw.dropDuplicates(IDENTITY_COLUMNS)


def hourly_totals(plays: DataFrame) -> DataFrame:
    """Plays and milliseconds per UTC hour; late plays revise their hour, however old it is."""
    timed = plays.withColumn("hour_start", F.date_trunc("hour", utc_wall_time("ts"))).where(F.col("hour_start").isNotNull())
    return timed.groupBy("hour_start").agg(F.count(F.lit(1)).alias("plays"), F.sum("ms_played").alias("ms_total"))


def keep_sessions_current(plays: DataFrame, out: str, checkpoint: str, every: str | None = None):
    """Listening sessions per account in the snapshot ``out/sessions``, current after each micro-batch.

    Arriving plays are kept in ``out/plays``. Late plays may join or extend old
    sessions, so all sessions of the accounts that a batch touches are found
    anew, with the batch operator, which spreads an account over its hours.
    """
    store = batch_writer(posixpath.join(out, "plays"), partition_by=["part"])
    update = upsert_snapshot(posixpath.join(out, "sessions"), ["account_id"])

    def refresh(batch: DataFrame, batch_id: int) -> None:
        store(batch.select("account_id", "ts", "ms_played", account_part().alias("part")), batch_id)
        update(listening_sessions(plays_of_touched_accounts(batch.sparkSession, posixpath.join(out, "plays"), batch_id)), batch_id)

    return run_available(plays.writeStream.foreachBatch(refresh), checkpoint, every)


def account_part() -> Column:
    """The storage partition that keeps an account's plays."""
    return F.pmod(F.xxhash64("account_id"), F.lit(ACCOUNT_PARTS)).cast("int")


def plays_of_touched_accounts(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """All kept plays, up to ``batch_id``, of the accounts that batch has plays of; other accounts' partitions are not read."""
    kept = spark.read.schema("account_id long, ts string, ms_played long, batch long, part int").parquet(folder)
    own = kept.where(F.col("batch") == batch_id)
    # At most ACCOUNT_PARTS numbers.
    parts = [r.part for r in own.select("part").distinct().collect()]
    earlier = kept.where((F.col("batch") <= batch_id) & F.col("part").isin(parts))
    return earlier.join(own.select("account_id").distinct(), "account_id", "left_semi")


def keep_distinct_records(raw: DataFrame, out: str, checkpoint: str, every: str | None = None):
    """Append the first copy of each play record to ``out``. All identities seen are state, kept on disk."""
    with state_on_disk(raw.sparkSession):
        return append_to_folder(distinct_records(raw), out, checkpoint, every)


def append_to_folder(stream: DataFrame, out: str, checkpoint: str, every: str | None = None):
    """Append a stream to a Parquet folder; the sink's log makes each row land exactly once.

    Runs until the available input is done, or keeps running every ``every``.
    """
    writer = stream.writeStream.format("parquet").outputMode("append").option("path", out)
    return run_available(writer, checkpoint, every)


def upsert_to_snapshot(aggregate: DataFrame, keys: list[str], out: str, checkpoint: str, every: str | None = None):
    """Write updated aggregate rows into a keyed snapshot, replacing the rows of their keys."""
    writer = aggregate.writeStream.outputMode("update").foreachBatch(upsert_snapshot(out, keys))
    return run_available(writer, checkpoint, every)


def ingest_landing_stream(
    spark: SparkSession,
    folder: str,
    catalog: Callable[[], DataFrame],
    out: str,
    checkpoint: str,
    pattern: str = "*/*/*.json",
    every: str | None = None,
):
    """Load export files as they land in ``folder``, each once, tagging records with their file's ids.

    ``catalog`` returns the current rows that map landing-relative ``path`` to
    ``account_id`` and ``file_id``. Records go to ``out/records``; malformed
    files are listed with their reason and body under ``out/quarantine`` and
    never retried. A file that the catalog doesn't know yet waits under
    ``out/waiting`` and is tried again with every later batch.
    """
    base = plain_path(folder) + "/"
    files = file_text_stream(spark, posixpath.join(folder, pattern))
    # Spark reports paths as URIs, so "a (1).json" arrives as "a%20(1).json"; a plus sign stands for itself.
    plain = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    rel = F.expr(f"substr(plain, locate('{base}', plain) + {len(base)})")
    named = files.withColumn("plain", plain).select(rel.alias("path"), "body")
    waiting = posixpath.join(out, "waiting")
    records, quarantine = batch_writer(posixpath.join(out, "records")), batch_writer(posixpath.join(out, "quarantine"))

    def load(batch: DataFrame, batch_id: int) -> None:
        earlier = latest_snapshot(spark, waiting, before=batch_id)
        present = batch if earlier is None else batch.unionByName(earlier)
        tagged = present.join(catalog().select("path", "account_id", "file_id"), "path", "left")
        # A file without ids waits unparsed. Of the texts, only those of waiting and malformed files are written again.
        parsable = tagged.withColumn("text", F.col("body")).withColumn("body", F.when(F.col("file_id").isNotNull(), F.col("body")))
        text = F.when(F.col("reason").isNotNull(), F.col("text"))
        checked = ing.check_files(parsable).withColumn("body", text).drop("text").persist()
        checked.where("file_id IS NULL").select("path", "body").write.mode("overwrite").parquet(
            posixpath.join(waiting, f"v={batch_id}")
        )
        known = checked.where("file_id IS NOT NULL")
        records(ing.file_records(known), batch_id)
        quarantine(known.where(F.col("reason").isNotNull()).select("file_id", "path", "reason", "body"), batch_id)
        checked.unpersist()

    return run_available(named.writeStream.foreachBatch(load), checkpoint, every)
