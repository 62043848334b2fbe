"""Operators over the raw history as loaded: repeats, ledger checks and name variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.functions.names import canonical_name
from playlog.schema import IDENTITY_COLUMNS


def dedupe_repeated_plays(history: DataFrame) -> DataFrame:
    """One row per play record (account and all export fields, NULLs equal), with copies and first file.

    Few records repeat, so rows move once, by some of their fields, and are
    combined where they arrive. Time, track and length are among these fields
    because one account, or its records without a time, may be many.
    """
    gathered = history.repartition("account_id", "ts", "master_metadata_track_name", "ms_played")
    return gathered.groupBy(*IDENTITY_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("file_id").alias("first_file_id")
    )


def ledger_reconciliation(ledger: DataFrame, history: DataFrame) -> DataFrame:
    """Every file_id in the ledger or the history: whether the ledger has it and its history rows."""
    files = ledger.select("file_id").distinct().withColumn("in_ledger", F.lit(True))
    rows = history.groupBy("file_id").agg(F.count(F.lit(1)).alias("history_rows"))
    return files.join(rows, "file_id", "full").select(
        "file_id",
        F.coalesce("in_ledger", F.lit(False)).alias("in_ledger"),
        F.coalesce("history_rows", F.lit(0)).cast("bigint").alias("history_rows"),
    )


def artist_name_variants(p: DataFrame) -> DataFrame:
    """Canonical forms shared by two or more exact artist names, with those names and their plays.

    Plays are counted per exact name first, so the Python canonical form runs
    once per distinct name, not once per play.
    """
    names = p.groupBy("artist_name").agg(F.count(F.lit(1)).alias("plays"))
    return (
        names.withColumn("canonical", canonical_name("artist_name"))
        .groupBy("canonical")
        .agg(F.array_sort(F.collect_list("artist_name")).alias("variants"), F.sum("plays").alias("plays"))
        .where(F.size("variants") >= 2)
    )
