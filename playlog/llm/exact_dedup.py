"""Exact duplicates: rows grouped by a 128-bit content hash, texts compared byte by byte inside each group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column | str) -> Column:
    """Text with each run of white space as one space; NULL as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after each run of white space became one
    space; a NULL text counts as empty. ``keep_id`` is the smallest ``doc_id``
    of the equal texts (NULL ids come last) and ``kept`` marks the row that
    stays. If rows repeat with text and id, exactly one of them stays. Other
    columns of ``docs`` are ignored, so their names may clash.

    The text itself is a grouping key beside its hash, so colliding hashes
    never join two texts. Aggregation starts before the shuffle: a group of any
    size sends one row per task, and only fixed-size rows meet in the join.
    """
    texts = docs.select("doc_id", normalised("text").alias("body"))
    groups = (
        texts.groupBy(F.unhex(F.md5("body")).alias("hash"), "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = texts.select("doc_id", F.unhex(F.md5("body")).alias("hash"), F.sha2("body", 256).alias("text_sha256"))
    repeats = Window.partitionBy("doc_id", "text_sha256").orderBy("group_size")
    return members.join(groups, ["hash", "text_sha256"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.row_number().over(repeats) == 1)).alias("kept"),
        "text_sha256",
    )
