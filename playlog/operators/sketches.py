"""Estimates in one pass with bounded memory per task, merged across tasks.

HyperLogLog++ counts distinct values, a frequent-items sketch finds the most
played artists, and a quantile summary estimates medians. Each sketch is a
partial aggregate: tasks build sketches of their rows and only the sketches
are shuffled and merged, so hot keys cost nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Items a frequent-items sketch tracks; its count error is about 3.5 / this of all rows.
TOP_K_TRACKED = 10_000
# Accuracy of quantile summaries: rank error about 1 / this of a group's rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_artists(p: DataFrame) -> DataFrame:
    return p.agg(F.approx_count_distinct("artist_name", DISTINCT_RSD).alias("total_artists"))


def approx_distinct_songs(p: DataFrame) -> DataFrame:
    song = F.struct("artist_name", "track_name")
    return p.agg(F.approx_count_distinct(song, DISTINCT_RSD).alias("songs_played"))


def approx_distinct_artists_per_account(p: DataFrame) -> DataFrame:
    """Small sketches, as there is one per account: exact for few artists, else within about 2%."""
    return p.groupBy("account_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("artist_name", F.lit(12))).alias("total_artists")
    )


def approx_top_artists(p: DataFrame, k: int = 10, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """Up to ``k`` most played artists with estimated play counts, from a frequent-items sketch."""
    top = p.agg(F.call_function("approx_top_k", F.col("artist_name"), F.lit(k), F.lit(tracked)).alias("top"))
    return top.select(F.inline("top")).select(
        F.col("item").alias("artist_name"), F.col("count").cast("bigint").alias("cnt")
    )


def approx_median_play_length_by_artist(p: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per artist: exact plays and an estimated median of its non-NULL play lengths."""
    return (
        p.groupBy("artist_name").agg(
            F.count(F.lit(1)).alias("plays"),
            F.percentile_approx("ms_played", 0.5, accuracy).alias("median_ms"),
        )
        .where(F.col("median_ms").isNotNull())
        .select("artist_name", "plays", F.col("median_ms").cast("bigint").alias("median_ms"))
    )
