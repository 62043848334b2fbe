"""Broadcasting a join side only when its size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a join side that may be copied to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows, else unchanged.

    Counting runs ``df``; pass a frame read from storage so the count is cheap.
    Larger sides are left to a shuffle join, which adaptive execution may still
    turn into a broadcast or split where skewed.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` spread round-robin over at least ``min_partitions`` tasks (default: the cluster's cores).

    For small tables of large rows, such as export files held as text, where
    per-row work dwarfs moving the rows. Inputs that already have enough
    partitions are left alone, so large inputs are not shuffled.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
