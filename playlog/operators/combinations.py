"""Totals over every combination of some columns, with exact numbers of distinct names.

Distinct counts don't add up: an artist played in two years is one artist of
both. Bitmaps do, as a name always sets the same bit. So plays are read once and
reduced to one row per combination and name; these become bitmaps of 4 KB for up to
32,768 names, and only bitmaps are copied to the subtotals and merged there.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bits in one of Spark's bitmaps.
BITMAP_BITS = 32_768
# Names per group in which they are numbered: most groups then fill one bitmap by half.
GROUP_NAMES = BITMAP_BITS // 2


def names_per_combination(p: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """One row for each ``name`` with each combination of ``by``, with its ``plays`` and ``ms_played``."""
    return p.groupBy(*by, name).agg(F.count(F.lit(1)).alias("plays"), F.sum("ms_played").alias("ms_played"))


def name_bitmaps(totals: DataFrame, by: Sequence[str], name: str, groups: int) -> DataFrame:
    """``totals`` with the names of each combination as bitmaps, which may be merged by ``bitmap_or_agg``.

    Names are dealt into ``groups`` by hash and numbered within, so no task sees all of them.
    """
    number = F.dense_rank().over(Window.partitionBy("name_group").orderBy(name)) - 1
    dealt = totals.withColumn("name_group", F.pmod(F.xxhash64(name), F.lit(groups))).withColumn("number", number)
    return dealt.groupBy(*by, "name_group", F.floor(F.col("number") / BITMAP_BITS).alias("chunk")).agg(
        F.bitmap_construct_agg(F.when(F.col(name).isNotNull(), F.col("number") % BITMAP_BITS)).alias("names"),
        F.sum("plays").alias("plays"),
        F.sum("ms_played").alias("ms_played"),
    )


def totals_of_all_combinations(totals: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """``(*by, grouped_by, plays, ms_played, names)`` for each subset of the columns ``by``, the empty one included.

    ``totals`` comes from ``names_per_combination`` and should be stored, as it is read twice.
    ``grouped_by`` lists the columns that a row is about, the others being NULL; a column
    listed there with NULL holds the plays without a value. ``names`` counts
    distinct names exactly. Without plays there are no rows.
    """
    by = list(by)
    groups = totals.agg(F.approx_count_distinct(name)).first()[0] // GROUP_NAMES + 1
    bitmaps = name_bitmaps(totals, by, name, groups)
    subsets = [list(c) for n in range(len(by) + 1) for c in combinations(by, n)]
    place = ["name_group", "chunk"]
    used = F.array_compact(F.array(*[F.when(F.grouping(c) == 0, F.lit(c)) for c in by]))
    merged = bitmaps.groupingSets([s + place for s in subsets], *by, *place).agg(
        used.alias("grouped_by"),
        F.bitmap_count(F.bitmap_or_agg("names")).alias("names"),
        F.sum("plays").alias("plays"),
        F.sum("ms_played").alias("ms_played"),
    )
    return merged.groupBy(*by, "grouped_by").agg(
        F.sum("plays").alias("plays"), F.sum("ms_played").alias("ms_played"), F.sum("names").alias("names")
    )
