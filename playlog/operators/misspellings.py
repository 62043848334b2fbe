"""Names that are one slip of the keyboard away from a far more played name.

Names are never compared pair by pair. Each offers itself under keys that a
near name can compute too: its own text, and its text without one character.
Only the most played name under a key matters, since the others are
played less, so each task sends one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.functions.names import canonical_name

MIN_LENGTH = 5


def canonical_name_plays(p: DataFrame, column: str = "artist_name") -> DataFrame:
    """``(name, plays)``: plays per canonical form of ``column``; forms are built once per distinct text."""
    texts = p.groupBy(column).agg(F.count(F.lit(1)).alias("plays"))
    return texts.groupBy(canonical_name(F.col(column)).alias("name")).agg(F.sum("plays").alias("plays"))


def _edited(edit) -> Column:
    """``edit(i)`` for each character position ``i`` of the name, from 1."""
    return F.transform(F.sequence(F.lit(1), F.length("name")), edit)


def _without(i: Column) -> Column:
    name = F.col("name")
    return F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))


def _swapped(i: Column) -> Column:
    name = F.col("name")
    return F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.lit(1)), F.substring(name, i, F.lit(1)), F.substring(name, i + 2, F.length(name)))


def _keys(kind: str, texts: Column, position: bool = False) -> Column:
    """An array of keys; ``position`` makes equal texts differ by their place in the array."""
    return F.transform(texts, lambda x, i: F.struct(F.lit(kind).alias("kind"), (i if position else F.lit(-1)).alias("at"), x.alias("text")))


def misspelt_names(names: DataFrame, times: int = 10) -> DataFrame:
    """``(name, plays, likely_name, likely_plays)`` for each name with a near name played at least ``times`` as often.

    ``names`` has distinct ``name`` and ``plays``. Names are near when one character was
    inserted, deleted or replaced, or two neighbouring ones swapped, and both have five
    characters or more. ``likely_name`` is the most played near name, the
    first in order if several are.
    """
    names = names.where(F.length("name") >= MIN_LENGTH).select("name", "plays")
    itself, shorter = F.array("name"), _edited(_without)
    offers = F.concat(_keys("whole", itself), _keys("shorter", shorter), _keys("changed", shorter, position=True))
    seeks = F.concat(
        _keys("whole", shorter),  # names with one character less
        _keys("shorter", itself),  # names with one more
        _keys("changed", shorter, position=True),  # names that differ in one place
        _keys("whole", F.slice(_edited(_swapped), F.lit(1), F.length("name") - 1)),
    )
    best = names.select(F.explode(offers).alias("key"), (-F.col("plays")).alias("less"), "name").groupBy("key").agg(
        F.min(F.struct("less", "name")).alias("best")
    )
    sought = names.select("name", "plays", F.explode(F.array_distinct(seeks)).alias("key"))
    found = sought.join(best, "key").where(-F.col("best.less") >= times * F.col("plays"))
    return found.groupBy("name", "plays").agg(F.min("best").alias("best")).select(
        "name", "plays", F.col("best.name").alias("likely_name"), (-F.col("best.less")).alias("likely_plays")
    )
