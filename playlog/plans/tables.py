"""Saving plays as a catalog table and reading it back by name."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.plans.common import PLAYS_SQL, plays
from playlog.schema import PLAYS_COLUMNS
from playlog.sources.tables import load_table, save_table, work_dir


def save_plays_twice(spark: SparkSession, data_dir: str, table: str = "plays") -> str:
    """Save the 2024 plays, then replace them with all plays under the same name; return the name."""
    p = plays(spark, data_dir)
    path = posixpath.join(work_dir(spark, "tables"), table)
    save_table(p.where(F.col("year") == 2024), table, path=path)
    save_table(p, table, path=path)
    return table


def save_table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, save_plays_twice(spark, data_dir))


def scan_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Every row and column of the saved plays ``table``, as the reports would read it.

    Without a name, the plays of ``data_dir`` are saved once, as ``scanned_plays``, and read from there.
    """
    if table is None:
        table = "scanned_plays"
        save_table(plays(spark, data_dir), table, path=posixpath.join(work_dir(spark, "tables"), table))
    return load_table(spark, table)


def save_plays_by_year(spark: SparkSession, data_dir: str, table: str = "plays_by_year") -> DataFrame:
    """Plays saved with one storage partition per year (NULL year in its own); read back whole."""
    save_table(plays(spark, data_dir), table, path=posixpath.join(work_dir(spark, "tables"), table), partition_by="year")
    return load_table(spark, table)


PLAYS_TABLE_SQL = PLAYS_SQL + f"SELECT {', '.join(PLAYS_COLUMNS)} FROM plays"
PLAYS_BY_YEAR_TABLE_SQL = PLAYS_SQL + (
    f"SELECT {', '.join(c for c in PLAYS_COLUMNS if c != 'year')}, year FROM plays"
)
