"""Looking at a history before and after cleaning.

Each profile is a single pass over the data: all per-column counts are
aggregates of one ``agg``, so Spark reads the table once and combines partial
counts from every task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.functions.calendar import utc_wall_time
from playlog.functions.platforms import platform_label
from playlog.operators.cleaning import normalize_platform, rename_columns, select_columns
from playlog.schema import RENAMES


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, short type name and non-NULL count."""
    cells = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            F.count(F.col(name)).alias("non_null"),
        )
        for i, (name, dtype) in enumerate(df.dtypes, 1)
    ]
    return df.agg(F.array(*cells).alias("columns")).select(F.inline("columns"))


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """``n`` rows for a quick look; the first ``n`` in ``order_by`` when given (a top-k, not a sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def distinct_values(df: DataFrame, column: str = "platform") -> DataFrame:
    """Every distinct value of ``column`` compared exactly, NULL included."""
    return df.select(column).distinct()


def kept_columns(raw: DataFrame) -> DataFrame:
    """The ten kept columns with short names and normalized platform; no rows dropped."""
    return raw.transform(rename_columns).transform(normalize_platform).transform(select_columns)


def null_counts(df: DataFrame) -> DataFrame:
    """One row: per column, the number of NULLs (empty strings and NaN are values)."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])


def null_counts_long(df: DataFrame) -> DataFrame:
    """The same counts, one row per column."""
    wide = null_counts(df)
    return wide.unpivot([], wide.columns, "column_name", "null_count")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per value of ``column``, most frequent first, then by value."""
    return df.groupBy(column).count().orderBy(F.desc("count"), F.asc_nulls_first(column))


# The quality rules of the raw history, with what cleaning does about each.
RULES: list[tuple[str, str]] = [
    ("missing_metadata", "a music name column is NULL; cleaning drops the row"),
    ("unreadable_ts", "ts is NULL or not a UTC ISO-8601 date-time; calendar columns become NULL"),
    ("null_ms_played", "ms_played is NULL; the play adds no time"),
    ("negative_ms_played", "ms_played is below zero"),
    ("unmatched_platform", "platform matches no rule; it becomes NULL"),
]


def rule_checks(raw: DataFrame) -> dict[str, Column]:
    names = [F.col(c) for c in RENAMES]
    return {
        "missing_metadata": names[0].isNull() | names[1].isNull() | names[2].isNull(),
        "unreadable_ts": utc_wall_time("ts").isNull(),
        "null_ms_played": F.col("ms_played").isNull(),
        "negative_ms_played": F.coalesce(F.col("ms_played") < 0, F.lit(False)),
        "unmatched_platform": platform_label("platform").isNull(),
    }


def flag_rule_breaks(raw: DataFrame) -> DataFrame:
    """Raw rows breaking at least one rule, with the array of rules they break."""
    checks = rule_checks(raw)
    broken = F.filter(
        F.array(*[F.when(check, F.lit(name)) for name, check in checks.items()]), lambda x: x.isNotNull()
    )
    return raw.withColumn("rules", broken).where(F.size("rules") > 0)


def rule_counts(flagged: DataFrame) -> DataFrame:
    """Rows per rule from flagged rows, all five rules present, zeros included."""
    wide = flagged.agg(
        *[F.count_if(F.array_contains("rules", name)).alias(name) for name, _ in RULES]
    )
    return wide.unpivot([], [name for name, _ in RULES], "rule", "rows")
