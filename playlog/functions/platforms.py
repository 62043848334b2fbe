"""Reducing free-text device descriptions to a platform label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlog.schema import PLATFORM_RULES


def platform_label(column: Column | str = "platform", rules: Sequence[tuple[str, str]] = PLATFORM_RULES) -> Column:
    """First label whose needle occurs in the lower-cased text; NULL if none does."""
    lowered = F.lower(F.col(column) if isinstance(column, str) else column)
    return F.coalesce(*[F.when(lowered.contains(needle), F.lit(label)) for needle, label in rules])
