"""Canonical forms of free-text names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def canonical_text(value: str | None) -> str | None:
    """Unicode NFC, white space trimmed at both ends, then lower-cased by Unicode rules."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().lower()


@pandas_udf(StringType())
def canonical_name(names: pd.Series) -> pd.Series:
    """Vectorized ``canonical_text``; Spark has no built-in Unicode normalization."""
    return names.map(canonical_text, na_action="ignore")
