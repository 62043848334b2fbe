from __future__ import annotations

import pytest

LONG = "lorem ipsum " * 20_000


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: NULL, empty and blank texts, repeated rows, a long text, and columns named like results."""
    rows = [
        (1, "the quick brown fox jumps over the lazy dog and runs away", "en"),
        (2, "the quick  brown\tfox jumps over the lazy dog and runs away", "en"),
        (3, None, None),
        (4, "", "en"),
        (5, " \n", None),
        (6, "naïve Straße 東京 \U0001f600 don't  stop", None),
        (6, "naïve Straße 東京 \U0001f600 don't  stop", None),
        (7, LONG, "la"),
        (None, "a row without an id", "en"),
        (8, "12345 ... !!!", None),
    ]
    return spark.createDataFrame([(*r, 0, "x", "y") for r in rows], "doc_id long, text string, lang string, kept int, hash string, body string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
