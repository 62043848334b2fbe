"""Every job that has a DuckDB statement beside it returns the same rows as that statement."""

from __future__ import annotations

import importlib

import pytest

from tests.helpers import duck, rows, same_bag, sql_rows

MODULES = ["reports", "profiling", "listeners", "ingest", "analyses", "habits", "tables", "streams", "steps"]


def _pairs():
    found = []
    for m in MODULES:
        mod = importlib.import_module(f"playlog.plans.{m}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
                    found.append(pytest.param(fn, getattr(mod, attr), id=f"{m}.{fn.__name__}"))
    return found


PAIRS = _pairs()


def test_pairs_found():
    assert len(PAIRS) >= 45


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_reference_sql(spark, request, folder, fn, sql):
    data_dir = request.getfixturevalue(folder)
    got = rows(fn(spark, data_dir))
    want = sql_rows(duck(data_dir), sql)
    assert same_bag(got, want), f"{len(got)} vs {len(want)}: {sorted(set(got) ^ set(want), key=repr)[:4]}"
