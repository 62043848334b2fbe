"""Habits: changes of level against all ways to cut, unusual days and subtotals over plays made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest

from playlog.operators.combinations import names_per_combination, totals_of_all_combinations
from playlog.operators import combinations as totals
from playlog.operators.habit_changes import best_cuts, habit_changes
from playlog.operators.unusual_days import unusual_days

HOUR = 3_600_000
FIRST = dt.date(2023, 1, 2)
PLAYS = "account_id long, date date, ms_played long"


def cost(values, cuts, price):
    return sum(((part - part.mean()) ** 2).sum() for part in np.split(values, cuts)) + price * len(cuts)


@pytest.mark.parametrize("seed", range(12))
def test_cuts_are_the_best_of_all(seed):
    rng = np.random.default_rng(seed)
    values = rng.normal(0, 1, 12) + np.repeat(rng.integers(0, 4, 4), 3)
    price, shortest = [0.5, 2.0, 8.0][seed % 3], seed % 4 + 1
    every = [list(c) for n in range(12) for c in combinations(range(1, 12), n) if min(np.diff([0, *c, 12])) >= shortest]
    found = best_cuts(values, price, shortest)
    assert found in every
    assert cost(values, found, price) == pytest.approx(min(cost(values, c, price) for c in every))


def test_short_and_even_series_are_not_cut():
    assert best_cuts(np.array([]), 1.0, 4) == []
    assert best_cuts(np.array([1.0, 9.0, 1.0]), 0.1, 4) == []
    assert best_cuts(np.full(40, 3.0), 0.1, 4) == []


def test_changed_habits(spark):
    rng = random.Random(3)
    rows = []
    for day in range(7 * 60 + 3):
        date = FIRST + dt.timedelta(day)
        # The first account listens three times as much from its 31st week on, the second never changes.
        rows.append((1, date, int((3 if day >= 210 else 1) * HOUR * rng.uniform(0.8, 1.2))))
        rows.append((None, date, int(HOUR * rng.uniform(0.8, 1.2))))
    rows += [(3, FIRST, HOUR), (4, None, HOUR), (5, FIRST, None), (5, FIRST + dt.timedelta(30), -5)]
    [found] = habit_changes(spark.createDataFrame(rows, PLAYS)).collect()
    assert (found.account_id, found.changed_on) == (1, FIRST + dt.timedelta(210))
    assert found.hours_before == pytest.approx(7, rel=0.05) and found.hours_after == pytest.approx(21, rel=0.05)
    assert habit_changes(spark.createDataFrame([], PLAYS)).count() == 0


def test_unusual_days(spark):
    rng = random.Random(5)
    rows = []
    for day in range(200):
        date = FIRST + dt.timedelta(day)
        # Sundays have four hours more, which is usual; one Wednesday is silent and one has nine hours.
        hours = 2 + day / 100 + 4 * (date.isoweekday() == 7) + rng.uniform(-0.2, 0.2)
        if day != 100:
            rows += [(7, date, int((9 if day == 51 else hours) * HOUR / 2))] * 2
        # An account that is silent on most days has no usual amount.
        if day % 9 == 0:
            rows.append((8, date, HOUR))
    rows += [(9, FIRST, HOUR), (9, None, HOUR), (7, FIRST, None), (7, FIRST, -HOUR)]
    found = {(r.account_id, (r.date - FIRST).days): r for r in unusual_days(spark.createDataFrame(rows, PLAYS), deviations=8).collect()}
    assert set(found) == {(7, 51), (7, 100)}
    assert found[7, 51].score > 0 > found[7, 100].score and found[7, 100].listened_ms == 0
    assert found[7, 100].expected_ms == pytest.approx(3 * HOUR, rel=0.1)
    assert unusual_days(spark.createDataFrame([], PLAYS)).count() == 0


def test_names_over_many_bitmaps(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(rng.choice(["a", "b", None]), rng.choice([1, 2, None]), rng.choice([None, *map(str, range(300))]), rng.randrange(9)) for _ in range(2000)]
    plays = spark.createDataFrame(rows, "place string, kind int, name string, ms_played long")
    # Small bitmaps, so that names of one group need several.
    monkeypatch.setattr(totals, "BITMAP_BITS", 16)
    monkeypatch.setattr(totals, "GROUP_NAMES", 40)
    found = totals_of_all_combinations(names_per_combination(plays, ["place", "kind"], "name"), ["place", "kind"], "name").collect()
    expected = {}
    for by in ([], ["place"], ["kind"], ["place", "kind"]):
        for place, kind, name, ms in rows:
            key = (place if "place" in by else None, kind if "kind" in by else None, tuple(by))
            seen = expected.setdefault(key, [0, 0, set()])
            seen[0] += 1
            seen[1] += ms
            seen[2] |= {name} - {None}
    assert {(r.place, r.kind, tuple(r.grouped_by)): (r.plays, r.ms_played, r.names) for r in found} == {
        k: (n, ms, len(names)) for k, (n, ms, names) in expected.items()
    }
    assert len(found) == len(expected)
    assert totals_of_all_combinations(names_per_combination(plays.limit(0), ["place"], "name"), ["place"], "name").count() == 0
