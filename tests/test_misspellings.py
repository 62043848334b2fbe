"""Misspelt names, against comparing all names with each other."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from playlog.functions.names import canonical_text
from playlog.operators.misspellings import misspelt_names
from playlog.plans.analyses import misspelt_artist_names
from playlog.sources.tables import read_table


def near(a, b):
    if a == b or min(len(a), len(b)) < 5 or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        places = [i for i in range(len(a)) if a[i] != b[i]]
        return len(places) == 1 or (len(places) == 2 and places[1] == places[0] + 1 and a[places[0]] == b[places[1]] and a[places[1]] == b[places[0]])
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain(plays):
    out = []
    for name, n in plays.items():
        found = [(-m, other) for other, m in plays.items() if m >= 10 * n and near(name, other)]
        if found:
            out.append((name, n, min(found)[1], -min(found)[0]))
    return sorted(out)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_renamed_events(spark, request, folder):
    folder = request.getfixturevalue(folder)
    names = [f"master_metadata_{c}_name" for c in ("album_artist", "album_album", "track")]
    rows = read_table(spark, folder, "renamed_events").select(*names).collect()
    plays = Counter(canonical_text(r[0]) for r in rows if None not in tuple(r))
    expected = plain(plays)
    assert expected and sorted(map(tuple, misspelt_artist_names(spark, folder).collect())) == expected


def test_every_kind_of_slip(spark):
    rng = random.Random(1)
    # Few letters, so that names have many near ones; ties and names that are too short among them.
    plays = {"".join(rng.choice("aabé\U0001f600") for _ in range(rng.randrange(4, 8))): rng.choice([1, 2, 10, 20, 300]) for _ in range(600)}
    df = spark.createDataFrame(list(plays.items()), "name string, plays long")
    assert sorted(map(tuple, misspelt_names(df).collect())) == plain(plays)
    assert misspelt_names(df.limit(0)).count() == 0
