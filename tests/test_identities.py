"""Songs known by several names, and the components they form."""

from __future__ import annotations

from collections import Counter

import pytest

from playlog.operators.graph import connected_components
from playlog.operators.identities import song_identities
from playlog.operators.cleaning import curate
from playlog.plans.common import history


def components(edges):
    """Smallest node of each node's component, by following links until nothing changes."""
    low = {n: n for e in edges for n in e if e[0] != e[1]}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a != b and low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


@pytest.mark.parametrize("edges", [
    [],
    [(1, 1)],
    [(i, i + 1) for i in range(40)],
    [(0, i) for i in range(1, 30)] + [(50, 51), (51, 50), (60, 51)],
    [(i * 7 % 31, i * 11 % 31) for i in range(12)],
])
def test_components_match_brute_force(spark, edges):
    found = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == components(edges)


def brute_identities(rows):
    plays = Counter((a, t) for a, t, _ in rows)
    by_uri = {}
    links = []
    for a, t, uri in rows:
        if uri:
            links.append(((a, t), by_uri.setdefault(uri, (a, t))))
    low = {n: n for n in plays} | components(links)
    groups = {}
    for n in plays:
        groups.setdefault(low[n], []).append(n)
    main = {k: min(v, key=lambda n: (-plays[n], n)) for k, v in groups.items()}
    return sorted((*n, c, *main[low[n]]) for n, c in plays.items())


def test_identities_of_made_up_plays(spark):
    # Made-up plays: a chain of three names over two identifiers, a tie, and identifiers that link nothing.
    rows = [
        ("A", "x", "u1"), ("a", "x", "u1"), ("a", "x", "u2"), ("A ", "x", "u2"),
        ("B", "y", "u3"), ("b", "y", "u3"),
        ("C", "z", None), ("c", "z", None), ("D", "z", ""), ("d", "z", ""), ("", "", "u4"),
    ]
    df = spark.createDataFrame(rows, "artist_name string, track_name string, track_uri string")
    assert sorted(tuple(r) for r in song_identities(df).collect()) == brute_identities(rows)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_identities_of_real_plays(spark, request, folder):
    p = curate(history(spark, request.getfixturevalue(folder)), extra=["track_uri"])
    rows = [tuple(r) for r in p.select("artist_name", "track_name", "track_uri").collect()]
    assert sorted(tuple(r) for r in song_identities(p).collect()) == brute_identities(rows)
