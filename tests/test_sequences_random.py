"""Randomized plays around hour and day boundaries: bucketed sessions and transitions equal brute force."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from playlog.operators import sequences
from tests.test_sequences import brute_sessions, brute_transitions

BASE = dt.datetime(2024, 3, 30, 22, 0, 0)

# Generated, made-up plays of three accounts over six hours.
plays_strategy = st.lists(
    st.tuples(
        st.integers(1, 3),                       # account
        st.integers(0, 6 * 3600),                # seconds after BASE, crossing hours and a day
        st.sampled_from(["A", "B", "C"]),        # artist
        st.sampled_from(["t1", "t2"]),           # track
        st.one_of(st.none(), st.integers(0, 500_000)),
    ),
    min_size=1,
    max_size=40,
)


def _rows(raw):
    return [
        (acc, (BASE + dt.timedelta(seconds=s)).strftime("%Y-%m-%dT%H:%M:%SZ"), artist, track, ms)
        for acc, s, artist, track, ms in raw
    ]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw=plays_strategy)
def test_random_sessions_and_transitions(spark, raw):
    rows = _rows(raw)
    df = spark.createDataFrame(
        rows, "account_id bigint, ts string, artist_name string, track_name string, ms_played bigint"
    )
    got = sorted(tuple(r) for r in sequences.listening_sessions(df).collect())
    assert got == brute_sessions(rows)
    edges = {(r.src, r.dst): r.weight for r in sequences.artist_transitions(df).collect()}
    assert edges == dict(brute_transitions(rows))
