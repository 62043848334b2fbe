"""Sessions, transitions and PageRank against straightforward Python versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest

from playlog.operators import graph, sequences
from playlog.plans.common import plays_with_account


def _made_up_plays(spark):
    # Made-up plays: ties, a gap of exactly 30 minutes, hour and day boundaries, NULL and bad ts.
    rows = [
        (1, "2024-01-01T10:00:00Z", "A", "t1", 100),
        (1, "2024-01-01T10:00:00Z", "B", "t2", 100),
        (1, "2024-01-01T10:30:00Z", "B", "t3", None),
        (1, "2024-01-01T11:00:01Z", "A", "t1", 5),
        (1, "2024-01-01T11:20:00Z", "C", "t1", 5),
        (1, "2024-01-01T23:59:00Z", "C", "t2", 7),
        (1, "2024-01-02T00:10:00Z", "A", "t9", 7),
        (1, None, "A", "t1", 1),
        (1, "garbage", "B", "t1", 1),
        (2, "2024-01-01 10:00:00", "B", "t1", 1),
        (2, "2024-01-01T10:45:00.500Z", "A", "t1", 2),
        (2, "2024-01-01T11:14:59+00:00", "A", "t2", None),
    ]
    schema = "account_id bigint, ts string, artist_name string, track_name string, ms_played bigint"
    return spark.createDataFrame(rows, schema)


def _parse(ts):
    import re

    m = re.match(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|\+00:00)?$", ts or "")
    if not m:
        return None
    try:
        return dt.datetime.fromisoformat(f"{m.group(1)} {m.group(2)}")
    except ValueError:
        return None


def brute_sessions(rows, gap=dt.timedelta(minutes=30)):
    by_acc = defaultdict(list)
    for acc, ts, _, _, ms in rows:
        t = _parse(ts)
        if t is not None:
            by_acc[acc].append((t, ms))
    out = []
    for acc, plays in by_acc.items():
        plays.sort(key=lambda x: x[0])
        cur = None
        for t, ms in plays:
            if cur is None or t - cur["end"] > gap:
                if cur:
                    out.append(cur)
                cur = {"acc": acc, "start": t, "end": t, "n": 0, "ms": None}
            cur["end"], cur["n"] = t, cur["n"] + 1
            if ms is not None:
                cur["ms"] = (cur["ms"] or 0) + ms
        out.append(cur)
    return sorted((s["acc"], s["start"], s["end"], s["n"], s["ms"]) for s in out)


def test_sessions_match_brute_force(spark):
    df = _made_up_plays(spark)
    got = sorted(tuple(r) for r in sequences.listening_sessions(df).collect())
    assert got == brute_sessions([tuple(r) for r in df.collect()])


def test_sessions_on_real_rows(spark, small_dir):
    p = plays_with_account(spark, small_dir).select("account_id", "ts", "artist_name", "track_name", "ms_played")
    got = sorted(tuple(r) for r in sequences.listening_sessions(p).collect())
    assert got == brute_sessions([tuple(r) for r in p.collect()])


def brute_elapsed(rows):
    """Per account, the sum of lengths and the number of milliseconds in the union of intervals."""
    by_acc = defaultdict(list)
    for acc, ts, _, _, ms in rows:
        t = _parse(ts)
        if t is not None and ms is not None and ms > 0:
            end = (t - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)
            by_acc[acc].append((end - ms, end))
    out = []
    for acc, spans in by_acc.items():
        total, reached = 0, None
        for a, b in sorted(spans):
            a = a if reached is None else max(a, reached)
            total += max(0, b - a)
            reached = b if reached is None else max(b, reached)
        out.append((acc, sum(b - a for a, b in spans), total))
    return sorted(out, key=repr)


def test_elapsed_time_matches_brute_force(spark, small_dir):
    # Made-up plays: repeats, one play over several hours around short ones, no account.
    rows = [
        (1, "2024-01-01T10:00:00.1239Z", "A", "t", 60_000), (1, "2024-01-01T10:00:00.1239Z", "A", "t", 60_000),
        (1, "2024-01-01T15:00:00Z", "A", "t", 5 * 3_600_000), (1, "2024-01-01T12:30:00Z", "B", "t", 1000),
        (1, "2024-01-01T15:00:01Z", "B", "t", 3000), (2, "1969-12-31T23:59:59.9995Z", "B", "t", 10),
        (None, "2024-01-01T10:00:00Z", "B", "t", 7), (3, "2024-01-01T10:00:00Z", "B", "t", 0), (3, None, "B", "t", 5),
    ]
    made = spark.createDataFrame(rows, _made_up_plays(spark).schema)
    real = plays_with_account(spark, small_dir).select(*made.columns)
    for df in (made, real):
        assert sorted((tuple(r) for r in sequences.elapsed_time(df).collect()), key=repr) == brute_elapsed([tuple(r) for r in df.collect()])


def brute_transitions(rows):
    by_acc = defaultdict(list)
    for acc, ts, artist, track, _ in rows:
        t = _parse(ts)
        if t is not None:
            by_acc[acc].append((t, artist, track))
    edges = Counter()
    for plays in by_acc.values():
        plays.sort()
        for (_, a, _), (_, b, _) in zip(plays, plays[1:]):
            if a != b:
                edges[(a, b)] += 1
    return edges


def test_transitions_match_brute_force(spark, small_dir):
    for df in (_made_up_plays(spark),
               plays_with_account(spark, small_dir).select("account_id", "ts", "artist_name", "track_name", "ms_played")):
        got = {(r.src, r.dst): r.weight for r in sequences.artist_transitions(df).collect()}
        assert got == dict(brute_transitions([tuple(r) for r in df.collect()]))


def numpy_pagerank(edges, d=0.85):
    nodes = sorted({a for a, _ in edges} | {b for _, b in edges})
    ix = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (a, b), w in edges.items():
        m[ix[b], ix[a]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = (1 - d) / n + d * (m @ r + r[dangling].sum() / n)
        if np.abs(new - r).sum() < 1e-14:
            break
        r = new
    return dict(zip(nodes, new))


@pytest.mark.parametrize("edges", [
    {("a", "b"): 2, ("b", "c"): 1, ("c", "a"): 1, ("a", "d"): 1},
    {("a", "b"): 1, ("b", "a"): 1},
    {("x", "y"): 3},
])
def test_pagerank_matches_numpy(spark, edges):
    df = spark.createDataFrame([(a, b, w) for (a, b), w in edges.items()], "src string, dst string, weight long")
    got = {r.node: r.score for r in graph.pagerank(df, tol=1e-12).collect()}
    want = numpy_pagerank(edges)
    assert got.keys() == want.keys()
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-9)
