"""Sketch-based estimates stay within their stated error of the exact answers."""

from __future__ import annotations

from collections import Counter


from playlog.operators import history, local_time, sketches
from playlog.functions.names import canonical_text
from playlog.functions.zones import region_zone_names, zone_table
from playlog.plans.common import plays, plays_with_account
from playlog.sources.tables import read_table


def test_distinct_estimates(spark, small_dir):
    p = plays(spark, small_dir)
    exact_artists = p.select("artist_name").distinct().count()
    exact_songs = p.select("artist_name", "track_name").distinct().count()
    assert abs(sketches.approx_distinct_artists(p).first()[0] - exact_artists) <= 0.05 * exact_artists
    assert abs(sketches.approx_distinct_songs(p).first()[0] - exact_songs) <= 0.05 * exact_songs


def test_top_artists_estimate(spark, data_root):
    # More distinct artists than the sketch tracks, so counts are really estimated.
    p = plays(spark, f"{data_root}/sf0.01")
    assert p.select("artist_name").distinct().count() > sketches.TOP_K_TRACKED
    exact = Counter(r.artist_name for r in p.select("artist_name").collect())
    n = sum(exact.values())
    e = n / 1000
    kth = sorted(exact.values(), reverse=True)[9]
    got = {r.artist_name: r.cnt for r in sketches.approx_top_artists(p).collect()}
    assert len(got) <= 10
    for artist, cnt in got.items():
        assert abs(cnt - exact[artist]) <= e
        assert exact[artist] >= kth - 2 * e
    for artist, c in exact.items():
        if c > kth + 2 * e:
            assert artist in got


def test_median_estimate(spark, small_dir):
    p = plays(spark, small_dir)
    values = {}
    for r in p.select("artist_name", "ms_played").collect():
        values.setdefault(r.artist_name, []).append(r.ms_played)
    for r in sketches.approx_median_play_length_by_artist(p).collect():
        xs = sorted(v for v in values[r.artist_name] if v is not None)
        n = len(xs)
        ranks = [i + 1 for i, v in enumerate(xs) if v == r.median_ms]
        assert ranks and min(abs(k - n / 2) for k in ranks) <= max(1, 0.01 * n)
        assert r.plays == len(values[r.artist_name])


def test_name_variants_match_python(spark, odd_dir):
    p = plays(spark, odd_dir)
    counts = Counter(r.artist_name for r in p.select("artist_name").collect())
    groups = {}
    for name, c in counts.items():
        groups.setdefault(canonical_text(name), []).append((name, c))
    want = {k: (sorted(n for n, _ in v), sum(c for _, c in v)) for k, v in groups.items() if len(v) >= 2}
    got = {r.canonical: (list(r.variants), r.plays) for r in history.artist_name_variants(p).collect()}
    assert got == want


def test_local_hours_match_python(spark, data_root):
    import datetime as dt
    import zoneinfo

    data_dir = f"{data_root}/sf0.1"
    p = plays_with_account(spark, data_dir)
    listeners = read_table(spark, data_dir, "listeners")
    got = {r.hour: (r.plays, r.min_played) for r in local_time.local_hour_minutes(p, listeners, zone_table(spark)).collect()}
    valid = set(region_zone_names())
    zones = {r.account_id: (r.time_zone if r.time_zone in valid else "UTC") for r in listeners.collect()}
    from playlog.functions.calendar import utc_wall_time

    acc = {}
    for r in p.select("account_id", utc_wall_time("ts").alias("w"), "ms_played").collect():
        if r.w is None:
            hour = None
        else:
            tz = zoneinfo.ZoneInfo(zones.get(r.account_id, "UTC"))
            hour = r.w.replace(tzinfo=dt.timezone.utc).astimezone(tz).hour
        n, ms = acc.get(hour, (0, None))
        acc[hour] = (n + 1, ms if r.ms_played is None else (ms or 0) + r.ms_played)
    assert set(got) == set(acc)
    for h, (n, ms) in acc.items():
        assert got[h][0] == n
        assert got[h][1] == (None if ms is None else round(ms / 1000 / 60))
