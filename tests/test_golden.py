"""Ten hand-written plays with known answers; row order is checked too."""

from __future__ import annotations

import datetime as dt

import pytest

from playlog.operators import reports as r
from playlog.operators.cleaning import curate
from playlog.schema import HISTORY_SCHEMA, PLAYS_COLUMNS

# Made-up plays: ts, artist, album, track, ms_played, platform, reason_start, reason_end, shuffle, skipped.
GOLDEN = [
    ("2019-03-03T00:05:00Z", "Ash", "A1", "Intro", 180000, "Android OS 9", "click", "done", False, None),
    ("2022-12-31T23:59:59Z", "Ash", "A2", "Intro", 3600000, "Windows 10", "done", "done", True, False),
    ("2023-01-01T00:00:00Z", "Birch", "B1", "Intro", 306000, "android on WINDOWS", "next", "stop", False, True),
    ("2024-02-29T12:00:00Z", "Ash", "A1", "Outro", 1800000, "android", "click", "done", True, False),
    ("2024-02-29T12:00:00Z", "Ash", "A1", "Outro", 1800000, "android", "click", "done", True, False),
    ("2024-02-29T13:30:00Z", "X - Y", "C1", "Z", 0, "iOS 17", "click", "next", False, True),
    ("2024-12-31T20:00:00Z", "X", "C2", "Y - Z", 90000, None, "next", None, None, None),
    ("2025-01-01T00:00:00Z", "ash", "A1", "Intro", None, "android", "click", "stop", False, False),
    ("2024-06-01T08:00:00Z", None, None, None, 999000, "android", "click", "done", False, None),
    ("2024-06-02T09:00:00Z", "Cedar", None, "Solo", 120000, "Windows 11", "click", "done", False, False),
]


def _raw_row(g):
    ts, artist, album, track, ms, platform, rs, re_, shuffle, skipped = g
    values = {
        "ts": ts, "account_id": 1, "file_id": 1, "platform": platform, "ms_played": ms,
        "master_metadata_track_name": track, "master_metadata_album_artist_name": artist,
        "master_metadata_album_album_name": album, "reason_start": rs, "reason_end": re_,
        "shuffle": shuffle, "skipped": skipped,
    }
    return tuple(values.get(f.name) for f in HISTORY_SCHEMA.fields)


@pytest.fixture(scope="module")
def plays(spark):
    raw = spark.createDataFrame([_raw_row(g) for g in GOLDEN], HISTORY_SCHEMA)
    return curate(raw).cache()


def ordered(df):
    return [list(x) for x in df.collect()]


def test_schema(plays):
    assert plays.columns == PLAYS_COLUMNS
    assert [t for _, t in plays.dtypes] == [
        "string", "string", "string", "bigint", "string", "string", "string", "boolean", "boolean", "string",
        "date", "int", "string", "string", "int", "int", "int",
    ]


def test_cleaning_values(plays):
    first = plays.where("ts = '2019-03-03T00:05:00Z'").first()
    assert first.platform == "Android" and first.skipped is False
    assert (first.date, first.year, first.month, first.day) == (dt.date(2019, 3, 3), 2019, "March", "Sunday")
    assert (first.month_num, first.day_num, first.hour) == (3, 1, 0)
    both = plays.where("artist_name = 'Birch'").first()
    assert both.platform == "Windows"


def test_totals(plays):
    assert ordered(r.total_plays(plays)) == [[8]]
    assert ordered(r.distinct_songs(plays)) == [[6]]
    assert ordered(r.distinct_artists(plays)) == [[5]]
    assert ordered(r.total_hours(plays)) == [[2.0]]
    assert ordered(r.unique_song_counts(plays)) == [["Total Records", 8], ["Unique Songs", 6]]


def test_rankings(plays):
    assert ordered(r.top_artists_by_plays(plays)) == [["Ash", 4], ["Birch", 1], ["X", 1], ["X - Y", 1], ["ash", 1]]
    assert ordered(r.top_songs_by_plays(plays)) == [
        ["Ash - Intro", 2], ["Ash - Outro", 2], ["Birch - Intro", 1], ["X - Y - Z", 1], ["X - Y - Z", 1],
        ["ash - Intro", 1],
    ]
    assert ordered(r.top_artists_by_time(plays)) == [["Ash", 2.1], ["Birch", 0.1], ["X", 0.0], ["X - Y", 0.0], ["ash", None]]


def test_calendar(plays):
    assert ordered(r.plays_by_year(plays)) == [[2019, 1], [2022, 1], [2023, 1], [2024, 4], [2025, 1]]
    assert ordered(r.hours_by_year(plays)) == [[2019, 0.0], [2022, 1.0], [2023, 0.0], [2024, 1.0], [2025, None]]
    assert ordered(r.peak_day_by_plays(plays)) == [["29-February-2024", 3]]
    assert ordered(r.peak_day_by_time(plays)) == [["31-December-2022", "Saturday", 1.0]]
    assert ordered(r.daily_hours_in_years(plays)) == [
        [dt.date(2023, 1, 1), 0.08], [dt.date(2024, 2, 29), 1.0], [dt.date(2024, 12, 31), 0.03]
    ]
    assert ordered(r.plays_by_weekday(plays)) == [
        ["Sunday", 2], ["Tuesday", 1], ["Wednesday", 1], ["Thursday", 3], ["Saturday", 1]
    ]
    assert ordered(r.plays_by_month(plays)) == [["January", 2], ["February", 3], ["March", 1], ["December", 2]]
    assert ordered(r.plays_by_platform(plays)) == [["Android", 4], [None, 2], ["Windows", 2]]
    assert ordered(r.minutes_by_hour(plays)) == [[0, 8.0], [12, 60.0], [13, 0.0], [20, 2.0], [23, 60.0]]


def test_half_way_rounding(spark):
    from pyspark.sql import functions as F

    from playlog.functions.durations import hours_of

    got = spark.range(1).select(hours_of(F.lit(306000), 2).alias("h")).first().h
    assert got == 0.08


def test_session_zone_does_not_change_results(spark, plays):
    before = ordered(r.minutes_by_weekday_hour(plays))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert ordered(r.minutes_by_weekday_hour(plays.unpersist())) == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_counts_add_up(plays):
    total = r.total_plays(plays).first()[0]
    for report in (r.plays_by_year, r.plays_by_weekday, r.plays_by_month, r.plays_by_platform):
        assert sum(x[-1] for x in report(plays).collect()) == total
