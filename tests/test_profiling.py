"""Profiles and single cleaning steps against plain Python."""

from __future__ import annotations

import datetime as dt

import pytest

from playlog.operators import cleaning, profiling, sketches
from playlog.plans.common import history, plays_with_account


def test_column_profile_counts_values(spark, odd_dir):
    raw = history(spark, odd_dir)
    rows = raw.collect()
    want = [(i, c, kind, sum(r[c] is not None for r in rows)) for i, (c, kind) in enumerate(raw.dtypes, 1)]
    assert sorted(tuple(r) for r in profiling.column_profile(raw).collect()) == want


def test_preview_returns_whole_rows_of_the_table(spark, small_dir):
    raw = history(spark, small_dir)
    found = profiling.preview(raw, 10)
    assert found.columns == raw.columns
    assert len(found.collect()) == 10
    assert found.exceptAll(raw).count() == 0


def test_artists_per_account_estimate(spark, small_dir):
    p = plays_with_account(spark, small_dir)
    exact = {r[0]: r[1] for r in p.select("account_id", "artist_name").distinct().groupBy("account_id").count().collect()}
    found = {r[0]: r[1] for r in sketches.approx_distinct_artists_per_account(p).collect()}
    assert found.keys() == exact.keys()
    for account, n in exact.items():
        assert abs(found[account] - n) <= (0.05 * n if n >= 20 else 1)


def _one(spark, step, schema, row):
    return tuple(step(spark.createDataFrame([row], schema)).first())


def test_single_steps(spark):
    names = "master_metadata_track_name string, other int"
    assert cleaning.rename_columns(spark.createDataFrame([("t", 1)], names)).columns == ["track_name", "other"]
    for text, label in [("Windows 10 (x64)", "Windows"), ("ANDROID OS", "Android"), ("ios", None), (None, None)]:
        assert _one(spark, cleaning.normalize_platform, "platform string", (text,)) == (label,)
    for flag, filled in [(None, False), (True, True), (False, False)]:
        assert _one(spark, cleaning.fill_flag, "skipped boolean", (flag,)) == (filled,)
    named = spark.createDataFrame([("a", "b", ""), ("a", None, "c")], "album_name string, artist_name string, track_name string")
    assert [tuple(r) for r in cleaning.drop_incomplete(named).collect()] == [("a", "b", "")]
    assert _one(spark, cleaning.cast_columns, "year string, month_num string, hour string", ("2024", "x", "7")) == (2024, None, 7)


@pytest.mark.parametrize("tz,date,month,hour", [
    ("UTC", dt.date(2023, 12, 31), 12, 20),
    ("Australia/Adelaide", dt.date(2024, 1, 1), 1, 6),
    ("America/New_York", dt.date(2023, 12, 31), 12, 15),
])
def test_calendar_steps_agree_in_any_zone(spark, tz, date, month, hour):
    df = spark.createDataFrame([("2023-12-31T20:15:00Z",), ("bad",)], "ts string")
    df = cleaning.add_hour(cleaning.add_month_num(cleaning.add_date(df, tz), tz), tz)
    df = cleaning.add_day_num(cleaning.add_calendar_labels(df))
    first, bad = df.collect()
    assert (first.date, first.year, first.month, first.month_num, first.hour) == (date, date.year, f"{date:%B}", month, hour)
    assert (first.day, first.day_num) == (f"{date:%A}", date.isoweekday() % 7 + 1)
    assert tuple(bad)[1:] == (None,) * 7
