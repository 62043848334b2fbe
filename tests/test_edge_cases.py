"""Odd inputs: empty histories, inferred schemas, unreadable times, empty names."""

from __future__ import annotations

import json
import os

from playlog.operators import reports as r
from playlog.operators.cleaning import curate
from playlog.schema import EXPORT_SCHEMA
from playlog.sources.landing import read_history


def test_empty_export(spark, scratch):
    folder = os.path.join(scratch, "empty_export")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w") as f:
        f.write("[]")
    plays = curate(read_history(spark, folder, schema=EXPORT_SCHEMA))
    assert r.total_plays(plays).collect()[0][0] == 0
    assert r.total_hours(plays).collect()[0][0] is None
    assert r.top_artists_by_plays(plays).count() == 0


def test_inferred_schema_with_all_null_flag(spark, scratch):
    folder = os.path.join(scratch, "inferred")
    os.makedirs(folder)
    # Made-up export records whose skipped flag is always null, so inference types it as text.
    records = [
        {"ts": "2024-01-01T00:00:00Z", "master_metadata_album_artist_name": "A",
         "master_metadata_album_album_name": "B", "master_metadata_track_name": "C", "ms_played": 1,
         "platform": "android", "reason_end": "x", "reason_start": "y", "shuffle": True, "skipped": None},
    ]
    with open(os.path.join(folder, "a.json"), "w") as f:
        json.dump(records, f)
    raw = read_history(spark, folder, schema=None)
    assert dict(raw.dtypes)["skipped"] == "string"
    plays = curate(raw)
    assert plays.first().skipped is False and dict(plays.dtypes)["skipped"] == "boolean"


def test_unreadable_ts_and_empty_names_are_kept(spark):
    # Made-up raw rows with unreadable times and empty names.
    rows = [
        ("junk", "", "album", "track"),
        ("2022-02-30T10:00:00Z", "artist", "", "track"),
        ("2024-01-01T00:00:00+05:30", "artist", "album", ""),
        (None, "artist", "album", "track"),
    ]
    raw = spark.createDataFrame(
        [(ts, a, al, t, None, None, None, None, None, None) for ts, a, al, t in rows],
        "ts string, master_metadata_album_artist_name string, master_metadata_album_album_name string, "
        "master_metadata_track_name string, ms_played bigint, platform string, reason_end string, "
        "reason_start string, shuffle boolean, skipped boolean",
    )
    plays = curate(raw).collect()
    assert len(plays) == 4
    assert all(p.date is None and p.hour is None and p.year is None and p.day is None for p in plays)
    assert {p.artist_name for p in plays} == {"", "artist"}
