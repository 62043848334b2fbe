"""Files and tables: JSON reading, landing listings, table overwrite and partitioning."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from playlog.plans import tables
from playlog.plans.common import plays
from playlog.sources.landing import list_files, read_history, write_files
from playlog.sources.tables import load_table, save_table

# Made-up export records.
RECORDS = [
    {"ts": "2024-01-01T00:00:00Z", "ms_played": 1000, "master_metadata_album_artist_name": "A", "shuffle": True},
    {"ts": "2024-01-02T00:00:00Z", "ms_played": 2000, "unknown_field": 3},
]


def test_json_round_trip(spark, scratch):
    folder = os.path.join(scratch, "json_ok")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w") as f:
        json.dump(RECORDS, f, indent=2)
    got = read_history(spark, folder).orderBy("ts").collect()
    assert [r.ms_played for r in got] == [1000, 2000]
    assert got[0].master_metadata_album_artist_name == "A" and got[1].shuffle is None
    assert "unknown_field" not in read_history(spark, folder).columns


def test_truncated_file_is_an_error(spark, scratch):
    folder = os.path.join(scratch, "json_bad")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w") as f:
        f.write(json.dumps(RECORDS)[:-5])
    with pytest.raises(Exception):
        read_history(spark, folder).collect()


def test_json_lines_need_single_line_mode(spark, scratch):
    folder = os.path.join(scratch, "json_lines")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w") as f:
        f.write("\n".join(json.dumps(r) for r in RECORDS))
    assert read_history(spark, folder, multi_line=False).count() == 2


def test_write_and_list_files(spark, scratch):
    folder = os.path.join(scratch, "landing")
    df = spark.createDataFrame(
        [("u1/a.json", "[]"), ("u1/b.json", ""), ("u2/c.json", "[{\"ts\": \"é\"}]"), ("u2/d.txt", "x")],
        "path string, body string",
    )
    assert write_files(df, folder) == 4
    with open(os.path.join(folder, "u2/c.json"), encoding="utf-8") as f:
        assert f.read() == "[{\"ts\": \"é\"}]"
    got = {r.path: r.length for r in list_files(spark, folder, "*.json").collect()}
    assert got == {"u1/a.json": 2, "u2/c.json": len("[{\"ts\": \"é\"}]".encode())}


def test_overwrite_replaces_whole_table(spark, small_dir):
    name = tables.save_plays_twice(spark, small_dir, table="plays_overwrite_test")
    saved = load_table(spark, name)
    expected = plays(spark, small_dir)
    assert saved.columns == expected.columns
    assert saved.count() == expected.count()
    assert saved.exceptAll(expected).count() == 0 and expected.exceptAll(saved).count() == 0


def test_partitioned_table_prunes_years(spark, small_dir, scratch):
    p = plays(spark, small_dir)
    save_table(p, "plays_years_test", path=os.path.join(scratch, "plays_years_test"), partition_by="year")
    t = load_table(spark, "plays_years_test")
    assert t.columns[-1] == "year"
    assert t.count() == p.count()
    plan = t.where(F.col("year") == 2023)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan
    assert t.where(F.col("year") == 2023).count() == p.where(F.col("year") == 2023).count()
    assert os.path.isdir(os.path.join(scratch, "plays_years_test", "year=__HIVE_DEFAULT_PARTITION__")) == (
        p.where(F.col("year").isNull()).count() > 0
    )


def test_reports_on_year_partitions_read_only_their_years(spark, small_dir, scratch):
    from playlog.operators import reports

    p = plays(spark, small_dir)
    save_table(p, "plays_pruning_test", path=os.path.join(scratch, "plays_pruning_test"), partition_by="year")
    saved = load_table(spark, "plays_pruning_test")
    df = reports.daily_hours_in_years(saved)
    text = df._jdf.queryExecution().executedPlan().toString()
    import re

    assert re.search(r"PartitionFilters: \[year#\d+ IN \(2023,2024\)\]", text)
    assert sorted(df.collect()) == sorted(reports.daily_hours_in_years(p).collect())
