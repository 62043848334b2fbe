"""All reports from one saved plays table, and from stored sums that new loads add to."""

from __future__ import annotations

import os

from playlog.operators import reports
from playlog.operators.cleaning import curate
from playlog.plans.common import history, plays
from playlog.plans.refresh import REPORTS, refresh_all_reports, report_sums, reports_from_table, update_reports_from_new_loads
from playlog.schema import EXPORT_FILES, HISTORY_COLUMNS, HISTORY_SCHEMA, LANDED_EXPORTS, LISTEN_EVENTS
from playlog.sources import loads
from playlog.sources.tables import load_table, read_table, save_table
from tests.helpers import norm, rows, same_bag


def _as_measures(name, df):
    """A report's rows as measures, built in Python."""
    kinds = dict(df.dtypes)
    for row in df.collect():
        labels = [None if row[c] is None else str(row[c]) for c in df.columns if kinds[c] not in ("bigint", "double")]
        for c in df.columns:
            if kinds[c] in ("bigint", "double"):
                yield norm((name, labels, c, None if row[c] is None else float(row[c])))


def test_saved_table_gives_the_same_reports(spark, odd_dir):
    found = rows(refresh_all_reports(spark, odd_dir, "refreshed_odd"))
    fresh = plays(spark, odd_dir).cache()
    want = [m for report in REPORTS for m in _as_measures(report.__name__, report(fresh))]
    assert len(REPORTS) == 23
    assert same_bag(found, want)


def test_reports_do_not_each_read_the_saved_table(spark, small_dir):
    found = refresh_all_reports(spark, small_dir, "refreshed_once")
    assert not set(found.inputFiles()) & set(load_table(spark, "refreshed_once").inputFiles())


def test_missing_values_and_repeated_plays_in_the_saved_table(spark):
    # Plays made up for this test: (artist, track, ms_played, platform, ts).
    made = [
        ("a", "x", 5_000_000, "Windows 10", "2023-05-01T10:00:00Z"),
        ("a", "x", 5_000_000, "Windows 10", "2023-05-01T10:00:00Z"),
        ("a", "y", None, None, "2024-02-29T23:59:59Z"),
        ("b", "x", 7_200_000, "android", "no time"),
        ("", "", None, "other", None),
        (None, "x", 9_000_000, "android", "2023-05-01T10:00:00Z"),
    ]
    names = ["master_metadata_album_artist_name", "master_metadata_track_name", "ms_played", "platform", "ts"]
    given = [dict(zip(names, row), master_metadata_album_album_name="z") for row in made]
    for name, raw in (("made_plays", given), ("no_plays", [])):
        cleaned = curate(spark.createDataFrame([tuple(x.get(c) for c in HISTORY_SCHEMA.fieldNames()) for x in raw], HISTORY_SCHEMA))
        save_table(cleaned, name)
        want = [m for report in REPORTS for m in _as_measures(report.__name__, report(cleaned))]
        assert same_bag(rows(reports_from_table(spark, name)), want)


def test_reports_on_the_saved_table_parse_no_time_and_read_their_years(spark, small_dir):
    refresh_all_reports(spark, small_dir, "refreshed")
    saved = load_table(spark, "refreshed")
    for report in REPORTS:
        assert "regexp_extract" not in report(saved)._jdf.queryExecution().executedPlan().toString()
    text = reports.daily_hours_in_years(saved)._jdf.queryExecution().executedPlan().toString()
    filters = text[text.index("PartitionFilters"):].split("\n")[0]
    assert "year" in filters and "2023" in filters


def test_each_year_has_few_files(spark, small_dir):
    refresh_all_reports(spark, small_dir, "refreshed_files")
    saved = load_table(spark, "refreshed_files")
    assert len(saved.inputFiles()) == saved.select("year").distinct().count()


def _landed_in_parts(spark, data_dir, scratch, name):
    """A data folder whose landing folder holds half of the files, and a function that lands the rest."""
    folder = os.path.join(scratch, name)
    for table in (LISTEN_EVENTS, EXPORT_FILES):
        read_table(spark, data_dir, table).write.parquet(f"{folder}/{table}.parquet")
    landed = read_table(spark, data_dir, LANDED_EXPORTS)
    landed.where("file_id % 2 = 0").write.parquet(f"{folder}/{LANDED_EXPORTS}.parquet")
    return folder, lambda: landed.where("file_id % 2 = 1").write.mode("append").parquet(f"{folder}/{LANDED_EXPORTS}.parquet")


def _all_reports_anew(spark, folder, store):
    everything = history(spark, folder).select(*HISTORY_COLUMNS).unionByName(loads.committed_history(spark, store))
    cleaned = curate(everything).cache()
    found = [m for report in REPORTS for m in _as_measures(report.__name__, report(cleaned))]
    cleaned.unpersist()
    return found


def test_update_gives_the_reports_of_all_records(spark, small_dir, scratch):
    folder, land_rest = _landed_in_parts(spark, small_dir, scratch, "update_parts")
    store = os.path.join(scratch, "update_store")
    first = rows(update_reports_from_new_loads(spark, folder, store))
    assert same_bag(first, _all_reports_anew(spark, folder, store))
    land_rest()
    second = rows(update_reports_from_new_loads(spark, folder, store))
    assert same_bag(second, _all_reports_anew(spark, folder, store)) and not same_bag(first, second)
    assert same_bag(second, rows(update_reports_from_new_loads(spark, folder, store)))
    # Loaded in one go, the same files give the same reports.
    assert same_bag(second, rows(update_reports_from_new_loads(spark, small_dir)))


def test_update_reads_no_old_history(spark, small_dir, scratch):
    store = os.path.join(scratch, "update_reads")
    update_reports_from_new_loads(spark, small_dir, store)
    folder = os.path.join(scratch, "without_history")
    for table in (EXPORT_FILES, LANDED_EXPORTS):
        read_table(spark, small_dir, table).write.parquet(f"{folder}/{table}.parquet")
    found = update_reports_from_new_loads(spark, folder, store)
    assert all("/results/" in f or "/commits/" in f for f in found.inputFiles())


def test_stopped_update_counts_no_sums(spark, small_dir, scratch):
    whole = rows(update_reports_from_new_loads(spark, small_dir))
    store = os.path.join(scratch, "update_stopped")
    # Sums written by runs that stopped before their commit.
    for load_id in ("history", "stopped"):
        for name, sums in report_sums(history(spark, small_dir)).items():
            sums.write.parquet(loads.load_folder(store, f"results/{name}", load_id))
    assert same_bag(whole, rows(update_reports_from_new_loads(spark, small_dir, store)))
