"""Streaming jobs: results equal the batch answers, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from playlog.operators import history, reports
from playlog.operators.cleaning import curate
from playlog.plans.common import history as raw_history
from playlog.streaming import jobs
from playlog.streaming.io import batch_writer, history_stream, latest_snapshot


def _split_history(spark, data_dir, folder, parts=3):
    """The raw history written as several files, so a stream sees it in several batches."""
    from pyspark.sql import functions as F

    raw = raw_history(spark, data_dir).withColumn("_part", F.col("file_id") % parts)
    for i in range(parts):
        raw.where(f"_part = {i}").drop("_part").write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(parts)]


def _copy(spark, src, dst):
    spark.read.parquet(src).write.parquet(dst)


def test_curate_stream_resumes_without_loss_or_repeats(spark, small_dir, scratch):
    base = os.path.join(scratch, "stream_curate")
    parts = _split_history(spark, small_dir, os.path.join(base, "parts"))
    src, out, ck = (os.path.join(base, x) for x in ("src", "out", "ck"))
    _copy(spark, parts[0], os.path.join(src, "a"))
    jobs.append_to_folder(jobs.curated(history_stream(spark, os.path.join(src, "*"))), out, ck)
    first = spark.read.parquet(out).count()
    _copy(spark, parts[1], os.path.join(src, "b"))
    _copy(spark, parts[2], os.path.join(src, "c"))
    jobs.append_to_folder(jobs.curated(history_stream(spark, os.path.join(src, "*"))), out, ck)
    jobs.append_to_folder(jobs.curated(history_stream(spark, os.path.join(src, "*"))), out, ck)
    got = spark.read.parquet(out)
    want = curate(raw_history(spark, small_dir), extra=["account_id"])
    assert 0 < first < got.count()
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_running_artist_counts_after_restart(spark, small_dir, scratch):
    base = os.path.join(scratch, "stream_artists")
    parts = _split_history(spark, small_dir, os.path.join(base, "parts"))
    src, out, ck = (os.path.join(base, x) for x in ("src", "out", "ck"))
    for i, part in enumerate(parts):
        _copy(spark, part, os.path.join(src, f"p{i}"))
        stream = jobs.artist_play_counts(jobs.curated(history_stream(spark, os.path.join(src, "*"))))
        jobs.upsert_to_snapshot(stream, ["artist_name"], out, ck)
    got = {r.artist_name: (r.cnt, r.ms_total) for r in latest_snapshot(spark, out).collect()}
    p = curate(raw_history(spark, small_dir))
    want = {
        r.artist_name: (r.cnt, r.ms)
        for r in p.groupBy("artist_name").agg(F.count(F.lit(1)).alias("cnt"), F.sum("ms_played").alias("ms")).collect()
    }
    assert got == want


def test_stream_dedupe_matches_batch_identities(spark, odd_dir, scratch):
    base = os.path.join(scratch, "stream_dedupe")
    parts = _split_history(spark, odd_dir, os.path.join(base, "parts"), parts=2)
    src, out, ck = (os.path.join(base, x) for x in ("src", "out", "ck"))
    for i, part in enumerate(parts):
        _copy(spark, part, os.path.join(src, f"p{i}"))
        jobs.keep_distinct_records(history_stream(spark, os.path.join(src, "*")), out, ck)
    # RocksDB keeps its state as archives of its own files.
    assert any(f.endswith(".zip") for _, _, files in os.walk(os.path.join(ck, "state")) for f in files)
    got = spark.read.parquet(out)
    batch = history.dedupe_repeated_plays(raw_history(spark, odd_dir))
    assert got.count() == batch.count()
    from playlog.schema import IDENTITY_COLUMNS

    assert got.select(*IDENTITY_COLUMNS).exceptAll(batch.select(*IDENTITY_COLUMNS)).count() == 0


def test_daily_totals_match_batch(spark, small_dir, scratch):
    base = os.path.join(scratch, "stream_daily")
    out, ck = os.path.join(base, "out"), os.path.join(base, "ck")
    stream = jobs.daily_totals(jobs.curated(history_stream(spark, small_dir, glob="listen_events.parquet")))
    jobs.upsert_to_snapshot(stream, ["date"], out, ck)
    got = {r.date: r.plays for r in latest_snapshot(spark, out).collect()}
    p = curate(raw_history(spark, small_dir))
    want = {r.date: r.tracks_played for r in p.groupBy("date").agg({"*": "count"}).toDF("date", "tracks_played").collect()
            if r.date is not None}
    assert got == want
    assert reports.total_plays(p).first()[0] >= sum(got.values())


def test_continuous_trigger_returns_running_query(spark, small_dir, scratch):
    base = os.path.join(scratch, "stream_continuous")
    out, ck = os.path.join(base, "out"), os.path.join(base, "ck")
    stream = jobs.curated(history_stream(spark, small_dir, glob="listen_events.parquet"))
    query = jobs.append_to_folder(stream, out, ck, every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.parquet(out).count() == curate(raw_history(spark, small_dir)).count()


def test_hours_and_sessions_keep_late_plays(spark, small_dir, scratch):
    """After several batches in delivery order both equal the batch answers, and a rerun changes nothing."""
    from playlog.operators import sequences

    base = os.path.join(scratch, "stream_late")
    for i, part in enumerate(_split_history(spark, small_dir, os.path.join(base, "parts"))):
        _copy(spark, part, os.path.join(base, "listen_events.parquet", f"p{i}"))
        files = history_stream(spark, os.path.join(base, "listen_events.parquet", "*"))
        jobs.upsert_to_snapshot(jobs.hourly_totals(files), ["hour_start"], os.path.join(base, "hours"), os.path.join(base, "ck1"))
        jobs.keep_sessions_current(files, os.path.join(base, "sessions"), os.path.join(base, "ck2"))
    raw = raw_history(spark, small_dir)
    want = {tuple(r) for r in sequences.listening_sessions(raw).collect()}
    assert {tuple(r) for r in latest_snapshot(spark, os.path.join(base, "sessions", "sessions")).collect()} == want
    hours = latest_snapshot(spark, os.path.join(base, "hours"))
    assert hours.agg(F.sum("plays")).first()[0] == sequences.timed_plays(raw).count()


def test_jobs_resume_on_a_table_of_part_files(spark, small_dir, scratch):
    from playlog.plans import streams

    base = os.path.join(scratch, "stream_resume")
    raw = raw_history(spark, small_dir)
    folder = os.path.join(base, "listen_events.parquet")
    raw.where("file_id % 2 = 0").write.parquet(folder)
    for job in (streams.stream_artist_play_counts, streams.stream_hourly_minutes_watermark):
        job(spark, base, os.path.join(base, job.__name__)).count()
    raw.where("file_id % 2 != 0").write.mode("append").parquet(folder)
    for job, column in ((streams.stream_artist_play_counts, "cnt"), (streams.stream_hourly_minutes_watermark, "plays")):
        got = job(spark, base, os.path.join(base, job.__name__)).agg(F.sum(column)).first()[0]
        want = job(spark, small_dir).agg(F.sum(column)).first()[0]
        assert got == want


def test_half_written_snapshot_is_ignored(spark, scratch):
    folder = os.path.join(scratch, "half_written")
    spark.range(3).write.parquet(os.path.join(folder, "v=1"))
    os.makedirs(os.path.join(folder, "v=2"))
    assert latest_snapshot(spark, folder).count() == 3


def test_landed_files_with_spaces_and_late_catalog_rows_load(spark, scratch):
    """File bodies are made up for the test."""
    folder, out = os.path.join(scratch, "late_catalog"), os.path.join(scratch, "late_catalog_out")
    catalog = []

    def land(name):
        os.makedirs(os.path.join(folder, "landing", "u1"), exist_ok=True)
        with open(os.path.join(folder, "landing", "u1", name), "w") as f:
            f.write('[{"ts": "2024-01-01T00:00:00Z", "ms_played": 5}]')

    def rows():
        return spark.createDataFrame(catalog, "path string, account_id long, file_id long")

    def run():
        jobs.ingest_landing_stream(spark, folder, rows, out, os.path.join(out, "ck"))
        return {r.file_id for r in spark.read.parquet(os.path.join(out, "records")).collect()}

    land("a (1).json")
    land("b+c.json")
    catalog.append(("landing/u1/a (1).json", 1, 1))
    assert run() == {1}
    catalog.append(("landing/u1/b+c.json", 1, 2))
    catalog.append(("landing/u1/d.json", 1, 3))
    land("d.json")
    assert run() == {1, 2, 3}


def test_snapshot_keeps_two_versions_within_a_run(spark, small_dir, scratch):
    from playlog.streaming.io import snapshot_versions

    base = os.path.join(scratch, "stream_versions")
    parts = _split_history(spark, small_dir, os.path.join(base, "parts"))
    src, out, ck = (os.path.join(base, x) for x in ("src", "out", "ck"))
    for i, part in enumerate(parts):
        _copy(spark, part, os.path.join(src, f"p{i}"))
    stream = jobs.artist_play_counts(
        jobs.curated(history_stream(spark, os.path.join(src, "*"), max_files_per_trigger=1))
    )
    jobs.upsert_to_snapshot(stream, ["artist_name"], out, ck)
    versions = snapshot_versions(spark, out)
    assert len(versions) == 2 and versions[-1] >= 2
    total = latest_snapshot(spark, out).agg(F.sum("cnt")).first()[0]
    assert total == curate(raw_history(spark, small_dir)).count()


def test_sessions_read_only_partitions_of_touched_accounts(spark, scratch):
    folder = os.path.join(scratch, "session_parts")
    rows = [(a, f"2023-05-01T10:{a % 60:02d}:00Z", 1000) for a in range(200)]
    for batch_id, part in enumerate((rows, rows[:2])):
        batch = spark.createDataFrame(part, "account_id long, ts string, ms_played long").withColumn("part", jobs.account_part())
        batch_writer(folder, partition_by=["part"])(batch, batch_id)
    found = jobs.plays_of_touched_accounts(spark, folder, 1)
    assert sorted(r.account_id for r in found.collect()) == [0, 0, 1, 1]
    plan = found._jdf.queryExecution().executedPlan().toString()
    read = [line for line in plan.splitlines() if "FileScan" in line and "ts#" in line]
    assert read and all("part#" in line[line.index("PartitionFilters") :] for line in read)
