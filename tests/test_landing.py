"""Landing folders: quarantined copies, streaming pickup across restarts, rule-break tables."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import functions as F
from playlog.operators import profiling as pr
from playlog.plans.common import history
from playlog.sources import landing
from playlog.sources.landing import write_files
from playlog.streaming.jobs import ingest_landing_stream

# Made-up export bodies: two loadable, two broken.
BODIES = {
    "u1/a.json": '[{"ts": "2024-01-01T00:00:00Z", "ms_played": 5}]',
    "u1/b.json": '[{"ts": "2024-01-02T00:00:00Z"}, {"ts": "2024-01-03T00:00:00Z"}]',
    "u2/c.json": '[{"ts": "2024-01-01T00:00:00Z", "ms_played": "5"}]',
    "u2/d.json": '{"ts": "x"}\n{"ts": "y"}',
}


def _landed(spark, names):
    rows = [(i, 10 + i, f"landing/{n}", BODIES[n]) for i, n in enumerate(sorted(BODIES)) if n in names]
    return spark.createDataFrame(rows, "file_id long, account_id long, path string, body string")


def test_landing_stream_loads_each_file_once(spark, scratch):
    folder, out = os.path.join(scratch, "watched"), os.path.join(scratch, "watched_out")
    catalog = _landed(spark, set(BODIES))
    write_files(_landed(spark, {"u1/a.json", "u2/c.json"}), folder)
    ingest_landing_stream(spark, folder, lambda: catalog, out, os.path.join(out, "_ck"), pattern="landing/*/*.json")
    write_files(_landed(spark, {"u1/b.json", "u2/d.json"}), folder)
    ingest_landing_stream(spark, folder, lambda: catalog, out, os.path.join(out, "_ck"), pattern="landing/*/*.json")
    ingest_landing_stream(spark, folder, lambda: catalog, out, os.path.join(out, "_ck"), pattern="landing/*/*.json")
    records = spark.read.parquet(os.path.join(out, "records"))
    assert sorted(r.ts for r in records.collect()) == [
        "2024-01-01T00:00:00Z", "2024-01-02T00:00:00Z", "2024-01-03T00:00:00Z"
    ]
    quarantined = {r.path: r.reason for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()}
    assert quarantined == {"landing/u2/c.json": "type_mismatch", "landing/u2/d.json": "not_array"}


def test_landing_stream_keeps_a_batch_once_and_texts_untouched(spark, scratch, monkeypatch):
    frame = type(spark.range(0))
    persist, kept = frame.persist, []
    monkeypatch.setattr(frame, "persist", lambda df, *level: persist(kept.append(df) or df, *level))
    folder, out = os.path.join(scratch, "kept_once"), os.path.join(scratch, "kept_once_out")
    write_files(_landed(spark, set(BODIES)), folder)
    known = {"u1/a.json", "u2/c.json"}

    def run():
        ingest_landing_stream(spark, folder, lambda: _landed(spark, known), out, os.path.join(out, "_ck"), pattern="landing/*/*.json")
        return {part: {r.path: r.body for r in spark.read.parquet(os.path.join(out, part)).collect()} for part in ("waiting/v=0", "quarantine")}

    found = run()
    assert len(kept) == 1
    assert found["waiting/v=0"] == {f"landing/{n}": BODIES[n] for n in ("u1/b.json", "u2/d.json")}
    assert found["quarantine"] == {"landing/u2/c.json": BODIES["u2/c.json"]}
    # Waiting files are checked once their ids are there, with the next batch.
    known |= set(BODIES)
    write_files(spark.createDataFrame([("landing/u3/e.json", "[]")], "path string, body string"), folder)
    assert run()["quarantine"] == {f"landing/{n}": BODIES[n] for n in ("u2/c.json", "u2/d.json")}
    assert spark.read.parquet(os.path.join(out, "records")).count() == 3


def test_files_are_written_in_small_pieces(spark, scratch, monkeypatch):
    monkeypatch.setattr(landing, "PIECE_BYTES", 5)
    # Made-up texts; letters of several bytes are cut, too.
    texts = {"a/1.json": "aä€" * 40, "a/2.json": "", "b/3.json": None, "b/4.json": "x" * 5, "b/5.json": "é" * 5}
    df = spark.createDataFrame(list(texts.items()), "path string, body string").coalesce(1)
    assert landing.file_pieces(df).selectExpr("max(octet_length(bytes))").first()[0] == 5
    folder = os.path.join(scratch, "pieces")
    assert write_files(df, folder) == len(texts)
    for name, text in texts.items():
        with open(os.path.join(folder, name), "rb") as f:
            assert f.read() == (text or "").encode("utf-8")


def test_tasks_get_few_pieces_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    big = spark.range(60, numPartitions=1).selectExpr("string(id) AS path", "repeat('x', 1 << 20) AS body")
    with landing.session_settings(spark, landing.SMALL_BATCHES):
        assert landing.file_pieces(big).mapInArrow(sizes, "size long").selectExpr("max(size)").first()[0] < 6 * landing.PIECE_BYTES


def test_rule_breaks_table_holds_flagged_rows(spark, small_dir):
    raw = history(spark, small_dir)
    flagged = pr.flag_rule_breaks(raw)
    counts = {r.rule: r.rows for r in pr.rule_counts(flagged).collect()}
    checks = pr.rule_checks(raw)
    for rule, check in checks.items():
        assert counts[rule] == raw.where(check).count()
    assert flagged.count() == raw.where(F.greatest(*[c.cast("int") for c in checks.values()]) == 1).count()
    assert set(counts) == {name for name, _ in pr.RULES}
