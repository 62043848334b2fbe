from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from playlog.llm import jobs
from playlog.llm.sharding import SLOTS, place_slots, rebalance, shard_documents
from playlog.sources.tables import read_table
from playlog.streaming.io import snapshot_versions


def loads(slot_map):
    total = Counter()
    for r in slot_map.collect():
        total[r.shard] += r.bytes
    return total


def records(spark, n):
    return spark.range(n).select((F.col("id") % SLOTS).cast("int").alias("slot"), (F.col("id") * 7919 % 1000 + 1).alias("size"))


def test_documents_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {r.doc_id: (r.text or "").encode() for r in read_table(spark, folder, "documents").collect()}
    rows = jobs.sharded_documents(spark, folder).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}
    assert len(rows) == len(texts)
    places, size = defaultdict(list), Counter()
    for r in rows:
        places[r.shard].append(r.slot)
        size[r.shard] += r.size
    assert set(places) == set(range(16))
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(size.values()) - min(size.values()) <= max(r.size for r in rows)


def test_rebalancing_moves_few_slots(spark, scratch):
    store = f"{scratch}/slot-map"
    before = rebalance(records(spark, 20_000), 16, store)
    assert max(loads(before).values()) < 1.001 * min(loads(before).values())
    old = {r.slot: r.shard for r in before.collect()}
    # One more shard takes slots from the others, which exchange none.
    grown = rebalance(records(spark, 20_000), 17, store)
    moved = {r.slot: r.shard for r in grown.collect() if r.shard != old[r.slot]}
    load = loads(grown)
    assert max(load.values()) < 1.02 * min(load.values()) and len(load) == 17
    assert sum(r.bytes for r in grown.collect() if r.slot in moved) < 1.2 * load[16]
    # A shard that is given up leaves its slots to the rest.
    shrunk = rebalance(records(spark, 20_000), 15, store)
    assert max(loads(shrunk).values()) < 1.02 * min(loads(shrunk).values()) and len(loads(shrunk)) == 15
    # Without changes nothing moves.
    again = rebalance(records(spark, 20_000), 15, store)
    assert sorted(again.collect()) == sorted(shrunk.collect())
    assert snapshot_versions(spark, store) == [1, 2, 3, 4]


def test_odd_rows(spark, scratch, odd_docs, no_docs):
    rows = shard_documents(odd_docs, 3, f"{scratch}/odd-map").collect()
    assert sorted((r.doc_id or 0, r.size) for r in rows) == sorted((r.doc_id or 0, len((r.text or "").encode()) + 1) for r in odd_docs.collect())
    places = defaultdict(list)
    for r in rows:
        places[r.shard].append(r.place)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert shard_documents(no_docs, 3, f"{scratch}/empty-map").count() == 0


def test_no_python_in_plan(spark, scratch, odd_docs):
    placed = [place_slots(records(spark, 10).groupBy("slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")), 4)]
    placed.append(shard_documents(odd_docs, 3, f"{scratch}/plan-map"))
    for df in placed:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "Arrow" not in plan and "ExistingRDD" not in plan
