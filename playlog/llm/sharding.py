"""Shards of even size through a fixed number of slots.

A record's key decides its slot for good. A small map says which shard holds
each slot; it is kept in versions, and rebalancing writes a new version in which
as few slots as possible have another shard. So records move only when their
slot does, whatever the number of shards.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.llm.storage import stored
from playlog.streaming.io import latest_snapshot, snapshot_versions

SLOTS = 4096
# A shard gives slots away once it is larger than the mean by this share.
SLACK = 0.005


def record_slot(key: Column, text: Column) -> Column:
    """The slot of a record by its key; records without a key are told apart by their text."""
    return F.pmod(F.xxhash64(key, F.when(key.isNull(), text)), F.lit(SLOTS)).cast("int")


def slot_sizes(records: DataFrame) -> DataFrame:
    """``slot, bytes, n`` for each of the slots: total ``size`` and number of the records in it, 0 where there are none."""
    found = records.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    every = records.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("slot"))
    return every.join(found, "slot", "left").na.fill(0, ["bytes", "n"])


def place_slots(sizes: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """``slot, bytes, n, shard``: the slots dealt over ``shards`` shards so that their bytes are near equal.

    Slots keep the shard that ``previous`` gives them as long as it exists and
    isn't too full; largest first, the others go to the shard that has least.
    All work here is over the fixed number of slots, not over records.
    """
    known = previous.select("slot", "shard") if previous is not None else sizes.select("slot", F.lit(None).cast("int").alias("shard"))
    mean = F.sum("bytes").over(Window.partitionBy()) / shards
    filled = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "slot"))
    whole = F.sum("bytes").over(Window.partitionBy("shard"))
    stays = (F.col("shard") < shards) & ((F.col("filled") <= F.col("mean")) | (F.col("whole") <= F.col("mean") * (1 + SLACK)))
    marked = sizes.join(known, "slot", "left").select("*", mean.alias("mean"), filled.alias("filled"), whole.alias("whole"))
    marked = marked.select("slot", "bytes", "n", F.when(stays, F.col("shard")).alias("shard"))

    entry = F.struct((-F.col("bytes")).alias("less"), "slot", "n", "shard")
    every = marked.agg(F.sort_array(F.collect_list(entry)).alias("slots"))
    loads = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda k: F.struct(
            F.aggregate("slots", F.lit(0).cast("long"), lambda total, s: total - F.when(s["shard"] == k, s["less"]).otherwise(0)).alias("load"),
            k.alias("shard"),
        ),
    )

    def place(state: Column, slot: Column) -> Column:
        least = F.array_min(state["loads"])["shard"]
        return F.struct(
            F.transform(
                state["loads"],
                lambda x: F.struct((x["load"] - F.when(x["shard"] == least, slot["less"]).otherwise(0)).alias("load"), x["shard"].alias("shard")),
            ).alias("loads"),
            F.concat(state["taken"], F.array(least)).alias("taken"),
        )

    moving = every.select("slots", loads.alias("loads"), F.filter("slots", lambda s: s["shard"].isNull()).alias("moving"))
    start = F.struct(F.col("loads").alias("loads"), F.array().cast("array<int>").alias("taken"))
    taken = F.aggregate("moving", start, place, lambda state: state["taken"])
    placed = F.transform(F.arrays_zip(F.col("moving").alias("s"), taken.alias("shard")), lambda x: x["s"].withField("shard", x["shard"]))
    stayed = F.filter("slots", lambda s: s["shard"].isNotNull())
    return moving.select(F.inline(F.concat(stayed, placed))).select("slot", (-F.col("less")).alias("bytes"), "n", "shard")


def rebalance(records: DataFrame, shards: int, store: str) -> DataFrame:
    """Write the next version of the slot map in folder ``store`` for the ``slot`` and ``size`` of ``records``, and return it.

    The newest complete version is edited; without one, all slots are dealt
    anew. Versions are never overwritten: of two writers at once, one fails.
    """
    spark = records.sparkSession
    version = max(snapshot_versions(spark, store), default=0) + 1
    folder = posixpath.join(store, f"v={version}")
    place_slots(slot_sizes(records), shards, latest_snapshot(spark, store)).coalesce(1).write.parquet(folder)
    return spark.read.parquet(folder)


def shard_documents(docs: DataFrame, shards: int, store: str) -> DataFrame:
    """``doc_id, size, text_crc32, slot, shard, place`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 1, a NULL text having none.
    ``place`` numbers the rows of each shard from 0 without gaps, slot by slot, in each by ``doc_id``.
    Rows that repeat a ``doc_id`` share its slot, so they stay together. Other columns are ignored.
    The slot map is kept in ``store``, see ``rebalance``. Texts are read once and never shuffled.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    records = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            record_slot(F.col("doc_id"), F.col("text")).alias("slot"),
        ),
        "sharded",
    )
    before = F.coalesce(F.sum("n").over(Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    slots = rebalance(records, shards, store).select("slot", "shard", before.alias("before"))
    turn = F.row_number().over(Window.partitionBy("slot").orderBy(F.asc_nulls_last("doc_id"), "text_crc32", "size"))
    # One row per slot, so the map is small whatever the records.
    return records.withColumn("turn", turn).join(F.broadcast(slots), "slot").select(
        "doc_id", "size", "text_crc32", "slot", "shard", (F.col("before") + F.col("turn") - 1).alias("place")
    )
