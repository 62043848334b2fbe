"""Streaming sources and sinks."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.schema import HISTORY_SCHEMA
from playlog.sources.tables import hadoop_path, session_settings

STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A join of streams keeps one store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def history_stream(
    spark: SparkSession, folder: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """New raw history Parquet files in ``folder`` as a stream of rows, with the declared schema."""
    reader = spark.readStream.schema(HISTORY_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def file_text_stream(spark: SparkSession, pattern: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each new file matching ``pattern`` as one row ``(file_path, body)``; each file is read once."""
    reader = spark.readStream.format("text").option("wholetext", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(pattern).select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("body"))


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started meanwhile keep their state in RocksDB on the executors' disks, not in their memory.

    For state that grows with the input. A query goes on with the store that its checkpoint began with.
    """
    with session_settings(spark, STATE_ON_DISK):
        yield


def run_available(query_builder, checkpoint: str, every: str | None = None):
    """Start a streaming query whose progress and state stay in ``checkpoint``.

    By default it processes everything available now, then stops, and returns
    None. With ``every`` (for example ``"1 minute"``) it keeps running with that
    trigger interval and the running query is returned.
    """
    builder = query_builder.option("checkpointLocation", checkpoint)
    if every:
        return builder.trigger(processingTime=every).start()
    builder.trigger(availableNow=True).start().awaitTermination()
    return None


def snapshot_versions(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids of the complete snapshot versions (folders ``v=<id>``) in ``folder``, ascending."""
    files, root = hadoop_path(spark, folder)
    done = files.globStatus(hadoop_path(spark, posixpath.join(folder, "v=*", "_SUCCESS"))[1]) if files.exists(root) else []
    names = [s.getPath().getParent().getName()[2:] for s in done]
    return sorted(int(n) for n in names if n.isdigit())


def upsert_snapshot(folder: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function merging each batch's updated rows into a keyed snapshot table.

    Each micro-batch writes a new version ``v=<batch id>``: the previous
    version without the batch's keys, plus the batch's rows. A batch replayed
    after a failure rebuilds its version from the same previous version, so
    the version before the newest is kept; older versions written by this
    sink in the same run are removed (versions from earlier runs stay).
    """
    made: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        previous = latest_snapshot(spark, folder, before=batch_id)
        rows = batch
        if previous is not None:
            kept = previous.alias("p").join(
                batch.select(*keys).alias("b"),
                [F.col(f"p.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys],
                "left_anti",
            )
            rows = kept.unionByName(batch)
        rows.write.mode("overwrite").parquet(posixpath.join(folder, f"v={batch_id}"))
        batch.unpersist()
        for old in sorted(v for v in made if v < batch_id)[:-1]:
            files, path = hadoop_path(spark, posixpath.join(folder, f"v={old}"))
            files.delete(path, True)
            made.remove(old)
        if batch_id not in made:
            made.append(batch_id)

    return write


def latest_snapshot(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame | None:
    """The newest snapshot version (older than ``before`` when given), or None if there is none."""
    versions = [v for v in snapshot_versions(spark, folder) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(posixpath.join(folder, f"v={versions[-1]}"))


def batch_writer(folder: str, partition_by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch to ``folder/batch=<id>``, idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(posixpath.join(folder, f"batch={batch_id}"), partitionBy=list(partition_by))

    return write
