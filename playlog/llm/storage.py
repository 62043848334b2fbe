"""Intermediate results kept as files that every executor sees."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.sources.tables import hadoop_path, work_dir

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` under the session's checkpoint folder and read it back.

    The shuffle files behind it go as soon as it is written, so they don't add
    to those of later steps; a lost executor costs nothing that was stored.
    """
    return _written(df, work_dir(df.sparkSession, purpose), partition_by)


@contextmanager
def stored_meanwhile(df: DataFrame, purpose: str, partition_by: str | None = None) -> Iterator[DataFrame]:
    """Like ``stored``, for one step: the files written here are removed after it."""
    folder = work_dir(df.sparkSession, purpose)
    try:
        yield _written(df, folder, partition_by)
    finally:
        files, path = hadoop_path(df.sparkSession, folder)
        files.delete(path, True)


def _written(df: DataFrame, folder: str, partition_by: str | None) -> DataFrame:
    conf = df.sparkSession.conf
    before = conf.get(CLEAN_UP, None)
    conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(folder, partitionBy=partition_by)
    finally:
        conf.unset(CLEAN_UP) if before is None else conf.set(CLEAN_UP, before)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text_buckets(*texts: DataFrame, bucket_bytes: int = 16 << 20) -> int:
    """Into how many buckets to divide what is made from the column ``text``, so that each fits one task at any size.

    That is one per ``bucket_bytes`` of the largest of the inputs, and at least the session's number of shuffle partitions.
    """
    sizes = [t.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0 for t in texts]
    return max(int(texts[0].sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-max(sizes) // bucket_bytes))
