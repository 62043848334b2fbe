"""Parquet tables of a data folder, saved catalog tables and the shared work folder."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job files: the session's ``spark.checkpoint.dir``.

    The folder is also registered with the SparkContext so ``DataFrame.checkpoint``
    uses it. Only when the setting is missing and Spark runs in local mode (one
    machine is the whole cluster) is a fresh temporary folder used instead;
    on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="playlog-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for files a job must keep, under the session's checkpoint folder.

    Every executor sees it and it survives lost executors.
    """
    return posixpath.join(checkpoint_root(spark).rstrip("/"), "playlog", f"{purpose}-{uuid.uuid4().hex[:12]}")


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """``settings`` hold for jobs started meanwhile; then the session's own are back."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def hadoop_path(spark: SparkSession, path: str):
    """``path`` and its file system, both resolved as Spark resolves them."""
    made = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = made.getFileSystem(spark._jsc.hadoopConfiguration())
    return files, files.makeQualified(made)


def save_table(
    df: DataFrame,
    name: str,
    format: str = "parquet",
    path: str | None = None,
    partition_by: str | list[str] | None = None,
) -> None:
    """Create or wholly replace the catalog table ``name`` with ``df``.

    With ``path`` the table is external and its files live there. With
    ``partition_by`` each value gets its own folder, so filters on it read only
    matching folders; partition columns read back last. Rows are gathered by
    these columns first and large values split again, so that each folder gets
    few, even files.
    """
    folders = [partition_by] if isinstance(partition_by, str) else partition_by or []
    if folders:
        df = df.hint("rebalance", *folders)
    writer = df.write.format(format).mode("overwrite").partitionBy(*folders)
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def load_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a saved table by name."""
    return spark.table(name)
