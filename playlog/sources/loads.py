"""A raw history kept as loads, each committed by one marker file.

A load writes its records to ``<store>/history/load_id=<id>``, its ledger rows
to ``<store>/ledger/load_id=<id>``, results derived from it to
``<store>/results/<name>/load_id=<id>`` and last a single file to
``<store>/commits/load_id=<id>``. Readers see only loads with that file, so it
is the commit: a run stopped before it leaves nothing visible, and the next
run finds the same files still new and loads them again under a fresh id.
Files in the committed ledger are never loaded twice.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from playlog.schema import HISTORY_SCHEMA

LEDGER_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("account_id", LongType()),
        StructField("path", StringType()),
        StructField("length_bytes", LongType()),
        StructField("modification_time", TimestampNTZType()),
        StructField("loaded_at", TimestampNTZType()),
        StructField("records", LongType()),
        StructField("load_id", StringType()),
    ]
)


def _read_or_empty(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e) and "UNABLE_TO_INFER_SCHEMA" not in str(e):
            raise
        return spark.createDataFrame([], schema)


def committed_ledger(spark: SparkSession, store: str) -> DataFrame:
    """Ledger rows of every committed load."""
    rows = _read_or_empty(spark, posixpath.join(store, "ledger"), LEDGER_SCHEMA)
    return rows.join(committed_loads(spark, store), "load_id", "left_semi").select(*LEDGER_SCHEMA.fieldNames())


def committed_loads(spark: SparkSession, store: str) -> DataFrame:
    """The ``load_id`` of every committed load."""
    schema = StructType([StructField("committed_at", TimestampNTZType()), StructField("load_id", StringType())])
    return _read_or_empty(spark, posixpath.join(store, "commits"), schema).select("load_id").distinct()


def committed_history(spark: SparkSession, store: str) -> DataFrame:
    """History rows of committed loads, in raw history column order."""
    schema = StructType(HISTORY_SCHEMA.fields + [StructField("load_id", StringType())])
    rows = _read_or_empty(spark, posixpath.join(store, "history"), schema)
    return rows.join(committed_loads(spark, store), "load_id", "left_semi").select(*HISTORY_SCHEMA.fieldNames())


def new_load_id() -> str:
    return uuid.uuid4().hex


def write_load(
    records: DataFrame, ledger_rows: DataFrame, store: str, load_id: str, results: Mapping[str, DataFrame] | None = None
) -> None:
    """Write a load's records, ledger rows and any further ``results`` by name, then commit all by one file."""
    records.select(*HISTORY_SCHEMA.fieldNames()).write.mode("overwrite").parquet(load_folder(store, "history", load_id))
    ledger_rows.select(*[f.name for f in LEDGER_SCHEMA.fields if f.name != "load_id"]).write.mode(
        "overwrite"
    ).parquet(load_folder(store, "ledger", load_id))
    write_results(records.sparkSession, results or {}, store, load_id)


def write_results(spark: SparkSession, results: Mapping[str, DataFrame], store: str, load_id: str) -> None:
    """Write the ``results`` of a load and commit it."""
    for name, rows in results.items():
        rows.write.mode("overwrite").parquet(load_folder(store, f"results/{name}", load_id))
    marker = spark.range(1).select(_utc_now().alias("committed_at"))
    marker.coalesce(1).write.mode("overwrite").parquet(load_folder(store, "commits", load_id))


def load_folder(store: str, part: str, load_id: str) -> str:
    """Where a load keeps its ``history``, its ``ledger`` or a result."""
    return posixpath.join(store, part, f"load_id={load_id}")


def committed_results(spark: SparkSession, store: str, name: str, schema: StructType) -> DataFrame:
    """The rows of one result over all committed loads."""
    rows = _read_or_empty(spark, posixpath.join(store, "results", name), StructType([*schema.fields, StructField("load_id", StringType())]))
    return rows.join(committed_loads(spark, store), "load_id", "left_semi").select(*schema.fieldNames())


def _utc_now() -> Column:
    """The present time in UTC, without a zone."""
    return F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()).cast("timestamp_ntz")


def ledger_rows(files: DataFrame) -> DataFrame:
    """Ledger entries for checked landed files that carry ``body`` length and ``records``."""
    return files.select(
        "file_id", "account_id", "path",
        F.col("length_bytes").cast("bigint").alias("length_bytes"),
        F.col("modification_time").cast("timestamp_ntz").alias("modification_time"),
        _utc_now().alias("loaded_at"),
        F.col("records").cast("bigint").alias("records"),
    )
