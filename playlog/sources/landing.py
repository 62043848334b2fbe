"""Export files in a landing folder: listing, reading, and writing bodies as files."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlog.schema import EXPORT_SCHEMA
from playlog.sources.tables import hadoop_path, session_settings

# Files are written in pieces of this size, a few at a time.
PIECE_BYTES = 4 << 20
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * PIECE_BYTES)}


def plain_path(folder: str) -> str:
    """A folder as it appears inside listed paths: scheme and authority removed."""
    if "://" in folder:
        folder = "/" + folder.split("://", 1)[1].split("/", 1)[-1]
    elif folder.startswith("file:"):
        folder = folder[len("file:"):]
    return posixpath.normpath(folder)


def list_files(spark: SparkSession, folder: str, glob: str = "*.json") -> DataFrame:
    """Files under ``folder`` (recursively) whose name matches ``glob`` and that are not empty.

    Returns ``(path, length, modification_time)`` with ``path`` relative to
    ``folder``. File contents are never read.
    """
    base = plain_path(folder) + "/"
    listed = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "length", "modificationTime")
    )
    rel = F.expr(f"substr(path, locate('{base}', path) + {len(base)})")
    return listed.where(F.col("length") > 0).select(
        rel.alias("path"), "length", F.col("modificationTime").alias("modification_time")
    )


def read_history(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | None = EXPORT_SCHEMA,
    multi_line: bool = True,
    mode: str = "FAILFAST",
    recursive: bool = False,
    glob: str = "*.json",
) -> DataFrame:
    """Read export files, one row per array element, with the declared schema.

    ``FAILFAST`` turns a malformed file into an error instead of a silent NULL
    row. JSON Lines files need ``multi_line=False``. ``schema=None`` infers
    types from the data, which costs an extra pass and may guess wrong.
    ``recursive`` reads files in sub-folders too. A folder of many files is
    read in parallel; one multi-line file is always read by one task.
    """
    reader = spark.read.option("multiLine", multi_line).option("mode", mode).option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(list(paths) if not isinstance(paths, str) else paths)


def file_pieces(df: DataFrame, path_col: str = "path", body_col: str = "body") -> DataFrame:
    """``(path, piece, bytes)``: each row's text in UTF-8, cut into pieces that follow one another from 0."""
    body = F.coalesce(F.col(body_col), F.lit("")).cast("binary")
    numbers = F.sequence(F.lit(0), F.floor(F.octet_length(body) / PIECE_BYTES).cast("int"))
    pieces = F.transform(numbers, lambda i: F.substr(body, i * PIECE_BYTES + 1, F.lit(PIECE_BYTES)))
    return df.select(F.col(path_col).alias("path"), F.posexplode(pieces).alias("piece", "bytes"))


def write_files(df: DataFrame, folder: str, path_col: str = "path", body_col: str = "body") -> int:
    """Write each row's text as one UTF-8 file at ``folder/<path>``, byte for byte.

    The writes run inside the tasks that hold the rows, through Arrow's file
    system layer, so the folder may be any shared file system Arrow reaches.
    Tasks hold a few pieces of text at a time, however many and large the files are.
    Returns the number of files written.
    """
    # Tasks write through Arrow, which wants a full URI and knows S3 by its plain name.
    _, path = hadoop_path(df.sparkSession, folder)
    target = re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "file:///", path.toString().rstrip("/")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(target)
        written, out = 0, None
        for batch in batches:
            for rel, piece, content in zip(*batch.columns):
                if piece.as_py() == 0:
                    if out:
                        out.close()
                    dest = posixpath.join(root, rel.as_py().lstrip("/"))
                    filesystem.create_dir(posixpath.dirname(dest), recursive=True)
                    out = filesystem.open_output_stream(dest)
                    written += 1
                out.write(content.as_buffer())
        if out:
            out.close()
        yield pa.RecordBatch.from_pydict({"written": [written]})

    with session_settings(df.sparkSession, SMALL_BATCHES):
        counts = file_pieces(df, path_col, body_col).mapInArrow(write, "written long")
        return int(counts.agg(F.sum("written")).first()[0] or 0)
