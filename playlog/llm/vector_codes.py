"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learned in whole numbers, so that every run gives the same ones.
The nearest entry is found by Orchard's search: from the entry held so far, its
neighbours are tried in order of their distance from it; a nearer one takes its
place and brings its own list; entries tried before are skipped; and the search ends
where the list passes twice the present distance, as nothing beyond can be nearer.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from playlog.llm.storage import stored


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest entry, ties to the lower number, and the squared distance; all points search in step."""
    apart = ((entries[:, None] - entries) ** 2).sum(-1)
    neighbours = np.argsort(apart, axis=1, kind="stable")
    n, k = len(points), len(entries)
    held, place = np.zeros(n, np.int64), np.zeros(n, np.int64)
    distance = ((points - entries[0]) ** 2).sum(1)
    tried = np.zeros((n, k), bool)
    tried[:, 0] = True
    searching = np.arange(n)
    while len(searching):
        entry = neighbours[held[searching], place[searching]]
        # Distances are squared: four times instead of twice.
        within = apart[held[searching], entry] <= 4 * distance[searching]
        searching, entry = searching[within], entry[within]
        place[searching] += 1
        fresh = ~tried[searching, entry]
        rows, entry = searching[fresh], entry[fresh]
        tried[rows, entry] = True
        found = ((points[rows] - entries[entry]) ** 2).sum(1)
        nearer = (found < distance[rows]) | ((found == distance[rows]) & (entry < held[rows]))
        rows = rows[nearer]
        held[rows], distance[rows], place[rows] = entry[nearer], found[nearer], 0
        searching = searching[place[searching] < k]
    return held, distance


def _parts(vectors: pa.Array, codebooks: np.ndarray) -> np.ndarray:
    """Arrow lists as a matrix per part: part, row, position."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(-1, codebooks.shape[0], codebooks.shape[2]).transpose(1, 0, 2)


def _moved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the rounded down means of the parts nearest to them; entries near to none stay."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for part, points in enumerate(_parts(batch.column(0), codebooks)):
                entry, _ = nearest_entries(points, codebooks[part])
                counts[part] += np.bincount(entry, minlength=codebooks.shape[1])
                for e in range(codebooks.shape[1]):
                    sums[part, e] += points[entry == e].sum(0)
        part, entry = np.nonzero(counts)
        rows = {"part": part, "entry": entry, "n": counts[part, entry], "sums": list(sums[part, entry])}
        yield pa.RecordBatch.from_pandas(pd.DataFrame(rows), schema=layout)

    layout = pa.schema([("part", pa.int64()), ("entry", pa.int64()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))])
    sent = vectors.select("vector").mapInArrow(add_up, "part long, entry long, n long, sums array<long>")
    totals = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(codebooks.shape[2])]
    moved = codebooks.copy()
    for part, entry, n, *sums in sent.groupBy("part", "entry").agg(F.sum("n"), *totals).collect():
        moved[part, entry] = [s // n for s in sums]
    return moved


def compress_vectors(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, keep: Sequence[str] = ()
) -> tuple[DataFrame, np.ndarray]:
    """``id``, the columns named in ``keep``, ``code`` and ``error`` for every row, and the codebooks.

    ``vectors`` has ``id`` and ``vector``, an array of whole numbers; rows whose
    vector is NULL are left out, and other columns are ignored. All vectors need
    one length, a multiple of ``parts``, else a ValueError is raised; squared
    distances and the sums over all rows must fit 64 bits. ``code`` holds one entry
    number per part, ``error`` the squared distance to the entries.

    Codebooks (part, entry, position) start as the parts of the vectors with the
    smallest ids, NULL ids last, so fewer vectors than ``entries`` give smaller
    codebooks. In each round every task sends one sum per entry. Without vectors
    the codebooks are empty, and so is the result.
    """
    keep = [c for c in keep if c not in ("id", "vector", "code", "error")]
    vectors = stored(vectors.where(F.col("vector").isNotNull()).select("id", "vector", *keep), "vectors")
    shortest, longest = vectors.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if shortest is None:
        return vectors.select("id", *keep, F.array().cast("array<int>").alias("code"), F.lit(0).cast("long").alias("error")), np.empty((parts, 0, 0), np.int64)
    if shortest != longest or longest % parts or not longest:
        raise ValueError(f"vectors have {shortest} to {longest} components; all need the same number, a multiple of {parts}")
    first = vectors.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").collect()
    codebooks = np.array([r.vector for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = _moved(vectors, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest_entries(p, book) for p, book in zip(_parts(batch.column("vector"), codebooks), codebooks)]
            code = np.stack([entry for entry, _ in found], 1).astype(np.int32)
            ends = np.arange(len(code) + 1, dtype=np.int32) * parts
            columns = [batch.column(c) for c in ("id", *keep)]
            columns += [pa.ListArray.from_arrays(ends, code.ravel()), pa.array(sum(d for _, d in found))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", *keep, "code", "error"])

    schema = StructType([vectors.schema[c] for c in ("id", *keep)]).add("code", ArrayType(IntegerType())).add("error", LongType())
    return vectors.mapInArrow(encode, schema), codebooks
