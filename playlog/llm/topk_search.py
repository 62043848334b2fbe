"""Exact top-k search by inner product with the threshold algorithm over sorted per-dimension lists."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors in one block; a task holds one block of vectors and one of queries.
BLOCK = 4096
FIRST_DEPTH = 16
# Queries searched together.
GROUP = 64


def _blocks(vectors: DataFrame, name: str) -> DataFrame:
    """Vectors packed into rows of at most ``BLOCK``: ids and one matrix of 64-bit integers."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.iloc[at : at + BLOCK]
                width = max(map(len, part["vector"]))
                matrix = np.zeros((len(part), width), np.int64)
                for row, v in zip(matrix, part["vector"]):
                    row[: len(v)] = v
                yield pd.DataFrame({f"{name}_ids": [part["id"].to_numpy(np.int64).tobytes()], name: [matrix.tobytes()]})

    return vectors.select("id", "vector").mapInPandas(pack, f"{name}_ids binary, {name} binary")


# Ids and scores of the best vectors found so far.
Best = tuple[np.ndarray, np.ndarray]


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, a row for each query.

    Floats hold whole numbers up to 2**53 exactly and are multiplied much faster, so larger ones alone stay integers.
    """
    largest = [max(int(x.max(initial=0)), -int(x.min(initial=0))) for x in (queries, vectors)]
    if queries.shape[1] * largest[0] * largest[1] < 2**53:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    return queries @ vectors.T


def _best_of(best: Best, ids: np.ndarray, scores: np.ndarray, k: int) -> Best:
    """The ``k`` highest scores among ``best`` and these; ties go to the smaller id."""
    ids, scores = np.concatenate([best[0], ids]), np.concatenate([best[1], scores])
    if len(scores) > k:
        high = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[high], scores[high]
    top = np.lexsort((ids, -scores))[:k]
    return ids[top], scores[top]


class SortedLists:
    """A block of vectors with each dimension's values in ascending order.

    All lists are read from both ends at once. ``depths`` says how far they are
    read when they reach a vector first, and the vectors stand in that order.
    """

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        n = len(ids)
        from_end = np.minimum(np.arange(n), np.arange(n)[::-1])
        depths = np.full(n, (n - 1) // 2)
        for column in matrix.T:
            order = np.argsort(column, kind="stable")
            depths[order] = np.minimum(depths[order], from_end)
        reached = np.argsort(depths, kind="stable")
        self.ids, self.matrix, self.depths = ids[reached], matrix[reached], depths[reached]
        self.values = np.sort(matrix, axis=0)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, best: list[Best]) -> list[Best]:
        """For each query, ids and scores of the ``k`` best vectors among these and its ``best``, without its own id.

        A query ends once its k-th score beats what all lists' next values could
        still add up to, as no unread vector can then enter its result. The
        others get the scores of all vectors that the lists reach next.
        """
        best, n = list(best), len(self.ids)
        going = np.arange(len(queries))
        read, depth, step = 0, 0, FIRST_DEPTH
        while read < n:
            bound = np.maximum(queries, 0) @ self.values[n - 1 - depth] + np.minimum(queries, 0) @ self.values[depth]
            going = np.array([i for i in going if len(best[i][1]) < k or best[i][1][-1] <= bound[i]], int)
            if not len(going):
                break
            depth, step = depth + step, 2 * step
            upto = int(np.searchsorted(self.depths, depth))
            ids = self.ids[read:upto]
            for i, scores in zip(going, _products(queries[going], self.matrix[read:upto])):
                fits = scores >= best[i][1][-1] if len(best[i][1]) == k else np.ones(len(ids), bool)
                if fits.any():
                    fits &= ids != query_ids[i]
                    best[i] = _best_of(best[i], ids[fits], scores[fits], k)
            read = upto
        return best


def top_k_inner_product(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, id, score``: for each query its ``k`` vectors with the highest integer inner product.

    Both inputs have ``id`` (long) and ``vector`` (array of long); rows where
    either is NULL take no part. A query never finds vectors with its own id,
    ties go to the smaller id, and ranks start at 1. Shorter vectors count as
    padded with zeros. Scores are exact within 64 bits. A query id that
    repeats is searched once, with its smallest vector.

    Vectors and queries meet block by block. A task goes on with the scores that it
    has found in earlier blocks, and returns at most ``k`` rows a query.
    """
    complete = F.col("id").isNotNull() & F.col("vector").isNotNull()
    asked = queries.where(complete).groupBy("id").agg(F.min("vector").alias("vector"))
    asked = _blocks(asked.coalesce(max(1, -(-asked.count() // BLOCK))), "query")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, Best] = {}
        nothing = np.empty(0, np.int64), np.empty(0, np.int64)
        held, lists = None, None
        for batch in batches:
            for ids, data, query_ids, query_data in batch[["data_ids", "data", "query_ids", "query"]].itertuples(index=False):
                query_ids = np.frombuffer(query_ids, np.int64)
                wanted = np.frombuffer(query_data, np.int64).reshape(len(query_ids), -1)
                if held != (ids, wanted.shape[1]):  # one block of vectors meets several of queries in a row
                    held, ids = (ids, wanted.shape[1]), np.frombuffer(ids, np.int64)
                    matrix = np.frombuffer(data, np.int64).reshape(len(ids), -1)
                    lists = SortedLists(ids, np.pad(matrix, ((0, 0), (0, max(0, wanted.shape[1] - matrix.shape[1])))))
                wanted = np.pad(wanted, ((0, 0), (0, lists.matrix.shape[1] - wanted.shape[1])))
                for at in range(0, len(query_ids), GROUP):
                    group = query_ids[at : at + GROUP]
                    before = [best.get(i, nothing) for i in group.tolist()]
                    best.update(zip(group.tolist(), lists.search(group, wanted[at : at + GROUP], k, before)))
        answered = list(best)
        for at in range(0, len(answered), BLOCK):
            some = answered[at : at + BLOCK]
            found, scores = (np.concatenate([best[i][part] for i in some]) for part in (0, 1))
            yield pd.DataFrame({"query_id": np.repeat(some, [len(best[i][0]) for i in some]), "id": found, "score": scores})

    # The stated queries, in blocks, against every block of vectors.
    pairs = _blocks(vectors.where(complete), "data").join(asked, F.lit(True))
    found = pairs.mapInPandas(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
