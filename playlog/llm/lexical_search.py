"""Ranked search for texts by words, over trees of documents that share their most frequent words.

Of every document only the words that some query holds are kept, most frequent
first. Sorted by these lists, documents with the same first words lie side by
side: they share a path of a tree, as in an FP-tree. Each branch knows the most
occurrences of every word below it and the smallest length factor, so it bounds the
score of all its documents. A query goes down the most promising branches first
and leaves out those that cannot reach its results so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.llm.storage import stored

# UTF-8 bytes of query texts that are searched for at once; more go over the documents again.
QUERY_BYTES = 1 << 20
# Documents per tree, and how many of them a last branch holds at most.
TREE_DOCS = 8192
LEAF_DOCS = 64
# Documents without an id rank as if they had this one.
NO_ID = 2**63 - 1

# Words are runs of digits, letters and all characters beyond ASCII; A-Z count as a-z, everything else separates.
BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def word_counts(text: str | None) -> Counter[bytes]:
    """How often each word occurs in ``text``."""
    return Counter((text or "").encode().translate(BYTES).split())


def _share(tf: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """What ``tf`` occurrences add per unit of a word's weight; grows with ``tf``, falls with ``factor``."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * factor)


class Branch:
    """Rows with counts of words: documents in a last branch, else the branches below, each with its highest counts."""

    def __init__(self, words: list[np.ndarray], counts: list[np.ndarray], factors: np.ndarray, ids: np.ndarray, below: list[Branch] | None = None):
        self.words, column = np.unique(np.concatenate(words), return_inverse=True)
        self.counts = np.zeros((len(words), len(self.words)), np.int64)
        self.counts[np.repeat(np.arange(len(words)), [len(w) for w in words]), column] = np.concatenate(counts)
        self.factors, self.ids, self.below = factors, ids, below

    @classmethod
    def over(cls, below: list[Branch]) -> Branch:
        return cls(
            [b.words for b in below],
            [b.counts.max(0) for b in below],
            np.array([b.factors.min() for b in below]),
            np.array([b.ids.min() for b in below]),
            below,
        )

    def scores(self, words: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Each row's score for a query: that of a document, or the most any document of a branch can have."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        held = self.words[at] == words
        return _share(self.counts[:, at[held]], self.factors[:, None]) @ weights[held]


class Best:
    """The ``k`` best documents so far: highest score, then smallest id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.empty(0, np.int64), np.empty(0, np.int64)

    def accepts(self, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        if len(self.ids) < self.k:
            return scores > 0
        return (scores > self.scores[-1]) | ((scores == self.scores[-1]) & (ids < self.ids[-1]))

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        best = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[best], ids[best]


def grow_tree(ids: np.ndarray, factors: np.ndarray, words: list[np.ndarray], counts: list[np.ndarray]) -> Branch:
    """The tree of one block of documents; ``words`` are numbers in ascending order, small ones for frequent words."""
    paths = [tuple(w.tolist()) for w in words]
    order = sorted(range(len(ids)), key=paths.__getitem__)
    paths = [paths[i] for i in order]

    def runs(first: int, end: int, depth: int) -> list[tuple[int, int, int]]:
        """The part split where the word at ``depth`` changes; documents with equal lists are cut by number."""
        if paths[first] == paths[end - 1]:
            return [(i, min(end, i + LEAF_DOCS), depth) for i in range(first, end, LEAF_DOCS)]
        out = []
        for _, run in groupby(range(first, end), lambda i: paths[i][depth : depth + 1]):
            size = sum(1 for _ in run)
            out.append((first, first + size, depth + 1))
            first += size
        return out

    def grow(first: int, end: int, depth: int) -> Branch:
        if end - first <= LEAF_DOCS:
            rows = order[first:end]
            return Branch([words[i] for i in rows], [counts[i] for i in rows], factors[rows], ids[rows])
        # A path that more than half of the documents share stays in one branch, so the tree is never deep.
        parts = runs(first, end, depth)
        while (large := max(parts, key=lambda p: p[1] - p[0]))[1] - large[0] > max(LEAF_DOCS, (end - first) // 2):
            at = parts.index(large)
            parts[at : at + 1] = runs(*large)
        merged = parts[:1]
        for part in parts[1:]:
            if part[1] - merged[-1][0] <= LEAF_DOCS:
                merged[-1] = (merged[-1][0], part[1], 0)
            else:
                merged.append(part)
        return Branch.over([grow(*p) for p in merged])

    return grow(0, len(order), 0)


def search_tree(tree: Branch, words: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Add to ``best`` what the tree holds for one query, most promising branches first."""
    scores = tree.scores(words, weights)
    if tree.below is None:
        found = best.accepts(scores, tree.ids)
        if found.any():
            best.add(scores[found], tree.ids[found])
        return
    for i in np.argsort(-scores, kind="stable"):
        if best.accepts(scores[i : i + 1], tree.ids[i : i + 1])[0]:
            search_tree(tree.below[i], words, weights, best)


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple[int | None, Counter[bytes]]]]:
    """Ids and words of the distinct queries, in blocks of ``QUERY_BYTES``."""
    block, size = [], 0
    for item_id, text in queries.select("item_id", "text").distinct().toLocalIterator():
        block.append((item_id, word_counts(text)))
        size += len((text or "").encode())
        if size >= QUERY_BYTES:
            yield block
            block, size = [], 0
    yield block


def _restricted(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Every document with a word: ``doc_id``, its number of words ``n``, and those of ``numbers`` with their counts."""

    def restrict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = word_counts(text)
                kept = {numbers[w]: found[w] for w in found.keys() & numbers.keys()}
                rows.append((doc_id, found.total(), list(kept), list(kept.values())))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "words", "counts"])

    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return stored(texts.mapInPandas(restrict, "doc_id long, n long, words array<int>, counts array<int>").where("n > 0"), "restricted")


def _search_block(docs: DataFrame, items: list[tuple[int | None, Counter[bytes]]], k: int) -> DataFrame:
    names = sorted(set().union(*[words for _, words in items]))
    vectors = _restricted(docs, {w: i for i, w in enumerate(names)})
    n_docs, n_words = vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    # At most one row per word of the queries in this block.
    held = dict(vectors.select(F.explode("words").alias("word")).groupBy("word").count().collect())
    frequency = np.array([held.get(i, 0) for i in range(len(names))], np.int64)
    rank = np.empty(len(names), np.int64)
    rank[np.argsort(-frequency, kind="stable")] = np.arange(len(names))
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * f + 1))) for f in frequency.tolist()]
    number = {w: i for i, w in enumerate(names)}
    asked = []
    for item_id, words in items:
        ids = np.array([number[w] for w in words], np.int64)
        asked.append((item_id, rank[ids], np.array([weight[number[w]] * times for w, times in words.items()], np.int64)))

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = [], 0
        for batch in batches:
            for at in range(0, len(batch), TREE_DOCS):
                part = batch.iloc[at : at + TREE_DOCS]
                if size + len(part) > TREE_DOCS:
                    yield pd.concat(rows)
                    rows, size = [], 0
                rows.append(part)
                size += len(part)
        if rows:
            yield pd.concat(rows)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [Best(k) for _ in asked]
        for block in blocks(batches):
            factors = np.array([25 + 75 * n * n_docs // n_words for n in block["n"].tolist()], np.int64)
            words, counts = [], []
            for w, c in zip(block["words"], block["counts"]):
                w = rank[w]
                order = np.argsort(w)
                words.append(w[order])
                counts.append(np.asarray(c, np.int64)[order])
            tree = grow_tree(block["doc_id"].to_numpy(), factors, words, counts)
            for (_, query, weights), found in zip(asked, best):
                search_tree(tree, query, weights, found)
        for item, ((item_id, _, _), found) in enumerate(zip(asked, best)):
            yield pd.DataFrame({"item": item, "item_id": pd.array([item_id] * len(found.ids), "Int64"), "doc_id": found.ids, "score": found.scores})

    found = vectors.where(F.size("words") > 0).mapInPandas(search, "item int, item_id long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: for each query text the ``k`` documents that score highest.

    ``docs`` has ``doc_id, text`` and ``queries`` ``item_id, text``; other columns
    are ignored. A document's score sums, over the query's words with repeats,
    the word's weight (1000 times the logarithm of how rare it is among documents)
    times a share that grows with its occurrences and falls with the document's
    length, all in whole numbers. Only scores above 0 count. Ties go to the smaller
    ``doc_id``, documents without an id come last, and ranks start at 1. NULL and
    empty texts hold no words: such queries find nothing, such documents are not found
    or counted. Rows of ``queries`` that repeat are searched once.

    Documents are searched where they lie: a task returns ``k`` rows per query
    at most, whatever it read. Queries go in blocks of bounded size.
    """
    found = None
    for block in _query_blocks(queries):
        part = _search_block(docs, block, k)
        found = part if found is None else found.union(part)
    return found
