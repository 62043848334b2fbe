from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np

from playlog.llm import jobs
from playlog.llm.lexical_search import LEAF_DOCS, grow_tree, search_documents
from playlog.sources.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(UPPER))


def expected(docs, items, k):
    counted = [(doc_id, Counter(words(text))) for doc_id, text in docs]
    counted = [(doc_id, c) for doc_id, c in counted if c]
    n_docs, n_words = len(counted), sum(c.total() for _, c in counted)
    held = Counter(w for _, c in counted for w in c)
    out = []
    for item_id, text in set(items):
        scores = defaultdict(int)
        for w in words(text):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1)))
            for i, (_, c) in enumerate(counted):
                if w in c:
                    factor = 100 - 75 + 75 * c.total() * n_docs // n_words
                    scores[i] += weight * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * factor))
        found = sorted((-s, counted[i][0] is None, counted[i][0]) for i, s in scores.items() if s > 0)[:k]
        out += [(item_id, n + 1, doc_id, -s) for n, (s, _, doc_id) in enumerate(found)]
    return sorted(out, key=repr)


def result(found):
    return sorted(map(tuple, found.collect()), key=repr)


def test_benchmark_table(spark, small_dir):
    docs = [(r.doc_id, r.text) for r in read_table(spark, small_dir, "documents").collect()]
    items = [(r.item_id, r.text) for r in read_table(spark, small_dir, "benchmark").collect()]
    assert result(jobs.benchmark_matches(spark, small_dir)) == expected(docs, items, 10)


def test_odd_rows(spark, odd_docs, no_docs):
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    items = [(1, "The QUICK fox, the dog"), (1, "The QUICK fox, the dog"), (2, None), (3, ""), (4, "lorem 東京 12345 row"), (None, "naïve runs"), (5, "unseen")]
    queries = spark.createDataFrame([(*i, 1, 2) for i in items], "item_id long, text string, score int, doc_id int")
    assert result(search_documents(odd_docs, queries)) == expected(docs, items, 10)
    assert search_documents(no_docs, queries).count() == 0
    assert search_documents(odd_docs, queries.limit(0)).count() == 0


def test_ties_among_many_copies(spark):
    # Made-up words: a large group of equal texts, and others that share its first words.
    rng = np.random.default_rng(5)
    docs = [(i, "a b c d e") for i in range(400)]
    docs += [(i, " ".join(rng.choice(list("abcdefghijklmnop"), rng.integers(1, 12)))) for i in range(400, 1200)]
    items = [(0, "a e"), (1, "p o n"), (2, "c c c h")]
    found = search_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, text string"), 7
    )
    assert result(found) == expected(docs, items, 7)


def test_queries_in_several_blocks(spark, small_dir, monkeypatch):
    whole = result(jobs.benchmark_matches(spark, small_dir))
    monkeypatch.setattr("playlog.llm.lexical_search.QUERY_BYTES", 2000)
    assert result(jobs.benchmark_matches(spark, small_dir)) == whole


def test_branches_bound_their_documents():
    rng = np.random.default_rng(2)
    vectors = [np.unique(rng.integers(0, 40, rng.integers(1, 20))) for _ in range(1000)]
    counts = [rng.integers(1, 9, len(v)) for v in vectors]
    tree = grow_tree(np.arange(1000), rng.integers(25, 200, 1000), vectors, counts)
    query, weights = np.array([3, 17, 30]), np.array([5, 700, 40])

    def check(branch):
        scores = branch.scores(query, weights)
        if branch.below is None:
            assert len(branch.ids) <= LEAF_DOCS
            return scores.max(), len(scores)
        found = [check(b) for b in branch.below]
        assert all(bound >= score for bound, (score, _) in zip(scores, found))
        return scores.max(), sum(n for _, n in found)

    assert check(tree)[1] == 1000
