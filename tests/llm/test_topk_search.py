from __future__ import annotations

import math
import random

import numpy as np

from playlog.llm import jobs, topk_search
from playlog.llm.topk_search import top_k_inner_product
from playlog.sources.tables import read_table


def expected(rows, k, every):
    out = []
    for q, a in rows:
        if q % every == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q)[:k]
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    return sorted(out)


def test_embeddings_table(spark, small_dir):
    rows = [
        (r.vec_id, [math.floor(256 * x) for x in r.embedding])
        for r in read_table(spark, small_dir, "embeddings").collect()
        if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)
    ]
    assert sorted(map(tuple, jobs.nearest_embeddings(spark, small_dir).collect())) == expected(rows, 5, 50)


def test_ties_and_odd_vectors(spark):
    rng = random.Random(3)
    rows = [(i, [rng.randrange(-2, 3) for _ in range(4)]) for i in range(300)] + [(i, [2, 2, 2, 2]) for i in range(300, 360)]
    rows += [(360, [0, 0, 0, 0]), (361, [1])]
    odd = [(None, [1, 1, 1, 1]), (362, None)]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "id long, vector array<long>, score int").repartition(3)
    assert sorted(map(tuple, top_k_inner_product(df, df.where("id % 20 = 0"), 7).collect())) == expected(rows, 7, 20)
    assert top_k_inner_product(df.limit(0), df.limit(0), 7).count() == 0
    few = df.where("id < 3")
    assert top_k_inner_product(few, few, 7).count() == 6


def test_each_vector_is_scored_once_at_most(monkeypatch):
    products, scored = topk_search._products, []
    monkeypatch.setattr(topk_search, "_products", lambda q, v: scored.append(len(q) * len(v)) or products(q, v))
    rng = np.random.default_rng(5)
    vectors, ids = rng.integers(-99, 99, (500, 32)), np.arange(500)
    nothing = np.empty(0, np.int64), np.empty(0, np.int64)
    lists = topk_search.SortedLists(ids, vectors)
    found = lists.search(ids[:3], vectors[:3], 4, [nothing] * 3)
    assert sum(scored) <= 3 * 500
    rows = list(zip(ids.tolist(), vectors.tolist()))
    want = [x for x in expected(rows, 4, 1) if x[0] < 3]
    assert [(q, n + 1, i, s) for q, best in enumerate(found) for n, (i, s) in enumerate(zip(*map(np.ndarray.tolist, best)))] == want
    # Nothing here can beat what was found before, so nothing is read.
    scored.clear()
    high = np.arange(900, 904), np.full(4, 10**9)
    assert all(np.array_equal(best[0], high[0]) for best in lists.search(ids[:3], vectors[:3], 4, [high] * 3))
    assert not scored


def test_repeated_ids_and_numbers_beyond_exact_floats(spark):
    rng = random.Random(7)
    rows = [(i, [rng.randrange(-(2**29), 2**29) for _ in range(8)]) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, vector array<long>")
    assert sorted(map(tuple, top_k_inner_product(df, df, 3).collect())) == expected(rows, 3, 1)
    twice = top_k_inner_product(df.union(df), df.union(df), 4).collect()
    pairs = [(q, 2 * n - extra, i, s) for q, n, i, s in expected(rows, 2, 1) for extra in (1, 0)]
    assert sorted(map(tuple, twice)) == sorted(pairs)
