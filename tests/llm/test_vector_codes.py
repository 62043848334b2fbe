from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from playlog.llm import jobs
from playlog.llm.vector_codes import compress_vectors, nearest_entries
from playlog.sources.tables import read_table


def plain_codes(rows, parts, entries, rounds):
    """The same codes by comparing every part with every entry. ``rows`` are ids and vectors."""
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0]))
    width = len(rows[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for _, v in rows] for p in range(parts)]
    books = [part[:entries] for part in cut]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), n) for n, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            groups = defaultdict(list)
            for x in cut[p]:
                groups[nearest(x, books[p])[1]].append(x)
            books[p] = [[sum(c) // len(groups[n]) for c in zip(*groups[n])] if n in groups else e for n, e in enumerate(books[p])]
    found = [[nearest(cut[p][i], books[p]) for p in range(parts)] for i in range(len(rows))]
    return {r[0]: ([n for _, n in f], sum(d for d, _ in f)) for r, f in zip(rows, found)}, books


def test_search_equals_comparing_all():
    rng = np.random.default_rng(1)
    points, entries = rng.integers(-5, 6, (3000, 3)), rng.integers(-5, 6, (16, 3))
    entries[7] = entries[2]
    all_distances = ((points[:, None] - entries) ** 2).sum(-1)
    entry, distance = nearest_entries(points, entries)
    assert (entry == all_distances.argmin(1)).all() and (distance == all_distances.min(1)).all()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_embeddings_table(spark, request, folder):
    folder = request.getfixturevalue(folder)
    kept, labels, errors = [], {}, defaultdict(int)
    for r in read_table(spark, folder, "embeddings").collect():
        if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding):
            kept.append((r.vec_id, [math.floor(4096 * x) for x in r.embedding]))
            labels[r.vec_id] = r.label
    codes, books = plain_codes(kept, 8, 16, 6)
    for vec_id, _ in kept:
        errors[labels[vec_id]] += codes[vec_id][1]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    expected = [(i, "".join(f"{c:02x}" for c in codes[i][0]), codes[i][1], errors[labels[i]], digest) for i, _ in kept]
    assert sorted(map(tuple, jobs.embedding_codes(spark, folder).collect())) == sorted(expected)


def test_odd_vectors(spark):
    rows = [(3, [1, 2]), (3, [1, 2]), (None, [9, 9]), (1, None), (2, [-4, 5])]
    df = spark.createDataFrame([(*r, 7, "x") for r in rows], "id long, vector array<long>, code int, note string")
    codes, books = compress_vectors(df, parts=2, entries=4, rounds=2, keep=["code", "note"])
    assert codes.columns == ["id", "note", "code", "error"] and books.shape == (2, 4, 1)
    assert sorted(((r.id, r.error) for r in codes.collect()), key=repr) == [(2, 0), (3, 0), (3, 0), (None, 0)]
    empty, _ = compress_vectors(df.limit(0), keep=["note"])
    assert empty.collect() == [] and empty.columns == ["id", "note", "code", "error"]
    with pytest.raises(ValueError, match="2 to 3 components"):
        compress_vectors(spark.createDataFrame([(1, [1, 2]), (2, [1, 2, 3])], "id long, vector array<long>"), parts=2)
