from __future__ import annotations

import random
import re

from playlog.llm import jobs
from playlog.llm.jaccard_join import connected, similar_classes
from playlog.sources.tables import read_table


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """Smallest id of every document's class, by comparing all pairs."""
    sets = [(i, shingles(t)) for i, t in rows]
    parent = {i: i for i, _ in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and min(len(a), len(b)) >= 0.8 * max(len(a), len(b)) and len(a & b) >= 0.8 * len(a | b):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    return {i: root(i) for i in parent}


def recall(got, want):
    linked = [i for i, c in want.items() if c != i]
    return sum(got[i] == want[i] for i in linked) / len(linked)


def test_documents_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    want = expected([(r.doc_id, r.text) for r in read_table(spark, folder, "documents").collect()])
    got = {r.doc_id: r.class_id for r in jobs.similar_documents(spark, folder).collect()}
    assert recall(got, want) >= 0.99
    assert all(got[i] == i for i, c in want.items() if c == i and i not in set(want.values()) - {i})


def test_large_group_and_chains(spark):
    rng = random.Random(4)
    original = [f"w{rng.randrange(5000)}" for _ in range(200)]
    texts = [" ".join(original)]
    for _ in range(150):  # near copies of one text, each with its own change
        words = list(original)
        words[rng.randrange(200)] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    texts += [" ".join(f"v{rng.randrange(5000)}" for _ in range(200)) for _ in range(50)]
    rows = list(enumerate(texts))
    got = {r.doc_id: r for r in similar_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].class_id for i in range(201)] == [0] * 151 + list(range(151, 201))
    assert [got[i].n_links for i in range(201)] == [150] * 151 + [0] * 50


def test_links_between_blocks(spark, monkeypatch):
    rng = random.Random(5)
    original = [f"w{rng.randrange(5000)}" for _ in range(200)]
    texts = []
    for _ in range(120):  # near copies of several lengths, some too far apart to be linked
        words = original[: rng.randrange(120, 201)]
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    sets = [shingles(t) for t in texts]
    want = [sum(a is not b and len(a & b) >= 0.8 * len(a | b) for b in sets) for a in sets]
    monkeypatch.setattr("playlog.llm.jaccard_join.BLOCK_SETS", 8)
    monkeypatch.setattr("playlog.llm.jaccard_join.TASK_BLOCKS", 2)
    got = similar_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: r.n_links for r in got}
    assert sum(found.values()) >= 0.999 * sum(want)
    assert all(found[i] <= n for i, n in enumerate(want))


def test_connected_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101)], "a long, b long")
    assert {r.id: r.class_id for r in connected(links).collect()} == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100}


def test_odd_rows(odd_docs, no_docs):
    got = sorted((str(r.doc_id), r.class_id, r.n_equal) for r in similar_classes(odd_docs).collect())
    assert got == [
        ("1", 1, 2), ("2", 1, 2), ("3", 3, 1), ("4", 4, 1), ("5", 5, 1), ("6", 6, 2), ("6", 6, 2), ("7", 7, 1), ("8", 8, 1), ("None", None, 1),
    ]
    assert similar_classes(no_docs).count() == 0
