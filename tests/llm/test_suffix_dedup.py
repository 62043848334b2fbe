from __future__ import annotations

import random

from playlog.llm.suffix_dedup import merge_runs, without_repeated_passages
from playlog.sources.tables import read_table


def expected(rows):
    first = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, data in texts:
        for s in range(len(data) - 49) if i is not None else ():
            gram = data[s : s + 50]
            first[gram] = min(i, first.get(gram, i))
    out = []
    for i, data in texts:
        gone = bytearray(len(data))
        for s in range(len(data) - 49) if i is not None else ():
            if first[data[s : s + 50]] < i:
                gone[s : s + 50] = b"\1" * 50
        spans = sum(1 for a, b in zip(b"\0" + gone, gone) if b > a)
        out.append((i, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out, key=repr)


def found(docs):
    return sorted(((*r[:4], bytes(r.kept)) for r in without_repeated_passages(docs).collect()), key=repr)


def test_random_copies(spark):
    rng = random.Random(11)
    texts = []
    for i in range(400):
        text = "".join(rng.choice(["the ", "on", "er ", "é", "ß", "\0", "in. "]) for _ in range(rng.randrange(120)))
        for _ in range(rng.randrange(4)):
            if texts:
                source = rng.choice(texts)
                a = rng.randrange(len(source) + 1)
                at = rng.randrange(len(text) + 1)
                text = text[:at] + source[a : a + rng.randrange(30, 150)] + text[at:]
        texts.append(text)
    texts += ["ab" * 200, "ab" * 150, "b" * 49, "b" * 50, "b" * 300, texts[5], texts[5]]
    ids = rng.sample(range(10_000), len(texts))
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(5)
    assert found(docs) == expected(list(zip(ids, texts)))


def test_odd_rows(odd_docs, no_docs):
    rows = [(r.doc_id, r.text if r.doc_id != 7 else r.text[:3000]) for r in odd_docs.collect()]
    docs = odd_docs.selectExpr("doc_id", "IF(doc_id = 7, left(text, 3000), text) AS text", "1 AS start", "2 AS end")
    assert found(docs) == expected(rows)
    assert found(no_docs) == []


def test_documents_table(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    assert found(docs) == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_sections_and_shuffled_ranges(spark, small_dir, monkeypatch):
    """Texts longer than a block are sorted in sections, and many repeated ranges meet the texts in a shuffle."""
    monkeypatch.setattr("playlog.llm.suffix_dedup.BLOCK_BYTES", 700)
    monkeypatch.setattr("playlog.llm.suffix_dedup.BROADCAST_BYTES", 0)
    docs = read_table(spark, small_dir, "documents").where("doc_id % 3 = 0")
    assert found(docs) == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_merge_keeps_order_and_prefixes():
    rng = random.Random(2)
    runs = [sorted(bytes(rng.choice(b"ab") for _ in range(8)) for _ in range(rng.randrange(1, 30))) for _ in range(5)]

    def share(a, b):
        return next((i for i in range(8) if a[i] != b[i]), 8)

    source, prefix = merge_runs([(r, [0, *map(share, r, r[1:])]) for r in runs])
    heads = [iter(r) for r in runs]
    merged = [next(heads[s]) for s in source]
    assert merged == sorted(sum(runs, []))
    assert prefix[1:] == list(map(share, merged, merged[1:]))
