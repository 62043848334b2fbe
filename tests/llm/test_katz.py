from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from playlog.llm import jobs
from playlog.llm.katz import good_turing, score_texts
from playlog.llm.storage import text_buckets
from playlog.sources.tables import read_table


def tokens(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), "</s>"]


class Katz:
    """The same model word by word, by recursion."""

    def __init__(self, texts):
        self.words, self.pairs, self.starts = Counter(), Counter(), len(texts)
        for t in map(tokens, texts):
            self.words.update(t)
            self.pairs.update(zip(["<s>", *t], t))
        self.total = sum(self.words.values())
        self.word_discount = good_turing(Counter(self.words.values()))
        self.pair_discount = good_turing(Counter(self.pairs.values()))
        self.unseen = sum(n * (1 - self.word_discount.get(n, 1)) for n in self.words.values())
        self.after = defaultdict(dict)
        for (v, w), n in self.pairs.items():
            self.after[v][w] = n * self.pair_discount.get(n, 1)

    def word(self, w):
        scale = self.total if self.unseen else self.total + 1
        n = self.words.get(w, 0)
        return n * self.word_discount.get(n, 1) / scale if n else (self.unseen or 1) / scale

    def pair(self, v, w):
        held = self.after.get(v)
        if not held:
            return self.word(w)
        total = self.starts if v == "<s>" else self.words[v]
        if total - sum(held.values()) <= 1e-6:
            total = sum(held.values()) + 1
        if w in held:
            return held[w] / total
        return (1 - sum(held.values()) / total) / (1 - sum(map(self.word, held))) * self.word(w)

    def row(self, text):
        t = tokens(text)
        known = sum(w in self.words for w in t)
        base = sum(math.log10((self.words.get(w, 0) + 0.5) / (self.total + 0.5 * (len(self.words) + 1))) for w in t)
        return len(t), known, self.total, base, sum(math.log10(self.pair(v, w)) for v, w in zip(["<s>", *t], t))


def test_documents_table(spark, small_dir):
    texts = {r.doc_id: r.text for r in read_table(spark, small_dir, "documents").collect()}
    model = Katz([t for i, t in texts.items() if zlib.crc32(str(i).encode()) % 5 != 1])
    for v in ["<s>", "the", "a", "</s>"]:  # probabilities after any word sum to one, the unseen word's included
        assert sum(model.pair(v, w) for w in [*model.words, "unseen"]) == pytest.approx(1)
    rows = jobs.scored_documents(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 1)
        want = model.row(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == want[:3]
        assert r.base_score == pytest.approx(want[3], rel=1e-9)
        assert r.score == pytest.approx(want[4], rel=1e-5)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_pair_seen_once_counts(spark):
    training = spark.createDataFrame([(1, "red fox"), (2, "blue fox"), (3, "red hen"), (4, "blue owl")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "red hen"), (2, "blue hen")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_texts(asked, training).collect()}
    assert score[1] > score[2] + 0.1


def test_odd_rows(odd_docs, no_docs):
    rows = score_texts(odd_docs, odd_docs.where("doc_id < 6")).collect()
    model = Katz([r.text for r in odd_docs.where("doc_id < 6").collect()])
    want = sorted(((str(r.doc_id), *model.row(r.text)) for r in odd_docs.collect()))
    got = sorted(((str(r.doc_id), *r[1:]) for r in rows))
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert [x for g in got for x in g[4:]] == pytest.approx([x for w in want for x in w[4:]], rel=1e-5)
    assert score_texts(no_docs, odd_docs).count() == 0
    assert score_texts(odd_docs, no_docs).where("n_known > 0").count() == 0


def test_rare_and_common_words_alike(spark, small_dir, monkeypatch):
    """On a small table every word counts as common; here most words and pairs take the way of rare ones."""
    docs = read_table(spark, small_dir, "documents")
    expected = sorted(score_texts(docs, docs.where("doc_id % 2 = 0")).collect())
    monkeypatch.setattr("playlog.llm.katz.COMMON", 50)
    for got, want in zip(sorted(score_texts(docs, docs.where("doc_id % 2 = 0")).collect()), expected, strict=True):
        assert got[:4] == want[:4]
        assert got[4:] == pytest.approx(want[4:], rel=1e-5)


def test_more_text_makes_more_buckets(spark):
    texts = spark.range(100).select(F.repeat(F.lit("word "), 2000).alias("text"))
    few, many = (text_buckets(texts.limit(1), texts.limit(n), bucket_bytes=20_000) for n in (2, 100))
    assert few == int(spark.conf.get("spark.sql.shuffle.partitions")) and many == 50
