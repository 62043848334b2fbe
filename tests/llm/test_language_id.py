from __future__ import annotations

import math

import numpy as np
import pytest

from playlog.llm import jobs
from playlog.llm.language_id import FILTERS, WIDTHS, WINDOW, ByteNetwork, identify_language, train_language_network
from playlog.sources.tables import read_table


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = {r.doc_id: r.lang for r in read_table(spark, folder, "documents").collect()}
    rows = jobs.document_languages(spark, folder).collect()
    assert len(rows) == len(truth) and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and truth[r.doc_id] and r.lang_pred != "und"]
    assert len(held) > 150
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.98 * len(held)


def test_odd_rows(odd_docs, no_docs):
    network = train_language_network(odd_docs)
    assert network.languages == ["en", "la"]
    got = [(r.doc_id, r.lang_pred) for r in identify_language(odd_docs, network).collect()]
    assert len(got) == odd_docs.count()
    assert {i for i, lang in got if lang == "und"} == {3, 4, 5, 8}
    assert train_language_network(no_docs) is None
    assert {r.lang_pred for r in identify_language(odd_docs, None).collect()} == {"und"}


def plain_scores(net, text):
    """Probabilities of each language, filter by filter and byte by byte."""
    data = bytes(b + 32 if 65 <= b <= 90 else b for b in text.encode())
    total = [0.0] * len(net.languages)
    for first in range(0, len(data), WINDOW):
        window = data[first : first + WINDOW]
        padded = window + b" " * (WINDOW - len(window))
        hidden = []
        for f in range(FILTERS * len(WIDTHS)):
            width = WIDTHS[f // FILTERS]
            places = range(WINDOW - max(WIDTHS) + 1)
            top = max(sum(float(net.filters[j, padded[at + j], f]) for j in range(width)) for at in places)
            hidden.append(max(0.0, top + float(net.bias[f])))
        logits = [sum(h * float(w) for h, w in zip(hidden, column)) + float(o) for column, o in zip(net.weights.T, net.offset)]
        parts = [math.exp(x) for x in logits]
        total = [t + len(window) * p / sum(parts) for t, p in zip(total, parts)]
    return [t / len(data) for t in total]


def test_network_equals_plain_sums(spark):
    rng = np.random.default_rng(3)
    n = FILTERS * len(WIDTHS)
    filters = rng.normal(0, 0.5, (max(WIDTHS), 256, n)).astype(np.float32)
    filters *= np.repeat(np.arange(max(WIDTHS))[:, None] < np.array(WIDTHS), FILTERS, axis=1)[:, None, :]
    net = ByteNetwork(["de", "en", "fr"], filters, *(rng.normal(0, 0.3, s).astype(np.float32) for s in (n, (n, 3), 3)))
    texts = ["Ein Satz, der kurz ist.", "ÀÉ words " * 60, "x", "y" * WINDOW]
    for r in identify_language(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), net).collect():
        want = plain_scores(net, r.text)
        assert r.lang_pred == net.languages[want.index(max(want))]
        assert r.score == pytest.approx(max(want), abs=1e-5)
