from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from playlog.llm import packing
from playlog.sources.tables import read_table


def check_places(rows, capacity):
    """Sequences are filled without gaps; returns how many there are and how many would do at best."""
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(held), -(-sum(r.length for r in rows) // capacity)


@pytest.mark.parametrize("table", ["odd", "documents"])
def test_pieces_and_places(spark, odd_docs, data_root, table):
    folder = os.environ["TOKENIZER_DIR"]
    docs = odd_docs if table == "odd" else read_table(spark, f"{data_root}/sf0.01", "documents")
    rows = packing.pack_pieces(packing.token_pieces(docs, folder, 2048), 2048).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    wanted = []
    for d in docs.collect():
        ids = np.array([*tokenizer.encode(d.text or "", add_special_tokens=False).ids, 0], "<u4")
        first = (len(ids) - 1) % 2048 + 1
        cuts = [0, *range(first, len(ids) + 1, 2048)]
        wanted += [(d.doc_id, n, a, b - a, zlib.crc32(ids[a:b].tobytes())) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted(((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows), key=repr) == sorted(wanted, key=repr)
    used, least = check_places(rows, 2048)
    assert used <= 1.03 * least + 2


def test_no_rows(no_docs):
    pieces = packing.token_pieces(no_docs, os.environ["TOKENIZER_DIR"], 2048)
    assert packing.pack_pieces(pieces, 2048).count() == 0


@pytest.mark.parametrize("kind", ["short", "long", "mixed", "one length"])
def test_plans_hold_every_piece(kind):
    rng = np.random.default_rng(1)
    lengths = {
        "short": rng.integers(1, 60, 20_000),
        "long": rng.integers(1100, 2049, 5_000),
        "mixed": np.minimum(2048, rng.lognormal(6, 1.2, 50_000).astype(int) + 1),
        "one length": np.full(9_000, 700),
    }[kind]
    histogram = np.bincount(lengths, minlength=2049)
    plan = packing.plan_packing(histogram, 2048)
    held = np.zeros(2049, np.int64)
    for pattern, repeats in plan:
        assert repeats > 0 and sum(k * n for k, n in pattern.items()) <= 2048
        for k, n in pattern.items():
            held[k] += n * repeats
    assert (held == histogram).all()
    used = sum(r for _, r in plan)
    if kind in ("short", "mixed"):
        assert used <= 1.005 * lengths.sum() / 2048 + 1
    if kind == "one length":
        assert used == 4500


def test_very_long_text_gets_the_same_tokens(spark):
    text = "The quick brown fox, 12 dogs and é. " * 15_000
    assert len(text) > packing.LONG_TEXT
    pieces = packing.token_pieces(spark.createDataFrame([(1, text)], "doc_id long, text string"), os.environ["TOKENIZER_DIR"], 2048)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
    rows = sorted(pieces.collect(), key=lambda r: r.piece)
    assert sum(r.length for r in rows) == len(ids)
    assert [r.ids_crc32 for r in rows] == [zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in rows]
