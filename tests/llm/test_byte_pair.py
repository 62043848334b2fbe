from __future__ import annotations

import os
import random

import numpy as np
import tiktoken

from playlog.llm.byte_pair import SPLIT, BytePairEncoder, decode_texts, encode_texts, read_ranks
from playlog.sources.tables import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def encoders():
    with open(path(), "rb") as f:
        ranks = read_ranks(f.read())
    return BytePairEncoder(ranks), tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_random_texts_match_library():
    own, library = encoders()
    rng = random.Random(5)
    alphabets = ["ab", "thean or", "aàéèñß", "0123 9", "!?. \n\t", "漢字かな", "\U0001f600\U0001f601x", "'sSt dre"]
    for _ in range(3000):
        text = "".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randrange(60)))
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), ascii(text)
        assert own.decode(ids) == text.encode()


def test_long_matches():
    own, library = encoders()
    for text in ("a" * 20_000, " " * 20_000, "abcd" * 5_000, "=-" * 10_000):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode_ordinary(text)


def test_tables(spark, odd_docs, no_docs, small_dir):
    _, library = encoders()
    for docs in (odd_docs, read_table(spark, small_dir, "documents")):
        texts = sorted((str(r.doc_id), r.text or "") for r in docs.collect())
        got = decode_texts(encode_texts(docs, path()), path()).collect()
        assert sorted((str(r.doc_id), bytes(r.decoded).decode()) for r in got) == texts
        assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in got) == sorted(
            (i, library.encode_ordinary(t)) for i, t in texts
        )
    assert encode_texts(no_docs, path()).count() == 0
