"""Byte-level BPE: encoding by longest matches with backtracking, and decoding."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# How texts are split before encoding; each match is encoded by itself.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Entries that a task remembers of split matches and of token pairs before it starts afresh.
REMEMBERED = 1 << 19
# Longer matches are encoded but not remembered.
REMEMBERED_LENGTH = 64


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from the text of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in data.splitlines() if line)}


class BytePairEncoder:
    """Encodes as merging in rank order would, without merging.

    A sequence of tokens is what merging yields exactly when merging each two
    neighbours' bytes gives back these two tokens. So the encoder walks from
    the longest match at each place, steps back to a shorter one when
    neighbours don't fit, and marks places from which no walk goes on: each
    place is left at most once per token that starts there.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # The automaton takes text; Latin-1 gives each byte one character.
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()
        self.fits: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.split = regex.compile(SPLIT)

    def merge(self, data: bytes) -> list[int]:
        """Ranks of ``data`` by repeatedly merging the neighbours of lowest rank."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, len(self.ranks) * 2), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= len(self.ranks) * 2:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def compatible(self, left: int, right: int) -> bool:
        pair = (left, right)
        fits = self.fits.get(pair)
        if fits is None:
            if len(self.fits) >= REMEMBERED:
                self.fits.clear()
            fits = self.fits[pair] = self.merge(self.tokens[left] + self.tokens[right]) == [left, right]
        return fits

    def encode_match(self, data: bytes) -> list[int]:
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        n = len(data)
        starts: list[list[tuple[int, int]]] = [[] for _ in range(n + 1)]
        for end, (length, rank) in self.automaton.iter(data.decode("latin-1")):
            starts[end + 1 - length].append((length, rank))  # shorter ones come first
        closed = bytearray(n + 1)
        path: list[tuple[int, int]] = []  # rank, and its place among the tokens that start there
        at, choice = 0, len(starts[0]) - 1
        while at < n:
            while choice >= 0:
                length, rank = starts[at][choice]
                if not closed[at + length] and (not path or self.compatible(path[-1][0], rank)):
                    break
                choice -= 1
            if choice >= 0:
                path.append((rank, choice))
                at += length
                choice = len(starts[at]) - 1
            else:
                closed[at] = 1
                rank, choice = path.pop()
                at -= len(self.tokens[rank])
                choice -= 1
        return [rank for rank, _ in path]

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        known, out = self.known, []
        for match in self.split.findall(text):
            ids = known.get(match)
            if ids is None:
                ids = np.array(self.encode_match(match.encode()), "<u4").tobytes()
                if len(match) <= REMEMBERED_LENGTH:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[match] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _read(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs``: the whole text's ids as little-endian unsigned 32-bit integers.

    A NULL or empty text has no ids (an empty binary). Strings that look like
    special tokens are ordinary text. Other columns of ``docs`` are ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(_read(ranks_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(read_ranks(ranks.value))
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [encoder.encode(t.as_py() or "") for t in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary")


def decode_texts(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` (``doc_id, ids``) with ``decoded``: the bytes that the ids stand for."""
    ranks = encoded.sparkSession.sparkContext.broadcast(_read(ranks_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in read_ranks(ranks.value).items()}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [
                    b"".join(map(tokens.__getitem__, np.frombuffer(ids.as_py() or b"", "<u4").tolist()))
                    for ids in part.column("ids")
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("ids"), pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"]
                )

    kind = dict(encoded.dtypes)["doc_id"]
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids binary, decoded binary")
