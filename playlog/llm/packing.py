"""Packing token pieces into sequences of fixed capacity by patterns of lengths."""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playlog.llm.byte_pair import SPLIT, read_ranks
from playlog.sources.tables import checkpoint_root

END = b"\0\0\0\0"
# Length classes that patterns are enumerated over.
CLASSES = 256
# Longer texts are encoded by the slower library, which takes white space of any length.
LONG_TEXT = 500_000


def token_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int) -> DataFrame:
    """Every text's tokens and a closing id 0, cut into pieces of at most ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32`` and ``task, rank``: the
    place among pieces of one length that the same task made. Only documents
    longer than ``capacity`` are cut, all pieces but the first being full. A
    NULL or empty text is the closing id alone. Strings that look like special
    tokens are ordinary text. Other columns of ``docs`` are ignored.
    """
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as f:
        full = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        quick = tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=read_ranks(ranks.value), special_tokens={})
        slow = None
        task, made = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                if len(text) < LONG_TEXT:
                    ids = quick.encode_ordinary(text)
                else:
                    if slow is None:
                        slow = Tokenizer.from_str(full.value)
                        slow.encode_special_tokens = True
                    ids = slow.encode(text, add_special_tokens=False).ids
                data = np.array(ids, "<u4").tobytes() + END
                total, start, piece = len(data) // 4, 0, 0
                while start < total:
                    length = (total - start - 1) % capacity + 1
                    rows.append((doc_id, piece, start, length, zlib.crc32(data[4 * start : 4 * (start + length)]), task, made[length]))
                    made[length] += 1
                    start, piece = start + length, piece + 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task int, rank long"
    )


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``x >= 0`` with the least ``|a x - b|``, by the active-set method: few entries are above zero."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, np.abs(b).max())
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[active] = -np.inf
        enter = int(np.argmax(gain))
        if gain[enter] <= tolerance:
            break
        active[enter] = True
        while True:
            chosen = np.flatnonzero(active)
            solved = np.linalg.lstsq(a[:, chosen], b, rcond=None)[0]
            if (solved > 0).all():
                x[:] = 0
                x[chosen] = solved
                break
            low = solved <= 0
            share = np.min(x[chosen][low] / np.maximum(x[chosen][low] - solved[low], 1e-300))
            x[chosen] += share * (solved - x[chosen])
            active[chosen[low & (x[chosen] <= tolerance)]] = False
            active[enter] &= x[enter] > 0
            x[~active] = 0
            if not active[enter]:
                return x
    return x


def length_patterns(classes: int) -> list[tuple[int, ...]]:
    """All ways to fill a sequence of ``classes`` units with one, two or three pieces, longest first."""
    pairs = [(a, classes - a) for a in range((classes + 1) // 2, classes)]
    triples = [
        (a, b, classes - a - b)
        for a in range(-(-classes // 3), classes - 1)
        for b in range(-(-(classes - a) // 2), min(a, classes - a - 1) + 1)
    ]
    return [(classes,), *pairs, *triples]


class _Lengths:
    """How many pieces of each length are left, with search for the longest that fits."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.copy()
        self.present = [int(x) for x in np.flatnonzero(counts)]

    def longest(self, upto: int) -> int:
        at = bisect_left(self.present, upto + 1) - 1
        return self.present[at] if at >= 0 else 0

    def take(self, length: int, n: int) -> None:
        self.counts[length] -= n
        if not self.counts[length]:
            self.present.pop(bisect_left(self.present, length))


def plan_packing(histogram: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns ``({length: pieces}, repeats)`` that hold exactly the pieces counted in ``histogram[length]``.

    Repeat counts of patterns of up to three length classes are fitted to the
    histogram by non-negative least squares and rounded down. In a repeated
    pattern the last piece is the longest that still fits. What is left is
    packed best-fit, longest first, whole counts at a time, also into room that
    patterns have left; so the work depends on the number of lengths, not of pieces.
    """
    left = _Lengths(histogram)
    classes = min(CLASSES, capacity)
    size = np.ceil(np.arange(capacity + 1) * classes / capacity).astype(int)
    wanted = np.bincount(size, histogram, classes + 1)
    patterns = length_patterns(classes)
    matrix = np.zeros((classes + 1, len(patterns)))
    for i, pattern in enumerate(patterns):
        for c in pattern:
            matrix[c, i] += 1
    fitted = np.floor(non_negative_least_squares(matrix, wanted) + 1e-6).astype(np.int64)

    packed: list[tuple[dict[int, int], int]] = []
    room: dict[int, list[tuple[dict[int, int], int]]] = defaultdict(list)
    sizes: list[int] = []

    def keep(pattern: dict[int, int], repeats: int) -> None:
        free = capacity - sum(k * n for k, n in pattern.items())
        if not repeats:
            return
        if free:
            if not room[free]:
                insort(sizes, free)
            room[free].append((pattern, repeats))
        else:
            packed.append((pattern, repeats))

    top = np.searchsorted(size, np.arange(classes + 1), "right") - 1  # longest length of each class
    for i in np.argsort(-fitted, kind="stable"):
        repeats = int(fitted[i])
        while repeats:
            pattern: dict[int, int] = defaultdict(int)
            free = capacity
            for place, c in enumerate(patterns[i]):
                last = place == len(patterns[i]) - 1
                length = left.longest(free if last else min(free, int(top[c])))
                while length and left.counts[length] <= pattern.get(length, 0):
                    length = left.longest(length - 1)
                if length:
                    pattern[length] += 1
                    free -= length
            if free > 3 * capacity // classes:  # its lengths ran out
                break
            n = min(repeats, *(int(left.counts[k]) // m for k, m in pattern.items()))
            for k, m in pattern.items():
                left.take(k, n * m)
            keep(dict(pattern), n)
            repeats -= n

    while left.present:
        length = left.present[-1]
        count = int(left.counts[length])
        left.take(length, count)
        while count:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                free = sizes[at]
                pattern, repeats = room[free].pop()
                if not room[free]:
                    sizes.pop(at)
            else:
                free, pattern, repeats = capacity, {}, -(-count // (capacity // length))
            each = free // length
            full = min(repeats, count // each)
            keep(pattern | {length: pattern.get(length, 0) + each}, full)
            count -= full * each
            if full < repeats:
                if count:
                    keep(pattern | {length: pattern.get(length, 0) + count}, 1)
                    full, count = full + 1, 0
                if pattern:
                    keep(pattern, repeats - full)
    return packed + [x for group in room.values() for x in group]


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences hold at most ``capacity`` tokens without gaps.

    Needs ``length`` (1 to ``capacity``) and ``task, rank`` as ``token_pieces``
    returns them. Only the histogram of lengths reaches the driver. Pieces of
    one length are numbered across tasks and take that length's places in order.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.checkpoint()
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        histogram[length] = n

    places, sequence = [], 0
    taken = np.zeros(capacity + 1, np.int64)
    for pattern, repeats in plan_packing(histogram, capacity) if histogram.any() else []:
        offset = 0
        for length, n in pattern.items():
            places.append((length, taken[length], sequence, offset, n))
            taken[length] += n * repeats
            offset += n * length
        sequence += repeats
    table = np.array(sorted(places), np.int64).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast(table)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lengths, first, sequences, offsets, each = shared.value.T
        keys = (lengths << 48) + first
        for batch in batches:
            number = batch["first"].to_numpy() + batch["rank"].to_numpy()
            length = batch["length"].to_numpy()
            at = np.searchsorted(keys, (length << 48) + number, "right") - 1
            turn = number - first[at]
            yield batch.drop(columns=["first", "rank", "task"]).assign(
                sequence_id=sequences[at] + turn // each[at], offset=offsets[at] + turn % each[at] * length
            )

    numbered = pieces.join(firsts, ["length", "task"])
    kept = [f for f in numbered.schema.fields if f.name not in ("first", "rank", "task")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", sequence_id long, offset long"
    return numbered.mapInPandas(place, schema)
