"""Removing passages that repeat across documents, found in sorted runs of suffixes.

Suffixes start at anchors: in each window of ``LENGTH`` bytes, the place whose
next ``GRAM`` bytes have the smallest hash. Equal windows have the same anchor
at the same place, so comparing the surroundings of anchors compares every
window, with about one suffix per eighteen bytes of text.

Each task sorts the suffixes of its documents and sends them front-coded: what
a suffix shares with the one before it is left out. The receiving tasks merge
these runs with a loser tree that knows how long the prefix is that each
contender shares with the last suffix put out, and never compares it again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm.binaries import packed, unpacked
from playlog.llm.storage import stored, text_buckets

LENGTH = 50
# Repeated ranges of up to so many bytes go to all tasks, and no text is moved.
BROADCAST_BYTES = 64 << 20
GRAM = 16
SPREAD = LENGTH - GRAM
# Bytes of text that a task sorts at once; longer texts are sorted in sections.
BLOCK_BYTES = 3 << 20
# A place within a block takes the lower bits of a hash, so that equal hashes are ordered by place.
PLACE = np.uint64((1 << 28) - 1)
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)]


def _words(data: np.ndarray) -> np.ndarray:
    """At each place the next eight bytes as one big-endian number."""
    x = data.astype(np.uint64)
    for n in (1, 2, 4):
        x = (x[:-n] << np.uint64(8 * n)) | x[n:]
    return x


def _anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all windows that end within their document, and the first and last window start of each.

    ``data`` needs ``LENGTH + 16`` bytes of padding; ``ends`` has each place's end of document.
    """
    n = len(ends)
    words = _words(data)
    low = words[: n + SPREAD] * MIX[0] ^ words[8 : 8 + n + SPREAD] * MIX[1]
    low = (low ^ (low >> np.uint64(31))) * MIX[2]
    low = (low & ~PLACE) | np.arange(len(low), dtype=np.uint64)
    width = 1
    while 2 * width <= SPREAD + 1:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:n], low[SPREAD + 1 - width :][:n])
    start = np.flatnonzero(np.arange(n) + LENGTH <= ends)
    place = (low[start] & PLACE).astype(np.int64)
    new = np.flatnonzero(np.diff(place, prepend=-1))
    return place[new], start[new], start[np.append(new[1:], len(place)) - 1] if len(new) else start[:0]


def sorted_runs(ids: np.ndarray, offsets: np.ndarray, texts: list[bytes], buckets: int) -> tuple[list[tuple], list[tuple]]:
    """The suffixes of some documents as one front-coded run per bucket, and byte ranges known to repeat already.

    ``texts`` are whole documents or sections, which begin at ``offsets`` in theirs. ``ids`` ascend. Of equal surroundings only the document with the smallest
    id sends its suffix: the others' windows repeat in it. So however often a
    passage occurs, a task sends it once.
    """
    lengths = np.array([len(t) for t in texts])
    firsts = np.cumsum(lengths) - lengths
    origins = firsts - offsets
    data = np.frombuffer(b"".join(texts) + bytes(LENGTH + 16 + SPREAD), np.uint8)
    anchor, low, high = _anchors(data, np.repeat(firsts + lengths, lengths))
    if not len(anchor):
        return [], []
    doc = np.searchsorted(firsts + lengths, anchor, "right")
    left, right = anchor - low, LENGTH - (anchor - high)  # bytes of context that its windows reach
    after = data[anchor[:, None] + np.arange(LENGTH)] * (np.arange(LENGTH) < right[:, None])
    before = data[np.maximum(anchor[:, None] - 1 - np.arange(SPREAD), 0)] * (np.arange(SPREAD) < left[:, None])
    padded = np.zeros((len(anchor), 56), np.uint8)
    padded[:, :LENGTH] = after
    keys = padded.view(">u8").astype(np.uint64)
    bucket = ((keys[:, 0] * MIX[1] ^ keys[:, 1] * MIX[2]) >> np.uint64(20)) % np.uint64(buckets)
    rest = np.zeros((len(anchor), 40), np.uint8)
    rest[:, :SPREAD], rest[:, 38], rest[:, 39] = before, left, right
    context = (rest.view(np.uint64) * (2 * np.arange(1, 6, dtype=np.uint64) * MIX[0] + np.uint64(1))).sum(1)
    context ^= context >> np.uint64(29)
    order = np.lexsort((doc, context, *keys.T[::-1], bucket))

    same = (keys[order[1:]] == keys[order[:-1]]).all(1) & (rest[order[1:]] == rest[order[:-1]]).all(1)
    group = np.flatnonzero(np.append(True, ~same))
    first = np.repeat(doc[order[group]], np.diff(np.append(group, len(order))))
    repeats = ids[doc[order]] > ids[first]
    gone = np.sort(order[repeats])
    known = [(int(ids[d]), int(a - origins[d]), int(b + LENGTH - origins[d])) for d, a, b in zip(*_joined(doc[gone], low[gone], high[gone]))]

    order = order[~repeats]
    bucket = bucket[order]
    after, before = after[order], before[order]
    runs, edges = [], np.append(np.flatnonzero(np.diff(bucket, prepend=bucket[:1] + np.uint64(1))), len(order))
    for a, b in zip(edges, edges[1:]):
        own, text, prior = order[a:b], after[a:b], before[a:b]
        shared = np.zeros(b - a, np.uint8)
        shared[1:] = np.append(text[1:] != text[:-1], np.ones((b - a - 1, 1), bool), 1).argmax(1)
        held, index = np.unique(ids[doc[own]], return_inverse=True)
        columns = np.arange(LENGTH)
        sent = text[(columns >= shared[:, None]) & (columns < right[own][:, None])]
        context = prior[np.arange(SPREAD) < left[own][:, None]]
        places = (anchor[own] - origins[doc[own]]).astype("<i8")
        parts = packed(places, index.astype("<i4"), left[own].astype("u1"), right[own].astype("u1"), shared)
        runs.append((int(bucket[a]), b - a, len(held), packed(np.diff(held, prepend=0).astype("<i8")), parts, packed(sent), packed(context)))
    return runs, known


def _joined(doc: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring ranges of window starts of one document as one range."""
    if not len(doc):
        return doc, low, high
    new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (low[1:] > high[:-1] + 1)))
    return doc[new], low[new], high[np.append(new[1:], len(doc)) - 1]


def _ragged(data: bytes, starts: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """Rows of a matrix whose columns ``starts`` to ``ends`` are stored one after another."""
    out, columns = np.zeros((len(starts), width), np.uint8), np.arange(width)
    out[(columns >= starts[:, None]) & (columns < ends[:, None])] = np.frombuffer(data, np.uint8)
    return out


def _read_run(n: int, held: int, ids: bytes, parts: bytes, sent: bytes, context: bytes) -> dict[str, np.ndarray]:
    (deltas,) = unpacked(ids, held, ["<i8"])
    (place, index, left, right, shared) = unpacked(parts, n, ["<i8", "<i4", "u1", "u1", "u1"])
    unzip = zstandard.ZstdDecompressor().decompress
    text = _ragged(unzip(sent), shared, np.maximum(shared, right), LENGTH)
    rows = np.arange(n)
    for c in range(int(shared.max())):  # a shared byte is that of the last suffix that has its own
        text[:, c] = text[np.maximum.accumulate(np.where(shared <= c, rows, 0)), c]
    return {
        "doc": np.cumsum(deltas)[index],
        "place": place,
        "left": left.astype(np.int64),
        "right": right.astype(np.int64),
        "shared": shared,
        "text": text,
        "before": _ragged(unzip(context), np.zeros(n, np.uint8), left, SPREAD),
    }


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> tuple[list[int], list[int]]:
    """Merge sorted runs of strings; each comes with the prefix lengths its strings share with their predecessors.

    Returns the run that each string of the merged order comes from, and the
    prefix lengths in that order. Contenders remember how much they share with
    the last string put out: who shares more comes first, and only contenders
    that share equally much are compared, from there on.
    """
    size = 1
    while size < len(runs):
        size *= 2
    strings = [list(r[0]) for r in runs] + [[] for _ in range(size - len(runs))]
    shares = [list(r[1]) for r in runs] + [[] for _ in range(size - len(runs))]
    at = [0] * size
    head: list[bytes | None] = [s[0] if s else None for s in strings]
    common = [0] * size
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser."""
        s, t = head[a], head[b]
        if s is None or t is None:
            return (b, a) if s is None else (a, b)
        x, y = common[a], common[b]
        if x != y:
            return (a, b) if x > y else (b, a)
        if s[x:] == t[x:]:
            common[b] = len(s)
            return a, b
        while s[x] == t[x]:
            x += 1
        if s[x] < t[x]:
            common[b] = x
            return a, b
        common[a] = x
        return b, a

    winners = list(range(size))
    while len(winners) > 1:
        half = len(winners) // 2
        pairs = [play(winners[2 * i], winners[2 * i + 1]) for i in range(half)]
        losers[half : 2 * half] = [p[1] for p in pairs]
        winners = [p[0] for p in pairs]
    best = winners[0]
    source, prefix = [], []
    while head[best] is not None:
        source.append(best)
        prefix.append(common[best])
        at[best] += 1
        i = at[best]
        if i < len(strings[best]):
            head[best], common[best] = strings[best][i], shares[best][i]
        else:
            head[best] = None
        node = (size + best) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
    return source, prefix


def repeated_ranges(runs: list[dict[str, np.ndarray]]) -> pd.DataFrame:
    """``doc_id, start, end``: bytes covered by windows that also start in a document with a smaller id."""
    grams = np.concatenate([r["text"][:, :GRAM] for r in runs])
    grams = np.ascontiguousarray(grams).view(np.uint64)
    gram = grams[:, 0] * MIX[0] ^ (grams[:, 1] * MIX[1] + (grams[:, 1] >> np.uint64(30)))
    values, counts = np.unique(gram, return_counts=True)
    shared = np.isin(gram, values[counts > 1])  # the others have nothing to be compared with
    kept, at, sources = [], 0, []
    for r in runs:
        rows = np.flatnonzero(shared[at : at + len(r["doc"])])
        at += len(r["doc"])
        if len(rows):
            prefix = np.minimum.reduceat(r["shared"][: rows[-1] + 1], np.append(0, rows[:-1] + 1))
            prefix[0] = 0
            raw = r["text"][rows].tobytes()
            sources.append(([raw[i : i + LENGTH] for i in range(0, len(raw), LENGTH)], prefix.tolist()))
            kept.append({k: v[rows] for k, v in r.items()})
    if not kept:
        return pd.DataFrame({"doc_id": [], "start": [], "end": []}, dtype=np.int64)
    source, prefix = merge_runs(sources)
    order = np.argsort(np.argsort(source, kind="stable"), kind="stable")
    doc, place, left, right, before = (
        np.concatenate([k[name] for k in kept])[order] for name in ("doc", "place", "left", "right", "before")
    )
    prefix = np.array(prefix)
    prior = np.zeros(len(doc), np.uint64)
    repeats = np.zeros((len(doc), SPREAD + 2), bool)
    for j in range(SPREAD + 1):  # windows that start j bytes before their anchor
        if j:
            prior = (prior ^ (prior >> np.uint64(32))) * MIX[0] + before[:, j - 1] + np.uint64(1)
        own = np.flatnonzero((left >= j) & (LENGTH - right <= j))
        group = np.cumsum(prefix < LENGTH - j)[own]
        rank = np.lexsort((doc[own], prior[own], group))
        rows = own[rank]
        new = np.append(True, (np.diff(group[rank]) != 0) | (prior[rows][1:] != prior[rows][:-1]))[: len(rows)]
        first = doc[rows][np.flatnonzero(new)][np.cumsum(new) - 1] if len(rows) else doc[:0]
        repeats[rows, j] = doc[rows] > first
    edges = np.diff(repeats.astype(np.int8), axis=1, prepend=0)
    row, low = np.nonzero(edges == 1)
    _, high = np.nonzero(edges == -1)
    return pd.DataFrame({"doc_id": doc[row], "start": place[row] - high + 1, "end": place[row] - low + LENGTH})


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, start, end``: byte ranges of texts covered by 50-byte strings that start in an earlier document too.

    Earlier means a smaller ``doc_id``; ranges of one document may overlap.
    Rows without id or text take no part. Rows that share an id should share
    their text, as ranges name the id only.
    """
    buckets, block_bytes = 2 * text_buckets(docs), BLOCK_BYTES
    columns = ["bucket", "n", "held", "ids", "parts", "sent", "context"]

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def sort(block: list[tuple[int, int, bytes]]) -> pd.DataFrame:
            block.sort(key=lambda d: d[:2])
            ids, offsets = np.array([d[:2] for d in block], np.int64).T
            found, known = sorted_runs(ids, offsets, [d[2] for d in block], buckets)
            # Ranges known already travel with the runs, packed, to the bucket of their document.
            extra = pd.DataFrame(known, columns=["doc_id", "start", "end"], dtype=np.int64)
            earlier = [(int(b), 0, len(g), g.to_numpy().tobytes(), b"", b"", b"") for b, g in extra.groupby(extra["doc_id"] % buckets)]
            return pd.DataFrame(found + earlier, columns=columns)

        block, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                data = text.encode()
                # Sections overlap, so that each window lies in exactly one of them.
                for at in range(0, len(data) - LENGTH + 1, block_bytes):
                    section = data[at : at + block_bytes + LENGTH - 1]
                    if size and size + len(section) > block_bytes:
                        yield sort(block)
                        block, size = [], 0
                    block.append((doc_id, at, section))
                    size += len(section)
        if block:
            yield sort(block)

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        rows = list(group[columns[1:]].itertuples(index=False, name=None))
        known = [np.frombuffer(r[2], np.int64).reshape(-1, 3) for r in rows if not r[0]]
        found = [pd.DataFrame(k, columns=["doc_id", "start", "end"]) for k in known]
        sent = [_read_run(*r) for r in rows if r[0]]
        return pd.concat([*found, repeated_ranges(sent)] if sent else found)

    named = docs.where(f"doc_id IS NOT NULL AND octet_length(text) >= {LENGTH}").select(F.col("doc_id").cast("long"), "text")
    sent = named.mapInPandas(runs, "bucket long, n long, held long, ids binary, parts binary, sent binary, context binary")
    return sent.groupBy("bucket").applyInPandas(merge, "doc_id long, start long, end long")


def _disjoint(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spans of each document in order, with overlapping and touching ones joined."""
    for batch in batches:
        out = []
        for spans in batch["spans"]:
            spans = np.sort(spans)
            start, end = spans >> 32, np.maximum.accumulate(spans & 0xFFFFFFFF)
            new = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
            out.append((start[new] << 32) + end[np.append(new[1:], len(spans)) - 1])
        yield batch.assign(spans=out)


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``.

    ``kept`` are the text's UTF-8 bytes without those in ``repeated_passages``,
    ``n_spans`` the number of maximal removed runs. A NULL text counts as
    empty; other columns of ``docs`` are ignored.
    """
    # A range is one number: its start in the upper and its end in the lower half.
    found = repeated_passages(docs).select("doc_id", F.expr("shiftleft(start, 32) + end AS span"))
    spans = found.groupBy("doc_id").agg(F.collect_list("span").alias("spans")).mapInPandas(_disjoint, "doc_id long, spans array<long>")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in batch[["doc_id", "text", "spans"]].itertuples(index=False, name=None):
                data, kept, at = text.encode(), [], 0
                spans = [] if spans is None else [(s >> 32, s & 0xFFFFFFFF) for s in spans.tolist()]
                for start, end in spans:
                    kept.append(data[at:start])
                    at = end
                kept.append(data[at:])
                rows.append((doc_id, len(data), sum(b - a for a, b in spans), len(spans), b"".join(kept)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = dict(docs.dtypes)["doc_id"]
    spans = stored(spans, "repeated-spans")
    # Eight bytes a range, and about 64 for each document's row.
    size = spans.agg(F.sum(8 * F.size("spans") + 64)).first()[0] or 0
    return texts.join(F.broadcast(spans) if size <= BROADCAST_BYTES else spans, "doc_id", "left").mapInPandas(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
