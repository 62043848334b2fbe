"""Texts that share most of their five-word shingles, found by a chosen-path similarity join.

Each run sends every set of shingles down a random tree: a node picks places of
the set's MinHash signature, and sets go on together while their values agree.
Sets alike in four fifths of their shingles stay together on some path of most
runs; others part soon. Nodes with few sets are compared pair by pair, larger
ones split further. Sets that no split parts form dense groups. These are
compared in full, block against block, and a block sends on each set's number of
links and the class it belongs to, not the links themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.functions.sizing import broadcast_if_small
from playlog.llm.katz import END, text_blocks, text_tokens
from playlog.operators.graph import connected_components
from playlog.sources.tables import checkpoint_root

SHINGLE = 5
SIMILARITY = 0.8
PLACES = 64
# A pair alike in 0.8 of its shingles misses all first nodes with probability 0.2 ** 16.
RUNS = 16
DEPTH = 5
# Up to so many sets in a node are compared pair by pair.
SMALL_NODE = 12
# Signatures of pairs alike in 0.8 agree this often but for one pair in several thousand.
AGREEMENT = 0.6
# Dense groups are compared in blocks of about so many sets, and of so many shingles.
BLOCK_SETS = 512
BLOCK_SHINGLES = 1 << 19
# A task compares so many blocks with as many others, and each set is sent to one task per so many blocks of its group.
TASK_BLOCKS = 8
# Sets whose sizes differ by more than this factor are not similar.
SIZE_STEP = 1.01 / SIMILARITY
# So many shingles at a time are counted in a block.
COLUMNS = 4096

_RANDOM = np.random.default_rng(17).integers(1, 2**63, (2, PLACES), np.uint64) | np.uint64(1)
MIX = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Document number and hash of the distinct shingles of each text; texts under five words have one, blank ones none."""
    owner, tokens = text_tokens(texts)
    n = len(tokens)
    padded, owners = np.append(tokens, np.full(SHINGLE, END)), np.append(owner, np.full(SHINGLE, -1))
    start = np.diff(owner, prepend=-1) != 0
    whole = (owners[SHINGLE - 1 : n + SHINGLE - 1] == owner) & (padded[SHINGLE - 1 : n + SHINGLE - 1] != END)
    at = np.flatnonzero((whole | start) & (tokens != END))
    value = np.zeros(len(at), np.uint64)
    for j in range(SHINGLE):
        word = np.where(owners[at + j] == owner[at], padded[at + j], END).astype(np.uint64)
        value = (value ^ (value >> np.uint64(29))) * MIX + word
    value = (value ^ (value >> np.uint64(32))) * MIX
    order = np.lexsort((value, owner[at]))
    doc, value = owner[at][order], value[order]
    new = np.append(True, (np.diff(doc) != 0) | (value[1:] != value[:-1]))[: len(doc)]
    return doc[new], value[new]


def _signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, size, same, signature`` of every text: equal sets have equal ``same``."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, texts in text_blocks(batches):
            doc, value = shingle_sets(texts)
            size = np.bincount(doc, minlength=len(texts))
            filled = np.flatnonzero(size)
            starts = np.cumsum(size[filled]) - size[filled]
            lowest = np.zeros((len(texts), PLACES), "<u4")
            same = np.zeros(len(texts), np.uint64)
            if len(filled):
                same[filled] = np.add.reduceat((value ^ (value >> np.uint64(31))) * MIX, starts)
                for i, (a, b) in enumerate(_RANDOM.T):
                    lowest[filled, i] = np.minimum.reduceat((value * a + b) >> np.uint64(32), starts)
            yield pd.DataFrame(
                {"doc_id": rows["doc_id"], "size": size, "same": same.view(np.int64), "signature": [r.tobytes() for r in lowest]}
            )

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        sign, f"doc_id {kind}, size long, same long, signature binary"
    )


def _agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a == b).mean(-1)


def _close_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All pairs of each small node whose signatures agree enough."""
    for batch in batches:
        out = []
        for members in batch["members"]:
            ids = np.array([m["id"] for m in members], np.int64)
            matrix = np.frombuffer(b"".join(m["signature"] for m in members), "<u4").reshape(len(ids), -1)
            a, b = np.triu_indices(len(ids), 1)
            near = _agreement(matrix[a], matrix[b]) >= AGREEMENT
            out.append(np.sort(np.stack([ids[a[near]], ids[b[near]]], 1), 1))
        yield pd.DataFrame(np.concatenate(out) if out else np.empty((0, 2), np.int64), columns=["a", "b"])


def candidate_pairs(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where ``sets`` (``id, signature``) may be similar: pairs ``a, b`` (``a < b``), and dense groups ``id, class_id``."""
    value = "substring(signature, 4 * {0} + 1, 4)"
    nodes = sets.select("id", F.explode(F.array(*[F.expr(f"xxhash64({r}, {value.format(r)})") for r in range(RUNS)])).alias("node"))
    found = []
    for level in range(DEPTH):
        nodes = nodes.checkpoint()
        sizes = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        held = nodes.join(sizes, "node").join(sets, "id").checkpoint()
        members = F.collect_list(F.struct("id", "signature")).alias("members")
        small = held.where(F.col("n") <= SMALL_NODE).groupBy("node").agg(members)
        found.append(small.select("members").mapInPandas(_close_pairs, "a long, b long").distinct())
        large = held.where(F.col("n") > SMALL_NODE).select("node", "id", "signature")
        if large.isEmpty():
            break
        if level < DEPTH - 1:
            # One place goes on from every node, a second from one node in four: 1 / SIMILARITY paths on average.
            first, second = (f"pmod(xxhash64(node, {i}), {PLACES})" for i in (1, 2))
            paths = F.expr(
                f"IF(pmod(xxhash64(node, 3), 4) = 0, array(xxhash64(node, 1, {value.format(first)}), "
                f"xxhash64(node, 2, {value.format(second)})), array(xxhash64(node, 1, {value.format(first)})))"
            )
            nodes = large.select("id", F.explode(paths).alias("node"))
    first = large.groupBy("node").agg(F.min("id").alias("a"))
    together = large.join(first, "node").where("id != a").select("a", F.col("id").alias("b")).distinct()
    return _union(found), connected(together)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out.distinct()


def _shingles(asked: DataFrame, docs: DataFrame) -> DataFrame:
    """``id, shingles`` of the documents in ``asked`` (``doc_id``)."""

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, texts in text_blocks(batches):
            doc, value = shingle_sets(texts)
            ends = np.cumsum(np.bincount(doc, minlength=len(texts)))
            parts = [value[a:b].tobytes() for a, b in zip(np.append(0, ends[:-1]), ends)]
            yield pd.DataFrame({"id": rows["doc_id"], "shingles": parts})

    texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(broadcast_if_small(asked), "doc_id", "left_semi")
    return texts.mapInPandas(collect, "id long, shingles binary").groupBy("id").agg(F.min("shingles").alias("shingles"))


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` of ``sets`` (``id, shingles``) that are similar, counted exactly."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(common >= SIMILARITY * (len(x) + len(y) - common))
            yield batch.loc[keep, ["a", "b"]]

    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b"
    )
    return both.select("a", "b", "x", "y").mapInPandas(compare, "a long, b long")


def _in_blocks(rows: pd.DataFrame, block_sets: int, block_shingles: int) -> list[pd.DataFrame]:
    shingles = rows["shingles"].str.len().cumsum() // 8
    block = np.maximum(np.arange(len(rows)) // block_sets, shingles // block_shingles)
    return [b for _, b in rows.groupby(block.to_numpy())]


def _task_links(rows: pd.DataFrame, block_sets: int, block_shingles: int) -> pd.DataFrame:
    """Links between the two sides of ``rows``, or within the only side, block by block."""
    if rows["within"].iloc[0]:
        blocks = _in_blocks(rows, block_sets, block_shingles)
        found = [_block_links(b) for b in blocks] + [_block_links(a, b) for i, a in enumerate(blocks) for b in blocks[:i]]
    else:
        left, right = (_in_blocks(side, block_sets, block_shingles) for side in (rows[~rows["other"]], rows[rows["other"]]))
        found = [_block_links(a, b) for a in left for b in right]
    return pd.concat(found) if found else pd.DataFrame({"a": [], "b": [], "n_links": []}, dtype=np.int64)


def _block_links(left: pd.DataFrame, right: pd.DataFrame | None = None) -> pd.DataFrame:
    """Links between two blocks, or within one: each linked set's number of them and its class."""
    rows = left if right is None else pd.concat([left, right])
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    ids, size, n = rows["id"].to_numpy(), np.array([len(s) for s in sets]), len(sets)
    x, y = (np.arange(n),) * 2 if right is None else (np.arange(len(left)), np.arange(len(left), n))
    near = np.zeros((n, n), bool)
    if len(x) and len(y):
        _, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = times[code] > 1
        owner, code = np.repeat(np.arange(n), size)[shared], (np.cumsum(times > 1) - 1)[code[shared]]
        order = np.argsort(code, kind="stable")
        owner, code = owner[order], code[order]
        common = np.zeros((len(x), len(y)), np.float32)
        for first in range(0, int((times > 1).sum()), COLUMNS):
            a, b = np.searchsorted(code, [first, first + COLUMNS])
            held = np.zeros((n, COLUMNS), np.float32)
            held[owner[a:b], code[a:b] - first] = 1
            common += held[x] @ held[y].T
        near[np.ix_(x, y)] = common >= SIMILARITY * (size[x][:, None] + size[y] - common)
        near |= near.T
        np.fill_diagonal(near, False)
    links, root = near.sum(1), np.full(n, -1)
    for i in np.flatnonzero(links):
        reached = (np.arange(n) == i) & (root < 0)
        while reached.any():
            root[reached] = i
            reached = near[reached].any(0) & (root < 0)
    linked = links > 0
    return pd.DataFrame({"a": ids[root[linked]], "b": ids[linked], "n_links": links[linked]})


def dense_links(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b, n_links``: links of set ``b`` within its group, in parts to be added up, and a set ``a`` that they lead to.

    Every two sets of a group (``id, class_id``) meet in one task, unless their sizes alone keep them from being similar.
    So the sets sent still grow with the square of a group's size, divided by the number that a task holds of one side.
    """
    block_sets, block_shingles = BLOCK_SETS, BLOCK_SHINGLES
    size = F.length("shingles") / 8
    members = groups.join(sets, "id").withColumn("step", F.floor(F.log(size) / F.log(F.lit(SIZE_STEP)))).checkpoint()
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / block_sets, F.sum(size) / block_shingles) / TASK_BLOCKS)
    steps = members.groupBy("class_id", "step").agg(blocks.alias("blocks")).checkpoint()
    larger = steps.select("class_id", (F.col("step") - 1).alias("step"), F.col("blocks").alias("larger"))
    smaller = steps.select("class_id", (F.col("step") + 1).alias("step"), F.col("blocks").alias("smaller"))
    counts = steps.join(larger, ["class_id", "step"], "left").join(smaller, ["class_id", "step"], "left")
    placed = members.join(counts, ["class_id", "step"]).withColumn("block", F.expr("pmod(xxhash64(id), blocks)"))
    meetings = F.expr(
        """concat(
            transform(sequence(0L, blocks - 1), o -> named_struct(
                'low', step, 'high', step, 'i', least(block, o), 'j', greatest(block, o), 'other', block > o, 'within', block = o)),
            transform(IF(larger IS NULL, array(), sequence(0L, larger - 1)), o -> named_struct(
                'low', step, 'high', step + 1, 'i', block, 'j', o, 'other', false, 'within', false)),
            transform(IF(smaller IS NULL, array(), sequence(0L, smaller - 1)), o -> named_struct(
                'low', step - 1, 'high', step, 'i', o, 'j', block, 'other', true, 'within', false)))"""
    )
    dealt = placed.select("class_id", "id", "shingles", F.explode(meetings).alias("m")).select("class_id", "id", "shingles", "m.*")
    return dealt.groupBy("class_id", "low", "high", "i", "j").applyInPandas(
        lambda rows: _task_links(rows, block_sets, block_shingles), "a long, b long, n_links long"
    )


def connected(links: DataFrame) -> DataFrame:
    """``id, class_id`` for every end of ``links`` (``a, b``): the smallest id that links lead to."""
    found = connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    return found.select(F.col("node").alias("id"), F.col("component").alias("class_id"))


def similar_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id, n_links, n_equal`` for every row of ``docs``.

    Documents are linked when their sets of five-word shingles (A-Z as a-z,
    white space ignored) have a Jaccard similarity of at least 0.8; ``class_id``
    is the smallest id that links lead to. ``n_equal`` counts the documents
    with the same set, and ``n_links`` the links from it to other sets.
    A text without words, NULL included, is a class by itself. Other columns
    of ``docs`` are ignored.
    """
    checkpoint_root(docs.sparkSession)
    signed = _signatures(docs).checkpoint()
    sets = (
        signed.where("size > 0 AND doc_id IS NOT NULL")
        .groupBy("same", "size")
        .agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("n_equal"), F.first("signature").alias("signature"))
        .checkpoint()
    )
    pairs, groups = candidate_pairs(sets.select("id", "signature"))
    # Pairs within one dense group are counted there.
    pairs = (
        pairs.join(groups.select(F.col("id").alias("a"), F.col("class_id").alias("x")), "a", "left")
        .join(groups.select(F.col("id").alias("b"), F.col("class_id").alias("y")), "b", "left")
        .where("x IS NULL OR y IS NULL OR x != y")
        .select("a", "b")
        .checkpoint()
    )
    asked = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).union(groups.select("id")).distinct().checkpoint()
    shingles = _shingles(asked, docs).checkpoint()
    links = similar_pairs(pairs, shingles).checkpoint()
    dense = dense_links(groups, shingles).checkpoint()
    counted = links.select(F.explode(F.array("a", "b")).alias("id"), F.lit(1).alias("n_links")).union(dense.select("b", "n_links"))
    degree = counted.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    classes = connected(links.union(dense.where("a != b").select("a", "b")))
    known = sets.select("same", "size", "id", "n_equal").join(classes, "id", "left").join(degree, "id", "left")
    return signed.select("doc_id", "same", "size").join(known, ["same", "size"], "left").select(
        "doc_id",
        F.coalesce("class_id", "id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("n_equal", F.lit(1)).alias("n_equal"),
    )
