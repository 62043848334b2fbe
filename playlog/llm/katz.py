"""Scoring texts with a Katz back-off model of word pairs.

Every pair seen has its Good-Turing discounted share of its first word's
count; an unseen pair falls back to the second word's own probability
times a weight that makes the probabilities after each word sum to one exactly.
So the log probability of a text is a sum of values that belong to single
words and pairs, and texts meet the model's tables by these keys.

Tasks count and sort whole blocks of text as arrays and send them packed, one
row per bucket of keys. Pairs travel twice while the model is made: gathered by
second word, whose count they take along, then by first word, whose group has all
that its weight needs. Words and pairs so common that only a bounded number can
be go to every task instead, so that no bucket receives them from all texts.

Words are 62-bit hashes; as members of pairs, and pairs themselves, have 48 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm.binaries import packed, unpacked
from playlog.llm.storage import stored, stored_meanwhile, text_buckets

BLOCK_BYTES = 3 << 20
# Marks before a text's first word and after its last.
START, END = 0, 1
# Counts up to this are discounted.
GOOD_TURING_MAX = 5
# Words and pairs that make up more than one in so many tokens count as common; there cannot be more of them than this.
COMMON = 1 << 16

WORDS, PAIRS, COMMON_WORDS, COMMON_PAIRS, TEXTS = range(5)
PACKED = "bucket long, kind int, size long, data binary"

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)])
BYTE_VALUES = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64)[LOWER]
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n, base, np.uint64)))


def text_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Document number and word key of each token; every text ends with ``END``. A-Z count as a-z."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    space = IS_SPACE[data]
    start = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    end = np.flatnonzero(~space[:-1] & space[1:]) + 1
    n = len(data)
    # A word's hash is a difference of running sums, moved to the word's own beginning.
    total = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[data] * _powers(BASE, n)[:n]))
    key = (total[end] - total[start]) * _powers(pow(BASE, -1, 2**64), n)[start]
    key = ((key ^ (key >> np.uint64(32))) * MIX >> np.uint64(2)).astype(np.int64) + 2
    doc = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start - 1, "right")
    tokens, owner = np.full(len(key) + len(texts), END, np.int64), np.zeros(len(key) + len(texts), np.int64)
    at = np.arange(len(key)) + doc
    tokens[at], owner[at] = key, doc
    last = np.cumsum(np.bincount(doc, minlength=len(texts)) + 1) - 1
    owner[last] = np.arange(len(texts))
    return owner, tokens


def _short(key: np.ndarray) -> np.ndarray:
    """Word keys as members of pairs."""
    return np.where(key <= END, key, (key >> 14) + 2)


def _priors(owner: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """The token before each token of its text."""
    return np.where(np.diff(owner, prepend=-1) != 0, START, np.roll(tokens, 1))


def _pair_keys(prior: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    pair = prior.astype(np.uint64) * np.uint64(BASE) + tokens.astype(np.uint64) * MIX
    return ((pair ^ (pair >> np.uint64(29))) * MIX >> np.uint64(16)).astype(np.int64)


def text_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
    """Rows and UTF-8 texts in blocks of about ``BLOCK_BYTES``."""
    rows, texts, size = [], [], 0
    for batch in batches:
        first = 0
        for i, text in enumerate(batch["text"]):
            text = text.encode()
            if size and size + len(text) > BLOCK_BYTES:
                yield pd.concat([*rows, batch.iloc[first:i]]), texts
                rows, texts, size, first = [], [], 0, i
            texts.append(text)
            size += len(text)
        rows.append(batch.iloc[first:])
    if texts:
        yield pd.concat(rows), texts


def _per_bucket(key: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket and the places of its keys, which keep their order."""
    bucket = key % buckets
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=buckets))
    for a, b in zip(edges, edges[1:]):
        yield int(bucket[order[a]]), order[a:b]


def _summed(keys: list[np.ndarray], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first place of each distinct row of ``keys`` in sorted order, and its total count."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for k in keys:
        new[1:] |= np.diff(k[order]) != 0
    at = np.flatnonzero(new)
    return order[at], np.add.reduceat(counts[order], at) if len(at) else counts[:0]


def _rows(bucket: int, kind: int, key: np.ndarray, *values: np.ndarray) -> tuple:
    """One packed row; ``key`` is in ascending order."""
    return bucket, kind, len(key), packed(np.diff(key, prepend=0), *values)


def _gathered(rows: pd.DataFrame, kind: int, types: list[str]) -> list[np.ndarray]:
    """The arrays of all rows of one kind, put together by ascending key."""
    rows = rows[rows["kind"] == kind]
    parts = [unpacked(d, n, ["<i8", *types]) for d, n in zip(rows["data"], rows["size"])]
    if not parts:
        return [np.empty(0, t) for t in ("<i8", *types)]
    key, *values = (np.concatenate(x) for x in zip(*[(np.cumsum(p[0]), *p[1:]) for p in parts]))
    order = np.argsort(key, kind="stable")
    return [key[order], *(v[order] for v in values)]


def count_ngrams(texts: DataFrame, buckets: int) -> DataFrame:
    """Packed counts: words, in the bucket of each, and pairs with the count of their second word, in that of the first.

    Rows of words carry ``times``: how many of their words, then of their pairs, have each
    count from 0 to one beyond those that matter for discounts, and their number of tokens.
    """
    top = GOOD_TURING_MAX + 2

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, data in text_blocks(batches):
            owner, tokens = text_tokens(data)
            prior = _short(_priors(owner, tokens))
            first, n = _summed([tokens, prior], np.ones(len(tokens), np.int64))
            word, prior = tokens[first], prior[first]
            yield pd.DataFrame(
                [_rows(b, PAIRS, word[i], prior[i], n[i]) for b, i in _per_bucket(_short(word), buckets)], columns=["bucket", "kind", "size", "data"]
            )

    def total(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        word, prior, n = _gathered(group, PAIRS, ["<i8", "<i8"])
        first, n = _summed([word, prior], n)
        word, prior = word[first], prior[first]
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        of_word = np.add.reduceat(n, starts)
        times = [np.bincount(np.minimum(x, top), minlength=top + 1) for x in (of_word, n)]
        out = [(*_rows(key[0], WORDS, word[starts], of_word), [*times[0], *times[1], n.sum()])]
        order = np.argsort(prior, kind="stable")
        of_word = np.repeat(of_word, np.diff(starts, append=len(word)))[order]
        prior, word, n = prior[order], _short(word)[order], n[order]
        out += [(*_rows(b, PAIRS, prior[i], word[i], n[i], of_word[i]), None) for b, i in _per_bucket(prior, buckets)]
        return pd.DataFrame(out, columns=["bucket", "kind", "size", "data", "times"])

    return texts.select("text").mapInPandas(count, PACKED).groupBy("bucket").applyInPandas(total, f"{PACKED}, times array<long>")


def good_turing(times: dict[int, int]) -> dict[int, float]:
    """Discounts of counts 1 to ``GOOD_TURING_MAX``, from how many n-grams have each count.

    Where these numbers are too uneven for a discount between 0 and 1, as in
    small samples, half a count is taken off instead.
    """
    k, out = GOOD_TURING_MAX, {}
    share = (k + 1) * times.get(k + 1, 0) / max(1, times.get(1, 0))
    for r in range(1, k + 1):
        found = 0.0
        if times.get(r) and share < 1:
            found = ((r + 1) * times.get(r + 1, 0) / (r * times[r]) - share) / (1 - share)
        out[r] = found if 0 < found < 1 else (r - 0.5) / r
    return out


def _discounted(n: np.ndarray, discounts: dict[int, float]) -> np.ndarray:
    share = np.ones(GOOD_TURING_MAX + 2)
    share[list(discounts)] = list(discounts.values())
    return n * share[np.minimum(n, GOOD_TURING_MAX + 1)]


def train_katz(texts: DataFrame, buckets: int) -> tuple[DataFrame, dict[str, float]]:
    """The model's table, and totals of the training texts.

    The table has packed rows by bucket: words with their count and value, pairs with their value,
    where a value is what one occurrence adds to a text's log10 probability; common ones
    are kinds of their own. Totals are ``tokens``, ``words`` (distinct) and
    ``unknown``, the value of an unseen word.
    """
    with stored_meanwhile(count_ngrams(texts, buckets), "katz-counts", partition_by="kind") as counts:
        each = counts.where(F.col("kind") == WORDS).select(F.posexplode("times")).groupBy("pos").agg(F.sum("col"))
        stats = dict(each.collect())
        top = GOOD_TURING_MAX + 2
        times, pair_times = ({r: stats.get(r + at, 0) for r in range(top + 1)} for at in (0, top + 1))
        tokens, distinct = stats.get(2 * top + 2, 0), sum(times.values())
        discounts, pair_discounts = good_turing(times), good_turing(pair_times)
        unseen = sum(times[r] * r * (1 - d) for r, d in discounts.items())
        unseen, scale = (unseen, tokens) if unseen else (1, tokens + 1)  # without rare words, unseen ones weigh one token

        def weigh(key: tuple, pairs: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
            prior, word, n, of_word = _gathered(pairs, PAIRS, ["<i8"] * 3)
            starts = np.flatnonzero(np.diff(prior, prepend=-1))
            mass, p = _discounted(n, pair_discounts), _discounted(of_word, discounts) / scale
            held, lower, total = (np.add.reduceat(x, starts) if len(x) else x for x in (mass, p, n))
            # A word whose pairs hold all its count gets one more, so that something is left for unseen pairs.
            whole = np.where(total - held > 1e-6, total, held + 1)
            weight = np.log10((1 - held / whole) / np.maximum(1 - lower, 1e-12))
            group = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(prior)))
            value = np.log10(mass / whole[group]) - weight[group] - np.log10(p)
            pair = _pair_keys(prior, word)
            order = np.argsort(pair)
            pair, value, common = pair[order], value[order].astype("<f4"), n[order] * COMMON > tokens
            rare = np.flatnonzero(~common)
            out = [_rows(b, PAIRS, pair[rare[i]], value[rare[i]]) for b, i in _per_bucket(pair[rare], buckets)]
            out.append(_rows(0, COMMON_PAIRS, pair[common], value[common]))

            priors = prior[starts]
            word, n = _gathered(words, WORDS, ["<i8"])
            value = np.log10(_discounted(n, discounts) / scale)
            if len(priors):
                at = np.minimum(np.searchsorted(priors, _short(word)), len(priors) - 1)
                value += np.where(priors[at] == _short(word), weight[at], 0.0)
            common = n * COMMON > tokens
            out.append(_rows(key[0], WORDS, word[~common], n[~common], value[~common]))
            out.append(_rows(0, COMMON_WORDS, word[common], n[common], value[common]))
            if START in priors[:1]:
                out.append(_rows(0, COMMON_WORDS, priors[:1], np.zeros(1, np.int64), weight[:1]))
            return pd.DataFrame([row for row in out if row[2]], columns=["bucket", "kind", "size", "data"])

        by_kind = [counts.where(F.col("kind") == k).drop("times").groupBy("bucket") for k in (PAIRS, WORDS)]
        model = stored(by_kind[0].cogroup(by_kind[1]).applyInPandas(weigh, PACKED), "katz-model", partition_by="kind")
    return model, {"tokens": tokens, "words": distinct, "unknown": math.log10(unseen / scale)}


def _found(keys: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each ``key`` is among the sorted ``keys``, and the places of those that are."""
    at = np.searchsorted(keys, key)
    hit = at < len(keys)
    hit[hit] = keys[at[hit]] == key[hit]
    return hit, at[hit]


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    Tokens are words between white space, A-Z as a-z, and one end per text; a
    NULL text has only the end. ``score`` is the model's log10 probability of
    the whole text, ``n_known`` how many tokens the ``training`` texts hold,
    and ``base_score`` the log10 probability by single words with half a count
    added to each. Other columns are ignored. Without training texts nothing is known.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    buckets = text_buckets(docs, training)
    model, totals = train_katz(training.select(text), buckets)
    unknown, space = totals["unknown"], totals["tokens"] + 0.5 * (totals["words"] + 1)
    common = model.where(F.col("kind").isin(COMMON_WORDS, COMMON_PAIRS)).toPandas()
    common_word, common_n, common_value = _gathered(common, COMMON_WORDS, ["<i8", "<f8"])
    common_pair, common_pair_value = _gathered(common, COMMON_PAIRS, ["<f4"])

    def base(n: np.ndarray) -> np.ndarray:
        return np.log10((n + 0.5) / space)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId()
        for number, (rows, data) in enumerate(text_blocks(batches)):
            owner, tokens = text_tokens(data)
            pair = _pair_keys(_short(_priors(owner, tokens)), _short(tokens))
            block, docs_ = (task << 32) + number, len(data)
            word_hit, at = _found(common_word, tokens)
            pair_hit, pair_at = _found(common_pair, pair)
            of_word, of_pair = owner[word_hit], owner[pair_hit]
            begin = common_value[common_word == START].sum()
            score = begin + np.bincount(of_word, common_value[at], docs_) + np.bincount(of_pair, common_pair_value[pair_at], docs_)
            known, by_words = np.bincount(of_word, minlength=docs_), np.bincount(of_word, base(common_n[at]), docs_)
            ids = [rows["doc_id"].to_numpy(), rows["missing"].to_numpy(), np.bincount(owner, minlength=docs_)]
            out = [(block % buckets, TEXTS, docs_, packed(*ids, known, by_words, score), block)]
            for kind, key, doc in ((WORDS, tokens[~word_hit], owner[~word_hit]), (PAIRS, pair[~pair_hit], owner[~pair_hit])):
                first, n = _summed([key, doc], np.ones(len(key), np.int64))
                key, doc = key[first], doc[first].astype("<i4")
                places = _short(key) if kind == WORDS else key
                out += [(*_rows(b, kind, key[i], doc[i], n[i].astype("<i4")), block) for b, i in _per_bucket(places, buckets)]
            yield pd.DataFrame(out, columns=["bucket", "kind", "size", "data", "block"])

    def look_up(sent: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        words, counts, values = _gathered(table, WORDS, ["<i8", "<f8"])
        pairs, pair_values = _gathered(table, PAIRS, ["<f4"])
        out = []
        for kind, size, data, block in sent[["kind", "size", "data", "block"]].itertuples(index=False, name=None):
            if kind == TEXTS:
                out.append((block, TEXTS, size, data))
                continue
            key, doc, times = unpacked(data, size, ["<i8", "<i4", "<i4"])
            hit, at = _found(pairs if kind == PAIRS else words, np.cumsum(key))
            value = np.full(size, 0.0 if kind == PAIRS else unknown)
            value[hit] = (pair_values if kind == PAIRS else values)[at]
            n = np.zeros(size)
            if kind == WORDS:
                n[hit] = counts[at]
            touched, doc = np.unique(doc, return_inverse=True)
            sums = [np.bincount(doc, times * value).astype("<f4")]
            if kind == WORDS:
                sums += [np.bincount(doc, times * hit).astype("<i4"), np.bincount(doc, times * base(n))]
            out.append((block, kind, len(touched), packed(touched, *sums)))
        return pd.DataFrame(out, columns=["block", "kind", "size", "data"])

    def gather(group: pd.DataFrame) -> pd.DataFrame:
        texts = group[group["kind"] == TEXTS].iloc[0]
        ids, missing, lengths, *sums = unpacked(texts["data"], texts["size"], ["<i8", "?", "<i8", "<i8", "<f8", "<f8"])
        known, by_words, score = (x.copy() for x in sums)
        for kind, n, data in group[["kind", "size", "data"]].itertuples(index=False, name=None):
            if kind != TEXTS:
                doc, value, *rest = unpacked(data, n, ["<i4", "<f4"] + (["<i4", "<f8"] if kind == WORDS else []))
                score[doc] += value
                if rest:
                    known[doc] += rest[0]
                    by_words[doc] += rest[1]
        out = pd.DataFrame({"doc_id": pd.array(ids, "Int64"), "n_tokens": lengths, "n_known": known, "base_score": by_words, "score": score})
        out.loc[missing, "doc_id"] = pd.NA
        return out

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"), F.isnull("doc_id").alias("missing"), text)
    sent = rows.mapInPandas(send, f"{PACKED}, block long")
    table = model.where(F.col("kind").isin(WORDS, PAIRS))
    sums = sent.groupBy("bucket").cogroup(table.groupBy("bucket")).applyInPandas(look_up, "block long, kind int, size long, data binary")
    scored = sums.groupBy("block").applyInPandas(gather, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select(
        "doc_id", "n_tokens", "n_known", F.lit(totals["tokens"]).cast("long").alias("train_tokens"), "base_score", "score"
    )
