"""URL filter: rules looked up in a sorted array of 64-bit digests, by binary search over whole batches."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.sources.tables import hadoop_path, work_dir

# Rules of one list may take this many bytes: every executor keeps a copy of the file.
MAX_RULE_BYTES = 1 << 30
# Bytes written to the shared folder at a time.
PART_BYTES = 1 << 24


def digests(keys) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(k) for k in keys), np.uint64)


def rule_list(rules: Mapping[str, str]) -> bytes:
    """``rules`` (``host/path`` to ``allow`` or ``block``) as the content of a file that readers memory-map.

    Parts: the number of rules, which path lengths and which numbers of host labels
    they have, then arrays in digest order: digests, the ends of the full strings
    and verdicts; last the strings themselves.
    """
    names = [r.encode() for r in rules]
    if sum(map(len, names)) + 17 * len(names) > MAX_RULE_BYTES:
        raise ValueError(f"a rule list may take {MAX_RULE_BYTES} bytes; split it and apply the parts in turn")
    keys = digests(names)
    order = np.argsort(keys, kind="stable")
    blocks = np.array([v == "block" for v in rules.values()], np.uint8)
    ends = np.cumsum([len(names[i]) for i in order], dtype=np.uint64)
    lengths = np.unique([len(r.partition("/")[2]) + 1 for r in rules]).astype(np.uint64)
    labels = np.unique([r.partition("/")[0].count(".") + 1 for r in rules]).astype(np.uint64)
    head = np.array([len(names), len(lengths), len(labels)], np.uint64)
    arrays = [a.tobytes() for a in (head, lengths, labels, keys[order], ends, blocks[order])]
    return b"".join([*arrays, *(names[i] for i in order)])


def _share(spark: SparkSession, data: bytes) -> str:
    """Write ``data`` to the session's shared folder and have every executor fetch it; returns the file's name."""
    files, path = hadoop_path(spark, work_dir(spark, "url-rules"))
    out = files.create(path)
    try:
        for at in range(0, len(data), PART_BYTES):
            out.write(data[at : at + PART_BYTES])
    finally:
        out.close()
    spark.sparkContext.addFile(path.toString())
    return posixpath.basename(path.toString())


class Rules:
    """A written rule list; its arrays stay on disk and are paged in as searches touch them."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        n, m, k = (int(x) for x in data[:24].view(np.uint64))
        at = 24 + 8 * (m + k)
        counts = data[24:at].view(np.uint64).tolist()
        self.path_lengths, self.host_labels = counts[:m], counts[m:]
        self.keys = data[at : at + 8 * n].view(np.uint64)
        self.ends = data[at + 8 * n : at + 16 * n].view(np.uint64)
        self.blocks = data[at + 16 * n : at + 17 * n]
        self.names = data[at + 17 * n :]

    def find(self, names: list[bytes]) -> np.ndarray:
        """The place of each name, or -1. Equal digests are told apart by the stored strings."""
        wanted = digests(names)
        at = np.searchsorted(self.keys, wanted)
        found = np.full(len(names), -1, np.int64)
        for i in np.flatnonzero(at < len(self.keys)):
            j = int(at[i])
            while j < len(self.keys) and self.keys[j] == wanted[i]:
                if self.names[int(self.ends[j - 1]) if j else 0 : int(self.ends[j])].tobytes() == names[i]:
                    found[i] = j
                    break
                j += 1
        return found


def _candidates(host: str, path: str, rules: Rules) -> list[str]:
    """Every rule that could fit: the host and its parent domains, as long as rules have them, with each prefix of the path that rules use."""
    labels = host.split(".") if host else []
    hosts = [".".join(labels[-n:]) for n in rules.host_labels if n <= len(labels)]
    return [h + path[:n] for h in hosts for n in rules.path_lengths if n <= len(path)]


def judge_urls(pages: DataFrame, rules: Mapping[str, str], default: str = "allow") -> DataFrame:
    """One row per row of ``pages``: ``page_id, host, path, rule, verdict``.

    A rule ``host/path`` fits urls on its host and all subdomains whose path
    starts with the rule's; the longest fitting rule decides, and urls that no
    rule fits get ``default``. The host is lower-cased (A-Z); a NULL url or one
    without ``://`` has an empty host and path, which no rule fits.
    """
    name = _share(pages.sparkSession, rule_list(rules))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Rules(SparkFiles.get(name))
        for batch in batches:
            tried = [_candidates(h, p, known) for h, p in zip(batch["host"], batch["path"])]
            owner = np.repeat(np.arange(len(batch)), [len(x) for x in tried])
            flat = [x for xs in tried for x in xs]
            places = known.find([x.encode() for x in flat])
            rule, verdict = [None] * len(batch), [default] * len(batch)
            for i in np.flatnonzero(places >= 0):
                row = owner[i]
                if rule[row] is None or len(flat[i]) > len(rule[row]):
                    rule[row], verdict[row] = flat[i], "block" if known.blocks[places[i]] else "allow"
            yield batch.assign(rule=pd.Series(rule, batch.index, object), verdict=verdict)

    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    kind = dict(parts.dtypes)["page_id"]
    return parts.mapInPandas(judge, f"page_id {kind}, host string, path string, rule string, verdict string")
