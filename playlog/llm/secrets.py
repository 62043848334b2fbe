"""Secrets in texts: known credential forms, and strings whose characters look random."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known forms, in the order in which spans with one start are listed.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
MIN_ASSIGNED = 6

# Unbroken strings of 20 or more key characters, with a digit or letters of both cases among them.
CANDIDATE = (
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9]|[a-z+/_=-]*[A-Z][A-Z+/_=-]*[a-z]|[A-Z+/_=-]*[a-z][a-z+/_=-]*[A-Z])"
    r"[A-Za-z0-9+/_=-]{20,}"
)
WINDOW = 20
# Bits per character from which a window looks random, by the characters the string is made of; the first fit counts.
# About one in a thousand random strings of 20 characters of each class stays below.
RANDOM_BITS = (
    (r"^[0-9]+$", 2.3),
    (r"^[0-9a-fA-F-]+$", 2.7),
    (r"^(?:[a-z0-9+/_=-]+|[A-Z0-9+/_=-]+)$", 3.2),
    (r"^[A-Za-z0-9+/_=-]+$", 3.48),
)
# Strings that look random but are no secrets: UUIDs, placeholders, counting sequences, slugs of lower-case words,
# and words without digits in which every capital begins a word.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i)example|placeholder|x{6}",
    r"(?i)0123456789|abcdefghij",
    r"^[a-z]+([-_/][a-z]+)*[-_/]?[0-9]*/?$",
    r"^(?!.*(?:[0-9]|[A-Z](?![a-z]{2})))",
)

SPAN = "struct<start:int,rank:int,end:int,kind:string>"
# Candidate characters have codes 43 to 122.
FIRST_CODE, N_CODES = 43, 80
NOTHING = -1
# Matches that are placed together.
BLOCK = 256


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _blocks(items: Column) -> Column:
    """Numbers of the blocks of at most ``BLOCK`` neighbouring ``items``, which must not be empty."""
    return F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int"))


def _block(items: Column, k: Column) -> Column:
    return F.slice(items, k * BLOCK + 1, F.lit(BLOCK))


def _running(items: Column, first: Column, add: Callable[[Column, Column], Column]) -> Column:
    """``first``, then the value after each block of ``items``; it grows by ``add(value, item)``."""
    return F.aggregate(
        _blocks(items), F.array(first), lambda out, k: F.concat(out, F.array(F.aggregate(_block(items, k), F.element_at(out, -1), add)))
    )


def _spans(text: Column, pattern: str, rank: int, kind: str, value_group: int = 0, min_length: int = 0) -> Column:
    """Matches of ``pattern`` as spans with their ``value``: the texts between matches give the positions.

    Lengths are added up over blocks of matches first, then inside each block, so that work stays in proportion to the matches.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits))
    parts = F.transform(
        F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), values.alias("value")),
        lambda m: F.struct(F.length(m["gap"]).alias("gap"), F.length(m["hit"]).alias("hit"), m["value"].alias("value")),
    )

    def place(s: Column, m: Column) -> Column:
        start = s["pos"] + m["gap"]
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), (start + m["hit"]).alias("end"), F.lit(kind).alias("kind"), m["value"].alias("value")
        )
        return F.struct((start + m["hit"]).alias("pos"), F.concat(s["out"], F.array(span)).alias("out"))

    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")
    found = _with(
        parts,
        lambda p: F.flatten(
            F.transform(
                _running(p, F.lit(0), lambda pos, m: pos + m["gap"] + m["hit"]),
                lambda pos, k: F.aggregate(_block(p, k), F.struct(pos.alias("pos"), none.alias("out")), place, lambda s: s["out"]),
            )
        ),
    )
    return F.when(text.rlike(pattern), F.filter(found, lambda m: F.length(m["value"]) >= min_length)).otherwise(none)


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``window`` neighbouring characters of ``value``.

    The window slides by one character a step: the entering and the leaving
    character change two counts, and ``sum(c * log2 c)`` changes by their terms.
    """

    def term(c: Column) -> Column:
        return F.when(c > 1, c * F.log2(c)).otherwise(F.lit(0.0))

    def step(s: Column, at: Column) -> Column:
        enters, leaves = at["enters"], at["leaves"]
        before = F.get(s["counts"], enters)
        gone = F.when(leaves >= 0, F.get(s["counts"], leaves) + F.when(leaves == enters, 1).otherwise(0)).otherwise(F.lit(0))
        total = s["total"] + term(before + 1) - term(before) + F.when(leaves >= 0, term(gone - 1) - term(gone)).otherwise(F.lit(0.0))
        counts = F.transform(
            s["counts"], lambda c, k: c + F.when(k == enters, 1).otherwise(0) - F.when(k == leaves, 1).otherwise(0)
        )
        bits = F.when(leaves >= NOTHING, F.log2(F.lit(float(window))) - total / window).otherwise(F.lit(0.0))
        return F.struct(counts.alias("counts"), total.alias("total"), F.greatest(s["top"], bits).alias("top"))

    start = F.struct(F.array_repeat(F.lit(0), N_CODES).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("top"))
    # The codes beside themselves, shifted by the window: what enters and what leaves. Until the window is full, nothing counts.
    codes = F.transform(F.slice(F.split(value, ""), F.lit(1), F.length(value)), lambda c: F.ascii(c) - FIRST_CODE)
    filling = F.concat(F.array_repeat(F.lit(NOTHING - 1), window - 1), F.array(F.lit(NOTHING)))
    moves = _with(codes, lambda c: F.arrays_zip(c.alias("enters"), F.slice(F.concat(filling, c), F.lit(1), F.size(c)).alias("leaves")))
    return F.aggregate(moves, start, step, lambda s: s["top"])


def find_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED, keep: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, text`` and ``secrets``, an array of spans ``(start, rank, end, kind)``.

    Positions count characters, ``end`` is exclusive, and spans are ordered by
    start, then kind: ``assign`` (a password, secret, token or key being given a
    value), ``access`` (access key ids), ``hex`` (long hexadecimal strings) and
    ``entropy``: unbroken strings in which some window of 20 characters reaches
    the entropy that random strings of their character class have. Patterns in
    ``allowed`` suppress only spans of the last kind. A NULL or empty text has
    no secrets. Of other columns of ``docs`` only those named in ``keep`` are returned.
    """
    text = F.col("text")
    harmless = "|".join(f"(?:{p})" for p in allowed) or r"(?!)"
    suspicious = F.filter(
        _spans(text, CANDIDATE, 3, "entropy"),
        lambda s: (~s["value"].rlike(harmless))
        & (window_entropy(s["value"]) >= F.coalesce(*[F.when(s["value"].rlike(made_of), bits) for made_of, bits in RANDOM_BITS])),
    )
    known = [
        _spans(text, ASSIGN, 0, "assign", value_group=2, min_length=MIN_ASSIGNED),
        _spans(text, ACCESS, 1, "access"),
        _spans(text, HEX, 2, "hex"),
    ]
    spans = F.transform(
        F.concat(*known, suspicious),
        lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")),
    )
    rest = [c for c in keep if c not in ("doc_id", "text", "secrets")]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *rest)
    return texts.select("doc_id", "text", *rest, F.sort_array(spans).alias("secrets"))


def redacted(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with each of the ``secrets``, ordered by start, replaced by ``mark``; overlapping spans get one mark."""

    def section(spans: Column, k: Column, begin: Column, end: Column) -> Column:
        """The text from ``begin`` to ``end`` without the spans of block ``k``."""
        return _with(
            F.substring(text, begin + 1, end - begin),
            lambda part: F.aggregate(
                _block(spans, k),
                F.struct(begin.alias("pos"), F.lit("").alias("out")),
                lambda s, m: F.struct(
                    F.greatest(s["pos"], m["end"]).alias("pos"),
                    F.when(m["start"] >= s["pos"], F.concat(s["out"], F.substring(part, s["pos"] - begin + 1, m["start"] - s["pos"]), F.lit(mark)))
                    .otherwise(s["out"])
                    .alias("out"),
                ),
                lambda s: s["out"],
            ),
        )

    def cut(spans: Column) -> Column:
        reached = _running(spans, F.lit(0), lambda pos, m: F.greatest(pos, m["end"]))
        return _with(
            reached,
            lambda r: F.concat(
                F.array_join(F.transform(_blocks(spans), lambda k: section(spans, k, F.get(r, k), F.get(r, k + 1))), ""),
                F.substring(text, F.element_at(r, -1) + 1, F.length(text)),
            ),
        )

    return F.when(F.size(secrets) > 0, _with(secrets, cut)).otherwise(text)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
