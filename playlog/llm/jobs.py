"""Corpus jobs over a data folder; each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm import (
    byte_pair,
    exact_dedup,
    jaccard_join,
    katz,
    language_id,
    lexical_search,
    packing,
    secrets,
    sharding,
    suffix_dedup,
    topk_search,
    url_filter,
    vector_codes,
)
from playlog.sources.tables import read_table, work_dir

CAPACITY = 2048
SHARDS = 16
URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def fold(remainder: int) -> Column:
    """Whether a document belongs to the fold that training leaves out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == remainder, F.lit(False))


def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' token pieces, packed into sequences of at most 2048 tokens."""
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir(), CAPACITY)
    return packing.pack_pieces(pieces, CAPACITY).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    network = language_id.train_language_network(docs.where(~fold(0)))
    return language_id.identify_language(docs.select("doc_id", "text"), network).select("doc_id", fold(0).alias("held_out"), "lang_pred", "score")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal text up to white space, and the one of each that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text decoded from them."""
    ranks = os.path.join(tokenizer_dir(), "byte_bpe_multi_50k.tiktoken")
    encoded = byte_pair.encode_texts(read_table(spark, data_dir, "documents"), ranks)
    return byte_pair.decode_texts(encoded, ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host and path, the url rule that fits it best, and the verdict."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of known forms and the positions of all spans."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(secrets.listed(known), 256).alias("base_sha256"),
        secrets.listed(F.col("secrets")).alias("spans"),
    )


def fixed_point_vectors(embeddings: DataFrame, scale: int, *keep: str) -> DataFrame:
    """``id``, ``vector`` of components times ``scale``, rounded down, and the columns ``keep``; incomplete vectors go."""
    real = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: F.coalesce((~F.isnan(x)) & (F.abs(x) != float("inf")), F.lit(False))
    )
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    return embeddings.where(real).select(F.col("vec_id").alias("id"), whole.alias("vector"), *keep)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches by inner product for every fiftieth embedding, over 8-bit fixed-point components."""
    vectors = fixed_point_vectors(read_table(spark, data_dir, "embeddings"), 256)
    found = topk_search.top_k_inner_product(vectors, vectors.where("id % 50 = 0"), 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without passages that an earlier document holds, as counts and a digest."""
    cut = suffix_dedup.without_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document under a word model; a fifth of them is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scores = katz.score_texts(docs, docs.where(~fold(1)))
    return scores.select("doc_id", fold(1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share at least four fifths of their five-word shingles, and each one's links."""
    return jaccard_join.similar_classes(read_table(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return lexical_search.search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), 10)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete embedding as eight codebook entries, with its error and that of all embeddings of its label."""
    vectors = fixed_point_vectors(read_table(spark, data_dir, "embeddings"), 4096, "label")
    codes, codebooks = vector_codes.compress_vectors(vectors, parts=8, entries=16, rounds=6, keep=["label"])
    labels = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        F.col("id").alias("vec_id"),
        F.array_join(F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"),
        "error",
        "label_error",
        F.sha2(F.lit(",".join(map(str, codebooks.ravel().tolist()))), 256).alias("codebooks_sha256"),
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, of 16 with near equal bytes, and its place there."""
    placed = sharding.shard_documents(read_table(spark, data_dir, "documents"), SHARDS, work_dir(spark, "slot-map"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        F.col("slot").alias("virtual_slot"),
    )
