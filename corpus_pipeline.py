"""Prepares the documents of a data folder for training: STAGES run in order, each on what the one before kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlog.llm.exact_dedup import exact_duplicates, normalised
from playlog.llm.jaccard_join import similar_classes
from playlog.llm.language_id import UNKNOWN, identify_language, train_language_network
from playlog.llm.packing import pack_pieces, token_pieces
from playlog.llm.secrets import find_secrets, redacted
from playlog.sources.tables import read_table, work_dir

CAPACITY = 2048


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in some language; those without a letter go. A missing ``lang`` gets the predicted one."""
    found = identify_language(docs, train_language_network(docs)).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("id"), "text_sha256")
    marked = docs.withColumn("digest", F.sha2(normalised("text"), 256))
    found = marked.join(kept, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("text_sha256")), "left_semi")
    repeats = Window.partitionBy("doc_id", "digest").orderBy("digest")
    return found.withColumn("turn", F.row_number().over(repeats)).where("turn = 1").select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of similar texts."""
    kept = similar_classes(docs).where("doc_id <=> class_id").select(F.col("doc_id").alias("id"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    found = find_secrets(docs, keep=docs.columns).withColumn("text", redacted(F.col("text"), F.col("secrets")))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token pieces and their places in training sequences."""
    return pack_pieces(token_pieces(docs, os.environ["TOKENIZER_DIR"], CAPACITY), CAPACITY)


STAGES = [
    ("language", with_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
