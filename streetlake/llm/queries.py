"""The corpus operators over the tables of one folder, with production settings.

Each query takes the session and the folder that holds the Parquet tables, and returns one row per
document or page with narrow columns; the operators themselves return texts, spans and sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlake.llm import (
    centroids,
    decontaminate,
    divergence,
    fingerprint,
    langid,
    licenses,
    maxent,
    mixing,
    neardup,
    packing,
    quality,
    tokencount,
    urls,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every text and whether the quality rules keep it."""
    return quality.judge(_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge(_table(spark, tables_dir, "pages"), rules)


def _vocabulary(name: str) -> str:
    """A file of the folder of public tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return packing.pack(_table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.tiktoken"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents repeated and shuffled so that small sources weigh more than their size."""
    return mixing.mix(_table(spark, tables_dir, "documents"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return tokencount.count_tokens(_table(spark, tables_dir, "documents"), _vocabulary("piece_bpe_32k.model"))


def license_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that are a known licence text, and those with a line that is a licence notice."""
    return licenses.scan(_table(spark, tables_dir, "documents"), licenses.known_licenses(spark))


def _tail_replaced(text: str, following: str) -> str:
    n = len(text) // 3
    return text[:len(text) - n] + following[:n]


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every text and of an edit of it: its last third replaced from the next document."""
    found = fingerprint.compare_with_next(_table(spark, tables_dir, "documents"), _tail_replaced)
    return found.select("doc_id", "n_chars", F.col("edited").alias("edited_sha256"), "fingerprint",
                        "edited_fingerprint", "near_edited", "near_next")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their three-word shingles."""
    return neardup.near_duplicates(_table(spark, tables_dir, "documents"), n_words=3, percent=85)


def _fold(of: int):
    """Which of ``of`` folds a document is in, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % of, F.lit(0))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every text, learned from two thirds of the labelled documents."""
    docs = _table(spark, tables_dir, "documents")
    found = langid.identify(docs, langid.train(docs.where(_fold(3) != 1)))
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every text under a model of four fifths of the documents."""
    docs = _table(spark, tables_dir, "documents")
    found = maxent.learn_and_score(docs, docs.where(_fold(5) != 1))
    return found.withColumn("held_out", _fold(5) == 1).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every source's wording lies from its language's other sources, and the terms it uses more than its language."""
    return divergence.audit(_table(spark, tables_dir, "documents"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest of eight centroids for every complete embedding, after ten rounds."""
    return centroids.cluster(_table(spark, tables_dir, "embeddings"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats ten or more words in a row of a benchmark item."""
    return decontaminate.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
