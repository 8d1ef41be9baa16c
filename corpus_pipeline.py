"""From crawled documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept and the folder of tables, and
returns a DataFrame. ``run`` writes each result as Parquet in the shared folder and hands it to the next
stage, so a failed run loses one stage at most and every stage plans with true sizes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from streetlake.llm import langid, mixing, neardup, packing, quality
from streetlake.session import new_run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents within the fixed limits and near their language's and source's ordinary texts."""
    return quality.keep_good(docs)


def language_identification(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognised."""
    return langid.keep_identified(docs)


def near_deduplication(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return neardup.keep_one_each(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated by their source's rate, in random order."""
    return mixing.mix(docs).select(*docs.columns)


def sequence_packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", quality_rules),
    ("language identification", language_identification),
    ("near-duplicate removal", near_deduplication),
    ("source mixing", source_mixing),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
