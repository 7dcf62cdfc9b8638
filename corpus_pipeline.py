"""Cleaning and packing a text corpus, stage by stage.

Each stage takes the documents that the one before kept, and its result is
written as Parquet before the next one reads it, so a stage can be run again
on its own. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkit.llm import jaccard, packing, personal_data, quality_model, quality_rules, storage


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return quality_model.good_documents(docs, quality_model.fit(docs, labels))


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.kept_documents(docs, "v1")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near copies (five-word shingles,
    at least 80% in common)."""
    return jaccard.one_of_each_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, personal data and terms that disclose it masked."""
    return personal_data.sanitised(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens as pieces of training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", drop_rule_breakers),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = storage.documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = storage.stored_alone(spark, partial(stage, spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
