"""Preparing a corpus for training: language, duplicates, mixing and encoding, one stage after the other.

Each stage takes the documents that the one before kept, and all but the last
return documents again, with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelmart.llm import byte_bpe, exact_dedup, jaccard_join, language_id, mixing
from panelmart.llm.jobs import tokenizer_file
from panelmart.llm.shared import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are written in one of the languages of the corpus."""
    return language_id.keep_identified(docs, language_id.train(docs))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most of its word sequences."""
    return jaccard_join.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources at their target weights: documents that the mix takes repeatedly are there as often, others not at all."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    return mixing.mixed_documents(docs, mixing.quality_weights(labels))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document in byte-level BPE."""
    return byte_bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken").read_bytes())


STAGES = [
    ("identify_language", keep_known_languages),
    ("drop_exact_duplicates", drop_exact_duplicates),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mix_sources", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each reads what the one before has written."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
