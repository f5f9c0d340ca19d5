"""Prepare the document table for training.

Each stage takes what the one before it kept: documents of poor quality go, one
document of each group of near copies stays, documents that hold benchmark
questions go, and the rest is encoded as piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feeledger.llm import decontaminate, near_duplicates, pieces, quality_rules
from feeledger.llm.common import documents, stored
from feeledger.llm.tokens import read_file


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.keep_good(docs, quality_rules.read_labels(spark, sf_dir))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.keep_one(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark questions."""
    return decontaminate.drop_leaks(docs, decontaminate.read_benchmark(spark, sf_dir))


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their piece ids."""
    return pieces.encode_texts(docs, read_file(pieces.MODEL_FILE))


STAGES = [("quality rules", good_documents), ("near duplicates", distinct_documents), ("decontamination", clean_documents), ("piece encoding", encoded_documents)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, each written to the shared folder and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
