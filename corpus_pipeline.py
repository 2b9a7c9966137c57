"""Prepare a document table for training, stage by stage.

Every stage takes the documents that the stage before it stored and returns
those that it keeps, with all their columns; the last one returns tokens.  Run
the whole of it with ``run(spark, folder)``, where the folder holds the tables
``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlake.llm import decontamination, near_duplicates, secrets, sentencepiece_codec, site_quality
from marketlake.llm.queries import SITE_LEVELS, model_file, table
from marketlake.llm.store import folded, stored, unfolded


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely good than not, by their text and their site."""
    return site_quality.good_documents(docs, table(spark, sf_dir, "labels"), SITE_LEVELS)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Of rows that repeat both id and text, one stays.
    """
    dropped = near_duplicates.near_duplicate_groups(docs).where("NOT kept").select("doc_id").distinct()
    once = folded(docs.join(dropped, "doc_id", "left_anti")).withColumns(
        {"doc_id": F.col("rest.doc_id"), "text_hash": F.xxhash64("text")}).dropDuplicates(["doc_id", "text_hash"])
    return unfolded(once, docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no ten words of a benchmark item."""
    return decontamination.without_contamination(docs, table(spark, sf_dir, "benchmark"))


def documents_without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret in their text."""
    return secrets.redact_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return sentencepiece_codec.encode_documents(docs, model_file())


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("secret scan", documents_without_secrets),
    ("tokenisation", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
