"""The corpus operators applied to whole tables, with production settings.

Each query takes the session and the folder of the tables and returns one row
per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from . import automaton, decontamination, interleave, multiset_hash, near_duplicates, page_language, personal_data, secrets
from . import sentencepiece_codec, site_quality, token_alignment, url_filter, whitening

#: Hosts and paths whose pages are taken or left whatever their terms.
SITE_RULES = tuple(url_filter.Rule(*r) for r in (
    ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
    ("net/es/", "block"), ("net/fr/", "block")))

#: The host of a document's source, and its path with the language of that section.
SITE_LEVELS = ("split_part(rest.source, '/', 1)", "concat_ws('/', split_part(rest.source, '/', 2), rest.lang)")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def model_file(name: str = "piece_bpe_32k.model") -> str:
    """A tokenizer's file, by default the SentencePiece model, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def listed(spans: Column | str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by form, a digest of those found by form, and all spans."""
    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return secrets.scan_secrets(table(spark, folder, "documents")).select(
        "rest.doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in secrets.KINDS[:3]),
        F.sha2(listed(of(*secrets.KINDS[:3])), 256).alias("base_sha256"), listed("spans").alias("spans"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return multiset_hash.compare_with_edits(table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat ten words of a benchmark item, and of which items."""
    marked = decontamination.mark_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return marked.select(
        "rest.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their two-word shingles."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"), words=2, percent=80)


def site_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good, from its text and its site, and whether to keep it."""
    scored = site_quality.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"), SITE_LEVELS)
    return scored.select("rest.doc_id", "text_odds", "site_prior", "p_good", (F.col("p_good") >= 0.5).alias("kept"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page."""
    return page_language.identify_languages(table(spark, folder, "pages"), table(spark, folder, "documents"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 50-byte strings that an earlier one has."""
    return interleave.remove_repeated_bytes(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 13-word passages that an earlier one has."""
    return automaton.remove_repeated_passages(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to take, by site rules and then by the terms in their url."""
    return url_filter.judge_urls(table(spark, folder, "pages"), SITE_RULES)


def sentencepiece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and whether they decode to its text."""
    return sentencepiece_codec.encode_documents(table(spark, folder, "documents"), model_file())


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on up to 32 components of equal variance, one row for each component."""
    vectors = table(spark, folder, "embeddings")
    model = whitening.fit(vectors)
    rows = whitening.whiten(vectors, model)
    count, explained = (model.count, model.explained.tolist()) if model else (0, [])
    error = whitening.identity_error(rows, len(explained), count)
    return rows.select("vec_id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(count).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(explained).cast("array<double>"), F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece vocabulary fit together in every document."""
    return token_alignment.align_tokens(table(spark, folder, "documents"), model_file("byte_bpe_50k.json"), model_file())


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by form, a digest of those found by form, and all spans."""
    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return personal_data.find_personal_data(table(spark, folder, "documents")).select(
        "rest.doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in personal_data.BASE_KINDS),
        F.sha2(listed(of(*personal_data.BASE_KINDS)), 256).alias("base_sha256"), listed("spans").alias("spans"))
