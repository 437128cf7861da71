"""The corpus jobs as functions of a session and a table folder.

Each reads its whole table (documents, labels or benchmark) and returns a small
row for each document or piece. Models learn from four fifths of the documents, told
apart by a checksum of doc_id, so that the rest shows how well they do.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (decontaminate, language, language_model, lexical_search, line_dedup, near_dedup, packing, quality, secret_scan,
               source_audit, substring_dedup, toxicity)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5, F.lit(0))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures, fixed limits and robust outlier verdict of each document."""
    return (quality.judged(_table(spark, data_dir, "documents"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in documents."""
    return (decontaminate.benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
            .select("doc_id", "item_id", "first_word", "n_words", "n_equal"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document."""
    docs = _table(spark, data_dir, "documents")
    network = toxicity.fit(docs, _table(spark, data_dir, "labels"), _fold() != 0)
    return toxicity.scored(docs, network).select("doc_id", (_fold() == 0).alias("held_out"), "score", "predicted")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document."""
    docs = _table(spark, data_dir, "documents")
    return (language.identified(docs, language.learn(docs, _fold() != 0))
            .select("doc_id", (_fold() == 0).alias("held_out"), "lang_pred", "score", "accepted"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under a word-pair model."""
    return (language_model.score_held_out(_table(spark, data_dir, "documents"), _fold() != 1)
            .withColumn("held_out", _fold() == 1)
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of each piece of a document in the training sequences."""
    return packing.packed(_table(spark, data_dir, "documents"), tokenizer_path(), with_ids=False)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when later copies of passages are deleted."""
    cleaned = line_dedup.without_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", F.size(F.split("text", "\n")).alias("n_lines_left"), F.size("removed_lines").alias("n_removed"),
                          "removed_lines", F.sha2("text", 256).alias("kept_sha256"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when all repeated 200-byte strings go."""
    return (substring_dedup.without_repeats(_table(spark, data_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near duplicates of each document."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: how many of each general kind, and where all of them are."""
    general = [rule.kind for rule in secret_scan.GENERAL_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter(secrets, lambda s: s["kind"].isin(*kinds))

    secrets = F.col("secrets")
    counts = [F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in general]
    return (secret_scan.with_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
            .select("doc_id", *counts, F.sha2(listed(of(*general)), 256).alias("base_sha256"),
                    listed(secrets).alias("spans")))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return source_audit.divergence(_table(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
