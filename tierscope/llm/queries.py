"""Corpus queries: each applies one operator to a whole table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierscope.llm import (classifier, fingerprints, lexical_search, mixing, near_duplicates, nearest_vectors, packing,
                           page_text, quality_rules, secrets, token_alignment, token_counts, token_files)
from tierscope.llm.tables import read_table


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and its edited text, and compare them."""
    return fingerprints.edit_stability(read_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to, and its links."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return quality_rules.judge_documents(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from the labelled ones."""
    return classifier.classify_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in mixed order: source, pass and position of each showing."""
    return mixing.mix(read_table(spark, folder, "documents")).select("doc_id", "source", "mix_pass", "mix_position")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in each document."""
    return secrets.scan_documents(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document under a unigram vocabulary."""
    return token_counts.with_token_counts(read_table(spark, folder, "documents")).select("doc_id", "n_tokens")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document, written to token files and read back."""
    return token_files.store_and_read_tokens(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in packed sequences."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    return page_text.main_text(read_table(spark, folder, "pages"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that score highest for each benchmark item."""
    return lexical_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in each document."""
    return token_alignment.align_documents(read_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The vectors nearest to every fiftieth one, searched among all."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0))
