"""Corpus jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridematch.llm import decontamination, html_text, line_dedup, merkle, mixing, ngram_join, pii, quality_model, quality_rules, simhash, url_filter, vector_codes
from ridematch.sources.tables import table_path


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, as counts and spans."""
    return pii.personal_data_digest(spark.read.parquet(table_path(data_dir, "documents")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measurements and verdict of every document."""
    return quality_rules.apply_rules(spark.read.parquet(table_path(data_dir, "documents")))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return mixing.mix_sources(spark.read.parquet(table_path(data_dir, "documents")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block verdict of every page."""
    return url_filter.judge_urls(spark.read.parquet(table_path(data_dir, "pages")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality score of every document."""
    documents, labels = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "labels"))
    return quality_model.score_quality(documents, labels)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_main_text(spark.read.parquet(table_path(data_dir, "pages")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return ngram_join.near_duplicate_groups(spark.read.parquet(table_path(data_dir, "documents")))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every document without lines that repeat earlier ones."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return line_dedup.remove_repeated_lines(documents).select("doc_id", "text", "removed_lines")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in each document."""
    documents, benchmark = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "benchmark"))
    return decontamination.find_leaks(documents, benchmark)


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short code and coding error of every embedding."""
    return vector_codes.compress_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of every document, and whether the proof notices lost line breaks."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return merkle.manifest(documents, merkle.without_line_breaks(documents))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and its group of similar fingerprints."""
    return simhash.similar_fingerprints(spark.read.parquet(table_path(data_dir, "documents")))
