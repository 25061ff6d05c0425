"""Corpus jobs: each reads whole stored tables and applies one operator with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from memberflow.llm import (decontamination, fingerprints, html_extraction, language_id, line_dedup, pii,
                            sentencepiece_codec, sharding, simhash, substring_dedup, token_alignment, url_filter)
from memberflow.llm.url_filter import ALLOW, BLOCK, UrlRule

# Hosts and paths that the crawl takes or leaves.
URL_RULES = (
    UrlRule("org", "/", ALLOW),
    UrlRule("example.org", "/es/", BLOCK),
    UrlRule("example.org", "/en/1", BLOCK),
    UrlRule("com", "/fr/", ALLOW),
    UrlRule("com", "/de/", BLOCK),
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in passages of 35 words found elsewhere."""
    return substring_dedup.repeated_passage_report(_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The training shard of every document, now and with one more shard."""
    return sharding.shard_documents(_table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of every document whose fingerprint is close to another's."""
    return simhash.near_duplicate_groups(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark items each document repeats, and how many of its words."""
    return decontamination.contamination_report(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every crawled page."""
    return html_extraction.extract_pages(_table(spark, root, "pages"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each crawled page's address is allowed, and by which rule."""
    return url_filter.judge_urls(_table(spark, root, "pages"), URL_RULES).drop("url")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that one fifth of them can test."""
    return language_id.held_out_languages(_table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The token ids of every document, each checked by decoding."""
    return sentencepiece_codec.encode_documents(_table(spark, root, "documents"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of edited versions, with their likeness."""
    return fingerprints.fingerprint_edits(_table(spark, root, "documents"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Places of personal data in every document."""
    return pii.personal_data_report(_table(spark, root, "documents"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return token_alignment.alignment_report(_table(spark, root, "documents"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the lines that an earlier one holds."""
    return line_dedup.repeated_line_report(_table(spark, root, "documents"))
