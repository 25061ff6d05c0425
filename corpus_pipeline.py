"""Prepares a document table for language-model training.

Each stage takes (spark, docs, sf_dir) and returns what it keeps, with the
columns of the documents table; the last one returns token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from memberflow.llm import decontamination, language_id, pii, sentencepiece_codec, simhash
from memberflow.session import materialize

# Below this share no learned language fits the text better than the others.
MIN_LANGUAGE_SCORE = 0.3


def _with_texts(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply an operator to the texts while all other columns travel along untouched, whatever their names.

    n_chars, if there is one, follows the new texts.
    """
    others = [c for c in docs.columns if c != "text"]
    changed = change(docs.select("text", F.struct(*others).alias("own_columns")))
    size = F.char_length("text").cast("long").alias("n_chars")
    return changed.select(*(F.col("text") if c == "text" else size if c == "n_chars" else F.col("own_columns")[c].alias(c)
                            for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that fit no language of the labelled ones.

    Without any labelled document there is nothing to tell languages by, and all stay.
    """
    model = language_id.fit_language_model(docs)
    if not model.languages:
        return docs
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return _with_texts(docs, lambda texts: language_id.identify_languages(texts, model).where(known))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts, and drop documents that consist of nothing else."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    cleaned = _with_texts(docs, lambda texts: decontamination.remove_benchmark_passages(texts, benchmark))
    return cleaned.where(F.col("text").rlike(r"[0-9A-Za-z]|[^\x00-\x7F]"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _with_texts(docs, pii.redact_personal_data)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text that is left."""
    return sentencepiece_codec.encode_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("PII", redact_personal_data),
    ("SentencePiece encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared checkpoint folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
