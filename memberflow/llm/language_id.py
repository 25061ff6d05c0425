"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from memberflow.llm.wordhash import mix, text_slices

BUCKETS = 1 << 16
SIZES = (1, 2, 3, 4)
# Labelled rows used to count n-grams; prediction always covers every row.
TRAINING_ROWS = 50_000
UNKNOWN = "und"
_CHUNK = 1 << 20
_LETTER = np.frombuffer(bytes(chr(c).isalpha() for c in range(0x110000)), bool)


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def ngram_buckets(points: np.ndarray, buckets: int = BUCKETS) -> np.ndarray:
    """Buckets of all character n-grams of a text with at least one letter.

    Everything but letters counts as one space, so that digits, markup and
    punctuation say nothing about the language.
    """
    points = np.where(_LETTER[points], points, 32).astype(np.uint64)
    keep = np.ones(len(points), bool)
    keep[1:] = (points[1:] != 32) | (points[:-1] != 32)
    points = points[keep]
    found, key = [], np.zeros(len(points), np.uint64)
    for size in range(1, max(SIZES) + 1):
        if size > len(points):
            break
        key = key[:len(points) - size + 1] * np.uint64(0x110001) + points[size - 1:]
        if size in SIZES:
            found.append(mix(key + np.uint64(size)) % np.uint64(buckets))
    return np.concatenate(found).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, and the log-probability of every bucket in each of them."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the total likelihood, per n-gram on average.

        The share is taken of geometric means, so it does not saturate on long
        texts: with L languages, 1/L means that the text fits all equally well.
        """
        text = (text or "").lower()
        total, count, letters = np.zeros(len(self.languages)), 0, False
        for start in range(0, len(text), _CHUNK):
            points = _points(text[start:start + _CHUNK])
            if _LETTER[points].any():
                letters = True
                buckets = ngram_buckets(points, len(self.log_probabilities))
                total += self.log_probabilities[buckets].sum(axis=0, dtype=np.float64)
                count += len(buckets)
        if not letters or not self.languages:
            return UNKNOWN, 0.0
        share = np.exp((total - total.max()) / count)
        best = int(np.argmax(total))
        return self.languages[best], float(share[best] / share.sum())


def _count_ngrams(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                table = counts.setdefault(lang, np.zeros(buckets, np.int64))
                for start in range(0, len(text), _CHUNK):
                    points = _points(text[start:start + _CHUNK].lower())
                    if _LETTER[points].any():
                        table += np.bincount(ngram_buckets(points, buckets), minlength=buckets)
        for lang, table in counts.items():
            used = np.flatnonzero(table)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(table[used])],
                                             ["lang", "bucket", "n"])
    return run


def fit_language_model(documents: DataFrame, rows: int = TRAINING_ROWS, buckets: int = BUCKETS) -> LanguageModel:
    """Learn from the text and lang columns of about ``rows`` labelled documents, spread by hash over the table.

    Rows without text or label are left out.  The languages share one smoothing
    count per bucket and equal priors, so rare languages are not held back.
    """
    labelled = documents.select("text", "lang").where("text is not null and lang is not null")
    total = labelled.count()
    if total > rows:
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(rows / total * (1 << 30)))
    # One row per language and used bucket, however many documents were read.
    table = labelled.mapInArrow(_count_ngrams(buckets), "lang string, bucket long, n long").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(table["lang"].unique()))
    counts = np.ones((buckets, len(languages)))
    np.add.at(counts, (table["bucket"].to_numpy(np.int64), [languages.index(x) for x in table["lang"]]), table["n"].to_numpy(np.float64))
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def _predict(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [model.value.predict(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in batch.schema.names), pa.array([f[0] for f in found]), pa.array([f[1] for f in found])],
                [*batch.schema.names, "lang_pred", "score"])
    return run


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score (0 to 1) to every row of ``documents``, judging the whole text.

    Columns of these names are replaced.  A text that is null or has no letter
    is ``und`` with score 0; ties go to the first language in the alphabet.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.drop("lang_pred", "score")
    schema = StructType(list(rows.schema.fields)).add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(_predict(shared), schema)


def held_out_languages(documents: DataFrame, folds: int = 5) -> DataFrame:
    """Predict every document's language with a model that has not seen fold 0 of the ids."""
    fold = F.crc32(F.col("doc_id").cast("string")) % folds
    held = (F.coalesce(fold, F.lit(0)) == 0).alias("held_out")
    model = fit_language_model(documents.where(fold != 0))
    return identify_languages(documents.select("doc_id", held, "text"), model).select("doc_id", "held_out", "lang_pred", "score")
