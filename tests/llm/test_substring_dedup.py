"""Repeated passages against a plain count of all word windows."""

import collections
import random

import pytest

from memberflow.llm.substring_dedup import remove_repeated_passages


def brute(texts, width):
    words = [(t or "").encode().split() for t in texts]
    seen = collections.Counter(tuple(w[i:i + width]) for w in words for i in range(len(w) - width + 1))
    out = []
    for w in words:
        cut = {j for i in range(len(w) - width + 1) if seen[tuple(w[i:i + width])] > 1 for j in range(i, i + width)}
        out.append((len(w), len(cut), b" ".join(x for i, x in enumerate(w) if i not in cut).decode()))
    return out


@pytest.mark.parametrize("width,anchor,filter_words", [(35, 8, 1 << 12), (12, 4, 1 << 12), (12, 4, 1), (6, 6, 64)])
def test_matches_window_counts(spark, width, anchor, filter_words):
    rng = random.Random(width * 7 + filter_words)
    vocabulary = ["a", "b", "ñu", "the", "of", "x y"] + [f"w{i}" for i in range(300)]
    passages = [[rng.choice(vocabulary) for _ in range(n)] for n in (20, 40, 60, 90)]
    texts = [None, "", "  \n", "one", "a b " * 60, "a b " * 60, "the " * 200]
    for _ in range(60):
        words = []
        for _ in range(rng.randint(1, 5)):
            words += rng.choice(passages) if rng.random() < 0.4 else rng.choices(vocabulary, k=rng.randint(1, 70))
            if rng.random() < 0.4:
                words[rng.randrange(len(words))] = "edited"
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(3)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept)
           for r in remove_repeated_passages(docs, width, anchor, filter_words).collect()}
    assert [got[i] for i in range(len(texts))] == brute(texts, width)


def test_repeated_rows_and_shared_ids(spark):
    long = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, long), (1, long), (2, "short"), (2, long + " tail"), (None, "x")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(docs).collect())
    assert got == [(0, 1, 0, "x"), (1, 50, 50, ""), (1, 50, 50, ""), (2, 1, 0, "short"), (2, 51, 50, "tail")]


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
