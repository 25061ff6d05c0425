"""Benchmark passages against a plain window search."""

import hashlib
import random
import re

import numpy as np

from memberflow.llm import decontamination
from memberflow.llm.decontamination import FMIndex, contamination_report, find_benchmark_passages


def test_index_finds_all_occurrences():
    rng = np.random.default_rng(4)
    text = rng.integers(1, 5, 500)
    index = FMIndex(text)
    phrases = np.array([[a, b, c] for a in range(1, 6) for b in range(1, 5) for c in range(1, 5)])
    got = sorted(zip(*(x.tolist() for x in index.find(phrases))))
    assert got == [(p, i) for p, phrase in enumerate(phrases) for i in range(498) if (text[i:i + 3] == phrase).all()]


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain(text, items, size=10):
    doc, hit, found = words(text), set(), set()
    for item, phrase in items:
        w = words(phrase)
        n = min(size, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            for j in range(len(doc) - n + 1):
                if doc[j:j + n] == w[i:i + n]:
                    found.add(item)
                    hit |= set(range(j, j + n))
    names = ",".join(sorted(map(str, found)))
    return len(doc), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(), bool(hit)


def test_report_matches_plain_search(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = ["the", "of", "Ñu", "é", "42", "it's"] + [f"w{i}" for i in range(40)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([12, 25, 40])))) for i in range(2, 14)]
    items += [(14, "alone"), (15, "two Words"), (16, ""), (17, None), (2, "again " * 12), (18, items[0][1])]
    texts = [None, "", "... !", "ALONE", "not two, words", "again " * 30, "x" * 50_000]
    for _ in range(40):
        parts = rng.choices(vocabulary, k=rng.randint(0, 40))
        for _ in range(rng.randint(0, 3)):
            source = (rng.choice(items)[1] or "").split()
            at = rng.randrange(len(source) or 1)
            parts[len(parts) // 2:len(parts) // 2] = source[at:at + rng.randint(5, 20)]
        texts.append(rng.choice([" ", "-", ", "]).join(parts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string").repartition(2)
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = {i: plain(t, items) for i, t in enumerate(texts)}
    for block in (10**6, 30):
        monkeypatch.setattr(decontamination, "ITEM_BLOCK_WORDS", block)
        assert {r[0]: tuple(r)[1:] for r in contamination_report(docs, bench).collect()} == want
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 500)
    assert {r[0]: tuple(r)[1:] for r in contamination_report(docs, bench).collect()} == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text here")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r["items"], r.spans) for r in find_benchmark_passages(docs, none).collect()] == [(3, [], [])]
    assert contamination_report(docs.limit(0), none).collect() == []
