import hashlib
import random

from pyspark.sql import functions as F

from memberflow.llm import fingerprints
from memberflow.llm.fingerprints import combine, fingerprint, fingerprint_edits, fingerprint_text, likeness


def test_order_and_edits_of_paragraphs(spark):
    rows = [("One. Two.\nThree.\n\nFour", "Four\nOne. Two.\nThree.", "Three.\nFour", "One. Two.")]
    df = spark.createDataFrame(rows, "a string, b string, rest string, part string")
    a, b, rest, part = (fingerprint(F.col(c)) for c in df.columns)
    got = df.select(*(fingerprint_text(x) for x in (a, b, combine(rest, part), combine(a, part, -1), rest))).first()
    assert got[0] == got[1] == got[2] != got[3] == got[4]


def test_likeness_follows_shared_sentences(spark):
    rng = random.Random(8)
    rows = []
    for n in (10, 60, 300, 4000):
        text = [f"Sentence {rng.random()}." for _ in range(n)]
        other = [f"Other {rng.random()}." for _ in range(n)]
        for kept in (0, n // 2, n):
            rows.append((" ".join(text), " ".join(text[:kept] + other[kept:]), kept / (2 * n - kept)))
    df = spark.createDataFrame(rows, "a string, b string, share double")
    for r in df.select("share", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near")).collect():
        assert abs(r.near - r.share) < 0.12


def test_edited_texts(spark):
    rng = random.Random(9)
    ids = rng.sample(range(-50, 10**12), 300) + list(range(400))
    texts = {i: rng.choice([None, "", "é", "Ab😀\n" * rng.randint(0, 30), f"{i}. Text.\nMore {i} text"]) for i in ids}
    rows = fingerprint_edits(spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, block int")).collect()
    order = sorted(texts, reverse=True)
    assert len(rows) == len(order)
    for r in rows:
        text, following = texts[r.doc_id] or "", texts[order[(order.index(r.doc_id) + 1) % len(order)]] or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert (r.fingerprint == r.edited_fingerprint) == (sorted(filter(None, text.split("\n"))) == sorted(filter(None, edited.split("\n"))))


def test_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "aaa"), (1, "aaa"), (None, "bbb")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.near_next) for r in fingerprint_edits(docs).collect())
    assert got == [(0, 0.0), (1, 0.0), (1, 1.0)]
    assert fingerprint_edits(docs.limit(0)).collect() == []


def test_one_far_id_leaves_the_ranges_even(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "_BLOCK_ROWS", 10)
    ids = [*range(400), 10**12, -10**15]
    rows = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.next.doc_id for r in fingerprints.with_following(rows).collect()}
    order = sorted(ids, reverse=True)
    assert found == dict(zip(order, order[1:] + order[:1]))
    sizes = rows.groupBy(fingerprints.range_of(rows)).count().collect()
    assert len(sizes) > 30 and max(r["count"] for r in sizes) <= 20
