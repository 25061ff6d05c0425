"""SimHash groups against a comparison of all fingerprints."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from memberflow.llm.components import components
from memberflow.llm.simhash import anchor_copies, linked_fingerprints, near_duplicate_groups, simhash


def test_every_word_has_one_home_and_meets_its_neighbours():
    rng = np.random.default_rng(1)
    prints = rng.integers(-2**63, 2**63, 300)
    rows, homes, _ = anchor_copies(prints, 0)
    assert (rows == np.arange(300)).all()
    for bits in (0, 1, 2):
        other = prints.copy()
        for i in range(300):
            for b in rng.choice(64, bits, replace=False):
                other[i] ^= np.int64(np.uint64(1 << int(b)).astype(np.int64))
        at, anchors, _ = anchor_copies(other, 2)
        assert len(set(zip(at.tolist(), anchors.tolist()))) == len(at)
        assert set(zip(range(300), homes.tolist())) <= set(zip(at.tolist(), anchors.tolist()))


def test_links_match_all_pairs(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(50)}
    for p in list(prints):
        for _ in range(4):
            p ^= 1 << rng.randrange(64)
            prints.add(p)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints] + [0]
    got = {(r.print, r.other) for r in linked_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long")).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}


def test_copies_are_never_broadcast(spark, tmp_path, capsys):
    path = str(tmp_path / "prints")
    spark.range(1000).select(F.xxhash64("id").alias("print")).write.parquet(path)
    linked_fingerprints(spark.read.parquet(path)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(7, 7), (100, 90), (90, 100), (None, 3)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 100: 90}


def plain(text, size=3):
    words = text.encode().lower().split()
    runs = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_and_fingerprints(spark):
    rng = random.Random(3)
    base = [f"word{i}" for i in range(400)]
    texts = {5: None, 6: "", 7: " \n ", 8: "One TWO", 9: "one two", 10: "x" * 100_000}
    for i in range(20, 50):
        words = rng.sample(base, 300) if i % 3 else base[:300]
        words = words[:]
        words[rng.randrange(300)] = f"edit{i}"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(9, "one two", "x")], "doc_id long, text string, root string")
    rows = near_duplicate_groups(docs).collect()
    assert len(rows) == len(texts) + 1
    prints = {i: plain(t or "") for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        group = {i: min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 2) for i in texts}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{prints[i]:016x}", group[i]) for i in texts}
    assert simhash("a b " * 70_000) == plain("a b " * 70_000)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
