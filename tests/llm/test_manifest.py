"""Manifests against a plain recursive tree over sorted rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from memberflow.llm.manifest import DOCUMENT_COLUMNS, dataset_manifest, folded_root, manifest_report, row_digest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree int"


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(doc_id, text, lang, source, n_chars):
    values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
    return h("".join(values))


def climb(nodes, fanout):
    """The root, and for each node the siblings on its way."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places):
            run = place - place % fanout
            path.append(("".join(nodes[run:place]), "".join(nodes[place + 1:run + fanout])))
        places = [p // fanout for p in places]
        nodes = [h("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


def plain(rows, fanout):
    trees = {}
    for row in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(row[2], []).append((row[0], leaf_of(*row[:5])))
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    below = {n: climb([leaf for _, leaf in trees[n]], fanout) for n in names}
    root, above = climb([below[n][0] for n in names], fanout)
    return {doc_id: (leaf, below[n][0], root, path + top) for n, top in zip(names, above)
            for (doc_id, leaf), path in zip(trees[n], below[n][1])}


@pytest.mark.parametrize("fanout,levels", [(2, 10), (2, 2), (3, 1), (5, 2)])
def test_matches_a_plain_tree(spark, fanout, levels):
    rng = random.Random(fanout * levels)
    langs = ["en"] * 6 + ["de", "fr", "", None, "ß", "zz", "\U00010000", "￿"]
    rows = [(i, rng.choice([None, "", "one", "ä" * 9, "x" * 50_000]), rng.choice(langs), rng.choice([None, "web"]), rng.choice([None, 3]), 1)
            for i in rng.sample(range(-50, 10_000), 230)]
    rows.append((-99, "alone", "single", "s", 5, 1))
    found = dataset_manifest(spark.createDataFrame(rows, SCHEMA).repartition(7), fanout=fanout, block_levels=levels).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found} == plain(rows, fanout)
    assert len(found) == len(rows)


def test_changed_copies_do_not_lead_to_the_root(spark):
    rows = [(i, f"text {i}", "en" if i % 3 else None, "web", None if i % 5 == 0 else i, 1) for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = F.when(F.col("doc_id") % 2 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    received = row_digest([changed if c == "n_chars" else F.col(c) for c in DOCUMENT_COLUMNS])
    got = {r.doc_id: r for r in manifest_report(docs, received).collect()}
    assert {i for i, r in got.items() if not r.verified} == {i for i in range(60) if i % 2 == 0 and i % 5}
    expected = plain(rows, 2)
    assert all(r.proof_sha256 == h("".join(a + b for a, b in expected[i][3])) for i, r in got.items())
    assert all((r.folded_root == r.root) == r.verified for r in got.values())


def test_repeated_rows_and_small_tables(spark):
    row = (1, "a", "en", "web", 1, 1)
    copies = dataset_manifest(spark.createDataFrame([row, row, (None, "b", "en", "web", 1, 1)], SCHEMA))
    assert [r.ok for r in copies.select((folded_root(F.col("leaf"), F.col("proof")) == F.col("root")).alias("ok")).collect()] == [True] * 3
    one = manifest_report(spark.createDataFrame([row], SCHEMA)).first()
    assert one.leaf == one.subroot == one.root == one.folded_root == leaf_of(*row[:5]) and one.proof_sha256 == h("")
    assert manifest_report(spark.createDataFrame([], SCHEMA)).collect() == []
