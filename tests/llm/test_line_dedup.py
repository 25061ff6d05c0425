"""Repeated lines against a plain dictionary of all lines."""

import random

import numpy as np
import pytest

from memberflow.llm.line_dedup import PerfectHash, build_line_index, remove_repeated_lines


def key(line):
    return line.strip(" \t\n\r\x0b\x0c").translate({c: c + 32 for c in range(65, 91)})


def plain(rows):
    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders.setdefault(key(line), set()).add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if min(holders.get(key(x), {doc_id})) == doc_id]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def collected(result):
    return sorted((r.doc_id, r.n_lines, r.n_dropped, r.kept) for r in result.collect())


@pytest.mark.parametrize("common_lines", [1, 4, 1 << 16])
def test_matches_a_dictionary(spark, common_lines):
    rng = random.Random(common_lines)
    shared = ["All rights reserved", "  ALL rights RESERVED\t", "short", "ÄÖÜäöüßéè", "ÄÖÜäöüßéèñ", "äöüäöüßéèñ", "all rights reserved ",
              "\x1f0123456789", "x" * 70_000, ""] + [f"notice number {i}" for i in range(60)]
    rows = [(0, None), (1, ""), (2, "\n"), (3, "All rights reserved\nall rights reserved"), (4, "notice number 1\r\n" * 500)]
    for i in range(5, 300):
        rows.append((i, "\n".join(rng.choice(shared) if rng.random() < 0.5 else f"line {rng.random()}" for _ in range(rng.randint(1, 12)))))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*row, 7) for row in rows], "doc_id long, text string, shard int").repartition(5)
    assert collected(remove_repeated_lines(docs, build_line_index(docs, common_lines=common_lines))) == plain(rows)


def test_shared_and_missing_ids(spark):
    line = "this line is shared"
    docs = spark.createDataFrame([(1, line), (1, line), (1, f"{line}\nmore"), (None, line), (None, f"{line}\nown words here")], "doc_id long, text string")
    got = [(r.doc_id, r.n_dropped, r.kept) for r in remove_repeated_lines(docs).collect()]
    assert sorted(got, key=str) == sorted([(1, 0, line), (1, 0, line), (1, 0, f"{line}\nmore"), (None, 1, ""), (None, 1, "own words here")], key=str)
    assert remove_repeated_lines(docs.limit(0)).collect() == []


def test_stored_index_serves_later_documents(spark):
    old = spark.createDataFrame([(1, "a common footer"), (2, "a common footer"), (3, "seen only once")], "doc_id long, text string")
    new = spark.createDataFrame([(9, "a common footer\nseen only once"), (10, "seen only once")], "doc_id long, text string")
    index = build_line_index(old)
    assert collected(remove_repeated_lines(new, index)) == [(9, 2, 1, "seen only once"), (10, 1, 0, "seen only once")]
    assert collected(remove_repeated_lines(new, index, min_documents=3))[0][2] == 0


def test_every_key_has_its_own_place():
    keys = np.random.default_rng(5).integers(0, 1 << 63, (5000, 2), np.uint64)
    keys[:2500, 0] = 7
    keys[2500:, 1] = 9
    assert sorted(PerfectHash.build(keys).find(keys)) == list(range(5000))
