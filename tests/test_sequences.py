"""Blocked running aggregates and gap-free numbering against plain Python."""

import random

from memberflow.operators.sequences import number_rows, running


def test_blocked_running_sums_match_python(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice([1, 2, 3]), i, rnd.randint(-5, 9)) for i in range(0, 400, 3)]
    df = spark.createDataFrame(rows, "k long, o long, v long")
    out = running(df, ["k"], "o", {"s": ("sum", "v"), "m": ("max", "v")}, block=16)
    out_ex = running(df, ["k"], "o", {"s": ("sum", "v"), "m": ("max", "v")}, block=16, inclusive=False)
    got = {(r.k, r.o): (r.s, r.m) for r in out.collect()}
    got_ex = {(r.k, r.o): (r.s, r.m) for r in out_ex.collect()}
    for k in (1, 2, 3):
        s, m = 0, None
        for _, o, v in sorted(r for r in rows if r[0] == k):
            assert got_ex[(k, o)] == (s, m)
            s, m = s + v, v if m is None else max(m, v)
            assert got[(k, o)] == (s, m)


def test_number_rows_is_gap_free_in_order(spark):
    seqs = random.Random(2).sample(range(10_000_000), 500)
    df = spark.createDataFrame([(s,) for s in seqs], "_seq long")
    got = {r._seq: r.new_id for r in number_rows(df, "_seq", start=1001, out="new_id", block=32).collect()}
    assert [got[s] for s in sorted(seqs)] == list(range(1001, 1501))
