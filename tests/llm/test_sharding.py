import collections

from pyspark.sql import functions as F

from memberflow.llm.sharding import rendezvous_shard, shard_documents


def test_growth_only_fills_the_new_shard(spark):
    docs = spark.createDataFrame([(i, "é" * (i % 5)) for i in range(5000)] + [(1, "é")] * 3 + [(9, None)], "doc_id long, text string")
    rows = shard_documents(docs.withColumn("slot", F.lit("own")), shards=6).collect()
    assert len(rows) == 5004
    assert all(r.grown_shard in (r.shard, 6) for r in rows)
    assert 0.08 < sum(r.grown_shard == 6 for r in rows) / len(rows) < 0.21
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(6))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {(r.size, r.text_crc32) for r in rows if r.doc_id == 9} == {(8 + 8, next(r.text_crc32 for r in rows if r.doc_id == 4)), (8, 0)}


def test_shares_follow_the_weights(spark):
    keys = spark.range(20000).select(rendezvous_shard(F.col("id"), [1.0, 3.0, 0.0]).alias("s"))
    count = {r.s: r["count"] for r in keys.groupBy("s").count().collect()}
    assert set(count) == {0, 1} and 0.23 < count[0] / 20000 < 0.27


def test_empty_table(spark):
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
