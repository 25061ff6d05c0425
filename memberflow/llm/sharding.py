"""Weighted rendezvous sharding of records by a stable key.

Every shard draws a score from a hash of the record's key and its own number;
the record goes to the shard with the highest score.  The choice depends on
nothing but the key and the list of weights, so adding a shard moves only the
records that the new shard wins, and raising a weight only draws records in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

# Rows of one shard are numbered in this many independent blocks.
SLOT_BLOCKS = 512


def shard_score(key: Column, shard: int, weight: float = 1.0) -> Column:
    """The score of ``shard`` for ``key``: ``weight / -ln(u)``, with u in (0, 1) hashed from both."""
    unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
    return F.lit(float(weight)) / -F.log(unit)


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The number of the shard, from 0, that wins ``key``.

    A shard's share of keys is its share of the total weight; weight 0 gets
    none.  Equal scores go to the lower number.  Null keys share one shard.
    """
    if not any(w > 0 for w in weights) or min(weights) < 0:
        raise ValueError("weights must not be negative, and one must be positive")
    bids = [F.struct(shard_score(key, i, w).alias("score"), F.lit(-i).alias("shard"))
            for i, w in enumerate(weights) if w > 0]
    best = F.greatest(*bids) if len(bids) > 1 else bids[0]
    return (-best["shard"]).cast("int")


def number_slots(df: DataFrame, shard: str, order: Sequence[str], out: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, as column ``out`` (replaced if present).

    A shard's rows are dealt into hash blocks of the ``order`` columns; each
    block is numbered by itself and shifted by the sizes of the blocks before
    it, so that no task holds a whole shard.  Rows that agree in every
    ``order`` column are interchangeable.
    """
    rows = df.drop(out).withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(SLOT_BLOCKS)).cast("int"))
    before = Window.partitionBy("_shard").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(F.col(shard).alias("_shard"), F.col("_block").alias("_at")).count()
    starts = sizes.select("_shard", "_at", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(shard, "_block").orderBy(*order)
    numbered = rows.withColumn("_row", F.row_number().over(inside))
    # One row per shard and block: its size is bounded by the two counts.
    joined = numbered.join(F.broadcast(starts), (F.col(shard) == F.col("_shard")) & (F.col("_block") == F.col("_at")))
    return joined.withColumn(out, F.col("_start") + F.col("_row") - 1).drop("_block", "_shard", "_at", "_start", "_row")


def shard_documents(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Place every document in one of ``shards`` equal shards by its ``doc_id``.

    Returns doc_id, size (UTF-8 bytes of the text plus 8 for the id),
    text_crc32, law (``key``: the id and the shard count decide), shard, slot
    (gapless from 0 in each shard) and grown_shard, the shard with one more
    shard in place.  A null text counts as empty; repeated rows all stay, each
    with its own slot; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = documents.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), rendezvous_shard(F.col("doc_id"), [1.0] * shards).alias("shard"))
    numbered = number_slots(placed, "shard", ["doc_id", "text_crc32", "size"])
    return numbered.withColumn("grown_shard", rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)))
