"""Connected components of a link table, by repeated star contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from memberflow.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Hang the larger neighbours of each node on its smallest neighbour."""
    both = links.union(links.select("b", "a")).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.min("other").alias("low")).select(
        F.col("node").alias("at"), F.least("node", "low").alias("low"))
    return both.where("other > node").join(lowest, F.col("node") == F.col("at")).select(
        F.col("other").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them; here a > b."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "at")
    moved = links.join(lowest, F.col("a") == F.col("at")).where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("at", "low")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node that it can reach.

    ``links`` has two columns of comparable ids; direction, repeats, self links
    and links with a null end do not matter.  Returns node and root, with one
    row per node that has a link to another.  Each pass is written to the
    shared checkpoint folder, and only a row count and a checksum of it come to
    the driver; the number of passes grows with the logarithm of the longest chain.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    stars = materialize(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                        .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")
    digest = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == digest or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                stars.select("b", "b").distinct())
        digest = state
        stars = materialize(_small_star(_large_star(stars)), "links")
