"""A Merkle manifest of a dataset: digests that tie every row to one root.

Rows are leaves, ordered in a tree for each value of a column; the roots of
these trees are the leaves of the top tree.  The leaves of a tree are dealt in
blocks of equal size, so that each block works out its own subtree.  Above them
the blocks exchange digests like a butterfly: in each round one block from each
of the neighbouring subtrees meet, swap the digests of their subtrees, and all
of them compute the parent.  After the last round every block has the root and
its own path to it, and nothing has to be sent down the tree.

With its path, a row can be checked against the root without the other rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from memberflow.session import materialize

FANOUT = 2
# Levels of the subtree that one block works out.
BLOCK_LEVELS = 10
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<left: string, right: string>>"


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of the values, each led by its size in bytes; a null is a dash."""
    texts = [c.cast("string") for c in columns]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to along its path."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def _number(rows: DataFrame, *order: str) -> DataFrame:
    """Number the rows of each tree from 0 (``at``) and count them (``width``)."""
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # The upper bits of these numbers are the partition, the lower 33 the place in it.
    ordered = materialize(ordered.withColumn("seq", F.monotonically_increasing_id()).withColumn("part", F.shiftright("seq", 33)), "manifest-order")
    parts = ordered.groupBy("tree", "part").agg(F.min("seq").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("width"))
    return ordered.join(parts, ["tree", "part"]).withColumn("at", F.col("seq") + F.col("shift")).drop("seq", "part", "shift")


def _climb(nodes: DataFrame, fanout: int) -> DataFrame:
    """Give every node of a tree the tree's root, as ``node``, and its path there, as ``proof``.

    ``nodes`` has tree, at, width and node.
    """
    most = nodes.agg(F.coalesce(F.max("width"), F.lit(0))).first()[0]
    # Empty nodes fill each tree up to a power of the fanout, so that nobody lacks a partner.
    full = F.pow(F.lit(fanout), F.ceil(F.log(float(fanout), "width"))).cast("long")
    last = nodes.where((F.col("at") == F.col("width") - 1) & (full > F.col("width")))
    empty = last.select("tree", F.explode(F.sequence(F.col("width"), full - 1)).alias("at"), "width", F.lit(None).cast("string").alias("node"))
    nodes = nodes.select("tree", "at", "width", "node").union(empty).withColumn("proof", F.array().cast(PROOF))
    size = 1
    while size < most:
        run = Window.partitionBy("tree", F.floor(F.col("at") / (size * fanout)), F.col("at") % size).orderBy("at")
        left, right = (F.concat_ws("", F.collect_list("node").over(run.rowsBetween(*frame)))
                       for frame in ((Window.unboundedPreceding, -1), (1, Window.unboundedFollowing)))
        swapped = nodes.select("*", left.alias("left"), right.alias("right"))
        both = F.concat("left", F.coalesce("node", F.lit("")), "right")
        grows = F.col("width") > size
        nodes = swapped.select(
            "tree", "at", "width", F.when(grows, F.when(both != "", F.sha2(both, 256))).otherwise(F.col("node")).alias("node"),
            F.when(grows, F.concat("proof", F.array(F.struct("left", "right")))).otherwise(F.col("proof")).alias("proof"))
        size *= fanout
    return nodes.where(F.col("at") < F.col("width"))


def _levels(leaves: list[str], blocks: int, fanout: int, most: int) -> list[list[str]]:
    """The nodes of a block's subtree, level by level; the last one holds its root alone."""
    levels = [leaves]
    while len(levels) <= most and (blocks > 1 or len(levels[-1]) > 1):
        below = levels[-1]
        levels.append([sha256("".join(below[i:i + fanout]).encode()).hexdigest() for i in range(0, len(below), fanout)])
    return levels


def _sorted_levels(rows: pa.Table, fanout: int, most: int) -> tuple[pa.Table, list[list[str]]]:
    rows = rows.sort_by("at")
    return rows, _levels(rows["leaf"].to_pylist(), rows["blocks"][0].as_py(), fanout, most)


def _block_root(fanout: int, most: int):
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        _, levels = _sorted_levels(rows, fanout, most)
        return pa.table({"tree": [key[0].as_py()], "at": [key[1].as_py()], "width": [rows["blocks"][0].as_py()], "node": levels[-1]})
    return run


def _prove(fanout: int, most: int):
    """Join the paths inside a block to the block's own."""
    def run(rows: pa.Table, block: pa.Table) -> pa.Table:
        rows, levels = _sorted_levels(rows, fanout, most)
        above, = block.to_pylist()
        left_above, right_above = ([level[side] for level in above["proof"]] for side in ("left", "right"))
        left, right = [], []
        for at in range(len(rows)):
            for level in levels[:-1]:
                start = at - at % fanout
                left.append("".join(level[start:at]))
                right.append("".join(level[at + 1:start + fanout]))
                at //= fanout
            left += left_above
            right += right_above
        steps = len(levels) - 1 + len(left_above)
        proof = pa.ListArray.from_arrays(pa.array(range(0, steps * len(rows) + 1, steps) if steps else [0] * (len(rows) + 1), pa.int32()),
                                         pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"]))
        return pa.table([rows["doc_id"], rows["leaf"], rows["received"], *(pa.array([above[c]] * len(rows)) for c in ("subroot", "root")), proof],
                        ["doc_id", "leaf", "received", "subroot", "root", "proof"])
    return run


def dataset_manifest(documents: DataFrame, columns: Sequence[str] = DOCUMENT_COLUMNS, received: Column | None = None,
                     tree: str = "lang", fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Digest every row, and give it the root of its tree, the root of all, and its path to it.

    A leaf is the :func:`row_digest` of ``columns``.  In each tree the leaves
    ascend by doc_id (null first; rows that share one, by digest).  Every
    ``fanout`` consecutive nodes become their parent, the hash of their joined
    digests, until one is left; the last ones of a level may be fewer.  The trees
    are ordered by their value's bytes, null first.

    Returns doc_id, leaf, received, subroot, root and proof: for each level up
    to the root, the joined digests left and right of the path.  ``received`` is
    what the row_digest of another copy of the row gives, to be checked with
    :func:`folded_root`; by default it is the leaf.  A single row is its own
    root.  An empty table has an empty manifest.
    """
    leaf = row_digest([F.col(c) for c in columns])
    # A null comes first, and no value is equal to it.
    key = F.coalesce(F.concat(F.lit(":"), F.col(tree).cast("string")), F.lit(""))
    leaves = documents.select(key.alias("tree"), "doc_id", leaf.alias("leaf"), (leaf if received is None else received).alias("received"))
    size = fanout ** block_levels
    placed = (_number(leaves, "doc_id", "leaf").withColumn("block", F.floor(F.col("at") / size))
              .withColumn("blocks", F.ceil(F.col("width") / size)).drop("width"))
    roots = placed.groupBy("tree", "block").applyInArrow(_block_root(fanout, block_levels), "tree string, at long, width long, node string")
    blocks = materialize(_climb(materialize(roots, "manifest-blocks"), fanout), "manifest-paths")
    trees = blocks.where("at = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("node").alias("subroot"))
    trees = materialize(_number(trees, "name").withColumn("node", F.col("subroot")), "manifest-trees")
    top = trees.select("at", "name", "subroot").join(_climb(trees, fanout).select("at", F.col("node").alias("root"), F.col("proof").alias("top")), "at")
    paths = blocks.join(top, blocks["tree"] == top["name"]).select(
        blocks["tree"], blocks["at"].alias("block"), "subroot", "root", F.concat("proof", "top").alias("proof"))
    return placed.groupBy("tree", "block").cogroup(paths.groupBy("tree", "block")).applyInArrow(
        _prove(fanout, block_levels), f"doc_id long, leaf string, received string, subroot string, root string, proof {PROOF}")


def manifest_report(documents: DataFrame, received: Column | None = None) -> DataFrame:
    """Per row: its digests, one digest of its path, and whether its received copy still leads to the root."""
    rows = dataset_manifest(documents, received=received)
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level["left"], level["right"])), "")
    rows = rows.withColumns({"proof_sha256": F.sha2(siblings, 256), "folded_root": folded_root(F.col("received"), F.col("proof"))})
    return rows.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
