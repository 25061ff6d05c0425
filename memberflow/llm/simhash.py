"""Near duplicates by SimHash fingerprints, found through the anchors of a covering code.

A fingerprint has 64 bits.  Its first 46 are read as two words of 23 bits, and
the anchors are all pairs of words of the binary Golay code, which lie so that
every 23-bit word is within 3 bits of exactly one code word.  Each fingerprint
is at home at its nearest anchor, and it is copied to every anchor within
reach of that covering radius plus the link threshold.  If two fingerprints
differ in no more bits than the threshold, one of them has a copy at the
other's home, so comparing homes with copies at each anchor misses no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from memberflow.llm.components import components
from memberflow.llm.wordhash import text_slices
from memberflow.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
_CHUNK = 1 << 16
_WORD_BITS, _RADIUS = 23, 3
_GOLAY_POLYNOMIAL = 0b110001110101


def simhash(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text: bit i is set if it is set in over half of the shingle hashes.

    A-Z count as lower case.  A text with fewer words than a shingle is one
    shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    total = max(1, len(words) - shingle + 1) if words else 0
    ones = np.zeros(64, np.int64)
    for start in range(0, total, _CHUNK):
        part = words[start:min(total, start + _CHUNK) + shingle - 1]
        runs = zip(*(part[i:] for i in range(shingle))) if len(part) >= shingle else [part]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            prints = np.array([simhash(t, shingle) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "print"])
    return run


@lru_cache
def _code(threshold: int):
    """Tables of the Golay code: syndromes of the 23 bits, and for each syndrome the
    error patterns of up to ``threshold`` bits beyond the covering radius, by that excess."""
    syndromes = []
    for bit in range(_WORD_BITS):
        rest = 1 << bit
        for high in range(_WORD_BITS - 1, 10, -1):
            if rest >> high & 1:
                rest ^= _GOLAY_POLYNOMIAL << (high - 11)
        syndromes.append(rest)
    syndromes = np.array(syndromes)
    by_excess = []
    for excess in range(threshold + 1):
        weights = range(_RADIUS + 1) if excess == 0 else [_RADIUS + excess]
        sets = [c for w in weights for c in combinations(range(_WORD_BITS), w)]
        pattern = np.array([sum(1 << i for i in c) for c in sets])
        syndrome = np.array([np.bitwise_xor.reduce(syndromes[list(c)]) if c else 0 for c in sets])
        order = np.argsort(syndrome, kind="stable")
        counts = np.bincount(syndrome, minlength=2048)
        by_excess.append((pattern[order], np.cumsum(counts) - counts, counts))
    return syndromes, by_excess


def _syndrome(words: np.ndarray, syndromes: np.ndarray) -> np.ndarray:
    out = np.zeros(len(words), np.int64)
    for bit, value in enumerate(syndromes):
        out ^= (words >> bit & 1) * value
    return out


def anchor_copies(prints: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For fingerprints as int64: index, anchor and whether it is the home, for every anchor in reach."""
    syndromes, patterns = _code(threshold)
    halves = [prints >> shift & ((1 << _WORD_BITS) - 1) for shift in (0, _WORD_BITS)]
    marks = [_syndrome(half, syndromes) for half in halves]
    rows, anchors, homes = [], [], []
    for left in range(threshold + 1):
        for right in range(threshold + 1 - left):
            (errors_a, from_a, count_a), (errors_b, from_b, count_b) = patterns[left], patterns[right]
            many_b = count_b[marks[1]]
            many = count_a[marks[0]] * many_b
            row = np.repeat(np.arange(len(prints)), many)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
            first = halves[0][row] ^ errors_a[from_a[marks[0][row]] + nth // many_b[row]]
            second = halves[1][row] ^ errors_b[from_b[marks[1][row]] + nth % many_b[row]]
            rows.append(row)
            anchors.append(first | second << _WORD_BITS)
            homes.append(np.full(len(row), left + right == 0))
    return np.concatenate(rows), np.concatenate(anchors), np.concatenate(homes)


def _copies(threshold: int, home: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch["print"].to_numpy()
            for start in range(0, len(prints), _CHUNK // 8):
                part = prints[start:start + _CHUNK // 8]
                rows, anchors, _ = anchor_copies(part, 0 if home else threshold)
                yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(part[rows])], ["anchor", "print"])
    return run


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs of different fingerprints (column ``print``, distinct) that differ in at most ``max_bits`` bits.

    At 2 bits a fingerprint has at most 2,080 partners, however many documents there are.
    The copies are some 60 times as many as the fingerprints whose size Spark knows,
    so the join is always a shuffled one: broadcast, they would fill the driver.
    """
    homes = prints.mapInArrow(_copies(max_bits, True), "anchor long, print long")
    copies = prints.mapInArrow(_copies(max_bits, False), "anchor long, print long").select("anchor", F.col("print").alias("other"))
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= max_bits
    return homes.join(copies.hint("merge"), (homes["anchor"] == copies["anchor"]) & (F.col("print") < F.col("other")) & near).select("print", "other")


def near_duplicate_groups(documents: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``documents`` has doc_id and text; other columns are ignored.  Returns per
    row doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id of its group.  Null, empty and blank texts have fingerprint zero and
    link like any other; repeated rows stay.
    """
    rows = materialize(documents.select("doc_id", "text").mapInArrow(_fingerprints(shingle), "doc_id long, print long"), "simhash")
    prints = materialize(rows.groupBy("print").agg(F.min("doc_id").alias("first")), "simhash")
    linked = components(linked_fingerprints(prints.select("print"), max_bits))
    rooted = prints.join(linked, prints["print"] == linked["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest, "root").select(F.col("print").alias("at"), "component_id")
    return rows.join(groups, F.col("print") == F.col("at")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each group, the one with the smallest doc_id, with all its columns.

    Rows that repeat both doc_id and text count once.
    """
    groups = near_duplicate_groups(documents, shingle, max_bits)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept")).distinct()
    rows = documents.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
    return rows.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).drop("_text")
