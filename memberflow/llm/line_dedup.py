"""Removal of lines that several documents share, such as menus, notices and licence headers.

An index holds every repeated line in a few bytes.  Its lines are spread over
shards by their hash.  In each shard a minimal perfect hash gives every line its
own place in three arrays: a fingerprint, the number of documents that hold the
line, and the first of them.  A line that is not in the index gets some place
too; the fingerprint there tells that it is another line's.

Documents send the hashes of their lines to the shards, which look them up in
their arrays and send back the numbers of the lines to drop.  No text of a line
is ever shuffled or compared.  The most common lines would swamp their shards.
There can only be few of them, so they form a shard of their own that every task
holds and looks up by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from memberflow.llm.wordhash import SPACES, mix, text_slices
from memberflow.session import materialize

MIN_CHARS = 10
# Most lines in the shard of common lines: those that hold at least this share of all repetitions.
COMMON_LINES = 1 << 16
COMMON = -1
# Shards for each shuffle partition, so that a task holds only part of its lines at once.
SHARDS_A_PARTITION = 4
INDEX_SCHEMA = "shards int, shard int, sizes array<int>, bits binary, fingerprints binary, counts binary, owners binary"
# Stands for a missing doc_id and comes after all others.
_NO_ID = np.iinfo(np.int64).max


class PerfectHash(NamedTuple):
    """Gives each of n keys its own number below n.

    A level is a row of bits, two for each key that is left.  A key that has its
    bit for itself is placed there, and the others go on to the next level.  The
    number of a key is the number of set bits before its own.
    """

    sizes: np.ndarray
    words: np.ndarray

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return mix(keys[:, 0] + keys[:, 1] * np.uint64(2 * level + 1)) % np.uint64(64 * size)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` are distinct pairs of 64-bit numbers."""
        sizes, levels = [], []
        while len(keys):
            size = len(keys) // 32 + 1
            place = cls._place(keys, len(sizes), size)
            taken = np.bincount(place.astype(np.int64), minlength=64 * size)
            levels.append(np.packbits(taken == 1, bitorder="little").view(np.uint64))
            keys = keys[taken[place] > 1]
            sizes.append(size)
        return cls(np.array(sizes, np.int32), np.concatenate([np.zeros(0, np.uint64), *levels]))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; for a key that was not built in, -1 or the number of another."""
        found = np.full(len(keys), -1)
        before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)
        left, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            place = self._place(keys[left], level, size)
            word, bit = start + (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63))
            hit = (self.words[word] & bit) != 0
            rank = before[word] + np.bitwise_count(self.words[word] & (bit - np.uint64(1)))
            found[left[hit]] = rank[hit]
            left, start = left[~hit], start + size
        return found


class LineShard(NamedTuple):
    """The arrays of one shard."""

    places: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    owners: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray, owners: np.ndarray) -> LineShard:
        places = PerfectHash.build(keys)
        order = np.argsort(places.find(keys))
        return cls(places, keys[order, 1], counts[order].astype(np.uint32), owners[order])

    def row(self, shards: int, shard: int) -> pa.Table:
        arrays = (self.places.words, self.fingerprints, self.counts, self.owners)
        return pa.table([*(pa.array([n], pa.int32()) for n in (shards, shard)), pa.array([self.places.sizes.tolist()], pa.list_(pa.int32())),
                         *(pa.array([a.tobytes()], pa.binary()) for a in arrays)],
                        ["shards", "shard", "sizes", "bits", "fingerprints", "counts", "owners"])

    @classmethod
    def of_row(cls, row: dict) -> LineShard:
        return cls(PerfectHash(np.array(row["sizes"], np.int32), np.frombuffer(row["bits"], np.uint64)),
                   np.frombuffer(row["fingerprints"], np.uint64), np.frombuffer(row["counts"], np.uint32),
                   np.frombuffer(row["owners"], np.int64))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key in the arrays, or -1."""
        if not len(self.fingerprints):
            return np.full(len(keys), -1)
        place = self.places.find(keys)
        return np.where(self.fingerprints[place] == keys[:, 1], place, -1)

    def drops(self, keys: np.ndarray, doc_ids: np.ndarray, min_documents: int) -> tuple[np.ndarray, np.ndarray]:
        """Which lines are in the index, and which of them their document has to drop."""
        place = self.find(keys)
        known = place >= 0
        if not len(self.fingerprints):
            return known, known
        return known, known & (self.counts[place] >= min_documents) & (self.owners[place] != doc_ids)


def _lines(batch: pa.RecordBatch, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, line number and 128-bit hash of every line that is long enough to be judged."""
    rows, numbers, hashes = [], [], []
    for row, text in enumerate(batch["text"].to_pylist()):
        for number, line in enumerate((text or "").encode().split(b"\n")):
            key = line.strip(SPACES).lower()
            if len(key) >= 4 * min_chars or len(key) >= min_chars and len(key.decode()) >= min_chars:
                rows.append(row)
                numbers.append(number)
                hashes.append(xxhash.xxh3_128_digest(key))
    return np.array(rows, np.int64), np.array(numbers, np.int32), np.frombuffer(b"".join(hashes), np.uint64).reshape(-1, 2)


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch["doc_id"].fill_null(_NO_ID).to_numpy(zero_copy_only=False)


def _line_rows(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows, _, keys = _lines(batch, min_chars)
            # A document counts once for a line that it repeats.
            order = np.lexsort((keys[:, 1], keys[:, 0], rows))
            rows, keys = rows[order], keys[order]
            new = np.ones(len(rows), bool)
            new[1:] = (rows[1:] != rows[:-1]) | (keys[1:] != keys[:-1]).any(axis=1)
            high, low = keys[new].view(np.int64).T
            yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(low), pa.array(_ids(batch)[rows[new]])], ["high", "low", "doc_id"])
    return run


def _keys(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.stack([table[c].to_numpy().view(np.uint64) for c in ("high", "low")], axis=1)


def _build_shard(shards: int):
    def run(key: tuple, lines: pa.Table) -> pa.Table:
        return LineShard.build(_keys(lines), lines["n"].to_numpy(), lines["owner"].to_numpy()).row(shards, key[0].as_py())
    return run


def build_line_index(documents: DataFrame, min_chars: int = MIN_CHARS, common_lines: int = COMMON_LINES) -> DataFrame:
    """Index the lines that at least two documents hold; it can be stored and used for later deliveries too.

    ``documents`` has doc_id and text; other columns are ignored.  Lines are
    compared without white space at their ends and without regard to the case
    of A to Z; shorter ones than ``min_chars`` are left out.  Returns one row a shard.
    """
    spark = documents.sparkSession
    lines = documents.select("doc_id", "text").mapInArrow(_line_rows(min_chars), "high long, low long, doc_id long")
    repeated = materialize(lines.groupBy("high", "low").agg(F.count("*").alias("n"), F.min("doc_id").alias("owner")).where("n > 1"), "repeated-lines")
    total = repeated.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    shards = SHARDS_A_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    # At most ``common_lines`` lines can each hold so large a share of the total.
    shard = F.when(F.col("n") * common_lines >= total, COMMON).otherwise(F.pmod("high", F.lit(shards)))
    return materialize(repeated.withColumn("shard", shard.cast("int")).groupBy("shard").applyInArrow(_build_shard(shards), INDEX_SCHEMA), "line-index")


def _questions(common, shards: int, min_chars: int):
    """The lines that the common ones don't settle, addressed to their shards."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows, numbers, keys = _lines(batch, min_chars)
            rest = common.value.find(keys) < 0
            rows, numbers, (high, low) = rows[rest], numbers[rest], keys[rest].view(np.int64).T
            yield pa.RecordBatch.from_arrays(
                [pa.array((high % shards).astype(np.int32)), pa.array(high), pa.array(low), pa.array(_ids(batch)[rows]),
                 batch["version"].take(pa.array(rows)), pa.array(numbers)], ["shard", "high", "low", "doc_id", "version", "line"])
    return run


def _answer(min_documents: int):
    def run(questions: pa.Table, shard: pa.Table) -> pa.Table:
        dropped = np.zeros(len(questions), bool)
        if len(questions) and len(shard):
            _, dropped = LineShard.of_row(shard.to_pylist()[0]).drops(_keys(questions), questions["doc_id"].to_numpy(), min_documents)
        return questions.select(["doc_id", "version", "line"]).filter(pa.array(dropped))
    return run


def _cut(common, min_chars: int, min_documents: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows, numbers, keys = _lines(batch, min_chars)
            _, dropped = common.value.drops(keys, _ids(batch)[rows], min_documents)
            out = [set(lines or ()) for lines in batch["dropped"].to_pylist()]
            for row, number in zip(rows[dropped].tolist(), numbers[dropped].tolist()):
                out[row].add(number)
            texts = [(text or "").split("\n") for text in batch["text"].to_pylist()]
            kept = ["\n".join(line for i, line in enumerate(lines) if i not in gone) if gone else "\n".join(lines) for lines, gone in zip(texts, out)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, texts), pa.int64()), pa.array(map(len, out), pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_lines", "n_dropped", "kept"])
    return run


def remove_repeated_lines(documents: DataFrame, index: DataFrame | None = None, min_documents: int = 2,
                          min_chars: int = MIN_CHARS) -> DataFrame:
    """Drop each line that ``min_documents`` documents hold from all of them but the one with the smallest doc_id.

    ``documents`` has doc_id and text; other columns are ignored.  ``index``
    comes from :func:`build_line_index`, by default from these documents.
    Returns doc_id, n_lines, n_dropped and kept, the other lines joined by line
    feeds.  A null or empty text is one empty line.  The first document keeps
    its own repetitions of a line.  Rows with the same doc_id are the same
    document, and so are those without one, which come last.
    """
    spark = documents.sparkSession
    index = build_line_index(documents, min_chars) if index is None else index
    common = index.where(F.col("shard") == COMMON).toArrow().to_pylist()
    nothing = np.zeros(0, np.int64)
    common = spark.sparkContext.broadcast(LineShard.of_row(common[0]) if common else LineShard.build(np.zeros((0, 2), np.uint64), nothing, nothing))
    shards = index.agg(F.coalesce(F.max("shards"), F.lit(1))).first()[0]
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("version"))
    questions = texts.mapInArrow(_questions(common, shards, min_chars), "shard int, high long, low long, doc_id long, version long, line int")
    answers = (questions.groupBy("shard").cogroup(index.where(F.col("shard") != COMMON).groupBy("shard"))
               .applyInArrow(_answer(min_documents), "doc_id long, version long, line int"))
    dropped = answers.groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).agg(F.collect_set("line").alias("dropped"))
    same = (F.coalesce("doc_id", F.lit(int(_NO_ID))) == F.col("_id")) & (F.col("version") == F.col("_version"))
    return texts.join(dropped, same, "left").select("doc_id", "text", "dropped").mapInArrow(
        _cut(common, min_chars, min_documents), "doc_id long, n_lines long, n_dropped long, kept string")


def repeated_line_report(documents: DataFrame) -> DataFrame:
    """Per document: its lines, how many are dropped, and a digest of what is left."""
    kept = remove_repeated_lines(documents)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
