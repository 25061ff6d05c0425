"""Removal of long word passages that occur more than once in a corpus.

The corpus is read as a De Bruijn graph of word k-mers.  Keeping every k-mer
would mean a shuffled row per word, so each window of ``width`` words is
represented by its smallest k-mer (its anchor), and the consecutive windows of
a text that share an anchor form one edge.  Equal windows have equal anchors.

* An anchor whose every occurrence has the same surrounding words does not
  branch: the edge is compacted to one row, and its windows repeat exactly if
  the edge does.
* An anchor that continues differently somewhere branches, and its edges are
  looked up window by window.

The rows are counted and joined back to the places in the texts they came
from (row and word position), where the repeated spans are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from memberflow.llm.wordhash import (find_words, mix, range_hashes, string_bytes, text_slices,
                                     window_hashes, word_hashes)

WIDTH = 35
ANCHOR_WORDS = 8
# 64-bit words in the anchor filter: 8 MB, whatever the size of the corpus.
FILTER_WORDS = 1 << 20
_POSITION_BITS = np.uint64(28)


def _edges(words: np.ndarray, rows: np.ndarray, width: int, k: int):
    """Edges of the texts whose word hashes are ``words``: first window, end, anchor."""
    empty = np.zeros(0, np.int64)
    if len(words) < width:
        return empty, empty, np.zeros(0, np.uint64)
    anchors = window_hashes(words, k, seed=1)
    span, windows = width - k + 1, len(words) - width + 1
    # Smallest hash first, then the leftmost: the position takes the low bits.
    low = ((anchors >> _POSITION_BITS) << _POSITION_BITS) | np.arange(len(anchors), dtype=np.uint64)
    size = 1
    while size * 2 <= span:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    low = np.minimum(low[:windows], low[span - size:span - size + windows])
    at = (low & np.uint64((1 << int(_POSITION_BITS)) - 1)).astype(np.int64)
    inside = np.arange(windows) + width <= np.repeat(rows[1:], np.diff(rows))[:windows]
    new = np.ones(windows, bool)
    new[1:] = (at[1:] != at[:-1]) | ~inside[:-1]
    borders = np.append(np.flatnonzero(new | ~inside), windows)
    first = borders[:-1]
    keep = inside[first]
    return first[keep], borders[1:][keep], anchors[at[first[keep]]]


def _filter_place(anchor: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The word of the filter that holds ``anchor``, and the four bits it sets there."""
    spread = mix(anchor + np.uint64(1))
    bits = np.zeros(len(anchor), np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << ((spread >> np.uint64(shift)) & np.uint64(63))
    return (spread >> np.uint64(24)) % np.uint64(size), bits


def _anchor_rows(width: int, k: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = string_bytes(batch["text"])
            starts, ends, rows = find_words(data, offsets)
            words = word_hashes(data, starts, ends)
            first, end, anchor = _edges(words, rows, width, k)
            place, bits = _filter_place(anchor, size)
            edge = range_hashes(words, first, end + width - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x.view(np.int64)) for x in (anchor, edge, place, bits)], ["anchor", "edge", "place", "bits"])
    return run


def _anchor_filter(texts: DataFrame, width: int, k: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Filters that hold at least all repeated anchors, and at least all branching ones.

    They only save work: an anchor that gets in by chance costs rows, not exactness.
    """
    rows = texts.mapInArrow(_anchor_rows(width, k, size), "anchor long, edge long, place long, bits long")
    seen = rows.groupBy("anchor", "place", "bits").agg(
        F.count("*").alias("n"), F.min("edge").alias("low"), F.max("edge").alias("high")).where("n > 1")
    branching = F.when(F.col("low") != F.col("high"), F.col("bits")).otherwise(0)
    # At most ``size`` rows, whatever the corpus.
    table = seen.groupBy("place").agg(F.bit_or("bits").alias("repeated"), F.bit_or(branching).alias("branching")).toPandas()
    filters = np.zeros((2, size), np.uint64)
    place = table["place"].to_numpy(np.int64)
    for row, name in enumerate(("repeated", "branching")):
        filters[row, place] = table[name].to_numpy(np.int64).view(np.uint64)
    return filters[0], filters[1]


def _unit_rows(width: int, k: int, filters):
    """Rows to count: whole edges where the graph does not branch, else single windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, branching = filters.value
        for batch in text_slices(batches):
            data, offsets = string_bytes(batch["text"])
            starts, ends, rows = find_words(data, offsets)
            words = word_hashes(data, starts, ends)
            first, end, anchor = _edges(words, rows, width, k)
            place, bits = _filter_place(anchor, len(repeated))
            again = (repeated[place] & bits) == bits
            first, end, place, bits = first[again], end[again], place[again], bits[again]
            split = (branching[place] & bits) == bits
            length = (end - first)[split]
            singles = np.repeat(first[split] - np.cumsum(length) + length, length) + np.arange(length.sum())
            first = np.concatenate([first[~split], singles])
            end = np.concatenate([end[~split], singles + 1])
            # Two hashes with separate bases: 96 bits tell the passages of any corpus apart.
            key = range_hashes(words, first, end + width - 1)
            check = range_hashes(words, first, end + width - 1, seed=5) >> np.uint64(32)
            row = np.searchsorted(rows, first, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(check.astype(np.uint32).view(np.int32)),
                 batch["doc_id"].take(pa.array(row)), batch["version"].take(pa.array(row)),
                 pa.array((first - rows[row]).astype(np.int32)), pa.array((end - first).astype(np.int32))],
                ["key", "check", "doc_id", "version", "at", "n"])
    return run


def _cut(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            out = []
            for doc_id, text, spans in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["spans"]):
                words = (text or "").encode().split()
                total = len(words)
                if spans.is_valid:
                    at, n = (np.asarray(spans.values.field(x)) for x in ("at", "n"))
                    depth = np.zeros(total + 1, np.int64)
                    np.add.at(depth, at, 1)
                    np.add.at(depth, at + n + width - 1, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
                out.append((doc_id, total, total - len(words), b" ".join(words)))
            ids, totals, removed, kept = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array([k.decode() for k in kept], pa.string())], ["doc_id", "n_words", "n_removed", "kept"])
    return run


def remove_repeated_passages(documents: DataFrame, width: int = WIDTH, anchor_words: int = ANCHOR_WORDS,
                             filter_words: int = FILTER_WORDS) -> DataFrame:
    """Cut every word that lies in a run of ``width`` words found elsewhere in the corpus, or again in its own text.

    ``documents`` has doc_id and text; other columns are ignored.  Words are
    separated by ASCII white space.  Returns doc_id, n_words, n_removed and
    kept, the remaining words joined by single spaces.  All copies of a passage
    go.  A null or empty text has no words; texts shorter than ``width`` stay
    whole; a repeated row counts as another occurrence of its passages.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text", F.hash("text").alias("version"))
    filters = spark.sparkContext.broadcast(_anchor_filter(texts.select("text"), width, anchor_words, filter_words))
    units = texts.mapInArrow(_unit_rows(width, anchor_words, filters),
                             "key long, check int, doc_id long, version int, at int, n int")
    repeated = units.groupBy("key", "check").count().where("count > 1").drop("count")
    spans = (units.join(repeated, ["key", "check"]).groupBy("doc_id", "version")
             .agg(F.collect_list(F.struct("at", "n")).alias("spans"))
             .select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "spans"))
    marked = texts.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")), "left")
    return marked.select("doc_id", "text", "spans").mapInArrow(
        _cut(width), "doc_id long, n_words long, n_removed long, kept string")


def repeated_passage_report(documents: DataFrame) -> DataFrame:
    """Per document: its words, how many lie in repeated passages, and a digest of what is left."""
    kept = remove_repeated_passages(documents)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
