"""Benchmark passages in training documents, found with an FM-index per shard of text.

Each task cuts its documents into shards of bounded size and indexes the words
of a shard once.  All benchmark phrases are then looked up together by backward
search: a wavelet tree over the Burrows-Wheeler transform answers how often a
word occurs before a position, and sampled suffix positions locate the hits.

Words that no benchmark phrase contains cannot lie inside a match, so every run
of them enters the index as one separator.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from memberflow.llm.wordhash import text_slices

PHRASE_WORDS = 10
# A block of benchmark items that every task holds at once.
ITEM_BLOCK_WORDS = 2_000_000
SHARD_BYTES = 1 << 23
_SAMPLE = 8
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def split_words(text: str | None) -> list[bytes]:
    """Lower-case words: runs of digits, letters a-z and all characters beyond ASCII."""
    return (text or "").encode().translate(_WORDS).split()


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes in sorted order, by prefix doubling."""
    n, width = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    while True:
        following = np.zeros(n, np.int64)
        following[:n - width] = rank[width:] + 1
        key = rank * (n + 1) + following
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if rank[order[-1]] == n - 1:
            return order
        width *= 2


class WaveletTree:
    """Occurrences of a symbol before a position, from one level of bits per binary digit."""

    def __init__(self, symbols: np.ndarray):
        self.depth = max(1, int(symbols.max()).bit_length())
        self.ones, self.zeros = [], []
        for level in reversed(range(self.depth)):
            bits = symbols >> level & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bits)]).astype(np.int32))
            self.zeros.append(len(bits) - int(bits.sum()))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        start = np.zeros_like(position)
        for ones, zeros, level in zip(self.ones, self.zeros, reversed(range(self.depth))):
            up = symbol >> level & 1 == 1
            start = np.where(up, zeros + ones[start], start - ones[start])
            position = np.where(up, zeros + ones[position], position - ones[position])
        return position - start


class FMIndex:
    """Full-text index of a symbol sequence; symbol 0 is reserved for its end."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0)
        order = suffix_array(text)
        self.last = text[order - 1]
        self.tree = WaveletTree(self.last)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.sampled = np.where(order % _SAMPLE == 0, order, -1)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of equally long phrases: phrase number and start in the text."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        alive = np.flatnonzero((phrases < len(self.before) - 1).all(axis=1))
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[alive, column]
            low[alive] = self.before[symbol] + self.tree.rank(symbol, low[alive])
            high[alive] = self.before[symbol] + self.tree.rank(symbol, high[alive])
            alive = alive[low[alive] < high[alive]]
        count = (high - low)[alive]
        phrase = np.repeat(alive, count)
        row = np.repeat(low[alive] - np.cumsum(count) + count, count) + np.arange(count.sum())
        # Walk back through the text until a sampled position says where this is.
        start, steps, open_ = self.sampled[row].copy(), np.zeros(len(row), np.int64), np.flatnonzero(self.sampled[row] < 0)
        while len(open_):
            symbol = self.last[row[open_]]
            row[open_] = self.before[symbol] + self.tree.rank(symbol, row[open_])
            steps[open_] += 1
            found = self.sampled[row[open_]] >= 0
            start[open_[found]] = self.sampled[row[open_[found]]]
            open_ = open_[~found]
        return phrase, start + steps


class Phrases:
    """The distinct phrases of a block of items, by length, with the items of each."""

    def __init__(self, items: Sequence[tuple[int, str]], size: int):
        self.ids: dict[bytes, int] = {}
        found: dict[int, dict[tuple, set]] = {}
        for item, text in items:
            # 0 ends the indexed text and 1 stands for all other words.
            words = [self.ids.setdefault(w, len(self.ids) + 2) for w in split_words(text)]
            n = min(size, len(words))
            for i in range(len(words) - n + 1 if n else 0):
                found.setdefault(n, {}).setdefault(tuple(words[i:i + n]), set()).add(item)
        self.by_length = {n: (np.array(list(p), np.int64), [sorted(x) for x in p.values()]) for n, p in found.items()}

    def search(self, texts: list[list[bytes]]) -> list[tuple[set, list[tuple[int, int]]]]:
        """For each text: the items found in it, and its (start, end) word spans."""
        out = [(set(), []) for _ in texts]
        sizes = np.array([len(t) for t in texts])
        words = np.fromiter((s for t in texts for s in (*map(self.ids.get, t, repeat(1)), 1)), np.int64, int(sizes.sum()) + len(texts))
        kept = np.ones(len(words), bool)
        kept[1:] = (words[1:] != 1) | (words[:-1] != 1)
        # A run of known words that is shorter than every phrase is as good as unknown.
        known = np.flatnonzero(kept)
        edges = np.flatnonzero(np.append(words[known] == 1, True))
        runs = np.diff(np.concatenate([[-1], edges]))
        known = known[np.repeat(runs > min(self.by_length, default=0), runs)[:len(known)]]
        if not len(known) or not self.by_length:
            return out
        index = FMIndex(words[known])
        starts = np.concatenate([[0], np.cumsum(sizes + 1)])
        for length, (phrases, items) in self.by_length.items():
            phrase, at = index.find(phrases)
            at = known[at]
            row = np.searchsorted(starts, at, side="right") - 1
            for p, r, a in zip(phrase.tolist(), row.tolist(), (at - starts[row]).tolist()):
                out[r][0].update(items[p])
                out[r][1].append((a, a + length))
        return out


def merge_spans(spans: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join overlapping and touching (start, end) spans, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_FOUND = StructType([StructField("n_words", LongType()), StructField("items", ArrayType(LongType())),
                     StructField("spans", ArrayType(StructType().add("start", "long").add("end", "long")))])


def _with_finds(batch: pa.RecordBatch, counts: list[int], found: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [*(batch[c] for c in batch.schema.names), pa.array(counts, pa.int64()),
         pa.array([sorted(items) for items, _ in found], pa.list_(pa.int64())),
         pa.array([[{"start": a, "end": b} for a, b in merge_spans(spans)] for _, spans in found], pa.list_(SPAN))],
        [*batch.schema.names, *_FOUND.names])


def _without_finds(batch: pa.RecordBatch, counts: list[int], found: list) -> pa.RecordBatch:
    texts = [cut_words(t, merge_spans(spans)) if spans else t for t, (_, spans) in zip(batch["text"].to_pylist(), found)]
    return pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == "text" else batch[c] for c in batch.schema.names],
                                      batch.schema.names)


def _search(blocks, finish):
    """Look all blocks of phrases up in one pass over the texts, and let ``finish`` make the rows to return."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=SHARD_BYTES):
            texts = [split_words(t) for t in batch["text"].to_pylist()]
            found = [(set(), []) for _ in texts]
            for block in blocks:
                for (items, spans), (more, others) in zip(found, block.value.search(texts)):
                    items |= more
                    spans += others
            yield finish(batch, [len(t) for t in texts], found)
    return run


def _blocks(benchmark: DataFrame, size: int) -> list:
    """The benchmark's phrases in blocks of at most ``ITEM_BLOCK_WORDS`` words (or one item),
    so that neither the driver nor a task holds a large benchmark at once."""
    sc = benchmark.sparkSession.sparkContext
    blocks, held, words = [], [], 0
    for item in benchmark.select("item_id", "text").where("item_id is not null and text is not null").toLocalIterator():
        held.append((item["item_id"], item["text"]))
        words += len(item["text"].split())
        if words >= ITEM_BLOCK_WORDS:
            blocks.append(sc.broadcast(Phrases(held, size)))
            held, words = [], 0
    return [*blocks, sc.broadcast(Phrases(held, size))]


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """Find runs of ``size`` words that documents share with benchmark items.

    ``documents`` has a text, ``benchmark`` item_id and text; other
    columns of the latter are ignored.  An item with fewer words is looked up
    whole.  Adds n_words, items (the ids found) and spans (merged word ranges,
    end exclusive) to the columns of ``documents``, in place of any so named.
    Null and blank texts have no words; a null item_id counts as no item;
    repeated rows stay.
    """
    rows = documents.drop(*_FOUND.names)
    return rows.mapInArrow(_search(_blocks(benchmark, size), _with_finds), StructType(rows.schema.fields + _FOUND.fields))


def cut_words(text: str, spans: Sequence[tuple[int, int]]) -> str:
    """The text without the given word ranges; what stood around them stays, and a space takes their place."""
    data = text.encode()
    words = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(_WORDS))]
    kept, at = [], 0
    for start, end in spans:
        kept.append(data[at:words[start][0]])
        at = words[end - 1][1]
    return b" ".join([*kept, data[at:]]).decode()


def remove_benchmark_passages(documents: DataFrame, benchmark: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """Cut the passages that ``find_benchmark_passages`` finds out of the texts; all other columns and rows stay."""
    return documents.mapInArrow(_search(_blocks(benchmark, size), _without_finds), documents.schema)


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, how many lie in benchmark passages, and which items they come from."""
    found = find_benchmark_passages(documents.select("doc_id", "text"), benchmark)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    names = F.concat_ws(",", F.array_sort(F.transform("items", lambda i: i.cast("string"))))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
