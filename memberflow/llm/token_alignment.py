"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers' tokens cover the same bytes.  pandas' ``merge_asof``, keyed by
document, finds for each token start the other side's token that covers it; both
directions together give every pair of overlapping tokens.  Where two of them
end together, both sides have a common border; these borders cut a text into
groups.

Two ids can only end together if the bytes of one are the end of the other's.
So the table of linked ids is bounded by the two vocabularies, whatever the
corpus, and every task can hold it.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from memberflow.llm.wordhash import text_slices
from memberflow.session import materialize

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How byte-level vocabularies split a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A longer text is encoded in parts of about so many characters, cut before a word.
PART_CHARS = 1 << 19
_CUT = re.compile("(?<=[A-Za-z]) (?=[A-Za-z])")
_SLICE_BYTES = 1 << 19
ALIGNED = "doc_id long, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"


class TokenizerFiles(NamedTuple):
    """The contents of a byte-level BPE vocabulary (JSON) and of a SentencePiece model."""

    vocabulary: bytes
    pieces: bytes

    @classmethod
    def load(cls, vocabulary: str | None = None, pieces: str | None = None) -> TokenizerFiles:
        """Read both files; by default those in the folder named by ``TOKENIZER_DIR``."""
        found = []
        for path, name in ((vocabulary, BYTE_FILE), (pieces, PIECE_FILE)):
            with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
                found.append(file.read())
        return cls(*found)


class ByteTokens:
    """Encodes with a byte-level BPE vocabulary."""

    def __init__(self, vocabulary: bytes):
        import tiktoken
        model = json.loads(vocabulary)["model"]
        if any(model["vocab"][a + b] != 256 + i for i, (a, b) in enumerate(map(_pair, model["merges"]))):
            raise ValueError("the ids of the vocabulary are not in the order of its merges")
        # A printable byte is written as itself, any other as the next character from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        names = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(map(names.__getitem__, token)): i for token, i in model["vocab"].items()}
        self.bytes = [token for token, _ in sorted(ranks.items(), key=lambda x: x[1])]
        self.encoding = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


def _pair(merge: str | list[str]) -> Sequence[str]:
    return merge.split(" ") if isinstance(merge, str) else merge


class PieceTokens:
    """Encodes with a SentencePiece model that puts a space before each text."""

    def __init__(self, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        self.model = SentencePieceProcessor(model_proto=pieces)
        names = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("the model has pieces that reach over the start of a word")
        self.bytes = [bytes([int(name[1:-1], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@lru_cache(maxsize=1)
def _tokenizers(files: TokenizerFiles) -> tuple[ByteTokens, PieceTokens]:
    """Built once a worker."""
    return ByteTokens(files.vocabulary), PieceTokens(files.pieces)


def split_text(text: str, most: int = PART_CHARS) -> list[str]:
    """Cut a text at single spaces between letters, where no token reaches across; the spaces fall away."""
    parts, start = [], 0
    while len(text) - start > most and (cut := _CUT.search(text, start + most)):
        parts.append(text[start:cut.start()])
        start = cut.end()
    return [*parts, text[start:]]


def _encode(side: ByteTokens | PieceTokens, texts: list[str]) -> list[list[int]]:
    parts = [split_text(text) if text else [] for text in texts]
    ids = iter(side.encode([part for text in parts for part in text]))
    return [next(ids) if len(text) == 1 else [i for _ in text for i in next(ids)] for text in parts]


def _covers(side: ByteTokens | PieceTokens, ids: list[int], text: str) -> bool:
    return b"".join(map(side.bytes.__getitem__, ids)) == b" " + text.encode()


def _places(side: ByteTokens | PieceTokens, ids: np.ndarray, counts: np.ndarray, name: str) -> pd.DataFrame:
    """Document and byte range of each token; the documents of a batch lie one after the other."""
    sizes = np.fromiter(map(len, side.bytes), np.int64, len(side.bytes))[ids]
    end = np.cumsum(sizes)
    return pd.DataFrame({"doc": np.repeat(np.arange(len(counts)), counts), "start": end - sizes, f"{name}_end": end, name: np.arange(len(ids))})


def overlapping_tokens(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """All pairs of overlapping tokens: a and b, with their ends.

    ``a`` and ``b`` have doc, start, their number and its end, sorted by start.
    """
    from_a = pd.merge_asof(a, b, on="start", by="doc")
    from_b = pd.merge_asof(b, a, on="start", by="doc")
    # Two tokens that start together found each other in both directions.
    again = np.isin(b["start"].to_numpy(), a["start"].to_numpy(), assume_unique=True)
    return pd.concat([from_a, from_b[~again]], ignore_index=True)


class Alignment(NamedTuple):
    """The tokens of some documents, one after the other, and how many of each side form a group."""

    a: np.ndarray
    b: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray
    # Of each document.
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids that end together: the last ones of each group."""
        return self.a[np.cumsum(self.a_sizes) - 1], self.b[np.cumsum(self.b_sizes) - 1]

    def written(self, names: np.ndarray) -> Iterator[str]:
        """Each document's groups as ``a1,a2|b1;a3|b2,b3``; ``names`` has every id followed by a comma, a bar and a semicolon."""
        out = np.empty(len(self.a) + len(self.b), object)
        a_ends, b_ends = np.cumsum(self.a_sizes), np.cumsum(self.b_sizes)
        marks = np.zeros(len(self.a), np.int8), np.zeros(len(self.b), np.int8)
        marks[0][a_ends - 1], marks[1][b_ends - 1] = 1, 2
        # A group's ids of one side stand behind the other side's ids of all groups before.
        out[np.arange(len(self.a)) + np.repeat(b_ends - self.b_sizes, self.a_sizes)] = names[marks[0], self.a]
        out[np.arange(len(self.b)) + np.repeat(a_ends, self.b_sizes)] = names[marks[1], self.b]
        end = 0
        for size in (self.n_a + self.n_b).tolist():
            yield "".join(out[end:end + size].tolist())[:-1]
            end += size


def align_texts(texts: list[str], sides: tuple[ByteTokens, PieceTokens]) -> Alignment:
    """Encode texts with both tokenizers and group the tokens between common borders."""
    ids = [_encode(side, texts) for side in sides]
    for row, text in enumerate(texts):
        if text and not all(_covers(side, x[row], text) for side, x in zip(sides, ids)):
            ids[0][row] = ids[1][row] = []
    flat = [np.fromiter(chain.from_iterable(x), np.int32) for x in ids]
    counts = [np.fromiter(map(len, x), np.int64, len(x)) for x in ids]
    pairs = overlapping_tokens(*map(_places, sides, flat, counts, "ab"))
    together = pairs[pairs["a_end"] == pairs["b_end"]].sort_values("a")
    sizes = [np.diff(together[name].to_numpy(np.int64), prepend=-1) for name in "ab"]
    return Alignment(*flat, *sizes, *counts, np.bincount(together["doc"].to_numpy(np.int64), minlength=len(texts)))


def _aligned(batches: Iterable[pa.RecordBatch], sides) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
    for batch in text_slices(batches, most=_SLICE_BYTES):
        yield batch, align_texts([text or "" for text in batch["text"].to_pylist()], sides)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), pa.array(values.astype(np.int32)))


def _align(files):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _aligned(batches, _tokenizers(files.value)):
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], _lists(found.a, found.n_a), _lists(found.b, found.n_b),
                 _lists(found.a_sizes, found.n_groups), _lists(found.b_sizes, found.n_groups)],
                ["doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes"])
    return run


def align_tokens(documents: DataFrame, files: TokenizerFiles | None = None) -> DataFrame:
    """Encode every text with both tokenizers, a space before it, and group the tokens between common borders.

    ``documents`` has doc_id and text; other columns are ignored.  Returns
    doc_id, a_ids (byte-level ids), b_ids (SentencePiece ids), and how many ids
    each group takes from them in turn: a_sizes and b_sizes.  Names of special
    tokens inside a text are ordinary text.  Null and empty texts have no tokens,
    nor have texts that a tokenizer does not give back byte by byte.
    """
    shared = documents.sparkSession.sparkContext.broadcast(files or TokenizerFiles.load())
    return documents.select("doc_id", "text").mapInArrow(_align(shared), ALIGNED)


def _packed(ids: np.ndarray, counts: np.ndarray, kind: np.dtype) -> pa.Array:
    """Ids of each document as bytes, which Spark moves much faster than lists."""
    offsets = np.append(0, np.cumsum(counts)) * kind.itemsize
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(ids.astype(kind).tobytes())])


def _measure(files, kind: np.dtype):
    """The numbers and digest of each document's groups, and its links."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _tokenizers(files.value)
        names = np.array([[f"{i}{mark}" for i in range(max(len(side.bytes) for side in sides))] for mark in ",|;"], object)
        for batch, found in _aligned(batches, sides):
            digests = [text and sha256(text.encode()).hexdigest() for text in found.written(names)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(n) for n in (found.n_a, found.n_b, found.n_groups)), pa.array(digests, pa.string()),
                 *(_packed(ids, found.n_groups, kind) for ids in found.links())],
                ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "a_last", "b_last"])
    return run


def _links(batch: pa.RecordBatch, kind: np.dtype) -> np.ndarray:
    """All links of a batch as one number each."""
    a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), kind).astype(np.int64) for c in ("a_last", "b_last"))
    return a << 32 | b


def _link_counts(kind: np.dtype):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, counts = np.unique(_links(batch, kind), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(counts)], ["link", "n"])
    return run


def _rate_links(counted, kind: np.dtype):
    """Look up every link, and add up a document's links."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, *values = counted.value
        for batch in batches:
            at = np.searchsorted(links, _links(batch, kind))
            ends = np.cumsum(batch["n_groups"].to_numpy())
            totals = [np.append(0, np.cumsum(v[at])) for v in values]
            best, count = (pa.array(t[ends] - t[np.append(0, ends[:-1])]) if len(ends) else pa.array([], pa.int64()) for t in totals)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_groups")), best, count, batch["groups_sha256"]],
                                             ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])
    return run


def alignment_report(documents: DataFrame, files: TokenizerFiles | None = None) -> DataFrame:
    """Per document: its tokens, groups and links, how common the links are in the corpus, and a digest of the groups.

    A link joins the last tokens of a group.  n_best counts the links whose pair
    of ids is the most common one of its SentencePiece id, ties included;
    count_sum adds up how often the pairs are linked in the whole corpus.
    """
    context = documents.sparkSession.sparkContext
    files = files or TokenizerFiles.load()
    kind = np.min_scalar_type(max(len(side.bytes) for side in _tokenizers(files)))
    measured = documents.select("doc_id", "text").mapInArrow(
        _measure(context.broadcast(files), kind),
        "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, a_last binary, b_last binary")
    measured = materialize(measured, "aligned-tokens")
    # Bounded by the vocabularies: one id's bytes are the end of the other's.
    counts = (measured.select("a_last", "b_last").mapInArrow(_link_counts(kind), "link long, n long")
              .groupBy("link").agg(F.sum("n").alias("n")).toPandas().sort_values("link"))
    best = counts["n"] == counts.groupby(counts["link"] & 0xFFFFFFFF)["n"].transform("max")
    shared = context.broadcast(tuple(x.to_numpy(np.int64) for x in (counts["link"], best, counts["n"])))
    return measured.mapInArrow(_rate_links(shared, kind), "doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                                                          "n_best long, count_sum long, groups_sha256 string")
