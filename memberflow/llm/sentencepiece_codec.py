"""SentencePiece encoding and decoding with a streaming Viterbi search.

The search walks over a text once.  For every position it keeps the last piece
of the best segmentation up to there and a pointer to the piece before.  For a
byte-pair model, that piece is the one that its merges leave in place beside
the previous piece; exactly one piece fits at each position.  No piece is
longer than a fixed bound, so only that many positions can still be continued.
As soon as their pointers meet in one boundary, the ids before it are final and
are given out, so that memory does not grow with the text.

At some borders no piece can reach across (a word followed by a space).  The
search starts afresh there, and its results are remembered by the text between.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from memberflow.llm.wordhash import text_slices

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Entries in each of a worker's tables of known words and of pieces that fit together.
_REMEMBERED = 500_000
_COMMIT = 256


class PieceModel:
    """The pieces of a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, pieces: dict[str, tuple[int, float]], special: dict[int, bytes]):
        self.pieces, self.special = pieces, special
        self.byte_ids = {value[0]: i for i, value in special.items() if value}

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Read a model file; by default the one in the folder named by ``TOKENIZER_DIR``."""
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
        pieces, special = {}, {}
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                special[i] = bytes([int(piece[1:-1], 16)])
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                special[i] = b""
            else:
                pieces[piece] = (i, model.get_score(i))
        return cls(pieces, special)


class Codec:
    """Encodes and decodes with a model; holds the tables that one worker builds up."""

    def __init__(self, model: PieceModel):
        self.model = model
        # Lengths of the pieces that end in these three (or two) characters.
        self.sizes: dict[str, tuple[int, ...]] = {}
        for piece in sorted(model.pieces, key=len):
            if len(piece) > 1:
                end = piece[-3:]
                self.sizes[end] = tuple(sorted({len(piece), *self.sizes.get(end, ())}, reverse=True))
        # Of these, what can end at a position, by its last three characters; filled in as texts need it.
        self.endings: dict[str, tuple[int, ...]] = {}
        self.longest = max(map(len, model.pieces))
        self.ids = {piece: i for piece, (i, _) in model.pieces.items()}
        self.fits: dict[int, bool] = {}
        self.text = {i: p.replace(SPACE, " ").encode() for p, (i, _) in model.pieces.items()} | model.special
        self.known: dict[str, bytes] = {}
        self.parts = self._borders()

    def _borders(self) -> re.Pattern:
        """Cuts a text where no piece reaches across: between a word and a space or mark, and around lone characters."""
        joined = {a + b for p in self.model.pieces for a, b in zip(p, p[1:])}
        inner = {c for pair in joined for c in pair} - {SPACE}
        words = {c for c in inner if c.isalpha()}
        # Marks that some piece joins to a letter stay with the words.
        for a, b in joined:
            if SPACE not in (a, b) and (a in words) != (b in words):
                words |= {a, b}
        if any(b == SPACE != a for a, b in joined):
            return re.compile("(?s).+")
        names = [re.escape("".join(sorted(x))) for x in (words, inner - words)]
        runs = [f"{SPACE}*[{n}]+" for n in names if n]
        return re.compile("(?s)" + "|".join([*runs, f"{SPACE}+", "."]))

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by the merge rule itself: best score first, then leftmost."""
        parts, pieces = list(text), self.model.pieces
        while True:
            found = [(-pieces[a + b][1], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in pieces]
            if not found:
                return parts
            at = min(found)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _ending(self, last: str) -> tuple[int, ...]:
        longer = self.sizes.get(last, ()) if len(last) == 3 else ()
        found = self.endings[last] = (*longer, *self.sizes.get(last[-2:], ()), 1)
        return found

    def _fit(self, left: str, right: str, key: int) -> bool:
        """Whether the merges leave ``left`` and ``right`` beside each other."""
        if len(self.fits) > _REMEMBERED:
            self.fits.clear()
        fit = self.fits[key] = self.merged(left + right) == [left, right]
        return fit

    def viterbi(self, text: str) -> Iterator[str]:
        """Give out the pieces of ``text`` as soon as they are final."""
        ids, endings, fits, longest = self.ids, self.endings, self.fits, self.longest
        # A node is [node before, piece, its id, number of pieces so far].
        window = [[None, "", -1, 0]]
        for end in range(1, len(text) + 1):
            last = text[end - 3:end] if end > 2 else text[:end]
            for size in endings.get(last) or self._ending(last):
                if size > end:
                    continue
                piece = text[end - size:end]
                known = ids.get(piece, -1)
                if known < 0 and size > 1:
                    continue
                before = window[-size]
                # A character that is no piece never merges.
                if before[2] >= 0 and known >= 0:
                    key = before[2] << 32 | known
                    fit = fits.get(key)
                    if not (self._fit(before[1], piece, key) if fit is None else fit):
                        continue
                window.append([before, piece, known, before[3] + 1])
                break
            else:
                raise ValueError(f"the model's merges leave no piece before position {end} of {text[:40]!r}")
            if len(window) > longest:
                del window[0]
            if end % _COMMIT == 0:
                yield from self._settled(window)
        yield from self._path(window[-1])

    @staticmethod
    def _path(node) -> list[str]:
        found = []
        while node[0] is not None:
            found.append(node[1])
            node = node[0]
        return found[::-1]

    def _settled(self, window) -> list[str]:
        """The pieces before the boundary where all open paths meet; cuts the paths there."""
        ends = {id(n): n for n in window}
        while len(ends) > 1:
            last = max(ends.values(), key=lambda n: n[3])
            del ends[id(last)]
            if last[0] is None:
                return []
            ends[id(last[0])] = last[0]
        meet, = ends.values()
        found = self._path(meet)
        meet[0] = None
        return found

    def _ids(self, part: str) -> bytes:
        ids: list[int] = []
        for piece in self.viterbi(part):
            known = self.ids.get(piece)
            ids += (known,) if known is not None else [self.model.byte_ids[b] for b in piece.encode()]
        packed = array("i", ids).tobytes()
        if len(part) <= 64:
            if len(self.known) > _REMEMBERED:
                self.known.clear()
            self.known[part] = packed
        return packed

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text, as int32."""
        if not text:
            return np.zeros(0, np.int32)
        parts = self.parts.findall(SPACE + text.replace(" ", SPACE))
        known = self.known
        return np.frombuffer(b"".join([known.get(p) or self._ids(p) for p in parts]), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a sequence of ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=1)
def _codec(model: PieceModel) -> Codec:
    """One codec a worker, so that what it remembers serves its later tasks."""
    return Codec(model)


def _encode(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in text_slices(batches):
            texts = batch["text"].to_pylist()
            ids = [codec.encode(t) for t in texts]
            exact = [codec.decode(i.tolist()) == (t or "").replace(SPACE, " ") for i, t in zip(ids, texts)]
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            values = pa.array(np.concatenate(ids))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(offsets).astype(np.int64)), pa.ListArray.from_arrays(offsets, values), pa.array(exact)],
                ["doc_id", "n_tokens", "ids", "round_trip"])
    return run


def _decode(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in batches:
            texts = [codec.decode(i or ()) for i in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])
    return run


def encode_documents(documents: DataFrame, model: PieceModel | None = None) -> DataFrame:
    """Encode every text and check that it decodes to itself.

    ``documents`` has doc_id and text; other columns are ignored.  Returns
    doc_id, n_tokens, ids and round_trip.  Null and empty texts have no ids.
    The model writes spaces as U+2581, so that character decodes to a space.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model or PieceModel.load())
    return documents.select("doc_id", "text").mapInArrow(
        _encode(shared), "doc_id long, n_tokens long, ids array<int>, round_trip boolean")


def decode_documents(tokens: DataFrame, model: PieceModel | None = None) -> DataFrame:
    """Turn doc_id and ids back into doc_id and text; null ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(model or PieceModel.load())
    return tokens.select("doc_id", "ids").mapInArrow(_decode(shared), "doc_id long, text string")
