"""Vectorised hashes of words and of word windows over an Arrow string column."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\r\x0b\x0c"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a fixed bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=16)
def _powers(seed: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of an odd 64-bit base drawn from ``seed``, and of its inverse."""
    base = int(mix(np.array([seed + 1], np.uint64))[0]) | 1
    both = []
    for factor in (base, pow(base, -1, 1 << 64)):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps))
    return both[0], both[1]


def _sums(values: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums that give the hash of any range of ``values``, and the factors that shift it to 0."""
    size = 1 << max(16, int(len(values)).bit_length())
    power, inverse = _powers(seed, size)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    return sums, inverse


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; a null row is empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, spaces: bytes = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte range of every word, and for each row the number of words before it (one more at the end)."""
    blank = np.zeros(256, bool)
    blank[list(spaces)] = True
    solid = ~blank[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = solid.copy()
    starts[1:] &= ~solid[:-1] | edge[1:-1]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of every word's bytes."""
    sums, inverse = _sums(mix(np.arange(256, dtype=np.uint64) + np.uint64(seed + 1))[data], seed)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive word hashes, across row borders too."""
    if len(words) < width:
        return np.zeros(0, np.uint64)
    sums, inverse = _sums(words, seed + 7)
    return mix((sums[width:] - sums[:-width]) * inverse[:len(words) - width + 1])


def range_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each range of word hashes."""
    sums, inverse = _sums(words, seed + 7)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def text_slices(batches, column: str = "text", most: int = 1 << 21):
    """Cut Arrow batches into slices of about ``most`` bytes of ``column``; a longer text stands alone."""
    for batch in batches:
        if not len(batch):
            continue
        offsets = string_bytes(batch[column])[1]
        start = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1)
            yield batch.slice(start, end - start)
            start = end
