"""Allow and block lists for web addresses, looked up in a sorted digest array.

The rules become one file: the sorted 64-bit hashes of the rule strings, and
the strings themselves.  Spark ships the file to every executor, whose Python
workers map it into memory together.  An address is split into the rule strings
that could fit it; their hashes are found by binary search over whole batches,
and the stored string confirms each hit, so that equal hashes cannot mislead.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from memberflow.session import scratch_path

ALLOW, BLOCK = "allow", "block"
_WRITE_BYTES = 1 << 20


class UrlRule(NamedTuple):
    """Judges ``host`` and its subdomains where the path starts with ``path`` (which begins with a slash)."""

    host: str
    path: str
    verdict: str


def _lower(host: str) -> str:
    return host.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def pack_rules(rules: Sequence[UrlRule]) -> bytes:
    """The digest file: counts, then sorted hashes, string offsets, verdicts, path lengths and strings."""
    verdicts = {(_lower(r.host), r.path): r.verdict == BLOCK for r in rules}
    rows = sorted((xxhash.xxh64_intdigest(f"{host}\0{path}"), f"{host}\0{path}".encode(), blocked)
                  for (host, path), blocked in verdicts.items())
    sizes = sorted({len(path) for _, path in verdicts})
    labels = max((host.count(".") + 1 for host, _ in verdicts), default=0)
    offsets = np.cumsum([0, *(len(text) for _, text, _ in rows)])
    return b"".join([np.array([len(rows), len(sizes), labels], np.int64).tobytes(),
                     np.array([key for key, _, _ in rows], np.uint64).tobytes(), offsets.astype(np.int64).tobytes(),
                     np.array([blocked for _, _, blocked in rows], np.int64).tobytes(),
                     np.array(sizes, np.int64).tobytes(), *(text for _, text, _ in rows)])


class DigestArray:
    """A mapped digest file."""

    def __init__(self, file: str):
        data = np.memmap(file, np.uint8, "r")
        n, sizes, self.labels = (int(x) for x in data[:24].view(np.int64))
        numbers = data[24:24 + 8 * (3 * n + 1 + sizes)].view(np.int64)
        self.keys, self.offsets = numbers[:n].view(np.uint64), numbers[n:2 * n + 1]
        self.blocked, self.sizes = numbers[2 * n + 1:3 * n + 1], numbers[3 * n + 1:].tolist()
        self.text = data[24 + 8 * len(numbers):]

    def candidates(self, host: str, path: str) -> list[str]:
        """Rule strings that would fit, the longest first; of equally long ones, the longest host."""
        labels = host.split(".")
        hosts = [".".join(labels[i:]) for i in range(max(0, len(labels) - self.labels), len(labels))]
        fits = [(len(h) + n, len(h), f"{h}\0{path[:n]}") for h in hosts for n in self.sizes if n <= len(path)]
        return [text for _, _, text in sorted(fits, reverse=True)]

    def find(self, texts: list[str]) -> np.ndarray:
        """The row of each rule string, or -1."""
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts))
        rows = np.full(len(texts), -1)
        low, high = (np.searchsorted(self.keys, hashes, side) for side in ("left", "right"))
        for i in np.flatnonzero(low < high):
            text = texts[i].encode()
            for row in range(low[i], high[i]):
                if self.text[self.offsets[row]:self.offsets[row + 1]].tobytes() == text:
                    rows[i] = row
        return rows


@lru_cache(maxsize=4)
def _mapped(name: str) -> DigestArray:
    return DigestArray(SparkFiles.get(name))


def ship_rules(spark: SparkSession, rules: Sequence[UrlRule]) -> str:
    """Write the digest file to the shared scratch folder and send it to all executors; returns its name."""
    name = f"url-rules-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{scratch_path(spark, 'url-rules')}/{name}")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    out, data = files.create(path), pack_rules(rules)
    for start in range(0, len(data), _WRITE_BYTES):
        out.write(bytearray(data[start:start + _WRITE_BYTES]))
    out.close()
    spark.sparkContext.addFile(files.makeQualified(path).toString())
    return name


def split_url(url: str | None) -> tuple[str, str]:
    """Host in lower case and path of an address; both empty if it has no ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return _lower(host), slash + path


def _judge(name: str, default: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = _mapped(name)
        for batch in batches:
            parts = [split_url(u) for u in batch["url"].to_pylist()]
            options = [rules.candidates(*p) for p in parts]
            rows = iter(rules.find([text for o in options for text in o]).tolist())
            found = [next(((text, row) for text, row in [(t, next(rows)) for t in o] if row >= 0), None) for o in options]
            columns = {"host": [h for h, _ in parts], "path": [p for _, p in parts],
                       "rule": [f and f[0].replace("\0", "", 1) for f in found],
                       "verdict": [default if f is None else BLOCK if rules.blocked[f[1]] else ALLOW for f in found]}
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], *(pa.array(c, pa.string()) for c in columns.values())],
                                             ["page_id", "url", *columns])
    return run


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW) -> DataFrame:
    """Give every page the verdict of the longest rule that fits its address.

    ``pages`` has page_id and url; other columns are ignored.  Returns page_id,
    url, host, path, rule (null if none fits) and verdict (then ``default``).
    Addresses that are null or have no ``://`` have an empty host and path and
    fit no rule.  Of rules for the same host and path, the last counts.  The
    rules come from the driver, so their number is bounded by its memory.
    """
    name = ship_rules(pages.sparkSession, rules)
    return pages.select("page_id", "url").mapInArrow(
        _judge(name, default), "page_id long, url string, host string, path string, rule string, verdict string")
