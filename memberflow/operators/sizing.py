"""Broadcast only what is proven small.

Reference tables (packages, staff, stock items, products) do not grow with
event volume, but a back office can still load a large one.  ``small`` counts
at most ``max_rows + 1`` rows and hints a broadcast only under the bound;
otherwise the join stays a shuffle join, which adaptive execution may still
turn into a broadcast from measured sizes.

The check is remembered per logical plan and list of input files, so a lookup
table shared by many jobs is counted once, and again when it has grown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

DEFAULT_MAX_ROWS = 200_000
_CHECKED: dict[tuple[int, int, int], bool] = {}


def is_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> bool:
    key = (df.semanticHash(), hash(tuple(sorted(df.inputFiles()))), max_rows)
    if key not in _CHECKED:
        _CHECKED[key] = df.limit(max_rows + 1).count() <= max_rows
    return _CHECKED[key]


def small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    return F.broadcast(df) if is_small(df, max_rows) else df
