"""Order-dependent computations without single-task windows.

A window with no partition key, or one partitioned by a hot key, sends all its
rows to one task.  These helpers split the order into blocks: a window runs
inside each (key, block) and a much smaller window over per-block aggregates
supplies each block's carry-in.  Block aggregates are partial aggregates, so a
key holding a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

DEFAULT_BLOCK = 1 << 12
# Most blocks the carry-in window of a key may hold: that window runs in one
# task, so the block width grows with the data.
MAX_BLOCKS = 200_000
_AGG = {"sum": F.sum, "max": F.max, "min": F.min}
_MERGE = {"sum": lambda a, b: a + b, "max": F.greatest, "min": F.least}


def running(df: DataFrame, keys: list[str], order: str, specs: dict[str, tuple[str, str]],
            block: int = DEFAULT_BLOCK, inclusive: bool = True) -> DataFrame:
    """Add running aggregates per ``keys`` in ``order`` (an integral column; rows
    with equal ``order`` must not need ordering among themselves).

    ``specs`` maps output name -> (``'sum'`` | ``'max'`` | ``'min'``, input column).
    ``inclusive=False`` covers only rows strictly before the current one; an
    empty frame gives NULL for max/min and 0 for sums.
    """
    if not keys:
        block = max(block, block_width(df, order))
    with_block = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)))
    totals = with_block.groupBy(*keys, "_blk").agg(
        *[_AGG[fn](src).alias(f"_bt_{out}") for out, (fn, src) in specs.items()])
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_blk", *[
        _AGG[fn](f"_bt_{out}").over(before).alias(f"_off_{out}")
        for out, (fn, _src) in specs.items()])
    upto = Window.currentRow if inclusive else -1
    inner = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, upto)
    joined = with_block.join(offsets, [*keys, "_blk"], "left")
    cols = []
    for out, (fn, src) in specs.items():
        local = _AGG[fn](src).over(inner)
        carry = F.col(f"_off_{out}")
        if fn == "sum":
            value = F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
        else:
            value = F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(
                _MERGE[fn](carry, local))
        cols.append(value.alias(out))
    return joined.select(*df.columns, *cols)


def block_width(df: DataFrame, order: str) -> int:
    """Block width for an order that grows with the data: at most ``MAX_BLOCKS`` blocks over the
    observed range (one small aggregate job)."""
    lo, hi = df.agg(F.min(order), F.max(order)).collect()[0]
    if lo is None:
        return 1
    return int((int(hi) - int(lo)) // MAX_BLOCKS + 1)


def running_sums(df: DataFrame, keys: list[str], order: str, values: dict[str, str],
                 block: int = DEFAULT_BLOCK, inclusive: bool = True) -> DataFrame:
    """Running sums per ``keys``; ``values`` maps output name -> input column."""
    return running(df, keys, order, {out: ("sum", src) for out, src in values.items()},
                   block=block, inclusive=inclusive)


def number_rows(df: DataFrame, order: str, start: int = 1, out: str = "row_number",
                block: int = DEFAULT_BLOCK) -> DataFrame:
    """Number all rows consecutively from ``start`` by a unique integral ``order``
    column, without gathering the table into one task.

    Blocks are ranges of ``order`` values whose width comes from the observed
    range, so blocks hold about ``block`` rows when values are spread evenly.
    """
    bounds = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi"),
                    F.count(F.lit(1)).alias("n")).collect()[0]
    if bounds["n"] == 0:
        return df.withColumn(out, F.lit(None).cast("bigint"))
    parts = min(MAX_BLOCKS, max(1, bounds["n"] // block))
    width = max(1, (bounds["hi"] - bounds["lo"] + 1) // parts + 1)
    keyed = (df.withColumn("_one", F.lit(1).cast("bigint"))
             .withColumn("_ord", F.col(order) - F.lit(bounds["lo"])))
    numbered = running(keyed, [], "_ord", {"_rn": ("sum", "_one")}, block=width)
    return numbered.withColumn(out, (F.col("_rn") + F.lit(start - 1)).cast("bigint")).drop(
        "_one", "_ord", "_rn")
