"""Shared pieces of the jobs: table access, clocks and calendars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from memberflow.sources.tables import load_table


def t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return load_table(spark, root, name)


def to_day(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def month_bounds(month: str) -> tuple[dt.date, dt.date]:
    """'2025-11' -> (2025-11-01, 2025-12-01)."""
    year, mon = (int(x) for x in month.split("-")[:2])
    start = dt.date(year, mon, 1)
    end = dt.date(year + (mon == 12), mon % 12 + 1, 1)
    return start, end


def ts_range(col: str, start: dt.date, end_exclusive: dt.date):
    """A range predicate on a timestamp column that reaches the Parquet scan."""
    lo = F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{end_exclusive.isoformat()} 00:00:00").cast("timestamp_ntz")
    return (F.col(col) >= lo) & (F.col(col) < hi)


def day_calendar(spark: SparkSession, first: dt.date, last: dt.date, name: str = "day") -> DataFrame:
    """One row per day from ``first`` to ``last`` inclusive."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias(name))


def month_calendar(spark: SparkSession, last_month_start: dt.date, n: int,
                   name: str = "month") -> DataFrame:
    """The ``n`` month starts ending with ``last_month_start``, oldest first."""
    return spark.range(n).select(
        F.add_months(F.lit(last_month_start), (F.col("id") - F.lit(n - 1)).cast("int")).alias(name))


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row of ``df``.

    ``one_row`` must be a global aggregate (exactly one row), so this never
    multiplies rows; it is broadcast.
    """
    return df.join(F.broadcast(one_row), how="cross")
