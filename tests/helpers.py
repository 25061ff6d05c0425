"""Small helpers for building tables and comparing results."""

import collections
import datetime as dt
import decimal
import math

from memberflow.schemas import RAW


def table(spark, name, rows):
    """A DataFrame with the stored schema of ``name`` from dict rows (missing keys NULL)."""
    fields = RAW[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], RAW[name])


def write_tables(spark, root, tables):
    for name, rows in tables.items():
        table(spark, name, rows).coalesce(1).write.parquet(f"{root}/{name}.parquet")


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.001"))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def d(text):
    return dt.date.fromisoformat(text)


def ts(text):
    return dt.datetime.fromisoformat(text)


def money(x):
    return decimal.Decimal(str(x)).quantize(decimal.Decimal("0.01"))
