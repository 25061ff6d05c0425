"""Text building: money printing, title case, name normalisation."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from memberflow.schemas import MONEY


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def money_text(col, null_as_zero: bool = True) -> Column:
    """Plain decimal with exactly two places and no grouping (``-50.00``)."""
    value = _c(col).cast(MONEY)
    if null_as_zero:
        value = F.coalesce(value, F.lit(0).cast(MONEY))
    return value.cast("string")


def title_words(col) -> Column:
    """Each run of letters gets an upper-case first letter and lower-case rest;
    other characters, spaces included, are kept.  NULL stays NULL."""
    text = _c(col)
    parts = F.regexp_extract_all(text, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    fixed = F.transform(parts, lambda p: F.when(
        p.rlike(r"^\p{L}"),
        F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 20)))
    ).otherwise(p))
    return F.when(text.isNotNull(), F.array_join(fixed, ""))


def normalised_name(col) -> Column:
    """White space runs (tabs and Unicode spaces included) made one space,
    trimmed, lower-cased by Unicode case mapping."""
    return F.lower(F.trim(F.regexp_replace(_c(col), r"[\s\p{Z}]+", " ")))


def digits_only(col) -> Column:
    return F.regexp_replace(_c(col), r"[^0-9]", "")
