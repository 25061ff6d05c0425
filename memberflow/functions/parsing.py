"""Lenient parsing of sheet text into typed values.

Sheets hold dates as day-first text (``5-3-2024`` or ``05-03-2024``), numbers
as form text and ids as numbers or strings.  Each parser returns NULL for text
it does not accept instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from memberflow.schemas import MONEY

DAY_FIRST_SHAPE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"
SIGNED_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
DIGITS = r"^[0-9]+$"
# Phone shape: optional '+', three digits (optionally bracketed), three digits,
# four to six digits, with an optional dash, dot or space between groups.
PHONE_SHAPE = r"^\+?\(?[0-9]{3}\)?[-. ]?[0-9]{3}[-. ]?[0-9]{4,6}$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day_first_date(col) -> Column:
    """``d-M-yyyy`` text (one- or two-digit day and month) to DATE; real dates only."""
    text = F.trim(_c(col))
    return F.when(text.rlike(DAY_FIRST_SHAPE), F.try_to_date(text, "d-M-yyyy"))


def iso_date(col) -> Column:
    """``yyyy-MM-dd`` text to DATE; real dates only."""
    text = F.trim(_c(col))
    return F.when(text.rlike(ISO_SHAPE), F.try_to_date(text, "yyyy-MM-dd"))


def iso_or_day_first_date(col) -> Column:
    return F.coalesce(iso_date(col), day_first_date(col))


def plain_decimal(col, dtype=MONEY, pattern: str = PLAIN_NUMBER) -> Column:
    """Trimmed text that is a plain decimal number (optional minus, digits, optional
    fraction) as a decimal; ``nan``, blanks, currency prefixes and exponents give NULL."""
    text = F.trim(_c(col))
    return F.when(text.rlike(pattern), text.try_cast(dtype))


def money_value(col) -> Column:
    """Amount of a money text such as ``Rs. 150.00``; the prefix may be missing.  NULL if no plain number is left."""
    return plain_decimal(F.replace(_c(col), F.lit("Rs. "), F.lit("")))


def posted_cart(col) -> Column:
    """Lines of a posted cart, ``[[sku, {"name", "price", "quantity", "subtotal"}], ...]``, in
    cart order, or NULL unless the text is a JSON array of such pairs."""
    pairs = F.from_json(_c(col), "array<array<string>>")
    lines = F.transform(pairs, lambda p: F.struct(
        F.get(p, F.lit(0)).alias("sku"),
        F.from_json(F.get(p, F.lit(1)), "name string, price string, quantity string, subtotal string").alias("item")))
    ok = F.json_array_length(_c(col)).isNotNull() & F.forall(pairs, lambda p: F.coalesce(
        (F.size(p) == 2) & F.get(p, F.lit(0)).isNotNull() & F.json_object_keys(F.get(p, F.lit(1))).isNotNull(), F.lit(False)))
    return F.when(ok, F.transform(lines, lambda r: F.struct(
        r["sku"].alias("sku"), r["item"]["name"].alias("name"), plain_decimal(r["item"]["price"]).alias("price"),
        integer_text(r["item"]["quantity"]).alias("quantity"), plain_decimal(r["item"]["subtotal"]).alias("subtotal"))))


def measure(col) -> Column:
    """Form text of a weight or height as DOUBLE: optional sign, digits, optional
    fraction; units or feet-and-inches give NULL."""
    text = F.trim(_c(col))
    return F.when(text.rlike(SIGNED_NUMBER), text.try_cast("double"))


def is_blank(col) -> Column:
    """NULL or empty after trimming."""
    return F.coalesce(F.trim(_c(col)) == "", F.lit(True))


def integer_text(col) -> Column:
    """Text made only of digits as BIGINT, else NULL."""
    text = _c(col)
    return F.when(text.rlike(DIGITS), text.try_cast("bigint"))


def sku_kind(col) -> Column:
    """'item' for an ``R_`` sku, 'product' for a ``C_`` sku, else NULL (case-sensitive)."""
    sku = _c(col)
    return (F.when(sku.startswith("R_"), F.lit("item"))
            .when(sku.startswith("C_"), F.lit("product")))


def sku_number(col) -> Column:
    """The id after an ``R_`` or ``C_`` prefix, when it is all digits."""
    sku = _c(col)
    return F.when(sku.startswith("R_") | sku.startswith("C_"), integer_text(F.substring(sku, 3, 1 << 20)))


def phone_ok(col) -> Column:
    """NULL passes; otherwise the trimmed text must have the phone shape."""
    text = _c(col)
    return text.isNull() | F.trim(text).rlike(PHONE_SHAPE)


def month_start(col) -> Column:
    return F.trunc(_c(col), "month")
