"""Validation rules as column expressions.

Each rule set yields the first failing rule's name (``reject_reason``) or a
list of failed checks, so rejected rows travel with their reason instead of
being dropped silently.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, functions as F

from memberflow.functions.parsing import SIGNED_NUMBER, iso_date, is_blank, phone_ok
from memberflow.schemas import PRIVILEGES


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition is true, else NULL."""
    expr = None
    for name, failed in rules:
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def failed_checks(checks: list[tuple[str, Column]]) -> Column:
    """Names of the failed checks, in the given order (an empty list when all pass)."""
    arr = F.array(*[F.when(F.coalesce(failed, F.lit(False)), F.lit(name)) for name, failed in checks])
    return F.filter(arr, lambda x: x.isNotNull())


def privilege_tokens(col: str = "privileges") -> Column:
    """Comma-split, trimmed, non-blank tokens of privilege text (empty for NULL)."""
    parts = F.transform(F.split(F.coalesce(F.col(col), F.lit("")), ","), lambda x: F.trim(x))
    return F.filter(parts, lambda x: x != "")


def canonical_privileges(tokens: Column) -> Column:
    """Known privileges present among ``tokens``, once each, in canonical order."""
    arr = F.array(*[F.when(F.array_contains(tokens, p), F.lit(p)) for p in PRIVILEGES])
    return F.filter(arr, lambda x: x.isNotNull())


def unknown_tokens(tokens: Column) -> Column:
    known = F.array(*[F.lit(p) for p in PRIVILEGES])
    return F.filter(tokens, lambda x: ~F.array_contains(known, x))


def positive_measure_fails(col: str) -> Column:
    """Non-blank text that is not a plain number above 0."""
    text = F.trim(F.col(col))
    number = F.when(text.rlike(SIGNED_NUMBER), text.try_cast("double"))
    return ~is_blank(col) & F.coalesce(number <= 0, F.lit(True))


def age_on(dob: Column, day) -> Column:
    """Age in whole years on ``day``."""
    d = F.lit(day)
    before_birthday = (F.month(d) < F.month(dob)) | \
        ((F.month(d) == F.month(dob)) & (F.dayofmonth(d) < F.dayofmonth(dob)))
    return F.year(d) - F.year(dob) - F.when(before_birthday, 1).otherwise(0)


def phone_fails(col: str) -> Column:
    """Blank or NULL passes; other text must have the phone shape."""
    return ~is_blank(col) & ~phone_ok(col)


def member_profile_flags(day, min_age: int = 12, max_age: int = 100) -> Column:
    dob = iso_date("dob")
    age = age_on(dob, day)
    return failed_checks([
        ("phone", phone_fails("phone")),
        ("next_of_kin_phone", phone_fails("next_of_kin_phone")),
        ("age", dob.isNotNull() & ~age.between(min_age, max_age)),
        ("height", positive_measure_fails("height")),
        ("weight", positive_measure_fails("weight")),
    ])


def any_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)
