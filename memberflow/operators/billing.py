"""Dues: package terms, payment figures and membership status.

Business rules kept from the back office:

* "latest" payment means last appended (greatest ``_seq``), whatever its date;
* a package name that appears twice takes its duration from the first row and
  its price from the last;
* days left are floored against the clock's time of day, so a membership turns
  Pending during the day before it expires;
* a member whose last payment has no readable date, an unknown package or a
  package without a duration is left out of the status list;
* discounts are absolute and the stored total may be negative.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from memberflow.functions.parsing import day_first_date, plain_decimal
from memberflow.operators.sizing import small
from memberflow.schemas import MONEY

def zero() -> F.Column:
    return F.lit(0).cast(MONEY)


def package_terms(packages: DataFrame) -> DataFrame:
    """One row per package name: ``duration`` of its first row and ``price`` of its
    last row (by ``_seq``), and ``package_order``, its first ``_seq``."""
    return small(packages.groupBy("name").agg(
        F.min_by("duration", "_seq").alias("duration"),
        F.max_by("price", "_seq").alias("price"),
        F.min("_seq").alias("package_order")))


def money0(col) -> F.Column:
    return F.coalesce(F.col(col) if isinstance(col, str) else col, zero())


def stored_total(amount="amount", package_discount="package_discount",
                 additional_cost="additional_cost", additional_discount="additional_discount"):
    """(amount - package discount) + (extra cost - extra discount); missing parts are 0."""
    return ((money0(amount) - money0(package_discount))
            + (money0(additional_cost) - money0(additional_discount))).cast(MONEY)


def receipt_figures(payments: DataFrame) -> DataFrame:
    """Adds ``net_package``, ``net_extras`` (extras count only with an extra cost),
    ``receipt_total`` and ``stored_total``."""
    net_package = (money0("amount") - money0("package_discount")).cast(MONEY)
    net_extras = F.when(money0("additional_cost") > 0,
                        money0("additional_cost") - money0("additional_discount")
                        ).otherwise(zero()).cast(MONEY)
    return (payments.withColumn("net_package", net_package)
            .withColumn("net_extras", net_extras)
            .withColumn("receipt_total", (F.col("net_package") + F.col("net_extras")).cast(MONEY))
            .withColumn("stored_total", stored_total()))


def with_payment_date(payments: DataFrame) -> DataFrame:
    return payments.withColumn("payment_date", day_first_date("date"))


def with_total_value(payments: DataFrame) -> DataFrame:
    """The stored total text read as money; 'nan', blanks and currency text are NULL."""
    return payments.withColumn("total_value", plain_decimal("total"))


def last_payments(payments: DataFrame) -> DataFrame:
    """Each member's last appended payment (greatest ``_seq``) as one row.

    A grouped ``max_by`` is combined map-side, so a member with a huge ledger
    never lands whole in one task.
    """
    cols = ["member_name", "package", "amount", "date", "_seq"]
    return (payments.groupBy("member_id")
            .agg(F.max_by(F.struct(*cols), "_seq").alias("p"))
            .select("member_id", *[F.col(f"p.{c}").alias(c) for c in cols]))


def _as_of_parts(as_of: str | dt.datetime):
    moment = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    past_midnight = moment.time() != dt.time(0, 0)
    return moment.date(), past_midnight


def membership_status(members: DataFrame, payments: DataFrame, packages: DataFrame,
                      as_of) -> DataFrame:
    """Status of every member at the clock ``as_of``.

    ``expiry_date = date + duration months`` (clamped to month end);
    ``d = floor((expiry_date 00:00 - as_of) / 1 day)``; ``remaining_days =
    max(0, d)``; Paid when ``d > 0``.  Members without a payment are Pending
    with 0 days, dated on the clock's day, at their own package's price.
    """
    as_of_day, past_midnight = _as_of_parts(as_of)
    terms = package_terms(packages)
    last = last_payments(payments)
    dur = terms.select(F.col("name").alias("package"), "duration")
    price = terms.select(F.col("name").alias("m_package"), F.col("price").alias("m_price"))
    paid = (last.withColumn("payment_date", day_first_date("date"))
            .join(dur, "package", "left")
            .withColumn("expiry_date", F.add_months("payment_date", F.col("duration")))
            .withColumn("d", F.datediff("expiry_date", F.lit(as_of_day))
                        - F.lit(1 if past_midnight else 0)))
    roster = members.select("member_id", F.col("name").alias("m_name"),
                            F.col("package").alias("m_package"))
    joined = roster.join(paid, "member_id", "left").join(price, "m_package", "left")
    has_pay = F.col("_seq").isNotNull()
    out = joined.where(~has_pay | F.col("d").isNotNull()).select(
        "member_id",
        F.when(has_pay, F.col("member_name")).otherwise(F.col("m_name")).alias("member_name"),
        F.when(has_pay, F.col("package")).otherwise(F.col("m_package")).alias("package"),
        F.when(has_pay, F.col("amount")).otherwise(F.coalesce("m_price", zero())).cast(MONEY).alias("amount"),
        F.when(has_pay, F.col("payment_date")).otherwise(F.lit(as_of_day)).alias("payment_date"),
        F.when(has_pay, F.col("expiry_date")).alias("expiry_date"),
        F.when(has_pay, F.greatest(F.lit(0), F.col("d"))).otherwise(F.lit(0)).cast("int").alias("remaining_days"),
        F.when(has_pay & (F.col("d") > 0), F.lit("Paid")).otherwise(F.lit("Pending")).alias("status"),
    )
    return out
