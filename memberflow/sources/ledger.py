"""The dues ledger, stored so that reports read only what they need.

``payments`` keeps its dates as text, so no scan can skip other months.  The
store holds the same rows in a folder per payment month, and each member's last
payment.  A refresh reads only payments appended since the one before; readers
add those that came after it, so a report is never behind the ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from memberflow.functions.parsing import day_first_date
from memberflow.operators.billing import last_payments
from memberflow.session import scratch_path
from memberflow.sources.sinks import is_published, publish_together, read_all_versions, read_published
from memberflow.sources.tables import load_table

LEDGER, LAST = "payments_by_month", "last_payments"


def _newest(spark: SparkSession, store: str) -> int | None:
    """The last ledger row that the store knows; it is always some member's last payment."""
    return read_published(spark, store, LAST).agg(F.max("_seq")).first()[0]


def _since(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Payments appended after the last refresh; the row number reaches the scan."""
    newest = _newest(spark, store) if is_published(spark, store, LAST) else None
    payments = load_table(spark, root, "payments")
    return payments if newest is None else payments.where(F.col("_seq") > newest)


def refresh_ledger(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Bring the store up to date with the payments under ``root``; returns the rows added per month.

    Payments without a readable date have a month of their own (null).  Without
    ``store``, a new one is made in the session's checkpoint folder.
    """
    store = store or scratch_path(spark, "ledger")
    new = _since(spark, root, store).withColumn("month", F.trunc(day_first_date("date"), "month"))
    last = last_payments(new)
    if is_published(spark, store, LAST):
        last = last_payments(read_published(spark, store, LAST).unionByName(last))
    # Rebalancing splits a large month over several files and gathers the small ones.
    version = publish_together({LEDGER: new.hint("rebalance", "month"), LAST: last}, store, {LEDGER: ["month"]})
    added = read_all_versions(spark, store, LEDGER).where(F.col("version") == version)
    return added.groupBy("month").agg(F.count(F.lit(1)).alias("payments"))


def payments_between(spark: SparkSession, root: str, start: dt.date, end: dt.date, store: str | None = None) -> DataFrame:
    """Ledger rows dated from ``start`` up to before ``end``; with a ``store``, only the folders of those months are read."""
    paid = day_first_date("date")
    inside = (paid >= F.lit(start)) & (paid < F.lit(end))
    if store is None:
        return load_table(spark, root, "payments").where(inside)
    months = F.col("month").between(F.lit(start.replace(day=1)), F.lit(end))
    stored = read_all_versions(spark, store, LEDGER).where(months).drop("month", "version")
    return stored.unionByName(_since(spark, root, store)).where(inside)


def latest_payments(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Ledger rows that hold each member's last payment: the whole ledger, or with a ``store`` one row a member and what came since."""
    if store is None:
        return load_table(spark, root, "payments")
    stored = read_published(spark, store, LAST)
    return stored.unionByName(_since(spark, root, store).select(*stored.columns))
