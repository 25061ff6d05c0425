"""Monthly extract, monthly report, backups and the inventory feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from memberflow.functions.parsing import day_first_date, plain_decimal
from memberflow.operators import carts as C
from memberflow.operators import visits as V
from memberflow.plans import REPORT_CLOCK, REPORT_MONTH
from memberflow.plans import sqlparts as S
from memberflow.plans.common import attach_row, month_bounds, ts_range
from memberflow.schemas import MONEY, RAW
from memberflow.session import scratch_path
from memberflow.sources import extracts as X
from memberflow.sources.ledger import payments_between
from memberflow.sources.sinks import publish
from memberflow.sources.tables import load_table

EXTRACTS = ["members", "packages", "staff", "inventory", "custom_products", "payments",
            "member_visits", "staff_visits", "sales"]


def month_extracts(tables, month: str, payments: DataFrame | None = None) -> dict[str, DataFrame]:
    """The nine extracts of ``month`` from a table reader ``tables(name)``; ``payments`` are the month's, if already found."""
    start, end = month_bounds(month)
    last = end - dt.timedelta(days=1)
    d = day_first_date("date")
    payments = tables("payments").where((d >= F.lit(start)) & (d < F.lit(end))) if payments is None else payments
    in_days = ts_range("ts", start, end)
    mv = V.member_visits(tables("attendance_events").where(in_days), tables("members"))
    sv = V.staff_visits(tables("staff_attendance_events").where(in_days), tables("staff"))
    headers = tables("sale_headers").where(in_days)
    lines = C.sale_lines(tables("cart_events"), headers, tables("inventory"), tables("custom_products"))
    out = {name: tables(name) for name in ["members", "packages", "staff", "inventory", "custom_products"]}
    out.update(payments=payments, member_visits=mv.where(F.col("visit_date") <= F.lit(last)),
               staff_visits=sv.where(F.col("visit_date") <= F.lit(last)), sales=C.sales(headers, lines))
    return out


def _write_extracts(spark, extracts: dict[str, DataFrame], output_root: str, month: str) -> DataFrame:
    rows = []
    for name in EXTRACTS:
        rows.append((name, X.write_text_extract(extracts[name], f"{output_root.rstrip('/')}/{month}", name)))
    return spark.createDataFrame(rows, "extract string, rows_written bigint")


def export_month(spark: SparkSession, root: str, month: str = REPORT_MONTH,
                 output_root: str | None = None) -> DataFrame:
    """Write the monthly extract (one CSV folder per table) and return the rows
    written per extract.  A rerun for the same month supersedes the extract.

    Without ``output_root`` the extract goes to a fresh folder under the
    session's checkpoint folder.
    """
    output_root = output_root or scratch_path(spark, "export")
    extracts = month_extracts(lambda name: load_table(spark, root, name), month)
    return _write_extracts(spark, extracts, output_root, month)


def snapshot_tables(spark: SparkSession, root: str, as_of=REPORT_CLOCK,
                    backup_root: str | None = None) -> DataFrame:
    """Back up every stored table under the clock's snapshot id."""
    backup_root = backup_root or scratch_path(spark, "backup")
    return X.snapshot_tables(spark, root, backup_root, as_of)


def snapshot_month(spark: SparkSession, backup_root: str, month: str = REPORT_MONTH,
                   output_root: str | None = None) -> DataFrame:
    """The monthly extract built from the latest backup snapshot only."""
    sid = X.latest_snapshot_id(spark, backup_root)
    extracts = month_extracts(lambda name: X.read_snapshot(spark, backup_root, name, sid), month)
    output_root = output_root or scratch_path(spark, "export")
    return _write_extracts(spark, extracts, f"{output_root.rstrip('/')}/snapshot", month) \
        .withColumn("snapshot_id", F.lit(sid))


def compare_snapshots(spark: SparkSession, backup_root: str, table: str, older: str, newer: str, keys: list[str],
                      output_root: str | None = None) -> DataFrame:
    """What changed in a table between two snapshots, to find and undo mistakes.

    Returns the ``keys``, ``change`` (added, removed or changed) and
    ``changed_columns`` in the table's order.  Null equals null, and differs from
    empty text.  With ``output_root``, writes the old and new value, as text, of
    every changed column.  ``keys`` must tell the rows of a snapshot apart.
    """
    old, new = (X.read_snapshot(spark, backup_root, table, sid).withColumn("_in", F.lit(True)).alias(side) for side, sid in (("o", older), ("n", newer)))
    columns = [c for c in RAW[table].fieldNames() if c not in keys]
    same_row = [F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}")) for k in keys]
    change = F.when(F.col("o._in").isNull(), "added").when(F.col("n._in").isNull(), "removed").otherwise("changed")
    differs = [F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.struct(
        F.lit(c).alias("column"), F.col(f"o.{c}").cast("string").alias("old"), F.col(f"n.{c}").cast("string").alias("new"))) for c in columns]
    ids = [F.coalesce(f"o.{k}", f"n.{k}").alias(k) for k in keys]
    found = old.join(new, same_row, "full").select(*ids, change.alias("change"), F.array_compact(F.array(*differs)).alias("values"))
    found = found.where((F.col("change") != "changed") | (F.size("values") > 0))
    if output_root:
        publish(found.where("change = 'changed'").select(*keys, F.inline("values")), output_root, f"{table}_changes")
    names = F.when(F.col("change") == "changed", F.col("values.column")).otherwise(F.array().cast("array<string>"))
    return found.select(*keys, "change", names.alias("changed_columns"))


def export_inventory_json(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Publish the inventory as JSON records with NULL fields kept, and return the
    records read back."""
    output_root = output_root or scratch_path(spark, "inventory-json")
    inv = load_table(spark, root, "inventory").select(*[c for c in RAW["inventory"].fieldNames() if c != "_seq"])
    path = X.write_json_records(inv, output_root, "inventory")
    fields = [f for f in RAW["inventory"].fields if f.name != "_seq"]
    return spark.read.schema(T.StructType(fields)).json(path)


def monthly_report(spark: SparkSession, root: str, month: str = REPORT_MONTH,
                   output_root: str | None = None, store: str | None = None) -> DataFrame:
    """The month's figures in one row: membership and shop revenue and their sum,
    payment and sale counts, member and staff visits.

    With ``output_root``, also writes the month's payments, sales, member
    visits and staff visits as detail tables and the summary row.  ``store`` is a
    refreshed ledger store, of which only the month is read.
    """
    payments = payments_between(spark, root, *month_bounds(month), store)
    ex = month_extracts(lambda name: load_table(spark, root, name), month, payments)
    pay = ex["payments"].agg(
        F.coalesce(F.sum(plain_decimal("total")), F.lit(0)).cast(MONEY).alias("membership_revenue"),
        F.count(F.lit(1)).alias("payments_count"))
    sales = ex["sales"].agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY).alias("sales_revenue"),
                            F.count(F.lit(1)).alias("sales_count"))
    mv = ex["member_visits"].agg(F.count(F.lit(1)).alias("member_visits"))
    sv = ex["staff_visits"].agg(F.count(F.lit(1)).alias("staff_visits"))
    row = attach_row(attach_row(attach_row(pay, sales), mv), sv).select(
        "membership_revenue", "sales_revenue",
        (F.col("membership_revenue") + F.col("sales_revenue")).cast(MONEY).alias("total_revenue"),
        "payments_count", "sales_count", "member_visits", "staff_visits")
    if output_root:
        base = f"{output_root.rstrip('/')}/report_{month}"
        for name in ["payments", "sales", "member_visits", "staff_visits"]:
            publish(ex[name], base, name)
        publish(row, base, "summary")
    return row


# Reference SQL (DuckDB, tables as views under their names) for the jobs above
# at their default month; tests compare each job with it.

MONTHLY_REPORT_SQL = f"""
WITH p AS (SELECT * FROM payments
           WHERE {S.day_first('date')} >= DATE '2025-11-01' AND {S.day_first('date')} < DATE '2025-12-01'),
h AS (SELECT * FROM sale_headers WHERE ts >= TIMESTAMP '2025-11-01' AND ts < TIMESTAMP '2025-12-01'),
l AS ({S.sale_lines('h')}),
mv AS ({S.member_visits()}), sv AS ({S.member_visits('staff_attendance_events', 'staff', 'username')}),
agg AS (SELECT (SELECT CAST(coalesce(sum({S.plain_money('total')}), 0) AS DECIMAL(18,2)) FROM p) AS membership_revenue,
               (SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(18,2)) FROM l) AS sales_revenue,
               (SELECT count(*) FROM p) AS payments_count, (SELECT count(*) FROM h) AS sales_count,
               (SELECT count(*) FROM mv WHERE visit_date >= DATE '2025-11-01' AND visit_date < DATE '2025-12-01')
                 AS member_visits,
               (SELECT count(*) FROM sv WHERE visit_date >= DATE '2025-11-01' AND visit_date < DATE '2025-12-01')
                 AS staff_visits)
SELECT membership_revenue, sales_revenue, CAST(membership_revenue + sales_revenue AS DECIMAL(18,2)) AS total_revenue,
       payments_count, sales_count, member_visits, staff_visits FROM agg"""

EXPORT_MONTH_SQL = f"""
WITH mv AS ({S.member_visits()}), sv AS ({S.member_visits('staff_attendance_events', 'staff', 'username')})
SELECT 'members' AS extract, count(*) AS rows_written FROM members
UNION ALL SELECT 'packages', count(*) FROM packages
UNION ALL SELECT 'staff', count(*) FROM staff
UNION ALL SELECT 'inventory', count(*) FROM inventory
UNION ALL SELECT 'custom_products', count(*) FROM custom_products
UNION ALL SELECT 'payments', count(*) FROM payments
  WHERE {S.day_first('date')} >= DATE '2025-11-01' AND {S.day_first('date')} < DATE '2025-12-01'
UNION ALL SELECT 'member_visits', count(*) FROM mv WHERE visit_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
UNION ALL SELECT 'staff_visits', count(*) FROM sv WHERE visit_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
UNION ALL SELECT 'sales', count(*) FROM sale_headers WHERE ts >= TIMESTAMP '2025-11-01' AND ts < TIMESTAMP '2025-12-01'"""
