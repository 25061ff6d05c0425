"""The admin dashboard's figures and chart series as one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from memberflow.plans import REPORT_DAY
from memberflow.plans.attendance import attendance_trend
from memberflow.plans.billing import member_growth, package_distribution, revenue_trend
from memberflow.plans.common import to_day
from memberflow.plans.sales import admin_kpis
from memberflow.sources.sinks import publish


def refresh_dashboard(spark: SparkSession, root: str, as_of=REPORT_DAY, output_root: str | None = None, store: str | None = None) -> DataFrame:
    """Headline figures of the month of ``as_of``, revenue and new members of six months, members per package, visits of seven days.

    One row a figure: ``section, position`` (from 1), ``label, value`` in whole
    units; cents are dropped only after summing.  With ``output_root``, writes the
    table the page reads; ``store`` is a refreshed ledger store.
    """
    kpis = admin_kpis(spark, root, f"{to_day(as_of):%Y-%m}", store)
    figures = F.array(*(F.struct(F.lit(c).alias("label"), F.col(c).cast("bigint").alias("value")) for c in kpis.columns))
    parts = [kpis.select(F.lit("stats").alias("section"), F.posexplode(figures)).select(
        "section", (F.col("pos") + 1).alias("position"), "col.label", "col.value")]

    def series(section, rows, order, label, value):
        # A series has a handful of rows, so one task can number them.
        place = F.row_number().over(Window.orderBy(order))
        parts.append(rows.select(F.lit(section).alias("section"), place.alias("position"), label.alias("label"), F.col(value).cast("bigint").alias("value")))

    series("revenue", revenue_trend(spark, root, as_of, store=store), "month", F.col("month_name"), "revenue")
    series("members", member_growth(spark, root, as_of), "month", F.date_format("month", "MMMM"), "new_members")
    series("packages", package_distribution(spark, root), "package_order", F.col("package"), "members")
    series("attendance", attendance_trend(spark, root, as_of), "visit_date", F.date_format("visit_date", "yyyy-MM-dd"), "visits")
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    if output_root:
        publish(out, output_root, "dashboard")
    return out
