"""The till: sales as it posts them, one form each with the cart as JSON text, and who was there to sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from memberflow.functions.parsing import money_value, posted_cart
from memberflow.operators import carts as C
from memberflow.operators import visits as V
from memberflow.plans import sqlparts as S
from memberflow.plans.common import t
from memberflow.schemas import MONEY
from memberflow.sources.sinks import append_new, publish

TILL_ZONE = "Asia/Karachi"


def record_till_posts(posts: DataFrame, output_root: str | None = None, zone: str = TILL_ZONE) -> DataFrame:
    """Decode posted sales and check the posted total against the lines.

    ``posts`` has sale_id, items (``[[sku, {"name", "price", "quantity",
    "subtotal"}], ...]``), total_amount (``Rs. 150.00``) and posted_at, an
    instant.  Returns one row a post: the time on the till's own clock, its
    lines and units, both totals, and whether they are equal.  An unreadable
    cart has no lines.

    With ``output_root``, appends the sales with their nested items and computed
    total, and the flat lines; posts without a line go to ``till_post_rejects``.
    A sale that is already there is not written again; of repeated posts one counts.
    """
    lines = F.coalesce(posted_cart("items"), F.array())
    value = F.col("price") * F.col("quantity")
    posts = posts.select("sale_id", F.convert_timezone(None, F.lit(zone), "posted_at").alias("sold_at"),
                         money_value("total_amount").alias("posted_total"), lines.alias("lines"))
    totals = posts.withColumns({
        "units": F.aggregate("lines", F.lit(0).cast("bigint"), lambda sum_, x: sum_ + F.coalesce(x["quantity"], F.lit(0))),
        "line_total": F.aggregate("lines", F.lit(0).cast(MONEY), lambda sum_, x: (sum_ + F.coalesce(x["price"] * x["quantity"], F.lit(0))).cast(MONEY))})
    if output_root:
        once = totals.dropDuplicates(["sale_id"])
        filled = F.size("lines") > 0
        flat = once.where(filled).select("sale_id", F.posexplode("lines").alias("position", "line")).select("sale_id", "position", "line.*")
        append_new(flat.withColumn("total", value.cast(MONEY)), output_root, "sale_details", "sale_id")
        items = F.transform("lines", lambda x: F.struct(x["name"].alias("name"), x["quantity"].alias("quantity"), x["price"].alias("price"),
                                                        (x["price"] * x["quantity"]).cast(MONEY).alias("total")))
        append_new(once.where(filled).select("sale_id", "sold_at", F.col("line_total").alias("total_amount"), items.alias("items_details")),
                   output_root, "sales", "sale_id")
        publish(totals.where(~filled).drop("lines"), output_root, "till_post_rejects")
    return totals.select("sale_id", "sold_at", F.size("lines").cast("bigint").alias("lines"), "units", "posted_total", "line_total",
                         F.coalesce(F.col("posted_total") == F.col("line_total"), F.lit(False)).alias("total_matches"))


def off_shift_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales under the account of someone who was not on site at that moment, or of nobody on the staff list.

    ``reason``: unknown_seller, no_visit that day, before_check_in or
    after_check_out.  A visit without a check-out lasts until midnight.
    """
    headers, staff = t(spark, root, "sale_headers"), t(spark, root, "staff")
    visits = V.staff_visits(t(spark, root, "staff_attendance_events"), staff).select(
        F.col("username").alias("staff_name"), F.col("visit_date").alias("day"), "check_in", "check_out")
    known = staff.select(F.col("username").alias("staff_name"), F.lit(True).alias("known")).distinct()
    joined = headers.withColumn("day", F.to_date("ts")).join(known, "staff_name", "left").join(visits, ["staff_name", "day"], "left")
    reason = (F.when(F.col("known").isNull(), "unknown_seller").when(F.col("check_in").isNull(), "no_visit")
              .when(F.col("ts") < F.col("check_in"), "before_check_in").when(F.col("ts") > F.col("check_out"), "after_check_out"))
    off = joined.select("sale_id", "ts", "staff_name", reason.alias("reason")).where(F.col("reason").isNotNull())
    lines = C.sale_lines(t(spark, root, "cart_events"), off, t(spark, root, "inventory"), t(spark, root, "custom_products"))
    return off.join(C.sale_totals(lines), "sale_id", "left").select(
        "sale_id", "ts", "staff_name", "reason", F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("total_amount"))


# Reference SQL (DuckDB, tables as views under their names); tests compare the job with it.

OFF_SHIFT_SALES_SQL = f"""
WITH v AS ({S.member_visits('staff_attendance_events', 'staff', 'username')}), l AS ({S.sale_lines()}),
r AS (SELECT h.sale_id, h.ts, h.staff_name,
             CASE WHEN h.staff_name IS NULL OR h.staff_name NOT IN (SELECT username FROM staff) THEN 'unknown_seller'
                  WHEN v.check_in IS NULL THEN 'no_visit' WHEN h.ts < v.check_in THEN 'before_check_in'
                  WHEN h.ts > v.check_out THEN 'after_check_out' END AS reason
      FROM sale_headers h LEFT JOIN v ON v.username = h.staff_name AND v.visit_date = CAST(h.ts AS DATE))
SELECT sale_id, ts, staff_name, reason, CAST(coalesce((SELECT sum(total) FROM l WHERE l.sale_id = r.sale_id), 0) AS DECIMAL(18,2)) AS total_amount
FROM r WHERE reason IS NOT NULL"""
