"""Shop jobs: sales built from till clicks, and the reports on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from memberflow.functions.parsing import plain_decimal, sku_kind, sku_number
from memberflow.functions.text import money_text, title_words
from memberflow.operators import carts as C
from memberflow.operators.catalog import price_list, recipe_lines
from memberflow.operators.sizing import small
from memberflow.plans import REPORT_MONTH
from memberflow.plans import sqlparts as S
from memberflow.plans.common import attach_row, month_bounds, t, to_day, ts_range
from memberflow.schemas import MONEY
from memberflow.sources.ledger import payments_between
from memberflow.sources.sinks import append_new


def _shop(spark, root):
    return (t(spark, root, "sale_headers"), t(spark, root, "cart_events"),
            t(spark, root, "inventory"), t(spark, root, "custom_products"))


def _lines(spark, root, headers=None):
    h, ce, inv, prod = _shop(spark, root)
    return C.sale_lines(ce, headers if headers is not None else h, inv, prod)


def record_sales(spark: SparkSession, root: str, output_root: str | None = None,
                 sale_ids: DataFrame | None = None) -> DataFrame:
    """Build each sale from its header and clicks: nested ``items_details`` in cart
    order and ``total_amount``.

    ``sale_ids`` (a ``sale_id`` column) limits the batch.  With ``output_root``,
    appends the sales and their flat ``sale_details`` lines (item_type ``item``
    or ``product``).  Sales and lines already there are skipped, each by its own
    table, so a rerun writes nothing twice, also after a failure between the two.
    """
    h, ce, inv, prod = _shop(spark, root)
    if sale_ids is not None:
        h = h.join(sale_ids.select("sale_id"), "sale_id", "left_semi")
    lines = C.sale_lines(ce, h, inv, prod)
    out = C.sales(h, lines)
    if output_root:
        details = lines.select(
            "sale_id", "position", F.col("kind").alias("item_type"),
            F.when(F.col("kind") == "product", F.col("ref_id")).alias("product_id"),
            F.when(F.col("kind") == "item", F.col("ref_id")).alias("item_id"),
            "quantity", "price")
        append_new(details, output_root, "sale_details", "sale_id")
        append_new(out, output_root, "sales", "sale_id")
    return out


def sale_item_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per item sold, in cart order within each sale."""
    return _lines(spark, root).select("sale_id", "position", "sku", "name", "quantity", "price", "total")


def sales_report(spark: SparkSession, root: str, start="2025-11-01", end="2025-11-30") -> DataFrame:
    """Item lines of sales dated ``start`` to ``end`` (inclusive), with the grand total."""
    first, last = to_day(start), to_day(end)
    h = t(spark, root, "sale_headers").where(ts_range("ts", first, last + dt.timedelta(days=1)))
    lines = _lines(spark, root, h).join(h.select("sale_id", F.to_date("ts").alias("sale_date")), "sale_id")
    grand = lines.agg(F.coalesce(F.sum("total"), F.lit(0)).cast(MONEY).alias("grand_total"))
    return attach_row(lines, grand).select(
        "sale_id", "position", "sale_date", F.col("name").alias("product"), "quantity", "price",
        "total", "grand_total")


def _staff_names(spark, root):
    return small(t(spark, root, "staff").select(
        F.col("username").alias("staff_name"), F.col("name").alias("seller_name"), "staff_type")
        .where(F.col("staff_name").isNotNull()).dropDuplicates(["staff_name"]))


def sales_item_list(spark: SparkSession, root: str) -> DataFrame:
    """Per sale with a known seller and at least one kept line: item names in cart
    order (NULL names skipped; NULL when none is left), total and the seller's
    full name; newest sale first, ties by id."""
    h = t(spark, root, "sale_headers").join(_staff_names(spark, root), "staff_name")
    lines = _lines(spark, root, h)
    per_sale = lines.groupBy("sale_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "name"))).alias("_n"),
        F.sum("total").cast(MONEY).alias("total_amount"))
    names = F.filter(F.transform("_n", lambda x: x["name"]), lambda n: n.isNotNull())
    items = F.when(F.size(names) > 0, F.array_join(names, ", "))
    return h.join(per_sale, "sale_id").select(
        "sale_id", "ts", items.alias("items_list"),
        "total_amount", "payment_method", "seller_name").orderBy(F.col("ts").desc(), "sale_id")


def sales_with_staff(spark: SparkSession, root: str) -> DataFrame:
    """Sale headers with the seller's display name and staff type, newest first."""
    return t(spark, root, "sale_headers").join(_staff_names(spark, root), "staff_name").select(
        "sale_id", "ts", "payment_method", "seller_name", "staff_type").orderBy(F.col("ts").desc(), "sale_id")


def recent_sales(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most recently appended sales, newest first, with their totals.

    Only the clicks of those ``k`` sales are resolved and priced.
    """
    h = t(spark, root, "sale_headers").orderBy(F.col("sale_id").desc()).limit(k)
    totals = C.sale_totals(_lines(spark, root, h))
    return (h.join(totals, "sale_id", "left")
            .select(F.row_number().over(Window.orderBy(F.col("sale_id").desc())).cast("int").alias("rank"),
                    "sale_id", F.to_date("ts").alias("sale_date"),
                    title_words("payment_method").alias("payment_method"),
                    F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("total_amount")))


def sale_receipts(spark: SparkSession, root: str) -> DataFrame:
    """One plain-text receipt per sale."""
    h = t(spark, root, "sale_headers")
    lines = _lines(spark, root, h)
    per_sale = lines.groupBy("sale_id").agg(
        F.array_sort(F.collect_list(F.struct(
            "position", F.concat(F.coalesce("name", F.lit("")), F.lit(" x "), F.col("quantity").cast("string"),
                                 F.lit(" = "), money_text("total")).alias("line")))).alias("_l"),
        F.sum("total").alias("_total"))
    j = h.join(per_sale, "sale_id", "left")
    header = F.concat_ws("\n",
                         F.concat(F.lit("Sale #"), F.col("sale_id").cast("string")),
                         F.concat(F.lit("Date: "), F.coalesce(F.date_format("ts", "dd-MM-yyyy HH:mm:ss"), F.lit(""))),
                         F.concat(F.lit("Staff: "), F.coalesce("staff_name", F.lit(""))))
    body = F.transform(F.coalesce("_l", F.array()), lambda x: x["line"])
    footer = F.concat_ws("\n", F.concat(F.lit("Total: "), money_text("_total")),
                         F.concat(F.lit("Payment: "), F.coalesce("payment_method", F.lit(""))))
    text = F.concat_ws("\n", header, F.array_join(body, "\n"), footer)
    text = F.when(F.size(F.coalesce("_l", F.array())) == 0, F.concat_ws("\n", header, footer)).otherwise(text)
    return j.select("sale_id", text.alias("receipt_text"))


def validate_sale_lines(lines: DataFrame, inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Check flat sale lines (``sale_id, sku, quantity``) against the sale-line
    rules: a valid type, the id that type needs, a quantity and a price.

    ``item_type`` is ``item`` for ``R_`` skus and ``product`` for ``C_`` skus;
    the id after the prefix is read as an integer and priced from the stock
    item (cost plus profit) or the product (entered price) with that id.
    """
    kind = sku_kind("sku")
    ref = sku_number("sku")
    catalog = small(price_list(inventory, products).select(F.col("kind").alias("item_type"), "ref_id", "price")
                    .dropDuplicates(["item_type", "ref_id"]))
    base = lines.select("sale_id", "sku", kind.alias("item_type"), ref.alias("ref_id"),
                        F.col("quantity").cast("int").alias("quantity"))
    out = base.join(catalog, ["item_type", "ref_id"], "left").select(
        "sale_id", "sku", "item_type",
        F.when(F.col("item_type") == "item", F.col("ref_id")).alias("item_id"),
        F.when(F.col("item_type") == "product", F.col("ref_id")).alias("product_id"),
        "quantity", "price")
    valid = (((F.col("item_type") == "item") & F.col("item_id").isNotNull())
             | (F.col("item_type") == "product")) & F.col("quantity").isNotNull() & F.col("price").isNotNull()
    return out.withColumn("valid", F.coalesce(valid, F.lit(False)))


def approx_top_skus(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Heavy-hitter skus of the till: those with at least ``share`` of all add
    clicks, with their counts.

    The counts are exact: a grouped count per sku is combined map-side and the
    number of distinct skus is bounded by the price list plus junk text, so
    no sketch is needed; an exact count meets any error bound.
    """
    adds = (t(spark, root, "cart_events").where((F.lower(F.col("action")) == "add") & F.col("sku").isNotNull())
            .groupBy("sku").agg(F.count(F.lit(1)).alias("adds")))
    total = adds.agg(F.sum("adds").alias("all_adds"))
    return (attach_row(adds, total).where(F.col("adds") >= F.col("all_adds") * F.lit(share))
            .select("sku", F.col("adds").cast("double").alias("approx_adds")))


def basket_pairs(spark: SparkSession, root: str, min_support: int = 2) -> DataFrame:
    """Sales containing both of two distinct skus, for pairs in at least
    ``min_support`` sales.

    Skus in fewer than ``min_support`` sales cannot be in such a pair and are
    pruned before pairing.  A basket holds each sku once, so the pairs of a
    sale are bounded by the price list's size.
    """
    baskets = _lines(spark, root).select("sale_id", "sku").distinct()
    frequent = baskets.groupBy("sku").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_support)
    kept = baskets.join(frequent.select("sku"), "sku", "left_semi")
    a = kept.select("sale_id", F.col("sku").alias("sku_a"))
    b = kept.select("sale_id", F.col("sku").alias("sku_b"))
    pairs = a.join(b, "sale_id").where(F.col("sku_a") < F.col("sku_b"))
    return (pairs.groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("support"))
            .where(F.col("support") >= min_support))


def top_selling_skus(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per month of sale, the ``k`` skus with the most units (ties by sku)."""
    h = t(spark, root, "sale_headers")
    lines = _lines(spark, root, h).join(h.select("sale_id", F.trunc(F.to_date("ts"), "month").alias("month")), "sale_id")
    units = lines.groupBy("month", "sku").agg(F.sum("quantity").cast("bigint").alias("units"),
                                              F.first("name").alias("name"))
    w = Window.partitionBy("month").orderBy(F.col("units").desc(), F.col("sku"))
    return (units.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("month", "rank", "sku", "name", "units"))


def staff_sales_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per seller and month: sales, revenue, units and average basket value."""
    h = t(spark, root, "sale_headers").where(F.col("staff_name").isNotNull())
    totals = C.sale_totals(_lines(spark, root, h))
    j = h.join(totals, "sale_id", "left")
    return (j.groupBy("staff_name", F.trunc(F.to_date("ts"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
                 F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"))
            .withColumn("avg_basket", (F.col("revenue") / F.col("sales")).cast("double")))


def month_shop_revenue(spark: SparkSession, root: str, month: str) -> DataFrame:
    """One row: ``sales_revenue`` and ``sales_count`` of sales dated in ``month``."""
    start, end = month_bounds(month)
    h = t(spark, root, "sale_headers").where(ts_range("ts", start, end))
    totals = C.sale_totals(_lines(spark, root, h))
    return h.join(totals, "sale_id", "left").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("sales_revenue"),
        F.count(F.lit(1)).alias("sales_count"))


def admin_kpis(spark: SparkSession, root: str, month: str = REPORT_MONTH, store: str | None = None) -> DataFrame:
    """Admin dashboard: member, staff and package counts; the month's net dues; and
    gross monthly revenue, dues plus shop sales.  ``store`` is a refreshed ledger
    store, of which only the month is read."""
    counts = [t(spark, root, name).agg(F.count(F.lit(1)).alias(f"total_{name}"))
              for name in ("members", "staff", "packages")]
    p = payments_between(spark, root, *month_bounds(month), store).agg(
        F.coalesce(F.sum(plain_decimal("total")), F.lit(0)).cast(MONEY).alias("revenue_from_memberships"),
        F.coalesce(F.sum("amount"), F.lit(0)).alias("_gross"))
    shop = month_shop_revenue(spark, root, month)
    row = attach_row(attach_row(attach_row(attach_row(counts[0], counts[1]), counts[2]), p), shop)
    return row.select("total_members", "total_staff", "total_packages", "revenue_from_memberships",
                      (F.col("_gross") + F.col("sales_revenue")).cast(MONEY).alias("monthly_revenue"))


def shop_margin(spark: SparkSession, root: str) -> DataFrame:
    """Units, revenue, purchase cost and profit per month and sku.

    A product costs what its ingredients cost to buy; if any of that is unknown,
    so are its cost and profit.
    """
    headers, _, inventory, products = _shop(spark, root)
    sold = _lines(spark, root).join(headers.select("sale_id", F.trunc("ts", "month").alias("month")), "sale_id")
    sold = sold.groupBy("month", "sku").agg(F.sum("quantity").alias("units"), F.sum("total").cast(MONEY).alias("revenue"))
    bought = inventory.select(F.col("id").alias("item_id"), "cost_per_serving")
    part = F.col("servings_used") * F.col("cost_per_serving")
    made = (recipe_lines(products).join(bought, "item_id", "left").groupBy("product_id")
            .agg(F.when(F.count(part) == F.count(F.lit(1)), F.sum(part)).alias("unit_cost")))
    costs = bought.select(F.concat(F.lit("R_"), F.col("item_id").cast("string")).alias("sku"), F.col("cost_per_serving").alias("unit_cost")).union(
        made.select(F.concat(F.lit("C_"), F.col("product_id").cast("string")), "unit_cost"))
    cost = F.round(F.col("units") * F.col("unit_cost"), 2).cast(MONEY)
    return sold.join(small(costs), "sku", "left").select(
        "month", "sku", "units", "revenue", cost.alias("cost"), (F.col("revenue") - cost).cast(MONEY).alias("profit"))


# Reference SQL (DuckDB, tables as views under their names) for the jobs above
# at their default ranges and months; tests compare each job with it.

SALE_ITEM_LINES_SQL = S.sale_lines()

SALES_REPORT_SQL = f"""
WITH h AS (SELECT * FROM sale_headers WHERE CAST(ts AS DATE) BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'),
l AS ({S.sale_lines('h')})
SELECT l.sale_id, l.position, CAST(h.ts AS DATE) AS sale_date, l.name AS product, l.quantity, l.price, l.total,
       CAST((SELECT coalesce(sum(total), 0) FROM l) AS DECIMAL(18,2)) AS grand_total
FROM l JOIN h USING (sale_id)"""

SALES_WITH_STAFF_SQL = """
SELECT h.sale_id, h.ts, h.payment_method, s.name AS seller_name, s.staff_type
FROM sale_headers h JOIN staff s ON s.username = h.staff_name"""

SALES_ITEM_LIST_SQL = f"""
WITH l AS ({S.sale_lines()})
SELECT h.sale_id, h.ts, string_agg(l.name, ', ' ORDER BY l.position) AS items_list,
       CAST(sum(l.total) AS DECIMAL(18,2)) AS total_amount, h.payment_method, any_value(s.name) AS seller_name
FROM sale_headers h JOIN staff s ON s.username = h.staff_name JOIN l ON l.sale_id = h.sale_id
GROUP BY h.sale_id, h.ts, h.payment_method"""

TOP_SELLING_SKUS_SQL = f"""
WITH l AS ({S.sale_lines()}),
u AS (SELECT CAST(date_trunc('month', h.ts) AS DATE) AS month, l.sku, any_value(l.name) AS name,
             sum(l.quantity) AS units
      FROM l JOIN sale_headers h USING (sale_id) GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY units DESC, sku) AS INTEGER) AS rank FROM u)
SELECT month, rank, sku, name, CAST(units AS BIGINT) AS units FROM r WHERE rank <= 5"""

STAFF_SALES_PERFORMANCE_SQL = f"""
WITH l AS ({S.sale_lines()}),
t AS (SELECT sale_id, sum(total) AS revenue, sum(quantity) AS units FROM l GROUP BY sale_id)
SELECT h.staff_name, CAST(date_trunc('month', h.ts) AS DATE) AS month, count(*) AS sales,
       CAST(coalesce(sum(t.revenue), 0) AS DECIMAL(18,2)) AS revenue, CAST(coalesce(sum(t.units), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(t.revenue), 0) AS DOUBLE) / count(*) AS avg_basket
FROM sale_headers h LEFT JOIN t USING (sale_id) WHERE h.staff_name IS NOT NULL GROUP BY 1, 2"""

RECENT_SALES_SQL = f"""
WITH l AS ({S.sale_lines()}),
h AS (SELECT * FROM sale_headers ORDER BY sale_id DESC LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY h.sale_id DESC) AS INTEGER) AS rank, h.sale_id, CAST(h.ts AS DATE) AS sale_date,
       CASE WHEN h.payment_method IS NULL THEN NULL ELSE
         array_to_string(list_transform(regexp_extract_all(h.payment_method, '([[:alpha:]]+|[^[:alpha:]]+)'),
           lambda x: CASE WHEN regexp_matches(x, '^[[:alpha:]]') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') END
         AS payment_method,
       CAST(coalesce((SELECT sum(total) FROM l WHERE l.sale_id = h.sale_id), 0) AS DECIMAL(18,2)) AS total_amount
FROM h"""

BASKET_PAIRS_SQL = f"""
WITH l AS ({S.sale_lines()}), b AS (SELECT DISTINCT sale_id, sku FROM l)
SELECT a.sku AS sku_a, c.sku AS sku_b, count(*) AS support
FROM b a JOIN b c ON a.sale_id = c.sale_id AND a.sku < c.sku
GROUP BY 1, 2 HAVING count(*) >= 2"""

ADMIN_KPIS_SQL = f"""
WITH l AS ({S.sale_lines()}),
p AS (SELECT * FROM payments
      WHERE {S.day_first('date')} >= DATE '2025-11-01' AND {S.day_first('date')} < DATE '2025-12-01'),
shop AS (SELECT coalesce(sum(l.total), 0) AS r FROM l JOIN sale_headers h USING (sale_id)
         WHERE h.ts >= TIMESTAMP '2025-11-01' AND h.ts < TIMESTAMP '2025-12-01')
SELECT (SELECT count(*) FROM members) AS total_members, (SELECT count(*) FROM staff) AS total_staff,
       (SELECT count(*) FROM packages) AS total_packages,
       (SELECT CAST(coalesce(sum({S.plain_money('total')}), 0) AS DECIMAL(18,2)) FROM p) AS revenue_from_memberships,
       CAST((SELECT coalesce(sum(amount), 0) FROM p) + (SELECT r FROM shop) AS DECIMAL(18,2)) AS monthly_revenue"""

APPROX_TOP_SKUS_SQL = """
WITH a AS (SELECT sku, count(*) AS n FROM cart_events WHERE lower(action) = 'add' AND sku IS NOT NULL GROUP BY sku)
SELECT sku, CAST(n AS DOUBLE) AS approx_adds FROM a WHERE n >= 0.01 * (SELECT sum(n) FROM a)"""

SHOP_MARGIN_SQL = f"""
WITH l AS ({S.sale_lines()}), rec AS ({S.RECIPE_ELEMENTS}),
made AS (SELECT rec.product_id, CASE WHEN count(servings_used * cost_per_serving) = count(*) THEN sum(servings_used * cost_per_serving) END AS c
         FROM rec LEFT JOIN inventory i ON i.id = rec.item_id GROUP BY 1),
costs AS (SELECT 'R_' || id AS sku, cost_per_serving AS c FROM inventory UNION ALL SELECT 'C_' || product_id, c FROM made),
s AS (SELECT CAST(date_trunc('month', h.ts) AS DATE) AS month, l.sku, CAST(sum(l.quantity) AS BIGINT) AS units,
             CAST(sum(l.total) AS DECIMAL(18,2)) AS revenue FROM l JOIN sale_headers h USING (sale_id) GROUP BY 1, 2)
SELECT month, sku, units, revenue, CAST(round(units * c, 2) AS DECIMAL(18,2)) AS cost,
       CAST(revenue - round(units * c, 2) AS DECIMAL(18,2)) AS profit FROM s LEFT JOIN costs USING (sku)"""
