"""Runs that change several tables at once: the nightly update and the year-end clean-up.

Their tables are published together, so readers see all of a run or none of it,
and a rerun starts from the same stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from memberflow.functions.parsing import day_first_date, integer_text
from memberflow.operators import billing as B
from memberflow.operators import carts as C
from memberflow.operators.catalog import INGREDIENTS_SCHEMA, recipe_lines
from memberflow.plans import REPORT_CLOCK
from memberflow.plans import sqlparts as S
from memberflow.plans.billing import judge_payment_requests, number_payments
from memberflow.plans.common import t, to_day
from memberflow.plans.people import merge_member_edits
from memberflow.session import materialize
from memberflow.sources.sinks import publish_together


def purge_old_records(spark: SparkSession, root: str, before="2025-01-01", output_root: str | None = None) -> DataFrame:
    """Delete sales from before a day with their lines, then stock items added before it with their recipe lines.

    An item that a line of a remaining sale names stays, with its recipe lines.
    Returns ``kind`` (sale or item), ``record_id, deleted, lines_removed``.  With
    ``output_root``, writes new versions of the sales, their lines, the inventory
    and the recipe lines, all together.
    """
    headers, inventory, products = (t(spark, root, name) for name in ("sale_headers", "inventory", "custom_products"))
    day = F.lit(to_day(before))
    old = F.col("ts") < day.cast("timestamp_ntz")
    lines = materialize(C.sale_lines(t(spark, root, "cart_events"), headers, inventory, products), "purge-lines")
    gone_sales = headers.where(old).select("sale_id")
    sales = gone_sales.join(lines.groupBy("sale_id").count(), "sale_id", "left").select(
        F.lit("sale").alias("kind"), F.col("sale_id").alias("record_id"), F.lit(True).alias("deleted"), F.coalesce("count", F.lit(0)).alias("lines_removed"))

    kept_lines = lines.join(gone_sales, "sale_id", "left_anti")
    named = kept_lines.where(F.col("kind") == "item").select(F.col("ref_id").alias("id"), F.lit(True).alias("named")).distinct()
    elements = products.where(F.json_array_length("ingredients").isNotNull()).select(F.explode(F.from_json("ingredients", INGREDIENTS_SCHEMA)).alias("e"))
    uses = elements.select(integer_text(F.trim("e.id")).alias("id")).groupBy("id").count()
    items = (inventory.where(day_first_date("date_added") < day).select("id").join(named, "id", "left").join(uses, "id", "left")
             .select(F.lit("item").alias("kind"), F.col("id").alias("record_id"), F.col("named").isNull().alias("deleted"),
                     F.when(F.col("named").isNull(), F.coalesce("count", F.lit(0))).otherwise(0).alias("lines_removed")))
    out = sales.union(items)
    if output_root:
        out = materialize(out, "purged")
        gone_items = out.where("kind = 'item' and deleted").select(F.col("record_id").alias("id"))
        recipes = recipe_lines(products).withColumnRenamed("item_id", "id").join(gone_items, "id", "left_anti").withColumnRenamed("id", "item_id")
        publish_together({"sales": C.sales(headers.join(gone_sales, "sale_id", "left_anti"), kept_lines), "sale_lines": kept_lines,
                          "inventory": inventory.join(gone_items, "id", "left_anti"), "product_items": recipes}, output_root)
    return out


def nightly_update(spark: SparkSession, root: str, as_of=REPORT_CLOCK, output_root: str | None = None) -> DataFrame:
    """Apply the member edits, record the payment requests of the members who remain, and give every member's status at ``as_of``.

    With ``output_root``, writes members, payments, refused requests and the
    status table together.
    """
    members = materialize(merge_member_edits(t(spark, root, "members"), t(spark, root, "member_edits")), "nightly-members")
    judged = materialize(judge_payment_requests(t(spark, root, "payment_requests"), members), "nightly-requests")
    ledger = t(spark, root, "payments")
    top = ledger.agg(F.max("_seq")).first()[0] or 0
    payments = ledger.unionByName(number_payments(judged.where("reject_reason is null"), top), allowMissingColumns=True)
    status = B.membership_status(members, payments, t(spark, root, "packages"), as_of)
    if output_root:
        rejects = judged.where("reject_reason is not null").select("request_id", "member_id", "reject_reason")
        publish_together({"members": members, "payments": payments, "payment_request_rejects": rejects, "membership_status": status}, output_root)
    return status


# Reference SQL (DuckDB, tables as views under their names); tests compare the job with it.

PURGE_OLD_RECORDS_SQL = f"""
WITH l AS ({S.sale_lines()}), old AS (SELECT sale_id FROM sale_headers WHERE ts < TIMESTAMP '2025-01-01'),
uses AS (SELECT e ->> 'id' AS id, count(*) AS n FROM (
    SELECT unnest(CAST(ingredients AS JSON[])) AS e FROM custom_products WHERE json_valid(ingredients) AND json_type(ingredients) = 'ARRAY') GROUP BY 1),
named AS (SELECT DISTINCT sku FROM l WHERE sale_id NOT IN (SELECT sale_id FROM old))
SELECT 'sale' AS kind, sale_id AS record_id, true AS deleted, (SELECT count(*) FROM l WHERE l.sale_id = old.sale_id) AS lines_removed FROM old
UNION ALL
SELECT 'item', id, sku IS NULL, CASE WHEN sku IS NULL THEN coalesce(n, 0) ELSE 0 END
FROM (SELECT i.id, named.sku, uses.n FROM inventory i LEFT JOIN named ON named.sku = 'R_' || i.id
      LEFT JOIN uses ON uses.id = CAST(i.id AS VARCHAR) WHERE {S.day_first('i.date_added')} < DATE '2025-01-01')"""
