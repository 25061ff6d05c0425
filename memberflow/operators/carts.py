"""Till clicks -> resolved carts -> priced sale lines and sales.

Cart rules: a sale's clicks are taken in ``_seq`` order; actions are ``add``
or ``remove`` with case ignored (others, and blank skus, are ignored).  Adding
a sku again replaces its quantity but keeps its place; a remove deletes it.
So a sku has a line when an add follows its last remove, with the last add's
quantity, placed at the first add after that remove.

Plan: grouped aggregates per (sale, sku), combined map-side, so no hot sale
or sku lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from memberflow.operators.catalog import price_list
from memberflow.operators.sizing import small
from memberflow.schemas import MONEY

ITEM_FIELDS = ["name", "quantity", "price", "total"]


def cart_clicks(cart_events: DataFrame) -> DataFrame:
    act = F.lower(F.col("action"))
    return (cart_events.where(F.col("sku").isNotNull() & (F.trim(F.col("sku")) != ""))
            .withColumn("act", act).where(F.col("act").isin("add", "remove"))
            .select("sale_id", "sku", "quantity", "act", "_seq"))


def resolve_carts(cart_events: DataFrame) -> DataFrame:
    """Final lines of every cart: ``sale_id, sku, quantity, position`` where
    ``position`` is the ``_seq`` that fixes the line's place in the cart.

    Two grouped aggregates and one join, each reading its input once: the
    first finds each (sale, sku)'s last remove and last click (kept to
    primitive values so it stays a hash aggregate), the second the first add
    after that remove.  Both combine map-side, and the join's skewed side is
    split by adaptive execution.
    """
    clicks = cart_clicks(cart_events)
    is_add = F.col("act") == "add"
    per_sku = (clicks.groupBy("sale_id", "sku")
               .agg(F.max(F.when(~is_add, F.col("_seq"))).alias("last_remove"),
                    F.max_by(is_add, "_seq").alias("last_is_add"),
                    F.max_by(F.col("quantity"), "_seq").alias("quantity"))
               .where(F.col("last_is_add")))
    return (clicks.where(is_add).select("sale_id", "sku", "_seq")
            .join(per_sku.select("sale_id", "sku", "last_remove", "quantity"), ["sale_id", "sku"])
            .where(F.col("last_remove").isNull() | (F.col("_seq") > F.col("last_remove")))
            .groupBy("sale_id", "sku")
            .agg(F.max("quantity").alias("quantity"), F.min("_seq").alias("position")))


def priced_lines(lines: DataFrame, inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Resolved lines that the price list knows, with a price and a quantity of at
    least 1: adds ``name, price, kind, ref_id, total``."""
    catalog = small(price_list(inventory, products))
    return (lines.join(catalog, "sku")
            .where(F.col("price").isNotNull() & F.col("quantity").isNotNull() & (F.col("quantity") >= 1))
            .withColumn("total", (F.col("price") * F.col("quantity")).cast(MONEY)))


def sale_lines(cart_events: DataFrame, headers: DataFrame, inventory: DataFrame,
               products: DataFrame) -> DataFrame:
    """Kept lines of sales that have a header, numbered from 0 in cart order:
    ``sale_id, position, sku, name, quantity, price, total, kind, ref_id``.

    The per-sale window holds one row per distinct sku of a cart, so it is
    bounded by the size of the price list.
    """
    # Only the clicks of wanted sales are resolved.
    lines = resolve_carts(cart_events.join(headers.select("sale_id"), "sale_id", "left_semi"))
    priced = priced_lines(lines, inventory, products)
    w = Window.partitionBy("sale_id").orderBy("position")
    return priced.select("sale_id", (F.row_number().over(w) - 1).cast("int").alias("position"),
                         "sku", "name", F.col("quantity").cast("int").alias("quantity"),
                         "price", "total", "kind", "ref_id")


def sales(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per header with its kept lines nested in cart order and the total."""
    items = lines.groupBy("sale_id").agg(
        F.array_sort(F.collect_list(F.struct("position", *ITEM_FIELDS))).alias("_items"),
        F.sum("total").alias("_total"))
    return (headers.join(items, "sale_id", "left")
            .select("sale_id", "ts", "staff_name", "payment_method",
                    F.coalesce("_total", F.lit(0)).cast(MONEY).alias("total_amount"),
                    F.coalesce(F.transform("_items", lambda x: F.struct(*[x[f].alias(f) for f in ITEM_FIELDS])),
                               F.array().cast("array<struct<name:string,quantity:int,price:decimal(18,2),total:decimal(18,2)>>")
                               ).alias("items_details")))


def sale_totals(lines: DataFrame) -> DataFrame:
    """Per sale: ``revenue`` (sum of line totals) and ``units``."""
    return lines.groupBy("sale_id").agg(F.sum("total").cast(MONEY).alias("revenue"),
                                        F.sum("quantity").cast("bigint").alias("units"))
