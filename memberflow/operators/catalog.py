"""Stock items, custom products and their recipes.

A custom product's recipe is stored as JSON text:
``[{"id": "12", "name": "...", "price": 150, "quantity": 2}, ...]`` where ``id``
names a stock item (as a JSON string or number), ``price`` is the selling price
frozen when the product was created and ``quantity`` the servings per unit
(a number or a numeric string).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from memberflow.functions.parsing import integer_text, plain_decimal
from memberflow.operators.sizing import small
from memberflow.schemas import MONEY, QTY

INGREDIENTS_SCHEMA = "array<struct<id:string,name:string,price:string,quantity:string>>"


def decoded_ingredients(col="ingredients") -> F.Column:
    """The recipe as an array of structs, or NULL unless the text is a JSON array
    whose every element is an object."""
    return _decoded(F.col(col) if isinstance(col, str) else col)


def _decoded(text: F.Column) -> F.Column:
    parsed = F.from_json(text, INGREDIENTS_SCHEMA)
    ok = F.json_array_length(text).isNotNull() & parsed.isNotNull() & \
        ~F.exists(parsed, lambda e: e.isNull())
    return F.when(ok, parsed)


def recipe_status(decoded: F.Column) -> F.Column:
    return (F.when(decoded.isNull(), F.lit("malformed"))
            .when(F.size(decoded) == 0, F.lit("empty")).otherwise(F.lit("ok")))


def unit_price() -> F.Column:
    """Selling price of one serving: cost plus profit (NULL if either is missing)."""
    return (F.col("cost_per_serving") + F.col("profit_per_serving")).cast(MONEY)


def price_list(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """The till's price list: ``sku, name, price, kind, ref_id``.

    ``R_<id>`` for each stock item at its selling price and ``C_<product_id>``
    for each custom product at its entered price.  Stock level plays no part.
    """
    items = inventory.select(F.concat(F.lit("R_"), F.col("id").cast("string")).alias("sku"),
                             F.col("stock_type").alias("name"), unit_price().alias("price"),
                             F.lit("item").alias("kind"), F.col("id").alias("ref_id"))
    prods = products.select(F.concat(F.lit("C_"), F.col("product_id").cast("string")).alias("sku"),
                            F.col("product_name").alias("name"),
                            F.col("final_price").cast(MONEY).alias("price"),
                            F.lit("product").alias("kind"), F.col("product_id").alias("ref_id"))
    return items.unionByName(prods)


def recipe_lines(products: DataFrame) -> DataFrame:
    """One row per product and recipe element (position from 0); a product whose
    recipe is unreadable or empty keeps one row with NULL element fields.

    Columns: product_id, position, item_id, ingredient_name, frozen_price,
    servings_used, parse_status.
    """
    dec = _decoded(F.col("ingredients"))
    base = products.select("product_id", dec.alias("_ing"), recipe_status(dec).alias("parse_status"))
    exploded = base.select("product_id", "parse_status",
                           F.posexplode_outer(F.when(F.col("parse_status") == "ok", F.col("_ing"))))
    return exploded.select(
        "product_id", F.col("pos").cast("int").alias("position"),
        integer_text(F.trim(F.col("col.id"))).alias("item_id"),
        F.col("col.name").alias("ingredient_name"),
        plain_decimal(F.col("col.price"), MONEY).alias("frozen_price"),
        plain_decimal(F.col("col.quantity"), QTY).alias("servings_used"),
        "parse_status")


def known_items(inventory: DataFrame) -> DataFrame:
    """Distinct stock item ids, hinted for broadcast when small."""
    return small(inventory.select(F.col("id").alias("item_id")).where(F.col("item_id").isNotNull())
                 .distinct())
