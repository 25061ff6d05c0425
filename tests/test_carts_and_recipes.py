"""Cart resolution, price list, recipes and costing."""

import decimal

from memberflow.operators import carts as C
from memberflow.operators.catalog import recipe_lines
from tests.helpers import money, table

D = decimal.Decimal


def test_adding_again_replaces_quantity_and_keeps_place(spark):
    ce = table(spark, "cart_events", [
        {"sale_id": 1, "sku": "R_1", "quantity": 2, "action": "add", "_seq": 1},
        {"sale_id": 1, "sku": "R_2", "quantity": 1, "action": "Add", "_seq": 2},
        {"sale_id": 1, "sku": "R_1", "quantity": 5, "action": "add", "_seq": 3},
        {"sale_id": 1, "sku": "R_3", "quantity": 1, "action": "add", "_seq": 4},
        {"sale_id": 1, "sku": "R_3", "quantity": None, "action": "remove", "_seq": 5},
        {"sale_id": 1, "sku": "R_4", "quantity": 1, "action": "add", "_seq": 6},
        {"sale_id": 1, "sku": "R_4", "quantity": None, "action": "REMOVE", "_seq": 7},
        {"sale_id": 1, "sku": "R_4", "quantity": 2, "action": "add", "_seq": 8},
        {"sale_id": 1, "sku": " ", "quantity": 1, "action": "add", "_seq": 9},
        {"sale_id": 1, "sku": "R_5", "quantity": 1, "action": "x", "_seq": 10},
    ])
    lines = sorted((r.position, r.sku, r.quantity) for r in C.resolve_carts(ce).collect())
    assert lines == [(1, "R_1", 5), (2, "R_2", 1), (8, "R_4", 2)]


def test_sale_lines_priced_and_numbered(spark):
    inv = table(spark, "inventory", [
        {"id": 1, "stock_type": "Whey", "cost_per_serving": money(100), "profit_per_serving": money(20), "_seq": 1},
        {"id": 2, "stock_type": "Bar", "cost_per_serving": None, "profit_per_serving": money(5), "_seq": 2}])
    prod = table(spark, "custom_products", [{"product_id": 1001, "product_name": "Shake",
                                             "final_price": money("399.99"), "_seq": 1}])
    h = table(spark, "sale_headers", [{"sale_id": 1}, {"sale_id": 2}])
    ce = table(spark, "cart_events", [
        {"sale_id": 1, "sku": "R_2", "quantity": 1, "action": "add", "_seq": 1},     # no price: dropped
        {"sale_id": 1, "sku": "C_1001", "quantity": 2, "action": "add", "_seq": 2},
        {"sale_id": 1, "sku": "R_1", "quantity": 0, "action": "add", "_seq": 3},     # below 1: dropped
        {"sale_id": 1, "sku": "R_1", "quantity": 3, "action": "add", "_seq": 4},     # replaces it
        {"sale_id": 3, "sku": "R_1", "quantity": 1, "action": "add", "_seq": 5},     # no header
    ])
    rows = [(r.sale_id, r.position, r.sku, r.total) for r in
            C.sale_lines(ce, h, inv, prod).orderBy("sale_id", "position").collect()]
    assert rows == [(1, 0, "C_1001", money("799.98")), (1, 1, "R_1", money(360))]
    sales = {r.sale_id: r for r in C.sales(h, C.sale_lines(ce, h, inv, prod)).collect()}
    assert sales[1].total_amount == money("1159.98") and [i.name for i in sales[1].items_details] == ["Shake", "Whey"]
    assert sales[2].total_amount == money(0) and sales[2].items_details == []


def test_recipe_lines_accept_strings_and_numbers(spark):
    prod = table(spark, "custom_products", [
        {"product_id": 1, "ingredients": '[{"id": "12", "name": "A", "price": 150, "quantity": 2},'
                                         ' {"id": 7, "name": "B", "price": "40.50", "quantity": "1"}]', "_seq": 1},
        {"product_id": 2, "ingredients": "[]", "_seq": 2},
        {"product_id": 3, "ingredients": '[{"id": "1"', "_seq": 3},
        {"product_id": 4, "ingredients": '{"id": 1}', "_seq": 4},
        {"product_id": 5, "ingredients": None, "_seq": 5},
    ])
    rows = {(r.product_id, r.position): r for r in recipe_lines(prod).collect()}
    assert (rows[(1, 0)].item_id, rows[(1, 0)].servings_used) == (12, D("2.000"))
    assert (rows[(1, 1)].item_id, rows[(1, 1)].frozen_price) == (7, money("40.50"))
    assert rows[(2, None)].parse_status == "empty"
    assert rows[(3, None)].parse_status == rows[(4, None)].parse_status == rows[(5, None)].parse_status == "malformed"
