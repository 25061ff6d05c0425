"""All-or-nothing settlement against a plain serial fold of the same rules."""

import decimal
import json
import random

import pytest

from memberflow.operators import carts as C
from memberflow.operators import stock as K
from tests.helpers import table

D = decimal.Decimal


def serial_settle(sale_ids, clicks, inventory, products):
    """The rules applied one sale at a time, in sale_id order."""
    stock = {i["id"]: D(i["servings"] if i["servings"] is not None else 0) for i in inventory}
    recipes = {}
    for p in products:
        try:
            parsed = json.loads(p["ingredients"], parse_float=D) if p["ingredients"] else None
        except ValueError:
            parsed = None
        ok = isinstance(parsed, list) and all(isinstance(e, dict) for e in parsed)
        recipes[p["product_id"]] = parsed if ok else None
    verdicts = {}
    for sid in sorted(sale_ids):
        lines = {}
        for c in sorted((c for c in clicks if c["sale_id"] == sid), key=lambda c: c["_seq"]):
            act = (c["action"] or "").lower()
            if c["sku"] is None or not c["sku"].strip() or act not in ("add", "remove"):
                continue
            if act == "remove":
                lines.pop(c["sku"], None)
            elif c["sku"] in lines:
                lines[c["sku"]] = (lines[c["sku"]][0], c["quantity"])
            else:
                lines[c["sku"]] = (c["_seq"], c["quantity"])
        ordered = sorted(lines.items(), key=lambda kv: kv[1][0])
        needs, reason = [], None
        flags = set()
        for sku, (_, qty) in ordered:
            if qty is None or qty < 1:
                flags.add("bad_quantity")
            rest = sku[2:]
            if sku.startswith("R_"):
                if not rest.isdigit() or int(rest) not in stock:
                    flags.add("unknown_item")
                elif qty is not None:
                    needs.append((int(rest), D(qty)))
            elif sku.startswith("C_"):
                if not rest.isdigit() or int(rest) not in recipes:
                    flags.add("unknown_product")
                elif recipes[int(rest)] is None:
                    flags.add("bad_recipe")
                else:
                    for e in recipes[int(rest)]:
                        raw = str(e.get("id")).strip() if e.get("id") is not None else ""
                        if not raw.isdigit() or int(raw) not in stock:
                            flags.add("unknown_ingredient")
                            continue
                        q = e.get("quantity")
                        try:
                            q = D(str(q)) if q is not None else D(0)
                        except decimal.InvalidOperation:
                            q = D(0)
                        if qty is not None:
                            needs.append((int(raw), q * qty))
        for r in ["bad_quantity", "unknown_item", "unknown_product", "bad_recipe", "unknown_ingredient"]:
            if r in flags:
                reason = r
                break
        if not ordered:
            reason = "empty"
        if reason is None:
            left = dict(stock)
            for item, need in needs:
                if need > left[item]:
                    reason = "stock"
                    break
                left[item] -= need
            if reason is None:
                stock = left
        verdicts[sid] = (reason is None, reason)
    return verdicts, stock


# One sale a block, a few, and all in one must all give the serial answer.
MODES = [dict(block_sales=1), dict(block_sales=5), dict()]


def _run(spark, headers, clicks, inventory, products, **options):
    h = table(spark, "sale_headers", headers)
    ce = table(spark, "cart_events", clicks)
    inv = table(spark, "inventory", inventory)
    prod = table(spark, "custom_products", products)
    verdicts, closing = K.settle_sales(h, C.resolve_carts(ce), inv, prod, **options)
    return ({r.sale_id: (r.accepted, r.reject_reason) for r in verdicts.collect()},
            {r.item_id: r.stock for r in closing.collect()})


def test_hand_worked_sales(spark):
    inventory = [{"id": 1, "servings": D(5), "_seq": 1}, {"id": 2, "servings": D(3), "_seq": 2}]
    products = [{"product_id": 1001, "product_name": "Shake", "final_price": D(100), "_seq": 1,
                 "ingredients": '[{"id": "1", "quantity": 2}, {"id": 2, "quantity": "1"}]'}]
    carts = [(1, "C_1001", 1), (2, "R_2", 1), (2, "R_1", 4), (3, "R_1", 2), (3, "C_1001", 1),
             (4, "R_1", 3), (4, "R_2", 2), (5, "R_9", 1)]
    clicks = [{"sale_id": s, "sku": k, "quantity": q, "action": "add", "_seq": i}
              for i, (s, k, q) in enumerate(carts, 1)]
    headers = [{"sale_id": s, "_seq": s} for s in range(1, 6)]
    verdicts, closing = _run(spark, headers, clicks, inventory, products, block_sales=2)
    assert verdicts == {1: (True, None), 2: (False, "stock"), 3: (False, "stock"), 4: (True, None),
                        5: (False, "unknown_item")}
    assert closing == {1: D(0), 2: D(0)}


def _random_case(seed, n_sales=24):
    rnd = random.Random(seed)
    inventory = [{"id": i, "servings": rnd.choice([None, D(-1), D("2.5"), D(3), D(6), D(10)]), "_seq": i}
                 for i in range(1, 6)]
    recipes = ['[{"id": "1", "quantity": 1}, {"id": 2, "quantity": "0.5"}]', '[]', '[{"id": "1"',
               '[{"id": "3", "quantity": 2}]', '[{"id": "99", "quantity": 1}]', None,
               '[{"id": "4", "quantity": -1}, {"id": "4", "quantity": 2}]']
    products = [{"product_id": 1000 + j, "product_name": f"p{j}", "final_price": D(50), "_seq": j,
                 "ingredients": rnd.choice(recipes)} for j in range(1, 5)]
    skus = ["R_1", "R_2", "R_3", "R_4", "R_5", "R_7", "C_1001", "C_1002", "C_1003", "C_1004", "C_1009",
            "X_5", "r_1", "R_", "R_x1", "", None]
    clicks, seq = [], 0
    for s in range(1, n_sales + 1):
        for _ in range(rnd.randint(0, 5)):
            seq += 1
            clicks.append({"sale_id": s, "sku": rnd.choice(skus), "_seq": seq,
                           "quantity": rnd.choice([None, 0, 1, 1, 2, 3]),
                           "action": rnd.choice(["add", "add", "Add", "remove", "x", None])})
    headers = [{"sale_id": s, "_seq": s} for s in range(1, n_sales + 1)]
    return headers, clicks, inventory, products


@pytest.mark.parametrize("options", MODES)
def test_random_carts_match_a_serial_fold(spark, options):
    for seed in (7, 11):
        headers, clicks, inventory, products = _random_case(seed)
        expected, stock = serial_settle([h["sale_id"] for h in headers], clicks, inventory, products)
        got, closing = _run(spark, headers, clicks, inventory, products, **options)
        assert got == expected, seed
        assert closing == stock, seed


def test_repartitioning_does_not_change_verdicts(spark):
    headers, clicks, inventory, products = _random_case(3)
    h = table(spark, "sale_headers", headers)
    ce = table(spark, "cart_events", clicks).repartition(7)
    inv, prod = table(spark, "inventory", inventory), table(spark, "custom_products", products)
    a, _ = K.settle_sales(h, C.resolve_carts(ce), inv, prod)
    b, _ = K.settle_sales(h.repartition(3), C.resolve_carts(ce.repartition(2)), inv, prod)
    assert sorted(a.collect()) == sorted(b.collect())


def test_contested_stock_takes_few_passes(spark, caplog):
    """Sixteen blocks whose items run out one after the other all along."""
    rng = random.Random(5)
    stock = {item: rng.choice([20, 60, 150, 300]) for item in range(60)}
    needs = {sale: {rng.randrange(60): rng.randint(1, 3) for _ in range(rng.randint(1, 4))} for sale in range(1600)}
    left, expected = dict(stock), {}
    for sale, need in needs.items():
        expected[sale] = all(n <= left[item] for item, n in need.items())
        for item, n in need.items() if expected[sale] else ():
            left[item] -= n
    demand = spark.createDataFrame([(s, i, D(n), D(n)) for s, need in needs.items() for i, n in need.items()],
                                   "sale_id long, item_id long, T decimal(18,3), P decimal(18,3)")
    opening = spark.createDataFrame([(i, D(n)) for i, n in stock.items()], "item_id long, stock decimal(18,3)")
    with caplog.at_level("INFO", logger=K.LOG.name):
        verdicts, closing = K.settle(demand.select("sale_id").distinct(), demand, opening, block_sales=100)
    assert {r.sale_id: r.accepted for r in verdicts.collect()} == expected
    assert {r.item_id: r.stock for r in closing.collect()} == left
    assert 0.1 < sum(expected.values()) / len(expected) < 0.9
    assert len([r for r in caplog.records if "settlement pass" in r.message]) <= 6
