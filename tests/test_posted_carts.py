"""Carts and amounts as the till posts them; all of them are made up for the tests."""

from decimal import Decimal

from memberflow.functions.parsing import money_value, posted_cart


def test_posted_cart_lines(spark):
    cart = ('[["R_1",{"name":"Whey","price":150,"quantity":2,"subtotal":300}],'
            '["C_7",{"name":"Shake \\"XL\\"","price":99.5,"quantity":"1","subtotal":99.5}]]')
    bad = ["", "[", "{}", '["R_1"]', '[["R_1"]]', '[["R_1", 5]]', "[null]", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([cart, "[]", *bad])], "id int, items string")
    got = [r.lines for r in rows.select("id", posted_cart("items").alias("lines")).orderBy("id").collect()]
    assert [tuple(line) for line in got[0]] == [
        ("R_1", "Whey", Decimal("150.00"), 2, Decimal("300.00")), ("C_7", 'Shake "XL"', Decimal("99.50"), 1, Decimal("99.50"))]
    assert got[1:] == [[]] + [None] * len(bad)


def test_money_value(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(["Rs. 150.00", "99.5", "Rs. ", "x", None])], "id int, total string")
    got = [r.value for r in rows.select("id", money_value("total").alias("value")).orderBy("id").collect()]
    assert got == [Decimal("150.00"), Decimal("99.50"), None, None, None]
