"""Posted sales from form to tables; all posts are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

from memberflow.plans.till import record_till_posts

SHAKE = '["C_7", {"name": "Shake", "price": 99.5, "quantity": 2, "subtotal": 199.0}]'
WHEY = '["R_1", {"name": "Whey", "price": 150, "quantity": 1, "subtotal": 150}]'


def test_posts_become_sales_once(spark, workdir):
    at = dt.datetime(2025, 3, 1, 20, 30)
    rows = [(1, f"[{SHAKE}, {WHEY}]", "Rs. 349.00", at), (2, f"[{WHEY}]", "Rs. 300.00", at), (3, "[]", "Rs. 0.00", at), (4, "[", None, at)]
    posts = spark.createDataFrame(rows, "sale_id long, items string, total_amount string, posted_at timestamp")
    here = spark.createDataFrame([(at,)], "t timestamp").selectExpr("convert_timezone('Asia/Karachi', t)").first()[0]
    got = {r.sale_id: tuple(r)[1:] for r in record_till_posts(posts, workdir).collect()}
    assert got == {1: (here, 2, 3, D("349.00"), D("349.00"), True), 2: (here, 1, 1, D("300.00"), D("150.00"), False),
                   3: (here, 0, 0, D("0.00"), D("0.00"), True), 4: (here, 0, 0, None, D("0.00"), False)}
    record_till_posts(posts.union(posts), workdir)
    sales, lines = (spark.read.parquet(f"{workdir}/{name}") for name in ("sales", "sale_details"))
    assert sorted((r.sale_id, r.total_amount, len(r.items_details)) for r in sales.collect()) == [(1, D("349.00"), 2), (2, D("150.00"), 1)]
    assert sorted((r.sale_id, r.position, r.sku, r.total) for r in lines.collect()) == [
        (1, 0, "C_7", D("199.00")), (1, 1, "R_1", D("150.00")), (2, 0, "R_1", D("150.00"))]
