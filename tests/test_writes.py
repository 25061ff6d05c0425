"""Write steps, read back; all people, items and texts are made up for the tests."""

from decimal import Decimal as D

import pytest

from memberflow.plans import exports, people, sales
from memberflow.sources import sinks
from memberflow.sources.sinks import publish, read_published
from tests.helpers import table, write_tables


def test_half_written_versions_stay_invisible(spark, workdir):
    publish(spark.range(1), workdir, "t", version="1")
    spark.range(5).write.parquet(f"{workdir}/t/version=2")
    assert read_published(spark, workdir, "t").count() == 1
    with pytest.raises(FileNotFoundError):
        read_published(spark, workdir, "other")


def test_an_empty_result_replaces_the_old_one(spark, workdir):
    rows = spark.createDataFrame([(1, "a")], "x long, part string")
    publish(rows, workdir, "t", partition_by=["part"])
    publish(rows.limit(0), workdir, "t", partition_by=["part"])
    got = read_published(spark, workdir, "t")
    assert got.count() == 0 and set(got.columns) == {"x", "part"}


def test_sales_are_recorded_once_after_a_failure_between_the_tables(spark, workdir, monkeypatch):
    root, out = f"{workdir}/in", f"{workdir}/out"
    write_tables(spark, root, {
        "sale_headers": [{"sale_id": 1}, {"sale_id": 2}],
        "cart_events": [{"sale_id": s, "sku": "R_1", "quantity": 1, "action": "add", "_seq": s} for s in (1, 2)],
        "inventory": [{"id": 1, "stock_type": "Bar", "cost_per_serving": D(1), "profit_per_serving": D(1), "_seq": 1}],
        "custom_products": []})
    real = sinks.append

    def fail_on_sales(df, folder, name, *args):
        if name == "sales":
            raise OSError("disk lost")
        return real(df, folder, name, *args)

    monkeypatch.setattr(sinks, "append", fail_on_sales)
    with pytest.raises(OSError):
        sales.record_sales(spark, root, out)
    monkeypatch.setattr(sinks, "append", real)
    for _ in range(2):
        sales.record_sales(spark, root, out)
        assert spark.read.parquet(f"{out}/sale_details").count() == 2
        assert spark.read.parquet(f"{out}/sales").count() == 2


def test_orphan_rows_are_written_whole(spark, sf_small, workdir):
    got = {r.relation: r.orphans for r in people.orphan_references(spark, sf_small, workdir).collect()}
    for relation in ("payments_member", "cart_item", "recipe_item"):
        assert read_published(spark, workdir, f"orphans_{relation}").count() == got[relation]
    assert "total" in read_published(spark, workdir, "orphans_payments_member").columns


def test_rows_with_line_breaks_count_once(spark, workdir):
    write_tables(spark, f"{workdir}/in", {"members": [{"member_id": 1, "address": "Street 1\nTown"}, {"member_id": 2, "address": "x"}]})
    got = {r.extract: r.rows_written for r in exports.export_month(spark, f"{workdir}/in", "2025-11", f"{workdir}/out").collect()}
    assert got["members"] == 2
