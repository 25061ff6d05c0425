"""Typed reads, versioned writes, extracts and JSON records."""

import decimal
import os

from memberflow.plans import exports
from memberflow.sources import extracts
from memberflow.sources.sinks import publish, read_published
from memberflow.sources.tables import load_table
from tests.helpers import bag, write_tables

D = decimal.Decimal


def test_missing_table_reads_empty_with_schema(spark, workdir):
    df = load_table(spark, workdir, "payments")
    assert df.count() == 0 and "total" in df.columns


def test_publish_keeps_old_versions_and_reads_latest(spark, workdir):
    publish(spark.createDataFrame([(1,)], "x long"), workdir, "t")
    publish(spark.createDataFrame([(2,)], "x long"), workdir, "t")
    assert [r.x for r in read_published(spark, workdir, "t").collect()] == [2]


def test_inventory_json_keeps_nulls_and_text(spark, workdir):
    # Made-up stock items for the test, one with Unicode and NULL fields.
    write_tables(spark, f"{workdir}/in", {"inventory": [
        {"id": 1, "stock_type": "Dahi کپ", "servings": D("2.500"), "cost_per_serving": None, "_seq": 1},
        {"id": 2, "stock_type": None, "servings": None, "other_charges": D("1.25"), "date_added": "5-3-2024", "_seq": 2}]})
    rows = sorted(exports.export_inventory_json(spark, f"{workdir}/in", f"{workdir}/out").collect())
    assert rows[0].stock_type == "Dahi کپ" and rows[0].servings == D("2.500") and rows[0].cost_per_serving is None
    assert rows[1].other_charges == D("1.25") and rows[1].date_added == "5-3-2024"
    text = "".join(r.value for r in spark.read.text(f"{workdir}/out/inventory").collect())
    assert '"cost_per_serving":null' in text


def test_snapshots_and_month_extract_from_latest(spark, sf_small, workdir):
    backup = f"{workdir}/backup"
    first = exports.snapshot_tables(spark, sf_small, "2025-12-30 12:00:00", backup).collect()
    exports.snapshot_tables(spark, sf_small, "2025-12-31 12:00:00", backup).collect()
    counts = {r.table_name: r.row_count for r in first}
    assert counts["payments"] == load_table(spark, sf_small, "payments").count()
    from_backup = {r.extract: (r.rows_written, r.snapshot_id)
                   for r in exports.snapshot_month(spark, backup, "2025-11", f"{workdir}/x").collect()}
    live = {r.extract: r.rows_written for r in exports.export_month(spark, sf_small, "2025-11", f"{workdir}/y").collect()}
    assert {k: v[0] for k, v in from_backup.items()} == live
    assert {v[1] for v in from_backup.values()} == {"20251231_120000"}


def test_a_snapshot_is_opened_without_reading_its_files(spark, workdir):
    # Made-up rows for the test: one without a date, one whose date cannot be read.
    write_tables(spark, workdir, {"members": [{"member_id": 1}, {"member_id": None, "join_date": "soon"}]})
    members = load_table(spark, workdir, "members")
    extracts.write_snapshot(members, f"{workdir}/backup", "members", "20251231_120000")
    spark.sparkContext.setJobGroup("open-snapshot", "")
    try:
        found = extracts.read_snapshot(spark, f"{workdir}/backup", "members", "20251231_120000")
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("open-snapshot")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert found.dtypes == members.dtypes and bag(found.collect()) == bag(members.collect())


def test_csv_sheet_export_reads_with_declared_types(spark, workdir):
    # Made-up ledger rows for the test, written as a sheet export with a header.
    folder = f"{workdir}/sheets/payments"
    os.makedirs(folder)
    with open(f"{folder}/part.csv", "w", encoding="utf-8") as fh:
        fh.write("member_id,member_name,package,amount,additional_cost,package_discount,additional_discount,"
                 "date,comments,status,remaining_days,total,_seq\n")
        fh.write("1001,Ali,Monthly,3000.00,,500,,5-3-2024,,Paid,30,Rs. 2500,1\n")
        fh.write("1002,Sara,Monthly,3000,0,0,0,05-03-2024,note,Paid,30,3000.0,2\n")
    df = load_table(spark, f"{workdir}/sheets", "payments", fmt="csv")
    rows = sorted(df.collect())
    assert rows[0].amount == D("3000.00") and rows[0].additional_cost is None and rows[0].total == "Rs. 2500"
    assert rows[1]._seq == 2 and rows[1].remaining_days == 30


def test_recording_sales_and_payments_twice_writes_nothing_twice(spark, sf_small, workdir):
    from memberflow.plans import billing, sales
    out = f"{workdir}/out"
    first = sales.record_sales(spark, sf_small, out).count()
    sales.record_sales(spark, sf_small, out)
    sales.record_sales(spark, sf_small, out)
    assert spark.read.parquet(f"{out}/sales").count() == first
    assert spark.read.parquet(f"{out}/sales").select("sale_id").distinct().count() == first
    accepted = billing.record_payments(spark, sf_small, out).where("reject_reason is null").count()
    billing.record_payments(spark, sf_small, out)
    ledger = spark.read.parquet(f"{out}/payments")
    assert ledger.count() == accepted == ledger.select("request_id").distinct().count()
    top = load_table(spark, sf_small, "payments").agg({"_seq": "max"}).collect()[0][0]
    seqs = sorted(r._seq for r in ledger.collect())
    assert seqs == list(range(top + 1, top + 1 + accepted))
