"""Runs that change several tables: whole or not at all, and the same when run again."""

import pytest
from pyspark.sql import functions as F

from memberflow.operators import billing as B
from memberflow.plans import attendance, billing, exports, people, sales
from memberflow.plans.dashboard import refresh_dashboard
from memberflow.plans.finance import profit_and_loss
from memberflow.plans.upkeep import nightly_update, purge_old_records
from memberflow.sources.extracts import write_snapshot
from memberflow.sources.sinks import publish_together, read_published
from memberflow.sources.tables import load_table
from tests.helpers import bag, table


def test_purge_writes_what_is_left(spark, data_dir, workdir):
    root = f"{data_dir}/sf0.01"
    gone = purge_old_records(spark, root, output_root=workdir).collect()
    sold, items = ({r.record_id for r in gone if r.kind == kind and r.deleted} for kind in ("sale", "item"))
    assert sold and items and any(not r.deleted for r in gone)
    kept = read_published(spark, workdir, "sales")
    assert kept.count() == load_table(spark, root, "sale_headers").count() - len(sold)
    assert not sold & {r.sale_id for r in kept.collect()}
    assert not sold & {r.sale_id for r in read_published(spark, workdir, "sale_lines").collect()}
    stock = {r.id for r in read_published(spark, workdir, "inventory").collect()}
    assert stock == {r.id for r in load_table(spark, root, "inventory").collect()} - items
    assert not items & {r.item_id for r in read_published(spark, workdir, "product_items").collect()}
    assert bag(purge_old_records(spark, root, output_root=workdir).collect()) == bag(gone)
    assert read_published(spark, workdir, "inventory").count() == len(stock)


def test_a_failed_change_leaves_all_tables_as_they_were(spark, workdir):
    old = {"a": spark.range(3), "b": spark.range(4)}
    publish_together(old, workdir)
    broken = spark.range(1).select(F.when(F.col("id") == 0, F.raise_error(F.lit("lost"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="lost"):
        publish_together({"a": spark.range(9), "b": broken}, workdir)
    assert [read_published(spark, workdir, name).count() for name in "ab"] == [3, 4]
    publish_together({"a": spark.range(9), "b": spark.range(0)}, workdir)
    assert [read_published(spark, workdir, name).count() for name in "ab"] == [9, 0]


def test_nightly_update_equals_its_three_steps(spark, sf_small, workdir):
    got = nightly_update(spark, sf_small, output_root=workdir).collect()
    members = people.apply_member_changes(spark, sf_small)
    judged = billing.judge_payment_requests(load_table(spark, sf_small, "payment_requests"), members)
    ledger = load_table(spark, sf_small, "payments")
    top = ledger.agg(F.max("_seq")).first()[0]
    added = judged.where("reject_reason is null").withColumns({"_seq": F.col("request_id") + top, "date": F.date_format("date", "d-M-yyyy")})
    ledger = ledger.unionByName(added.select([c for c in ledger.columns]))
    assert bag(got) == bag(B.membership_status(members, ledger, load_table(spark, sf_small, "packages"), "2025-12-31 12:00:00").collect())
    assert read_published(spark, workdir, "payments").count() == ledger.count()
    assert bag(read_published(spark, workdir, "membership_status").collect()) == bag(got)
    assert bag(nightly_update(spark, sf_small, output_root=workdir).collect()) == bag(got)
    assert read_published(spark, workdir, "payments").count() == ledger.count()


def test_dashboard_holds_the_figures_of_its_reports(spark, sf_small):
    found = {}
    for r in sorted(refresh_dashboard(spark, sf_small).collect(), key=lambda r: r.position):
        found.setdefault(r.section, []).append((r.label, r.value))
    kpis = sales.admin_kpis(spark, sf_small, "2025-12").first().asDict()
    assert found["stats"] == [(c, int(v)) for c, v in kpis.items()]
    assert found["revenue"] == [(r.month_name, int(r.revenue)) for r in billing.revenue_trend(spark, sf_small).orderBy("month").collect()]
    assert [v for _, v in found["members"]] == [r.new_members for r in billing.member_growth(spark, sf_small).orderBy("month").collect()]
    assert found["packages"] == [(r.package, r.members) for r in billing.package_distribution(spark, sf_small).orderBy("package_order").collect()]
    assert found["attendance"] == [(str(r.visit_date), r.visits) for r in attendance.attendance_trend(spark, sf_small).orderBy("visit_date").collect()]


def test_compared_snapshots_name_what_differs(spark, workdir):
    # Made-up members before and after a bad evening.
    old = [{"member_id": 1, "name": "A", "phone": None}, {"member_id": 2, "name": "B"}, {"member_id": 3, "name": "C", "join_date": "N/A"}]
    new = [{"member_id": 1, "name": "a ", "phone": ""}, {"member_id": 4, "name": "D"}, {"member_id": 3, "name": "C", "join_date": "N/A"}]
    for sid, rows in (("1", old), ("2", new)):
        write_snapshot(table(spark, "members", rows), workdir, "members", sid)

    def changes(a, b):
        return sorted(tuple(r) for r in exports.compare_snapshots(spark, workdir, "members", a, b, ["member_id"], f"{workdir}/out").collect())
    assert changes("1", "2") == [(1, "changed", ["name", "phone"]), (2, "removed", []), (4, "added", [])]
    values = read_published(spark, f"{workdir}/out", "members_changes").collect()
    assert sorted(tuple(r) for r in values) == [(1, "name", "A", "a "), (1, "phone", None, "")]
    assert changes("2", "1") == [(1, "changed", ["name", "phone"]), (2, "added", []), (4, "removed", [])]


def test_profit_adds_up(spark, sf_small):
    rows = profit_and_loss(spark, sf_small).collect()
    assert len({r.month for r in rows}) == len(rows) > 12
    assert all(r.profit == r.membership_revenue + r.shop_revenue - r.goods_cost - r.payroll for r in rows)
    margin, pay = sales.shop_margin(spark, sf_small).collect(), attendance.staff_payroll(spark, sf_small).collect()
    assert sum(r.shop_revenue for r in rows) == sum(r.revenue for r in margin)
    assert sum(r.goods_cost for r in rows) == sum(r.cost or 0 for r in margin)
    assert sum(r.uncosted_revenue for r in rows) == sum(r.revenue for r in margin if r.cost is None)
    assert sum(r.payroll for r in rows) == sum(r.pay or 0 for r in pay)
    trend = {r.month: r.revenue for r in billing.revenue_trend(spark, sf_small).collect()}
    assert {r.month: r.membership_revenue for r in rows if r.month in trend} == trend
