"""Reports from the stored ledger equal those from the raw one, and read less of it."""

import decimal

import pytest

from memberflow.plans import billing, exports, sales
from memberflow.sources.ledger import refresh_ledger
from memberflow.sources.tables import load_table
from tests.helpers import bag, write_tables

JOBS = [billing.membership_status, billing.revenue_trend, billing.staff_kpis, billing.revenue_audit, sales.admin_kpis, exports.monthly_report]


def _pay(seq, member, date, total="100.00"):
    return {"_seq": seq, "member_id": member, "member_name": f"m{member}", "package": "Gold", "amount": decimal.Decimal(100), "date": date, "total": total}


@pytest.fixture(scope="module")
def stored(spark, sf_small, tmp_path_factory):
    store = str(tmp_path_factory.mktemp("store"))
    added = refresh_ledger(spark, sf_small, store).collect()
    assert sum(r.payments for r in added) == load_table(spark, sf_small, "payments").count()
    return store


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_results(spark, sf_small, stored, job):
    assert bag(job(spark, sf_small, store=stored).collect()) == bag(job(spark, sf_small).collect())


@pytest.mark.parametrize("job", [sales.admin_kpis, exports.monthly_report, billing.revenue_trend], ids=lambda j: j.__name__)
def test_only_the_months_needed_are_scanned(spark, sf_small, stored, job):
    plan = job(spark, sf_small, store=stored)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "GreaterThan(_seq" in plan


def test_refresh_takes_only_new_payments(spark, workdir):
    root, store = f"{workdir}/in", f"{workdir}/store"
    members = {"members": [{"member_id": 1, "name": "A", "package": "Gold", "_seq": 1}, {"member_id": 2, "_seq": 2}],
               "packages": [{"name": "Gold", "duration": 1, "price": decimal.Decimal(100), "_seq": 1}]}
    write_tables(spark, root, members | {"payments": [_pay(1, 1, "5-11-2025"), _pay(2, 1, "N/A")]})
    assert {r.payments for r in refresh_ledger(spark, root, store).collect()} == {1}
    later = f"{workdir}/later"
    write_tables(spark, later, members | {"payments": [_pay(1, 1, "5-11-2025"), _pay(2, 1, "N/A"), _pay(3, 1, "30-12-2025"), _pay(4, 2, "7-11-2025")]})

    def figures():
        status = {r.member_id: r.status for r in billing.membership_status(spark, later, store=store).collect()}
        return status, billing.staff_kpis(spark, later, month="2025-11", store=store).first().monthly_revenue
    # Rows that the store does not know yet count too.
    assert figures() == ({1: "Paid", 2: "Pending"}, 200)
    assert sum(r.payments for r in refresh_ledger(spark, later, store).collect()) == 2
    assert refresh_ledger(spark, later, store).collect() == []
    assert figures() == ({1: "Paid", 2: "Pending"}, 200)


def test_empty_ledger_has_an_overall_row(spark, workdir):
    assert [tuple(r) for r in billing.revenue_rollup(spark, workdir).collect()] == [("all", None, None, 0, decimal.Decimal(0))]
    assert refresh_ledger(spark, workdir, f"{workdir}/store").collect() == []
