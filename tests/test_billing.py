"""Membership status and payment figures on hand-worked cases."""

from memberflow.operators import billing as B
from tests.helpers import d, money, table


def _packages(spark):
    return table(spark, "packages", [
        {"name": "Monthly", "price": money(3000), "duration": 1, "_seq": 1},
        {"name": "Quarterly", "price": money(8000), "duration": 3, "_seq": 2},
        {"name": "Monthly", "price": money(3500), "duration": 6, "_seq": 3},   # repeated name
    ])


def test_membership_status_cases(spark):
    members = table(spark, "members", [
        {"member_id": i, "name": f"m{i}", "package": p, "_seq": i}
        for i, p in [(1001, "Monthly"), (1002, "Monthly"), (1003, "Monthly"), (1004, "Quarterly"),
                     (1005, "Monthly"), (1006, "Quarterly"), (1007, "Gold"), (1008, "Monthly"), (1009, "Monthly")]])
    pays = [(1001, "Monthly", "1-3-2024"), (1002, "Monthly", "16-02-2024"), (1003, "Monthly", "17-2-2024"),
            (1004, "Quarterly", "31-01-2024"), (1005, "Monthly", "10-03-2024"), (1005, "Monthly", "05-01-2024"),
            (1008, "Gold", "01-03-2024"), (1009, "Monthly", None)]
    payments = table(spark, "payments", [
        {"member_id": m, "member_name": f"p{m}", "package": p, "amount": money(100), "date": dt, "_seq": i}
        for i, (m, p, dt) in enumerate(pays, 1)])
    out = {r.member_id: r for r in B.membership_status(members, payments, _packages(spark),
                                                          "2024-03-15 12:00:00").collect()}
    assert (out[1001].status, out[1001].remaining_days) == ("Paid", 16)
    assert (out[1002].status, out[1002].remaining_days) == ("Pending", 0)
    assert (out[1003].status, out[1003].remaining_days) == ("Paid", 1)
    assert (out[1004].expiry_date, out[1004].remaining_days) == (d("2024-04-30"), 45)
    assert (out[1005].status, out[1005].payment_date) == ("Pending", d("2024-01-05"))
    assert (out[1006].status, out[1006].amount, out[1006].member_name) == ("Pending", money(8000), "m1006")
    assert (out[1007].amount, out[1007].payment_date, out[1007].expiry_date) == (money(0), d("2024-03-15"), None)
    assert 1008 not in out and 1009 not in out
    assert out[1001].member_name == "p1001"


def test_repeated_package_takes_first_duration_and_last_price(spark):
    terms = {r.name: r for r in B.package_terms(_packages(spark)).collect()}
    assert terms["Monthly"].duration == 1 and terms["Monthly"].price == money(3500)


def test_receipt_figures(spark):
    p = table(spark, "payments", [
        {"amount": money(3000), "package_discount": money(500), "additional_cost": money(200),
         "additional_discount": money(50), "_seq": 1},
        {"amount": money(3000), "package_discount": money(0), "additional_cost": money(0),
         "additional_discount": money(50), "_seq": 2},
        {"amount": None, "_seq": 3},
    ])
    rows = {r._seq: r for r in B.receipt_figures(p).collect()}
    assert (rows[1].stored_total, rows[1].receipt_total) == (money(2650), money(2650))
    assert (rows[2].stored_total, rows[2].receipt_total) == (money(2950), money(3000))
    assert (rows[3].stored_total, rows[3].receipt_total) == (money(0), money(0))
