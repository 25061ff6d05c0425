"""Reports worked out by hand on one small made-up gym."""

import datetime as dt
from decimal import Decimal as D

import pytest

from memberflow.plans import analytics, attendance, people, sales
from tests.helpers import write_tables

AT = dt.datetime(2025, 6, 15, 9, 0, 5)


def at(hours, day=0):
    return AT + dt.timedelta(days=day, hours=hours)


@pytest.fixture(scope="module")
def gym(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("gym"))
    write_tables(spark, root, {
        "inventory": [
            {"id": 1, "stock_type": "Bar", "servings": D(12), "cost_per_serving": D(2), "profit_per_serving": D("1.50"), "_seq": 1},
            {"id": 2, "stock_type": "Milk", "servings": D(50), "cost_per_serving": D(1), "profit_per_serving": D(1), "_seq": 2},
            {"id": 3, "stock_type": "Ice", "servings": None, "cost_per_serving": D(1), "profit_per_serving": None, "_seq": 3}],
        "custom_products": [
            {"product_id": 1001, "product_name": "Shake", "final_price": D(9), "created_by": "ann", "_seq": 1,
             "ingredients": '[{"id": "2", "quantity": 2, "price": 2, "name": "Milk"}, {"id": 1, "quantity": "1"}, {"id": 77, "quantity": 1}]'},
            {"product_id": 1002, "product_name": "Snow", "final_price": D(3), "_seq": 2, "ingredients": '[{"id": 3, "quantity": 1}]'},
            {"product_id": 1003, "product_name": "Void", "final_price": D(3), "_seq": 3, "ingredients": "[]"},
            {"product_id": 1004, "product_name": "Cut", "final_price": D(0), "_seq": 4, "ingredients": '[{"id": 1'}],
        "sale_headers": [{"sale_id": 1, "ts": at(0), "staff_name": "ann", "payment_method": "cash"},
                         {"sale_id": 2, "ts": at(1), "staff_name": None, "payment_method": None},
                         {"sale_id": 3, "ts": at(0, 14), "staff_name": "ann", "payment_method": "card"}],
        "cart_events": [{"sale_id": 1, "sku": "R_2", "quantity": 1, "action": "add", "_seq": 1},
                        {"sale_id": 1, "sku": "R_1", "quantity": 4, "action": "Add", "_seq": 2},
                        {"sale_id": 1, "sku": "R_2", "quantity": 3, "action": "add", "_seq": 3},
                        {"sale_id": 3, "sku": "R_1", "quantity": 20, "action": "add", "_seq": 4}],
        "staff": [{"username": "ann", "name": "Ann Lee", "phone": "555-010-0001", "privileges": "sales, members,boss", "age": 30,
                   "salary": D(5), "staff_type": "trainer", "_seq": 4},
                  {"username": " ", "name": "x", "phone": "", "age": 17, "salary": D(-1), "_seq": 9},
                  {"username": "bob", "name": None, "_seq": 11}],
        "staff_attendance_events": [{"event_id": 1, "username": "ann", "ts": at(0), "action": "check_in"},
                                    {"event_id": 2, "username": "ann", "ts": at(3), "action": "check_out"},
                                    {"event_id": 3, "username": "bob", "ts": at(1), "action": "check_in"}],
        "members": [{"member_id": m, "_seq": m} for m in range(1, 12)],
        "attendance_events": [{"event_id": 2 * m + k, "member_id": m, "ts": at(k * m / 10), "action": ("check_in", "check_out")[k]}
                              for m in range(1, 12) for k in (0, 1)],
        "packages": [{"name": "Gold", "price": D(5), "duration": 1, "trainers": "Yes", "_seq": 2}]})
    return root


def test_receipts(spark, gym):
    got = {r.sale_id: r.receipt_text for r in sales.sale_receipts(spark, gym).collect()}
    assert got[1] == ("Sale #1\nDate: 15-06-2025 09:00:05\nStaff: ann\nMilk x 3 = 6.00\nBar x 4 = 14.00\n"
                      "Total: 20.00\nPayment: cash")
    assert got[2].split("\n")[:3] == ["Sale #2", "Date: 15-06-2025 10:00:05", "Staff: "]
    assert got[2].endswith("\nPayment: ")


def test_demand_of_complete_weeks(spark, gym):
    # Four bars and three portions of milk in the four weeks before the last sale's week.
    got = {r.item_id: (r.forecast_servings, r.closing, r.short) for r in analytics.item_demand_forecast(spark, gym).collect()}
    assert got == {1: (D(1), D(8), False), 2: (D("0.75"), D(47), False), 3: (D(0), D(0), False)}


def test_staff_sheet(spark, gym):
    got = {r.username: (r.privileges, r.unknown_tokens, r.profile_flags, r.reject_reason) for r in people.ingest_staff(spark, gym).collect()}
    assert got == {"ann": (["members", "sales"], ["boss"], [], None), " ": ([], [], ["phone", "age", "salary"], "username"),
                   "bob": ([], [], [], "name")}


def test_rosters(spark, gym):
    assert [(r.row_number, r.username, r.privileges) for r in people.staff_roster(spark, gym).orderBy("row_number").collect()] == [
        (1, "ann", ["members", "sales"]), (2, " ", []), (3, "bob", [])]
    assert [(r.name, r.price, r.trainers, r.list_order) for r in people.package_roster(spark, gym).collect()] == [("Gold", 5, "Yes", 2)]
    assert {r.id: r.selling_price for r in people.inventory_roster(spark, gym).collect()} == {1: D("3.50"), 2: D(2), 3: None}


def test_staff_board(spark, gym):
    assert {tuple(r) for r in attendance.staff_attendance_board(spark, gym).collect()} == {
        ("ann", "Ann Lee", "trainer", "09:00:05", "12:00:05", "Completed"),
        ("bob", None, None, "10:00:05", "Not checked out", "In Progress")}


def test_approximate_figures_of_a_small_feed(spark, gym):
    assert [tuple(r) for r in attendance.approx_daily_visitors(spark, gym).collect()] == [(AT.date(), 11.0)]
    # Eleven visits of 6, 12, ... 66 minutes.
    (month, median, ninetieth), = attendance.approx_visit_durations(spark, gym).collect()
    assert (month, median) == (dt.date(2025, 6, 1), 36.0) and ninetieth in (60.0, 66.0)


def test_table_profile(spark, gym):
    got = people.table_profile(spark, gym, names=("packages", "staff")).collect()
    assert [(r.table_name, r.row_count, r.columns[:2]) for r in got] == [("packages", 1, ["name", "price"]), ("staff", 3, ["username", "name"])]
