"""Edits of staff, stock and packages; all rows are made up for the tests."""

from decimal import Decimal as D

from memberflow.plans import billing, people
from memberflow.sources.sinks import read_published
from tests.helpers import table


def test_last_edit_wins_and_a_deletion_stays(spark, workdir):
    staff = table(spark, "staff", [{"username": u, "name": u.upper(), "phone": "1", "salary": D(9), "_seq": i} for i, u in enumerate("abcd")])
    forms = spark.createDataFrame(
        [("a", "update", 1, "first", "2"), ("a", " Update ", 3, None, "3"), ("b", "DELETE", 1, None, None), ("b", "update", 2, "back", "4"),
         ("c", "promote", 1, "x", "5"), ("z", "update", 1, "new", "6"), (None, "delete", 1, None, None)],
        "username string, action string, form_id long, name string, phone string")
    for _ in range(2):
        staff = people.apply_staff_changes(staff, forms, workdir)
    got = {r.username: (r.name, r.phone, r.salary, r._seq) for r in read_published(spark, workdir, "staff").collect()}
    assert got == {"a": (None, "3", 9, 0), "c": ("C", "1", 9, 2), "d": ("D", "1", 9, 3)}


def test_packages_are_edited_deleted_and_added_last(spark, workdir):
    packages = table(spark, "packages", [{"name": n, "price": D(1), "duration": d, "_seq": i} for i, (n, d) in enumerate([("M", 1), ("M", 2), ("Old", None)], 1)])
    edits = spark.createDataFrame([("M", 1, D(5)), ("m", 1, D(7))], "name string, form_id long, price decimal(18,2)")
    added = spark.createDataFrame([("Old", D(3), 9), ("Gold", D(2), 4)], "name string, price decimal(18,2), _seq long")
    billing.update_package_list(packages, added, edits, packages.where("duration is null"), workdir)
    got = sorted((r._seq, r.name, r.price, r.duration) for r in read_published(spark, workdir, "packages").collect())
    assert got == [(1, "M", 5, 1), (2, "M", 5, 2), (3, "Gold", 2, None), (4, "Old", 3, None)]
