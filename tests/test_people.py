"""Ingest, registration, privileges and member edits."""

from memberflow.plans import people
from tests.helpers import table, write_tables


def test_register_members_assigns_ids_to_accepted_forms_in_order(spark):
    # Made-up member forms for the test.
    forms = table(spark, "members", [
        {"_seq": 3, "name": "A", "phone": "1", "address": "x", "dob": "1990-01-02", "join_date": "5-3-2024", "package": "P"},
        {"_seq": 1, "name": "B", "phone": "1", "address": "x", "dob": "1990-01-02", "join_date": "05-03-2024", "package": "P"},
        {"_seq": 2, "name": " ", "phone": "1", "address": "x", "dob": "1990-01-02", "join_date": "5-3-2024", "package": "P"},
        {"_seq": 4, "name": "C", "phone": "1", "address": "x", "dob": "02-01-1990", "join_date": "5-3-2024", "package": "P"},
        {"_seq": 5, "name": "D", "phone": "1", "address": "x", "dob": "1990-01-02", "join_date": "31-02-2024", "package": "P"},
    ])
    out = {r._seq: (r.member_id, r.reject_reason) for r in people.register_members(forms).collect()}
    assert out == {1: (1001, None), 2: (None, "name"), 3: (1002, None), 4: (None, "dob"), 5: (None, "join_date")}


def test_register_staff_first_valid_form_wins(spark):
    # Made-up staff accounts for the test.
    forms = table(spark, "staff", [
        {"_seq": 1, "username": " ali ", "name": "Ali", "privileges": "members, staff,x,,staff"},
        {"_seq": 2, "username": "ali", "name": "Ali 2", "staff_type": " "},
        {"_seq": 3, "username": "  ", "name": "Nobody"},
        {"_seq": 4, "username": "sam", "name": None},
    ])
    out = {r._seq: r for r in people.register_staff(forms).collect()}
    assert (out[1].username, out[1].accepted, out[1].privileges) == ("ali", True, ["members", "staff"])
    assert (out[2].reject_reason, out[2].staff_type) == ("taken", "staff")
    assert out[3].reject_reason == "username" and out[4].reject_reason == "name"


def test_privilege_matrix_shows_substring_over_grants(spark, workdir):
    write_tables(spark, workdir, {"staff": [{"username": "u", "privileges": "staff_attendance", "_seq": 1},
                                            {"username": "v", "privileges": None, "_seq": 2}]})
    rows = {(r.username, r.privilege): r for r in people.privilege_matrix(spark, workdir).collect()}
    assert len(rows) == 18
    staff = rows[("u", "staff")]
    assert (staff.granted, staff.substring_match, staff.over_granted) == (False, True, True)
    assert rows[("u", "staff_attendance")].granted
    assert not rows[("v", "staff")].substring_match


def test_duplicate_members_normalise_name_and_phone(spark, workdir):
    # Made-up people and phone numbers for the test.
    write_tables(spark, workdir, {"members": [
        {"member_id": 5, "name": "  Ali   Raza", "phone": "0300-1234567", "_seq": 1},
        {"member_id": 3, "name": "ali raza", "phone": "03001234567", "_seq": 2},
        {"member_id": 9, "name": "ALİ RAZA", "phone": "0300 1234567", "_seq": 3},
        {"member_id": 7, "name": "Ali Raza", "phone": None, "_seq": 4},
    ]})
    rows = sorted(tuple(r) for r in people.duplicate_members(spark, workdir).collect())
    assert rows[:2] == [(3, 3, 2), (5, 3, 2)]


def test_member_edits_delete_wins_and_latest_update_overwrites(spark):
    members = table(spark, "members", [{"member_id": 1, "name": "A", "phone": "1", "status": "Active", "_seq": 1},
                                       {"member_id": 2, "name": "B", "phone": "2", "status": "Active", "_seq": 2}])
    edits = table(spark, "member_edits", [
        {"edit_id": 1, "member_id": 1, "action": "update", "name": "A1", "phone": "9"},
        {"edit_id": 2, "member_id": 1, "action": " Update", "name": "A2", "phone": None},
        {"edit_id": 3, "member_id": 2, "action": "DELETE"},
        {"edit_id": 4, "member_id": 2, "action": "update", "name": "B2"},
        {"edit_id": 5, "member_id": 3, "action": "update", "name": "nobody"},
    ])
    rows = [(r.member_id, r.name, r.phone, r.status) for r in people.merge_member_edits(members, edits).collect()]
    assert rows == [(1, "A2", None, "Active")]


def test_apply_member_changes_is_restartable(spark, workdir):
    out = f"{workdir}/out"
    write_tables(spark, f"{workdir}/in", {
        "members": [{"member_id": 1, "name": "A", "_seq": 1}],
        "member_edits": [{"edit_id": 1, "member_id": 1, "action": "update", "name": "A1"}]})
    first = people.apply_member_changes(spark, f"{workdir}/in", out).collect()
    again = people.apply_member_changes(spark, f"{workdir}/in", out).collect()
    assert [r.name for r in first] == [r.name for r in again] == ["A1"]


def test_ingest_members_types_and_quarantines(spark, workdir):
    write_tables(spark, workdir, {"members": [
        {"member_id": 1, "name": "A", "phone": "1", "address": "x", "dob": "1990-01-02", "join_date": " 5-3-2024 ",
         "package": "P", "weight": "72kg", "height": "-5", "_seq": 1},
        {"member_id": 2, "name": "B", "phone": "1", "address": "x", "dob": "1990-01-02", "join_date": "2024-03-05",
         "package": "P", "weight": "72.5", "_seq": 2}]})
    rows = {r.member_id: r for r in people.ingest_members(spark, workdir).collect()}
    assert (str(rows[1].join_date), rows[1].weight, rows[1].height, rows[1].reject_reason) == \
        ("2024-03-05", None, -5.0, None)
    assert (rows[2].weight, rows[2].reject_reason) == (72.5, "join_date")
