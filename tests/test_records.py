"""Clean-up runs: what they write, and that a second run on it changes nothing."""

from memberflow.plans.records import MEMBER_TABLES, erase_member_data, merge_duplicate_members, repair_ledger
from memberflow.sources.sinks import read_published
from memberflow.sources.tables import load_table
from tests.helpers import bag, money, table, ts, write_tables

TABLES = ("members", *MEMBER_TABLES)


def _stored_again(spark, written, root, names):
    """Write the published versions as stored tables, as the next run reads them."""
    for name in names:
        read_published(spark, written, name).write.parquet(f"{root}/{name}.parquet")
    return root


def test_merging_moves_every_row_and_loses_none(spark, sf_small, workdir):
    merged = {r.member_id: r for r in merge_duplicate_members(spark, sf_small, f"{workdir}/out").collect()}
    assert merged and not {r.kept_id for r in merged.values()} & set(merged)
    for name in MEMBER_TABLES:
        before, after = load_table(spark, sf_small, name), read_published(spark, f"{workdir}/out", name)
        at = before.columns.index("member_id")

        def kept(row):
            return (*row[:at], merged[row[at]].kept_id if row[at] in merged else row[at], *row[at + 1:])
        assert after.schema == before.schema and bag(after.collect()) == bag(map(kept, before.collect()))
    before, after = load_table(spark, sf_small, "members"), read_published(spark, f"{workdir}/out", "members")
    assert bag(after.collect()) == bag(r for r in before.collect() if r.member_id not in merged)
    assert {(r.member_id, r.kept_id) for r in read_published(spark, f"{workdir}/out", "merged_members").collect()} == {
        (r.member_id, r.kept_id) for r in merged.values()}
    root = _stored_again(spark, f"{workdir}/out", f"{workdir}/next", TABLES)
    assert merge_duplicate_members(spark, root, f"{workdir}/out").count() == 0


def test_ledger_is_mended_once(spark, workdir):
    # Made-up payments with the slips that a typed ledger collects.
    paid = {"member_id": 1, "amount": money(100), "package_discount": money(10)}
    write_tables(spark, workdir, {
        "packages": [{"name": "Gold Plus", "_seq": 2}, {"name": "gold plus", "_seq": 3}, {"name": "Basic", "_seq": 1}],
        "payments": [{**paid, "package": " GOLD  plus", "date": "2025-01-02", "total": "90.0", "_seq": 1},
                     {**paid, "package": "Gold Plus", "date": " 2-1-2025 ", "total": "Rs. 90", "_seq": 2},
                     {**paid, "package": "gold plus", "date": "31-02-2025", "total": None, "_seq": 3},
                     {**paid, "package": "Silver ", "date": None, "total": "90.000000000001", "_seq": 4},
                     {**paid, "package": None, "date": "02-01-2025", "total": "90", "comments": "x", "_seq": 5}]})
    got = sorted(tuple(r) for r in repair_ledger(spark, workdir, f"{workdir}/out").collect())
    assert got == [(1, 1, "Gold Plus", "02-01-2025", money(90), ["package", "date"]), (3, 1, "gold plus", "31-02-2025", money(90), ["total"]),
                   (4, 1, "Silver ", None, money(90), ["total"]), (5, 1, None, "02-01-2025", money(90), [])]
    assert [(r._seq, r.kept_seq) for r in read_published(spark, f"{workdir}/out", "removed_payments").collect()] == [(2, 1)]
    fixes = {tuple(r) for r in read_published(spark, f"{workdir}/out", "payment_fixes").collect()}
    assert fixes == {(1, "package", " GOLD  plus", "Gold Plus"), (1, "date", "2025-01-02", "02-01-2025"), (3, "total", None, "90.00"),
                     (4, "total", "90.000000000001", "90.00")}
    root = _stored_again(spark, f"{workdir}/out", f"{workdir}/next", ["payments"])
    load_table(spark, workdir, "packages").write.parquet(f"{root}/packages.parquet")
    again = repair_ledger(spark, root, f"{workdir}/second").collect()
    assert [r.fixes for r in again] == [[]] * 4
    assert bag(read_published(spark, f"{workdir}/second", "payments").collect()) == bag(read_published(spark, f"{workdir}/out", "payments").collect())


def test_erased_members_leave_money_and_visits(spark, data_dir, workdir):
    stored = f"{data_dir}/sf0.01"
    gone = {r.member_id for r in erase_member_data(spark, stored, f"{workdir}/out").collect()}
    old, new = ({name: read(name).collect() for name in TABLES} for read in (
        lambda n: load_table(spark, stored, n), lambda n: read_published(spark, f"{workdir}/out", n)))
    assert gone and not gone & {r.member_id for rows in new.values() for r in rows}
    for name in ("members", "member_edits"):
        assert bag(new[name]) == bag(r for r in old[name] if r.member_id not in gone)
    known, replacements = {r.member_id for rows in old.values() for r in rows}, {}
    for name, key in (("payments", "_seq"), ("payment_requests", "request_id"), ("attendance_events", "event_id")):
        assert len(new[name]) == len(old[name])
        before = {r[key]: r for r in old[name]}
        for row in new[name]:
            was = before[row[key]].asDict()
            if was["member_id"] in gone:
                replacements.setdefault(was["member_id"], set()).add(row.member_id)
                was |= {c: None for c in ("member_name", "comments") if c in was} | {"member_id": row.member_id}
            assert row.asDict() == was
    assert all(len(ids) == 1 for ids in replacements.values())
    assert len(set.union(*replacements.values()) - known) == len(replacements)
    root = _stored_again(spark, f"{workdir}/out", f"{workdir}/next", TABLES)
    assert erase_member_data(spark, root, f"{workdir}/out").count() == 0


def test_later_erasures_take_new_ids(spark, workdir):
    write_tables(spark, workdir, {"member_edits": [{"edit_id": 1, "member_id": 7, "action": " Delete", "edited_at": ts("2025-01-01 00:00:00")}],
                                  "payments": [{"member_id": -1, "_seq": 1}, {"member_id": 7, "member_name": "A", "_seq": 2}]})
    assert [tuple(r) for r in erase_member_data(spark, workdir, f"{workdir}/out").collect()] == [(7, False, 1, 1, 0, 0)]
    assert bag(read_published(spark, f"{workdir}/out", "payments").collect()) == bag(
        table(spark, "payments", [{"member_id": -1, "_seq": 1}, {"member_id": -2, "_seq": 2}]).collect())
