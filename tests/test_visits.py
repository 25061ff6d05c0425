"""Visit rules on hand-built door events."""

from memberflow.operators import visits as V
from tests.helpers import table, ts


def _events(spark, rows):
    return table(spark, "attendance_events", [
        {"event_id": i, "member_id": m, "ts": ts(t), "action": a} for i, m, t, a in rows])


def test_first_check_in_and_first_later_check_out(spark):
    members = table(spark, "members", [{"member_id": 1, "_seq": 1}])
    ev = _events(spark, [
        (1, 1, "2024-03-05 06:00:00", "check_out"),
        (2, 1, "2024-03-05 07:00:00", "check_in"),
        (3, 1, "2024-03-05 07:30:00", "check_in"),
        (4, 1, "2024-03-05 08:00:00", "check_out"),
        (5, 1, "2024-03-05 09:00:00", "check_out"),
    ])
    visits = V.member_visits(ev, members).collect()
    assert [(r.check_in, r.check_out) for r in visits] == [(ts("2024-03-05 07:00:00"), ts("2024-03-05 08:00:00"))]
    rejects = {r.event_id: r.reject_reason for r in V.rejected_events(ev, members, "member_id").collect()}
    assert rejects == {1: "no_check_in", 3: "repeat_check_in", 5: "repeat_check_out"}


def test_overnight_visit_stays_open(spark):
    members = table(spark, "members", [{"member_id": 1, "_seq": 1}])
    ev = _events(spark, [(1, 1, "2024-03-05 23:30:00", "check_in"), (2, 1, "2024-03-06 00:30:00", "check_out")])
    visits = V.member_visits(ev, members).collect()
    assert [(str(r.visit_date), r.check_out) for r in visits] == [("2024-03-05", None)]
    rejects = {r.event_id: r.reject_reason for r in V.rejected_events(ev, members, "member_id").collect()}
    assert rejects == {2: "no_check_in"}


def test_replays_unknown_people_and_other_actions(spark):
    members = table(spark, "members", [{"member_id": 1, "_seq": 1}])
    ev = _events(spark, [
        (1, 1, "2024-03-05 07:00:00", "check_in"),
        (1, 1, "2024-03-05 07:00:00", "check_in"),      # the same event delivered twice
        (2, 1, "2024-03-05 08:00:00", "Check_In"),      # not an exact action: ignored
        (3, 1, "2024-03-05 09:00:00", "check_out "),    # trailing space: ignored
        (4, 9, "2024-03-05 09:00:00", "check_in"),      # unknown member
        (5, None, "2024-03-05 09:00:00", "check_in"),   # no member
    ])
    visits = V.member_visits(ev, members).collect()
    assert [(r.member_id, r.check_out) for r in visits] == [(1, None)]
    rejects = sorted((r.event_id, r.reject_reason) for r in V.rejected_events(ev, members, "member_id").collect())
    assert rejects == [(4, "unknown_member"), (5, "unknown_member")]


def test_equal_times_order_by_event_id(spark):
    members = table(spark, "members", [{"member_id": 1, "_seq": 1}])
    ev = _events(spark, [(7, 1, "2024-03-05 07:00:00", "check_out"), (6, 1, "2024-03-05 07:00:00", "check_in")])
    visits = V.member_visits(ev, members).collect()
    assert visits[0].check_out == ts("2024-03-05 07:00:00")


def test_staff_visits_copy_staff_type_and_match_usernames_exactly(spark):
    staff = table(spark, "staff", [{"username": "ali", "staff_type": "trainer", "_seq": 1}])
    ev = table(spark, "staff_attendance_events", [
        {"event_id": 1, "username": "ali", "ts": ts("2024-03-05 07:00:00"), "action": "check_in"},
        {"event_id": 2, "username": "ali ", "ts": ts("2024-03-05 07:05:00"), "action": "check_in"},
        {"event_id": 3, "username": "ALI", "ts": ts("2024-03-05 07:05:00"), "action": "check_in"},
    ])
    out = V.staff_visits(ev, staff).collect()
    assert [(r.username, r.staff_type) for r in out] == [("ali", "trainer")]
    rejects = sorted((r.event_id, r.reject_reason)
                     for r in V.rejected_events(ev, staff, "username", unknown_reason="unknown_staff").collect())
    assert rejects == [(2, "unknown_staff"), (3, "unknown_staff")]


def test_hourly_occupancy_counts_open_visits_until_midnight(spark):
    v = spark.createDataFrame(
        [(ts("2024-03-05 07:30:00").date(), ts("2024-03-05 07:30:00"), ts("2024-03-05 09:00:00")),
         (ts("2024-03-05 08:00:00").date(), ts("2024-03-05 08:00:00"), None)],
        "visit_date date, check_in timestamp_ntz, check_out timestamp_ntz")
    occ = {r.hour_start.hour: r.occupancy for r in V.hourly_occupancy(v).collect()}
    assert len(occ) == 24
    assert occ[7] == 0 and occ[8] == 2 and occ[9] == 1 and occ[23] == 1


def test_hourly_occupancy_reads_the_visits_once(spark, workdir):
    day, late = ts("2024-03-05 00:00:00"), ts("2024-03-06 01:00:00")
    # Made up for the test: visits without a day or a check-in, one that ends the day after, and one that ends as it starts.
    rows = [(None, None, None), (day.date(), None, None), (day.date(), ts("2024-03-05 22:00:00"), late),
            (day.date(), ts("2024-03-05 23:00:00"), ts("2024-03-05 23:00:00"))]
    spark.createDataFrame(rows, "visit_date date, check_in timestamp_ntz, check_out timestamp_ntz").write.parquet(f"{workdir}/visits")
    out = V.hourly_occupancy(spark.read.parquet(f"{workdir}/visits"))
    found = [tuple(r) for r in out.collect()]
    assert found.count((None, 0)) == 24 and len(found) == 48
    assert {t.hour: n for t, n in found if n} == {22: 1, 23: 1}
    assert out._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1


def test_events_of_the_same_time_go_by_event_id(spark):
    members = table(spark, "members", [{"member_id": m, "_seq": m} for m in (1, 2, 3)])
    seven, eight = "2024-03-05 07:00:00", "2024-03-05 08:00:00"
    ev = _events(spark, [
        (1, 1, seven, "check_out"), (2, 1, seven, "check_in"), (3, 1, eight, "check_out"),
        (5, 2, seven, "check_in"), (6, 2, seven, "check_out"), (7, 2, eight, "check_out"),
        (8, 3, seven, "check_out"), (9, 3, seven, "check_in"), (10, 3, seven, "check_in")])
    got = {r.member_id: (r.check_in, r.check_out) for r in V.member_visits(ev, members).collect()}
    assert got == {1: (ts(seven), ts(eight)), 2: (ts(seven), ts(seven)), 3: (ts(seven), None)}


def test_events_are_hashed_not_sorted(spark, capsys):
    members = table(spark, "members", [{"member_id": 1, "_seq": 1}])
    V.member_visits(_events(spark, [(1, 1, "2024-03-05 07:00:00", "check_in")]), members).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_odd_events_are_rejected_for_the_same_reasons(spark):
    members = table(spark, "members", [{"member_id": 1, "_seq": 1}, {"member_id": 1, "_seq": 2}, {"_seq": 3}])
    seven, eight, nine = "2024-03-05 07:00:00", "2024-03-05 08:00:00", "2024-03-05 09:00:00"
    # Made up for the test: copies, missing times, ids and members, and an id used twice at one time.
    rows = [(i, 1, ts(t) if t else None, a) for i, t, a in [
        (1, seven, "check_in"), (1, seven, "check_in"), (1, seven, "check_out"), (2, seven, "check_in"), (2, seven, "check_in"),
        (3, eight, "check_out"), (3, eight, "check_out"), (4, eight, "check_out"), (None, nine, "check_out"), (None, nine, "check_in"),
        (5, None, "check_in"), (6, None, "check_in"), (7, None, "check_out"), (8, nine, None)]]
    rows += [(9, None, None, "check_in"), (10, None, ts(nine), "check_out"), (11, 2, ts(nine), "check_in")]
    ev = table(spark, "attendance_events", [dict(zip(("event_id", "member_id", "ts", "action"), r)) for r in rows])
    rejects = {r.event_id: r.reject_reason for r in V.rejected_events(ev, members, "member_id").collect()}
    assert rejects.pop(None) in ("repeat_check_in", "repeat_check_out")
    assert rejects == {2: "repeat_check_in", 4: "repeat_check_out", 7: "no_check_in",
                       9: "unknown_member", 10: "unknown_member", 11: "unknown_member"}


def test_rejected_events_read_the_feed_once(spark, workdir):
    _events(spark, [(1, 1, "2024-03-05 07:00:00", "check_in")]).write.parquet(f"{workdir}/events")
    table(spark, "members", [{"member_id": 1, "_seq": 1}]).write.parquet(f"{workdir}/members")
    out = V.rejected_events(spark.read.parquet(f"{workdir}/events"), spark.read.parquet(f"{workdir}/members"), "member_id")
    assert out._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 2
