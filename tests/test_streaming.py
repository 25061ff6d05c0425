"""Streams equal their batch twins, across micro-batches and restarts."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from memberflow.operators import carts as C
from memberflow.operators import stock as K
from memberflow.operators import visits as V
from memberflow.plans.billing import record_payments
from memberflow.plans.people import merge_member_edits
from memberflow.sources.tables import load_table
from memberflow.streaming import aggregates as A
from memberflow.streaming import feeds
from memberflow.streaming import jobs as J
from memberflow.streaming import visits as SV
from memberflow.streaming.batches import BatchLog
from tests.helpers import bag, table


def _drain(q):
    q.awaitTermination()
    assert q.exception() is None


def _closing_event(spark, last_id, last_ts):
    # Made up for the test: one event past the lateness that no visit rule counts.
    return table(spark, "attendance_events", [
        {"event_id": last_id + 1, "member_id": None, "ts": last_ts + dt.timedelta(days=6), "action": "end"}])


def test_visit_stream_equals_batch_over_restarts(spark, sf_small, workdir):
    events = load_table(spark, sf_small, "attendance_events")
    members = load_table(spark, sf_small, "members")
    feed, out, ck = f"{workdir}/feed", f"{workdir}/out", f"{workdir}/ck"
    cut = events.agg(F.percentile_approx("event_id", 0.5)).collect()[0][0]
    events.where(F.col("event_id") <= cut).write.parquet(f"{feed}/a")
    _drain(SV.start_visits(spark, feed, "attendance_events", members, "member_id", out, ck))
    events.where(F.col("event_id") > cut).write.parquet(f"{feed}/b")
    last = events.agg(F.max("event_id"), F.max("ts")).collect()[0]
    _closing_event(spark, last[0], last[1]).write.parquet(f"{feed}/c")
    _drain(SV.start_visits(spark, feed, "attendance_events", members, "member_id", out, ck))
    streamed = SV.read_visits(spark, out, "member_id").collect()
    assert bag(streamed) == bag(V.member_visits(events, members).collect())
    rejects = SV.read_rejects(spark, out, "member_id").select("event_id", "reject_reason").collect()
    expected = V.rejected_events(events, members, "member_id").select("event_id", "reject_reason").collect()
    assert bag(rejects) == bag(expected)


def test_daily_checkins_stream(spark, sf_small, workdir):
    events = load_table(spark, sf_small, "attendance_events")
    members = load_table(spark, sf_small, "members")
    events.write.parquet(f"{workdir}/feed/a")
    _drain(A.start_daily_checkins(spark, f"{workdir}/feed", members, f"{workdir}/out", f"{workdir}/ck"))
    got = A.read_counters(spark, f"{workdir}/out", "daily_checkins", ["visit_date"]).collect()
    expected = (events.where(F.col("action") == "check_in").join(members.select("member_id"), "member_id", "left_semi")
                .groupBy(F.to_date("ts").alias("visit_date")).agg(F.countDistinct("member_id").alias("checkins")))
    assert bag(got) == bag(expected.collect())


def test_settlement_stream_carries_stock_between_batches(spark, sf_small, workdir):
    headers = load_table(spark, sf_small, "sale_headers")
    ce, inv = load_table(spark, sf_small, "cart_events"), load_table(spark, sf_small, "inventory")
    prod = load_table(spark, sf_small, "custom_products")
    feed, out, ck = f"{workdir}/feed", f"{workdir}/out", f"{workdir}/ck"
    ids = sorted(r.sale_id for r in headers.select("sale_id").collect())
    cut = ids[len(ids) // 2]
    headers.where(F.col("sale_id") <= cut).write.parquet(f"{feed}/a")
    _drain(J.start_sales_settlement(spark, feed, sf_small, out, ck))
    headers.where(F.col("sale_id") > cut).write.parquet(f"{feed}/b")
    _drain(J.start_sales_settlement(spark, feed, sf_small, out, ck))
    streamed = J.read_settlement(spark, out).collect()
    batch, _ = K.settle_sales(headers, C.resolve_carts(ce), inv, prod)
    assert bag(streamed) == bag(batch.collect())


def test_member_changes_stream_applies_each_edit_once(spark, sf_small, workdir):
    members, edits = load_table(spark, sf_small, "members"), load_table(spark, sf_small, "member_edits")
    feed, out, ck = f"{workdir}/feed", f"{workdir}/out", f"{workdir}/ck"
    cut = edits.agg(F.percentile_approx("edit_id", 0.5)).collect()[0][0]
    edits.where(F.col("edit_id") <= cut).write.parquet(f"{feed}/a")
    _drain(J.start_member_changes(spark, feed, members, out, ck))
    _drain(J.start_member_changes(spark, feed, members, out, ck))
    edits.where(F.col("edit_id") > cut).write.parquet(f"{feed}/b")
    _drain(J.start_member_changes(spark, feed, members, out, ck))
    got = J.read_members(spark, out, members).collect()
    assert bag(got) == bag(merge_member_edits(members, edits).collect())


def test_staff_visit_stream_copies_staff_type(spark, sf_small, workdir):
    events = load_table(spark, sf_small, "staff_attendance_events")
    staff = load_table(spark, sf_small, "staff")
    feed, out, ck = f"{workdir}/feed", f"{workdir}/out", f"{workdir}/ck"
    events.write.parquet(f"{feed}/a")
    last = events.agg(F.max("event_id"), F.max("ts")).collect()[0]
    # Made up for the test: one event past the lateness that no visit rule counts.
    table(spark, "staff_attendance_events", [
        {"event_id": last[0] + 1, "username": None, "ts": last[1] + dt.timedelta(days=6), "action": "end"}
    ]).write.parquet(f"{feed}/b")
    _drain(SV.start_visits(spark, feed, "staff_attendance_events", staff, "username", out, ck,
                           unknown_reason="unknown_staff", extra="staff_type"))
    streamed = SV.read_visits(spark, out, "username", extra_as="staff_type").collect()
    assert bag(streamed) == bag(V.staff_visits(events, staff).collect())


def test_occupancy_stream_equals_batch(spark, sf_small, workdir):
    events = load_table(spark, sf_small, "attendance_events")
    members = load_table(spark, sf_small, "members")
    feed, out, ck = f"{workdir}/feed", f"{workdir}/out", f"{workdir}/ck"
    events.write.parquet(f"{feed}/a")
    last = events.agg(F.max("event_id"), F.max("ts")).collect()[0]
    _closing_event(spark, last[0], last[1]).write.parquet(f"{feed}/b")
    _drain(J.start_occupancy(spark, feed, members, out, ck))
    got = J.read_occupancy(spark, out).collect()
    assert bag(got) == bag(V.hourly_occupancy(V.member_visits(events, members)).collect())


def test_hourly_sales_stream(spark, sf_small, workdir):
    headers = load_table(spark, sf_small, "sale_headers")
    lines = C.sale_lines(load_table(spark, sf_small, "cart_events"), headers,
                         load_table(spark, sf_small, "inventory"), load_table(spark, sf_small, "custom_products"))
    totals = C.sale_totals(lines).select("sale_id", "revenue")
    headers.write.parquet(f"{workdir}/feed/a")
    _drain(J.start_hourly_sales(spark, f"{workdir}/feed", sf_small, f"{workdir}/out", f"{workdir}/ck"))
    got = J.read_hourly_sales(spark, f"{workdir}/out").collect()
    expected = (headers.join(totals, "sale_id", "left")
                .groupBy(F.date_trunc("hour", "ts").alias("hour_start"))
                .agg(F.count(F.lit(1)).alias("sales"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue")))
    assert bag(got) == bag(expected.collect())


def _until(query, seen):
    """Wait for a running stream to process what its feed holds, then for ``seen`` to be true."""
    query.processAllAvailable()
    assert seen()


def test_running_streams_see_later_clicks_and_items(spark, workdir, monkeypatch):
    monkeypatch.setattr(feeds, "EVERY", "1 second")
    # Made-up shop: the second sale, its click and its stock item appear after the streams have started.
    root, feed = f"{workdir}/shop", f"{workdir}/feed"

    def add(name, part, rows):
        table(spark, name, rows).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")

    add("inventory", 0, [{"id": 1, "servings": D(5), "cost_per_serving": D(2), "profit_per_serving": D(1), "_seq": 1}])
    add("cart_events", 0, [{"sale_id": 1, "sku": "R_1", "quantity": 2, "action": "add", "_seq": 1}])
    at = dt.datetime(2025, 3, 1, 10, 5)
    table(spark, "sale_headers", [{"sale_id": 1, "ts": at}]).write.parquet(f"{feed}/a")
    settled = J.start_sales_settlement(spark, feed, root, f"{workdir}/s", f"{workdir}/sck", available_now=False)
    hourly = J.start_hourly_sales(spark, feed, root, f"{workdir}/h", f"{workdir}/hck", available_now=False)
    try:
        _until(settled, lambda: J.read_settlement(spark, f"{workdir}/s").count() == 1)
        _until(hourly, lambda: J.read_hourly_sales(spark, f"{workdir}/h").count() == 1)
        add("inventory", 1, [{"id": 2, "servings": D(1), "cost_per_serving": D(4), "profit_per_serving": D(0), "_seq": 2}])
        add("cart_events", 1, [{"sale_id": 2, "sku": "R_1", "quantity": 3, "action": "add", "_seq": 2},
                               {"sale_id": 3, "sku": "R_2", "quantity": 3, "action": "add", "_seq": 3}])
        table(spark, "sale_headers", [{"sale_id": 2, "ts": at}, {"sale_id": 3, "ts": at}]).write.parquet(f"{feed}/b")
        _until(settled, lambda: J.read_settlement(spark, f"{workdir}/s").count() == 3)
        _until(hourly, lambda: J.read_hourly_sales(spark, f"{workdir}/h").first().sales == 3)
    finally:
        settled.stop()
        hourly.stop()
    verdicts = {r.sale_id: r.reject_reason for r in J.read_settlement(spark, f"{workdir}/s").collect()}
    assert verdicts == {1: None, 2: None, 3: "stock"}
    assert J.read_hourly_sales(spark, f"{workdir}/h").first().revenue == 2 * 3 + 3 * 3 + 3 * 4


def test_members_are_counted_once_a_day_at_short_lateness(spark, workdir):
    members = table(spark, "members", [{"member_id": i} for i in (1, 2)])
    day = dt.datetime(2025, 3, 1)
    for i, (member, hour) in enumerate([(1, 8), (2, 12), (1, 18)]):
        table(spark, "attendance_events", [{"event_id": i, "member_id": member, "action": "check_in",
                                            "ts": day + dt.timedelta(hours=hour)}]).write.parquet(f"{workdir}/feed/{i}")
        _drain(A.start_daily_checkins(spark, f"{workdir}/feed", members, f"{workdir}/out", f"{workdir}/ck", "1 hour"))
    assert [r.checkins for r in A.read_counters(spark, f"{workdir}/out", "daily_checkins", ["visit_date"]).collect()] == [2]


def test_reading_many_batches_is_one_scan(spark, workdir):
    log = BatchLog(spark, workdir)
    for i in range(4):
        assert log.write_batch(i, {"t": spark.range(i)}) and not log.write_batch(i, {"t": spark.range(9)})
    spark.range(50).write.parquet(log.path("t", 9, "never-committed"))
    rows = log.read("t")
    assert sorted((r.batch_id, r.id) for r in rows.collect()) == [(1, 0), (2, 0), (2, 1), (3, 0), (3, 1), (3, 2)]
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 2


def test_payment_ledger_records_each_request_once(spark, sf_small, workdir):
    """Over a restart, with a request delivered twice and a member who joins between two batches."""
    requests = load_table(spark, sf_small, "payment_requests")
    tables, feed, out, ck = (f"{workdir}/{n}" for n in ("tables", "feed", "out", "ck"))
    members = load_table(spark, sf_small, "members")
    late = requests.join(members, "member_id", "left_semi").agg(F.max_by("member_id", "request_id")).first()[0]
    cut = requests.agg(F.percentile_approx("request_id", 0.5)).first()[0]
    load_table(spark, sf_small, "payments").write.parquet(f"{tables}/payments.parquet")
    members.where(F.col("member_id") != late).write.parquet(f"{tables}/members.parquet")
    early = requests.where((F.col("request_id") <= cut) & ~F.col("member_id").eqNullSafe(late))
    early.write.parquet(f"{feed}/a")
    _drain(J.start_payment_ledger(spark, feed, tables, out, ck))
    members.where(F.col("member_id") == late).write.mode("append").parquet(f"{tables}/members.parquet")
    requests.join(early, "request_id", "left_anti").unionByName(early.limit(20)).write.parquet(f"{feed}/b")
    _drain(J.start_payment_ledger(spark, feed, tables, out, ck))
    _drain(J.start_payment_ledger(spark, feed, tables, out, ck))

    rows = J.read_payment_ledger(spark, out)
    expected = record_payments(spark, sf_small).where("reject_reason is null").drop("reject_reason")
    assert bag(rows.select(*expected.columns).collect()) == bag(expected.collect())
    top = load_table(spark, sf_small, "payments").agg(F.max("_seq")).first()[0]
    assert sorted(r._seq for r in rows.select("_seq").collect()) == list(range(top + 1, top + 1 + expected.count()))


def _door(spark, folder, rows):
    table(spark, "attendance_events", [dict(zip(("event_id", "member_id", "ts", "action"), r)) for r in rows]).write.parquet(folder)


def test_members_who_join_later_are_known_without_a_restart(spark, workdir, monkeypatch):
    monkeypatch.setattr(feeds, "EVERY", "1 second")
    # Made-up door events: member 2 registers while the streams run.
    root, feed, day = f"{workdir}/tables", f"{workdir}/feed", dt.datetime(2025, 3, 1, 9)
    table(spark, "members", [{"member_id": 1}]).write.parquet(f"{root}/members.parquet")
    _door(spark, f"{feed}/a", [(1, 1, day, "check_in"), (2, 2, day, "check_in")])

    def members():
        return load_table(spark, root, "members")
    visits = SV.start_visits(spark, feed, "attendance_events", members, "member_id", f"{workdir}/v", f"{workdir}/vck", "1 day", available_now=False)
    counts = A.start_daily_checkins(spark, feed, members, f"{workdir}/c", f"{workdir}/cck", "1 day", available_now=False)
    try:
        _until(visits, lambda: SV.read_visits(spark, f"{workdir}/v", "member_id").count() == 0)
        _until(counts, lambda: A.read_counters(spark, f"{workdir}/c", "daily_checkins", ["visit_date"]).count() == 1)
        table(spark, "members", [{"member_id": 2}]).write.mode("append").parquet(f"{root}/members.parquet")
        later = day + dt.timedelta(days=3)
        _door(spark, f"{feed}/b", [(3, 2, later, "check_in"), (4, 1, day + dt.timedelta(hours=1), "check_out")])
        visits.processAllAvailable()
        counts.processAllAvailable()
    finally:
        visits.stop()
        counts.stop()
    found = {(r.member_id, r.check_in, r.check_out) for r in SV.read_visits(spark, f"{workdir}/v", "member_id").collect()}
    assert found == {(1, day, day + dt.timedelta(hours=1)), (2, day, None)}
    counted = {r.visit_date: r.checkins for r in A.read_counters(spark, f"{workdir}/c", "daily_checkins", ["visit_date"]).collect()}
    assert counted == {day.date(): 1, later.date(): 1}


def test_a_busy_shared_card_is_written_once(spark, workdir):
    """100,000 made-up events of one card on one day, in two batches."""
    feed, out, day = f"{workdir}/feed", f"{workdir}/out", dt.datetime(2025, 3, 1)
    taps = spark.range(100_000).select(F.col("id").alias("event_id"), F.lit(1001).cast("long").alias("member_id"),
                                       (F.lit(day).cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("id") / 2)).alias("ts"),
                                       F.when(F.col("id") % 2 == 0, "check_in").otherwise("check_out").alias("action"))
    members = table(spark, "members", [{"member_id": 1001}])
    for part, rows in enumerate((taps.where("event_id < 50000"), taps.where("event_id >= 50000"))):
        rows.write.parquet(f"{feed}/{part}")
        _drain(SV.start_visits(spark, feed, "attendance_events", members, "member_id", out, f"{workdir}/ck"))
    log = BatchLog(spark, out)
    assert [r["count"] for r in log.read("events").groupBy("batch_id").count().orderBy("batch_id").collect()] == [50_000, 50_000]
    _closing_event(spark, 100_000, day).write.parquet(f"{feed}/end")
    _drain(SV.start_visits(spark, feed, "attendance_events", members, "member_id", out, f"{workdir}/ck"))
    assert [tuple(r) for r in SV.read_visits(spark, out, "member_id").collect()] == [(1001, day.date(), day, day + dt.timedelta(milliseconds=500))]
    assert SV.read_rejects(spark, out, "member_id").count() == 99_998
