"""Attendance jobs: visits from the door feeds and the reports built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from memberflow.functions.parsing import day_first_date
from memberflow.operators import visits as V
from memberflow.operators.billing import package_terms
from memberflow.operators.sequences import running
from memberflow.plans import REPORT_DAY, REPORT_MONTH
from memberflow.plans import sqlparts as S
from memberflow.plans.common import attach_row, day_calendar, month_bounds, t, to_day, ts_range
from memberflow.sources.sinks import publish

FEED_START, FEED_END = dt.date(2024, 1, 1), dt.date(2025, 12, 31)


def _events(spark, root, name, first=None, last=None):
    events = t(spark, root, name)
    if first is not None:
        events = events.where(ts_range("ts", first, last + dt.timedelta(days=1)))
    return events


def member_visits(spark: SparkSession, root: str, output_root: str | None = None,
                  day_range: tuple | None = None) -> DataFrame:
    """One visit per member and day from the member door feed.

    With ``output_root``, writes the ``member_visits`` table and the
    ``member_visit_rejects`` side table (each event once, with its reason) as
    new versions; ``day_range=(first, last)`` limits the days processed.
    """
    first, last = (to_day(day_range[0]), to_day(day_range[1])) if day_range else (None, None)
    events = _events(spark, root, "attendance_events", first, last)
    members = t(spark, root, "members")
    out = V.member_visits(events, members)
    if output_root:
        publish(out, output_root, "member_visits")
        publish(V.rejected_events(events, members, "member_id"), output_root,
                "member_visit_rejects")
    return out


def staff_visits(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """One visit per staff username and day, with the staff type copied."""
    events = t(spark, root, "staff_attendance_events")
    staff = t(spark, root, "staff")
    out = V.staff_visits(events, staff)
    if output_root:
        publish(out, output_root, "staff_visits")
        publish(V.rejected_events(events, staff, "username", unknown_reason="unknown_staff"),
                output_root, "staff_visit_rejects")
    return out


def attendance_board(spark: SparkSession, root: str, day=dt.date(2025, 6, 15)) -> DataFrame:
    """The front desk's list for one day: name, check-in and check-out times, status."""
    day = to_day(day)
    members = t(spark, root, "members")
    visits = V.member_visits(_events(spark, root, "attendance_events", day, day), members)
    names = members.select("member_id", F.col("name").alias("member_name"))
    out = visits.where(F.col("visit_date") == F.lit(day)).join(names, "member_id", "left")
    return out.select(
        "member_id", "member_name",
        F.date_format("check_in", "HH:mm:ss").alias("check_in_time"),
        F.coalesce(F.date_format("check_out", "HH:mm:ss"), F.lit("Not checked out")).alias("check_out_time"),
        F.when(F.col("check_out").isNotNull(), F.lit("Completed")).otherwise(F.lit("In Progress")).alias("status"))


def staff_attendance_board(spark: SparkSession, root: str, day=dt.date(2025, 6, 15)) -> DataFrame:
    """One day's staff visits for the front desk: name, staff type, times, status."""
    day = to_day(day)
    staff = t(spark, root, "staff")
    visits = V.staff_visits(_events(spark, root, "staff_attendance_events", day, day), staff)
    names = staff.select("username", F.col("name").alias("staff_name")).dropDuplicates(["username"])
    return visits.where(F.col("visit_date") == F.lit(day)).join(names, "username", "left").select(
        "username", "staff_name", "staff_type",
        F.date_format("check_in", "HH:mm:ss").alias("check_in_time"),
        F.coalesce(F.date_format("check_out", "HH:mm:ss"), F.lit("Not checked out")).alias("check_out_time"),
        F.when(F.col("check_out").isNotNull(), F.lit("Completed")).otherwise(F.lit("In Progress")).alias("status"))


def _daily_counts(visits: DataFrame, name: str) -> DataFrame:
    return visits.groupBy("visit_date").agg(F.count(F.lit(1)).alias(name))


def attendance_trend(spark: SparkSession, root: str, as_of=REPORT_DAY, days: int = 7) -> DataFrame:
    """Visits per day for the ``days`` days ending on ``as_of``, zero-filled."""
    last = to_day(as_of)
    first = last - dt.timedelta(days=days - 1)
    visits = V.member_visits(_events(spark, root, "attendance_events", first, last),
                             t(spark, root, "members"))
    cal = day_calendar(spark, first, last, "visit_date")
    return (cal.join(_daily_counts(visits, "visits"), "visit_date", "left")
            .select("visit_date", F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits")))


def attendance_comparison(spark: SparkSession, root: str, month: str = REPORT_MONTH) -> DataFrame:
    """Daily member and staff visit counts for one month, side by side, zero-filled."""
    start, end = month_bounds(month)
    last = end - dt.timedelta(days=1)
    mv = V.member_visits(_events(spark, root, "attendance_events", start, last),
                         t(spark, root, "members"))
    sv = V.staff_visits(_events(spark, root, "staff_attendance_events", start, last),
                        t(spark, root, "staff"))
    cal = day_calendar(spark, start, last, "visit_date")
    return (cal.join(_daily_counts(mv, "member_visits"), "visit_date", "left")
            .join(_daily_counts(sv, "staff_visits"), "visit_date", "left")
            .select("visit_date",
                    F.coalesce("member_visits", F.lit(0)).cast("bigint").alias("member_visits"),
                    F.coalesce("staff_visits", F.lit(0)).cast("bigint").alias("staff_visits")))


def uncovered_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits on days no payment covered, with the member's last payment date before.

    A payment covers ``[date, date + duration months)``, so a visit is covered
    if the farthest end of the member's payments up to that day lies beyond it.
    Each member's visits, at most one a day, and payments are gone through once
    by day instead of pairing every visit with every payment.
    """
    visits = V.member_visits(t(spark, root, "attendance_events"), t(spark, root, "members"))
    terms = package_terms(t(spark, root, "packages")).select(F.col("name").alias("package"), "duration")
    payments = (t(spark, root, "payments").select("member_id", "package", day_first_date("date").alias("day"))
                .where(F.col("day").isNotNull()).join(terms, "package", "left"))
    days = (visits.select("member_id", F.col("visit_date").alias("day"), F.lit(None).cast("date").alias("paid"), F.lit(None).cast("date").alias("reach"))
            .unionByName(payments.select("member_id", "day", F.col("day").alias("paid"), F.add_months("day", F.col("duration")).alias("reach"))))
    by_day = Window.partitionBy("member_id").orderBy(F.unix_date("day").cast("bigint"))
    swept = (days.withColumn("reached", F.max("reach").over(by_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
             .withColumn("last_paid_date", F.max("paid").over(by_day.rangeBetween(Window.unboundedPreceding, -1))))
    return (swept.where(F.col("paid").isNull() & (F.col("reached").isNull() | (F.col("reached") <= F.col("day"))))
            .select("member_id", F.col("day").alias("visit_date"), "last_paid_date"))


def visit_streaks(spark: SparkSession, root: str, min_days: int = 3) -> DataFrame:
    """Runs of consecutive visit days per member, at least ``min_days`` long.

    A member has at most one visit per day, so the per-member window below is
    bounded by the number of days in the feed, not by event volume.
    """
    visits = V.member_visits(t(spark, root, "attendance_events"), t(spark, root, "members"))
    w = Window.partitionBy("member_id").orderBy("visit_date")
    islands = visits.select("member_id", "visit_date",
                            F.date_sub("visit_date", F.row_number().over(w)).alias("island"))
    return (islands.groupBy("member_id", "island")
            .agg(F.min("visit_date").alias("streak_start"), F.max("visit_date").alias("streak_end"),
                 F.count(F.lit(1)).cast("int").alias("days"))
            .where(F.col("days") >= min_days).drop("island"))


def peak_hours(spark: SparkSession, root: str, first=FEED_START, last=FEED_END) -> DataFrame:
    """Accepted check-ins by weekday (1 = Monday) and hour, all 168 cells, with the
    average per calendar date of that weekday between ``first`` and ``last``."""
    first, last = to_day(first), to_day(last)
    visits = V.member_visits(t(spark, root, "attendance_events"), t(spark, root, "members"))
    counts = (visits.select((F.weekday("check_in") + 1).alias("weekday"), F.hour("check_in").alias("hour"))
              .groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("checkins")))
    days = (day_calendar(spark, first, last).select((F.weekday("day") + 1).alias("weekday"))
            .groupBy("weekday").agg(F.count(F.lit(1)).alias("n_days")))
    grid = spark.range(7 * 24).select((F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday"),
                                      (F.col("id") % 24).cast("int").alias("hour"))
    return (grid.join(counts, ["weekday", "hour"], "left").join(days, "weekday", "left")
            .select("weekday", "hour", F.coalesce("checkins", F.lit(0)).cast("bigint").alias("checkins"),
                    (F.coalesce("checkins", F.lit(0)) / F.col("n_days")).cast("double").alias("avg_per_day")))


def staff_hours(spark: SparkSession, root: str) -> DataFrame:
    """Visits, completed visits and hours on site per staff member and month."""
    sv = V.staff_visits(t(spark, root, "staff_attendance_events"), t(spark, root, "staff"))
    micros = F.expr("timestampdiff(MICROSECOND, check_in, check_out)")
    return (sv.groupBy("username", F.trunc("visit_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count("check_out").alias("completed"),
                 F.coalesce(F.sum(micros), F.lit(0)).alias("_us"))
            .select("username", "month", "visits", "completed",
                    (F.col("_us") / F.lit(3.6e9)).cast("double").alias("hours")))


def late_checkin_events(spark: SparkSession, root: str, lag_minutes: int = 60) -> DataFrame:
    """Per day of event time: events, events arriving more than ``lag_minutes``
    behind the newest event already received (by event_id), and the worst lag."""
    events = t(spark, root, "attendance_events").select("event_id", "ts").dropDuplicates(["event_id"])
    seen = running(events, [], "event_id", {"newest_before": ("max", "ts")}, inclusive=False)
    lag_us = F.expr("timestampdiff(MICROSECOND, ts, newest_before)")
    late = lag_us > F.lit(lag_minutes * 60_000_000)
    return (seen.groupBy(F.to_date("ts").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(late, F.lit(1))).alias("late_events"),
                 F.max(F.when(late, F.floor(lag_us / F.lit(60_000_000)))).cast("bigint").alias("max_lag_minutes")))


def monthly_active_members(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visiting members and visits per calendar month."""
    visits = V.member_visits(t(spark, root, "attendance_events"), t(spark, root, "members"))
    return (visits.groupBy(F.trunc("visit_date", "month").alias("month"))
            .agg(F.countDistinct("member_id").alias("active_members"),
                 F.count(F.lit(1)).alias("visits")))


def approx_daily_visitors(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct members seen at the door per day (HyperLogLog++)."""
    events = t(spark, root, "attendance_events").select("member_id", "ts")
    return (events.groupBy(F.to_date("ts").alias("event_date"))
            .agg(F.approx_count_distinct("member_id", rsd).cast("double").alias("approx_members")))


def approx_visit_durations(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of completed visit minutes per month."""
    visits = V.member_visits(t(spark, root, "attendance_events"), t(spark, root, "members"))
    minutes = F.expr("timestampdiff(MICROSECOND, check_in, check_out)") / F.lit(60_000_000.0)
    q = F.percentile_approx(minutes, [0.5, 0.9], accuracy)
    return (visits.where(F.col("check_out").isNotNull())
            .groupBy(F.trunc("visit_date", "month").alias("month"))
            .agg(q.alias("q"))
            .select("month", F.col("q")[0].cast("double").alias("p50_minutes"),
                    F.col("q")[1].cast("double").alias("p90_minutes")))


def staff_payroll(spark: SparkSession, root: str, full_hours: int = 160, output_root: str | None = None) -> DataFrame:
    """Monthly pay of every staff member: the salary's share of ``full_hours`` spent in completed visits.

    Covers each month from the first to the last with a visit of anyone and
    flags those without one.  Pay is NULL for a missing or negative salary.
    With ``output_root``, writes the payroll partitioned by month.
    """
    staff = t(spark, root, "staff").select("username", "salary")
    worked = V.staff_visits(t(spark, root, "staff_attendance_events"), t(spark, root, "staff")).groupBy(
        "username", F.trunc("visit_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("visits"), F.coalesce(F.sum(F.expr("timestampdiff(MICROSECOND, check_in, check_out)")), F.lit(0)).alias("us"))
    # A single row of two dates, spread over the calendar.
    span = worked.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = attach_row(staff, span).where("first is not null").select(
        "username", "salary", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    us = F.coalesce("us", F.lit(0))
    # Whole cents, rounded half up from the exact quotient.
    full = full_hours * 3_600_000_000
    cents = F.expr(f"(cast(salary * 100 as decimal(18,0)) * cast(coalesce(us, 0) as decimal(18,0)) * 2 + {full}) div {2 * full}")
    out = months.join(worked, ["username", "month"], "left").select(
        "username", "month", F.coalesce("visits", F.lit(0)).alias("visits"), (us / F.lit(3.6e9)).cast("double").alias("hours"), "salary",
        F.when(F.col("salary") >= 0, (cents / 100).cast("decimal(18,2)")).alias("pay"), F.col("visits").isNull().alias("no_visits"))
    if output_root:
        publish(out, output_root, "payroll", partition_by=["month"])
    return out


# Reference SQL (DuckDB, tables as views under their names) for the jobs above
# at their default days and months; tests compare each job with it.

MEMBER_VISITS_SQL = S.member_visits()

STAFF_VISITS_SQL = f"""
WITH v AS ({S.member_visits('staff_attendance_events', 'staff', 'username')}),
roster AS (SELECT username, any_value(staff_type) AS staff_type FROM staff GROUP BY username)
SELECT v.username, v.visit_date, v.check_in, v.check_out, r.staff_type FROM v JOIN roster r USING (username)"""

ATTENDANCE_BOARD_SQL = f"""
WITH v AS ({S.member_visits()})
SELECT v.member_id, m.name AS member_name, strftime(v.check_in, '%H:%M:%S') AS check_in_time,
       coalesce(strftime(v.check_out, '%H:%M:%S'), 'Not checked out') AS check_out_time,
       CASE WHEN v.check_out IS NOT NULL THEN 'Completed' ELSE 'In Progress' END AS status
FROM v LEFT JOIN members m USING (member_id) WHERE v.visit_date = DATE '2025-06-15'"""

ATTENDANCE_TREND_SQL = f"""
WITH v AS ({S.member_visits()}),
days AS (SELECT CAST(DATE '2025-12-25' + INTERVAL (i) DAY AS DATE) AS visit_date FROM range(7) t(i))
SELECT d.visit_date, (SELECT count(*) FROM v WHERE v.visit_date = d.visit_date) AS visits FROM days d"""

ATTENDANCE_COMPARISON_SQL = f"""
WITH mv AS ({S.member_visits()}),
sv AS ({S.member_visits('staff_attendance_events', 'staff', 'username')}),
days AS (SELECT CAST(DATE '2025-11-01' + INTERVAL (i) DAY AS DATE) AS visit_date FROM range(30) t(i))
SELECT d.visit_date, (SELECT count(*) FROM mv WHERE mv.visit_date = d.visit_date) AS member_visits,
       (SELECT count(*) FROM sv WHERE sv.visit_date = d.visit_date) AS staff_visits FROM days d"""

UNCOVERED_VISITS_SQL = f"""
WITH v AS ({S.member_visits()}),
terms AS ({S.PACKAGE_TERMS}),
p AS (SELECT member_id, package, {S.day_first('date')} AS d FROM payments),
cover AS (SELECT p.member_id, p.d, CAST(p.d + to_months(t.duration) AS DATE) AS e
          FROM p JOIN terms t ON t.name = p.package WHERE p.d IS NOT NULL AND t.duration IS NOT NULL)
SELECT v.member_id, v.visit_date,
       (SELECT max(p.d) FROM p WHERE p.member_id = v.member_id AND p.d < v.visit_date) AS last_paid_date
FROM v
WHERE NOT EXISTS (SELECT 1 FROM cover c WHERE c.member_id = v.member_id AND c.d <= v.visit_date AND v.visit_date < c.e)"""

VISIT_STREAKS_SQL = f"""
WITH v AS ({S.member_visits()}),
i AS (SELECT member_id, visit_date,
             visit_date - CAST(row_number() OVER (PARTITION BY member_id ORDER BY visit_date) AS INTEGER) AS island
      FROM v)
SELECT member_id, min(visit_date) AS streak_start, max(visit_date) AS streak_end, CAST(count(*) AS INTEGER) AS days
FROM i GROUP BY member_id, island HAVING count(*) >= 3"""

PEAK_HOURS_SQL = f"""
WITH v AS ({S.member_visits()}),
c AS (SELECT isodow(check_in) AS weekday, hour(check_in) AS hour, count(*) AS n FROM v GROUP BY 1, 2),
days AS (SELECT isodow(CAST(DATE '2024-01-01' + INTERVAL (i) DAY AS DATE)) AS weekday, count(*) AS nd
         FROM range(731) t(i) GROUP BY 1),
grid AS (SELECT CAST(w AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour FROM range(1, 8) a(w), range(24) b(h))
SELECT g.weekday, g.hour, coalesce(c.n, 0) AS checkins, coalesce(c.n, 0) / d.nd AS avg_per_day
FROM grid g LEFT JOIN c ON c.weekday = g.weekday AND c.hour = g.hour JOIN days d ON d.weekday = g.weekday"""

STAFF_HOURS_SQL = f"""
WITH v AS ({S.member_visits('staff_attendance_events', 'staff', 'username')})
SELECT username, CAST(date_trunc('month', visit_date) AS DATE) AS month, count(*) AS visits,
       count(check_out) AS completed,
       coalesce(sum(epoch(check_out - check_in)) / 3600.0, 0.0) AS hours
FROM v GROUP BY 1, 2"""

LATE_CHECKIN_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT event_id, ts FROM attendance_events),
r AS (SELECT event_id, ts, max(ts) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM e),
l AS (SELECT *, prev - ts > INTERVAL 1 HOUR AS late FROM r)
SELECT CAST(ts AS DATE) AS event_date, count(*) AS events, count(*) FILTER (WHERE late) AS late_events,
       CAST(max(floor(epoch(prev - ts) / 60)) FILTER (WHERE late) AS BIGINT) AS max_lag_minutes
FROM l GROUP BY 1"""

MONTHLY_ACTIVE_MEMBERS_SQL = f"""
WITH v AS ({S.member_visits()})
SELECT CAST(date_trunc('month', visit_date) AS DATE) AS month, count(DISTINCT member_id) AS active_members,
       count(*) AS visits FROM v GROUP BY 1"""

STAFF_PAYROLL_SQL = f"""
WITH v AS ({S.member_visits('staff_attendance_events', 'staff', 'username')}),
w AS (SELECT username, CAST(date_trunc('month', visit_date) AS DATE) AS month, count(*) AS visits,
             CAST(coalesce(sum(date_diff('microsecond', check_in, check_out)), 0) AS HUGEINT) AS us FROM v GROUP BY 1, 2),
m AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM w)
SELECT s.username, m.month, coalesce(w.visits, 0) AS visits, coalesce(w.us, 0) / 3.6e9 AS hours, s.salary,
       CASE WHEN s.salary >= 0 THEN CAST(((CAST(s.salary * 100 AS HUGEINT) * coalesce(w.us, 0) * 2 + 576000000000)
            // 1152000000000) * 0.01 AS DECIMAL(18,2)) END AS pay, w.visits IS NULL AS no_visits
FROM staff s CROSS JOIN m LEFT JOIN w ON w.username = s.username AND w.month = m.month"""
