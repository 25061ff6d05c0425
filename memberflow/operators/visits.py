"""Door feed -> visits.

Rules, per person and calendar day of the event time, taking events in
(ts, event_id) order and counting only the exact actions ``check_in`` and
``check_out``:

* the first check-in opens the day's visit; later ones are ``repeat_check_in``;
* a check-out before any check-in that day is ``no_check_in``;
* the first check-out after the check-in closes the visit; later ones are
  ``repeat_check_out``;
* an event for a person the roster does not know is ``unknown_member`` (or
  ``unknown_staff``).

A check-out after midnight belongs to the next day, so overnight visits stay
open.  Copies of one event (same event_id) are identical, so they cannot change
a first check-in or first check-out; they are only dropped from the reject
list.

Plan: events are dealt out by person and day, so a shared card holding a large
share of all events is spread over its days.  Each day is sorted once and read
in order, which takes less memory than grouping the events and joining them to
their groups.  The roster check runs afterwards, on one row per person and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from memberflow.operators.sizing import small

CHECK_IN, CHECK_OUT = "check_in", "check_out"


def _valid_events(events: DataFrame, key: str) -> DataFrame:
    return (events.where(F.col("action").isin(CHECK_IN, CHECK_OUT))
            .select("event_id", key, "ts", F.to_date("ts").alias("visit_date"), (F.col("action") == CHECK_IN).cast("int").alias("is_in")))


def visits(events: DataFrame, people: DataFrame, key: str,
           people_key: str | None = None) -> DataFrame:
    """One row per known person and day with an accepted check-in:
    ``key, visit_date, check_in, check_out`` (check_out NULL while open)."""
    people_key = people_key or key
    day = Window.partitionBy(key, "visit_date").orderBy("ts", "event_id")
    so_far = day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valid = _valid_events(events, key).where(F.col(key).isNotNull())
    # The first check-in and all check-outs after it, so that the next row closes the visit.
    opened = valid.withColumn("ins", F.sum("is_in").over(so_far)).where("ins > 0 and (is_in = 0 or ins = 1)")
    opened = opened.withColumn("first", F.row_number().over(day)).withColumn("check_out", F.lead("ts").over(day)).where("first = 1")
    roster = people.select(F.col(people_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return opened.join(roster, key, "left_semi").select(key, "visit_date", F.col("ts").alias("check_in"), "check_out")


def rejected_events(events: DataFrame, people: DataFrame, key: str,
                    people_key: str | None = None, unknown_reason: str = "unknown_member"
                    ) -> DataFrame:
    """Every counted event that does not open or close a visit, once per event_id,
    with its ``reject_reason``."""
    people_key = people_key or key
    is_in, k = F.col("is_in") == 1, F.struct("ts", "event_id")
    # The frame up to an event takes in its copies, so all copies of the event that opens or closes a visit are kept.
    so_far = Window.partitionBy(key, "visit_date").orderBy("ts", "event_id").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # Events without a time belong to no day, so none of them opens a visit.
    day = _valid_events(events, key).withColumn("opening", F.first(F.when(is_in & F.col("ts").isNotNull(), k), ignorenulls=True).over(so_far))
    day = day.withColumn("closing", F.first(F.when(~is_in & (k > F.col("opening")), k), ignorenulls=True).over(so_far))
    # Reasons and actions are numbers until the end: short rows, and copies are dropped by hashing instead of sorting.
    reasons = F.array(*map(F.lit, (unknown_reason, "repeat_check_in", "no_check_in", "repeat_check_out")))
    reason = (F.when(is_in & (k != F.col("opening")), 1).when(~is_in & F.col("opening").isNull(), 2)
              .when(~is_in & (k > F.col("closing")), 3))
    roster = people.select(F.col(people_key).alias(key)).where(F.col(key).isNotNull()).distinct().withColumn("known", F.lit(True))
    rejects = (day.select("event_id", key, "ts", "is_in", reason.alias("reason")).join(roster, key, "left")
               .select("event_id", key, "ts", "is_in", F.when(F.col("known"), F.col("reason")).otherwise(0).alias("reason"))
               .where(F.col("reason").isNotNull()))
    # Copies are rare: looking for them before the shuffle too would only fill the memory of the task with a busy card.
    rejects = rejects.repartition("event_id").dropDuplicates(["event_id"])
    return rejects.select("event_id", key, "ts", F.when(is_in, CHECK_IN).otherwise(CHECK_OUT).alias("action"),
                          reasons[F.col("reason")].alias("reject_reason"))


def member_visits(attendance_events: DataFrame, members: DataFrame) -> DataFrame:
    return visits(attendance_events, members, "member_id")


def staff_visits(staff_attendance_events: DataFrame, staff: DataFrame) -> DataFrame:
    """Staff visits keyed by exact username, with the person's staff type."""
    roster = small(staff.select("username", "staff_type")
                   .where(F.col("username").isNotNull()).dropDuplicates(["username"]))
    out = visits(staff_attendance_events, roster, "username")
    return out.join(roster, "username", "left")


def hourly_occupancy(visits: DataFrame) -> DataFrame:
    """People inside at each full hour of every day with a visit: a visit counts
    for hour ``t`` when ``check_in <= t`` and it has not checked out by ``t``;
    an open visit counts until midnight.  24 rows per day, zeros included."""
    midnight = F.col("visit_date").cast("timestamp_ntz")
    stays = visits.select("visit_date", (F.col("check_in") - midnight).alias("came"), (F.col("check_out") - midnight).alias("left"))
    hours = [F.lit(dt.timedelta(hours=h)) for h in range(24)]
    inside = [F.count_if((F.col("came") <= h) & (F.col("left").isNull() | (F.col("left") > h))) for h in hours]
    # The visits are read once: a day's 24 counts are one row until the end, so hours without anyone need no list to join.
    days = stays.groupBy("visit_date").agg(F.array(*inside).alias("inside")).select("visit_date", F.posexplode("inside").alias("h", "occupancy"))
    return days.select((midnight + F.make_dt_interval(hours=F.col("h"))).alias("hour_start"), "occupancy")
