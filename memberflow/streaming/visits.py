"""Visits on the live door feeds.

Each micro-batch appends its events to the day they happened on.  When event
time (the newest event so far minus the lateness) has passed the end of a day,
that day is settled: the rules of ``memberflow.operators.visits`` run over its
stored events, and its visits and rejected events are written once.  Events of
a settled day that still arrive are dropped.

So a day's events wait in files, each written once, and not in a state row per
person that every batch would rewrite: a card shared by thousands costs no more
than thousands of cards.  The people are read when a day is settled, and whoever
has registered by then is known.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from memberflow.operators import visits as V
from memberflow.streaming.batches import BatchLog
from memberflow.streaming.feeds import read_feed, start_batches

# The people of a feed, or a function that reads them again when they are needed.
Roster = DataFrame | Callable[[], DataFrame]
# Before any door event.
FIRST_DAY = dt.date(1900, 1, 1)
CLOCK = "newest timestamp_ntz, settled_before date"


def people_now(roster: Roster) -> DataFrame:
    return roster() if callable(roster) else roster


def settle_days(spark: SparkSession, log: BatchLog, batch: DataFrame, key: str, lateness: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Events of the days that this batch settles, and the tables that must be written with its results."""
    last = log.latest("clock")
    newest, settled = last.first() if last is not None else (None, None)
    newest = max(filter(None, (newest, batch.agg(F.max("ts")).first()[0])), default=None)
    before = spark.range(1).select(F.to_date(F.lit(newest).cast("timestamp_ntz") - F.expr(f"INTERVAL {lateness}"))).first()[0]
    before = max(filter(None, (before, settled)), default=None)
    since = settled or FIRST_DAY
    events = batch.where(F.col("action").isin(V.CHECK_IN, V.CHECK_OUT)).select("event_id", key, "ts", "action", F.to_date("ts").alias("visit_date"))
    events = events.where(F.col("visit_date") >= F.lit(since))
    waiting = log.read("events")
    due = events if waiting is None else events.unionByName(waiting.drop("batch_id"))
    due = due.where((F.col("visit_date") >= F.lit(since)) & (F.col("visit_date") < F.lit(before or since)))
    return due.drop("visit_date"), {"events": events, "clock": spark.createDataFrame([(newest, before)], CLOCK)}


def start_visits(spark: SparkSession, feed_folder: str, table: str, roster: Roster, key: str,
                 output: str, checkpoint: str, lateness: str = "4 days",
                 unknown_reason: str = "unknown_member", extra: str | None = None,
                 available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the visits stream from a feed folder into ``output``.

    ``roster`` has column ``key`` (and ``extra``, copied onto each visit, e.g.
    the staff type).
    """
    log = BatchLog(spark, output)

    def handle(batch: DataFrame, batch_id: int):
        if log.is_committed(batch_id):
            return
        due, tables = settle_days(spark, log, batch, key, lateness)
        known = people_now(roster).where(F.col(key).isNotNull()).dropDuplicates([key])
        visits = V.visits(due, known, key).join(known.select(key, (F.col(extra) if extra else F.lit(None).cast("string")).alias("extra")), key)
        log.write_batch(batch_id, tables | {"visits": visits, "rejects": V.rejected_events(due, known, key, unknown_reason=unknown_reason)})

    return start_batches(read_feed(spark, feed_folder, table, max_files_per_trigger), handle, checkpoint, available_now)


def read_visits(spark: SparkSession, output: str, key: str, extra_as: str | None = None) -> DataFrame | None:
    """The visits written so far: ``key, visit_date, check_in, check_out`` (wall clock)."""
    rows = BatchLog(spark, output).read("visits")
    extras = [F.col("extra").alias(extra_as)] if extra_as else []
    return None if rows is None else rows.select(key, "visit_date", "check_in", "check_out", *extras)


def read_rejects(spark: SparkSession, output: str, key: str) -> DataFrame | None:
    rows = BatchLog(spark, output).read("rejects")
    return None if rows is None else rows.select("event_id", key, "ts", "action", "reject_reason")
