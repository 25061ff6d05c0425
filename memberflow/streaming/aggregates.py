"""Daily check-ins kept current as door events stream in.

Spark's own state remembers who has checked in on a day until event time has
passed it.  Each micro-batch adds the first check-ins of people known by then to
their days' counts, stored through the commit log; readers take each day's
latest count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from memberflow.streaming.batches import BatchLog, latest_per_key
from memberflow.streaming.feeds import read_feed, start_batches, with_event_time
from memberflow.streaming.visits import Roster, people_now


def first_checkins(events: DataFrame, lateness: str = "4 days") -> DataFrame:
    """Each person's first ``check_in`` of a day, from a stream of door events."""
    return (with_event_time(events, lateness).where((F.col("action") == "check_in") & F.col("member_id").isNotNull())
            .withColumn("w", F.window("event_time", "1 day"))
            # The day is part of the key, so a member is remembered until it closes.
            .dropDuplicates(["member_id", "w"])
            .select("member_id", F.to_date(F.col("w.start")).alias("visit_date")))


def read_counters(spark: SparkSession, output: str, name: str, keys: list[str]) -> DataFrame | None:
    df = BatchLog(spark, output).read(name)
    return None if df is None else latest_per_key(df, keys)


def start_daily_checkins(spark: SparkSession, feed_folder: str, members: Roster, output: str,
                         checkpoint: str, lateness: str = "4 days", available_now: bool = True) -> StreamingQuery:
    """Count the members who checked in on each day.  Who registers after checking in counts from the next day on."""
    log = BatchLog(spark, output)

    def handle(batch: DataFrame, batch_id: int):
        if log.is_committed(batch_id):
            return
        new = batch.join(people_now(members).select("member_id"), "member_id", "left_semi").groupBy("visit_date").agg(F.count(F.lit(1)).alias("checkins"))
        before = read_counters(spark, output, "daily_checkins", ["visit_date"])
        if before is not None:
            new = new.join(before.withColumnRenamed("checkins", "before"), "visit_date", "left").select(
                "visit_date", (F.col("checkins") + F.coalesce("before", F.lit(0))).alias("checkins"))
        log.write_batch(batch_id, {"daily_checkins": new})

    return start_batches(first_checkins(read_feed(spark, feed_folder, "attendance_events"), lateness), handle, checkpoint, available_now)
