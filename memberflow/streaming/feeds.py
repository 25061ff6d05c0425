"""Stream sources, folders of Parquet files read with declared schemas, and how jobs run on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from memberflow.schemas import RAW

# How often a stream that keeps running looks for new files.
EVERY = "1 minute"


def read_feed(spark: SparkSession, folder: str, table: str,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """A growing folder of ``table`` files as a stream (oldest files first)."""
    reader = spark.readStream.schema(RAW[table]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def with_event_time(df: DataFrame, lateness: str, col: str = "ts") -> DataFrame:
    """Adds ``event_time`` (the wall clock as a TIMESTAMP; the session time zone
    should be UTC) and declares the allowed lateness on it."""
    return df.withColumn("event_time", F.col(col).cast("timestamp")).withWatermark("event_time", lateness)


def start_batches(query_df: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` on every micro-batch."""
    def once(batch: DataFrame, batch_id: int):
        # Handlers use their batch more than once; stateful work behind it must not run again.
        batch = batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    writer = query_df.writeStream.foreachBatch(once).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=EVERY)
    return writer.start()
