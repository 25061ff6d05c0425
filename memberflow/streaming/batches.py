"""Exactly-once outputs for ``foreachBatch`` jobs without deleting anything.

Each micro-batch writes its tables under ``<name>/batch=<id>/version=<v>`` and
then appends ``(batch_id, version)`` to an append-only commit log.  A batch
already in the log is skipped when Spark replays it after a restart; a batch
that failed before its commit is written again under a new version, and
readers only ever see committed versions.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from memberflow.sources.sinks import new_version, path_is_missing

LOG_SCHEMA = "batch_id long, version string"


class BatchLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame:
        """One row per committed batch."""
        path = f"{self.root}/_commits"
        try:
            rows = self.spark.read.schema(LOG_SCHEMA).parquet(path)
        except AnalysisException as error:
            if not path_is_missing(error):
                raise
            rows = self.spark.createDataFrame([], LOG_SCHEMA)
        return rows.groupBy("batch_id").agg(F.min("version").alias("version"))

    def is_committed(self, batch_id: int) -> bool:
        return bool(self._commits().where(F.col("batch_id") == batch_id).take(1))

    def path(self, name: str, batch_id: int, version: str) -> str:
        return f"{self.root}/{name}/batch={batch_id}/version={version}"

    def write_batch(self, batch_id: int, frames: dict[str, DataFrame]) -> bool:
        """Write and commit one batch's tables; False when it was committed before."""
        if self.is_committed(batch_id):
            return False
        version = new_version()
        for name, df in frames.items():
            df.write.mode("errorifexists").parquet(self.path(name, batch_id, version))
        (self.spark.createDataFrame([(batch_id, version)], LOG_SCHEMA)
         .coalesce(1).write.mode("append").parquet(f"{self.root}/_commits"))
        return True

    def read(self, name: str) -> DataFrame | None:
        """All committed batches of table ``name`` with a ``batch_id`` column; None before the first.

        The table is read once, however many batches there are, and joined to the commit log.
        """
        commits = self._commits().select(F.col("batch_id").alias("_batch"), F.col("version").alias("_version"))
        if not commits.take(1):
            return None
        rows = self.spark.read.parquet(f"{self.root}/{name}")
        done = rows.join(commits, (F.col("batch") == F.col("_batch")) & (F.col("version") == F.col("_version")), "left_semi")
        return done.withColumn("batch_id", F.col("batch").cast("long")).drop("batch", "version")

    def latest(self, name: str) -> DataFrame | None:
        """Table ``name`` of the greatest committed batch."""
        last = self._commits().orderBy(F.desc("batch_id")).take(1)
        return self.spark.read.parquet(self.path(name, *last[0])) if last else None


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """For update-mode outputs: each key's row from its greatest batch."""
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols]))
