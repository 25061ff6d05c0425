"""Extracts, backups and JSON publication.

* Monthly extract: one delimited-text folder per table with a header row;
  dated tables are cut to the month, the others copied whole.  Dates print as
  ``dd-MM-yyyy``, timestamps as ``dd-MM-yyyy HH:mm:ss`` and nested values as
  JSON text.
* Backup snapshots: every table copied row for row under one snapshot id taken
  from the clock (``yyyyMMdd_HHmmss``), with day-first date text typed as
  dates; an absent table is written empty with its declared schema.
* JSON records: one object per row with NULL fields written out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F, types as T

from memberflow.functions.parsing import day_first_date
from memberflow.schemas import RAW
from memberflow.sources.sinks import publish, read_published, subfolders
from memberflow.sources.tables import load_table

# Day-first date text columns of the stored sheets.
DAY_FIRST_COLUMNS = {"payments": ["date"], "members": ["join_date"], "inventory": ["date_added"]}


def flatten_for_text(df: DataFrame) -> DataFrame:
    """Dates and timestamps as day-first text; arrays, structs and maps as JSON."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.DateType):
            c = F.date_format(c, "dd-MM-yyyy")
        elif isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, "dd-MM-yyyy HH:mm:ss")
        elif isinstance(field.dataType, (T.ArrayType, T.StructType, T.MapType)):
            c = F.to_json(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def write_text_extract(df: DataFrame, root: str, name: str) -> int:
    """Write one extract as a new version of a CSV folder with a header row; returns its rows, counted while they are written."""
    written = Observation()
    publish(flatten_for_text(df).observe(written, F.count(F.lit(1)).alias("rows")), root, name, fmt="csv", header=True)
    return written.get["rows"]


def snapshot_id(as_of) -> str:
    moment = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    return moment.strftime("%Y%m%d_%H%M%S")


def normalised(name: str, df: DataFrame) -> DataFrame:
    """Day-first date text typed as DATE (NULL where it does not parse); the
    original text is kept beside it as ``<column>_text``."""
    for col in DAY_FIRST_COLUMNS.get(name, []):
        df = df.withColumn(f"{col}_text", F.col(col)).withColumn(col, day_first_date(col))
    return df


def write_snapshot(df: DataFrame, backup_root: str, name: str, sid: str) -> str:
    """Write one table of a snapshot, with day-first date text typed as dates; returns its path."""
    return publish(normalised(name, df), f"{backup_root.rstrip('/')}/{name}", f"snapshot_id={sid}")


def snapshot_tables(spark: SparkSession, root: str, backup_root: str, as_of,
                    names: list[str] | None = None) -> DataFrame:
    """Back up every table under the clock's snapshot id.

    Each table goes to ``backup_root/<table>/snapshot_id=<id>/version=<v>``, so
    rerunning with the same id supersedes only that snapshot.  Returns
    ``table_name, snapshot_id, row_count`` counted from the written copies.
    """
    sid = snapshot_id(as_of)
    parts = []
    for name in names or list(RAW):
        path = write_snapshot(load_table(spark, root, name), backup_root, name, sid)
        parts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), F.lit(sid).alias("snapshot_id"), "row_count"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def latest_snapshot_id(spark: SparkSession, backup_root: str, name: str = "members") -> str:
    ids = subfolders(spark, f"{backup_root.rstrip('/')}/{name}", "snapshot_id=")
    if not ids:
        raise FileNotFoundError(f"no snapshot under {backup_root}")
    return ids[0]


def read_snapshot(spark: SparkSession, backup_root: str, name: str, sid: str) -> DataFrame:
    """One table of one snapshot (its latest version), with the day-first date
    columns turned back into their stored text so that jobs read it like the
    live table."""
    df = read_published(spark, f"{backup_root.rstrip('/')}/{name}", f"snapshot_id={sid}")
    for col in DAY_FIRST_COLUMNS.get(name, []):
        df = df.withColumn(col, F.col(f"{col}_text")).drop(f"{col}_text")
    return df.select(*RAW[name].fieldNames())


def write_json_records(df: DataFrame, root: str, name: str) -> str:
    """One JSON object per row, NULL fields written as ``null``."""
    return publish(df, root, name, fmt="json", ignoreNullFields=False)
