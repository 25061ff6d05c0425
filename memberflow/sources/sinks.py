"""Versioned table writes.

A job never overwrites the folder it reads, and never deletes earlier output:
each run writes a new ``version=<id>`` folder under the table's folder and,
once all data is there, marks it finished.  Readers take the greatest finished
version.  A rerun therefore replaces what readers see, also with an empty
table, while a failed run leaves the previous version in place.  Tables that
must change together share one mark, so readers see all of the change or none.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Written last into a version's folder; holds the table's schema.
FINISHED = "_finished"
# Holds the shared marks of versions that were written together, with their tables' schemas.
TOGETHER = "_together"


def _folder(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path for it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def subfolders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """What follows ``prefix`` in the names of a folder's entries, greatest first; none if it does not exist."""
    files, folder = _folder(spark, path)
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    return sorted((n[len(prefix):] for n in names if n.startswith(prefix)), reverse=True)


def path_is_missing(error: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(error)


def new_version() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def _write_text(spark: SparkSession, path: str, text: str):
    """Create a small file whole: it is renamed once all is written."""
    files, target = _folder(spark, path)
    part = _folder(spark, f"{path}.part-{uuid.uuid4().hex[:8]}")[1]
    files.mkdirs(target.getParent())
    out = files.create(part)
    out.write(bytearray(text.encode()))
    out.close()
    if not files.rename(part, target):
        raise FileExistsError(path)


def _read_text(spark: SparkSession, path: str) -> str | None:
    files, target = _folder(spark, path)
    if not files.exists(target):
        return None
    stream = files.open(target)
    text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text


def _write(df: DataFrame, path: str, partition_by: list[str] | None, fmt: str = "parquet", **options):
    writer = df.write.mode("errorifexists")
    for key, value in options.items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)


def publish(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None,
            fmt: str = "parquet", version: str | None = None, **options) -> str:
    """Write ``df`` as a new version of table ``name`` under ``root``; returns its path."""
    path = f"{root.rstrip('/')}/{name}/version={version or new_version()}"
    _write(df, path, partition_by, fmt, **options)
    _write_text(df.sparkSession, f"{path}/{FINISHED}", df.schema.json())
    return path


def publish_together(frames: dict[str, DataFrame], root: str, partition_by: dict[str, list[str]] | None = None) -> str:
    """Write new versions of several tables that readers see all at once; returns the version.

    If a write fails, readers keep the previous versions of all tables.
    """
    version, root = new_version(), root.rstrip("/")
    for name, df in frames.items():
        _write(df, f"{root}/{name}/version={version}", (partition_by or {}).get(name))
    schemas = {name: df.schema.jsonValue() for name, df in frames.items()}
    _write_text(next(iter(frames.values())).sparkSession, f"{root}/{TOGETHER}/{version}", json.dumps(schemas))
    return version


def _finished_schema(spark: SparkSession, root: str, name: str, version: str) -> StructType | None:
    """The schema of a finished version, None for one that was never finished."""
    own = _read_text(spark, f"{root}/{name}/version={version}/{FINISHED}")
    if own is not None:
        return StructType.fromJson(json.loads(own))
    shared = json.loads(_read_text(spark, f"{root}/{TOGETHER}/{version}") or "{}")
    return StructType.fromJson(shared[name]) if name in shared else None


def _latest(spark: SparkSession, root: str, name: str) -> tuple[str, StructType]:
    root = root.rstrip("/")
    for version in subfolders(spark, f"{root}/{name}", "version="):
        schema = _finished_schema(spark, root, name, version)
        if schema is not None:
            return f"{root}/{name}/version={version}", schema
    raise FileNotFoundError(f"no published version of {name} under {root}")


def is_published(spark: SparkSession, root: str, name: str) -> bool:
    try:
        return bool(_latest(spark, root, name))
    except FileNotFoundError:
        return False


def read_published(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
                   schema=None) -> DataFrame:
    """The latest published version of table ``name``."""
    path, written = _latest(spark, root, name)
    reader = spark.read.format(fmt)
    if schema is None and fmt == "parquet":
        # The files alone would not tell the columns of an empty partitioned table.
        schema = written
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_all_versions(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All rows of a table whose versions each add to the earlier ones, with the version they came in."""
    root = root.rstrip("/")
    found = {v: schema for v in subfolders(spark, f"{root}/{name}", "version=") if (schema := _finished_schema(spark, root, name, v))}
    if not found:
        raise FileNotFoundError(f"no published version of {name} under {root}")
    return (spark.read.schema(next(iter(found.values())).add("version", "string")).option("basePath", f"{root}/{name}")
            .parquet(*(f"{root}/{name}/version={v}" for v in found)))


def append(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Append ``df`` to fact table ``name`` (new files only; nothing is rewritten)."""
    path = f"{root.rstrip('/')}/{name}"
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_appended(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """All rows appended to fact table ``name`` so far, or None before the first."""
    try:
        return spark.read.parquet(f"{root.rstrip('/')}/{name}")
    except AnalysisException as error:
        if path_is_missing(error):
            return None
        raise


def append_new(df: DataFrame, root: str, name: str, key: str) -> str:
    """Append the rows whose ``key`` the fact table does not hold yet, so that a rerun adds nothing twice."""
    done = read_appended(df.sparkSession, root, name)
    return append(df if done is None else df.join(done.select(key), key, "left_anti"), root, name)
