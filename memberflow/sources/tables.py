"""Typed reads of the stored tables.

Every table is read with its declared schema, so a missing or extra column in a
file never changes a job's types.  A table that does not exist reads as an
empty DataFrame with the declared schema, as a new back office would start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException

from memberflow.schemas import RAW
from memberflow.sources.sheets import read_cells, typed_rows


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one stored table from ``root`` with its declared schema.

    ``fmt='csv'`` reads a sheet export (see ``memberflow.sources.sheets``).
    """
    schema = RAW[name]
    if fmt == "csv":
        return typed_rows(read_cells(spark, f"{root.rstrip('/')}/{name}", name), name)
    if fmt != "parquet":
        raise ValueError(f"unknown format {fmt}")
    try:
        return spark.read.schema(schema).parquet(table_path(root, name))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def load_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {name: load_table(spark, root, name) for name in names}
