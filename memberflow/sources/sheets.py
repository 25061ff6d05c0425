"""Sheet exports: delimited text with a header row, as a spreadsheet writes it.

A sheet writes whole numbers as ``1001`` or ``1001.0`` and has no types, so all
cells are read as text and converted by the table's declared schema.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from memberflow.schemas import RAW
from memberflow.sources.sinks import path_is_missing, publish_together, read_published

SHEETS = ["members", "packages", "staff", "inventory", "custom_products", "payments"]
WHOLE_NUMBER = r"^\s*[+-]?[0-9]+(\.0*)?\s*$"


def whole_number(cell: Column) -> Column:
    """``1001`` and ``1001.0`` as BIGINT; anything else is NULL."""
    return F.when(cell.rlike(WHOLE_NUMBER), F.trim(F.split_part(cell, F.lit("."), F.lit(1))).try_cast("bigint"))


def _typed(cell: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.StringType):
        return cell
    return (whole_number(cell) if isinstance(kind, T.IntegralType) else F.trim(cell)).try_cast(kind)


def read_cells(spark: SparkSession, path: str, name: str) -> DataFrame:
    """All cells of an export as text, in the table's columns; columns that it lacks are NULL, others are left out.

    Quoted text may hold commas, quotes and line breaks.  Empty cells are NULL;
    cells of spaces are not.  Without an export, the table is empty.
    """
    fields = RAW[name].fieldNames()
    try:
        cells = spark.read.csv(path, header=True, multiLine=True, quote='"', escape='"',
                               ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    except AnalysisException as error:
        if not path_is_missing(error):
            raise
        return spark.createDataFrame([], T.StructType([T.StructField(f, T.StringType()) for f in fields]))
    return cells.select(*(F.nullif(cells[f"`{f}`"], F.lit("")).alias(f) if f in cells.columns else F.lit(None).cast("string").alias(f)
                          for f in fields))


def typed_rows(cells: DataFrame, name: str) -> DataFrame:
    """Cells converted by the table's schema; what does not fit its column's type is NULL."""
    return cells.select(*(_typed(F.col(f.name), f.dataType).cast(f.dataType).alias(f.name) for f in RAW[name].fields))


def unreadable_rows(cells: DataFrame, name: str) -> DataFrame:
    """Rows with a cell that does not fit its column's type, as text, and the names of those columns."""
    misfits = [F.when(F.col(f.name).isNotNull() & _typed(F.col(f.name), f.dataType).isNull(), F.lit(f.name))
               for f in RAW[name].fields if not isinstance(f.dataType, T.StringType)]
    return cells.withColumn("unreadable", F.array_compact(F.array(*misfits))).where(F.size("unreadable") > 0)


def import_sheet_exports(spark: SparkSession, exports: str, output_root: str) -> dict[str, DataFrame]:
    """Load the exports ``<exports>/<table>`` of a whole workbook into typed tables under ``output_root``.

    All tables appear together, as new versions.  Rows with unreadable cells are
    loaded without those cells and kept as text in ``<table>_unreadable``.
    Returns the loaded tables by name.
    """
    cells = {name: read_cells(spark, f"{exports.rstrip('/')}/{name}", name) for name in SHEETS}
    frames = {name: typed_rows(rows, name) for name, rows in cells.items()}
    publish_together(frames | {f"{name}_unreadable": unreadable_rows(rows, name) for name, rows in cells.items()}, output_root)
    return {name: read_published(spark, output_root, name) for name in SHEETS}
