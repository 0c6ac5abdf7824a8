"""Parse manually maintained spreadsheets, whose header is below banner rows, into tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuelight.operators.dedup import LINEAGE_COLUMNS


@dataclass(frozen=True)
class SheetLayout:
    """The location of a table within a sheet. The sheet's first row is always a title.

    Attributes:
        anchor: Zero-based index of the cell that is non-null in the header and in every data row.
        header_line: One-based position of the header among the rows with a non-null anchor.
        columns: Mapping from output column name to its exact header text.
        margin: The number of leading cells to skip in each row.
    """

    anchor: int
    header_line: int
    columns: Mapping[str, str]
    margin: int = 0


def promote_header(sheets: DataFrame, layout: SheetLayout) -> DataFrame:
    """Return the data rows, with lineage, of every workbook that has all the required columns.

    ``sheets`` has one row per sheet row, with ``folder``, lineage and ``cells``. If a header is
    duplicated, the leftmost column is used.
    """
    data_rows = _with_header(sheets, layout).filter(
        (F.col("line") > layout.header_line) & (F.size("missing") == 0)
    )
    value_columns = [
        F.get("cells", F.array_position("header", header).cast("int") - 1).alias(name)
        for name, header in layout.columns.items()
    ]
    return data_rows.select(*value_columns, "folder", *LINEAGE_COLUMNS)


def find_incomplete_workbooks(sheets: DataFrame, layout: SheetLayout) -> DataFrame:
    """Return the workbooks that :func:`promote_header` skips, with their missing headers."""
    incomplete_rows = _with_header(sheets, layout).filter(F.size("missing") > 0)
    return incomplete_rows.select(
        "source_file", F.array_join("missing", ",").alias("missing_columns")
    ).distinct()


def _with_header(sheets: DataFrame, layout: SheetLayout) -> DataFrame:
    # The file format limits a sheet to about a million rows, which bounds these window partitions.
    workbook_window = Window.partitionBy("folder", "source_file")
    has_anchor = (F.col("row_no") != 1) & F.get("cells", layout.anchor).isNotNull()
    numbered_rows = sheets.withColumns(
        {
            "line": F.when(
                has_anchor,
                F.count(F.when(has_anchor, 1)).over(workbook_window.orderBy("row_no")),
            ),
            "cells": F.slice("cells", layout.margin + 1, F.array_size("cells")),
        }
    )
    header = F.max(F.when(F.col("line") == layout.header_line, F.col("cells"))).over(
        workbook_window
    )
    required_headers = F.lit(list(layout.columns.values()))
    missing_headers = F.coalesce(
        F.array_except(required_headers, "header"), required_headers
    )
    return numbered_rows.withColumn("header", header).withColumn(
        "missing", missing_headers
    )
