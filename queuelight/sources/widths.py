"""Select which exported columns become top-level table columns.

Export schemas drift, and a single malformed export can add thousands of columns. Each file's column count
is therefore checked before the schemas are merged. Columns beyond the limit go into one overflow map,
so no value is lost and no single file can make the table too wide for the others.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelight.functions.labels import is_in
from queuelight.operators.dedup import LINEAGE_COLUMNS

MAX_COLUMNS = 500


@dataclass(frozen=True)
class TableLayout:
    """How the exported columns are divided between top-level columns and the overflow map.

    Attributes:
        columns: The sorted names of the top-level columns.
        has_surplus: Whether any columns go into the overflow map.
        wide_files: The ``file_path``, ``width`` and ``surplus_columns`` count of each file with overflow columns.
    """

    columns: list[str]
    has_surplus: bool
    wide_files: DataFrame


def plan_columns(
    accepted: DataFrame,
    declared: Collection[str],
    overflow_column: str,
    max_columns: int = MAX_COLUMNS,
) -> TableLayout:
    """Select every ``declared`` column that is present, then the most frequent others, up to ``max_columns``.

    Files that exceed the limit on their own are excluded from the frequency counts. Empty names and lineage
    columns are ignored, and an exported column whose name collides with ``overflow_column`` goes into the map.
    """
    names = F.array_except("names", F.lit(["", *LINEAGE_COLUMNS]))
    # All parts of a file have the same header, so the first part is enough.
    headers = (
        accepted.filter(F.col("rows_before") == 0)
        .select("file_path", names.alias("names"))
        .distinct()
    )
    headers = headers.withColumn("width", F.size("names"))

    name = F.col("name")
    exploded = headers.select("width", F.explode("names").alias("name"))
    is_eligible = (F.col("width") <= max_columns) & (name != overflow_column)
    frequencies = exploded.groupBy(name).agg(F.count_if(is_eligible).alias("votes"))
    ranked = frequencies.orderBy(
        is_in(name, list(declared)).desc(), F.desc("votes"), name
    )
    candidates = ranked.take(max(max_columns, len(declared)) + 1)
    selected = {column for column, file_count in candidates[:max_columns] if file_count}
    columns = sorted(
        column for column, _ in candidates if column in selected or column in declared
    )

    overflow_count = F.size(F.array_except("names", F.lit(["", *columns]))).alias(
        "surplus_columns"
    )
    wide_files = headers.select("file_path", "width", overflow_count).filter(
        F.col("surplus_columns") > 0
    )
    return TableLayout(columns, len(columns) < len(candidates), wide_files)
