"""The reason taxonomy: a three-level hierarchy of case reasons, each with its targets and back office.

Each reason has two targets in days: ``ans`` (operational) and ``sla`` (promised to the customer).
The taxonomy is maintained manually in workbooks of a few hundred rows, so ids are assigned in a single task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelight.functions.numbers import zero_if_null, whole_number
from queuelight.functions.text import plain, tidy
from queuelight.functions.times import date_in_name
from queuelight.operators.dedup import (
    LINEAGE_COLUMNS,
    SOURCE_ORDER,
    keep_first,
    top_n_per_key,
)
from queuelight.operators.joins import join_null_safe
from queuelight.operators.sheets import (
    SheetLayout,
    find_incomplete_workbooks,
    promote_header,
)

LEVEL_COLUMNS = ("level_1", "level_2", "level_3")
BUSINESS_DAYS = "Habiles"
CALENDAR_DAYS = "Calendario"
NOT_APPLICABLE = "N/A"

# Workbook headers, keyed by output column name.
_COLUMN_HEADERS = {
    "level_1": "PRODUCTO",
    "level_2": "TIPO",
    "level_3": "SUBTIPO",
    "priority": "PRI",
    "fcr_text": "¿Debe quedar predefinido?",
    "ans_days": "Nuevo ANS",
    "ans_day_type": "Tipo de día",
    "sla_text": "ANS/SLA",
    "back_office": "BO A QUE PERTENECE",
}
_LAYOUTS = {
    "current": SheetLayout(anchor=2, header_line=2, columns=_COLUMN_HEADERS),
    "history": SheetLayout(
        anchor=1,
        header_line=1,
        margin=2,
        columns=_COLUMN_HEADERS | {"offer_applies": "Aplica para ambos canales "},
    ),
}
# Default values for empty cells.
_DEFAULTS = {
    "priority": NOT_APPLICABLE,
    "back_office": NOT_APPLICABLE,
    "ans_days": 0,
    "ans_day_type": CALENDAR_DAYS,
    "offer_applies": "No",
}


def build_current_taxonomy(sheets: DataFrame) -> DataFrame:
    """Build the current taxonomy, parsing the FCR marker and SLA target from their free-text columns."""
    fcr_text = F.upper("fcr_text")
    fcr_marker = F.when(fcr_text.contains("FCR SI"), "SI").when(
        fcr_text.contains("FCR NO"), "NO"
    )
    reasons = _parse_reasons(sheets, "current", tidy).withColumn(
        "fcr_marker", fcr_marker.otherwise(NOT_APPLICABLE)
    )
    reasons = keep_first(
        reasons,
        [
            name
            for name in reasons.columns
            if name not in (*LINEAGE_COLUMNS, "fcr_text")
        ],
    )

    sla_text = F.lower("sla_text")
    sla_days = F.regexp_extract(sla_text, r"(?U)([0-9]+)\s*dia", 1)
    return reasons.select(
        _generate_taxonomy_id(),
        *LEVEL_COLUMNS,
        "priority",
        "fcr_marker",
        "ans_days",
        "ans_day_type",
        "back_office",
        zero_if_null(sla_days.try_cast("bigint")).alias("sla_days"),
        F.when(sla_text.contains("habil"), BUSINESS_DAYS)
        .otherwise(CALENDAR_DAYS)
        .alias("sla_day_type"),
    )


def tree_versions(sheets: DataFrame) -> DataFrame:
    """Return all historical taxonomy versions in one table, with ``version_date`` parsed from the file name."""
    columns = list(_LAYOUTS["history"].columns)
    reasons = keep_first(
        _parse_reasons(sheets, "history", plain), ["folder", "source_file", *columns]
    )
    return reasons.select(
        _generate_taxonomy_id(),
        *columns,
        date_in_name("source_file").alias("version_date"),
        "source_file",
        "file_date",
    )


def find_skipped_workbooks(sheets: DataFrame, folder: str) -> DataFrame:
    """Return the workbooks in ``current`` or ``history`` that are skipped because a column is missing."""
    return find_incomplete_workbooks(
        sheets.filter(F.col("folder") == folder), _LAYOUTS[folder]
    )


def deduplicate_reasons(taxonomy: DataFrame) -> DataFrame:
    """Keep the first entry for each reason, for lookups that must not duplicate case rows."""
    return top_n_per_key(taxonomy, LEVEL_COLUMNS, ["taxonomy_id"])


def join_taxonomy(
    df: DataFrame, taxonomy: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``taxonomy_id`` and ``extra_columns`` with a null-safe join on the level columns, keeping every match."""
    return join_null_safe(
        df,
        taxonomy.select(*LEVEL_COLUMNS, "taxonomy_id", *extra_columns),
        LEVEL_COLUMNS,
    )


def with_month_version(cases: DataFrame, versions: DataFrame) -> DataFrame:
    """Join cases to the version dated the first day of their opening month. Versions do not carry forward."""
    dated_versions = versions.filter(F.col("version_date").isNotNull()).select(
        *LEVEL_COLUMNS,
        F.col("version_date").alias("start_month"),
        "taxonomy_id",
        "back_office",
        "offer_applies",
    )
    return join_null_safe(cases, dated_versions, [*LEVEL_COLUMNS, "start_month"])


def join_taxonomy_as_of(cases: DataFrame, versions: DataFrame) -> DataFrame:
    """Join cases to the latest version dated on or before their opening date, matching levels case-insensitively.

    The few version dates are collected into one array by a scalar subquery, which turns the range join
    into an equi-join and avoids shuffling the cases.
    """
    dated_versions = versions.filter(F.col("version_date").isNotNull())
    version_dates = dated_versions.agg(F.collect_set("version_date")).scalar()
    effective_date = F.array_max(
        F.filter("_dates", lambda day: day <= F.col("start_date"))
    )
    reason_key = F.struct(*(F.lower(level).alias(level) for level in LEVEL_COLUMNS))
    join_keys = ["version_date", "_reason"]

    entries = top_n_per_key(
        dated_versions.withColumn("_reason", reason_key),
        join_keys,
        [F.desc("taxonomy_id")],
    )
    entries = entries.select(
        *join_keys, "taxonomy_id", "ans_days", "back_office", "offer_applies"
    )
    cases = cases.withColumn("_dates", version_dates).withColumns(
        {"version_date": effective_date, "_reason": reason_key}
    )
    return cases.join(entries, join_keys, "left").drop("_dates", "_reason")


def _parse_reasons(
    sheets: DataFrame, folder: str, normalize: Callable[[str], Column]
) -> DataFrame:
    layout = _LAYOUTS[folder]
    raw_reasons = promote_header(sheets.filter(F.col("folder") == folder), layout)
    columns = {
        name: whole_number(name) if name == "ans_days" else normalize(name)
        for name in layout.columns
    }
    return raw_reasons.withColumns(columns).fillna(
        {name: value for name, value in _DEFAULTS.items() if name in columns}
    )


def _generate_taxonomy_id() -> Column:
    window = Window.partitionBy("folder").orderBy(*SOURCE_ORDER)
    return F.row_number().over(window).cast("bigint").alias("taxonomy_id")
