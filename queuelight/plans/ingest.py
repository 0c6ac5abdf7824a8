"""Ingest the CSV files and workbooks of a landing area into the input tables that all other jobs read.

Records are stored as exported, including duplicates. Deduplication is left to the business rules.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from queuelight.functions.labels import recode
from queuelight.functions.numbers import number, whole_number
from queuelight.functions.text import as_column
from queuelight.functions.times import date_in_name
from queuelight.operators.dedup import LINEAGE_COLUMNS, SOURCE_ORDER
from queuelight.operators.windows import with_global_row_number
from queuelight.session import side_by_side
from queuelight.settings import DEFAULTS, Settings
from queuelight.sinks.quarantine import quarantine
from queuelight.sinks.stored import replace_table
from queuelight.sources import landing, schemas, workbooks
from queuelight.sources.folders import (
    LARGE_FILE_BYTES,
    LINES_PER_PART,
    read_landing_area,
)
from queuelight.sources.inputs import read_input
from queuelight.sources.landing import ExportFolder, LandingArea
from queuelight.sources.widths import TableLayout, plan_columns
from queuelight.workspace import new_staging_path, stage

# The latest staff sheet defines the current roster, so require every column to reject unrelated files.
STAFF_FOLDER = ExportFolder(
    "personal",
    replace(
        schemas.ROSTER, layout=" ".join(f"{name}*" for name in schemas.ROSTER.exported)
    ),
    aliases={"grupo/wave": "grupo_wave"},
)
SALES_FOLDERS = (
    ExportFolder("bonos", schemas.FEEDS["vouchers"], stamps={"feed": "vouchers"}),
    ExportFolder("seguros", schemas.FEEDS["insurance"], stamps={"feed": "insurance"}),
    ExportFolder(
        "tienda",
        schemas.FEEDS["ecommerce"],
        aliases={"order": "order_code", "sequence": "order_sequence"},
        stamps={"feed": "ecommerce"},
    ),
    ExportFolder("viajes", schemas.FEEDS["travel"], stamps={"feed": "travel"}),
)
FOLDERS = (
    landing.CONTACT_FOLDER,
    landing.CASE_FOLDER,
    ExportFolder("comentarios", schemas.COMMENTS),
    landing.AGENT_FOLDER,
    ExportFolder("colas", schemas.QUEUE_INTERVALS),
    *(
        ExportFolder(
            f"encuesta{version}", schemas.SURVEYS, stamps={"questionnaire": version}
        )
        for version in (2, 3, 4)
    ),
    *SALES_FOLDERS,
    STAFF_FOLDER,
    ExportFolder(
        "skills",
        schemas.SKILLS,
        aliases={
            "idskill": "id_skill",
            "channel_availability_-_canal_habilitado": "canal_habilitado",
            "skill_/_colas_que_contiene": "colas_que_contiene",
        },
    ),
    ExportFolder(
        "festivos",
        replace(schemas.LOOKUP_LISTS, layout="fecha*"),
        stamps={"list_name": "holidays"},
    ),
    ExportFolder(
        "estados",
        replace(schemas.LOOKUP_LISTS, layout="atributo* aplica_ocupacion* auxiliares*"),
        stamps={"list_name": "state_classes"},
    ),
)
# Taxonomy workbooks have no header in their first row, so they are stored as raw rows of cells.
TAXONOMY_FOLDERS = tuple(
    ExportFolder(
        name, schemas.TAXONOMY_SHEETS, workbooks.EXTENSIONS, stamps={"folder": kind}
    )
    for name, kind in (("arbol", "current"), ("arbol_historico", "history"))
)

TABLES = {folder.table.name: folder.table for folder in FOLDERS} | {
    table.name: table
    for table in (schemas.SALES, schemas.LOOKUP_LISTS, schemas.TAXONOMY_SHEETS)
}
REPORT_TABLES = ("rejected_files", "ignored_columns", "wide_files")


@dataclass(frozen=True)
class IngestBatch:
    """The parsed contents of a batch of landed files, before anything is written.

    Attributes:
        accepted: The inspected files that passed validation.
        tree_rows: The sheet rows of the taxonomy workbooks.
        layouts: The column layout of each table that accepts undeclared measures.
        reports: The rows of each table in ``REPORT_TABLES``.
    """

    accepted: DataFrame
    tree_rows: DataFrame
    layouts: Mapping[str, TableLayout]
    reports: Mapping[str, DataFrame]

    def rows_of(self, table: schemas.Input) -> DataFrame:
        if table is schemas.TAXONOMY_SHEETS:
            return self.tree_rows
        return build_table_rows(table, self.accepted, self.layouts.get(table.name))


def ingest_export_files(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    sheets: Mapping[str, str | int] | None = None,
    date_cells: bool = True,
) -> DataFrame:
    """Ingest the archived landing files into input tables and return each table's row count."""
    area = LandingArea(read_input(spark, data_dir, schemas.EXPORT_FILES))
    return ingest(
        area,
        tables_dir or new_staging_path(spark, "inputs"),
        all_folders(sheets, date_cells),
    )


def ingest_folder(
    spark: SparkSession,
    landing_dir: str,
    tables_dir: str,
    sheets: Mapping[str, str | int] | None = None,
    settings: Settings = DEFAULTS,
    *,
    date_cells: bool = True,
    extensions: Mapping[str, Sequence[str]] | None = None,
    large_file_bytes: int = LARGE_FILE_BYTES,
    lines_per_part: int = LINES_PER_PART,
) -> DataFrame:
    """Ingest the files under ``landing_dir`` into input tables and return each table's row count.

    CSV files larger than ``large_file_bytes`` are read in chunks, which does not affect the result.
    """
    folders = all_folders(sheets, date_cells, extensions)
    area = read_landing_area(
        spark, landing_dir, folders, settings.zone, large_file_bytes, lines_per_part
    )
    return ingest(area, tables_dir, folders)


def all_folders(
    sheets: Mapping[str, str | int] | None = None,
    date_cells: bool = True,
    extensions: Mapping[str, Sequence[str]] | None = None,
) -> list[ExportFolder]:
    """Return all landing folders, applying the per-folder overrides in ``sheets`` and ``extensions``."""
    sheets, extensions, folders = (
        sheets or {},
        extensions or {},
        (*FOLDERS, *TAXONOMY_FOLDERS),
    )
    if unknown := {*sheets, *extensions} - {folder.name for folder in folders}:
        raise ValueError(f"the landing area has no folder {', '.join(sorted(unknown))}")
    return [
        folder.read_with(
            sheets.get(folder.name), date_cells, extensions.get(folder.name)
        )
        for folder in folders
    ]


def ingest(
    area: LandingArea, tables_dir: str, folders: Sequence[ExportFolder]
) -> DataFrame:
    """Overwrite every input table in ``tables_dir`` from :func:`all_folders`. Tables with no valid file are empty.

    Skipped files are listed in ``rejected_files.parquet``, columns that are not in any table's schema in
    ``ignored_columns.parquet``, and files whose measures exceed a table's column limit in ``wide_files.parquet``.
    """
    batch = inspect_landing_area(area, folders)
    for name, report_df in batch.reports.items():
        quarantine(report_df, name, tables_dir)

    def write_table(table: schemas.Input) -> DataFrame:
        written_df = replace_table(batch.rows_of(table), tables_dir, table.name)
        return written_df.agg(
            F.lit(table.name).alias("table_name"), F.count("*").alias("row_count")
        )

    with side_by_side(
        area.files.sparkSession,
        [partial(write_table, table) for table in TABLES.values()],
    ) as futures:
        return reduce(DataFrame.union, (future.result() for future in futures))


def inspect_landing_area(
    area: LandingArea, folders: Sequence[ExportFolder]
) -> IngestBatch:
    """Read and validate a landing area's files against the folder definitions from :func:`all_folders`."""
    files_df = area.files
    taxonomy_folders = [
        folder for folder in folders if folder.table is schemas.TAXONOMY_SHEETS
    ]
    inspected_df = area.inspect(
        [folder for folder in folders if folder not in taxonomy_folders]
    )
    taxonomy_df, unreadable_df = _read_taxonomy_sheets(files_df, taxonomy_folders)

    is_ignored = ~landing.is_under_folders(
        [folder.name for folder in FOLDERS]
    ) & ~landing.is_export(taxonomy_folders)
    rejected_df = landing.rejected_files(inspected_df)
    for status, skipped_df in (
        (landing.IGNORED, files_df.filter(is_ignored)),
        (landing.UNREADABLE, unreadable_df),
    ):
        rejected_df = rejected_df.union(
            skipped_df.select("file_path", "file_date", F.lit(status), F.lit(None))
        )
    accepted_df = inspected_df.filter(F.col("status") == landing.ACCEPTED)

    layouts = {
        folder.table.name: plan_columns(
            landing.filter_accepted_files(inspected_df, folder),
            folder.table.exported,
            schemas.MEASURES,
        )
        for folder in folders
        if folder.table.holds_measures
    }
    wide_files_df = reduce(
        DataFrame.union, (layout.wide_files for layout in layouts.values())
    )
    reports = dict(
        zip(
            REPORT_TABLES,
            (rejected_df, _count_ignored_columns(accepted_df), wide_files_df),
            strict=True,
        )
    )
    return IngestBatch(accepted_df, taxonomy_df, layouts, reports)


def is_numbered_across_files(table: schemas.Input) -> bool:
    """Return whether ``row_no`` is global across the table's files, as it is for manually maintained lists."""
    return "row_no" in table.stamped and "source_file" not in table.stamped


def _count_ignored_columns(accepted_df: DataFrame) -> DataFrame:
    """Count, per folder, the files containing each exported column that is not in the table's schema."""
    declared_columns = {
        folder.name: ["", *folder.table.exported]
        for folder in FOLDERS
        if not folder.table.holds_measures
    }
    ignored_column = F.explode(
        F.array_except("names", recode(F.col("folder"), declared_columns))
    ).alias("column_name")
    by_column = accepted_df.select("folder", "file_path", ignored_column).groupBy(
        "folder", "column_name"
    )
    return by_column.agg(F.count_distinct("file_path").alias("files"))


def build_table_rows(
    table: schemas.Input,
    accepted_df: DataFrame,
    measure_layout: TableLayout | None = None,
) -> DataFrame:
    """Return an input table's records from the accepted files, with its declared types and metadata columns.

    If ``measure_layout`` is given, undeclared measures are added as columns or in a single map column.
    """
    folders = {
        folder.name: folder for folder in FOLDERS if folder.table.name == table.name
    }
    columns = list(
        dict.fromkeys(
            [*table.exported, *(measure_layout.columns if measure_layout else ())]
        )
    )
    overflow_columns = (
        [schemas.MEASURES] if measure_layout and measure_layout.has_surplus else []
    )

    records_df = landing.records(
        accepted_df.filter(F.col("folder").isin(*folders)),
        columns,
        *overflow_columns,
        keep=["folder"],
    )
    if is_numbered_across_files(table):
        records_df = with_global_row_number(
            records_df, SOURCE_ORDER, "position"
        ).withColumn("row_no", F.col("position"))

    metadata_columns = {
        name: recode(
            F.col("folder"),
            {folder.name: folder.stamps[name] for folder in folders.values()},
        )
        for name in next(iter(folders.values())).stamps
    }
    metadata_columns["sheet_date"] = F.coalesce(
        date_in_name("source_file", "[-_]"), F.to_date("file_date")
    )
    return records_df.select(
        *(_cast_column(table, name).alias(name) for name in columns),
        *(
            F.map_filter(name, lambda key, _: ~key.isin(*LINEAGE_COLUMNS)).alias(name)
            for name in overflow_columns
        ),
        *(
            metadata_columns.get(name, F.col(name)).alias(name)
            for name in table.stamped
        ),
    )


def _cast_column(table: schemas.Input, name: str) -> Column:
    column = as_column(name)
    data_type = table.types.get(name, table.default_type)
    if data_type == DoubleType():
        return number(column)
    return whole_number(column) if data_type == LongType() else column


def _read_taxonomy_sheets(
    files_df: DataFrame, folders: Sequence[ExportFolder]
) -> tuple[DataFrame, DataFrame]:
    """Return the sheet rows of the taxonomy workbooks, and the workbooks that are corrupt or missing their sheet."""
    workbooks_df = files_df.filter(
        landing.is_under_folders([folder.name for folder in folders])
        & landing.is_export(folders)
    )
    workbooks_df = workbooks_df.withColumn("folder", landing.top_folder())
    parts_df = stage(
        workbooks.read_workbooks(
            workbooks_df, {folder.name: folder.reading for folder in folders}
        )
    )
    folder_kind = recode(
        F.col("folder"), {folder.name: folder.stamps["folder"] for folder in folders}
    ).alias("folder")
    columns = (
        landing.file_name().alias("source_file"),
        "file_date",
        folder_kind,
        "row_no",
        "cells",
    )
    return workbooks.explode_sheet_rows(parts_df).select(*columns), parts_df.filter(
        F.col("sheet_no").isNull()
    )
