"""Ingest the landing area: folders of exports in mixed formats, encodings and column orders.

Each file is a row of ``file_path`` (``folder/name.ext``), ``file_date`` and ``content``.
:func:`inspect_files` validates the files, and :func:`records` parses the accepted ones into rows.
An invalid file is reported and never blocks the others from loading.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelight.functions.labels import is_in, recode
from queuelight.functions.text import column_name
from queuelight.operators.dedup import LINEAGE_COLUMNS
from queuelight.operators.skew import get_max_group_rows
from queuelight.sources import delimited, schemas, workbooks
from queuelight.workspace import stage

ACCEPTED = "accepted"
IGNORED = "ignored"
UNREADABLE = "unreadable"
MISSING_COLUMNS = "missing_columns"
# Placeholders that export tools write for a missing value.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A")


@dataclass(frozen=True)
class ExportFolder:
    """Ingestion settings for one folder of the landing area.

    Attributes:
        name: The folder name. Subfolders are ignored.
        table: The input table definition. Every file must have its required columns.
        extensions: Lowercase file extensions to load. Non-workbook extensions are read as CSV.
        sheet: The workbook sheet to read, by name or 1-based index.
        date_cells: Read workbook date cells as timestamps, formatted to match that column in a CSV export,
            instead of as raw serial numbers.
        aliases: Maps a header to its column name where the two differ.
        stamps: Constant columns that distinguish this folder's records from others in the same table.
        exact_headers: Enables strict validation: only UTF-8 files containing these exact headers are loaded.
    """

    name: str
    table: schemas.Input
    extensions: tuple[str, ...] = ("csv", "xlsx")
    sheet: str | int = 1
    date_cells: bool = False
    aliases: Mapping[str, str] = field(default_factory=dict)
    stamps: Mapping[str, object] = field(default_factory=dict)
    exact_headers: tuple[str, ...] = ()

    def read_with(
        self,
        sheet: str | int | None = None,
        date_cells: bool = False,
        extensions: Sequence[str] | None = None,
    ) -> "ExportFolder":
        """Return a copy with a job's read options. ``sheet`` and ``extensions`` default to the current values."""
        if isinstance(sheet, int) and sheet < 1:
            raise ValueError("sheets are counted from 1")
        normalized = tuple(
            extension.lower().removeprefix(".")
            for extension in extensions or self.extensions
        )
        return replace(
            self,
            sheet=sheet or self.sheet,
            date_cells=date_cells,
            extensions=normalized,
        )

    @property
    def reading(self) -> workbooks.ReadOptions:
        return workbooks.ReadOptions(
            self.sheet, self.table.date_layouts if self.date_cells else None
        )


CONTACT_FOLDER = ExportFolder("contactos", schemas.CONTACTS)
AGENT_FOLDER = ExportFolder("auxiliares", schemas.AGENT_INTERVALS)
CASE_FOLDER = ExportFolder(
    "crm",
    schemas.CASES,
    extensions=("csv",),
    # The required headers, exactly as the CRM exports them.
    exact_headers=(
        "RADICADO",
        "PRODUCTO",
        "TIPO",
        "SUBTIPO",
        "ID_LLAMADA_DE_CONTACTO",
        "SE_RESOLVIÓ_EL_CONTACTO",
        "MOTIVO_NO_FCR",
        "NOMBRE_ALIADO",
        "FECHA_DE_INICIO",
        "FECHA_FIN",
    ),
)
PLATFORM_FOLDERS = (CONTACT_FOLDER, AGENT_FOLDER)


@dataclass(frozen=True)
class LandingArea:
    """The landing area's contents: whole ``files``, plus any large files split into ``parts``."""

    files: DataFrame
    parts: DataFrame | None = None

    def inspect(self, folders: Sequence[ExportFolder]) -> DataFrame:
        """Run :func:`inspect_files` on all files and parts, and finalize their status with :func:`settled`."""
        inspected = settled(inspect_files(self.files, folders))
        return (
            inspected
            if self.parts is None
            else inspected.unionByName(_inspect_parts(self.parts, folders))
        )


def file_extension() -> Column:
    return F.lower(F.regexp_extract("file_path", r"\.([^./]*)\z", 1))


def top_folder() -> Column:
    return F.substring_index("file_path", "/", 1)


def file_name() -> Column:
    return F.substring_index("file_path", "/", -1)


def is_under_folders(folders: Sequence[str]) -> Column:
    """Match files at any depth under one of the folders. The predicate can be pushed down to a Parquet scan."""
    predicate = F.lit(False)
    for folder in folders:
        predicate |= F.col("file_path").startswith(f"{folder}/")
    return predicate


def is_export(folders: Sequence[ExportFolder]) -> Column:
    """Match files that are directly in one of the folders and have one of that folder's extensions."""
    allowed = [
        f"{folder.name}/{extension}"
        for folder in folders
        for extension in folder.extensions
    ]
    return F.col("file_path").rlike(r"\A[^/]*/[^/]*\z") & is_in(
        F.concat_ws("/", top_folder(), file_extension()), allowed
    )


def inspect_files(files: DataFrame, folders: Sequence[ExportFolder]) -> DataFrame:
    """Validate the files under the folders, adding ``status``, ``header``, column ``names`` and ``lines``.

    A large file has one row per ``part``. Pass the result through :func:`settled` before using it.
    """
    folder = F.col("folder")
    is_strict = is_in(folder, [f.name for f in folders if f.exact_headers])
    is_export_file = is_export(folders)
    is_workbook = is_export_file & file_extension().isin(*workbooks.EXTENSIONS)
    files = files.filter(is_under_folders([f.name for f in folders])).withColumns(
        {"folder": top_folder(), "size_bytes": F.length("content").cast("bigint")}
    )

    # Ignored files go through the CSV branch with their content set to null.
    parsed = delimited.with_lines(
        files.filter(~is_workbook).withColumn(
            "content", F.when(is_export_file, F.col("content"))
        )
    )
    parsed = parsed.withColumn("rows_before", F.lit(0).cast("bigint"))
    if "part" not in files.columns:
        parsed = parsed.withColumn("part", F.lit(0))
        if any({*f.extensions} & {*workbooks.EXTENSIONS} for f in folders):
            parsed = parsed.unionByName(
                _workbooks_to_csv_lines(files.filter(is_workbook), folders)
            )

    required = recode(
        folder, {f.name: list(f.exact_headers or f.table.required) for f in folders}
    )
    missing = F.array_except(
        required, F.when(is_strict, F.col("header")).otherwise(F.col("names"))
    )
    is_readable = F.col("header").isNotNull() & (
        ~is_strict | F.col("encoding").startswith("utf-8")
    )
    status = (
        F.when(~is_export_file, IGNORED)
        .when(~is_readable, UNREADABLE)
        .when(F.col("missing_columns") != "", MISSING_COLUMNS)
        .otherwise(ACCEPTED)
    )
    return (
        parsed.withColumn(
            "header", delimited.fields(F.get("lines", 0), F.col("delimiter"))
        )
        .withColumn("names", _column_names(folders))
        .withColumn("missing_columns", F.array_join(F.sort_array(missing), ","))
        .withColumn("status", status)
        .withColumns(
            {
                "missing_columns": F.when(
                    F.col("status") == MISSING_COLUMNS, F.col("missing_columns")
                ),
                "data_rows": F.when(
                    F.col("status") == ACCEPTED, F.size("lines") - 1
                ).cast("bigint"),
                "lines": F.when(F.col("status") == ACCEPTED, F.col("lines")),
            }
        )
    )


def settled(inspected: DataFrame) -> DataFrame:
    """Stage the output of :func:`inspect_files`, marking all parts of a file unreadable if any part is."""
    inspected = stage(inspected)
    unreadable = inspected.filter((F.col("status") == UNREADABLE) & (F.col("part") > 0))
    if unreadable.isEmpty():
        return inspected
    flagged = inspected.join(
        unreadable.select("file_path", F.lit(True).alias("spoilt")).distinct(),
        "file_path",
        "left",
    )
    is_unflagged = F.col("spoilt").isNull()
    updates = {
        name: F.when(is_unflagged, F.col(name))
        for name in ("missing_columns", "data_rows", "lines")
    }
    updates["status"] = F.when(is_unflagged, F.col("status")).otherwise(UNREADABLE)
    return flagged.withColumns(updates).drop("spoilt")


def _inspect_parts(parts: DataFrame, folders: Sequence[ExportFolder]) -> DataFrame:
    """Validate CSV files that were split into numbered parts, and compute each part's row offset."""
    is_strict = is_under_folders(
        [folder.name for folder in folders if folder.exact_headers]
    )
    content = F.when(
        ~is_strict | F.col("encoding").startswith("utf-8"), F.col("content")
    )
    inspected = settled(
        inspect_files(parts.withColumn("content", content).drop("encoding"), folders)
    )
    row_offset = F.sum("data_rows").over(
        Window.partitionBy("file_path").orderBy("part")
    ) - F.col("data_rows")
    offsets = stage(
        inspected.select("file_path", "part", row_offset.alias("rows_before"))
    )
    return inspected.drop("rows_before").join(offsets, ["file_path", "part"])


def filter_accepted_files(inspected: DataFrame, folder: ExportFolder) -> DataFrame:
    return inspected.filter(
        (F.col("folder") == folder.name) & (F.col("status") == ACCEPTED)
    )


def summarize_file_status(inspected: DataFrame) -> DataFrame:
    """Return one row per file, with its ``status``, ``missing_columns`` and ``data_rows`` count."""
    by_file = inspected.groupBy(
        "file_path", "folder", "file_date", "status", "missing_columns"
    )
    return by_file.agg(
        F.sum("data_rows").alias("data_rows"), F.max("size_bytes").alias("size_bytes")
    )


def rejected_files(inspected: DataFrame) -> DataFrame:
    """Return the files that were not loaded, with the rejection reason."""
    rejected = inspected.filter(F.col("status") != ACCEPTED)
    return rejected.select(
        "file_path", "file_date", "status", "missing_columns"
    ).distinct()


def records(
    inspected: DataFrame,
    columns: Sequence[str],
    others: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse the accepted files into records with the string ``columns``, matched by name, plus lineage columns.

    Missing columns, missing trailing fields and null tokens become null. For duplicate column names,
    the leftmost is used. ``others`` names a map column that collects the non-null values of all extra
    columns, and ``keep`` lists file-level columns to copy onto each record.
    """
    # Resolve column positions once per file rather than once per record.
    positions = F.transform(
        F.lit(list(columns)),
        lambda name: F.array_position("names", name).cast("int") - 1,
    )
    files = inspected.withColumns({"source_file": file_name(), "positions": positions})
    if others:
        files = files.withColumn("further", _extra_columns(columns))
    fields = delimited.fields(F.col("line"), F.col("delimiter"))
    rows = _explode_lines(files).withColumn(
        "fields", F.transform(fields, null_if_token)
    )

    values = [
        F.expr(f"get(fields, positions[{n}])").alias(name)
        for n, name in enumerate(columns)
    ]
    if others:
        entries = F.map_from_entries(
            F.transform(
                "further", lambda c: F.struct(c["name"], F.get("fields", c["index"]))
            )
        )
        values.append(
            F.map_filter(entries, lambda _, value: value.isNotNull()).alias(others)
        )
    return rows.select(*values, *LINEAGE_COLUMNS, *keep)


def null_if_token(text: Column) -> Column:
    return F.when(~text.isin(*NULL_TOKENS), text)


def _workbooks_to_csv_lines(
    files: DataFrame, folders: Sequence[ExportFolder]
) -> DataFrame:
    """Convert each part of a sheet to CSV lines with a header, so both formats share the downstream logic."""
    parts = workbooks.read_workbooks(
        files, {folder.name: folder.reading for folder in folders}
    )
    row_offset = F.col("rows_before")
    rows = F.when(
        row_offset > 0, F.array_prepend("rows.cells", F.col("first_row"))
    ).otherwise(F.col("rows.cells"))
    return parts.select(
        *files.drop("content").columns,
        "part",
        F.greatest(row_offset - 1, F.lit(0)).alias("rows_before"),
        F.transform(rows, delimited.as_line).alias("lines"),
        F.lit("utf-8").alias("encoding"),
        F.lit(",").alias("delimiter"),
    )


def _column_names(folders: Sequence[ExportFolder]) -> Column:
    names = F.transform("header", lambda header: column_name(header))
    if aliases := {
        f"{f.name}/{alias}": name for f in folders for alias, name in f.aliases.items()
    }:
        return F.transform(
            names, lambda name: recode(F.concat_ws("/", "folder", name), aliases, name)
        )
    return names


def _extra_columns(known_columns: Sequence[str]) -> Column:
    """Return the ``name`` and ``index`` of each extra column. Deduplication only runs if the header repeats a name."""
    indexed = F.transform(
        "names", lambda name, index: F.struct(name.alias("name"), index.alias("index"))
    )
    extra = F.filter(indexed, lambda column: ~column["name"].isin("", *known_columns))
    deduplicated = F.filter(
        extra,
        lambda column: F.array_position("names", column["name"]) == column["index"] + 1,
    )
    nonempty_names = F.array_remove("names", "")
    return F.when(
        F.size(F.array_distinct(nonempty_names)) == F.size(nonempty_names), extra
    ).otherwise(deduplicated)


def _explode_lines(files: DataFrame) -> DataFrame:
    """Explode files to one ``line`` per record. Oversized files are repartitioned before parsing to avoid skew."""
    lines = files.select("*", F.posexplode("lines").alias("row_no", "line")).filter(
        F.col("row_no") > 0
    )
    lines = lines.withColumn("row_no", F.col("rows_before") + F.col("row_no")).drop(
        "lines"
    )
    is_oversized = F.col("data_rows") > get_max_group_rows(files.sparkSession)
    return lines.filter(~is_oversized).union(
        lines.filter(is_oversized).repartition("file_path", "row_no")
    )
