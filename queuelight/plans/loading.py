"""Jobs that inspect and load the files in the landing area.

Jobs that can skip files write the skipped files, with the reason, to ``quarantine_dir``. The loaders
read the first sheet of a workbook unless ``sheet`` gives another sheet's name or position. With ``date_cells``,
date cells are read as timestamps instead of raw serial numbers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelight.operators.dedup import LINEAGE_COLUMNS, deduplicate, keep_latest
from queuelight.sinks.quarantine import quarantine
from queuelight.sources import delimited, landing, schemas, workbooks
from queuelight.sources.inputs import read_input
from queuelight.tables.intervals import AGENT_INTERVAL_KEY, explode_states
from queuelight.workspace import stage


def profile_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the encoding and delimiter of every CSV file in the landing area."""
    files_df = read_input(spark, data_dir, schemas.EXPORT_FILES).filter(
        landing.file_extension() == "csv"
    )
    return delimited.with_dialect(files_df).select(
        "file_path",
        F.length("content").cast("bigint").alias("size_bytes"),
        "encoding",
        delimited.delimiter_name(F.col("delimiter")).alias("delimiter"),
        "header_fields",
    )


def workbook_cells(
    spark: SparkSession,
    data_dir: str,
    sheet: str | int | None = None,
    quarantine_dir: str | None = None,
    date_cells: bool = False,
) -> DataFrame:
    """Read every workbook in the landing area into a table of cells, from all sheets or only ``sheet``."""
    files_df = read_input(spark, data_dir, schemas.EXPORT_FILES).filter(
        landing.file_extension() == "xlsx"
    )
    parts_df = stage(
        workbooks.read_workbooks(
            files_df, workbooks.ReadOptions(sheet, {} if date_cells else None)
        )
    )
    quarantine(
        workbooks.filter_corrupt_workbooks(parts_df).select("file_path", "file_date"),
        "unreadable_workbooks",
        quarantine_dir,
    )
    return workbooks.cells(parts_df)


def export_schema_gate(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Validate the schema of each contact and agent export, and report its status and any missing columns."""
    inspected_df = _inspect_headers(spark, data_dir)
    quarantine(landing.rejected_files(inspected_df), "rejected_files", quarantine_dir)
    return landing.summarize_file_status(inspected_df).select(
        "file_path", "folder", "status", "missing_columns", "data_rows"
    )


def export_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per folder: each column's first and last seen dates, file count and spelling count."""
    is_readable = F.col("status").isin(landing.ACCEPTED, landing.MISSING_COLUMNS)
    files_df = _inspect_headers(spark, data_dir).filter(
        is_readable & (F.col("part") == 0)
    )

    headers_df = files_df.select(
        "*", F.posexplode("names").alias("index", "column_name")
    ).filter(F.col("column_name") != "")
    is_leftmost = F.array_position("names", F.col("column_name")) == F.col("index") + 1
    column_stats_df = headers_df.groupBy("folder", "column_name").agg(
        F.count_if(is_leftmost).alias("files"),
        F.count_distinct(F.get("header", "index")).alias("spellings"),
        F.min("file_date").alias("first_seen"),
        F.max("file_date").alias("last_seen"),
    )
    file_share = (F.col("files") / F.col("count")).alias("share")
    return column_stats_df.join(files_df.groupBy("folder").count(), "folder").select(
        "folder",
        "column_name",
        "files",
        file_share,
        "spellings",
        "first_seen",
        "last_seen",
    )


def load_contact_folder(
    spark: SparkSession,
    data_dir: str,
    quarantine_dir: str | None = None,
    sheet: str | int | None = None,
    date_cells: bool = False,
) -> DataFrame:
    """Load contact exports of mixed formats, encodings and layouts, keeping the latest record for each contact."""
    folder = landing.CONTACT_FOLDER.read_with(sheet, date_cells)
    files_df = _admit(
        read_input(spark, data_dir, schemas.EXPORT_FILES), folder, quarantine_dir
    )
    records_df = landing.records(files_df, schemas.CONTACTS.exported)
    return keep_latest(records_df, ["id_de_contacto"]).filter(F.col("cola").isNotNull())


def load_case_folder(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Load case exports strictly (UTF-8 CSV only, exact headers) and deduplicate within each file."""
    files_df = _admit(
        read_input(spark, data_dir, schemas.EXPORT_FILES),
        landing.CASE_FOLDER,
        quarantine_dir,
    )
    return deduplicate(landing.records(files_df, schemas.CASES.exported))


def load_agent_folder(
    spark: SparkSession,
    data_dir: str,
    quarantine_dir: str | None = None,
    sheet: str | int | None = None,
    date_cells: bool = False,
) -> DataFrame:
    """Load agent exports with an evolving schema, unpivoting every state column, known or new, into rows."""
    folder = landing.AGENT_FOLDER.read_with(sheet, date_cells)
    files_df = _admit(
        read_input(spark, data_dir, schemas.EXPORT_FILES), folder, quarantine_dir
    )
    intervals_df = keep_latest(
        landing.records(files_df, AGENT_INTERVAL_KEY, others=schemas.MEASURES),
        AGENT_INTERVAL_KEY,
    )
    return explode_states(intervals_df).select(
        *AGENT_INTERVAL_KEY, "state", "seconds", *LINEAGE_COLUMNS
    )


def _inspect_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspect the contact and agent exports for jobs that need only their headers and validation status."""
    inspected_df = landing.inspect_files(
        read_input(spark, data_dir, schemas.EXPORT_FILES), landing.PLATFORM_FOLDERS
    )
    return landing.settled(
        inspected_df.withColumn("lines", F.lit(None).cast("array<string>"))
    )


def _admit(
    files_df: DataFrame, folder: landing.ExportFolder, quarantine_dir: str | None
) -> DataFrame:
    """Parse a folder's files once, quarantine the rejected files and return the accepted ones."""
    inspected_df = landing.LandingArea(files_df).inspect([folder])
    quarantine(
        landing.rejected_files(inspected_df),
        f"rejected_{folder.name}_files",
        quarantine_dir,
    )
    return inspected_df.filter(F.col("status") == landing.ACCEPTED)
