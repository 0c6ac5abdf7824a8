"""Streaming ingestion of export files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from queuelight.session import side_by_side
from queuelight.sinks.stored import AppendedTable
from queuelight.sources import landing
from queuelight.sources.schemas import EXPORT_FILES
from queuelight.streaming.running import replay_as_stream, process_available_batches
from queuelight.workspace import new_staging_path

_LINEAGE_SCHEMA = "source_file string, file_date timestamp_ntz, row_no bigint"
_REJECTED_SCHEMA = (
    "file_path string, file_date timestamp_ntz, status string, missing_columns string"
)
_TOTALS_SCHEMA = "folder string, status string, arrival_date date, files bigint, size_bytes bigint, records bigint"


def stream_export_intake(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Validate each new export, append its records or quarantine it, and track totals per folder, status and day."""
    state_dir = state_dir or new_staging_path(spark, "stream")
    return run_exports_stream(
        replay_as_stream(spark, data_dir, EXPORT_FILES, state_dir), state_dir
    )


def run_exports_stream(export_files: DataFrame, state_dir: str) -> DataFrame:
    """Ingest all available files from the stream and return the cumulative totals."""
    spark = export_files.sparkSession
    totals_table = AppendedTable(
        spark, f"{state_dir}/totals", StructType.fromDDL(_TOTALS_SCHEMA)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        inspected_files = landing.settled(batch)
        file_stats = landing.summarize_file_status(inspected_files).withColumns(
            {
                "arrival_date": F.to_date("file_date"),
                "files": F.lit(1),
                "records": F.coalesce("data_rows", F.lit(0)),
            }
        )
        rows_by_table = {
            totals_table: _sum_counts(file_stats),
            quarantine_table(spark, state_dir): landing.rejected_files(inspected_files),
        }
        for folder in landing.PLATFORM_FOLDERS:
            rows = landing.records(
                inspected_files.filter(F.col("folder") == folder.name),
                folder.table.exported,
                "others",
            )
            rows_by_table[records_table(spark, state_dir, folder)] = rows
        append_tasks = [
            partial(table.append, rows, batch_id)
            for table, rows in rows_by_table.items()
        ]
        with side_by_side(spark, append_tasks) as futures:
            for future in futures:
                future.result()

    process_available_batches(
        landing.inspect_files(export_files, landing.PLATFORM_FOLDERS),
        state_dir,
        process_batch,
    )
    return _sum_counts(totals_table.read())


def records_table(
    spark: SparkSession, state_dir: str, folder: landing.ExportFolder
) -> AppendedTable:
    """Return the table of records ingested from one folder, as strings. Undeclared columns are kept in ``others``."""
    columns_ddl = ", ".join(f"{name} string" for name in folder.table.exported)
    schema = StructType.fromDDL(
        f"{columns_ddl}, others map<string, string>, {_LINEAGE_SCHEMA}"
    )
    return AppendedTable(spark, f"{state_dir}/records/{folder.name}", schema)


def quarantine_table(spark: SparkSession, state_dir: str) -> AppendedTable:
    """Return the table of rejected files and their rejection reasons."""
    return AppendedTable(
        spark, f"{state_dir}/quarantine", StructType.fromDDL(_REJECTED_SCHEMA)
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("files", "size_bytes", "records"))
    return counts.groupBy("folder", "status", "arrival_date").agg(*sums)
