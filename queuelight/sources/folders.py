"""Read a file system directory of exports as a landing area.

The manifest determines whether each file is read whole, read line by line (large CSV files) or skipped.
Skipped files still get a row, so every file in the directory is either loaded or reported.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from queuelight.functions.times import seconds, to_local
from queuelight.sources import landing, listing, workbooks
from queuelight.sources.large_files import split_into_parts

LARGE_FILE_BYTES = 64 << 20
LINES_PER_PART = 5000


def read_landing_area(
    spark: SparkSession,
    landing_dir: str,
    export_folders: Sequence[landing.ExportFolder],
    time_zone: str,
    large_file_bytes: int = LARGE_FILE_BYTES,
    lines_per_part: int = LINES_PER_PART,
    page_files: int = listing.PAGE_FILES,
    *,
    manifest: DataFrame | None = None,
    only: Column | bool = True,
) -> landing.LandingArea:
    """Return all files under ``landing_dir``, regardless of name, with their local modification time as ``file_date``.

    Only exports in ``export_folders`` are read; CSV files larger than ``large_file_bytes`` are split into parts.
    Workbooks that exceed Spark's binary file size limit are skipped, and so are reported as unreadable.
    To read a subset, pass its ``manifest`` and set ``only`` to a predicate on ``file_path`` that selects its exports.
    """
    if manifest is None:
        manifest = listing.list_files(spark, landing_dir, page_files)
    length = F.col("length")
    is_workbook = landing.file_extension().isin(*workbooks.EXTENSIONS)
    max_binary_bytes = int(spark.conf.get("spark.sql.sources.binaryFile.maxLength"))
    within_limit = length <= F.when(is_workbook, max_binary_bytes).otherwise(
        min(large_file_bytes, max_binary_bytes)
    )
    should_read = landing.is_export(export_folders) & (length > 0) & only
    read_whole = should_read & within_limit
    read_by_line = should_read & ~within_limit & ~is_workbook

    def get_metadata_columns(file_path: Column) -> list[Column]:
        file_date = _local_time(
            F.unix_millis("_metadata.file_modification_time"), time_zone
        )
        return [
            file_path.alias("file_path"),
            file_date,
            F.col("_metadata.file_size").alias("length"),
        ]

    def scan_binary(
        reader: DataFrameReader, paths: list[str], file_path: Column
    ) -> DataFrame:
        return (
            reader.format("binaryFile")
            .load(paths)
            .select(*get_metadata_columns(file_path), "content")
        )

    def scan_lines(
        reader: DataFrameReader, paths: list[str], file_path: Column
    ) -> DataFrame:
        split_offset = F.col("_metadata.file_block_start").alias("split")
        line = F.col("value").cast("binary").alias("line")
        return reader.text(paths, lineSep="\n").select(
            *get_metadata_columns(file_path), split_offset, line
        )

    skipped_df = manifest.filter(~read_whole)
    parts_df = None
    if not manifest.filter(read_by_line).isEmpty():
        lines_df = listing.scan_files(
            manifest, landing_dir, read_by_line, scan_lines, page_files
        )
        parts_df = split_into_parts(lines_df, lines_per_part)
        # A file that yields no parts contains only empty lines, so it is treated as an empty file.
        skipped_df = skipped_df.join(parts_df, "file_path", "left_anti")
    whole_files_df = listing.scan_files(
        manifest, landing_dir, read_whole, scan_binary, page_files
    ).drop("length")
    placeholders_df = skipped_df.select(
        "file_path",
        _local_time(F.col("modified"), time_zone),
        F.lit(b"").alias("content"),
    )
    return landing.LandingArea(whole_files_df.union(placeholders_df), parts_df)


def _local_time(epoch_millis: Column, time_zone: str) -> Column:
    """Convert epoch milliseconds to local time, truncated to seconds because file systems differ in precision."""
    utc_timestamp = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + seconds(
        1
    ) * F.floor(epoch_millis / 1000)
    return to_local(utc_timestamp, time_zone).alias("file_date")
