"""Detect which days of an input table have changed since a previous run, without a full scan.

A day's fingerprint is the sum of its row checksums, so it does not depend on how rows are split across
files. A ledger caches each file's partial sums, keyed by path, length and modification time. Only files
missing from the ledger are scanned. The ledger also serves as an index of which files contain
each day.
"""

from collections.abc import Collection, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelight import files
from queuelight.functions.text import as_column
from queuelight.functions.times import is_in_dates
from queuelight.sources import listing
from queuelight.sources.inputs import input_path, read_input
from queuelight.sources.schemas import Input
from queuelight.workspace import create_empty_df

_FILE_VERSION_KEY = ["root", "file_path", "length", "modified"]
_LEDGER_SCHEMA = (
    "root string, file_path string, length bigint, modified bigint, "
    "days array<struct<day: string, checksum: decimal(38, 0)>>"
)


def checksum(df: DataFrame) -> Column:
    """Return an aggregate expression for an order-independent checksum of all values in ``df``."""
    columns = [as_column(name) for name in df.columns]
    # xxhash64 skips nulls, so include null flags to detect a value that shifts to an adjacent column.
    return F.sum(
        F.xxhash64(*columns, *(column.isNull() for column in columns)).cast(
            "decimal(38, 0)"
        )
    )


def fingerprints(df: DataFrame, day: Column) -> dict[str, str]:
    """Compute fingerprints with a full scan, keyed and sorted by ISO date. Only one row per day is collected."""
    return _collect_daily_checksums(
        df.groupBy(day.cast("string").alias("day")).agg(checksum(df).alias("checksum"))
    )


class TrackedInput:
    """An input table whose daily :func:`fingerprints` are maintained incrementally in a ledger.

    A ledger must always be used with the same ``day`` expression. It is only a cache, so it can safely be lost or be
    ahead of the job that uses it. Changes that preserve a file's length and modification time are not detected.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table_spec: Input,
        day: Column,
        ledger_dir: str,
    ):
        table_path = input_path(data_dir, table_spec)
        self.table = read_input(spark, data_dir, table_spec)
        self.day = day
        self._file_path = listing.scanned_path(spark, table_path)

        def read_ledger() -> DataFrame:
            exists = files.exists(spark, ledger_dir)
            return (
                spark.read.schema(_LEDGER_SCHEMA).parquet(ledger_dir)
                if exists
                else create_empty_df(spark, _LEDGER_SCHEMA)
            )

        manifest = listing.list_files(spark, table_path).withColumn(
            "root", F.lit(files.qualify_path(spark, table_path))
        )
        for paths in listing.paginate_paths(
            manifest.join(read_ledger(), _FILE_VERSION_KEY, "left_anti")
        ):
            new_entries = manifest.filter(F.col("file_path").isin(paths)).join(
                self._days_in(paths), "file_path", "left"
            )
            new_entries.write.mode("append").parquet(ledger_dir)
        current_entries = read_ledger().join(manifest, _FILE_VERSION_KEY, "left_semi")
        self._shares = current_entries.select("file_path", F.inline("days")).distinct()
        self.fingerprints = _collect_daily_checksums(
            self._shares.groupBy("day").agg(F.sum("checksum").alias("checksum"))
        )

    def rows_of(self, days: Collection[date]) -> DataFrame:
        """Return the rows for ``days``, scanning only the files that contain them."""
        matching_files = (
            self._shares.filter(F.col("day").isin(list(map(str, days))))
            .select("file_path")
            .distinct()
        )
        scans = (
            self.table.filter(self._file_path.isin(paths))
            for paths in listing.paginate_paths(matching_files)
        )
        return reduce(DataFrame.union, scans, self.table.limit(0)).filter(
            is_in_dates(self.day, days)
        )

    def _days_in(self, paths: list[str]) -> DataFrame:
        by_file_and_day = self.table.filter(self._file_path.isin(paths)).groupBy(
            self._file_path, self.day.cast("string")
        )
        partial_checksums = by_file_and_day.agg(checksum(self.table)).toDF(
            "file_path", "day", "checksum"
        )
        return partial_checksums.groupBy("file_path").agg(
            F.collect_list(F.struct("day", "checksum")).alias("days")
        )


def changed_days(current: Mapping[str, str], previous: Mapping[str, str]) -> list[date]:
    """Return the days that are new or whose fingerprint has changed."""
    return [
        date.fromisoformat(day)
        for day, fingerprint in current.items()
        if previous.get(day) != fingerprint
    ]


def _collect_daily_checksums(checksums_df: DataFrame) -> dict[str, str]:
    return dict(
        sorted(
            checksums_df.filter(F.col("day").isNotNull())
            .select("day", F.col("checksum").cast("string"))
            .collect()
        )
    )
