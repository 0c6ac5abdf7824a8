"""Publish tables as UTF-8 CSV to multiple destinations.

A published table is a directory of part files, each with a header. The commit marker ``_table.json`` is
written last and records the schema, row count and run ID. A directory without it is incomplete.

Each table is materialized once for all destinations, as a new Parquet backup under ``_backups`` in the
first destination. The backup is retained after the run, so if a later writer is killed, :func:`read_published`
can still read the last committed version, and the next run restores its CSV files.
"""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from queuelight import files
from queuelight.session import side_by_side
from queuelight.sources import footers
from queuelight.workspace import checkpoint, new_staging_path

log = logging.getLogger(__name__)

DESTINATION_NAMES = ("global", "local")

_MARKER_FILE = "_table.json"
# RFC 4180 quoting, preserving whitespace and line breaks inside values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class UnfinishedTableError(FileNotFoundError):
    """The table was never committed, or the last write was interrupted and the backup is missing."""


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether the CSV files in ``path`` form a complete, committed table."""
    return files.exists(spark, f"{path}/{_MARKER_FILE}")


def last_published_marker(spark: SparkSession, path: str) -> dict | None:
    """Return the latest commit marker for ``path``, or None if neither its CSV files nor its backup are available."""
    if is_published(spark, path):
        return files.read_json(spark, f"{path}/{_MARKER_FILE}")
    if commit_files := files.list_directory(spark, _commit_log_path(path)):
        marker = files.read_json(spark, f"{_commit_log_path(path)}/{commit_files[-1]}")
        return marker if _has_backup(spark, marker) else None
    return None


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the last committed version of a table with its original schema. Empty strings are read as null.

    Falls back to the backup while the CSV files are being overwritten, or if their writer was killed.
    """
    if (marker := last_published_marker(spark, path)) is None:
        raise UnfinishedTableError(f"{path} holds no finished table")
    if not is_published(spark, path):
        log.warning("%s is unfinished; reading the backup of its last good copy", path)
        return _read_backup(spark, marker).replace("", None)
    # If unset, charToEscapeQuoteEscaping defaults to NUL, and the reader drops NUL characters next to a quote.
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "mode": "FAILFAST",
        "charToEscapeQuoteEscaping": '"',
    }
    return (
        spark.read.schema(StructType.fromJson(marker["schema"]))
        .options(**options)
        .csv(path)
    )


@dataclass(frozen=True)
class StagedTable:
    """A table that has been materialized and backed up, but is not yet visible to readers."""

    name: str
    rows: DataFrame
    marker: dict


class Publisher:
    """Writes each table to every destination, overwriting the previous version.

    Args:
        destinations: Output directories. Defaults to two new directories in the shared staging directory.
        run_id: Run identifier. A restart with the same ID skips tables that the run has already published.
    """

    def __init__(
        self,
        spark: SparkSession,
        destinations: Sequence[str] | None = None,
        run_id: str | None = None,
    ):
        if not destinations:
            staging_dir = new_staging_path(spark, "published")
            destinations = [f"{staging_dir}/{name}" for name in DESTINATION_NAMES]
        self.spark = spark
        self.destinations = list(
            dict.fromkeys(str(destination).rstrip("/") for destination in destinations)
        )
        self.run_id = run_id

    def paths(self, name: str) -> list[str]:
        return [f"{destination}/{name}" for destination in self.destinations]

    def has_finished(self, name: str) -> bool:
        """Return whether this run has already published the table to every destination."""
        return self.run_id is not None and all(
            is_published(self.spark, path)
            and last_published_marker(self.spark, path)["run"] == self.run_id
            for path in self.paths(name)
        )

    def publish(self, name: str, df: DataFrame, ordered: bool = False) -> DataFrame:
        """Publish the table and return the written rows. If ``ordered``, the part files preserve row order."""
        staged = self.prepare(name, df, ordered)
        self.deliver(staged)
        return staged.rows

    def prepare(self, name: str, df: DataFrame, ordered: bool = False) -> StagedTable:
        """Stage the table by materializing it as a new backup.

        This ensures all destinations get the same rows, and a data or rule error leaves the previous version intact.
        """
        self.recover(name)
        # File scans do not guarantee order, so an ordered table is written from a checkpoint.
        df = checkpoint(df) if ordered else df
        backup_path = f"{self._backups(name)}/{uuid.uuid4().hex}"
        footers.with_statistics_columns(df).write.parquet(
            backup_path, compression="zstd"
        )
        marker = {
            "run": self.run_id,
            "schema": df.schema.jsonValue(),
            "backup": backup_path,
        }
        backup_df = _read_backup(self.spark, marker)
        return StagedTable(
            name, df if ordered else backup_df, marker | {"rows": backup_df.count()}
        )

    def deliver(self, *staged_tables: StagedTable) -> None:
        """Write the staged tables as CSV concurrently, then commit them in the order given.

        If a write fails, that target and all later ones are rolled back to their last committed versions.
        """
        targets = [
            (staged, path)
            for staged in staged_tables
            for path in self.paths(staged.name)
        ]
        try:
            with side_by_side(
                self.spark,
                [partial(self.write, staged.rows, path) for staged, path in targets],
            ) as futures:
                for (staged, path), future in zip(targets, futures, strict=True):
                    future.result()
                    self._mark_finished(path, staged.marker)
        except Exception:
            for staged in staged_tables:
                self.recover(staged.name)
            raise

    def recover(self, name: str) -> None:
        """Restore the last committed version of a table in every destination with an incomplete write."""
        for path in self.paths(name):
            if not is_published(self.spark, path) and (
                marker := last_published_marker(self.spark, path)
            ):
                ordered_df = _read_backup(self.spark, marker).orderBy(
                    "_metadata.file_name", "_metadata.row_index"
                )
                _write_csv(ordered_df, path)
                files.create_json(self.spark, f"{path}/{_MARKER_FILE}", marker)
                log.warning(
                    "restored %s: %d rows from %s",
                    path,
                    marker["rows"],
                    marker["backup"],
                )

    def superseded(self, name: str) -> list[str]:
        """List the table's backups that none of these destinations references, for a retention job between runs."""
        in_use = {
            marker.get("backup")
            for path in self.paths(name)
            if (marker := last_published_marker(self.spark, path))
        }
        backups = (
            f"{self._backups(name)}/{backup_id}"
            for backup_id in files.list_directory(self.spark, self._backups(name))
        )
        return [backup for backup in backups if backup not in in_use]

    def write(self, df: DataFrame, path: str) -> None:
        _write_csv(df, path)

    def read(self, name: str) -> DataFrame:
        """Read the published table from the first destination."""
        return read_published(self.spark, self.paths(name)[0])

    def read_backup(self, name: str) -> DataFrame | None:
        """Read the last committed version from its backup, preserving empty strings. Return None if there is no backup."""
        marker = last_published_marker(self.spark, self.paths(name)[0])
        return (
            _read_backup(self.spark, marker)
            if marker and _has_backup(self.spark, marker)
            else None
        )

    def read_for_summary(self, name: str) -> DataFrame:
        """Read the table for the aggregates in :mod:`~queuelight.sources.footers`, from its backup if available."""
        path = self.paths(name)[0]
        marker = last_published_marker(self.spark, path)
        # An empty table has no row counts in its footers, so their sum would be null.
        if marker and marker["rows"] and _has_backup(self.spark, marker):
            schema = footers.statistics_schema(StructType.fromJson(marker["schema"]))
            return self._footer_session.read.schema(schema).parquet(marker["backup"])
        return footers.with_statistics_columns(
            read_published(self._footer_session, path)
        )

    @cached_property
    def _footer_session(self) -> SparkSession:
        return footers.create_pushdown_session(self.spark)

    def _backups(self, name: str) -> str:
        return files.qualify_path(
            self.spark, f"{self.destinations[0]}/_backups/{name}/copies"
        )

    def _mark_finished(self, path: str, marker: dict) -> None:
        commit_files = files.list_directory(self.spark, _commit_log_path(path))
        version = int(commit_files[-1].removesuffix(".json")) + 1 if commit_files else 1
        for marker_path in (
            f"{_commit_log_path(path)}/{version:010d}.json",
            f"{path}/{_MARKER_FILE}",
        ):
            files.create_json(self.spark, marker_path, marker)
        log.info("published %d rows in %s", marker["rows"], path)


def _commit_log_path(path: str) -> str:
    """Return the directory of all commit markers for ``path``. It is outside ``path`` so that it survives overwrites."""
    destination, _, name = path.rstrip("/").rpartition("/")
    return f"{destination}/_backups/{name}/published"


def _has_backup(spark: SparkSession, marker: dict) -> bool:
    return "backup" in marker and files.exists(spark, marker["backup"])


def _read_backup(spark: SparkSession, marker: dict) -> DataFrame:
    return spark.read.schema(StructType.fromJson(marker["schema"])).parquet(
        marker["backup"]
    )


def _write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
