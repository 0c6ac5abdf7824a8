"""Incrementally sync the input tables with a landing area, reading only what has arrived since the last run.

The landing area's manifest is compared with the one stored by the last run. New exports are appended to
their table without rewriting its existing files, so downstream incremental jobs and streams skip those
too. A table is rebuilt from all its exports only if one of them was modified or deleted.

Each run ends by committing a fingerprint of every table's Parquet files. A table that no longer matches,
because a run was killed or another process wrote to it, is rebuilt, so no export is ever appended twice.
"""

import hashlib
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from functools import partial, reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelight import files
from queuelight.functions.labels import is_in, recode
from queuelight.plans.ingest import (
    REPORT_TABLES,
    TABLES,
    IngestBatch,
    all_folders,
    is_numbered_across_files,
    inspect_landing_area,
)
from queuelight.session import side_by_side
from queuelight.settings import DEFAULTS, Settings
from queuelight.sinks.quarantine import quarantine
from queuelight.sinks.stored import write_commit, read_last_commit, replace_table
from queuelight.sources import landing, listing, schemas
from queuelight.sources.folders import read_landing_area
from queuelight.sources.inputs import input_path, read_input
from queuelight.sources.landing import ExportFolder, LandingArea
from queuelight.sources.widths import MAX_COLUMNS, TableLayout
from queuelight.workspace import scratch_scope, stage

KEPT = "kept"
APPENDED = "appended"
REBUILT = "rebuilt"
LANDED_FILES = "landed_files"

_CHANGE_TYPES = _NEW, _CHANGED, _WITHDRAWN = "new", "changed", "withdrawn"
_METADATA_TABLES = (*REPORT_TABLES, LANDED_FILES)


def ingest_arrivals(
    spark: SparkSession,
    landing_dir: str,
    tables_dir: str,
    sheets: Mapping[str, str | int] | None = None,
    settings: Settings = DEFAULTS,
    *,
    date_cells: bool = True,
    extensions: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Update ``tables_dir`` to match the rows and reports of a full ingestion, reading as few files as possible.

    Returns one row per table with the ``action`` taken (kept, appended or rebuilt), its counts of ``new_files``,
    ``changed_files`` and ``withdrawn_files``, and its ``row_count``. All tables are rebuilt on the first run and
    whenever the sheets, extensions, date cells or time zone change. A file change that affects neither length nor
    modification time is not detected. Concurrent writers to ``tables_dir`` are not supported.
    """
    folders = all_folders(sheets, date_cells, extensions)
    log_dir = f"{tables_dir}/_arrivals"
    config_signature = repr(
        [
            settings.zone,
            *(
                (f.name, f.table.layout, f.extensions, f.sheet, f.date_cells)
                for f in folders
            ),
        ]
    )
    last_commit = read_last_commit(spark, log_dir) or {"version": 0, "rules": None}
    unchanged = (
        _unchanged_tables(spark, tables_dir, last_commit["seals"])
        if last_commit["rules"] == config_signature
        else set()
    )

    with scratch_scope(spark):
        manifest = listing.list_files(spark, landing_dir)
        previous_manifest = (
            _read_table(spark, tables_dir, LANDED_FILES, manifest)
            if unchanged
            else manifest.limit(0)
        )
        manifest_diff = stage(_diff_manifests(manifest, previous_manifest, folders))
        change_counts = Counter(
            {
                row[:2]: row[2]
                for row in manifest_diff.groupBy("table_name", "change")
                .count()
                .collect()
            }
        )
        actions = {
            name: _choose_action(table, change_counts) if name in unchanged else REBUILT
            for name, table in TABLES.items()
        }
        row_counts = last_commit.get("rows", {})

        if REBUILT in actions.values() or any(change for _, change in change_counts):
            run = _IngestRun(
                landing_dir, tables_dir, folders, settings.zone, manifest_diff, actions
            )
            area, batch = run.read()
            row_counts |= run.store_tables(batch)
            run.store_reports(batch, carry_over=bool(unchanged))
            replace_table(_with_late_files(manifest, area), tables_dir, LANDED_FILES)
            fingerprints = {
                name: _table_fingerprint(spark, tables_dir, name)
                for name in (*TABLES, *_METADATA_TABLES)
            }
            write_commit(
                spark,
                log_dir,
                {
                    "version": last_commit["version"] + 1,
                    "rules": config_signature,
                    "seals": fingerprints,
                    "rows": row_counts,
                },
            )
            actions = run.actions

    columns = {"table_name": list(TABLES), "action": [actions[name] for name in TABLES]}
    columns |= {
        f"{change}_files": [change_counts[name, change] for name in TABLES]
        for change in _CHANGE_TYPES
    }
    return spark.createDataFrame(
        pa.table(columns | {"row_count": [row_counts[name] for name in TABLES]})
    )


class _IngestRun:
    """Executes the per-table ``actions`` derived from a manifest diff."""

    def __init__(
        self,
        landing_dir: str,
        tables_dir: str,
        folders: Sequence[ExportFolder],
        zone: str,
        manifest_diff: DataFrame,
        actions: Mapping[str, str],
    ):
        self.spark = manifest_diff.sparkSession
        self.landing_dir = landing_dir
        self.tables_dir = tables_dir
        self.folders = folders
        self.zone = zone
        self.compared = manifest_diff
        self.actions = dict(actions)

    def read(self) -> tuple[LandingArea, IngestBatch]:
        """Read the pending files. A table is rebuilt instead if their measures would exceed its column limit."""
        area = self._due_files()
        batch = inspect_landing_area(area, self.folders)
        append_tables = (
            name for name in self._tables(APPENDED) if name in batch.layouts
        )
        if overflowing_tables := [
            name
            for name in append_tables
            if not self._has_room(name, batch.layouts[name])
        ]:
            self.actions |= dict.fromkeys(overflowing_tables, REBUILT)
            return self.read()
        return area, batch

    def store_tables(self, batch: IngestBatch) -> dict[str, int]:
        """Write the appended and rebuilt tables, and return their row counts."""

        def write_table(table: schemas.Input) -> int:
            df = batch.rows_of(table)
            if self.actions[table.name] == REBUILT:
                return replace_table(df, self.tables_dir, table.name).count()
            df.write.mode("append").parquet(input_path(self.tables_dir, table))
            return _read_table(self.spark, self.tables_dir, table.name, df).count()

        names = self._tables(APPENDED, REBUILT)
        with side_by_side(
            self.spark, [partial(write_table, TABLES[name]) for name in names]
        ) as futures:
            return {
                name: future.result()
                for name, future in zip(names, futures, strict=True)
            }

    def store_reports(self, batch: IngestBatch, carry_over: bool) -> None:
        """Write the reports for this batch. With ``carry_over``, retain the stored entries for files not re-read."""
        unchanged_files = self.compared.filter(
            F.col("change").isNull() & ~self._is_rebuilt()
        ).select("file_path")
        for name, report in batch.reports.items():
            if carry_over:
                previous_report = _read_table(self.spark, self.tables_dir, name, report)
                if "file_path" in report.columns:
                    report = report.unionByName(
                        previous_report.join(unchanged_files, "file_path", "left_semi")
                    )
                else:
                    report = report.union(
                        previous_report.filter(
                            ~is_in(F.col("folder"), self._rebuilt_folders())
                        )
                    )
                    report = report.groupBy("folder", "column_name").agg(
                        F.sum("files").alias("files")
                    )
                report = stage(report)
            quarantine(report, name, self.tables_dir)

    def _due_files(self) -> LandingArea:
        existing_files = self.compared.filter(F.col("length").isNotNull())
        pending_files = existing_files.filter(
            F.col("change").isNotNull() | self._is_rebuilt()
        )
        path_pages = listing.paginate_paths(
            pending_files.filter(is_in(F.col("table_name"), self._tables(APPENDED)))
        )
        path_filter = reduce(
            or_,
            map(F.col("file_path").isin, path_pages),
            landing.is_under_folders(self._rebuilt_folders()),
        )
        manifest = pending_files.select("file_path", "length", "modified")
        return read_landing_area(
            self.spark,
            self.landing_dir,
            self.folders,
            self.zone,
            manifest=manifest,
            only=path_filter,
        )

    def _has_room(self, name: str, batch_layout: TableLayout) -> bool:
        stored_columns = read_input(self.spark, self.tables_dir, TABLES[name]).columns
        has_overflow = batch_layout.has_surplus or schemas.MEASURES in stored_columns
        return (
            not has_overflow
            and len({*stored_columns, *batch_layout.columns}) <= MAX_COLUMNS
        )

    def _tables(self, *actions: str) -> list[str]:
        return [name for name, action in self.actions.items() if action in actions]

    def _rebuilt_folders(self) -> list[str]:
        return [
            folder.name
            for folder in self.folders
            if self.actions[folder.table.name] == REBUILT
        ]

    def _is_rebuilt(self) -> Column:
        return is_in(F.col("table_name"), self._tables(REBUILT))


def _diff_manifests(
    manifest: DataFrame, previous_manifest: DataFrame, folders: Sequence[ExportFolder]
) -> DataFrame:
    """Return the files in either manifest, with their ``change`` type (if any) and, for exports, their ``table_name``."""
    version = F.struct("length", "modified")
    joined = manifest.join(
        previous_manifest.select("file_path", version.alias("seen")),
        "file_path",
        "full",
    )
    change = (
        F.when(F.col("seen").isNull(), _NEW)
        .when(F.col("length").isNull(), _WITHDRAWN)
        .when(~version.eqNullSafe(F.col("seen")), _CHANGED)
    )
    table_name = recode(
        landing.top_folder(), {folder.name: folder.table.name for folder in folders}
    )
    return joined.withColumns(
        {"change": change, "table_name": F.when(landing.is_export(folders), table_name)}
    ).drop("seen")


def _choose_action(
    table: schemas.Input, change_counts: Mapping[tuple[str, str], int]
) -> str:
    new, changed, withdrawn = (
        change_counts[table.name, change] for change in _CHANGE_TYPES
    )
    if changed or withdrawn or (new and is_numbered_across_files(table)):
        return REBUILT
    return APPENDED if new else KEPT


def _with_late_files(manifest: DataFrame, area: LandingArea) -> DataFrame:
    """Add files that were read but arrived after the listing. They get no version, so the next run sees them as changed."""
    read_paths = reduce(
        DataFrame.union,
        (df.select("file_path") for df in (area.files, area.parts) if df is not None),
    )
    return manifest.join(read_paths.distinct(), "file_path", "full")


def _unchanged_tables(
    spark: SparkSession, tables_dir: str, seals: Mapping[str, str]
) -> Collection[str]:
    """Return the tables that still match their fingerprints in ``seals``.

    Incremental updates depend on the stored manifest and reports, so the result is empty if any of those changed.
    """
    unchanged = {
        name
        for name, fingerprint in seals.items()
        if _table_fingerprint(spark, tables_dir, name) == fingerprint
    }
    return unchanged if unchanged.issuperset(_METADATA_TABLES) else set()


def _table_fingerprint(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Hash a table's file listing. Spark never reuses file names, so every write changes it, even an incomplete one."""
    path = f"{tables_dir}/{name}.parquet"
    # The next append would commit any files that a killed write left in this directory.
    is_interrupted = files.exists(spark, f"{path}/_temporary")
    return hashlib.sha256(
        repr((files.list_directory(spark, path), is_interrupted)).encode()
    ).hexdigest()


def _read_table(
    spark: SparkSession, tables_dir: str, name: str, like: DataFrame
) -> DataFrame:
    return spark.read.schema(like.schema).parquet(f"{tables_dir}/{name}.parquet")
