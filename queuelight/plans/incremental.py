"""Jobs that update a stored table incrementally instead of rebuilding it.

Each takes a ``state_dir`` where the table is persisted between runs. Without one, the table starts empty
at a new path in the shared staging directory. Input changes are detected from file metadata, so a
run reads only new or corrected exports.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelight.functions.text import is_present
from queuelight.functions.times import day_first_time, month_start, is_in_dates
from queuelight.operators.dedup import (
    LINEAGE_COLUMNS,
    deduplicate,
    top_n_per_key,
    newest_first,
)
from queuelight.operators.differences import upsert_differences
from queuelight.sinks.quarantine import quarantine
from queuelight.sinks.stored import DailyTable, KeyedTable
from queuelight.sources import schemas
from queuelight.sources.changes import TrackedInput, changed_days, fingerprints
from queuelight.tables import roster, tickets
from queuelight.workspace import new_staging_path, create_empty_df, scratch_scope, stage

_MERGE_COUNTS = ("inserted", "replaced", "moved", "deleted", "total_rows")


def roster_history(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Maintain a daily history of active staff, forward-filled over the next day or the weekend.

    Backfills the earlier sheets, then applies the latest sheet as the daily run does.
    """
    path = f"{state_dir or new_staging_path(spark, 'state')}/roster_history"
    sheets = track_staff_sheets(spark, data_dir, path)
    table = DailyTable(spark, path, "load_date")
    sheet_fingerprints = sheets.fingerprints
    if (
        len(
            changed_dates := changed_days(
                sheet_fingerprints, table.last_note().get("sheets", {})
            )
        )
        > 1
    ):
        with scratch_scope(spark):
            # Clean the sheets once and reuse the result for both batches.
            snapshots = stage(
                roster.build_active_snapshots(
                    sheets.rows_of(
                        _sheets_covering(
                            _days_covered_by(changed_dates), sheet_fingerprints
                        )
                    )
                )
            )
            for batch_fingerprints in (
                dict(list(sheet_fingerprints.items())[:-1]),
                sheet_fingerprints,
            ):
                _upsert_changed_sheets(
                    table,
                    batch_fingerprints,
                    lambda days: snapshots.filter(is_in_dates("sheet_date", days)),
                )
    return update_staff_history(sheets, path)


def track_staff_sheets(spark: SparkSession, data_dir: str, path: str) -> TrackedInput:
    """Return the staff sheets as a change-tracked input, with its ledger stored alongside the history at ``path``."""
    return TrackedInput(
        spark, data_dir, schemas.ROSTER, F.col("sheet_date"), f"{path}/ledger"
    )


def update_staff_history(sheets: DataFrame | TrackedInput, path: str) -> DataFrame:
    """Upsert new or changed staff sheets into the stored history, and read it back.

    The days covered by such a sheet are rebuilt from all the sheets that cover them, so a late or
    corrected sheet gives the same result as a full rebuild. No other day is read, nor any other sheet of a
    tracked input. Rows from the leavers' tab are stored as tombstones and filtered out on read, so that an
    older sheet cannot restore them.
    """
    if isinstance(sheets, TrackedInput):
        sheets_df, sheet_fingerprints, read_sheets = (
            sheets.table,
            sheets.fingerprints,
            sheets.rows_of,
        )
    else:
        sheet_date = F.col("sheet_date")
        sheets_df, sheet_fingerprints, read_sheets = (
            sheets,
            fingerprints(sheets, sheet_date),
            lambda days: sheets.filter(is_in_dates(sheet_date, days)),
        )
    table = DailyTable(sheets_df.sparkSession, path, "load_date")
    _upsert_changed_sheets(
        table,
        sheet_fingerprints,
        lambda days: roster.build_active_snapshots(read_sheets(days)),
    )
    schema = (
        None
        if table.last_note()
        else roster.forward_fill_snapshots(
            roster.build_active_snapshots(sheets_df)
        ).schema
    )
    return table.read(schema=schema).filter(roster.is_still_employed())


def _upsert_changed_sheets(
    table: DailyTable,
    sheet_fingerprints: dict[str, str],
    load_snapshots: Callable[[list[date]], DataFrame],
) -> None:
    applied_fingerprints = table.last_note().get("sheets", {})
    if changed_dates := changed_days(sheet_fingerprints, applied_fingerprints):
        affected_days = _days_covered_by(changed_dates)
        incoming_df = roster.forward_fill_snapshots(
            load_snapshots(_sheets_covering(affected_days, sheet_fingerprints))
        )
        # Drop the stale rows that came from earlier versions of the changed sheets.
        retained_df = table.read(affected_days, incoming_df.schema).filter(
            ~is_in_dates("sheet_date", changed_dates)
        )
        latest_df = top_n_per_key(
            retained_df.unionByName(incoming_df),
            roster.HISTORY_KEY,
            [F.desc("sheet_date")],
        )
        table.replace(
            affected_days,
            latest_df,
            note={"sheets": applied_fingerprints | sheet_fingerprints},
        )


def _days_covered_by(sheet_dates: Iterable[date]) -> set[date]:
    return {
        day
        for sheet_date in sheet_dates
        for day in roster.get_covered_dates(sheet_date)
    }


def _sheets_covering(days: set[date], sheet_dates: Iterable[str]) -> list[date]:
    return [
        sheet_date
        for sheet_date in map(date.fromisoformat, sheet_dates)
        if days & _days_covered_by([sheet_date])
    ]


def current_cases(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    cuts: Sequence[date] = (date(2024, 3, 1),),
) -> DataFrame:
    """Maintain one current row per case by upserting exports, quarantining rows without a case id.

    ``cuts`` splits the new and changed exports into batches by file date. It does not affect the result.
    """
    state_dir = state_dir or new_staging_path(spark, "state")
    table = _case_table(spark, state_dir)
    exports = TrackedInput(
        spark, data_dir, schemas.CASES, F.to_date("file_date"), f"{table.path}/ledger"
    )
    applied_fingerprints = table.last_note().get("exports", {})
    for start, end in pairwise([date.min, *sorted(cuts), date.max]):
        if batch_dates := [
            day
            for day in changed_days(exports.fingerprints, applied_fingerprints)
            if start <= day < end
        ]:
            applied_fingerprints |= {
                day: exports.fingerprints[day] for day in map(str, batch_dates)
            }
            upsert_cases(
                exports.rows_of(batch_dates),
                state_dir,
                batch_name=f"{batch_dates[0]}_{batch_dates[-1]}",
                note={"exports": applied_fingerprints},
            )
    return table.read()


def upsert_cases(
    batch_df: DataFrame, state_dir: str, batch_name: str, note: dict | None = None
) -> DataFrame:
    """Merge one batch of case exports into the stored table, and read it back.

    The most recently exported row is kept for each case, so the upsert is idempotent and independent of batch order.
    """
    deduplicated_df = deduplicate(batch_df)
    missing_id_df = tickets.clean_service_cases(
        deduplicated_df.filter(~is_present("radicado"))
    )
    quarantine(missing_id_df, batch_name, f"{state_dir}/cases_without_id")

    table = _case_table(batch_df.sparkSession, state_dir)
    table.upsert(
        tickets.clean_service_cases(deduplicated_df.filter(is_present("radicado"))),
        note or table.last_note(),
    )
    return table.read()


def _case_table(spark: SparkSession, state_dir: str) -> KeyedTable:
    schema = tickets.clean_service_cases(
        create_empty_df(spark, schemas.CASES.schema)
    ).schema
    return KeyedTable(
        spark, f"{state_dir}/cases", schema, ["case_id"], "file_date", newest_first()
    )


def merge_contact_exports(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Merge contact exports into the stored table month by month, and report what each merge changed.

    Every merge is committed together with its report, so a restart resumes from the next month. A month
    whose exports have changed since it was merged is merged again and gets an additional report row. A row
    that was corrected in place then overwrites its stored version, which may delete or restore the contact.
    """
    table = contact_table(spark, state_dir or new_staging_path(spark, "state"))
    exports = TrackedInput(
        spark,
        data_dir,
        schemas.CONTACTS,
        month_start(F.to_date("file_date")),
        f"{table.path}/ledger",
    )
    export_fingerprints = exports.fingerprints
    merges = table.last_note().get("merges", [])
    for month in changed_days(
        export_fingerprints, {merge["month"]: merge["exports"] for merge in merges}
    ):
        with scratch_scope(spark):
            # Count and upsert the same staged rows, so the report always matches the table.
            changes_df = stage(
                upsert_differences(
                    table.read(), exports.rows_of([month]), table.key, table.order
                )
            )
            counts = _count_contact_changes(changes_df)
            total_rows = (
                (merges[-1]["total_rows"] if merges else 0)
                + counts["inserted"]
                - counts["deleted"]
            )
            merges.append(
                {
                    "month": str(month),
                    "exports": export_fingerprints[str(month)],
                    "total_rows": total_rows,
                    **counts,
                }
            )
            table.upsert(changes_df.select("after.*"), note={"merges": merges})

    report_schema = pa.schema(
        [("month", pa.string()), *((name, pa.int64()) for name in _MERGE_COUNTS)]
    )
    report = spark.createDataFrame(pa.Table.from_pylist(merges, report_schema))
    return report.select(F.to_date("month").alias("batch_month"), *_MERGE_COUNTS)


def contact_table(spark: SparkSession, state_dir: str) -> KeyedTable:
    """The newest exported row of every contact; ``contacts.queued_contacts`` gives the contacts in it.

    Rows without a queue are stored too, so that an older export cannot bring a withdrawn contact back.
    """
    path = f"{state_dir}/contacts"
    return KeyedTable(
        spark,
        path,
        schemas.CONTACTS.schema,
        ["id_de_contacto"],
        "file_date",
        newest_first(),
    )


def _count_contact_changes(changes_df: DataFrame) -> dict[str, int]:
    """Count the inserted, replaced, moved and deleted queued contacts from a merge's ``before`` and ``after`` rows."""
    before, after = (
        F.struct(
            row["cola"].isNotNull().alias("queued"),
            F.struct(*(row[name].alias(name) for name in LINEAGE_COLUMNS)).alias(
                "lineage"
            ),
            F.to_date(day_first_time(row["marca_de_tiempo_de_inicio"])).alias(
                "start_date"
            ),
        )
        for row in (F.col("before"), F.col("after"))
    )
    is_replaced = (
        before["queued"] & after["queued"] & (before["lineage"] != after["lineage"])
    )
    counts = changes_df.agg(
        F.count_if(after["queued"] & ~before["queued"]).alias("inserted"),
        F.count_if(is_replaced).alias("replaced"),
        F.count_if(
            is_replaced & ~F.equal_null(before["start_date"], after["start_date"])
        ).alias("moved"),
        F.count_if(before["queued"] & ~after["queued"]).alias("deleted"),
    )
    return counts.first().asDict()
