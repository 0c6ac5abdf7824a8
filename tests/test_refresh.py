"""Test refreshes and incremental jobs across failures, restarts and reruns."""

import csv
import re
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from queuelight.plans import incremental, sales
from queuelight.sinks.stored import DailyTable, KeyedTable
from queuelight.sources import changes, schemas
from queuelight.tables.contacts import PASSTHROUGH_COLUMNS, queued_contacts
from tests.support import (
    assert_matches_reference_sql,
    configured,
    exported,
    make_input_table,
    get_physical_plan,
    rows_of,
    get_sample_dir,
    corrupt_parquet_data,
    write_inputs,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def published(table_dir: Path) -> list[dict]:
    """Read the rows of a table's CSV part files in filename order."""
    rows = []
    for part_file in sorted(table_dir.glob("part-*")):
        with part_file.open(encoding="utf-8", newline="") as stream:
            rows += csv.DictReader(stream)
    return rows


def add_file(
    data_dir: Path, input_table: schemas.Input, name: str, rows: list[dict]
) -> Path:
    """Add or overwrite a Parquet file in an input table's directory."""
    path = data_dir / f"{input_table.name}.parquet" / f"{name}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_input_table(input_table, rows), path)
    return path


def test_sorted_feeds_preserve_order_across_files(spark, tmp_path):
    with configured(spark, NO_COALESCE_CONF):
        sales.sorted_sales(spark, get_sample_dir("sf0.001"), [tmp_path])
    for feed in schemas.FEEDS:
        row_numbers = [
            int(row["place"]) for row in published(tmp_path / f"sorted_{feed}")
        ]
        assert row_numbers and row_numbers == list(range(1, len(row_numbers) + 1))


def test_daily_staff_history_updates_match_backfill(spark, tmp_path):
    thursday = date(2024, 1, 4)
    friday = date(2024, 1, 5)
    monday = date(2024, 1, 8)
    entries = [
        (thursday, "ana", "Op"),
        (thursday, "bo", "Op"),
        (thursday, "cy", "Op"),
        (friday, "ana", "Op"),
        (friday, "bo", "Bajas"),
    ]
    rows = [
        {"sheet_date": day, "vista_360": login, "hoja": tab, "estado": "ACTIVO"}
        for day, login, tab in [*entries, (monday, "ana", "Bajas")]
    ]
    roster_df = exported(spark, schemas.ROSTER, rows)
    expected = [
        ("ana", 4),
        ("ana", 5),
        ("ana", 6),
        ("ana", 7),
        ("bo", 4),
        ("cy", 4),
        ("cy", 5),
    ]

    for day in (thursday, friday, monday, monday):
        daily_df = incremental.update_staff_history(
            roster_df.filter(F.col("sheet_date") == day), str(tmp_path / "daily")
        )
    backfill_df = incremental.update_staff_history(roster_df, str(tmp_path / "at_once"))
    assert rows_of(daily_df.select("login", F.day("load_date"))) == expected
    assert rows_of(daily_df) == rows_of(backfill_df)


def test_history_after_late_or_corrected_sheet_matches_full_rebuild(spark, tmp_path):
    def make_roster_df(*entries):
        rows = [
            {
                "sheet_date": date(2024, 1, day),
                "vista_360": login,
                "hoja": tab,
                "estado": "ACTIVO",
                "row_no": 1,
            }
            for day, login, tab in entries
        ]
        return exported(spark, schemas.ROSTER, rows)

    def update_history(*entries):
        history_df = incremental.update_staff_history(
            make_roster_df(*entries), str(tmp_path)
        )
        return rows_of(
            history_df.select("login", F.day("load_date"), F.day("sheet_date"))
        )

    first = (2, "ana", "Op")
    last = (8, "ana", "Bajas")
    assert update_history(first, last) == [("ana", 2, 2), ("ana", 3, 2)]
    # Friday's sheet arrives late, in a separate batch. It is forward-filled until Monday, when the employee has left.
    weekend_rows = [("ana", day, 5) for day in (5, 6, 7)]
    assert update_history((5, "ana", "Op"), (3, "ana", "Op")) == [
        ("ana", 2, 2),
        ("ana", 3, 3),
        ("ana", 4, 3),
        *weekend_rows,
    ]
    corrected_rows = update_history(first, (3, "bo", "Op"), (5, "ana", "Op"), last)
    assert corrected_rows == [
        ("ana", 2, 2),
        ("ana", 3, 2),
        *weekend_rows,
        ("bo", 3, 3),
        ("bo", 4, 3),
    ]


def test_changed_month_is_remerged_even_if_size_is_unchanged(spark, tmp_path):
    for day, queue in ((1, "old"), (2, "new")):
        rows = [
            {"id_de_contacto": "a", "cola": queue, "file_date": datetime(2024, 1, day)}
        ]
        report = incremental.merge_contact_exports(
            spark, write_inputs(tmp_path / queue, contacts=rows), str(tmp_path)
        )
    assert rows_of(report, "inserted", "replaced") == [(0, 1), (1, 0)]
    assert rows_of(incremental.contact_table(spark, str(tmp_path)).read(), "cola") == [
        ("new",)
    ]


def test_older_export_does_not_overwrite_stored_case(spark, tmp_path):
    newer = [
        {"radicado": "1", "estado": "reopened", "file_date": datetime(2024, 3, 1)},
        {"radicado": " - "},
    ]
    older = [{"radicado": " 1", "estado": "closed", "file_date": datetime(2024, 1, 1)}]
    for batch_name, rows in (("newer", newer), ("older", older), ("newer", newer)):
        stored_df = incremental.upsert_cases(
            exported(spark, schemas.CASES, rows), str(tmp_path), batch_name
        )
        assert rows_of(stored_df, "case_id", "estado") == [("1", "Reopened")]
    assert rows_of(spark.read.parquet(f"{tmp_path}/cases_without_id/*"), "case_id") == [
        ("-",)
    ]


def test_monthly_merges_resume_after_failure(spark, tmp_path, monkeypatch):
    def make_contact(contact_id, month, queue="q", day=1):
        return {
            "id_de_contacto": contact_id,
            "file_date": datetime(2024, month, 1),
            "cola": queue,
            "marca_de_tiempo_de_inicio": f"{day}/1/2024 8:00",
        }

    rows = [
        make_contact("a", 1),
        make_contact("b", 1),
        make_contact(None, 1),
        make_contact("a", 2, day=2),
        make_contact("b", 2, None),
        make_contact(None, 2),
        make_contact("b", 3),
        make_contact("c", 3, None),
    ]
    data_dir = write_inputs(tmp_path / "in", contacts=rows)
    state_dir = str(tmp_path / "state")
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise OSError("lost")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        incremental.merge_contact_exports(spark, data_dir, state_dir)
    for _ in range(2):
        report = incremental.merge_contact_exports(spark, data_dir, state_dir)
        assert [row[1:] for row in rows_of(report)] == [
            (3, 0, 0, 0, 3),
            (0, 2, 1, 1, 2),
            (1, 0, 0, 0, 3),
        ]
    stored_df = queued_contacts(incremental.contact_table(spark, state_dir).read())
    assert_matches_reference_sql(
        stored_df.drop(*PASSTHROUGH_COLUMNS), "latest_contacts", data_dir
    )


def test_merge_reports_in_place_correction_and_skips_unchanged_month(spark, tmp_path):
    def write_export(month, *contacts):
        lineage = {"source_file": f"{month}.csv", "file_date": datetime(2024, month, 1)}
        rows = [
            {"id_de_contacto": contact_id, "cola": queue} | lineage
            for contact_id, queue in contacts
        ]
        return add_file(tmp_path, schemas.CONTACTS, str(month), rows)

    def run_merge():
        report = incremental.merge_contact_exports(
            spark, str(tmp_path), f"{tmp_path}/state"
        ).collect()
        stored_df = queued_contacts(
            incremental.contact_table(spark, f"{tmp_path}/state").read()
        )
        return [(row.batch_month.month, *row[1:]) for row in report], rows_of(
            stored_df, "contact_id", "raw_queue"
        )

    write_export(1, ("a", "q"), ("b", "q"))
    february_path = write_export(2, ("c", "q"))
    expected_report = [(1, 2, 0, 0, 0, 2), (2, 1, 0, 0, 0, 3)]
    assert run_merge() == (expected_report, [("a", "q"), ("b", "q"), ("c", "q")])

    corrupt_parquet_data(february_path)
    expected_report.append((1, 0, 0, 0, 1, 2))
    # The second iteration rewrites the file with identical contents.
    for _ in range(2):
        write_export(1, ("a", "other"), ("b", None))
        assert run_merge() == (expected_report, [("a", "other"), ("c", "q")])


def test_only_new_case_exports_are_read(spark, tmp_path):
    for day, status in ((1, "open"), (2, "closed")):
        rows = [
            {"radicado": case_id, "estado": status, "file_date": datetime(2024, 4, day)}
            for case_id in ("0", str(day))
        ]
        path = add_file(tmp_path, schemas.CASES, status, rows)
        stored_rows = rows_of(
            incremental.current_cases(spark, str(tmp_path), f"{tmp_path}/state"),
            "case_id",
            "estado",
        )
        corrupt_parquet_data(path)
    assert stored_rows == [("0", "Closed"), ("1", "Open"), ("2", "Closed")]


def test_fingerprints_depend_on_row_content_not_file_layout(spark, tmp_path):
    date_col = F.to_date("file_date")
    rows = [
        {"cola": "q", "row_no": 1},
        {"cola": "r", "row_no": 2},
        {"file_date": datetime(2024, 4, 2), "row_no": 3},
    ]
    add_file(tmp_path, schemas.CONTACTS, "a b+%", rows[:1])
    add_file(tmp_path, schemas.CONTACTS, "rest", rows[1:])
    add_file(tmp_path, schemas.CONTACTS, "empty", [])
    tracked_fingerprints = changes.TrackedInput(
        spark, str(tmp_path), schemas.CONTACTS, date_col, f"{tmp_path}/ledger"
    ).fingerprints
    assert tracked_fingerprints == changes.fingerprints(
        exported(spark, schemas.CONTACTS, rows), date_col
    )
    modified_fingerprints = changes.fingerprints(
        exported(spark, schemas.CONTACTS, [{"canal": "q", "row_no": 1}, *rows[1:]]),
        date_col,
    )
    assert changes.changed_days(modified_fingerprints, tracked_fingerprints) == [
        date(2024, 4, 1)
    ]


def test_new_sheet_reads_and_writes_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    def add_sheet(day):
        rows = [
            {"sheet_date": date(2024, 1, day), "vista_360": "ana", "estado": "ACTIVO"}
        ]
        return add_file(tmp_path, schemas.ROSTER, str(day), rows)

    sheet_paths = [add_sheet(day) for day in (2, 3, 5, 8, 9)]
    files_before = set(
        incremental.roster_history(
            spark, str(tmp_path), f"{tmp_path}/state"
        ).inputFiles()
    )
    for path in sheet_paths[:-1]:
        corrupt_parquet_data(path)
    add_sheet(10)
    original_replace = DailyTable.replace
    replace_calls = []
    monkeypatch.setattr(
        DailyTable,
        "replace",
        lambda *args, **kwargs: replace_calls.append(args)
        or original_replace(*args, **kwargs),
    )
    history_df = incremental.roster_history(spark, str(tmp_path), f"{tmp_path}/state")

    def get_partition_days(paths):
        return sorted(
            map(int, re.findall(r"load_date=2024-01-(\d\d)", " ".join(paths)))
        )

    ((_, _, written_df),) = replace_calls
    assert get_partition_days(written_df.inputFiles()) == [
        10
    ] and "PushedFilters: [In(sheet_date" in get_physical_plan(written_df)
    assert get_partition_days(set(history_df.inputFiles()) - files_before) == [10, 11]
    assert rows_of(history_df.select(F.day("load_date"))) == [
        (day,) for day in range(2, 12)
    ]
