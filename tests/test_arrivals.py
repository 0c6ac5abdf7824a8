"""Tests for incremental ingestion against full ingestion, using synthetic export files."""

import pytest

from queuelight.cli import main
from queuelight.plans import arrivals
from queuelight.plans.ingest import REPORT_TABLES, TABLES, ingest_folder
from queuelight.sources import listing, schemas
from queuelight.sources.inputs import read_input
from queuelight.sources.widths import MAX_COLUMNS
from tests.export_files import make_csv_bytes, make_sheet_xml, make_workbook_bytes
from tests.support import assert_same_rows, rows_of
from tests.test_ingest import write_with_mtime, stored


def contacts(*ids, extra=()):
    return make_csv_bytes(
        [
            [*schemas.CONTACTS.required, *extra],
            *([contact_id, "Voz", "q"] for contact_id in ids),
        ]
    )


def make_agent_intervals_csv(*measures):
    return make_csv_bytes(
        [
            [*schemas.AGENT_INTERVALS.required, *measures],
            [*"abc", *[1] * (8 + len(measures))],
        ]
    )


def surveys(session_id):
    return make_csv_bytes([schemas.SURVEYS.required, [session_id]])


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that writes landing files, ingests them and returns the report rows of changed tables."""

    def write_and_ingest(files, **options):
        for path, content in files.items():
            write_with_mtime(tmp_path / "landing" / path, content)
        report = arrivals.ingest_arrivals(
            spark, f"{tmp_path}/landing", f"{tmp_path}/inputs", **options
        )
        return {row[0]: row[1:] for row in rows_of(report) if row[1] != arrivals.KEPT}

    return write_and_ingest


def read_contact_ids(tmp_path):
    return sorted(
        row["id_de_contacto"] for row in stored(tmp_path / "inputs", "contacts")
    )


def test_incremental_tables_and_reports_match_full_ingestion(spark, tmp_path, land):
    first_batch = {
        "contactos/1.csv": contacts("a", extra=["mood"]),
        "contactos/empty.csv": b"",
        "auxiliares/1.csv": make_agent_intervals_csv("yoga"),
        "encuesta2/mended.csv": b"no,header\n",
        "encuesta3/withdrawn.csv": make_csv_bytes(
            [[*schemas.SURVEYS.required, "gone"], ["w"]]
        ),
        "encuesta4/1.csv": surveys("s"),
        "festivos/2.csv": make_csv_bytes([["fecha"], ["1/5/2024"]]),
        "notes.txt": b"x",
    }
    assert {row[0] for row in land(first_batch).values()} == {arrivals.REBUILT}
    for path in ("encuesta3/withdrawn.csv", "notes.txt"):
        (tmp_path / "landing" / path).unlink()
    second_batch = {
        "contactos/_2.csv": contacts("b", "c", extra=["mood"]),
        "contactos/old/3.csv": contacts("misplaced"),
        "auxiliares/2.csv": make_agent_intervals_csv("chess"),
        "encuesta2/mended.csv": surveys("m"),
        "festivos/1.csv": make_csv_bytes([["fecha"], ["1/1/2024"]]),
        "arbol/tree.xlsx": make_workbook_bytes({"S": make_sheet_xml([["PRODUCTO"]])}),
    }
    assert land(second_batch) == {
        "contacts": ("appended", 1, 0, 0, 3),
        "agent_intervals": ("appended", 1, 0, 0, 2),
        "surveys": ("rebuilt", 0, 1, 1, 2),
        "lookup_lists": ("rebuilt", 1, 0, 0, 2),
        "taxonomy_sheets": ("appended", 1, 0, 0, 1),
    }

    ingest_folder(spark, f"{tmp_path}/landing", f"{tmp_path}/whole")
    for table in TABLES.values():
        incremental_df, full_df = (
            read_input(spark, f"{tmp_path}/{folder}", table)
            for folder in ("inputs", "whole")
        )
        assert {*incremental_df.columns} == {*full_df.columns}
        assert rows_of(incremental_df, *full_df.columns) == rows_of(full_df)
    for name in REPORT_TABLES:
        assert_same_rows(
            *(
                map(dict.values, stored(tmp_path / folder, name))
                for folder in ("inputs", "whole")
            )
        )
    ignored = stored(tmp_path / "inputs", "ignored_columns")
    assert ignored == [{"folder": "contactos", "column_name": "mood", "files": 2}]


def test_already_ingested_exports_are_not_reread_or_rewritten(tmp_path, land, capsys):
    land({"contactos/1.csv": contacts("a")})
    original_part_files = set(tmp_path.glob("inputs/contacts.parquet/part-*"))
    # Corrupt the ingested file on purpose, keeping its size and mtime.
    second_batch = {
        "contactos/1.csv": b'"' * len(contacts("a")),
        "contactos/2 +%.csv": contacts("b"),
    }
    assert land(second_batch) == {"contacts": ("appended", 1, 0, 0, 2)}
    assert (
        read_contact_ids(tmp_path) == ["a", "b"]
        and stored(tmp_path / "inputs", "rejected_files") == []
    )
    assert original_part_files < set(tmp_path.glob("inputs/contacts.parquet/part-*"))

    paths_before_rerun = set(tmp_path.rglob("*"))
    main(["ingest", f"{tmp_path}/landing", f"{tmp_path}/inputs", "--only-changes"])
    assert "|contacts|kept|0|0|0|2|" in capsys.readouterr().out.replace(" ", "")
    assert set(tmp_path.rglob("*")) == paths_before_rerun


def test_no_duplicates_after_failed_run_or_file_arriving_mid_run(
    tmp_path, land, monkeypatch
):
    list_files = listing.list_files

    def raise_os_error(*_, **__):
        raise OSError("lost")

    def list_then_add_file(*args):
        manifest = list_files(*args)
        write_with_mtime(tmp_path / "landing/contactos/3.csv", contacts("c"))
        return manifest

    land({"contactos/1.csv": contacts("a")})
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(arrivals, "quarantine", raise_os_error)
        land({"contactos/2.csv": contacts("b")})
    with monkeypatch.context() as patch:
        patch.setattr(listing, "list_files", list_then_add_file)
        assert land({}) == {"contacts": ("rebuilt", 1, 0, 0, 3)}
    assert land({}) == {"contacts": ("rebuilt", 0, 1, 0, 3)}
    assert read_contact_ids(tmp_path) == ["a", "b", "c"]


def test_exceeding_column_limit_rebuilds_one_table_and_changing_options_rebuilds_all(
    tmp_path, land
):
    land(
        {
            "auxiliares/1.csv": make_agent_intervals_csv("yoga"),
            "contactos/1.txt": contacts("a"),
        }
    )
    wide_csv = make_agent_intervals_csv(*(f"state {n}" for n in range(MAX_COLUMNS)))
    assert land({"auxiliares/2.csv": wide_csv}) == {
        "agent_intervals": ("rebuilt", 1, 0, 0, 2)
    }
    assert [row["file_path"] for row in stored(tmp_path / "inputs", "wide_files")] == [
        "auxiliares/2.csv"
    ]
    assert land({}, extensions={"contactos": ["txt"]}).keys() == TABLES.keys()
    assert (
        read_contact_ids(tmp_path) == ["a"]
        and stored(tmp_path / "inputs", "rejected_files") == []
    )
