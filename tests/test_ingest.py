"""Test ingestion of export folders on disk into input tables."""

import os
import random
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from queuelight.plans.ingest import (
    FOLDERS,
    TAXONOMY_FOLDERS,
    ingest_export_files,
    ingest_folder,
)
from queuelight.plans.loading import load_contact_folder
from queuelight.sources import landing, schemas
from tests.export_files import (
    ExportFile,
    make_csv_bytes,
    make_sheet_xml,
    make_workbook_bytes,
)
from tests.support import (
    INPUTS,
    assert_same_rows,
    configured,
    rows_of,
    get_sample_dir,
    write_inputs,
)
from tests.test_loading import make_edge_case_files

MODIFIED_AT = datetime(2024, 3, 10, 2, 30)
STAFF_HEADERS = [name.upper().replace("_", " ") for name in schemas.ROSTER.exported]


def write_with_mtime(
    path: Path, content: bytes, local_time: datetime = MODIFIED_AT
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    mtime = (local_time + timedelta(hours=5)).replace(tzinfo=UTC).timestamp()
    os.utime(path, (mtime, mtime))


def stored(folder: Path | str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def export_samples(root: Path) -> None:
    """Recreate the source export files from the sample tables."""
    for folder in FOLDERS:
        rows_by_file = defaultdict(list)
        for row in stored(get_sample_dir("sf0.001"), folder.table.name):
            if all(row[name] == value for name, value in folder.stamps.items()):
                rows_by_file[
                    row.get("source_file", "list.csv"),
                    row.get("file_date", MODIFIED_AT),
                ].append(row)
        columns = folder.table.exported
        header_by_column = {name: alias for alias, name in folder.aliases.items()} | {
            "se_resolvio_el_contacto": "se_resolvió_el_contacto"
        }
        for (name, modified_at), rows in rows_by_file.items():
            table = [
                [header_by_column.get(column, column).upper() for column in columns]
            ]
            table += [
                [row[column] for column in columns]
                for row in sorted(rows, key=lambda row: row.get("row_no", 0))
            ]
            sheets = {
                "Notes": make_sheet_xml([["not this one"]]),
                "Staff": make_sheet_xml(table),
            }
            write_with_mtime(
                root / folder.name / name,
                (
                    make_workbook_bytes(sheets)
                    if name.endswith(".xlsx")
                    else make_csv_bytes(table, ";")
                ),
                modified_at,
            )

    taxonomy_sheets = defaultdict(list)
    for row in sorted(
        stored(get_sample_dir("sf0.001"), "taxonomy_sheets"),
        key=lambda row: row["row_no"],
    ):
        taxonomy_sheets[row["folder"], row["source_file"], row["file_date"]].append(
            row["cells"]
        )
    folder_by_kind = {
        folder.stamps["folder"]: folder.name for folder in TAXONOMY_FOLDERS
    }
    for (kind, name, modified_at), rows in taxonomy_sheets.items():
        write_with_mtime(
            root / folder_by_kind[kind] / name,
            make_workbook_bytes({"Tree": make_sheet_xml(rows)}),
            modified_at,
        )


@pytest.fixture(scope="module")
def ingested(spark, tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("ingest")
    export_samples(root / "landing area")
    ingest_folder(
        spark,
        str(root / "landing area"),
        str(root / "inputs"),
        sheets={"personal": "Staff"},
    )
    return root / "inputs"


@pytest.mark.parametrize(
    "name", [name for name in INPUTS if name not in ("export_files", "taxonomy_sheets")]
)
def test_exported_tables_round_trip(ingested, name):
    # Skip row_no for lookup_lists because the two lists are numbered across their files.
    columns = [
        column
        for column in INPUTS[name].schema.names
        if (name, column) != ("lookup_lists", "row_no")
    ]
    original = stored(get_sample_dir("sf0.001"), name)
    expected = [
        [
            None if row[column] in landing.NULL_TOKENS else row[column]
            for column in columns
        ]
        for row in original
    ]
    assert_same_rows(
        ([row[column] for column in columns] for row in stored(ingested, name)),
        expected,
    )


def test_taxonomy_sheets_round_trip(ingested):
    def read_cells(folder):
        rows = stored(folder, "taxonomy_sheets")
        return [
            (r["folder"], r["source_file"], r["file_date"], r["row_no"], *cell)
            for r in rows
            for cell in enumerate(r["cells"])
            if cell[1]
        ]

    assert_same_rows(read_cells(ingested), read_cells(get_sample_dir("sf0.001")))
    assert stored(ingested, "rejected_files") == []


def test_ingests_large_files_new_measures_and_workbook_dates(spark, tmp_path):
    root = tmp_path / "landing"
    header = list(schemas.CONTACTS.required)
    simple_rows = [[f"id{n}", "Voz", "ñ" if n == 900 else "NA"] for n in range(1, 901)]
    write_with_mtime(
        root / "contactos/split [1].csv",
        make_csv_bytes([header, *simple_rows], "|", "latin-1"),
    )
    write_with_mtime(
        root / "contactos/lines.csv",
        make_csv_bytes(
            [header, ["two", "Chat", 'a\n"b"'], *simple_rows], "\t", "utf-16-le"
        ),
    )
    write_with_mtime(
        root / "contactos/too_long.csv",
        make_csv_bytes([header, *simple_rows, ["x"] * 11]),
    )
    write_with_mtime(
        root / "auxiliares/a+b 100%ñ.csv",
        make_csv_bytes(
            [[*schemas.AGENT_INTERVALS.required, "Yoga.Time"], [*"abc", *[1] * 8, 7.5]]
        ),
    )
    write_with_mtime(
        root / "personal/staff.xlsx",
        make_workbook_bytes(
            {
                "S": make_sheet_xml(
                    [
                        ["Fecha de contratación", "ID NICE", *STAFF_HEADERS],
                        [45296, 45296],
                    ]
                )
            }
        ),
    )
    # Synthetic file that is not a valid workbook.
    write_with_mtime(root / "arbol/broken.xlsx", b"broken")

    # binaryFile.maxLength makes any attempt to read a large file as a single value fail.
    limits = {
        "spark.sql.files.maxPartitionBytes": 4000,
        "spark.sql.sources.binaryFile.maxLength": 5000,
    }
    with configured(spark, limits):
        row_counts = dict(
            ingest_folder(
                spark, str(root), str(tmp_path), large_file_bytes=5000
            ).collect()
        )

    assert row_counts == dict.fromkeys(row_counts, 0) | {
        "contacts": 1801,
        "agent_intervals": 1,
        "roster": 1,
    }
    contacts = {
        (r["source_file"], r["row_no"]): (
            r["id_de_contacto"],
            r["cola"],
            r["file_date"],
        )
        for r in stored(tmp_path, "contacts")
    }
    assert [contacts["split [1].csv", n] for n in range(1, 901)] == [
        (contact_id, None if queue == "NA" else queue, MODIFIED_AT)
        for contact_id, _, queue in simple_rows
    ]
    assert contacts["lines.csv", 1] == ("two", 'a\n"b"', MODIFIED_AT)
    (interval,) = stored(tmp_path, "agent_intervals")
    assert (interval["source_file"], interval["yoga.time"]) == ("a+b 100%ñ.csv", 7.5)
    (employee,) = stored(tmp_path, "roster")
    assert (
        employee["fecha_de_contratacion"],
        employee["id_nice"],
        employee["sheet_date"],
    ) == (
        "05/01/2024",
        "45296",
        date(2024, 3, 10),
    )
    rejected = {
        row["file_path"]: row["status"] for row in stored(tmp_path, "rejected_files")
    }
    assert rejected == {
        "contactos/too_long.csv": "unreadable",
        "arbol/broken.xlsx": "unreadable",
    }


def make_split_edge_case_files() -> dict[str, bytes]:
    """Build synthetic files for split reads, several deliberately corrupted far from the start of the file."""
    rng = random.Random(8)
    header = list(schemas.CONTACTS.required)
    simple_rows = [[f"id{n}", "Voz", "q"] for n in range(30)]
    # Cover quotes, line endings and characters whose UTF-16 encoding contains a line feed byte (0x0A).
    tokens = ['"', ",", "\n", "\r\n", "\n\n", "a", "ñ", "Ċ", "ਅ", "😊", "\U00012800"]
    fuzzed_rows = [
        ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(3)]
        for _ in range(40)
    ]
    crm_rows = [landing.CASE_FOLDER.exact_headers, *simple_rows]
    files = {
        f"contactos/knotty {encoding}.csv": make_csv_bytes(
            [[*header, "two\nlines"], *fuzzed_rows], ",", encoding
        )
        for encoding in ("utf-8", "utf-8-sig", "utf-16-le", "utf-16-be")
    }
    return files | {
        "contactos/late_quote.csv": make_csv_bytes([header, *simple_rows[:10]])
        + b'x,"open\r\n'
        + make_csv_bytes(simple_rows),
        "contactos/empty_surplus.csv": make_csv_bytes(
            [header, *simple_rows, [*header, "", "x"]]
        ),
        "contactos/late_latin.csv": make_csv_bytes([header, ["ñ"], *simple_rows])
        + b"\xf1",
        "contactos/marked_latin.csv": make_csv_bytes(
            [header, *simple_rows], ",", "utf-8-sig"
        )
        + b"\xf1",
        "contactos/late_half_pair.csv": make_csv_bytes(
            [header, *simple_rows], ",", "utf-16-le"
        )
        + b"\x00\xd8",
        "contactos/late_header.csv": b"\r\n" * 9
        + make_csv_bytes([header, *simple_rows], ";"),
        "contactos/only_a_mark.csv": b"\xef\xbb\xbf",
        "contactos/notes.txt": make_csv_bytes([header, *simple_rows]),
        "crm/good.csv": make_csv_bytes(crm_rows),
        "crm/late_latin.csv": make_csv_bytes(crm_rows) + b"\xf1",
    }


@pytest.mark.parametrize("large_file_bytes", [1 << 30, 0])
def test_large_file_threshold_does_not_affect_records_or_reports(
    spark, tmp_path, large_file_bytes
):
    contents = make_edge_case_files() | make_split_edge_case_files()
    files = [
        ExportFile(path, MODIFIED_AT, content) for path, content in contents.items()
    ]
    for file in files:
        write_with_mtime(tmp_path / "landing" / file.file_path, file.content)
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": (
                1001 if large_file_bytes == 0 else 1 << 27
            )
        },
    ):
        row_counts_df = ingest_folder(
            spark,
            f"{tmp_path}/landing",
            str(tmp_path),
            large_file_bytes=large_file_bytes,
            lines_per_part=2,
        )

    folders = {folder.name: folder for folder in FOLDERS}
    folder_by_file = {
        file: folders.get(file.file_path.partition("/")[0]) for file in files
    }
    validations = {
        file: file.verdict(folder)[:2] if folder else ("ignored", None)
        for file, folder in folder_by_file.items()
    }
    rejected = [
        (row["file_path"], row["status"], row["missing_columns"])
        for row in stored(tmp_path, "rejected_files")
    ]
    assert_same_rows(
        rejected,
        [
            (f.file_path, *result)
            for f, result in validations.items()
            if result[0] != "accepted"
        ],
    )

    contact_files = [
        file
        for file in files
        if validations[file][0] == "accepted"
        and folder_by_file[file].name == "contactos"
    ]
    columns = schemas.CONTACTS.schema.names
    expected = [
        map(record.get, columns) for file in contact_files for record in file.records()
    ]
    assert_same_rows(
        (map(row.get, columns) for row in stored(tmp_path, "contacts")), expected
    )
    assert dict(row_counts_df.collect())["crm_cases"] == 30
    assert stored(tmp_path, "ignored_columns") == [
        {"folder": "contactos", "column_name": "two\nlines", "files": 4}
    ]


def test_archive_ingestion_reads_named_sheet_and_rejects_non_roster_file(
    spark, tmp_path
):
    calls = [schemas.CONTACTS.required, ["a", "Voz", "q"], ["b", "Voz", "q"]]
    contents = {
        "contactos/calls.xlsx": make_workbook_bytes(
            {"Cover": make_sheet_xml([["title"]]), "Calls": make_sheet_xml(calls)}
        ),
        "personal/01_03_2024.csv": make_csv_bytes([STAFF_HEADERS, ["1"]]),
        "personal/menu.csv": make_csv_bytes([["dish", "price"], ["soup", 3]]),
    }
    files = [
        vars(ExportFile(path, MODIFIED_AT, content))
        for path, content in contents.items()
    ]
    data_dir = write_inputs(tmp_path / "archive", export_files=files)

    row_counts = dict(
        ingest_export_files(
            spark, data_dir, str(tmp_path), {"contactos": "Calls"}
        ).collect()
    )
    assert row_counts == dict.fromkeys(INPUTS.keys() - {"export_files"}, 0) | {
        "contacts": 2,
        "roster": 1,
    }
    rejected = [
        (row["file_path"], row["status"]) for row in stored(tmp_path, "rejected_files")
    ]
    assert rejected == [("personal/menu.csv", "missing_columns")]
    assert rows_of(
        load_contact_folder(spark, data_dir, sheet="Calls"), "id_de_contacto"
    ) == [("a",), ("b",)]
