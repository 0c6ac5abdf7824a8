"""Test the landing-area jobs against a reference that reads each file with the standard library."""

from collections import Counter, defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from queuelight.operators.dedup import LINEAGE_COLUMNS, SOURCE_ORDER
from queuelight.plans import loading
from queuelight.sources import landing, schemas
from queuelight.sources.delimited import DELIMITERS
from queuelight.streaming import intake
from queuelight.tables.intervals import AGENT_INTERVAL_KEY, NON_STATE_COLUMNS
from tests.export_files import (
    ExportFile,
    make_csv_bytes,
    make_sheet_xml,
    make_workbook_bytes,
)
from tests.support import assert_same_rows, rows_of, get_sample_dir, write_inputs

pytestmark = pytest.mark.usefixtures("tiny_groups")

MODIFIED_AT = datetime(2024, 5, 1)


def make_edge_case_files() -> dict[str, bytes]:
    """Build synthetic edge-case files, several of them deliberately corrupted."""
    header = list(schemas.CONTACTS.required)
    header_bytes = make_csv_bytes([header])
    edge_case_values = [
        ' pad "q" ',
        "a,b;c|d\te",
        "line\r\nbreak\n",
        "back\\slash\\",
        "ñ" * 50_000 + '""',
        "N/A",
        " NA",
    ]
    agent_header = [
        *schemas.AGENT_INTERVALS.required,
        "Source.Name",
        "Reunión time",
        "REUNION TIME",
    ]
    dialects = {
        "utf-8": ",",
        "utf-8-sig": ";",
        "utf-16-le": "\t",
        "utf-16-be": "|",
        "latin-1": ";",
    }
    files = {}
    for encoding, delimiter in dialects.items():
        rows = [
            header,
            [encoding, "Voz", "Cola ñ", *edge_case_values],
            [],
            ["short", "Chat", "c"],
        ]
        files[f"contactos/{encoding}.csv"] = make_csv_bytes(rows, delimiter, encoding)
    return files | {
        "contactos/empty.csv": b"",
        "contactos/blank.csv": b"\r\n\n",
        "contactos/header_only.CSV": b"\n" + header_bytes.rstrip(),
        "contactos/unclosed.csv": header_bytes + b'1,Voz,"never closed\r\n2,Voz,c\r\n',
        "contactos/too_long.csv": header_bytes + b"," * len(header) + b"\r\n",
        "contactos/inner_quote.csv": header_bytes
        + b'inch,Voz,5" disk\n""\nlast,Voz,"no line end"',
        "contactos/half_pair.csv": b"\xff\xfea\x00\x00\xd8;\x00",
        "contactos/odd_length.csv": b"\xfe\xff\x00a\x00",
        "contactos/emoji.csv": make_csv_bytes(
            [header, ["emoji", "Chat", "🙂"]], ",", "utf-16-be"
        ),
        "contactos/quoted_header.csv": b'"a,b,c";d\n',
        "contactos/twice.csv": make_csv_bytes(
            [[*header, " COLA "], ["twice", "Voz", "left", *[""] * 7, "right"]]
        ),
        "contactos/old/nested.csv": header_bytes,
        "contactos/not_a.xlsx": b"plain text",
        "contactos_old/other.csv": header_bytes,
        "auxiliares/new_state.csv": make_csv_bytes(
            [agent_header, ["ana", "s", "e", "0", "x", *[""] * 6, "f", "12.5", "99"]]
        ),
    }


@pytest.fixture(scope="module")
def files() -> list[ExportFile]:
    samples = pq.read_table(
        f"{get_sample_dir('sf0.01')}/export_files.parquet"
    ).to_pylist()
    edge_case_files = [
        ExportFile(path, MODIFIED_AT, content)
        for path, content in make_edge_case_files().items()
    ]
    return [ExportFile(**row) for row in samples] + edge_case_files


@pytest.fixture(scope="module")
def data_dir(files, tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("landing"), export_files=map(vars, files)
    )


def classify_files(files, folders=landing.PLATFORM_FOLDERS):
    return [
        (f, folder.name, *f.verdict(folder))
        for folder in folders
        for f in files
        if f.file_path.startswith(f"{folder.name}/")
    ]


def get_accepted_records(files, folder):
    records = [
        record
        for f, _, status, *_ in classify_files(files, [folder])
        if status == "accepted"
        for record in f.records()
    ]
    return sorted(records, key=lambda record: [record[name] for name in SOURCE_ORDER])


def assert_same_records(df, expected_records):
    assert_same_rows(
        df.collect(),
        [[record.get(name) for name in df.columns] for record in expected_records],
    )


def test_detects_csv_dialects(spark, files, data_dir):
    dialects = [
        (f, *f.dialect()) for f in files if f.file_path.lower().endswith(".csv")
    ]
    expected = [
        (f.file_path, len(f.content), encoding, DELIMITERS[sep], n)
        for f, encoding, _, sep, n in dialects
    ]
    assert_same_rows(loading.profile_export_files(spark, data_dir).collect(), expected)


def test_schema_validation_quarantines_rejected_files(spark, files, data_dir, tmp_path):
    expected = [(f.file_path, *rest) for f, *rest in classify_files(files)]
    assert {row[2] for row in expected} == {
        "accepted",
        "ignored",
        "unreadable",
        "missing_columns",
    }
    assert_same_rows(
        loading.export_schema_gate(spark, data_dir, str(tmp_path / "q")).collect(),
        expected,
    )
    rejected = rows_of(
        spark.read.parquet(f"{tmp_path}/q/rejected_files.parquet"),
        "file_path",
        "status",
    )
    assert rejected == sorted(
        (row[0], row[2]) for row in expected if row[2] != "accepted"
    )


def test_keeps_latest_record_per_contact(spark, files, data_dir):
    latest_by_id = {
        record.get("id_de_contacto"): record
        for record in get_accepted_records(files, landing.CONTACT_FOLDER)
    }
    assert_same_records(
        loading.load_contact_folder(spark, data_dir),
        [r for r in latest_by_id.values() if "cola" in r],
    )


def test_cases_are_deduplicated_only_within_each_file(spark, files, data_dir):
    dedup_columns = (*schemas.CASES.exported, "source_file")
    first_by_key = {
        tuple(map(record.get, dedup_columns)): record
        for record in reversed(get_accepted_records(files, landing.CASE_FOLDER))
    }
    assert_same_records(
        loading.load_case_folder(spark, data_dir), first_by_key.values()
    )


def test_unknown_agent_columns_are_unpivoted_to_states(spark, files, data_dir):
    latest_by_key = {
        tuple(map(record.get, AGENT_INTERVAL_KEY)): record
        for record in get_accepted_records(files, landing.AGENT_FOLDER)
    }
    expected = [
        record
        | {
            "state": name.replace("_", " "),
            "seconds": float(value) if value.replace(".", "").isdigit() else None,
        }
        for record in latest_by_key.values()
        for name, value in record.items()
        if name not in (*AGENT_INTERVAL_KEY, *NON_STATE_COLUMNS, *LINEAGE_COLUMNS)
    ]
    assert ("reunion time", 12.5) in {
        (record["state"], record["seconds"]) for record in expected
    }
    assert_same_records(loading.load_agent_folder(spark, data_dir), expected)


def test_reports_header_drift(spark, files, data_dir):
    readable_files = [
        (f, folder)
        for f, folder, status, *_ in classify_files(files)
        if status in ("accepted", "missing_columns")
    ]
    file_counts = Counter(folder for _, folder in readable_files)
    files_by_column = defaultdict(set)
    header_variants = defaultdict(set)
    for f, folder in readable_files:
        for name, header in zip(f.names(), f.table()[0], strict=True):
            files_by_column[folder, name].add(f)
            header_variants[folder, name].add(header)
    dates_by_column = {
        key: [f.file_date for f in column_files]
        for key, column_files in files_by_column.items()
    }
    expected = [
        (
            *key,
            len(dates),
            len(dates) / file_counts[key[0]],
            len(header_variants[key]),
            min(dates),
            max(dates),
        )
        for key, dates in dates_by_column.items()
    ]
    assert_same_rows(loading.export_header_drift(spark, data_dir).collect(), expected)


def test_reads_cells_from_sample_workbooks(spark, files, data_dir):
    expected = [
        (f.file_path, *cell)
        for f in files
        if f.file_path.lower().endswith(".xlsx")
        for cell in f.cells()
    ]
    assert_same_rows(loading.workbook_cells(spark, data_dir).collect(), expected)


def test_reads_cells_from_edge_case_workbook(spark, tmp_path):
    shared_strings = "<si><r><t>a &amp; </t></r><r><t>b_x000D_\n_x005F_x0041_</t></r><rPh><t>reading</t></rPh></si>"
    shared_strings += "<si><t/></si>"
    sparse_sheet = '<row r="3"><c r="B3" t="s"><v>0</v></c><c t="s"><v>1</v></c><c r="AA3"><f>1+1</f><v>2.50</v></c></row>'
    content = make_workbook_bytes(
        {"First": sparse_sheet, "Second": make_sheet_xml([[], [None, " x "]])},
        shared_strings,
    )
    data_dir = write_inputs(
        tmp_path / "in",
        export_files=[
            {"file_path": "a.xlsx", "content": content},
            {"file_path": "cut.xlsx", "content": content[:-40]},
        ],
    )
    second_sheet_cell = (2, "Second", 2, 2, " x ")
    cells_df = loading.workbook_cells(
        spark, data_dir, quarantine_dir=str(tmp_path / "q")
    ).drop("file_path")
    assert rows_of(cells_df) == [
        (1, "First", 3, 2, "a & b\r\n_x0041_"),
        (1, "First", 3, 27, "2.50"),
        second_sheet_cell,
    ]
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/q/unreadable_workbooks.parquet"), "file_path"
    ) == [("cut.xlsx",)]
    assert rows_of(
        loading.workbook_cells(spark, data_dir, sheet="Second").drop("file_path")
    ) == [second_sheet_cell]


def test_intake_counts_each_file_exactly_once_across_restart(
    spark, files, data_dir, tmp_path
):
    daily_stats = defaultdict(list)
    for f, folder, status, _, record_count in classify_files(files):
        daily_stats[folder, status, f.file_date.date()].append(
            (1, len(f.content), record_count or 0)
        )
    expected = [
        (*key, *map(sum, zip(*counts, strict=True)))
        for key, counts in daily_stats.items()
    ]
    for _ in range(2):
        assert_same_rows(
            intake.stream_export_intake(spark, data_dir, str(tmp_path)).collect(),
            expected,
        )

    stored_df = (
        intake.records_table(spark, str(tmp_path), landing.CONTACT_FOLDER)
        .read()
        .drop("others")
    )
    assert_same_records(stored_df, get_accepted_records(files, landing.CONTACT_FOLDER))
    rejected = sorted(
        (f.file_path, status)
        for f, _, status, *_ in classify_files(files)
        if status != "accepted"
    )
    assert (
        rows_of(
            intake.quarantine_table(spark, str(tmp_path)).read(), "file_path", "status"
        )
        == rejected
    )


def test_returns_empty_table_when_no_valid_files(spark, tmp_path):
    result_df = loading.load_contact_folder(spark, write_inputs(tmp_path))
    assert result_df.isEmpty()
    assert result_df.columns == schemas.CONTACTS.schema.names
