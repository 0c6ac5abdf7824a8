"""Tests for chunked workbook parsing. The workbooks are synthetic, and some are deliberately corrupted."""

import tracemalloc
from datetime import datetime

import pytest

from queuelight.plans import loading
from queuelight.sources import landing, schemas
from queuelight.sources.workbooks import (
    PART_CHARACTERS,
    ReadOptions,
    iter_workbook_parts,
)
from queuelight.streaming import intake
from tests.export_files import make_sheet_xml, make_workbook_bytes
from tests.support import rows_of, write_inputs


def read_cells(content, options):
    return [
        cells
        for part in iter_workbook_parts(content, options)
        for _, cells in part["rows"]
    ]


def calls(count):
    return [
        schemas.CONTACTS.required,
        *([f"call {n}", "Voz", "q" * 40] for n in range(1, count + 1)),
    ]


def test_peak_memory_does_not_grow_with_sheet_row_count():
    def measure_peak_bytes(row_count):
        content = make_workbook_bytes({"S": make_sheet_xml(calls(row_count))})
        rows_read = 0
        tracemalloc.start()
        for part in iter_workbook_parts(content, ReadOptions()):
            assert (
                part["rows_before"] == rows_read
                and len(str(part["rows"])) < 2 * PART_CHARACTERS
            )
            rows_read += len(part["rows"])
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert rows_read == row_count + 1
        return peak

    assert measure_peak_bytes(40_000) < 1.5 * measure_peak_bytes(2000)


def test_parses_only_selected_sheet():
    content = make_workbook_bytes(
        {
            "1": "<row><never closed>",
            "Sales": make_sheet_xml([["a"]]),
            "Notes": make_sheet_xml([["b"]]),
        }
    )
    assert (
        read_cells(content, ReadOptions("Sales"))
        == read_cells(content, ReadOptions(2))
        == [["a"]]
    )
    assert (
        list(iter_workbook_parts(content, ReadOptions(4)))
        == list(iter_workbook_parts(content, ReadOptions("2")))
        == [{"rows": []}]
    )
    assert (
        list(iter_workbook_parts(content, ReadOptions(1)))
        == list(iter_workbook_parts(content, ReadOptions()))
        == [{}]
    )
    with pytest.raises(ValueError, match="from 1"):
        landing.CONTACT_FOLDER.read_with(sheet=0)


@pytest.mark.parametrize(
    ("number_format", "stored", "expected"),
    [
        (14, "45296", "2024-01-05 00:00:00"),
        (22, "45296.33541666666", "2024-01-05 08:03:00"),
        (21, "0.5", "12:00:00"),
        (21, "1.1574074074074073E-5", "00:00:01"),
        (14, "59", "1900-02-28 00:00:00"),
        (14, "61", "1900-03-01 00:00:00"),
        (22, "2958465.999988426", "9999-12-31 23:59:59"),
        ('[$-240A]d "de" mmmm;@', "45296.5", "2024-01-05 12:00:00"),
        *(
            (14, invalid_serial, invalid_serial)
            for invalid_serial in ("-1", "2958466", "1E+300", "NaN")
        ),
        *(
            (fmt, "1.5", "1.5")
            for fmt in (0, 2, 46, "General", "[h]:mm", '0.0 "days"', "[Red]0.00\\ \\m")
        ),
    ],
)
def test_number_format_determines_whether_cell_is_parsed_as_datetime(
    number_format, stored, expected
):
    content = make_workbook_bytes(
        {"S": make_sheet_xml([[(stored, 1), stored]])}, formats=[0, number_format]
    )
    assert read_cells(content, ReadOptions(date_layouts={})) == [[expected, stored]]
    assert read_cells(content, ReadOptions()) == [[stored, stored]]


def test_timestamp_column_formats_numeric_cells_and_preserves_text():
    header = [" Marca de tiempo de desconexión", "Duración del contacto"]
    sheet = make_sheet_xml([header, [43834.5, 43834.5], ["43834.5", (1, 1)]])
    sheet += '<row><c t="d"><v>2024-03-01T07:05</v></c></row>'
    content = make_workbook_bytes({"S": sheet}, from_1904=True)
    assert read_cells(
        content, landing.CONTACT_FOLDER.read_with(date_cells=True).reading
    ) == [
        header,
        ["05/01/2024 12:00", "43834.5"],
        ["43834.5", "1904-01-02 00:00:00"],
        ["01/03/2024 07:05"],
    ]


def test_multipart_workbook_is_counted_once_and_partially_corrupt_one_loads_no_rows(
    spark, tmp_path
):
    sheet = make_sheet_xml([[], *calls(3000)])
    xml_by_name = {
        "long": sheet,
        "late": sheet + "<row><never closed>",
        "other": make_sheet_xml([["x"], *calls(3000)]),
    }
    file_date = datetime(2024, 5, 1)
    files = [
        {
            "file_path": f"contactos/{name}.xlsx",
            "file_date": file_date,
            "content": make_workbook_bytes({"S": xml}),
        }
        for name, xml in xml_by_name.items()
    ]
    data_dir = write_inputs(tmp_path / "in", export_files=files)

    validation_df = loading.export_schema_gate(spark, data_dir)
    assert rows_of(validation_df, "status", "data_rows") == [
        ("accepted", 3000),
        ("missing_columns", None),
        ("unreadable", None),
    ]
    expected = [("long.xlsx", n, f"call {n}") for n in range(1, 3001)]
    assert (
        rows_of(
            loading.load_contact_folder(spark, data_dir),
            "source_file",
            "row_no",
            "id_de_contacto",
        )
        == expected
    )
    assert set(
        rows_of(loading.export_header_drift(spark, data_dir), "files", "share")
    ) == {(1, 0.5)}
    cell_counts = dict(
        loading.workbook_cells(spark, data_dir)
        .groupBy(landing.file_name())
        .count()
        .collect()
    )
    assert cell_counts == {"long.xlsx": 9010, "other.xlsx": 9011}

    totals_df = intake.stream_export_intake(spark, data_dir, f"{tmp_path}/state")
    sizes = [len(file["content"]) for file in files]
    assert rows_of(totals_df, "status", "files", "size_bytes", "records") == [
        ("accepted", 1, sizes[0], 3000),
        ("missing_columns", 1, sizes[2], 0),
        ("unreadable", 1, sizes[1], 0),
    ]
    assert (
        intake.records_table(spark, f"{tmp_path}/state", landing.CONTACT_FOLDER)
        .read()
        .count()
        == 3000
    )
