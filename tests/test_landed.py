"""Test loading landed files directly into stored and published tables, using synthetic files."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from queuelight.plans.ingest import STAFF_FOLDER, ingest_folder
from queuelight.plans.landed import (
    keep_extra_columns,
    load_sales_feeds,
    load_staff_sheets,
    refresh_from_files,
)
from queuelight.plans.service import fact_queue_kpis
from queuelight.plans.warehouse import Warehouse
from queuelight.settings import DEFAULTS
from queuelight.sinks.publishing import read_published
from queuelight.sources import landing, schemas
from queuelight.sources.folders import read_landing_area
from tests.export_files import make_csv_bytes, make_sheet_xml, make_workbook_bytes
from tests.support import rows_of, write_inputs
from tests.test_ingest import MODIFIED_AT, write_with_mtime, stored

CONTACT_ROW = ["c1", "Voz", "q", "ana", "3/1/2024 9:00", *[""] * 5]
FILES = {
    "contactos/a.csv": make_csv_bytes(
        [
            [*schemas.CONTACTS.required, " Año.Fiscal ", "ROW NO"],
            *[[*CONTACT_ROW, "ñu", "7"]] * 2,
        ]
    ),
    "contactos/b.csv": make_csv_bytes(
        [
            [*schemas.CONTACTS.required, "Número de esperas"],
            ["c2", "Voz", "q", "bo", "NA"],
        ]
    ),
    "contactos/empty.csv": b"",
    "contactos/old/a.csv": b"x",
    "crm/header_only.csv": make_csv_bytes([landing.CASE_FOLDER.exact_headers]),
    "auxiliares/a.csv": make_csv_bytes(
        [
            [*schemas.AGENT_INTERVALS.required, "Work date"],
            ["ANA", "2024-01-05T08:00", "", "60", "x", *[""] * 6, "9"],
        ]
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    files = [
        {"file_path": path, "file_date": MODIFIED_AT, "content": content}
        for path, content in FILES.items()
    ]
    staff = [
        {
            "sheet_date": date(2024, 1, 2),
            "vista_360": "ana",
            "correo_corporativo": "ana@example.org",
        }
    ]
    return write_inputs(
        tmp_path_factory.mktemp("landed"), export_files=files, roster=staff
    )


def test_refresh_gives_same_results_for_archive_and_landing_dir(
    spark, data_dir, tmp_path
):
    for path, content in FILES.items():
        write_with_mtime(tmp_path / "landing" / path, content)
    for landing_dir in (None, str(tmp_path / "landing")):
        report_df = refresh_from_files(
            spark,
            data_dir,
            [tmp_path / "one", tmp_path / "two"],
            landing_dir=landing_dir,
        )
        assert rows_of(report_df) == [
            ("auxiliares", "fact_agent_states", 1, 1, 0, 1, 2, 2, date(2024, 1, 5)),
            ("contactos", "fact_contacts", 4, 2, 2, 3, 2, 1, date(2024, 1, 3)),
            ("crm", "fact_cases", 1, 1, 0, 0, 0, 0, None),
        ]
        rejected = {
            row["file_path"]: row["status"]
            for row in stored(tmp_path / "one/rejected", "rejected_files")
        }
        assert rejected == {
            "contactos/empty.csv": "unreadable",
            "contactos/old/a.csv": "ignored",
        }
        states_df = read_published(spark, f"{tmp_path}/two/fact_agent_states")
        assert rows_of(states_df, "state", "seconds") == [
            ("agent idle time", 60.0),
            ("work date", 9.0),
        ]


def test_every_exported_column_is_stored_and_profiled(spark, data_dir, tmp_path):
    profile_rows = rows_of(
        keep_extra_columns(spark, data_dir, str(tmp_path), style="upper").filter(
            "folder = 'contactos'"
        )
    )
    assert len(profile_rows) == 12
    assert [
        row[1:]
        for row in profile_rows
        if row[2] != "required" or row[1] == "id_de_contacto"
    ] == [
        ("ano.fiscal", "extra", "ano.fiscal", "ANO.FISCAL", 2, 1, 4),
        ("id_de_contacto", "required", "id_de_contacto", "ID_DE_CONTACTO", 3, 2, 6),
        (
            "numero_de_esperas",
            "optional",
            "numero de esperas",
            "NUMERO DE ESPERAS",
            0,
            0,
            0,
        ),
    ]
    contacts = sorted(
        (row["source_file"], row["row_no"], row["ANO.FISCAL"])
        for row in stored(tmp_path, "contactos")
    )
    assert contacts == [("a.csv", 1, "ñu"), ("a.csv", 2, "ñu"), ("b.csv", 1, None)]


def test_loads_only_staff_sheets_with_all_required_columns(spark, tmp_path):
    header = schemas.ROSTER.exported
    staff_rows = [
        [{"vista_360": login, "fecha_retiro": 45296}.get(name) for name in header]
        for login in ("a", "a", "-")
    ]
    contents = {
        "02_01_2024.xlsx": make_workbook_bytes(
            {
                "Cover": make_sheet_xml([["x"]]),
                "Staff": make_sheet_xml([header, *staff_rows]),
            }
        ),
        "03_01_2024.xlsx": make_workbook_bytes(
            {"Staff": make_sheet_xml([header[:-1], staff_rows[0]])}
        ),
        "04_01_2024.xlsx": make_workbook_bytes(
            {"Other": make_sheet_xml([header, *staff_rows])}
        ),
    }
    for name, content in contents.items():
        write_with_mtime(tmp_path / "landing/personal" / name, content)
    landing_area = read_landing_area(
        spark, f"{tmp_path}/landing", [STAFF_FOLDER], DEFAULTS.zone
    )
    report = [
        row[1:]
        for row in rows_of(load_staff_sheets(landing_area, str(tmp_path), "Staff"))
    ]
    assert report == [
        ("accepted", None, 3, 1),
        ("missing_columns", "hoja", 0, 0),
        ("unreadable", None, 0, 0),
    ]
    dates = {
        (row["sheet_date"], row["fecha_retiro"]) for row in stored(tmp_path, "roster")
    }
    assert dates == {(date(2024, 1, 2), "05/01/2024")}


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    """Create a landing directory with files hidden from Spark, an empty file, a date cell, and wide and narrow files."""
    contact_header = schemas.CONTACTS.required
    agent_header = schemas.AGENT_INTERVALS.required
    extra_columns = [f"State {n}" for n in range(5001)]
    interval = ["2024-01-05T08:00", "", "60", *[""] * 7]
    contents = {
        "contactos/_marzo.csv": make_csv_bytes([contact_header, CONTACT_ROW]),
        "contactos/.abril.csv": make_csv_bytes(
            [contact_header, ["c2", *CONTACT_ROW[1:]]]
        ),
        "contactos/_mayo.xlsx": make_workbook_bytes(
            {
                "S": make_sheet_xml(
                    [contact_header, ["c3", *CONTACT_ROW[1:4], (45414.5, 2)]]
                )
            }
        ),
        "contactos/_empty.csv": b"",
        "contactos/_old/a.csv": make_csv_bytes([contact_header, CONTACT_ROW]),
        "auxiliares/good.csv": make_csv_bytes(
            [[*agent_header, "Yoga"], ["ana", *interval, "5"]]
        ),
        "auxiliares/wide.csv": make_csv_bytes(
            [
                [*agent_header, *extra_columns, "Yoga"],
                ["bo", *interval, *[""] * 5000, "7", "6"],
            ]
        ),
        "colas/wide.csv": make_csv_bytes(
            [
                [*schemas.QUEUE_INTERVALS.required, *extra_columns],
                ["Voz", "q", *[""] * 7, "3"],
            ]
        ),
    }
    root = tmp_path_factory.mktemp("awkward")
    for path, content in contents.items():
        write_with_mtime(root / path, content)
    return str(root)


EDGE_CASE_STATES = [
    ("ana", "agent idle time", 60.0),
    ("ana", "yoga", 5.0),
    ("bo", "agent idle time", 60.0),
    ("bo", "state 5000", 7.0),
    ("bo", "yoga", 6.0),
]


def assert_rejected_files_reported(folder):
    rejected = sorted(
        (row["file_path"], row["status"], row["file_date"])
        for row in stored(folder, "rejected_files")
    )
    assert rejected == [
        ("contactos/_empty.csv", "unreadable", MODIFIED_AT),
        ("contactos/_old/a.csv", "ignored", MODIFIED_AT),
    ]


def test_refresh_includes_hidden_and_wide_files(spark, data_dir, awkward_dir, tmp_path):
    report_df = refresh_from_files(
        spark, data_dir, [tmp_path], landing_dir=awkward_dir, date_cells=True
    )
    assert rows_of(report_df)[:2] == [
        ("auxiliares", "fact_agent_states", 2, 2, 0, 2, 5, 2, date(2024, 1, 5)),
        ("contactos", "fact_contacts", 5, 3, 2, 3, 3, 3, date(2024, 5, 2)),
    ]
    assert_rejected_files_reported(tmp_path / "rejected")
    states_df = read_published(spark, f"{tmp_path}/fact_agent_states")
    assert rows_of(states_df, "agent", "state", "seconds") == EDGE_CASE_STATES


def test_wide_file_columns_are_stored_in_map_and_profiled(
    spark, data_dir, awkward_dir, tmp_path
):
    profile_rows = keep_extra_columns(
        spark, data_dir, str(tmp_path), landing_dir=awkward_dir
    ).collect()
    non_null_counts = {
        (row.folder, row.column_name): row.filled for row in profile_rows
    }
    assert len(non_null_counts) == len(profile_rows) == 10 + 11 + 5001 + 1
    assert [
        non_null_counts["auxiliares", name]
        for name in ("yoga", "state_0", "state_5000")
    ] == [2, 0, 1]
    assert_rejected_files_reported(tmp_path)

    intervals = sorted(stored(tmp_path, "auxiliares"), key=lambda row: row["agent"])
    assert [(row["yoga"], row["other_columns"]) for row in intervals] == [
        ("5", []),
        ("6", [("state_5000", "7")]),
    ]
    expected_wide_file = {
        "file_path": "auxiliares/wide.csv",
        "width": 5013,
        "surplus_columns": 5001,
    }
    assert stored(tmp_path, "wide_auxiliares_files") == [expected_wide_file]
    start_times = sorted(
        row["marca_de_tiempo_de_inicio"] for row in stored(tmp_path, "contactos")
    )
    assert start_times == ["3/1/2024 9:00", "3/1/2024 9:00", "45414.5"]


def test_column_limit_applies_to_merged_schema_of_narrow_files(spark, tmp_path):
    def make_export_file(name, *extra_columns):
        content = make_csv_bytes(
            [
                [*schemas.CONTACTS.required, *extra_columns],
                [*CONTACT_ROW, *extra_columns],
            ]
        )
        return {
            "file_path": f"contactos/{name}.csv",
            "file_date": MODIFIED_AT,
            "content": content,
        }

    files = [
        make_export_file("a", "z", "a"),
        make_export_file("b", "z", "Other columns"),
        make_export_file("c", "numero_de_esperas"),
    ]
    profile_df = keep_extra_columns(
        spark,
        write_inputs(tmp_path, export_files=files),
        str(tmp_path),
        most_columns=12,
    )
    expected_counts = [
        ("a", 1),
        ("numero_de_esperas", 1),
        ("other_columns", 1),
        ("z", 2),
    ]
    assert (
        rows_of(profile_df.filter("role != 'required'"), "column_name", "filled")
        == expected_counts
    )
    extras_by_file = {
        row["source_file"]: (row["z"], dict(row["other_columns"]))
        for row in stored(tmp_path, "contactos")
    }
    assert extras_by_file == {
        "a.csv": ("z", {"a": "a"}),
        "b.csv": ("z", {"other_columns": "Other columns"}),
        "c.csv": (None, {}),
    }


def test_ingestion_preserves_all_measures_from_hidden_and_wide_files(
    spark, awkward_dir, tmp_path
):
    row_counts = {
        name: count
        for name, count in ingest_folder(spark, awkward_dir, str(tmp_path)).collect()
        if count
    }
    assert row_counts == {"contacts": 3, "agent_intervals": 2, "queue_intervals": 1}
    assert_rejected_files_reported(tmp_path)
    assert {row["file_path"] for row in stored(tmp_path, "wide_files")} == {
        "auxiliares/wide.csv",
        "colas/wide.csv",
    }
    assert (
        rows_of(
            Warehouse(spark, str(tmp_path)).agent_state_facts,
            "agent",
            "state",
            "seconds",
        )
        == EDGE_CASE_STATES
    )
    assert rows_of(fact_queue_kpis(spark, str(tmp_path)), schemas.MEASURES) == [
        ('{"state_0":"3"}',)
    ]


def test_loads_sales_by_extension_and_sheet_position_and_parses_date_cells(
    spark, tmp_path
):
    def make_feed_workbook(feed, *rows):
        return make_workbook_bytes(
            {
                "Cover": make_sheet_xml([["x"]]),
                "Any": make_sheet_xml([schemas.FEEDS[feed].exported, *rows]),
            }
        )

    booking = ["agency", "ok", "1", "flight", "10.005", "77"]
    contents = {
        "viajes/.a.xlsx": make_feed_workbook(
            "travel",
            [(45296, 1), (0.75, 3), *booking],
            ["2024-01-02", "08:00", *booking],
        ),
        "seguros/b.XLSM": make_feed_workbook(
            "insurance", [(45296.25, 2), "77", "0", "$ 1.000", "5"], ["45296", "77"]
        ),
        "seguros/c.xlsx": make_feed_workbook("vouchers"),
        "bonos/_one_sheet.xlsx": make_workbook_bytes(
            {"Only": make_sheet_xml([schemas.FEEDS["vouchers"].exported])}
        ),
        "bonos/d.csv": make_csv_bytes([schemas.FEEDS["vouchers"].exported]),
    }
    for path, content in contents.items():
        write_with_mtime(tmp_path / "landing" / path, content)
    report_df = load_sales_feeds(
        spark, f"{tmp_path}/landing", str(tmp_path), [".xlsx", "xlsm"], sheet=2
    )
    empty_stats = (0, 0, None, None, Decimal(0))
    sale_time = datetime(2024, 1, 5, 6)
    assert rows_of(report_df.drop("feed", "missing_columns")) == [
        ("bonos/_one_sheet.xlsx", "unreadable", *empty_stats),
        ("bonos/d.csv", "ignored", *empty_stats),
        ("seguros/b.XLSM", "accepted", 2, 1, sale_time, sale_time, Decimal(1005)),
        ("seguros/c.xlsx", "missing_columns", *empty_stats),
        (
            "viajes/.a.xlsx",
            "accepted",
            2,
            2,
            datetime(2024, 1, 2, 8),
            datetime(2024, 1, 5, 18),
            Decimal(20),
        ),
    ]
    assert list(stored(tmp_path, "sale_feeds")[0]) == schemas.SALES.schema.names
    assert len(stored(tmp_path, "rejected_sales_files")) == 3
