"""Test listing and reading files on disk, using synthetic file names and contents."""

import pytest
from pyspark.sql import functions as F

from queuelight.settings import DEFAULTS
from queuelight.sources import landing, listing, schemas
from queuelight.sources.folders import read_landing_area
from tests.export_files import make_csv_bytes, make_sheet_xml, make_workbook_bytes
from tests.support import configured, rows_of
from tests.test_ingest import MODIFIED_AT, write_with_mtime

NAMES = [
    "a",
    "_x",
    ".x",
    "_a=b",
    "_metadata",
    "_SUCCESS",
    "8:00",
    "_8:00",
    "_[1] {a,b}*",
    "._ñ+100% #?",
    "_${a}🙂",
]


def test_manifest_lists_every_file_and_is_paginated_on_driver(
    spark, tmp_path, monkeypatch
):
    contents = {
        f"{folder}{name}": name.encode()
        for folder in ("", "one/", "_two/.three/")
        for name in NAMES
    }
    contents |= {"one/empty": b"", "one/late._COPYING_": b"x"}
    for path, content in contents.items():
        write_with_mtime(tmp_path / path, content)
    (tmp_path / "nothing").mkdir()

    original_create_df = spark.createDataFrame
    page_sizes = []
    monkeypatch.setattr(
        spark,
        "createDataFrame",
        lambda page: page_sizes.append(len(page)) or original_create_df(page),
    )
    manifest_df = listing.list_files(spark, str(tmp_path), page_files=8)
    mtime_ms = (tmp_path / "a").stat().st_mtime_ns // 10**6
    assert rows_of(manifest_df) == sorted(
        (path, len(content), mtime_ms) for path, content in contents.items()
    )
    assert max(page_sizes) <= 8
    assert [len(page) for page in listing.paginate_paths(manifest_df, 20)] == [
        20,
        len(contents) - 20,
    ]
    assert listing.list_files(spark, f"{tmp_path}/nothing").isEmpty()
    assert rows_of(listing.list_files(spark, f"{tmp_path}/a")) == [("", 1, mtime_ms)]


@pytest.mark.parametrize("large_file_bytes", [1 << 30, 0])
def test_files_with_special_names_are_read_in_place(spark, tmp_path, large_file_bytes):
    root = tmp_path / "_landing [2024]"
    folders = [landing.CONTACT_FOLDER]
    for name in NAMES:
        write_with_mtime(
            root / f"contactos/{name}.csv",
            make_csv_bytes(
                [schemas.CONTACTS.required, *([name, n] for n in range(1, 60))]
            ),
        )
    paths_before = sorted(root.rglob("*"))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        landing_area = read_landing_area(
            spark, str(root), folders, DEFAULTS.zone, large_file_bytes, 25, page_files=5
        )
        records = rows_of(
            landing.records(landing_area.inspect(folders), ["id_de_contacto", "canal"])
        )
    assert records == sorted(
        (name, str(n), f"{name}.csv", MODIFIED_AT, n)
        for name in NAMES
        for n in range(1, 60)
    )
    assert sorted(root.rglob("*")) == paths_before


def test_excluded_and_oversized_files_are_reported_without_being_read(spark, tmp_path):
    table = [schemas.CONTACTS.required, ["a"]]
    folders = [landing.CONTACT_FOLDER.read_with(extensions=["xlsx", ".TXT"])]
    contents = {
        "contactos/wanted.txt": make_csv_bytes(table),
        "contactos/_other.csv": make_csv_bytes(table * 99),
        "contactos/huge.xlsx": make_workbook_bytes({"S": make_sheet_xml(table)}),
    }
    for path, content in contents.items():
        write_with_mtime(tmp_path / path, content)
    with configured(spark, {"spark.sql.sources.binaryFile.maxLength": 500}):
        status_df = landing.summarize_file_status(
            read_landing_area(spark, str(tmp_path), folders, DEFAULTS.zone).inspect(
                folders
            )
        )
    assert rows_of(
        status_df.select(landing.file_name(), "status", "data_rows", F.col("file_date"))
    ) == [
        ("_other.csv", "ignored", None, MODIFIED_AT),
        ("huge.xlsx", "unreadable", None, MODIFIED_AT),
        ("wanted.txt", "accepted", 1, MODIFIED_AT),
    ]
