"""Tests for the command-line interface."""

from datetime import date

import pytest

from queuelight.cli import load_settings, main
from queuelight.jobs import JOBS
from queuelight.settings import FcrRules, Settings
from tests.export_files import make_sheet_xml, make_workbook_bytes
from tests.support import rows_of, write_inputs


def test_list_shows_every_job_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)
    assert all(description.endswith(".") for _, description in lines)


def test_run_uses_as_of_date(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in", crm_cases=[{"radicado": "1", "fecha_de_inicio": "2025-01-01"}]
    )
    main(
        [
            "run",
            "case_untouched_age",
            data_dir,
            "--as-of",
            "2025-01-11",
            "--out",
            str(tmp_path / "out"),
        ]
    )
    assert rows_of(
        spark.read.parquet(str(tmp_path / "out")), "days_untouched", "untouched_bucket"
    ) == [(10, "8 - 10 Días")]


def test_run_rejects_option_unsupported_by_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "null_profile", "anywhere", "--to", "somewhere"])
    assert "null_profile does not take --to" in capsys.readouterr().err


def test_loads_settings_from_toml_file(tmp_path):
    path = tmp_path / "site.toml"
    path.write_text(
        'as_of = 2025-02-03\ntidy_keys = true\ntest_customers = ["1"]\n[fcr]\nchannels = ["voz"]\n'
    )
    expected = Settings(
        as_of=date(2025, 2, 3),
        tidy_keys=True,
        test_customers=("1",),
        fcr=FcrRules(channels=("voz",)),
    )
    assert load_settings(path) == expected
    assert abs((load_settings(None).as_of - date.today()).days) <= 1


def test_selects_sheet_by_name_or_position(spark, tmp_path):
    content = make_workbook_bytes(
        {"2": make_sheet_xml([["named"]]), "Other": make_sheet_xml([[(45296, 1)]])}
    )
    data_dir = write_inputs(
        tmp_path / "in", export_files=[{"file_path": "a.xlsx", "content": content}]
    )
    for run_id, (sheet, expected) in enumerate(
        {"2": "named", "#2": "2024-01-05 00:00:00"}.items()
    ):
        main(
            [
                "run",
                "workbook_cells",
                data_dir,
                "--sheet",
                sheet,
                "--date-cells",
                "--out",
                f"{tmp_path}/{run_id}",
            ]
        )
        assert rows_of(spark.read.parquet(f"{tmp_path}/{run_id}"), "value") == [
            (expected,)
        ]


def test_status_shows_published_tables(spark, tmp_path, capsys):
    main(
        [
            "run",
            "dim_skills",
            write_inputs(tmp_path / "in", skills=[{"id_skill": 1}]),
            "--to",
            f"{tmp_path}/bi",
        ]
    )
    capsys.readouterr()
    main(["status", f"{tmp_path}/bi"])
    assert "|2|dim_skills|1|NULL|" in capsys.readouterr().out.replace(" ", "")
