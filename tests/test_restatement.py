"""Test that the stored contact fact table matches a full rebuild after each incremental run."""

from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from queuelight.definitions import sql_definition
from queuelight.plans import restatement
from queuelight.plans.restatement import (
    contact_fact_table,
    incremental_refresh,
    update_contact_facts,
)
from queuelight.plans.warehouse import Warehouse
from queuelight.settings import DEFAULTS
from queuelight.sinks.stored import DailyTable
from queuelight.sources import schemas
from tests.support import (
    INPUTS,
    assert_matches_reference_sql,
    assert_same_rows,
    exported,
    rows_of,
    run_sql,
    write_inputs,
)


def compute_facts_before(
    data_dir: str, cutoff: datetime, snapshot_dir: Path
) -> dict[tuple, dict]:
    """Compute contact facts with the reference SQL, using the contact and case exports saved before the cutoff."""
    snapshot_dir.mkdir()
    for name in INPUTS:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        apply_cutoff = name in (schemas.CONTACTS.name, schemas.CASES.name)
        pq.write_table(
            table.filter(pc.field("file_date") < cutoff) if apply_cutoff else table,
            snapshot_dir / f"{name}.parquet",
        )
    columns, rows = run_sql(str(snapshot_dir), sql_definition("fact_contacts"))
    facts = (dict(zip(columns, row, strict=True)) for row in rows)
    return {
        tuple(
            map(fact.get, ("start_date", "contact_id", "skill_id", "roster_id"))
        ): fact
        for fact in facts
    }


def compute_restated_days(before: dict, after: dict):
    counts_by_day = defaultdict(Counter)
    for key in before.keys() | after.keys():
        old, new = before.get(key), after.get(key)
        if old != new:
            counts_by_day[key[0]][
                "added" if not old else "changed" if new else "removed"
            ] += 1
            counts_by_day[key[0]]["knock_on"] += bool(old and new) and all(
                old[n] == new[n] for n in ("source_file", "row_no")
            )
    for day, counts in counts_by_day.items():
        rows = [fact for key, fact in after.items() if key[0] == day]
        sums = (
            sum(row[name] or 0 for row in rows)
            for name in ("is_repeat", "is_recontact")
        )
        yield day, *(
            counts[name] for name in ("added", "removed", "changed", "knock_on")
        ), len(rows), *sums


def test_incremental_refresh_resumes_after_failure_and_matches_full_rebuilds(
    spark, rough_dir, tmp_path, monkeypatch
):
    cutoffs = [datetime(2024, 3, 27), datetime(2024, 4, 9), datetime(9999, 1, 1)]
    snapshots = [
        {},
        *(
            compute_facts_before(rough_dir, cutoff, tmp_path / str(n))
            for n, cutoff in enumerate(cutoffs)
        ),
    ]
    expected = [
        (run_no, *row)
        for run_no in (1, 2, 3)
        for row in compute_restated_days(*snapshots[run_no - 1 : run_no + 1])
    ]
    state_dir = f"{tmp_path}/state"
    original_replace = DailyTable.replace

    def fail_after_first_run(table, days, rows, note):
        if note["run_no"] > 1:
            raise OSError("lost")
        original_replace(table, days, rows, note)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(DailyTable, "replace", fail_after_first_run)
        incremental_refresh(spark, rough_dir, state_dir)
    table = contact_fact_table(spark, state_dir)
    assert_matches_reference_sql(table.read(), "fact_contacts", f"{tmp_path}/0")

    assert_same_rows(
        incremental_refresh(spark, rough_dir, state_dir).collect(), expected
    )
    assert_matches_reference_sql(table.read(), "fact_contacts", rough_dir)
    partition_dirs = sorted(Path(table.path).glob("data/*/start_date=*"))
    assert len(partition_dirs) == sum(row_count > 0 for *_, row_count, _, _ in expected)

    assert_same_rows(
        incremental_refresh(spark, rough_dir, state_dir).collect(), expected
    )
    assert sorted(Path(table.path).glob("data/*/start_date=*")) == partition_dirs


def test_late_rows_comments_and_staff_restate_only_affected_days(
    spark, tmp_path, monkeypatch
):
    original_replace = DailyTable.replace
    rebuilt_days = []

    def replace_spy(table, days, rows, note):
        rebuilt_days[:] = sorted(
            {day.day for (day,) in rows.select("start_date").collect()}
        )
        original_replace(table, days, rows, note)

    def make_contact(contact_id, day, hour, export_day, queue="q"):
        details = {
            "marca_de_tiempo_de_inicio": f"{day}/1/2024 {hour}:00",
            "agente": contact_id,
        }
        lineage = {
            "source_file": f"{export_day}.csv",
            "file_date": datetime(2024, 1, export_day),
        }
        return {"id_de_contacto": contact_id, "cola": queue} | details | lineage

    def run_update(contacts=(), case_contact_ids=(), **inputs):
        cases = [
            {
                "radicado": c,
                "id_llamada_de_contacto": c,
                "numero_documento_del_cliente": "7",
            }
            for c in case_contact_ids
        ]
        batches = exported(spark, schemas.CONTACTS, contacts), exported(
            spark, schemas.CASES, cases
        )
        warehouse = Warehouse(spark, write_inputs(tmp_path / "in", **inputs))
        report = update_contact_facts(warehouse, *batches, str(tmp_path)).last_note()[
            "restated"
        ]
        return sorted(
            (date.fromisoformat(row.pop("start_date")).day, *row.values())
            for row in report
        )

    monkeypatch.setattr(DailyTable, "replace", replace_spy)
    first_batch = [
        make_contact("a", 2, 9, 2),
        make_contact("b", 2, 10, 2),
        make_contact("c", 3, 9, 3),
        make_contact("d", 4, 9, 4),
        make_contact("e", 5, 9, 5),
    ]
    assert run_update(first_batch, case_contact_ids="be") == [
        (2, 2, 0, 0, 0, 2, 0, 0),
        *((day, 1, 0, 0, 0, 1, 0, 0) for day in (3, 4, 5)),
    ]

    # A late-arriving case makes b a repeat contact of a; c is removed; d moves to another day.
    late_report = run_update(
        [make_contact("c", 3, 9, 9, queue=None), make_contact("d", 6, 9, 9)],
        case_contact_ids="a",
    )
    assert late_report == [
        (2, 0, 0, 2, 2, 2, 1, 1),
        *((day, 0, 1, 0, 0, 0, 0, 0) for day in (3, 4)),
        (6, 1, 0, 0, 0, 1, 0, 0),
    ]
    assert rebuilt_days == [2, 6]

    # Replaying an old export is a no-op, but a new comment triggers a restatement.
    comments = [{"radicado": "e", "solucion": "refund"}]
    assert (run_update(first_batch[2:4], case_comments=comments), rebuilt_days) == (
        [(5, 0, 0, 1, 1, 1, 0, 0)],
        [5],
    )
    staff = [
        {
            "sheet_date": date(2024, 1, 9),
            "vista_360": "d",
            "correo_corporativo": "d@example.org",
        }
    ]
    assert (run_update(case_comments=comments, roster=staff), rebuilt_days) == (
        [(6, 1, 1, 0, 0, 1, 0, 0)],
        [2, 5, 6],
    )
    stored_df = contact_fact_table(spark, str(tmp_path)).read()
    assert rows_of(stored_df, "contact_id", "is_repeat", "solution", "roster_id") == [
        ("a", 0, None, None),
        ("b", 1, None, None),
        ("d", 0, None, 1),
        ("e", 0, "refund", None),
    ]


@pytest.mark.parametrize("has_digests", [True, False])
def test_stored_rows_are_compared_by_digest_when_available(
    spark, tmp_path, monkeypatch, has_digests
):
    original_replace = DailyTable.replace
    original_differences = restatement.differences
    scan_nodes = []

    def replace_without_digests(table, days, rows, note):
        original_replace(
            table,
            days,
            rows.drop("_digest"),
            {key: note[key] for key in ("run_no", "rules", "restated")},
        )

    def differences_spy(before, after, keys):
        scan_nodes.append(
            before._jdf.queryExecution().executedPlan().collectLeaves().head()
        )
        return original_differences(before, after, keys)

    contacts_df = exported(
        spark, schemas.CONTACTS, [{"id_de_contacto": "a", "cola": "q"}]
    )
    batches = contacts_df, exported(spark, schemas.CASES, [])
    warehouse = Warehouse(spark, write_inputs(tmp_path / "in"))
    monkeypatch.setattr(
        DailyTable,
        "replace",
        original_replace if has_digests else replace_without_digests,
    )
    monkeypatch.setattr(restatement, "differences", differences_spy)
    commit_metadata = [
        update_contact_facts(warehouse, *batches, str(tmp_path)).last_note()
        for _ in range(2)
    ]
    assert [len(metadata["restated"]) for metadata in commit_metadata] == [1, 0]
    assert (
        "routing_profile" in list(scan_nodes[-1].schema().fieldNames())
    ) != has_digests


def test_incremental_refresh_rejects_first_seen_contacts_setting(spark, tmp_path):
    with pytest.raises(ValueError, match="newest export"):
        incremental_refresh(
            spark,
            write_inputs(tmp_path),
            settings=replace(DEFAULTS, first_seen_contacts=True),
        )
