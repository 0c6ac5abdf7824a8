"""Boundary tests for the business rules, with hand-calculated expected values. Names and IDs are synthetic."""

from datetime import date, datetime, timedelta

import pytest

from queuelight.functions.workdays import WorkCalendar
from queuelight.plans import service
from queuelight.plans.warehouse import Warehouse
from queuelight.reports.follow_up import find_next_answered_contact
from queuelight.settings import Settings
from queuelight.sources import schemas
from queuelight.tables import (
    cases,
    catalogues,
    contacts,
    intervals,
    roster,
    surveys,
    taxonomy,
    tickets,
)
from tests.support import exported, make_df, rows_of, write_inputs

TODAY = date(2024, 1, 31)
HEADERS = [
    "PRODUCTO",
    "TIPO",
    "SUBTIPO",
    "PRI",
    "¿Debe quedar predefinido?",
    "Nuevo ANS",
    "Tipo de día",
    "ANS/SLA",
    "BO A QUE PERTENECE",
]


@pytest.fixture
def calendar(spark) -> WorkCalendar:
    return WorkCalendar([date(2024, 1, 1), date(2024, 1, 8), date(2024, 1, 20)])


def collect_in_order(df, *columns):
    return [
        row[1:] if len(columns) > 1 else row[1]
        for row in rows_of(df, "row_no", *columns)
    ]


def test_parses_taxonomy_below_banner_rows(spark):
    reason = [
        "póliza",
        "queja",
        "cobro",
        None,
        "dejar FCR sí",
        "3.9",
        "HÁBILES",
        "de 2 a 5 días hábiles",
    ]
    sheet = [
        ["title", "", "x"],
        ["note"],
        [None, None, "banner"],
        HEADERS,
        reason,
        ["section"],
        reason,
        [None, "b", "c", "p", None, "x", None, "48 horas"],
    ]
    rows = [{"folder": "current", "cells": cells} for cells in sheet]
    rows += [
        {"folder": "current", "source_file": "short.xlsx", "cells": cells[:-1]}
        for cells in [HEADERS] * 3
    ]
    sheets_df = exported(spark, schemas.TAXONOMY_SHEETS, rows)
    assert rows_of(taxonomy.build_current_taxonomy(sheets_df)) == [
        (1, "Poliza", "Queja", "Cobro", "N/A", "SI", 3, "Habiles", "N/A", 5, "Habiles"),
        (2, None, "B", "C", "P", "N/A", 0, "Calendario", "N/A", 0, "Calendario"),
    ]
    assert rows_of(taxonomy.find_skipped_workbooks(sheets_df, "current")) == [
        ("short.xlsx", "BO A QUE PERTENECE")
    ]


def test_invalid_holiday_dates_are_logged_and_skipped(spark, caplog):
    lookup_df = exported(
        spark,
        schemas.LOOKUP_LISTS,
        [
            {"list_name": "holidays", "fecha": day}
            for day in ("8/1/2024", "31/2/2024", None)
        ],
    )
    assert catalogues.build_work_calendar(lookup_df).holidays == [date(2024, 1, 8)]
    assert "2 unreadable holiday dates, the first in row 2" in caplog.text


def test_settings_control_roster_filtering_and_deduplication(spark):
    employees = [
        ("a@x", "ana", "Pre-RETIRO"),
        ("b@x", "bo", "ACTIVO"),
        ("b@x", "bo2", None),
        (None, "cy", None),
        ("d@x", "bo", ""),
    ]
    rows = [
        {
            "correo_corporativo": email,
            "vista_360": login,
            "estado": status,
            "sheet_date": TODAY,
        }
        for email, login, status in employees
    ]
    roster_df = exported(
        spark,
        schemas.ROSTER,
        [*rows, {"correo_corporativo": "old@x", "sheet_date": date(2024, 1, 30)}],
    )
    active_staff_df = roster.build_staff_dimension(roster_df)
    assert rows_of(active_staff_df, "roster_id", "corporate_email", "status") == [
        (1, "b@x", "Activo"),
        (2, "d@x", "-"),
    ]
    all_staff_df = roster.build_staff_dimension(
        roster_df, Settings(leaver_statuses=(), roster_key="login")
    )
    assert rows_of(all_staff_df, "roster_id", "login") == [
        (1, "ana"),
        (2, "bo"),
        (3, "bo2"),
        (4, "cy"),
    ]


def test_nulls_do_not_trigger_fcr_exclusions(spark):
    voice_case = {
        "canal_de_atencion": "telefónico",
        "tipo": "QUEJAS",
        "se_resolvio_el_contacto": "sí",
    }
    rows = [
        voice_case,
        voice_case | {"se_resolvio_el_contacto": None},
        voice_case | {"skill": "Buzón_Clientes"},
        voice_case | {"producto": "unknown"},
    ]
    taxonomy_df = make_df(
        spark,
        "level_1 string, level_2 string, level_3 string, taxonomy_id long, fcr_marker string",
        [(None, "Quejas", None, 1, "SI")],
    )
    cleaned_df = tickets.clean_service_cases(
        exported(spark, schemas.CASES, [*rows, voice_case | {"subtipo": "PRUEBAS PCO"}])
    )
    flagged_df = cases.with_fcr_flags(
        taxonomy.join_taxonomy(cleaned_df, taxonomy_df, ["fcr_marker"])
    )
    flags = collect_in_order(
        flagged_df, "fcr_eligible", "fcr_misclassified", "fcr_disagrees"
    )
    assert flags == [(1, 1, 0), (1, 1, 1), (0, 0, 0), (1, 0, 0)]


def test_compliance_at_and_above_target(spark, calendar):
    friday = date(2024, 1, 5)
    tuesday = date(2024, 1, 9)
    examples = {
        (friday, tuesday, "Habiles", 1, 9): (1, "Cumple"),
        (friday, tuesday, "Calendario", 8, 9): (9, "No Cumple"),
        (friday, tuesday, None, None, -2): (0, "No Cumple"),
        (tuesday, friday, "Habiles", 0, 9): (0, "Cumple"),
        (None, tuesday, "Habiles", 1, 9): (None, None),
        (friday, None, "Habiles", 1, 9): (17, None),
    }
    schema = "row_no int, start_date date, end_date date, ans_day_type string, ans_days long, en_dias long"
    cases_df = make_df(spark, schema, [(n, *row) for n, row in enumerate(examples)])
    cases_df = cases_df.selectExpr(
        "*",
        "end_date AS closed_at",
        "ans_day_type AS sla_day_type",
        "ans_days AS sla_days",
    )
    compliance_df = cases.with_compliance(cases_df, calendar, TODAY)
    assert collect_in_order(compliance_df, "ans_elapsed", "ans_verdict") == list(
        examples.values()
    )
    assert collect_in_order(compliance_df, "sla_elapsed", "sla_verdict") == list(
        examples.values()
    )


def test_traffic_light_and_due_bucket_boundaries(spark, calendar):
    examples = {
        (0, 4): (None, "4 - 5 Días"),
        (2, 4): ("Verde", "2 - 3 Días"),
        (3, 4): ("Amarillo", "0 - 1 Día"),
        (4, 4): ("Rojo", "0 - 1 Día"),
        (5, 4): ("Negro", "Vencido"),
        (1, 10): ("Verde", "8 - 9 Días"),
        (1, 11): ("Verde", ">=10 Días"),
        (1, 0): (None, "Vencido"),
        (1, None): (None, ">=10 Días"),
    }
    schema = "row_no int, start_date date, ans_days long, ans_day_type string, closed_at date"
    cases_df = make_df(
        spark,
        schema,
        [
            (n, TODAY - timedelta(age), target, None, None)
            for n, (age, target) in enumerate(examples)
        ],
    )
    backlog_df = cases.with_backlog_status(cases_df, calendar, TODAY)
    assert collect_in_order(backlog_df, "traffic_light", "due_bucket") == list(
        examples.values()
    )


def test_comment_timestamps_sort_as_strings_unless_chronological(spark):
    rows = [("1", "dated", "2024-01-02T10:00:00Z"), ("1", "undated", None)]
    rows += [
        ("2", "later text", "2024-01-02T10:00:00Z"),
        (" 2", "later time", "2024-01-02T09:00:00-05:00"),
        ("-", "orphan", None),
    ]
    comments_df = exported(
        spark,
        schemas.COMMENTS,
        [
            {"radicado": i, "comentario": text, "fecha_comentario": ts}
            for i, text, ts in rows
        ],
    )
    assert rows_of(tickets.get_latest_comments(comments_df), "case_id", "comment") == [
        ("1", "undated"),
        ("2", "later text"),
    ]
    chronological_df = tickets.get_latest_comments(comments_df, chronological=True)
    assert rows_of(chronological_df, "case_id", "comment") == [
        ("1", "dated"),
        ("2", "later time"),
    ]


@pytest.fixture
def identified(spark):
    day = datetime(2024, 1, 5)
    contact_events = [
        ("a", 9, "Voz", 1),
        ("a", 10, "Chat", 2),
        ("a", 23.99, "Voz", 1),
        ("a", 24.01, "Voz", 1),
        (None, 1, "Voz", None),
        (None, 2, "Voz", None),
    ]
    rows = [
        (str(n), customer_id, day + timedelta(hours=hour), channel, taxonomy_id, None)
        for n, (customer_id, hour, channel, taxonomy_id) in enumerate(contact_events)
    ]
    schema = "contact_id string, customer_id string, started_at timestamp_ntz, channel string, taxonomy_id long"
    df = make_df(
        spark,
        f"{schema}, method string",
        [*rows, ("9", "a", day, "Chat", 1, "Transferir")],
    )
    return df.selectExpr(
        "*",
        "to_date(started_at) AS start_date",
        "concat('Razon ', taxonomy_id) AS level_3",
    )


def test_repeat_measures_reset_at_midnight_and_group_null_customer_ids(identified):
    measures_df = contacts.compute_repeat_measures(identified)
    assert rows_of(
        measures_df, "contact_id", "is_repeat", "is_recontact", "voice_to_chat"
    ) == [
        ("0", 0, 0, 1),
        ("1", 1, 0, 1),
        ("2", 1, 1, 1),
        ("3", 0, 0, 0),
        ("4", 0, 0, 0),
        ("5", 1, 1, 0),
    ]


@pytest.mark.parametrize(
    ("settings", "kept"),
    [
        (Settings(pool_unidentified=False), "0123"),
        (Settings(test_customers=("a",)), "45"),
        (Settings(test_reasons=("RAZÓN 1",)), "145"),
    ],
)
def test_settings_exclude_contacts_from_repeat_measures(identified, settings, kept):
    assert rows_of(
        identified.filter(contacts.is_repeat_eligible(settings)), "contact_id"
    ) == [(n,) for n in kept]


def test_billable_hours_include_both_boundaries_and_weekends(spark, calendar):
    examples = {
        "09T07:59": "NO",
        "09T08:00": "SI",
        "09T20:00": "SI",
        "09T20:30": "NO",
        "07T12:00": "SI",
        "08T12:00": "NO",
        "?": "NO",
    }
    rows = [
        {
            "startinterval": f"2024-01-{interval_start}:00.000-05:00",
            "bano_time": 0.0,
            "coaching_time": float("nan"),
            "occupancy": 1.0,
        }
        for interval_start in examples
    ]
    states_df = intervals.agent_states(
        intervals.agent_intervals(exported(spark, schemas.AGENT_INTERVALS, rows)),
        calendar,
    )
    assert collect_in_order(states_df, "state", "seconds", "billable") == [
        ("bano time", 0.0, billable) for billable in examples.values()
    ]


def test_survey_answers_are_mapped_per_questionnaire(spark):
    rows = [
        {
            "sessionid": "s",
            "questionnaire": n,
            "question1": "1",
            "question2": "2",
            "question3": "3",
        }
        for n in (2, 3, 4, 5)
    ]
    answers = collect_in_order(
        surveys.normalize_surveys(exported(spark, schemas.SURVEYS, rows)),
        "satisfaction",
        "ease",
        "empathy",
        "solved",
    )
    assert answers == [
        ("1", "2", None, "3"),
        ("2", None, "1", "3"),
        ("3", None, "2", "1"),
    ]


def test_case_facts_apply_key_normalization_and_deduplication_settings(spark, tmp_path):
    case = {
        "radicado": "1",
        "id_llamada_de_contacto": "K",
        "canal_de_atencion": "Chat",
        "skill": "Garantías",
    }
    data_dir = write_inputs(
        tmp_path,
        crm_cases=[case, case | {"source_file": "later.csv"}],
        contacts=[{"id_de_contacto": "k", "cola": "q", "agente": "ANA@x"}],
        roster=[{"correo_corporativo": "a", "vista_360": "ana@x", "sheet_date": TODAY}],
        skills=[{"canal_habilitado": "chat", "colas_que_contiene": "Garantías"}],
    )
    columns = ("source_file", "roster_id", "skill_id")
    default_df = Warehouse(spark, data_dir).case_facts
    assert rows_of(default_df, *columns) == [
        ("export.csv", None, None),
        ("later.csv", None, None),
    ]
    corrected_df = service.fact_cases(
        spark, data_dir, settings=Settings(tidy_keys=True, one_row_per_case=True)
    )
    assert rows_of(corrected_df, *columns) == [("later.csv", 1, 1)]


def test_abandoned_contact_matches_follow_up_within_24_hours_inclusive(
    spark, tiny_groups
):
    calls = [
        ("a", "1", "1/1/2024 8:59", None, None),
        ("b", " 1 ", "1/1/2024 9:00", None, "Entrante"),
        ("c", "1", "1/1/2024 10:00", None, "Saliente"),
        ("d", "1", "2/1/2024 9:00", "ana", "Devolución de llamada"),
        ("e", "1", "2/1/2024 9:00", "ana", "Entrante"),
        ("f", "1", "2/1/2024 9:00", None, None),
        ("g", "2", "2/1/2024 9:00", None, None),
        ("h", "2", "2/1/2024 9:05", "", None),
        ("i", "-", "2/1/2024 9:00", None, None),
        ("j", "-", "2/1/2024 9:01", "ana", None),
    ]
    columns = "id_de_contacto numero_de_telefono_del_cliente marca_de_tiempo_de_inicio agente metodo_de_iniciacion"
    contacts_df = exported(
        spark,
        schemas.CONTACTS,
        [dict(zip(columns.split(), call, strict=True)) for call in calls],
    )
    follow_ups_df = find_next_answered_contact(contacts.parse_contacts(contacts_df))
    assert rows_of(
        follow_ups_df, "contact_id", "follow_up_id", "gap_seconds", "outcome"
    ) == [
        ("a", None, None, "lost"),
        ("b", "d", 86_400, "called_back"),
        ("f", "d", 0, "called_back"),
        ("g", "h", 300, "came_back"),
        ("i", None, None, "no_phone"),
    ]
