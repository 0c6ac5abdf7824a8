"""Contacts (calls, chats and e-mails) and same-day repeat contact measures."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelight.functions.labels import flag, is_in
from queuelight.functions.numbers import number
from queuelight.functions.text import is_filled, is_present, tidy
from queuelight.functions.times import day_first_time
from queuelight.operators.dedup import LINEAGE_COLUMNS, keep_first, keep_latest
from queuelight.operators.joins import lookup
from queuelight.operators.windows import (
    count_where,
    first_non_null,
    with_window_measures,
    position,
)
from queuelight.settings import DEFAULTS, Settings
from queuelight.sources.schemas import CONTACTS
from queuelight.tables.taxonomy import LEVEL_COLUMNS, deduplicate_reasons, join_taxonomy
from queuelight.workspace import stage

VOICE = "Voz"
CHAT = "Chat"
TRANSFER = "Transferir"
OUTBOUND = "Saliente"
CALLBACK = "Devolución de llamada"
# Initiation methods of contacts that the customer did not start.
NON_CUSTOMER_METHODS = (TRANSFER, OUTBOUND)
CASE_DETAILS = (
    "nombre_aliado",
    "metodo_de_aprobacion_de_validacion",
    "codigo_de_validacion",
)
REPEAT_MEASURES = (
    "day_position",
    "day_contacts",
    "is_repeat",
    "reason_position",
    "reason_contacts",
    "is_recontact",
)
SWITCH_FLAGS = ("voice_to_chat", "chat_to_voice")

_RENAMED_COLUMNS = {
    "contact_id": "id_de_contacto",
    "agent": "agente",
    "method": "metodo_de_iniciacion",
    "phone": "numero_de_telefono_del_cliente",
    "previous_id": "id_del_contacto_anterior",
    "raw_channel": "canal",
    "raw_queue": "cola",
}
_NORMALIZED_COLUMNS = {
    "channel": "canal",
    "queue": "cola",
    "routing_profile": "perfil_de_enrutamiento",
}
_TIMESTAMP_COLUMNS = {
    "started_at": "marca_de_tiempo_de_inicio",
    "queued_at": "marca_de_tiempo_en_cola",
    "connected_at": "marca_de_tiempo_de_conexion_a_agente",
    "ended_at": "marca_de_tiempo_de_desconexion",
    "wrap_started_at": "marca_de_tiempo_de_inicio_de_acw",
    "wrap_ended_at": "marca_de_tiempo_de_fin_de_acw",
}
_DURATION_COLUMNS = {
    "duration_seconds": "duracion_del_contacto",
    "talk_seconds": "duracion_de_la_interaccion_del_agente",
}
_MAPPED_SOURCE_COLUMNS = {
    source
    for mapping in (
        _RENAMED_COLUMNS,
        _NORMALIZED_COLUMNS,
        _TIMESTAMP_COLUMNS,
        _DURATION_COLUMNS,
    )
    for source in mapping.values()
}
PASSTHROUGH_COLUMNS = tuple(
    name for name in CONTACTS.exported if name not in _MAPPED_SOURCE_COLUMNS
)


def parse_contacts(raw_contacts: DataFrame) -> DataFrame:
    """Rename and cast the raw contact columns, without filtering or deduplicating."""
    return raw_contacts.select(
        *_typed_columns(), *LINEAGE_COLUMNS, *PASSTHROUGH_COLUMNS
    )


def queued_contacts(latest_records: DataFrame) -> DataFrame:
    """Parse the latest record of each contact, dropping contacts whose latest record has no queue."""
    return parse_contacts(latest_records.filter(F.col("cola").isNotNull()))


def latest_contacts(raw_contacts: DataFrame) -> DataFrame:
    """Return the latest record for each contact. If that record has no queue, the contact is dropped."""
    return queued_contacts(keep_latest(raw_contacts, ["id_de_contacto"]))


def earliest_contacts(raw_contacts: DataFrame) -> DataFrame:
    """Return each contact's earliest record with an id, a channel and a queue. Later corrections are ignored."""
    valid_contacts = raw_contacts.filter(
        F.col("id_de_contacto").isNotNull() & is_filled("cola") & is_filled("canal")
    )
    return parse_contacts(keep_first(valid_contacts, ["id_de_contacto"]))


def first_cases(cases: DataFrame) -> DataFrame:
    """Return the first case for each contact, with its lineage and the columns used to enrich the contact."""
    first_per_contact = keep_first(
        cases.filter(is_present("contact_id")), ["contact_id"]
    )
    return first_per_contact.select(
        "contact_id",
        "case_id",
        "customer_id",
        *LEVEL_COLUMNS,
        *CASE_DETAILS,
        *LINEAGE_COLUMNS,
    )


def with_first_case(
    contacts: DataFrame,
    cases: DataFrame,
    tree: DataFrame,
    comments: DataFrame | None = None,
) -> DataFrame:
    """Add the customer and reason, taken only from the first case that references the contact.

    If ``comments`` is given, the solution is joined to that case first, to avoid shuffling wide contact rows by case.
    """
    first_per_contact = first_cases(cases).drop(*LINEAGE_COLUMNS)
    if comments is not None:
        first_per_contact = with_solution(first_per_contact, comments)
    # Both sides have one row per contact, and the contacts are already partitioned by the join key.
    return contacts.join(
        join_taxonomy(first_per_contact, deduplicate_reasons(tree)),
        "contact_id",
        "left",
    )


def with_solution(contacts: DataFrame, comments: DataFrame) -> DataFrame:
    """Add the solution recorded in the latest comment on the contact's case."""
    return lookup(contacts, comments, {"case_id": "case_id"}, ["solution"])


def is_repeat_eligible(settings: Settings = DEFAULTS) -> Column:
    """Return whether a contact is included in the repeat measures. Never null."""
    eligible = ~is_in(F.col("method"), NON_CUSTOMER_METHODS) & ~is_in(
        F.col("customer_id"), settings.test_customers
    )
    if settings.test_reasons:
        eligible &= ~is_in(
            F.col("level_3"), [tidy(F.lit(reason)) for reason in settings.test_reasons]
        )
    return (
        eligible if settings.pool_unidentified else eligible & is_present("customer_id")
    )


def with_repeat_measures(visits: DataFrame, ties: Sequence[str] = ()) -> DataFrame:
    """Rank and count contacts per customer and calendar day, both overall and by reason.

    A repeat is any contact after the customer's first of the day; a recontact is a repeat with the
    same reason. The channel switch flags apply to the whole day and are set on all its rows.
    Contacts without a customer id share one window partition per day, usually the largest.
    ``ties`` lists tie-breaker columns for rows with the same start time and contact id.
    """
    channel = F.col("channel")
    has_contact_id = F.col("contact_id").isNotNull()
    with_measures = with_window_measures(
        visits,
        ["customer_id", "start_date"],
        ["started_at", "contact_id", *ties],
        day_position=position(),
        day_contacts=count_where(has_contact_id),
        first_channel=first_non_null(channel),
        chats=count_where(channel == CHAT),
        calls=count_where(channel == VOICE),
        reason_position=position("taxonomy_id"),
        reason_contacts=count_where(has_contact_id, "taxonomy_id"),
    )
    return with_measures.withColumns(
        {
            "is_repeat": flag(F.col("day_position") > 1),
            "is_recontact": flag(F.col("reason_position") > 1),
            "voice_to_chat": flag(
                (F.col("first_channel") == VOICE) & (F.col("chats") > 0)
            ),
            "chat_to_voice": flag(
                (F.col("first_channel") == CHAT) & (F.col("calls") > 0)
            ),
        }
    ).drop("chats", "calls")


def compute_repeat_measures(
    enriched_contacts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute only the repeat measures, for the eligible contacts in the output of :func:`with_first_case`."""
    eligible_contacts = enriched_contacts.filter(is_repeat_eligible(settings))
    window_input = eligible_contacts.select(
        "contact_id",
        "customer_id",
        "start_date",
        "started_at",
        "channel",
        "taxonomy_id",
    )
    return with_repeat_measures(stage(window_input))


def contact_facts(
    enriched_contacts: DataFrame,
    *,
    skills: DataFrame,
    staff: DataFrame,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the contact fact table from the output of :func:`with_first_case`, which must include solutions.

    A contact that fans out on a duplicate queue or login is counted once per resulting row. Contacts
    that are ineligible for the repeat measures get nulls in those columns and skip the window shuffle.
    """
    day_key = F.concat("customer_id", F.col("start_date").cast("string"))
    staged_contacts = stage(
        lookup(
            enriched_contacts,
            skills,
            {"channel": "channel", "queue": "queue"},
            ["skill_id"],
            settings.tidy_keys,
        )
        .transform(lookup, staff, {"agent": "login"}, ["roster_id"], settings.tidy_keys)
        .select(
            *(
                name
                for name in enriched_contacts.columns
                if name not in ("case_id", "solution", *CASE_DETAILS)
            ),
            "nombre_aliado",
            "solution",
            "metodo_de_aprobacion_de_validacion",
            "codigo_de_validacion",
            "skill_id",
            "roster_id",
            day_key.alias("day_key"),
            F.concat(day_key, F.col("taxonomy_id").cast("string")).alias("reason_key"),
        )
    )
    is_eligible = is_repeat_eligible(settings)
    with_measures = with_repeat_measures(
        staged_contacts.filter(is_eligible), ties=["skill_id", "roster_id"]
    )
    with_measures = with_measures.select(
        *staged_contacts.columns, *REPEAT_MEASURES, *SWITCH_FLAGS
    )
    return with_measures.unionByName(
        staged_contacts.filter(~is_eligible), allowMissingColumns=True
    )


@cache
def _typed_columns() -> tuple[Column, ...]:
    columns = {name: F.col(source) for name, source in _RENAMED_COLUMNS.items()}
    columns |= {name: tidy(source) for name, source in _NORMALIZED_COLUMNS.items()}
    columns |= {
        name: day_first_time(source) for name, source in _TIMESTAMP_COLUMNS.items()
    }
    columns |= {
        "start_date": F.to_date(columns["started_at"]),
        "end_date": F.to_date(columns["ended_at"]),
    }
    columns |= {name: number(source) for name, source in _DURATION_COLUMNS.items()}
    return tuple(value.alias(name) for name, value in columns.items())
