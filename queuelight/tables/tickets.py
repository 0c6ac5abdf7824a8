"""Clean the case system exports: cases and their comments.

Cases are cleaned in two ways. Service reporting title-cases text and keeps UTC; sales attribution
preserves letter case and uses local time. Both are row-level transformations, so they also work on
streaming DataFrames.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelight.functions.labels import is_in, recode
from queuelight.functions.numbers import number, zero_if_null, whole_number
from queuelight.functions.text import is_present, plain, tidy
from queuelight.functions.times import mixed_time, month_start, to_local
from queuelight.operators.dedup import LINEAGE_COLUMNS, keep_latest, top_n_per_key
from queuelight.settings import DEFAULTS
from queuelight.sources.schemas import CASES

YES = "Si"
NO = "No"
# Subtypes that agents use for test tickets.
TEST_SUBTYPES = ("CHAT DE PRUEBA", "LLAMADA DE PRUEBA", "PRUEBAS PCO")
# Maps each source channel to its reporting channel; unmapped values default to OTHER_CHANNEL.
CHANNEL_MAPPING = {
    "Whatsapp": "Chat",
    "Chat": "Chat",
    "Pagina Web": "Chat",
    "Telefonico": "Voz",
    "Correo Electronico": "Correo",
}
OTHER_CHANNEL = "Otros"
OFFER_PRIORITIES = {YES: 1, NO: 2}
NO_OFFER_PRIORITY = 99

_RENAMED_COLUMNS = {
    "case_id": "radicado",
    "level_1": "producto",
    "level_2": "tipo",
    "level_3": "subtipo",
    "contact_id": "id_llamada_de_contacto",
    "customer_id": "numero_documento_del_cliente",
    "channel": "canal_de_atencion",
    "resolved": "se_resolvio_el_contacto",
    "offer": "ofrecimiento_efectivo",
}
_TIMESTAMP_COLUMNS = {
    "opened_at": "fecha_de_inicio",
    "closed_at": "fecha_fin",
    "changed_at": "fecha_ultimo_cambio",
}
_MEASURE_COLUMNS = ("en_dias", "sla_dias", "valor_puntos", "valor_dinero")
_DESCRIPTIVE_COLUMNS = [
    name
    for name in CASES.exported
    if name
    not in (*_RENAMED_COLUMNS.values(), *_TIMESTAMP_COLUMNS.values(), *_MEASURE_COLUMNS)
]


def clean_service_cases(raw_df: DataFrame) -> DataFrame:
    """Return non-test cases with normalised text, UTC timestamps and integer measures."""
    return _exclude_test_cases(raw_df).select(
        *_build_service_columns(), *LINEAGE_COLUMNS
    )


def sales_cases(raw_df: DataFrame, zone: str = DEFAULTS.zone) -> DataFrame:
    """Return non-test cases with original letter case, local timestamps, start month and offer priority."""
    return _exclude_test_cases(raw_df).select(
        *_build_sales_columns(zone), *LINEAGE_COLUMNS
    )


def get_latest_cases(cases_df: DataFrame) -> DataFrame:
    """Return the most recently exported record for each case, dropping rows without a case ID."""
    return keep_latest(cases_df.filter(is_present("case_id")), ["case_id"])


def get_latest_comments(
    comments_df: DataFrame, chronological: bool = False
) -> DataFrame:
    """Return the latest comment for each case.

    By default, dates are compared as strings and null dates rank first, matching the existing reports.
    With ``chronological``, they are compared as timestamps and null dates rank last. Comment exports
    have no row order, so ties are broken by the comment's column values.
    """
    cleaned_df = comments_df.filter(is_present("radicado")).select(
        tidy("radicado").alias("case_id"),
        F.col("comentario").alias("comment"),
        F.col("solucion").alias("solution"),
        F.coalesce("fecha_comentario", "fecha_ultimo_cambio").alias("comment_date"),
        F.col("numero_pedido").alias("comment_order"),
        F.col("fecha_ultimo_cambio").alias("comment_changed"),
        tidy("nombre_ultimo_cambio").alias("editor"),
    )
    commented_at = mixed_time("comment_date")
    latest_first = (
        commented_at.desc_nulls_last()
        if chronological
        else F.desc_nulls_first("comment_date")
    )
    tiebreakers = map(
        F.desc_nulls_last,
        (
            "comment",
            "solution",
            "comment_order",
            "comment_changed",
            "editor",
            "comment_date",
        ),
    )
    return top_n_per_key(cleaned_df, ["case_id"], [latest_first, *tiebreakers]).select(
        "case_id",
        "comment",
        "solution",
        "comment_date",
        commented_at.alias("commented_at"),
        "comment_order",
        "comment_changed",
        "editor",
    )


def _exclude_test_cases(raw_df: DataFrame) -> DataFrame:
    return raw_df.filter(~is_in(F.col("subtipo"), TEST_SUBTYPES))


def _build_common_columns(
    clean_text: Callable[[str], Column], parse_timestamp: Callable[[str], Column]
) -> dict[str, Column]:
    columns = {
        name: clean_text(raw_name) for name, raw_name in _RENAMED_COLUMNS.items()
    } | {
        name: parse_timestamp(raw_name) for name, raw_name in _TIMESTAMP_COLUMNS.items()
    }
    return columns | {
        "contact_id": F.lower(plain(_RENAMED_COLUMNS["contact_id"])),
        "channel": recode(columns["channel"], CHANNEL_MAPPING, OTHER_CHANNEL),
        "start_date": F.to_date(columns["opened_at"]),
        "end_date": F.to_date(columns["closed_at"]),
    }


@cache
def _build_service_columns() -> tuple[Column, ...]:
    columns = _build_common_columns(tidy, mixed_time)
    columns |= {name: zero_if_null(whole_number(name)) for name in _MEASURE_COLUMNS}
    columns |= {name: tidy(name) for name in _DESCRIPTIVE_COLUMNS}
    return tuple(column.alias(name) for name, column in columns.items())


@cache
def _build_sales_columns(zone: str) -> tuple[Column, ...]:
    columns = _build_common_columns(
        plain, lambda raw_name: to_local(mixed_time(raw_name), zone)
    )
    columns |= {
        name: F.coalesce(columns[name], F.lit(""))
        for name in ("contact_id", "customer_id")
    }
    columns["start_month"] = month_start(columns["start_date"])
    columns["offer_priority"] = recode(
        columns["offer"], OFFER_PRIORITIES, NO_OFFER_PRIORITY
    )
    columns |= {name: zero_if_null(number(name)) for name in _MEASURE_COLUMNS}
    columns |= {name: plain(name) for name in _DESCRIPTIVE_COLUMNS}
    return tuple(column.alias(name) for name, column in columns.items())
