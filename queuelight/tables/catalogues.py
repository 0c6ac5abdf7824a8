"""Small, manually maintained reference tables: queues, holidays and agent state classes."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuelight.functions.text import title_case, trim
from queuelight.functions.times import day_first_date
from queuelight.functions.workdays import WorkCalendar
from queuelight.operators.dedup import deduplicate

log = logging.getLogger(__name__)

_SKILL_TEXT_COLUMNS = {
    "service": "servicio",
    "channel": "canal_habilitado",
    "queue": "colas_que_contiene",
    "routing_profile": "nombre_perfil_enrutamiento",
    "forecast_service": "servicio_fsct",
}


def build_skill_dimension(catalogue: DataFrame) -> DataFrame:
    """Deduplicate the queue catalogue and assign ``skill_id`` in forecast id order.

    Accents are preserved, and a queue may appear under two routing profiles.
    """
    text_columns = [
        title_case(trim(source)).alias(name)
        for name, source in _SKILL_TEXT_COLUMNS.items()
    ]
    skills = deduplicate(
        catalogue.select(
            F.col("id_skill").alias("forecast_id"), *text_columns, "row_no"
        )
    )
    skill_id = F.row_number().over(
        Window.orderBy(F.asc_nulls_last("forecast_id"), "row_no")
    )
    return skills.select(
        skill_id.cast("bigint").alias("skill_id"), "forecast_id", *_SKILL_TEXT_COLUMNS
    )


def build_work_calendar(reference_lists: DataFrame) -> WorkCalendar:
    """Build the work calendar from the holiday list. Unparseable dates are logged and skipped."""
    holidays = reference_lists.filter(F.col("list_name") == "holidays")
    # Aggregate first so the driver collects one row per distinct date, regardless of input size.
    date_counts = (
        holidays.groupBy(day_first_date("fecha"))
        .agg(F.count("*"), F.min(F.struct("row_no", "fecha")))
        .collect()
    )
    for day, count, first_row in date_counts:
        if day is None:
            log.warning(
                "ignored %d unreadable holiday dates, the first in row %s: %r",
                count,
                *first_row
            )
    return WorkCalendar(day for day, _, _ in date_counts if day is not None)


def state_classes(reference_lists: DataFrame) -> DataFrame:
    """Return the occupancy flag and reporting group of each agent state."""
    return reference_lists.filter(F.col("list_name") == "state_classes").select(
        F.lower("atributo").alias("state"),
        F.col("aplica_ocupacion").alias("occupied"),
        F.col("auxiliares").alias("state_group"),
    )
