"""Staff roster tables: the current dimension, daily snapshots and daily history."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelight.functions.labels import contains_any
from queuelight.functions.text import PLACEHOLDER, is_filled, plain, tidy
from queuelight.functions.times import day_first_date
from queuelight.operators.dedup import (
    LINEAGE_COLUMNS,
    SOURCE_ORDER,
    keep_first,
    top_n_per_key,
)
from queuelight.operators.windows import with_global_row_number
from queuelight.settings import DEFAULTS, Settings

EMPLOYEE_KEY = ("identificacion", "id_workday", "login")
HISTORY_KEY = (*EMPLOYEE_KEY, "load_date")
ACTIVE_STATUSES = ("ACTIVO", "APOYO", "MATERNA")
TERMINATIONS_TAB = "Bajas"

# Number of days to forward-fill a snapshot, indexed by the weekday of its sheet date (Monday = 0).
_FORWARD_FILL_DAYS = [1, 1, 1, 1, 3, 1, 1]
_SNAPSHOT_STRING_COLUMNS = (
    *EMPLOYEE_KEY,
    "id_nice",
    "nombre",
    "jefe_inmediato",
    "lider",
    "posicion",
    "servicio",
    "servicio_factura",
    "unidad_de_negocio",
    "genero",
    "condicion",
    "grupo_wave",
    "site",
    "estado",
    "hoja",
    "correo_corporativo",
)
_SNAPSHOT_DATE_COLUMNS = (
    "fecha_de_nacimiento",
    "fecha_de_contratacion",
    "fecha_inicio_servicio",
)
_TRACKED_COLUMNS = ("servicio", "jefe_inmediato", "estado")


def build_staff_dimension(
    sheets: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per current employee on the latest sheet, with ``roster_id`` assigned in sheet order."""

    def fill_null(name: str) -> Column:
        return F.coalesce(name, F.lit(PLACEHOLDER))

    def normalize_or_fill(name: str) -> Column:
        return F.when(is_filled(name), tidy(name)).otherwise(PLACEHOLDER)

    # Collect the date as a literal so the filter is pushed down and the scan skips earlier sheets.
    (latest_date,) = sheets.agg(F.max("sheet_date")).first()
    employees = sheets.filter(F.col("sheet_date") == F.lit(latest_date)).select(
        fill_null("identificacion").alias("national_id"),
        fill_null("id_workday").alias("hr_id"),
        fill_null("id_nice").alias("scheduling_id"),
        normalize_or_fill("nombre").alias("agent_name"),
        normalize_or_fill("jefe_inmediato").alias("supervisor"),
        normalize_or_fill("lider").alias("leader"),
        normalize_or_fill("posicion").alias("job_title"),
        normalize_or_fill("servicio").alias("service"),
        normalize_or_fill("estado").alias("status"),
        normalize_or_fill("grupo_wave").alias("wave"),
        day_first_date("fecha_inicio_servicio").alias("service_start"),
        day_first_date("fecha_retiro").alias("left_on"),
        fill_null("correo_corporativo").alias("corporate_email"),
        fill_null("vista_360").alias("login"),
        *LINEAGE_COLUMNS,
    )
    current_employees = employees.filter(
        ~contains_any("status", settings.leaver_statuses)
        & (F.col(settings.roster_key) != PLACEHOLDER)
    )
    return with_global_row_number(
        keep_first(current_employees, [settings.roster_key]), SOURCE_ORDER, "roster_id"
    ).drop(*LINEAGE_COLUMNS)


def build_active_snapshots(sheets: DataFrame) -> DataFrame:
    """Return one row per sheet date and active employee."""
    employees = sheets.withColumnRenamed("vista_360", "login").select(
        "sheet_date",
        *(
            F.coalesce(plain(name), F.lit(PLACEHOLDER)).alias(name)
            for name in _SNAPSHOT_STRING_COLUMNS
        ),
        *(day_first_date(name).alias(name) for name in _SNAPSHOT_DATE_COLUMNS),
        *LINEAGE_COLUMNS,
    )
    return keep_first(
        employees.filter(F.col("estado").isin(*ACTIVE_STATUSES)),
        ["sheet_date", *EMPLOYEE_KEY],
    ).drop(*LINEAGE_COLUMNS)


def build_employment_snapshots(
    sheets: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the employees on the payroll for each sheet date, with their ``servicio``, including those on leave.

    An employee is excluded if any of their rows on that sheet has a leaver status or is on the terminations tab.
    """
    employees = sheets.withColumnRenamed("vista_360", "login").filter(
        F.col("sheet_date").isNotNull()
    )
    employees = employees.withColumns(
        {
            name: F.coalesce(plain(name), F.lit(PLACEHOLDER))
            for name in (*EMPLOYEE_KEY, "servicio", "estado", "hoja")
        }
    )
    has_left = contains_any("estado", settings.leaver_statuses) | ~is_still_employed()
    snapshots = employees.groupBy("sheet_date", *EMPLOYEE_KEY).agg(
        F.min_by("servicio", F.struct(*SOURCE_ORDER)).alias("servicio"),
        F.bool_or(has_left).alias("has_left"),
    )
    return snapshots.filter("NOT has_left").drop("has_left")


def get_covered_dates(sheet_date: date) -> list[date]:
    """Return the dates to which :func:`forward_fill_snapshots` copies the rows of a sheet."""
    return [
        sheet_date + timedelta(offset)
        for offset in range(_FORWARD_FILL_DAYS[sheet_date.weekday()] + 1)
    ]


def forward_fill_snapshots(snapshots: DataFrame) -> DataFrame:
    """Copy each row to its sheet date and the next day. Friday rows are filled through Monday."""
    last_day = F.date_add(
        "sheet_date", F.get(F.lit(_FORWARD_FILL_DAYS), F.weekday("sheet_date"))
    )
    load_date = F.explode(F.sequence("sheet_date", last_day)).alias("load_date")
    return snapshots.select(
        *_SNAPSHOT_STRING_COLUMNS, *_SNAPSHOT_DATE_COLUMNS, load_date, "sheet_date"
    )


def is_still_employed() -> Column:
    """Return whether a row is not from the terminations tab.

    In the history, a termination row acts as a tombstone: it replaces the employee's row for the day
    and is then filtered out.
    """
    return F.col("hoja") != TERMINATIONS_TAB


def history(snapshots: DataFrame) -> DataFrame:
    """Return one row per employee and day, from the latest sheet that covers the day.

    This is equivalent to upserting the sheets in date order, without a separate pass per sheet.
    """
    return top_n_per_key(
        forward_fill_snapshots(snapshots), HISTORY_KEY, [F.desc("sheet_date")]
    ).filter(is_still_employed())


def build_history_intervals(daily_history: DataFrame) -> DataFrame:
    """Collapse consecutive days with the same service, supervisor and status into SCD Type 2 intervals."""
    # Each employee has one row per day, so window partitions are bounded by the date range. Gaps and islands:
    # within a partition, the date minus its row number is constant exactly within a run of consecutive days.
    window = Window.partitionBy(*EMPLOYEE_KEY, *_TRACKED_COLUMNS).orderBy("load_date")
    runs = daily_history.withColumn(
        "run", F.unix_date("load_date") - F.row_number().over(window)
    )
    intervals = runs.groupBy(*EMPLOYEE_KEY, *_TRACKED_COLUMNS, "run").agg(
        F.min("load_date").alias("valid_from"),
        F.max("load_date").alias("valid_to"),
        F.count("*").alias("days"),
    )
    is_current = F.col("valid_to") == daily_history.agg(F.max("load_date")).scalar()
    return intervals.select(
        *EMPLOYEE_KEY,
        "valid_from",
        "valid_to",
        *_TRACKED_COLUMNS,
        "days",
        is_current.alias("is_current"),
    )
