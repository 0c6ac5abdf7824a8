"""Jobs for the reason taxonomy, queue catalogue and staff roster. The ``dim_`` jobs also publish their table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from queuelight.plans.outputs import publish_table
from queuelight.plans.warehouse import Warehouse
from queuelight.settings import DEFAULTS, Settings
from queuelight.tables import roster


def dim_taxonomy(
    spark: SparkSession,
    data_dir: str,
    destinations: Sequence[str] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the current reason taxonomy, with each reason's expected resolution and both its targets."""
    return publish_table("dim_taxonomy", spark, data_dir, destinations, settings)


def dim_taxonomy_history(
    spark: SparkSession,
    data_dir: str,
    destinations: Sequence[str] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Union the dated reason taxonomy workbooks into one versioned dimension."""
    return publish_table(
        "dim_taxonomy_history", spark, data_dir, destinations, settings
    )


def dim_skills(
    spark: SparkSession,
    data_dir: str,
    destinations: Sequence[str] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the queue dimension from the manually maintained catalogue."""
    return publish_table("dim_skills", spark, data_dir, destinations, settings)


def dim_roster(
    spark: SparkSession,
    data_dir: str,
    destinations: Sequence[str] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the staff dimension from the latest sheet. ``settings`` defines the employee key and who counts as terminated."""
    return publish_table("dim_roster", spark, data_dir, destinations, settings)


def roster_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cleaned snapshot of active employees from each daily staff sheet."""
    return Warehouse(spark, data_dir).staff_snapshots


def roster_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the intervals during which each employee had the same service, supervisor and status."""
    return roster.build_history_intervals(
        Warehouse(spark, data_dir, shared=["staff_history"]).staff_history
    )
