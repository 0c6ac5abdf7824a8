"""Definitions of the fifteen published tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelight.plans.incremental import track_staff_sheets, update_staff_history
from queuelight.plans.warehouse import Warehouse
from queuelight.settings import Settings
from queuelight.sinks.publishing import Publisher
from queuelight.sinks.quarantine import quarantine
from queuelight.sources import schemas
from queuelight.tables import taxonomy


@dataclass(frozen=True)
class OutputTable:
    """The definition of a published table.

    Attributes:
        number: Position in the publishing order.
        name: Name of the table's directory in each destination.
        date_column: Column used to measure freshness, if any.
        build: Builds the table from the warehouse and a base directory for reports and state.
        ordered: Whether the output files must preserve row order.
        stores: The warehouse table that this output materializes, if downstream outputs depend on it.
    """

    number: int
    name: str
    date_column: str | None
    build: Callable[[Warehouse, str], DataFrame]
    ordered: bool = False
    stores: str | None = None


def _report_skipped_workbooks(warehouse: Warehouse, home: str, folder: str) -> None:
    skipped_df = taxonomy.find_skipped_workbooks(
        warehouse.read(schemas.TAXONOMY_SHEETS), folder
    )
    quarantine(skipped_df, f"incomplete_{folder}_workbooks", f"{home}/rejected")


def _build_taxonomy(warehouse: Warehouse, home: str) -> DataFrame:
    _report_skipped_workbooks(warehouse, home, "current")
    return warehouse.tree


def _build_taxonomy_versions(warehouse: Warehouse, home: str) -> DataFrame:
    _report_skipped_workbooks(warehouse, home, "history")
    return warehouse.tree_versions


def _build_sales_cases(warehouse: Warehouse, _home: str) -> DataFrame:
    # Lineage columns break ties, so a placeholder customer's rows can be split across tasks to avoid skew.
    sort_keys = [
        "customer_id",
        F.asc_nulls_last("start_date"),
        "offer_priority",
        "source_file",
        "row_no",
    ]
    # A global sort samples its input first, so materialize it to avoid cleaning every case twice.
    return warehouse.computed(warehouse.sales_case_facts).orderBy(*sort_keys)


def _build_feed_facts(feed: str, warehouse: Warehouse, _home: str) -> DataFrame:
    return warehouse.feed_facts(feed)


def _build_staff_history(warehouse: Warehouse, home: str) -> DataFrame:
    path = f"{home}/state/roster_history"
    if schemas.ROSTER.name in warehouse.given:
        return update_staff_history(warehouse.read(schemas.ROSTER), path)
    return update_staff_history(
        track_staff_sheets(warehouse.spark, warehouse.data_dir, path), path
    )


OUTPUTS = {
    output.name: output
    for output in (
        OutputTable(1, "dim_taxonomy", None, _build_taxonomy),
        OutputTable(2, "dim_skills", None, lambda warehouse, _: warehouse.skills),
        OutputTable(3, "dim_roster", None, lambda warehouse, _: warehouse.staff),
        OutputTable(
            4,
            "fact_cases",
            "start_date",
            lambda warehouse, _: warehouse.case_facts,
            stores="case_facts",
        ),
        OutputTable(
            5,
            "fact_contacts",
            "start_date",
            lambda warehouse, _: warehouse.contact_facts,
        ),
        OutputTable(
            6,
            "fact_agent_states",
            "work_date",
            lambda warehouse, _: warehouse.agent_state_facts,
        ),
        OutputTable(
            7,
            "fact_queue_kpis",
            "work_date",
            lambda warehouse, _: warehouse.queue_facts,
        ),
        OutputTable(
            8,
            "fact_surveys",
            "survey_date",
            lambda warehouse, _: warehouse.survey_facts,
        ),
        OutputTable(
            9, "dim_taxonomy_history", "version_date", _build_taxonomy_versions
        ),
        OutputTable(
            10,
            "fact_sales_cases",
            "start_date",
            _build_sales_cases,
            ordered=True,
            stores="sales_case_facts",
        ),
        OutputTable(
            11,
            "voucher_sales",
            "sale_date",
            partial(_build_feed_facts, "vouchers"),
            ordered=True,
        ),
        OutputTable(
            12,
            "insurance_sales",
            "sale_date",
            partial(_build_feed_facts, "insurance"),
            ordered=True,
        ),
        OutputTable(
            13,
            "ecommerce_sales",
            "sale_date",
            partial(_build_feed_facts, "ecommerce"),
            ordered=True,
        ),
        OutputTable(
            14,
            "travel_sales",
            "sale_date",
            partial(_build_feed_facts, "travel"),
            ordered=True,
        ),
        OutputTable(15, "roster_history", "load_date", _build_staff_history),
    )
}


def publish_table(
    name: str,
    spark: SparkSession,
    data_dir: str,
    destinations: Sequence[str] | None,
    settings: Settings,
) -> DataFrame:
    """Build and publish a single table, and return its rows."""
    output = OUTPUTS[name]
    publisher = Publisher(spark, destinations)
    publisher.recover(name)
    output_df = output.build(
        Warehouse(spark, data_dir, settings), publisher.destinations[0]
    )
    return publisher.publish(name, output_df, output.ordered)
