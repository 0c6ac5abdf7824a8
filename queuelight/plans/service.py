"""Jobs for contacts, cases, intervals and surveys.

The ``fact_`` jobs build and publish a complete table. The others return an intermediate step and
read only the inputs and columns that step needs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from queuelight.plans.outputs import publish_table
from queuelight.plans.warehouse import Warehouse
from queuelight.settings import DEFAULTS, Settings
from queuelight.tables import cases, contacts
from queuelight.tables.taxonomy import LEVEL_COLUMNS

_CASE_ROW_KEY = ("source_file", "row_no", "case_id")


def latest_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping exports to the latest record per contact, with parsed timestamps and durations."""
    return Warehouse(spark, data_dir).contacts.drop(*contacts.PASSTHROUGH_COLUMNS)


def first_seen_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's earliest exported record that has an id, a channel and a queue."""
    return Warehouse(spark, data_dir, Settings(first_seen_contacts=True)).contacts.drop(
        *contacts.PASSTHROUGH_COLUMNS
    )


def contact_first_case(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich each contact with the customer, reason and outcome of the first case that references it."""
    warehouse = Warehouse(spark, data_dir, settings)
    return contacts.with_solution(
        warehouse.identified_contacts, warehouse.comments
    ).select(
        "contact_id",
        "channel",
        "method",
        "started_at",
        "start_date",
        "case_id",
        "customer_id",
        *LEVEL_COLUMNS,
        *contacts.CASE_DETAILS,
        "taxonomy_id",
        "solution",
    )


def repeat_contacts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag same-day repeat contacts from the same customer, and those that also repeat the reason."""
    visits_df = Warehouse(spark, data_dir, settings).visits
    return visits_df.select(
        "contact_id",
        "customer_id",
        "start_date",
        "taxonomy_id",
        *contacts.REPEAT_MEASURES,
    )


def channel_switches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag the days on which a customer switched from voice to chat, or vice versa."""
    visits_df = Warehouse(spark, data_dir, settings).visits
    return visits_df.select(
        "contact_id",
        "customer_id",
        "start_date",
        "channel",
        "first_channel",
        *contacts.SWITCH_FLAGS,
    )


def fact_contacts(
    spark: SparkSession,
    data_dir: str,
    destinations: Sequence[str] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish each contact with its customer, reason, skill, agent, and repeat and channel-switch measures."""
    return publish_table("fact_contacts", spark, data_dir, destinations, settings)


def clean_cases(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean raw tickets: drop duplicates and test rows, normalize text and channels, parse timestamps and numbers."""
    return Warehouse(spark, data_dir, settings).cases


def latest_comment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest comment per case from overlapping comment exports."""
    return Warehouse(spark, data_dir, settings).comments


def case_fcr_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag the cases that count toward first-contact resolution (FCR), and those that conflict with the taxonomy."""
    warehouse = Warehouse(spark, data_dir, settings)
    flagged_df = cases.with_fcr_flags(
        cases.with_targets(warehouse.cases, warehouse.tree), settings.fcr
    )
    return flagged_df.select(
        *_CASE_ROW_KEY,
        "taxonomy_id",
        "fcr_marker",
        "fcr_eligible",
        "fcr_misclassified",
        "fcr_disagrees",
    )


def case_target_compliance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each case's elapsed days and its compliance with the operational and customer targets."""
    warehouse = Warehouse(spark, data_dir, settings)
    cases_df = cases.with_targets(warehouse.cases, warehouse.tree)
    metric_columns = [
        f"{target}_{suffix}"
        for target in ("ans", "sla")
        for suffix in ("days", "day_type", "elapsed", "verdict")
    ]
    compliance_df = cases.with_compliance(cases_df, warehouse.calendar, settings.as_of)
    return compliance_df.select(*_CASE_ROW_KEY, "taxonomy_id", *metric_columns)


def case_backlog_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each open case a traffic-light status by share of target elapsed, and a bucket by days remaining."""
    warehouse = Warehouse(spark, data_dir, settings)
    backlog_df = cases.with_targets(
        warehouse.cases.filter(cases.is_open()), warehouse.tree
    )
    return cases.with_backlog_status(
        backlog_df, warehouse.calendar, settings.as_of
    ).select(
        *_CASE_ROW_KEY,
        "taxonomy_id",
        "days_open",
        "traffic_light",
        "days_left",
        "due_bucket",
    )


def case_untouched_age(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute how many days each open case has gone without a comment."""
    warehouse = Warehouse(spark, data_dir, settings)
    ageing_df = cases.with_last_comment(
        warehouse.cases.filter(cases.is_open()), warehouse.comments, settings.as_of
    )
    return ageing_df.select(
        *_CASE_ROW_KEY, "touched_on", "days_untouched", "untouched_bucket"
    )


def case_agent_resolution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each case's agent from its contact, falling back to the adviser name, then look up the roster id."""
    warehouse = Warehouse(spark, data_dir, settings)
    resolved_df = cases.with_agent(
        warehouse.cases, warehouse.contacts, warehouse.staff, settings.tidy_keys
    )
    return resolved_df.select(
        *_CASE_ROW_KEY, "agent", "agent_source", "duration_seconds", "roster_id"
    )


def fact_cases(
    spark: SparkSession,
    data_dir: str,
    destinations: Sequence[str] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish each case with its resolution flags, target compliance, ageing, agent, skill and latest comment."""
    return publish_table("fact_cases", spark, data_dir, destinations, settings)


def fact_agent_states(
    spark: SparkSession,
    data_dir: str,
    destinations: Sequence[str] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish seconds per agent, half-hour interval and state, with roster id, billable flag and state class."""
    return publish_table("fact_agent_states", spark, data_dir, destinations, settings)


def fact_queue_kpis(
    spark: SparkSession,
    data_dir: str,
    destinations: Sequence[str] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish contact counts per channel, queue, agent and half hour, including those answered within the threshold."""
    return publish_table("fact_queue_kpis", spark, data_dir, destinations, settings)


def harmonized_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize three questionnaires, which order their questions differently, to a common schema."""
    return Warehouse(spark, data_dir).survey_sessions


def fact_surveys(
    spark: SparkSession,
    data_dir: str,
    destinations: Sequence[str] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the responses to all questionnaires, enriched with their contact, cases, skill and agent."""
    return publish_table("fact_surveys", spark, data_dir, destinations, settings)
