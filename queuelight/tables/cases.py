"""Case metrics: first-contact resolution (FCR), target compliance, backlog ageing and agent attribution.

A case is open while ``closed_at`` is null. Lookups keep every match, so a duplicate reason, name,
login or queue in a dimension table duplicates the case row.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelight.functions.labels import bucket, flag, is_in
from queuelight.functions.times import time_of_day
from queuelight.functions.workdays import WorkCalendar
from queuelight.operators.joins import Bucketed, lookup
from queuelight.settings import DEFAULTS, FcrRules, Settings
from queuelight.tables.taxonomy import BUSINESS_DAYS, join_taxonomy

TARGET_MET = "Cumple"
TARGET_MISSED = "No Cumple"
OVERDUE = "Vencido"
REASON_COLUMNS = (
    "fcr_marker",
    "ans_days",
    "ans_day_type",
    "sla_days",
    "sla_day_type",
    "back_office",
)

# Report labels, keyed by the inclusive upper bound of each bucket.
LIGHTS_BY_SHARE_USED = {0.5: "Verde", 0.75: "Amarillo", 1: "Rojo"}
OVERDUE_LIGHT = "Negro"
DUE_BUCKETS = {
    -1: OVERDUE,
    1: "0 - 1 Día",
    3: "2 - 3 Días",
    5: "4 - 5 Días",
    7: "6 - 7 Días",
    9: "8 - 9 Días",
}
DUE_OVERFLOW_BUCKET = ">=10 Días"
INACTIVITY_BUCKETS = {
    1: "0 - 1 Día",
    3: "2 - 3 Días",
    5: "4 - 5 Días",
    7: "6 - 7 Días",
    10: "8 - 10 Días",
    15: "11 - 15 Días",
}
INACTIVITY_OVERFLOW_BUCKET = ">15 Días"


def is_open() -> Column:
    return F.col("closed_at").isNull()


def with_targets(cases: DataFrame, tree: DataFrame) -> DataFrame:
    """Add each case's FCR marker, targets and back office from the reason taxonomy."""
    return join_taxonomy(cases, tree, REASON_COLUMNS)


def with_fcr_flags(cases: DataFrame, rules: FcrRules = DEFAULTS.fcr) -> DataFrame:
    """Flag FCR-eligible cases, and those whose ``resolved`` value differs from the taxonomy's FCR marker.

    ``fcr_eligible`` is the denominator of the FCR rate. ``fcr_misclassified`` is case-sensitive to
    match the existing reports, so ``Si`` and ``SI`` count as a mismatch.
    ``fcr_disagrees`` is case-insensitive and is the flag to act on.
    """

    def is_in_ignore_case(name: str, labels: tuple[str, ...]) -> Column:
        return is_in(F.lower(name), [label.lower() for label in labels])

    eligible = (
        is_in_ignore_case("channel", rules.channels)
        & is_in_ignore_case("level_2", rules.case_types)
        & ~is_in_ignore_case("level_3", rules.excluded_subtypes)
        & ~is_in_ignore_case("tipo_de_llamada", rules.excluded_call_types)
        & ~is_in_ignore_case("motivo_no_fcr", rules.excluded_motives)
        & ~is_in_ignore_case("skill", rules.excluded_skills)
    )
    comparable = (F.col("fcr_eligible") == 1) & F.col("taxonomy_id").isNotNull()
    return cases.withColumn("fcr_eligible", flag(eligible)).withColumns(
        {
            "fcr_misclassified": flag(
                comparable & ~F.equal_null("resolved", "fcr_marker")
            ),
            "fcr_disagrees": flag(
                comparable & ~F.equal_null(F.lower("resolved"), F.lower("fcr_marker"))
            ),
        }
    )


def with_compliance(cases: DataFrame, calendar: WorkCalendar, as_of: date) -> DataFrame:
    """Add the elapsed days and, for closed cases, whether the ANS and SLA targets were met.

    Business-day targets use the work calendar; all others use the case age from the export.
    """
    business_days = calendar.business_days(
        F.col("start_date"), F.coalesce("end_date", F.lit(as_of))
    )
    columns = {}
    for target in ("ans", "sla"):
        in_business_days = F.col(f"{target}_day_type") == BUSINESS_DAYS
        elapsed = F.when(in_business_days, F.col("_business_days")).otherwise(
            F.greatest("en_dias", F.lit(0))
        )
        compliance_status = F.when(
            elapsed <= F.col(f"{target}_days"), TARGET_MET
        ).otherwise(TARGET_MISSED)
        columns[f"{target}_elapsed"] = elapsed
        columns[f"{target}_verdict"] = F.when(
            ~is_open() & elapsed.isNotNull(), compliance_status
        )
    return (
        cases.withColumn("_business_days", business_days)
        .withColumns(columns)
        .drop("_business_days")
    )


def with_backlog_status(
    cases: DataFrame, calendar: WorkCalendar, as_of: date
) -> DataFrame:
    """Add a traffic-light status (share of the ANS target used) and a days-remaining bucket to open cases.

    ``days_left`` is always in calendar days, regardless of the target's day type.
    """
    as_of_date = F.lit(as_of)
    calendar_days = F.datediff(as_of_date, "start_date")
    business_days = calendar.business_days(F.col("start_date"), as_of_date)
    days_open = F.when(F.col("ans_day_type") == BUSINESS_DAYS, business_days).otherwise(
        calendar_days
    )
    cases_with_age = _with_open_case_columns(
        cases, days_open=days_open, days_left=F.col("ans_days") - calendar_days
    )

    share_used = F.try_divide("days_open", "ans_days")
    return _with_open_case_columns(
        cases_with_age,
        traffic_light=F.when(
            share_used > 0, bucket(share_used, LIGHTS_BY_SHARE_USED, OVERDUE_LIGHT)
        ),
        due_bucket=bucket(F.col("days_left"), DUE_BUCKETS, DUE_OVERFLOW_BUCKET),
    )


def with_last_comment(
    cases: DataFrame, comments: DataFrame | Bucketed, as_of: date
) -> DataFrame:
    """Add the latest comment and, for open cases, the days since that comment (or since opening, if none)."""
    comment_columns = [name for name in comments.columns if name != "case_id"]
    cases = lookup(cases, comments, {"case_id": "case_id"}, comment_columns)
    last_activity_date = F.coalesce(F.to_date("commented_at"), "start_date")
    days_inactive = F.datediff(F.lit(as_of), last_activity_date).cast("bigint")
    return _with_open_case_columns(
        cases,
        touched_on=last_activity_date,
        days_untouched=days_inactive,
        untouched_bucket=bucket(
            days_inactive, INACTIVITY_BUCKETS, INACTIVITY_OVERFLOW_BUCKET
        ),
    )


def with_agent(
    cases: DataFrame,
    contacts: DataFrame | Bucketed,
    staff: DataFrame,
    tidy_keys: bool = False,
) -> DataFrame:
    """Add the agent who handled the case's contact, falling back to the adviser's login, and their roster id."""
    contact_agent = F.col("_from_contact")
    adviser_login = F.col("_from_name")
    cases = lookup(
        cases,
        contacts,
        {"contact_id": "contact_id"},
        [F.col("agent").alias("_from_contact"), "duration_seconds"],
    )
    cases = lookup(
        cases,
        staff,
        {"nombre_asesor": "agent_name"},
        [F.col("login").alias("_from_name")],
        tidy_keys,
    )
    cases = cases.withColumns(
        {
            "agent": F.coalesce(contact_agent, adviser_login),
            "agent_source": F.when(contact_agent.isNotNull(), "contact").when(
                adviser_login.isNotNull(), "name"
            ),
        }
    )
    return lookup(
        cases.drop("_from_contact", "_from_name"),
        staff,
        {"agent": "login"},
        ["roster_id"],
        tidy_keys,
    )


def case_facts(
    cases: DataFrame,
    *,
    tree: DataFrame,
    calendar: WorkCalendar,
    contacts: DataFrame | Bucketed,
    comments: DataFrame | Bucketed,
    staff: DataFrame,
    skills: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the case fact table. The two large-table joins run first, while rows are narrowest."""
    return (
        cases.transform(with_last_comment, comments, settings.as_of)
        .transform(with_agent, contacts, staff, settings.tidy_keys)
        .transform(
            lookup,
            skills,
            {"channel": "channel", "skill": "queue"},
            ["skill_id"],
            settings.tidy_keys,
        )
        .transform(with_targets, tree)
        .transform(with_fcr_flags, settings.fcr)
        .transform(with_compliance, calendar, settings.as_of)
        .transform(with_backlog_status, calendar, settings.as_of)
        .withColumn("start_time", time_of_day("opened_at"))
    )


def _with_open_case_columns(cases: DataFrame, **columns: Column) -> DataFrame:
    return cases.withColumns(
        {name: F.when(is_open(), value) for name, value in columns.items()}
    )
