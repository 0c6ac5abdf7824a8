"""Customer satisfaction surveys, taken at the end of a contact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelight.functions.labels import recode
from queuelight.functions.numbers import number
from queuelight.functions.text import is_present, title_case, trim
from queuelight.functions.times import wall_time
from queuelight.operators.dedup import LINEAGE_COLUMNS, keep_latest
from queuelight.operators.joins import Bucketed, join_all_matches, lookup
from queuelight.tables.taxonomy import LEVEL_COLUMNS
from queuelight.workspace import stage

# Topics of questions 1 to 3, keyed by questionnaire version.
QUESTION_TOPICS = {
    2: ("satisfaction", "ease", "solved"),
    3: ("empathy", "satisfaction", "solved"),
    4: ("solved", "empathy", "satisfaction"),
}

_TOPICS = ("satisfaction", "ease", "empathy", "solved")
_CONTACT_COLUMNS = ("raw_channel", "agent", "talk_seconds", "started_at")
_CASE_COLUMNS = (
    "case_id",
    "taxonomy_id",
    *LEVEL_COLUMNS,
    "customer_id",
    "nombre_cliente",
    "nombre_aliado",
    "numero_pedido",
    "ans_verdict",
    "sla_verdict",
    "comment",
    "solution",
)


def score(answer: Column | str) -> Column:
    """Parse an answer as a score from 1 to 5, returning null for any other value."""
    value = number(answer)
    return F.when(value.isin(1, 2, 3, 4, 5), value)


def normalize_surveys(raw_surveys: DataFrame) -> DataFrame:
    """Return the latest record per questionnaire and session, with answers mapped to one column per topic."""

    def get_answer_column(topic: str) -> Column:
        question_by_version = {
            version: F.col(f"question{topics.index(topic) + 1}")
            for version, topics in QUESTION_TOPICS.items()
            if topic in topics
        }
        return recode(F.col("questionnaire"), question_by_version).alias(topic)

    # The survey tool always writes fractional seconds and a ``Z`` suffix; other formats did not come from it.
    has_valid_timestamp = trim("updatedat").rlike(r"T.*\.\d+Z\z")
    supported_surveys = raw_surveys.filter(
        F.col("questionnaire").isin(*QUESTION_TOPICS)
    )
    return keep_latest(supported_surveys, ["questionnaire", "sessionid"]).select(
        "questionnaire",
        F.col("sessionid").alias("session_id"),
        F.col("agentname").alias("agent_name"),
        "queue",
        F.when(has_valid_timestamp, F.to_date(wall_time("updatedat"))).alias(
            "survey_date"
        ),
        F.col("question0").alias("consent"),
        *map(get_answer_column, _TOPICS),
        F.col("question4").alias("comment_consent"),
        F.col("question5").alias("customer_comment"),
        *LINEAGE_COLUMNS,
    )


def survey_facts(
    sessions: DataFrame,
    *,
    contacts: DataFrame | Bucketed,
    cases: DataFrame,
    skills: DataFrame,
    staff: DataFrame,
    tidy_keys: bool = False,
) -> DataFrame:
    """Build the survey fact table by joining each session to its contact, skill, agent and all matching cases."""
    enriched_sessions = (
        sessions.filter(F.col("queue").isNotNull())
        .withColumns(
            {"queue": title_case("queue"), "agent_name": F.lower("agent_name")}
        )
        .transform(lookup, contacts, {"session_id": "contact_id"}, _CONTACT_COLUMNS)
        .transform(
            lookup,
            skills,
            {"raw_channel": "channel", "queue": "queue"},
            ["skill_id"],
            tidy_keys,
        )
        .transform(
            lookup,
            staff,
            {"agent_name": F.lower("agent_name")},
            ["roster_id"],
            tidy_keys,
        )
    )
    # Keep a lineage hash so that even otherwise identical case rows are distributed across different shards.
    linked_cases = cases.filter(is_present("contact_id")).select(
        F.col("contact_id").alias("session_id"),
        *_CASE_COLUMNS,
        F.xxhash64(*LINEAGE_COLUMNS).alias("case_origin"),
    )
    return join_all_matches(
        stage(enriched_sessions), stage(linked_cases), ["session_id"]
    ).select(
        *sessions.columns, *_CONTACT_COLUMNS, *_CASE_COLUMNS, "skill_id", "roster_id"
    )
