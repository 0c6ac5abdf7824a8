"""Half-hourly interval reports from the telephony platform: agent states and queue counts."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelight.functions.labels import recode
from queuelight.functions.numbers import number
from queuelight.functions.text import as_column, fold, title_case
from queuelight.functions.times import time_of_day, wall_time
from queuelight.functions.workdays import WorkCalendar
from queuelight.operators.dedup import LINEAGE_COLUMNS, keep_latest
from queuelight.operators.joins import lookup
from queuelight.sources.schemas import MEASURES
from queuelight.tables.contacts import VOICE

AGENT_INTERVAL_KEY = ("agent", "startinterval", "endinterval")
QUEUE_INTERVAL_KEY = ("channel", "queue", "agent", "startinterval")
# Columns derived by the platform. Every other measure of an agent interval is treated as a state.
NON_STATE_COLUMNS = (
    "agent_answer_rate",
    "online_time",
    "nonproductive_time",
    "occupancy",
    "source.name",
    "average_agent_api_connecting_time",
    "average_agent_callback_connecting_time",
    "average_agent_incoming_connecting_time",
    "average_agent_outbound_connecting_time",
)
# Inclusive range of interval start times billed to the client. Holidays are not billed.
BILLED_FROM = "08:00:00"
BILLED_UNTIL = "20:00:00"


def agent_intervals(raw_intervals: DataFrame) -> DataFrame:
    """The newest export of each agent's half hour, with a lower-case login and its local date and time."""
    return _with_interval_columns(keep_latest(raw_intervals, AGENT_INTERVAL_KEY))


def agent_states(intervals: DataFrame, calendar: WorkCalendar) -> DataFrame:
    """Unpivot to one row per interval and state, dropping missing values. New measure columns become new states."""
    id_columns = ["agent", "work_date", "start_time", *LINEAGE_COLUMNS]
    if "roster_id" in intervals.columns:
        id_columns.append("roster_id")
    is_billable = ~calendar.is_holiday(F.col("work_date")) & F.col(
        "start_time"
    ).between(BILLED_FROM, BILLED_UNTIL)
    measure_columns = [
        name
        for name in intervals.columns
        if name not in (*id_columns, *NON_STATE_COLUMNS, MEASURES)
    ]
    intervals, state_dfs = (
        intervals.withColumn("billable", F.when(is_billable, "SI").otherwise("NO")),
        [],
    )
    if measure_columns:
        state_columns = [
            as_column(name).cast("double").alias(name.replace("_", " "))
            for name in measure_columns
        ]
        state_dfs.append(
            intervals.unpivot(
                [*id_columns, "billable"], state_columns, "state", "seconds"
            )
        )
    if MEASURES in intervals.columns:
        state_dfs.append(
            explode_states(intervals.select(*id_columns, "billable", MEASURES))
        )
    return reduce(DataFrame.unionByName, state_dfs).filter(
        F.col("seconds").isNotNull() & ~F.isnan("seconds")
    )


def explode_states(intervals: DataFrame) -> DataFrame:
    """Explode the measures map into one row per ``state``. Unparseable ``seconds`` values become null."""
    states = intervals.select(
        "*", F.explode(MEASURES).alias("state", "seconds")
    ).filter(~F.col("state").isin(*NON_STATE_COLUMNS))
    return states.withColumns(
        {"state": F.translate("state", "_", " "), "seconds": number("seconds")}
    ).drop(MEASURES)


def agent_state_facts(
    intervals: DataFrame,
    *,
    calendar: WorkCalendar,
    staff: DataFrame,
    classes: DataFrame,
    tidy_keys: bool = False
) -> DataFrame:
    """Build the agent state fact table. The roster is joined before the unpivot increases the row count."""
    return (
        lookup(intervals, staff, {"agent": F.lower("login")}, ["roster_id"], tidy_keys)
        .transform(agent_states, calendar)
        .transform(
            lookup, classes, {"state": "state"}, ["occupied", "state_group"], tidy_keys
        )
        .select(
            "agent",
            "work_date",
            "start_time",
            "state",
            "seconds",
            "billable",
            "roster_id",
            "occupied",
            "state_group",
            *LINEAGE_COLUMNS,
        )
    )


def queue_intervals(raw_intervals: DataFrame) -> DataFrame:
    """The newest export of each queue interval, with the contacts answered within the channel's threshold.

    The threshold is 20 seconds for voice and 180 for anything else. All measures pass through, those without
    a column of their own as one JSON object.
    """
    valid_intervals = raw_intervals.filter(
        F.col("channel").isNotNull() & F.col("queue").isNotNull()
    )
    measure_columns = [
        name
        for name in raw_intervals.columns
        if name not in (*QUEUE_INTERVAL_KEY, "endinterval", *LINEAGE_COLUMNS)
    ]
    channel = recode(F.col("channel"), {"Voice": VOICE}, F.col("channel"))
    answered_in_threshold = F.when(
        channel == VOICE, F.col("contacts_answered_in_20_seconds")
    ).otherwise(F.col("contacts_answered_in_180_seconds"))
    return _with_interval_columns(
        keep_latest(valid_intervals, QUEUE_INTERVAL_KEY)
    ).select(
        channel.alias("channel"),
        title_case(fold("queue")).alias("queue"),
        "agent",
        "work_date",
        "start_time",
        answered_in_threshold.alias("answered_in_threshold"),
        *(
            F.to_json(name).alias(name) if name == MEASURES else as_column(name)
            for name in measure_columns
        ),
        *LINEAGE_COLUMNS,
    )


def queue_facts(
    intervals: DataFrame,
    *,
    skills: DataFrame,
    staff: DataFrame,
    tidy_keys: bool = False
) -> DataFrame:
    """Build the queue fact table by adding ``skill_id`` and ``roster_id`` to each interval."""
    data_columns = [
        as_column(name) for name in intervals.columns if name not in LINEAGE_COLUMNS
    ]
    return (
        lookup(
            intervals,
            skills,
            {"channel": "channel", "queue": "queue"},
            ["skill_id"],
            tidy_keys,
        )
        .transform(lookup, staff, {"agent": F.lower("login")}, ["roster_id"], tidy_keys)
        .select(*data_columns, "skill_id", "roster_id", *LINEAGE_COLUMNS)
    )


def _with_interval_columns(intervals: DataFrame) -> DataFrame:
    start = wall_time("startinterval")
    columns = {
        "agent": F.lower("agent"),
        "work_date": F.to_date(start),
        "start_time": time_of_day(start),
    }
    return intervals.withColumns(columns).drop("startinterval", "endinterval")
