"""Streaming jobs for the contact exports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from queuelight.functions.labels import flag
from queuelight.functions.text import is_present, trim
from queuelight.functions.times import half_hour_of, seconds
from queuelight.operators.dedup import LINEAGE_COLUMNS, top_n_per_key
from queuelight.plans.incremental import contact_table
from queuelight.sinks.stored import KeyedTable
from queuelight.sources.schemas import CONTACTS
from queuelight.streaming.running import replay_as_stream, process_available_batches
from queuelight.tables.contacts import queued_contacts, parse_contacts
from queuelight.workspace import new_staging_path, stage

_HALF_HOUR_SECONDS = 1800
_SESSION_SCHEMA = "phone string, session_start timestamp_ntz, session_end timestamp_ntz, contacts bigint"


def stream_latest_contacts(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Update the contact table from overlapping exports that may arrive out of order."""
    state_dir = state_dir or new_staging_path(spark, "stream")
    contacts = run_contacts_stream(
        replay_as_stream(spark, data_dir, CONTACTS, state_dir), state_dir
    )
    return contacts.select(
        "contact_id",
        "channel",
        "queue",
        "agent",
        "started_at",
        "ended_at",
        "duration_seconds",
        *LINEAGE_COLUMNS,
    )


def run_contacts_stream(raw_contacts: DataFrame, state_dir: str) -> DataFrame:
    """Upsert each batch, keeping the most recently exported row per contact, and return the current contacts."""
    table = contact_table(raw_contacts.sparkSession, state_dir)
    process_available_batches(
        raw_contacts, state_dir, lambda batch, _: table.upsert(batch)
    )
    return queued_contacts(table.read())


def stream_queue_windows(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Count distinct contacts per queue in one-hour windows that slide every 30 minutes."""
    state_dir = state_dir or new_staging_path(spark, "stream")
    return run_queue_volume_stream(
        replay_as_stream(spark, data_dir, CONTACTS, state_dir), state_dir
    )


def run_queue_volume_stream(raw_contacts: DataFrame, state_dir: str) -> DataFrame:
    """Maintain exact distinct counts per queue and window by deduplicating contact events before aggregation."""
    contacts = parse_contacts(raw_contacts).filter(
        F.col("contact_id").isNotNull() & is_present("raw_queue")
    )
    contacts = contacts.select(
        "queue", "contact_id", "agent", half_hour_of("started_at").alias("half_hour")
    )
    half_hour = F.col("half_hour")
    window_starts = F.when(
        half_hour.isNotNull(),
        F.array(half_hour - seconds(_HALF_HOUR_SECONDS), half_hour),
    )
    kinds = F.when(
        F.col("agent").isNotNull(), F.lit(["contacts", "answered"])
    ).otherwise(F.lit(["contacts"]))
    events = contacts.withColumn("window_start", F.explode(window_starts)).withColumn(
        "kind", F.explode(kinds)
    )

    window_counts = (
        events.select("queue", "window_start", "contact_id", "kind")
        .dropDuplicates()
        .groupBy("queue", "window_start")
        .agg(
            (F.col("window_start") + seconds(2 * _HALF_HOUR_SECONDS)).alias(
                "window_end"
            ),
            *(
                F.count_if(F.col("kind") == kind).alias(kind)
                for kind in ("contacts", "answered")
            ),
        )
    )
    key_columns = ["queue", "window_start"]
    table = KeyedTable(
        raw_contacts.sparkSession,
        f"{state_dir}/windows",
        window_counts.schema,
        key_columns,
        sorted_by="window_start",
    )
    process_available_batches(
        window_counts,
        state_dir,
        lambda updates, _: table.upsert(updates),
        mode="update",
    )
    return table.read()


def stream_caller_sessions(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Sessionize contacts by phone number with a 30-minute inactivity gap, to identify repeat callers."""
    state_dir = state_dir or new_staging_path(spark, "stream")
    return run_caller_sessions_stream(
        replay_as_stream(spark, data_dir, CONTACTS, state_dir), state_dir
    )


def run_caller_sessions_stream(raw_contacts: DataFrame, state_dir: str) -> DataFrame:
    """Merge each batch's new events into the stored sessions. A late event can merge two existing sessions.

    Events in the same half-hour bucket always share a session, so they are pre-aggregated into one interval.
    This limits each phone to one new row per bucket, even for a hot key such as a switchboard number.
    """
    contacts = parse_contacts(raw_contacts).filter(
        is_present("phone") & F.col("contact_id").isNotNull()
    )
    events = (
        contacts.select(trim("phone").alias("phone"), "contact_id", "started_at")
        .dropna()
        .dropDuplicates()
    )
    schema = StructType.fromDDL(_SESSION_SCHEMA)
    key_columns = ["phone", "session_start"]
    path = f"{state_dir}/sessions"
    table = KeyedTable(
        raw_contacts.sparkSession,
        path,
        schema,
        key_columns,
        "session_start",
        keep=F.col("contacts") > 0,
    )

    def process_batch(new_events: DataFrame, batch_id: int) -> None:
        # Always materialize the batch: the deduplication above only commits its state when the batch is read.
        intervals = stage(
            new_events.groupBy("phone", half_hour_of("started_at").alias("half_hour"))
            .agg(F.min("started_at"), F.max("started_at"), F.count("*"))
            .drop("half_hour")
            .toDF(*schema.names)
        )
        # Skip a batch that is already committed, since merging it again would double-count contacts.
        if table.last_note().get("batch") == batch_id:
            return
        min_session_end = intervals.agg(
            F.min("session_start") - seconds(_HALF_HOUR_SECONDS)
        ).scalar()
        affected_sessions = (
            table.read()
            .filter(F.col("session_end") >= min_session_end)
            .join(intervals, "phone", "left_semi")
        )
        # A zero-count tombstone deletes each affected session unless a merged one with the same start replaces it.
        changes = _merge_sessions(intervals.unionByName(affected_sessions)).unionByName(
            affected_sessions.withColumn("contacts", F.lit(0))
        )
        table.upsert(
            top_n_per_key(changes, key_columns, [F.desc("contacts")]),
            note={"batch": batch_id},
        )

    process_available_batches(events, state_dir, process_batch)
    return table.read()


def _merge_sessions(intervals: DataFrame) -> DataFrame:
    """Merge each phone's intervals that overlap or are at most 30 minutes apart."""
    phone_window = Window.partitionBy("phone").orderBy("session_start")
    session_expiry = F.max("session_end").over(
        phone_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + seconds(_HALF_HOUR_SECONDS)
    return (
        intervals.withColumn(
            "after_pause", flag(F.col("session_start") > session_expiry)
        )
        .withColumn("burst", F.sum("after_pause").over(phone_window))
        .groupBy("phone", "burst")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("contacts").alias("contacts"),
        )
        .drop("burst")
    )
