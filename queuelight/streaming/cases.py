"""Streaming jobs for the case exports and the sales feeds."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from queuelight.functions.text import is_present
from queuelight.functions.times import to_local
from queuelight.operators.dedup import LINEAGE_COLUMNS, newest_first
from queuelight.operators.joins import join_all_matches, join_null_safe
from queuelight.plans.warehouse import Warehouse
from queuelight.settings import DEFAULTS, Settings
from queuelight.sinks.stored import AppendedTable, KeyedTable
from queuelight.sources.schemas import CASES, FEEDS, SALES
from queuelight.streaming.running import replay_as_stream, process_available_batches
from queuelight.tables import attribution, taxonomy, tickets
from queuelight.tables.cases import is_open
from queuelight.tables.contacts import CHAT, VOICE
from queuelight.tables.sales import parse_sales
from queuelight.workspace import new_staging_path, stage

_MATCH_SCHEMA = (
    "feed string, customer_id string, sold_at timestamp_ntz, "
    "case_id string, opened_at timestamp_ntz, hours_since_open double"
)


def stream_repeat_customers(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find customers who open multiple cases on the same local day, and flag whether they switched channel."""
    state_dir = state_dir or new_staging_path(spark, "stream")
    return run_repeat_customers_stream(
        replay_as_stream(spark, data_dir, CASES, state_dir), state_dir, settings
    )


def run_repeat_customers_stream(
    raw_cases: DataFrame, state_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track repeat customers with counters per customer and day, rather than sets of cases.

    Each row is exploded into three events: case, reason and opening. The events are deduplicated
    before aggregation, so counting them gives exact distinct counts of cases and reasons.
    """

    def build_event(kind: str, *columns: str) -> Column:
        event_columns = ("opened_at", "case_id", "channel", *taxonomy.LEVEL_COLUMNS)
        values = (
            F.col(name) if name in columns else F.lit(None).alias(name)
            for name in event_columns
        )
        return F.struct(F.lit(kind).alias("kind"), *values)

    is_valid = (
        is_present("case_id")
        & is_present("customer_id")
        & F.col("opened_at").isNotNull()
    )
    row_events = F.array(
        build_event("case", "case_id"),
        build_event("reason", *taxonomy.LEVEL_COLUMNS),
        build_event("opening", "opened_at", "case_id", "channel"),
    )
    events = tickets.clean_service_cases(raw_cases).withColumn(
        "local_date", F.to_date(to_local("opened_at", settings.zone))
    )
    events = events.select(
        "customer_id", "local_date", F.inline(F.when(is_valid, row_events))
    ).dropDuplicates()

    kind, channel = F.col("kind"), F.col("channel")
    first_channel = F.min(
        F.when(kind == "opening", F.struct("opened_at", "case_id", "channel"))
    )["channel"]

    def has_switched(from_channel: str, to_channel: str) -> Column:
        return (first_channel == from_channel) & (F.count_if(channel == to_channel) > 0)

    daily_counts = events.groupBy("customer_id", "local_date").agg(
        F.count_if(kind == "case").alias("cases"),
        F.count_if(kind == "reason").alias("reasons"),
        first_channel.alias("first_channel"),
        (has_switched(VOICE, CHAT) | has_switched(CHAT, VOICE)).alias("switched"),
    )
    key_columns = ["customer_id", "local_date"]
    table = KeyedTable(
        raw_cases.sparkSession,
        f"{state_dir}/repeat_customers",
        daily_counts.schema,
        key_columns,
        sorted_by="local_date",
    )
    process_available_batches(
        daily_counts.filter(F.col("cases") > 1),
        state_dir,
        lambda updates, _: table.upsert(updates),
        mode="update",
    )
    return table.read()


def stream_open_backlog(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain counts of open and overdue cases as cases are opened, closed and reclassified."""
    state_dir = state_dir or new_staging_path(spark, "stream")
    taxonomy_tree = Warehouse(spark, data_dir).tree
    return run_backlog_stream(
        replay_as_stream(spark, data_dir, CASES, state_dir),
        taxonomy_tree,
        state_dir,
        settings,
    )


def run_backlog_stream(
    raw_cases: DataFrame,
    taxonomy_tree: DataFrame,
    state_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert each case's latest state, append a backlog snapshot after every batch, and return the last snapshot.

    Closed cases stay in the state table so that an older export cannot reopen them.
    """
    spark = raw_cases.sparkSession
    sla_targets = stage(taxonomy.deduplicate_reasons(taxonomy_tree))
    case_updates = tickets.clean_service_cases(
        raw_cases.filter(is_present("radicado"))
    ).select(
        "case_id",
        *taxonomy.LEVEL_COLUMNS,
        "channel",
        "opened_at",
        "closed_at",
        *LINEAGE_COLUMNS,
    )
    state_table = KeyedTable(
        spark,
        f"{state_dir}/cases",
        case_updates.schema,
        ["case_id"],
        "file_date",
        newest_first(),
    )

    def aggregate_backlog() -> DataFrame:
        backlog = taxonomy.join_taxonomy(
            state_table.read().filter(is_open()), sla_targets, ["ans_days"]
        )
        days_open = F.datediff(F.lit(settings.as_of), F.to_date("opened_at"))
        return backlog.groupBy("level_1", "channel").agg(
            F.count("*").alias("open_cases"),
            F.count_if(days_open > F.col("ans_days")).alias("overdue"),
            F.min("opened_at").alias("oldest_opened"),
        )

    snapshot_table = AppendedTable(
        spark, f"{state_dir}/backlog", aggregate_backlog().schema
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        state_table.upsert(batch)
        snapshot_table.append(aggregate_backlog(), batch_id)

    process_available_batches(case_updates, state_dir, process_batch)
    return snapshot_table.read_last()


def stream_sale_attribution(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Match the sales and case streams and emit each effective sale once, regardless of arrival order."""
    state_dir = state_dir or new_staging_path(spark, "stream")
    sales, cases = (
        replay_as_stream(spark, data_dir, input_table, state_dir)
        for input_table in (SALES, CASES)
    )
    return run_effective_sales_stream(sales, cases, state_dir, settings)


def run_effective_sales_stream(
    sales: DataFrame, cases: DataFrame, state_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Record sales and accepted offers in an event log, and append the new matches from each batch.

    A stream-stream join would put all of a customer's rows for a day in one state partition. Instead, new
    sales are joined to all offers and existing sales to new offers, using joins that split skewed keys.
    """
    spark = sales.sparkSession
    join_keys = list(attribution.CUSTOMER_DAY_KEY)
    parsed_sales = reduce(
        DataFrame.union,
        (
            parse_sales(sales, feed, settings).select(*join_keys, "feed", "sold_at")
            for feed in FEEDS
        ),
    )
    offers = attribution.candidate_cases(
        tickets.sales_cases(cases, settings.zone)
    ).drop("case_file", "case_row")
    events = parsed_sales.filter(is_present("customer_id")).unionByName(
        offers.filter(F.col("offer") == tickets.YES), allowMissingColumns=True
    )
    event_log = AppendedTable(spark, f"{state_dir}/events", events.schema)
    matches_table = AppendedTable(
        spark, f"{state_dir}/matches", StructType.fromDDL(_MATCH_SCHEMA)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_events = stage(batch.distinct())
        # Collect the date bounds as literals so that predicate pushdown can skip stored data outside the range.
        min_date, max_date = batch_events.agg(
            F.min("sale_date"), F.max("sale_date")
        ).first()
        events_in_range = event_log.read(before=batch_id).filter(
            F.col("sale_date").between(min_date, max_date)
        )
        existing_events = stage(
            events_in_range.join(
                batch_events.select(*join_keys).distinct(), join_keys, "left_semi"
            )
        )
        new_events = event_log.append(
            join_null_safe(
                batch_events, existing_events, batch_events.columns, "left_anti"
            ),
            batch_id,
        )

        def join_sales_to_offers(
            sale_events: DataFrame, offer_events: DataFrame
        ) -> DataFrame:
            join_sides = sale_events.filter("feed IS NOT NULL"), offer_events.filter(
                "feed IS NULL"
            )
            return join_all_matches(
                join_sides[0].select(*parsed_sales.columns),
                join_sides[1].select(*offers.columns),
                join_keys,
            )

        attributed = attribution.with_attribution_status(
            join_sales_to_offers(
                new_events, existing_events.unionByName(new_events)
            ).unionByName(join_sales_to_offers(existing_events, new_events))
        )
        batch_matches = (
            attributed.filter(F.col("verdict") == attribution.EFFECTIVE)
            .select(*matches_table.schema.names)
            .distinct()
        )
        # A case that is re-exported with its closing time can produce a duplicate match.
        existing_matches = matches_table.read(before=batch_id).filter(
            F.col("sold_at") >= F.lit(min_date).cast("timestamp_ntz")
        )
        matches_table.append(
            join_null_safe(
                batch_matches, existing_matches, batch_matches.columns, "left_anti"
            ),
            batch_id,
        )

    process_available_batches(events, state_dir, process_batch)
    return matches_table.read()
