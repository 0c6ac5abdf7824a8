"""Queue and channel reports: service level, handle time, concurrency, volume and transfers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuelight.functions.numbers import zero_if_null
from queuelight.functions.text import is_present, tidy, trim
from queuelight.functions.times import month_start, seconds, seconds_between
from queuelight.operators.graphs import find_roots
from queuelight.operators.joins import lookup
from queuelight.plans.warehouse import Warehouse
from queuelight.settings import DEFAULTS, Settings
from queuelight.tables.contacts import TRANSFER
from queuelight.workspace import stage


def queue_service_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily service level, abandon rate and rolling seven-day service level per queue."""
    count_columns = {
        "queued": "contacts_queued",
        "handled": "contacts_handled",
        "abandoned": "contacts_abandoned",
        "in_threshold": "answered_in_threshold",
    }
    intervals = Warehouse(spark, data_dir).queue_intervals.filter(
        F.col("work_date").isNotNull()
    )
    daily_totals = intervals.groupBy(
        "work_date", tidy("channel").alias("channel"), trim("queue").alias("queue")
    ).agg(
        *(
            zero_if_null(F.sum(measure)).alias(name)
            for name, measure in count_columns.items()
        )
    )
    window_7d = (
        Window.partitionBy("channel", "queue")
        .orderBy(F.unix_date("work_date"))
        .rangeBetween(-6, 0)
    )
    return daily_totals.withColumns(
        {
            "service_level": F.try_divide("in_threshold", "queued"),
            "abandon_rate": F.try_divide("abandoned", "queued"),
            "service_level_7d": F.try_divide(
                F.sum("in_threshold").over(window_7d), F.sum("queued").over(window_7d)
            ),
        }
    )


def handle_time_breakdown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the mean wait, talk and wrap-up seconds of answered contacts per day and queue.

    Handle time is talk plus wrap-up, averaged over the contacts that have both. Negative durations are ignored.
    """

    def duration_seconds(start: str, end: str) -> Column:
        return F.when(
            F.col(start) <= F.col(end), seconds_between(start, end).cast("double")
        )

    contacts = Warehouse(spark, data_dir, settings).contacts
    answered = contacts.filter(is_present("agent") & F.col("start_date").isNotNull())
    talk_seconds = F.when(F.col("talk_seconds") >= 0, F.col("talk_seconds"))
    wrap_seconds = duration_seconds("wrap_started_at", "wrap_ended_at")
    return answered.groupBy(
        F.col("start_date").alias("work_date"), "channel", "queue"
    ).agg(
        F.count("*").alias("answered"),
        F.avg(duration_seconds("queued_at", "connected_at")).alias("mean_wait_seconds"),
        F.avg(talk_seconds).alias("mean_talk_seconds"),
        F.avg(wrap_seconds).alias("mean_wrap_seconds"),
        F.avg(talk_seconds + wrap_seconds).alias("mean_handle_seconds"),
    )


def peak_concurrency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the maximum number of concurrent contacts per channel and day."""
    return concurrency_by_day(Warehouse(spark, data_dir, settings).contacts)


def concurrency_by_day(contacts: DataFrame) -> DataFrame:
    """Compute daily concurrency with a sweep line over contact start and end minutes. The end minute is inclusive.

    Contacts are pre-aggregated to a net change per channel and minute before sorting, so the
    window size depends on the date range rather than on contact volume.
    """
    start_event = F.struct(F.col("started_at").alias("since"), F.lit(1).alias("change"))
    end_event = F.struct(
        (F.col("ended_at") + seconds(60)).alias("since"), F.lit(-1).alias("change")
    )
    spans = contacts.select("channel", "started_at", "ended_at")
    events = spans.select(
        "channel",
        F.inline(
            F.when(
                F.col("started_at") <= F.col("ended_at"),
                F.array(start_event, end_event),
            )
        ),
    )
    net_changes = events.groupBy("channel", "since").agg(
        F.sum("change").alias("change")
    )

    window = Window.partitionBy("channel").orderBy("since")
    intervals = net_changes.withColumns(
        {"level": F.sum("change").over(window), "until": F.lead("since").over(window)}
    )
    covered_dates = F.explode(
        F.sequence(F.to_date("since"), F.to_date(F.col("until") - seconds(60)))
    )
    daily_intervals = intervals.filter(F.col("level") > 0).withColumn(
        "work_date", covered_dates
    )

    start = F.greatest("since", F.col("work_date").cast("timestamp_ntz"))
    end = F.least("until", F.date_add("work_date", 1).cast("timestamp_ntz"))
    minutes = (seconds_between(start, end) / 60).cast("bigint")
    return daily_intervals.groupBy("channel", "work_date").agg(
        F.max("level").alias("peak_contacts"),
        F.min_by(start, F.struct(-F.col("level"), start)).alias("peak_at"),
        F.sum(F.col("level") * minutes).alias("contact_minutes"),
        F.sum(minutes).alias("busy_minutes"),
    )


def daily_volume(contacts: DataFrame) -> DataFrame:
    """Count ``contacts`` per ``queue`` and ``work_date`` and stage the result. Days without contacts are omitted."""
    counts = contacts.groupBy("queue", F.col("start_date").alias("work_date")).agg(
        F.count("*").alias("contacts")
    )
    return stage(counts).filter(is_present("queue") & F.col("work_date").isNotNull())


def volume_anomalies(
    spark: SparkSession, data_dir: str, limit: float = 5, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag days on which a queue's volume is an outlier for that weekday.

    The score is the distance from the median in units of the median absolute deviation (MAD), which
    is robust to the outliers themselves.
    """
    counts = daily_volume(Warehouse(spark, data_dir, settings).contacts)
    queues = (
        counts.select("queue")
        .distinct()
        .withColumn("days", counts.agg(F.collect_set("work_date")).scalar())
    )
    date_spine = queues.select("queue", F.explode_outer("days").alias("work_date"))
    dense_counts = date_spine.join(counts, ["queue", "work_date"], "left").fillna(
        0, "contacts"
    )

    weekday_window = Window.partitionBy("queue", F.weekday("work_date"))
    deviation = F.col("contacts") - F.col("usual")
    return (
        dense_counts.withColumn("usual", F.median("contacts").over(weekday_window))
        .withColumn("spread", F.median(F.abs(deviation)).over(weekday_window))
        .withColumn("score", deviation / F.greatest("spread", F.lit(1)))
        .withColumn("is_anomaly", F.abs("score") > limit)
    )


def approx_duration_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate p50, p90 and p99 talk time per queue and month.

    Each estimate is an observed value, with a rank error of at most 0.1% of the group size.
    """
    contacts = Warehouse(spark, data_dir, settings).contacts
    valid = contacts.filter(
        F.col("start_date").isNotNull() & (F.col("talk_seconds") >= 0)
    )
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "talk_seconds", [percentile / 100 for percentile in percentiles], accuracy=1000
    )
    return valid.groupBy(
        "channel", "queue", month_start("start_date").alias("work_month")
    ).agg(
        F.count("*").alias("contacts"),
        F.max("talk_seconds").alias("max_seconds"),
        *(
            estimates[i].alias(f"p{percentile}_seconds")
            for i, percentile in enumerate(percentiles)
        ),
    )


def transfer_flows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count transfers between each pair of queues, to show where the menu misroutes customers.

    A transfer is a contact that was initiated as one or references another contact as its predecessor. If the
    predecessor is unknown, ``from_queue`` and the metrics derived from it are null.
    """
    contacts = Warehouse(spark, data_dir, settings).contacts
    previous_id = F.when(
        is_present("previous_id") & ~F.equal_null("previous_id", "contact_id"),
        F.col("previous_id"),
    )
    contacts = stage(
        contacts.select(
            "contact_id", previous_id.alias("previous_id"), "method", "queue"
        )
    )
    transfers = contacts.filter(
        F.col("previous_id").isNotNull() | (tidy("method") == TRANSFER)
    )
    transfers = transfers.select("previous_id", F.col("queue").alias("to_queue"))
    flows = (
        lookup(
            transfers,
            contacts,
            {"previous_id": "contact_id"},
            [F.col("queue").alias("from_queue")],
        )
        .groupBy("from_queue", "to_queue")
        .agg(F.count("*").alias("transfers"))
    )
    volumes = contacts.groupBy(F.col("queue").alias("from_queue")).agg(
        F.count("*").alias("from_contacts")
    )
    rate = F.col("transfers") / F.col("from_contacts")
    return flows.join(volumes, "from_queue", "left").withColumn("transfer_rate", rate)


def transfer_chains(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each contact to the root contact of its transfer chain, at any depth."""
    return resolve_transfer_chains(Warehouse(spark, data_dir, settings).contacts)


def resolve_transfer_chains(contacts: DataFrame) -> DataFrame:
    """Return each contact's root contact, root queue and chain size. Only transferred contacts are traversed.

    A contact whose predecessor is unknown is a root. A contact that leads into a cycle has a null root.
    """
    nodes = stage(
        contacts.filter(is_present("contact_id")).select(
            "contact_id", "previous_id", "queue"
        )
    )
    edges = nodes.select(
        F.col("contact_id").alias("node"), F.col("previous_id").alias("parent")
    )
    edges = stage(
        edges.join(
            nodes.select(F.col("contact_id").alias("parent")), "parent", "left_semi"
        )
    )
    node_roots = find_roots(edges)

    descendant_counts = node_roots.groupBy(F.col("root").alias("contact_id")).count()
    roots = nodes.join(
        edges.select(F.col("node").alias("contact_id")), "contact_id", "left_anti"
    )
    roots = roots.join(descendant_counts, "contact_id", "left").select(
        "contact_id",
        F.col("contact_id").alias("root_id"),
        F.lit(0).cast("bigint").alias("hops"),
        F.col("queue").alias("root_queue"),
        (zero_if_null("count") + 1).alias("chain_size"),
    )
    chains = nodes.join(descendant_counts, "contact_id")
    transferred = edges.join(node_roots, "node", "left").select(
        F.col("node").alias("contact_id"), F.col("root").alias("root_id"), "hops"
    )
    chain_columns = [
        F.col("queue").alias("root_queue"),
        (F.col("count") + 1).alias("chain_size"),
    ]
    transferred = lookup(transferred, chains, {"root_id": "contact_id"}, chain_columns)
    return roots.unionByName(transferred).withColumn(
        "in_loop", F.col("root_id").isNull()
    )
