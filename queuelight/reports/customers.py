"""Customer reports: repeat contacts, identity resolution, distinct counts and frequent callers."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuelight.functions.labels import is_in
from queuelight.functions.text import is_present, trim
from queuelight.functions.times import month_start
from queuelight.operators.graphs import connected_components
from queuelight.operators.joins import lookup
from queuelight.plans.warehouse import Warehouse
from queuelight.settings import DEFAULTS, Settings
from queuelight.sinks.stored import replace_table
from queuelight.sources.inputs import read_input
from queuelight.sources.schemas import CONTACTS
from queuelight.tables.contacts import SWITCH_FLAGS
from queuelight.tables.taxonomy import LEVEL_COLUMNS
from queuelight.workspace import new_staging_path, stage

# 2**14 registers give a sketch of at most 16 KB with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def repeat_rate_by_channel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count same-day repeats, recontacts and contacts on channel-switch days for each channel.

    Contacts without a customer id are reported separately, because they count as repeats of one another.
    """
    visits_df = Warehouse(spark, data_dir, settings).visits
    return visits_df.groupBy(
        "channel", is_present("customer_id").alias("identified")
    ).agg(
        F.count("*").alias("contacts"),
        F.sum("is_repeat").alias("repeats"),
        F.sum("is_recontact").alias("recontacts"),
        *(F.sum(flag).alias(flag) for flag in SWITCH_FLAGS),
        F.avg("is_repeat").alias("repeat_rate"),
        F.avg("is_recontact").alias("recontact_rate"),
    )


def top_recontact_reasons(
    spark: SparkSession, data_dir: str, top: int = 5, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the reasons with the most same-day recontacts by identified customers, per week and channel."""
    warehouse = Warehouse(spark, data_dir, replace(settings, pool_unidentified=False))
    visits_df = warehouse.visits.filter(
        F.col("start_date").isNotNull() & F.col("taxonomy_id").isNotNull()
    )
    reasons_df = visits_df.groupBy(
        F.trunc("start_date", "week").alias("week_start"), "channel", "taxonomy_id"
    ).agg(F.count("*").alias("contacts"), F.sum("is_recontact").alias("recontacts"))
    # Each window partition holds at most one row per taxonomy entry.
    window = Window.partitionBy("week_start", "channel")
    ranked_df = reasons_df.filter(F.col("recontacts") > 0).withColumns(
        {
            "place": F.row_number().over(
                window.orderBy(F.desc("recontacts"), F.desc("contacts"), "taxonomy_id")
            ),
            "share": F.col("recontacts") / F.sum("recontacts").over(window),
        }
    )
    return (
        ranked_df.filter(F.col("place") <= top)
        .join(warehouse.tree, "taxonomy_id")
        .select(
            "week_start",
            "channel",
            "place",
            "taxonomy_id",
            *LEVEL_COLUMNS,
            "contacts",
            "recontacts",
            "share",
        )
    )


def customer_identity_groups(
    spark: SparkSession,
    data_dir: str,
    max_users_per_phone: int = 10,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Group customer ids connected by shared phone numbers, for household-level repeat analysis."""
    warehouse = Warehouse(spark, data_dir, settings)
    return group_households(
        warehouse.cases_with_repeats, warehouse.contacts, max_users_per_phone
    )


def group_households(
    cases_df: DataFrame, contacts_df: DataFrame, max_users_per_phone: int
) -> DataFrame:
    """Assign each customer to a group. Phones above ``max_users_per_phone`` are ignored as switchboards."""
    phone = F.when(is_present("phone"), trim("phone")).alias("phone")
    case_phones_df = lookup(
        cases_df.select("customer_id", "contact_id"),
        contacts_df,
        {"contact_id": "contact_id"},
        [phone],
    )
    customer_phones_df = stage(
        case_phones_df.select("customer_id", "phone").distinct()
    ).filter(is_present("customer_id"))

    phone_stats_df = customer_phones_df.groupBy("phone").agg(
        F.min("customer_id").alias("owner"), F.count("*").alias("users")
    )
    eligible_phones_df = phone_stats_df.filter(F.col("users") <= max_users_per_phone)
    # Linking each user of a phone to its minimum customer id connects them all without generating every pair.
    edges_df = stage(
        lookup(customer_phones_df, eligible_phones_df, {"phone": "phone"}, ["owner"])
    )
    components_df = connected_components(
        edges_df.select(F.col("customer_id").alias("a"), F.col("owner").alias("b"))
    )

    customers_df = edges_df.groupBy("customer_id").agg(
        F.count_if(F.col("customer_id") == F.col("owner")).alias("phones")
    )
    members_df = customers_df.join(
        components_df.withColumnRenamed("node", "customer_id"), "customer_id", "left"
    )
    members_df = members_df.withColumn("group_id", F.coalesce("least", "customer_id"))
    group_sizes_df = members_df.groupBy("group_id").agg(
        F.count("*").alias("group_customers"), F.sum("phones").alias("group_phones")
    )
    members_df = members_df.select("customer_id", "group_id")
    return lookup(
        members_df,
        group_sizes_df,
        {"group_id": "group_id"},
        ["group_customers", "group_phones"],
    )


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Estimate distinct customers per channel for each day, each month and overall.

    One HyperLogLog sketch per channel and day is stored in ``tables_dir``. Longer periods are
    computed by merging those sketches, without rescanning the cases.
    """
    cases_df = Warehouse(spark, data_dir).cases.filter(
        is_present("customer_id") & F.col("start_date").isNotNull()
    )
    daily_sketches_df = cases_df.groupBy("channel", "start_date").agg(
        F.count("*").alias("case_rows"),
        F.hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("sketch"),
    )
    stored_df = replace_table(
        daily_sketches_df,
        tables_dir or new_staging_path(spark, "tables"),
        "customer_sketches",
    )

    period_starts = {
        "day": F.col("start_date"),
        "month": month_start("start_date"),
        "all": F.lit(None).cast("date"),
    }
    periods = F.array(
        *(
            F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
            for grain, start in period_starts.items()
        )
    )
    return (
        stored_df.select("*", F.inline(periods))
        .groupBy("channel", "grain", "period_start")
        .agg(
            F.sum("case_rows").alias("case_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
        )
    )


def frequent_callers(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the phone numbers, such as switchboards and diallers, that account for a large share of contact rows."""
    raw_df = read_input(spark, data_dir, CONTACTS).filter(
        is_present("numero_de_telefono_del_cliente")
    )
    return find_frequent_phones(
        raw_df.select(trim("numero_de_telefono_del_cliente").alias("phone")), min_share
    )


def find_frequent_phones(phones_df: DataFrame, min_share: float) -> DataFrame:
    """Return the phones with at least ``min_share`` of the rows, without shuffling the long tail of rare ones.

    A fixed-size frequent-items sketch finds every phone that could qualify. A second scan counts
    those candidates exactly and groups all other rows under a null key.
    """
    candidates = phones_df.freqItems(["phone"], min_share / 2).first()[0]
    candidate_phone = F.when(is_in(F.col("phone"), candidates), F.col("phone")).alias(
        "phone"
    )
    counts_df = phones_df.groupBy(candidate_phone).agg(
        F.count("*").alias("estimated_rows")
    )
    # collect_list is bounded: one row per candidate, and the sketch holds at most 2 / min_share candidates.
    summary_df = counts_df.agg(
        F.collect_list(F.struct("*")).alias("counts"),
        F.sum("estimated_rows").alias("total_rows"),
    )
    is_heavy_hitter = F.col("estimated_rows") / F.col("total_rows") >= min_share
    return summary_df.select(F.inline("counts"), "total_rows").filter(
        F.col("phone").isNotNull() & is_heavy_hitter
    )
