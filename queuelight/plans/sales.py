"""Jobs for sales and offer attribution. The ``fact_`` job and the four feed jobs also publish their table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelight.functions.labels import recode
from queuelight.operators.windows import with_global_row_number
from queuelight.plans.outputs import publish_table
from queuelight.plans.warehouse import Warehouse
from queuelight.settings import DEFAULTS, Settings
from queuelight.sinks.publishing import Publisher
from queuelight.sources.schemas import FEEDS
from queuelight.tables import attribution, taxonomy
from queuelight.workspace import new_staging_path, stage

_SALE_COLUMNS = ("feed", "source_file", "row_no", "customer_id", "sold_at", "amount")


def clean_sales_cases(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Prepare cases for attribution, converting their timestamps to the configured time zone."""
    return Warehouse(spark, data_dir, settings).sales_cases


def fact_sales_cases(
    spark: SparkSession,
    data_dir: str,
    destinations: Sequence[str] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish cases in local time, enriched with that month's reason, the contact's skill and the agent's roster id."""
    return publish_table("fact_sales_cases", spark, data_dir, destinations, settings)


def taxonomy_as_of(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each case to the taxonomy version in effect on its start date (an as-of join)."""
    warehouse = Warehouse(spark, data_dir, settings)
    return taxonomy.join_taxonomy_as_of(
        warehouse.sales_cases, warehouse.tree_versions
    ).select(
        "source_file",
        "row_no",
        "case_id",
        "start_date",
        "version_date",
        "taxonomy_id",
        "ans_days",
        "back_office",
        "offer_applies",
    )


def clean_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate the four sales feeds and normalize their customer ids, timestamps and amounts."""
    return Warehouse(spark, data_dir, settings).sales.drop("sold_local")


def sorted_sales(
    spark: SparkSession,
    data_dir: str,
    destinations: Sequence[str] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Number and write each feed sorted by customer, newest sale first. Reading files by name preserves the order."""
    sales_df = Warehouse(spark, data_dir, settings).sales.select(*_SALE_COLUMNS)
    order_by = [
        "feed",
        F.asc_nulls_last("customer_id"),
        F.desc_nulls_last("sold_at"),
        "source_file",
        "row_no",
    ]
    numbered_df = with_global_row_number(sales_df, order_by, "line")
    first_row_by_feed = dict.fromkeys(FEEDS, 1) | dict(
        numbered_df.groupBy("feed").agg(F.min("line")).collect()
    )
    feed_rank = F.col("line") - recode(F.col("feed"), first_row_by_feed) + 1
    ranked_df = numbered_df.select(
        "feed",
        feed_rank.alias("place"),
        "customer_id",
        "sold_at",
        "amount",
        "source_file",
        "row_no",
    )

    publisher = Publisher(spark, destinations or [new_staging_path(spark, "published")])
    for feed in FEEDS:
        publisher.publish(
            f"sorted_{feed}", ranked_df.filter(F.col("feed") == feed), ordered=True
        )
    return ranked_df


def attributed_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute the sales of all feeds to every case with the same customer and date."""
    warehouse = Warehouse(spark, data_dir, settings)
    candidates_df = stage(attribution.candidate_cases(warehouse.sales_cases))
    return attribution.attribute_to_all_cases(
        warehouse.sales.select(*_SALE_COLUMNS, "sale_date"), candidates_df
    ).drop("sale_date")


def best_match_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute each sale to a single case by offer priority, so that no amount is double-counted."""
    warehouse = Warehouse(spark, data_dir, settings)
    matched_df = attribution.attribute_to_best_case(
        warehouse.sales.select(*_SALE_COLUMNS, "sale_date"), warehouse.sales_cases
    )
    return matched_df.select(
        *_SALE_COLUMNS,
        "case_file",
        "case_row",
        "case_id",
        "offer",
        "hours_since_open",
        "verdict",
        "candidates",
    )


def attribution_across_midnight(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute each sale to the last offer accepted in the preceding 24 hours, in local time."""
    warehouse = Warehouse(spark, data_dir, settings)
    sales_df = warehouse.sales.select(
        "feed", "source_file", "row_no", "customer_id", "amount", "sold_local"
    )
    return attribution.attribute_to_last_offer(sales_df, warehouse.sales_cases)


def voucher_sales(
    spark: SparkSession,
    data_dir: str,
    destinations: Sequence[str] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish voucher orders, each matched against the offers in the customer's same-day cases."""
    return publish_table("voucher_sales", spark, data_dir, destinations, settings)


def insurance_sales(
    spark: SparkSession,
    data_dir: str,
    destinations: Sequence[str] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish policy sales with their cash and points amounts, each matched against same-day offers."""
    return publish_table("insurance_sales", spark, data_dir, destinations, settings)


def ecommerce_sales(
    spark: SparkSession,
    data_dir: str,
    destinations: Sequence[str] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish e-commerce order lines with their totals, each matched against same-day offers."""
    return publish_table("ecommerce_sales", spark, data_dir, destinations, settings)


def travel_sales(
    spark: SparkSession,
    data_dir: str,
    destinations: Sequence[str] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish travel bookings regardless of status, each matched against same-day offers."""
    return publish_table("travel_sales", spark, data_dir, destinations, settings)
