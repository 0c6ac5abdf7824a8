"""Offer conversion and sales credit reports. Each sale is attributed to one case, so amounts are additive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelight.functions.numbers import zero_if_null
from queuelight.functions.text import is_present, tidy
from queuelight.functions.times import month_start
from queuelight.operators.joins import lookup
from queuelight.plans.warehouse import Warehouse
from queuelight.settings import DEFAULTS, Settings
from queuelight.tables import attribution
from queuelight.tables.tickets import NO, YES, get_latest_cases
from queuelight.workspace import stage


def offer_conversion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the offer funnel (cases, offers, acceptances, effective sales and revenue) per month and product."""
    warehouse = Warehouse(spark, data_dir, settings)
    cases = stage(
        warehouse.sales_cases.select(
            *attribution.CASE_COLUMNS, "file_date", "start_month", "level_1"
        )
    )
    effective = attribution.attribute_to_best_case(warehouse.sales, cases).filter(
        F.col("verdict") == attribution.EFFECTIVE
    )
    sales_by_case = effective.groupBy("case_id").agg(
        F.count("*").alias("sales"), F.sum("amount").alias("amount")
    )

    funnel = (
        get_latest_cases(cases)
        .join(sales_by_case, "case_id", "left")
        .groupBy("start_month", tidy("level_1").alias("product"))
        .agg(
            F.count("*").alias("cases"),
            F.count_if(F.col("offer").isin(YES, NO)).alias("offered"),
            F.count_if(F.col("offer") == YES).alias("accepted"),
            F.count("sales").alias("converted"),
            zero_if_null(F.sum("sales")).alias("effective_sales"),
            zero_if_null(F.sum("amount")).cast("decimal(28,2)").alias("revenue"),
        )
    )
    return funnel.withColumn("conversion_rate", F.try_divide("converted", "accepted"))


def agent_sales_credit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate effective sales, revenue and points per agent, month and feed, as a basis for commissions.

    Each sale is credited to the agent of the contact in which the offer was accepted. ``agent`` is null if unknown.
    """
    warehouse = Warehouse(spark, data_dir, settings)
    attributed = attribution.attribute_to_best_case(
        warehouse.sales, warehouse.sales_cases, ["contact_id"]
    )
    effective = attributed.filter(F.col("verdict") == attribution.EFFECTIVE)
    agent = F.when(is_present("agent"), F.lower("agent")).alias("agent")
    return (
        lookup(effective, warehouse.contacts, {"contact_id": "contact_id"}, [agent])
        .groupBy("agent", month_start("sale_date").alias("sale_month"), "feed")
        .agg(
            F.count("*").alias("effective_sales"),
            F.count_distinct("customer_id").alias("customers"),
            zero_if_null(F.sum("amount")).cast("decimal(28,2)").alias("revenue"),
            zero_if_null(F.sum("points")).alias("points"),
        )
    )
