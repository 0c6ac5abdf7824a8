"""Jobs that publish tables for other teams and read them back for verification."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelight.functions.times import month_start
from queuelight.plans.warehouse import Warehouse
from queuelight.settings import DEFAULTS, Settings
from queuelight.sinks.publishing import DESTINATION_NAMES, Publisher, read_published
from queuelight.sinks.stored import replace_table
from queuelight.sources.inputs import read_input
from queuelight.sources.schemas import COMMENTS
from queuelight.tables.cases import is_open
from queuelight.workspace import new_staging_path


def publish_csv_copies(
    spark: SparkSession, data_dir: str, destinations: Sequence[str] | None = None
) -> DataFrame:
    """Publish the free-text comments as CSV to the global and local destinations, and read both back."""
    publisher = Publisher(spark, destinations)
    paths = dict(zip(DESTINATION_NAMES, publisher.paths(COMMENTS.name), strict=True))
    publisher.publish(COMMENTS.name, read_input(spark, data_dir, COMMENTS))
    copies = (
        read_published(spark, path).select(F.lit(name).alias("destination"), "*")
        for name, path in paths.items()
    )
    return reduce(DataFrame.union, copies)


def publish_case_parquet(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the case fact table as Parquet, partitioned by start month, and return a summary of each partition."""
    cases_df = Warehouse(spark, data_dir, settings).case_facts.withColumn(
        "start_month", month_start("start_date")
    )
    stored_df = replace_table(
        cases_df,
        tables_dir or new_staging_path(spark, "tables"),
        "fact_cases",
        ["start_month"],
    )
    return stored_df.groupBy("start_month").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("case_id").alias("cases"),
        F.count_if(is_open()).alias("open_rows"),
        F.count("comment").alias("commented_rows"),
        F.max("opened_at").alias("latest_opened"),
    )
