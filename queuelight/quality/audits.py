"""Data quality audits that compare exports with one another and with the dimension tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelight.functions.numbers import zero_if_null
from queuelight.functions.text import is_present, tidy
from queuelight.functions.times import wall_time
from queuelight.operators.dedup import SOURCE_ORDER, keep_latest, top_n_per_key
from queuelight.operators.similarity import fuzzy_match_names
from queuelight.operators.windows import Scope, adjacent_row, with_window_measures
from queuelight.plans.warehouse import Warehouse
from queuelight.settings import DEFAULTS, Settings
from queuelight.sources.inputs import read_input
from queuelight.sources.schemas import CONTACTS, QUEUE_INTERVALS
from queuelight.tables.intervals import QUEUE_INTERVAL_KEY
from queuelight.tables.taxonomy import LEVEL_COLUMNS
from queuelight.workspace import stage


def lookup_match_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report unmatched rows and join fan-out per lookup, and how many misses key normalization would recover."""
    warehouse = Warehouse(spark, data_dir, settings)
    contact_counts_df = stage(
        warehouse.contacts.groupBy("agent", "channel", "queue").count()
    )
    case_counts_df = stage(
        warehouse.cases.groupBy("nombre_asesor", *LEVEL_COLUMNS).count()
    )
    audit_dfs = [
        audit_lookup(
            "contact_agent", contact_counts_df, warehouse.staff, {"agent": "login"}
        ),
        audit_lookup(
            "contact_skill",
            contact_counts_df,
            warehouse.skills,
            {"channel": "channel", "queue": "queue"},
        ),
        audit_lookup(
            "case_adviser",
            case_counts_df,
            warehouse.staff,
            {"nombre_asesor": "agent_name"},
        ),
        audit_lookup(
            "case_reason",
            case_counts_df,
            warehouse.tree,
            {level: level for level in LEVEL_COLUMNS},
            nulls_match=True,
        ),
    ]
    return reduce(DataFrame.union, audit_dfs)


def audit_lookup(
    name: str,
    counts_df: DataFrame,
    dimension_df: DataFrame,
    on: Mapping[str, str],
    nulls_match: bool = False,
) -> DataFrame:
    """Return one row of match statistics for a lookup. ``counts_df`` holds the join keys and their row ``count``."""

    def is_valid_key(key: str) -> Column:
        return (
            F.lit(True) if nulls_match else F.forall(key, lambda part: is_present(part))
        )

    normalized_key = F.transform("key", lambda part: tidy(part))
    left_keys_df = counts_df.groupBy(F.array(*on).alias("key")).agg(
        F.sum("count").alias("rows")
    )
    dimension_keys_df = dimension_df.select(F.array(*on.values()).alias("key")).filter(
        is_valid_key("key")
    )
    exact_counts_df = dimension_keys_df.groupBy("key").agg(
        F.count("*").alias("matches")
    )
    normalized_counts_df = dimension_keys_df.groupBy(
        normalized_key.alias("tidied")
    ).agg(F.count("*").alias("spellings"))
    joined_df = (
        left_keys_df.withColumn("tidied", normalized_key)
        .join(exact_counts_df, "key", "left")
        .join(normalized_counts_df, "tidied", "left")
    )

    def count_rows_where(condition: Column) -> Column:
        return zero_if_null(F.sum(F.when(condition, F.col("rows"))))

    is_unmatched = is_valid_key("key") & F.col("matches").isNull()
    return joined_df.agg(
        F.lit(name).alias("lookup"),
        zero_if_null(F.sum("rows")).alias("left_rows"),
        count_rows_where(~is_valid_key("key")).alias("no_key"),
        count_rows_where(is_unmatched).alias("unmatched"),
        count_rows_where(F.col("matches") == 1).alias("matched_once"),
        count_rows_where(F.col("matches") > 1).alias("matched_many"),
        zero_if_null(F.sum(F.col("rows") * (F.col("matches") - 1))).alias("extra_rows"),
        count_rows_where(is_unmatched & F.col("spellings").isNotNull()).alias(
            "recoverable"
        ),
    )


def export_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every contact field value that changed in a later export."""
    return find_changed_values(
        read_input(spark, data_dir, CONTACTS), "id_de_contacto", "contact_id"
    )


def find_changed_values(raw_df: DataFrame, key: str, key_alias: str) -> DataFrame:
    """Return one row per string value that differs from the key's previous export. Null keys are excluded."""
    value_columns = [
        name for name in raw_df.columns if name not in (key, *SOURCE_ORDER)
    ]
    df = raw_df.filter(F.col(key).isNotNull()).select(
        key, *SOURCE_ORDER, F.array(*value_columns).alias("values")
    )
    df = with_window_measures(
        df,
        [key],
        SOURCE_ORDER,
        previous=adjacent_row(Scope.EARLIER, "source_file", "values"),
    )
    value_pairs = F.arrays_zip(F.lit(value_columns), "previous.values", "values")
    # Most re-exported rows are unchanged, so compare whole rows before exploding them into one row per column.
    exploded_df = df.filter(F.col("previous.values") != F.col("values")).select(
        F.col(key).alias(key_alias),
        "source_file",
        "row_no",
        F.col("previous.source_file").alias("previous_file"),
        F.inline(value_pairs).alias("column_name", "old_value", "new_value"),
    )
    change_type = F.when(F.col("old_value").isNull(), "filled").when(
        F.col("new_value").isNull(), "cleared"
    )
    return exploded_df.filter(~F.equal_null("old_value", "new_value")).withColumn(
        "change", change_type.otherwise("changed")
    )


def queue_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile handled contacts between the contact export and the queue report, per day and queue."""
    warehouse = Warehouse(spark, data_dir, settings)
    answered_df = warehouse.contacts.filter(F.col("agent").isNotNull()).select(
        F.to_date("connected_at").alias("work_date"),
        "queue",
        F.lit(1).alias("contacts"),
    )
    # Unlike the queue table, this includes report rows that have no channel.
    reported_df = keep_latest(
        warehouse.read(QUEUE_INTERVALS), QUEUE_INTERVAL_KEY
    ).select(
        F.to_date(wall_time("startinterval")).alias("work_date"),
        tidy("queue").alias("queue"),
        zero_if_null("contacts_handled").alias("report"),
    )
    totals_df = (
        answered_df.unionByName(reported_df, allowMissingColumns=True)
        .filter(F.col("work_date").isNotNull() & is_present("queue"))
        .groupBy("work_date", "queue")
        .agg(F.sum("contacts").alias("contacts"), F.sum("report").alias("report"))
    )
    contact_count = F.col("contacts")
    report_count = F.col("report")
    status = (
        F.when(report_count.isNull(), "contacts_only")
        .when(contact_count.isNull(), "report_only")
        .when(contact_count == report_count, "equal")
        .otherwise("different")
    )
    return totals_df.select(
        "work_date",
        "queue",
        zero_if_null(contact_count).alias("contact_count"),
        zero_if_null(report_count).alias("report_count"),
        (zero_if_null(contact_count) - zero_if_null(report_count)).alias("difference"),
        status.alias("status"),
    )


def adviser_name_matching(
    spark: SparkSession,
    data_dir: str,
    max_distance: int = 2,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fuzzy-match unmatched adviser names against the roster to produce a list of suggested aliases."""
    warehouse = Warehouse(spark, data_dir, settings)
    return suggest_aliases(warehouse.cases, warehouse.staff, max_distance)


def suggest_aliases(
    cases_df: DataFrame, staff_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return the closest roster name for each unmatched adviser and the number of ``candidates`` at that distance."""
    roster_names_df = (
        staff_df.filter(is_present("agent_name"))
        .select(F.col("agent_name").alias("name"))
        .distinct()
    )
    advisers_df = cases_df.groupBy(F.col("nombre_asesor").alias("name")).agg(
        F.count("*").alias("case_rows")
    )
    unmatched_df = stage(advisers_df.join(roster_names_df, "name", "left_anti")).filter(
        is_present("name")
    )

    matches_df = fuzzy_match_names(
        unmatched_df.select("name"), roster_names_df, max_distance
    ).withColumnRenamed("wanted", "name")
    candidates_df = matches_df.groupBy("name", "distance").agg(
        F.min("known").alias("matched_name"), F.count("*").alias("candidates")
    )
    return unmatched_df.join(
        top_n_per_key(candidates_df, ["name"], ["distance"]), "name", "left"
    ).select(
        F.col("name").alias("adviser_name"),
        "case_rows",
        "matched_name",
        "distance",
        zero_if_null("candidates").alias("candidates"),
    )
