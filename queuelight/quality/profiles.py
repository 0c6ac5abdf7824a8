"""Data profiles of the raw exports. All rows are counted, including duplicates."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelight.functions.text import plain, tidy, trim
from queuelight.functions.times import day_first_time, mixed_time, to_local, wall_time
from queuelight.operators.dedup import top_n_per_key
from queuelight.operators.windows import with_window_measures, position, total
from queuelight.settings import DEFAULTS, Settings
from queuelight.sources import schemas
from queuelight.sources.inputs import read_input
from queuelight.tables.sales import FEED_SPECS
from queuelight.workspace import stage

FREE_TEXT_COLUMNS = (
    "nombre_cliente",
    "nombre_aliado",
    "nombre_asesor",
    "subtipo",
    "skill",
)
CATEGORICAL_COLUMNS = (
    "producto",
    "tipo",
    "subtipo",
    "canal_de_atencion",
    "skill",
    "se_resolvio_el_contacto",
    "ofrecimiento_efectivo",
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values in every string column of the contact and case exports."""
    tables = (schemas.CONTACTS, schemas.CASES)
    return reduce(
        DataFrame.union,
        (
            count_nulls(read_input(spark, data_dir, table), table.name)
            for table in tables
        ),
    )


def count_nulls(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row of null and blank counts per string column, computed in a single pass."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
            F.count_if(trim(name) == "").alias("blank_count"),
        )
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    totals_df = df.agg(F.array(*column_stats).alias("columns"))
    counts_df = totals_df.select(
        F.lit(table_name).alias("table_name"), F.inline("columns")
    )
    return counts_df.withColumn("null_share", F.try_divide("null_count", "row_count"))


def value_counts(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Count the occurrences of each value in the categorical case columns, ranked by descending frequency."""
    counts_df = stage(count_values(read_input(spark, data_dir, schemas.CASES), columns))
    occurrences = F.col("occurrences")
    ranked_df = with_window_measures(
        counts_df,
        ["column_name"],
        [-occurrences, "value"],
        place=position(),
        filled=total(occurrences),
    )
    return ranked_df.select(
        *counts_df.columns, (occurrences / F.col("filled")).alias("share"), "place"
    )


def normalize_text(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = FREE_TEXT_COLUMNS
) -> DataFrame:
    """Show the output of each normalization step for every distinct value in the free-text columns."""
    counts_df = count_values(read_input(spark, data_dir, schemas.CASES), columns)
    folded = plain("raw_value")
    return counts_df.withColumnRenamed("value", "raw_value").withColumns(
        {
            "trimmed": trim("raw_value"),
            "folded": folded,
            "tidied": tidy("raw_value"),
            "lowered": F.lower(folded),
            "uppered": F.upper(folded),
        }
    )


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the ``occurrences`` of each non-null ``value`` per ``column_name`` in a single pass."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value").filter(
        F.col("value").isNotNull()
    )
    return unpivoted_df.groupBy("column_name", "value").agg(
        F.count("*").alias("occurrences")
    )


def timestamp_parse_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report parse failures and the time range covered for each kind of timestamp string in the exports."""
    parsers = [
        (schemas.CONTACTS, "marca_de_tiempo_de_inicio", day_first_time),
        (
            schemas.CASES,
            "fecha_de_inicio",
            lambda column: to_local(mixed_time(column), settings.zone),
        ),
        (schemas.COMMENTS, "fecha_comentario", mixed_time),
        (schemas.AGENT_INTERVALS, "startinterval", wall_time),
    ]
    audit_dfs = [
        _audit_timestamp_column(
            read_input(spark, data_dir, table), table.name, F.col(name), parse(name)
        )
        for table, name, parse in parsers
    ]
    sales_df = read_input(spark, data_dir, schemas.SALES)
    for feed, build_spec in FEED_SPECS.items():
        raw_time = build_spec().time_text
        audit_dfs.append(
            _audit_timestamp_column(
                sales_df.filter(F.col("feed") == feed),
                feed,
                raw_time,
                mixed_time(raw_time),
            )
        )
    return reduce(DataFrame.union, audit_dfs)


def _audit_timestamp_column(
    df: DataFrame, source: str, raw_time: Column, parsed_time: Column
) -> DataFrame:
    epoch_hour = F.unix_date(F.to_date("time")) * 24 + F.hour("time")
    return df.select(raw_time.alias("text"), parsed_time.alias("time")).agg(
        F.lit(source).alias("source"),
        (F.count("*") - F.count("text")).alias("null_rows"),
        (F.count("text") - F.count("time")).alias("unreadable_rows"),
        F.count("time").alias("parsed_rows"),
        F.min("time").alias("earliest"),
        F.max("time").alias("latest"),
        F.count_distinct(epoch_hour).alias("distinct_hours"),
    )


def export_freshness(
    spark: SparkSession, data_dir: str, grace_days: int = 2
) -> DataFrame:
    """Report the row count, latest event time and late-arriving rows of each contact and interval export."""
    event_times = [
        (schemas.CONTACTS, day_first_time("marca_de_tiempo_de_inicio")),
        (schemas.AGENT_INTERVALS, wall_time("startinterval")),
        (schemas.QUEUE_INTERVALS, wall_time("startinterval")),
    ]
    event_dfs = (
        read_input(spark, data_dir, table).select(
            F.lit(table.name).alias("table_name"),
            "source_file",
            "file_date",
            event_time.alias("event"),
        )
        for table, event_time in event_times
    )
    delay_days = F.datediff(F.to_date("file_date"), F.to_date("event")).cast("bigint")
    return (
        reduce(DataFrame.union, event_dfs)
        .groupBy("table_name", "source_file")
        .agg(
            F.count("*").alias("row_count"),
            F.max("file_date").alias("saved_at"),
            F.max("event").alias("latest_event"),
            F.max(delay_days).alias("max_delay_days"),
            F.count_if(delay_days > grace_days).alias("late_rows"),
        )
    )


def preview_exports(
    spark: SparkSession, data_dir: str, rows_per_file: int = 5
) -> DataFrame:
    """Return the first ``rows_per_file`` rows of each contact export."""
    contacts_df = read_input(spark, data_dir, schemas.CONTACTS).select(
        "source_file",
        "row_no",
        "id_de_contacto",
        "canal",
        "cola",
        "agente",
        "marca_de_tiempo_de_inicio",
    )
    return top_n_per_key(contacts_df, ["source_file"], ["row_no"], rows_per_file)
