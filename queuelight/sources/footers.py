"""Compute row counts and latest dates from Parquet footer statistics, without scanning rows.

Spark supports aggregate pushdown only in its V2 Parquet source, which the other jobs do not use, so these
reads use a separate session. Aggregates that cannot be pushed down fall back to a column scan.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from queuelight.functions.text import as_column

_PUSHDOWN_CONFIG = {
    "spark.sql.sources.useV1SourceList": "csv",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def create_pushdown_session(spark: SparkSession) -> SparkSession:
    """Create a new session with the configuration of ``spark`` and Parquet aggregate pushdown enabled."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | _PUSHDOWN_CONFIG
    ).items() - session.conf.getAll.items():
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    return session


def with_statistics_columns(df: DataFrame) -> DataFrame:
    """Add a non-null copy of each date column, because an all-null row group has no max statistic in the footer."""
    date_columns = [name for name, dtype in df.dtypes if dtype == "date"]
    return df.withColumns(
        {
            _statistics_column_name(name): F.coalesce(
                as_column(name), F.expr("DATE '0001-01-01'")
            )
            for name in date_columns
        }
    )


def statistics_schema(schema: StructType) -> StructType:
    """Return ``schema`` extended with the columns added by :func:`with_statistics_columns`."""
    statistics_fields = [
        StructField(_statistics_column_name(field.name), DateType())
        for field in schema
        if field.dataType == DateType()
    ]
    return StructType([*schema, *statistics_fields])


def latest(column: str | None) -> Column:
    """Return the max date in ``column``, or null if it has no dates or is None. Requires :func:`with_statistics_columns`."""
    return (
        F.when(F.count(column) > 0, F.max(_statistics_column_name(column)))
        if column
        else F.lit(None).cast("date")
    )


def _statistics_column_name(column: str) -> str:
    return f"_{column}_or_earliest"
