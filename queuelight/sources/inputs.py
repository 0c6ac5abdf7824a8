"""Read input tables using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from queuelight.sources.schemas import MEASURES, Input


class MissingColumnsError(ValueError):
    """An input table is missing one or more required columns."""


def input_path(data_dir: str, table_spec: Input) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_spec.name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_spec: Input) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory), failing fast if a required column is missing."""
    path = input_path(data_dir, table_spec)
    # Merge schemas to pick up measure columns that exist only in newer files.
    file_schema = (
        spark.read.option("mergeSchema", table_spec.holds_measures).parquet(path).schema
    )
    missing_columns = [
        name
        for name in (*table_spec.required, *table_spec.stamped)
        if name not in file_schema.names
    ]
    if missing_columns:
        raise MissingColumnsError(
            f"{path} lacks the required columns {', '.join(missing_columns)}"
        )

    schema = table_spec.schema
    if table_spec.holds_measures:
        for field in file_schema:
            if field.name == MEASURES or (
                field.name not in schema.names
                and isinstance(field.dataType, NumericType)
            ):
                schema.add(field)
    return spark.read.schema(schema).parquet(path)
