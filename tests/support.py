"""Helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from queuelight.definitions import sql_definition
from queuelight.session import side_by_side
from queuelight.sources import schemas

INPUTS = {
    value.name: value
    for value in vars(schemas).values()
    if isinstance(value, schemas.Input)
}


def get_sample_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow, so that evaluating it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_input_table(table_spec: schemas.Input, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow input table. Lineage columns default to consecutive rows of a single export file."""
    lineage = {"source_file": "export.csv", "file_date": datetime(2024, 4, 1)}
    records = [{**lineage, "row_no": n, **row} for n, row in enumerate(rows, 1)]
    assert all(
        set(record) <= {*table_spec.schema.names, *lineage, "row_no"}
        for record in records
    )
    return pa.Table.from_pylist(records, to_arrow_schema(table_spec.schema))


def exported(
    spark: SparkSession, table_spec: schemas.Input, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_input_table(table_spec, rows), table_spec.schema)


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to ``folder`` as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, table_spec in INPUTS.items():
        pq.write_table(
            make_input_table(table_spec, tables.pop(name, [])),
            folder / f"{name}.parquet",
        )
    assert not tables
    return str(folder)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, nulls first."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def corrupt_parquet_data(path: Path) -> None:
    """Corrupt a Parquet file so that reading its rows fails, preserving its footer, size and mtime."""
    original_stat = path.stat()
    content = path.read_bytes()
    footer_size = int.from_bytes(content[-8:-4], "little") + 8
    path.write_bytes(
        content[:4]
        + b"\xff" * (len(content) - footer_size - 4)
        + content[-footer_size:]
    )
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in INPUTS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, with a tolerance for floating-point summation order."""
    actual = _sort_rows(map(tuple, actual))
    expected = _sort_rows(map(tuple, expected))
    for actual_row, expected_row in zip(actual, expected, strict=False):
        diffs = [
            (n, a, b)
            for n, (a, b) in enumerate(zip(actual_row, expected_row, strict=True))
            if not _values_match(a, b)
        ]
        assert (
            not diffs
        ), f"{diffs} in {actual_row} ({len(actual)} rows, {len(expected)} expected)"
    assert len(actual) == len(expected), f"{len(actual)} rows, {len(expected)} expected"


def assert_matches_reference_sql(df: DataFrame, job_name: str, data_dir: str) -> None:
    columns, expected = run_sql(data_dir, sql_definition(job_name))
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def checks_under_way(
    request: pytest.FixtureRequest, spark: SparkSession, check: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Run ``check`` concurrently for the ``name`` of each selected test in the module, as small jobs mostly wait."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with side_by_side(spark, [partial(check, name) for name in names]) as futures:
        yield dict(zip(names, futures, strict=True))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (
                value is not None,
                f"{value + 0.0:024.6f}" if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(rows, key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right
