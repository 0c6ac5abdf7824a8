"""DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterator, Mapping
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelight.llm.arrays import SLICE_BYTES, iter_text_slices


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, repartitioning if it has fewer partitions than the default parallelism."""
    df = spark.read.parquet(table_path(data_dir, name))
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def text_digest() -> Column:
    """Return the SHA-256 digest of ``text``, treating null as an empty string."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def map_text_batches(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column,
    most_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of a text column and any extra columns.

    Each slice holds about ``most_bytes`` of text, which bounds the memory use of ``func``. Only the given
    columns are transferred from the JVM to Python.
    """

    def apply_to_slices(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        slices = iter_text_slices(texts, most_bytes)
        return pa.concat_arrays(
            [
                func(texts[rows], *(array[rows] for array in extra_arrays))
                for rows in slices
            ]
        )

    return F.arrow_udf(apply_to_slices, return_type)(
        F.col(text).cast("string") if isinstance(text, str) else text, *extra_cols
    )


def with_lookup_columns(
    df: DataFrame,
    join_keys: Mapping[str, Column],
    lookup_df: DataFrame,
    derive: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` and set the columns that ``derive`` builds from the matched struct (null if unmatched).

    ``join_keys`` maps columns of ``lookup_df`` to expressions over ``df``. They are evaluated before the join, so
    text that is only used to compute a key is not shuffled. Column names on the two sides cannot collide.
    """
    *key_names, struct_name = islice(_unused_column_names(df), len(join_keys) + 1)
    lookup_row = F.col(struct_name)
    keyed_df = df.withColumns(dict(zip(key_names, join_keys.values(), strict=True)))
    conditions = [
        lookup_row[key] == F.col(key_name)
        for key, key_name in zip(join_keys, key_names, strict=True)
    ]
    joined_df = keyed_df.join(
        lookup_df.select(F.struct("*").alias(struct_name)), conditions, "left"
    )
    return joined_df.withColumns(dict(derive(lookup_row))).drop(struct_name, *key_names)


def _unused_column_names(df: DataFrame) -> Iterator[str]:
    existing_names = {name.lower() for name in df.columns}
    return (name for n in count() if (name := "found" + "_" * n) not in existing_names)
