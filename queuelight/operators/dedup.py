"""Deduplication of rows from overlapping exports.

The loader adds lineage columns to each row: its source file, when that file was saved and the row's
position in it. Which duplicate is kept depends only on lineage, never on storage order or partitioning.
Null keys are grouped like any other value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelight.functions.text import as_column
from queuelight.workspace import stage

LINEAGE_COLUMNS = ("source_file", "file_date", "row_no")
SOURCE_ORDER = ("file_date", "source_file", "row_no")


def newest_first() -> list[Column]:
    return [F.desc(name) for name in SOURCE_ORDER]


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    n: int = 1,
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order.

    Spark applies the window group limit in each input partition before the shuffle, so even a heavily
    skewed key shuffles only ``n`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") <= n)
        .drop("_place")
    )


def keep_first(rows: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Return the earliest exported row for each key."""
    return top_n_per_key(rows, keys, SOURCE_ORDER)


def keep_latest(rows: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Return the latest exported row for each key."""
    return top_n_per_key(rows, keys, newest_first())


def deduplicate(rows: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in ``row_no``, keeping the lowest ``row_no``."""
    group_columns = [name for name in rows.columns if name != "row_no"]
    return rows.groupBy(*group_columns).agg(F.min("row_no").alias("row_no"))


def deduplicate_wide(rows: DataFrame) -> DataFrame:
    """Like :func:`deduplicate`, but for wide tables: only rows that share a hash are compared in full.

    The duplicate hashes are staged, so Spark can use their actual size to decide whether to broadcast them and
    avoid shuffling the other rows. ``rows`` is read more than once, so stage expensive inputs first.
    """
    hashed_df = rows.withColumn(
        "_hash", row_hash([name for name in rows.columns if name != "row_no"])
    )
    duplicate_hashes = stage(
        hashed_df.groupBy("_hash").count().filter(F.col("count") > 1).select("_hash")
    )
    unique_df, candidates_df = (
        hashed_df.join(duplicate_hashes, "_hash", how).drop("_hash")
        for how in ("left_anti", "left_semi")
    )
    return stage(deduplicate(candidates_df)).unionByName(unique_df)


def deduplicate_by_digest(rows: DataFrame) -> DataFrame:
    """Like :func:`deduplicate`, but keyed on a SHA-256 row digest, so unused columns are pruned before the shuffle."""
    digest = row_digest([name for name in rows.columns if name != "row_no"])
    return top_n_per_key(
        rows.withColumn("_digest", digest), ["_digest"], ["row_no"]
    ).drop("_digest")


def row_digest(columns: Sequence[str]) -> Column:
    """Return the SHA-256 digest of each row's values in the given columns."""
    return F.unhex(
        F.sha2(
            F.to_json(
                F.struct(*columns), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
            ),
            256,
        )
    )


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of each row's values in the given columns."""
    values = [as_column(name) for name in columns]
    # xxhash64 skips nulls, so without the null flags (x, null) and (null, x) would collide.
    return F.xxhash64(*values, *(value.isNull() for value in values))
