"""Row-level diffs between two versions of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelight.operators.dedup import top_n_per_key
from queuelight.operators.joins import join_null_safe


def differences(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``before`` and ``after`` row structs for each changed key, with null on the side where the row is absent.

    Both tables must have the same columns and one row per key. Keys and values are compared with null-safe equality.
    """
    old_df = before.select(F.struct(*after.columns).alias("before"))
    new_df = after.select(F.struct("*").alias("after"))
    joined_df = old_df.join(
        new_df,
        [F.col("before")[key].eqNullSafe(F.col("after")[key]) for key in keys],
        "full",
    )
    return joined_df.filter(~F.equal_null("before", "after"))


def upsert_differences(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Return the :func:`differences` that upserting ``batch`` into ``target`` would produce.

    For each key the first row in ``order`` is kept, and the batch takes precedence on ties. Batch rows that are
    superseded or identical to the existing row produce no change, so only the ``after`` rows need to be written.
    """
    matched_df = join_null_safe(
        target, batch.select(*keys).distinct(), keys, "left_semi"
    )
    combined_df = matched_df.withColumn("_is_new", F.lit(False)).unionByName(
        batch.withColumn("_is_new", F.lit(True))
    )
    return differences(
        matched_df,
        top_n_per_key(combined_df, keys, [*order, F.desc("_is_new")]).drop("_is_new"),
        keys,
    )
