"""Detect skewed groups that are too large for a single task.

Placeholder customers, switchboard numbers and null ids can each account for a large share of a table.
Adaptive query execution splits such a key only on the preserved side of a join, so windows and the
other side of an outer join use this module to find the groups they must split themselves.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_GROUP_ROWS_KEY = "spark.queuelight.maxGroupRows"
GROUP_ROWS_COLUMN = "_group_rows"

_DEFAULT_MAX_GROUP_ROWS = 50_000
_MAX_SKEWED_GROUPS = 10_000
_SAMPLED_ROWS_AT_LIMIT = 100


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across several tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(_DEFAULT_MAX_GROUP_ROWS)))


def find_skewed_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys and row counts of skewed groups with a broadcast hint, or None if there are none.

    Candidates come from a small sample and only those are counted exactly, which avoids a full shuffle.
    A group that the sample misses still gets the same result from the regular plan.
    """
    max_rows = get_max_group_rows(df.sparkSession)
    fraction = min(_SAMPLED_ROWS_AT_LIMIT / max_rows, 1.0)
    row_count = F.count("*").alias(GROUP_ROWS_COLUMN)
    sample_counts = (
        df.select(*keys).sample(fraction, seed=0).groupBy(*keys).agg(row_count)
    )
    candidates = top_groups_by_weight(
        sample_counts.filter(F.col(GROUP_ROWS_COLUMN) > fraction * max_rows / 2),
        F.col(GROUP_ROWS_COLUMN),
    )
    if candidates is None:
        return None
    candidate_rows = df.join(
        candidates, [df[key].eqNullSafe(candidates[key]) for key in keys], "left_semi"
    )
    return top_groups_by_weight(
        candidate_rows.groupBy(*keys)
        .agg(row_count)
        .filter(F.col(GROUP_ROWS_COLUMN) > max_rows),
        F.col(GROUP_ROWS_COLUMN),
    )


def top_groups_by_weight(groups: DataFrame, weight: Column) -> DataFrame | None:
    """Return the top 10,000 groups by weight with a broadcast hint, or None if there are none.

    Any omitted group has less than 1/10,000 of the total weight.
    """
    top_groups = groups.orderBy(weight.desc()).limit(_MAX_SKEWED_GROUPS).toArrow()
    return (
        F.broadcast(groups.sparkSession.createDataFrame(top_groups, groups.schema))
        if top_groups.num_rows
        else None
    )
