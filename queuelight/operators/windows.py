"""Skew-tolerant window functions.

A plain window sorts each group in one task. :func:`with_window_measures` does that for regular groups,
but range-partitions a skewed group into blocks, evaluates the window within each block and then
combines the result with the partial aggregates of the other blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from queuelight.functions.numbers import zero_if_null
from queuelight.functions.text import as_column
from queuelight.operators.joins import join_null_safe
from queuelight.operators.skew import GROUP_ROWS_COLUMN, find_skewed_groups
from queuelight.workspace import checkpoint, stage

_BLOCK_COLUMN = "_block"
_SEQUENCE_COLUMN = "_sequence"


class Scope(Enum):
    """The window frame of a measure, relative to the current row."""

    ALL = "all"
    EARLIER = "earlier"
    LATER = "later"


@dataclass(frozen=True)
class Measure:
    """A window function and the aggregates needed to compute it block by block.

    Attributes:
        function: The window function itself.
        summary: The partial aggregate computed for each block.
        merge: The aggregate that merges the partial aggregates of the blocks in scope.
        combine: Computes the result from the block-local value and the merged aggregate.
        scope: The window frame.
        within: Additional partition columns for this measure only.
    """

    function: Column
    summary: Column
    merge: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]
    scope: Scope
    within: tuple[str, ...] = ()


def _merged_only(_own: Column, merged: Column) -> Column:
    return merged


def position(*within: str) -> Measure:
    """Return a measure for the one-based row number within the group."""
    row_number = F.row_number()
    return Measure(
        row_number,
        F.count("*"),
        F.sum,
        lambda local, offset: local + zero_if_null(offset),
        Scope.EARLIER,
        within,
    )


def count_where(condition: Column, *within: str) -> Measure:
    """Return a measure that counts the rows in the whole group that meet the condition."""
    count = F.count(F.when(condition, 1))
    return Measure(count, count, F.sum, _merged_only, Scope.ALL, within)


def total(value: Column) -> Measure:
    """Return a measure for the sum over the whole group."""
    return Measure(F.sum(value), F.sum(value), F.sum, _merged_only, Scope.ALL)


def first_non_null(value: Column) -> Measure:
    """Return a measure for the first non-null value in the whole group."""

    def first_ignore_nulls(column: Column | str) -> Column:
        return F.first(column, ignorenulls=True)

    first_in_block = F.min_by(value, F.when(value.isNotNull(), F.col(_SEQUENCE_COLUMN)))
    return Measure(
        first_ignore_nulls(value),
        first_in_block,
        first_ignore_nulls,
        _merged_only,
        Scope.ALL,
    )


def adjacent_row(scope: Scope, *columns: str) -> Measure:
    """Return a lag or lead measure: a struct of the previous or next row's columns, null at the group boundary."""
    row = F.struct(*columns)
    boundary_agg = F.max_by if scope is Scope.EARLIER else F.min_by
    return Measure(
        F.lag(row), boundary_agg(row, _SEQUENCE_COLUMN), F.last, F.coalesce, scope
    )


def least(scope: Scope, value: Column) -> Measure:
    """Return a measure for the minimum non-null value over the current row and those in scope."""
    return Measure(F.min(value), F.min(value), F.min, F.least, scope)


def running_max(scope: Scope, value: Column) -> Measure:
    """Return a measure for the maximum non-null value over the current row and those in scope."""
    return Measure(F.max(value), F.max(value), F.max, F.greatest, scope)


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` (null keys compare equal).

    ``order`` sorts ascending with nulls last and must be unique within a group. ``rows`` is read
    more than once, so expensive inputs should be staged first.
    """
    order = [as_column(column) for column in order]
    skewed_keys = find_skewed_groups(rows, keys)
    if skewed_keys is None:
        return _apply_window_measures(rows, keys, order, measures)

    skewed_keys = skewed_keys.drop(GROUP_ROWS_COLUMN)
    unskewed_df = _apply_window_measures(
        join_null_safe(rows, skewed_keys, keys, "left_anti"), keys, order, measures
    )
    sort_columns = [*keys, *(column.asc_nulls_last() for column in order)]
    blocks = stage(
        _range_partition(
            join_null_safe(rows, skewed_keys, keys, "left_semi"), sort_columns
        )
    )
    return unskewed_df.unionByName(_merge_block_measures(blocks, keys, measures))


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Sort a whole table in parallel and add consecutive row numbers starting at 1. The result stays sorted."""
    blocks = checkpoint(_range_partition(rows, order))
    # Safe to collect: one row per shuffle partition, regardless of table size.
    block_stats = sorted(
        blocks.groupBy(_BLOCK_COLUMN)
        .agg(F.min(_SEQUENCE_COLUMN), F.count("*"))
        .collect()
    )
    first_row_numbers = accumulate((size for _, _, size in block_stats), initial=1)
    offsets = {
        block: first - start
        for (block, start, _), first in zip(
            block_stats, first_row_numbers, strict=False
        )
    }
    offsets_sql = ", ".join(
        f"{offsets.get(block, 0)}L" for block in range(max(offsets, default=0) + 1)
    )
    row_number = (
        F.col(_SEQUENCE_COLUMN) + F.expr(f"array({offsets_sql})")[F.col(_BLOCK_COLUMN)]
    )
    return blocks.select(row_number.alias(name), *rows.columns)


def _range_partition(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows into sorted blocks. The boundaries are sampled, so the result must be materialised."""
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_df.withColumns(
        {
            _BLOCK_COLUMN: F.spark_partition_id(),
            _SEQUENCE_COLUMN: F.monotonically_increasing_id(),
        }
    )


def _window_spec(
    measure: Measure, keys: Sequence[str], order: Sequence[Column]
) -> WindowSpec:
    descending = measure.scope is Scope.LATER
    window = Window.partitionBy(*keys, *measure.within).orderBy(
        *(
            column.desc_nulls_first() if descending else column.asc_nulls_last()
            for column in order
        )
    )
    if measure.scope is Scope.ALL:
        return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return window


def _apply_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    measures: dict[str, Measure],
) -> DataFrame:
    rows = rows.withColumns(
        {
            name: m.function.over(_window_spec(m, keys, order))
            for name, m in measures.items()
        }
    )
    # ``row_number`` returns an int, which could overflow for a skewed group.
    int_columns = [
        name for name, dtype in rows.dtypes if name in measures and dtype == "int"
    ]
    return rows.withColumns({name: F.col(name).cast("bigint") for name in int_columns})


def _merge_block_measures(
    blocks: DataFrame, keys: Sequence[str], measures: dict[str, Measure]
) -> DataFrame:
    df = _apply_window_measures(
        blocks, [*keys, _BLOCK_COLUMN], [F.col(_SEQUENCE_COLUMN)], measures
    )
    for within in dict.fromkeys(measure.within for measure in measures.values()):
        partition_measures = {
            name: measure
            for name, measure in measures.items()
            if measure.within == within
        }
        block_keys = [*keys, *within, _BLOCK_COLUMN]
        partial_aggs = blocks.groupBy(*block_keys).agg(
            *(m.summary.alias(name) for name, m in partition_measures.items())
        )
        cross_block_aggs = F.struct(
            *(
                _aggregate_other_blocks(name, m, keys).alias(name)
                for name, m in partition_measures.items()
            )
        )
        # Stage it so that Spark has an accurate size estimate: there is only one row per block.
        merged = stage(
            partial_aggs.select(*block_keys, cross_block_aggs.alias("_merged"))
        )
        results = {
            name: m.combine(F.col(name), F.col("_merged")[name])
            for name, m in partition_measures.items()
        }
        df = join_null_safe(df, merged, block_keys).withColumns(results).drop("_merged")
    return df.drop(_BLOCK_COLUMN, _SEQUENCE_COLUMN)


def _aggregate_other_blocks(
    summary_col: str, measure: Measure, keys: Sequence[str]
) -> Column:
    window = _window_spec(measure, keys, [F.col(_BLOCK_COLUMN)])
    if measure.scope is not Scope.ALL:
        window = window.rowsBetween(Window.unboundedPreceding, -1)
    return measure.merge(summary_col).over(window)
