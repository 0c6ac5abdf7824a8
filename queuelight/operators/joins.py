"""Left joins that keep every row of the table they enrich."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelight.functions.text import as_column, is_present, tidy
from queuelight.operators.dedup import LINEAGE_COLUMNS
from queuelight.operators.skew import (
    find_skewed_groups,
    top_groups_by_weight,
    get_max_group_rows,
)
from queuelight.session import enable_skew_join_optimization
from queuelight.workspace import stage

# An output pair is cheaper than a shuffled and sorted input row, so a tile's pair limit is this multiple of its row limit.
_PAIRS_PER_ROW = 10


@dataclass(frozen=True)
class Bucketed:
    """A large table that is unique on and already partitioned by ``key``, so :func:`lookup` never shuffles it.

    The table is either stored in buckets or comes directly from the shuffle that deduplicated it.

    Adaptive query execution (AQE) splits a hot key only if both sides are shuffled. Hot keys are
    therefore detected up front, and ``hot`` holds their rows (at most 10,000).
    """

    table: DataFrame
    key: str
    hot: DataFrame | None

    @property
    def columns(self) -> list[str]:
        return self.table.columns

    @classmethod
    def serving(cls, probe_df: DataFrame, table: DataFrame, key: str) -> "Bucketed":
        """Wrap ``table``, detecting the hot values of ``key`` in ``probe_df``. Hot keys only affect performance."""
        if (
            hot_keys := find_skewed_groups(probe_df.filter(is_present(key)), [key])
        ) is None:
            return cls(table, key, None)
        hot_rows = table.join(hot_keys, key, "left_semi")
        return cls(
            table,
            key,
            stage(hot_keys.select(key).join(F.broadcast(hot_rows), key, "left")),
        )

    def added_to(
        self, rows: DataFrame, left_key: str, take: Sequence[Column | str]
    ) -> DataFrame:
        """Left-join the ``take`` columns onto ``rows``.

        Rows with a hot or missing key need no bucket lookup, so they are distributed by a hash of their lineage.
        """

        def select_key_values(
            table: DataFrame, key_alias: str, values_alias: str
        ) -> DataFrame:
            return table.filter(is_present(self.key)).select(
                F.col(self.key).alias(key_alias), F.struct(*take).alias(values_alias)
            )

        needs_bucket = is_present(left_key)
        hot_values = F.lit(None)
        joined = rows
        if self.hot is not None:
            hot_df = F.broadcast(select_key_values(self.hot, "_hot", "_served"))
            joined = joined.join(hot_df, F.col(left_key) == F.col("_hot"), "left")
            needs_bucket = needs_bucket & F.col("_hot").isNull()
            hot_values = F.col("_served")
        join_key = F.when(needs_bucket, F.col(left_key)).otherwise(
            F.xxhash64(*LINEAGE_COLUMNS).cast("string")
        )
        joined = joined.withColumns(
            {"_needs_bucket": needs_bucket, "_wanted": join_key}
        )
        # Force a sort-merge join: Spark estimates size from compressed files and would otherwise
        # send a table many times the broadcast threshold through the driver.
        lookup_df = select_key_values(self.table, "_offered", "_found").hint("merge")
        joined = joined.join(lookup_df, F.col("_wanted") == F.col("_offered"), "left")
        values = (
            F.when(F.col("_needs_bucket"), F.col("_found"))
            .otherwise(hot_values)
            .alias("_values")
        )
        return joined.select(*map(as_column, rows.columns), values).select(
            *map(as_column, rows.columns), "_values.*"
        )


def lookup(
    rows: DataFrame,
    table: DataFrame | Bucketed,
    on: Mapping[str, Column | str],
    take: Sequence[Column | str],
    tidy_keys: bool = False,
) -> DataFrame:
    """Add the ``take`` columns of each matching ``table`` row. Missing keys never match.

    ``on`` maps string columns of ``rows`` to the join keys of ``table``, which is expected to
    have few rows per key. Spark broadcasts the table only if it is small enough. Otherwise both sides
    are reshuffled, because the join key is derived, which lets AQE split a hot or missing key of
    ``rows`` across many tasks. A bucketed table is joined on its own key, without normalisation.
    """
    if isinstance(table, Bucketed):
        return table.added_to(rows, *on, take)
    enable_skew_join_optimization(rows.sparkSession)
    normalize_key = tidy if tidy_keys else as_column
    left_keys = {f"_wanted_{i}": normalize_key(name) for i, name in enumerate(on)}
    right_keys = {
        f"_offered_{i}": F.when(is_present(key), normalize_key(key))
        for i, key in enumerate(on.values())
    }
    lookup_df = table.select(
        *(key.alias(name) for name, key in right_keys.items()), *take
    )
    conditions = [
        F.col(left) == F.col(right)
        for left, right in zip(left_keys, right_keys, strict=True)
    ]
    return (
        rows.withColumns(left_keys)
        .join(lookup_df, conditions, "left")
        .drop(*left_keys, *right_keys)
    )


def join_null_safe(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the key columns of ``rows``."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_all_matches(
    rows: DataFrame, matches: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a many-to-many left join in which a single key may produce a very large number of pairs.

    A skewed key's pairs form a grid, which is split into tiles of bounded size: each side is salted along
    its own axis and replicated along the other. Both sides are read more than once, so they should be staged.
    """
    spark, keys = rows.sparkSession, list(keys)
    max_rows = get_max_group_rows(spark)
    max_pairs = _PAIRS_PER_ROW * max_rows
    left_count = F.col("_left")
    right_count = F.col("_right")
    tagged_keys = (
        rows.select(*keys, F.lit(1).alias("_side"))
        .union(matches.select(*keys, F.lit(0)))
        .dropna()
    )
    key_counts = tagged_keys.groupBy(*keys).agg(
        F.sum("_side").alias("_left"), F.sum(1 - F.col("_side")).alias("_right")
    )
    pair_count = left_count.cast("double") * right_count
    skewed_keys = top_groups_by_weight(
        key_counts.filter(
            (pair_count > max_pairs) | (F.greatest(left_count, right_count) > max_rows)
        ),
        pair_count + left_count + right_count,
    )
    if skewed_keys is None:
        return rows.join(matches, keys, "left")

    tile_width = F.least(
        F.lit(max_rows),
        max_pairs / F.least(left_count + 1, F.lit(math.isqrt(max_pairs))),
    )
    tile_height = F.least(
        F.lit(max_rows), max_pairs / F.least(right_count + 1, tile_width)
    )
    left_salts, right_salts = (
        F.greatest(F.ceil(size), F.lit(1))
        for size in (left_count / tile_height, right_count / tile_width)
    )
    grids = skewed_keys.select(
        *keys,
        left_salts.alias("_down"),
        right_salts.alias("_across"),
        (right_count > 0).alias("_has_matches"),
    )
    tile_keys = [*keys, "_down", "_across"]
    # Set the partition count explicitly: each tile's input is small, so AQE would otherwise coalesce the tiles.
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = df.join(grids, keys).withColumn(
            salt_col, F.pmod(F.xxhash64(*df.columns), salt_col)
        )
        return salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        ).repartition(num_partitions, *tile_keys)

    salted_matches = salt_and_replicate(matches, "_across", "_down").withColumnRenamed(
        "_has_matches", "_matched"
    )
    skewed_df = salt_and_replicate(rows, "_down", "_across").join(
        salted_matches, tile_keys, "left"
    )
    unskewed_df = rows.join(skewed_keys, keys, "left_anti").join(
        matches.join(skewed_keys, keys, "left_anti"), keys, "left"
    )
    # If a key has matches, drop the unmatched replicas from tiles that happen to contain none of them.
    return unskewed_df.union(
        skewed_df.filter(F.col("_matched") | ~F.col("_has_matches")).select(
            *unskewed_df.columns
        )
    )
