"""Fuzzy name matching by edit distance, using blocking keys to avoid a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The number of deletion variants grows quadratically with name length. Longer names are
# blocked on their segments instead, which are just as selective at such lengths.
_MAX_SHORT_NAME_LENGTH = 64


def fuzzy_match_names(
    query_names: DataFrame, reference_names: DataFrame, max_distance: int
) -> DataFrame:
    """Return all name pairs within ``max_distance`` edits, as ``wanted`` (query), ``known`` (reference) and ``distance``.

    Both inputs hold distinct names in a ``name`` column and should be staged. Names within the
    distance are guaranteed to share a blocking key, and only names that share one are compared.
    """
    probes = _blocking_keys(query_names, max_distance, slack=max_distance).toDF(
        "wanted", "key"
    )
    index = _blocking_keys(reference_names, max_distance, slack=0).toDF("known", "key")
    # Prevent a broadcast join: Spark's size estimate ignores that each name explodes into hundreds of keys.
    candidate_pairs = (
        probes.join(index.hint("merge"), "key").select("wanted", "known").distinct()
    )
    return candidate_pairs.withColumn(
        "distance", F.levenshtein("wanted", "known", max_distance)
    ).filter(F.col("distance") >= 0)


def _blocking_keys(names: DataFrame, max_edits: int, slack: int) -> DataFrame:
    """Generate each name's blocking keys. ``slack`` is the allowed length difference, set on the probe side only."""
    # Repartition before the explode, while the data is still small.
    names = names.repartition(
        int(names.sparkSession.conf.get("spark.sql.shuffle.partitions")), "name"
    )
    short_names = names.filter(F.length("name") <= _MAX_SHORT_NAME_LENGTH + slack)
    long_names = names.filter(F.length("name") > _MAX_SHORT_NAME_LENGTH - slack)
    return _deletion_keys(short_names, max_edits).union(
        _segment_keys(long_names, max_edits, slack)
    )


def _deletion_keys(names: DataFrame, max_deletions: int) -> DataFrame:
    """Hash each name's deletion variants.

    Names that are ``n`` edits apart become equal after deleting at most ``n`` characters from each.
    """
    variant, position = F.col("variant"), F.col("at")
    variants = names.select(
        "name", F.col("name").alias("variant"), F.lit(1).alias("start")
    )
    for _ in range(max_deletions):
        # Deleting past the end is a no-op. In a run of repeated characters, deleting the first covers the rest.
        variants = variants.withColumn(
            "at", F.explode(F.sequence("start", F.length(variant) + 1))
        )
        variants = variants.filter(
            (position == F.col("start"))
            | (
                F.substring(variant, position, 1)
                != F.substring(variant, position - 1, 1)
            )
        )
        variants = variants.select(
            "name",
            F.overlay(variant, F.lit(""), position, 1).alias("variant"),
            position.alias("start"),
        )
    return variants.select("name", F.xxhash64(variant).alias("key"))


def _segment_keys(names: DataFrame, max_edits: int, slack: int) -> DataFrame:
    """Split each name into ``max_edits + 1`` segments and hash them.

    After ``max_edits`` edits at least one segment is unchanged, shifted by at most ``max_edits`` positions.
    """
    offsets = F.sequence(F.lit(-slack), F.lit(slack))
    exploded = (
        names.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
        .withColumn("growth", F.explode(offsets))
        .withColumn("shift", F.explode(offsets))
    )
    target_length = F.length("name") + F.col("growth")
    segment_length = (target_length / (max_edits + 1)).cast("int")
    segment = F.substring(
        "name", F.col("piece") * segment_length + 1 + F.col("shift"), segment_length
    )
    return exploded.select(
        "name", F.xxhash64(target_length, "piece", segment).alias("key")
    )
