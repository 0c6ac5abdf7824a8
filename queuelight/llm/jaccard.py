"""An exact similarity self-join on the Jaccard distance of word shingles, implemented as a metric-space join.

The initial regions are the candidate components from :mod:`queuelight.llm.islands`. Pivots partition a region
into Voronoi cells. By the triangle inequality, a matching pair can span two cells only within a window
along their boundary, so the texts in that window are replicated and each cell becomes an independent
region (Jacox and Samet, "Metric Space Similarity Joins", 2008). Large regions are split level by
level across many tasks, and small ones recursively within a single task.

Only enough edges to span each cluster are kept. Texts already known to be connected are not compared,
which avoids an all-pairs comparison within a large cluster of near-duplicates.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from queuelight.llm.arrays import (
    counts_to_offsets,
    expand_runs,
    mix64,
    iter_text_batches,
)
from queuelight.llm.frames import text_digest, with_lookup_columns
from queuelight.llm.islands import (
    find_candidate_components,
    select_rarest_shingles,
    compute_shingle_sets,
)
from queuelight.operators.graphs import connected_components
from queuelight.session import enable_skew_join_optimization
from queuelight.workspace import create_empty_df, stage, run_staged

TASK_SHINGLES = 1_000_000

_NUM_PIVOTS = 16
# A shard with fewer texts than this has too few pairs to justify a separate task.
_SHARD_TEXTS = 128
# Stop splitting a cell if it retains more than this fraction of its region, or if the windows
# are so wide that the cells together contain more pairs than the region did.
_MIN_PROGRESS = 0.95
_EPSILON = 1e-9
_TASK_KEYS = ("region", "shard", "other_shard")
# A task emits edges from ``node`` to ``partner``, with ``whole`` set if it processed their entire candidate component.
# It also emits the members of the next level's regions.
_TASK_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(
        ("node", "partner", "region", "size", "parent", "parent_weight"), pa.int64()
    )
    | dict.fromkeys(("linked", "whole"), pa.bool_())
)


def cluster_similar_documents(
    docs_df: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    task_shingles: int = TASK_SHINGLES,
) -> DataFrame:
    """Cluster documents connected, directly or transitively, by a Jaccard similarity of at least ``similarity``.

    Returns every row with ``n_shingles``, the size of its shingle set, and ``component_id``, the smallest
    ``doc_id`` in its cluster; existing columns with these names are replaced. Each task processes about
    ``task_shingles`` shingles of a region, which does not affect the result. Shingles are compared by 64-bit hash.

    A text shorter than a shingle is one shingle. A null or blank text has an empty set, matches nothing
    and keeps its own ``doc_id``. Clustering uses only the text, so duplicate rows share a cluster, and
    null ids are ignored when choosing the smallest ``doc_id``. Empty input gives empty output.
    """
    clusters_df = _cluster_texts(docs_df, shingle_words, similarity, task_shingles)

    def derive_cluster_columns(cluster: Column) -> dict[str, Column]:
        return {
            "n_shingles": F.coalesce(cluster["size"], F.lit(0)),
            "component_id": F.coalesce(cluster["component_id"], F.col("doc_id")),
        }

    return with_lookup_columns(
        docs_df, {"digest": text_digest()}, clusters_df, derive_cluster_columns
    )


def deduplicate_by_jaccard(
    docs_df: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep exactly one row per :func:`cluster_similar_documents` cluster: the one with the smallest ``doc_id``.

    Null ids sort last, and ties are broken by the text digest and then the other columns. Rows without words
    belong to no cluster and are all kept. The output has the same columns as ``docs_df``.
    """
    clusters_df = _cluster_texts(docs_df, shingle_words, similarity, TASK_SHINGLES)
    joined_df = docs_df.select(
        F.struct("*").alias("row"), text_digest().alias("digest")
    ).join(clusters_df, "digest", "left")
    is_blank = F.col("size").isNull()
    candidates_df = joined_df.where(
        is_blank
        | (F.col("leads") & F.col("row.doc_id").eqNullSafe(F.col("component_id")))
    )
    # Any remaining ties are between rows with the same id and the same text.
    deduped_df = candidates_df.groupBy("digest", "row.doc_id", "size").agg(
        F.min_by("row", F.to_json(F.col("row").dropFields("text"))).alias("row"),
        F.count("*").alias("repeats"),
    )
    num_copies = F.when(is_blank, F.col("repeats")).otherwise(1)
    return deduped_df.select("row", F.explode(F.sequence(F.lit(1), num_copies))).select(
        "row.*"
    )


def _cluster_texts(
    docs_df: DataFrame, shingle_words: int, similarity: float, task_shingles: int
) -> DataFrame:
    """Return the ``digest``, ``size`` and ``component_id`` of each distinct text that has words.

    ``leads`` is true for the representative text of each cluster.
    """
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "a shingle needs a word, and the similarity must be above 0 and at most 1"
        )
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    enable_skew_join_optimization(docs_df.sparkSession)

    def compute_clusters() -> DataFrame:
        by_digest = docs_df.select(
            text_digest().alias("digest"), "doc_id", F.col("text").cast("string")
        ).groupBy("digest")
        distinct_df = by_digest.agg(
            F.min("doc_id").alias("first_id"), F.first("text").alias("text")
        )
        texts_df = stage(
            distinct_df.withColumn("node", F.monotonically_increasing_id())
        )
        prefixes_df = stage(select_rarest_shingles(texts_df, shingle_words, threshold))
        sizes_df = prefixes_df.select("node", "size")
        candidates_df = stage(
            find_candidate_components(prefixes_df)
            .join(sizes_df, "node")
            .join(texts_df.select("node", "text"), "node")
        )
        components_df = _cluster_large_regions(
            candidates_df, shingle_words, threshold, task_shingles
        )

        nodes_df = texts_df.drop("text").join(sizes_df, "node")
        clustered_df = stage(
            nodes_df.join(components_df, "node", "left").withColumn(
                "least", F.coalesce("least", "node")
            )
        )
        representative = F.min(
            F.struct(F.col("first_id").isNull(), "first_id", "digest")
        ).alias("leader")
        # The rebalance adds a shuffle so that AQE can split the skewed partition of a very large cluster.
        return clustered_df.join(
            clustered_df.groupBy("least").agg(representative).hint("rebalance"), "least"
        ).select(
            "digest",
            "size",
            F.col("leader.first_id").alias("component_id"),
            (F.col("leader.digest") == F.col("digest")).alias("leads"),
        )

    return run_staged(docs_df.sparkSession, compute_clusters)


def _cluster_large_regions(
    candidates_df: DataFrame,
    shingle_words: int,
    similarity: Fraction,
    task_shingles: int,
) -> DataFrame:
    """Map each non-root ``node`` of a cluster to the cluster's root node, ``least``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = []
        for _, rows in groupby(
            _with_shingle_sets(batches, shingle_words), itemgetter(*_TASK_KEYS)
        ):
            results += _run_task(list(rows), similarity)
            if len(results) >= 10_000:
                yield pa.RecordBatch.from_pylist(results, _TASK_RESULT_SCHEMA)
                results = []
        yield pa.RecordBatch.from_pylist(results, _TASK_RESULT_SCHEMA)

    members_df = candidates_df.selectExpr(
        "node",
        "island AS region",
        "size",
        "island AS parent",
        "bigint(NULL) AS parent_weight",
        "false AS linked",
    )
    num_partitions = int(
        candidates_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Assign a region's shard pairs to consecutive partitions; hashing would occasionally put several in the same one.
    partition_id = F.expr(
        f"int(pmod(bigint(hash(region)) + other_shard * (other_shard + 1) div 2 + shard, {num_partitions}))"
    )
    edge_dfs = [
        create_empty_df(
            candidates_df.sparkSession, "node bigint, partner bigint, whole boolean"
        )
    ]
    while num_texts := members_df.count():
        tasks_df = _assign_tasks(
            members_df,
            task_shingles,
            max(num_texts // num_partitions, _SHARD_TEXTS),
            math.isqrt(2 * num_partitions),
        )
        tasks_df = tasks_df.join(
            candidates_df.select("node", "text"), "node"
        ).repartitionById(num_partitions, partition_id)
        sorted_df = tasks_df.sortWithinPartitions(
            *_TASK_KEYS, F.desc("pivot"), F.xxhash64("node")
        )
        results_df = stage(
            sorted_df.mapInArrow(
                process_partition, from_arrow_schema(_TASK_RESULT_SCHEMA)
            )
        )
        edge_dfs.append(
            results_df.where("partner IS NOT NULL").select("node", "partner", "whole")
        )
        members_df = results_df.where("partner IS NULL").drop("partner", "whole")

    # A task that processed an entire candidate component has already linked each text directly to its cluster's root.
    edges_df = reduce(DataFrame.union, edge_dfs)
    resolved_df = edges_df.where("whole").selectExpr("node", "partner AS least")
    unresolved_df = edges_df.where("NOT whole").selectExpr("node AS a", "partner AS b")
    return (
        resolved_df
        if unresolved_df.isEmpty()
        else resolved_df.union(connected_components(unresolved_df))
    )


def _assign_tasks(
    members_df: DataFrame, task_shingles: int, shard_texts: int, enough_shards: int
) -> DataFrame:
    """Assign the members of all regions to tasks of bounded size.

    A small region is a single task. A region with more than ``task_shingles`` shingles is sharded, and its pivots
    are replicated so that all shards split it the same way. If splitting no longer shrinks a region, its shards are
    joined pairwise instead. Its ``linked`` members are already connected, so they go into separate shards that
    are not joined with each other.

    A region that fits in one task may still need an all-pairs comparison. If it has several times ``shard_texts``
    texts (the target per task), its shards are also joined pairwise; ``enough_shards`` shards saturate all tasks.
    """
    weight, unlinked_weight, n_texts, n_unlinked, linked = map(
        F.col, ("weight", "loose", "texts", "loose_texts", "linked")
    )

    def count_shards(shingle_count: Column, text_count: Column) -> Column:
        return F.greatest(
            F.ceil(shingle_count / task_shingles),
            F.least(F.ceil(text_count / shard_texts), F.lit(enough_shards)),
        )

    regions_df = members_df.groupBy("region", "parent", "parent_weight").agg(
        F.sum("size").alias("weight"),
        F.sum(F.when(~linked, F.col("size"))).alias("loose"),
        F.count("*").alias("texts"),
        F.count_if(~linked).alias("loose_texts"),
    )
    fraction = weight / F.col("parent_weight")
    made_progress = (fraction <= _MIN_PROGRESS) & (
        F.sum(fraction * fraction).over(Window.partitionBy("parent")) <= 1
    )
    regions_df = regions_df.withColumn(
        "cut", (weight > task_shingles) & F.coalesce(made_progress, F.lit(True))
    )
    regions_df = stage(
        regions_df.where("loose > 0 AND texts > 1").drop("parent", "parent_weight")
    )

    should_split = F.col("cut")
    n_shards = count_shards(weight, n_texts)
    is_pairwise = ~should_split & ((weight > task_shingles) | (n_shards > 2))
    unlinked_shards = count_shards(unlinked_weight, n_unlinked)
    linked_shards = count_shards(weight - unlinked_weight, n_texts - n_unlinked)
    joined_df = members_df.join(regions_df, "region").withColumn(
        "whole", ~should_split & ~is_pairwise & F.col("parent_weight").isNull()
    )
    member_hash = F.xxhash64("region", "node")
    home_shard = (
        F.when(should_split, F.pmod(member_hash, n_shards))
        .when(~is_pairwise, 0)
        .when(
            linked,
            unlinked_shards + F.pmod(member_hash, F.greatest(linked_shards, F.lit(1))),
        )
        .otherwise(F.pmod(member_hash, unlinked_shards))
    )
    peer_shards = F.when(
        is_pairwise,
        F.sequence(
            F.lit(0), unlinked_shards + F.when(linked, 0).otherwise(linked_shards) - 1
        ),
    )
    base_cols = ("region", "node", "weight", "linked", "cut", "whole", "pivot")
    tasks_df = joined_df.withColumns({"pivot": F.lit(False), "own": home_shard})
    tasks_df = tasks_df.select(
        *base_cols,
        "own",
        F.explode(F.coalesce(peer_shards, F.array("own"))).alias("met"),
    )

    if not regions_df.where(should_split).isEmpty():
        buckets = joined_df.where(should_split).groupBy(
            "region",
            "weight",
            "texts",
            "cut",
            "whole",
            F.pmod(F.hash("node"), _NUM_PIVOTS),
        )
        pivots_df = buckets.agg(F.min_by("node", member_hash).alias("node")).selectExpr(
            "*", "false AS linked", "true AS pivot"
        )
        pivots_df = pivots_df.withColumn(
            "own", F.explode(F.sequence(F.lit(0), n_shards - 1))
        )
        tasks_df = tasks_df.union(pivots_df.select(*base_cols, "own", "own"))
    return tasks_df.select(
        *base_cols,
        F.least("own", "met").alias("shard"),
        F.greatest("own", "met").alias("other_shard"),
    )


def _with_shingle_sets(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[dict]:
    for batch in iter_text_batches(batches):
        hashes, sizes = compute_shingle_sets(batch["text"], shingle_words)
        shingle_sets = np.split(hashes, counts_to_offsets(sizes)[1:-1])
        for row, shingles in zip(
            batch.drop_columns("text").to_pylist(), shingle_sets, strict=True
        ):
            yield row | {"shingles": shingles}


def _run_task(rows: list[dict], similarity: Fraction) -> Iterator[dict]:
    space = ShingleSpace([row["shingles"] for row in rows], similarity)
    is_linked, is_pivot = (
        np.array([row[name] for row in rows]) for name in ("linked", "pivot")
    )
    space.connect(np.flatnonzero(is_linked))
    if rows[0]["cut"]:
        pivots = np.flatnonzero(is_pivot)
        members = np.flatnonzero(~is_pivot)
        region_ids = mix64(
            mix64(np.array([rows[0]["region"]]))
            + np.arange(1, _NUM_PIVOTS + 2, dtype=np.uint64)
        ).view(np.int64)
        for region_id, (centre, cell) in zip(
            region_ids.tolist(), space.cells(pivots, members), strict=False
        ):
            for member in cell:
                yield {
                    "node": rows[member]["node"],
                    "region": region_id,
                    "size": int(space.sizes[member]),
                    "parent": rows[0]["region"],
                    "parent_weight": rows[0]["weight"],
                    "linked": centre is not None
                    and bool(space.group[member] == space.group[centre]),
                }
    else:
        space.join()
    for member, root in enumerate(space.group):
        if member != root and not (is_linked[member] and is_linked[root]):
            yield {
                "node": rows[member]["node"],
                "partner": rows[root]["node"],
                "whole": rows[0]["whole"],
            }


class ShingleSpace:
    """A metric space of non-empty sets under the Jaccard distance. ``group`` holds the lowest index in each set's cluster."""

    def __init__(self, sets: list[np.ndarray], similarity: Fraction):
        self.similarity = similarity
        self.reach = float(1 - similarity) + _EPSILON
        self.sizes = np.array([len(shingles) for shingles in sets])
        codes, unique_shingles = pd.factorize(np.concatenate(sets))
        self.sets = np.split(codes, counts_to_offsets(self.sizes)[1:-1])
        self.group = np.arange(len(sets))
        self._marked = np.zeros(len(unique_shingles), np.int32)

    def connect(self, members: np.ndarray) -> None:
        groups = self.group[members]
        if len(groups) and groups.min() < groups.max():
            is_merged = np.zeros(len(self.group), bool)
            is_merged[groups] = True
            self.group[is_merged[self.group]] = groups.min()

    def compare(self, pivots: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Return the distance matrix of members (rows) by pivots (columns), and connect any matching pairs."""
        shingles = np.concatenate([self.sets[member] for member in members])
        offsets = counts_to_offsets(self.sizes[members])[:-1]
        distances = np.empty((len(members), len(pivots)))
        for column, pivot in enumerate(pivots):
            self._marked[self.sets[pivot]] = 1
            intersection_sizes = np.add.reduceat(
                self._marked.take(shingles), offsets, dtype=np.int32
            ).astype(np.int64)
            self._marked[self.sets[pivot]] = 0
            distances[:, column] = self._link(pivot, members, intersection_sizes)
        return distances

    def cells(
        self, pivots: np.ndarray, members: np.ndarray
    ) -> list[tuple[int | None, np.ndarray]]:
        """Return each Voronoi cell's pivot and members, including windows, so that every matching pair shares a cell.

        The first cell has no pivot and takes the outliers far from every pivot, as if it had a virtual pivot
        equidistant from all members. A pivot close to an earlier one gets no cell, since its window would
        contain the earlier pivot's whole cell. Members are replicated only into cells after their own.
        """
        outlier_distance = 0.6 * float(self.similarity)
        distances = self.compare(pivots, np.concatenate([pivots, members]))
        centres: list[int] = []
        for pivot in range(len(pivots)):
            if (distances[pivot, centres] > outlier_distance).all():
                centres.append(pivot)
        distances = np.column_stack(
            [np.full(len(members), outlier_distance), distances[len(pivots) :, centres]]
        )
        nearest_cell = distances.argmin(axis=1)
        window = np.minimum(
            distances.min(axis=1) + 2 * self.reach, outlier_distance + self.reach
        )
        return [
            (centre, members[(nearest_cell <= cell) & (distances[:, cell] <= window)])
            for cell, centre in enumerate([None, *pivots[centres]])
        ]

    def join(self) -> None:
        """Connect all matching sets. Even small regions are split, using sqrt(size) pivots up to ``_NUM_PIVOTS``."""
        regions = [np.arange(len(self.sets))]
        while regions:
            members = regions.pop()
            if len(members) > 1 and self._divided(members):
                pivots, rest = np.split(
                    members, [min(math.isqrt(len(members)), _NUM_PIVOTS)]
                )
                cells = [cell for _, cell in self.cells(pivots, rest)]
                for cell in (
                    cells
                    if sum(len(cell) ** 2 for cell in cells) <= len(rest) ** 2
                    else [rest]
                ):
                    if len(cell) <= max(_MIN_PROGRESS * len(rest), _NUM_PIVOTS):
                        regions.append(cell)
                    elif self._divided(cell):
                        self._join_dense(cell)

    def _divided(self, members: np.ndarray) -> bool:
        return bool((self.group[members] != self.group[members[0]]).any())

    def _link(
        self, query: int, members: np.ndarray, intersection_sizes: np.ndarray
    ) -> np.ndarray:
        """Connect set ``query`` to the members that meet the similarity threshold, and return its distance to each member."""
        union_sizes = self.sizes[members] + self.sizes[query] - intersection_sizes
        is_match = (
            intersection_sizes * self.similarity.denominator
            >= union_sizes * self.similarity.numerator
        )
        self.connect(np.append(members[is_match], query))
        return 1 - intersection_sizes / union_sizes

    def _join_dense(self, members: np.ndarray) -> None:
        """Join a cell that pivots cannot split. Only members outside its largest cluster need to be compared.

        Each member is encoded as a diff against the set of shingles that most members contain. Two members differ
        exactly where only one of them differs from that majority set, and the short diffs are cheap to compare.
        """
        codes, _ = pd.factorize(
            np.concatenate([self.sets[member] for member in members])
        )
        rows = np.repeat(np.arange(len(members)), self.sizes[members])
        is_majority = 2 * np.bincount(codes) > len(members)
        is_missing = np.ones((len(members), is_majority.sum()), bool)
        is_missing[
            rows[is_majority[codes]],
            (np.cumsum(is_majority) - 1)[codes[is_majority[codes]]],
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        rows = np.append(rows[~is_majority[codes]], missing_rows)
        diff_codes = np.append(
            codes[~is_majority[codes]], np.flatnonzero(is_majority)[missing_cols]
        )

        diff_sizes = np.bincount(rows, minlength=len(members))
        frequencies = np.bincount(diff_codes)
        postings = rows[np.argsort(diff_codes)]
        offsets = counts_to_offsets(frequencies)
        largest_group = np.bincount(self.group[members]).argmax()
        for member, diff in zip(
            members,
            np.split(diff_codes[np.argsort(rows)], counts_to_offsets(diff_sizes)[1:-1]),
            strict=True,
        ):
            if self.group[member] != self.group[largest_group]:
                run, position = expand_runs(frequencies[diff])
                hamming = (
                    diff_sizes
                    + len(diff)
                    - 2
                    * np.bincount(
                        postings[offsets[diff][run] + position], minlength=len(members)
                    )
                )
                self._link(
                    member,
                    members,
                    (self.sizes[members] + self.sizes[member] - hamming) // 2,
                )
