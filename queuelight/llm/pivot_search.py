"""Exact top-k inner product search with a pivot-distance index (based on Jagadish et al., "iDistance", 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. Vectors with adjacent keys
form an annulus, and the triangle inequality gives a lower bound on their distance to a query. With
``q·x = (|q|² + |x|² - |q - x|²) / 2``, this gives an upper bound on every score in the annulus. A query
first searches its nearest ring to get a score threshold. It then probes only the rings whose bound meets
that threshold, scanning thin annuli within each in descending order of bound and pruning those below it.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelight.llm.vectors import (
    ROUNDING_TOLERANCE,
    Cells,
    Matches,
    Vectors,
    best_matches,
    to_matrix,
    with_row_number,
    rank_top_k,
    sample_vectors,
    prepare_vectors,
)
from queuelight.workspace import stage

_ANNULUS_ROWS = 256
_SAMPLE_ROWS_PER_PIVOT = 32
# Past this limit, rings get larger instead. This caps the size of the ring bounds table shipped with the queries.
_MAX_RINGS = 1 << 18


@dataclass(frozen=True)
class Rings:
    """Per-ring statistics: ``pivot`` index, ``inner`` and ``outer`` radius, and maximum vector norm (``longest``)."""

    pivots: np.ndarray
    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return, for each query and ring, an upper bound on the score of any vector in the ring."""
        query_norms = np.linalg.norm(queries, axis=1, keepdims=True)
        min_distances = self._gaps(self._distances(queries))
        distance_bound = (query_norms**2 + self.longest**2 - min_distances**2) / 2
        pivot_bound = (queries @ self.pivots.T)[
            :, self.pivot
        ] + query_norms * self.outer
        tolerance = (
            ROUNDING_TOLERANCE
            * (
                query_norms
                + self.longest
                + np.linalg.norm(self.pivots, axis=1)[self.pivot]
            )
            ** 2
        )
        return (
            np.minimum(
                np.minimum(distance_bound, pivot_bound), query_norms * self.longest
            )
            + tolerance
        )

    def homes(self, queries: np.ndarray) -> np.ndarray:
        """Return a query-by-ring mask that marks the closest ring around each query's nearest pivot."""
        pivot_distances = self._distances(queries)
        ring_distances = np.where(
            pivot_distances == pivot_distances.min(axis=1, keepdims=True),
            self._gaps(pivot_distances),
            np.inf,
        )
        return np.arange(len(self.pivot)) == ring_distances.argmin(axis=1)[:, None]

    def _distances(self, queries: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.linalg.norm(queries - pivot, axis=1) for pivot in self.pivots]
        )[:, self.pivot]

    def _gaps(self, pivot_distances: np.ndarray) -> np.ndarray:
        """Return the triangle-inequality lower bound on each query-to-ring distance, given query-to-pivot distances."""
        return np.maximum(
            np.maximum(pivot_distances - self.outer, self.inner - pivot_distances), 0
        )


@dataclass(frozen=True)
class PivotIndex:
    """An index of vectors sorted by (pivot, distance) key. Each cell corresponds to one of the ``rings``."""

    rings: Rings
    cells: Cells

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        ring_rows: int = 4096,
        sample_rows: int = 32_768,
        shard_rows: int | None = None,
    ) -> "PivotIndex":
        """Index all vectors returned by :func:`prepare_vectors`. The tuning parameters do not affect search results.

        Pivots are k-means centroids of at most ``sample_rows`` vectors; their number grows with the square root of the
        row count. Each pivot's vectors are partitioned by distance into rings of about ``ring_rows``, with per-ring bounds.
        """
        vectors, dimension = prepare_vectors(embeddings)
        num_vectors = vectors.count()
        num_pivots = (
            min(math.isqrt(num_vectors) // 2, sample_rows // _SAMPLE_ROWS_PER_PIVOT) + 1
        )
        sample = sample_vectors(
            vectors,
            min(2 * _SAMPLE_ROWS_PER_PIVOT * num_pivots, sample_rows),
            dimension,
        )
        pivots = _k_means(sample.matrix.astype(np.float64), num_pivots)

        keyed = vectors.withColumn("key", _pivot_key_column(pivots)).select(
            "id", "vector", "key.*"
        )
        row_bucket = F.expr(
            f"number div {max(ring_rows, num_vectors // _MAX_RINGS + 1)}"
        )
        ordered = with_row_number(keyed, "pivot", "distance").withColumn(
            "ring", F.col("pivot") + row_bucket
        )
        aggregations = (
            F.min("pivot"),
            F.min("distance"),
            F.max("distance"),
            F.max("length"),
        )
        ring_stats = (
            ordered.groupBy("ring").agg(*aggregations).toArrow().sort_by("ring")
        )
        ring_ids, *columns = (
            column.to_numpy() if num_vectors else np.zeros(1, int)
            for column in ring_stats.columns
        )
        ring_to_cell = pa.table(
            {"ring": ring_ids, "cell": np.arange(len(ring_ids), dtype=np.int32)}
        )
        with_cells = ordered.join(
            F.broadcast(embeddings.sparkSession.createDataFrame(ring_to_cell)), "ring"
        )
        cells = Cells.store(
            with_cells.select("number", "id", "vector", "cell"),
            len(ring_ids),
            dimension,
            shard_rows,
        )
        return cls(Rings(pivots, *columns), cells)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` ids by inner product for each query kept by :func:`prepare_vectors`, excluding its own id.

        The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. For integer vectors, the
        score is an exact integer and 64-bit overflow raises an error. Ties go to the smaller id. If there are fewer
        than ``k`` candidates, all are returned.
        """
        rings = self.rings

        def make_ring_search(
            cell: int, ring_vectors: Vectors
        ) -> Callable[[Vectors], Matches]:
            return _make_annulus_search(
                rings.pivots[rings.pivot[cell]], ring_vectors, k
            )

        def select_candidate_rings(batch: Vectors) -> np.ndarray:
            return ~rings.homes(batch.matrix) & (
                rings.bounds(batch.matrix) >= batch.floors[:, None]
            )

        query_vectors, _ = prepare_vectors(queries, rings.pivots.shape[1])
        first_pass_queries = query_vectors.withColumn("floor", F.lit(-np.inf))
        initial_matches = self.cells.search(
            first_pass_queries,
            lambda batch: rings.homes(batch.matrix),
            make_ring_search,
            k,
        )
        initial_matches = stage(rank_top_k(initial_matches, k))
        thresholds = initial_matches.filter(F.col("rank") == k).select(
            F.col("query_id").alias("id"), "score"
        )
        second_pass_queries = query_vectors.join(thresholds, "id", "left").withColumn(
            "floor", F.coalesce("score", F.lit(-np.inf))
        )
        return rank_top_k(
            self.cells.search(
                second_pass_queries, select_candidate_rings, make_ring_search, k
            ).unionByName(initial_matches.drop("rank")),
            k,
        )


def _make_annulus_search(
    pivot: np.ndarray, ring_vectors: Vectors, k: int
) -> Callable[[Vectors], Matches]:
    distances = np.linalg.norm(ring_vectors.matrix - pivot, axis=1)
    order = np.argsort(distances, kind="stable")
    ring_vectors, distances = ring_vectors[order], distances[order]
    starts = np.arange(0, len(order), _ANNULUS_ROWS)
    outer_radii = np.maximum.reduceat(distances, starts)
    max_norms = np.maximum.reduceat(np.linalg.norm(ring_vectors.matrix, axis=1), starts)
    annuli = Rings(
        pivot[None],
        np.zeros(len(starts), int),
        distances[starts],
        outer_radii,
        max_norms,
    )

    def search(queries: Vectors) -> Matches:
        bounds = annuli.bounds(queries.matrix)
        queries = Vectors(queries.ids, queries.matrix, queries.floors.copy())
        top_k = best_matches(queries, ring_vectors[:0], k)
        for annulus in np.argsort(-bounds.mean(axis=0)):
            active_rows = np.flatnonzero(bounds[:, annulus] >= queries.floors)
            if len(active_rows):
                matches = best_matches(
                    queries[active_rows],
                    ring_vectors[starts[annulus] : starts[annulus] + _ANNULUS_ROWS],
                    k,
                )
                top_k = Matches.united(
                    [
                        top_k,
                        Matches(active_rows[matches.rows], matches.ids, matches.scores),
                    ]
                ).best(k)
                match_counts = np.bincount(top_k.rows, minlength=len(queries.ids))
                is_full = match_counts == k
                queries.floors[is_full] = np.maximum(
                    queries.floors[is_full],
                    top_k.scores[np.cumsum(match_counts)[is_full] - 1],
                )
        return top_k

    return search


def _pivot_key_column(pivots: np.ndarray) -> Column:
    def compute_key(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors).astype(np.float64)
        nearest = _nearest_pivot(pivots, matrix)
        fields = [
            nearest,
            np.linalg.norm(matrix - pivots[nearest], axis=1),
            np.linalg.norm(matrix, axis=1),
        ]
        return pa.StructArray.from_arrays(fields, ["pivot", "distance", "length"])

    return F.arrow_udf(
        compute_key, "struct<pivot: bigint, distance: double, length: double>"
    )("vector")


def _nearest_pivot(pivots: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    blocks = np.split(matrix, range(2048, len(matrix), 2048))
    return np.concatenate(
        [
            ((pivots**2).sum(axis=1) - 2 * block @ pivots.T).argmin(axis=1)
            for block in blocks
        ]
    )


def _k_means(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = (
        sample[:num_clusters].copy() if len(sample) else np.zeros((1, sample.shape[1]))
    )
    for _ in range(10):
        assignments = _nearest_pivot(centroids, sample)
        for cluster in np.unique(assignments):
            centroids[cluster] = sample[assignments == cluster].mean(axis=0)
    return centroids
