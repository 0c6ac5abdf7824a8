"""Approximate nearest neighbour search with learned partitions (based on Dong et al., "Neural LSH", 2020).

The k-NN graph of a sample is split into balanced partitions with a small edge cut, and a small neural
network is trained to predict which partitions contain a vector's neighbours. Each vector is assigned to its
most probable partition, and large partitions are split again in the same way, so the number of cells grows
with the table. A query probes its most probable cells, whose vectors are reranked by exact score. The number
of probes needed depends on the data, so it is calibrated against a brute-force search over all vectors.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelight.llm.arrays import counts_to_offsets, expand_runs
from queuelight.llm.vectors import (
    Cells,
    Vectors,
    best_matches,
    to_matrix,
    with_row_number,
    rank_top_k,
    sample_vectors,
    prepare_vectors,
)
from queuelight.workspace import stage

_NUM_NEIGHBOURS = 10
_SAMPLE_ROWS_PER_PART = 64
_MAX_IMBALANCE = 1.1
_HIDDEN, _STEPS, _BATCH = 128, 500, 256


@dataclass(frozen=True)
class Router:
    """A classifier with one hidden layer that maps L2-normalised vectors to partitions."""

    layers: list[np.ndarray]

    @classmethod
    def dividing(cls, sample: np.ndarray, parts: int) -> "Router":
        """Partition the sample's k-NN graph and train a router on the result. Small samples get fewer ``parts``."""
        unit_vectors = _l2_normalise(sample)
        parts = max(min(parts, len(unit_vectors) // _SAMPLE_ROWS_PER_PART), 1)
        targets = np.ones((len(unit_vectors), 1), np.float32)
        if parts > 1:
            neighbours = build_knn_graph(unit_vectors, _NUM_NEIGHBOURS)
            labels = partition_graph(unit_vectors, neighbours, parts)
            targets = np.eye(parts, dtype=np.float32)[
                np.column_stack([labels, labels[neighbours]])
            ].mean(axis=1)
        return cls.train(unit_vectors, targets)

    @classmethod
    def train(
        cls, unit_vectors: np.ndarray, targets: np.ndarray, seed: int = 0
    ) -> "Router":
        """Train the softmax classifier with Adam. Each row of ``targets`` is a distribution over the partitions."""
        rng = np.random.default_rng(seed)
        input_dim = unit_vectors.shape[1]
        parts = targets.shape[1]
        layers = [
            rng.normal(0, 1, (input_dim, _HIDDEN)),
            *map(np.zeros, (_HIDDEN, (_HIDDEN, parts), parts)),
        ]
        router = cls([layer.astype(np.float32) for layer in layers])
        first_moments, second_moments = (
            [np.zeros_like(layer) for layer in router.layers] for _ in range(2)
        )
        for step in range(1, _STEPS + 1 if parts > 1 else 0):
            batch = rng.integers(len(unit_vectors), size=_BATCH)
            hidden, logits = router._forward(unit_vectors[batch])
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            d_logits = (
                exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets[batch]
            ) / _BATCH
            d_hidden = d_logits @ router.layers[2].T * (hidden > 0)
            gradients = [
                unit_vectors[batch].T @ d_hidden,
                d_hidden.sum(0),
                hidden.T @ d_logits,
                d_logits.sum(0),
            ]
            learning_rate = (
                0.01
                * (1 - step / (_STEPS + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for layer, gradient, m, v in zip(
                router.layers, gradients, first_moments, second_moments, strict=True
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                layer -= learning_rate * m / (np.sqrt(v) + 1e-8)
        return router

    @property
    def parts(self) -> int:
        return len(self.layers[-1])

    def log_probabilities(self, matrix: np.ndarray) -> np.ndarray:
        _, logits = self._forward(_l2_normalise(matrix))
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def _forward(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(unit_vectors @ self.layers[0] + self.layers[1], 0)
        return hidden, hidden @ self.layers[2] + self.layers[3]


@dataclass(frozen=True)
class RouterTree:
    """A root router (``top``) with a child router for each split partition (``below``). The leaves are the cells."""

    top: Router
    below: dict[int, Router]

    @property
    def bounds(self) -> np.ndarray:
        """The offset of each partition's first cell, followed by the total number of cells."""
        return counts_to_offsets(
            [
                self.below[part].parts if part in self.below else 1
                for part in range(self.top.parts)
            ]
        )

    def homes(self, matrix: np.ndarray) -> np.ndarray:
        """Return each vector's assigned cell: the most probable cell within its most probable partition."""
        part_ids = self.top.log_probabilities(matrix).argmax(axis=1)
        cell_ids = self.bounds[part_ids]
        for part, router in self.below.items():
            cell_ids[part_ids == part] += router.log_probabilities(
                matrix[part_ids == part]
            ).argmax(axis=1)
        return cell_ids

    def preferences(self, matrix: np.ndarray) -> np.ndarray:
        """Return each vector's probe order: all cells, sorted by descending probability."""
        offsets = self.bounds
        log_probs = np.repeat(
            self.top.log_probabilities(matrix), np.diff(offsets), axis=1
        )
        for part, router in self.below.items():
            log_probs[:, offsets[part] : offsets[part + 1]] += router.log_probabilities(
                matrix
            )
        return np.argsort(-log_probs, axis=1, kind="stable")

    def assigned(self, vectors_df: DataFrame) -> DataFrame:
        def assign_cells(vectors: pa.Array) -> pa.Array:
            return pa.array(self.homes(to_matrix(vectors)), pa.int32())

        return vectors_df.withColumn("cell", F.arrow_udf(assign_cells, "int")("vector"))


@dataclass(frozen=True)
class LearnedIndex:
    """An index of the non-zero vectors from :func:`prepare_vectors`, each stored in the cell the routers assign."""

    router: RouterTree
    cells: Cells
    dimension: int

    @classmethod
    def build(
        cls,
        embeddings_df: DataFrame,
        parts: int = 64,
        sample_rows: int = 8192,
        cell_rows: int = 2048,
        shard_rows: int | None = None,
    ) -> "LearnedIndex":
        """Build the index. Each router learns at most ``parts`` partitions from at most ``sample_rows`` vectors.

        If the mean partition size exceeds ``cell_rows``, each partition above that size is split into cells of
        about that size, in its own task.
        """
        vectors_df, dimension = _prepare_nonzero_vectors(embeddings_df)
        router = RouterTree(
            Router.dividing(
                sample_vectors(vectors_df, sample_rows, dimension).matrix, parts
            ),
            {},
        )
        if vectors_df.count() > cell_rows * router.top.parts:
            assigned_df = stage(router.assigned(vectors_df))
            router = RouterTree(
                router.top,
                _fit_child_routers(assigned_df, parts, sample_rows, cell_rows),
            )
        numbered_df = with_row_number(router.assigned(vectors_df), "cell")
        return cls(
            router,
            Cells.store(numbered_df, router.bounds[-1], dimension, shard_rows),
            dimension,
        )

    def search(
        self,
        queries_df: DataFrame,
        k: int,
        recall: float = 0.96,
        sample_size: int = 256,
    ) -> DataFrame:
        """Return each query's top ``k`` matches by inner product in the cells it probes, excluding its own id.

        Queries are cleaned like the indexed vectors. The probe count is calibrated to reach the target ``recall``
        on at most ``sample_size`` queries. A query probes more cells if those hold fewer than ``k`` candidates.
        The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (the exact inner product).
        Ties are broken by the smaller id. If the index has fewer than ``k`` candidates, all are returned.
        """
        router, sizes = self.router, self.cells.sizes
        valid_df, _ = _prepare_nonzero_vectors(queries_df, self.dimension)
        recall_curve = self.recall_by_probes(
            sample_vectors(valid_df, sample_size, self.dimension), k
        )
        num_probes = int(np.searchsorted(recall_curve, recall)) + 1

        def select_cells(query_batch: Vectors) -> np.ndarray:
            order = router.preferences(query_batch.matrix)
            probe_mask = (np.arange(len(sizes)) < num_probes) | (
                np.cumsum(sizes[order], axis=1) - sizes[order] <= k
            )
            return np.take_along_axis(probe_mask, np.argsort(order, axis=1), axis=1)

        def make_ranker(_cell: int, cell_vectors: Vectors) -> partial:
            return partial(best_matches, candidates=cell_vectors, k=k)

        return rank_top_k(
            self.cells.search(
                valid_df.withColumn("floor", F.lit(-np.inf)),
                select_cells,
                make_ranker,
                k,
            ),
            k,
        )

    def recall_by_probes(self, sample_queries: Vectors, k: int) -> np.ndarray:
        """Return recall at ``k`` on the sample queries for each probe count, from one cell to all cells."""

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch = batch.sort_by("id")
                matches = best_matches(sample_queries, Vectors.of(batch), k)
                cell_ids = batch["cell"].take(
                    np.searchsorted(batch["id"].to_numpy(), matches.ids)
                )
                columns = [
                    matches.rows,
                    matches.ids,
                    matches.scores.astype(np.float64),
                    cell_ids,
                ]
                yield pa.record_batch(columns, ["query_id", "vec_id", "score", "cell"])

        matches_df = self.cells.table.mapInArrow(
            search_brute_force, "query_id bigint, vec_id bigint, score double, cell int"
        )
        ground_truth = rank_top_k(matches_df, k).toArrow()
        cell_ranks = np.argsort(self.router.preferences(sample_queries.matrix), axis=1)
        probe_ranks = cell_ranks[
            ground_truth["query_id"].to_numpy(), ground_truth["cell"].to_numpy()
        ]
        return np.cumsum(
            np.bincount(probe_ranks, minlength=len(self.cells.sizes))
        ) / max(len(probe_ranks), 1)


def _fit_child_routers(
    assigned_df: DataFrame, parts: int, sample_rows: int, cell_rows: int
) -> dict[int, Router]:
    """Fit a router on a sample of each top-level partition (column ``cell``) with more than ``cell_rows`` rows."""

    def fit_router(group: pa.Table) -> pa.Table:
        sample = group.sort_by("lot")[:sample_rows]
        num_cells = math.ceil(group["count"][0].as_py() / cell_rows)
        router = Router.dividing(to_matrix(sample["vector"]), min(num_cells, parts))
        return pa.table(
            {"cell": group["cell"][:1], "layers": [pickle.dumps(router.layers)]}
        )

    # Safe to broadcast: at most one row per partition.
    sizes_df = F.broadcast(
        assigned_df.groupBy("cell").count().filter(F.col("count") > cell_rows)
    )
    hashed_df = assigned_df.join(sizes_df, "cell").withColumn("lot", F.xxhash64("id"))
    grouped_samples = hashed_df.filter(F.pmod("lot", "count") < sample_rows).groupBy(
        "cell"
    )
    router_rows = grouped_samples.applyInArrow(
        fit_router, "cell int, layers binary"
    ).collect()
    return {part: Router(pickle.loads(layers)) for part, layers in sorted(router_rows)}


def build_knn_graph(unit_vectors: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each row's ``degree`` nearest neighbours by cosine similarity, excluding itself."""
    neighbours = np.empty((len(unit_vectors), degree), np.intp)
    for start in range(0, len(unit_vectors), 128):
        similarities = unit_vectors[start : start + 128] @ unit_vectors.T
        np.fill_diagonal(similarities[:, start:], -np.inf)
        neighbours[start : start + 128] = np.argpartition(
            similarities, -degree, axis=1
        )[:, -degree:]
    return neighbours


def partition_graph(
    unit_vectors: np.ndarray, neighbours: np.ndarray, parts: int, seed: int = 0
) -> np.ndarray:
    """Split a k-NN graph into partitions of nearly equal size using size-constrained label propagation.

    Labels are initialised with balanced k-means. In each iteration, a random third of the nodes are then
    reassigned to the partition they have the most edges to, among those with spare capacity.
    """
    rng = np.random.default_rng(seed)
    num_nodes = len(unit_vectors)
    capacity = np.full(parts, math.ceil(_MAX_IMBALANCE * num_nodes / parts))
    centroids = unit_vectors[:parts]
    for _ in range(10):
        labels = _assign_with_capacity(unit_vectors @ centroids.T, capacity)
        centroids = _l2_normalise(
            np.eye(parts, dtype=np.float32)[labels].T @ unit_vectors
        )

    node_ids = np.repeat(np.arange(num_nodes), neighbours.shape[1])
    src = np.append(node_ids, neighbours)
    dst = np.append(neighbours, node_ids)
    for _ in range(30):
        active = rng.random(num_nodes) < 1 / 3
        votes = np.bincount(
            src * parts + labels[dst], minlength=num_nodes * parts
        ).reshape(num_nodes, parts)[active]
        is_current = np.arange(parts) == labels[active, None]
        labels[active] = _assign_with_capacity(
            votes + 0.5 * is_current,
            capacity - np.bincount(labels[~active], minlength=parts),
        )
    return labels


def _assign_with_capacity(scores: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Greedily assign each row to its highest-scoring column with spare capacity. Higher scores take priority."""
    assignments = np.empty(len(scores), np.intp)
    pending = np.arange(len(scores))
    capacity = capacity.copy()
    while len(pending):
        best_column = np.where(capacity > 0, scores[pending], -np.inf).argmax(axis=1)
        pending = pending[np.lexsort((-scores[pending, best_column], best_column))]
        best_column, rank = expand_runs(
            np.bincount(best_column, minlength=len(capacity))
        )
        accepted = rank < capacity[best_column]
        assignments[pending[accepted]] = best_column[accepted]
        capacity -= np.bincount(best_column[accepted], minlength=len(capacity))
        pending = pending[~accepted]
    return assignments


def _prepare_nonzero_vectors(
    embeddings_df: DataFrame, dimension: int | None = None
) -> tuple[DataFrame, int]:
    return prepare_vectors(
        embeddings_df.filter(F.exists("embedding", lambda x: x != 0)), dimension
    )


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return (matrix / np.where(norms > 0, norms, 1)).astype(np.float32)
