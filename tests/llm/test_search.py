"""Tests for exact and approximate vector search against brute-force pairwise scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from queuelight.llm.learned_search import LearnedIndex, partition_graph, build_knn_graph
from queuelight.llm.pivot_search import PivotIndex
from queuelight.llm.vectors import Vectors, quantise
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, make_df, rows_of


def clustered(num_rows, seed):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(12, 16))[
        rng.integers(12, size=num_rows)
    ] + 0.25 * rng.normal(size=(num_rows, 16))


def embeddings(spark, rows, element_type="double"):
    return with_conflicting_columns(
        make_df(
            spark, f"vec_id bigint, embedding array<{element_type}>", rows
        ).repartition(3)
    )


def brute_force_top_k(matrix, query_stride, k):
    for query_id in range(0, len(matrix), query_stride):
        scores = (matrix * matrix[query_id]).sum(axis=1)
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, scores[vec_id].item())
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        )


def test_pivot_index_is_exact_with_ties_zero_vectors_and_varying_norms(spark):
    matrix = np.rint(8 * clustered(3000, 1)).astype(np.int64)
    matrix[::3], matrix[50::500] = matrix[0], 0
    matrix[1::400] *= 10**6
    df = embeddings(spark, enumerate(matrix.tolist()), "bigint")
    index = PivotIndex.build(df, ring_rows=350, shard_rows=600)
    assert rows_of(index.search(df.filter("vec_id % 25 = 0"), k=10)) == list(
        brute_force_top_k(matrix, 25, 10)
    )


def test_bounds_prune_most_rings_for_clustered_vectors(spark):
    matrix = clustered(3000, 2)
    index = PivotIndex.build(embeddings(spark, enumerate(matrix.tolist())))
    tenth_best = np.sort(matrix[:50] @ matrix.T, axis=1)[:, -10:-9]
    assert (index.rings.bounds(matrix[:50]) >= tenth_best).mean() < 0.35


def test_scanned_fraction_decreases_as_table_grows(spark):
    def measure_scan_fractions(num_rows):
        rng = np.random.default_rng(5)
        matrix = rng.normal(size=(200, 8))[
            rng.integers(200, size=num_rows)
        ] + 0.1 * rng.normal(size=(num_rows, 8))
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        df = embeddings(spark, enumerate(matrix.tolist()))
        queries = Vectors(np.arange(100), matrix[:100])
        exact = PivotIndex.build(df, ring_rows=200)
        learned = LearnedIndex.build(df, parts=8, sample_rows=1000, cell_rows=200)

        ground_truth = {
            (query_id, vec_id)
            for query_id, _, vec_id, _ in brute_force_top_k(matrix, num_rows // 100, 10)
        }
        for index, min_recall in ((exact, 1), (learned, 0.92)):
            result = index.search(
                df.filter(F.col("vec_id") % (num_rows // 100) == 0), k=10
            )
            assert len(
                ground_truth.intersection(rows_of(result, "query_id", "vec_id"))
            ) >= min_recall * len(ground_truth)
        candidate_mask = (
            exact.rings.bounds(queries.matrix)
            >= np.sort(queries.matrix @ matrix.T, axis=1)[:, -11, None]
        )
        curve = learned.recall_by_probes(queries, 10)
        return (candidate_mask @ exact.cells.sizes).mean() / num_rows, (
            np.searchsorted(curve, 0.96) + 1
        ) / len(curve)

    assert (
        np.array(measure_scan_fractions(16_000))
        < 0.5 * np.array(measure_scan_fractions(1000))
    ).all()


@pytest.mark.parametrize("shape", ["clustered", "uniform"])
def test_learned_index_meets_recall_target_with_exact_scores(spark, shape):
    rng = np.random.default_rng(3)
    matrix = (
        clustered(3000, 3)
        if shape == "clustered"
        else rng.normal(size=(3000, 32)) * rng.random((3000, 1))
    )
    df = embeddings(spark, enumerate(matrix.tolist()))
    index = LearnedIndex.build(df, sample_rows=1500, shard_rows=100)
    actual = rows_of(index.search(df.filter("vec_id % 5 = 0"), k=10))
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_top_k(matrix, 5, 10)
    }
    assert len(actual) == len(ground_truth) and index.cells.sizes.sum() == 3000
    assert len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.92 * len(ground_truth)
    assert [score for *_, score in actual] == pytest.approx(
        [matrix[q] @ matrix[vec_id] for q, _, vec_id, _ in actual]
    )
    curve = index.recall_by_probes(Vectors(np.arange(100), matrix[:100]), 10)
    assert curve[len(curve) // 4] > (0.95 if shape == "clustered" else 0.55)


def test_graph_partitions_are_balanced_and_colocate_neighbours_under_skew():
    matrix = clustered(1200, 4)
    matrix[:400] = matrix[0]
    unit_vectors = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(
        np.float32
    )
    neighbours = build_knn_graph(unit_vectors, 10)
    partition_ids = partition_graph(unit_vectors, neighbours, 12)
    assert np.bincount(partition_ids).max() <= 111
    assert (partition_ids[neighbours] == partition_ids[:, None])[400:].mean() > 0.8


@pytest.mark.parametrize("kind", [PivotIndex, LearnedIndex])
def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, kind
):
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [2.0, -5.0]),
        (4, [0.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    rows += enumerate(
        [None, [], [1.0, None], [1.0, float("nan")], [float("inf"), 1.0]], 5
    )
    df = embeddings(spark, rows, "float")
    result = kind.build(df).search(df.filter(~F.col("vec_id").isin(2, 3)), k=5)
    zero_vector_rows = (
        [(1, 3, 4, 0.0), (4, 1, 1, 0.0), (4, 2, 2, 0.0), (4, 3, 3, 0.0)]
        if kind is PivotIndex
        else []
    )
    assert_same_rows(
        result.collect(), [(1, 1, 2, 2.0), (1, 2, 3, 2.0), *zero_vector_rows]
    )


def test_large_magnitude_vectors_are_candidates_unless_scores_overflow(spark):
    df = embeddings(
        spark, [(0, [1.0, 0.0]), (1, [3e6, 0.0]), (2, [1.0, 1.0]), (3, [0.0, -1e15])]
    )
    df = df.withColumn("embedding", quantise("embedding", 1024))
    result = PivotIndex.build(df).search(df.filter("vec_id = 0"), k=5)
    assert rows_of(result) == [
        (0, 1, 1, 3_000_000 << 20),
        (0, 2, 2, 1 << 20),
        (0, 3, 3, 0),
    ]


@pytest.mark.parametrize(
    ("kind", "components", "vector", "complaint"),
    [
        (PivotIndex, "bigint", [1 << 40, 0], "does not fit 64 bits"),
        (PivotIndex, "bigint", [1], "1 and 2 components"),
        (LearnedIndex, "double", [1.0, 2.0, 3.0], "2 and 3 components"),
        (LearnedIndex, "double", [1e200, 0.0], "too large to multiply"),
    ],
)
def test_raises_on_score_overflow_or_dimension_mismatch(
    spark, kind, components, vector, complaint
):
    df = embeddings(spark, [(0, [1 << 40, 0]), (1, vector), (2, [1, 1])], components)
    with pytest.raises(Exception, match=complaint):
        kind.build(df).search(df, k=1).collect()
