"""Tests for hard-negative mining against brute-force scoring with arbitrary-precision Python integers."""

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from queuelight.llm.length_buckets import (
    HIGHEST,
    LOWEST,
    BandSearch,
    Labelled,
    LengthBucket,
)
from queuelight.llm.negatives import mine_hard_negatives
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, rows_of


def embeddings(spark, rows, label_type="int"):
    df = make_df(
        spark, f"vec_id bigint, embedding array<double>, kind {label_type}", rows
    ).repartition(3)
    return with_conflicting_columns(df).withColumns(
        {"label": F.col("kind"), "is_anchor": F.lit(0), "length": F.lit(0)}
    )


def brute_force_negatives(
    rows,
    anchor_interval,
    max_positives=5,
    max_negatives=10,
    band=("0.3", "0.9"),
    scale=256,
):
    quantized = {
        vec_id: [math.floor(scale * x) for x in vector] for vec_id, vector, _ in rows
    }
    labels = {vec_id: label for vec_id, _, label in rows}
    min_ratio, max_ratio = map(Fraction, band)
    triplets = []
    for anchor in (vec_id for vec_id in quantized if vec_id % anchor_interval == 0):
        scores = {
            other: sum(map(int.__mul__, quantized[anchor], quantized[other]))
            for other in quantized
            if other != anchor
        }
        sorted_ids = sorted(scores, key=lambda other: (-scores[other], other))
        for positive in [
            other for other in sorted_ids if labels[other] == labels[anchor]
        ][:max_positives]:
            low, high = min_ratio * scores[positive], max_ratio * scores[positive]
            hard_negatives = [
                other
                for other in sorted_ids
                if labels[other] != labels[anchor] and low <= scores[other] <= high
            ]
            ranked = enumerate(hard_negatives[:max_negatives], 1)
            triplets += [
                (anchor, positive, rank, other, scores[positive], scores[other])
                for rank, other in ranked
            ]
    return sorted(triplets)


def make_axis_dominant_vectors(rng, n_rows, dimension=12):
    """Generate integer vectors with widely varying norms, each pointing mostly along one axis."""
    axis = rng.integers(dimension, size=n_rows)
    directions = np.eye(dimension)[axis] + 0.1 * rng.normal(size=(n_rows, dimension))
    return axis, np.rint(directions * rng.lognormal(5, 0.7, (n_rows, 1))).astype(
        np.int64
    )


def test_matches_brute_force_with_ties_zero_vectors_and_skew(spark):
    rng = np.random.default_rng(1)
    matrix = make_axis_dominant_vectors(rng, 900)[1] / 256
    matrix[::3], matrix[40::200] = matrix[0], 0
    labels = np.where(rng.random(900) < 0.4, 0, rng.integers(60, size=900))
    rows = list(zip(range(-100, 800), matrix.tolist(), labels.tolist(), strict=True))
    triplets_df = mine_hard_negatives(
        embeddings(spark, rows),
        F.col("vec_id") % 10 == 0,
        bucket_rows=70,
        block_bytes=50_000,
    )
    assert rows_of(triplets_df) == brute_force_negatives(rows, 10)


def test_custom_limits_and_band_with_coarse_quantization_and_non_positive_scores(spark):
    rng = np.random.default_rng(2)
    rows = [(n, rng.normal(size=3).tolist(), f"kind {n % 40}") for n in range(130)]
    triplets_df = mine_hard_negatives(
        embeddings(spark, rows, "string"), F.lit(True), 2, 3, band=(0.5, 1), scale=2
    )
    expected = brute_force_negatives(rows, 1, 2, 3, ("0.5", "1"), scale=2)
    assert rows_of(triplets_df) == expected and any(
        positive_score == 0 for *_, positive_score, _ in expected
    )


def test_feasible_range_pruning_keeps_all_candidates_meeting_threshold():
    rng = np.random.default_rng(3)
    for dimension in (1, 2, 3, 12):
        matrix = np.vstack(
            [
                make_axis_dominant_vectors(rng, 300, dimension)[1],
                rng.integers(-2, 3, (100, dimension)),
            ]
        )
        vectors = Labelled(np.arange(400), np.zeros(400, int), matrix)
        focus_values = np.take_along_axis(vectors.directions, vectors.focus, axis=1)
        for bucket in LengthBucket.cut(vectors, 50):
            scores = matrix @ bucket.members.matrix.T
            thresholds = scores[:, rng.integers(scores.shape[1])]
            min_cosines = bucket.least_cosines(vectors.lengths, thresholds)
            assert (min_cosines <= 1).all()
            assert bucket.candidates(vectors.focus, focus_values, min_cosines)[
                scores >= thresholds[:, None]
            ].all()


@pytest.mark.parametrize("lengths", ["equal", "unequal"])
def test_prunes_most_pairs_of_axis_dominant_vectors(lengths):
    _, matrix = make_axis_dominant_vectors(np.random.default_rng(4), 8000)
    if lengths == "equal":
        matrix = np.rint(
            1000 * matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        ).astype(np.int64)
    vectors = Labelled(np.arange(8000), np.zeros(8000, int), matrix)
    search = BandSearch(
        vectors[:1500], np.full((1500, 1), LOWEST), np.full((1500, 1), HIGHEST), True, 5
    )
    for bucket in LengthBucket.cut(vectors, 400):
        search.visit(bucket)
    scores = matrix[:1500] @ matrix.T
    np.fill_diagonal(scores, LOWEST)
    assert (
        search.found()[-1].tolist()
        == np.sort(scores, axis=1)[:, :-6:-1].ravel().tolist()
    )
    assert search.verified < 0.2 * scores.size


def test_ignores_invalid_rows_and_keeps_large_scores_exact(spark):
    valid_rows = [
        (0, [3e6, 1 / 256], 1),
        (1, [3e6, 1 / 256], 1),
        (2, [2e6, 3 / 256], 2),
        (3, [2e6, 2 / 256], 3),
    ]
    invalid_rows = [(4, [2e6, 0.0], None), (None, [2e6, 0.0], 2), valid_rows[2]]
    invalid_rows += [
        (n, vector, 2)
        for n, vector in enumerate(
            [None, [], [2e6, None], [2e6, math.nan], [math.inf, 1.0]], 10
        )
    ]
    df = embeddings(spark, valid_rows + invalid_rows)
    is_anchor = F.col("vec_id") % 10 == 0
    assert (
        rows_of(mine_hard_negatives(df, is_anchor))
        == brute_force_negatives(valid_rows, 10)
        != []
    )
    assert mine_hard_negatives(df.filter("vec_id != 1"), is_anchor).collect() == []
    assert mine_hard_negatives(df.limit(0), is_anchor).collect() == []


@pytest.mark.parametrize(
    ("vector", "complaint"),
    [
        ([1e9, 1e9], "product does not fit"),
        ([1e30, 0.0], "component does not fit"),
        ([1.0], "1 and 2 components"),
    ],
)
def test_raises_on_overflow_or_dimension_mismatch(spark, vector, complaint):
    with pytest.raises(Exception, match=complaint):
        mine_hard_negatives(
            embeddings(spark, [(0, [1e9, 0.0], 1), (1, vector, 1)]), F.lit(True)
        )
