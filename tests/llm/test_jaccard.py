"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from queuelight.llm.islands import find_candidate_components, select_rarest_shingles
from queuelight.llm.jaccard import (
    TASK_SHINGLES,
    ShingleSpace,
    _assign_tasks,
    deduplicate_by_jaccard,
    cluster_similar_documents,
)
from queuelight.workspace import stage
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    lowered,
    prose,
    with_stale_columns,
    split_words,
)
from tests.support import assert_same_rows, make_df, rows_of


def find_similar_pairs(sets, threshold):
    pairs = combinations(range(len(sets)), 2)
    return [
        (a, b)
        for a, b in pairs
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def find_connected_components(sets, threshold):
    labels = list(range(len(sets)))
    for pair in find_similar_pairs(sets, threshold):
        low, high = sorted(labels[n] for n in pair)
        labels = [low if label == high else label for label in labels]
    return labels


def brute_force_dedup(rows, shingle_words, threshold):
    texts = [split_words(lowered(text)) for _, text in rows]
    sets = [
        {
            tuple(words[n : n + shingle_words])
            for n in range(max(len(words) - shingle_words + 1, bool(words)))
        }
        for words in texts
    ]
    labels = find_connected_components(sets, threshold)
    for (doc_id, _), label, shingles in zip(rows, labels, sets, strict=True):
        ids = [
            other_id
            for (other_id, _), other_label in zip(rows, labels, strict=True)
            if other_label == label and other_id is not None
        ]
        yield doc_id, len(shingles), min(ids, default=None)


def make_near_duplicates(rng, cluster_sizes, n_words):
    """Generate clusters of texts derived from each other by a few edits, so many pairs fall near any threshold."""
    texts = []
    for size in cluster_sizes:
        cluster = [prose(rng, n_words)]
        while len(cluster) < size:
            variant = list(rng.choice(cluster))
            for _ in range(rng.randint(1, 3)):
                pos = rng.randrange(len(variant))
                variant[pos : pos + rng.randrange(2)] = prose(rng, rng.randrange(2))
            cluster.append(variant)
        texts += cluster
    return texts


@pytest.mark.parametrize(
    ("length", "similarity", "task_shingles"), [(3, "0.9", 1_000_000), (5, "0.8", 1500)]
)
def test_clusters_match_brute_force(spark, length, similarity, task_shingles):
    rng = random.Random(length)
    texts = make_near_duplicates(rng, [120, 30, 3, 2, 2, 1, 1], 100)
    base_text = prose(rng, 400)
    long_text = prose(rng, 30_000)
    texts += [base_text[n : n + 100] for n in range(0, 300, 4)] + [
        long_text,
        long_text[9:],
    ]
    rng.shuffle(texts)
    rows = [(n, " ".join(text)) for n, text in enumerate(texts)]
    rows += [
        (-1, None),
        (-2, ""),
        (-3, ""),
        (None, " "),
        (None, rows[0][1]),
        (None, "alone"),
        rows[1],
        (1, "other"),
    ]
    rows += [
        (900, "Two Words"),
        (901, "two\n\twords"),
        (902, "two"),
        (903, "É"),
        (904, "é"),
    ]

    docs_df = with_stale_columns(documents(spark, rows), "n_shingles", "component_id")
    clustered_rows = cluster_similar_documents(
        docs_df, length, float(similarity), task_shingles
    ).collect()
    actual = [(row.doc_id, row.n_shingles, row.component_id) for row in clustered_rows]
    assert_same_rows(actual, brute_force_dedup(rows, length, Fraction(similarity)))
    assert all(
        row[name] == name for row in clustered_rows for name in CONFLICTING_COLUMNS
    )


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    rows = [
        (5, "a b c d e"),
        (2, "a b c d"),
        (2, "a b c d"),
        (None, "A b c d"),
        (7, "a b c"),
        (7, "x y"),
    ]
    rows += [(None, "no id"), (None, "No id"), (8, None), (8, None), (9, " ")]
    docs_df = documents(spark, rows)
    deduplicated_df = deduplicate_by_jaccard(docs_df, shingle_words=1, similarity=0.8)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (None, "no id"),
        (2, "a b c d"),
        (7, "a b c"),
        (7, "x y"),
        (8, ""),
        (8, ""),
        (9, " "),
    ]
    assert [
        (doc_id, lowered(text))
        for doc_id, text in rows_of(deduplicated_df, "doc_id", "text")
    ] == expected


def test_shared_template_alone_forms_no_candidate_component(spark):
    template = " ".join(f"t{n}" for n in range(85))
    rows = [
        (node, template + "".join(f" own{node}.{n}" for n in range(15)))
        for node in range(200)
    ]
    texts_df = make_df(
        spark, "node bigint, text string", [*rows, (200, "a b"), (201, "B A")]
    )
    assert rows_of(
        find_candidate_components(
            stage(select_rarest_shingles(texts_df, 1, Fraction("0.8")))
        )
    ) == [(200, 200), (201, 200)]


@pytest.mark.parametrize("similarity", ["0.5", "0.8", "0.9", "1"])
def test_similar_pairs_share_a_cell_and_recursive_join_finds_all(similarity):
    rng, similarity = random.Random(3), Fraction(similarity)
    sets = [
        frozenset(range(start, start + rng.randint(20, 24)))
        for start in rng.choices(range(600), k=260)
    ]

    def make_space():
        return ShingleSpace(
            [np.array(sorted(shingles)) for shingles in sets], similarity
        )

    cells = [
        set(members)
        for _, members in make_space().cells(np.arange(16), np.arange(16, len(sets)))
    ]
    assert max(map(len, cells)) < len(sets) - 30
    assert all(
        any({a, b} <= cell for cell in cells)
        for a, b in find_similar_pairs(sets, similarity)
        if a >= 16
    )
    space = make_space()
    space.join()
    assert space.group.tolist() == find_connected_components(sets, similarity)


def test_comparisons_stay_bounded_for_loose_cluster_with_wide_windows(monkeypatch):
    rng = random.Random(4)
    comparison_counts = []
    original_link = ShingleSpace._link
    sets = []
    for member in range(1, 301):
        changed = set(rng.sample(range(100), rng.randrange(40)))
        sets.append(frozenset(n + 100 * member * (n in changed) for n in range(100)))

    def spy_link(space, node, members, overlaps):
        comparison_counts.append(len(members))
        assert sum(comparison_counts) < 2 * len(sets) ** 2
        return original_link(space, node, members, overlaps)

    monkeypatch.setattr(ShingleSpace, "_link", spy_link)
    space = ShingleSpace(
        [np.array(sorted(shingles)) for shingles in sets], Fraction("0.8")
    )
    space.join()
    assert space.group.tolist() == find_connected_components(sets, Fraction("0.8"))


def test_partitions_small_region_into_cells(monkeypatch):
    sets = [frozenset(range(start, start + 20)) for start in (0, 100, 1, 101, 103, 3)]
    original_cells = ShingleSpace.cells
    recorded_cells = []

    def spy_cells(space, pivots, members):
        recorded_cells.append(
            [
                cell_members.tolist()
                for _, cell_members in original_cells(space, pivots, members)
            ]
        )
        return original_cells(space, pivots, members)

    monkeypatch.setattr(ShingleSpace, "cells", spy_cells)
    space = ShingleSpace(
        [np.array(sorted(shingles)) for shingles in sets], Fraction("0.8")
    )
    space.join()
    assert recorded_cells[0] == [[], [2, 5], [3, 4]]
    assert (
        space.group.tolist()
        == find_connected_components(sets, Fraction("0.8"))
        == [0, 1, 0, 1, 1, 0]
    )


def test_splits_dense_region_of_short_texts_across_tasks(spark):
    rows = [
        (n, " ".join(text))
        for n, text in enumerate(make_near_duplicates(random.Random(5), [600], 60))
    ]
    actual = rows_of(
        cluster_similar_documents(documents(spark, rows), 3, 0.8),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert_same_rows(actual, brute_force_dedup(rows, 3, Fraction("0.8")))

    schema = "node bigint, region bigint, size bigint, parent bigint, parent_weight bigint, linked boolean"
    for parent_weight in (None, 600 * 60):
        members_df = make_df(
            spark,
            schema,
            [(node, 1, 60, 0, parent_weight, False) for node in range(600)],
        )
        task_sizes_df = (
            _assign_tasks(members_df, TASK_SHINGLES, shard_texts=128, enough_shards=4)
            .groupBy("shard", "other_shard")
            .count()
        )
        assert max(rows_of(task_sizes_df, "count")) < (400,)
