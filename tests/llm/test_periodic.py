"""Tests for periodic run detection against a brute-force search over all periods and positions."""

import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from queuelight.llm.periodic import collapse_runs
from queuelight.llm.squares import ColouredTree, find_maximal_runs
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    prose,
    brute_force_runs,
    split_words,
)
from tests.support import rows_of


def make_fibonacci_word(length):
    previous, current = ["b"], ["a"]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


@given(
    st.integers(1, 3).flatmap(
        lambda alphabet_size: st.lists(st.integers(1, alphabet_size), max_size=70)
    )
)
@settings(deadline=None, database=None, max_examples=400)
def test_maximal_runs_match_brute_force(words):
    assert find_maximal_runs(words) == brute_force_runs(words, 2)


@pytest.mark.parametrize(
    "words", [make_fibonacci_word(900), [bin(n).count("1") % 2 for n in range(700)]]
)
def test_finds_runs_in_highly_repetitive_sequences(words):
    assert find_maximal_runs(words) == brute_force_runs(words, 2)


def test_tree_segments_match_naive_traversal_to_root():
    rng, tree = random.Random(1), ColouredTree(2000)
    parent, colour = {1: None}, {1: 0}
    for new_node in range(2, 2000):
        node = rng.randint(
            max(new_node - 8, 1) if rng.random() < 0.8 else 1, new_node - 1
        )
        if node > 1 and rng.random() < 0.3:
            tree.insert_above(node, new_node)
            parent[new_node], parent[node], colour[new_node] = (
                parent[node],
                new_node,
                colour[node],
            )
            continue
        parent[new_node], colour[new_node], deepest_by_colour = node, new_node, {}
        while node:
            deepest_by_colour.setdefault(colour[node], node)
            colour[node], node = new_node, parent[node]
        assert tree.attach(new_node, parent[new_node], new_node) == [
            (node, old_colour) for old_colour, node in deepest_by_colour.items()
        ]


def test_deep_suffix_link_tree_avoids_quadratic_runtime():
    start_time = time.process_time()
    assert find_maximal_runs(["x"] + ["a"] * 100_000 + ["b"] + ["a"] * 100_000) == [
        (1, 100_000, 1),
        (100_002, 100_000, 1),
    ]
    assert time.process_time() - start_time < 60


@pytest.mark.parametrize("min_length", [2, 5, 12])
def test_collapse_runs_matches_brute_force(spark, min_length):
    rng = random.Random(min_length)
    texts = [make_fibonacci_word(300)]
    for _ in range(150):
        words = []
        for _ in range(rng.randrange(5)):
            pattern = rng.choice(
                [
                    prose(rng, rng.randint(1, 20)),
                    rng.choices("ab", k=rng.randint(1, 9)),
                    words[-30:],
                ]
            )
            words += (
                prose(rng, rng.randrange(3))
                + (pattern * 14)[: rng.randint(len(pattern), 3 * len(pattern) + 12)]
            )
        texts.append(words)
    rows = [
        (n, "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words))
        for n, words in enumerate(texts)
    ]
    for row in collapse_runs(documents(spark, rows), min_length).collect():
        words = texts[row.doc_id]
        runs = brute_force_runs(words, min_length)
        dropped_positions = {
            pos
            for start, length, period in runs
            for pos in range(start + period, start + length)
        }
        assert list(map(tuple, row.runs)) == runs
        assert split_words(row.text) == [
            word for pos, word in enumerate(words) if pos not in dropped_positions
        ]
        assert (row.n_words, row.n_dropped) == (len(words), len(dropped_positions))


def test_collapse_runs_handles_edge_cases(spark):
    prefix = " ".join(f"w{n}" for n in range(300_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "ha " * 12),
        (None, "ha " * 12),
        (4, "ha " * 11),
        (5, "ha " * 6),
    ]
    rows += [
        (6, "One.\n\n" + "a b\n" * 7 + "a  End."),
        (7, "É é " * 5 + "é É"),
        (8, prefix + " on and" * 50_000),
    ]
    docs_df = documents(spark, rows).withColumns(
        {"runs": F.lit("replaced"), "N_Words": F.lit("replaced")}
    )
    collapsed_df = collapse_runs(docs_df)
    assert rows_of(collapsed_df, "doc_id", "text", "n_words", "n_dropped", "runs") == [
        *[(None, "ha", 12, 11, [(0, 12, 1)])] * 2,
        (1, None, 0, 0, []),
        (2, "", 0, 0, []),
        (3, " \n", 0, 0, []),
        (4, "ha " * 11, 11, 0, []),
        (5, "ha " * 6, 6, 0, []),
        (6, "One.\n\na b\nEnd.", 17, 13, [(1, 15, 2)]),
        (7, "É é " * 5 + "é É", 12, 0, []),
        (8, prefix + " on and", 400_000, 99_998, [(300_000, 100_000, 2)]),
    ]
    assert set(rows_of(collapsed_df, *CONFLICTING_COLUMNS)) == {
        tuple(CONFLICTING_COLUMNS)
    }
    assert collapse_runs(docs_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="two words"):
        collapse_runs(docs_df, min_length=1)
