"""Tests for best-fit bin packing against a brute-force scan of all open bins."""

import random
from collections import defaultdict

import pytest

from queuelight.llm.packing import best_fit, pack_documents
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, make_df, rows_of


@pytest.mark.parametrize("capacity", [1, 16, 100])
def test_assigns_each_item_to_tightest_compatible_bin(capacity):
    rng = random.Random(capacity)
    sizes = [rng.randint(1, capacity) for _ in range(600)]
    bitmaps = [
        rng.choice([0, 1, 1, 1, 2, 4, 8]) | rng.choice([0, 16, 32, 64]) for _ in sizes
    ]
    free_space, bin_bitmaps = {}, {}
    for size, bitmap, assigned_bin, offset in zip(
        sizes, bitmaps, *best_fit(sizes, bitmaps, capacity), strict=True
    ):
        candidate_space = [
            free
            for bin_id, free in free_space.items()
            if free >= size and not bin_bitmaps[bin_id] & bitmap
        ]
        assert (
            free_space.setdefault(assigned_bin, capacity)
            == min(candidate_space, default=capacity)
            == capacity - offset
        )
        assert not bin_bitmaps.setdefault(assigned_bin, 0) & bitmap
        free_space[assigned_bin] -= size
        bin_bitmaps[assigned_bin] |= bitmap


def test_packs_all_tokens_without_conflicts_regardless_of_input_order(spark):
    rng = random.Random(1)
    sources = ["hot"] * 5 + list("abcdefghi") + [None]
    rows = [
        (n, rng.randint(1, 70), rng.choice(sources), rng.choice([n, n, n, 0, None]))
        for n in range(900)
    ]
    rows += [
        (900, 1234, "a", 1),
        (901, 200, "a", 1),
        (902, 0, "a", 1),
        (903, None, None, None),
        (904, -4, "b", 2),
    ]
    rows += [(None, 5, "b", 3)] * 2
    docs_df = with_conflicting_columns(
        make_df(
            spark,
            "doc_id bigint, n_tokens int, source string, component_id bigint",
            rows,
        )
    )
    packed_df = pack_documents(docs_df, 100, shard_pieces=300)
    assert rows_of(packed_df) == rows_of(
        pack_documents(docs_df.repartition(5), 100, shard_pieces=300)
    )

    lengths = [(doc_id, max(n_tokens or 0, 0)) for doc_id, n_tokens, *_ in rows]
    expected = [
        (doc_id, offset, min(n - offset, 100))
        for doc_id, n in lengths
        for offset in range(0, max(n, 1), 100)
    ]
    assert_same_rows(rows_of(packed_df, "doc_id", "doc_offset", "n_tokens"), expected)
    bins = defaultdict(list)
    for chunk in packed_df.orderBy("bin_offset").collect():
        bins[chunk.bin_id].append(chunk)
    assert sorted(chunk.doc_id for chunk in bins.pop(None)) == [902, 903, 904]
    for chunks in bins.values():
        end_offsets = [chunk.bin_offset + chunk.n_tokens for chunk in chunks]
        assert [chunk.bin_offset for chunk in chunks] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] == chunks[0].bin_tokens <= 100
        for column in ("source", "cluster"):
            values = [chunk[column] for chunk in chunks if chunk[column] is not None]
            assert len(set(values)) == len(values)
    assert sum(n for _, n in lengths) > 0.9 * 100 * len(bins)
