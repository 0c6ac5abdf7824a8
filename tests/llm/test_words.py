"""Tests for word splitting, rolling hashes and packed-record shuffles against plain Python references."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from queuelight.llm import parcels
from queuelight.llm.arrays import mix64, iter_text_slices
from queuelight.llm.words import Words, rolling_hashes
from tests.llm.corpus import lowered, split_words
from tests.support import rows_of

TEXTS = st.lists(
    st.none() | st.text("aAaab \t\n\x0b\x00\x1c\xa0É🙂", max_size=60), max_size=6
)


def assert_hashes_match_equality(hashes, values):
    assert (
        len(set(hashes))
        == len(set(values))
        == len(set(zip(hashes, values, strict=True)))
    )


@given(TEXTS, st.booleans())
@settings(deadline=None, database=None)
def test_hashes_are_equal_iff_words_or_ngrams_are_equal(texts, lower):
    words = Words(pa.array(["sliced off", *texts], pa.string())[1:], lower)
    expected = [split_words(lowered(text) if lower else text) for text in texts]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    all_words = [word for doc_words in expected for word in doc_words]
    assert_hashes_match_equality(words.hashes(), all_words)
    starts = np.arange(max(len(all_words) - 1, 0))
    bigrams = [tuple(all_words[n : n + 2]) for n in starts]
    for lane in (0, 1):
        assert_hashes_match_equality(
            rolling_hashes(words.hashes(), starts, 2, lane), bigrams
        )


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * n + "y" + "x" * (299 - n) for n in range(300)]
    assert len(set(Words(pa.array(variants)).hashes())) == 300


def test_slices_cover_all_rows_and_isolate_a_long_text():
    texts = pa.array(["ab", None, "cd", "e" * 9, "", "f"])
    assert [(rows.start, rows.stop) for rows in iter_text_slices(texts, 4)] == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]


def test_pack_groups_records_by_bucket():
    dtype = np.dtype([("key", "i8"), ("flag", "?")])
    records = np.array([(n * n - 50, n % 3 == 0) for n in range(100)], dtype)
    packed = parcels.Route(700).pack(records, records["key"] % 700)
    for row in range(packed.num_rows):
        (unpacked,) = parcels.unpack_records([packed.slice(row, 1)], dtype)
        assert (
            unpacked.tolist()
            == records[records["key"] % 700 == packed["bucket"][row].as_py()].tolist()
        )
    assert sum(map(len, parcels.unpack_records([packed], dtype, at_once=7))) == 100
    assert parcels.Route(700).pack(records[:0], records["key"][:0]).num_rows == 0


@pytest.mark.parametrize("buckets", [1, 2048, 2049, 1_000_000, 50_000_000])
def test_packed_rows_per_batch_never_exceed_fan_out(buckets):
    records = np.arange(500_000).view([("key", "i8")])
    route = parcels.Route(buckets)
    assert (
        route.pack(records, mix64(records["key"]) % np.uint64(buckets)).num_rows
        <= route.fan_out
    )


def test_multi_stage_shuffle_routes_every_record_to_its_bucket(spark):
    dtype = np.dtype([("key", "i8")])
    route = parcels.Route(buckets=50, fan_out=4)

    def pack_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["id"].to_numpy()
            yield route.pack(keys.view(dtype), keys % route.buckets)

    def unpack_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in parcels.unpack_records(batches, dtype):
            yield pa.record_batch({"keys": [np.sort(records["key"])]})

    packed_df = spark.range(2000, numPartitions=5).mapInArrow(
        pack_keys, parcels.PARCEL_SCHEMA
    )
    assert len(route.spans) == 3
    assert rows_of(
        route.deliver(packed_df, dtype, unpack_keys, "keys array<bigint>")
    ) == [(list(range(bucket, 2000, 50)),) for bucket in range(50)]
