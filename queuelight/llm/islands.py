"""Prefix filtering that partitions a corpus into candidate components ("islands") for the Jaccard join.

Unrelated texts are all roughly equidistant from any pivot, so pivots alone cannot separate them.
However, two matching sets must share one of their rarest shingles (the prefix principle of Chaudhuri,
Ganti and Kaushik, 2006). Texts connected through such shingles form a component, and the many texts
that share none are pruned. The filter has no false negatives; candidates are verified by the join.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelight.llm import parcels
from queuelight.llm.arrays import (
    counts_to_offsets,
    expand_runs,
    to_list_array,
    mix64,
    iter_text_batches,
)
from queuelight.llm.words import Words, rolling_hashes
from queuelight.operators.graphs import connected_components

# A posting records that a node contains a token (a shingle's bucket plus 32 hash bits).
# ``texts`` is the token's document frequency.
_POSTING = np.dtype([("token", "i8"), ("node", "i8"), ("texts", "u2")])
# Sentinel values of ``texts`` for postings that skip counting. A ``_SIZE`` posting stores the set size as its token.
_SIZE, _COMMON = 0, np.iinfo(np.uint16).max
# Sentinel node id for a posting that only notifies a bucket that one of its tokens is common.
_COMMON_TOKEN_MARKER = -1
_BATCH_COMMON_THRESHOLD = 16
_POSTINGS_BATCH_SIZE = 1 << 20


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as one flat array, and the number of hashes per text.

    A-Z is lowercased. A text with fewer than ``shingle_words`` words is one shingle, and a text with no words has none.
    """
    words = Words(texts, lower=True)
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    row, position = expand_runs(counts)
    hashes = rolling_hashes(
        words.hashes(),
        words.bounds[row] + position,
        np.minimum(words.counts, shingle_words)[row],
    )
    for text_hashes in np.split(hashes, counts_to_offsets(counts)[1:-1]):
        text_hashes.sort()
    is_first = (position == 0) | (hashes != np.roll(hashes, 1))
    return hashes[is_first], np.bincount(row[is_first], minlength=len(texts))


def select_rarest_shingles(
    texts_df: DataFrame, shingle_words: int, similarity: Fraction
) -> DataFrame:
    """Return the set ``size`` and shared prefix ``tokens`` (rarest shingles) of each ``node`` whose ``text`` has words.

    Any matching set contains one of these tokens, and one of the first ``leading`` unless it is the smaller set.
    Shingle frequencies are counted over all texts. A shingle found to be common is ranked last and its postings
    bypass its bucket from then on, so a phrase that appears in every text does not cause task skew.
    """
    route = parcels.Route.for_texts(texts_df)

    def pack_by_node(postings: np.ndarray) -> pa.RecordBatch:
        return route.pack(
            postings,
            mix64(postings["node"]).astype(np.uint32) % np.uint32(route.buckets),
        )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches, parcels.BATCH_BYTES):
            hashes, sizes = compute_shingle_sets(batch["text"], shingle_words)
            nodes = batch["node"].to_numpy()
            postings = _build_postings(
                hashes % np.uint64(route.buckets << 32), np.repeat(nodes, sizes), 1
            )
            common, uncounted = _split_common_postings(
                postings, _BATCH_COMMON_THRESHOLD
            )
            yield route.pack(uncounted, uncounted["token"] >> 32)
            yield pack_by_node(
                np.concatenate(
                    [common, _build_postings(sizes, nodes, _SIZE)[sizes > 0]]
                )
            )

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = np.empty(0, _POSTING)
        for postings in parcels.unpack_records(batches, _POSTING, _POSTINGS_BATCH_SIZE):
            passthrough = (postings["texts"] == _SIZE) | (postings["texts"] == _COMMON)
            common, buffered = _split_common_postings(
                np.concatenate([buffered, postings.compress(~passthrough)]), _COMMON
            )
            yield pack_by_node(np.concatenate([common, postings.compress(passthrough)]))
        yield pack_by_node(buffered.compress(buffered["texts"] > 1))

    def select_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for postings in parcels.unpack_records(batches, _POSTING):
            yield _select_prefix_tokens(postings, similarity)

    postings_df = texts_df.select("node", "text").mapInArrow(
        emit_postings, parcels.PARCEL_SCHEMA
    )
    counted_df = route.deliver(
        postings_df, _POSTING, count_tokens, parcels.PARCEL_SCHEMA
    )
    prefix_schema = "node bigint, size bigint, tokens array<bigint>, leading bigint"
    return route.deliver(counted_df, _POSTING, select_prefixes, prefix_schema)


def find_candidate_components(prefixes_df: DataFrame) -> DataFrame:
    """Return the component id (``island``) of each ``node`` that shares one of its ``tokens`` with another node.

    A token only counts if it is among the ``leading`` tokens of at least one node.
    """
    postings_df = prefixes_df.select(
        "node", "leading", F.posexplode("tokens").alias("rank", "token")
    )
    leading_df = postings_df.where(F.col("rank") < F.col("leading"))
    # The rebalance adds a shuffle so that AQE can split the skewed partition of a token shared by many nodes.
    min_nodes_df = (
        leading_df.groupBy("token").agg(F.min("node").alias("b")).hint("rebalance")
    )
    components_df = connected_components(
        postings_df.join(min_nodes_df, "token").select(F.col("node").alias("a"), "b")
    )
    return components_df.select(
        F.explode(F.array("node", "least")).alias("node"),
        F.col("least").alias("island"),
    ).distinct()


def _build_postings(
    tokens: np.ndarray, nodes: np.ndarray | int, doc_frequency: int
) -> np.ndarray:
    postings = np.empty(len(tokens), _POSTING)
    postings["token"], postings["node"], postings["texts"] = (
        tokens,
        nodes,
        doc_frequency,
    )
    return postings


def _split_common_postings(
    postings: np.ndarray, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Set ``texts`` in place and split the postings into those of common tokens and the rest.

    A token is common if it has at least ``threshold`` postings or a marker posting. The second array
    also gets one marker posting per common token.
    """
    codes, tokens = pd.factorize(np.ascontiguousarray(postings["token"]))
    counts = np.bincount(codes, minlength=len(tokens))
    is_marker = postings["node"] == _COMMON_TOKEN_MARKER
    is_common = counts >= threshold
    is_common[codes[is_marker]] = True
    postings["texts"] = np.where(is_common, _COMMON, counts)[codes]
    rest = np.concatenate(
        [
            postings.compress(~is_common[codes]),
            _build_postings(tokens[is_common], _COMMON_TOKEN_MARKER, 1),
        ]
    )
    return postings.compress(is_common[codes] & ~is_marker), rest


def _select_prefix_tokens(postings: np.ndarray, similarity: Fraction) -> pa.RecordBatch:
    """Given all shared tokens of some nodes, select enough of each node's rarest that any matching set contains one."""
    size_postings = postings.compress(postings["texts"] == _SIZE)
    shared = postings.compress(postings["texts"] != _SIZE)
    nodes = size_postings["node"].copy()
    sizes = size_postings["token"].copy()
    row = pd.Index(nodes).get_indexer(np.ascontiguousarray(shared["node"]))
    n_shared = np.bincount(row, minlength=len(nodes))
    # Minimum overlap as a fraction of the set's size: first with any match, then with a match of equal or larger size.
    min_overlaps = similarity, 2 * similarity / (1 + similarity)
    n_prefix, n_leading = (
        np.maximum(n_shared + 1 + (-sizes * t.numerator // t.denominator), 0)
        for t in min_overlaps
    )

    shared = shared.compress(n_prefix[row] > 0)
    row = row[n_prefix[row] > 0]
    ranked_tokens = shared["token"][np.lexsort((shared["token"], shared["texts"], row))]
    row, rank = expand_runs(np.bincount(row, minlength=len(nodes)))
    tokens = to_list_array(ranked_tokens[rank < n_prefix[row]], n_prefix)
    return pa.record_batch(
        {"node": nodes, "size": sizes, "tokens": tokens, "leading": n_leading}
    )
