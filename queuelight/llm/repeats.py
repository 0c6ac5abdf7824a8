"""Substring deduplication with fixed-block anchors.

A window of ``w`` words always contains a complete block of ``(w + 1) // 2`` words that starts at a
multiple of that length, so only these non-overlapping blocks (anchors) need to be indexed:

1. Every block-length n-gram probes the anchor index of its hash bucket. When an anchor matches an
   n-gram at another position, both positions are recorded as hits.
2. Each hit is extended left and right to all windows that contain it. Duplicates are found by
   grouping those windows on a 128-bit fingerprint, which avoids pairwise comparison. Windows are
   deduplicated within each batch before the shuffle.
3. Duplicate windows are merged into maximal spans, which are removed from the text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelight.llm import parcels
from queuelight.llm.arrays import (
    coverage_mask,
    explode_lists,
    expand_runs,
    to_list_array,
    mix64,
    iter_text_batches,
)
from queuelight.llm.frames import map_text_batches, with_lookup_columns
from queuelight.llm.words import Words, rolling_hashes
from queuelight.workspace import stage, run_staged

# A 32-bit fingerprint is enough for probes because false positives are filtered out when hits are extended.
_PROBE_DTYPE = np.dtype(
    [
        ("fingerprint", "u4"),
        ("at", "i4"),
        ("doc", "i8"),
        ("anchor", "?"),
        ("known_hit", "?"),
    ]
)
_WINDOW_DTYPE = np.dtype(
    [
        ("high", "u8"),
        ("low", "u8"),
        ("doc", "i8"),
        ("version", "i8"),
        ("at", "i4"),
        ("repeats", "?"),
    ]
)
_DEDUP_RESULT_SCHEMA = "struct<text: string, n_words: bigint, n_removed: bigint, spans: array<struct<first: bigint, words: bigint>>>"


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once in ``docs``.

    All occurrences are removed, including repeats within a single document. Words are compared exactly,
    ignoring the whitespace between them, and the remaining text keeps its formatting. Every row is returned
    with three added columns (replacing any of the same name): ``n_words`` before removal, ``n_removed``, and
    ``removed_spans``, the maximal spans of removed words as (zero-based ``first`` word, number of ``words``).

    Null and empty texts have no words and are returned unchanged. ``doc_id`` is an integer that may be null
    or duplicated; a duplicate row counts as another occurrence of its text. Empty input gives empty output.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    text_hash = F.xxhash64("text")
    join_keys = {
        "doc": F.coalesce(F.col("doc_id").cast("bigint"), text_hash),
        "version": text_hash,
    }
    keyed_df = docs.select(
        *(key.alias(name) for name, key in join_keys.items()),
        F.col("text").cast("string")
    )
    matches_df = run_staged(
        docs.sparkSession,
        lambda: _extend_hits(
            keyed_df, stage(_find_anchor_hits(keyed_df, window)), window
        ),
    )

    def build_dedup_columns(match: Column) -> dict[str, Column]:
        result = map_text_batches(
            partial(_remove_repeated_spans, window),
            _DEDUP_RESULT_SCHEMA,
            "text",
            match["hits"],
            match["unique"],
        )
        return {name: result[name] for name in ("text", "n_words", "n_removed")} | {
            "removed_spans": result["spans"]
        }

    return with_lookup_columns(docs, join_keys, matches_df, build_dedup_columns)


def _block_length(window: int) -> int:
    return (window + 1) // 2


def _find_anchor_hits(keyed_df: DataFrame, window: int) -> DataFrame:
    """Return ``hits`` per ``doc``: a superset of the word positions at which a duplicated anchor starts."""
    texts = keyed_df.select("doc", "text")
    route = parcels.Route.for_texts(texts)

    def emit_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches, parcels.BATCH_BYTES):
            yield _build_probes(batch, _block_length(window), route)

    def match_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(_match_probes, parcels.unpack_records(batches, _PROBE_DTYPE))

    # Sort for determinism: a retried task must form the same batches and produce the same shuffle output.
    packed_df = texts.sortWithinPartitions("doc", "text").mapInArrow(
        emit_probes, parcels.PARCEL_SCHEMA
    )
    hits = route.deliver(packed_df, _PROBE_DTYPE, match_buckets, "doc bigint, at int")
    return hits.groupBy("doc").agg(F.collect_set("at").alias("hits"))


def _build_probes(
    batch: pa.RecordBatch, block_length: int, route: parcels.Route
) -> pa.RecordBatch:
    """Build a probe for every n-gram of ``block_length`` words and pack the probes by bucket.

    An n-gram repeated within the batch is already a known hit. To avoid skew from frequent passages, only
    its first occurrence goes to the n-gram's bucket, and the rest are partitioned by document.
    """
    words = Words(batch["text"])
    row, pos = expand_runs(np.maximum(words.counts - block_length + 1, 0))
    hashes = rolling_hashes(words.hashes(), words.bounds[row] + pos, block_length)
    codes, unique_hashes = pd.factorize(hashes)
    is_anchor = np.zeros(len(unique_hashes), bool)
    is_anchor[codes[pos % block_length == 0]] = True
    duplicate_idx = np.flatnonzero(~_first_occurrence_indices(codes))

    probes = np.empty(len(codes), _PROBE_DTYPE)
    probes["fingerprint"], probes["at"], probes["doc"] = (
        hashes,
        pos,
        batch["doc"].to_numpy()[row],
    )
    probes["anchor"], probes["known_hit"] = (
        is_anchor[codes],
        np.bincount(codes)[codes] > 1,
    )
    probes["fingerprint"][duplicate_idx], probes["anchor"][duplicate_idx] = 0, False
    hashes[duplicate_idx] = mix64(probes["doc"][duplicate_idx])
    return route.pack(
        probes, (hashes >> np.uint64(32)).astype(np.uint32) % np.uint32(route.buckets)
    )


def _match_probes(probes: np.ndarray) -> pa.RecordBatch:
    """Index one bucket's anchors and look up every probe. An anchor's self-match does not count as a hit."""
    anchors = pd.Index(pd.unique(probes["fingerprint"][probes["anchor"]]))
    anchor_ids = anchors.get_indexer(np.ascontiguousarray(probes["fingerprint"])) + 1
    hits = probes[
        probes["known_hit"]
        | ((anchor_ids > 0) & (np.bincount(anchor_ids)[anchor_ids] > 1))
    ]
    return pa.record_batch({"doc": hits["doc"].copy(), "at": hits["at"].copy()})


def _extend_hits(keyed_df: DataFrame, hits: DataFrame, window: int) -> DataFrame:
    """For each text with hits, return its ``hits`` and the starts of the surrounding windows that are ``unique``."""
    candidates_df = stage(keyed_df.join(hits, "doc"))
    route = parcels.Route.for_texts(candidates_df)

    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches, parcels.BATCH_BYTES):
            windows = _merged(_hash_windows(batch, window))
            yield route.pack(windows, windows["high"] % np.uint64(route.buckets))

    def find_unique_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for windows in map(_merged, parcels.unpack_records(batches, _WINDOW_DTYPE)):
            yield pa.record_batch(
                {
                    name: windows[name][~windows["repeats"]]
                    for name in ("doc", "version", "at")
                }
            )

    packed_df = candidates_df.mapInArrow(emit_windows, parcels.PARCEL_SCHEMA)
    unique_df = route.deliver(
        packed_df,
        _WINDOW_DTYPE,
        find_unique_windows,
        "doc bigint, version bigint, at int",
    )
    unique_df = unique_df.groupBy("doc", "version").agg(
        F.collect_list("at").alias("unique")
    )
    return (
        candidates_df.drop("text")
        .distinct()
        .join(unique_df, ["doc", "version"], "left")
    )


def _hash_windows(batch: pa.RecordBatch, window: int) -> np.ndarray:
    words = Words(batch["text"])
    starts = np.flatnonzero(_hit_window_mask(words, batch["hits"], window))
    hashes = words.hashes()
    row = np.searchsorted(words.bounds, starts, "right") - 1
    windows = np.zeros(len(starts), _WINDOW_DTYPE)
    windows["high"], windows["low"] = (
        rolling_hashes(hashes, starts, window, lane) for lane in (0, 1)
    )
    windows["doc"], windows["version"] = (
        batch[name].to_numpy()[row] for name in ("doc", "version")
    )
    windows["at"] = starts - words.bounds[row]
    return windows


def _merged(windows: np.ndarray) -> np.ndarray:
    """Deduplicate windows by fingerprint, setting ``repeats`` on those that had duplicates."""
    high, low = (
        pd.factorize(np.ascontiguousarray(windows[field]))[0]
        for field in ("high", "low")
    )
    codes, _ = pd.factorize(high * len(windows) + low)
    deduped = windows.compress(_first_occurrence_indices(codes))
    deduped["repeats"] |= np.bincount(codes) > 1
    return deduped


def _first_occurrence_indices(codes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of each code's first occurrence. Codes must be numbered in order of appearance."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _hit_window_mask(words: Words, hits: pa.ListArray, window: int) -> np.ndarray:
    """Return a mask over the batch's words that marks the start of every window containing a hit."""
    row, pos = explode_lists(hits)
    min_start = np.maximum(pos - (window - _block_length(window)), 0)
    max_start = np.minimum(pos, words.counts[row] - window)
    valid = min_start <= max_start
    offset = words.bounds[row]
    return coverage_mask(
        (offset + min_start)[valid], (offset + max_start + 1)[valid], len(words)
    )


def _remove_repeated_spans(
    window: int, texts: pa.Array, hits: pa.ListArray, unique: pa.ListArray
) -> pa.StructArray:
    words = Words(texts)
    is_repeated = _hit_window_mask(words, hits, window)
    row, pos = explode_lists(unique)
    is_repeated[words.bounds[row] + pos] = False
    window_starts = np.flatnonzero(is_repeated)
    is_removed = coverage_mask(window_starts, window_starts + window, len(words))

    row, starts, ends = words.stretches(is_removed)
    spans = pa.StructArray.from_arrays(
        [starts - words.bounds[row], ends - starts], ["first", "words"]
    )
    fields = {
        "text": words.without(is_removed),
        "n_words": words.counts,
        "n_removed": np.bincount(row, ends - starts, len(texts)).astype(np.int64),
        "spans": to_list_array(spans, np.bincount(row, minlength=len(texts))),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
