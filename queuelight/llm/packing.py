"""Conflict-constrained best-fit packing of documents into training sequences.

Each document is placed in the fullest bin that has enough space and contains neither its source nor its
duplicate cluster. Open bins are ordered by remaining capacity and carry a bitmap of the sources
and clusters they contain. The search scans bins in that order until it finds a compatible one,
pruning any range of bins that all share a conflict.

The most frequent source is placed first, since each of its documents needs a separate bin. The remaining
documents then fill those bins in descending order of length.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelight.workspace import stage

_PLACEMENT_SCHEMA = "bin_id bigint, bin_offset bigint, bin_tokens bigint"
_SORT_KEYS = [
    ("n_tokens", "descending"),
    *((name, "ascending") for name in ("doc_id", "piece", "source", "cluster")),
]


def pack_documents(
    docs: DataFrame,
    capacity: int,
    tokens: Column | str = "n_tokens",
    source: Column | str = "source",
    cluster: Column | str = "component_id",
    shard_pieces: int = 20_000,
) -> DataFrame:
    """Pack all ``tokens`` of every document into bins of size ``capacity``, returning one row per document piece.

    Only documents longer than a bin are split, into full-size pieces and a remainder. No bin contains two pieces
    with the same ``source`` or ``cluster``. Pieces are hash-partitioned into shards of about ``shard_pieces``, so
    that each shard has the same source distribution, and the shards are packed independently.

    The output columns are ``doc_id``, ``source``, ``cluster`` (both cast to string), ``piece`` (0-based),
    ``doc_offset``, ``n_tokens``, ``bin_id``, ``bin_offset`` and ``bin_tokens`` (the bin's total). A null source or
    cluster never conflicts. A document with a null, zero or negative token count gets one row with a null bin.
    Duplicate rows are packed separately, and ties are broken by ``doc_id``, so the result is independent of input order.
    Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("a bin must have room for a token")
    input_df = docs.select("doc_id", source, cluster, tokens).toDF(
        "doc_id", "source", "cluster", "tokens"
    )
    doc_length = F.greatest(F.col("tokens").cast("bigint"), F.lit(0))
    piece_indices = F.sequence(
        F.lit(0), F.greatest(F.ceil(doc_length / capacity) - 1, F.lit(0))
    )
    doc_offset = F.col("piece") * capacity
    pieces_df = stage(
        input_df.withColumn("piece", F.explode(piece_indices)).select(
            "doc_id",
            F.col("source").cast("string"),
            F.col("cluster").cast("string"),
            "piece",
            doc_offset.alias("doc_offset"),
            F.least(doc_length - doc_offset, F.lit(capacity)).alias("n_tokens"),
        )
    )
    num_shards = max(math.ceil(pieces_df.count() / shard_pieces), 1)

    def pack_shard(shard: pa.Table) -> pa.Table:
        base_bin_id = shard["shard"][0].as_py() << 32
        shard = shard.drop_columns("shard").sort_by(_SORT_KEYS)
        source_codes = _dictionary_encode(shard["source"])
        shard = shard.take(
            np.argsort(
                source_codes != np.bincount(source_codes, source_codes > 0).argmax(),
                kind="stable",
            )
        )
        sizes = shard["n_tokens"].to_numpy()
        bins, offsets = best_fit(
            sizes.tolist(),
            _conflict_bitmaps(shard["source"], shard["cluster"]),
            capacity,
        )
        placement_columns = {
            "bin_id": base_bin_id + bins,
            "bin_offset": offsets,
            "bin_tokens": np.bincount(bins, sizes)[bins],
        }
        for name, values in placement_columns.items():
            shard = shard.append_column(
                name, pa.array(values.astype(np.int64), mask=sizes == 0)
            )
        return shard

    sharded_df = pieces_df.withColumn(
        "shard", F.pmod(F.xxhash64(*pieces_df.columns), F.lit(num_shards))
    )
    return sharded_df.groupBy("shard").applyInArrow(
        pack_shard, f"{pieces_df.schema.toNullable().toDDL()}, {_PLACEMENT_SCHEMA}"
    )


def best_fit(
    sizes: Sequence[int], bitmaps: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in order and return each item's bin ID and offset. Items conflict if their bitmaps intersect."""
    open_bins, num_bins = _OpenBinIndex(capacity), 0
    bins, offsets = np.zeros((2, len(sizes)), np.int64)
    for item_idx, (size, bitmap) in enumerate(zip(sizes, bitmaps, strict=True)):
        if size:
            remaining, bin_id, bin_bitmap = open_bins.take_tightest(size, bitmap) or (
                capacity,
                num_bins,
                0,
            )
            num_bins += bin_id == num_bins
            bins[item_idx], offsets[item_idx] = bin_id, capacity - remaining
            if remaining > size:
                open_bins.put(remaining - size, bin_id, bin_bitmap | bitmap)
    return bins, offsets


class _OpenBinIndex:
    """An index of open bins, bucketed by remaining capacity (``shelves``), with a segment tree over the buckets.

    Each tree node stores the bitwise AND of all bin bitmaps below it, and each bin stores the prefix AND
    of its bucket up to and including itself. Empty nodes have all bits set.
    """

    _NO_BINS = -1

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.shared = [self._NO_BINS] * (2 * self.width)
        self.shelves: dict[int, list[tuple[int, int, int]]] = {}

    def put(self, remaining: int, bin_id: int, bitmap: int) -> None:
        self._restack(remaining, [(bin_id, bitmap)])

    def take_tightest(self, size: int, bitmap: int) -> tuple[int, int, int] | None:
        """Remove the best-fitting compatible bin and return its remaining capacity, ID and bitmap, or None if none fits."""
        node = self.width + size
        while True:
            if self.shared[node] != self._NO_BINS and not self.shared[node] & bitmap:
                if node < self.width:
                    node *= 2
                    continue
                if best_bin := self._take_from(node - self.width, bitmap):
                    return best_bin
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1

    def _take_from(self, remaining: int, bitmap: int) -> tuple[int, int, int] | None:
        bucket = self.shelves[remaining]
        for i in reversed(range(len(bucket))):
            bin_id, bin_bitmap, common_bits = bucket[i]
            if common_bits & bitmap:
                break
            if not bin_bitmap & bitmap:
                trailing_bins = [entry[:2] for entry in bucket[i + 1 :]]
                del bucket[i:]
                self._restack(remaining, trailing_bins)
                return remaining, bin_id, bin_bitmap
        return None

    def _restack(self, remaining: int, bins: list[tuple[int, int]]) -> None:
        bucket = self.shelves.setdefault(remaining, [])
        for bin_id, bitmap in bins:
            bucket.append(
                (bin_id, bitmap, bitmap & bucket[-1][2] if bucket else bitmap)
            )
        node = self.width + remaining
        self.shared[node] = bucket[-1][2] if bucket else self._NO_BINS
        while node := node >> 1:
            self.shared[node] = self.shared[2 * node] & self.shared[2 * node + 1]


def _conflict_bitmaps(*columns: pa.ChunkedArray) -> list[int]:
    """Return a bitmap per row with one bit set for its value in each column. Null and unique values need no bit."""
    bitmaps, num_bits = [0] * len(columns[0]), 0
    for column in columns:
        codes = _dictionary_encode(column)
        is_duplicated = np.bincount(codes) > 1
        is_duplicated[0] = False
        bit_positions = num_bits + np.cumsum(is_duplicated) - 1
        for row in np.flatnonzero(is_duplicated[codes]).tolist():
            bitmaps[row] |= 1 << int(bit_positions[codes[row]])
        num_bits += int(is_duplicated.sum())
    return bitmaps


def _dictionary_encode(column: pa.ChunkedArray) -> np.ndarray:
    """Encode each distinct value as an integer starting at 1, with 0 for null."""
    return (
        pc.fill_null(column.combine_chunks().dictionary_encode().indices, -1).to_numpy()
        + 1
    )
