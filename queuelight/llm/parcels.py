"""Compressed shuffle for workloads that emit one small record per word of a corpus.

Shuffling such records as rows would take several times the size of the corpus. Instead, each batch emits
one row per bucket, holding a block of records (the ``parcel`` column) that is byte-transposed and compressed.

A large corpus has more buckets than a batch has records, so its blocks are shuffled in multiple hops. Each
intermediate relay serves a range of buckets and repacks the blocks it receives from many upstream tasks.
This bounds the number of blocks per batch, which keeps them large at any corpus size.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Blocks sent to a relay also store each record's destination bucket in ``onward``.
PARCEL_SCHEMA = "bucket int, records int, parcel binary, onward binary"
BATCH_BYTES = 4 << 20

_BUCKET_BYTES = 4 << 20
_BUCKETS_PER_CORE = 4
_RELAY_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class Route:
    """A multi-hop shuffle plan that routes records to ``buckets`` buckets, with at most ``fan_out`` targets per hop."""

    buckets: int
    fan_out: int = 2048

    @classmethod
    def for_texts(cls, docs: DataFrame) -> "Route":
        """Create a route sized so that each bucket covers a few megabytes of ``text``, regardless of corpus size."""
        text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        cores = docs.sparkSession.sparkContext.defaultParallelism
        return cls(
            max(math.ceil(text_bytes / _BUCKET_BYTES), _BUCKETS_PER_CORE * cores)
        )

    @property
    def spans(self) -> list[int]:
        """The number of buckets served by one receiver at each hop."""
        num_hops = max(math.ceil(math.log(self.buckets, self.fan_out)), 1)
        branching_factor = math.ceil(self.buckets ** (1 / num_hops))
        return [branching_factor**hop for hop in reversed(range(num_hops))]

    def pack(self, records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
        """Pack the structured array ``records`` into compressed blocks for the first hop."""
        return _pack_records(records, buckets, self.spans[0])

    def deliver(
        self,
        packed_df: DataFrame,
        dtype: np.dtype,
        process_bucket: Callable,
        schema: str,
    ) -> DataFrame:
        """Shuffle the blocks to their buckets and call ``process_bucket`` with each bucket's batches."""
        for span in self.spans[1:]:
            packed_df = packed_df.groupBy("bucket").applyInArrow(
                _make_relay(dtype, span), PARCEL_SCHEMA
            )
        return packed_df.groupBy("bucket").applyInArrow(process_bucket, schema)


def unpack_records(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype, at_once: float = math.inf
) -> Iterator[np.ndarray]:
    """Decompress blocks into arrays of about ``at_once`` records each, or into a single array by default."""
    return (
        records
        for (records,) in _deserialize_parcels(batches, {"parcel": dtype}, at_once)
    )


def _make_relay(
    dtype: np.dtype, span: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records, buckets in _deserialize_parcels(
            batches, {"parcel": dtype, "onward": np.dtype("i4")}, _RELAY_BATCH_SIZE
        ):
            yield _pack_records(records, buckets, span)

    return repack


def _pack_records(
    records: np.ndarray, buckets: np.ndarray, span: int
) -> pa.RecordBatch:
    """Pack records into one compressed block per non-empty range of ``span`` buckets.

    Each range has as many relays as buckets. The relay is chosen by partition ID, so it is stable across task retries.
    """
    range_ids = buckets // span if span > 1 else buckets
    range_ids = range_ids.astype(np.min_scalar_type(range_ids.max(initial=0)))
    order = np.argsort(range_ids, kind="stable")
    range_ids = range_ids[order].astype(np.int32)
    range_starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
    compress = partial(pa.Codec("zstd", 1).compress, asbytes=True)

    def compress_blocks(values: np.ndarray) -> pa.Array:
        byte_matrix = (
            values.take(order).view(np.uint8).reshape(len(order), values.itemsize)
        )
        return pa.array(
            [
                compress(np.ascontiguousarray(rows.T))
                for rows in np.split(byte_matrix, range_starts)[1:]
            ],
            pa.binary(),
        )

    task_context = TaskContext.get()
    return pa.record_batch(
        {
            "bucket": range_ids[range_starts] * span
            + (task_context.partitionId() % span if task_context else 0),
            "records": np.diff(range_starts, append=len(order)).astype(np.int32),
            "parcel": compress_blocks(records),
            "onward": (
                compress_blocks(buckets.astype(np.int32))
                if span > 1
                else pa.nulls(len(range_starts), pa.binary())
            ),
        }
    )


def _deserialize_parcels(
    batches: Iterable[pa.RecordBatch], dtypes: dict[str, np.dtype], at_once: float
) -> Iterator[list]:
    """Decompress the columns named in ``dtypes``, yielding about ``at_once`` records at a time."""
    codec = pa.Codec("zstd")
    buffers = {name: [] for name in dtypes}
    num_buffered = 0

    def flush() -> list[np.ndarray]:
        arrays = [
            np.concatenate(buffers[name]).view(dtype).ravel()
            for name, dtype in dtypes.items()
        ]
        buffers.update({name: [] for name in dtypes})
        return arrays

    for batch in batches:
        for count, *blocks in zip(
            batch["records"].to_pylist(), *map(batch.column, dtypes), strict=True
        ):
            for (name, dtype), block in zip(dtypes.items(), blocks, strict=True):
                byte_planes = codec.decompress(
                    block.as_buffer(), count * dtype.itemsize, asbytes=True
                )
                buffers[name].append(
                    np.ascontiguousarray(
                        np.frombuffer(byte_planes, np.uint8).reshape(-1, count).T
                    )
                )
            num_buffered += count
            if num_buffered >= at_once:
                yield flush()
                num_buffered = 0
    if num_buffered:
        yield flush()
