"""Shared vector search utilities: input validation, size-bounded sharding of cells, exact reranking and top-k merge."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelight.llm.arrays import counts_to_offsets, expand_runs, to_list_array
from queuelight.operators.windows import with_global_row_number
from queuelight.workspace import stage

_SHARD_BYTES = 64 << 20
_QUERY_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 8192
# Limits the number of (query, cell) pairs evaluated when routing one block of queries.
_ROUTED_PAIRS = 1 << 22
_MAX_COMPONENT = 1e150
# Well above the relative rounding error of a double-precision inner product.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Vectors:
    """A batch of vectors, one per matrix row. ``floors`` holds an optional minimum score for each query."""

    ids: np.ndarray
    matrix: np.ndarray
    floors: np.ndarray | None = None

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> "Vectors":
        floors = np.asarray(rows["floor"]) if "floor" in rows.schema.names else None
        return cls(np.asarray(rows["id"]), to_matrix(rows["vector"]), floors)

    def __getitem__(self, rows: np.ndarray | slice) -> "Vectors":
        return Vectors(
            self.ids[rows],
            self.matrix[rows],
            None if self.floors is None else self.floors[rows],
        )


@dataclass(frozen=True)
class Matches:
    """Search results as parallel arrays: query row index within the block, candidate id and exact inner product."""

    rows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def best(self, k: int) -> "Matches":
        """Return the top ``k`` matches per query by descending score, breaking ties by the smaller id."""
        order = np.lexsort((self.ids, -self.scores, self.rows))
        top_k = order[expand_runs(np.bincount(self.rows))[1] < k]
        return Matches(self.rows[top_k], self.ids[top_k], self.scores[top_k])

    @classmethod
    def united(cls, parts: Sequence["Matches"]) -> "Matches":
        return cls(
            *(
                np.concatenate([getattr(part, name) for part in parts])
                for name in ("rows", "ids", "scores")
            )
        )


# Takes a cell id and a batch of the cell's vectors, and returns a function that searches them for a block of queries.
CellSearch = Callable[[int, Vectors], Callable[[Vectors], Matches]]
# Takes a block of queries and returns a (query, cell) boolean mask of the cells that each query probes.
Routing = Callable[[Vectors], np.ndarray]


def prepare_vectors(
    rows: DataFrame, dimension: int | None = None, keep: Sequence[str] = ()
) -> tuple[DataFrame, int]:
    """Return the staged ``id``, ``vector`` and ``keep`` columns of the valid rows, and the vector dimension.

    Rows are dropped if ``vec_id`` is null, or if ``embedding`` is null, empty or contains a null or non-finite
    component. Duplicate ids keep their greatest vector. Integer components stay integers; all others are cast
    to double. Raises ``ValueError`` if the dimensions differ from each other or from ``dimension``, and
    ``OverflowError`` if the square of a component is close to the largest double.
    """
    is_integral = rows.schema["embedding"].dataType.elementType.typeName() in (
        "byte",
        "short",
        "integer",
        "long",
    )
    vector = F.col("embedding").cast(
        "array<bigint>" if is_integral else "array<double>"
    )
    is_finite = F.forall(vector.cast("array<double>"), lambda x: F.abs(x) < math.inf)
    valid_df = rows.filter(
        F.col("vec_id").isNotNull() & (F.size(vector) > 0) & is_finite
    )
    by_id = valid_df.groupBy(F.col("vec_id").cast("bigint").alias("id"))
    vectors = stage(
        by_id.agg(F.max(F.struct(vector.alias("vector"), *keep)).alias("row")).select(
            "id", "row.*"
        )
    )

    size = F.size("vector")
    doubles = F.col("vector").cast("array<double>")
    max_abs = F.max(F.greatest(F.array_max(doubles), -F.array_min(doubles)))
    *sizes, max_abs = vectors.agg(F.min(size), F.max(size), max_abs).first()
    dimensions = sorted({*sizes, dimension} - {None})
    if len(dimensions) > 1:
        raise ValueError(
            f"vectors of {' and '.join(map(str, dimensions))} components cannot be compared"
        )
    if (max_abs or 0) > _MAX_COMPONENT:
        raise OverflowError(f"a component of {max_abs:g} is too large to multiply")
    return vectors, dimensions[0] if dimensions else 1


def quantise(embedding: Column | str, scale: int) -> Column:
    """Quantise each component x to floor(``scale`` * x). Non-finite values become null; 64-bit overflow raises."""

    def quantise_component(component: Column) -> Column:
        value = component.cast("double")
        overflow = F.raise_error(
            F.format_string("a component does not fit 64 bits once scaled: %s", value)
        )
        return F.when(F.abs(scale * value) < 2.0**63, F.floor(scale * value)).when(
            F.abs(value) < math.inf, overflow
        )

    return F.transform(embedding, quantise_component)


def check_score_overflow(scores: np.ndarray, approx_scores: np.ndarray) -> np.ndarray:
    """Return ``scores``, raising if an integer score overflowed and so is far from its double-precision estimate."""
    if scores.dtype.kind == "i" and (np.abs(approx_scores - scores) > 2.0**62).any():
        raise OverflowError("an inner product does not fit 64 bits")
    return scores


def sample_vectors(vectors: DataFrame, rows: int, dimension: int) -> Vectors:
    """Collect a deterministic sample of at most ``rows`` vectors, selected by the hash of their id."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(rows).toArrow()
    return (
        Vectors.of(sample)
        if sample.num_rows
        else Vectors(np.empty(0, np.int64), np.empty((0, dimension)))
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def best_matches(queries: Vectors, candidates: Vectors, k: int) -> Matches:
    """Return the top ``k`` candidates for each query, excluding self-matches.

    A matrix product builds a shortlist, which is then rescored component by component in the
    vectors' own dtype, so equal vectors tie exactly and scores do not depend on batching.
    """
    left = queries.matrix.astype(np.float64)
    right = candidates.matrix.astype(np.float64, copy=False)
    approx_scores = left @ right.T
    approx_scores[queries.ids[:, None] == candidates.ids] = -np.inf
    threshold = (
        np.partition(approx_scores, -k, axis=1)[:, -k]
        if len(right) >= k
        else np.full(len(left), -np.inf)
    )
    threshold = (
        threshold if queries.floors is None else np.maximum(threshold, queries.floors)
    )
    tolerance = (
        ROUNDING_TOLERANCE
        * np.linalg.norm(left, axis=1)
        * np.linalg.norm(right, axis=1).max(initial=0)
    )
    rows, columns = np.nonzero(
        approx_scores
        >= np.maximum(threshold - tolerance, np.finfo(np.float64).min)[:, None]
    )
    scores = np.zeros(len(rows), np.result_type(queries.matrix, candidates.matrix))
    for component in range(left.shape[1]):
        scores += (
            queries.matrix[rows, component] * candidates.matrix[columns, component]
        )
    return Matches(
        rows,
        candidates.ids[columns],
        check_score_overflow(scores, approx_scores[rows, columns]),
    ).best(k)


@dataclass(frozen=True)
class Cells:
    """A staged index table of ``id``, ``vector`` and ``cell``, with a zero-based row ``number`` in cell order.

    Every ``shard_rows`` consecutive rows form a shard, which holds several small cells or part of a large one.
    """

    table: DataFrame
    sizes: np.ndarray
    shard_rows: int

    @classmethod
    def store(
        cls,
        numbered_df: DataFrame,
        num_cells: int,
        dimension: int,
        shard_rows: int | None,
    ) -> "Cells":
        """Stage the index. By default shards fill the per-task memory budget, unless that would leave cores idle."""
        table = stage(numbered_df)
        cell_counts = table.groupBy("cell").count().toArrow()
        sizes = np.bincount(
            cell_counts["cell"].to_numpy(), cell_counts["count"].to_numpy(), num_cells
        ).astype(np.int64)
        rows_per_core = (
            int(sizes.sum()) // table.sparkSession.sparkContext.defaultParallelism
        )
        return cls(
            table,
            sizes,
            shard_rows or min(_SHARD_BYTES // (8 * dimension), rows_per_core) + 1,
        )

    def search(
        self, queries: DataFrame, routing: Routing, search_cell: CellSearch, k: int
    ) -> DataFrame:
        """Route each query (``id``, ``vector``, ``floor``) to its cells and return its top ``k`` matches per shard.

        Each block of queries sends one packet per shard, which contains a query only once however many of the
        shard's cells it probes. A task keeps one shard in memory at a time and streams the packets against it.
        """
        sizes, shard_rows = self.sizes, self.shard_rows

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block_size = _ROUTED_PAIRS // len(sizes) + 1
            for block in (
                batch.slice(start, block_size)
                for batch in batches
                for start in range(0, len(batch), block_size)
            ):
                yield from _build_query_packets(
                    query_block := Vectors.of(block),
                    routing(query_block),
                    sizes,
                    shard_rows,
                )

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            searches = {}
            for (_, is_query), runs in groupby(
                _split_by_key(batches), lambda run: run[0]
            ):
                if not is_query:
                    searches = _build_cell_searches(
                        pa.Table.from_batches([rows for _, rows in runs]), search_cell
                    )
                else:
                    yield from (
                        _search_packet(packet, searches, k)
                        for _, rows in runs
                        for packet in rows["packet"]
                    )

        query_type, index_type = (
            df.schema["vector"].dataType.elementType for df in (queries, self.table)
        )
        score_type = query_type.simpleString() if query_type == index_type else "double"
        query_fields = f"ids: array<bigint>, matrix: array<{query_type.simpleString()}>, floors: array<double>"
        packets = queries.mapInArrow(
            route_queries,
            f"shard int, packet struct<{query_fields}, rows: array<int>, cells: array<int>>",
        )
        index_df = self.table.select(
            F.expr(f"int(number div {shard_rows}) AS shard"), "cell", "id", "vector"
        )
        combined_df = index_df.unionByName(
            packets, allowMissingColumns=True
        ).withColumn("asks", F.col("packet").isNotNull())
        num_shards = max(-(-int(sizes.sum()) // shard_rows), 1)
        sorted_df = combined_df.repartitionById(
            num_shards, "shard"
        ).sortWithinPartitions("shard", "asks", "cell")
        return sorted_df.mapInArrow(
            search_shards, f"query_id bigint, vec_id bigint, score {score_type}"
        )


def with_row_number(vectors: DataFrame, *order: str) -> DataFrame:
    """Add a zero-based global row ``number``, ordered by the given columns and then by id."""
    return with_global_row_number(stage(vectors), [*order, "id"], "number").withColumn(
        "number", F.col("number") - 1
    )


def _build_query_packets(
    queries: Vectors, probe_mask: np.ndarray, sizes: np.ndarray, shard_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield one packet per probed shard, holding its queries and their (query index, cell) pairs sorted by cell."""
    offsets = counts_to_offsets(sizes)
    first_shard = offsets[:-1] // shard_rows
    last_shard = (offsets[1:] - 1) // shard_rows
    cells, rows = np.nonzero((probe_mask & (sizes > 0)).T)
    probe_idx, shard_offset = expand_runs((last_shard - first_shard + 1)[cells])
    shards = first_shard[cells[probe_idx]] + shard_offset
    order = np.argsort(shards, kind="stable")
    shard_ids, starts = np.unique(shards[order], return_index=True)
    for shard, probes in zip(
        shard_ids, np.split(probe_idx[order], starts)[1:], strict=True
    ):
        unique_rows, local_rows = np.unique(rows[probes], return_inverse=True)
        shard_queries = queries[unique_rows]
        fields = {
            "ids": shard_queries.ids,
            "matrix": shard_queries.matrix.ravel(),
            "floors": shard_queries.floors,
        }
        fields |= {
            "rows": local_rows.astype(np.int32),
            "cells": cells[probes].astype(np.int32),
        }
        packet = pa.StructArray.from_arrays(
            [to_list_array(values, [len(values)]) for values in fields.values()],
            [*fields],
        )
        yield pa.record_batch(
            {"shard": pa.array([shard], pa.int32()), "packet": packet}
        )


def _build_cell_searches(
    shard: pa.Table, search_cell: CellSearch
) -> dict[int, list[Callable[[Vectors], Matches]]]:
    vectors, (cells, sizes) = Vectors.of(shard), np.unique(
        shard["cell"], return_counts=True
    )
    searches, step = {}, _CANDIDATE_BATCH_SIZE
    for cell, (start, end) in zip(
        cells.tolist(), pairwise(counts_to_offsets(sizes)), strict=True
    ):
        searches[cell] = [
            search_cell(cell, vectors[i : min(i + step, end)])
            for i in range(start, end, step)
        ]
    return searches


def _search_packet(packet: pa.StructScalar, searches: dict, k: int) -> pa.RecordBatch:
    ids, matrix, floors, rows, cells = (
        values.values.to_numpy() for values in packet.values()
    )
    queries, results = Vectors(ids, matrix.reshape(len(ids), -1), floors), []
    probed_cells, starts = np.unique(cells, return_index=True)
    for cell, query_rows in zip(
        probed_cells.tolist(), np.split(rows, starts)[1:], strict=True
    ):
        for batch_rows in np.split(
            query_rows, range(_QUERY_BATCH_SIZE, len(query_rows), _QUERY_BATCH_SIZE)
        ):
            for matches in (search(queries[batch_rows]) for search in searches[cell]):
                results.append(
                    Matches(batch_rows[matches.rows], matches.ids, matches.scores)
                )
        if sum(len(matches.rows) for matches in results) > 8 * k * len(ids):
            results = [Matches.united(results).best(k)]
    top_k = Matches.united(results).best(k)
    return pa.record_batch(
        [ids[top_k.rows], top_k.ids, top_k.scores], ["query_id", "vec_id", "score"]
    )


def rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id``, ``score`` and any extra columns."""
    score_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(score_window).alias("rank")
    return matches.select("query_id", rank, *matches.drop("query_id").columns).filter(
        F.col("rank") <= k
    )


def _split_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
    for batch in batches:
        keys = np.column_stack([np.asarray(batch[name]) for name in ("shard", "asks")])
        starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1))
        for start, end in zip(starts, [*starts[1:], len(keys)], strict=False):
            yield tuple(keys[start].tolist()), batch[start:end]
