"""Hard negative mining for contrastive training: find rows with a different label that score close to a positive.

The vectors are staged once, sorted by descending norm, and never shuffled again. Anchors are broadcast
in blocks of bounded size. Each task splits its rows into the buckets defined in
:mod:`queuelight.llm.length_buckets` and returns only its local top-k per anchor. The first pass finds
the positives, whose scores define the score bands that the second pass searches for negatives.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelight.llm.length_buckets import (
    HIGHEST,
    LOWEST,
    BandSearch,
    Labelled,
    LengthBucket,
)
from queuelight.llm.vectors import (
    ROUNDING_TOLERANCE,
    to_matrix,
    quantise,
    prepare_vectors,
)
from queuelight.operators.windows import with_global_row_number
from queuelight.workspace import stage, run_staged, stage_batches

BLOCK_BYTES = 16 << 20

_MINED_SCHEMA = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
# Task output: a candidate's ID and score, plus the anchor and positive that define its band.
_CANDIDATE_COLUMNS = ("anchor_id", "positive_id", "positive_score", "id", "score")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    band: tuple[float, float] = (0.3, 0.9),
    scale: int = 256,
    bucket_rows: int = 4096,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """For each of an anchor's top ``positives``, return the top ``negatives`` within a ``band`` of that positive's score.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``. Each component x is quantised to floor(``scale`` * x),
    and a row's score is its exact integer inner product with the anchor. Rows are ranked by descending score, then
    ascending ID. Positives are the other rows with the anchor's label. Negatives have a different label and a score
    between the two ``band`` fractions of the positive's score, inclusive; the upper bound filters out mislabelled
    positives. The output columns are ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Only labelled rows accepted by :func:`prepare_vectors` are used, including zero vectors. If fewer rows match than
    requested, all are returned. A positive with a score below zero has an empty band, and empty input returns no rows.
    A score that overflows 64 bits raises an error. Anchors are broadcast ``block_bytes`` at a time, and a bucket holds
    at most ``bucket_rows`` rows; neither setting affects the result.
    """
    if min(positives, negatives, bucket_rows) < 1 or not 0 <= band[0] <= band[1] <= 1:
        raise ValueError(
            "the counts must be at least 1, and the band must run upwards between 0 and 1"
        )
    spark = embeddings.sparkSession
    min_ratio, max_ratio = (
        Fraction(ratio).limit_denominator(1_000_000) for ratio in band
    )
    labelled_df = embeddings.filter(F.col("label").isNotNull()).select(
        "vec_id",
        quantise("embedding", scale).alias("embedding"),
        F.xxhash64("label").alias("label"),
        is_anchor.alias("is_anchor"),
    )

    def mine_blocks() -> Iterator[DataFrame]:
        vectors_df, dimension = prepare_vectors(
            labelled_df, keep=["label", "is_anchor"]
        )
        sorted_df = _store_by_descending_norm(vectors_df.drop("is_anchor"))
        block_rows = max(
            block_bytes // (8 * (dimension + 2 * positives * (negatives + 2))), 1
        )
        for anchors in _iter_anchor_blocks(vectors_df.filter("is_anchor"), block_rows):
            unbounded_bands = np.tile([LOWEST, HIGHEST, 0, 0], (len(anchors.ids), 1, 1))
            with _top_k_per_band(
                sorted_df, bucket_rows, anchors, unbounded_bands, True, positives
            ) as top_k_df:
                top_positives = top_k_df.toArrow()
            bands = np.tile([HIGHEST, LOWEST, 0, 0], (len(anchors.ids), positives, 1))
            scores = top_positives["score"].to_pylist()
            score_bounds = [math.ceil(min_ratio * s) for s in scores], [
                math.floor(max_ratio * s) for s in scores
            ]
            anchor_idx = np.searchsorted(
                anchors.ids, top_positives["anchor_id"].to_numpy()
            )
            bands[anchor_idx, top_positives["rank"].to_numpy() - 1] = np.array(
                [*score_bounds, top_positives["id"].to_numpy(), scores], np.int64
            ).T
            with _top_k_per_band(
                sorted_df, bucket_rows, anchors, bands, False, negatives
            ) as top_k_df:
                yield top_k_df.withColumnsRenamed(
                    {"id": "negative_id", "score": "negative_score"}
                )

    return run_staged(spark, lambda: stage_batches(spark, _MINED_SCHEMA, mine_blocks()))


def _store_by_descending_norm(vectors_df: DataFrame) -> DataFrame:
    """Stage the vectors by descending L2 norm (``length``). The ID tiebreaker spreads duplicate vectors across files."""
    squared_norm = F.aggregate(
        F.col("vector").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    return stage(
        vectors_df.withColumn("length", F.sqrt(squared_norm)).orderBy(
            F.desc("length"), "id"
        )
    )


def _iter_anchor_blocks(anchors: DataFrame, block_rows: int) -> Iterator[Labelled]:
    """Yield the anchors in ID order, in blocks of at most ``block_rows``."""
    numbered_df = stage(with_global_row_number(anchors, ["id"], "number"))
    for start in range(1, numbered_df.count() + 1, block_rows):
        yield _to_labelled(
            numbered_df.filter(F.col("number").between(start, start + block_rows - 1))
            .toArrow()
            .sort_by("id")
        )


@contextmanager
def _top_k_per_band(
    stored: DataFrame,
    bucket_rows: int,
    anchors: Labelled,
    bands: np.ndarray,
    own_label: bool,
    k: int,
) -> Iterator[DataFrame]:
    """Yield the top ``k`` rows per band with their ``rank``. The result must be consumed before the context exits.

    ``bands`` is indexed by anchor and band, and holds (min score, max score, positive ID, positive score).
    """
    broadcast = stored.sparkSession.sparkContext.broadcast(
        (anchors.ids, anchors.labels, anchors.matrix, bands)
    )

    def search_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, matrix, band_specs = broadcast.value
        search = BandSearch(
            Labelled(ids, labels, matrix),
            band_specs[..., 0],
            band_specs[..., 1],
            own_label,
            k,
        )
        for batch in filter(len, batches):
            for bucket in LengthBucket.cut(_to_labelled(batch), bucket_rows):
                search.visit(bucket)
        anchor_idx, band_idx, candidate_ids, scores = search.found()
        yield pa.record_batch(
            [
                ids[anchor_idx],
                band_specs[anchor_idx, band_idx, 2],
                band_specs[anchor_idx, band_idx, 3],
                candidate_ids,
                scores,
            ],
            _CANDIDATE_COLUMNS,
        )

    # Filter on norm to skip files whose vectors are too small to reach any band in this block.
    min_scores = bands[..., 0].min(
        axis=1, where=bands[..., 0] <= bands[..., 1], initial=HIGHEST
    )
    norm_filter = F.col("length") >= float(
        (min_scores / np.maximum(anchors.lengths, 1)).min()
    ) * (1 - ROUNDING_TOLERANCE)
    candidates_df = stored.filter(norm_filter).mapInArrow(
        search_buckets, ", ".join(f"{name} bigint" for name in _CANDIDATE_COLUMNS)
    )
    rank_window = Window.partitionBy("anchor_id", "positive_id").orderBy(
        F.desc("score"), "id"
    )
    try:
        yield candidates_df.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= k
        )
    finally:
        broadcast.destroy()


def _to_labelled(rows: pa.Table | pa.RecordBatch) -> Labelled:
    return Labelled(
        np.asarray(rows["id"]), np.asarray(rows["label"]), to_matrix(rows["vector"])
    )
