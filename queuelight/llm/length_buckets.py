"""Exact inner-product retrieval with length buckets (based on Teflioudi, Gemulla and Mykytiuk, "LEMP", 2015).

An inner product is the product of two L2 norms and a cosine. Within a bucket of vectors with similar norms,
an anchor's score threshold therefore translates into a cosine threshold. If that exceeds one, the bucket is
pruned. Otherwise it bounds each coordinate of a candidate's unit vector to a feasible range, which is
narrowest at the anchor's focus coordinates (those with the largest magnitude). Each bucket keeps its
members sorted by every coordinate, so a feasible range is a contiguous slice of a sorted list. Only members
within the ranges of all focus coordinates are scored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from queuelight.llm.vectors import ROUNDING_TOLERANCE, Matches, check_score_overflow

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max

_FOCUS_COORDINATES = 4
_MIN_LENGTH_RATIO = 0.9
_MIN_BUCKET_SIZE = 32
_ANCHOR_BATCH_SIZE = 32
# Larger than the rounding error of computing an angle with arccos.
_ANGLE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Labelled:
    """Integer vectors stored as matrix rows, with their ids and numerically encoded labels."""

    ids: np.ndarray
    labels: np.ndarray
    matrix: np.ndarray

    def __getitem__(self, rows: np.ndarray | slice) -> "Labelled":
        return Labelled(self.ids[rows], self.labels[rows], self.matrix[rows])

    @cached_property
    def reals(self) -> np.ndarray:
        return self.matrix.astype(np.float64)

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.linalg.norm(self.reals, axis=1)

    @cached_property
    def directions(self) -> np.ndarray:
        return self.reals / np.maximum(self.lengths, 1)[:, None]

    @cached_property
    def focus(self) -> np.ndarray:
        """The indices of each vector's largest coordinates by magnitude."""
        return np.argsort(-np.abs(self.reals), axis=1)[:, :_FOCUS_COORDINATES].copy()


class LengthBucket:
    """A bucket of vectors with similar norms. Its sorted coordinate lists are built lazily on first use."""

    def __init__(self, members: Labelled):
        self.members = members
        self.longest = members.lengths.max()
        self.shortest = members.lengths.min()

    @classmethod
    def cut(cls, vectors: Labelled, max_size: int) -> Iterator["LengthBucket"]:
        """Yield buckets in descending norm order, splitting where the norm drops by 10%, subject to size limits."""
        order = np.argsort(-vectors.lengths, kind="stable")
        negated_norms, start = -vectors.lengths[order], 0
        while start < len(order):
            num_similar = (
                np.searchsorted(
                    negated_norms, _MIN_LENGTH_RATIO * negated_norms[start], "right"
                )
                - start
            )
            size = min(max(num_similar, _MIN_BUCKET_SIZE), max_size)
            yield cls(vectors[order[start : start + size]])
            start += size

    def least_cosines(self, anchor_norms: np.ndarray, floors: np.ndarray) -> np.ndarray:
        """Return a lower bound on the cosine a member needs to reach each anchor's score threshold in ``floors``.

        A bound above one means that no member can reach the threshold.
        """
        scale = anchor_norms * np.where(floors > 0, self.longest, self.shortest)
        return (
            np.divide(
                floors, scale, out=np.where(floors > 0, np.inf, -1.0), where=scale > 0
            )
            - ROUNDING_TOLERANCE
        )

    def candidates(
        self, focus: np.ndarray, focus_values: np.ndarray, min_cosines: np.ndarray
    ) -> np.ndarray:
        """Return an anchor-by-member mask of the members within the feasible range of every ``focus`` coordinate.

        By the triangle inequality, two vectors' angles to any axis differ by at most the angle between the vectors.
        """
        sorted_values, positions = self._coordinate_lists
        axis_angles = np.arccos(np.clip(focus_values, -1, 1))
        max_angles = np.arccos(np.clip(min_cosines, -1, 1))[:, None] + _ANGLE_TOLERANCE
        lower = np.cos(np.minimum(axis_angles + max_angles, np.pi)) - _ANGLE_TOLERANCE
        upper = np.cos(np.maximum(axis_angles - max_angles, 0)) + _ANGLE_TOLERANCE
        start, end = (
            np.searchsorted(sorted_values, 4 * focus + bound).astype(np.int32)
            for bound in (lower, upper)
        )
        in_range = np.ones((len(focus), len(self.members.ids)), bool)
        for i in range(focus.shape[1]):
            position = positions[focus[:, i]]
            in_range &= (position >= start[:, i, None]) & (position < end[:, i, None])
        return in_range

    def scores(
        self, anchors: Labelled, columns: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Return the inner products of the anchors with the members at ``columns``, exact wherever ``mask`` is set."""
        float_scores = anchors.reals @ self.members.reals[columns].T
        # Below this bound, float64 represents every integer, and therefore every partial sum, exactly.
        if anchors.lengths.max() * self.longest < 2.0**52:
            return float_scores.astype(np.int64)
        return check_score_overflow(
            mask * (anchors.matrix @ self.members.matrix[columns].T),
            mask * float_scores,
        )

    @cached_property
    def _coordinate_lists(self) -> tuple[np.ndarray, np.ndarray]:
        """The concatenated sorted coordinate lists, and each member's position in them per coordinate.

        Each list's values are offset by 4 from the previous list's, so the concatenation stays sorted.
        """
        shifted_values = (
            self.members.directions.T
            + 4 * np.arange(self.members.matrix.shape[1])[:, None]
        )
        order = np.argsort(shifted_values, axis=1)
        positions = np.empty(order.shape, np.int32)
        np.put_along_axis(
            positions, order, np.arange(order.size).reshape(order.shape), axis=1
        )
        return np.take_along_axis(shifted_values, order, axis=1).ravel(), positions


class BandSearch:
    """Track the top ``k`` matches per anchor and score band over the buckets visited, for a batch of anchors.

    ``floors`` and ``ceilings`` are inclusive score bounds with one row per anchor and one column per band. If
    ``own_label`` is true, candidates share the anchor's label, excluding the anchor itself; otherwise they come
    from all other labels. Once a band holds ``k`` matches, its lower bound is raised to its lowest score, so
    later buckets are pruned more aggressively. ``verified`` counts the pairs that were scored.
    """

    def __init__(
        self,
        anchors: Labelled,
        floors: np.ndarray,
        ceilings: np.ndarray,
        own_label: bool,
        k: int,
    ):
        self.anchors = anchors
        self.own_label = own_label
        self.k = k
        self.floors = floors.copy()
        self.ceilings = ceilings
        self.verified = 0
        self._ids, self._scores = (
            np.zeros((*floors.shape, k), np.int64) for _ in range(2)
        )
        self._held = np.zeros(floors.shape, np.int64)
        self._focus_values = np.take_along_axis(
            anchors.directions, anchors.focus, axis=1
        )
        # Sort the anchors so that those scored in the same batch tend to share candidates.
        self._order = np.lexsort(
            (self._focus_values[:, 0] > 0, anchors.focus[:, 0], anchors.labels)
        )

    def visit(self, bucket: LengthBucket) -> None:
        is_valid = self.floors <= self.ceilings
        cosines = bucket.least_cosines(
            self.anchors.lengths,
            self.floors.min(axis=1, where=is_valid, initial=HIGHEST),
        )
        active_rows = self._order[(is_valid.any(axis=1) & (cosines <= 1))[self._order]]
        for start in range(0, len(active_rows), _ANCHOR_BATCH_SIZE):
            rows = active_rows[start : start + _ANCHOR_BATCH_SIZE]
            anchors = self.anchors[rows]
            members = bucket.members
            is_candidate = bucket.candidates(
                self.anchors.focus[rows], self._focus_values[rows], cosines[rows]
            )
            is_candidate &= (
                anchors.labels[:, None] == members.labels
            ) == self.own_label
            is_candidate &= anchors.ids[:, None] != members.ids
            if len(columns := np.flatnonzero(is_candidate.any(axis=0))):
                is_candidate = is_candidate[:, columns]
                self.verified += is_candidate.size
                scores = bucket.scores(anchors, columns, is_candidate)
                for band in range(self.floors.shape[1]):
                    in_band = (scores >= self.floors[rows, band, None]) & (
                        scores <= self.ceilings[rows, band, None]
                    )
                    self._admit(
                        rows, band, members.ids[columns], scores, is_candidate & in_band
                    )

    def found(self) -> tuple[np.ndarray, ...]:
        """Return the matches as parallel arrays: anchor index within the batch, band, id and score."""
        is_filled = np.arange(self.k) < self._held[..., None]
        return *np.nonzero(is_filled)[:2], self._ids[is_filled], self._scores[is_filled]

    def _admit(
        self,
        rows: np.ndarray,
        band: int,
        ids: np.ndarray,
        scores: np.ndarray,
        mask: np.ndarray,
    ) -> None:
        if np.count_nonzero(mask) > self.k * len(rows):
            mask &= (
                scores
                >= np.partition(np.where(mask, scores, LOWEST), -self.k, axis=1)[
                    :, -self.k, None
                ]
            )
        row, column = np.nonzero(mask)
        existing_row, slot = np.nonzero(
            np.arange(self.k) < self._held[rows, band, None]
        )
        top_k = Matches(
            np.append(existing_row, row),
            np.append(self._ids[rows[existing_row], band, slot], ids[column]),
            np.append(
                self._scores[rows[existing_row], band, slot], scores[row, column]
            ),
        ).best(self.k)
        self._held[rows, band] = np.bincount(top_k.rows, minlength=len(rows))
        row, slot = np.nonzero(np.arange(self.k) < self._held[rows, band, None])
        self._ids[rows[row], band, slot], self._scores[rows[row], band, slot] = (
            top_k.ids,
            top_k.scores,
        )
        full_rows = rows[self._held[rows, band] == self.k]
        self.floors[full_rows, band] = self._scores[full_rows, band, -1]
