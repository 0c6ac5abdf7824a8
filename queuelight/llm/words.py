"""Vectorised word tokenisation and hashing for a batch of texts, without creating a Python object per word.

A word is a run of characters other than the space and U+0009 to U+000D.
"""

import numpy as np
import pyarrow as pa

from queuelight.llm.arrays import counts_to_offsets, expand_runs, mix64, get_utf8_buffer

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# Arbitrary odd multipliers, one for each independent hash of a word sequence.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


class Words:
    """A tokenised batch of texts, with words indexed consecutively across the batch. A null text has no words."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        self.texts = texts
        self.data, self.text_bounds = get_utf8_buffer(texts)
        if lower:
            self.data = self.data | (
                (self.data - np.uint8(ord("A")) < 26) * np.uint8(0x20)
            )
        is_word_byte = np.zeros(len(self.data) + 2, bool)
        is_word_byte[1:-1] = (self.data != ord(" ")) & (self.data - np.uint8(9) > 4)
        prev_in_word = is_word_byte[:-1]
        next_in_word = is_word_byte[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.text_bounds] = True
        self.starts = np.flatnonzero(is_boundary & next_in_word)
        self.ends = np.flatnonzero(is_boundary & prev_in_word)
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(self._read(self.starts, lengths)) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            extra_chunks = (lengths[long_words] - 1) // 8
            word_idx, chunk_idx = expand_runs(extra_chunks)
            word_idx = long_words[word_idx]
            offset = 8 * chunk_idx + 8
            chunk_hashes = mix64(
                self._read(self.starts[word_idx] + offset, lengths[word_idx] - offset)
                ^ mix64(offset)
            )
            hashes[long_words] += np.add.reduceat(
                chunk_hashes, counts_to_offsets(extra_chunks)[:-1]
            )
        return mix64(hashes)

    def openings(self, length: int) -> np.ndarray:
        """Return each word's prefix of ``length`` bytes (at most eight), packed into an integer."""
        return self._read(self.starts, np.minimum(self.ends - self.starts, length))

    def between(self, start: int, end: int) -> list[bytes]:
        """Return the words in the index range [``start``, ``end``), which must lie within one text."""
        return (
            self.data[self.starts[start] : self.ends[end - 1]].tobytes().split()
            if start < end
            else []
        )

    def stretches(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start word and exclusive end of each maximal span of masked words within a text."""
        padded = np.pad(mask, 1)
        is_boundary = padded[:-1] != padded[1:]
        is_boundary[self.bounds] = True
        starts = np.flatnonzero(is_boundary & padded[1:])
        ends = np.flatnonzero(is_boundary & padded[:-1])
        return np.searchsorted(self.bounds, starts, "right") - 1, starts, ends

    def without(self, mask: np.ndarray) -> pa.Array:
        """Remove the masked words and their trailing whitespace (at the end of a text, the preceding whitespace too)."""
        text_idx, starts, ends = self.stretches(mask)
        at_text_start = starts == self.bounds[text_idx]
        at_text_end = ends == self.bounds[text_idx + 1]
        prev_end = np.where(
            at_text_start, self.text_bounds[text_idx], self.ends[starts - 1]
        )
        start_byte = np.where(at_text_end, prev_end, self.starts[starts])
        end_byte = np.where(
            at_text_end,
            self.text_bounds[text_idx + 1],
            self.starts[np.minimum(ends, len(self) - 1)],
        )

        segment_lengths = np.diff(
            np.column_stack([start_byte, end_byte]).ravel(),
            prepend=0,
            append=len(self.data),
        )
        data = self.data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        removed_bytes = np.bincount(
            text_idx, end_byte - start_byte, len(self.texts)
        ).astype(np.int64)
        offsets = (self.text_bounds - counts_to_offsets(removed_bytes)).astype(np.int32)
        buffers = [
            self.texts.is_valid().buffers()[1],
            pa.py_buffer(offsets),
            pa.py_buffer(data),
        ]
        return pa.Array.from_buffers(pa.string(), len(self.texts), buffers)

    def _read(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        return uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, lane: int = 0
) -> np.ndarray:
    """Return a position-independent 64-bit rolling hash of each word span. Lanes 0 and 1 give independent hashes."""
    base = _HASH_BASES[lane]
    powers = np.cumprod(np.full(len(hashes), base, np.uint64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(powers * (mix64(hashes) if lane else hashes), out=prefix_sums[1:])
    powers = np.cumprod(np.full(len(hashes), pow(base, -1, 1 << 64), np.uint64))
    return mix64((prefix_sums[starts + lengths] - prefix_sums[starts]) * powers[starts])
