"""Text quality classifier: a small byte-level convolutional network implemented in NumPy.

Each text is split into overlapping chunks. The bytes of each chunk are embedded, convolved with
learned filters and max-pooled, and a hidden layer maps the result to chunk features. The features
are mean- and max-pooled over all chunks to predict a single probability, so the score reflects both
the document as a whole and its worst section.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from queuelight.llm.arrays import (
    counts_to_offsets,
    expand_runs,
    get_utf8_buffer,
    sigmoid,
)
from queuelight.llm.frames import map_text_batches
from queuelight.llm.labelled import sample_labelled_texts

_CHUNK, _STRIDE = 128, 112
_EMBEDDING = 8
_WIDTH = 4
_FILTERS = 32
_TRAITS = 16
_PADDING_SYMBOL = 256
_CHUNK_BATCH_SIZE = 64
_BATCH_SIZE = 16


@dataclass(frozen=True)
class QualityModel:
    """Byte-level CNN quality classifier, with weights keyed by layer name."""

    weights: dict[str, np.ndarray]

    @classmethod
    def train(
        cls, texts: pa.Array, labels: np.ndarray, steps: int, seed: int = 0
    ) -> "QualityModel":
        """Minimise cross-entropy loss using Adam, with a learning rate that decays to zero."""
        rng = np.random.default_rng(seed)
        model = cls(_init_weights(rng, (labels.sum() + 1) / (len(labels) + 2)))
        if len(set(labels)) < 2:
            return model
        chunks, counts = chunk_texts(texts)
        doc_chunks = np.split(chunks, counts_to_offsets(counts)[1:-1])
        exp_avg, exp_avg_sq = (
            {name: np.zeros_like(w) for name, w in model.weights.items()}
            for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch = rng.choice(
                len(labels), min(_BATCH_SIZE, len(labels)), replace=False
            )
            gradients = model.gradients(
                np.concatenate([doc_chunks[i] for i in batch]),
                counts[batch],
                labels[batch],
            )
            step_size = (
                0.01
                * min(1, 2 * (1 - step / (steps + 1)))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in gradients.items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
                model.weights[name] -= (
                    step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-6)
                )
        return model

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1 for each full text, independent of other rows.

        Null is scored as an empty text, which is a single chunk of padding.
        """
        return map_text_batches(
            lambda texts: pa.array(self.probabilities(texts)), "double", text
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        chunks, counts = chunk_texts(texts)
        conv_max = np.concatenate(
            [self._responses(batch).max(axis=0) for batch in _batch_chunks(chunks)]
        )
        return sigmoid(
            self._logits(_pool_features(self._traits(conv_max), counts)).astype(
                np.float64
            )
        )

    def gradients(
        self, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute mean cross-entropy gradients. Each filter backpropagates only through its argmax in each chunk."""
        w = self.weights
        conv_max, argmax = (
            np.concatenate(part)
            for part in zip(*map(self._peaks, _batch_chunks(chunks)), strict=True)
        )
        features = self._traits(conv_max)
        pooled = _pool_features(features, counts)
        grad_logits = ((sigmoid(self._logits(pooled)) - labels) / len(labels)).astype(
            np.float32
        )

        doc_idx, _ = expand_runs(counts)
        max_mask = (features == pooled[doc_idx, _TRAITS:]).astype(np.float32)
        max_mask /= np.add.reduceat(max_mask, counts_to_offsets(counts)[:-1])[doc_idx]
        jacobian = (
            w["output"][:_TRAITS] / counts[doc_idx, None].astype(np.float32)
            + w["output"][_TRAITS:] * max_mask
        )
        grad_hidden = grad_logits[doc_idx, None] * jacobian * (1 - features**2)
        grad_conv = grad_hidden @ w["hidden"].T

        symbols = sliding_window_view(chunks, _WIDTH, axis=1)[
            np.arange(len(chunks))[:, None], argmax
        ]
        bins = symbols * np.intp(_FILTERS * _WIDTH) + np.arange(
            _FILTERS * _WIDTH
        ).reshape(_FILTERS, _WIDTH)
        grad_symbols = np.bincount(
            bins.ravel(),
            np.repeat(grad_conv, _WIDTH),
            (_PADDING_SYMBOL + 1) * _FILTERS * _WIDTH,
        )
        grad_symbols = grad_symbols.reshape(_PADDING_SYMBOL + 1, -1).astype(np.float32)
        return {
            "embedding": grad_symbols @ w["filters"].reshape(-1, _EMBEDDING),
            "filters": (grad_symbols.T @ w["embedding"]).reshape(_FILTERS, -1),
            "hidden": (conv_max + w["filter_bias"]).T @ grad_hidden,
            "filter_bias": grad_conv.sum(axis=0),
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_logits @ pooled,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution output with shape (positions, chunks, filters)."""
        embedded = (
            self.weights["embedding"].take(chunks, axis=0).reshape(len(chunks), -1)
        )
        windows = sliding_window_view(embedded, _WIDTH * _EMBEDDING, axis=1)[
            :, ::_EMBEDDING
        ]
        return windows.swapaxes(0, 1) @ np.ascontiguousarray(self.weights["filters"].T)

    def _peaks(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        conv = self._responses(chunks)
        conv_max = conv.max(axis=0)
        return conv_max, (
            (conv == conv_max) * np.arange(len(conv), dtype=np.uint8)[:, None, None]
        ).max(axis=0)

    def _traits(self, conv_max: np.ndarray) -> np.ndarray:
        return np.tanh(
            (conv_max + self.weights["filter_bias"]) @ self.weights["hidden"]
            + self.weights["hidden_bias"]
        )

    def _logits(self, pooled: np.ndarray) -> np.ndarray:
        return pooled @ self.weights["output"] + self.weights["output_bias"]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 16 << 20,
    steps: int = 600,
) -> QualityModel:
    """Train for ``steps`` mini-batches on :func:`sample_labelled_texts`, capped at ``max_rows`` and ``max_bytes``.

    If the sample is empty or has only one class, the model predicts the smoothed positive rate for every text.
    """
    sample = sample_labelled_texts(docs, labels, max_rows, max_bytes).toArrow()
    sample = sample.sort_by([("lot", "ascending"), ("label", "ascending")])
    return QualityModel.train(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), steps
    )


def _init_weights(
    rng: np.random.Generator, positive_rate: float
) -> dict[str, np.ndarray]:
    weights = {
        "embedding": rng.normal(0, 0.5, (_PADDING_SYMBOL + 1, _EMBEDDING)),
        "filters": rng.normal(
            0, (_WIDTH * _EMBEDDING) ** -0.5, (_FILTERS, _WIDTH * _EMBEDDING)
        ),
        # A random filter's max activation on a chunk of prose is about 1, so this centres the hidden layer's input.
        "filter_bias": np.full(_FILTERS, -1.0),
        "hidden": rng.normal(0, _FILTERS**-0.5, (_FILTERS, _TRAITS)),
        "hidden_bias": np.zeros(_TRAITS),
        "output": np.zeros(2 * _TRAITS),
        "output_bias": np.log([positive_rate / (1 - positive_rate)]),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all chunks as rows of symbols, and the chunk count per text. A text's last chunk is aligned to its end."""
    data, offsets = get_utf8_buffer(texts)
    lengths = np.diff(offsets)
    last_start = np.maximum(lengths - _CHUNK, 0)
    counts = -(-last_start // _STRIDE) + 1
    text_idx, chunk_idx = expand_runs(counts)
    starts = offsets[text_idx] + np.minimum(chunk_idx * _STRIDE, last_start[text_idx])
    chunks = sliding_window_view(np.pad(data, (0, _CHUNK)), _CHUNK)[starts].astype(
        np.int16
    )
    short = np.flatnonzero(lengths[text_idx] < _CHUNK)
    chunks[short] = np.where(
        np.arange(_CHUNK) < lengths[text_idx[short], None],
        chunks[short],
        _PADDING_SYMBOL,
    )
    return chunks, counts


def _batch_chunks(chunks: np.ndarray) -> list[np.ndarray]:
    return [
        chunks[start : start + _CHUNK_BATCH_SIZE]
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE)
    ]


def _pool_features(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    starts = counts_to_offsets(counts)[:-1]
    means = np.add.reduceat(features, starts) / counts[:, None].astype(np.float32)
    return np.hstack([means, np.maximum.reduceat(features, starts)])
