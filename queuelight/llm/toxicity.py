"""Toxicity classifier based on two class-conditional Kneser-Ney language models (toxic and non-toxic).

The models predict each byte from the preceding bytes of its word, so they generalise to inflections
and compounds of an insult that are absent from the training data. An n-gram keeps per-class counts
only if its document frequency differs significantly between the classes. All other n-grams, including
every rare one, fall back to counts shared by both models, so sampling noise cancels out instead of
masking the few discriminative words. A text's evidence is its per-byte log-likelihood ratio, which is
converted to a probability by a logistic calibration fitted on held-out folds.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelight.llm.arrays import (
    release_memory,
    to_list_array,
    get_utf8_buffer,
    sigmoid,
    iter_text_batches,
    iter_text_slices,
)
from queuelight.llm.frames import map_text_batches
from queuelight.llm.labelled import sample_labelled_texts
from queuelight.workspace import scratch_scope, stage

_NGRAM_ORDER = 7
_DISCOUNT = 0.75
_NUM_FOLDS = 4
_MIN_CONTRAST = 3.0
# Evidence is compressed beyond this many nats per byte so that outliers do not dominate the calibration.
_EVIDENCE_SCALE = 0.01
_BATCH_BYTES = 1 << 16
_COUNT_COLUMNS = ("uses", "texts")
_FIT_RESULT_SCHEMA = "fold int, place int, keys array<bigint>, values array<double>"


@dataclass(frozen=True)
class BackoffModel:
    """Backoff language model with n-gram log-probabilities and context log backoff weights for each order from 1."""

    grams: list[pd.Series]
    contexts: list[pd.Series]
    unseen: float

    @classmethod
    def kneser_ney(
        cls, ngrams: np.ndarray, counts: np.ndarray, rival: np.ndarray | None = None
    ) -> "BackoffModel":
        """Estimate an interpolated Kneser-Ney model from counts (possibly zero) of distinct highest-order n-grams.

        If ``rival`` counts are given, return the ratio of the two models so that a single lookup covers both.
        """
        return _estimate_product_model(
            _NGRAM_ORDER,
            ngrams,
            {1: counts} if rival is None else {1: counts, -1: rival},
        )[0]

    def log_probabilities(
        self, ngrams: np.ndarray, order: int = _NGRAM_ORDER
    ) -> np.ndarray:
        """Return the log-probability of each n-gram's last byte given the preceding bytes."""
        if order == 0 or not len(ngrams):
            return np.full(len(ngrams), self.unseen)
        log_probs, missing = _lookup(self.grams[order - 1], ngrams)
        ngrams = ngrams[missing]
        lower_order_log_probs = self.log_probabilities(
            ngrams & _ngram_bitmask(order - 1), order - 1
        )
        log_probs[missing] = (
            _lookup(self.contexts[order - 1], ngrams >> 8)[0] + lower_order_log_probs
        )
        return log_probs

    def per_byte(self, texts: pa.Array) -> np.ndarray:
        """Return the mean log-probability per byte of each text."""
        ngrams, offsets = extract_byte_ngrams(texts)
        return np.add.reduceat(self.log_probabilities(ngrams), offsets[:-1]) / np.diff(
            offsets
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Toxic/non-toxic log-likelihood ratio tables and the logistic calibration from evidence to probability.

    The tables are broadcast once, and Spark releases them when no query plan references them.
    """

    tables: Broadcast
    slope: float
    offset: float

    @property
    def ratio(self) -> BackoffModel:
        return BackoffModel(*self.tables.value, unseen=0.0)

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that each full text is toxic, independent of other rows.

        Null is scored as an empty text, which has near-zero evidence.
        """
        return map_text_batches(
            lambda texts: pa.array(self.probabilities(texts)), "double", text
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.slope * _compute_evidence(self.ratio, texts) + self.offset)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 8000, max_bytes: int = 24 << 20
) -> ToxicityModel:
    """Train on the n-gram counts of :func:`sample_labelled_texts`, capped at ``max_rows`` and ``max_bytes``.

    These limits also bound the model size, since no n-grams are pruned. Counting, estimation and cross-validation
    run on the executors; the driver collects only one score per text and the final tables. If the sample is
    empty or has only one class, the model predicts the smoothed positive rate for every text.
    """
    spark = docs.sparkSession
    with scratch_scope(spark):
        fold_col = F.pmod("lot", F.lit(_NUM_FOLDS)).cast("int")
        sample = sample_labelled_texts(docs, labels, max_rows, max_bytes).withColumn(
            "fold", fold_col
        )
        sample = stage(sample.repartition(spark.sparkContext.defaultParallelism))
        fold_sizes = np.zeros((_NUM_FOLDS + 1, 2, 1), np.int32)
        for fold, label, n_texts in sample.groupBy("fold", "label").count().collect():
            fold_sizes[fold, label] = n_texts

        def fit_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for first_batch in batches:
                yield _fit_fold(
                    pa.Table.from_batches([first_batch, *batches]), fold_sizes
                )
            release_memory()

        counts_and_texts = _out_of_fold_counts(sample).unionByName(
            sample, allowMissingColumns=True
        )
        partitioned_by_fold = counts_and_texts.repartitionById(_NUM_FOLDS + 1, "fold")
        fitted = partitioned_by_fold.mapInArrow(
            fit_partition, _FIT_RESULT_SCHEMA
        ).toArrow()

    fold_results = {
        (fold.as_py(), table_idx.as_py()): pd.Series(
            values.values.to_numpy(), keys.values.to_numpy(), copy=False
        )
        for fold, table_idx, keys, values in zip(*fitted.columns, strict=True)
    }
    empty_table = pd.Series([], np.empty(0, np.int64), np.float64)
    tables = [
        fold_results.get((_NUM_FOLDS, table_idx), empty_table)
        for table_idx in range(2 * _NGRAM_ORDER)
    ]
    held_out_evidence = pd.concat(
        [fold_results.get((fold, 0), empty_table) for fold in range(_NUM_FOLDS)]
    )
    calibration = _fit_logistic_calibration(
        held_out_evidence.to_numpy(), held_out_evidence.index.to_numpy()
    )
    return ToxicityModel(
        spark.sparkContext.broadcast((tables[:_NGRAM_ORDER], tables[_NGRAM_ORDER:])),
        *calibration,
    )


def _out_of_fold_counts(sample: DataFrame) -> DataFrame:
    """For each ``fold`` and ``gram``, sum per-class term and document frequencies over all other folds.

    The frequencies are named ``uses`` and ``texts``. An extra fold with no texts receives the full-sample counts.
    """
    keyed_df = sample.select(
        "text", (2 * F.col("fold") + F.col("label")).cast("bigint").alias("cell")
    )
    counts_df = keyed_df.mapInArrow(
        _count_ngrams, "gram bigint, cell bigint, uses bigint, texts bigint"
    )

    def sum_other_folds(fold: int) -> Column:
        sums = (
            f"int(sum(if(cell % 2 = {label} AND cell div 2 != {fold}, {name}, 0))) AS {name}_{label}"
            for name in _COUNT_COLUMNS
            for label in (0, 1)
        )
        return F.expr(f"struct({fold} AS fold, {', '.join(sums)})")

    by_ngram = counts_df.groupBy("gram").agg(
        F.array(*map(sum_other_folds, range(_NUM_FOLDS + 1))).alias("folds")
    )
    return by_ngram.select("gram", F.inline("folds")).where("uses_0 + uses_1 > 0")


def _fit_fold(rows: pa.Table, fold_sizes: np.ndarray) -> pa.RecordBatch:
    """Fit a model on one fold's out-of-fold counts and return the evidence of its held-out texts, keyed by label.

    The extra fold with no texts is fitted on the full sample and returns its model tables instead.
    """
    fold = rows["fold"][0].as_py()
    counts = (
        rows.drop_columns(["text", "label", "lot"])
        .filter(rows["gram"].is_valid())
        .sort_by("gram")
    )
    term_freqs, doc_freqs = (
        np.stack([counts[f"{name}_{label}"].to_numpy() for label in (0, 1)])
        for name in _COUNT_COLUMNS
    )
    non_toxic, toxic = class_counts(
        term_freqs, doc_freqs, fold_sizes.sum(axis=0) - fold_sizes[fold]
    )
    ratio = BackoffModel.kneser_ney(counts["gram"].to_numpy(), toxic, rival=non_toxic)
    if fold == _NUM_FOLDS:
        tables = [*ratio.grams, *ratio.contexts]
    else:
        held_out = rows.filter(rows["gram"].is_null()).sort_by(
            [("lot", "ascending"), ("label", "ascending")]
        )
        tables = [
            pd.Series(
                _compute_evidence(ratio, held_out["text"].combine_chunks()),
                held_out["label"].to_numpy(),
            )
        ]
    lengths = [len(table) for table in tables]
    return pa.record_batch(
        {
            "fold": np.full(len(tables), fold, np.int32),
            "place": np.arange(len(tables), dtype=np.int32),
            "keys": to_list_array(
                np.concatenate([table.index for table in tables], dtype=np.int64),
                lengths,
            ),
            "values": to_list_array(np.concatenate(tables), lengths),
        }
    )


def class_counts(
    term_freqs: np.ndarray, doc_freqs: np.ndarray, class_sizes: np.ndarray
) -> np.ndarray:
    """Return n-gram counts per class: class counts scaled to the full sample if discriminative, else pooled counts."""
    pooled = term_freqs.sum(axis=0, dtype=np.float32)
    # An n-gram that occurs in only one text cannot be discriminative.
    selected = np.flatnonzero(doc_freqs.sum(axis=0) > 1)
    selected = selected[_discriminative_mask(doc_freqs[:, selected], class_sizes)]
    counts = np.stack([pooled, pooled])
    counts[:, selected] = term_freqs[:, selected] * (
        term_freqs.sum() / np.maximum(term_freqs.sum(axis=1, keepdims=True), 1)
    )
    return counts


def _estimate_product_model(
    order: int, ngrams: np.ndarray, counts_by_power: dict[int, np.ndarray]
) -> tuple[BackoffModel, dict]:
    """Estimate one model per entry of ``counts_by_power`` and multiply them, each raised to its power.

    Return the product model and each individual model's probabilities for ``ngrams``.
    """
    if order == 0:
        return BackoffModel([], [], -np.log(256) * sum(counts_by_power)), dict.fromkeys(
            counts_by_power, np.full(len(ngrams), 1 / 256)
        )
    # Lower-order n-grams use continuation counts: the number of distinct preceding bytes.
    suffix_idx, suffixes = pd.factorize(ngrams & _ngram_bitmask(order - 1))
    continuations = {
        power: np.bincount(suffix_idx, counts > 0, len(suffixes))
        for power, counts in counts_by_power.items()
    }
    model, probs = _estimate_product_model(order - 1, suffixes, continuations)

    context_idx, contexts = pd.factorize(ngrams >> 8)
    log_probs = np.zeros(len(ngrams))
    log_backoffs = np.zeros(len(contexts))
    for power, counts in counts_by_power.items():
        discounts = np.minimum(counts, _DISCOUNT)
        total, backoff_mass = (
            np.bincount(context_idx, weights, len(contexts))
            for weights in (counts, discounts)
        )
        backoff_mass[total == 0] = total[total == 0] = 1
        probs[power] = (
            counts - discounts + backoff_mass[context_idx] * probs[power][suffix_idx]
        ) / total[context_idx]
        log_probs += power * np.log(probs[power])
        log_backoffs += power * np.log(backoff_mass / total)
    model.grams.append(pd.Series(log_probs, ngrams))
    model.contexts.append(pd.Series(log_backoffs, contexts)[log_backoffs != 0])
    return model, probs


def _discriminative_mask(doc_freqs: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Flag n-grams whose relative document frequency differs between classes, by both effect size and a G-test."""
    g_statistic = 0
    for observed in (doc_freqs, class_sizes - doc_freqs):
        expected = class_sizes * observed.sum(axis=0) / max(class_sizes.sum(), 1)
        g_statistic += 2 * (
            observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
        ).sum(axis=0)
    rates = doc_freqs / np.maximum(class_sizes, 1)
    return (g_statistic > 2 * np.log1p(class_sizes.sum())) & (
        rates.max(axis=0) >= _MIN_CONTRAST * rates.min(axis=0)
    )


def extract_byte_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the integer-encoded n-grams ending at each byte of a text and at a trailing space, plus text offsets.

    ASCII letters are lower-cased and whitespace is mapped to spaces. N-grams stop at the space before their word.
    """
    byte_map = np.frombuffer(bytes(range(256)).lower(), np.uint8).copy()
    byte_map[9:14] = ord(" ")
    data, offsets = get_utf8_buffer(texts)
    padded = np.insert(byte_map.take(data), np.append([0] * 7, offsets[1:]), ord(" "))
    byte_windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=(1,))
    position = np.arange(len(byte_windows), dtype=np.int32)
    pos_in_word = position - np.maximum.accumulate(
        position * (padded[6:-1] == ord(" "))
    )
    ngrams = np.array(
        [_ngram_bitmask(order) for order in range(2, _NGRAM_ORDER + 1)]
    ).take(pos_in_word, mode="clip")
    ngrams &= byte_windows
    return ngrams, offsets + np.arange(len(offsets))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_batches(batches):
        ngrams, offsets = extract_byte_ngrams(batch["text"])
        keys = ngrams * (2 * _NUM_FOLDS) + np.repeat(
            batch["cell"].to_numpy(), np.diff(offsets)
        )
        for text_keys in np.split(keys, offsets[1:-1]):
            text_keys.sort()
        first_in_text = np.diff(keys, prepend=-1) != 0
        first_in_text[offsets[:-1]] = True
        codes, unique_keys = pd.factorize(keys)
        ngram, cell = np.divmod(unique_keys, 2 * _NUM_FOLDS)
        counts = {
            "uses": np.bincount(codes),
            "texts": np.bincount(codes[first_in_text]),
        }
        yield pa.record_batch({"gram": ngram, "cell": cell, **counts})


def _compute_evidence(ratio: BackoffModel, texts: pa.Array) -> np.ndarray:
    mean_log_ratios = np.empty(len(texts))
    for rows in iter_text_slices(texts, _BATCH_BYTES):
        mean_log_ratios[rows] = ratio.per_byte(texts[rows])
    return np.arcsinh(mean_log_ratios / _EVIDENCE_SCALE)


def _fit_logistic_calibration(
    evidence: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit slope and intercept with damped Newton steps. A weak L2 prior keeps them finite for separable classes."""
    positive_rate = (labels.sum() + 1) / (len(labels) + 2)
    prior_mean = np.array([0.0, np.log(positive_rate / (1 - positive_rate))])
    features = np.column_stack([evidence, np.ones(len(labels))])
    coefs = prior_mean.copy()
    l2_penalty = 0.05
    for _ in range(200 if len(set(labels)) == 2 else 0):
        predicted = sigmoid(features @ coefs)
        hessian = (
            features.T * (predicted * (1 - predicted))
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian,
            features.T @ (predicted - labels) + l2_penalty * (coefs - prior_mean),
        )
        coefs -= step / max(1, np.abs(step).max())
    slope, intercept = coefs if coefs[0] > 0 else prior_mean
    return float(slope), float(intercept)


def _ngram_bitmask(order: int) -> int:
    return (1 << 8 * order) - 1


def _lookup(table: pd.Series, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value for each key (zero if missing) and the indices of the missing keys."""
    idx = table.index.get_indexer(keys)
    values = table.to_numpy().take(idx) if len(table) else np.empty(len(keys))
    missing = np.flatnonzero(idx < 0)
    values[missing] = 0
    return values, missing
