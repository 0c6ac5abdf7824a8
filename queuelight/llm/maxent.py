"""A hashed maximum-entropy language model with a class-factored softmax (after Mikolov et al., 2011).

Words are ordered by a hash of their prefix and recursively split into sixteen classes of roughly equal
frequency, until every word in the training corpus has its own leaf. Each tree node is a softmax. Its
logits are the sum of one weight row per context feature (the previous word, the previous bigram, and
skip-grams for the words two and three positions back), looked up by hashing the feature with the node.
The prefixes of the previous two words are also features, which gives some signal even after an unseen word.
Biases come from add-one smoothed counts over the training corpus, so training starts from the unigram model.

Texts are encoded as leaf IDs once and staged, partitioned by training phase.
Training makes a single pass over all training texts. In each phase, every shard runs SGD from
the current weights, and the deltas are averaged in a shuffle (McDonald, Hall and Mann, 2010).
The gradient's expectation over a softmax is estimated from a single sample, so a step updates only two
weights per row. Weights are 16-bit fixed-point numbers because memory access dominates the cost.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelight.llm.arrays import (
    counts_to_offsets,
    explode_lists,
    expand_runs,
    to_list_array,
    mix64,
    get_utf8_buffer,
    iter_text_batches,
    iter_text_slices,
)
from queuelight.llm.frames import map_text_batches
from queuelight.llm.words import Words
from queuelight.operators.windows import with_global_row_number
from queuelight.workspace import stage, run_staged

TABLE_BYTES = 64 << 20
SHARD_TOKENS = 4_000_000
MIN_SHARDS = 4

_CHOICE_BITS = 4
_BRANCHING_FACTOR = 1 << _CHOICE_BITS
_NUM_CLASSES = 256
_START, _END = 1, 2
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Each row holds a 16-bit weight per branch and a 32-bit visit count.
_ROW_BYTES = 2 * _BRANCHING_FACTOR + 4
_BLOCK_ROWS = 1 << 12
_MOST_LISTED_LEAVES = 1 << 22
_STEP_TOKENS = 1024
# These batch sizes affect CPU cache efficiency only, not the scores.
_STEPS_PER_BATCH = 16
_SCORING_BATCH_SIZE = 8192
_HUGE_PAGE_BYTES = 2 << 20
_FIXED_POINT_SCALE = 1024
_LEARNING_RATE = 0.25
_COUNTS_SCHEMA = "token bigint, word_class bigint, count bigint"
_ENCODED_SCHEMA = "struct<leaves: binary, others: array<bigint>>"
_SCORE_PARTS_SCHEMA = "struct<n_tokens: bigint, n_known: bigint, log_counts: double, log_probability: double>"


def score_texts(
    docs: DataFrame,
    training: Column,
    phases: int = 4,
    shards: int | None = None,
    frequent_words: int = 1 << 18,
    table_bytes: int = TABLE_BYTES,
) -> DataFrame:
    """Train on the rows where ``training`` is true, then score the full ``text`` of every row.

    Tokens are the words, with A-Z lowercased, plus one end-of-text token. ``text`` is replaced by the following
    columns, which overwrite any existing columns of the same name:

    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (the training corpus size);
    - ``base_score``, the log10 probability under an add-one smoothed unigram model;
    - ``score``, the log10 probability under the model. All unseen words in a class are treated as one word.

    Each of the ``phases`` trains ``shards`` shards in parallel and averages their deltas, so both parameters
    affect ``score``. The default is one shard per four million tokens in a phase, with a minimum of four.

    The weight table grows by two to four rows per training token, up to ``table_bytes``. Beyond that, no
    features are dropped, but hash collisions increase. A process may hold three copies of the table at once.

    The top ``frequent_words`` are broadcast with the model and the rest are joined, so it does not affect scores.
    Null or empty text yields only the end-of-text token, a null ``training`` is false, and duplicate rows each
    count. Without training data, all classes are equally likely. Words are compared by their 64-bit hashes.
    """

    def train_and_score() -> DataFrame:
        row = F.struct("*").dropFields("text").alias("row")
        doc_hash = F.xxhash64("doc_id", "text").alias("lot")
        texts_df = docs.select(
            row, F.col("text").cast("string"), doc_hash, training.alias("training")
        )
        counts_df = stage(count_tokens(texts_df.where("training")))
        model = MaxentModel.from_counts(counts_df, frequent_words, table_bytes)
        # Non-training rows go to an extra phase partition that is never trained on.
        texts_df = texts_df.withColumn(
            "phase",
            F.when(F.col("training"), F.pmod("lot", F.lit(phases))).otherwise(phases),
        )
        encoded_df = run_staged(
            docs.sparkSession,
            lambda: encode_texts(texts_df, model.vocabulary, counts_df),
            ["phase"],
        )
        num_shards = shards or max(
            math.ceil(model.tokens / phases / SHARD_TOKENS), MIN_SHARDS
        )
        for phase in range(phases if model.tokens else 0):
            model = model.trained_on(
                encoded_df.where(F.col("phase") == phase), num_shards
            )
        return _score_rows(encoded_df, model)

    return run_staged(docs.sparkSession, train_and_score)


def count_tokens(texts: DataFrame) -> DataFrame:
    """Return each distinct ``token`` with its ``word_class`` and ``count``."""
    partial_counts = (
        texts.select("text").mapInArrow(_count_tokens, _COUNTS_SCHEMA).groupBy("token")
    )
    return partial_counts.agg(
        F.min("word_class").alias("word_class"), F.sum("count").alias("count")
    )


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token hashes, token classes and per-text offsets for a batch of texts."""
    words = Words(texts, lower=True)
    hashes = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END)
    classes = np.insert(
        mix64(words.openings(2)).view(np.int64) & (_NUM_CLASSES - 1),
        words.bounds[1:],
        0,
    )
    return hashes, classes, counts_to_offsets(words.counts + 1)


@dataclass(frozen=True)
class Vocabulary:
    """Maps words to leaf IDs, ordered by class, descending count and hash. Each class ends with an ``unseen`` leaf.

    ``leaves`` holds the leaf IDs of the ``frequent`` words, followed by a -1 sentinel for all other words.
    """

    frequent: pd.Index
    leaves: np.ndarray
    unseen: np.ndarray

    def encoded(self, texts: pa.Array) -> pa.StructArray:
        """Encode each text as packed ``leaves``, storing an infrequent word as the bitwise complement of its class.

        ``others`` lists the hashes of the infrequent words.
        """
        hashes, classes, offsets = tokenize_texts(texts)
        leaves = self.leaves.take(self.frequent.get_indexer(hashes))
        infrequent_idx = np.flatnonzero(leaves < 0)
        leaves[infrequent_idx] = ~classes[infrequent_idx]
        buffers = [
            None,
            pa.py_buffer((offsets * leaves.itemsize).astype(np.int32)),
            pa.py_buffer(leaves),
        ]
        packed = pa.Array.from_buffers(pa.binary(), len(texts), buffers)
        infrequent_hashes = to_list_array(
            hashes[infrequent_idx], np.diff(infrequent_idx.searchsorted(offsets))
        )
        return pa.StructArray.from_arrays(
            [packed, infrequent_hashes], ["leaves", "others"]
        )

    def decoded(
        self, packed: pa.Array, others: pa.Array, rare: pa.ListArray
    ) -> tuple[np.ndarray, ...]:
        """Decode a batch of encoded texts into token leaf IDs, token classes and per-text offsets."""
        data, byte_offsets = get_utf8_buffer(packed)
        leaves = data.view(self.leaves.dtype).astype(np.int64)
        others = others.to_numpy()
        infrequent_idx = np.flatnonzero(leaves < 0)
        leaves[infrequent_idx] = self.unseen.take(~leaves[infrequent_idx])
        text_idx, rare_codes = explode_lists(rare)
        rare_leaves, positions = np.divmod(rare_codes, others.take(text_idx))
        leaves[
            infrequent_idx.take(counts_to_offsets(others).take(text_idx) + positions)
        ] = rare_leaves
        return (
            leaves,
            _lookup_ranges(leaves, *self._listed_classes),
            byte_offsets // self.leaves.itemsize,
        )

    @cached_property
    def _listed_classes(self) -> tuple[np.ndarray, int, np.ndarray]:
        bounds = np.append(0, self.unseen + 1)
        return bounds, *_build_range_index(bounds, _NUM_CLASSES**2)


def encode_texts(
    rows: DataFrame, vocabulary: Vocabulary, counts_df: DataFrame
) -> DataFrame:
    """Replace ``text`` with the three columns that :meth:`Vocabulary.decoded` reads.

    ``others`` is the number of infrequent words. For each one found in ``counts_df``, ``rare`` holds
    ``leaf * others + position``, its position being among those words. Integers are far cheaper to collect than structs.
    """
    rows = rows.withColumn(
        "encoded", map_text_batches(vocabulary.encoded, _ENCODED_SCHEMA, "text")
    ).drop("text")
    rows = stage(
        rows.select(
            "*", "encoded.*", F.monotonically_increasing_id().alias("serial")
        ).drop("encoded")
    )
    # Offset by the class index, since each preceding class has one extra leaf for unseen words.
    vocab_df = with_global_row_number(
        counts_df, ["word_class", F.desc("count"), "token"], "number"
    )
    vocab_df = vocab_df.select(
        "token", (F.col("number") - 1 + F.col("word_class")).alias("leaf")
    )
    infrequent_df = rows.select(
        "serial",
        F.size("others").alias("size"),
        F.posexplode("others").alias("place", "token"),
    )
    rare_code = F.col("leaf") * F.col("size") + F.col("place")
    # Repartition before aggregating so that the shuffle carries scalars instead of lists.
    rare_df = (
        infrequent_df.join(vocab_df, "token")
        .select("serial", rare_code.alias("rare"))
        .repartition("serial")
    )
    rare_df = rare_df.groupBy("serial").agg(F.collect_list("rare").alias("rare"))
    return (
        rows.withColumn("others", F.size("others"))
        .join(rare_df, "serial", "left")
        .drop("serial")
    )


def hash_context_features(
    leaves: np.ndarray, classes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return one row of hashed context features per token."""

    def lag_hashes(
        hashes: np.ndarray, start_marker: int, max_lag: int
    ) -> list[np.ndarray]:
        """Return the hashes at each lag up to ``max_lag``, left-padding each text with markers from ``start_marker``."""
        lagged = [hashes]
        for marker in mix64(np.arange(start_marker, start_marker + max_lag)).astype(
            np.uint32
        ):
            lagged.append(np.roll(lagged[-1], 1) * _HASH_MULTIPLIER)
            lagged[-1][offsets[:-1]] = marker
        return lagged[1:]

    lag1, lag2, lag3 = lag_hashes(mix64(~leaves).astype(np.uint32), _START, 3)
    # Class IDs use a separate range from leaf IDs so that the two feature types do not share rows.
    prefix_lags = lag_hashes(
        mix64(~(np.arange(_NUM_CLASSES) + (1 << 62))).astype(np.uint32).take(classes),
        _START + 3,
        2,
    )
    return np.column_stack(
        [lag1, (lag1 ^ lag2) * _HASH_MULTIPLIER, lag2, lag3, *prefix_lags]
    )


@dataclass(frozen=True)
class ClassTree:
    """A hierarchical softmax tree over runs of leaves. Leaves in a run have equal mass, so its subtree is implicit.

    Run ``r`` covers leaves ``bounds[r]`` to ``bounds[r + 1]``, each with mass ``mass[r]``, and is reached via the
    choices in ``paths[r]`` (``node * 16 + branch``, padded with -1). Within a run, leaves are recursively assigned
    round-robin to sixteen branches. ``biases`` has one row per stored node, followed by one per entry in ``sizes``.
    """

    bounds: np.ndarray
    mass: np.ndarray
    paths: np.ndarray
    sizes: np.ndarray
    biases: np.ndarray

    @classmethod
    def over(cls, mass: np.ndarray, lengths: np.ndarray) -> "ClassTree":
        """Build a tree over runs of the given lengths, preserving their order. A high-mass run gets its own branch."""
        node_runs = [np.arange(len(mass))]
        biases = []
        choices = []
        run_mass = mass * lengths
        for node, runs in enumerate(node_runs):
            probs, branch = run_mass[runs] / run_mass[runs].sum(), np.arange(len(runs))
            if len(runs) > _BRANCHING_FACTOR:
                widths = np.minimum(probs, 1.5 / _BRANCHING_FACTOR)
                branch = (
                    (np.cumsum(widths) - widths / 2) / widths.sum() * _BRANCHING_FACTOR
                ).astype(np.intp)
                node_runs += [
                    child
                    for child in np.split(runs, np.flatnonzero(np.diff(branch)) + 1)
                    if len(child) > 1
                ]
            biases.append(np.log(np.bincount(branch, probs, _BRANCHING_FACTOR) + 1e-20))
            choices.append(np.stack([runs, node * _BRANCHING_FACTOR + branch]))
        runs, edges = np.hstack(choices)
        depths = np.bincount(runs)
        paths = np.full((len(mass), depths.max()), -1, np.int32)
        paths[np.arange(depths.max()) < depths[:, None]] = edges[
            np.argsort(runs, kind="stable")
        ]

        level_sizes = [np.unique(lengths)]
        while level_sizes[-1].max() > 1:
            level_sizes.append(
                np.unique(
                    _branch_size(level_sizes[-1][:, None], np.arange(_BRANCHING_FACTOR))
                )
            )
        sizes = np.setdiff1d(np.concatenate(level_sizes), [0, 1])
        biases += list(
            np.log(
                _branch_size(sizes[:, None], np.arange(_BRANCHING_FACTOR))
                / sizes[:, None]
                + 1e-20
            )
        )
        return cls(
            counts_to_offsets(lengths), mass, paths, sizes, np.array(biases, np.float32)
        )

    def runs(self, leaves: np.ndarray) -> np.ndarray:
        """Return the run index of each leaf."""
        return _lookup_ranges(leaves, self.bounds, *self._listed_runs)

    @cached_property
    def _listed_runs(self) -> tuple[int, np.ndarray]:
        return _build_range_index(self.bounds, _MOST_LISTED_LEAVES)

    def choices(self, leaves: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the token index, node, bias row and branch of every choice on the paths to ``leaves``."""
        return next(self.choices_between(leaves, np.array([0, len(leaves)])))

    def choices_between(
        self, leaves: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the :meth:`choices` for each slice of ``leaves`` delimited by ``offsets``, traversing the tree once."""
        levels = self._levels(leaves)
        level_ranges = [
            pairwise(token_idx.searchsorted(offsets).tolist())
            for token_idx, *_ in levels
        ]
        for ranges in zip(*level_ranges, strict=True):
            slices = (
                [array[start:end] for array in level]
                for level, (start, end) in zip(levels, ranges, strict=True)
            )
            yield tuple(map(np.concatenate, zip(*slices, strict=True)))

    def _levels(self, leaves: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """Return the choices leading to the runs, then those at each depth within the runs, each in input order."""
        runs = self.runs(leaves)
        paths = self.paths.take(runs, axis=0)
        edge_idx = np.flatnonzero(paths >= 0)
        edges = paths.take(edge_idx)
        node = edges // _BRANCHING_FACTOR
        levels = [
            (
                edge_idx // paths.shape[1],
                node.astype(np.uint32),
                node,
                edges & (_BRANCHING_FACTOR - 1),
            )
        ]

        token_idx = np.arange(len(leaves))
        run_start = self.bounds.take(runs)
        size = self.bounds.take(runs + 1) - run_start
        position = leaves - run_start
        stride = 1
        while len(active := np.flatnonzero(size > 1)):
            token_idx = token_idx.take(active)
            size = size.take(active)
            position = position.take(active)
            # An implicit node is identified by its first leaf and its depth.
            node = mix64(
                leaves.take(token_idx) - position * stride + (len(levels) << 56)
            ).astype(np.uint32)
            branch = position & (_BRANCHING_FACTOR - 1)
            levels.append(
                (
                    token_idx,
                    node,
                    self.sizes.searchsorted(size) - len(self.sizes),
                    branch,
                )
            )
            size = _branch_size(size, branch)
            position = position // _BRANCHING_FACTOR
            stride = stride * _BRANCHING_FACTOR
        return levels


def _build_range_index(bounds: np.ndarray, most: int) -> tuple[int, np.ndarray]:
    """Index the range of every ``2 ** shift``-th leaf. The shift caps the index at ``most`` entries for any vocabulary."""
    shift = (int(bounds[-1] - 1) // most).bit_length()
    index_offsets = -(-bounds >> shift)
    return shift, np.repeat(
        np.arange(len(bounds) - 1, dtype=np.int32), np.diff(index_offsets)
    )


def _lookup_ranges(
    leaves: np.ndarray, bounds: np.ndarray, shift: int, range_index: np.ndarray
) -> np.ndarray:
    """Return the range of ``bounds`` containing each leaf, falling back to binary search on an index miss."""
    ranges = range_index.take(leaves >> shift).astype(np.intp)
    if shift:
        misses = np.flatnonzero(leaves >= bounds[1:].take(ranges))
        ranges[misses] = bounds.searchsorted(leaves.take(misses), "right") - 1
    return ranges


def _branch_size(size: np.ndarray, branch: np.ndarray) -> np.ndarray:
    """Return the number of leaves in ``branch`` when ``size`` leaves are assigned round-robin."""
    return (size - branch + (_BRANCHING_FACTOR - 1)) // _BRANCHING_FACTOR


@dataclass(frozen=True)
class MaxentModel:
    """A hashed maxent model. Words with the same class and count form one run, so ``tree`` grows as O(sqrt(tokens)).

    ``weights`` is the hashed weight table.
    """

    tokens: int
    types: int
    vocabulary: Vocabulary
    tree: ClassTree
    weights: np.ndarray
    visits: np.ndarray

    @classmethod
    def from_counts(
        cls, counts_df: DataFrame, frequent_words: int, table_bytes: int = TABLE_BYTES
    ) -> "MaxentModel":
        """Build an untrained model. Only the run lengths and the top ``frequent_words`` are collected to the driver."""
        sort_keys = [("word_class", "ascending"), ("count", "descending")]
        runs = (
            counts_df.groupBy("word_class", "count")
            .agg(F.count("*").alias("length"))
            .toArrow()
        )
        unseen = pa.table(
            [np.arange(_NUM_CLASSES), [0] * _NUM_CLASSES, [1] * _NUM_CLASSES],
            schema=runs.schema,
        )
        _, count, lengths = (
            column.to_numpy()
            for column in pa.concat_tables([runs, unseen]).sort_by(sort_keys).columns
        )
        tree = ClassTree.over(count + 1, lengths)
        tokens = int(count @ lengths)
        class_bounds = np.append(0, tree.bounds[1:][count == 0])

        # Derive the minimum count of a frequent word from the runs to avoid sorting the rarer words.
        desc_order = np.argsort(-count)
        min_count = int(
            count[desc_order][np.cumsum(lengths[desc_order]) >= frequent_words].max(
                initial=0
            )
        )
        top_words = (
            counts_df.where(F.col("count") >= min_count)
            .orderBy(F.desc("count"), "token")
            .limit(frequent_words)
            .toArrow()
        )
        top_words = top_words.sort_by([*sort_keys, ("token", "ascending")])
        classes, rank = expand_runs(
            np.bincount(top_words["word_class"].to_numpy(), minlength=_NUM_CLASSES)
        )
        leaves = np.append(class_bounds[classes] + rank, -1).astype(
            np.int32 if class_bounds[-1] < 2**31 else np.int64
        )
        num_rows = _table_rows(tokens, table_bytes)
        return cls(
            tokens=tokens,
            types=int(lengths.sum()) - _NUM_CLASSES,
            vocabulary=Vocabulary(
                pd.Index(top_words["token"].to_numpy()), leaves, class_bounds[1:] - 1
            ),
            tree=tree,
            weights=np.zeros((num_rows, _BRANCHING_FACTOR), np.int16),
            visits=np.zeros(num_rows, np.float32),
        )

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state, weights=_aligned_copy(state["weights"]))

    @property
    def mass(self) -> np.ndarray:
        """The add-one smoothed count of every leaf. Computed on demand because it is as large as the vocabulary."""
        return np.repeat(self.tree.mass, np.diff(self.tree.bounds))

    def trained_on(self, texts: DataFrame, shards: int) -> "MaxentModel":
        """Return the model after one phase on encoded texts. Each row's delta is averaged over the shards that visited it."""
        texts = texts.select("leaves", "others", "rare", "lot")
        sharded_df = texts.repartitionById(
            shards, F.pmod(F.hash("lot"), F.lit(shards))
        ).sortWithinPartitions("lot")
        schema = "block int, rows binary, changes binary"
        with _distribute_model(texts.sparkSession, self) as get_model:
            deltas_df = sharded_df.drop("lot").mapInArrow(
                lambda batches: get_model()._shard_changes(batches), schema
            )
            mean_deltas = (
                deltas_df.groupBy("block")
                .applyInArrow(_average_deltas, schema)
                .toArrow()
            )
        weights = self.weights.copy()
        visits = self.visits.copy()
        for block, rows, delta in _decode_deltas(mean_deltas.to_batches()):
            weights[block * _BLOCK_ROWS + rows] += delta[:, 1:]
            visits[block * _BLOCK_ROWS + rows] += delta[:, 0].astype(np.float32) ** 2
        return replace(self, weights=weights, visits=visits)

    def log_masses(self, leaves: np.ndarray) -> np.ndarray:
        """Return the log10 of each token's add-one smoothed count."""
        return np.log10(self.tree.mass).take(self.tree.runs(leaves))

    def log_probabilities(self, leaves: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token's leaf."""
        # Group nearby leaves for cache locality: they share tree nodes and therefore many weight rows.
        order = np.argsort(
            ((self.tree.runs(leaves) << 16) // len(self.tree.mass)).astype(np.uint16),
            kind="stable",
        )
        log_probs = np.empty(len(leaves))
        ones = np.ones(_BRANCHING_FACTOR, np.float32)
        for batch_start in range(0, len(leaves), _STEPS_PER_BATCH * _STEP_TOKENS):
            batch_idx = order[
                batch_start : batch_start + _STEPS_PER_BATCH * _STEP_TOKENS
            ]
            token_idx, node, bias_idx, branch = self.tree.choices(
                leaves.take(batch_idx)
            )
            hashes = features.take(batch_idx, axis=0).T.copy()
            branch_probs = np.empty(len(token_idx), np.float32)
            for chunk_start in range(0, len(token_idx), _SCORING_BATCH_SIZE):
                chunk = slice(chunk_start, chunk_start + _SCORING_BATCH_SIZE)
                odds = self._odds(
                    self._rows(hashes, token_idx[chunk], node[chunk]), bias_idx[chunk]
                )
                branch_probs[chunk] = odds.take(
                    np.arange(0, odds.size, _BRANCHING_FACTOR) + branch[chunk]
                ) / (odds @ ones)
            log_probs[batch_idx] = np.bincount(token_idx, np.log10(branch_probs))
        return log_probs

    def descend(
        self,
        leaves: np.ndarray,
        features: np.ndarray,
        rng: np.random.Generator,
        steps: int = 1,
    ) -> None:
        """Run ``steps`` in-place SGD steps over consecutive mini-batches of the tokens. Larger mini-batches come first."""
        offsets = counts_to_offsets((len(leaves) + np.arange(steps)[::-1]) // steps)
        hashes = features.T.copy()
        weights = self.weights.ravel()
        minibatches = []
        # Visit counts do not depend on the weights. Update them first so the two arrays do not compete for the cache.
        for token_idx, node, bias_idx, branch in self.tree.choices_between(
            leaves, offsets
        ):
            rows = self._rows(hashes, token_idx, node)
            minibatches.append((rows, self._visit(rows), bias_idx, branch))
        for rows, step_sizes, bias_idx, branch in minibatches:
            sampled = _sample_branches(self._odds(rows, bias_idx), rng)
            # When the sample matches the target branch, the two updates cancel out.
            mismatches = np.flatnonzero(sampled != branch)
            positive = branch.take(mismatches).astype(np.intp)
            negative = sampled.take(mismatches).astype(np.intp)
            # Iterate in reverse, since the most recently read rows are the most likely to still be cached.
            for feature_rows, step_size in zip(
                rows[::-1], step_sizes[::-1], strict=True
            ):
                row_starts = _take_unchecked(feature_rows, mismatches) << _CHOICE_BITS
                step_size = _take_unchecked(step_size, mismatches)
                np.add.at(weights, row_starts + positive, step_size)
                np.subtract.at(weights, row_starts + negative, step_size)

    def _rows(
        self, hashes: np.ndarray, tokens: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return weight row indices with shape (feature, choice). ``hashes`` has shape (feature, token)."""
        rows = _take_unchecked(hashes, tokens, axis=1)
        rows += nodes * _HASH_MULTIPLIER
        rows //= np.uint32(math.ceil((1 << 32) / len(self.weights)))
        return rows.astype(np.intp)

    def _visit(self, rows: np.ndarray) -> np.ndarray:
        """Update the visit counts for one step and return the fixed-point step size of each visit.

        A row's learning rate decays as 1 / sqrt(total visits), capped at 2 / (n + 1) for n visits in this step.
        """
        previous_visits = _take_unchecked(self.visits, rows)
        np.add.at(self.visits, rows.ravel()[::-1], np.float32(1))
        total_visits = _take_unchecked(self.visits, rows)
        min_damping = np.subtract(total_visits, previous_visits, out=previous_visits)
        min_damping += 1
        damping = np.sqrt(total_visits, out=total_visits)
        damping *= 2 / _LEARNING_RATE
        step_sizes = np.divide(
            2 * _FIXED_POINT_SCALE,
            np.maximum(damping, min_damping, out=damping),
            out=damping,
        )
        return np.ceil(step_sizes, out=step_sizes).astype(np.int16)

    def _odds(self, rows: np.ndarray, bias_idx: np.ndarray) -> np.ndarray:
        """Return the unnormalised softmax (exponentiated logits) for each choice."""
        weight_sums = _take_unchecked(self.weights, rows[0])
        for feature_rows in rows[1:]:
            weight_sums += _take_unchecked(self.weights, feature_rows)
        logits = weight_sums.astype(np.float32)
        logits *= 1 / _FIXED_POINT_SCALE
        logits += _take_unchecked(self.tree.biases, bias_idx)
        return np.exp(logits, out=logits)

    def _shard_changes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Train on one shard and yield, per table block, the visited rows with their sqrt(new visits) and weight deltas."""
        local_model = replace(
            self, weights=_aligned_copy(self.weights), visits=_aligned_copy(self.visits)
        )
        rng = np.random.default_rng(0)
        for texts in (
            batch[rows]
            for batch in batches
            for rows in iter_text_slices(batch["leaves"])
        ):
            leaves, *context = self.vocabulary.decoded(*texts.columns)
            features = hash_context_features(leaves, *context)
            minibatches = np.array_split(
                rng.permutation(len(leaves)), math.ceil(len(leaves) / _STEP_TOKENS)
            )
            for start in range(0, len(minibatches), _STEPS_PER_BATCH):
                chunk = minibatches[start : start + _STEPS_PER_BATCH]
                token_idx = np.concatenate(chunk)
                local_model.descend(
                    leaves.take(token_idx),
                    features.take(token_idx, axis=0),
                    rng,
                    len(chunk),
                )
        for block, visited_mask in enumerate(
            (local_model.visits > self.visits).reshape(-1, _BLOCK_ROWS)
        ):
            rows = block * _BLOCK_ROWS + np.flatnonzero(visited_mask)
            sqrt_visits = (
                np.sqrt(local_model.visits[rows] - self.visits[rows])
                .round()
                .astype(np.int16)
            )
            delta = local_model.weights.take(rows, axis=0) - self.weights.take(
                rows, axis=0
            )
            yield _encode_deltas(
                block, visited_mask, np.column_stack([sqrt_visits, delta])
            )


def _take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int = 0
) -> np.ndarray:
    """Gather values at indices known to be in bounds, using ``wrap`` because it is NumPy's fastest mode for them."""
    return values.take(indices, axis, mode="wrap")


def _sample_branches(odds: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Sample one branch per choice, with probability proportional to ``odds``."""
    cumulative = odds.T.copy()
    for previous, current in pairwise(cumulative):
        current += previous
    below_threshold = cumulative[:-1] <= cumulative[-1] * rng.random(
        len(odds), np.float32
    )
    return below_threshold.view(np.int8).sum(axis=0, dtype=np.int8)


def _aligned_copy(table: np.ndarray) -> np.ndarray:
    """Return a copy aligned for fast random access: no row spans two cache lines, and huge pages can be used."""
    buffer = np.empty(table.nbytes + 2 * _HUGE_PAGE_BYTES, np.uint8)
    # Recreate the dtype, since ``ufunc.at`` is ten times slower on an unpickled one.
    aligned = np.ndarray(
        table.shape, table.dtype.type, buffer, -buffer.ctypes.data % _HUGE_PAGE_BYTES
    )
    aligned[:] = table
    return aligned


def _table_rows(tokens: int, table_bytes: int) -> int:
    """Return the number of weight table rows for ``tokens`` training tokens, as a multiple of the block size."""
    max_blocks = table_bytes // (_ROW_BYTES * _BLOCK_ROWS)
    if max_blocks < 1:
        raise ValueError(f"the table needs at least {_ROW_BYTES * _BLOCK_ROWS} bytes")
    return min(
        max(1 << (2 * tokens).bit_length(), _BLOCK_ROWS), max_blocks * _BLOCK_ROWS
    )


@contextmanager
def _distribute_model(
    spark: SparkSession, model: MaxentModel
) -> Iterator[Callable[[], MaxentModel]]:
    """Broadcast the compressed model and yield a getter that tasks can call while the context is open.

    Capturing the model in a closure instead would leave each phase's weight table on disk uncompressed.
    """
    compressed = pa.BufferOutputStream()
    with pa.CompressedOutputStream(compressed, "zstd") as stream:
        # Unlike pickle, cloudpickle ships the class definitions to workers that cannot import them.
        cloudpickle.dump(model, stream, pickle.HIGHEST_PROTOCOL)
    broadcast = spark.sparkContext.broadcast([compressed.getvalue().to_pybytes()])
    del compressed, stream

    def get_model() -> MaxentModel:
        # Workers reuse a broadcast value across tasks, so cache the deserialised model in place of its bytes.
        cache = broadcast.value
        if isinstance(cache[0], bytes):
            cache[0] = pickle.load(
                pa.CompressedInputStream(pa.BufferReader(cache[0]), "zstd")
            )
        return cache[0]

    try:
        yield get_model
    finally:
        broadcast.destroy()


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        partial_counts = []
        for chunk in iter_text_batches([batch]):
            hashes, classes, _ = tokenize_texts(chunk["text"])
            partial_counts.append(_sum_token_counts(hashes, classes, None))
        if partial_counts:
            columns = _sum_token_counts(
                *map(np.concatenate, zip(*partial_counts, strict=True))
            )
            yield pa.record_batch(list(columns), ["token", "word_class", "count"])


def _sum_token_counts(
    hashes: np.ndarray, classes: np.ndarray, counts: np.ndarray | None
) -> tuple[np.ndarray, ...]:
    codes, unique_hashes = pd.factorize(hashes)
    token_classes = np.empty(len(unique_hashes), np.int64)
    token_classes[codes] = classes
    return unique_hashes, token_classes, np.bincount(codes, counts).astype(np.int64)


def _encode_deltas(
    block: int, visited_mask: np.ndarray, change: np.ndarray
) -> pa.RecordBatch:
    mask_bytes = np.packbits(visited_mask).tobytes()
    delta_bytes = change.astype(np.int16).tobytes()
    return pa.record_batch(
        {
            "block": pa.array([block], pa.int32()),
            "rows": [mask_bytes],
            "changes": [delta_bytes],
        }
    )


def _decode_deltas(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for block, mask_bytes, delta_bytes in zip(
            batch["block"], batch["rows"], batch["changes"], strict=True
        ):
            rows = np.flatnonzero(
                np.unpackbits(np.frombuffer(mask_bytes.as_py(), np.uint8))
            )
            yield block.as_py(), rows, np.frombuffer(
                delta_bytes.as_py(), np.int16
            ).reshape(-1, 1 + _BRANCHING_FACTOR)


def _average_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    delta_sums = np.zeros((_BLOCK_ROWS, 1 + _BRANCHING_FACTOR))
    shard_counts = np.zeros(_BLOCK_ROWS)
    for block, rows, delta in _decode_deltas(batches):
        delta_sums[rows] += delta
        shard_counts[rows] += 1
    yield _encode_deltas(
        block,
        shard_counts > 0,
        np.rint(delta_sums[shard_counts > 0] / shard_counts[shard_counts > 0, None]),
    )


def _score_rows(rows: DataFrame, model: MaxentModel) -> DataFrame:
    def score_batch(
        packed: pa.Array, others: pa.ListArray, rare: pa.ListArray
    ) -> pa.StructArray:
        model = get_model()
        leaves, classes, offsets = model.vocabulary.decoded(packed, others, rare)
        per_token = {
            "n_tokens": np.ones(len(leaves), np.int64),
            "n_known": (leaves != model.vocabulary.unseen.take(classes)).astype(
                np.int64
            ),
            "log_counts": model.log_masses(leaves),
            "log_probability": model.log_probabilities(
                leaves, hash_context_features(leaves, classes, offsets)
            ),
        }
        totals = [
            np.add.reduceat(values, offsets[:-1]) for values in per_token.values()
        ]
        return pa.StructArray.from_arrays(totals, list(per_token))

    with _distribute_model(rows.sparkSession, model) as get_model:
        score_parts = map_text_batches(
            score_batch, _SCORE_PARTS_SCHEMA, *map(F.col, ("leaves", "others", "rare"))
        )
        rows = stage(rows.select("row", score_parts.alias("parts")))
    n_tokens = F.col("n_tokens")
    log_counts = F.col("log_counts")
    row = (
        F.col("row")
        .withField("n_tokens", n_tokens)
        .withField("n_known", F.col("n_known"))
    )
    row = row.withField("train_tokens", F.lit(model.tokens).cast("bigint"))
    row = row.withField(
        "base_score", log_counts - n_tokens * math.log10(model.tokens + model.types + 1)
    )
    row = row.withField("score", F.col("log_probability"))
    return rows.select("row", "parts.*").select(row.alias("row")).select("row.*")
