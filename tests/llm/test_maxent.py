"""Tests for the maximum-entropy model: exact counts, normalized probabilities and improvement on held-out text."""

import math
import os
import pickle
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from queuelight.llm import maxent
from queuelight.llm.maxent import (
    MaxentModel,
    count_tokens,
    encode_texts,
    hash_context_features,
    score_texts,
)
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, lowered, prose, split_words
from tests.support import assert_same_rows


def make_markov_text(rng, vocabulary, n_words, lag):
    """Generate a text in which each word is usually determined by the word ``lag`` positions earlier."""
    word_ids = rng.choices(range(len(vocabulary)), k=n_words)
    for pos in range(lag, n_words):
        if rng.random() < 0.9:
            word_ids[pos] = (7 * word_ids[pos - lag] + 1) % len(vocabulary)
    return " ".join(vocabulary[n] for n in word_ids)


def encoded(model, texts_df):
    """Encode texts for a model whose vocabulary contains only frequent words."""
    empty_counts_df = count_tokens(texts_df).limit(0)
    return encode_texts(
        texts_df.select("text", F.xxhash64("text").alias("lot")),
        model.vocabulary,
        empty_counts_df,
    )


def extract_leaves_and_features(spark, model, text):
    """Return the leaf index and hashed context features of each token in the text."""
    columns = (
        encoded(model, documents(spark, [(0, text)]))
        .select("leaves", "others", "rare")
        .toArrow()
        .columns
    )
    leaves, *context = model.vocabulary.decoded(
        *(column.combine_chunks() for column in columns)
    )
    return leaves, hash_context_features(leaves, *context)


def test_counts_and_base_scores_are_exact_including_rare_words(spark):
    rng = random.Random(1)
    rows = [(n, " ".join(prose(rng, rng.randrange(60)))) for n in range(60)]
    rows += [(60, None), (61, ""), (None, "BA É"), (62, "Ba\tÉ\n"), (62, "Ba\tÉ\n")]
    rows += [(63, " ".join(prose(rng, 200_000)))]
    docs_df = documents(spark, rows).withColumn("score", F.lit("replaced"))
    scored_rows = score_texts(
        docs_df, F.col("doc_id") % 3 != 0, phases=1, frequent_words=20
    ).collect()

    tokenized_docs = [
        (doc_id, [*split_words(lowered(text)), None]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if doc_id is not None and doc_id % 3
        for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            len(tokens),
            sum(t in counts for t in tokens),
            sum(math.log10((counts[t] + 1) / smoothed_total) for t in tokens),
        )
        for doc_id, tokens in tokenized_docs
    ]
    assert_same_rows(
        [
            (row.doc_id, row.n_tokens, row.n_known, row.base_score)
            for row in scored_rows
        ],
        expected,
    )
    assert all(
        row.train_tokens == counts.total() and -math.inf < row.score < 0
        for row in scored_rows
    )
    assert all(row[name] == name for row in scored_rows for name in CONFLICTING_COLUMNS)


def test_learns_bigrams_and_skip_grams_without_training_on_held_out_rows(spark):
    rng = random.Random(2)
    vocabularies = {
        lag: [f"{prefix}{n}" for n in range(50)]
        for lag, prefix in ((1, "a"), (2, "b"), (3, "c"))
    }
    rows = [
        (n, make_markov_text(rng, vocabularies[1 + n % 3], 150, 1 + n % 3))
        for n in range(300)
    ]
    rows += [
        (-lag, make_markov_text(rng, words, 500, lag))
        for lag, words in vocabularies.items()
    ]
    rows += [(-4, " ".join(rng.choices(vocabularies[1], k=500)))] * 200
    scored_rows = (
        score_texts(documents(spark, rows), F.col("doc_id") >= 0, phases=2)
        .filter("doc_id < 0")
        .collect()
    )
    per_token_scores = {row.doc_id: row.score / row.n_tokens for row in scored_rows}
    assert all(per_token_scores[-lag] > -1 for lag in vocabularies)
    assert per_token_scores[-4] < -math.log10(50)


def test_next_token_probabilities_sum_to_one_after_sharded_training(spark):
    rng = random.Random(3)
    vocabulary = [f"xx{n}" for n in range(300)] + prose(rng, 50)
    texts_df = documents(
        spark, [(n, make_markov_text(rng, vocabulary, 200, 1)) for n in range(60)]
    )
    untrained = MaxentModel.from_counts(count_tokens(texts_df), frequent_words=1000)
    model = untrained.trained_on(encoded(untrained, texts_df), shards=3)

    leaves, features = extract_leaves_and_features(
        spark, model, make_markov_text(rng, vocabulary, 200, 1)
    )
    before, after = (
        m.log_probabilities(leaves, features).mean() for m in (untrained, model)
    )
    assert after > before + 0.5
    all_leaves = np.flatnonzero(model.mass)
    context = np.repeat(features[9:10], len(all_leaves), axis=0)
    assert (10 ** model.log_probabilities(all_leaves, context)).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_score_matches_naive_hierarchical_softmax_and_small_corpus_is_sharded(
    spark, monkeypatch
):
    rng = random.Random(5)
    original_train = MaxentModel.trained_on
    training_calls = []
    rows = [(n, " ".join(prose(rng, 80))) for n in range(40)]

    class SpyModel(MaxentModel):
        def trained_on(self, texts, shards):
            training_calls.append(
                (shards, original_train(MaxentModel(**vars(self)), texts, shards))
            )
            return training_calls[-1][1]

    monkeypatch.setattr(maxent, "MaxentModel", SpyModel)
    held_out_row = (
        score_texts(documents(spark, rows), F.col("doc_id") > 0, phases=1)
        .filter("doc_id = 0")
        .first()
    )
    ((shards, model),) = training_calls
    leaves, features = extract_leaves_and_features(spark, model, rows[0][1])
    expected = 0.0
    hashes_per_row = math.ceil(2**32 / len(model.weights))
    for token, node, bias, branch in zip(
        *(array.tolist() for array in model.tree.choices(leaves)), strict=True
    ):
        weight_rows = [
            (feature + node * 0x9E3779B1) % 2**32 // hashes_per_row
            for feature in features[token].tolist()
        ]
        logits = model.tree.biases[bias] + model.weights[weight_rows].sum(axis=0) / 1024
        expected += math.log10(math.exp(logits[branch]) / sum(map(math.exp, logits)))
    assert (
        shards == 4
        and model.weights.any()
        and held_out_row.score == pytest.approx(expected, rel=1e-5)
    )


def test_learns_markov_chain_over_shared_prefix_words_regardless_of_frequent_word_limit(
    spark,
):
    rng = random.Random(4)
    vocabulary = [f"xx{n}" for n in range(1500)]
    docs_df = documents(
        spark, [(n, make_markov_text(rng, vocabulary, 500, 1)) for n in range(-4, 300)]
    )
    low_limit_rows, high_limit_rows = (
        score_texts(docs_df, F.col("doc_id") >= 0, phases=1, frequent_words=limit)
        .filter("doc_id < 0")
        .collect()
        for limit in (20, 2000)
    )
    assert all(
        row.base_score / row.n_tokens < -3 and row.score / row.n_tokens > -1.5
        for row in low_limit_rows
    )
    assert {row.doc_id: row.score for row in low_limit_rows} == pytest.approx(
        {row.doc_id: row.score for row in high_limit_rows}
    )


def test_equally_rare_words_have_distinct_leaves_and_features(spark):
    vocabulary = [f"xx{n}" for n in range(5000)]
    texts_df = documents(spark, [(n, " ".join(vocabulary)) for n in range(8)])
    untrained = MaxentModel.from_counts(count_tokens(texts_df), frequent_words=6000)
    model = untrained.trained_on(encoded(untrained, texts_df), shards=1)

    leaves, features = extract_leaves_and_features(spark, model, " ".join(vocabulary))
    assert len(set(leaves)) == len(set(features[:, 0])) == len(vocabulary) + 1
    unigram_log_probs = model.log_masses(leaves) - math.log10(model.mass.sum())
    assert untrained.log_probabilities(leaves, features) == pytest.approx(
        unigram_log_probs, abs=1e-4
    )
    assert model.log_probabilities(leaves, features).mean() > -1
    all_leaves = np.arange(len(model.mass))
    context = np.repeat(features[9:10], len(all_leaves), axis=0)
    assert (10 ** model.log_probabilities(all_leaves, context)).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_weight_table_scales_with_training_tokens_within_memory_limit(spark):
    def make_model(n_tokens, **kwargs):
        counts_df = spark.createDataFrame(
            [(7, 0, n_tokens)], "token bigint, word_class bigint, count bigint"
        )
        return MaxentModel.from_counts(counts_df, frequent_words=1, **kwargs)

    assert [len(make_model(n_tokens).weights) for n_tokens in (100_000, 200_000)] == [
        1 << 18,
        1 << 19,
    ]
    assert len(make_model(400_000).weights) == 1 << 20
    for table_bytes in (1_000_000, 100_000_000):
        capped_model = make_model(10**10, table_bytes=table_bytes)
        assert (
            0.8 * table_bytes
            < capped_model.weights.nbytes + capped_model.visits.nbytes
            <= table_bytes
        )
        max_hash = np.full((1, 1), 0xFFFFFFFF, np.uint32)
        assert np.isfinite(
            capped_model.log_probabilities(np.array([0]), max_hash)
        ).all()
    with pytest.raises(ValueError, match="at least"):
        make_model(1, table_bytes=1000)


def test_distributed_model_is_deserialized_once_per_worker(spark):
    class RandomOnUnpickle:
        def __reduce__(self):
            return os.urandom, (16,)

    n_tasks = 4 * spark.sparkContext.defaultParallelism + 32
    with maxent._distribute_model(spark, [RandomOnUnpickle()]) as load_model:
        results_rdd = spark.sparkContext.parallelize(list(range(n_tasks)), n_tasks).map(
            lambda _: (os.getpid(), *load_model())
        )
        worker_pids, copies = map(set, zip(*results_rdd.collect(), strict=True))
    assert len(copies) == len(worker_pids)


@pytest.mark.parametrize("most_listed", [1, 7, 64, 1000])
def test_bounded_lookup_table_maps_every_leaf_to_its_run(monkeypatch, most_listed):
    monkeypatch.setattr(maxent, "_MOST_LISTED_LEAVES", most_listed)
    lengths = np.array([1, 1, 30, 2, 1, 200, 1, 17])
    tree = maxent.ClassTree.over(np.arange(8, 0, -1), lengths)
    assert (
        tree.runs(np.arange(lengths.sum())).tolist()
        == np.repeat(np.arange(8), lengths).tolist()
    )
    assert len(tree._listed_runs[1]) <= most_listed


def make_small_model():
    """Build an untrained model with a few high-frequency leaves and runs that span up to three tree levels."""
    tree = maxent.ClassTree.over(
        20_000 // np.arange(1, 41) ** 2, np.array([1] * 37 + [5, 40, 700])
    )
    return MaxentModel(
        0, 0, None, tree, np.zeros((4096, 16), np.int16), np.zeros(4096, np.float32)
    )


def test_batched_sgd_steps_exactly_match_sequential_steps():
    model = make_small_model()
    rng = np.random.default_rng(6)
    leaves = rng.choice(len(model.mass), 2503, p=model.mass / model.mass.sum())
    features = hash_context_features(leaves, leaves % 3, np.array([0, len(leaves)]))

    weights = model.weights.copy()
    visits = model.visits.copy()
    sampling_rng = np.random.default_rng(0)
    for batch in np.array_split(np.arange(len(leaves)), 5):
        token, node, bias, branch = model.tree.choices(leaves[batch])
        rows = (features[batch][token].T + node * np.uint32(0x9E3779B1)) // (
            2**32 // len(weights)
        )
        cumulative_odds = np.exp(
            weights[rows].sum(axis=0).astype(np.float32) / 1024
            + model.tree.biases[bias]
        ).cumsum(axis=1)
        sampled_branch = (
            cumulative_odds[:, :-1]
            <= cumulative_odds[:, -1:] * sampling_rng.random((len(node), 1), np.float32)
        ).sum(axis=1)
        batch_visits = np.bincount(rows.ravel(), minlength=len(visits)).astype(
            np.float32
        )
        visits += batch_visits
        step_sizes = np.ceil(
            1024
            * np.minimum(0.25 / np.sqrt(visits[rows]), 2 / (batch_visits[rows] + 1))
        ).astype(np.int16)
        np.add.at(weights, (rows, branch), step_sizes)
        np.subtract.at(weights, (rows, sampled_branch), step_sizes)

    model.descend(leaves, features, np.random.default_rng(0), steps=5)
    assert (
        weights.any()
        and np.array_equal(model.weights, weights)
        and np.array_equal(model.visits, visits)
    )


def test_training_and_scoring_batch_tree_traversals(spark, monkeypatch):
    text = " ".join(prose(random.Random(7), 40_000))
    texts_df = documents(spark, [(0, text)])
    model = MaxentModel.from_counts(count_tokens(texts_df), frequent_words=50_000)
    batches = (
        encoded(model, texts_df)
        .select("leaves", "others", "rare")
        .toArrow()
        .to_batches()
    )
    leaves, features = extract_leaves_and_features(spark, model, text)

    traversal_sizes = []
    original_runs = maxent.ClassTree.runs
    monkeypatch.setattr(
        maxent.ClassTree,
        "runs",
        lambda tree, batch: traversal_sizes.append(len(batch))
        or original_runs(tree, batch),
    )
    assert list(model._shard_changes(iter(batches)))
    assert sum(traversal_sizes) == len(leaves) and len(traversal_sizes) <= 4
    traversal_sizes.clear()
    assert (model.log_probabilities(leaves, features) < 0).all() and len(
        traversal_sizes
    ) <= 4


def test_batch_scores_match_single_token_scores():
    model = make_small_model()
    rng = np.random.default_rng(8)
    model.weights[:] = rng.integers(-500, 500, model.weights.shape)
    leaves = rng.integers(len(model.mass), size=40_000)
    features = hash_context_features(leaves, leaves % 3, np.array([0, len(leaves)]))
    single_token_scores = [
        model.log_probabilities(leaves[[pos]], features[[pos]])[0]
        for pos in range(0, len(leaves), 97)
    ]
    assert model.log_probabilities(leaves, features)[::97] == pytest.approx(
        single_token_scores, abs=1e-5
    )


def test_unpickled_model_weights_are_page_aligned():
    model = make_small_model()
    model.weights[:] = np.random.default_rng(9).integers(-500, 500, model.weights.shape)
    copies = [
        pickle.loads(pickle.dumps(model, pickle.HIGHEST_PROTOCOL)).weights
        for _ in range(3)
    ]
    assert all(
        copy.ctypes.data % 4096 == 0 and np.array_equal(copy, model.weights)
        for copy in copies
    )


@pytest.mark.parametrize("frequent_words", [0, 25])
def test_rare_words_encode_as_single_integers_and_decode_to_same_leaves(
    spark, frequent_words
):
    rng = random.Random(10)
    rows = [(n, " ".join(prose(rng, 60))) for n in range(12)] + [(12, None), (13, "")]
    rows += rows[-4:]
    counts_df = count_tokens(documents(spark, rows[:8]))
    small_vocab, full_vocab = (
        MaxentModel.from_counts(counts_df, limit).vocabulary
        for limit in (frequent_words, 1000)
    )
    texts_df = documents(spark, rows).select("doc_id", "text", F.lit(0).alias("lot"))

    def encode_columns(vocabulary):
        encoded_df = (
            encode_texts(texts_df, vocabulary, counts_df)
            .orderBy("doc_id")
            .select("leaves", "others", "rare")
        )
        assert [dtype for _, dtype in encoded_df.dtypes] == [
            "binary",
            "int",
            "array<bigint>",
        ]
        return [column.combine_chunks() for column in encoded_df.toArrow().columns]

    assert len(small_vocab.frequent) == frequent_words
    assert all(
        map(
            np.array_equal,
            small_vocab.decoded(*encode_columns(small_vocab)),
            full_vocab.decoded(*encode_columns(full_vocab)),
        )
    )
