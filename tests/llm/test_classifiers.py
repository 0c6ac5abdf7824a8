"""Test the quality and toxicity classifiers on held-out texts and against reference implementations."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from queuelight.llm.labelled import sample_labelled_texts
from queuelight.llm.quality import QualityModel, chunk_texts, fit_quality
from queuelight.llm.toxicity import (
    BackoffModel,
    extract_byte_ngrams,
    class_counts,
    fit_toxicity,
)
from tests.llm.corpus import documents, prose
from tests.support import make_df, rows_of

EDGE_CASE_ROWS = [(-1, None), (-2, ""), (None, "ba be"), (None, "ba be")]


def junk(rng, words):
    variant = rng.randrange(3)
    if variant == 0:
        return [word for word in prose(rng, 3) for _ in range(words // 3)]
    return [
        word.upper() + "!!" if variant == 1 else word + " |"
        for word in prose(rng, words)
    ]


def insulting(rng, words, endings=("ba", "do", "fi", "ga", "ke")):
    # "grux" is a made-up stem that stands in for an insult.
    text = prose(rng, words)
    for _ in range(2 + words // 60):
        text[rng.randrange(words)] = "grux" + rng.choice(endings)
    return text


def check_held_out_predictions(spark, fit, train_set, test_set):
    rows = [
        (n, " ".join(words)) for n, (words, _) in enumerate([*train_set, *test_set])
    ]
    labels_df = make_df(
        spark,
        "doc_id bigint, label int",
        [(n, label) for n, (_, label) in enumerate(train_set)],
    )
    docs_df = documents(spark, rows + EDGE_CASE_ROWS)
    scored_rows = rows_of(docs_df.select("doc_id", fit(docs_df, labels_df).score()))
    assert len(scored_rows) == len(rows) + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    scores = dict(scored_rows)
    assert scores[-1] == pytest.approx(scores[-2], rel=1e-4)
    return [
        (scores[n] >= 0.3) == label
        for n, (_, label) in enumerate(test_set, len(train_set))
    ]


def test_quality_classifies_held_out_texts_including_late_junk_in_long_text(spark):
    rng = random.Random(2)
    examples = [
        ((prose if n % 4 else junk)(rng, rng.randint(40, 200)), int(n % 4 > 0))
        for n in range(400)
    ]
    long_examples = [
        (prose(rng, 2000) + junk(rng, 200_000), 0),
        (prose(rng, 200_000), 1),
    ]
    is_correct = check_held_out_predictions(
        spark, fit_quality, examples[:300], examples[300:] + long_examples
    )
    assert sum(is_correct) >= 0.97 * len(is_correct) and is_correct[-2:] == [True, True]


def test_toxicity_classifies_held_out_texts_including_unseen_insult_variants(spark):
    rng = random.Random(3)
    examples = [
        ((prose if n % 5 else insulting)(rng, rng.randint(20, 300)), int(n % 5 == 0))
        for n in range(400)
    ]
    hard_examples = [
        (insulting(rng, 100, ["vo", "ti"]), 1),
        (prose(rng, 2000) + insulting(rng, 200_000), 1),
    ]
    is_correct = check_held_out_predictions(
        spark, fit_toxicity, examples[:300], examples[300:] + hard_examples
    )
    assert sum(is_correct) >= 0.97 * len(is_correct) and is_correct[-2:] == [True, True]


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_single_class_labels_predict_smoothed_prior(spark, fit):
    docs_df = documents(spark, [(1, "a"), (2, "b"), (3, None)])
    model = fit(
        docs_df,
        make_df(
            spark,
            "doc_id bigint, label int",
            [(1, 1), (2, 1), (3, None), (None, 0), (9, 0)],
        ),
    )
    assert [
        score for (score,) in rows_of(docs_df.select(model.score()))
    ] == pytest.approx([0.75] * 3)


def test_sample_respects_row_and_byte_limits_without_truncating_texts(spark):
    rows = [(n, f"{n:010}") for n in range(50)] + [
        (50, "too long " * 99),
        (3, "0000000003"),
    ]
    labels_df = make_df(
        spark, "doc_id bigint, label int", [(n, 0) for n in range(51)] + [(3, 1)]
    )
    docs_df = documents(spark, rows)
    assert (
        sample_labelled_texts(docs_df, labels_df, max_rows=7, max_bytes=10_000).count()
        == 7
    )
    assert rows_of(
        sample_labelled_texts(docs_df, labels_df, 99, 500), "text", "label"
    ) == [(t, n == 3) for n, t in rows[:50]]


def test_quality_model_matches_reference_convolution_over_overlapping_chunks():
    rng = random.Random(6)
    texts = [" ".join(prose(rng, 70)), " ".join(junk(rng, 9)), "", "x" * 128, "é" * 120]
    model = QualityModel.train(pa.array(texts), np.array([1, 0, 1, 0, 0]), 20)
    w = model.weights

    def extract_features(chunk):
        embedded = w["embedding"][[*chunk, *[256] * (128 - len(chunk))]]
        max_pooled = np.max(
            [w["filters"] @ embedded[i : i + 4].ravel() for i in range(125)], axis=0
        )
        return np.tanh((max_pooled + w["filter_bias"]) @ w["hidden"] + w["hidden_bias"])

    def predict_probability(data):
        last_start = max(len(data) - 128, 0)
        features = [
            extract_features(data[start : start + 128])
            for start in {*range(0, last_start, 112), last_start}
        ]
        logit = (
            np.append(np.mean(features, axis=0), np.max(features, axis=0)) @ w["output"]
            + w["output_bias"][0]
        )
        return 1 / (1 + math.exp(-logit))

    assert model.probabilities(pa.array(texts)) == pytest.approx(
        [predict_probability(t.encode()) for t in texts], rel=1e-4
    )


def test_quality_model_gradients_match_finite_differences():
    rng = random.Random(4)
    texts = pa.array([" ".join(prose(rng, 70)), " ".join(junk(rng, 30)), ""])
    labels = np.array([1, 0, 1])
    model = QualityModel(
        {
            name: w.astype(float)
            for name, w in QualityModel.train(texts, labels, 5).weights.items()
        }
    )
    gradients = model.gradients(*chunk_texts(texts), labels)
    for name, weights in model.weights.items():
        delta = 1e-7 * np.random.default_rng(0).normal(size=weights.shape)
        perturbed_models = (
            QualityModel(model.weights | {name: weights + sign * delta})
            for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            -np.log(np.abs(1 - labels - perturbed.probabilities(texts))).mean()
            for perturbed in perturbed_models
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-3, abs=1e-14
        ), name


def kneser_ney(highest_order_counts):
    """Build a recursive Kneser-Ney estimator of the probability of an n-gram's last byte from 7-byte n-gram counts."""
    counts, counts_by_context = highest_order_counts, defaultdict(Counter)
    for _ in range(7):
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram] = count
        counts = Counter(ngram[1:] for ngram, count in counts.items() if count)

    def probability(ngram):
        if not ngram:
            return 1 / 256
        context_counts = counts_by_context[ngram[:-1]]
        lower_order_prob = probability(ngram[1:])
        discount_mass = sum(min(count, 0.75) for count in context_counts.values())
        return (
            (max(context_counts[ngram] - 0.75, 0) + discount_mass * lower_order_prob)
            / context_counts.total()
            if discount_mass
            else lower_order_prob
        )

    return probability


def grams_of(text):
    return [
        int(ngram).to_bytes(7) for ngram in extract_byte_ngrams(pa.array([text]))[0]
    ]


def test_kneser_ney_matches_recursive_definition_and_sums_to_one():
    rng = random.Random(5)
    train_text = " ".join(prose(rng, 150))
    test_text = " ".join(prose(rng, 12)) + " xyz"
    model = BackoffModel.kneser_ney(
        *np.unique(extract_byte_ngrams(pa.array([train_text]))[0], return_counts=True)
    )
    test_ngrams, _ = extract_byte_ngrams(pa.array([test_text]))
    probability = kneser_ney(Counter(grams_of(train_text)))
    assert np.exp(model.log_probabilities(test_ngrams)) == pytest.approx(
        list(map(probability, grams_of(test_text)))
    )
    for ngram in test_ngrams[::5]:
        assert np.exp(
            model.log_probabilities(ngram >> 8 << 8 | np.arange(256))
        ).sum() == pytest.approx(1)


def test_toxicity_score_matches_likelihood_ratio_of_reference_models_with_shared_counts(
    spark,
):
    rng = random.Random(7)
    texts = [" ".join((insulting if n % 2 else prose)(rng, 30)) for n in range(84)]
    labels_df = make_df(
        spark, "doc_id bigint, label int", [(n, n % 2) for n in range(80)]
    )
    model = fit_toxicity(documents(spark, enumerate(texts)), labels_df)

    docs_by_class = [list(map(grams_of, texts[label:80:2])) for label in (0, 1)]
    counters = [
        [
            Counter(
                ngram for doc_ngrams in class_docs for ngram in container(doc_ngrams)
            )
            for class_docs in docs_by_class
        ]
        for container in (list, set)
    ]
    vocabulary = list(counters[0][0] + counters[0][1])
    term_freqs, doc_freqs = np.array(
        [
            [[counter[ngram] for ngram in vocabulary] for counter in class_counters]
            for class_counters in counters
        ]
    )
    counts = class_counts(term_freqs, doc_freqs, np.array([[40], [40]]))
    assert 0 < (counts != term_freqs.sum(axis=0)).any(axis=0).mean() < 0.05
    non_toxic_prob, toxic_prob = (
        kneser_ney(dict(zip(vocabulary, ngram_counts.tolist(), strict=True)))
        for ngram_counts in counts
    )

    log_ratios = [
        np.mean(
            [
                math.log(toxic_prob(ngram) / non_toxic_prob(ngram))
                for ngram in grams_of(text)
            ]
        )
        for text in texts[80:]
    ]
    expected = 1 / (
        1
        + np.exp(-model.slope * np.arcsinh(np.array(log_ratios) / 0.01) - model.offset)
    )
    assert model.probabilities(pa.array(texts[80:])) == pytest.approx(
        expected, rel=1e-4
    )
    assert (expected > 0.5).tolist() == [False, True, False, True]
