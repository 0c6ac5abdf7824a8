"""Tests for substring deduplication against a brute-force count of every sliding window."""

import random
from collections import Counter

import pytest

from queuelight.llm.repeats import remove_repeats
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, prose, split_words
from tests.support import assert_same_rows, rows_of


def brute_force_substring_dedup(rows, window):
    def get_ngrams(words):
        return [tuple(words[n : n + window]) for n in range(len(words) - window + 1)]

    counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(split_words(text))
    )
    for doc_id, text in rows:
        words = split_words(text)
        removed = {
            n + k
            for n, ngram in enumerate(get_ngrams(words))
            if counts[ngram] > 1
            for k in range(window)
        }
        starts, ends = (
            sorted(n for n in removed if n + step not in removed) for step in (-1, 1)
        )
        spans = [
            (start, end - start + 1) for start, end in zip(starts, ends, strict=True)
        ]
        yield doc_id, len(words), len(removed), [
            word for n, word in enumerate(words) if n not in removed
        ], spans


@pytest.mark.parametrize("window", [1, 8, 35])
def test_removes_duplicate_substrings_at_every_offset(spark, window):
    rng = random.Random(window)
    texts = []
    for shift in range(window + 1):
        for length in (window - 1, window, window + 7):
            passage = prose(rng, length)
            texts += [
                prose(rng, offset) + passage + prose(rng, rng.randrange(3))
                for offset in (shift, 3 * shift % 11)
            ]
    shared_passage = prose(rng, 60)
    texts += [prose(rng, n % 23) + shared_passage for n in range(150)]
    texts += [["la"] * length for length in (window, 3)] + [
        ["mi", "do"] * window,
        prose(rng, 150_000) + shared_passage,
    ]
    texts += [rng.choices("ab", k=40) for _ in range(10)]
    rows = [
        (n, "".join(word + rng.choice([" ", "\n", " \t"]) for word in text))
        for n, text in enumerate(texts)
    ]
    duplicate, unique = (" ".join(prose(rng, 50)) for _ in range(2))
    rows += [
        (-1, None),
        (-2, ""),
        (-3, " \n"),
        (None, None),
        (None, rows[4][1]),
        (7, duplicate),
        (7, duplicate),
        (7, unique),
    ]

    deduped = remove_repeats(documents(spark, rows), window).collect()
    actual = [
        (
            r.doc_id,
            r.n_words,
            r.n_removed,
            split_words(r.text),
            [tuple(s) for s in r.removed_spans],
        )
        for r in deduped
    ]
    assert_same_rows(actual, brute_force_substring_dedup(rows, window))
    assert all(row[name] == name for row in deduped for name in CONFLICTING_COLUMNS)


def test_preserves_whitespace_in_remaining_text(spark):
    texts = [
        " One\n\ntwo  a b c\tthree ",
        "a b c end",
        "start\na  b c\n",
        " a b c ",
        " A b c\n",
        "",
        None,
    ]
    deduped_df = remove_repeats(documents(spark, enumerate(texts)), window=3)
    expected = [" One\n\ntwo  three ", "end", "start", "", " A b c\n", "", None]
    assert rows_of(deduped_df, "doc_id", "text") == list(enumerate(expected))
