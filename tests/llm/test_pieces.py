"""Tests for SentencePiece encoding against the reference library, and for round-trip decoding."""

import os
import random
from pathlib import Path

import pytest
import sentencepiece

from queuelight.llm.pieces import PieceModel, decode_pieces, encode_pieces
from tests.llm.corpus import documents, prose, with_stale_columns
from tests.support import assert_same_rows, make_df, rows_of

# Concatenated protobuf messages are merged, so appending these bytes to a serialized model sets its type to
# unigram (AS_UNIGRAM) or enables removal of extra whitespace (SQUEEZING).
AS_UNIGRAM = b"\x12\x02\x18\x01"
SQUEEZING = b"\x1a\x02\x20\x01"


@pytest.fixture(scope="module")
def content() -> bytes:
    return (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()


def make_edge_case_texts() -> list[str]:
    rng = random.Random(7)
    fragments = [
        *" " * 6,
        *"aeinrst=-.0",
        "\n",
        "\t",
        "\r\n",
        "\x00",
        "é",
        "é",
        "梦",
        "🙂",
        "𐍈",
        "<s>",
        "<0x41>",
        "the",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)]
    return (
        texts
        + [" " * n + "x" for n in range(40)]
        + ["", "=" * 777, "ab" * 20_000, " ".join(prose(rng, 200_000))]
    )


def test_ids_match_sentencepiece_and_round_trip(spark, content):
    model = PieceModel.parse(content)
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_proto=content)
    rows = [
        *enumerate(make_edge_case_texts()),
        (None, None),
        (None, "again"),
        (None, "again"),
        (-1, "a▁b ▁"),
    ]
    encoded_df = encode_pieces(
        with_stale_columns(documents(spark, rows), "piece_ids", "round_trip"), model
    )
    decoded_rows = decode_pieces(
        encoded_df.withColumnRenamed("text", "original"), model
    ).collect()
    assert_same_rows([(row.doc_id, row.text) for row in decoded_rows], rows)
    for row in decoded_rows:
        assert row.round_trip is True and row.text == row.original
        if row.doc_id != -1:
            assert row.piece_ids == (
                None if row.text is None else reference_tokenizer.encode(row.text)
            )


def test_unigram_model_selects_highest_scoring_segmentation(spark, content):
    model = PieceModel.parse(content + AS_UNIGRAM)
    rng = random.Random(1)

    def score_segmentations(text):
        prefixes = [text[:n] for n in range(1, len(text) + 1) if text[:n] in model.ids]
        scores = [
            model.scores[model.ids[prefix]] + suffix_score
            for prefix in prefixes
            for suffix_score in score_segmentations(text[len(prefix) :])
        ]
        return scores if text else [0]

    rows = [(n, "".join(rng.choices("aeinrst ", k=9))) for n in range(200)]
    for row in encode_pieces(documents(spark, [*rows, (-1, "a𐍈b")]), model).collect():
        assert row.round_trip
        assert row.doc_id < 0 or sum(
            model.scores[piece_id] for piece_id in row.piece_ids
        ) == max(score_segmentations(" " + row.text))


def test_decode_handles_control_and_invalid_ids(spark, content):
    model = PieceModel.parse(content)
    word_id = model.ids[" the"]
    invalid_byte_id = model.byte_ids[0xFF]
    rows = [
        (1, [1, word_id, None, -5, 10**6, word_id, 2]),
        (2, [invalid_byte_id]),
        (3, []),
        (4, None),
    ]
    decoded_df = decode_pieces(
        make_df(spark, "doc_id bigint, piece_ids array<int>", rows), model
    )
    assert rows_of(decoded_df, "doc_id", "text") == [
        (1, "the the"),
        (2, "�"),
        (3, ""),
        (4, None),
    ]


def test_rejects_lossy_model(content):
    with pytest.raises(ValueError, match="loses text"):
        PieceModel.parse(content + SQUEEZING)
