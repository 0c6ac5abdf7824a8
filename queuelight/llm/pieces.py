"""SentencePiece encoding and decoding, using an Aho-Corasick automaton to drive a single-pass Viterbi search.

After each character, the automaton's output links list every piece that ends at that position, and each
of those pieces relaxes the position's best score. For a unigram model, this is the entire search.
BPE scores are merge ranks rather than log-probabilities, so a piece may only follow another if BPE merging
would produce that same pair. This leaves exactly one path, which is the model's own segmentation.
"""

import math
import struct
from array import array
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelight import files
from queuelight.llm.arrays import counts_to_offsets, get_utf8_buffer
from queuelight.llm.frames import map_text_batches

# Protobuf field numbers and enum values of the SentencePiece model file.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_REWRITE_RULES, _DUMMY_PREFIX, _SQUEEZE_SPACES = 2, 3, 4
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

_NO_PIECE = -1
_MAX_CACHE_SIZE = 1 << 17
_ENCODED_SCHEMA = "struct<ids: array<int>, round_trip: boolean>"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary: the ids of text pieces and bytes, and the score and decoded bytes of each id."""

    ids: dict[str, int]
    byte_ids: list[int]
    scores: list[float]
    surfaces: list[bytes]
    merges: bool
    dummy_prefix: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a unigram or BPE model. The model must be lossless, with byte fallback and no normalization."""
        messages: dict[int, list[bytes]] = {_PIECES: [], _TRAINER: [], _NORMALISER: []}
        for field, value in _iter_protobuf_fields(content):
            messages.get(field, []).append(value)
        trainer, normalizer = (
            dict(_iter_protobuf_fields(b"".join(messages[field])))
            for field in (_TRAINER, _NORMALISER)
        )

        ids, byte_ids, scores, surfaces = {}, {}, [], []
        for piece_id, piece in enumerate(
            dict(_iter_protobuf_fields(message)) for message in messages[_PIECES]
        ):
            text = piece[_TEXT].decode().replace("▁", " ")
            piece_type = piece.get(_KIND, _NORMAL)
            scores.append(struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0])
            surfaces.append(
                bytes.fromhex(text[3:-1])
                if piece_type == _BYTE
                else text.encode() * (piece_type == _NORMAL)
            )
            if piece_type == _NORMAL:
                ids[text] = piece_id
            elif piece_type == _BYTE:
                byte_ids[surfaces[-1][0]] = piece_id
            elif piece_type not in (_UNKNOWN, _CONTROL):
                raise ValueError("user-defined and unused pieces are not supported")

        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or trainer.get(_SPACE_AS_SUFFIX):
            raise ValueError(
                "only unigram and BPE models that put the space before a word are supported"
            )
        if (
            len(byte_ids) < 256
            or normalizer.get(_REWRITE_RULES)
            or normalizer.get(_SQUEEZE_SPACES, True)
        ):
            raise ValueError(
                "the model loses text: it has no byte fallback, or it normalises"
            )
        ordered_byte_ids = [byte_ids[byte] for byte in range(256)]
        return cls(
            ids,
            ordered_byte_ids,
            scores,
            surfaces,
            model_type == _BPE,
            bool(normalizer.get(_DUMMY_PREFIX, True)),
        )


def load_piece_model(spark: SparkSession, path: str) -> PieceModel:
    """Load a ``.model`` file from any file system Spark can access. The model is shipped to executors with each task."""
    return PieceModel.parse(files.read_bytes(spark, path))


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each full ``text`` into ``piece_ids``, with ``round_trip`` flagging whether they decode back exactly.

    Null text gives null ids, and empty text gives an empty array. The ids match the model's own tokenizer, except
    that a literal ``▁`` is encoded as bytes rather than treated as a space. Ties between unigram paths go
    to the one with the longer last piece. Every row is returned, and no BOS or EOS tokens are added. Columns of
    the same names are overwritten, duplicate rows get identical results, and empty input gives empty output.
    """
    codec = _Codec(model)

    def encode(texts: pa.Array) -> pa.StructArray:
        ids = codec.encode(texts)
        round_trip = pc.fill_null(pc.equal(codec.decode(ids), texts), True)
        return pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])

    encoded = map_text_batches(encode, _ENCODED_SCHEMA, "text", most_bytes=4 << 20)
    return docs.withColumns(
        {"piece_ids": encoded["ids"], "round_trip": encoded["round_trip"]}
    )


def decode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``piece_ids`` into ``text``. A null array gives null.

    Null, control and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    codec = _Codec(model)

    def decode(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return docs.withColumn("text", F.arrow_udf(decode, "string")("piece_ids"))


class _AhoCorasickAutomaton:
    """A trie of the pieces. A state's ``fallback`` (failure link) is its longest proper suffix in the trie, and its
    ``output`` is a linked list of (id, length, next link) for the pieces that end there, longest first.
    """

    def __init__(self, ids: dict[str, int]):
        self.moves: list[dict[str, int]] = [{}]
        terminals = {}
        for text, piece_id in ids.items():
            state = 0
            for char in text:
                state = self.moves[state].setdefault(char, len(self.moves))
                if state == len(self.moves):
                    self.moves.append({})
            terminals[state] = (piece_id, len(text))

        self.fallback = [0] * len(self.moves)
        self.output: list[tuple | None] = [None] * len(self.moves)
        queue = deque([0])
        while queue:
            state = queue.popleft()
            for char, child in self.moves[state].items():
                self.fallback[child] = state and self.step(self.fallback[state], char)
                suffix_output = self.output[self.fallback[child]]
                self.output[child] = (
                    (*terminals[child], suffix_output)
                    if child in terminals
                    else suffix_output
                )
                queue.append(child)

    def step(self, state: int, char: str) -> int:
        while state and char not in self.moves[state]:
            state = self.fallback[state]
        return self.moves[state].get(char, 0)


class _Codec:
    """Encodes and decodes Arrow arrays. The automaton and bounded caches are built lazily within each task."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._known_paths, self._known_pairs = _BoundedCache(
            self.best_path
        ), _BoundedCache(self._stay_apart)
        # Viterbi table for the previous text. Per position: best score, last piece's start and id, automaton state.
        self._text = ""
        self._best = [(0.0, 0, _NO_PIECE, 0)]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Split texts at boundaries that no piece can span, then encode each distinct segment once."""
        data, text_offsets = get_utf8_buffer(texts)
        needs_prefix = (np.diff(text_offsets) > 0) & self.model.dummy_prefix
        data = np.insert(data, text_offsets[:-1][needs_prefix], ord(" "))
        text_offsets = text_offsets + counts_to_offsets(needs_prefix)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._parted.take(
            np.ndarray(max(len(data) - 1, 0), "<u2", data, strides=(1,))
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()

        order = pc.sort_indices(segments.dictionary)
        path_cache = self._known_paths
        unique_segments = (
            segments.dictionary.take(order).to_numpy(zero_copy_only=False).tolist()
        )
        paths = [
            path_cache[segment] if len(segment) <= 32 else self.best_path(segment)
            for segment in unique_segments
        ]
        paths = pa.array(paths, pa.large_binary()).take(pc.sort_indices(order))
        ids, id_offsets = get_utf8_buffer(paths.take(segments.indices))
        offsets = pa.array(
            id_offsets[np.searchsorted(boundaries, text_offsets)] // 4, pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, ids.view(np.int32), mask=texts.is_null()
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        empty_id = len(self.model.surfaces)
        ids = pc.fill_null(id_lists.flatten(), empty_id).to_numpy()
        surfaces = self._surfaces.take(
            np.where((ids < 0) | (ids > empty_id), empty_id, ids)
        )
        offsets = pa.array(
            counts_to_offsets(pc.fill_null(id_lists.value_lengths(), 0).to_numpy()),
            pa.int32(),
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, surfaces, mask=id_lists.is_null()), b""
        )
        prefix = b" " * self.model.dummy_prefix
        texts = [
            raw and raw.removeprefix(prefix).decode(errors="replace")
            for raw in joined.to_pylist()
        ]
        return pa.array(texts, pa.string())

    def best_path(self, segment: bytes) -> bytes:
        """Return the best segmentation as packed 32-bit ids. Out-of-vocabulary characters use byte fallback.

        The search resumes after the prefix shared with the previous segment, so sorted input saves the most work.
        """
        model = self.model
        automaton = self._automaton
        is_valid_pair = self._known_pairs
        transitions = automaton.moves
        output = automaton.output
        scores = model.scores
        is_bpe = model.merges
        text = segment.decode(errors="replace")
        best = self._best
        prefix_len = 0
        for char, cached_char in zip(text, self._text, strict=False):
            if char != cached_char:
                break
            prefix_len += 1
        del best[prefix_len + 1 :]
        self._text, state = text, best[-1][3]
        for end, char in enumerate(text[prefix_len:], prefix_len + 1):
            state = transitions[state].get(char) or automaton.step(state, char)
            link, best_entry, length = output[state], None, 0
            while link:
                piece_id, length, link = link
                score, _, prev_id, _ = best[end - length]
                if is_bpe and not is_valid_pair[prev_id << 32 | piece_id]:
                    continue
                if best_entry is None or score + scores[piece_id] > best_entry[0]:
                    best_entry = (
                        score + scores[piece_id],
                        end - length,
                        piece_id,
                        state,
                    )
                if is_bpe:
                    break
            if best_entry is None or (
                not is_bpe
                and length > 1
                and best[-1][0] + self._fallback_score > best_entry[0]
            ):
                best_entry = (
                    best[-1][0] + self._fallback_score,
                    end - 1,
                    _NO_PIECE,
                    state,
                )
            best.append(best_entry)

        path, end = array("i"), len(text)
        while end:
            _, end, piece_id, _ = best[end]
            if piece_id == _NO_PIECE:
                path.extend(
                    model.byte_ids[byte] for byte in reversed(text[end].encode())
                )
            else:
                path.append(piece_id)
        return path[::-1].tobytes()

    @cached_property
    def _automaton(self) -> _AhoCorasickAutomaton:
        return _AhoCorasickAutomaton(self.model.ids)

    @cached_property
    def _surfaces(self) -> pa.Array:
        return pa.array([*self.model.surfaces, b""], pa.binary())

    @cached_property
    def _fallback_score(self) -> float:
        return (
            min(
                (self.model.scores[piece_id] for piece_id in self.model.ids.values()),
                default=0.0,
            )
            - 10
        )

    @cached_property
    def _parted(self) -> np.ndarray:
        """Lookup table by byte pair (as uint16): true if the second byte starts a character and no piece has the pair."""
        is_boundary = np.ones((256, 256), bool)
        is_boundary[0x80:0xC0] = False
        for first, second in {
            pair for piece in self.model.ids for pair in pairwise(piece.encode())
        }:
            is_boundary[second, first] = False
        return is_boundary.ravel()

    @cached_property
    def _ranks(self) -> dict[str, float]:
        return {
            text: self.model.scores[piece_id]
            for text, piece_id in self.model.ids.items()
        }

    def _stay_apart(self, packed_pair: int) -> bool:
        """Check whether applying BPE merges to the characters of two pieces, best rank first, gives the same two pieces."""
        left, right = (
            self.model.surfaces[piece_id].decode() if piece_id >= 0 else ""
            for piece_id in divmod(packed_pair, 1 << 32)
        )
        get_rank, no_merge = self._ranks.get, -math.inf
        symbols, boundary = list(left + right), len(left)
        ranks = [get_rank(a + b, no_merge) for a, b in pairwise(symbols)]
        while ranks and (best_rank := max(ranks)) > no_merge:
            idx = ranks.index(best_rank)
            if idx + 1 == boundary:
                return False
            boundary -= idx < boundary
            symbols[idx] += symbols.pop(idx + 1)
            del ranks[idx]
            if idx:
                ranks[idx - 1] = get_rank(symbols[idx - 1] + symbols[idx], no_merge)
            if idx < len(ranks):
                ranks[idx] = get_rank(symbols[idx] + symbols[idx + 1], no_merge)
        return symbols[-1] == right


class _BoundedCache(dict):
    """A size-bounded memoization cache. When full, it evicts the most recently inserted half of its entries."""

    def __init__(self, function: Callable):
        self.function = function

    def __missing__(self, key: object) -> object:
        if len(self) >= 2 * _MAX_CACHE_SIZE:
            for _ in range(_MAX_CACHE_SIZE):
                self.popitem()
        result = self[key] = self.function(key)
        return result


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a serialized protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
            if message[pos - 1] < 0x80:
                return value

    while pos < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            pos += size
            yield field, message[pos - size : pos]
