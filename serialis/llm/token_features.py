"""Tokenization and features for secret detection: token shape, context and file statistics."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from serialis.llm.batches import (
    from_byte_buffer,
    sizes_to_offsets,
    offsets_to_parent_indices,
    to_byte_buffer,
)

_SPACE, _SIGN, _LATIN, _OTHER_SCRIPT = range(4)
# UTF-8 lead bytes of accented Latin letters.
_ACCENTED_LEAD_BYTES = bytes(range(0xC3, 0xCA))
# Punctuation that can occur inside API keys and access tokens.
_JOINERS = b"_-+/."
# A token's shape records which of these byte classes it contains: lowercase letters, uppercase
# letters, digits, non-hexadecimal letters and non-ASCII bytes.
_SHAPE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    (string.ascii_lowercase[6:] + string.ascii_uppercase[6:]).encode(),
    bytes(range(128, 256)),
)
_HAS_DIGIT, _CASE_OR_DIGIT = 0b100, 0b111
_LENGTH_BIN_EDGES = (2, 3, 5, 8, 12, 16, 20, 28, 40)
_FRACTION_BIN_EDGES = (0.01, 0.15, 0.3, 0.5)
_LINE_LENGTH_BIN_EDGES = (8, 30, 100)
_CONTEXT_WORD_OFFSETS = (-3, -2, -1, 1, 2)
_CONTEXT_SHAPE_OFFSETS = (-2, -1, 1, 2)

_LENGTHS = len(_LENGTH_BIN_EDGES) + 1
_SHARES = len(_FRACTION_BIN_EDGES) + 1
_NUM_SHAPES = _LENGTHS << len(_SHAPE_CLASSES)


def _build_byte_table(default: int, overrides: dict[bytes, int]) -> np.ndarray:
    table = np.full(256, default, np.uint8)
    for byte_set, value in overrides.items():
        table[list(byte_set)] = value
    return table


_BYTE_KINDS = _build_byte_table(
    _SIGN,
    {
        string.whitespace.encode(): _SPACE,
        bytes(range(128, 256)): _OTHER_SCRIPT,
        (string.ascii_letters + string.digits).encode() + _ACCENTED_LEAD_BYTES: _LATIN,
    },
)
_IS_ACCENTED_LEAD_BYTE = _build_byte_table(0, {_ACCENTED_LEAD_BYTES: 1}).astype(bool)
_IS_KEY_BYTE = (_BYTE_KINDS == _LATIN) | _build_byte_table(0, {_JOINERS: 1}).astype(
    bool
)
_CLASS_BITS = sum(
    _build_byte_table(0, {byte_set: 1 << bit})
    for bit, byte_set in enumerate(_SHAPE_CLASSES)
)
_LENGTH_CLASS = np.searchsorted(
    _LENGTH_BIN_EDGES, range(_LENGTH_BIN_EDGES[-1] + 1), "right"
).astype("i4")


class Tokens(NamedTuple):
    """Tokens of a batch of texts: Latin alphanumeric runs, runs of other scripts, and punctuation.

    ``starts`` and ``stops`` are byte offsets into ``data``. ``text_bounds`` holds the byte offsets
    that delimit the texts, and ``bounds`` holds the corresponding token offsets.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array
    codes: np.ndarray

    def code_points(self, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets into ``data`` to code point offsets."""
        return offsets - np.searchsorted(np.flatnonzero(self.data >> 6 == 2), offsets)


def tokenize(texts: pa.Array) -> Tokens:
    """Split non-null texts into tokens, dropping only whitespace."""
    data, text_offsets = to_byte_buffer(texts)
    kinds = _BYTE_KINDS[data]
    kinds[1:][_IS_ACCENTED_LEAD_BYTE[data[:-1]]] = _LATIN
    continues_run = np.zeros(len(data) + 1, bool)
    continues_run[1:-1] = (kinds[1:] == kinds[:-1]) & (kinds[1:] != _SIGN)
    continues_run[text_offsets] = False
    in_token = kinds != _SPACE
    starts = np.flatnonzero(in_token & ~continues_run[:-1])
    stops = np.flatnonzero(in_token & ~continues_run[1:]) + 1
    words = from_byte_buffer(
        data[in_token], sizes_to_offsets(stops - starts), pa.string()
    ).dictionary_encode()
    token_offsets = np.searchsorted(starts, text_offsets)
    return Tokens(
        data,
        text_offsets,
        starts,
        stops,
        token_offsets,
        words.dictionary,
        words.indices.to_numpy(),
    )


def _shape_ids(class_masks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return class_masks.astype(np.int32) * _LENGTHS + _LENGTH_CLASS.take(
        lengths, mode="clip"
    )


def _bin_marked_fraction(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bin the fraction of true ``mask`` values in each range delimited by ``offsets``."""
    fractions = np.diff(sizes_to_offsets(mask)[offsets]) / np.maximum(
        np.diff(offsets), 1
    )
    return np.searchsorted(_FRACTION_BIN_EDGES, fractions).astype(np.int32)


def extract_token_features(
    tokens: Tokens, known_words: Sequence[str]
) -> tuple[np.ndarray, int]:
    """Return a feature id matrix (feature groups by tokens) and the size of the feature id space.

    A *chunk* is a run of tokens that could form a single key, such as ``ab_12-cd``. Words not in
    the lower-cased ``known_words`` share one out-of-vocabulary id and differ only by their shapes.
    """
    data, text_offsets, starts, stops, token_offsets, vocabulary, codes = tokens
    word_bytes, word_offsets = to_byte_buffer(vocabulary)
    class_bits = _CLASS_BITS[word_bytes]
    text_indices = offsets_to_parent_indices(token_offsets)
    class_masks = np.bitwise_or.reduceat(class_bits, word_offsets[:-1])[codes]
    shapes = _shape_ids(class_masks, stops - starts)
    # Random strings switch between lowercase, uppercase and digits far more often than words do.
    is_transition = np.diff(class_bits & _CASE_OR_DIGIT, prepend=0) != 0
    is_transition[word_offsets[:-1]] = False
    transition_ids = (
        _bin_marked_fraction(is_transition, word_offsets)[codes] * _LENGTHS
        + shapes % _LENGTHS
    )

    unknown_id, pad_id, vocab_size = range(len(known_words), len(known_words) + 3)
    known_word_ids = pc.index_in(
        pc.ascii_lower(vocabulary), pa.array(known_words, pa.string())
    )
    word_ids = known_word_ids.fill_null(unknown_id).to_numpy()[codes]

    def get_context(values: np.ndarray, distance: int, fill_value: int) -> np.ndarray:
        shifted = np.roll(values, -distance)
        edge_indices = (
            token_offsets[:, None] - np.arange(min(distance, 0), max(distance, 0)) - 1
        )
        shifted[edge_indices[(edge_indices >= 0) & (edge_indices < len(values))]] = (
            fill_value
        )
        return shifted

    is_adjacent = get_context(stops, -1, -1) == starts
    is_punct = _BYTE_KINDS[data[starts]] == _SIGN
    is_key_part = _IS_KEY_BYTE[data[starts]]
    is_chunk_start = ~(is_adjacent & is_key_part & get_context(is_key_part, -1, False))
    is_chunk_end = get_context(is_chunk_start, 1, True)
    chunk_starts = np.flatnonzero(is_chunk_start)
    chunk_ids = np.cumsum(is_chunk_start) - 1
    chunk_shapes = _shape_ids(
        np.bitwise_or.reduceat(class_masks, chunk_starts),
        stops[is_chunk_end] - starts[chunk_starts],
    )
    chunk_transition_ids = np.maximum.reduceat(
        shapes % _LENGTHS * _SHARES + transition_ids // _LENGTHS, chunk_starts
    )
    token_flags = (4 * is_punct + 2 * is_chunk_start + is_chunk_end).astype(np.int32)
    cue_word_ids = np.where(is_punct, get_context(word_ids, -1, pad_id), word_ids)
    for _ in range(2):
        cue_word_ids = np.where(
            is_punct, get_context(cue_word_ids, -1, pad_id), cue_word_ids
        )

    line_counts = (
        np.diff(np.searchsorted(np.flatnonzero(data == ord("\n")), text_offsets)) + 1
    )
    line_length_bins = np.searchsorted(
        _LINE_LENGTH_BIN_EDGES, np.diff(token_offsets) / line_counts
    )
    has_digit = class_masks & _HAS_DIGIT > 0
    file_stats = (
        _bin_marked_fraction(is_punct, token_offsets),
        _bin_marked_fraction(has_digit, token_offsets),
        line_length_bins,
    )

    feature_groups = [
        (shapes, _NUM_SHAPES),
        (transition_ids, _SHARES * _LENGTHS),
        (word_ids, vocab_size),
        (4 * token_flags + 2 * is_adjacent + get_context(is_adjacent, 1, False), 32),
        *(
            (get_context(word_ids, distance, pad_id), vocab_size)
            for distance in _CONTEXT_WORD_OFFSETS
        ),
        *(
            (get_context(shapes, distance, _NUM_SHAPES), _NUM_SHAPES + 1)
            for distance in _CONTEXT_SHAPE_OFFSETS
        ),
        (8 * chunk_shapes[chunk_ids] + token_flags, 8 * _NUM_SHAPES),
        (chunk_transition_ids[chunk_ids], _SHARES * _LENGTHS),
        (word_ids[chunk_starts][chunk_ids], vocab_size),
        (get_context(cue_word_ids, -1, pad_id)[chunk_starts][chunk_ids], vocab_size),
        *((2 * stat[text_indices] + has_digit, 2 * _SHARES) for stat in file_stats),
    ]
    id_offsets = sizes_to_offsets([cardinality for _, cardinality in feature_groups])
    features = np.empty((len(feature_groups), len(codes)), np.int32)
    for row, (ids, _), offset in zip(features, feature_groups, id_offsets.tolist()):
        np.add(ids, offset, out=row, casting="unsafe")
    return features, int(id_offsets[-1])
