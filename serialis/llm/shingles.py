"""Task-local computation of shingle sets and their pigeonhole signatures."""

import math
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from serialis.llm.batches import (
    EncodedWords,
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    combine_hashes,
    hash_strings,
    offsets_to_parent_indices,
    sorted_distinct_per_group,
    split_words,
)
from serialis.llm.linking import jaccard_matrix, to_dense_ids

# Number of low-order signature bits that encode the size band.
BAND_BITS = 8
# Extra segments beyond the pigeonhole minimum let a set skip segments shared by many other sets.
_EXTRA_SEGMENT_RATIO = Fraction(15, 100)


def size_bands(threshold: float) -> list[int]:
    """Return the maximum set size of each band; similar sets fall in the same or adjacent bands."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    upper_bounds = [1]
    growth_factor = max(1 / threshold**2, 1.1)
    while upper_bounds[-1] < 2**31:
        upper_bounds.append(math.ceil(upper_bounds[-1] * growth_factor))
    return upper_bounds


class Shingler:
    """Converts texts to sets of word n-grams and splits each set into segments by hash range.

    A pair of sets is matched in the size band of the smaller set, so each set has a *placement* in
    every band from that of its smallest possible match up to its own. A placement's ``reach`` is
    the maximum size of the symmetric difference with a match in that band. A band's segment count
    always exceeds this maximum.
    """

    def __init__(self, shingle_words: int, threshold: float):
        if shingle_words < 1:
            raise ValueError("a shingle needs at least one word")
        self._tops = size_bands(threshold)
        self._shingle_words = shingle_words
        self._threshold = threshold
        self._least, self._whole = Fraction(str(threshold)).as_integer_ratio()
        per_element = Fraction(self._whole - self._least, self._least) * (
            1 + _EXTRA_SEGMENT_RATIO
        )
        self._segment_counts = [
            math.floor(max_size * per_element) + 2 for max_size in self._tops
        ]

    def _shingles(self, words: EncodedWords) -> tuple[np.ndarray, Iterator[np.ndarray]]:
        """Return per-text shingle offsets and word codes per shingle position, padded with -1."""
        lengths = np.diff(words.bounds)
        offsets = sizes_to_offsets(
            np.maximum(lengths - self._shingle_words + 1, lengths > 0)
        )
        text_indices = offsets_to_parent_indices(offsets)
        starts = np.arange(len(text_indices)) + (words.bounds - offsets)[text_indices]
        text_lengths = lengths[text_indices]
        return offsets, (
            np.where(
                pos < text_lengths, words.codes.take(starts + pos, mode="clip"), -1
            )
            for pos in range(self._shingle_words)
        )

    def _hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts)
        word_hashes = np.append(hash_strings(words.vocabulary), np.uint64(0))
        offsets, codes_by_position = self._shingles(words)
        hashes = np.zeros(offsets[-1], np.uint64)
        for codes in codes_by_position:
            hashes = combine_hashes(hashes, word_hashes[codes])
        return sorted_distinct_per_group(hashes, offsets)

    def _placements(self, size: int) -> Iterator[tuple[int, int]]:
        """Yield ``(band, reach)`` for each placement of a set of the given size."""
        if not size:
            return
        numer, denom = self._least, self._whole
        own_band = bisect_left(self._tops, size)
        for band in range(
            bisect_left(self._tops, -(-size * numer // denom)), own_band + 1
        ):
            max_match_size = (
                size * denom // numer if band == own_band else self._tops[band]
            )
            yield band, (size + max_match_size) * (denom - numer) // (denom + numer)

    def _segments(self, hashes: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures of a sorted set's segments and their offsets within the set.

        A signature is a sum over the segment's elements, so deleting an element is a subtraction.
        """
        num_segments = self._segment_counts[band]
        lower_bounds = np.arange(num_segments, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // num_segments
        )
        offsets = np.append(np.searchsorted(hashes, lower_bounds), len(hashes))
        prefix_sums = np.append(np.uint64(0), np.cumsum(hashes))[offsets]
        return (
            prefix_sums[1:] - prefix_sums[:-1] + lower_bounds
        ) << BAND_BITS | band, offsets

    def describe(self, texts: pa.Array) -> pa.Array:
        """Return each shingle set's size, digest (null for an empty set) and placements."""
        sets = self._hashed_sets(texts)
        digests = [
            xxhash.xxh3_128_hexdigest(hashes) if len(hashes) else None
            for hashes in sets
        ]
        placement_type = pa.struct({"band": pa.int64(), "reach": pa.int64()})
        placements = [list(self._placements(len(hashes))) for hashes in sets]
        return to_struct_array(
            n_shingles=pa.array(map(len, sets), pa.int64()),
            digest=pa.array(digests, pa.string()),
            placements=pa.array(placements, pa.list_(placement_type)),
        )

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Return each set's segment signatures across all of its placements."""
        chunks = [np.zeros(0, np.uint64)]
        counts = np.zeros(len(texts), np.int64)
        for row, hashes in enumerate(self._hashed_sets(texts)):
            for band, _ in self._placements(len(hashes)):
                chunks.append(self._segments(hashes, band)[0])
                counts[row] += len(chunks[-1])
        return to_list_array(
            np.concatenate(chunks).view(np.int64), sizes_to_offsets(counts)
        )

    def neighbourhoods(self, texts: pa.Array) -> pa.Array:
        """Return the 1-deletion neighbourhood of every segment of every placement.

        Each holds the segment's own signature, followed by one signature per deleted element.
        """
        chunks = [np.zeros(0, np.uint64)]
        sizes = [np.zeros(0, np.int64)]
        bands = []
        max_distances = []
        counts = np.zeros(len(texts), np.int64)
        for row, hashes in enumerate(self._hashed_sets(texts)):
            for band, max_distance in self._placements(len(hashes)):
                signatures, offsets = self._segments(hashes, band)
                deletions = signatures[offsets_to_parent_indices(offsets)] - (
                    hashes << BAND_BITS
                )
                chunks.append(np.insert(deletions, offsets[:-1], signatures))
                sizes.append(np.diff(offsets) + 1)
                bands.append(band)
                max_distances.append(max_distance)
                counts[row] += 1
        segments = to_list_array(
            np.concatenate(chunks).view(np.int64),
            sizes_to_offsets(np.concatenate(sizes)),
        )
        placements = to_struct_array(
            band=pa.array(bands, pa.int64()),
            reach=pa.array(max_distances, pa.int64()),
            segments=to_list_array(
                segments, sizes_to_offsets([len(size) for size in sizes[1:]])
            ),
        )
        return to_list_array(placements, sizes_to_offsets(counts))

    def similarities(self, texts: pa.Array) -> np.ndarray:
        """Compute the texts' Jaccard similarity matrix from exact words rather than hashes."""
        words = split_words(texts)
        offsets, codes_by_position = self._shingles(words)
        shingle_ids = next(codes_by_position).astype(np.int64)
        for codes in codes_by_position:
            shingle_ids = to_dense_ids(
                shingle_ids * (len(words.vocabulary) + 1) + codes
            )
        return jaccard_matrix(
            shingle_ids, offsets_to_parent_indices(offsets), len(texts), self._threshold
        )
