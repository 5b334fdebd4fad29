"""Vectorized Arrow and NumPy helpers for processing batches of text within a task."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

Kernel = Callable[[pa.Array], pa.Array]

# Bytes of text per kernel call; a kernel's intermediate arrays use tens of times as much memory.
SLICE_BYTES = 2 << 20

# Byte translation tables for ``split_words``. Both lower-case A-Z; the second also maps every
# non-alphanumeric ASCII character to a space.
LOWERCASE_TABLE = bytes(range(256)).lower()
ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in LOWERCASE_TABLE
)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def valid_text(text: Column | str) -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices of total size at most ``max_size``; an oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_by_text_bytes(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Apply ``slice_by_size`` to the byte lengths of the texts, which must be non-null."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def _release_unused_memory() -> None:
    """Return unused memory to the OS; reused workers would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def apply_kernel(
    text: Column | str, kernel: Kernel, returns: str, slice_bytes: int = SLICE_BYTES
) -> Column:
    """Run ``kernel`` as an Arrow UDF over size-bounded slices, producing one value per text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_text_bytes(texts, slice_bytes):
                yield kernel(texts[row_slice])
            _release_unused_memory()

    # Mark as nondeterministic so the optimizer does not duplicate the expensive UDF call into
    # downstream filters.
    return F.arrow_udf(apply, returns).asNondeterministic()(valid_text(text))


def apply_kernel_to_each(
    texts: Sequence[Column | str], kernel: Kernel, returns: str
) -> Column:
    """Apply ``kernel`` to several text columns and return an array of results per row.

    Uses a single Python worker instead of one per column. Duplicate texts within a slice are
    processed only once.
    """
    num_columns = len(texts)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            row_sizes = (
                pc.binary_length(batch.flatten())
                .to_numpy()
                .reshape(-1, num_columns)
                .sum(axis=1)
            )
            for row_slice in slice_by_size(row_sizes, SLICE_BYTES):
                encoded = batch[row_slice].flatten().dictionary_encode()
                results = kernel(encoded.dictionary).take(encoded.indices)
                yield to_list_array(
                    results, np.arange(0, len(results) + 1, num_columns)
                )
            _release_unused_memory()

    text_array = F.array(*map(valid_text, texts))
    return F.arrow_udf(apply, f"array<{returns}>").asNondeterministic()(text_array)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of runs of true values, split at segment boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray | bytes, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from bytes and offsets, without copying or validating data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts, so each distinct word is processed once."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def expand(self, vocabulary_lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
        """Map each word to its vocabulary entry's list; return flat values and per-word offsets."""
        expanded = vocabulary_lists.take(self.codes)
        return expanded.values, expanded.offsets.to_numpy()


def _dictionary_encode(words: pa.Array, offsets: np.ndarray) -> EncodedWords:
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def encode_non_empty_words(word_lists: pa.ListArray) -> EncodedWords:
    """Dictionary-encode the non-empty words. Expects the unsliced output of a split."""
    is_non_empty = pc.binary_length(word_lists.values).to_numpy() > 0
    offsets = word_lists.offsets.to_numpy()
    num_empty_before = np.searchsorted(np.flatnonzero(~is_non_empty), offsets)
    return _dictionary_encode(
        word_lists.values.filter(is_non_empty), offsets - num_empty_before
    )


def split_words(
    texts: pa.Array, translation_table: bytes = LOWERCASE_TABLE
) -> EncodedWords:
    """Apply a byte translation table to the texts and split them on ASCII whitespace."""
    data, offsets = to_byte_buffer(texts)
    translated = from_byte_buffer(
        data.tobytes().translate(translation_table), offsets, pa.string()
    )
    return encode_non_empty_words(pc.ascii_split_whitespace(translated))


def split_at_byte_pairs(texts: pa.Array, split_table: np.ndarray) -> EncodedWords:
    """Split the texts wherever ``split_table[byte, next_byte]`` is true, keeping all bytes."""
    data, offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(data)] = split_table[data[:-1], data[1:]]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return _dictionary_encode(
        from_byte_buffer(data, word_offsets, pa.string()),
        np.searchsorted(word_offsets, offsets),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a stable 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def combine_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence's hash with the hash of its next element."""
    mixed = (prefix_hashes ^ next_hashes) * _GOLDEN_RATIO
    return mixed ^ (mixed >> np.uint64(32))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values; ``np.unique`` hashes integers and is several times slower."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def sorted_distinct_per_group(
    values: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    """Return the distinct values of each segment, in ascending order."""
    return [
        sorted_distinct(values[start:stop])
        for start, stop in zip(offsets[:-1], offsets[1:])
    ]
