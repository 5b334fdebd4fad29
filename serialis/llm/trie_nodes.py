"""Assign ids to the trie nodes of a vocabulary that is distributed across tasks.

The sorted words are range-partitioned at sampled boundary words (``fences``). Words with a common
prefix are contiguous, so any node shared by two ranges lies on the path of a boundary between
them. The small trie of boundary words is numbered once, and each range numbers its remaining nodes
independently. Ids are exact rather than hashed, and a very common prefix causes no partition skew.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serialis.llm.batches import sizes_to_offsets, offsets_to_parent_indices

END_OF_WORD = -1
_SAMPLED_WORDS_PER_RANGE = 24


class TriePaths(NamedTuple):
    """Concatenated paths of words through a trie; a word of n letters has n + 1 positions.

    For each position, ``nodes`` holds the current node id and ``letters`` the next letter. A node
    ``is_shared`` if several words pass through it, and ``is_fork`` if their paths diverge there.
    """

    bounds: np.ndarray
    letters: np.ndarray
    nodes: np.ndarray
    is_shared: np.ndarray
    is_fork: np.ndarray


def build_trie_paths(words: Sequence[str]) -> TriePaths:
    """Build the trie paths of sorted words, assigning node ids in breadth-first order."""
    offsets = sizes_to_offsets([len(word) + 1 for word in words])
    letters = np.frombuffer(" ".join([*words, ""]).encode("utf-32-le"), "<i4").copy()
    letters[offsets[1:] - 1] = END_OF_WORD
    word_indices = offsets_to_parent_indices(offsets)
    depths = np.arange(len(letters)) - offsets[word_indices]

    is_mismatch = letters != letters.take(
        offsets[word_indices - 1] + depths, mode="clip"
    )
    mismatch_counts = sizes_to_offsets(is_mismatch)
    is_new = (mismatch_counts[:-1] > mismatch_counts[offsets[word_indices]]) | (
        word_indices == 0
    )
    level_order = np.argsort(depths, kind="stable")
    nodes = np.empty(len(letters), np.int64)
    nodes[level_order] = np.cumsum(is_new[level_order]) - 1
    is_fork = np.bincount(nodes, is_mismatch & ~is_new) > 0
    return TriePaths(
        offsets, letters, nodes, np.bincount(nodes)[nodes] > 1, is_fork[nodes]
    )


class _RangePartitionedTrie:
    """A range-partitioned trie. Range n starts at ``fences[n]``; the first boundary is empty."""

    def __init__(self, boundaries: Sequence[str]):
        self.fences = np.array(["", *boundaries], object)
        self._crown = build_trie_paths(self.fences)

    def paths(self, range_no: int, words: Sequence[str]) -> TriePaths:
        """Return the paths of a range's sorted words.

        Nodes on the path of a boundary word are always marked as shared and as forks.
        """
        lower, *upper = self.fences[range_no : range_no + 2]
        offsets, letters, nodes, is_shared, is_fork = build_trie_paths(
            [lower, *words, *upper]
        )
        in_range = slice(offsets[1], offsets[len(words) + 1])
        boundary_nodes = np.append(nodes[: in_range.start], nodes[in_range.stop :])
        boundary_start = self._crown.bounds[range_no]

        node_ids = np.arange(nodes.max() + 1) + (range_no + 1 << 32)
        node_ids[boundary_nodes] = self._crown.nodes[
            boundary_start : boundary_start + len(boundary_nodes)
        ]
        node_ids = node_ids[nodes[in_range]]
        is_boundary = node_ids < 1 << 32
        offsets = offsets[1 : len(words) + 2] - in_range.start
        return TriePaths(
            offsets,
            letters[in_range],
            node_ids,
            is_shared[in_range] | is_boundary,
            is_fork[in_range] | is_boundary,
        )


def map_paths(
    words: DataFrame,
    num_words: int,
    num_ranges: int,
    func: Callable[[pa.Table, TriePaths], pa.Table],
    schema: str,
) -> DataFrame:
    """Range-partition ``words`` and apply ``func`` to each range's rows and trie paths.

    ``words`` must have ``num_words`` rows with distinct ``word`` values. Range boundaries are
    chosen from a sample of a few words per range.
    """
    sample_interval = max(num_words // (num_ranges * _SAMPLED_WORDS_PER_RANGE), 1)
    sample = words.where(F.xxhash64("word") % sample_interval == 0).select("word")
    sample = sorted(word for (word,) in sample.collect())
    trie = _RangePartitionedTrie(sample[:: max(len(sample) // num_ranges, 1)][1:])

    def assign_ranges(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            next_range = np.searchsorted(
                trie.fences, batch.to_numpy(zero_copy_only=False), "right"
            )
            yield pa.array(next_range - 1, pa.int32())

    def process_range(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("word")
        return func(
            rows, trie.paths(rows["range_no"][0].as_py(), rows["word"].to_pylist())
        )

    with_range = words.withColumn("range_no", F.arrow_udf(assign_ranges, "int")("word"))
    # Words are small but expand into many rows, so partitions must not be coalesced by size.
    partitioned = with_range.repartitionById(len(trie.fences), "range_no")
    return partitioned.groupBy("range_no").applyInArrow(process_range, schema)
