"""Compute byte-pair encoding (BPE) piece boundaries from a tokenization lattice.

Each text starts as individual characters. The adjacent pair that forms the piece with the lowest
merge rank is merged, leftmost first on ties, until no pair can be merged. As in ``Lattice``,
``edges[n - 1, node]`` is the id of the ``n``-byte piece ending at byte offset ``node``, or -1.
"""

import heapq

import numpy as np

from serialis.llm.batches import offsets_to_parent_indices

# Sentinel rank for pairs that do not form a piece and are therefore never merged.
NO_MERGE_RANK = 1 << 30
# Segments of up to this many characters use the vectorized path, which takes one pass per merge.
_MAX_VECTORIZED_LENGTH = 48


def _merge_vectorized(
    edges: np.ndarray,
    ranks: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    segment_ids: np.ndarray,
) -> np.ndarray:
    """Return piece end offsets for many short segments, applying one merge per segment per pass."""
    piece_ends = [stops[:0]]
    while len(starts):
        sizes = stops[1:] - starts[:-1]
        pairs = np.flatnonzero(
            (segment_ids[1:] == segment_ids[:-1]) & (sizes <= len(edges))
        )
        rank = np.full(len(starts), NO_MERGE_RANK)
        rank[pairs] = ranks[edges[sizes[pairs] - 1, stops[pairs + 1]]]

        segment_starts = np.flatnonzero(np.diff(segment_ids, prepend=-1))
        best = np.minimum.reduceat(
            rank * len(rank) + np.arange(len(rank)), segment_starts
        )
        best_rank, left_idx = np.divmod(best, len(rank))
        is_active = np.repeat(
            best_rank < NO_MERGE_RANK, np.diff(segment_starts, append=len(rank))
        )
        piece_ends.append(stops[~is_active])

        left_idx = left_idx[best_rank < NO_MERGE_RANK]
        stops[left_idx], is_active[left_idx + 1] = stops[left_idx + 1], False
        starts = starts[is_active]
        stops = stops[is_active]
        segment_ids = segment_ids[is_active]
    return np.concatenate(piece_ends)


def _merge_with_heap(
    edges: np.ndarray, ranks: np.ndarray, offsets: list[int]
) -> list[int]:
    """Return piece end offsets for one long segment, given its character boundary offsets."""
    prev_pos = dict(zip(offsets[1:], offsets))
    next_pos = dict(zip(offsets, offsets[1:]))
    heap = []

    def get_rank(pos: int) -> int:
        if (
            pos not in prev_pos
            or pos not in next_pos
            or next_pos[pos] - prev_pos[pos] > len(edges)
        ):
            return NO_MERGE_RANK
        return ranks.item(edges.item(next_pos[pos] - prev_pos[pos] - 1, next_pos[pos]))

    def push_candidates(positions: list[int]) -> None:
        for pos in positions:
            if (rank := get_rank(pos)) < NO_MERGE_RANK:
                heapq.heappush(heap, (rank, pos))

    push_candidates(offsets)
    while heap:
        rank, pos = heapq.heappop(heap)
        if rank == get_rank(pos):
            start, stop = prev_pos.pop(pos), next_pos.pop(pos)
            next_pos[start], prev_pos[stop] = stop, start
            push_candidates([start, stop])
    return list(prev_pos)


def bpe_piece_boundaries(
    edges: np.ndarray, ranks: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the sorted byte offsets at which pieces end in concatenated UTF-8 segments.

    ``ranks`` holds the merge rank of each piece, followed by a ``NO_MERGE_RANK`` sentinel.
    """
    char_offsets = np.append(np.flatnonzero(data >> 6 != 2), len(data))
    first_chars = np.searchsorted(char_offsets, offsets)
    segment_ids = offsets_to_parent_indices(first_chars)
    is_long = np.diff(first_chars) > _MAX_VECTORIZED_LENGTH
    short = np.flatnonzero(~is_long[segment_ids])
    ends = [
        _merge_vectorized(
            edges,
            ranks,
            char_offsets[short],
            char_offsets[short + 1],
            segment_ids[short],
        )
    ]
    for segment_id in np.flatnonzero(is_long):
        char_boundaries = char_offsets[
            first_chars[segment_id] : first_chars[segment_id + 1] + 1
        ]
        ends.append(_merge_with_heap(edges, ranks, char_boundaries.tolist()))
    return np.sort(np.concatenate(ends))
