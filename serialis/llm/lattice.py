"""Subword tokenization lattices, with Viterbi and n-best decoding."""

import heapq
from collections.abc import Iterator, Sequence
from itertools import count, islice
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from serialis.llm.batches import (
    to_list_array,
    offsets_to_parent_indices,
    to_byte_buffer,
)
from serialis.llm.merges import NO_MERGE_RANK, bpe_piece_boundaries

# Scores are fixed-point integers with this many units per nat, so that ties and sums are exact.
UNITS_PER_NAT = 1 << 16
UNREACHABLE = -(1 << 60)
# Penalty for an out-of-vocabulary character, in nats below the lowest piece score.
_FALLBACK_PENALTY = 10


def _has_custom_normalization(model: SentencePieceProcessor) -> bool:
    """Return whether the normalizer does more than escape spaces and add a leading space."""
    probe = "  " + "".join(map(chr, range(1, 0xD800))) + "  "
    return not model.normalize(probe).endswith(probe.replace(" ", "▁"))


class Vocabulary:
    """A SentencePiece vocabulary, indexed as a trie over the UTF-8 bytes of its pieces.

    Unigram scores are log-probabilities and are used directly. BPE scores are merge ranks, so each
    piece is assigned a probability inversely proportional to its rank (Zipf's law). With
    ``follow_merges``, pieces on the BPE merge path have zero cost, so the best path matches the
    model's own encoder and the next-best paths are the most likely alternatives to it.
    """

    def __init__(self, model_path: str | Path, follow_merges: bool = True):
        model = SentencePieceProcessor(model_file=str(model_path))
        ids = list(range(model.get_piece_size()))
        is_byte = np.array(model.is_byte(ids))
        is_control = np.array(model.is_control(ids))
        is_normal = ~(
            is_byte | is_control | model.is_unknown(ids) | model.is_unused(ids)
        )
        self.unknown_id = model.unk_id()
        self.byte_ids = np.flatnonzero(is_byte)
        self.leading_space = " " if model.normalize("a").startswith("▁") else ""
        self._normalizer = model if _has_custom_normalization(model) else None

        self.surfaces = [
            piece.replace("▁", " ").encode() for piece in model.id_to_piece(ids)
        ]
        self.surfaces[self.unknown_id] = " ⁇ ".encode()
        for piece_id in np.flatnonzero(is_control):
            self.surfaces[piece_id] = b""
        for byte, piece_id in enumerate(self.byte_ids):
            self.surfaces[piece_id] = bytes([byte])

        scores = np.array(model.get_score(ids))[is_normal]
        self.merge_ranks = None
        if (scores == scores.round()).all():
            if follow_merges:
                self.merge_ranks = np.full(len(ids) + 1, NO_MERGE_RANK)
                self.merge_ranks[:-1][is_normal] = np.unique(
                    -scores, return_inverse=True
                )[1]
            likelihood = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(likelihood / likelihood.sum())
        self.scores = np.full(
            len(ids), round((scores.min() - _FALLBACK_PENALTY) * UNITS_PER_NAT)
        )
        self.scores[is_normal] = np.round(scores * UNITS_PER_NAT)
        self._build_trie(np.flatnonzero(is_normal).tolist())

    def prepare(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalization rules and leading space to each text."""
        if self._normalizer is not None:
            normalized = pa.array(
                map(self._normalizer.normalize, texts.to_pylist()), pa.string()
            )
            return pc.replace_substring(normalized, "▁", " ")
        prefixed = pc.binary_join_element_wise(
            self.leading_space, texts.cast(pa.string()), ""
        )
        return pc.if_else(pc.equal(texts, ""), "", prefixed)

    def _build_trie(self, piece_ids: list[int]) -> None:
        """Build the trie. Transition ``n`` leads to state ``n + 1``, and state 0 is the root."""
        transitions: dict[int, int] = {}
        terminals = {}
        # Text can be split between two characters if no piece contains the adjacent byte pair.
        self.is_cut = np.tile(np.arange(256) >> 6 != 2, (256, 1))
        for piece_id in piece_ids:
            state, surface = 0, self.surfaces[piece_id]
            for byte in surface:
                state = transitions.setdefault(state << 8 | byte, len(transitions)) + 1
            terminals[state - 1] = piece_id
            self.is_cut[list(surface[:-1]), list(surface[1:])] = False
        self.arrows = pd.Index(list(transitions))
        self.piece_after = np.array(
            [terminals.get(idx, -1) for idx in range(len(transitions))]
        )


class Lattice:
    """The concatenated lattices of a batch of short, non-empty text segments.

    Nodes are byte offsets. ``_edges[n - 1, node]`` is the id of the ``n``-byte piece ending at the
    node, or -1. ``_forward[node]`` is the best path score from the start of the node's segment.
    ``_merged[node]`` is the byte length of the piece on the BPE merge path ending there, or 0.
    """

    def __init__(self, vocabulary: Vocabulary, segments: pa.Array):
        data, self._bounds = to_byte_buffer(segments)
        self._scores = np.append(vocabulary.scores, UNREACHABLE)
        self._edges = self._match_pieces(vocabulary, data)
        self._merged = self._merged_sizes(vocabulary, data)
        back_steps, margins = self._viterbi()
        # Per segment: the best score, its margin over the second best, and the best path's ids.
        self.best_scores = self._forward[self._bounds[1:]]
        self.margins = margins[self._bounds[1:]]
        self.best_ids = self._trace_back(back_steps)

    def _match_pieces(self, vocabulary: Vocabulary, data: np.ndarray) -> np.ndarray:
        """Traverse the trie from all characters at once, then add fallback edges for unknowns."""
        starts = np.flatnonzero(data >> 6 != 2)
        segment_ends = self._bounds[1:][offsets_to_parent_indices(self._bounds)]
        positions = starts
        states = np.zeros(len(starts), np.int64)
        rows = []
        while len(positions) or len(rows) < 4:
            transitions = vocabulary.arrows.get_indexer(states << 8 | data[positions])
            positions = positions[transitions >= 0]
            transitions = transitions[transitions >= 0]
            rows.append(np.full(len(data) + 1, -1, np.int32))
            rows[-1][positions + 1] = vocabulary.piece_after[transitions]
            has_next = positions + 1 < segment_ends[positions]
            positions = positions[has_next] + 1
            states = transitions[has_next] + 1
        edges = np.stack(rows)

        widths = np.diff(starts, append=len(data))
        is_unknown = edges[widths - 1, starts + widths] < 0
        if len(vocabulary.byte_ids):
            positions = np.flatnonzero(np.repeat(is_unknown, widths))
            edges[0, positions + 1] = vocabulary.byte_ids[data[positions]]
        else:
            edges[widths[is_unknown] - 1, (starts + widths)[is_unknown]] = (
                vocabulary.unknown_id
            )
        return edges

    def _merged_sizes(self, vocabulary: Vocabulary, data: np.ndarray) -> np.ndarray:
        sizes = np.zeros(len(data) + 1, np.int32)
        if vocabulary.merge_ranks is not None:
            ends = bpe_piece_boundaries(
                self._edges, vocabulary.merge_ranks, data, self._bounds
            )
            sizes[ends] = np.diff(ends, prepend=0)
            is_byte_fallback = self._edges[sizes[ends] - 1, ends] < 0
            sizes[1:][np.repeat(is_byte_fallback, sizes[ends])] = 1
        return sizes

    def _viterbi(self) -> tuple[np.ndarray, np.ndarray]:
        """Fill ``_forward`` for all segments; return each node's last piece size and margin."""
        lengths = np.diff(self._bounds)
        starts = self._bounds[:-1]
        self._forward, back_steps, margins = np.zeros(
            (3, self._edges.shape[1]), np.int64
        )
        for depth in range(1, lengths.max(initial=0) + 1):
            starts = starts[lengths >= depth]
            lengths = lengths[lengths >= depth]
            nodes = starts + depth
            columns = np.arange(len(starts))
            sizes = np.arange(1, min(depth, len(self._edges)) + 1)[:, None]
            candidates = self._scores[self._edges[:depth, nodes]] * (
                sizes != self._merged[nodes]
            )
            candidates += self._forward[nodes - sizes] * (sizes < depth)
            step = candidates.argmax(axis=0) + 1
            best = np.maximum(candidates[step - 1, columns], UNREACHABLE)
            candidates[step - 1, columns] = UNREACHABLE
            prev_margins = np.where(step < depth, margins[nodes - step], -UNREACHABLE)
            margins[nodes] = np.minimum(prev_margins, best - candidates.max(axis=0))
            self._forward[nodes], back_steps[nodes] = best, step
        return back_steps, margins

    def _trace_back(self, back_steps: np.ndarray) -> pa.ListArray:
        is_on_path = np.zeros(len(back_steps), bool)
        nodes = self._bounds[1:]
        starts = self._bounds[:-1]
        while len(nodes):
            is_on_path[nodes] = True
            nodes = nodes - back_steps[nodes]
            nodes, starts = nodes[nodes > starts], starts[nodes > starts]
        nodes = np.flatnonzero(is_on_path)
        ids = self._edges[back_steps[nodes] - 1, nodes]
        return to_list_array(ids, np.searchsorted(nodes, self._bounds, "right"))

    def _search(self, segment_ids: Sequence[int]) -> Iterator[tuple[int, tuple | None]]:
        """Run A* backwards from the last segment, with the forward scores as an exact heuristic.

        Hypotheses are ordered by their loss relative to the best path. Ties are broken in LIFO
        order, so each path is completed before another is started.
        """
        spans = [
            self._bounds[segment_id : segment_id + 2].tolist()
            for segment_id in segment_ids
        ]
        tiebreak = count(0, -1)
        heap = [(0, next(tiebreak), len(spans) - 1, spans[-1][1], None)]
        while heap:
            loss, _, span_idx, node, tail = heapq.heappop(heap)
            if node == spans[span_idx][0]:
                if not span_idx:
                    yield loss, tail
                    continue
                span_idx -= 1
                node = spans[span_idx][1]
            start = spans[span_idx][0]
            node_score = self._forward.item(node)
            for size, piece in enumerate(self._edges[: node - start, node].tolist(), 1):
                if piece >= 0:
                    prev_score = (
                        self._forward.item(node - size) if node - size > start else 0
                    )
                    score = (
                        0
                        if size == self._merged.item(node)
                        else self._scores.item(piece)
                    )
                    delta = node_score - prev_score - score
                    path = span_idx, piece, tail
                    heapq.heappush(
                        heap,
                        (loss + delta, next(tiebreak), span_idx, node - size, path),
                    )

    def best_paths(
        self, segment_ids: Sequence[int], limit: int
    ) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield the n-best paths through a sequence of segments as (loss, ids per segment)."""
        for loss, path in islice(self._search(segment_ids), limit):
            ids: list[list[int]] = [[] for _ in segment_ids]
            while path:
                span_idx, piece, path = path
                ids[span_idx].append(piece)
            yield loss, ids
