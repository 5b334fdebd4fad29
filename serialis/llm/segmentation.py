"""SentencePiece n-best encoding of full texts, and decoding.

The lattice of a text splits into short, independent units that no piece spans. Forward Viterbi
scores each distinct unit of a batch once. A text's n best paths can deviate from the best path only
in the n - 1 units with the smallest score margins, so the backward A* search is restricted to those
units and is still exact.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from serialis.llm.batches import (
    SLICE_BYTES,
    apply_kernel,
    to_list_array,
    to_struct_array,
    from_byte_buffer,
    sizes_to_offsets,
    split_at_byte_pairs,
    slice_by_size,
    to_byte_buffer,
)
from serialis.llm.lattice import UNITS_PER_NAT, UNREACHABLE, Lattice, Vocabulary

_SEGMENTATION_SCHEMA = (
    "struct<ids array<int>, score double, round_trips boolean, "
    "alternatives array<struct<score double, start int, stop int, ids array<int>>>>"
)
_ALTERNATIVE_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "start": pa.int32(),
        "stop": pa.int32(),
        "ids": pa.list_(pa.int32()),
    }
)


def _n_best_alternatives(
    lattice: Lattice, units: np.ndarray, ids: np.ndarray, offsets: np.ndarray, k: int
) -> list[tuple]:
    """Return up to ``k`` alternative segmentations of one text.

    ``offsets`` delimits the best-path ``ids`` of each of the text's ``units``.
    """
    margins = lattice.margins[units]
    max_margin = np.partition(margins, k - 1)[k - 1] if len(units) > k else -UNREACHABLE
    positions = np.flatnonzero(margins <= min(max_margin, -UNREACHABLE // 2))
    positions = np.sort(
        positions[np.argsort(margins[positions], kind="stable")[:k]]
    ).tolist()
    if not positions:
        return []
    best_path = [ids[offsets[pos] : offsets[pos + 1]].tolist() for pos in positions]
    best_score = lattice.best_scores[units].sum()
    alternatives = []
    for loss, path in lattice.best_paths(units[positions], k + 1):
        changes = [
            (pos, new)
            for pos, new, old in zip(positions, path, best_path)
            if new != old
        ]
        if changes:
            start = stop = offsets[changes[0][0]]
            replacement = []
            for pos, new in changes:
                replacement += ids[stop : offsets[pos]].tolist() + new
                stop = offsets[pos + 1]
            alternatives.append(
                ((best_score - loss) / UNITS_PER_NAT, start, stop, replacement)
            )
    return alternatives[:k]


def _decode(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    surfaces = pa.array(vocabulary.surfaces, pa.binary())
    unknown_id = vocabulary.unknown_id
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(surfaces)), ids, unknown_id)
    data, offsets = to_byte_buffer(surfaces.take(ids))
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    texts = from_byte_buffer(data, offsets[sizes_to_offsets(lengths)], pa.binary())
    return _strip_leading_space(vocabulary, texts)


def _strip_leading_space(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    trimmed = pc.binary_replace_slice(texts, 0, len(vocabulary.leading_space), b"")
    return pc.if_else(pc.starts_with(texts, vocabulary.leading_space), trimmed, texts)


def _fuse_unknowns(
    unknown_id: int, ids: np.ndarray, alternatives: list[tuple]
) -> tuple[np.ndarray, list[tuple]]:
    """Collapse consecutive unknown ids into one, in a text's best path and its alternatives."""

    def fuse(*parts: np.ndarray | list[int]) -> np.ndarray:
        path = np.concatenate(parts)
        return path[(path != unknown_id) | (np.diff(path, prepend=-1) != 0)]

    best_path, adjusted = fuse(ids), []
    for score, start, stop, replacement in alternatives:
        path = fuse(ids[:start], replacement, ids[stop:])
        # Widen the replacement by one id on each side, since adjacent ids may have fused with it.
        before, after = (
            max(len(fuse(side)) - 1, 0) for side in (ids[:start], ids[stop:])
        )
        adjusted.append(
            (score, before, len(best_path) - after, path[before : len(path) - after])
        )
    return best_path, adjusted


def _segment(vocabulary: Vocabulary, n_best: int, texts: pa.Array) -> pa.Array:
    prepared = vocabulary.prepare(texts)
    units = split_at_byte_pairs(prepared, vocabulary.is_cut)
    lattice = Lattice(vocabulary, units.vocabulary)
    ids, unit_offsets = units.expand(lattice.best_ids)
    flat_ids, alternatives = ids.to_numpy(), []
    for start, stop in zip(units.bounds[:-1], units.bounds[1:]):
        offsets = unit_offsets[start : stop + 1]
        args = (
            units.codes[start:stop],
            flat_ids[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )
        alternatives.append(_n_best_alternatives(lattice, *args, n_best - 1))
    best_ids = to_list_array(ids, unit_offsets[units.bounds])
    if (flat_ids == vocabulary.unknown_id).any():
        paths = best_ids.to_numpy(zero_copy_only=False)
        fuse = partial(_fuse_unknowns, vocabulary.unknown_id)
        paths, alternatives = zip(*map(fuse, paths, alternatives))
        best_ids = pa.array(paths, best_ids.type)
    normalised = _strip_leading_space(vocabulary, prepared.cast(pa.binary()))
    return to_struct_array(
        ids=best_ids,
        score=np.diff(sizes_to_offsets(lattice.best_scores[units.codes])[units.bounds])
        / UNITS_PER_NAT,
        round_trips=pc.equal(_decode(vocabulary, best_ids), normalised),
        alternatives=pa.array(alternatives, pa.list_(_ALTERNATIVE_TYPE)),
    )


def encode_pieces(
    text: Column | str, vocabulary: Vocabulary, n_best: int = 4
) -> Column:
    """Encode the full text into a struct of its most likely ``ids``, their log-probability
    ``score``, and up to ``n_best - 1`` next-best segmentations as ``alternatives``, best first.

    An alternative replaces the best ids in ``[start, stop)`` with its own ``ids``; see
    ``alternative_ids``. Ties are broken deterministically for identical texts. A null or empty text
    has no ids and a score of 0. The text is first normalised with the model's rules, and
    ``round_trips`` indicates whether the ids decode to exactly the normalised text. It can be false
    only for a model without byte fallback, where a run of unknown characters becomes one unknown
    id. For a BPE model that applies its merge rules, the best ids are deterministic and always
    score 0.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    return apply_kernel(
        text, partial(_segment, vocabulary, n_best), _SEGMENTATION_SCHEMA
    )


def alternative_ids(best_ids: Column, alternative: Column) -> Column:
    """Reconstruct the full id sequence for one of the ``alternatives`` from ``encode_pieces``."""
    start = alternative["start"]
    stop = alternative["stop"]
    suffix = F.slice(best_ids, stop + 1, F.size(best_ids) - stop)
    return F.concat(F.slice(best_ids, 1, start), alternative["ids"], suffix)


def decode_pieces(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of ids to text; a null or empty array decodes to the empty string.

    Control ids are dropped, null or out-of-vocabulary ids decode to the unknown piece, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            lengths = id_lists.value_lengths().fill_null(0).to_numpy()
            for row_slice in slice_by_size(lengths, SLICE_BYTES):
                yield _decode(vocabulary, id_lists[row_slice])

    return F.make_valid_utf8(F.arrow_udf(decode, "binary")(ids).cast("string"))
