"""Pack documents into training sequences that each match a target source mixture."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serialis.llm.batches import (
    apply_kernel,
    from_byte_buffer,
    sizes_to_offsets,
    offsets_to_parent_indices,
    to_byte_buffer,
    slice_by_text_bytes,
    valid_text,
)
from serialis.llm.round_robin import (
    UNITS_PER_TOKEN,
    split_at_window_boundaries,
    schedule_round_robin,
)
from serialis.llm.tokenizing import ENCODING_SLICE_BYTES, Encoder
from serialis.operators.keyed import skew_join
from serialis.operators.ordering import with_running_total
from serialis.sources.workspace import materialize, releasing_steps

PIECES_SCHEMA = (
    "doc_id bigint, source string, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)


def _tokenize(
    documents: DataFrame, encoder: Encoder, eos_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Materialize each document's token ids as packed bytes, keyed by a unique ``row_no``."""

    def encode(texts: pa.Array) -> pa.Array:
        id_lists = encoder.encode(texts)
        offsets = id_lists.offsets.to_numpy().astype(np.int64)
        ids = np.insert(
            id_lists.values.to_numpy().astype(id_dtype), offsets[1:], eos_id
        )
        return from_byte_buffer(
            ids, (offsets + np.arange(len(offsets))) * id_dtype.itemsize, pa.binary()
        )

    encoded = documents.select(
        F.col("doc_id").cast("bigint"),
        valid_text("source").alias("source"),
        apply_kernel("text", encode, "binary", ENCODING_SLICE_BYTES).alias("ids"),
        F.monotonically_increasing_id().alias("row_no"),
    )
    token_count = F.expr(f"octet_length(ids) DIV {id_dtype.itemsize}")
    return materialize(encoded.withColumn("doc_tokens", token_count))


def _build_source_queues(
    encoded: DataFrame, proportions: Mapping[str, float]
) -> DataFrame:
    """Build the runs for ``schedule_round_robin``; a queue's id is its global token offset."""
    sort_keys = ["source", "doc_id", "row_no"]
    cumulative = with_running_total(
        encoded.drop("ids"), "end", F.col("doc_tokens"), sort_keys
    )
    runs = cumulative.selectExpr(
        "source", "row_no", "doc_tokens AS tokens", "end - doc_tokens AS start"
    )
    runs = materialize(runs)
    queue_aggs = F.min("start").alias("queue"), F.sum("tokens").alias("queue_tokens")
    queues = materialize(runs.groupBy("source").agg(*queue_aggs))

    share_map = F.create_map(
        *(F.lit(item) for entry in proportions.items() for item in entry)
    )
    explicit_share = share_map.cast("map<string, double>")[F.col("source")]
    queue_size = F.col("queue_tokens")
    (unlisted_tokens,) = (
        queues.where(explicit_share.isNull()).agg(F.sum(queue_size)).first()
    )
    weight_per_token = max(round(1 - sum(proportions.values()), 9), 0) / (
        unlisted_tokens or 1
    )
    weight = F.coalesce(explicit_share, queue_size * weight_per_token)
    total_weight, deferred_tokens = queues.agg(
        F.sum(weight), F.sum(F.when(weight == 0, queue_size))
    ).first()
    share = F.when(weight > 0, weight / (total_weight or 1)).otherwise(
        queue_size / (deferred_tokens or 1)
    )
    initial_deficit = F.pmod(F.xxhash64("source"), F.lit(UNITS_PER_TOKEN))
    queues = queues.withColumns(
        {"waits": weight == 0, "share": share, "head_start": initial_deficit}
    )
    return skew_join(runs, queues, ["source"]).withColumn(
        "first", F.col("start") - F.col("queue")
    )


def pack_documents(
    documents: DataFrame,
    encoder: Encoder,
    eos_id: int,
    window: int = 4096,
    proportions: Mapping[str, float] | None = None,
    min_turn_tokens: int = 16,
) -> DataFrame:
    """Split documents (``doc_id``, ``text``, ``source``) into pieces of fixed-length sequences.

    Each source is a queue of its documents in id order, each followed by ``eos_id``. The queues are
    scheduled by deficit round-robin, so until a source is exhausted, every sequence matches each
    source's share to within a few tokens. ``proportions`` sets the shares of the listed sources;
    the others split the remainder in proportion to their token counts. Every token is packed
    exactly once, and only the last sequence can be shorter than ``window``.

    Any number of sources is supported. A source whose share of a window is below
    ``min_turn_tokens`` accumulates deficit until it covers a turn of that size, so it stays within
    about one turn of its cumulative target. The result has ``PIECES_SCHEMA``, where ``ids`` holds a
    piece's token ids as little-endian unsigned 32-bit integers.

    A null or empty text produces only ``eos_id``, and a long text spans multiple sequences. A null
    source is treated as ``''``. Null ids sort first, and rows with duplicate ids are all packed, in
    read order. Empty input returns no pieces.
    """
    proportions = {
        source: float(share) for source, share in (proportions or {}).items()
    }
    if min(window, min_turn_tokens) < 1 or min(proportions.values(), default=0) < 0:
        raise ValueError(
            "the window and the least turn must be positive, and no proportion negative"
        )
    id_dtype = np.dtype("<u2" if max(encoder.largest_id, eos_id) < 2**16 else "<u4")
    encoded = _tokenize(documents, encoder, eos_id, id_dtype)
    with releasing_steps() as keep:
        schedule = keep(
            materialize(
                schedule_round_robin(
                    _build_source_queues(encoded, proportions), window, min_turn_tokens
                )
            )
        )
    sorted_parts = F.sort_array(F.collect_list(F.struct("place", "length")))
    placements = (
        schedule.repartition("row_no")
        .groupBy("row_no")
        .agg(sorted_parts.alias("parts"))
    )

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_text_bytes(batch["ids"]):
                rows = batch[row_slice]
                parent_indices = offsets_to_parent_indices(
                    sizes_to_offsets(rows["parts"].value_lengths().to_numpy())
                )
                part_fields = (
                    field.to_numpy() for field in rows["parts"].flatten().flatten()
                )
                row_indices, positions, lengths = split_at_window_boundaries(
                    parent_indices, *part_fields, window
                )
                ids = to_byte_buffer(rows["ids"])[0].view(id_dtype)
                offsets = sizes_to_offsets(lengths)
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"].take(row_indices),
                        "source": rows["source"].take(row_indices),
                        "start": offsets[:-1]
                        - sizes_to_offsets(rows["doc_tokens"].to_numpy())[row_indices],
                        "length": lengths,
                        "ids": from_byte_buffer(
                            ids.astype("<u4"), 4 * offsets, pa.binary()
                        ),
                        "doc_tokens": rows["doc_tokens"].take(row_indices),
                        "sequence_id": positions // window,
                        "offset": positions % window,
                    }
                )

    return encoded.join(placements.hint("shuffle_hash"), "row_no").mapInArrow(
        split_into_pieces, PIECES_SCHEMA
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 4096) -> DataFrame:
    """Return one row per sequence with its ``length``, token ``ids`` and ``piece_offsets``.

    A short sequence is padded to ``window`` tokens, unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    concatenated_ids = F.aggregate(
        sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    length = F.sum("length")
    padded_length = (
        F.when(F.bit_count(length) == 1, length).otherwise(window).cast("int")
    )
    return pieces.groupBy("sequence_id").agg(
        length.alias("length"),
        F.rpad(
            concatenated_ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little"))
        ).alias("ids"),
        sorted_pieces["offset"].alias("piece_offsets"),
    )
