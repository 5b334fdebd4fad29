"""Split a text file of any size into records in parallel, with one task per block.

Whether a separator ends a record depends on all preceding quotes and brackets, which is why Spark
reads such a file in a single task. Here a first pass summarizes each block for both possible start
states, inside and outside quotes. Chaining these small summaries gives each block's actual start
state, and a second pass splits the records. Only records that span block boundaries are shuffled.
"""

import re
import sys
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serialis.sources.workspace import materialize_and_count

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A longer record is assumed to be caused by an unmatched quote.
MAX_RECORD_BYTES = 256 << 20
NOT_UTF8_REASON = "file is not UTF-8"


class CorruptFileError(ValueError):
    """Raised when a file cannot be loaded. The message is the rejection reason."""


class LargeFile(NamedTuple):
    """The records of a valid file, with their count and the digest that identifies the file."""

    records: DataFrame
    record_count: int
    digest: str


class FileSegments(NamedTuple):
    """A file split on its separators, with each fragment's ``text`` and zero-based ``number``."""

    rows: DataFrame
    count: int
    file_size: int
    has_byte_order_mark: bool
    ends_with_separator: bool


class _ScanState(NamedTuple):
    in_quotes: bool = False
    depth: int = 0


def _scan_csv(text: bytes, state: _ScanState) -> tuple[np.ndarray, _ScanState]:
    """Return the offsets of the line breaks that end CSV records, and the state after ``text``.

    A quote that does not open a cell is a literal character, so only odd-length runs of quotes
    matter. A run at the start of a cell toggles the quote state; any other run leaves it closed.
    """
    data = np.frombuffer(b"\n" + text, np.uint8)
    starts, stops = (
        np.flatnonzero(np.diff(data == ord('"'), append=False)).reshape(-1, 2).T
    )
    odd_runs = starts[(stops - starts) % 2 == 1]
    is_toggle = np.isin(data[odd_runs], list(b",\r\n"))
    toggle_counts = np.cumsum(is_toggle) + state.in_quotes
    toggles_since_reset = toggle_counts - np.maximum.accumulate(
        np.where(is_toggle, 0, toggle_counts)
    )
    in_quotes = np.append(state.in_quotes, toggles_since_reset % 2 == 1)

    line_breaks = np.flatnonzero(np.isin(data[1:], list(b"\r\n")))
    line_breaks = line_breaks[~in_quotes[np.searchsorted(odd_runs, line_breaks)]]
    # Only the first of consecutive line breaks ends a record; ``text`` always follows a line break.
    return line_breaks[np.diff(line_breaks, prepend=-1) > 1], _ScanState(
        bool(in_quotes[-1])
    )


def _scan_json_array(text: bytes, state: _ScanState) -> tuple[np.ndarray, _ScanState]:
    data = np.frombuffer(text.replace(b"\\\\", b"..").replace(b'\\"', b".."), np.uint8)
    in_quotes = np.logical_xor.accumulate(data == ord('"')) ^ state.in_quotes
    token_offsets = np.flatnonzero(np.isin(data, list(b",[]{}")) & ~in_quotes)
    depth_deltas = np.isin(data[token_offsets], list(b"[{")).astype(int) - np.isin(
        data[token_offsets], list(b"]}")
    )
    is_top_level_comma = (depth_deltas == 0) & (
        state.depth + np.cumsum(depth_deltas) <= 1
    )
    return token_offsets[is_top_level_comma], _ScanState(
        bool(in_quotes[-1]), state.depth + int(depth_deltas.sum())
    )


def _scan_json_lines(text: bytes, state: _ScanState) -> tuple[np.ndarray, _ScanState]:
    data = np.frombuffer(text, np.uint8)
    line_breaks = np.flatnonzero(data == ord("\n"))
    non_whitespace_counts = np.cumsum(~np.isin(data, list(b" \t\r\n")))[line_breaks]
    return line_breaks[np.diff(non_whitespace_counts, prepend=0) > 0], state


class RecordSyntax(NamedTuple):
    """A record separator byte and a scanner that returns record end offsets and the next state."""

    separator: bytes
    scan: Callable[[bytes, _ScanState], tuple[np.ndarray, _ScanState]]


CSV = RecordSyntax(b"\n", _scan_csv)
JSON_ARRAY = RecordSyntax(b",", _scan_json_array)
JSON_LINES = RecordSyntax(b"\n", _scan_json_lines)


def _blocks(
    batches: Iterator[pa.RecordBatch], syntax: RecordSyntax
) -> Iterator[tuple[int, Iterator]]:
    """Yield each block's start offset and its bytes in chunks, with line separators restored."""

    def iter_chunks() -> Iterator[tuple[int, bytes]]:
        for batch in batches:
            starts = batch["block"].to_numpy()
            bounds = pa.array(
                [*np.flatnonzero(np.diff(starts, prepend=-1)), len(starts)], "int32"
            )
            lines = pa.ListArray.from_arrays(bounds, batch["line"].cast(pa.binary()))
            for first_index, text in zip(
                bounds.to_pylist(), pc.binary_join(lines, syntax.separator)
            ):
                yield int(starts[first_index]), text.as_py() + syntax.separator

    for start, block_chunks in groupby(iter_chunks(), lambda chunk: chunk[0]):
        yield start, (text for _, text in block_chunks)


def _summarize_blocks(
    syntax: RecordSyntax, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for start, chunks in _blocks(batches, syntax):
        states, size = [_ScanState(False), _ScanState(True)], 0
        for text in chunks:
            states, size = [
                syntax.scan(text, state)[1] for state in states
            ], size + len(text)
        in_quotes, depths = zip(*states)
        summary = {
            "block": start,
            "size": size,
            "in_quotes": in_quotes,
            "depths": depths,
        }
        yield pa.RecordBatch.from_pylist([summary])


def _split_blocks(
    syntax: RecordSyntax,
    entries: dict[int, tuple[int, _ScanState]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each block on its separators. The first and last fragments may be partial records."""

    def to_batch(fragments: list[bytes], is_last: bool) -> pa.RecordBatch:
        positions = np.arange(count, count + len(fragments))
        columns = [
            np.full(len(fragments), block_no),
            positions,
            (positions == 0) | is_last,
        ]
        texts = pa.array(fragments, pa.binary())
        return pa.record_batch(
            [*columns, texts], ["block_no", "place", "is_part", "text"]
        )

    for start, chunks in _blocks(batches, syntax):
        (block_no, state), count, remainder = entries[start], 0, b""
        for text in chunks:
            ends, state = syntax.scan(text, state)
            bounds, text = [-1, *(ends + len(remainder)).tolist()], remainder + text
            yield to_batch(
                [text[prev_end + 1 : end] for prev_end, end in pairwise(bounds)], False
            )
            count, remainder = count + len(ends), text[bounds[-1] + 1 :]
        yield to_batch([remainder], True)


def _compute_block_start_states(
    lines_df: DataFrame, syntax: RecordSyntax
) -> tuple[dict[int, tuple[int, _ScanState]], int]:
    """Return each block's index and start state, keyed by offset, and the total bytes scanned.

    Collects one row per block to the driver.
    """
    schema = "block bigint, size bigint, in_quotes array<boolean>, depths array<bigint>"
    blocks = sorted(
        lines_df.mapInArrow(partial(_summarize_blocks, syntax), schema).collect()
    )
    start_states, state = {}, _ScanState()
    for block_no, (start, _, in_quotes, depths) in enumerate(blocks):
        start_states[start] = block_no, state
        state = _ScanState(
            in_quotes[state.in_quotes], state.depth + depths[state.in_quotes]
        )
    if state != _ScanState():
        raise CorruptFileError(
            f"file ends inside {'quotes' if state.in_quotes else 'brackets'}"
        )
    return start_states, sum(block["size"] for block in blocks)


def _number_and_merge_fragments(
    fragments_df: DataFrame, max_record_bytes: int
) -> tuple[DataFrame, int]:
    """Number fragments across the whole file and merge those that span block boundaries."""
    block_counts = sorted(
        fragments_df.where("is_part").groupBy("block_no").max("place").collect()
    )
    offsets = list(accumulate((count for _, count in block_counts), initial=0))
    fragment_no = F.expr(
        f"array({', '.join(map(str, offsets))})[int(block_no)] + place"
    )
    numbered_df = fragments_df.withColumn("number", fragment_no).where(
        F.col("number") < offsets[-1]
    )
    grouped_parts = numbered_df.where("is_part").groupBy("number")
    sizes_df = grouped_parts.agg(F.sum(F.octet_length("text")).alias("size"))
    if not sizes_df.where(F.col("size") > max_record_bytes).isEmpty():
        raise CorruptFileError(f"a record is longer than {max_record_bytes} bytes")
    sorted_texts = F.sort_array(F.collect_list(F.struct("block_no", "text")))["text"]
    merged_df = grouped_parts.agg(F.concat_ws("", sorted_texts).alias("text"))
    return (
        numbered_df.where("NOT is_part").select("number", "text").union(merged_df),
        offsets[-1],
    )


def read_file_fragments(
    spark: SparkSession,
    path: str,
    syntax: RecordSyntax,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> FileSegments:
    """Split a single uncompressed file into fragments, materialized in scratch space."""
    escaped_path = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", str(path))
    raw_df = spark.read.text(escaped_path, lineSep=syntax.separator.decode())
    if len(raw_df.inputFiles()) != 1:
        raise CorruptFileError(f"{path} is not one readable file")
    if not (first_row := raw_df.select("_metadata.file_size").first()):
        raise CorruptFileError("file is empty")
    lines_df = raw_df.selectExpr(
        "_metadata.file_block_start AS block", "binary(value) AS line"
    )
    start_states, scanned_bytes = _compute_block_start_states(lines_df, syntax)
    schema = "block_no bigint, place bigint, is_part boolean, text binary"
    fragments_df = lines_df.mapInArrow(
        partial(_split_blocks, syntax, start_states), schema
    )
    fragments_df = fragments_df.withColumn("text", F.col("text").cast("string"))
    fragments_df, invalid_utf8_count = materialize_and_count(
        fragments_df, ~F.is_valid_utf8("text")
    )
    if invalid_utf8_count:
        raise CorruptFileError(NOT_UTF8_REASON)
    # The line reader strips a trailing separator and a three-byte BOM, so infer both from the size.
    has_bom, has_trailing_separator = divmod(first_row.file_size + 1 - scanned_bytes, 3)
    rows, count = _number_and_merge_fragments(fragments_df, max_record_bytes)
    return FileSegments(
        rows, count, first_row.file_size, bool(has_bom), bool(has_trailing_separator)
    )
