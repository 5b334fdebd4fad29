"""Deficit round-robin scheduling of any number of token queues, implemented as a Spark sort.

In each round, a queue adds its quantum (its share of a window) to its deficit, emits as many whole
tokens as the deficit covers, and carries the remainder over. The total a queue has emitted after a
turn is therefore the floor of its cumulative credit, so no task depends on earlier rounds. Sorting
the turns by round and queue produces the output stream. When a queue is exhausted, the others keep
their relative proportions.

A queue whose quantum is below the minimum turn size accumulates deficit over several rounds. Each
queue has its own initial deficit, which staggers the rounds in which remainders add up to a token.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serialis.llm.batches import sizes_to_offsets, offsets_to_parent_indices
from serialis.operators.ordering import with_running_total

# Fixed-point scale: turn sizes and deficits are integers with this many units per token.
UNITS_PER_TOKEN = 1 << 16


def schedule_round_robin(
    runs: DataFrame, window: int, min_turn_tokens: int
) -> DataFrame:
    """Split runs of queued tokens into turns and assign each part its position in the stream.

    Each run has a ``row_no`` and covers ``tokens`` tokens of its ``queue``, starting at offset
    ``first``. The queue has ``queue_tokens`` tokens in total, a positive ``share`` and an initial
    deficit ``head_start`` below ``UNITS_PER_TOKEN``. Queues with ``waits`` set are deferred until
    all others are exhausted. Returns ``row_no``, ``place`` (the stream position) and ``length``.
    """

    def turn_index(token_expr: str) -> Column:
        return F.expr(
            f"(({token_expr} + 1) * {UNITS_PER_TOKEN} - 1 - head_start) DIV units"
        )

    def tokens_before_turn(turn_expr: str) -> Column:
        return F.expr(
            f"least((({turn_expr}) * units + head_start) DIV {UNITS_PER_TOKEN}, queue_tokens)"
        )

    quantum = F.col("share") * window
    units_per_turn = F.ceil(
        F.greatest(quantum, F.lit(min_turn_tokens)) * UNITS_PER_TOKEN
    )
    turn = F.explode(F.sequence(turn_index("first"), turn_index("first + tokens - 1")))
    turns = runs.withColumn("units", units_per_turn).withColumn("turn", turn)

    turn_start = tokens_before_turn("turn")
    turn_end = tokens_before_turn("turn + 1")
    initial_deficit = F.col("head_start") / UNITS_PER_TOKEN
    delayed_round = F.floor(
        (turn_end - initial_deficit * (turn_end - turn_start)) / quantum
    )
    part_start = F.greatest(turn_start, "first")
    parts = turns.select(
        "row_no",
        "waits",
        F.when(quantum >= min_turn_tokens, F.col("turn"))
        .otherwise(delayed_round)
        .alias("round"),
        "queue",
        part_start.alias("first"),
        (F.least(turn_end, F.expr("first + tokens")) - part_start).alias("length"),
    )
    cumulative = with_running_total(
        parts, "end", F.col("length"), ["waits", "round", "queue", "first"]
    )
    return cumulative.selectExpr("row_no", "end - length AS place", "length")


def split_at_window_boundaries(
    row_indices: np.ndarray, positions: np.ndarray, lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge contiguous parts of each row, given in order, then split them at window boundaries."""
    ends = positions + lengths
    is_boundary = (row_indices[1:] != row_indices[:-1]) | (positions[1:] != ends[:-1])
    is_first = np.append(True, is_boundary)
    is_last = np.append(is_boundary, True)
    row_indices = row_indices[is_first]
    positions = positions[is_first]
    ends = ends[is_last]

    offsets = sizes_to_offsets((ends - 1) // window - positions // window + 1)
    part_indices = offsets_to_parent_indices(offsets)
    window_starts = (
        positions[part_indices] // window
        + np.arange(len(part_indices))
        - offsets[part_indices]
    ) * window
    starts = np.maximum(positions[part_indices], window_starts)
    return (
        row_indices[part_indices],
        starts,
        np.minimum(ends[part_indices], window_starts + window) - starts,
    )
