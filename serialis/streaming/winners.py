"""Track the top-ranked row per key of a stream as a changelog of insertions and retractions.

Spark's state store holds the top two rows of each key. Each batch contributes one candidate per
key, so if that candidate ranks first, the second row is the one it superseded. A batch therefore
costs one state lookup per key it contains, regardless of how long the history is.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

# Each task reduces its partition of a batch in this many chunks, holding one in memory at a time.
_CHUNKS_PER_TASK = 16


def _select_batch_top_row_per_key(
    stream_df: DataFrame, keys: Sequence[str], sort_cols: Sequence[str], last_wins: bool
) -> DataFrame:
    """Select the top row per key within each batch; a streaming aggregate would span batches."""

    def select_top_rows(table: pa.Table) -> pa.Table:
        ranked = table.sort_by(
            [(name, "ascending") for name in sort_cols], null_placement="at_start"
        )
        row_indices = ranked.select(keys).append_column(
            "", pa.array(np.arange(len(ranked)))
        )
        agg_func = "max" if last_wins else "min"
        return ranked.take(
            row_indices.group_by(keys).aggregate([("", agg_func)])[f"_{agg_func}"]
        )

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from select_top_rows(pa.table(batch)).to_batches()

    num_partitions = int(
        stream_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    chunk_id = F.pmod(F.xxhash64(*keys), F.lit(num_partitions * _CHUNKS_PER_TASK))
    # Pre-aggregate before the shuffle so that a hot key does not overload one task.
    partial_df = stream_df.mapInArrow(pre_aggregate, stream_df.schema)
    return partial_df.groupBy(chunk_id).applyInArrow(select_top_rows, stream_df.schema)


def track_top_row_changes(
    stream_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    last_wins: bool = True,
) -> DataFrame:
    """Emit a row with ``change`` 1 when it becomes its key's top row, and -1 when superseded.

    The top row is the last (or first, if not ``last_wins``) by ``order_by``, with nulls first. The
    remaining columns break ties and must be scalar. Lower-ranked arrivals and duplicates of the top
    row produce no output. The query must run in update mode.
    """
    sort_cols = [
        *order_by,
        *(name for name in stream_df.columns if name not in (*keys, *order_by)),
    ]
    candidates_df = _select_batch_top_row_per_key(
        stream_df, list(keys), sort_cols, last_wins
    )
    candidates_df = candidates_df.withColumn("batch_time", F.current_timestamp())
    candidate = F.struct(F.struct(*sort_cols).alias("row"), "batch_time")
    # This aggregate has no public API in Spark 4.1. It avoids the per-key call overhead of a
    # Python state function.
    top_two = InternalFunction.collect_top_k(candidate, 2, reverse=not last_wins)
    top_two_df = candidates_df.groupBy(*keys).agg(top_two.alias("best"))

    current = F.get("best", 0)
    previous = F.get("best", 1)
    is_from_this_batch = current["batch_time"] == F.current_timestamp()
    changed_df = top_two_df.where(
        is_from_this_batch & ~current["row"].eqNullSafe(previous["row"])
    )
    changelog_df = to_changelog(changed_df, previous["row"], current["row"], *keys)
    return changelog_df.select(*stream_df.columns, "change")


def to_changelog(
    df: DataFrame, old: Column, new: Column, *passthrough_cols: str
) -> DataFrame:
    """Emit ``old`` structs as retractions (-1) and ``new`` as insertions (1), skipping nulls."""
    exploded_df = df.withColumn("change", F.explode(F.lit([-1, 1])))
    changes_df = exploded_df.withColumn(
        "row", F.when(F.col("change") == 1, new).otherwise(old)
    )
    return changes_df.where(F.isnotnull("row")).select(
        *passthrough_cols, "row.*", "change"
    )


def compute_net_changes(changelog_df: DataFrame) -> DataFrame:
    """Sum ``change`` per distinct row, dropping rows whose insertions and retractions cancel."""
    data_cols = [name for name in changelog_df.columns if name != "change"]
    return (
        changelog_df.groupBy(*data_cols)
        .agg(F.sum("change").alias("change"))
        .where("change != 0")
    )
