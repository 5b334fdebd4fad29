"""Find a column's frequent values (heavy hitters) in one pass with bounded memory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keeps the count error below 0.1% of the total row count.
DEFAULT_TRACKED_VALUES = 3_000
# Spark's upper limit on the number of values a sketch can track.
_MAX_TRACKED_VALUES = 1_000_000
# Per-task sketches are first merged into this many shards to avoid a single-task bottleneck.
_SKETCH_SHARDS = 256


def sketch_shard() -> Column:
    """Return the shard that the current partition's sketch is merged into."""
    return F.spark_partition_id() % _SKETCH_SHARDS


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return values in at least ``min_share`` of the rows, with ``approx_rows`` and ``total_rows``.

    The threshold is 75% of ``min_share``, and the sketch is sized so that estimation error can
    neither exclude a qualifying value nor include one with less than half of ``min_share``.
    """
    sketch_size = min(
        max(DEFAULT_TRACKED_VALUES, int(15 / min_share)), _MAX_TRACKED_VALUES
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", "sketch", F.lit(sketch_size)
    )
    top_k = F.call_function(
        "approx_top_k_estimate",
        merged_sketch,
        F.lit(min(int(2 / min_share), sketch_size)),
    )
    # Group by a constant so that empty input, which has no sketch to read, produces no rows.
    return (
        df.select(column, sketch_shard().alias("shard"))
        .groupBy("shard")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", column, F.lit(sketch_size)
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
        .groupBy(F.lit(True))
        .agg(top_k.alias("top"), F.sum("rows").alias("total_rows"))
        .select(F.inline("top").alias(column, "approx_rows"), "total_rows")
        .where(F.col("approx_rows") >= 0.75 * min_share * F.col("total_rows"))
    )
