"""Order the turns within each conversation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sort in buckets of 2**bits turn numbers, so that a long conversation is spread across tasks.
_TURN_BUCKET_BITS = 12
_NULL_SORT_KEY = -(2**63)


def with_turn_positions(turns: DataFrame, *tiebreakers: Column | str) -> DataFrame:
    """Add each turn's zero-based position (``place``) and its conversation's ``length``.

    Turns are ordered by ``turn``, nulls first, and then by ``tiebreakers``. Rows with a null
    ``conv_id`` are dropped.
    """
    bucket = F.nvl(
        F.shiftright(F.col("turn").cast("bigint"), _TURN_BUCKET_BITS),
        F.lit(_NULL_SORT_KEY),
    )
    turns = turns.withColumn("stretch", bucket)
    keys = ["conv_id", "stretch"]
    conv_window = Window.partitionBy("conv_id")
    bucket_offsets = turns.groupBy(*keys).agg(
        (F.sum(F.count("*")).over(conv_window.orderBy("stretch")) - F.count("*")).alias(
            "place"
        ),
        F.sum(F.count("*")).over(conv_window).alias("length"),
    )
    row_in_bucket = F.row_number().over(
        Window.partitionBy(*keys).orderBy("turn", *tiebreakers)
    )
    positioned = turns.join(bucket_offsets, keys).withColumn(
        "place", F.col("place") + row_in_bucket - 1
    )
    return positioned.drop("stretch")
