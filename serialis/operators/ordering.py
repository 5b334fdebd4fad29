"""Global ordering operations that avoid sorting a table in a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serialis.functions.text import ColumnOrName
from serialis.sources.workspace import materialize


def with_running_total(
    df: DataFrame, output_col: str, weight: Column, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add the cumulative sum of a non-null integer ``weight``, including the current row.

    The rows are range-partitioned and materialized so that a task retry cannot change the partition
    boundaries. Each partition is then summed independently and offset by the totals of the
    preceding ones; only one total per partition is collected to the driver.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "range_no", F.spark_partition_id()
    )
    ranges = materialize(partitioned)
    totals = dict(ranges.groupBy("range_no").agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(range_no, 0) for range_no in range(max(totals, default=0))),
        initial=0,
    )
    cumulative_window = (
        Window.partitionBy("range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = F.get(F.lit(list(offsets)), "range_no") + F.sum(weight).over(
        cumulative_window
    )
    # Hash partitioning on range_no would put several ranges in some tasks and none in others.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        ranges.repartitionById(num_partitions, "range_no")
        .withColumn(output_col, running_total)
        .drop("range_no")
    )


def with_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add consecutive row numbers starting at 1; ``order_by`` should have no ties."""
    return with_running_total(df, output_col, F.lit(1), order_by)


def split_by_range(df: DataFrame, column: str, num_splits: int) -> list[DataFrame]:
    """Split into up to ``num_splits`` ordered, similar-size ranges of a non-null numeric column."""
    fractions = [i / num_splits for i in range(1, num_splits)]
    boundaries = (
        df.agg(F.percentile_approx(column, fractions)).first()[0] if fractions else None
    )
    splits = []
    for boundary in sorted(set(boundaries or ())):
        splits.append(df.where(F.col(column) <= boundary))
        df = df.where(F.col(column) > boundary)
    return [*splits, df]


def composite_sort_key(primary: Column, *positions: Column) -> Column:
    """Combine a 64-bit id and up to two list positions into a single numeric sort key."""
    sort_key = primary.cast("decimal(19, 0)")
    for position in positions:
        sort_key = sort_key * 10**9 + position
    return sort_key
