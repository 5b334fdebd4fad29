"""Column profiling for any table: exact statistics and single-pass estimates from sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serialis.functions.text import trim
from serialis.operators.keyed import skew_join, semi_join
from serialis.operators.ordering import with_row_number, with_running_total
from serialis.operators.sketches import find_frequent_values, sketch_shard
from serialis.sources.tables import literal_column
from serialis.sources.workspace import materialize

# Strings treated as missing values in a CSV file.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
PERCENTILES = (25, 50, 75)
NUMBER_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
INTEGER_PATTERN = r"\A[+-]?\d++\z"

# 2**15 HyperLogLog registers give a standard error of 0.6%.
_CARDINALITY_SKETCH_BITS = 15
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], data_type: str, *id_cols: str
) -> DataFrame:
    typed = df.select(*id_cols, *[F.col(name).cast(data_type) for name in columns])
    return typed.unpivot(list(id_cols), list(columns), "column_name", "value")


def _null_if_empty(column: str) -> Column:
    return F.nullif(column, F.lit(""))


def _fill_missing_column_stats(
    summary: DataFrame, columns: Sequence[str], count_cols: list[str]
) -> DataFrame:
    column_names = literal_column(summary.sparkSession, "column_name", list(columns))
    return column_names.join(summary, "column_name", "left").fillna(0, count_cols)


def _build_histogram(
    cells: DataFrame, missing_markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Count the occurrences of each ``value`` per column, mapping missing values to null."""
    normalized_value = F.when(~F.col("value").isin(*missing_markers), F.col("value"))
    return cells.groupBy("column_name", normalized_value.alias("value")).count()


def _summarize_values(histogram: DataFrame, *extra_aggs: Column) -> DataFrame:
    non_null_count = F.when(F.isnotnull("value"), F.col("count")).otherwise(0)
    return histogram.groupBy("column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(non_null_count).alias("non_null"),
        F.count("value").alias("unique_count"),
        F.min(F.struct(-non_null_count, "value"))["value"].alias("top_value"),
        F.max(non_null_count).alias("top_count"),
        *extra_aggs,
    )


def describe_values(
    df: DataFrame,
    columns: Sequence[str],
    missing_markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Return the row, non-null and distinct counts and the most frequent value of each column."""
    summary = _summarize_values(
        _build_histogram(_unpivot_columns(df, columns, "string"), missing_markers)
    )
    count_cols = ["row_count", "non_null", "unique_count", "top_count"]
    return _fill_missing_column_stats(summary, columns, count_cols)


def describe_columns(df: DataFrame) -> DataFrame:
    """Run ``describe_values`` on every column and add its ``data_type``."""
    data_types = F.create_map(
        *[F.lit(text) for name_and_type in df.dtypes for text in name_and_type]
    )
    profile = describe_values(df, df.columns)
    return profile.withColumn("data_type", data_types[F.col("column_name")])


def _summarize_numbers(histogram: DataFrame) -> DataFrame:
    """Compute the ``describe_numbers`` statistics from the ``count`` of each numeric ``value``.

    Quartiles come from a distributed cumulative count over the distinct values, so no task holds
    all of a column's values, as it would with Spark's exact ``percentile``.
    """
    order_by = ["column_name", "value"]
    value = F.col("value")
    count = F.col("count")
    non_null_count = F.col("non_null")
    cumulative_counts = with_running_total(histogram, "reached", count, order_by)
    column_stats = cumulative_counts.groupBy("column_name").agg(
        F.min(F.col("reached") - count).alias("start"),
        F.sum(count).alias("non_null"),
        (F.sum(value * count) / F.sum(count)).alias("mean"),
    )

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col("reached") - F.col("start") > index, value))

    def quantile(percent: int) -> Column:
        position = (non_null_count - 1) * (percent / 100)
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return (lower + (upper - lower) * (position - F.floor(position))).alias(
            f"p{percent}"
        )

    variance = F.try_divide(
        F.sum(count * (value - F.col("mean")) ** 2), non_null_count - 1
    )
    return (
        skew_join(cumulative_counts, column_stats, ["column_name"])
        .groupBy("column_name", "non_null", "mean")
        .agg(
            F.sqrt(variance).alias("std"),
            F.min(value).alias("min_value"),
            *[quantile(percent) for percent in PERCENTILES],
            F.max(value).alias("max_value"),
        )
    )


def describe_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return count, mean, sample standard deviation, min, max and exact quartiles per column."""
    histogram = (
        _unpivot_columns(df, columns, "double")
        .dropna()
        .groupBy("column_name", "value")
        .count()
    )
    return _fill_missing_column_stats(
        _summarize_numbers(histogram), columns, ["non_null"]
    )


def describe_untyped(
    cells: DataFrame, record_counts: DataFrame, *, fine_types: bool = False
) -> DataFrame:
    """Infer each column's type (``empty``, ``number`` or ``text``) across files and profile it.

    ``cells`` has ``column_name`` and a string ``value``; ``record_counts`` has the ``record_count``
    of each file that contains the column. With ``fine_types``, numbers are ``integer`` or ``float``
    and text may be ``boolean``; a column with a missing value is never integer or boolean.
    """
    histogram = materialize(_build_histogram(cells).dropna())
    is_number = F.bool_and(trim("value").rlike(NUMBER_PATTERN))
    base_type = F.when(is_number, "number").otherwise("text").alias("kind")
    narrow_type = (
        F.when(F.bool_and(trim("value").rlike(INTEGER_PATTERN)), "integer")
        .when(F.bool_and(F.lower("value").isin("true", "false")), "boolean")
        .alias("narrow_kind")
    )
    value_stats = _summarize_values(histogram, base_type, narrow_type).drop("row_count")
    numeric_histogram = semi_join(
        histogram, value_stats.where("kind = 'number'"), ["column_name"]
    )
    numeric_stats = _summarize_numbers(
        numeric_histogram.withColumn("value", trim("value").try_cast("double"))
    )
    numeric_stats = numeric_stats.drop("non_null")
    column_counts = record_counts.groupBy("column_name").agg(
        F.count("*").alias("file_count"), F.sum("record_count").alias("row_count")
    )
    text_stat_cols = [
        F.when(F.col("kind") == "text", F.col(name)).alias(name)
        for name in ("unique_count", "top_value", "top_count")
    ]
    fine_type_expr = "nvl(if(non_null = row_count, narrow_kind, NULL), replace(kind, 'number', 'float'))"
    column_type = F.expr(fine_type_expr if fine_types else "kind").alias("column_type")
    return (
        column_counts.join(value_stats, "column_name", "left")
        .fillna({"kind": "empty", "non_null": 0})
        .select(
            "column_name",
            column_type,
            "file_count",
            "row_count",
            "non_null",
            *text_stat_cols,
        )
        .join(numeric_stats, "column_name", "left")
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each non-empty value with its ``row_count`` and its rank by count and by name."""
    counts = (
        df.where(F.col(column) != "")
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )
    ranked_by_count = with_row_number(
        counts, "count_position", [F.desc("row_count"), column]
    )
    return with_row_number(ranked_by_count, "name_position", [column])


def get_unique_values(df: DataFrame, column: str, order_col: str) -> DataFrame:
    """Return each distinct value with its minimum ``order_col``, treating empty strings as null."""
    return df.groupBy(_null_if_empty(column).alias(column)).agg(
        F.min(order_col).alias(f"first_{order_col}")
    )


def estimate_cardinality(
    df: DataFrame, columns: Sequence[str], group_col: str
) -> DataFrame:
    """Return each column's non-empty and approximate distinct counts, per group and overall.

    The overall rows have a null ``group_col``.
    """
    sketches = (
        _unpivot_columns(df, columns, "string", group_col)
        .withColumn("shard", sketch_shard())
        .groupBy("column_name", group_col, "shard")
        .agg(
            F.count(_null_if_empty("value")).alias("cells"),
            F.hll_sketch_agg(_null_if_empty("value"), _CARDINALITY_SKETCH_BITS).alias(
                "sketch"
            ),
        )
    )

    def merge_sketches(*keys: str) -> DataFrame:
        return sketches.groupBy("column_name", *keys).agg(
            F.sum("cells").alias("filled_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )

    overall = _fill_missing_column_stats(
        merge_sketches(), columns, ["filled_count", "approx_distinct"]
    )
    return merge_sketches(group_col).unionByName(overall, allowMissingColumns=True)


def estimate_quartiles(
    df: DataFrame, columns: Sequence[str], group_col: str
) -> DataFrame:
    """Estimate the quartiles of integer columns per group, without interpolation."""
    fractions = [percent / 100 for percent in PERCENTILES]
    estimates = (
        _unpivot_columns(df, columns, "bigint", group_col)
        .dropna(subset="value")
        .groupBy(group_col, "column_name")
        .agg(
            F.count("*").alias("non_null"),
            F.percentile_approx("value", fractions, _QUANTILE_ACCURACY).alias("values"),
        )
    )
    exploded_quartiles = F.inline(
        F.arrays_zip(F.lit(list(PERCENTILES)), "values")
    ).alias("pct", "approx_value")
    return estimates.select("*", exploded_quartiles).select(
        group_col, "column_name", "pct", "non_null", "approx_value"
    )


def estimate_frequent_values(
    df: DataFrame, column: str, min_support: float = 0.01
) -> DataFrame:
    """Run ``find_frequent_values`` on the non-empty values of a column."""
    return find_frequent_values(df.where(F.col(column) != ""), column, min_support)
