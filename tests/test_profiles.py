from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from serialis.operators.ordering import split_by_range, with_row_number
from serialis.operators.profiles import (
    describe_numbers,
    describe_values,
    estimate_frequent_values,
)
from serialis.plans import profiles
from tests.support import to_multiset, make_df, read_dicts, values

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def cells(data_dir):
    rows = read_dicts(data_dir, "journal_rows")

    def get_non_empty_values(column, source_no=None):
        column_values = [
            row[column] for row in rows if source_no in (None, row["source_no"])
        ]
        return [value for value in column_values if value not in (None, "")]

    return get_non_empty_values


def test_cardinality_estimates_are_within_tolerance(spark, data_dir, cells):
    result = profiles.approx_column_cardinality(spark, data_dir).collect()
    assert len(result) == len(profiles.TEXT_COLUMNS) * (
        len(set(cells("source_no"))) + 1
    )
    for row in result:
        non_empty_values = cells(row.column_name, row.source_no)
        assert row.filled_count == len(non_empty_values)
        assert row.approx_distinct == pytest.approx(
            len(set(non_empty_values)), rel=0.03
        )


def test_quartile_estimates_are_within_rank_tolerance(spark, data_dir, cells):
    result = profiles.approx_numeric_quartiles(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in result) == to_multiset(
        (source_no, column, percentile)
        for source_no in set(cells("source_no"))
        for column in profiles.NUMERIC_COLUMNS
        if cells(column, source_no)
        for percentile in (25, 50, 75)
    )
    for row in result:
        numbers = np.array(cells(row.column_name, row.source_no))
        assert row.non_null == len(numbers) and row.approx_value in numbers
        assert 100 * np.mean(numbers < row.approx_value) <= row.pct + 0.5
        assert 100 * np.mean(numbers <= row.approx_value) >= row.pct - 0.5


def test_frequent_publishers_are_all_found(spark, data_dir, cells):
    counts = Counter(cells("publisher"))
    total = counts.total()
    result = profiles.approx_frequent_publishers(spark, data_dir).collect()
    frequent = {name for name, count in counts.items() if count >= 0.01 * total}
    assert frequent and frequent <= {row.publisher for row in result}
    for row in result:
        assert row.total_rows == total and counts[row.publisher] >= 0.005 * total
        assert row.approx_rows == pytest.approx(
            counts[row.publisher], abs=0.001 * total
        )


def test_frequent_values_stay_within_error_bound_when_sketch_overflows(spark):
    value = F.when(F.col("id") % 50 == 0, F.col("id") % 100).otherwise(F.col("id"))
    df = spark.range(200_000).select(value.cast("string").alias("publisher"))
    estimates = dict(
        estimate_frequent_values(df, "publisher").drop("total_rows").collect()
    )
    assert estimates == pytest.approx({"0": 2000, "50": 2000}, abs=200)


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure(NO_COALESCE_CONF)
    numbered_df = with_row_number(spark.range(1000), "position", [F.desc("id")])
    assert to_multiset(numbered_df) == to_multiset((i, 1000 - i) for i in range(1000))


def test_exact_quartiles_interpolate_across_partitions(spark, configure):
    configure(NO_COALESCE_CONF)
    numbers = [number**2 for number in range(-4, 38)]
    rows = [(number, 7 if number == 0 else None, None) for number in numbers]
    df = make_df(spark, "many int, one int, none int", rows)
    percentiles = np.percentile(numbers, [0, 25, 50, 75, 100])
    assert to_multiset(describe_numbers(df, df.columns)) == to_multiset(
        [
            (
                "many",
                len(numbers),
                np.mean(numbers),
                np.std(numbers, ddof=1),
                *percentiles,
            ),
            ("one", 1, 7, None, 7, 7, 7, 7, 7),
            ("none", 0, *[None] * 7),
        ]
    )


@pytest.mark.parametrize("rows", [[], [("NA",), (None,)]])
def test_column_without_values_is_still_profiled(spark, rows):
    profile_df = describe_values(make_df(spark, "title string", rows), ["title"])
    assert to_multiset(profile_df) == to_multiset([("title", len(rows), 0, 0, None, 0)])


@pytest.mark.parametrize("size, parts", [(0, 3), (2, 5), (30, 1), (30, 3)])
def test_range_splits_cover_every_row_once_in_order(spark, size, parts):
    splits = split_by_range(spark.range(size), "id", parts)
    assert len(splits) <= parts
    assert [row_id for split_df in splits for row_id in values(split_df, "id")] == list(
        range(size)
    )
