import statistics
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from serialis.plans.profiles import NUMERIC_COLUMNS, TEXT_COLUMNS, update_stored_profile
from tests.support import to_multiset, read_dicts


def check(profile, column_values):
    """Assert that a column's profile is within its documented error bounds."""
    non_empty = sorted(value for value in column_values if value not in (None, ""))
    counts = Counter(non_empty)
    tolerance = len(non_empty) / 200 + 1
    numeric_stats = profile[-7:]
    text_stats = (profile.top_value, profile.approx_top_count)
    assert (profile.row_count, profile.non_null) == (len(column_values), len(non_empty))
    assert profile.approx_distinct == pytest.approx(len(counts), rel=0.02)
    if not non_empty:
        assert {*numeric_stats, *text_stats} == {None}
    elif isinstance(non_empty[0], str):
        assert set(numeric_stats) == {None}
        assert counts[profile.top_value] >= max(max(counts.values()) - tolerance, 1)
        assert abs(profile.approx_top_count - counts[profile.top_value]) <= tolerance
    else:
        stddev = statistics.stdev(non_empty) if len(non_empty) > 1 else None
        assert text_stats == (None, None)
        assert (profile.mean, profile.std) == pytest.approx(
            (statistics.mean(non_empty), stddev)
        )
        assert (profile.min_value, profile.max_value) == (non_empty[0], non_empty[-1])
        for quantile, value in zip(
            (0.25, 0.5, 0.75), (profile.p25, profile.p50, profile.p75)
        ):
            min_rank = bisect_left(non_empty, value)
            max_rank = bisect_right(non_empty, value)
            assert (
                min_rank < max_rank
                and min_rank - tolerance
                <= quantile * len(non_empty)
                <= max_rank + tolerance
            )


def test_profile_is_cumulative_after_each_upload(spark, awkward_dir):
    rows = read_dicts(awkward_dir, "journal_rows")
    history = update_stored_profile(spark, awkward_dir).collect()
    sources = {row["source_no"] for row in rows}
    columns = (*TEXT_COLUMNS, *NUMERIC_COLUMNS)
    assert to_multiset(row[:2] for row in history) == to_multiset(
        (source_no, column) for source_no in sources for column in columns
    )
    for profile in history:
        cumulative_rows = [
            row for row in rows if row["source_no"] <= profile.through_source_no
        ]
        check(profile, [row[profile.column_name] for row in cumulative_rows])
