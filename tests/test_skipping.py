"""Test that pushdown filters keep all matching rows and let large batches skip unrelated ranges."""

import random

import pytest
from pyspark.sql import functions as F

from serialis.operators.journals import clean_rows
from serialis.stores.merging import LatestJournals
from serialis.stores.named import GraphTable
from serialis.stores.skipping import (
    MAX_PUSHDOWN_RANGES,
    compute_covering_ranges,
    build_key_pushdown_filter,
)
from tests.support import make_df, make_numbered_rows
from tests.watching import watching

RNG = random.Random(3)
KEYS_BY_TYPE = {
    "string": [
        "".join(RNG.choices("aZ'é漢￮😀 ", k=RNG.randrange(30))) for _ in range(900)
    ],
    "bigint": [-(2**63), 0, 2**63 - 1]
    + [RNG.randrange(-(2**bits), 2**bits) for bits in [*range(60)] * 9],
    "int": list(range(-(2**31), 2**31, 5_000_000)),
}


@pytest.mark.parametrize("kind", KEYS_BY_TYPE)
def test_pushdown_filter_matches_covering_ranges_and_keeps_all_lookup_keys(spark, kind):
    stored_keys = KEYS_BY_TYPE[kind]
    lookup_keys = KEYS_BY_TYPE[kind][::2]
    lookup_df = make_df(
        spark, f"level {kind}", [[key] for key in (None, *lookup_keys, *lookup_keys)]
    )
    ranges = compute_covering_ranges(lookup_df, "level")
    assert 1 < len(ranges) <= MAX_PUSHDOWN_RANGES
    assert all(
        current_range[1] < next_range[0]
        for current_range, next_range in zip(ranges, ranges[1:])
    )

    stored_df = make_df(spark, f"level {kind}", [[key] for key in (None, *stored_keys)])
    matched_keys = {
        key
        for (key,) in stored_df.where(
            build_key_pushdown_filter(lookup_df, "level", 10)
        ).collect()
    }
    assert matched_keys == {
        key for key in stored_keys if any(low <= key <= high for low, high in ranges)
    }
    assert matched_keys >= set(lookup_keys)


def test_covering_ranges_exclude_gaps_between_key_clusters(spark):
    keys_df = spark.range(3000).selectExpr("id % 3 * 1000000000000 + id DIV 3 AS key")
    assert (
        sum(high - low + 1 for low, high in compute_covering_ranges(keys_df, "key"))
        == 3000
    )
    assert compute_covering_ranges(keys_df.where("key < 0"), "key") == []


def test_large_batch_skips_triples_from_earlier_batches(spark, table_name):
    graph = GraphTable(spark, table_name, buckets=2)
    listing_df = clean_rows(make_numbered_rows(spark, 2000))
    graph.export(listing_df, delivery=1)
    with watching(spark) as metrics:
        graph.export(listing_df, delivery=2)
    assert metrics.rows_read(graph.folder.location) == 0

    triple_count = graph.triples().count()
    with watching(spark) as replay_metrics:
        graph.export(listing_df, delivery=2)
    assert (
        graph.triples().count()
        == triple_count
        == 2 * replay_metrics.rows_read(graph.folder.location)
    )


def test_large_merge_scan_stays_bounded_when_table_grows_tenfold(spark, table_name):
    rows_read = []
    for size in (8000, 80_000):
        table = LatestJournals(spark, f"{table_name}_{size}", buckets=2)
        rows_df = make_numbered_rows(spark, size)
        table.append(clean_rows(rows_df))
        head_and_tail_df = rows_df.where(~F.col("row_id").between(1000, size - 1001))
        with watching(spark) as metrics:
            table.merge(head_and_tail_df.withColumn("row_id", F.col("row_id") + size))
        rows_read.append(metrics.rows_read(table.folder.location))
        assert table.journals().where(F.col("row_id") >= size).count() == 2000
    assert all(2000 <= count <= 5000 for count in rows_read)
