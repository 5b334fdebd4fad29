"""Test the stateful operator that inserts each key's new top row and retracts the previous one."""

import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from serialis.streaming.following import StreamingStore, read_parquet_stream
from serialis.streaming.journals import PublisherCounts
from serialis.streaming.winners import compute_net_changes, track_top_row_changes
from tests.support import to_multiset, make_df, make_table_df, make_numbered_rows
from tests.watching import watching

ROW_SCHEMA = "key string, age int, value string"


class ChangelogStore(StreamingStore):
    TABLES = {
        "changes": f"{ROW_SCHEMA}, change int",
        "newest": f"{ROW_SCHEMA}, change int",
    }
    last_wins = True

    def prepare(self, stream):
        return track_top_row_changes(stream, ["key"], ["age"], last_wins=self.last_wins)

    def apply(self, batch, commit):
        commit.append("changes", commit.replace("newest", batch))


@pytest.mark.parametrize("pick", [max, min])
def test_each_batch_emits_exact_top_row_changes(spark, tmp_path, pick):
    store, rng, seen_rows, top_rows = (
        ChangelogStore(spark, tmp_path / "store"),
        random.Random(3),
        [],
        set(),
    )
    store.last_wins = pick is max
    keys = [None, *map(str, range(40))]
    ages = [None, 1, 2, 3]
    texts = [None, "", "z", "é", "😀"]

    def sort_key(row):
        return [(value is not None, value) for value in row[1:]]

    for _ in range(3):
        rows = [
            tuple(map(rng.choice, (keys, ages, texts))) for _ in range(80)
        ] + seen_rows[:20]
        make_df(spark, ROW_SCHEMA, rows).repartition(3).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        store.follow(
            spark.readStream.schema(ROW_SCHEMA).parquet(f"{tmp_path}/inbox")
        ).awaitTermination()

        seen_rows, previous_top_rows = seen_rows + rows, top_rows
        top_rows = {
            pick((row for row in seen_rows if row[0] == key), key=sort_key)
            for key, _, _ in seen_rows
        }
        expected = [
            (*row, 1 if row in top_rows else -1) for row in previous_top_rows ^ top_rows
        ]
        assert to_multiset(store.read("newest")) == to_multiset(expected)
    assert to_multiset(compute_net_changes(store.read("changes"))) == to_multiset(
        (*row, 1) for row in top_rows
    )


def test_batch_cost_is_independent_of_store_size(spark, tmp_path):
    store = PublisherCounts(spark, tmp_path / "store")
    input_dir = f"{tmp_path}/inbox"

    def ingest(num_journals, year):
        rows_df = make_numbered_rows(spark, num_journals).withColumn(
            "publisher", F.expr(f"string(row_id % {year})")
        )
        timestamped_df = rows_df.withColumn(
            "updated_at", F.lit(datetime(year, 1, 1)).cast("timestamp_ntz")
        )
        timestamped_df.write.mode("append").parquet(input_dir)
        with watching(spark) as metrics:
            query = store.follow(read_parquet_stream(spark, input_dir, "journal_rows"))
            query.awaitTermination()
        (state_operator,) = query.lastProgress["stateOperators"]
        return metrics.rows_read(tmp_path / "store"), state_operator["numRowsUpdated"]

    ingest(10_000, 2001)
    small_store_cost = ingest(10_000, 2002)
    ingest(100_000, 2003)
    assert ingest(10_000, 2004) == small_store_cost == (0, 10_000)

    expected_counts = Counter(
        str(i % (2004 if i < 10_000 else 2003)) for i in range(100_000)
    )
    assert to_multiset(store.counts().drop("apc_journals")) == to_multiset(
        expected_counts.items()
    )


def test_hot_key_is_reduced_before_shuffle(spark, tmp_path):
    skewed_df = make_numbered_rows(spark, 90_000).withColumn("issn", F.lit("1000-0001"))
    skewed_df.write.parquet(f"{tmp_path}/inbox")
    store = PublisherCounts(spark, tmp_path / "store")
    with watching(spark) as metrics:
        store.follow(
            read_parquet_stream(spark, tmp_path / "inbox", "journal_rows")
        ).awaitTermination()
    assert max(map(max, metrics.task_loads.values())) < 100
    assert to_multiset(store.counts()) == to_multiset([("House 99", 1, 0)])


def test_retraction_replay_after_crash_is_idempotent(spark, tmp_path, monkeypatch):
    store = PublisherCounts(spark, tmp_path / "store")
    apply_once = StreamingStore._apply_once

    def ingest(row_id, publisher):
        row = {"row_id": row_id, "issn": "1000-0001", "publisher": publisher}
        make_table_df(spark, "journal_rows", row).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        store.follow(
            read_parquet_stream(spark, tmp_path / "inbox", "journal_rows")
        ).awaitTermination()

    def crash_after_commit(self, batch, batch_id):
        apply_once(self, batch, batch_id)
        raise OSError("lost before the checkpoint was written")

    ingest(1, "First")
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(StreamingStore, "_apply_once", crash_after_commit)
        ingest(2, "Second")
    ingest(3, "Third")
    assert to_multiset(store.counts()) == to_multiset([("Third", 1, 0)])
