"""Test streaming jobs across restarts, using the worst-case arrival order for each job."""

import json
import subprocess
import sys
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from serialis.plans.definitions import load_job_sql
from serialis.plans.streams import stream_publisher_counts
from serialis.streaming.categories import StreamingCategoryStore
from serialis.streaming.following import StreamingStore, read_parquet_stream
from serialis.streaming.journals import (
    DiamondJournals,
    DistinctJournalRows,
    PublisherCounts,
)
from serialis.streaming.requests import LookupResponses, DailyLookupCounts
from tests.support import (
    make_arrow_table,
    to_multiset,
    make_listing_df,
    make_table_df,
    make_category_record,
    values,
)

FIRST, SECOND = "1000-0001", "2000-0002"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to the input directory and runs the stream to completion."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run(store, table, *rows):
        pq.write_table(
            make_arrow_table(table, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        store.follow(read_parquet_stream(spark, input_dir, table)).awaitTermination()

    return run


def test_deduplicates_rows_across_batches(spark, tmp_path, deliver):
    store = DistinctJournalRows(spark, tmp_path / "store")
    deliver(store, "journal_rows", {"title": "A", "apc": "No"}, {"title": "A"})
    deliver(store, "journal_rows", {"title": "A"}, {"title": "A", "source_no": 2})
    assert to_multiset(store.journals().select("source_no", "title")) == to_multiset(
        [(1, "A"), (2, "A")]
    )


def test_batch_replay_after_crash_is_idempotent(spark, tmp_path, deliver, monkeypatch):
    store = DailyLookupCounts(spark, tmp_path / "store")
    apply_once = StreamingStore._apply_once
    request = {"request_id": 1, "lookup_id": FIRST, "asked_at": datetime(2025, 12, 1)}
    late_request = request | {"request_id": 3, "asked_at": datetime(2020, 1, 1)}

    def crash_after_commit(self, batch, batch_id):
        apply_once(self, batch, batch_id)
        raise OSError("lost before the checkpoint was written")

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(StreamingStore, "_apply_once", crash_after_commit)
        deliver(store, "lookup_requests", request)
    deliver(
        store, "lookup_requests", request, request | {"request_id": 2}, late_request
    )

    expected = [
        (date(2025, 12, 1), "journal", 2, 1),
        (date(2020, 1, 1), "journal", 1, 1),
    ]
    assert to_multiset(store.counts()) == to_multiset(expected)


def test_publisher_counts_use_latest_journal_record(spark, tmp_path, deliver):
    def make_row(row_id, year, publisher, apc):
        base_row = {"row_id": row_id, "updated_at": datetime(year, 1, 1)}
        return base_row | {"issn": FIRST, "publisher": publisher, "apc": apc}

    store = PublisherCounts(spark, tmp_path / "store")
    deliver(store, "journal_rows", make_row(1, 2023, "Old", "Yes"))
    assert to_multiset(store.counts()) == to_multiset([("Old", 1, 1)])
    deliver(store, "journal_rows", make_row(2, 2025, "New", "No"))
    deliver(store, "journal_rows", make_row(3, 2024, "Late", "Yes"))
    assert to_multiset(store.counts()) == to_multiset([("New", 1, 0)])


def test_higher_priority_source_updates_and_removes_diamond_journals(
    spark, tmp_path, deliver
):
    ranked_records = [
        make_category_record([issn], [("Sleep", "Q1")]) for issn in (FIRST, SECOND)
    ]
    records_df = make_table_df(spark, "category_records", *ranked_records)
    store = DiamondJournals(spark, tmp_path / "store", records_df, categories="sleep")

    def ingest_from_source(source_no, first_apc):
        first_row = {"row_id": 2 * source_no, "issn": FIRST, "apc": first_apc}
        second_row = {"row_id": 2 * source_no + 1, "issn": SECOND}
        deliver(
            store,
            "journal_rows",
            *[row | {"source_no": source_no} for row in (first_row, second_row)],
        )
        return to_multiset(store.journals().select("journal_ids", "source_no"))

    assert ingest_from_source(3, "No") == to_multiset([(FIRST, 3), (SECOND, 3)])
    assert ingest_from_source(1, "Yes") == to_multiset([(SECOND, 1)])
    assert ingest_from_source(2, "No") == to_multiset([(SECOND, 1)])


def test_ignores_late_files_from_superseded_upload(spark, tmp_path, deliver):
    def make_file(file_id, upload_no):
        text = json.dumps([make_category_record([FIRST], [("Sleep", None)])])
        return {"file_id": file_id, "upload_no": upload_no, "file_text": text}

    store = StreamingCategoryStore(spark, tmp_path / "store")
    deliver(store, "category_files", make_file(1, 1))
    deliver(
        store, "category_files", make_file(2, 2), make_file(3, 3) | {"file_text": "{}"}
    )
    store.compact()
    deliver(store, "category_files", make_file(4, 1), make_file(5, 2))
    assert values(store.assignments(), "file_id") == [2, 5]
    assert values(store.quarantine(), "file_id") == [3]


def test_deduplicates_retried_requests_across_batches(spark, tmp_path, deliver):
    listing_df = make_listing_df(spark, {"issn": FIRST, "eissn": SECOND})
    records_df = make_table_df(
        spark, "category_records", make_category_record([FIRST], [("Sleep", None)])
    )
    store = LookupResponses(spark, tmp_path / "store", listing_df, records_df)
    deliver(store, "lookup_requests", {"lookup_id": SECOND})
    deliver(store, "lookup_requests", {"lookup_id": SECOND}, {"lookup_id": "SLEEP"}, {})
    assert to_multiset(store.answers().drop("lookup_id")) == to_multiset(
        [
            (1, "journal", f"{FIRST}, {SECOND}"),
            (2, "category", "sleep"),
            (3, "none", None),
        ]
    )


def test_new_process_resumes_job_from_target_checkpoint(
    spark, awkward_dir, awkward_sql, tmp_path, monkeypatch, pytestconfig
):
    apply_once = StreamingStore._apply_once

    def fail_on_second_batch(self, batch, batch_id):
        assert batch_id == 0
        apply_once(self, batch, batch_id)

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(StreamingStore, "_apply_once", fail_on_second_batch)
        stream_publisher_counts(spark, awkward_dir, str(tmp_path))
    assert PublisherCounts(spark, tmp_path).version() == 1

    command = [
        sys.executable,
        "-m",
        "serialis",
        "run",
        "stream_publisher_counts",
        awkward_dir,
    ]
    command += ["--arguments", json.dumps({"target": str(tmp_path)})]
    subprocess.run(command, cwd=pytestconfig.rootpath, check=True, timeout=600)
    assert PublisherCounts(spark, tmp_path).version() == 3

    counts_df = stream_publisher_counts(spark, awkward_dir, str(tmp_path))
    assert to_multiset(counts_df) == to_multiset(
        awkward_sql.sql(load_job_sql("stream_publisher_counts")).fetchall()
    )
    assert PublisherCounts(spark, tmp_path).version() == 3
