"""Test that the incremental catalog matches a full rebuild and recomputes only affected rows."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from serialis.plans.streams import stream_catalog_upkeep
from serialis.streaming.following import StreamingStore, read_parquet_stream
from serialis.streaming.upkeep import IncrementalCatalog
from serialis.streaming.winners import compute_net_changes
from tests.brute_force import build_expected_catalog
from tests.support import (
    DEFAULT_TIMESTAMP,
    make_arrow_table,
    to_multiset,
    make_csv_text,
    read_dicts,
    make_category_record,
    values,
)

TABLES = ("journal_files", "category_files")
A, B, C, D = (f"1000-000{i}" for i in range(4))


def listing(file_id, source_no, *titles):
    return "journal_files", {
        "file_id": file_id,
        "source_no": source_no,
        "file_text": make_csv_text(*titles),
    }


def make_category_file(file_id, source_no, upload_no, categories):
    text = json.dumps(
        [
            make_category_record([issn], [(name, "Q1")])
            for issn, name in categories.items()
        ]
    )
    metadata = {"file_id": file_id, "source_no": source_no, "upload_no": upload_no}
    return "category_files", metadata | {"file_text": text if categories else "[{"}


def test_incremental_catalog_matches_full_rebuild(spark, awkward_dir, tmp_path):
    expected = build_expected_catalog(
        *(read_dicts(awkward_dir, table) for table in TABLES)
    )
    assert any(journal[-1] for journal in expected)
    assert to_multiset(
        stream_catalog_upkeep(spark, awkward_dir, str(tmp_path))
    ) == to_multiset(expected)
    net_changes_df = compute_net_changes(
        IncrementalCatalog(spark, tmp_path).changes().drop("batch_no")
    )
    assert to_multiset(net_changes_df) == to_multiset(
        (*journal, 1) for journal in expected
    )


def test_each_batch_recomputes_and_publishes_only_affected_journals(
    spark, tmp_path, monkeypatch
):
    store = IncrementalCatalog(spark, tmp_path / "store")
    ingested_files = {name: [] for name in TABLES}
    recomputed_ids = []
    recompute = IncrementalCatalog._redo
    apply_once = StreamingStore._apply_once
    for table in TABLES:
        (tmp_path / table).mkdir()

    def spy_on_recompute(self, affected, commit):
        recomputed_ids[:] = values(affected, "journal_ids")
        recompute(self, affected, commit)

    def crash_after_commit(self, batch, batch_id):
        apply_once(self, batch, batch_id)
        raise OSError("lost before the checkpoint was written")

    def run_streams():
        streams = (
            read_parquet_stream(spark, tmp_path / table, table) for table in TABLES
        )
        store.follow(*streams).awaitTermination()

    def ingest(*files, simulate_crash=False):
        before = to_multiset(build_expected_catalog(*ingested_files.values()))
        start_version = store.version()
        for table, file in files:
            ingested_files[table].append(file | {"sent_at": DEFAULT_TIMESTAMP})
            pq.write_table(
                make_arrow_table(table, [file]), tmp_path / table / str(file["file_id"])
            )
        if simulate_crash:
            with monkeypatch.context() as patched, pytest.raises(
                StreamingQueryException
            ):
                patched.setattr(StreamingStore, "_apply_once", crash_after_commit)
                run_streams()
        run_streams()
        after = to_multiset(build_expected_catalog(*ingested_files.values()))
        assert to_multiset(store.journals()) == after
        expected_changes = [(-1, *row) for row in before - after] + [
            (1, *row) for row in after - before
        ]
        assert to_multiset(store.changes(start_version).drop("batch_no")) == Counter(
            expected_changes
        )
        return recomputed_ids

    monkeypatch.setattr(IncrementalCatalog, "_redo", spy_on_recompute)
    monkeypatch.setattr("serialis.stores.store.FOLDERS_PER_TIER", 3)
    assert (
        ingest(
            make_category_file(1, 1, 2, {A: "Old", B: "Old"}),
            make_category_file(2, 2, 1, {A: "Spare"}),
        )
        == []
    )
    assert ingest(listing(9, 2, *"abcd"), listing(7, 2, "early")) == [A, B, C, D]
    assert ingest(make_category_file(3, 1, 3, {C: "New"}), simulate_crash=True) == [
        A,
        B,
        C,
    ]
    late_file = make_category_file(4, 1, 1, {D: "Late"})
    malformed_file = make_category_file(5, 1, 4, {})
    assert ingest(late_file, malformed_file, listing(10, 1, "early", "overruled")) == [
        A,
        B,
    ]
    assert values(store.quarantine(), "file_id") == [5]
