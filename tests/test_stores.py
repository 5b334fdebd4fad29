import json
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from serialis import (
    CatalogStore,
    GraphStore,
    clean_rows,
    open_stores,
)
from serialis.operators.graph import from_triples, to_triples, with_subjects
from serialis.operators.journals import FIELDS
from serialis.plans.inputs import read_listing
from serialis.sources.tables import read_table
from serialis.stores import merging
from serialis.stores.assignments import AssignmentStore
from serialis.stores.store import Store
from serialis.stores.validated import ValidatedJournalRows
from tests.support import (
    to_multiset,
    make_listing_df,
    make_table_df,
    make_numbered_rows,
    make_category_record,
    values,
)
from tests.watching import watching


class OddEvenStore(Store):
    TABLES = {"odd": "id bigint", "even": "id bigint"}


def make_category_json(*categories):
    return json.dumps(
        [make_category_record(["1000-0000"], [(name, "Q1") for name in categories])]
    )


def test_multi_table_commit_is_atomic(spark, tmp_path):
    store = OddEvenStore(spark, tmp_path)
    with store.commit() as commit:
        commit.append("odd", spark.range(1, 2))
    with pytest.raises(KeyboardInterrupt), store.commit() as commit:
        commit.replace("odd", spark.range(3, 4))
        commit.append("even", spark.range(2, 3))
        assert values(store.read("odd"), "id") == [1]
        raise KeyboardInterrupt

    assert values(store.read("odd"), "id") == [1]
    assert store.read("even").isEmpty()
    assert len(store.unused_folders()) == 2


def test_rejects_conflicting_concurrent_commit(spark, tmp_path):
    store = OddEvenStore(spark, tmp_path)
    with pytest.raises(FileExistsError), store.commit() as stale_commit:
        stale_commit.append("odd", spark.range(1, 2))
        with store.commit() as concurrent_commit:
            concurrent_commit.append("odd", spark.range(3, 4))
    assert values(store.read("odd"), "id") == [3]


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(spark, tmp_path):
    store = OddEvenStore(spark, tmp_path)
    for number in (1, 3):
        with store.commit() as commit:
            commit.append("odd", spark.range(number, number + 1))
    store.compact()
    assert values(store.read("odd"), "id") == [1, 3]
    assert len(store.unused_folders()) == 2


def test_version_counts_commits(spark, tmp_path):
    store = OddEvenStore(spark, tmp_path)
    for commit_count in range(10):
        assert store.version() == commit_count
        with store.commit():
            pass
    with pytest.raises(ValueError, match="another kind"):
        GraphStore(spark, tmp_path).triples()


def test_batches_reusing_row_ids_do_not_collide_and_earlier_takes_precedence(
    spark, tmp_path
):
    store = GraphStore(spark, tmp_path)
    store.export(
        make_listing_df(spark, {"issn": "1000-0001", "title": "A", "row_id": 9}),
        delivery=1,
    )
    store.export(
        make_listing_df(spark, {"issn": "2000-0002", "title": "B", "row_id": 9}),
        delivery=2,
    )
    assert store.listing().count() == 2
    store.add_missing_journals(
        make_listing_df(spark, {"issn": "1000-0001", "title": "Later"})
    )
    assert values(open_stores(spark, [tmp_path]).journals(), "title") == ["A", "B"]


def test_refresh_reports_changes_and_is_idempotent(spark, tmp_path):
    unchanged_row, updated_row, added_row = (
        {"issn": f"1000-000{i}", "languages": "Thai"} for i in range(3)
    )
    store = CatalogStore(spark, tmp_path)
    flat_categories_df = make_table_df(spark, "category_store").withColumn(
        "source_no", F.lit(1)
    )
    store.adopt(
        to_triples(with_subjects(make_listing_df(spark, unchanged_row, updated_row))),
        flat_categories_df,
    )
    ignored_update = unchanged_row | {"title": "Renamed", "row_id": -1, "source_no": -5}
    listing_df = make_listing_df(
        spark,
        ignored_update,
        updated_row | {"languages": "Czech", "row_id": 0},
        added_row,
    )
    records_df = make_table_df(
        spark,
        "category_records",
        make_category_record([added_row["issn"]], [("Sleep", None)]),
    )

    with pytest.raises(PySparkException):
        store.refresh(
            listing_df,
            records_df.withColumn("source_no", F.raise_error("lost").cast("int")),
        )
    assert store.journals().count() == 2
    expected_languages = [["Thai"], ["Thai", "Czech"], ["Thai"]]
    for expected_changes in (["unchanged", "updated", "added"], ["unchanged"] * 3):
        store.refresh(listing_df, records_df)
        assert to_multiset(
            store.journals().select("change", "languages")
        ) == to_multiset(zip(expected_changes, expected_languages))
        assert store.read("triples").count() == 5 * 8


def test_failed_replace_preserves_existing_table(spark, tmp_path):
    store = AssignmentStore(spark, tmp_path)
    old_df, new_df = (
        make_table_df(
            spark, "category_records", make_category_record([], [(name, None)])
        )
        for name in "AB"
    )
    store.replace(old_df)
    with pytest.raises(PySparkException):
        store.replace(
            new_df.withColumn("source_no", F.raise_error("unreadable").cast("int"))
        )
    assert values(store.assignments(), "category") == ["A"]

    store.replace(new_df)
    store.replace(new_df)
    assert values(store.records(), "categories") == [[("B", None)]]


def test_graph_export_round_trips_rows(spark, awkward_dir, tmp_path):
    store = GraphStore(spark, tmp_path)
    listing_df = read_listing(spark, awkward_dir)
    store.export(listing_df)
    store.export(listing_df)
    assert store.triples().count() == 8 * listing_df.count()
    assert to_multiset(store.listing().select(*FIELDS)) == to_multiset(
        listing_df.select(*FIELDS)
    )


def test_oversized_subject_handling_returns_same_rows(spark, awkward_dir):
    triples_df = read_table(spark, awkward_dir, "journal_triples")
    assert to_multiset(from_triples(triples_df, most_gathered=1)) == to_multiset(
        from_triples(triples_df)
    )


def test_add_missing_journals_assigns_unused_subjects_and_is_idempotent(
    spark, tmp_path
):
    store = GraphStore(spark, tmp_path)
    partial_triples = [
        {"subject": subject, "predicate": "schema:name", "object_value": "Half stored"}
        for subject in ("journal-1", "journal-1-1", "journal-10-1", "journal-009-1")
    ]
    store.add_triples(make_table_df(spark, "journal_triples", *partial_triples))
    listing_df = make_listing_df(spark, {"title": "A"}, {"title": "A"}, {"title": "B"})

    added_df = store.add_missing_journals(listing_df)
    assert values(added_df, "row_id") == [1, 3]
    assert not set(values(added_df, "subject")) & {
        triple["subject"] for triple in partial_triples
    }
    assert store.add_missing_journals(listing_df).isEmpty()
    assert store.triples().count() == len(partial_triples) + 2 * 8


def test_merge_ignores_late_and_replayed_batches(spark, table_name):
    def make_batch(row_id, year):
        row = {
            "row_id": row_id,
            "issn": "1000-0001",
            "updated_at": year and datetime(year, 1, 1),
        }
        return make_table_df(spark, "journal_rows", row, {"row_id": 99, "issn": "n/a"})

    store = merging.LatestJournals(spark, table_name)
    for row_id, year in [(1, None), (2, 2025), (3, 2024), (2, 2025)]:
        store.merge(make_batch(row_id, year))

    assert values(store.journals(), "row_id") == [2]
    assert values(store.read(), "row_id") == [1, 2]
    assert values(store.quarantine(), "row_id") == [99]
    store.compact()
    assert values(store.read(), "row_id") == [2]


def test_validation_splits_rows_into_valid_and_quarantine_tables(spark, tmp_path):
    store = ValidatedJournalRows(spark, tmp_path)
    store.validate(
        make_table_df(
            spark, "journal_rows", {"issn": "1000-0001"}, {"issn": "10000001"}, {}
        )
    )
    assert values(store.read("valid"), "row_id") == [1]
    assert values(store.read("quarantine"), "row_id") == [2, 3]


def test_refresh_does_not_shuffle_new_triples(spark, tmp_path):
    store = CatalogStore(spark, tmp_path)
    records_df = make_table_df(spark, "category_records")
    rows = [{"issn": f"1000-{i:04d}"} for i in range(1000)]
    with watching(spark) as metrics:
        store.refresh(make_listing_df(spark, *rows), records_df)
    assert store.journals().count() == 1000
    assert max(map(sum, metrics.task_loads.values())) < 8 * 1000 / 2

    duplicate_id_rows = [
        {"row_id": 1, "issn": "2000-0002", "title": title, "publisher": publisher}
        for title, publisher in ("AZ", "BY")
    ]
    store.refresh(make_listing_df(spark, *duplicate_id_rows), records_df)
    changed_df = store.journals().where("change != 'unchanged'")
    assert changed_df.select("title", "publisher", "change").collect() == [
        ("A", "Y", "added")
    ]


def test_stored_graph_without_oversized_subjects_is_shuffled_once(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    store = CatalogStore(spark, tmp_path)
    records_df = make_table_df(spark, "category_records")
    store.refresh(clean_rows(make_numbered_rows(spark, 3000)), records_df)
    with watching(spark) as metrics:
        store.refresh(make_listing_df(spark), records_df)
    assert sum(map(sum, metrics.task_loads.values())) < 2 * 8 * 3000
    assert values(store.journals(), "change") == ["unchanged"] * 3000


@pytest.mark.parametrize("most_gathered", [1, 1000])
def test_eager_oversized_subject_detection_returns_same_rows(
    spark, awkward_dir, most_gathered
):
    stored_df = read_table(spark, awkward_dir, "journal_triples")
    single_subject_df = stored_df.where(
        F.col("subject") == from_triples(stored_df).first().subject
    )
    triples_df = stored_df.union(single_subject_df).union(
        single_subject_df.withColumn("subject", F.lit(None))
    )
    eager_df = from_triples(triples_df, most_gathered=most_gathered, eager=True)
    assert to_multiset(eager_df) == to_multiset(from_triples(triples_df))
