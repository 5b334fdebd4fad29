from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from serialis import Catalog, CatalogStore, LookupTable, clean_rows
from serialis.operators.journals import (
    FIELDS_SCHEMA,
    PRECEDENCE_COLUMNS,
    get_first_versions,
)
from serialis.operators.keyed import SORT_AGGREGATE_CONF
from serialis.plans.inputs import open_catalog
from tests.support import (
    to_multiset,
    make_df,
    make_table_df,
    make_numbered_rows,
    make_category_record,
)
from tests.watching import watching

HOT_ID = "0000-0000"


def make_category_records(spark, listing_df):
    """Build a record with two categories and one area for each listing row."""
    template_df = make_table_df(
        spark,
        "category_records",
        make_category_record([], [("Soil", "Q1"), ("Water", None)]),
    )
    ids_df = listing_df.select(
        F.col("row_id").alias("record_id"), F.array("journal_ids").alias("ids")
    )
    return ids_df.crossJoin(template_df.drop("record_id")).withColumn(
        "identifiers", F.col("ids")
    )


def find_shuffles_by_keys(metrics, *columns):
    """Return the shuffles whose partitioning keys include all the given columns."""
    shuffles = [node["simpleString"] for node in metrics.steps("Exchange")]
    return [
        shuffle
        for shuffle in shuffles
        if all(f"{name}#" in shuffle for name in columns)
    ]


@pytest.mark.parametrize("by_overlap", [False, True])
def test_colocation_does_not_change_results(spark, awkward_dir, configure, by_overlap):
    catalog = open_catalog(spark, awkward_dir, by_overlap=by_overlap)
    expected = to_multiset(catalog.journals())
    configure(SORT_AGGREGATE_CONF)
    assert to_multiset(replace(catalog, colocate=True).journals()) == expected


def test_colocation_handles_null_keys_duplicate_ids_and_empty_input(spark):
    rows = [
        (source_no, row_id, journal_ids, title, languages, None, None, "", False)
        for journal_ids in (None, "", "1000-0001")
        for source_no, row_id, title, languages in [
            (1, None, "B", "Greek"),
            (1, 7, "B", "Greek"),
            (1, 3, "B", "Latin"),
            (1, 3, None, "Czech"),
            (1, 3, None, "Czech"),
            (1, 4, None, None),
            (2, None, None, "Welsh"),
        ]
    ]
    listing_df = make_df(spark, f"source_no int, row_id bigint, {FIELDS_SCHEMA}", rows)
    for df in (listing_df, listing_df.where("title = 'B'"), listing_df.limit(0)):
        expected = to_multiset(get_first_versions(df, kept=PRECEDENCE_COLUMNS))
        assert (
            to_multiset(get_first_versions(df, kept=PRECEDENCE_COLUMNS, colocate=True))
            == expected
        )


def test_hot_key_does_not_cause_task_skew(spark, configure):
    skewed_ids = F.when(F.col("row_id") % 3 == 1, HOT_ID).otherwise(
        F.col("journal_ids")
    )
    listing_df = clean_rows(make_numbered_rows(spark, 45_000)).withColumn(
        "journal_ids", skewed_ids
    )
    catalog = Catalog(spark, (listing_df,), (make_category_records(spark, listing_df),))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    expected = to_multiset(catalog.journals())
    configure(SORT_AGGREGATE_CONF)
    assert to_multiset(replace(catalog, colocate=True).journals()) == expected

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    with watching(spark) as metrics:
        assert to_multiset(replace(catalog, colocate=True).journals()) == expected
    assert metrics.worst_imbalance(least_rows=10_000) < 1.5


def test_refresh_does_not_reshuffle_for_each_aggregation(spark, tmp_path):
    listing_df = clean_rows(make_numbered_rows(spark, 3000))
    store = CatalogStore(spark, tmp_path)
    with watching(spark) as metrics:
        store.refresh(listing_df, make_category_records(spark, listing_df))
    assert not find_shuffles_by_keys(
        metrics, "title", "source_no"
    ) + find_shuffles_by_keys(metrics, "ids_key", "name")
    assert store.journals().where(F.size("categories") == 2).count() == 3000


def test_publish_does_not_reshuffle_for_each_aggregation(spark, table_name):
    listing_df = clean_rows(make_numbered_rows(spark, 3000))
    store = LookupTable(spark, table_name)
    with watching(spark) as metrics:
        store.publish(
            Catalog(spark, (listing_df,), (make_category_records(spark, listing_df),))
        )
    assert not find_shuffles_by_keys(metrics, "title") + find_shuffles_by_keys(
        metrics, "ids_key", "name"
    )
    assert store.read().where(F.size("categories") == 2).count() == 3000
