"""Test skewed joins with a third of the rows on one key and adaptive query execution disabled."""

import pytest
from pyspark.sql import functions as F

from serialis.operators.journals import clean_rows
from serialis.operators.salting import (
    SALTABLE_JOINS,
    find_hot_keys,
    key_hash,
    salted_join,
)
from serialis.operators.searches import run_category_searches
from serialis.plans.journals import all_journal_entities, entities_with_title
from serialis.sources.tables import table_path
from tests.support import make_arrow_table, to_multiset, make_df, make_numbered_rows
from tests.watching import watching

HOT_KEY = "9999-9999"


@pytest.fixture(autouse=True)
def fixed_plans(configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


def make_skewed_df(spark, num_rows):
    key = F.expr("CASE WHEN id % 3 = 0 THEN 7 WHEN id % 30 > 5 THEN id END")
    return spark.range(num_rows, numPartitions=8).select(key.alias("key"))


def test_only_keys_causing_stragglers_are_hot(spark):
    hashes = dict(
        make_df(spark, "key int", [[7], [None]])
        .select("key", key_hash(["key"]))
        .collect()
    )
    salt_counts = find_hot_keys(make_skewed_df(spark, 90_000), ["key"])
    assert salt_counts.keys() == set(hashes.values())
    assert salt_counts[hashes[7]] > 2 * salt_counts[hashes[None]]
    assert [
        find_hot_keys(make_skewed_df(spark, num_rows), ["key"]) for num_rows in (0, 900)
    ] == [{}, {}]


@pytest.mark.parametrize("how", SALTABLE_JOINS)
def test_salted_join_matches_unsalted_join(spark, how):
    left_df = make_skewed_df(spark, 900)
    right_df = make_df(
        spark, "key int, note string", [(7, "a"), (7, "b"), (8, "c"), (None, "d")]
    )
    salted_df = salted_join(left_df, right_df, ["key"], how, least_heavy_rows=10)
    assert salted_df.columns == left_df.join(right_df, "key", how).columns
    assert to_multiset(salted_df) == to_multiset(left_df.join(right_df, "key", how))


def test_rejects_join_type_that_preserves_replicated_side(spark):
    with pytest.raises(ValueError, match="cannot be salted"):
        salted_join(make_skewed_df(spark, 1), make_skewed_df(spark, 1), ["key"], "full")


def test_salting_distributes_duplicate_rows_across_tasks(spark):
    left_df = make_skewed_df(spark, 90_000)
    right_df = spark.range(1000).toDF("key").withColumn("note", F.lit(1))
    with watching(spark) as unsalted_metrics:
        left_df.join(right_df, "key", "left").write.format("noop").mode("append").save()
    with watching(spark) as salted_metrics:
        salted_join(left_df, right_df, ["key"], "left").write.format("noop").mode(
            "append"
        ).save()
    assert (
        unsalted_metrics.worst_imbalance(10_000) > 2.5
        and salted_metrics.worst_imbalance(10_000) < 1.5
    )


@pytest.mark.parametrize(
    "job, hot_cell, journals",
    [(all_journal_entities, "eissn", 60_000), (entities_with_title, "issn", 40_001)],
    ids=["shared ISSN", "repeated journal"],
)
def test_catalog_jobs_avoid_task_skew(spark, tmp_path, job, hot_cell, journals):
    skewed_col = F.when(F.col("row_id") % 3 == 0, HOT_KEY).otherwise(F.col(hot_cell))
    rows_df = make_numbered_rows(spark, 60_000).withColumn(hot_cell, skewed_col)
    rows_df.write.parquet(table_path(tmp_path, "journal_rows"))
    records_df = (
        make_numbered_rows(spark, 60_000)
        .where("row_id % 3 = 1 OR row_id = 0")
        .selectExpr(
            "row_id AS record_id",
            "source_no",
            f"array(if(row_id = 0, '{HOT_KEY}', issn)) AS identifiers",
            "array(named_struct('id', 'Sleep', 'quartile', 'Q1')) AS categories",
            "array('Health') AS areas",
        )
    )
    records_df.write.parquet(table_path(tmp_path, "category_records"))

    with watching(spark) as metrics:
        result_df = job(spark, tmp_path, *["title"] * (job is entities_with_title))
        sizes = result_df.select(F.length("title"), F.size("categories")).collect()
    assert len(sizes) == journals
    assert sum(category_count for _, category_count in sizes) == journals - 20_000
    assert metrics.worst_imbalance(10_000) < 1.5


def test_wildcard_category_searches_avoid_task_skew_without_broadcast(spark):
    rows_df = make_numbered_rows(spark, 30_000)
    records_df = rows_df.selectExpr(
        "row_id AS record_id",
        "source_no",
        "array(issn) AS identifiers",
        """array(named_struct(
            'id', if(row_id = 0, '*', string(row_id)), 'quartile', concat('Q', 1 + row_id % 4)
        )) AS categories""",
        "array('Health') AS areas",
    )
    search_args = [
        {"quartiles": ["Q1"]},
        {"categories": ["7", "8"]},
        {"categories": ["*"]},
    ]
    saved_searches = [
        {"search_id": search_id, "search_kind": "in_categories", **arguments}
        for search_id, arguments in enumerate(search_args)
    ]
    searches_df = spark.createDataFrame(
        make_arrow_table("saved_searches", saved_searches)
    )

    with watching(spark) as metrics:
        result_df = run_category_searches(searches_df, clean_rows(rows_df), records_df)
        counts = dict(result_df.groupBy("search_id").count().collect())
    assert counts == {0: 7500, 1: 2, 2: 1}
    assert metrics.worst_imbalance(10_000) < 1.5
