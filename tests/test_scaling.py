"""Test query plan properties that matter only on large or skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from serialis.functions.identifiers import substring_join_key
from serialis.operators.entities import build_journal_entities
from serialis.operators.graph import to_triples, with_subjects
from serialis.operators.journals import clean_rows
from serialis.operators.keyed import skew_join
from serialis.operators.lookups import find_best_id_matches, build_id_index
from serialis.operators.overlap import match_subjects_by_overlap
from serialis.operators.phrases import find_phrase_matches
from serialis.plans import graph, profiles, reports
from serialis.plans.definitions import load_job_sql
from serialis.plans.inputs import read_listing, read_records
from serialis.sources.tables import table_path
from serialis.stores.merging import LatestJournals
from tests.support import to_multiset, make_df, make_numbered_rows
from tests.watching import watching

HOT_ISSNS = ["9999-9999", "8888-8888", "7777-777X"]
LARGE_ROW_COUNT = 40_000


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def make_unique_issn_rows(spark):
    """Return rows with unique ISSNs, enough for a cross join to exceed a billion rows."""
    unique_issn = F.format_string(
        "%04d-%03d0", F.floor(F.col("id") / 1000), F.col("id") % 1000
    )
    return spark.range(LARGE_ROW_COUNT).select(
        "id", F.lit(1).alias("source_no"), unique_issn.alias("own")
    )


def get_max_output_rows(df, node_type):
    """Return the largest output row count among plan nodes of a type. Collect `df` first."""
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    max_rows = 0
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        if node_type in node.nodeName():
            max_rows = max(max_rows, node.metrics().apply("numOutputRows").value())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return max_rows


def make_skewed_listing(spark, hot_issns):
    empty_columns = dict.fromkeys(
        ("title", "languages", "publisher", "seal", "license", "apc"), F.lit("")
    )
    id_columns = {
        "row_id": F.col("id"),
        "issn": F.lit(", ".join(hot_issns)),
        "eissn": F.col("own"),
    }
    return clean_rows(
        make_unique_issn_rows(spark).withColumns(empty_columns | id_columns)
    )


def test_skew_join_splits_hot_key_when_joining_an_aggregate(spark, configure, plan_of):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    key = F.when(F.col("id") % 20 == 0, F.col("id")).otherwise(1)
    skewed_df = spark.range(100_000, numPartitions=8).withColumn("key", key)
    joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in plan_of(joined_df)


def test_skew_join_matches_int_and_bigint_keys(spark):
    int_df, bigint_df = (
        make_df(spark, f"key {key_type}", [(1,), (None,)])
        for key_type in ("int", "bigint")
    )
    assert to_multiset(skew_join(int_df, bigint_df, ["key"])) == to_multiset([(1,)])


@pytest.mark.parametrize("hot", [HOT_ISSNS[:1], HOT_ISSNS[:2], HOT_ISSNS], ids=len)
def test_overlap_matching_avoids_join_explosion_on_shared_issns(spark, hot):
    category = F.struct(F.lit("A").alias("id"), F.lit("Q1").alias("quartile"))
    records_df = make_unique_issn_rows(spark).select(
        F.col("id").alias("record_id"),
        "source_no",
        F.array(*map(F.lit, hot), "own").alias("identifiers"),
        F.array(category).alias("categories"),
        F.lit(["B"]).alias("areas"),
    )
    matched_df = match_subjects_by_overlap(make_skewed_listing(spark, hot), records_df)
    counts_df = matched_df.groupBy("record_count").count()
    assert to_multiset(counts_df) == to_multiset([(LARGE_ROW_COUNT, LARGE_ROW_COUNT)])
    assert (
        LARGE_ROW_COUNT
        <= get_max_output_rows(counts_df, "Join")
        <= (len(hot) + 1) * LARGE_ROW_COUNT
    )


@pytest.mark.parametrize("hot", [HOT_ISSNS[:1], HOT_ISSNS[:2], HOT_ISSNS], ids=len)
def test_id_lookup_avoids_join_explosion_on_shared_issns(spark, hot):
    requests_df = make_unique_issn_rows(spark).select(
        F.concat_ws(", ", *map(F.lit, hot), "own").alias("lookup_id")
    )
    index_df = build_id_index(make_skewed_listing(spark, hot))
    matches_df = find_best_id_matches(requests_df, index_df)
    assert (
        matches_df.where(F.col("lookup_id") == F.col("journal_ids")).count()
        == LARGE_ROW_COUNT
    )
    assert (
        index_df.join(
            requests_df, index_df["anchor"] == substring_join_key(F.lower("lookup_id"))
        ).count()
        == LARGE_ROW_COUNT
    )


def test_graph_searches_are_lazy_and_push_filters_to_scan(spark, awkward_dir, capsys):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    initial_job_ids = set(get_job_ids())
    graph.graph_journals_with_title(spark, awkward_dir, "ecology").explain()
    plan_lines = capsys.readouterr().out.splitlines()
    filter_indices = [
        i for i, line in enumerate(plan_lines) if re.search("- Filter .*ecology", line)
    ]
    assert set(get_job_ids()) <= initial_job_ids
    assert filter_indices and all(
        "FileScan" in plan_lines[i + 1] for i in filter_indices
    )


@pytest.mark.parametrize(
    "search, arguments, field, value",
    [
        (graph.graph_journals_with_title, ["rare"], "title", "Rare"),
        (graph.graph_journals_published_by, ["rare"], "publisher", "Rare"),
        (graph.graph_journals_with_license, ["rare"], "license", "Rare"),
        (graph.graph_journals_with_apc, [], "apc", "Yes"),
        (graph.graph_journals_with_seal, [], "seal", "Yes"),
    ],
)
def test_graph_searches_aggregate_only_matching_subjects(
    spark, tmp_path, search, arguments, field, value
):
    rows_df = make_numbered_rows(spark, 2000).withColumn(
        field, F.when(F.col("row_id") < 3, value)
    )
    to_triples(with_subjects(clean_rows(rows_df))).write.parquet(
        table_path(tmp_path, "journal_triples")
    )
    with watching(spark) as metrics:
        assert len(search(spark, tmp_path, *arguments).collect()) == 3
    assert max(map(metrics.rows_out, metrics.steps("Aggregate"))) == 3


def test_small_merge_scans_small_fraction_of_large_store(spark, table_name, tmp_path):
    store = LatestJournals(spark, table_name, tmp_path)
    rows_df = make_numbered_rows(spark, LARGE_ROW_COUNT)
    store.merge(rows_df)
    with watching(spark) as metrics:
        store.merge(rows_df.where("row_id = 7"))
    assert store.read().count() == LARGE_ROW_COUNT
    assert 0 < metrics.rows_read(tmp_path) < LARGE_ROW_COUNT / 10


def test_entities_do_not_depend_on_partitioning_or_join_strategy(
    spark, awkward_dir, awkward_sql, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    listing_df = read_listing(spark, awkward_dir)
    records_df = read_records(spark, awkward_dir)
    entities_df = build_journal_entities(
        listing_df.repartition(17), records_df.repartition(5)
    )
    assert to_multiset(entities_df) == to_multiset(
        awkward_sql.sql(load_job_sql("all_journal_entities")).fetchall()
    )


def test_join_based_phrase_matching_equals_inline_matching(spark, awkward_dir, plan_of):
    phrases = [
        "",
        "é",
        "报",
        "of",
        "ECOLOG",
        "journal of ecologie ",
        "press ",
        "absent",
    ]
    fields = ["title", "publisher"]
    phrase_rows = [
        (search_id, field, phrase)
        for search_id, phrase in enumerate(phrases)
        for field in fields
    ]
    phrases_df = make_df(
        spark, "search_id bigint, field string, phrase string", phrase_rows
    )
    listing_df = read_listing(spark, awkward_dir)

    joined_df = find_phrase_matches(
        listing_df, "row_id", fields, phrases_df, most_inline=3
    )
    assert "NestedLoop" not in plan_of(joined_df)
    assert to_multiset(joined_df) == to_multiset(
        find_phrase_matches(listing_df, "row_id", fields, phrases_df)
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, awkward_dir, plan_of):
    facets_plan = plan_of(reports.journal_facet_counts(spark, awkward_dir))
    (read_schema,) = re.findall(r"ReadSchema: (.*)", facets_plan)
    expected_columns = [
        "row_id",
        "source_no",
        "issn",
        "eissn",
        "seal",
        "license",
        "apc",
    ]
    assert re.findall(r"(\w+):", read_schema) == expected_columns
    assert "EqualTo(title," in plan_of(
        profiles.journals_with_exact_title(spark, awkward_dir)
    )
