"""Check that index lookups match the catalog for every ID type and read only a few pages."""

import random

import pytest
from pyspark.sql import functions as F

from serialis import Catalog, GraphTable, LookupIndex, clean_rows
from serialis.plans.definitions import load_job_sql
from serialis.plans.indexes import resolve_through_index
from tests.support import (
    to_multiset,
    make_df,
    make_listing_df,
    make_table_df,
    make_numbered_rows,
    make_category_record,
)
from tests.watching import watching

# Several of these ISSNs overlap by prefix, so most requests have multiple partial matches.
ISSNS = (
    "1000-100",
    "1000-1001",
    "1000-100X",
    "1000-1001X",
    "1000-1002",
    "2000-200X",
    "3000-3003",
)
SEPARATORS = (", ", ", ", ",", " , ", ",  ", ",\t")


def publish_index(spark, table_name, catalog, **table_options):
    index = LookupIndex(spark, table_name, **table_options)
    index.publish(catalog)
    return index


def test_request_log_lookups_match_sql_definition(spark, awkward_dir, awkward_sql):
    expected = awkward_sql.sql(load_job_sql("entities_by_id"))
    result_df = resolve_through_index(spark, awkward_dir)
    assert result_df.columns == expected.columns
    assert to_multiset(result_df) == to_multiset(expected.fetchall())


@pytest.mark.parametrize("by_overlap", [False, True])
def test_pruning_redundant_id_strings_does_not_change_results(
    spark, table_name, by_overlap
):
    rng = random.Random(5)

    def generate_id_list():
        first, *rest = rng.choices(ISSNS, k=rng.randint(1, 4))
        return first + "".join(rng.choice(SEPARATORS) + issn for issn in rest)

    long_prefix = ", ".join(f"4000-{i:04d}" for i in range(70))
    long_id_lists = [f"{long_prefix}, 5000-500{digit}" for digit in (1, 2)]
    id_lists = [
        rng.choice(["{}", "{}", "9{}", "{}?"]).format(generate_id_list())
        for _ in range(400)
    ]
    rows = [
        {"issn": ids, "title": ids, "source_no": rng.randint(1, 3)} for ids in id_lists
    ]
    rows += [{"issn": f"{ids}?", "title": ids} for ids in long_id_lists]
    records = [
        make_category_record([issn], [(f"Field {issn}", "Q1")]) for issn in ISSNS[1::2]
    ]
    sources = (make_listing_df(spark, *rows),), (
        make_table_df(spark, "category_records", *records),
    )
    catalog = Catalog(spark, *sources, by_overlap)

    lookup_ids = [
        *(generate_id_list() for _ in range(1500)),
        *long_id_lists,
        "HEALTH",
        "1000-100x",
        "",
        None,
    ]
    requests_df = make_df(
        spark, "lookup_id string", [[lookup_id] for lookup_id in lookup_ids]
    )
    result_df = publish_index(spark, table_name, catalog).entities(requests_df)
    assert to_multiset(result_df) == to_multiset(catalog.entities(requests_df))


def test_lookup_reads_few_pages_even_when_many_journals_share_an_issn(
    spark, table_name, tmp_path
):
    def count_rows_read(lookup_id, expected_title):
        with watching(spark) as metrics:
            entity = index.entity(lookup_id)
        assert (entity and entity.title) == expected_title
        return metrics.rows_read(tmp_path)

    for journal_count in (4_000, 40_000):
        shared_issn = F.when(F.col("row_id") % 3 == 2, "9999-9999")
        listing_df = clean_rows(
            make_numbered_rows(spark, journal_count).withColumn("eissn", shared_issn)
        )
        catalog = Catalog(spark, (listing_df,))
        index = publish_index(spark, table_name, catalog, location=tmp_path, buckets=2)
        assert index.read().where("entry_key = '9999-999'").count() == 1
        assert 0 < count_rows_read("9999-999", "Title 2") <= 500
        assert (
            0
            < count_rows_read("8888-8888, 0002-5000, 0001-0000", "Title 2500")
            <= 2 * 500
        )
        assert count_rows_read("8888-8888", None) == 0


def test_indexes_stored_graph_and_empty_catalog(spark, table_name):
    graph = GraphTable(spark, f"{table_name}_graph", buckets=1)
    graph.export(
        make_listing_df(
            spark, *({"issn": "1000-000X", "title": title} for title in "BA")
        )
    )
    index = publish_index(spark, table_name, Catalog(spark, (graph.listing(),)))
    assert index.entity("1000-000").title == "B"
    assert index.entities(make_df(spark, "lookup_id string", [[None]])).collect() == []
    index.publish(Catalog(spark))
    assert index.entity("1000-000") is None


def test_subject_join_excludes_journal_id_requests(spark):
    listing_df = clean_rows(make_numbered_rows(spark, 2000))
    records_df = make_table_df(
        spark,
        "category_records",
        make_category_record(["0000-0010"], [("9999-9999", "Q1")]),
    )
    extra_requests = [["HEALTH"], ["HEALTH"], ["9999-9999"], ["?"], [""], [None]]
    requests_df = make_df(spark, "lookup_id string", extra_requests).union(
        listing_df.select("journal_ids")
    )
    with watching(spark) as metrics:
        results = (
            Catalog(spark, (listing_df,), (records_df,)).entities(requests_df).collect()
        )
    assert sum(row.kind == "journal" for row in results) == 2000
    assert to_multiset(
        (row.lookup_id, row.kind, row.name) for row in results if not row.title
    ) == to_multiset(
        [
            ("HEALTH", "area", "Health"),
            *((lookup_id, "none", None) for lookup_id in ("9999-9999", "?", "")),
        ]
    )
    name_joins = [
        node for node in metrics.steps("Join") if "name_key" in node["simpleString"]
    ]
    assert 0 < metrics.rows_out(*name_joins) < 10
