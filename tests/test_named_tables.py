"""Tests for named bucketed tables and data skipping in point lookups."""

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from serialis import (
    Catalog,
    GraphTable,
    LookupTable,
    RankingTable,
    clean_rows,
    open_tables,
)
from serialis.plans.definitions import load_job_sql, with_common_ctes
from serialis.plans.indexes import publish_lookup_store
from serialis.stores.merging import LatestJournals
from serialis.stores.store import StoreTypeMismatchError
from tests.support import (
    to_multiset,
    connect_duckdb,
    make_df,
    make_listing_df,
    make_table_df,
    make_numbered_rows,
    make_category_record,
    values,
)
from tests.watching import watching

KNOWN_IDS_SQL = """
SELECT journal_ids AS lookup_id FROM journals
UNION SELECT issn FROM journal_issns
UNION SELECT lower(category) FROM entries
UNION SELECT lower(area) FROM record_areas
"""


@pytest.fixture
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def make_catalog(spark, title):
    listing_df = make_listing_df(
        spark, {"issn": "1000-000X", "eissn": "2000-0002", "title": title}
    )
    records_df = make_table_df(
        spark,
        "category_records",
        make_category_record(["2000-0002"], [("Écologie", "Q1")]),
    )
    return Catalog(spark, (listing_df,), (records_df,))


def test_graph_append_and_read_do_not_shuffle_stored_rows(
    spark, table_name, tmp_path, no_broadcasts
):
    GraphTable(spark, table_name, tmp_path, buckets=4).export(
        clean_rows(make_numbered_rows(spark, 2000))
    )
    with watching(spark) as metrics:
        graph = GraphTable(spark, table_name)
        graph.export(clean_rows(make_numbered_rows(spark, 3000)))
        titles = values(graph.journals(), "title")
    assert titles == sorted(f"Title {i}" for i in range(3000))
    assert metrics.rows_read(tmp_path) == 8 * (2000 + 3000)
    assert metrics.shuffles_of(tmp_path) == []


def test_merge_and_read_do_not_shuffle_stored_rows(
    spark, table_name, tmp_path, no_broadcasts
):
    store = LatestJournals(spark, table_name, tmp_path)
    raw_df = make_numbered_rows(spark, 3000)
    store.merge(
        raw_df.withColumn("issn", F.when(F.col("row_id") < 2000, F.col("issn")))
    )
    updates_df = raw_df.withColumns(
        {"row_id": F.col("row_id") + 3000, "eissn": F.expr("if(row_id = 0, 'n/a', '')")}
    )
    with watching(spark) as metrics:
        store.merge(updates_df)
        assert values(store.journals(), "row_id") == [0, *range(3001, 6000)]
    assert metrics.shuffles_of(tmp_path) == []
    assert metrics.rows_read(tmp_path / "quarantine") == 0
    assert values(store.quarantine(), "row_id") == list(range(2000, 3001))


@pytest.mark.parametrize("buckets", [None, 5])
def test_compacted_graph_has_one_file_per_bucket_and_field(
    spark, table_name, tmp_path, buckets
):
    graph = GraphTable(spark, table_name, tmp_path, buckets=2)
    raw_df = make_numbered_rows(spark, 300)
    for count in (100, 200):
        graph.export(clean_rows(raw_df.where(F.col("row_id") < count)))
    expected_triples = to_multiset(graph.triples())
    old_files = set(tmp_path.rglob("*.parquet"))
    assert len(old_files) == 2 * 2 * 8

    GraphTable(spark, table_name).compact(buckets)
    assert to_multiset(graph.triples()) == expected_triples
    assert len(graph.read().inputFiles()) == (buckets or 2) * 8
    (unused_dir,) = graph.unused_folders()
    assert all(
        file.exists() and unused_dir.endswith(file.parts[-3]) for file in old_files
    )

    graph.export(clean_rows(raw_df))
    spark.sql(f"DROP TABLE {table_name}")
    reopened = GraphTable(spark, table_name, tmp_path)
    assert (reopened.buckets, reopened.journals().count()) == (buckets or 2, 300)


def test_compaction_interrupted_before_table_swap_completes_on_reopen(
    spark, table_name, monkeypatch
):
    def raise_interrupted(version):
        raise InterruptedError

    store = LatestJournals(spark, table_name, buckets=2)
    store.merge(make_numbered_rows(spark, 200))
    monkeypatch.setattr(store, "_point_name_to", raise_interrupted)
    with pytest.raises(InterruptedError):
        store.compact(buckets=7)
    assert (len(store.read().inputFiles()), store.journals().count()) == (2, 200)

    reopened = LatestJournals(spark, table_name)
    assert (len(reopened.read().inputFiles()), reopened.journals().count()) == (7, 200)
    assert values(reopened.read().where("journal_ids = '0000-1230'"), "title") == [
        "Title 123"
    ]


def test_publish_does_not_overwrite_conflicting_table_created_after_open(
    spark, table_name, tmp_path
):
    store = RankingTable(spark, table_name, tmp_path)
    spark.range(3).write.saveAsTable(table_name)
    with pytest.raises(StoreTypeMismatchError):
        store.publish(make_catalog(spark, "A").category_sources[0])
    assert values(spark.table(table_name), "id") == [0, 1, 2]


def test_tables_dropped_from_metastore_are_reregistered_on_open(spark, table_name):
    graph_name = f"{table_name}_graph"
    ranking_name = f"{table_name}_ranks"
    catalog = make_catalog(spark, "A")
    GraphTable(spark, graph_name, buckets=3).export(catalog.journal_sources[0])
    RankingTable(spark, ranking_name).publish(catalog.category_sources[0])
    for name in (graph_name, ranking_name):
        spark.sql(f"DROP TABLE {name}")

    assert to_multiset(
        open_tables(spark, [graph_name], [ranking_name]).journals()
    ) == to_multiset(catalog.journals())
    assert GraphTable(spark, graph_name).buckets == 3
    assert values(
        RankingTable(spark, ranking_name).rows_of("2000-0002"), "category"
    ) == ["Écologie"]
    assert spark.sql(f"SELECT * FROM {graph_name}").count() == 8


def test_rejects_unknown_conflicting_or_malformed_table_names(
    spark, table_name, tmp_path
):
    with pytest.raises(AnalysisException):
        LookupTable(spark, table_name).entity("1000-000X")
    with pytest.raises(ValueError):
        GraphTable(spark, "a; b")
    GraphTable(spark, table_name, tmp_path / "it's here").create()
    assert GraphTable(spark, table_name).triples().isEmpty()
    spark.range(1).write.saveAsTable(f"{table_name}_plain")
    for table_cls, *args in [
        (LookupTable, table_name),
        (GraphTable, table_name, tmp_path / "elsewhere"),
        (GraphTable, f"{table_name}_plain"),
    ]:
        with pytest.raises(StoreTypeMismatchError):
            table_cls(spark, *args)


def test_published_lookup_table_matches_sql_definition(spark, awkward_dir):
    connection = connect_duckdb(awkward_dir)
    connection.execute(f"CREATE TABLE known AS {with_common_ctes(KNOWN_IDS_SQL)}")
    connection.execute("CREATE OR REPLACE VIEW lookup_requests AS FROM known")
    expected = connection.sql(load_job_sql("entities_by_id"))
    published_df = publish_lookup_store(spark, awkward_dir)
    assert published_df.columns == expected.columns
    assert to_multiset(published_df) == to_multiset(expected.fetchall())


def test_publish_overwrites_data_only_on_success(spark, table_name):
    store = LookupTable(spark, table_name)
    store.publish(make_catalog(spark, "Old"))
    with pytest.raises(PySparkException):
        store.replace(
            store.read().withColumn("title", F.raise_error("lost").cast("string"))
        )
    assert LookupTable(spark, table_name).entity("1000-000X").title == "Old"

    store.publish(make_catalog(spark, "New"))
    assert store.entity("ÉCOLOGIE").quartile == "Q1"
    assert store.entity("1000-000x") is store.entity("3000-0003") is None
    requests_df = make_df(
        spark, "lookup_id string", [["2000-0002"], ["HEALTH"], ["?"], ["?"], [None]]
    )
    assert to_multiset(
        store.entities(requests_df).select("lookup_id", "kind", "title")
    ) == to_multiset(
        [("2000-0002", "journal", "New"), ("HEALTH", "area", None), ("?", "none", None)]
    )


def test_point_lookup_reads_one_page_regardless_of_table_size(
    spark, table_name, tmp_path
):
    def count_rows_read(lookup_id, expected_title):
        with watching(spark) as metrics:
            entity = store.entity(lookup_id)
        assert (entity and entity.title) == expected_title
        return metrics.rows_read(tmp_path)

    store = LookupTable(spark, table_name, tmp_path, buckets=2)
    for journal_count in (4_000, 40_000):
        store.publish(
            Catalog(spark, (clean_rows(make_numbered_rows(spark, journal_count)),))
        )
        assert 0 < count_rows_read("0002-5000", "Title 2500") <= 500
        assert count_rows_read("0002-5001", None) == 0


def test_export_shuffles_triples_only_once(spark, table_name, tmp_path, no_broadcasts):
    graph = GraphTable(spark, table_name, tmp_path, buckets=2)
    raw_df = make_numbered_rows(spark, 3000)
    with watching(spark) as metrics:
        graph.export(clean_rows(raw_df))
    assert sum(map(sum, metrics.task_loads.values())) < 1.5 * 8 * 3000
    assert max(map(metrics.rows_out, metrics.steps())) <= 8 * 3000

    graph.export(
        make_listing_df(spark, *({"row_id": 3000, "title": title} for title in "AAB"))
    )
    assert graph.triples().count() == 8 * 3000 + 9
