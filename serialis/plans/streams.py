"""Streaming jobs that replay a static table as a sequence of batches.

A job restarted with the same ``target`` resumes where it stopped.
To process live data instead, pass ``read_parquet_stream`` to the same stores' ``follow`` method.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serialis.functions.conditions import FilterValues
from serialis.plans.inputs import read_listing, read_records, resolve_target_path
from serialis.plans.journals import DIAMOND_AREAS, DIAMOND_CATEGORIES, DIAMOND_QUARTILES
from serialis.sources.tables import read_table
from serialis.streaming.categories import StreamingCategoryStore
from serialis.streaming.following import StreamingStore
from serialis.streaming.journals import (
    DiamondJournals,
    DistinctJournalRows,
    PublisherCounts,
)
from serialis.streaming.replay import replay
from serialis.streaming.requests import LookupResponses, DailyLookupCounts
from serialis.streaming.upkeep import IncrementalCatalog

NUM_DELIVERIES = 3


def _replay_tables(store: StreamingStore, data_dir: str, *tables: str) -> None:
    replay(
        store,
        {table: read_table(store.spark, data_dir, table) for table in tables},
        NUM_DELIVERIES,
    )


def stream_journal_uploads(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean incoming rows, deduplicate them within each source and store the result."""
    store = DistinctJournalRows(spark, resolve_target_path(spark, target))
    _replay_tables(store, data_dir, "journal_rows")
    return store.journals()


def stream_category_uploads(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest incoming JSON files and count the stored rows per source, edition and category."""
    store = StreamingCategoryStore(spark, resolve_target_path(spark, target))
    _replay_tables(store, data_dir, "category_files")
    categorized_df = store.assignments().dropna(subset="category")
    return categorized_df.groupBy("source_no", "category", "upload_no").agg(
        F.count("*").alias("stored_rows")
    )


def stream_entity_lookups(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Resolve incoming lookup requests, deduplicating retries so each gets one response."""
    listing = read_listing(spark, data_dir)
    records = read_records(spark, data_dir)
    store = LookupResponses(spark, resolve_target_path(spark, target), listing, records)
    _replay_tables(store, data_dir, "lookup_requests")
    return store.answers()


def stream_lookup_daily_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update exact daily usage counts as lookup requests arrive."""
    store = DailyLookupCounts(spark, resolve_target_path(spark, target))
    _replay_tables(store, data_dir, "lookup_requests")
    return store.counts()


def stream_publisher_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update each publisher's total and APC-charging journal counts."""
    store = PublisherCounts(spark, resolve_target_path(spark, target))
    _replay_tables(store, data_dir, "journal_rows")
    return store.counts()


def stream_diamond_journals(
    spark: SparkSession,
    data_dir: str,
    areas: FilterValues = DIAMOND_AREAS,
    categories: FilterValues = DIAMOND_CATEGORIES,
    quartiles: FilterValues = DIAMOND_QUARTILES,
    target: str | None = None,
) -> DataFrame:
    """Incrementally update the result of ``diamond_journals`` as rows arrive."""
    store = DiamondJournals(
        spark,
        resolve_target_path(spark, target),
        read_records(spark, data_dir),
        areas=areas,
        categories=categories,
        quartiles=quartiles,
    )
    _replay_tables(store, data_dir, "journal_rows")
    return store.journals()


def stream_catalog_upkeep(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update the full catalogue as listing and ranking edition files arrive."""
    store = IncrementalCatalog(spark, resolve_target_path(spark, target))
    _replay_tables(store, data_dir, "journal_files", "category_files")
    return store.journals()
