"""Ingestion jobs that load input files into stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serialis.catalog import Catalog
from serialis.functions.conditions import FilterValues
from serialis.operators.journals import VERSION_FIELDS
from serialis.operators.keyed import union_all
from serialis.operators.ordering import split_by_range
from serialis.plans.inputs import resolve_target_table, resolve_target_path
from serialis.sources import category_json, journal_csv
from serialis.sources.tables import read_table, table_path
from serialis.stores.catalog import open_stores
from serialis.stores.merging import LatestJournals
from serialis.stores.uploads import (
    CategoryStore,
    JournalStore,
    upload_categories,
    upload_journal_graph,
    upload_journals,
)


def upload_journal_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest the journal CSV files and return the stored rows."""
    target = resolve_target_path(spark, target)
    upload_journals(
        spark, table_path(data_dir, "journal_files"), target
    ).raise_for_error()
    return JournalStore(spark, target).journals()


def upload_category_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest the category JSON files and return the rows of each source's latest edition."""
    target = resolve_target_path(spark, target)
    upload_categories(
        spark, table_path(data_dir, "category_files"), target
    ).raise_for_error()
    return (
        CategoryStore(spark, target).assignments().drop("cat_pos", "area_pos", "row_no")
    )


def load_and_query_catalog(
    spark: SparkSession,
    data_dir: str,
    journal_input: str | None = None,
    category_input: str | None = None,
    journal_target: str | None = None,
    category_target: str | None = None,
    categories: FilterValues = ("Oncology",),
    quartiles: FilterValues = ("Q1",),
) -> DataFrame:
    """Load raw files into the journal and category stores, then query by category and quartile.

    The inputs default to the raw file tables in ``data_dir``. Both targets are validated
    before anything is written.
    """
    journal_target = resolve_target_path(spark, journal_target)
    category_target = resolve_target_path(spark, category_target)
    journal_store = JournalStore(spark, journal_target)
    category_store = CategoryStore(spark, category_target)

    journal_input = journal_input or table_path(data_dir, "journal_files")
    category_input = category_input or table_path(data_dir, "category_files")
    upload_journals(spark, journal_input, journal_target).raise_for_error()
    upload_categories(spark, category_input, category_target).raise_for_error()

    return (
        Catalog(spark)
        .add_journal_sources(journal_store.listing())
        .add_category_sources(category_store.records())
        .journals_in_categories_with_quartile(categories, quartiles)
        .select(*VERSION_FIELDS)
    )


def load_graph_and_query(
    spark: SparkSession,
    data_dir: str,
    journal_input: str | None = None,
    category_input: str | None = None,
    journal_target: str | None = None,
    category_target: str | None = None,
    areas: FilterValues = ("Clinical Care", "Computing"),
    licenses: FilterValues = ("cc by-nc",),
) -> DataFrame:
    """Load raw files into the graph and category stores, reopen them and query by area and licence.

    The inputs default to the raw file tables in ``data_dir``.
    """
    journal_target = resolve_target_path(spark, journal_target)
    category_target = resolve_target_path(spark, category_target)
    journal_input = journal_input or table_path(data_dir, "journal_files")
    category_input = category_input or table_path(data_dir, "category_files")
    upload_journal_graph(spark, journal_input, journal_target).raise_for_error()
    upload_categories(spark, category_input, category_target).raise_for_error()
    catalog = open_stores(spark, [journal_target], [category_target])
    return catalog.journals_in_areas_with_license(areas, licenses)


def upload_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run both uploads and return each file's status with its record count or error reason."""
    parsers = {"journal": journal_csv, "category": category_json}
    return union_all(
        parser.check_files(read_table(spark, data_dir, f"{kind}_files")).select(
            F.lit(kind).alias("file_kind"),
            "file_id",
            "source_no",
            F.isnull("reason").alias("accepted"),
            "record_count",
            "reason",
        )
        for kind, parser in parsers.items()
    )


def resume_journal_upload(
    spark: SparkSession, data_dir: str, target: str | None = None, steps: int = 3
) -> DataFrame:
    """Interrupt an upload after its first step, resume it in a second run and report progress.

    The second run recovers its state solely from the store's ledger.
    """
    target = resolve_target_path(spark, target)
    files = read_table(spark, data_dir, "journal_files")
    next(JournalStore(spark, target).upload_in_steps(files, steps), None)

    resumed_store = JournalStore(spark, target)
    list(resumed_store.upload_in_steps(files, max(steps - 1, 1)))
    return resumed_store.progress()


def upsert_latest_journals(
    spark: SparkSession, data_dir: str, table: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Upsert the rows in batches into a table of each source's latest journal versions."""
    store = LatestJournals(spark, *resolve_target_table(spark, table))
    for batch_df in split_by_range(
        read_table(spark, data_dir, "journal_rows"), "row_id", deliveries
    ):
        store.merge(batch_df)
    return store.journals()
