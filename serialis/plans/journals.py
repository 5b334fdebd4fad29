"""Jobs that query journals, with their categories and areas, across all sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serialis.catalog import Catalog, split_sources
from serialis.functions.conditions import FilterValues
from serialis.operators import entities
from serialis.operators.graph import to_listing
from serialis.operators.journals import (
    get_distinct_ids,
    get_first_versions,
    filter_valid_ids,
)
from serialis.operators.records import from_assignments
from serialis.operators.subjects import BY_ID_STRING
from serialis.plans.inputs import (
    open_catalog,
    read_listing,
    read_records,
    resolve_target_path,
)
from serialis.sources.tables import read_table
from serialis.stores.catalog import CatalogStore

# Default filters for the diamond (fee-free) journal queries.
DIAMOND_AREAS = ("Clinical Care", "Living Systems")
DIAMOND_CATEGORIES = ("Oncology", "Field Ecology")
DIAMOND_QUARTILES = ("Q1", "Q2")


def all_journal_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full catalogue with one row per journal, including unranked journals."""
    return open_catalog(spark, data_dir).journals()


def entities_with_title(
    spark: SparkSession, data_dir: str, phrase: str = "ECOLOG"
) -> DataFrame:
    """Return journals whose title contains the phrase in any source."""
    return open_catalog(spark, data_dir).journals_with_title(phrase)


def entities_published_by(
    spark: SparkSession, data_dir: str, phrase: str = "quorvane"
) -> DataFrame:
    """Return journals whose publisher name contains the phrase in any source."""
    return open_catalog(spark, data_dir).journals_published_by(phrase)


def entities_with_license(
    spark: SparkSession, data_dir: str, licenses: FilterValues = ("cc by-nc", "cc0")
) -> DataFrame:
    """Return journals with one of the given licences, or a stricter variant, in any source."""
    return open_catalog(spark, data_dir).journals_with_license(licenses)


def entities_with_apc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return journals that charge an APC in any source, even if the first source disagrees."""
    return open_catalog(spark, data_dir).journals_with_apc()


def entities_with_seal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return journals that have the seal in any source, even if the first source disagrees."""
    return open_catalog(spark, data_dir).journals_with_seal()


def journals_in_categories_with_quartile(
    spark: SparkSession,
    data_dir: str,
    categories: FilterValues = ("Oncology",),
    quartiles: FilterValues = ("Q1",),
) -> DataFrame:
    """Return journals in the given categories whose quartile there matches or is missing."""
    return open_catalog(spark, data_dir).journals_in_categories_with_quartile(
        categories, quartiles
    )


def journals_in_areas_with_license(
    spark: SparkSession,
    data_dir: str,
    areas: FilterValues = ("Clinical Care", "Computing"),
    licenses: FilterValues = ("cc by-nc",),
) -> DataFrame:
    """Return journals in the given areas that offer one of the given licences."""
    return open_catalog(spark, data_dir).journals_in_areas_with_license(areas, licenses)


def diamond_journals(
    spark: SparkSession,
    data_dir: str,
    areas: FilterValues = DIAMOND_AREAS,
    categories: FilterValues = DIAMOND_CATEGORIES,
    quartiles: FilterValues = DIAMOND_QUARTILES,
) -> DataFrame:
    """Return fee-free journals filtered by area, category and quartile."""
    catalog = open_catalog(spark, data_dir)
    return catalog.diamond_journals(
        areas=areas, categories=categories, quartiles=quartiles
    )


def diamond_journals_by_overlap(
    spark: SparkSession,
    data_dir: str,
    areas: FilterValues = DIAMOND_AREAS,
    categories: FilterValues = DIAMOND_CATEGORIES,
    quartiles: FilterValues = DIAMOND_QUARTILES,
) -> DataFrame:
    """Run the ``diamond_journals`` query with rankings joined on any shared ISSN."""
    catalog = open_catalog(spark, data_dir, by_overlap=True)
    return catalog.diamond_journals(
        areas=areas, categories=categories, quartiles=quartiles
    )


def entities_after_source_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue after clearing its sources and re-registering them in reverse order."""
    journal_sources = split_sources(read_listing(spark, data_dir))
    category_sources = split_sources(read_records(spark, data_dir))
    catalog = (
        Catalog(spark)
        .add_journal_sources(*journal_sources)
        .add_category_sources(*category_sources)
    )
    return (
        catalog.clear_journal_sources()
        .clear_category_sources()
        .add_journal_sources(*reversed(journal_sources))
        .add_category_sources(*reversed(category_sources))
        .journals()
    )


def stored_journal_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalogue by joining the existing graph to the flat category table."""
    listing = to_listing(read_table(spark, data_dir, "journal_triples"))
    assignments = read_table(spark, data_dir, "category_store").withColumn(
        "source_no", F.lit(1)
    )
    catalog = (
        Catalog(spark)
        .add_journal_sources(listing)
        .add_category_sources(from_assignments(assignments))
    )
    return catalog.journals()


def refresh_stored_catalog(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh a stored catalogue and return its journals with a ``change`` column.

    A new target is initialised from the existing graph and category table.
    """
    store = CatalogStore(spark, resolve_target_path(spark, target))
    if not store.version():
        assignments = read_table(spark, data_dir, "category_store").withColumn(
            "source_no", F.lit(1)
        )
        store.adopt(read_table(spark, data_dir, "journal_triples"), assignments)
    store.refresh(read_listing(spark, data_dir), read_records(spark, data_dir))
    return store.journals()


def flatten_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue's journals with a flat schema suitable for CSV export."""
    return entities.flatten_journals(
        get_first_versions(filter_valid_ids(read_listing(spark, data_dir)))
    )


def flatten_journal_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per journal and category or area, to accompany ``flatten_journals``."""
    journal_ids = get_distinct_ids(read_listing(spark, data_dir))
    return entities.flatten_subjects(
        BY_ID_STRING.subjects(journal_ids, read_records(spark, data_dir))
    )
