"""Jobs that query and overwrite a flat category table."""

from pyspark.sql import DataFrame, SparkSession

from serialis.functions.conditions import FilterValues
from serialis.functions.identifiers import PLACEHOLDER_ISSN
from serialis.operators import assignments
from serialis.plans.inputs import read_records, resolve_target_path
from serialis.sources.tables import read_table
from serialis.stores.assignments import AssignmentStore


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_store")


def store_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct spelling of the category and area names in the table."""
    return assignments.get_distinct_names(_stored(spark, data_dir))


def store_pairs_by_area_pattern(
    spark: SparkSession,
    data_dir: str,
    patterns: FilterValues = ("CLINICAL CARE", "%and mem%", "comp_ting"),
) -> DataFrame:
    """Return the category-area pairs whose area matches any of the wildcard patterns."""
    return assignments.find_matching_pairs(_stored(spark, data_dir), "area", patterns)


def store_pairs_by_category_pattern(
    spark: SparkSession,
    data_dir: str,
    patterns: FilterValues = ("ONCOLOGY", "% (general)", "%ecolog_"),
) -> DataFrame:
    """Return the category-area pairs whose category matches any of the wildcard patterns."""
    return assignments.find_matching_pairs(
        _stored(spark, data_dir), "category", patterns
    )


def store_rows_by_name(
    spark: SparkSession,
    data_dir: str,
    category: str = "oncology",
    area: str = "COMPUTING",
    journal_ids: str = PLACEHOLDER_ISSN,
) -> DataFrame:
    """Return the distinct stored rows for each of the given category, area and ID string."""
    filter_values = {"category": category, "area": area, "journal_ids": journal_ids}
    return assignments.find_rows_by_values(_stored(spark, data_dir), filter_values)


def store_subjects_by_journal_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored subjects for each requested journal ID."""
    requests = read_table(spark, data_dir, "lookup_requests")
    return assignments.get_subjects_by_journal_id(_stored(spark, data_dir), requests)


def category_edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the per-journal changes that ``replace_category_store`` would make."""
    return assignments.diff_edition(
        _stored(spark, data_dir), read_records(spark, data_dir)
    )


def replace_category_store(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the stored table with the flattened category records and return its rows."""
    store = AssignmentStore(spark, resolve_target_path(spark, target))
    store.replace(read_records(spark, data_dir))
    return store.assignments().drop("row_no")
