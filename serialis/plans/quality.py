"""Data quality checks on the input data."""

from pyspark.sql import DataFrame, SparkSession

from serialis.operators import quality
from serialis.plans.inputs import read_listing, read_records, resolve_target_path
from serialis.sources.tables import read_table
from serialis.stores.validated import ValidatedCategoryRecords, ValidatedJournalRows


def validate_journal_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split raw rows into valid and quarantine tables and return their validation results."""
    store = ValidatedJournalRows(spark, resolve_target_path(spark, target))
    store.validate(read_table(spark, data_dir, "journal_rows"))
    return store.verdicts().select("row_id", "journal_ids", "valid", "violations")


def validate_category_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split records into valid and quarantine tables and return their validation results."""
    store = ValidatedCategoryRecords(spark, resolve_target_path(spark, target))
    store.validate(read_records(spark, data_dir))
    return store.verdicts().select("record_id", "valid", "violations")


def repair_journal_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for mistyped ISSNs that exclude rows from the catalogue."""
    return quality.suggest_id_repairs(read_listing(spark, data_dir))


def journal_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields that conflict across a journal's rows, with the value that takes precedence."""
    return quality.find_source_conflicts(read_listing(spark, data_dir))


def shared_issns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ISSNs used by more than one journal."""
    return quality.shared_issns(read_listing(spark, data_dir))


def quartile_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a journal's conflicting quartiles within a source, and which one takes precedence."""
    return quality.quartile_conflicts(read_records(spark, data_dir))
