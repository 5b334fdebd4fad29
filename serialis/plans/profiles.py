"""Data profiling jobs for the raw journal listings."""

from pyspark.sql import DataFrame, SparkSession

from serialis.operators import profiles
from serialis.plans.inputs import resolve_target_path, split_by_source
from serialis.sources import journal_csv
from serialis.sources.tables import read_table
from serialis.stores.profile import StoredProfile

TEXT_COLUMNS = tuple(journal_csv.HEADERS.values())
NUMERIC_COLUMNS = ("article_count", "review_weeks")


def _read_journal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "journal_rows")


def profile_journal_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each column in the valid CSV files."""
    records = journal_csv.parse_files(read_table(spark, data_dir, "journal_files"))
    headers = list(journal_csv.HEADERS)
    return profiles.describe_values(
        records.select(*TEXT_COLUMNS).toDF(*headers), headers
    )


def profile_delivered_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type and compute statistics for every column found in any input CSV file."""
    files = read_table(spark, data_dir, "journal_files")
    return profiles.describe_untyped(
        journal_csv.unpivot_cells(files), journal_csv.get_column_sizes(files)
    )


def profile_journal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type, completeness and cardinality of each source column in the parsed rows."""
    return profiles.describe_columns(
        _read_journal_rows(spark, data_dir).select(*TEXT_COLUMNS, *NUMERIC_COLUMNS)
    )


def update_stored_profile(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the stored profile one source at a time and return the snapshot after each update."""
    store = StoredProfile(spark, resolve_target_path(spark, target))
    for source_no, source_df in split_by_source(
        _read_journal_rows(spark, data_dir)
    ).items():
        store.add(source_no, source_df.select(*TEXT_COLUMNS, *NUMERIC_COLUMNS))
    return store.history().withColumnRenamed("upload_no", "through_source_no")


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for article counts and review times."""
    return profiles.describe_numbers(
        _read_journal_rows(spark, data_dir), NUMERIC_COLUMNS
    )


def publisher_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per publisher spelling, ranked both by frequency and alphabetically."""
    return profiles.value_counts(_read_journal_rows(spark, data_dir), "publisher")


def unique_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct publisher spelling with the row ID of its first occurrence."""
    return profiles.get_unique_values(
        _read_journal_rows(spark, data_dir), "publisher", "row_id"
    )


def journals_with_exact_title(
    spark: SparkSession, data_dir: str, title: str = "Revista de Talvenia"
) -> DataFrame:
    """Return the raw rows that match the title exactly, for inspecting the source data."""
    raw_df = _read_journal_rows(spark, data_dir)
    return raw_df.where(raw_df["title"] == title).drop("updated_at")


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each text column, per source and overall."""
    return profiles.estimate_cardinality(
        _read_journal_rows(spark, data_dir), TEXT_COLUMNS, "source_no"
    )


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each numeric column per source."""
    return profiles.estimate_quartiles(
        _read_journal_rows(spark, data_dir), NUMERIC_COLUMNS, "source_no"
    )


def approx_frequent_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate in a single pass which publishers account for at least one percent of rows."""
    return profiles.estimate_frequent_values(
        _read_journal_rows(spark, data_dir), "publisher"
    )
