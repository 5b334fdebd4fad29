"""Jobs that run all saved searches of one type in a single batch."""

from pyspark.sql import DataFrame, SparkSession

from serialis.operators import searches
from serialis.plans.inputs import read_listing, read_records
from serialis.sources.tables import read_table


def _read_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_searches")


def _read_search_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        _read_saved_searches(spark, data_dir),
        read_listing(spark, data_dir),
        read_records(spark, data_dir),
    )


def batch_text_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching journals for each saved search by title, publisher or licence."""
    return searches.run_text_searches(
        _read_saved_searches(spark, data_dir), read_listing(spark, data_dir)
    )


def batch_subject_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching names for each saved search for categories or areas."""
    return searches.run_subject_searches(
        _read_saved_searches(spark, data_dir), read_records(spark, data_dir)
    )


def batch_category_mashups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching journals for each saved search by category and quartile."""
    return searches.run_category_searches(*_read_search_inputs(spark, data_dir))


def batch_area_license_mashups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching journals for each saved search by area and licence."""
    return searches.run_area_license_searches(*_read_search_inputs(spark, data_dir))


def batch_diamond_mashups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching journals for each saved search for fee-free journals."""
    return searches.run_diamond_searches(*_read_search_inputs(spark, data_dir))
