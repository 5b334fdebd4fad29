"""Aggregate reports over the full catalogue."""

from pyspark.sql import DataFrame, SparkSession

from serialis.operators import reports
from serialis.plans.inputs import read_listing, read_records


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_listing(spark, data_dir), read_records(spark, data_dir)


def area_access_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the availability of fee-free journals in each area."""
    return reports.area_access_summary(*_read_inputs(spark, data_dir))


def category_quartile_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartile distribution of the listed journals in each category."""
    return reports.category_quartile_matrix(*_read_inputs(spark, data_dir))


def publisher_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each publisher's journal count, rankings and subject coverage."""
    return reports.publisher_portfolios(*_read_inputs(spark, data_dir))


def top_diamond_publishers_per_area(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the publishers with the most fee-free journals in each area."""
    return reports.top_diamond_publishers(*_read_inputs(spark, data_dir), top)


def license_mix_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence distribution for each area."""
    return reports.license_mix(*_read_inputs(spark, data_dir))


def category_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence of category pairs from the journals ranked in both."""
    return reports.category_cooccurrence(*_read_inputs(spark, data_dir))


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the journals that accept manuscripts in each language."""
    return reports.language_counts(read_listing(spark, data_dir))


def journal_facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute facet counts for the licence, APC and seal search filters."""
    return reports.facet_counts(read_listing(spark, data_dir))
