"""Jobs that query categories and areas across all sources."""

from pyspark.sql import DataFrame, SparkSession

from serialis.functions.conditions import FilterValues
from serialis.operators import names
from serialis.plans.inputs import read_records


def all_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct categories, each with the quartiles from its first source."""
    return names.categories(read_records(spark, data_dir))


def all_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct areas."""
    return names.areas(read_records(spark, data_dir))


def categories_with_quartile(
    spark: SparkSession, data_dir: str, quartiles: FilterValues = ("Q1", "Q2")
) -> DataFrame:
    """Return the categories that have one of the given quartiles in any source."""
    return names.categories_with_quartile(read_records(spark, data_dir), quartiles)


def categories_assigned_to_areas(
    spark: SparkSession,
    data_dir: str,
    areas: FilterValues = ("clinical care", "LETTERS, ARTS AND MEMORY"),
) -> DataFrame:
    """Return the categories of the journals in the given areas."""
    return names.categories_assigned_to_areas(read_records(spark, data_dir), areas)


def areas_assigned_to_categories(
    spark: SparkSession,
    data_dir: str,
    categories: FilterValues = ("ONCOLOGY", "Cross-Field Studies"),
) -> DataFrame:
    """Return the areas of the journals in the given categories."""
    return names.areas_assigned_to_categories(read_records(spark, data_dir), categories)


def category_quartiles_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the records and assigned quartiles per source and category."""
    return names.summarize_quartiles_by_source(read_records(spark, data_dir))


def ambiguous_subject_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that are a category and an area at once, so that a lookup can return only one."""
    return names.find_ambiguous_names(read_records(spark, data_dir))
