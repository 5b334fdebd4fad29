"""Entity resolution and fuzzy matching jobs for IDs and names that do not match exactly."""

from pyspark.sql import DataFrame, SparkSession

from serialis.operators import alternatives, families, near_titles, overlap, publishers
from serialis.plans.inputs import open_catalog, read_listing, read_records


def journal_subjects_by_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match journals to subjects on any shared ISSN, reporting the source and records used."""
    return overlap.match_subjects_by_overlap(
        read_listing(spark, data_dir), read_records(spark, data_dir)
    )


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well each directory's journals match the rankings, and by which method."""
    return overlap.compute_match_coverage(
        read_listing(spark, data_dir), read_records(spark, data_dir)
    )


def unmatched_category_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category records with no matching journal in any directory."""
    return overlap.find_unmatched_records(
        read_listing(spark, data_dir), read_records(spark, data_dir)
    )


def match_unidentified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each row without a valid ID to its most likely journal by publisher and title."""
    return near_titles.match_unidentified_rows(read_listing(spark, data_dir))


def issn_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all of a journal's ISSNs into one cluster, across any number of renames."""
    return families.cluster_issns(
        read_listing(spark, data_dir), read_records(spark, data_dir)
    )


def categories_via_linked_issns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories each ISSN inherits from linked ISSNs, with the link distance."""
    listing = read_listing(spark, data_dir)
    records = read_records(spark, data_dir)
    return families.propagate_categories(listing, records)


def group_publisher_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table from each publisher spelling to its canonical spelling."""
    return publishers.group_spellings(read_listing(spark, data_dir))


def fee_free_alternatives(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the fee-free journals most similar in subject to each journal that charges an APC."""
    return alternatives.find_fee_free_alternatives(
        open_catalog(spark, data_dir).journals(), count
    )
