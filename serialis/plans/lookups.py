"""Jobs that resolve the IDs in the lookup request log."""

from pyspark.sql import DataFrame, SparkSession

from serialis.operators import lookups
from serialis.plans.inputs import open_catalog, read_listing, read_records
from serialis.sources.tables import read_table


def entities_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each distinct requested ID to a journal, category or area."""
    requests = read_table(spark, data_dir, "lookup_requests")
    return open_catalog(spark, data_dir).entities(requests)


def lookup_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-matching journal for each requested ISSN, ISSN list or shortened ISSN."""
    requests = read_table(spark, data_dir, "lookup_requests")
    return lookups.lookup_journals(requests, read_listing(spark, data_dir))


def unresolved_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unresolved IDs with their request counts and failure reasons."""
    requests = read_table(spark, data_dir, "lookup_requests")
    return lookups.find_unresolved_ids(
        requests, read_listing(spark, data_dir), read_records(spark, data_dir)
    )
