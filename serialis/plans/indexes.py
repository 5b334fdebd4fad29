"""Jobs that build persistent indexes so that common queries avoid a full catalogue scan."""

from pyspark.sql import DataFrame, SparkSession

from serialis.functions.identifiers import is_journal_id
from serialis.plans.inputs import (
    open_catalog,
    read_listing,
    resolve_target_table,
    resolve_target_path,
    split_by_source,
)
from serialis.sources.tables import read_table
from serialis.stores.named import LookupIndex, LookupTable
from serialis.stores.text_index import TextIndex


def search_text_index(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Index each source's titles and publishers, then run all saved and free-text searches.

    Free-text searches are the lookup requests whose ID does not look like an ISSN.
    """
    target = resolve_target_path(spark, target)
    for source_df in split_by_source(read_listing(spark, data_dir)).values():
        TextIndex(spark, target).add(source_df)

    saved_phrases = read_table(spark, data_dir, "saved_searches").select("phrase")
    text_requests = read_table(spark, data_dir, "lookup_requests").where(
        ~is_journal_id("lookup_id")
    )
    return TextIndex(spark, target).search_all(
        saved_phrases.union(text_requests.select("lookup_id"))
    )


def publish_lookup_store(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Publish a lookup table for all known IDs and names, then read it back by table name."""
    table_name, location = resolve_target_table(spark, table)
    LookupTable(spark, table_name, location).publish(open_catalog(spark, data_dir))
    return LookupTable(spark, table_name).read()


def resolve_through_index(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Publish a lookup index for arbitrary IDs and resolve the request log using only that index.

    The index is built independently of the requests, which include shortened ISSNs and ID lists.
    """
    table_name, location = resolve_target_table(spark, table)
    LookupIndex(spark, table_name, location).publish(open_catalog(spark, data_dir))
    return LookupIndex(spark, table_name).entities(
        read_table(spark, data_dir, "lookup_requests")
    )
