"""Jobs that query, validate and append to a journal graph.

Queries return the graph data uncleaned: one row per subject and combination of its property values,
including duplicates and malformed IDs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from serialis.functions.conditions import FilterValues, contains, matches_license
from serialis.operators import graph
from serialis.operators.journals import FIELDS
from serialis.operators.lookups import lookup_versions
from serialis.plans.inputs import (
    read_listing,
    resolve_target_table,
    resolve_target_path,
)
from serialis.sources import ntriples
from serialis.sources.tables import read_table
from serialis.stores.graph import GraphStore
from serialis.stores.named import GraphTable


def _read_journals(spark: SparkSession, data_dir: str, **where: Column) -> DataFrame:
    return graph.from_triples(
        read_table(spark, data_dir, "journal_triples"), where
    ).select(*FIELDS)


def graph_all_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all journals in the graph as rows."""
    return _read_journals(spark, data_dir)


def graph_journals_with_title(
    spark: SparkSession, data_dir: str, phrase: str = "JOURNAL OF"
) -> DataFrame:
    """Return the journal rows whose title contains the phrase."""
    return _read_journals(spark, data_dir, title=contains("title", phrase))


def graph_journals_published_by(
    spark: SparkSession, data_dir: str, phrase: str = "UNIVERSIT"
) -> DataFrame:
    """Return the journal rows whose publisher name contains the phrase."""
    return _read_journals(spark, data_dir, publisher=contains("publisher", phrase))


def graph_journals_with_license(
    spark: SparkSession,
    data_dir: str,
    licenses: FilterValues = (" CC BY-NC ", "cc by-nc", "CC0"),
) -> DataFrame:
    """Return the journal rows with one of the given licences or a stricter variant."""
    return _read_journals(spark, data_dir, license=matches_license(licenses))


def graph_journals_with_apc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the journal rows with an article processing charge (APC)."""
    return _read_journals(spark, data_dir, apc=F.col("apc"))


def graph_journals_with_seal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the journal rows with the seal flag set."""
    return _read_journals(spark, data_dir, seal=F.col("seal"))


def graph_journals_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all journal versions in the graph that match each requested ID."""
    requests = read_table(spark, data_dir, "lookup_requests")
    return lookup_versions(requests, graph_all_journals(spark, data_dir))


def graph_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and repeated properties that drop or duplicate journals in query results."""
    return graph.audit_properties(read_table(spark, data_dir, "journal_triples"))


def graph_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the graph with the current directory rows for each ID string."""
    triples = read_table(spark, data_dir, "journal_triples")
    return graph.reconcile(triples, read_listing(spark, data_dir))


def export_journal_graph(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each journal row as eight triples and return the stored graph."""
    store = GraphStore(spark, resolve_target_path(spark, target))
    store.export(read_listing(spark, data_dir))
    return store.triples()


def append_journal_store(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store the existing graph, then append and return the input rows missing from it."""
    store = GraphStore(spark, resolve_target_path(spark, target))
    store.add_triples(read_table(spark, data_dir, "journal_triples"))
    return store.add_missing_journals(read_listing(spark, data_dir))


def extend_named_graph(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Write the existing graph and the input rows to a table and read its journals back by name."""
    table_name, location = resolve_target_table(spark, table)
    GraphTable(spark, table_name, location).add_triples(
        read_table(spark, data_dir, "journal_triples")
    )
    GraphTable(spark, table_name).export(read_listing(spark, data_dir))
    return GraphTable(spark, table_name).journals()


def exchange_graph_as_rdf(
    spark: SparkSession,
    data_dir: str,
    files_target: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Export the graph as N-Triples files, load them into a store and return the parsed lines."""
    files_target = files_target or f"{resolve_target_path(spark, None)}/rdf"
    store = GraphStore(spark, resolve_target_path(spark, target))
    ntriples.write_triples(read_table(spark, data_dir, "journal_triples"), files_target)
    parsed_lines = ntriples.read_triples(spark, files_target)
    store.add_triples(parsed_lines)
    return parsed_lines
