"""Named tables for the journal graph, flat rankings and precomputed lookup results."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from serialis.catalog import Catalog
from serialis.functions.identifiers import is_journal_id
from serialis.operators import graph, lookup_entries, lookups
from serialis.operators.journals import FIELDS, FIELDS_SCHEMA
from serialis.operators.keyed import SORT_AGGREGATE_CONF
from serialis.operators.ordering import composite_sort_key
from serialis.operators.records import from_assignments, to_assignments
from serialis.sources.tables import SCHEMAS, literal_column
from serialis.sources.workspace import materialize, releasing_steps, using_settings
from serialis.stores.assignments import AssignmentStore
from serialis.stores.bucketed import BucketedTable
from serialis.stores.skipping import fetch_rows_by_key, build_key_pushdown_filter


class GraphTable(BucketedTable):
    """Distinct triples, bucketed by subject and partitioned by journal field.

    Neither adding triples nor reassembling journals shuffles the stored data.
    """

    SCHEMA = f"{SCHEMAS['journal_triples']}, field string"
    KEY = "subject"
    PARTITION = "field"

    def add_triples(self, triples_df: DataFrame) -> None:
        """Append the triples that are not already in the graph. Safe to retry after a failure."""
        self.create()
        incoming_df = triples_df.select(
            "subject", "predicate", "object_value"
        ).distinct()
        with releasing_steps():
            incoming_df = materialize(incoming_df)
            self._add_distinct(incoming_df, subjects=incoming_df)

    def export(self, listing_df: DataFrame, delivery: int = 1) -> None:
        """Add a listing's rows under per-``delivery`` subjects; lower numbers take precedence."""
        keyed_df = graph.with_delivery_subjects(
            listing_df, f"{graph.SUBJECT_PREFIX}{delivery}-"
        )
        self.create()
        with releasing_steps():
            keyed_df = materialize(keyed_df.select("subject", *FIELDS))
            if graph.has_distinct_subjects(keyed_df):
                self._add_distinct(graph.to_triples(keyed_df), subjects=keyed_df)
            else:
                self.add_triples(graph.to_triples(keyed_df))

    def _add_distinct(self, triples_df: DataFrame, subjects: DataFrame) -> None:
        existing_df = self.triples().where(
            build_key_pushdown_filter(subjects, "subject")
        )
        self.append(
            graph.with_field(
                triples_df.join(existing_df, triples_df.columns, "left_anti")
            )
        )

    def triples(self) -> DataFrame:
        """Return all triples. Filtering on one ``subject`` reads only a few pages of its bucket."""
        return self.read().drop("field")

    def journals(self) -> DataFrame:
        """Return ``from_triples`` of the graph. Field filters are pushed to that field's scan."""
        return graph.star_join(self.read())

    def listing(self) -> DataFrame:
        """Return the stored journals as a journal source for a catalog."""
        return graph.with_subject_precedence(self.journals())


class RankingTable(BucketedTable):
    """One row per record, category entry and area, bucketed by the lowercased id string."""

    SCHEMA = f"{AssignmentStore.TABLES['assignments']}, ids_key string"
    KEY = "ids_key"

    def publish(self, records_df: DataFrame) -> None:
        """Overwrite the stored records. Existing data is preserved if the load fails."""
        assignments_df = to_assignments(records_df, "source_no", "record_id")
        self.replace(assignments_df.withColumn("ids_key", F.lower("journal_ids")))

    def rows_of(self, journal_ids: str) -> DataFrame:
        """Return the rows for an id string, ignoring case. Reads only a few pages of one file."""
        return (
            self.read()
            .where(F.col("ids_key") == F.lower(F.lit(journal_ids)))
            .drop("ids_key")
        )

    def records(self) -> DataFrame:
        """Return the stored rows as a category source for a catalog."""
        sort_key = composite_sort_key(F.col("record_id"), F.col("cat_pos"))
        return from_assignments(self.read().withColumn("row_no", sort_key))


class LookupTable(BucketedTable):
    """Precomputed ``Catalog.entities`` results for every known id string, ISSN, category and area.

    A point lookup opens one bucket file. The file is sorted, so row group and page statistics
    narrow the read to a single page; a Bloom filter avoids even that for most unknown ids.
    """

    SCHEMA = (
        f"lookup_id string, kind string, {FIELDS_SCHEMA}, "
        "categories array<struct<id string, quartile string>>, areas array<string>, "
        "name string, quartile string"
    )
    KEY = "lookup_id"

    def publish(self, catalog: Catalog) -> None:
        """Rebuild the table from a catalog. Existing results are preserved on failure."""
        with releasing_steps():
            known_ids_df = materialize(
                lookups.get_known_ids(catalog.listing, catalog.records)
            )
            results_df = replace(catalog, colocate=True).entities(known_ids_df)
            with using_settings(self.spark, SORT_AGGREGATE_CONF):
                self.replace(results_df)

    def entity(self, lookup_id: str) -> Row | None:
        """Return the stored result for an id or case-insensitive name, or ``None`` if not found.

        Use ``LookupIndex`` for truncated ISSNs or ISSN lists that appear in no source directory.
        """
        return (
            self.read()
            .where(F.col("lookup_id") == _normalize_lookup_id(F.lit(lookup_id)))
            .first()
        )

    def entities(self, requests_df: DataFrame) -> DataFrame:
        """Return ``entity`` for each distinct ``lookup_id``; unknown ids get kind ``"none"``."""
        requested_ids_df = (
            requests_df.select(F.col("lookup_id").alias("asked")).dropna().distinct()
        )
        keyed_df = requested_ids_df.withColumn(
            "lookup_id", _normalize_lookup_id(F.col("asked"))
        )
        matched_df = fetch_rows_by_key(self.read(), keyed_df, self.KEY, self.buckets)
        results_df = keyed_df.join(matched_df, "lookup_id", "left").fillna(
            {"kind": "none"}
        )
        return results_df.withColumn("lookup_id", F.col("asked")).drop("asked")


def _normalize_lookup_id(lookup_id: Column) -> Column:
    return F.when(is_journal_id(lookup_id), lookup_id).otherwise(F.lower(lookup_id))


class LookupIndex(BucketedTable):
    """An index, sorted by lookup key, that resolves *any* id as ``Catalog.entities`` does.

    ``LookupTable`` only holds results for known ids. This index also resolves truncated ISSNs,
    ISSNs inside malformed id strings, and arbitrary ISSN lists. Each token of a request reads at
    most two keys, and each key has only a few rows regardless of how many journals share it.
    """

    SCHEMA = lookup_entries.ENTRY_SCHEMA
    KEY = "entry_key"

    def publish(self, catalog: Catalog) -> None:
        """Rebuild the index from a catalog. The existing index is preserved on failure."""
        source_dfs = catalog.listing, catalog.records
        self.replace(
            lookup_entries.build_entries(*source_dfs, by_overlap=catalog.by_overlap)
        )

    def entities(self, requests_df: DataFrame) -> DataFrame:
        """Return one row per distinct non-null ``lookup_id``, shuffling only matched entries."""
        probes_df = lookup_entries.build_probes(requests_df)
        entries_df = fetch_rows_by_key(self.read(), probes_df, self.KEY, self.buckets)
        return lookup_entries.resolve_probes(probes_df, entries_df)

    def entity(self, lookup_id: str) -> Row | None:
        """Resolve one id, or return ``None``. For many ids, call ``entities`` once instead."""
        results_df = self.entities(literal_column(self.spark, "lookup_id", [lookup_id]))
        return results_df.where(F.col("kind") != "none").first()


def open_tables(
    spark: SparkSession,
    journals: Sequence[str] = (),
    categories: Sequence[str] = (),
    *,
    by_overlap: bool = False,
) -> Catalog:
    """Build a catalog from the named graph and ranking tables, highest precedence first."""
    listing_dfs = [GraphTable(spark, name).listing() for name in journals]
    ranking_dfs = [RankingTable(spark, name).records() for name in categories]
    catalog = Catalog(spark, by_overlap=by_overlap)
    return catalog.add_journal_sources(*listing_dfs).add_category_sources(*ranking_dfs)
