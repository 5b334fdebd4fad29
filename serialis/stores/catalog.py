"""Build catalogs from stores, and persist a complete catalog in a single store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serialis.catalog import Catalog
from serialis.operators import graph
from serialis.operators.journals import FIELDS
from serialis.operators.keyed import SORT_AGGREGATE_CONF
from serialis.operators.ordering import composite_sort_key
from serialis.operators.records import from_assignments, to_assignments
from serialis.sources.tables import SCHEMAS
from serialis.sources.workspace import materialize, releasing_steps, using_settings
from serialis.stores.assignments import AssignmentStore
from serialis.stores.graph import GraphStore
from serialis.stores.rdf import RdfStore
from serialis.stores.store import Commit, Snapshot, Store, StoreTypeMismatchError
from serialis.stores.uploads import CategoryStore, JournalStore, UploadedGraph


def _materialize_from_triples(triples_df: DataFrame) -> DataFrame:
    return materialize(graph.from_triples(triples_df, eager=True))


class CatalogStore(Store):
    """A journal graph, a flat category table and their derived catalog, committed together."""

    TABLES = {
        "triples": SCHEMAS["journal_triples"],
        "assignments": (
            "source_no int, row_no decimal(38, 0), internal_id string, journal_ids string, "
            "category string, quartile string, area string"
        ),
        "catalog": (
            "journal_ids string, title string, languages array<string>, publisher string, "
            "seal boolean, license string, apc boolean, "
            "categories array<struct<id string, quartile string>>, areas array<string>, "
            "change string"
        ),
    }
    COMPRESSION = "zstd"

    def adopt(self, triples_df: DataFrame, assignments_df: DataFrame) -> None:
        """Initialize the store by copying an existing graph and flat category table."""
        with releasing_steps(), self.commit() as commit:
            graph_journals_df = _materialize_from_triples(
                commit.replace("triples", triples_df.distinct())
            )
            records_df = from_assignments(commit.replace("assignments", assignments_df))
            self._rebuild(commit, graph_journals_df, records_df)

    def refresh(self, listing_df: DataFrame, records_df: DataFrame) -> None:
        """Append a listing at lowest precedence, overwrite all rankings, and rebuild the catalog.

        Rows loaded by an earlier refresh with the same source, id and fields are skipped.
        """
        with releasing_steps(), self.commit() as commit:
            graph_journals_df = self._extend_graph(commit, listing_df)
            assignments_df = to_assignments(records_df, "source_no", "record_id")
            sort_key = composite_sort_key(F.col("record_id"), F.col("cat_pos"))
            commit.replace("assignments", assignments_df.withColumn("row_no", sort_key))
            self._rebuild(commit, graph_journals_df, records_df)

    def _extend_graph(self, commit: Commit, listing_df: DataFrame) -> DataFrame:
        """Append the new rows of a listing, and return ``from_triples`` of the whole graph."""
        stored_triples_df = commit.read("triples")
        prefix = graph.next_subject_prefix(stored_triples_df)
        prefix_pattern = rf"\A{graph.SUBJECT_PREFIX}\d+-"
        existing_df = _materialize_from_triples(stored_triples_df)
        prior_batches_df = existing_df.where(F.col("subject").rlike(prefix_pattern))
        rekeyed_subject = F.regexp_replace("subject", prefix_pattern, prefix)
        rekeyed_df = materialize(
            prior_batches_df.withColumn("subject", rekeyed_subject)
        )
        incoming_df = graph.with_delivery_subjects(listing_df, prefix).select(
            "subject", *FIELDS
        )
        new_df = materialize(
            incoming_df.join(rekeyed_df, incoming_df.columns, "left_anti")
        )
        added_triples_df = commit.append("triples", graph.to_triples(new_df))
        # New subjects never collide with existing ones, so only duplicates among them need merging.
        if not graph.has_distinct_subjects(new_df):
            new_df = _materialize_from_triples(added_triples_df)
        return existing_df.unionByName(new_df)

    def _rebuild(
        self, commit: Commit, graph_journals_df: DataFrame, records_df: DataFrame
    ) -> None:
        listing_df = graph.with_subject_precedence(graph_journals_df)
        journals_df = Catalog(
            self.spark, (listing_df,), (records_df,), colocate=True
        ).journals()
        row_struct = F.struct(*journals_df.columns)
        previous_df = commit.read("catalog").select(
            "journal_ids", row_struct.alias("old")
        )
        change_type = (
            F.when(F.isnull("old"), "added")
            .when(F.col("old") == row_struct, "unchanged")
            .otherwise("updated")
        )
        catalog_df = journals_df.join(previous_df, "journal_ids", "left").withColumn(
            "change", change_type
        )
        with using_settings(self.spark, SORT_AGGREGATE_CONF):
            commit.replace("catalog", catalog_df)

    def journals(self) -> DataFrame:
        """Return the catalog, with each journal's ``change`` type from the last refresh."""
        return self.read("catalog")

    def listing(self) -> DataFrame:
        """Return the graph as a journal source."""
        return graph.to_listing(self.read("triples"))

    def records(self) -> DataFrame:
        """Return the flat category table as a category source."""
        return from_assignments(self.read("assignments"))


def _open_store(spark: SparkSession, location: str, *store_types: type[Store]) -> Store:
    for store_type in store_types:
        store = store_type(spark, location)
        try:
            version = Snapshot(store).version
        except StoreTypeMismatchError:
            continue
        if not version:
            raise ValueError(f"nothing has been uploaded to {store.folder.location}")
        return store
    raise StoreTypeMismatchError(f"{location} holds another kind of store")


def open_stores(
    spark: SparkSession,
    journals: Sequence[str] = (),
    categories: Sequence[str] = (),
    *,
    by_overlap: bool = False,
) -> Catalog:
    """Build a catalog from store locations, highest precedence first, detecting each store type."""
    journal_store_types = (
        JournalStore,
        UploadedGraph,
        GraphStore,
        RdfStore,
        CatalogStore,
    )
    listing_dfs = [
        _open_store(spark, location, *journal_store_types).listing()
        for location in journals
    ]
    ranking_dfs = [
        _open_store(
            spark, location, CategoryStore, AssignmentStore, CatalogStore
        ).records()
        for location in categories
    ]
    catalog = Catalog(spark, by_overlap=by_overlap)
    return catalog.add_journal_sources(*listing_dfs).add_category_sources(*ranking_dfs)
