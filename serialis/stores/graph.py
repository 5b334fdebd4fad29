"""An append-only journal graph store that deduplicates triples on write."""

from pyspark.sql import DataFrame

from serialis.operators.graph import (
    SUBJECT_PREFIX,
    find_missing_journals,
    to_listing,
    to_triples,
    next_subject_prefix,
    with_delivery_subjects,
    with_subjects,
)
from serialis.operators.journals import FIELDS
from serialis.sources.tables import SCHEMAS
from serialis.sources.workspace import materialize
from serialis.stores.store import Store


class GraphStore(Store):
    """Stores journals as ``subject``, ``predicate`` and ``object_value`` triples."""

    TABLES = {"triples": SCHEMAS["journal_triples"]}

    def triples(self) -> DataFrame:
        """Return all stored triples."""
        return self.read("triples")

    def listing(self) -> DataFrame:
        """Return the stored journals as a journal source for a catalog."""
        return to_listing(self.triples())

    def add_triples(self, triples_df: DataFrame) -> None:
        """Append the triples that are not already in the graph."""
        self._add_distinct(
            triples_df.select("subject", "predicate", "object_value").distinct()
        )

    def export(self, listing_df: DataFrame, delivery: int | None = None) -> None:
        """Add every row of a listing under a subject derived from its unique ``row_id``.

        Listings whose ids restart each need a distinct ``delivery`` number; lower numbers take
        precedence.
        """
        if delivery is None:
            keyed_df = with_subjects(listing_df)
        else:
            keyed_df = with_delivery_subjects(
                listing_df, f"{SUBJECT_PREFIX}{delivery}-"
            )
        self._add_distinct(to_triples(keyed_df))

    def _add_distinct(self, triples_df: DataFrame) -> None:
        with self.commit() as commit:
            new_triples_df = triples_df.join(
                commit.read("triples"), triples_df.columns, "left_anti"
            )
            commit.append("triples", new_triples_df)

    def add_missing_journals(self, listing_df: DataFrame) -> DataFrame:
        """Add the distinct rows missing from the graph under new subjects, and return them."""
        with self.commit() as commit:
            existing_df = commit.read("triples")
            keyed_df = with_subjects(
                find_missing_journals(listing_df, existing_df),
                next_subject_prefix(existing_df),
            )
            added_df = materialize(keyed_df.select("row_id", "subject", *FIELDS))
            commit.append("triples", to_triples(added_df))
        return added_df
