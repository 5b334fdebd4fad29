"""Streaming jobs that consume raw journal rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serialis.functions.conditions import FilterValues, in_areas, in_categories
from serialis.operators.journals import (
    FIELDS,
    FIELDS_SCHEMA,
    PRECEDENCE_COLUMNS,
    RECENCY_COLUMNS,
    clean_rows,
    filter_valid_ids,
)
from serialis.operators.keyed import skew_join, semi_join
from serialis.operators.records import usable
from serialis.operators.subjects import (
    BY_ID_STRING,
    best_match,
    build_source_index,
    subject_index,
)
from serialis.sources.workspace import materialize
from serialis.stores.store import Commit
from serialis.streaming.following import StreamingStore, deduplicate_stream
from serialis.streaming.winners import compute_net_changes, track_top_row_changes


class DistinctJournalRows(StreamingStore):
    """Cleaned rows, deduplicated per source using streaming state rather than a table scan."""

    TABLES = {"journals": f"source_no int, {FIELDS_SCHEMA}"}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(clean_rows(stream_df).select("source_no", *FIELDS))

    def apply(self, batch_df: DataFrame, commit: Commit) -> None:
        commit.append("journals", batch_df)

    def journals(self) -> DataFrame:
        """Return the deduplicated journal rows."""
        return self.read("journals")


class PublisherCounts(StreamingStore):
    """Journal counts per publisher, based on each journal's latest row across sources.

    Streaming state tracks the latest row. Each batch appends count deltas for the new latest rows
    and the rows they supersede, so a journal that changes publisher moves from one count to the
    other. Other counts are untouched, and no stored data is read.
    """

    TABLES = {"counts": "publisher string, journals bigint, apc_journals bigint"}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        df = filter_valid_ids(clean_rows(stream_df)).select(
            "journal_ids", *RECENCY_COLUMNS, "publisher", "apc"
        )
        return track_top_row_changes(df, ["journal_ids"], RECENCY_COLUMNS)

    def condense(self, table: str, df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("journals", "apc_journals")]
        return (
            df.groupBy("publisher")
            .agg(*sums)
            .where("journals != 0 OR apc_journals != 0")
        )

    def apply(self, batch_df: DataFrame, commit: Commit) -> None:
        deltas_df = batch_df.where("publisher != ''").selectExpr(
            "publisher", "change AS journals", "change * int(apc) AS apc_journals"
        )
        commit.append("counts", self.condense("counts", deltas_df))

    def counts(self) -> DataFrame:
        """Return the counts for each publisher with at least one journal."""
        return self.condense("counts", self.read("counts"))


class DiamondJournals(StreamingStore):
    """Journals with no APC in the given areas and categories, according to static ``records``.

    Streaming state tracks each journal's highest-precedence row. When a row with higher precedence
    arrives, the old one is retracted from the list and the new one is inserted unless it charges
    an APC. This never requires reading the stored list.
    """

    TABLES = {
        "list": (
            "journal_ids string, source_no int, title string, publisher string, license string, "
            "change bigint"
        )
    }

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        records: DataFrame,
        *,
        areas: FilterValues = None,
        categories: FilterValues = None,
        quartiles: FilterValues = None,
    ):
        super().__init__(spark, location)
        usable_df = usable(records)
        category_filter = in_categories(categories, quartiles)
        candidates_df = subject_index(
            semi_join(usable_df, usable_df.where(category_filter), ["ids_key"])
        )
        self._wanted_keys = materialize(
            candidates_df.where(category_filter & in_areas(areas)).select("ids_key")
        )
        self._all_keys = materialize(build_source_index(usable_df))

    def condense(self, table: str, df: DataFrame) -> DataFrame:
        return compute_net_changes(df)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        columns = (
            "journal_ids",
            *PRECEDENCE_COLUMNS,
            "title",
            "publisher",
            "license",
            "apc",
        )
        df = filter_valid_ids(clean_rows(stream_df)).select(*columns)
        return track_top_row_changes(
            df, ["journal_ids"], PRECEDENCE_COLUMNS, last_wins=False
        )

    def apply(self, batch_df: DataFrame, commit: Commit) -> None:
        def get_matching_ids(df: DataFrame) -> DataFrame:
            filtered_df = skew_join(df, self._wanted_keys, ["ids_key"], "left_semi")
            return filtered_df.select("journal_ids").distinct()

        changes_df = materialize(batch_df.where(~F.col("apc")))
        # One of a journal's join keys may pass the filters even though its best match does not.
        candidates_df = get_matching_ids(BY_ID_STRING.keys_of(changes_df))
        matched_df = get_matching_ids(best_match(candidates_df, self._all_keys))
        commit.append("list", changes_df.join(matched_df, "journal_ids", "left_semi"))

    def journals(self) -> DataFrame:
        """Return the current list of diamond journals."""
        return compute_net_changes(self.read("list")).drop("change")
