"""Query API over any number of journal and category sources."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from serialis.functions.conditions import (
    QUARTILES,
    FilterValues,
    normalize_filter_values,
    contains,
    in_areas,
    in_categories,
    matches_license,
)
from serialis.operators import lookups, names
from serialis.operators.entities import build_journal_entities
from serialis.operators.journals import FIELDS, FIELDS_SCHEMA
from serialis.operators.keyed import union_all
from serialis.operators.overlap import BY_OVERLAP
from serialis.operators.subjects import BY_ID_STRING
from serialis.sources.tables import RECORD_SCHEMA, empty_table, literal_column

# A registered table may contain multiple sources, so reserve the full ``source_no`` range for each.
_RANKS_PER_TABLE = 2**32


@dataclass(frozen=True, eq=False)
class SourcePartition:
    """The rows of a table with a given ``source_no``, treated as a separate source."""

    table: DataFrame
    source_no: int


Source = DataFrame | SourcePartition


def split_sources(table: DataFrame) -> list[SourcePartition]:
    """Split a table by ``source_no``, ascending, so its sources can be registered individually."""
    source_numbers = sorted(table.select("source_no").distinct().collect())
    return [SourcePartition(table, source_no) for (source_no,) in source_numbers]


def _union_by_priority(sources: Sequence[Source], *columns: str) -> DataFrame:
    """Union the sources, ranked by priority. Partitions of the same table share a single scan."""
    ranked_dfs, rank_rows_by_table = [], {}
    for position, source in enumerate(sources):
        rank = position * _RANKS_PER_TABLE
        if isinstance(source, SourcePartition):
            rank_rows_by_table.setdefault(source.table, []).append(
                f"({int(source.source_no)}, {rank}L)"
            )
        else:
            ranked_dfs.append(
                source.selectExpr(f"source_no + {rank} AS source_no", *columns)
            )
    for table, rank_rows in rank_rows_by_table.items():
        ranks_df = table.sparkSession.sql(f"VALUES {', '.join(rank_rows)}").toDF(
            "source_no", "rank"
        )
        # The broadcast side has one row per registered source.
        joined_df = table.select("source_no", *columns).join(
            F.broadcast(ranks_df), "source_no"
        )
        ranked_dfs.append(joined_df.selectExpr("rank AS source_no", *columns))
    return union_all(ranked_dfs)


@dataclass(frozen=True, eq=False)
class Catalog:
    """An immutable, ordered set of sources in which earlier sources take precedence on conflict.

    A journal source is a listing (``clean_rows``, or the ``listing()`` of a store); a category
    source is a table of records. Every query returns a lazy DataFrame. With ``by_overlap``,
    journals and records are matched on any shared ISSN instead of on full id strings.

    ``colocate`` is intended for full catalogue builds: it shuffles far less data, but eagerly scans
    for skewed keys when the query is built. Write the result with ``SORT_AGGREGATE_CONF`` applied.
    """

    spark: SparkSession
    journal_sources: tuple[Source, ...] = ()
    category_sources: tuple[Source, ...] = ()
    by_overlap: bool = False
    colocate: bool = False

    def add_journal_sources(self, *listings: Source) -> Catalog:
        """Return a copy with these journal sources appended at lower priority."""
        return replace(self, journal_sources=self.journal_sources + listings)

    def add_category_sources(self, *records: Source) -> Catalog:
        """Return a copy with these category sources appended at lower priority."""
        return replace(self, category_sources=self.category_sources + records)

    def clear_journal_sources(self) -> Catalog:
        """Return a copy with no journal sources."""
        return replace(self, journal_sources=())

    def clear_category_sources(self) -> Catalog:
        """Return a copy with no category sources."""
        return replace(self, category_sources=())

    @property
    def listing(self) -> DataFrame:
        """The union of all journal sources, with ``source_no`` set to their priority rank."""
        if not self.journal_sources:
            return empty_table(
                self.spark, f"source_no int, row_id bigint, {FIELDS_SCHEMA}"
            )
        return _union_by_priority(self.journal_sources, "row_id", *FIELDS)

    @property
    def records(self) -> DataFrame:
        """The union of all category sources, with ``source_no`` set to their priority rank."""
        if not self.category_sources:
            return empty_table(
                self.spark, f"source_no int, record_id bigint, {RECORD_SCHEMA}"
            )
        array_columns = ("identifiers", "categories", "areas")
        return _union_by_priority(self.category_sources, "record_id", *array_columns)

    def journals(
        self, *, any_row: Column | None = None, subjects: Sequence[Column] = ()
    ) -> DataFrame:
        """Return one row per journal, optionally filtered as in ``build_journal_entities``."""
        match_strategy = BY_OVERLAP if self.by_overlap else BY_ID_STRING
        return build_journal_entities(
            self.listing,
            self.records,
            any_row=any_row,
            subjects=subjects,
            matching=match_strategy,
            colocate=self.colocate,
        )

    def journals_with_title(self, phrase: str) -> DataFrame:
        """Return journals whose title contains the phrase in any source."""
        return self.journals(any_row=contains("title", phrase))

    def journals_published_by(self, phrase: str) -> DataFrame:
        """Return journals whose publisher contains the phrase in any source."""
        return self.journals(any_row=contains("publisher", phrase))

    def journals_with_license(self, licenses: FilterValues) -> DataFrame:
        """Return journals that match one of the licences in any source."""
        return self.journals(any_row=matches_license(licenses))

    def journals_with_apc(self) -> DataFrame:
        """Return journals that have an article processing charge (APC) in any source."""
        return self.journals(any_row=F.col("apc"))

    def journals_with_seal(self) -> DataFrame:
        """Return journals that have the quality seal in any source."""
        return self.journals(any_row=F.col("seal"))

    def journals_in_categories_with_quartile(
        self, categories: FilterValues = None, quartiles: FilterValues = None
    ) -> DataFrame:
        """Return journals in one of the categories with a matching or null quartile.

        Passing all four quartiles also includes journals with a non-standard quartile value.
        """
        quartile_values = normalize_filter_values(quartiles)
        has_all_quartiles = set(quartile_values) == set(QUARTILES)
        return self.journals(
            subjects=[
                in_categories(
                    categories, None if has_all_quartiles else quartile_values
                )
            ]
        )

    def journals_in_areas_with_license(
        self, areas: FilterValues = None, licenses: FilterValues = None
    ) -> DataFrame:
        """Return journals in one of the areas that match one of the licences in any source."""
        return self.journals(
            any_row=matches_license(licenses), subjects=[in_areas(areas)]
        )

    def diamond_journals(
        self,
        *,
        areas: FilterValues = None,
        categories: FilterValues = None,
        quartiles: FilterValues = None,
    ) -> DataFrame:
        """Return APC-free journals that independently match the area and category/quartile filters."""
        subject_filters = [in_categories(categories, quartiles), in_areas(areas)]
        is_apc_free = ~F.col("apc")
        # The highest-priority row determines ``apc``, but journals with no APC-free row can be
        # pruned at the scan.
        return self.journals(any_row=is_apc_free, subjects=subject_filters).where(
            is_apc_free
        )

    def categories(self) -> DataFrame:
        """Return the distinct categories with their observed quartiles."""
        return names.categories(self.records)

    def areas(self) -> DataFrame:
        """Return the distinct areas."""
        return names.areas(self.records)

    def categories_with_quartile(self, quartiles: FilterValues = None) -> DataFrame:
        """Return categories that have at least one journal in one of the quartiles."""
        return names.categories_with_quartile(self.records, quartiles)

    def categories_assigned_to_areas(self, areas: FilterValues = None) -> DataFrame:
        """Return categories that appear in the same record as one of the areas."""
        return names.categories_assigned_to_areas(self.records, areas)

    def areas_assigned_to_categories(
        self, categories: FilterValues = None
    ) -> DataFrame:
        """Return areas that appear in the same record as one of the categories."""
        return names.areas_assigned_to_categories(self.records, categories)

    def entities(self, ids: DataFrame | FilterValues) -> DataFrame:
        """Resolve ids, or a table's ``lookup_id`` column, to journals, categories and areas."""
        has_literal_ids = not isinstance(ids, DataFrame)
        ids_df = (
            literal_column(self.spark, "lookup_id", normalize_filter_values(ids))
            if has_literal_ids
            else ids
        )
        return lookups.entities_by_id(
            ids_df,
            self.listing,
            self.records,
            by_overlap=self.by_overlap,
            prune=has_literal_ids,
            colocate=self.colocate,
        )

    def entity(self, lookup_id: str) -> Row | None:
        """Resolve one id, or return ``None``. For many ids, call ``entities`` once instead."""
        return self.entities(lookup_id).where(F.col("kind") != "none").first()
