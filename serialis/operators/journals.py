"""Clean directory rows and deduplicate them into journals.

A *listing* is a table of cleaned rows with the ``FIELDS`` and ``PRECEDENCE_COLUMNS``. It may hold
conflicting rows for one journal; the first row by precedence defines the *journal*.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serialis.functions.identifiers import ID_STRING_PATTERN, build_id_string
from serialis.functions.text import is_yes, join_list, list_items, null_to_empty_string
from serialis.operators.keyed import aggregate_colocated, first_per_key

FIELDS = ("journal_ids", "title", "languages", "publisher", "seal", "license", "apc")
FIELDS_SCHEMA = (
    "journal_ids string, title string, languages string, publisher string, seal boolean, "
    "license string, apc boolean"
)
# Rows that match on these fields form one version of a journal; their languages are merged.
VERSION_FIELDS = ("journal_ids", "title", "publisher", "seal", "license", "apc")
TEXT_FIELDS = ("title", "languages", "publisher", "license")
FLAG_FIELDS = ("seal", "apc")
PRECEDENCE_COLUMNS = ("source_no", "row_id")
# Sort order from oldest to newest; a null timestamp counts as oldest.
RECENCY_COLUMNS = ("updated_at", "row_id")


def with_journal_ids(raw_df: DataFrame) -> DataFrame:
    """Add the ``journal_ids`` id string, built from ``issn`` and ``eissn``."""
    return raw_df.withColumn("journal_ids", build_id_string("issn", "eissn"))


def clean_rows(raw_df: DataFrame) -> DataFrame:
    """Normalize raw rows to ``FIELDS`` (id string, no nulls, boolean flags); keep other columns."""
    text_cols = {name: null_to_empty_string(name) for name in TEXT_FIELDS}
    flag_cols = {name: is_yes(name) for name in FLAG_FIELDS}
    return (
        with_journal_ids(raw_df)
        .withColumns(text_cols | flag_cols)
        .drop("issn", "eissn")
    )


def filter_valid_ids(listing: DataFrame) -> DataFrame:
    """Keep the rows with a well-formed id string; only these can become journals."""
    # The pattern matches at most once, so the explode acts as a filter. A plain filter would be
    # pushed down below the cleaning step and compute each row's id string twice.
    full_match = F.regexp_extract_all("journal_ids", F.lit(ID_STRING_PATTERN), 0)
    return listing.withColumn("journal_ids", F.explode(full_match))


def get_distinct_ids(listing: DataFrame) -> DataFrame:
    """Return the distinct valid ``journal_ids``."""
    # Filter nulls explicitly: joins would infer this on only some branches, preventing shuffle reuse.
    return (
        filter_valid_ids(listing)
        .select("journal_ids")
        .where(F.isnotnull("journal_ids"))
        .distinct()
    )


def get_first_rows(listing: DataFrame, *columns: str) -> DataFrame:
    """Return the id string, precedence columns and ``columns`` of each journal's first row."""
    valid_rows = filter_valid_ids(listing).select(
        "journal_ids", *PRECEDENCE_COLUMNS, *columns
    )
    return first_per_key(valid_rows, ["journal_ids"], PRECEDENCE_COLUMNS)


def _deduplicate_and_sort(listing: DataFrame) -> DataFrame:
    """Deduplicate per source, keeping the first row, and sort for the downstream aggregations."""
    window = Window.partitionBy(*VERSION_FIELDS, "languages", "source_no")
    row_number = F.row_number().over(window.orderBy(F.asc_nulls_last("row_id")))
    return listing.select(
        *FIELDS, *PRECEDENCE_COLUMNS, row_number.alias("place")
    ).where("place = 1")


def _merge_first_version(deduplicated: DataFrame) -> DataFrame:
    collect_sorted_expr = (
        "sort_array(collect_list(struct(source_no, row_id, languages))) AS cells"
    )
    versions = (
        deduplicated.groupBy(*VERSION_FIELDS)
        .agg(F.expr(collect_sorted_expr))
        .selectExpr("*", "cells[0].source_no AS source_no", "cells[0].row_id AS row_id")
        .withColumn("languages", join_list("cells.languages"))
        .drop("cells")
    )
    return first_per_key(versions, ["journal_ids"], PRECEDENCE_COLUMNS)


def get_first_versions(
    listing: DataFrame,
    split_languages: Callable[[Column], Column] = list_items,
    kept: Sequence[str] = (),
    *,
    colocate: bool = False,
) -> DataFrame:
    """Return the ``FIELDS`` of each id string's first row, merging languages across its version.

    ``languages`` becomes an array in order of first occurrence. Rows are deduplicated before they
    are collected, so a version holds each distinct languages string once per source, and each
    version of an id is aggregated as a separate group. Ties, such as those between versions of one
    graph subject, go to the smallest ``VERSION_FIELDS``. ``kept`` lists any ``PRECEDENCE_COLUMNS``
    to include in the output. ``colocate`` uses one shuffle instead of three; see
    ``aggregate_colocated``.
    """
    if colocate:
        first_versions = aggregate_colocated(
            lambda df: _merge_first_version(_deduplicate_and_sort(df)),
            listing,
            "journal_ids",
        )
    else:
        deduplicated = listing.groupBy(*FIELDS, "source_no").agg(
            F.min("row_id").alias("row_id")
        )
        first_versions = _merge_first_version(deduplicated)
    first_versions = first_versions.select(*FIELDS, *kept)
    return first_versions.withColumn(
        "languages", F.array_distinct(split_languages(F.col("languages")))
    )
