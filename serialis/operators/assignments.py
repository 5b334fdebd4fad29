"""Queries that run directly against a single stored flat category table.

Results reflect the raw table: spelling variants are not merged and incomplete rows are not
filtered out. ``row_no`` gives the stored row order.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serialis.functions.conditions import FilterValues, matches_pattern
from serialis.functions.identifiers import CANONICAL_ID_STRING_PATTERN
from serialis.operators.keyed import last_per_key
from serialis.operators.records import usable
from serialis.operators.subjects import best_match, build_category_index

ASSIGNMENT_FIELDS = ("internal_id", "journal_ids", "category", "quartile", "area")


def get_distinct_names(assignments: DataFrame) -> DataFrame:
    """Return every distinct category and area spelling, as ``kind`` and ``name`` columns."""
    return assignments.unpivot([], ["category", "area"], "kind", "name").distinct()


def find_matching_pairs(
    assignments: DataFrame, field: str, patterns: FilterValues
) -> DataFrame:
    """Return the distinct (area, category) pairs whose ``field`` matches any wildcard pattern."""
    return (
        assignments.where(matches_pattern(field, patterns))
        .select("area", "category")
        .distinct()
    )


def find_rows_by_values(
    assignments: DataFrame, values_by_field: Mapping[str, str]
) -> DataFrame:
    """Return the distinct rows matching each field's value, ignoring case, in a single scan."""
    matches = [
        F.when(F.lower(field) == value.lower(), field)
        for field, value in values_by_field.items()
    ]
    matched_on = F.explode(F.array(*matches)).alias("matched_on")
    rows = assignments.select(matched_on, *ASSIGNMENT_FIELDS)
    return rows.where(F.isnotnull("matched_on")).distinct()


def get_subjects_by_journal_id(
    assignments: DataFrame, requests: DataFrame
) -> DataFrame:
    """Look up the subjects of each requested id string, falling back to its first stored part."""
    unpivoted = assignments.unpivot(
        ["row_no", "journal_ids", "quartile"], ["category", "area"], "kind", "name"
    )
    per_name = unpivoted.groupBy(
        F.lower("journal_ids").alias("ids_key"), "kind", "name"
    ).agg(
        F.min(F.struct("row_no", "journal_ids")).alias("first"),
        F.max_by("quartile", "row_no").alias("quartile"),
    )
    is_category = F.col("kind") == "category"
    category_entry = F.when(
        is_category & F.isnotnull("name"),
        F.struct(F.col("name").alias("id"), "quartile"),
    )
    index = per_name.groupBy("ids_key").agg(
        F.min("first")["journal_ids"].alias("spelling"),
        F.lit(1).alias("source_no"),
        F.sort_array(F.collect_list(category_entry)).alias("categories"),
        F.sort_array(F.collect_list(F.when(~is_category, F.col("name")))).alias(
            "areas"
        ),
    )
    lookup_ids = requests.select(F.col("lookup_id").alias("journal_ids"))
    matches = best_match(
        lookup_ids.where(
            F.col("journal_ids").rlike(CANONICAL_ID_STRING_PATTERN)
        ).distinct(),
        index,
    )
    return matches.select(
        F.col("journal_ids").alias("lookup_id"),
        F.col("spelling").alias("journal_ids"),
        "categories",
        "areas",
    )


def diff_edition(assignments: DataFrame, records: DataFrame) -> DataFrame:
    """Return the categories that the new records would add, drop or rerank in the stored table."""
    keys = ["ids_key", "category"]
    stored = assignments.dropna(subset=["category", "area"]).select(
        F.lower("journal_ids").alias("ids_key"),
        "category",
        "row_no",
        F.col("quartile").alias("old_quartile"),
    )
    incoming = build_category_index(usable(records)).select(
        "ids_key",
        "source_no",
        F.inline_outer("categories").alias("category", "new_quartile"),
    )
    change_type = (
        F.when(F.isnull("row_no"), "added")
        .when(F.isnull("source_no"), "dropped")
        .when(~F.col("old_quartile").eqNullSafe(F.col("new_quartile")), "reranked")
    )
    return (
        last_per_key(stored, keys, ["row_no"])
        .join(incoming, keys, "full")
        .select(*keys, change_type.alias("change"), "old_quartile", "new_quartile")
        .where(F.isnotnull("change") & (F.col("ids_key") != ""))
    )
