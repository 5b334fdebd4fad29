"""Build category and area entities from records.

Names are compared case-insensitively. A name's spelling and, for a category, its quartiles come from
the lowest-numbered source that contains it. Filters on names are evaluated across all sources.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serialis.functions.conditions import (
    FilterValues,
    normalize_filter_values,
    in_areas,
    in_categories,
)
from serialis.functions.text import join_list, normalize_names
from serialis.operators.records import explode_mentions, usable

# A category with more distinct quartiles than this spans all of them, so its quartile is null.
MOST_QUARTILES_SHOWN = 3


def _aggregate_names_by_source(mentions: DataFrame, condition: Column) -> DataFrame:
    group_keys = ("name_key", "is_category", "source_no")
    name_variants = (
        mentions.groupBy("name", "is_category", "source_no", "quartile")
        .agg(F.bool_or(condition).alias("wanted"))
        .withColumn("name_key", F.lower("name"))
    )
    rank = F.dense_rank().over(
        Window.partitionBy(*group_keys).orderBy(F.asc_nulls_last("quartile"))
    )
    ranked = name_variants.withColumn(
        "rank", F.when(F.isnotnull("quartile"), rank).otherwise(0)
    )
    top_quartiles = F.collect_set(
        F.when(F.col("rank") <= MOST_QUARTILES_SHOWN, F.col("quartile"))
    )
    show_quartiles = F.max("rank").between(1, MOST_QUARTILES_SHOWN)
    return ranked.groupBy(*group_keys).agg(
        F.min("name").alias("name"),
        F.max("rank").cast("long").alias("quartile_count"),
        F.when(show_quartiles, join_list(F.sort_array(top_quartiles))).alias(
            "quartile"
        ),
        F.bool_or("wanted").alias("wanted"),
    )


def _resolve_name_precedence(
    mentions: DataFrame, condition: Column | None
) -> DataFrame:
    """Resolve each name from its lowest-numbered source, preferring categories to areas on ties."""
    per_source = _aggregate_names_by_source(
        mentions, F.lit(True) if condition is None else condition
    )
    candidate = F.struct(
        "source_no", (~F.col("is_category")).alias("is_area"), "name", "quartile"
    )
    return (
        per_source.groupBy("name_key")
        .agg(F.min(candidate).alias("first"), F.bool_or("wanted").alias("wanted"))
        .where("wanted")
        .select("name_key", "first.*")
    )


def build_name_index(records: DataFrame) -> DataFrame:
    """Map each lowercase name to its ``kind``, ``name`` and ``quartile``."""
    kind = F.when(F.col("is_area"), "area").otherwise("category")
    resolved_names = _resolve_name_precedence(explode_mentions(usable(records)), None)
    return resolved_names.select("name_key", kind.alias("kind"), "name", "quartile")


def categories(records: DataFrame, mention_filter: Column | None = None) -> DataFrame:
    """Return categories with their quartiles, optionally only those with a matching mention."""
    mentions = explode_mentions(usable(records)).where("is_category")
    return _resolve_name_precedence(mentions, mention_filter).select(
        F.col("name_key").alias("category_key"),
        F.col("name").alias("category"),
        "quartile",
    )


def areas(records: DataFrame, mention_filter: Column | None = None) -> DataFrame:
    """Return areas, optionally only those with a matching mention."""
    mentions = explode_mentions(usable(records)).where(~F.col("is_category"))
    return _resolve_name_precedence(mentions, mention_filter).select(
        F.col("name_key").alias("area_key"), F.col("name").alias("area")
    )


def categories_with_quartile(records: DataFrame, quartiles: FilterValues) -> DataFrame:
    """Return the categories in which any journal's quartile exactly matches a given quartile."""
    quartile_values = normalize_filter_values(quartiles)
    return categories(
        records, F.col("quartile").isin(quartile_values) if quartile_values else None
    )


def categories_assigned_to_areas(
    records: DataFrame, area_names: FilterValues
) -> DataFrame:
    """Return the categories that share a record with any of the given areas."""
    return categories(records.withColumn("asked", in_areas(area_names)), F.col("asked"))


def areas_assigned_to_categories(
    records: DataFrame, category_names: FilterValues
) -> DataFrame:
    """Return the areas that share a record with any of the given categories."""
    return areas(
        records.withColumn("asked", in_categories(category_names)), F.col("asked")
    )


def _explode_name_keys(records: DataFrame, names_col: str) -> DataFrame:
    return usable(records).select(
        "source_no", F.explode(normalize_names(names_col)).alias("name_key")
    )


def summarize_quartiles_by_source(records: DataFrame) -> DataFrame:
    """Return the record count and quartiles for each source and category."""
    record_counts = (
        _explode_name_keys(records, "categories.id")
        .groupBy("source_no", "name_key")
        .agg(F.count("*").alias("record_count"))
    )
    quartiles = _aggregate_names_by_source(
        explode_mentions(usable(records)).where("is_category"), F.lit(True)
    )
    return record_counts.join(quartiles, ["source_no", "name_key"]).select(
        "source_no",
        F.col("name_key").alias("category_key"),
        "record_count",
        "quartile_count",
        "quartile",
    )


def find_ambiguous_names(records: DataFrame) -> DataFrame:
    """Return the names used as both a category and an area, with the kind a lookup resolves to."""

    def summarize_usage(names_col: str, kind: str) -> DataFrame:
        return (
            _explode_name_keys(records, names_col)
            .groupBy("name_key")
            .agg(
                F.count("*").alias(f"{kind}_records_count"),
                F.min("source_no").alias(f"{kind}_source"),
            )
        )

    ambiguous_names = summarize_usage("categories.id", "category").join(
        summarize_usage("areas", "area"), "name_key"
    )
    resolved_kind = F.when(
        F.col("category_source") <= F.col("area_source"), "category"
    ).otherwise("area")
    return ambiguous_names.select(
        "name_key",
        "category_records_count",
        "area_records_count",
        resolved_kind.alias("resolves_to"),
    )
