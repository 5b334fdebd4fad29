"""Aggregate reports on the catalogue by area, category, publisher, licence and language.

Each journal is counted once, using the values from its first row.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from serialis.functions.conditions import QUARTILES
from serialis.functions.text import list_items, normalize_names
from serialis.operators.journals import (
    get_distinct_ids,
    get_first_rows,
    get_first_versions,
    filter_valid_ids,
)
from serialis.operators.keyed import skew_join
from serialis.operators.records import usable
from serialis.operators.subjects import (
    build_area_index,
    best_match,
    categories_with_journal_counts,
    subject_index,
)


def _explode_journal_areas(
    listing: DataFrame, records: DataFrame, *fields: str
) -> DataFrame:
    journals = get_first_rows(listing, *fields).select("journal_ids", *fields)
    matched = best_match(journals, build_area_index(usable(records)))
    return matched.select(F.explode("area_keys").alias("area_key"), *fields)


def area_access_summary(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Count total, diamond (no APC) and sealed journals, and distinct publishers, per area."""
    counts = (
        _explode_journal_areas(listing, records, "publisher", "seal", "apc")
        .groupBy("area_key")
        .agg(
            F.count("*").alias("journals"),
            F.count_if(~F.col("apc")).alias("diamond_journals"),
            F.count_if("seal").alias("sealed_journals"),
            F.count_distinct(F.nullif("publisher", F.lit(""))).alias("publishers"),
        )
    )
    return counts.withColumn(
        "diamond_share", F.col("diamond_journals") / F.col("journals")
    )


def top_diamond_publishers(
    listing: DataFrame, records: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` publishers in each area by number of diamond (no APC) journals."""
    rank_window = Window.partitionBy("area_key").orderBy(
        F.desc("journals"), "publisher"
    )
    return (
        _explode_journal_areas(listing, records, "publisher", "apc")
        .where(~F.col("apc") & (F.col("publisher") != ""))
        .groupBy("area_key", "publisher")
        .agg(F.count("*").alias("journals"))
        .select(
            "area_key",
            F.row_number().over(rank_window).alias("position"),
            "publisher",
            "journals",
        )
        .where(F.col("position") <= top_n)
    )


def license_mix(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Return the number and share of journals offering each individual licence, per area."""
    # Append a null licence to every journal so that the null group holds the area total.
    license_keys = F.array_append(
        F.array_distinct(list_items(F.lower("license"))), F.lit(None)
    )
    counts = (
        _explode_journal_areas(listing, records, "license")
        .select("area_key", F.explode(license_keys).alias("license_key"))
        .groupBy("area_key", "license_key")
        .agg(F.count("*").alias("journals"))
    )
    share = F.col("journals") / F.max("journals").over(Window.partitionBy("area_key"))
    return counts.withColumn("share", share).dropna(subset="license_key")


def publisher_portfolios(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Summarize each publisher's total, APC, sealed, ranked and Q1 journals and area coverage."""
    index = subject_index(usable(records)).select(
        "ids_key",
        "source_no",
        normalize_names("areas").alias("area_keys"),
        F.array_contains("categories.quartile", "Q1").alias("has_q1"),
    )
    fields = ("publisher", "seal", "apc")
    journals = get_first_rows(listing, *fields).where(F.col("publisher") != "")
    matched = best_match(
        journals.select("journal_ids", *fields), index, keep_unmatched=True
    )
    metrics = {
        "journals": F.lit(True),
        "apc_journals": F.col("apc"),
        "sealed_journals": F.col("seal"),
        "ranked_journals": F.isnotnull("area_key"),
        "q1_journals": F.col("has_q1"),
    }
    # A journal has one row per area; count only the first to avoid double counting the metrics.
    is_first_area = F.coalesce("place", F.lit(0)) == 0
    area_counts = (
        matched.select("*", F.posexplode_outer("area_keys").alias("place", "area_key"))
        .groupBy("publisher", "area_key")
        .agg(
            F.count("area_key").alias("in_area"),
            *[
                F.count_if(is_first_area & cond).alias(name)
                for name, cond in metrics.items()
            ],
        )
    )
    return area_counts.groupBy("publisher").agg(
        *[F.sum(name).alias(name) for name in metrics],
        F.count("area_key").alias("area_count"),
        F.min(F.struct(-F.col("in_area"), "area_key"))["area_key"].alias("main_area"),
    )


def category_quartile_matrix(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Count the journals in each quartile, per category spelling."""
    quartile = F.col("quartile")
    buckets = {label.lower(): quartile == label for label in QUARTILES} | {
        "unranked": quartile.isNull(),
        "other_rank": ~quartile.isin(*QUARTILES),
        "journals": F.lit(True),
    }
    weighted = categories_with_journal_counts(get_distinct_ids(listing), records)
    entries = weighted.select(
        "journals", F.inline("categories").alias("category", "quartile")
    )
    weights = {
        name: F.when(cond, F.col("journals")).otherwise(0)
        for name, cond in buckets.items()
    }
    return entries.groupBy("category").agg(
        *[F.sum(weights[name]).alias(name) for name in buckets]
    )


def category_cooccurrence(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Return the shared journal count and Jaccard similarity of each co-occurring category pair.

    Journals are pre-aggregated by distinct category set, so each set is exploded into pairs once
    regardless of how many journals have it, and every generated pair contributes to the result.
    """
    category_sets = (
        categories_with_journal_counts(get_distinct_ids(listing), records)
        .groupBy(F.sort_array(normalize_names("categories.id")).alias("held"))
        .agg(F.sum("journals").alias("journals"))
    )
    exploded = category_sets.select(
        "*", F.posexplode_outer("held").alias("place", "category_a")
    )
    remaining_categories = F.slice("held", F.col("place") + 2, F.size("held"))
    pairs = (
        exploded.select(
            "category_a",
            F.explode(remaining_categories).alias("category_b"),
            "journals",
        )
        .groupBy("category_a", "category_b")
        .agg(F.sum("journals").alias("shared_journals"))
    )
    category_sizes = exploded.groupBy("category_a").agg(F.sum("journals"))
    pairs = skew_join(
        pairs, category_sizes.toDF("category_a", "size_a"), ["category_a"]
    )
    pairs = skew_join(
        pairs, category_sizes.toDF("category_b", "size_b"), ["category_b"]
    )
    shared_count = F.col("shared_journals")
    jaccard = shared_count / (F.col("size_a") + F.col("size_b") - shared_count)
    return pairs.select(
        "category_a", "category_b", shared_count, jaccard.alias("jaccard")
    )


def language_counts(listing: DataFrame) -> DataFrame:
    """Count total, diamond (no APC) and single-language journals per language."""
    return (
        get_first_versions(filter_valid_ids(listing))
        .select("apc", normalize_names("languages").alias("keys"))
        .select(
            "apc",
            F.size("keys").alias("known"),
            F.explode("keys").alias("language_key"),
        )
        .groupBy("language_key")
        .agg(
            F.count("*").alias("journals"),
            F.count_if(~F.col("apc")).alias("diamond_journals"),
            F.count_if(F.col("known") == 1).alias("sole_language_journals"),
        )
    )


def facet_counts(listing: DataFrame) -> DataFrame:
    """Count journals per combination of licence, APC and seal; null means "any" in subtotals."""
    facets = ("license", "apc", "seal")
    base_counts = get_first_rows(listing, *facets).groupBy(*facets).count()
    return base_counts.cube(*facets).agg(F.sum("count").alias("journals"))
