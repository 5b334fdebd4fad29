"""Run a table of saved searches as a batch, in one pass over the catalogue.

Searches are equi-joined on the names they filter by. A search with no names matches everything: it
gets a wildcard join key, which every subject has in addition to its own name. That key accounts for
half of all rows, and is split like any other hot key if there are too many searches to broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serialis.functions.conditions import QUARTILES
from serialis.functions.text import (
    fold,
    normalize_names,
    null_to_empty_string,
    null_to_empty_array,
)
from serialis.operators.journals import (
    get_distinct_ids,
    get_first_rows,
    filter_valid_ids,
)
from serialis.operators.keyed import skew_join
from serialis.operators.phrases import find_phrase_matches
from serialis.operators.records import explode_mentions, usable
from serialis.operators.subjects import (
    build_area_index,
    best_match,
    build_category_index,
    subject_index,
)

TEXT_SEARCH_KINDS = ("title", "publisher", "license")

_WILDCARD = "*"


def _distinct_non_null(column: str) -> Column:
    return null_to_empty_array(F.array_distinct(F.array_compact(column)))


def _filter_by_kind(searches: DataFrame, *kinds: str) -> DataFrame:
    return searches.where(F.col("search_kind").isin(*kinds))


def _exact_match_key(column: str) -> Column:
    """Build a prefixed join key that cannot collide with the wildcard."""
    return F.concat(F.lit("="), column)


def _join_on_name_or_wildcard(
    subjects: DataFrame, queries: DataFrame, how: str, *keys: str
) -> DataFrame:
    """Join each subject to the queries whose ``names`` array contains its ``name`` or is empty."""
    keyed_subjects = subjects.withColumn(
        "asked", F.explode(F.array(_exact_match_key("name"), F.lit(_WILDCARD)))
    )
    keyed_queries = queries.withColumn("asked", F.explode_outer("names")).drop("names")
    keyed_queries = keyed_queries.withColumn(
        "asked", F.coalesce(_exact_match_key("asked"), F.lit(_WILDCARD))
    )
    return skew_join(keyed_subjects, keyed_queries, ["asked", *keys], how)


def run_text_searches(searches: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the journals with any row matching each title, publisher or licence search."""
    licenses = F.transform(_distinct_non_null("licenses"), fold)
    search_terms = F.when(F.col("search_kind") == "license", licenses).otherwise(
        F.array("phrase")
    )
    phrases = (
        _filter_by_kind(searches, *TEXT_SEARCH_KINDS)
        .select(
            "search_id",
            F.col("search_kind").alias("field"),
            F.explode_outer(search_terms).alias("phrase"),
        )
        .withColumn("phrase", null_to_empty_string("phrase"))
    )
    return find_phrase_matches(
        filter_valid_ids(listing), "journal_ids", TEXT_SEARCH_KINDS, phrases
    )


def run_subject_searches(searches: DataFrame, records: DataFrame) -> DataFrame:
    """Return the lowercased categories or areas matching each subject search."""
    combinations = (
        explode_mentions(usable(records))
        .where("is_category")
        .select("name", "quartile", F.explode("areas").alias("area"))
        .dropna(subset="area")
        .distinct()
    )
    category, area = F.lower("name"), F.lower("area")
    search_specs = {
        "quartile_categories": (
            _distinct_non_null("quartiles"),
            F.col("quartile"),
            category,
        ),
        "area_categories": (normalize_names("areas"), area, category),
        "category_areas": (normalize_names("categories"), category, area),
    }
    lookup_structs, filter_exprs = [], []
    for kind, (filter_values, match_col, result_col) in search_specs.items():
        lookup_cols = match_col.alias("name"), result_col.alias("name_key")
        lookup_structs.append(F.struct(F.lit(kind).alias("search_kind"), *lookup_cols))
        filter_exprs.append(F.when(F.col("search_kind") == kind, filter_values))
    subjects = combinations.select(F.inline(F.array(*lookup_structs)))
    queries = _filter_by_kind(searches, *search_specs).select(
        "search_id", "search_kind", F.coalesce(*filter_exprs).alias("names")
    )
    matches = _join_on_name_or_wildcard(subjects, queries, "inner", "search_kind")
    return matches.select("search_id", "name_key").distinct()


def _match_searches_to_journals(
    ids: DataFrame, subjects: DataFrame, queries: DataFrame, condition: Column
) -> DataFrame:
    """Evaluate searches once per index key, then join each journal to its key's ``search_ids``.

    Keys matching no search stay in the index, as they can still outrank a journal's other keys.
    """
    search_ids_by_key = (
        _join_on_name_or_wildcard(subjects, queries, "left")
        .groupBy("ids_key", "source_no")
        .agg(F.collect_set(F.when(condition, F.col("search_id"))).alias("search_ids"))
    )
    return best_match(ids, search_ids_by_key).select("journal_ids", "search_ids")


def _explode_category_entries(index: DataFrame) -> DataFrame:
    entries = index.select("*", F.inline_outer("categories")).drop("categories")
    return entries.withColumn("name", F.lower("id"))


def _build_category_queries(searches: DataFrame, kind: str) -> DataFrame:
    quartiles = _distinct_non_null("quartiles")
    has_invalid_quartile = F.size(F.array_except(quartiles, F.lit(list(QUARTILES)))) > 0
    return _filter_by_kind(searches, kind).select(
        "search_id",
        normalize_names("categories").alias("names"),
        normalize_names("areas").alias("asked_areas"),
        F.when(has_invalid_quartile, F.array()).otherwise(quartiles).alias("ranks"),
    )


def _matches_quartile_filter() -> Column:
    is_unfiltered = F.size("ranks") == 0
    return (
        is_unfiltered
        | F.isnull("quartile")
        | F.array_contains("ranks", F.col("quartile"))
    )


def run_category_searches(
    searches: DataFrame, listing: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the journals matching each ``in_categories`` search."""
    matches = _match_searches_to_journals(
        get_distinct_ids(listing),
        _explode_category_entries(build_category_index(usable(records))),
        _build_category_queries(searches, "in_categories"),
        _matches_quartile_filter() | (F.size("ranks") == len(QUARTILES)),
    )
    return matches.select(F.explode("search_ids").alias("search_id"), "journal_ids")


def run_diamond_searches(
    searches: DataFrame, listing: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the journals without an APC that match each ``diamond`` search."""
    index = subject_index(usable(records)).withColumn(
        "area_keys", normalize_names("areas")
    )
    matches_area = (F.size("asked_areas") == 0) | F.arrays_overlap(
        "asked_areas", "area_keys"
    )
    matches = _match_searches_to_journals(
        get_first_rows(listing, "apc").where(~F.col("apc")).select("journal_ids"),
        _explode_category_entries(index),
        _build_category_queries(searches, "diamond"),
        _matches_quartile_filter() & matches_area,
    )
    return matches.select(F.explode("search_ids").alias("search_id"), "journal_ids")


def run_area_license_searches(
    searches: DataFrame, listing: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the journals matching each ``in_areas`` search; the licence may match on any row."""
    queries = _filter_by_kind(searches, "in_areas").select(
        "search_id",
        normalize_names("areas").alias("names"),
        F.transform(_distinct_non_null("licenses"), fold).alias("licenses"),
    )
    subjects = build_area_index(usable(records)).withColumn(
        "name", F.explode_outer("area_keys")
    )
    area_matches = _match_searches_to_journals(
        get_distinct_ids(listing), subjects, queries, F.lit(True)
    )
    journal_licenses = filter_valid_ids(listing).select(
        "journal_ids", F.lower("license").alias("license")
    )
    matches_license = F.exists("licenses", lambda term: F.contains("license", term))
    return (
        skew_join(journal_licenses.distinct(), area_matches, ["journal_ids"])
        .withColumn("search_id", F.explode("search_ids"))
        .join(queries, "search_id")
        .where((F.size("licenses") == 0) | matches_license)
        .select("search_id", "journal_ids")
        .distinct()
    )
