"""Match journals and records on any ISSN they share.

Joining on whole id strings misses every journal whose ISSNs a ranking service lists in a different
order or with an extra ISSN. These operators recover such journals and measure how many are missed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serialis.functions.identifiers import candidates, extract_issns
from serialis.functions.text import fold, join_list, null_to_empty_array
from serialis.operators.journals import get_distinct_ids, get_first_rows
from serialis.operators.keyed import skew_join
from serialis.operators.records import explode_mentions, usable
from serialis.operators.subjects import (
    AREA_LIST_EXPR,
    CATEGORY_LIST_EXPR,
    MatchStrategy,
    resolve_mentions,
)

# Ways a journal can match a record, from best to worst.
MATCH_CLASSES = ["whole", "piece", "overlap", "none"]


def _record_issns() -> Column:
    return null_to_empty_array(
        F.array_distinct(F.array_compact(F.transform("identifiers", fold)))
    )


def _journal_issns(journal_ids: str = "journal_ids") -> Column:
    return extract_issns(F.lower(journal_ids))


def _key_by_issn(records: DataFrame) -> DataFrame:
    return usable(records).withColumn("ids_key", F.explode(_record_issns()))


def _resolve_mentions_by_issn(keyed: DataFrame) -> DataFrame:
    return resolve_mentions(explode_mentions(keyed))


def _merge_issn_subjects(ids: DataFrame, index: DataFrame) -> DataFrame:
    """Merge the subjects of each journal's ISSNs, collecting one index row per ISSN."""
    matches = skew_join(BY_OVERLAP.keys_of(ids), index, ["ids_key"])
    sorted_mentions_expr = "sort_array(filter(named, m -> m.priority = -source_no))"
    last_per_name_expr = """filter(named, (m, place) -> NOT (
        get(named, place + 1).name <=> m.name
        AND get(named, place + 1).is_category <=> m.is_category
    ))"""
    return (
        matches.groupBy("journal_ids")
        .agg(
            F.expr("min(source_no) AS source_no"),
            F.expr("flatten(collect_list(winners)) AS named"),
        )
        .withColumn("named", F.expr(sorted_mentions_expr))
        .withColumn("winners", F.expr(last_per_name_expr))
        .selectExpr("journal_ids", "source_no", CATEGORY_LIST_EXPR, AREA_LIST_EXPR)
    )


BY_OVERLAP = MatchStrategy(
    _journal_issns, _key_by_issn, _resolve_mentions_by_issn, _merge_issn_subjects
)


def _count_matching_records(ids: DataFrame, records: DataFrame) -> DataFrame:
    """Count the usable records that share an ISSN with each journal, per source.

    Joining journals to records directly would be quadratic for a hot ISSN. Instead, each journal
    uses the pre-aggregated count of its most frequent ISSN and looks up only the ISSN sets of its
    other ISSNs, adding those not already counted under a more frequent one. These lookups are
    deduplicated across journals that have the same most frequent ISSNs.
    """
    journal_keys = ("journal_ids", "source_no")
    issn_sets = (
        usable(records)
        .groupBy("source_no", F.sort_array(_record_issns()).alias("issn_set"))
        .agg(F.count("*").alias("records"))
        .withColumn("ids_key", F.explode_outer("issn_set"))
    )
    issn_totals = issn_sets.groupBy("ids_key", "source_no").agg(
        F.sum("records").alias("records")
    )
    issns_by_frequency = F.sort_array(
        F.collect_list(F.struct("records", "ids_key")), asc=False
    )
    ranked_issns = (
        skew_join(BY_OVERLAP.keys_of(ids), issn_totals, ["ids_key"])
        .groupBy(*journal_keys)
        .agg(issns_by_frequency.alias("ranked"))
        .select("*", F.posexplode("ranked").alias("place", "step"))
    )
    top_issn_counts = ranked_issns.where(F.col("place") == 0).select(
        *journal_keys, "step.records"
    )
    other_issns = ranked_issns.where(F.col("place") > 0).select(
        *journal_keys,
        "step.ids_key",
        F.slice("ranked.ids_key", 1, "place").alias("counted")
    )
    other_issns = other_issns.withColumn("route", F.to_json("counted"))
    lookup_keys = ["source_no", "ids_key", "route"]
    lookups = other_issns.select(*lookup_keys, "counted").distinct()
    additional_counts = (
        skew_join(issn_sets, lookups, ["ids_key", "source_no"])
        .where(~F.arrays_overlap("issn_set", "counted"))
        .groupBy(*lookup_keys)
        .agg(F.sum("records").alias("records"))
    )
    counts = top_issn_counts.unionByName(
        skew_join(other_issns, additional_counts, lookup_keys).select(
            *top_issn_counts.columns
        )
    )
    return counts.groupBy(*journal_keys).agg(F.sum("records").alias("record_count"))


def match_subjects_by_overlap(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Return each journal's subjects and record count from the lowest source sharing an ISSN."""
    ids = get_distinct_ids(listing)
    counts = _count_matching_records(ids, records)
    matched = counts.join(
        BY_OVERLAP.subjects(ids, records), ["journal_ids", "source_no"]
    )
    return matched.withColumnRenamed("source_no", "category_source_no")


def _explode_tagged_keys(id_strings: Column, issns: Column) -> Column:
    """Explode both key types into (``key``, ``is_issn``) rows so a single join can match either."""
    tagged_id_strings = F.transform(
        id_strings, lambda key: F.struct(key.alias("key"), F.lit(False))
    )
    tagged_issns = F.transform(
        issns, lambda key: F.struct(key.alias("key"), F.lit(True))
    )
    return F.inline(F.concat(tagged_id_strings, tagged_issns)).alias("key", "is_issn")


def compute_match_coverage(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Count the journals in each of the ``MATCH_CLASSES``, per journal source."""
    record_keys = (
        usable(records)
        .select(_explode_tagged_keys(F.array("ids_key"), _record_issns()))
        .distinct()
    )
    journal_keys = get_first_rows(listing).select(
        "journal_ids",
        "source_no",
        _explode_tagged_keys(candidates("journal_ids"), _journal_issns()),
    )
    match_rank = (
        F.when(F.isnull("found"), MATCH_CLASSES.index("none"))
        .when(F.col("is_issn"), MATCH_CLASSES.index("overlap"))
        .when(F.col("key") != F.lower("journal_ids"), MATCH_CLASSES.index("piece"))
        .otherwise(MATCH_CLASSES.index("whole"))
    )
    counts = (
        skew_join(
            journal_keys,
            record_keys.withColumn("found", F.lit(True)),
            ["key", "is_issn"],
            "left",
        )
        .groupBy("journal_ids", "source_no")
        .agg(F.get(F.lit(MATCH_CLASSES), F.min(match_rank)).alias("match_class"))
        .groupBy("source_no", "match_class")
        .agg(F.count("*").alias("journals"))
    )
    source_total = F.sum("journals").over(Window.partitionBy("source_no"))
    return counts.withColumn("share", F.col("journals") / source_total)


def find_unmatched_records(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Return records that share no ISSN with any journal, including those without identifiers."""
    journal_issns = (
        get_distinct_ids(listing)
        .select(F.explode(_journal_issns()).alias("issn"))
        .distinct()
    )
    record_cols = ("record_id", "source_no", "identifiers_text")
    record_issns = records.withColumn(
        "identifiers_text", join_list("identifiers")
    ).select(*record_cols, F.explode_outer(_record_issns()).alias("issn"))
    return (
        skew_join(
            record_issns,
            journal_issns.withColumn("found", F.lit(True)),
            ["issn"],
            "left",
        )
        .groupBy(*record_cols)
        .agg(F.count("found").alias("matches"))
        .where(F.col("matches") == 0)
        .select(*record_cols)
    )
