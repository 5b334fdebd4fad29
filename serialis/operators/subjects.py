"""Look up the categories and areas (the *subjects*) of an id string.

Records are aggregated into an index with one row per key before being joined to journals. This
limits join fan-out to one row per journal key, regardless of how many records and journals share
that key. *Keyed* records are usable records with an ``ids_key``.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serialis.functions.identifiers import candidates
from serialis.operators.keyed import (
    aggregate_colocated,
    first_per_key,
    last_per_key,
    skew_join,
    semi_join,
)
from serialis.operators.records import explode_mentions, usable

# Build the sorted category and area arrays from ``winners``, which has one mention per name.
CATEGORY_LIST_EXPR = """
    sort_array(transform(filter(winners, m -> m.is_category), m -> (m.name AS id, m.quartile)))
    AS categories
"""
AREA_LIST_EXPR = "sort_array(filter(winners, m -> NOT m.is_category).name) AS areas"


def resolve_mentions(mentions: DataFrame) -> DataFrame:
    """Return each key's lowest ``source_no`` and that source's last mention per name (``winners``).

    Mentions are deduplicated by name before being collected, so the array size is bounded by the
    number of distinct subjects rather than the number of records.
    """
    dedup_keys = ("ids_key", "is_category", "name")
    order_cols = ("priority", "record_id", "position")
    prioritized = mentions.selectExpr(
        *dedup_keys,
        "-bigint(source_no) AS priority",
        "record_id",
        "position",
        "quartile",
    )
    mention_struct = (
        "struct(is_category, name, priority, record_id, position, quartile)"
    )
    return (
        last_per_key(prioritized, dedup_keys, order_cols)
        .groupBy("ids_key")
        .agg(
            F.expr("max(priority) AS best"),
            F.expr(f"collect_list({mention_struct}) AS named"),
        )
        .selectExpr(
            "ids_key",
            "-best AS source_no",
            "filter(named, m -> m.priority = best) AS winners",
        )
    )


def build_source_index(keyed: DataFrame) -> DataFrame:
    """Return the lowest ``source_no`` per ``ids_key``, which suffices to pick a journal's best key."""
    return keyed.groupBy("ids_key").agg(F.min("source_no").alias("source_no"))


def subject_index(keyed: DataFrame) -> DataFrame:
    """Return the lowest ``source_no`` per ``ids_key``, with its ``categories`` and ``areas``.

    If that source lists a category more than once, the last quartile is kept, even if it is null.
    """
    resolved = resolve_mentions(explode_mentions(keyed))
    return resolved.selectExpr(
        "ids_key", "source_no", CATEGORY_LIST_EXPR, AREA_LIST_EXPR
    )


def build_category_index(keyed: DataFrame) -> DataFrame:
    """Build a cheaper ``subject_index`` with only ``categories``."""
    resolved = resolve_mentions(explode_mentions(keyed).where("is_category"))
    return resolved.selectExpr("ids_key", "source_no", CATEGORY_LIST_EXPR)


def build_area_index(keyed: DataFrame) -> DataFrame:
    """Build a cheaper ``subject_index`` with only ``area_keys``, the distinct lowercased areas."""
    return (
        keyed.selectExpr("ids_key", "source_no", "explode(areas) AS area")
        .where("area IS NOT NULL")
        .groupBy("ids_key", F.expr("lower(area) AS area_key"))
        .agg(F.expr("min(source_no) AS lowest"))
        .groupBy("ids_key")
        .agg(
            F.expr("min(lowest) AS source_no"),
            F.expr("collect_list((lowest, area_key)) AS named"),
        )
        .selectExpr(
            "ids_key",
            "source_no",
            "filter(named, a -> a.lowest = source_no).area_key AS area_keys",
        )
    )


def best_match(
    ids: DataFrame, index: DataFrame, *, keep_unmatched: bool = False
) -> DataFrame:
    """Join each distinct ``journal_ids`` to its best-matching index row.

    The lowest ``source_no`` takes precedence. Ties go to the full id string first, then to its
    individual identifiers in order.
    """
    candidate_keys = ids.select(
        "*", F.posexplode(candidates("journal_ids")).alias("preference", "ids_key")
    )
    order_cols = ["source_no", "preference"]
    matches = skew_join(
        candidate_keys, index, ["ids_key"], "left" if keep_unmatched else "inner"
    )
    if keep_unmatched:
        matches = matches.withColumn("missed", F.isnull("source_no"))
        order_cols = ["missed", *order_cols]
    return first_per_key(matches, ["journal_ids"], order_cols).drop(
        "missed", "preference"
    )


def categories_with_journal_counts(ids: DataFrame, records: DataFrame) -> DataFrame:
    """Return the matched ``build_category_index`` rows, each with its count of ``journals``.

    Reports can weight a category list by this count instead of duplicating it for every journal.
    """
    keyed = usable(records)
    matched = best_match(ids, build_source_index(keyed))
    counts = matched.groupBy("ids_key").agg(F.count("*").alias("journals"))
    return build_category_index(keyed).join(counts, "ids_key")


@dataclass(frozen=True)
class MatchStrategy:
    """Defines how journals are matched to records: each side's join keys and the selection rule.

    ``index`` aggregates keyed records to one row per ``ids_key``; ``match`` joins ids to those rows.
    """

    journal_keys: Callable[[str], Column]
    keyed: Callable[[DataFrame], DataFrame]
    index: Callable[[DataFrame], DataFrame]
    match: Callable[[DataFrame, DataFrame], DataFrame]

    def keys_of(self, ids: DataFrame) -> DataFrame:
        """Explode each id string into one row per candidate join key (``ids_key``)."""
        return ids.withColumn("ids_key", F.explode(self.journal_keys("journal_ids")))

    def ids_reaching(self, ids: DataFrame, records: DataFrame) -> DataFrame:
        """Return the distinct id strings that share a join key with at least one record."""
        matched = semi_join(self.keys_of(ids), self.keyed(records), ["ids_key"])
        return matched.select("journal_ids").distinct()

    def choose(
        self, ids: DataFrame, keyed: DataFrame, *, colocate: bool = False
    ) -> DataFrame:
        """Index the keyed records and match ids to them. ``colocate`` indexes in one shuffle."""
        index = (
            aggregate_colocated(self.index, keyed, "ids_key")
            if colocate
            else self.index(keyed)
        )
        return self.match(ids, index)

    def subjects(
        self,
        ids: DataFrame,
        records: DataFrame,
        *,
        prune: bool = False,
        colocate: bool = False,
    ) -> DataFrame:
        """Return ``source_no``, ``categories`` and ``areas`` for each distinct matched id string.

        ``prune`` first filters out records that share no key with the ids. This is worthwhile when
        the ids are only a subset of the catalogue.
        """
        keyed = self.keyed(records)
        if prune:
            keyed = semi_join(keyed, self.keys_of(ids), ["ids_key"])
        matched = self.choose(ids, keyed, colocate=colocate)
        return matched.select("journal_ids", "source_no", "categories", "areas")


BY_ID_STRING = MatchStrategy(candidates, usable, subject_index, best_match)
