"""Resolve requested ids to journals, categories or areas in bulk.

Requests have a ``lookup_id`` column. An id that looks like an ISSN or a list of ISSNs is matched as
a substring of the listing's id strings, including malformed ones. Any other id is treated as a name.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serialis.functions.identifiers import (
    substring_join_key,
    candidate_join_keys,
    candidates,
    is_journal_id,
)
from serialis.functions.text import (
    join_list,
    list_items,
    list_pieces,
    normalize_names,
    null_to_empty_array,
)
from serialis.operators.journals import (
    FIELDS,
    VERSION_FIELDS,
    get_first_versions,
    filter_valid_ids,
)
from serialis.operators.keyed import first_per_key, skew_join, semi_join
from serialis.operators.names import build_name_index
from serialis.operators.overlap import BY_OVERLAP
from serialis.operators.records import usable
from serialis.operators.subjects import BY_ID_STRING, MatchStrategy


def _distinct_request_ids(requests: DataFrame) -> DataFrame:
    return requests.select("lookup_id").where(F.isnotnull("lookup_id")).distinct()


def _requested_journal_ids(requests: DataFrame) -> DataFrame:
    return _distinct_request_ids(requests).where(is_journal_id("lookup_id"))


def _explode_anchors(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "anchor", F.explode(candidate_join_keys(F.lower("journal_ids")))
    )


def _join_on_substring(candidates_df: DataFrame, index: DataFrame) -> DataFrame:
    """Join each lowercase ``candidate`` to the index rows whose id string contains it."""
    joined = skew_join(
        index,
        candidates_df.withColumn("anchor", substring_join_key("candidate")),
        ["anchor"],
    )
    return joined.where(F.contains(F.lower("journal_ids"), "candidate")).drop("anchor")


def build_id_index(listing: DataFrame) -> DataFrame:
    """Index id strings by substring join key (``anchor``), with their first row per source."""
    ids = listing.groupBy("journal_ids", "source_no").agg(
        F.min("row_id").alias("row_id")
    )
    return _explode_anchors(ids)


def find_best_id_matches(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Return the best-matching ``journal_ids`` in the id index per distinct ISSN-like request.

    Matches rank by source, then by candidate (the full request before its parts), then exact before
    partial, then by row. Each distinct candidate is reduced to its best match first, which avoids a
    many-to-many join between requests and journals that share a common ISSN.
    """
    candidates_df = _requested_journal_ids(requests).select(
        "lookup_id",
        F.posexplode(candidates("lookup_id")).alias("preference", "candidate"),
    )
    is_partial = F.lower("journal_ids") != F.col("candidate")
    matches = _join_on_substring(
        candidates_df.select("candidate").distinct(), index
    ).withColumn("partial", is_partial)
    best_per_candidate = first_per_key(
        matches, ["candidate"], ["source_no", "partial", "row_id"]
    )
    request_matches = skew_join(candidates_df, best_per_candidate, ["candidate"]).drop(
        "candidate"
    )
    best_per_request = first_per_key(
        request_matches, ["lookup_id"], ["source_no", "preference", "partial", "row_id"]
    )
    return best_per_request.select("lookup_id", "journal_ids")


def lookup_journals(
    requests: DataFrame,
    listing: DataFrame,
    *,
    prune: bool = False,
    colocate: bool = False,
) -> DataFrame:
    """Return the best-matching journal, if any, for each distinct ISSN-like request.

    ``prune`` builds only the matched journals, which is faster when there are few requests.
    ``colocate`` builds them with ``aggregate_colocated``, which is faster when there are many.
    """
    matches = find_best_id_matches(requests, build_id_index(listing))
    rows = semi_join(listing, matches, ["journal_ids"]) if prune else listing
    journals = get_first_versions(rows, list_pieces, colocate=colocate)
    journals = journals.withColumn("languages", join_list("languages"))
    return skew_join(matches, journals, ["journal_ids"]).select("lookup_id", *FIELDS)


def lookup_versions(requests: DataFrame, listing: DataFrame) -> DataFrame:
    """Return every journal version whose id string contains a requested id in full.

    ``languages`` is the sorted set of the version's languages.
    """
    versions = (
        listing.select(
            *VERSION_FIELDS, F.explode_outer(list_pieces("languages")).alias("language")
        )
        .groupBy(*VERSION_FIELDS)
        .agg(F.sort_array(F.collect_set("language")).alias("languages"))
    )
    candidates_df = _requested_journal_ids(requests).withColumn(
        "candidate", F.lower("lookup_id")
    )
    return _join_on_substring(candidates_df, _explode_anchors(versions)).select(
        "lookup_id", *FIELDS
    )


def lookup_names(requests: DataFrame, name_index: DataFrame) -> DataFrame:
    """Return the name index row for each distinct request that matches a category or an area."""
    name_requests = _distinct_request_ids(requests).where(~is_journal_id("lookup_id"))
    return skew_join(
        name_requests.withColumn("name_key", F.lower("lookup_id")),
        name_index,
        ["name_key"],
    )


def _with_subjects(
    journals: DataFrame,
    ids: DataFrame,
    records: DataFrame,
    strategy: MatchStrategy,
    prune: bool,
    colocate: bool,
) -> DataFrame:
    """Join categories and areas to ``journals``, using the only column of ``ids`` as join key."""
    (join_key,) = ids.columns
    ids = ids.distinct().toDF("journal_ids")
    subjects = strategy.subjects(ids, records, prune=prune, colocate=colocate)
    # Many requests can resolve to one id string, but ``lookup_id`` is unique and cannot be skewed.
    if join_key == "lookup_id":
        joined = journals.join(
            subjects.withColumnRenamed("journal_ids", join_key), join_key, "left"
        )
    else:
        joined = skew_join(journals, subjects, [join_key], "left")
    return joined.withColumns(
        {name: null_to_empty_array(name) for name in ("categories", "areas")}
    )


def entities_by_id(
    requests: DataFrame,
    listing: DataFrame,
    records: DataFrame,
    *,
    by_overlap: bool = False,
    prune: bool = False,
    colocate: bool = False,
) -> DataFrame:
    """Return one row per distinct requested id; ``kind`` indicates which other columns apply.

    By default, a journal's subjects are matched on the requested id. With ``by_overlap``, they are
    matched on all ISSNs of the resolved journal.
    """
    journals = lookup_journals(requests, listing, prune=prune, colocate=colocate)
    if by_overlap:
        ids = journals.select("journal_ids")
        strategy = BY_OVERLAP
    else:
        ids = _requested_journal_ids(requests)
        strategy = BY_ID_STRING
    journals = _with_subjects(journals, ids, records, strategy, prune, colocate)
    name_matches = lookup_names(requests, build_name_index(records))
    with_names = _distinct_request_ids(requests).join(name_matches, "lookup_id", "left")
    results = with_names.join(journals, "lookup_id", "left")
    fallback_kind = F.when(F.isnotnull("journal_ids"), "journal").otherwise("none")
    results = results.withColumn("kind", F.nvl("kind", fallback_kind))
    return results.select(
        "lookup_id", "kind", *FIELDS, "categories", "areas", "name", "quartile"
    )


def get_known_ids(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Return all journal id strings, their ISSNs and lowercase subject names as ``lookup_id``."""
    ids = F.array_append(list_items("journal_ids"), F.col("journal_ids"))
    names = normalize_names(F.concat("categories.id", "areas"))
    journal_ids = filter_valid_ids(listing).select(F.explode(ids).alias("lookup_id"))
    return journal_ids.union(usable(records).select(F.explode(names))).distinct()


def resolve_requests(
    requests: DataFrame, id_index: DataFrame, name_index: DataFrame
) -> DataFrame:
    """Add ``kind`` and ``resolved_id`` to every request, given an id index and a name index."""
    journal_matches = find_best_id_matches(requests, id_index).select(
        "lookup_id",
        F.lit("journal").alias("kind"),
        F.col("journal_ids").alias("resolved_id"),
    )
    name_matches = lookup_names(requests, name_index).select(
        "lookup_id", "kind", F.col("name_key").alias("resolved_id")
    )
    results = skew_join(
        requests, journal_matches.unionByName(name_matches), ["lookup_id"], "left"
    )
    return results.fillna({"kind": "none"})


def find_unresolved_ids(
    requests: DataFrame, listing: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the unresolved ids, each with a reason and its number of distinct requests."""
    request_counts = requests.groupBy("lookup_id").agg(
        F.count_distinct("request_id").alias("requests")
    )
    reason = (
        F.when(F.isnull("lookup_id"), "no_id")
        .when(is_journal_id("lookup_id"), "unknown_journal")
        .otherwise("unknown_name")
    )
    unresolved = resolve_requests(
        request_counts, build_id_index(listing), build_name_index(records)
    ).where(F.col("kind") == "none")
    return unresolved.select("lookup_id", reason.alias("reason"), "requests")
