"""A denormalized lookup table that resolves any id without reading the listing or records.

Each *entry* is keyed by ``entry_key`` and has one of these ``kind`` values:

- ``journal``: an id string and its journal's fields, keyed by a substring join key (``anchor``);
- ``subjects``: the categories and areas of the matching records, keyed by lowercase id string;
- ``category`` or ``area``: the resolved category or area, keyed by lowercase name.

The keys to probe are derived from the request alone, whether it is a full id, a truncated ISSN or a
pasted list.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serialis.functions.identifiers import (
    substring_join_key,
    candidates,
    is_journal_id,
    join_key_contexts,
)
from serialis.functions.text import join_list, list_pieces, null_to_empty_array
from serialis.operators.journals import (
    FIELDS,
    FIELDS_SCHEMA,
    PRECEDENCE_COLUMNS,
    get_first_versions,
)
from serialis.operators.keyed import first_per_key, skew_join
from serialis.operators.lookups import build_id_index
from serialis.operators.names import build_name_index
from serialis.operators.overlap import BY_OVERLAP
from serialis.operators.records import usable
from serialis.operators.subjects import subject_index

ENTRY_SCHEMA = (
    f"entry_key string, kind string, source_no bigint, row_id decimal(38, 0), {FIELDS_SCHEMA}, "
    "categories array<struct<id string, quartile string>>, areas array<string>, "
    "name string, quartile string"
)
_SUBJECT_COLUMNS = ("categories", "areas")


def _prune_id_index(listing: DataFrame) -> DataFrame:
    """Build the id index, keeping only rows that can be the best match for some request.

    Id strings with the same context around a join key match the same requests, so only the first
    by precedence is kept. Even an ISSN shared by a third of the journals keeps only a few rows.
    """
    lowercase_ids = F.lower("journal_ids")
    index = build_id_index(listing).withColumn(
        "around", join_key_contexts(lowercase_ids, "anchor")
    )
    index = index.withColumn("is_whole", F.array_contains("around", lowercase_ids))
    context_cols = ["around", "is_whole"]
    return first_per_key(index, ["anchor", *context_cols], PRECEDENCE_COLUMNS).drop(
        *context_cols
    )


def build_entries(
    listing: DataFrame, records: DataFrame, *, by_overlap: bool = False
) -> DataFrame:
    """Build a catalogue's lookup entries. With ``by_overlap``, journal entries include subjects."""

    def to_entries(df: DataFrame, key: str, kind: str) -> DataFrame:
        return df.withColumnRenamed(key, "entry_key").withColumn("kind", F.lit(kind))

    entry_dfs = [build_name_index(records).withColumnRenamed("name_key", "entry_key")]
    journals = get_first_versions(listing, list_pieces).withColumn(
        "languages", join_list("languages")
    )
    if by_overlap:
        subjects = BY_OVERLAP.subjects(
            listing.select("journal_ids").distinct(), records
        )
        journals = journals.join(subjects.drop("source_no"), "journal_ids", "left")
    else:
        entry_dfs.append(
            to_entries(subject_index(usable(records)), "ids_key", "subjects")
        )
    entry_dfs.append(
        to_entries(
            _prune_id_index(listing).join(journals, "journal_ids"), "anchor", "journal"
        )
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), entry_dfs
    )


def build_probes(requests: DataFrame) -> DataFrame:
    """Expand each distinct non-null ``lookup_id`` into the ``entry_key`` values to probe."""
    is_id = F.col("is_id")
    probes = requests.select("lookup_id").dropna().distinct()
    probes = probes.withColumn("is_id", is_journal_id("lookup_id"))
    candidate_array = F.when(is_id, candidates("lookup_id")).otherwise(
        F.array(F.lower("lookup_id"))
    )
    keys = F.array(
        "candidate",
        F.when(is_id, substring_join_key("candidate")).otherwise(F.col("candidate")),
    )
    probes = probes.select(
        "*", F.posexplode(candidate_array).alias("preference", "candidate")
    )
    return probes.withColumn("entry_key", F.explode(F.array_distinct(keys)))


def resolve_probes(probes: DataFrame, entries: DataFrame) -> DataFrame:
    """Resolve probes like ``entities_by_id``; ``entries`` must cover at least the probed keys."""

    def get_best_match(is_match: Column, *order_by: Column | str) -> Column:
        return F.min(F.when(is_match, F.struct(*order_by)))

    is_id = F.col("is_id")
    kind = F.col("kind")
    candidate = F.col("candidate")
    lowercase_ids = F.lower("journal_ids")
    order_cols = ("source_no", "preference")
    is_partial = (lowercase_ids != candidate).alias("partial")
    is_journal_match = is_id & F.contains(lowercase_ids, candidate)
    is_subject_match = (kind == "subjects") & (F.col("entry_key") == candidate)
    is_name_match = ~is_id & kind.isin("category", "area")
    best_matches = (
        skew_join(probes, entries, ["entry_key"], "left")
        .groupBy("lookup_id")
        .agg(
            get_best_match(
                is_journal_match,
                *order_cols,
                is_partial,
                "row_id",
                *FIELDS,
                *_SUBJECT_COLUMNS,
            ).alias("journal"),
            get_best_match(is_subject_match, *order_cols, *_SUBJECT_COLUMNS).alias(
                "ranking"
            ),
            get_best_match(is_name_match, "kind", "name", "quartile").alias("named"),
        )
    )

    has_journal = F.isnotnull("journal")

    def coalesce_subjects(name: str) -> Column:
        return F.when(
            has_journal,
            null_to_empty_array(F.coalesce(f"journal.{name}", f"ranking.{name}")),
        )

    return best_matches.select(
        "lookup_id",
        F.coalesce("named.kind", F.when(has_journal, "journal"), F.lit("none")).alias(
            "kind"
        ),
        *(f"journal.{name}" for name in FIELDS),
        *(coalesce_subjects(name).alias(name) for name in _SUBJECT_COLUMNS),
        "named.name",
        "named.quartile",
    )
