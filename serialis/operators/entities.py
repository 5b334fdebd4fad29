"""Build journal entities: one row per journal, with its languages, categories and areas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serialis.functions.text import join_list, list_items, null_to_empty_array
from serialis.operators.journals import (
    get_distinct_ids,
    get_first_versions,
    filter_valid_ids,
)
from serialis.operators.keyed import semi_join
from serialis.operators.subjects import BY_ID_STRING, MatchStrategy


def build_journal_entities(
    listing: DataFrame,
    records: DataFrame,
    *,
    any_row: Column | None = None,
    subjects: Sequence[Column] = (),
    matching: MatchStrategy = BY_ID_STRING,
    colocate: bool = False,
) -> DataFrame:
    """Build one entity per journal, optionally filtered by row and subject conditions.

    ``any_row`` must match at least one row of the journal; the returned values still come from its
    first row. Each condition in ``subjects`` must match at least one element of ``categories`` or
    ``areas``, and the arrays are returned unfiltered. Put the most selective condition first. The
    conditions prune the id strings before any rows or records are aggregated. With ``colocate``,
    the aggregations use ``aggregate_colocated``.
    """
    filtered_listing = listing if any_row is None else listing.where(any_row)
    if subjects:
        listing_ids = filter_valid_ids(filtered_listing).select("journal_ids")
        ids = matching.ids_reaching(listing_ids, records.where(subjects[0]))
    else:
        ids = get_distinct_ids(filtered_listing)
    has_filters = any_row is not None or bool(subjects)
    rows = (
        semi_join(listing, ids, ["journal_ids"])
        if has_filters
        else filter_valid_ids(listing)
    )

    subjects_df = matching.subjects(
        ids, records, prune=has_filters, colocate=colocate
    ).drop("source_no")
    entities = get_first_versions(rows, colocate=colocate).join(
        subjects_df, "journal_ids", "left"
    )
    for condition in subjects:
        entities = entities.where(condition)
    return entities.withColumns(
        {name: null_to_empty_array(name) for name in ("categories", "areas")}
    )


def flatten_journals(journals: DataFrame) -> DataFrame:
    """Flatten journals to scalar columns for spreadsheets and CSV exports."""
    return journals.select(
        "journal_ids",
        join_list(list_items("journal_ids")).alias("ids_text"),
        "title",
        join_list("languages").alias("languages"),
        "publisher",
        "seal",
        "license",
        "apc",
    )


def flatten_subjects(journals: DataFrame) -> DataFrame:
    """Return the child table of ``flatten_journals``: one row per category or area of a journal."""

    def build_subject_struct(kind: str, name: Column, quartile: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), name.alias("name"), quartile.alias("quartile")
        )

    subject_structs = F.concat(
        F.transform(
            "categories",
            lambda x: build_subject_struct("category", x["id"], x["quartile"]),
        ),
        F.transform(
            "areas",
            lambda x: build_subject_struct("area", x, F.lit(None).cast("string")),
        ),
    )
    return journals.select("journal_ids", F.inline(subject_structs))
