"""Convert category records between nested and flat schemas.

A *record* holds a journal's ``identifiers``, its ``categories`` with quartiles and its ``areas``,
plus ``source_no`` and ``record_id``. An *assignment* is the flat form: one row per record, category
entry and area.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serialis.functions.text import SEPARATOR, join_list


def usable(records: DataFrame) -> DataFrame:
    """Keep records with a category and an area, adding the lowercased id string as ``ids_key``."""
    is_complete = (
        "array_max(categories.id) IS NOT NULL AND array_max(areas) IS NOT NULL"
    )
    return records.where(is_complete).withColumn(
        "ids_key", F.lower(join_list("identifiers"))
    )


def explode_mentions(usable_records: DataFrame) -> DataFrame:
    """Explode each record into one row (a *mention*) per category entry and one per area.

    Adds ``name``, ``is_category``, ``quartile`` and ``position`` to the record's columns. Unlike
    assignments, the row count grows with the sum of the two array sizes, not their product.
    """
    explode_expr = "posexplode(categories.id || areas) AS (position, name)"
    mentions = usable_records.selectExpr("*", explode_expr).where("name IS NOT NULL")
    return mentions.selectExpr(
        "*",
        "position < size(categories) AS is_category",
        "get(categories, position).quartile AS quartile",
    )


def to_assignments(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten records, keeping nulls and duplicates. Empty categories or areas yield no rows."""
    entries = records.select(
        *extra_cols,
        F.concat(F.lit("cat-"), "record_id").alias("internal_id"),
        join_list("identifiers").alias("journal_ids"),
        "areas",
        F.posexplode("categories").alias("cat_pos", "entry"),
    )
    return entries.select("*", F.posexplode("areas").alias("area_pos", "area")).select(
        *extra_cols,
        "internal_id",
        "cat_pos",
        "area_pos",
        "journal_ids",
        F.col("entry.id").alias("category"),
        "entry.quartile",
        "area",
    )


def from_assignments(assignments: DataFrame) -> DataFrame:
    """Convert flat assignments to single-entry records for use in a catalogue.

    ``row_no`` must increase in storage order, because it determines which quartile is the latest.
    """
    return assignments.select(
        "source_no",
        F.col("row_no").alias("record_id"),
        F.split("journal_ids", SEPARATOR).alias("identifiers"),
        F.array(F.struct(F.col("category").alias("id"), "quartile")).alias(
            "categories"
        ),
        F.array("area").alias("areas"),
    )
