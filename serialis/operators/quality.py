"""Data quality checks for input that is dropped, suspect or silently overridden."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serialis.functions.conditions import QUARTILES
from serialis.functions.identifiers import (
    SINGLE_ISSN_PATTERN,
    is_journal_id,
    extract_issns,
    repair_id_string,
)
from serialis.functions.text import (
    fold,
    is_yes_or_no,
    null_to_empty_string,
    null_to_empty_array,
    trim,
)
from serialis.operators.journals import (
    FLAG_FIELDS,
    PRECEDENCE_COLUMNS,
    VERSION_FIELDS,
    get_distinct_ids,
    get_first_rows,
    filter_valid_ids,
    with_journal_ids,
)
from serialis.operators.keyed import last_per_key, skew_join
from serialis.operators.records import explode_mentions, usable


def _with_validation_result(
    df: DataFrame, errors: Mapping[str, Column], warnings: Mapping[str, Column]
) -> DataFrame:
    checks = {**errors, **warnings}
    violations = F.array_compact(
        F.array(*[F.when(checks[code], code) for code in sorted(checks)])
    )
    has_error = reduce(operator.or_, errors.values()).eqNullSafe(True)
    return df.withColumns({"valid": ~has_error, "violations": violations})


def check_journal_rows(raw_rows: DataFrame) -> DataFrame:
    """Validate raw journal rows, adding ``journal_ids``, sorted ``violations`` and ``valid``.

    A row is invalid only if it has no usable id, since it can never identify a journal. All other
    violations are warnings.
    """
    ids = F.col("journal_ids")
    errors = {"no_id": ids == "", "bad_id": ~is_journal_id(ids) & (ids != "")}
    required_fields = ("title", "languages", "license")
    blank_checks = {
        f"blank_{name}": trim(null_to_empty_string(name)) == ""
        for name in required_fields
    }
    flag_checks = {f"unclear_{name}": ~is_yes_or_no(name) for name in ("apc", "seal")}
    return _with_validation_result(
        with_journal_ids(raw_rows), errors, blank_checks | flag_checks
    )


def check_category_records(records: DataFrame) -> DataFrame:
    """Add sorted ``violations`` and ``valid``. Missing values are errors, malformed ones warnings."""
    errors = {
        "no_identifiers": F.size(null_to_empty_array("identifiers")) == 0,
        "no_categories": F.size(null_to_empty_array("categories")) == 0,
        "no_areas": F.size(null_to_empty_array("areas")) == 0,
        "null_identifier": F.exists("identifiers", F.isnull),
        "null_category": F.exists("categories.id", F.isnull),
        "null_area": F.exists("areas", F.isnull),
    }
    warnings = {
        "odd_identifier": F.exists(
            "identifiers", lambda issn: ~issn.rlike(SINGLE_ISSN_PATTERN)
        ),
        "odd_quartile": F.exists(
            "categories.quartile", lambda quartile: ~quartile.isin(*QUARTILES)
        ),
    }
    return _with_validation_result(records, errors, warnings)


def suggest_id_repairs(listing: DataFrame) -> DataFrame:
    """Return suggested ``repaired_ids`` and an ``outcome`` for each row with a malformed id.

    The outcome is ``known_journal`` if the repaired id matches an existing journal, ``new_journal``
    if it does not, and ``beyond_repair`` if no id can be recovered.
    """
    malformed = listing.where(
        ~is_journal_id("journal_ids") & (F.col("journal_ids") != "")
    )
    repairs = malformed.select(
        "row_id",
        "journal_ids",
        F.nullif(repair_id_string("journal_ids"), F.lit("")).alias("repaired_ids"),
    )
    known_ids = (
        get_distinct_ids(listing).toDF("repaired_ids").withColumn("known", F.lit(True))
    )
    outcome = (
        F.when(F.isnull("repaired_ids"), "beyond_repair")
        .when(F.col("known"), "known_journal")
        .otherwise("new_journal")
    )
    joined = skew_join(repairs, known_ids, ["repaired_ids"], "left")
    return joined.select(*repairs.columns, outcome.alias("outcome"))


def find_source_conflicts(listing: DataFrame) -> DataFrame:
    """Find fields with conflicting values across a journal's rows, and the value that is kept."""
    fields = [name for name in VERSION_FIELDS if name != "journal_ids"]

    def count_distinct_values(name: str) -> Column:
        if name in FLAG_FIELDS:
            return (F.min(name) != F.max(name)).cast("long") + 1
        return F.count_distinct(name)

    distinct_counts = (
        filter_valid_ids(listing)
        .groupBy("journal_ids")
        .agg(
            F.count_distinct("source_no").alias("source_count"),
            *[count_distinct_values(name).alias(f"{name}_values") for name in fields],
        )
    )
    field_structs = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.col(f"{name}_values").alias("value_count"),
            "source_count",
            F.col(name).cast("string").alias("kept_value"),
        )
        for name in fields
    ]
    journals = get_first_rows(listing, *fields).join(distinct_counts, "journal_ids")
    unpivoted = journals.select("journal_ids", F.inline(F.array(*field_structs)))
    return unpivoted.where(F.col("value_count") > 1)


def shared_issns(listing: DataFrame) -> DataFrame:
    """Find ISSNs that belong to multiple journals and therefore make lookups ambiguous."""
    return (
        get_first_rows(listing, "title")
        .withColumn("issn", F.explode(extract_issns("journal_ids")))
        .groupBy("issn")
        .agg(
            F.count("*").alias("journal_count"),
            F.count_distinct(fold("title")).alias("title_count"),
            F.min_by("journal_ids", F.struct(*PRECEDENCE_COLUMNS)).alias(
                "first_journal_ids"
            ),
        )
        .where(F.col("journal_count") > 1)
    )


def quartile_conflicts(records: DataFrame) -> DataFrame:
    """Find conflicting quartiles per source, id string and category, and the one that is kept."""
    keys = ("source_no", "ids_key", "category")
    order_cols = ("record_id", "position")
    entries = (
        explode_mentions(usable(records))
        .where(F.col("is_category") & (F.col("ids_key") != ""))
        .withColumnRenamed("name", "category")
        .select(*keys, "quartile", *order_cols)
    )
    return (
        last_per_key(entries, [*keys, "quartile"], order_cols)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("quartile_count"),
            F.max_by("quartile", F.struct(*order_cols)).alias("winning_quartile"),
        )
        .where(F.col("quartile_count") > 1)
    )
