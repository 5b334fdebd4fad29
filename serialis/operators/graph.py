"""Convert journals to and from a graph of (``subject``, ``predicate``, ``object_value``) triples."""

from collections.abc import Mapping
from itertools import accumulate
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serialis.operators.journals import FIELDS, FLAG_FIELDS
from serialis.operators.keyed import skew_join, semi_join

# Graph vocabulary: the journal class and the predicate for each field.
TYPE_PREDICATE = "rdf:type"
JOURNAL_CLASS = "schema:Periodical"
PREDICATES = {
    "journal_ids": "schema:identifier",
    "title": "schema:name",
    "languages": "schema:inLanguage",
    "publisher": "schema:publisher",
    "seal": "schema:hasDOAJSeal",
    "license": "schema:license",
    "apc": "schema:hasAPC",
}
SUBJECT_PREFIX = "journal-"

# Approximate limit on the values collected into one row, per subject and property.
MAX_COLLECTED_VALUES = 1_000

_PROPERTIES = [*PREDICATES.values(), TYPE_PREDICATE]
# Matches subjects that encode their lineage: delivery number, optional source number and row id.
_SUBJECT_PATTERN = rf"\A{SUBJECT_PREFIX}(\d+)-(?:(-?\d{{1,10}})-)?(-?\d{{1,28}})\z"
_ROWS_PER_SOURCE = 2 * 10**28
_UNNUMBERED_SORT_KEY = 2**63 - 1


def _is_journal_type_triple() -> Column:
    return (F.col("predicate") == TYPE_PREDICATE) & (
        F.col("object_value") == JOURNAL_CLASS
    )


def with_subjects(listing: DataFrame, prefix: str = SUBJECT_PREFIX) -> DataFrame:
    """Add a ``subject`` column built from the prefix and ``row_id``."""
    return listing.withColumn("subject", F.concat(F.lit(prefix), "row_id"))


def with_delivery_subjects(listing: DataFrame, delivery_prefix: str) -> DataFrame:
    """Add a ``subject`` column built from the delivery prefix, ``source_no`` and ``row_id``."""
    suffix = F.concat_ws("-", "source_no", "row_id")
    return listing.withColumn("subject", F.concat(F.lit(delivery_prefix), suffix))


def next_subject_prefix(triples: DataFrame) -> str:
    """Return ``journal-<n>-``, where ``n`` is the highest stored delivery number plus one."""
    delivery_no = F.regexp_extract("subject", rf"\A{SUBJECT_PREFIX}(\d+)-", 1)
    max_delivery_no = F.max(
        F.struct(F.length(delivery_no), delivery_no.alias("digits"))
    )["digits"]
    (digits,) = triples.where(delivery_no != "").agg(max_delivery_no).first()
    next_delivery_no = int(digits or 0) + 1
    return f"{SUBJECT_PREFIX}{next_delivery_no:0{len(digits or '')}d}-"


def to_triples(journals: DataFrame) -> DataFrame:
    """Unpivot each row into eight triples for its ``subject``: the type and the seven fields."""
    properties = journals.select(
        "subject",
        F.lit(JOURNAL_CLASS).alias(TYPE_PREDICATE),
        *[
            F.col(field).cast("string").alias(predicate)
            for field, predicate in PREDICATES.items()
        ],
    )
    return properties.unpivot("subject", None, "predicate", "object_value")


def has_distinct_subjects(journals: DataFrame) -> bool:
    """Check that ``subject`` is unique, so ``to_triples`` won't emit duplicates or merge rows."""
    return journals.groupBy("subject").count().where(F.col("count") > 1).isEmpty()


def _assign_grid_cells(
    triples: DataFrame, most_gathered: int, eager: bool
) -> DataFrame:
    """Add a grid ``cell`` so that each combination of a subject's values occurs in exactly one.

    Each property's values are hashed into enough buckets to hold about ``most_gathered`` values
    each. A cell is a combination of one bucket per property, and each triple is replicated to every
    cell that includes its bucket. Subjects within the limit use only cell 0. If ``eager`` is set
    and no subject exceeds the limit, the triples are returned unchanged, without a ``cell`` column.
    """
    count_exprs = [
        f"count_if(predicate = '{predicate}')" for predicate in PREDICATES.values()
    ]
    bucket_counts = [
        F.expr(f"greatest(1, ceil({count} / {most_gathered}))") for count in count_exprs
    ]
    strides = F.array(*accumulate([*bucket_counts, F.lit(1)], mul, initial=F.lit(1)))
    oversized = triples.groupBy("subject").agg(strides.alias("strides"))
    oversized = oversized.where("array_max(strides) > 1")
    if eager and oversized.isEmpty():
        return triples

    position_expr = f"int(array_position(array{tuple(_PROPERTIES)}, predicate))"
    with_strides = skew_join(triples, oversized, ["subject"], "left").selectExpr(
        *triples.columns,
        f"nvl(strides[{position_expr} - 1], 1) AS stride",
        f"nvl(strides[{position_expr}], 1) AS span",
        "nvl(array_max(strides), 1) AS cells",
    )
    bucket_expr = "pmod(xxhash64(object_value), span DIV stride)"
    cell_expr = (
        f"other DIV stride * span + {bucket_expr} * stride + other % stride AS cell"
    )
    replicate_expr = "explode(sequence(0, cells DIV (span DIV stride) - 1)) AS other"
    return with_strides.selectExpr("*", replicate_expr).selectExpr(
        *triples.columns, cell_expr
    )


def _pivot_properties(triples: DataFrame) -> DataFrame:
    keys = triples.drop("predicate", "object_value").columns
    # Repartition first: triples are unordered, so map-side aggregation would barely reduce them.
    by_subject = triples.repartition(*keys).groupBy(*keys)
    collected = by_subject.agg(
        F.collect_set(F.struct("predicate", "object_value")).alias("facts")
    )

    def get_field_values(field: str) -> Column:
        field_facts = F.filter(
            "facts", lambda fact: fact["predicate"] == PREDICATES[field]
        )
        return field_facts["object_value"].alias(field)

    journals = collected.where(F.array_contains("facts.predicate", TYPE_PREDICATE))
    pivoted = journals.select("subject", *map(get_field_values, FIELDS))
    return pivoted.select("subject", *[F.explode(name).alias(name) for name in FIELDS])


def _cast_field(field: str, value: Column) -> Column:
    return value == "true" if field in FLAG_FIELDS else value


def from_triples(
    triples: DataFrame,
    where: Mapping[str, Column] | None = None,
    most_gathered: int = MAX_COLLECTED_VALUES,
    *,
    eager: bool = False,
) -> DataFrame:
    """Pivot triples into journal rows, one per ``subject`` and combination of field values.

    Journals with a missing property are dropped. ``where`` maps fields to filter conditions, which
    are pushed down to the triple scan so that only matching subjects are pivoted. ``eager`` checks
    for oversized subjects immediately and, if there are none, avoids one shuffle of all triples.
    """
    filtered = triples.select("subject", "predicate", "object_value")
    filtered = filtered.where(
        F.col("predicate").isin(*PREDICATES.values()) | _is_journal_type_triple()
    )
    for field, condition in (where or {}).items():
        is_field = F.col("predicate") == PREDICATES[field]
        with_value = filtered.withColumn(
            field, _cast_field(field, F.col("object_value"))
        )
        candidates = with_value.where(~is_field | condition).drop(field)
        filtered = semi_join(
            candidates, with_value.where(is_field & condition), ["subject"]
        )
    journals = _pivot_properties(_assign_grid_cells(filtered, most_gathered, eager))
    return journals.withColumns(
        {flag: _cast_field(flag, F.col(flag)) for flag in FLAG_FIELDS}
    )


def with_field(triples: DataFrame) -> DataFrame:
    """Add a ``field`` column holding each triple's journal field name, ``type`` or ``other``."""
    field = F.when(_is_journal_type_triple(), "type")
    for name, predicate in PREDICATES.items():
        field = field.when(F.col("predicate") == predicate, name)
    return triples.withColumn("field", field.otherwise("other"))


def star_join(triples: DataFrame) -> DataFrame:
    """Rebuild journals like ``from_triples``, using one join per field.

    Expects distinct triples with the column added by ``with_field``. Prefer this for a table that
    is partitioned by field and bucketed by subject: each triple is read once, with no shuffle or
    aggregation.
    """
    journals = triples.where(F.col("field") == "type").select("subject")
    for field in FIELDS:
        value = _cast_field(field, F.col("object_value")).alias(field)
        field_values = triples.where(F.col("field") == field).select("subject", value)
        journals = journals.join(field_values, "subject")
    return journals


def with_subject_precedence(journals: DataFrame) -> DataFrame:
    """Add precedence columns parsed from ``subject``, since a graph has no row order.

    Subjects with only a row number sort first, then the others by delivery, source and row.
    """
    delivery, source, row = (
        F.regexp_extract("subject", _SUBJECT_PATTERN, group) for group in (1, 2, 3)
    )
    source_offset = F.nvl(source.try_cast("int"), F.lit(0)) * F.expr(
        f"{_ROWS_PER_SOURCE}BD"
    )
    numeric_suffix = F.regexp_extract("subject", r"\d*\z", 0).try_cast("bigint")
    row_id = F.coalesce(
        source_offset + row.try_cast("decimal(28, 0)"),
        numeric_suffix,
        F.lit(_UNNUMBERED_SORT_KEY),
    )
    precedence_cols = {
        "source_no": F.nvl(delivery.try_cast("int"), F.lit(0)),
        "row_id": row_id,
    }
    return journals.withColumns(precedence_cols)


def to_listing(triples: DataFrame) -> DataFrame:
    """Convert triples to a listing so that the graph can be used as a journal source."""
    return with_subject_precedence(from_triples(triples))


def find_missing_journals(listing: DataFrame, triples: DataFrame) -> DataFrame:
    """Return the distinct listing rows missing from the graph, each with its lowest ``row_id``."""
    listing_rows = listing.groupBy(*FIELDS).agg(F.min("row_id").alias("row_id"))
    graph_rows = from_triples(triples).select(*FIELDS).distinct()
    return listing_rows.join(graph_rows, list(FIELDS), "left_anti")


def audit_properties(triples: DataFrame) -> DataFrame:
    """Report missing properties, which drop a journal, and multi-valued ones, which fan it out.

    Untyped subjects are audited too: an upload may have stopped before it wrote their type.
    """
    required_predicates = [TYPE_PREDICATE, *PREDICATES.values()]
    count_cols = [
        F.count_if(F.col("predicate") == name).alias(name)
        for name in required_predicates
    ]
    is_journal = F.bool_or(_is_journal_type_triple()).alias("is_journal")
    counts = triples.distinct().groupBy("subject").agg(is_journal, *count_cols)
    problem = F.when(F.col("value_count") == 0, "missing").otherwise("multiple")
    return (
        counts.where(F.col("is_journal") | (F.col(TYPE_PREDICATE) == 0))
        .unpivot("subject", required_predicates, "predicate", "value_count")
        .where(F.col("value_count") != 1)
        .withColumn("problem", problem)
    )


def reconcile(triples: DataFrame, listing: DataFrame) -> DataFrame:
    """Count the distinct rows per id string in the graph, the listing and both; add a status."""
    graph_rows = from_triples(triples).select(*FIELDS, F.lit(True).alias("in_graph"))
    listing_rows = listing.select(*FIELDS, F.lit(False).alias("in_graph"))
    versions = (
        graph_rows.unionByName(listing_rows)
        .where(F.col("journal_ids") != "")
        .groupBy(*FIELDS)
        .agg(
            F.bool_or("in_graph").alias("stored"),
            (~F.bool_and("in_graph")).alias("delivered"),
        )
    )
    in_both = F.col("stored") & F.col("delivered")
    status = (
        F.when(~F.bool_or("delivered"), "store_only")
        .when(~F.bool_or("stored"), "rows_only")
        .when(F.bool_and(in_both), "same")
        .otherwise("different")
    )
    return versions.groupBy("journal_ids").agg(
        F.count_if("stored").alias("stored_versions"),
        F.count_if("delivered").alias("delivered_versions"),
        F.count_if(in_both).alias("common_versions"),
        status.alias("status"),
    )
