"""Fuzzy-match titles to journals without comparing all titles of a publisher.

Titles are bucketed by publisher and length, and compared directly where one side of a bucket is
small. An oversized bucket is split: two edits cannot affect all three segments of a title, so
titles within that distance share a segment at nearly the same position (Li, Deng, Wang and Feng,
"Pass-Join", PVLDB 5(3), 2011). Common phrases like "Journal of the" skew some of the new buckets
too. There, the remaining text must also be within two edits, so it is split recursively. No match
is lost, and the number of comparisons stays linear in the size of the buckets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serialis.functions.identifiers import is_journal_id
from serialis.functions.text import fold
from serialis.operators.journals import get_first_rows
from serialis.operators.keyed import first_per_key, skew_join, union_all
from serialis.sources.workspace import materialize_and_count

MAX_EDIT_DISTANCE = 2
# A bucket is oversized when it holds more than this many titles on both sides of the join.
BUCKET_SIZE_THRESHOLD = 64

_NUM_SEGMENTS = MAX_EDIT_DISTANCE + 1


def _explode_range(name: str, first: Column | int, last: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last))).alias(name)


def _split_buckets(titles: DataFrame) -> DataFrame:
    """Assign each title to one bucket per candidate segment and remove that segment from ``rest``.

    A journal (a row with ``journal_ids``) emits its own segments. A query title, ``surplus``
    characters longer than its candidate journals, emits the substring at every position that
    edits could have shifted those segments to.
    """
    segment_index = F.col("part")
    shift = F.col("shift")
    length_diff = F.col("surplus")
    length = F.length("rest") - length_diff
    start = F.floor(length * segment_index / _NUM_SEGMENTS).cast("int")
    size = F.floor(length * (segment_index + 1) / _NUM_SEGMENTS).cast("int") - start
    max_shift = F.when(F.isnull("journal_ids"), MAX_EDIT_DISTANCE).otherwise(0)
    edits_before = F.abs(shift)
    edits_after = F.abs(length_diff - shift)
    # At least one unedited segment has no more edits on either side than it has segments there.
    within_segment_bounds = (edits_before <= segment_index) & (
        edits_after <= MAX_EDIT_DISTANCE - segment_index
    )
    within_max_distance = edits_before + edits_after <= MAX_EDIT_DISTANCE
    segments = (
        titles.select("*", _explode_range("part", 0, _NUM_SEGMENTS - 1))
        .select("*", _explode_range("shift", -max_shift, max_shift))
        .where(
            F.when(length >= _NUM_SEGMENTS, within_segment_bounds).otherwise(
                within_max_distance
            )
        )
        .withColumns({"begin": start + shift, "size": size})
        .withColumn("end", F.col("begin") + F.col("size"))
        .where(
            (F.col("size") > 0)
            & (F.col("begin") >= 0)
            & (F.col("end") <= F.length("rest"))
        )
    )
    segment_text = F.substr("rest", F.col("begin") + 1, "size")
    remainder = F.concat(F.left("rest", "begin"), F.substr("rest", F.col("end") + 1))
    rebucketed = segments.withColumns(
        {"bucket": F.xxhash64("bucket", segment_index, segment_text), "rest": remainder}
    )
    return rebucketed.select(*titles.columns)


def _flag_oversized_buckets(titles: DataFrame, bucket_size_threshold: int) -> DataFrame:
    """Keep the buckets that contain both journals and queries, and flag the oversized ones."""
    smaller_side = F.least(F.count("journal_ids"), F.count_if(F.isnull("journal_ids")))
    bucket_sizes = titles.groupBy("bucket").agg(smaller_side.alias("smaller_side"))
    matchable_buckets = bucket_sizes.where(F.col("smaller_side") > 0).select(
        "bucket", (F.col("smaller_side") > bucket_size_threshold).alias("crowded")
    )
    return skew_join(titles, matchable_buckets, ["bucket"])


def _compute_edit_distances(titles: DataFrame) -> DataFrame:
    """Compute edit distances between queries and journals in buckets that are not oversized."""
    journals = titles.where(F.isnotnull("journal_ids"))
    columns = ("bucket", "publisher", "title", "journal_ids")
    # A remainder this short can be replaced entirely within the edit limit. The cost is the same
    # for every journal in the bucket, so only the smallest id needs to be compared.
    equivalent_journals = journals.where(
        F.col("crowded") & (F.length("rest") <= MAX_EDIT_DISTANCE)
    )
    candidates = union_all(
        [
            journals.where(~F.col("crowded")).select(*columns),
            first_per_key(
                equivalent_journals.select(*columns), ["bucket"], ["journal_ids"]
            ),
        ]
    ).withColumnRenamed("title", "other")
    queries = titles.where(F.isnull("journal_ids")).select(
        "bucket", "publisher", "title"
    )
    pairs = skew_join(queries, candidates, ["bucket", "publisher"])
    distance = F.levenshtein("title", "other", MAX_EDIT_DISTANCE).alias("distance")
    return pairs.select("publisher", "title", distance, "journal_ids").where(
        F.col("distance") >= 0
    )


def find_nearest_titles(
    queries: DataFrame,
    journals: DataFrame,
    bucket_size_threshold: int = BUCKET_SIZE_THRESHOLD,
) -> DataFrame:
    """Return the nearest ``journal_ids`` and its ``distance`` per (``publisher``, ``title``) query.

    Only journals with the same publisher and within ``MAX_EDIT_DISTANCE`` are considered. Ties are
    broken by the smallest id.
    """
    key_cols = ("publisher", "title")
    journal_titles = journals.groupBy(*key_cols).agg(
        F.min("journal_ids").alias("journal_ids")
    )
    query_titles = (
        queries.select(*key_cols)
        .distinct()
        .select("*", _explode_range("surplus", -MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE))
    )
    titles = journal_titles.withColumn("surplus", F.lit(0)).unionByName(
        query_titles, allowMissingColumns=True
    )
    initial_bucket = F.xxhash64("publisher", F.length("title") - F.col("surplus"))
    titles = titles.withColumns({"bucket": initial_bucket, "rest": F.col("title")})

    levels = []
    while True:
        level, oversized_count = materialize_and_count(
            _flag_oversized_buckets(titles, bucket_size_threshold), F.col("crowded")
        )
        levels.append(level)
        if not oversized_count:
            break
        titles = _split_buckets(level.where("crowded").drop("crowded"))
    return first_per_key(
        _compute_edit_distances(union_all(levels)),
        key_cols,
        ["distance", "journal_ids"],
    )


def match_unidentified_rows(listing: DataFrame) -> DataFrame:
    """Fuzzy-match each row without a valid id to a journal of the same publisher by title."""
    normalized_cols = {name: fold(name) for name in ("publisher", "title")}
    has_match_keys = (F.col("publisher") != "") & (F.col("title") != "")
    unidentified = listing.where(~is_journal_id("journal_ids")).withColumns(
        normalized_cols
    )
    journals = get_first_rows(listing, *normalized_cols).withColumns(normalized_cols)
    nearest = find_nearest_titles(
        unidentified.where(has_match_keys), journals.where(has_match_keys)
    )
    matched = skew_join(
        unidentified.select("row_id", *normalized_cols),
        nearest,
        list(normalized_cols),
        "left",
    )
    return matched.select("row_id", "journal_ids", "distance")
