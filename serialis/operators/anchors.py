"""Substring search for long queries, using an inverted index of winnowed character shingles.

A language has a limited number of trigrams, so even a query's rarest trigram occurs in a fixed
fraction of all texts, and large query batches produce too many candidates. Long shingles remain
selective. In each window of consecutive shingles, the lowest hash is an *anchor* (winnowing). The
choice depends only on that window, so a text that contains a query also has all of its anchors,
and the posting list of any one of them has no false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serialis.operators.keyed import first_per_key, skew_join

SHINGLE_LENGTH = 12
WINNOWING_WINDOW_SIZE = 5
# An anchor found in at most this many texts of an upload is rare, and its count is not stored.
MAX_RARE_ANCHOR_FREQUENCY = 4

# 40-bit hashes are compact to store, and a collision only adds a false positive candidate.
_DROPPED_HASH_BITS = 24


def has_anchors(text_col: str) -> Column:
    """Return whether a text is long enough to have an anchor."""
    return F.length(text_col) >= SHINGLE_LENGTH + WINNOWING_WINDOW_SIZE - 1


def _explode_anchors(df: DataFrame, text_col: str, key_col: str) -> DataFrame:
    """Return each row's ``key_col`` paired with every distinct ``anchor`` of its text."""
    shingles = F.regexp_extract_all(
        text_col, F.lit(f"(?s)(?=(.{{{SHINGLE_LENGTH}}}))."), 1
    )
    hashes = F.transform(
        shingles, lambda shingle: F.shiftright(F.xxhash64(shingle), _DROPPED_HASH_BITS)
    )
    hashed = df.where(has_anchors(text_col)).select(key_col, hashes.alias("hashes"))
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("hashes") - WINNOWING_WINDOW_SIZE + 1, F.lit(1))
    )
    window_minima = F.transform(
        starts,
        lambda start: F.array_min(F.slice("hashes", start, WINNOWING_WINDOW_SIZE)),
    )
    return hashed.select(
        key_col, F.explode(F.array_distinct(window_minima)).alias("anchor")
    )


def build_anchor_postings(texts: DataFrame) -> DataFrame:
    """Return a (``text_id``, ``anchor``) posting for every anchor of each ``text``."""
    return _explode_anchors(texts, "text", "text_id")


def count_frequent_anchors(postings: DataFrame) -> DataFrame:
    """Count the ``texts`` that contain each ``anchor``, omitting rare anchors."""
    counts = postings.groupBy("anchor").agg(F.count("*").alias("texts"))
    return counts.where(F.col("texts") > MAX_RARE_ANCHOR_FREQUENCY)


def extract_query_anchors(queries: DataFrame) -> DataFrame:
    """Return every ``anchor`` of each distinct query (``needle``). Short queries have none."""
    return _explode_anchors(queries.select("needle").distinct(), "needle", "needle")


def select_rarest_anchors(
    query_anchors: DataFrame, anchor_counts: DataFrame
) -> DataFrame:
    """Select the rarest ``anchor`` per ``needle``. Multiple counts for an anchor are summed."""
    total_counts = anchor_counts.groupBy("anchor").agg(F.sum("texts").alias("texts"))
    # Rare anchors have a null count, so they sort first.
    with_counts = skew_join(query_anchors, total_counts, ["anchor"], "left")
    return first_per_key(with_counts, ["needle"], ["texts"]).drop("texts")


def find_candidates(selected_anchors: DataFrame, postings: DataFrame) -> DataFrame:
    """Pair each ``needle`` with the ``text_id`` of every text that contains its selected anchor."""
    return skew_join(postings, selected_anchors, ["anchor"]).select("needle", "text_id")
