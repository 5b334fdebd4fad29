"""Substring search using an inverted index of trigrams.

A text can contain a query string (``needle``) only if it has all of the query's trigrams, so
intersecting the posting lists of the rarest few leaves almost no false positives. Posting lists are
split into blocks of consecutive text ids and intersected block by block, which bounds the row size
and spreads common trigrams across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serialis.operators.keyed import skew_join

GRAM_LENGTH = 3
# Reading more posting lists would cost more than the few false positives they eliminate.
MAX_INTERSECTED_LISTS = 3
BLOCK_SIZE = 4096


def _extract_ngrams(column: str, min_length: int) -> Column:
    """Extract the distinct n-grams of ``min_length`` to three characters, one per start position."""
    pattern = f"(?s)(?=(.{{{min_length},{GRAM_LENGTH}}}))."
    return F.array_distinct(F.regexp_extract_all(column, F.lit(pattern), 1))


def _is_short_query() -> Column:
    return F.length("needle") < GRAM_LENGTH


def build_posting_lists(texts: DataFrame) -> DataFrame:
    """Build a posting list per ``gram`` and ``block``, with text id offsets stored in ``places``.

    The shorter n-grams at the end of a ``text`` are indexed too, including the empty string, so any
    substring of fewer than three characters is a prefix of one of its n-grams.
    """
    postings = texts.select(
        F.expr(f"text_id DIV {BLOCK_SIZE} AS block"),
        F.expr(f"smallint(text_id % {BLOCK_SIZE}) AS place"),
        F.explode(F.array_append(_extract_ngrams("text", 1), "")).alias("gram"),
    )
    offsets = F.sort_array(F.collect_list("place"))
    return postings.groupBy("gram", "block").agg(offsets.alias("places"))


def build_ngram_dictionary(postings: DataFrame) -> DataFrame:
    """Count the ``texts`` containing each ``gram``, with one row per prefix (``term``) of it."""
    counts = postings.groupBy("gram").agg(F.sum(F.size("places")).alias("texts"))
    prefixes = [F.left("gram", F.lit(length + 1)) for length in range(GRAM_LENGTH)]
    return counts.withColumn("term", F.explode(F.array_distinct(F.array(*prefixes))))


def extract_query_terms(queries: DataFrame) -> DataFrame:
    """Explode each distinct ``needle`` into ``term`` rows: its trigrams, or itself if too short."""
    terms = F.when(_is_short_query(), F.array("needle")).otherwise(
        _extract_ngrams("needle", GRAM_LENGTH)
    )
    return queries.select("needle").distinct().withColumn("term", F.explode(terms))


def select_posting_lists(terms: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Select the ``grams`` whose posting lists to intersect for each ``needle``, rarest first.

    A short query gets one row for every n-gram it is a prefix of. A query with a trigram that is not
    in the index gets no rows. The dictionary may contain several partial counts for an n-gram.
    """
    doc_freqs = dictionary.groupBy("term", "gram").agg(F.sum("texts").alias("texts"))
    term_stats = skew_join(terms, doc_freqs, ["term"], "left")
    short_queries = (
        term_stats.where(_is_short_query())
        .dropna()
        .select("needle", F.array("gram").alias("grams"))
    )
    grams_by_freq = F.sort_array(F.collect_list(F.struct("texts", "gram")))["gram"]
    long_queries = (
        term_stats.where(~_is_short_query())
        .groupBy("needle")
        .agg(F.slice(grams_by_freq, 1, MAX_INTERSECTED_LISTS).alias("grams"))
    )
    # An unindexed trigram has a null count, so it sorts first.
    return short_queries.unionByName(long_queries.where("grams[0] IS NOT NULL"))


def candidates(query_grams: DataFrame, postings: DataFrame) -> DataFrame:
    """Return each ``needle`` with every candidate ``text_id`` from its selected posting lists."""

    def with_gram(df: DataFrame, rank: int) -> DataFrame:
        gram = F.coalesce(F.get("grams", rank), F.get("grams", 0))
        return df.withColumn("gram", gram)

    def explode_text_ids(df: DataFrame) -> DataFrame:
        exploded = df.select("needle", "block", F.explode("places").alias("place"))
        return exploded.selectExpr("needle", f"block * {BLOCK_SIZE} + place AS text_id")

    def join_first_postings(df: DataFrame) -> DataFrame:
        return skew_join(postings, with_gram(df, 0), ["gram"])

    intersected = join_first_postings(query_grams.where(~_is_short_query()))
    other_postings = postings.withColumnRenamed("places", "others")
    for rank in range(1, MAX_INTERSECTED_LISTS):
        joined = skew_join(
            with_gram(intersected, rank), other_postings, ["gram", "block"]
        )
        intersected = joined.withColumn(
            "places", F.array_intersect("places", "others")
        ).drop("others")
        intersected = intersected.where(F.size("places") > 0)
    # Union a short query's posting lists per block, so they stay arrays instead of one row per text.
    merged_offsets = F.array_distinct(F.flatten(F.collect_list("places"))).alias(
        "places"
    )
    unioned = (
        join_first_postings(query_grams.where(_is_short_query()))
        .groupBy("needle", "block")
        .agg(merged_offsets)
    )
    return explode_text_ids(intersected).unionByName(explode_text_ids(unioned))
