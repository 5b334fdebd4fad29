"""Search text columns for many literal phrases at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from serialis.operators.keyed import first_per_key, skew_join

# Up to this many phrases are inlined in the query plan as literals and evaluated during the scan.
MAX_INLINE_PHRASES = 256

_NGRAM_LENGTH = 4


def _scan_for_phrases(df: DataFrame, key: str, phrases: list[Row]) -> DataFrame:
    """Aggregate each key to one flag per search, so matches are exploded only after the shuffle."""
    predicates: dict[int, Column] = {}
    for search_id, field, phrase in phrases:
        predicate = F.contains(field, F.lit(phrase))
        predicates[search_id] = (
            predicates[search_id] | predicate if search_id in predicates else predicate
        )
    matched_ids = F.array(
        *[
            F.when(F.bool_or(predicate), search_id)
            for search_id, predicate in predicates.items()
        ]
    )
    matches_per_key = df.groupBy(key).agg(
        matched_ids.cast("array<bigint>").alias("hits")
    )
    return matches_per_key.select(
        F.explode_outer("hits").alias("search_id"), key
    ).dropna()


def _join_on_ngrams(
    df: DataFrame, key: str, fields: Sequence[str], phrases: DataFrame
) -> DataFrame:
    def extract_ngrams(length: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length("text") - length + 1, F.lit(1))
        )
        return F.transform(starts, lambda start: F.substr("text", start, length))

    cells = df.unpivot(key, list(fields), "field", "text")
    all_ngrams = F.flatten(
        F.transform(F.sequence(F.lit(0), F.lit(_NGRAM_LENGTH)), extract_ngrams)
    )
    text_ngrams = cells.select("field", "text").distinct()
    text_ngrams = text_ngrams.withColumn(
        "gram", F.explode(F.array_distinct(all_ngrams))
    )
    ngram_length = F.least(F.length("text"), F.lit(_NGRAM_LENGTH))
    phrase_ngrams = phrases.withColumn("text", F.col("phrase"))
    phrase_ngrams = phrase_ngrams.withColumn(
        "gram", F.explode(extract_ngrams(ngram_length))
    ).drop("text")
    ngram_counts = skew_join(
        phrase_ngrams,
        text_ngrams.groupBy("field", "gram").count(),
        ["field", "gram"],
        "left",
    )
    rarest_ngrams = first_per_key(
        ngram_counts, ["search_id", "field", "phrase"], ["count"]
    )
    candidates = skew_join(text_ngrams, rarest_ngrams, ["field", "gram"])
    matches = candidates.where(F.contains("text", "phrase")).select(
        "field", "text", "search_id"
    )
    return skew_join(cells, matches, ["field", "text"]).select("search_id", key)


def find_phrase_matches(
    df: DataFrame,
    key: str,
    fields: Sequence[str],
    phrases: DataFrame,
    most_inline: int = MAX_INLINE_PHRASES,
) -> DataFrame:
    """Return the distinct (``search_id``, key) pairs where a field contains a phrase.

    Matching is case-insensitive. ``phrases`` has ``search_id``, ``field`` and ``phrase`` columns.
    A short list is evaluated in one scan with no join. A longer one uses an equi-join: each phrase
    is joined only to the texts that contain its rarest n-gram, and is then compared in full.
    """
    df = df.select(key, *[F.lower(field).alias(field) for field in fields])
    phrases = phrases.select("search_id", "field", F.lower("phrase").alias("phrase"))
    collected_phrases = phrases.take(most_inline + 1)
    if len(collected_phrases) <= most_inline:
        return _scan_for_phrases(df, key, collected_phrases)
    return _join_on_ngrams(df, key, fields, phrases).distinct()
