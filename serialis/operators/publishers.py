"""Group spelling variants of each publisher under a canonical name.

Spellings that differ only in case, spacing, punctuation, accents, "&" for "and", a leading "The" or
a legal form normalize to the same name. A name is treated as a misspelling of a more frequent name
one edit away if

* both appear with the same ISSN, or
* it is rare and the edit is a typo: a deleted, doubled or transposed letter.

A substitution or other insertion requires a shared ISSN, since distinct publishers often differ by
only that. Misspellings map only to names that are not misspellings, so corrections never chain.
"""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serialis.functions.identifiers import linkable_issns
from serialis.functions.text import fold, trim
from serialis.operators.keyed import skew_join
from serialis.operators.profiles import MISSING_MARKERS
from serialis.sources.workspace import materialize

# Legal-form suffixes that may appear at the end of a company name.
LEGAL_FORMS = (
    "ltd limited inc incorporated llc llp plc corp co pty pvt gmbh ag kg sa sl srl spa sarl bv nv"
).split()


def _strip_accents(text: Column) -> Column:
    """Remove composed and decomposed accents from lowercase Latin, Greek and Cyrillic text."""
    letters = filter(
        str.islower, map(chr, (*range(0xC0, 0x500), *range(0x1E00, 0x2000)))
    )
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0] for letter in letters
    }
    accented = "".join(
        letter for letter, base in base_letters.items() if base != letter
    )
    combining_marks = "".join(map(chr, range(0x300, 0x370)))
    return F.translate(
        text, accented + combining_marks, "".join(map(base_letters.get, accented))
    )


def _normalized_name() -> Column:
    """Normalize the publisher to letters and digits, or use the folded text if none remain."""
    suffixes = "|".join(r"\.?".join(form) for form in LEGAL_FORMS)
    suffix_pattern = rf"(?<![\s,])(?:[\s,]++(?:and\s++)?(?:{suffixes})\.?){{1,3}}\z"
    cleaned = F.replace(_strip_accents(fold("publisher")), F.lit("&"), F.lit(" and "))
    normalized = F.regexp_replace(
        cleaned, rf"\Athe\s|{suffix_pattern}|[^\p{{L}}\p{{M}}\p{{N}}]", ""
    )
    return F.coalesce(F.nullif(normalized, F.lit("")), fold("publisher")).alias("name")


def _score_spellings(publisher_rows: DataFrame) -> DataFrame:
    """Return each ``publisher`` with its ``row_count``, normalized ``name`` and ``plausibility``.

    Plausibility breaks ties between equally frequent spellings. It prefers words used by many
    publishers ("Press" over "Pres"), then spellings with no missing letter, then shorter spellings.
    """
    counts = publisher_rows.groupBy("publisher").agg(F.count("*").alias("row_count"))
    tokens = F.split(F.regexp_replace(trim("publisher"), r"(?i)\Athe\s+", ""), r"\s+")
    words = counts.withColumn("word", F.explode_outer(tokens))
    word_counts = words.groupBy("word").agg(F.count("*").alias("users"))
    collapsed_length = F.length(F.regexp_replace("name", r"(.)\1++", "$1"))
    return (
        skew_join(words, word_counts, ["word"])
        .groupBy("publisher", "row_count")
        .agg(F.sum(F.col("users") - 1).alias("familiarity"))
        .select("*", _normalized_name())
        .withColumn(
            "plausibility",
            F.array("familiarity", collapsed_length, -F.length("publisher")),
        )
    )


def _delete_char(column: str, pos: Column) -> Column:
    return F.overlay(column, F.lit(""), pos, F.lit(1))


def _places(column: str) -> Column:
    """Return every character position, plus one past the end where deletion is a no-op."""
    return F.sequence(F.lit(1), F.length(column) + 1)


def _typo_variants_at(pos: Column) -> list[Column]:
    """Return ``other`` with the character at ``pos`` deleted, swapped with the next, or doubled."""
    bigram = F.substr("other", pos, F.lit(2))
    transposed = F.overlay("other", F.reverse(bigram), pos, F.lit(2))
    doubled = F.overlay("other", F.left(bigram, F.lit(1)), pos, F.lit(0))
    return [_delete_char("other", pos), transposed, doubled]


def _is_typo() -> Column:
    return F.exists(
        _places("other"), lambda pos: F.col("name").isin(*_typo_variants_at(pos))
    )


def _rename_as_other(names: DataFrame) -> DataFrame:
    return names.withColumnsRenamed({"name": "other", "standing": "other_standing"})


def _find_typo_pairs(
    names: DataFrame, max_rare_ratio: float, min_name_length: int
) -> DataFrame:
    """Pair each rare name with every name it could be a typo of, by joining on hashed variants."""
    typo_hashes = F.transform(
        _places("other"), lambda pos: F.array(*map(F.xxhash64, _typo_variants_at(pos)))
    )
    targets = _rename_as_other(names).where(F.length("other") >= min_name_length)
    targets = targets.withColumn("origin", F.xxhash64("other"))
    variants = targets.select(
        "origin", F.explode(F.array_distinct(F.flatten(typo_hashes))).alias("slip")
    )
    (median_rows,) = names.agg(F.median("standing.rows")).first()
    max_rare_rows = F.greatest(
        F.lit(median_rows), max_rare_ratio * F.col("other_standing.rows")
    )
    # Force a sort-merge join: the planner estimates no more variants than names and would broadcast.
    matches = names.withColumn("slip", F.xxhash64("name")).join(
        variants.hint("merge"), "slip"
    )
    pairs = matches.join(targets.hint("merge"), "origin").drop("slip", "origin")
    return pairs.where(F.col("standing.rows") <= max_rare_rows)


def _find_shared_issn_pairs(names: DataFrame, name_issns: DataFrame) -> DataFrame:
    """Pair names that share an ISSN and match after deleting at most one character from each."""
    shared_issns = name_issns.groupBy("issn").count().where(F.col("count") > 1)
    candidates = skew_join(
        skew_join(name_issns, shared_issns, ["issn"], "left_semi"), names, ["name"]
    )
    deletion_hashes = F.transform(
        _places("name"), lambda pos: F.xxhash64(_delete_char("name", pos))
    )
    candidates = candidates.withColumn(
        "form", F.explode(F.array_distinct(deletion_hashes))
    )
    return candidates.join(
        _rename_as_other(candidates).hint("merge"), ["issn", "form"]
    ).drop("issn", "form")


def _select_best_corrections(pairs: DataFrame) -> DataFrame:
    """Map each misspelled ``name`` to the highest-ranked ``other`` name that qualifies."""
    is_single_edit = (F.levenshtein("name", "other", 1) == 1) | _is_typo()
    accepted = materialize(
        pairs.where((F.col("standing") < F.col("other_standing")) & is_single_edit)
    )
    unchained = accepted.join(
        accepted.select(F.col("name").alias("other")), "other", "left_anti"
    )
    return unchained.groupBy("name").agg(F.max("other_standing")["name"].alias("other"))


def group_spellings(
    listing: DataFrame, max_rare_ratio: float = 0.05, min_name_length: int = 10
) -> DataFrame:
    """Return one row per ``publisher`` spelling, with its group's ``canonical_publisher``.

    The canonical spelling is the most frequent in the group. ``row_count`` counts the spelling's
    rows; ``group_rows`` and ``group_spellings`` are group totals. Blanks and missing-value markers
    such as ``N/A`` are excluded.

    A name is rare if its row count is at most the median, or at most ``max_rare_ratio`` times the
    other name's. Names shorter than ``min_name_length`` are correction targets only when an ISSN is
    shared, because they are often acronyms in which every letter matters.
    """
    publisher_rows = listing.where(~trim("publisher").isin(*MISSING_MARKERS))
    spellings = materialize(_score_spellings(publisher_rows))
    rank_key = F.struct(F.sum("row_count").alias("rows"), F.max("plausibility"), "name")
    names = spellings.groupBy("name").agg(rank_key.alias("standing"))
    issns = F.explode(linkable_issns(F.split("journal_ids", ","))).alias("issn")
    name_issns = (
        publisher_rows.select(_normalized_name(), "journal_ids")
        .select("name", issns)
        .distinct()
    )
    typo_pairs = _find_typo_pairs(names, max_rare_ratio, min_name_length)
    corrections = _select_best_corrections(
        typo_pairs.unionByName(_find_shared_issn_pairs(names, name_issns))
    )

    corrected = skew_join(spellings, corrections, ["name"], "left").select(
        "publisher",
        "row_count",
        "plausibility",
        F.coalesce("other", "name").alias("house"),
    )
    spelling_rank = F.struct("row_count", "plausibility", "publisher")
    groups = corrected.groupBy("house").agg(
        F.max(spelling_rank)["publisher"].alias("canonical_publisher"),
        F.sum("row_count").alias("group_rows"),
        F.count("*").alias("group_spellings"),
    )
    return skew_join(corrected, groups, ["house"]).select(
        "publisher", "canonical_publisher", "row_count", "group_rows", "group_spellings"
    )
