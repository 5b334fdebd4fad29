"""Group spelling variants by mapping rare words to a much more frequent word at edit distance 1.

A word with one letter deleted is encoded as a pair of integers: the node of the prefix before that
letter in the trie of all words, and the node of the suffix after it in the trie of reversed words.
A word with a gap between two letters is encoded the same way. Two words with the same deletion pair
differ by one substitution, and a deletion pair that equals a gap pair indicates an insertion.
Grouping by these pairs therefore finds the exact neighbours, with no candidate verification step.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from serialis.llm.batches import (
    LOWERCASE_TABLE,
    SLICE_BYTES,
    to_list_array,
    from_byte_buffer,
    sizes_to_offsets,
    offsets_to_parent_indices,
    find_runs,
    to_byte_buffer,
    slice_by_text_bytes,
    valid_text,
)
from serialis.llm.trie_nodes import END_OF_WORD, TriePaths, map_paths
from serialis.operators.keyed import skew_join
from serialis.operators.ordering import with_row_number
from serialis.sources.workspace import materialize, release, releasing_steps

WORDS_PER_RANGE = 50_000

# What lies between the prefix and suffix of a pair. Deleting any letter of a run like "ll" gives
# the same word, so only the last letter of the run counts as a deletion.
_GAP, _REPEATED_LETTER, _LAST_LETTER = range(3)
_NO_NODE = -1


def _extract_long_words(texts: pa.Array, min_length: int) -> pa.Array:
    data, offsets = to_byte_buffer(texts)
    data = np.frombuffer(data.tobytes().translate(LOWERCASE_TABLE), np.uint8)
    # In UTF-8, U+00C0 to U+00FF are the two-byte sequences with lead byte 0xC3.
    is_accented = data == 0xC3
    is_letter = (
        ((data >= ord("a")) & (data <= ord("z")))
        | is_accented
        | np.roll(is_accented, 1)
    )
    starts, stops = find_runs(is_letter, offsets)
    words = from_byte_buffer(
        data[is_letter], sizes_to_offsets(stops - starts), pa.string()
    )
    return words.filter(pc.greater_equal(pc.utf8_length(words), min_length))


def count_words(
    documents: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Return each ``word`` that meets ``min_length`` and ``min_count``, with its count ``n``.

    Words are maximal runs of ``[A-Za-z\\u00C0-\\u00FF]`` in the full text; only A-Z is lower-cased.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_text_bytes(batch["text"], 4 * SLICE_BYTES):
                counts = _extract_long_words(
                    batch["text"][row_slice], min_length
                ).value_counts()
                yield pa.record_batch(counts.flatten(), ["word", "n"])

    texts = documents.select(valid_text("text").alias("text"))
    partial_counts = texts.mapInArrow(count_partition, "word string, n long")
    return (
        partial_counts.groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_count)
    )


def _prefix_nodes(words: pa.Table, paths: TriePaths) -> pa.Table:
    # Neighbours diverge in the trie exactly where they differ, so only branching nodes can be the
    # prefix of a matching pair.
    prefixes = to_list_array(
        np.where(paths.is_fork, paths.nodes, _NO_NODE), paths.bounds
    )
    return pa.table(
        {
            "word": pc.utf8_reverse(words["word"]),
            "rank": words["rank"],
            "prefixes": prefixes,
        }
    )


def _node_pairs(reversed_words: pa.Table, paths: TriePaths) -> pa.Table:
    word_indices = offsets_to_parent_indices(paths.bounds)
    positions = np.arange(len(paths.letters))
    reversed_positions = (
        paths.bounds[word_indices] + paths.bounds[word_indices + 1] - 1 - positions
    )
    gap_prefixes = pc.list_flatten(reversed_words["prefixes"]).to_numpy()[
        reversed_positions
    ]
    deletion_prefixes = np.where(
        paths.letters == END_OF_WORD, _NO_NODE, np.roll(gap_prefixes, -1)
    )
    letter_kinds = np.where(
        paths.letters == np.roll(paths.letters, 1), _REPEATED_LETTER, _LAST_LETTER
    )
    pairs = {
        "prefix": np.append(gap_prefixes, deletion_prefixes),
        "suffix": np.tile(paths.nodes, 2),
        "between": np.append(np.full(len(positions), _GAP), letter_kinds).astype(
            np.int8
        ),
        "rank": np.tile(reversed_words["rank"].to_numpy()[word_indices], 2),
    }
    return pa.table(pairs).filter(
        (pairs["prefix"] != _NO_NODE) & np.tile(paths.is_shared, 2)
    )


def _aggregate_neighbours(
    ranked: DataFrame, num_words: int, num_ranges: int
) -> DataFrame:
    """Return ``n_near`` and the ``best`` rank, including its own, per ``rank`` with neighbours.

    Words that share a pair differ by a single letter, so the alphabet size bounds each window
    partition. Window aggregates provide the group size and best rank without a self-join.
    """
    prefix_schema = "word string, rank long, prefixes array<long>"
    pair_schema = "prefix long, suffix long, between byte, rank long"
    prefixes = materialize(
        map_paths(ranked.drop("n"), num_words, num_ranges, _prefix_nodes, prefix_schema)
    )
    pairs = map_paths(prefixes, num_words, num_ranges, _node_pairs, pair_schema)

    between = F.col("between")
    window = Window.partitionBy("prefix", "suffix")
    group_size = F.count("*").over(window)
    best_rank = F.min("rank").over(window)
    gaps, deletions = (
        F.count_if(between == kind).over(window) for kind in (_GAP, _LAST_LETTER)
    )
    pair_stats = pairs.withColumns(
        {"members": group_size, "gaps": gaps, "deletions": deletions, "best": best_rank}
    )
    num_neighbours = (
        F.when(between == _GAP, F.col("deletions"))
        .when(between == _LAST_LETTER, F.col("members") - 1)
        .otherwise(F.col("members") - 1 - F.col("gaps"))
    )
    by_word = pair_stats.where("members > 1").groupBy("rank")
    return by_word.agg(
        F.sum(num_neighbours).alias("n_near"), F.min("best").alias("best")
    )


def _with_roots(word_forms: DataFrame, max_chain_length: int) -> DataFrame:
    """Add each word's ``root`` by resolving chains of ``form`` links with pointer jumping."""
    roots = word_forms.where(F.isnotnull("form")).select(
        "word", F.col("form").alias("root")
    )
    for _ in range(max(max_chain_length - 1, 0).bit_length()):
        joined = skew_join(roots, roots.toDF("root", "beyond"), ["root"], "left")
        roots = materialize(
            joined.select("word", F.coalesce("beyond", "root").alias("root"))
        )
    return word_forms.join(roots, "word", "left").withColumn(
        "root", F.coalesce("root", "word")
    )


def group_spellings(
    words: DataFrame, min_ratio: int = 10, words_per_range: int = WORDS_PER_RANGE
) -> DataFrame:
    """Group spelling variants in a vocabulary of ``word`` values (any script) and counts ``n``.

    Two words are neighbours if they differ by one character insertion, deletion or substitution;
    ``n_near`` is a word's number of neighbours. Its ``form`` is its most frequent neighbour, with
    ties broken by code-point order, provided that neighbour's count ``form_n`` is at least
    ``min_ratio`` times its own. Its ``root`` is the last word in the chain of ``form`` links.
    Counts of duplicate words are summed, so the vocabularies of several corpora can simply be
    unioned. Rows with a null word or without a positive count are dropped.
    """
    if min_ratio <= 1:
        raise ValueError(
            "a form must be commoner than its variants, or they could form a circle"
        )
    words = words.select("word", F.col("n").cast("long")).dropna().where("n > 0")
    with releasing_steps() as keep:
        counts = materialize(words.groupBy("word").agg(F.sum("n").alias("n")))
        ranked = materialize(with_row_number(counts, "rank", [F.desc("n"), "word"]))
        release(counts)
        num_words, max_ratio = ranked.agg(F.count("*"), F.max("n") / F.min("n")).first()
        num_ranges = max(
            num_words // words_per_range,
            words.sparkSession.sparkContext.defaultParallelism,
        )

        neighbours = ranked.join(
            _aggregate_neighbours(ranked, num_words, num_ranges), "rank", "left"
        )
        neighbours = neighbours.withColumn("best", F.coalesce("best", "rank"))
        forms = ranked.selectExpr("rank AS best", "word AS form", "n AS form_n")
        meets_ratio = F.col("form_n") >= F.col("n").cast("decimal(19, 0)") * min_ratio
        form_cols = {
            name: F.when(meets_ratio, F.col(name)) for name in ("form", "form_n")
        }
        word_forms = (
            neighbours.join(forms, "best").withColumns(form_cols).fillna({"n_near": 0})
        )
        word_forms = materialize(word_forms.drop("rank", "best"))

        resolved = _with_roots(
            word_forms, int(math.log(max_ratio or 1, min_ratio) + 1e-9)
        )
        return keep(
            materialize(
                resolved.select("word", "form", "root", "n", "n_near", "form_n")
            )
        )


def find_spelling_variants(
    documents: DataFrame, min_length: int = 7, min_count: int = 2, min_ratio: int = 10
) -> DataFrame:
    """Run ``count_words`` on a corpus's ``text`` column and pass the result to ``group_spellings``.

    Null and empty texts contribute no words, and duplicate rows are counted each time. There is no
    upper limit on text or word length. Empty input produces empty output.
    """
    return group_spellings(count_words(documents, min_length, min_count), min_ratio)
