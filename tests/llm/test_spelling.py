"""Tests for spelling variant detection. All words and misspellings are synthetic."""

import random
from collections import Counter

import pytest

from serialis.llm.spelling import group_spellings, find_spelling_variants
from serialis.llm.trie_nodes import build_trie_paths
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import to_multiset, make_df
from tests.watching import watching


def is_one_edit_apart(left, right):
    if len(left) == len(right):
        return sum(map(str.__ne__, left, right)) == 1
    shorter, longer = sorted((left, right), key=len)
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def brute_force_corrections(counts, min_count_ratio=10):
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    best_neighbor = {
        word: min(
            neighbors[word],
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=word,
        )
        for word in neighbors
    }
    corrections = {
        word: candidate
        for word, candidate in best_neighbor.items()
        if counts[candidate] >= min_count_ratio * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    ]


def test_trie_nodes_map_one_to_one_to_prefixes():
    rng = random.Random(1)
    words = sorted(
        "".join(rng.choices("ab 😀", k=rng.randrange(6))) for _ in range(300)
    )
    prefixes = [word[:depth] for word in words for depth in range(len(word) + 1)]
    nodes = build_trie_paths(words).nodes.tolist()
    assert len(set(zip(prefixes, nodes))) == len(set(prefixes)) == len(set(nodes))


@pytest.mark.parametrize("words_per_range, dominance", [(25, 10), (10**6, 2)])
def test_groups_match_brute_force(spark, words_per_range, dominance):
    rng = random.Random(words_per_range)
    words = ["".join(rng.choices("aabé😀", k=rng.randrange(9))) for _ in range(900)]
    counts = {word: rng.choice([1, 2, 10, 20, 100, 1000]) for word in words}
    counts |= {"x" * length: 10**length for length in range(1, 19)}
    counts_df = make_df(
        spark, "word string, n long", [*counts.items(), (None, 5), ("void", None)]
    )
    groups_df = group_spellings(
        with_conflicting_columns(counts_df), dominance, words_per_range
    )
    assert to_multiset(groups_df) == to_multiset(
        brute_force_corrections(counts, dominance)
    )


def test_sums_counts_of_duplicate_words(spark):
    rows = [("colour", 10), ("color", 1), ("colour", 10), ("color", 1), ("colon", 3)]
    groups_df = group_spellings(make_df(spark, "word string, n long", rows))
    assert to_multiset(groups_df) == to_multiset(
        brute_force_corrections({"colour": 20, "color": 2, "colon": 3})
    )


def test_counts_all_words_in_long_and_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "x" * 2999,
        "x" * 2999,
        "Über×All-ÜBERALLE1überallĀüberall " * 2,
    ]
    texts += [
        f"{generate_text(1, 200_000, 1100)} {'necessary, ' * 20} NECESARY neccessary",
        "necesary",
    ]
    words = [
        word for text in texts for word in tokenize_words(text, "[a-z\xc0-\xff]{7,}")
    ]
    counts = {word: n for word, n in Counter(words).items() if n >= 2}
    variants_df = find_spelling_variants(
        make_documents_df(spark, texts, [None] * len(texts))
    )
    assert ("necesary", "necessary", "necessary", 2, 1, 20) in to_multiset(variants_df)
    assert to_multiset(variants_df) == to_multiset(brute_force_corrections(counts))


def test_common_prefix_and_suffix_do_not_cause_skew(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    words_df = spark.range(10_000).selectExpr(
        "format_string('common%04dending', id) AS word", "1 AS n"
    )
    with watching(spark) as metrics:
        assert to_multiset(
            group_spellings(words_df, 10, 250).groupBy("n_near").count()
        ) == to_multiset([(36, 10_000)])
    assert metrics.worst_imbalance(1000) < 2


@pytest.mark.parametrize("texts", [[], [None, "short words"]])
def test_returns_no_rows_without_eligible_words(spark, texts):
    assert find_spelling_variants(make_documents_df(spark, texts)).collect() == []
