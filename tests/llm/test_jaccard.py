import random

import pyarrow as pa
import pytest

from serialis.llm import linking
from serialis.llm.jaccard import drop_near_duplicates, jaccard_groups, jaccard_pairs
from serialis.llm.shingles import Shingler
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    shingle_set,
    find_similar_pairs,
    compute_component_ids,
    number_to_word,
)
from tests.support import to_multiset


def generate_near_duplicate_texts():
    """Generate texts of varying length with variants above and below the similarity threshold.

    Also includes a chain of successive edits and a large cluster of near duplicates.
    """
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "TWO\twords"]
    for num_words in range(8, 150, 7):
        base_text = generate_text(num_words, num_words)
        texts += [base_text, f"{base_text} more", f"{base_text} and more still"]
        texts += [
            apply_random_edits(base_text, seed, 1 + num_words // 50)
            for seed in range(3)
        ]
    texts.append(generate_text("chain", 300))
    for step in range(25):
        texts.append(apply_random_edits(texts[-1], step, 4))
    texts += [
        apply_random_edits(generate_text("crowd", 120), seed, seed % 5)
        for seed in range(90)
    ]
    texts += [
        f"{generate_text('footer', 60)} {generate_text(seed, seed)}"
        for seed in range(1, 40)
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "size, threshold, block_bytes", [(3, 0.9, 40_000), (5, 0.8, 1 << 20)]
)
def test_groups_match_brute_force(spark, size, threshold, block_bytes):
    long_text = generate_text("long", 30_000)
    texts = [
        *generate_near_duplicate_texts(),
        long_text,
        apply_random_edits(long_text, 1, 100),
    ]
    shingle_sets = {
        doc_id: shingle_set(text, size) for doc_id, text in enumerate(texts)
    }
    edges = [
        *find_similar_pairs(dict(list(shingle_sets.items())[:-2]), threshold),
        list(shingle_sets)[-2:],
    ]
    expected = [
        (doc_id, len(shingle_sets[doc_id]), component_id)
        for doc_id, component_id in compute_component_ids(shingle_sets, edges).items()
    ]

    documents_df = make_documents_df(
        spark, [*texts, texts[0], "one"], [*shingle_sets, 0, None]
    )
    groups_df = jaccard_groups(documents_df, size, threshold, block_bytes).drop(
        "first_copy_id"
    )
    assert to_multiset(groups_df) == to_multiset(
        [*expected, expected[0], (None, 1, None)]
    )


def test_emits_each_similar_pair_of_distinct_shingle_sets_once(spark):
    texts = generate_near_duplicate_texts()
    min_id_by_shingles = {
        shingle_set(text, 2): doc_id
        for doc_id, text in reversed(list(enumerate(texts)))
    }
    expected = find_similar_pairs(
        {doc_id: shingles for shingles, doc_id in min_id_by_shingles.items()}, 0.75
    )

    pairs_df, membership_df = jaccard_pairs(
        make_documents_df(spark, texts), 2, 0.75, block_bytes=60_000
    )
    assert 0.75 in expected.values()
    assert to_multiset(pairs_df) == to_multiset(
        (*pair, similarity) for pair, similarity in expected.items()
    )
    assert membership_df.count() == len(texts)


def test_large_cluster_is_connected_with_linear_work(spark, monkeypatch):
    row_counts = []
    original_compare_tiles = linking._compare_tiles

    def spy_compare_tiles(members_df, *args):
        row_counts.append(members_df.count())
        return original_compare_tiles(members_df, *args)

    monkeypatch.setattr(linking, "_compare_tiles", spy_compare_tiles)
    texts = [apply_random_edits(generate_text(1, 150), seed, 1) for seed in range(1500)]
    groups_df = jaccard_groups(make_documents_df(spark, texts), block_bytes=30 * 4096)
    assert to_multiset(groups_df.select("component_id")) == to_multiset(
        [(0,)] * len(texts)
    )
    assert sum(row_counts) <= 3 * len(texts)


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    text = generate_text(1, 200)
    texts = [
        apply_random_edits(text, 1, 1),
        text,
        text,
        text,
        "other",
        None,
        None,
        text,
    ]
    documents_df = make_documents_df(spark, texts, [9, 4, 4, 5, 6, 7, 8, None])
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        [(4,), (6,), (7,), (8,), (None,)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_similarity_matrix_is_exact_for_rare_and_common_shingles():
    rng = random.Random(2)
    texts = [
        " ".join(number_to_word(int(rng.expovariate(0.1))) for _ in range(40))
        for _ in range(60)
    ]
    matrix = Shingler(1, 0.3).similarities(pa.array(texts))
    expected = find_similar_pairs(
        {row: shingle_set(text, 1) for row, text in enumerate(texts)}, 0.3
    )
    assert {
        pair: matrix[pair] for pair in zip(*matrix.nonzero()) if pair[0] < pair[1]
    } == expected


@pytest.mark.parametrize("size, threshold", [(0, 0.8), (5, 0), (5, 1.1)])
def test_rejects_invalid_parameters(size, threshold):
    with pytest.raises(ValueError):
        Shingler(size, threshold)
