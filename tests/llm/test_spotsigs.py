from pyspark.sql import functions as F

from serialis.llm.spotsigs import (
    MAX_ANCHOR_DISTANCE,
    ANCHOR_WORDS,
    STOP_WORDS,
    compare_versions,
    signature_similarity,
    spot_groups,
    spot_signatures,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    find_similar_pairs,
    compute_component_ids,
    tokenize_words,
)
from tests.support import to_multiset, make_df

COMMON_WORDS = {*ANCHOR_WORDS, *STOP_WORDS}


def chains(text, length=2, distance=1):
    words = [
        word.lower()
        for word in tokenize_words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    ]
    signatures = set()
    for position, word in enumerate(words):
        preceding_words = words[max(position - MAX_ANCHOR_DISTANCE, 0) : position]
        if word in ANCHOR_WORDS or set(preceding_words).isdisjoint(ANCHOR_WORDS):
            content_words = [
                word
                for word in words[position + 1 : position + 99]
                if word not in COMMON_WORDS
            ]
            signatures.add((word, *content_words[distance - 1 :: distance][:length]))
    return signatures


def test_signature_similarity_equals_jaccard_of_word_chains(spark):
    text = generate_text(1, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        text,
        text.upper(),
        apply_random_edits(text, 1, 20),
        f"Home | Log in\n{text}",
    ]
    pairs = [(left, right) for left in texts for right in texts] + [
        (generate_text(2, 50_000), text)
    ]
    signatures_df = make_df(spark, "one string, other string", pairs).select(
        *(spot_signatures(name, 3, 2).alias(name) for name in ("one", "other"))
    )
    signature_cols = F.col("one.signatures"), F.col("other.signatures")
    fingerprints_match = F.expr("one.fingerprint = other.fingerprint")

    expected = []
    for left, right in ([chains(text, 3, 2) for text in pair] for pair in pairs):
        jaccard = len(left & right) / len(left | right) if left or right else 1.0
        expected.append((jaccard, jaccard * (jaccard >= 0.9), left == right))
    assert (
        signatures_df.select(
            signature_similarity(*signature_cols),
            signature_similarity(*signature_cols, 0.9),
            fingerprints_match,
        ).collect()
        == expected
    )


def test_footer_does_not_dominate_signatures_of_text_without_anchors(spark):
    to_cyrillic = str.maketrans("abdefghikmnoprstuv", "абдефгхикмнопрстув")
    footer = " Under the MIT License."
    text, other_text = (
        generate_text(seed, 500).translate(to_cyrillic) for seed in (1, 2)
    )
    texts_df = make_df(
        spark,
        "a string, b string, c string",
        [(text + footer, text, other_text + footer)],
    )
    with_footer, without_footer, unrelated = (
        spot_signatures(name)["signatures"] for name in texts_df.columns
    )
    duplicate_similarity, unrelated_similarity = texts_df.select(
        signature_similarity(with_footer, without_footer),
        signature_similarity(with_footer, unrelated),
    ).first()
    assert duplicate_similarity > 0.95 and unrelated_similarity < 0.05


def test_compares_each_version_with_text_in_same_row(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 400),
        apply_random_edits(generate_text(1, 400), 1, 20),
        generate_text(2, 50_000),
    ]
    rows = [
        (text, other_text, "kept", "old")
        for text, other_text in zip(texts, texts[1:] + texts[:1])
    ] * 2
    input_df = make_df(
        spark, "text string, other string, spots string, near_same string", rows
    )
    versions = {"same": "text", "other": "other"}
    result_rows = compare_versions(input_df, "text", versions).collect()

    assert len(result_rows) == len(rows)
    for row in result_rows:
        left, right = chains(row.text), chains(row.other)
        assert row.near_other == (
            len(left & right) / len(left | right) if left or right else 1.0
        )
        assert (row.fingerprint == row.other_fingerprint) == (left == right)
        assert (row.near_same, row.same_fingerprint, row.spots) == (
            1.0,
            row.fingerprint,
            "kept",
        )
    assert compare_versions(input_df.limit(0), "text", versions).collect() == []


def test_groups_match_brute_force(spark):
    texts = EDGE_CASE_TEXTS * 2
    for size in range(10, 300, 11):
        texts += [
            apply_random_edits(generate_text(size, size), seed, seed * size // 50)
            for seed in range(5)
        ]
    texts += [
        apply_random_edits(generate_text("crowd", 100), seed, seed % 12)
        for seed in range(60)
    ]
    signatures_by_id = dict(enumerate(map(chains, texts)))
    expected = compute_component_ids(
        signatures_by_id, find_similar_pairs(signatures_by_id, 0.8)
    )

    documents_df = make_documents_df(
        spark, [*texts, texts[20], "one"], [*signatures_by_id, 20, None]
    )
    groups_df = spot_groups(documents_df, 0.8, block_bytes=40_000)
    assert to_multiset(groups_df) == to_multiset(
        [*expected.items(), (20, expected[20]), (None, None)]
    )


def test_empty_input_returns_no_groups(spark):
    assert spot_groups(make_documents_df(spark, [])).collect() == []
