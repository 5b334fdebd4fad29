import random
from itertools import pairwise

import pytest

from serialis.llm.license_notices import PHRASES, TEMPLATES
from serialis.llm.licenses import find_matching_blocks, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    tokenize_words,
)
from tests.support import to_multiset

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_prefilters_drop_no_matching_blocks(spark, threshold):
    rng, notices = random.Random(5), list(TEMPLATES)
    texts = EDGE_CASE_TEXTS + [
        f"{generate_text(seed, seed)}\n{apply_random_edits(' '.join(rng.sample(notices, 2)), seed, seed % 4)} end"
        for seed in range(150)
    ]
    bigrams_by_template = {
        template: set(pairwise(tokenize_words(template, WORD_PATTERN)))
        for template in TEMPLATES
    }
    expected = []
    for doc_id, text in enumerate(texts):
        bigrams = list(pairwise(tokenize_words(text, WORD_PATTERN)))
        for start in range(0, len(bigrams), 32):
            for template, template_bigrams in bigrams_by_template.items():
                containment = len(
                    template_bigrams.intersection(bigrams[start : start + 64])
                ) / len(template_bigrams)
                if containment >= threshold:
                    expected.append(
                        (doc_id, start, template, TEMPLATES[template], containment)
                    )

    assert threshold in {match[-1] for match in expected}
    assert to_multiset(
        find_matching_blocks(make_documents_df(spark, texts), threshold=threshold)
    ) == to_multiset(expected)


def test_scan_matches_hand_computed_results(spark):
    no_match = (0, None, None, "", "", 0.0)
    both_labels = "cc-by,reserved"
    cases = [
        (None, (0, *no_match)),
        ("", (0, *no_match)),
        ("not all rights", (3, *no_match)),
        ("reserved; écc by, cc\u00a0by", (4, *no_match)),
        (
            "ALL rights\nreserved. CC-BY cc_by",
            (7, 3, 0, 5, both_labels, both_labels, 1.0),
        ),
        ("Under CC BY-NC 4.0.", (6, 1, 1, 1, "cc-by", "cc-by,cc-by-nc", 1.0)),
        (
            "Used under the\nApache License, version 2.0",
            (8, *no_match[:4], "apache-2.0", 6 / 7),
        ),
        (
            "word " * 500_000 + "cc by",
            (500_002, 1, 500_000, 500_000, "cc-by", "cc-by", 1.0),
        ),
    ]
    doc_ids = [None, 1, 2, 3, 4, 4, 4, 5]
    scans_df = scan_licenses(
        make_documents_df(spark, [text for text, _ in cases] * 2, doc_ids * 2)
    )
    assert to_multiset(scans_df) == to_multiset(
        [(doc_id, *scan) for doc_id, (_, scan) in zip(doc_ids, cases)] * 2
    )


def test_short_license_name_matches_only_contiguous_words(spark):
    texts = [
        "Photo CC BY 4.0. Hosted by NC State University",
        "SPDX-License-Identifier: BSD-3-Clause",
    ]
    scans_df = scan_licenses(make_documents_df(spark, texts)).select(
        "doc_id", "base_labels", "labels"
    )
    assert to_multiset(scans_df) == to_multiset([(0, "cc-by", "cc-by"), (1, "", "bsd")])


def test_phrase_positions_match_brute_force(spark):
    rng, expected = random.Random(2), []
    fragments = [
        "CC",
        "by",
        "all rights",
        "reserved",
        "general-public",
        "License",
        "é",
        "nc",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    for doc_id, text in enumerate(texts):
        words = tokenize_words(text, WORD_PATTERN)
        label_by_position = {
            start: label
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        position_bounds = min(label_by_position, default=None), max(
            label_by_position, default=None
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(label_by_position),
                *position_bounds,
                ",".join(sorted({*label_by_position.values()})),
            )
        )
    assert to_multiset(
        scan_licenses(make_documents_df(spark, texts)).drop("labels", "score")
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
