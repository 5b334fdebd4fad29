"""Tests for secret detection and redaction. All credentials are fake and grant no access."""

import hashlib
import random
import re
import string
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from serialis.llm import jobs
from serialis.llm.batches import sizes_to_offsets
from serialis.llm.crf import OUTSIDE, TAGS, forward_backward, viterbi
from serialis.llm.secret_examples import inject_synthetic_secrets
from serialis.llm.secret_scan import (
    TAGGED_KIND,
    find_secrets,
    redact_secrets,
    train_tagger,
)
from serialis.llm.tables import read_corpus
from serialis.sources.tables import table_path
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import to_multiset, read_dicts

RULES = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_rule_based_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def random_alphanumeric(seed, length):
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def enumerate_tag_sequences(emissions, transitions):
    for tags in product(TAGS, repeat=len(emissions)):
        tag_pairs = list(pairwise([OUTSIDE, *tags, OUTSIDE]))
        score = sum(map(transitions.item, tag_pairs)) + sum(
            map(emissions.item, enumerate(tags))
        )
        yield score, tags, tag_pairs


@pytest.fixture(scope="module")
def tagger(spark, sample_dir):
    return train_tagger(read_corpus(spark, sample_dir).where("doc_id < 500"))


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    offsets = sizes_to_offsets(rng.integers(0, 7, 40))
    emissions = rng.normal([3, 0, 0], 3, (offsets[-1], 3))
    transitions = rng.normal(size=(3, 3))
    best_sequences = [
        max(enumerate_tag_sequences(emissions[slice(*bounds)], transitions))[1]
        for bounds in pairwise(offsets)
    ]
    assert viterbi(emissions, transitions, offsets).tolist() == [
        tag for tags in best_sequences for tag in tags
    ]


def test_forward_backward_matches_brute_force():
    rng, lengths = np.random.default_rng(1), [1, 4, 2]
    emissions = rng.normal(size=(3, 5, 3))
    transitions = rng.normal(size=(3, 3))
    is_token = np.arange(5) < np.array(lengths)[:, None]
    expected_marginals = np.zeros((3, 5, 3))
    expected_transition_counts = np.zeros((3, 3))
    for row, length in enumerate(lengths):
        sequences = list(enumerate_tag_sequences(emissions[row, :length], transitions))
        normalizer = sum(np.exp(score) for score, _, _ in sequences)
        for score, tags, tag_pairs in sequences:
            expected_marginals[row, range(length), tags] += np.exp(score) / normalizer
            np.add.at(
                expected_transition_counts,
                tuple(zip(*tag_pairs)),
                np.exp(score) / normalizer,
            )
    marginals, transition_counts = forward_backward(emissions, transitions, is_token)
    assert np.allclose(
        marginals[is_token], expected_marginals[is_token]
    ) and np.allclose(transition_counts, expected_transition_counts)


def test_tagger_detects_held_out_secrets_with_few_false_positives(tagger, sample_dir):
    texts = [
        row["text"]
        for row in read_dicts(sample_dir, "documents")
        if row["doc_id"] >= 500
    ]
    clean_texts = [text for text in texts if not find_rule_based_spans(text)]
    injected_texts, true_spans = zip(
        *(
            inject_synthetic_secrets(text, [], 10**6 + seed)
            for seed, text in enumerate(clean_texts)
        )
    )
    predicted_spans = tagger.spans(pa.array(injected_texts))
    true_positives = sum(
        len(set(predicted) & set(expected))
        for predicted, expected in zip(predicted_spans, true_spans)
    )
    assert true_positives > 0.9 * sum(
        map(len, true_spans)
    ) and true_positives > 0.9 * sum(map(len, predicted_spans))
    assert sum(map(bool, tagger.spans(pa.array(clean_texts)))) <= len(clean_texts) / 200


def test_tagger_generalizes_to_unseen_formats_and_contexts(tagger):
    keys = [
        prefix + random_alphanumeric(seed, 30)
        for seed, prefix in enumerate(["pat_", "dop_v1_", "SG.", ""] * 10)
    ]
    texts = [
        f"{generate_text(key, 40)} é😀 login “{key}” {generate_text(key, 9)}"
        for key in keys
    ]
    detected = [
        any(
            key[-30:] in text[start:end] and " " not in text[start:end]
            for start, end in spans
        )
        for key, text, spans in zip(keys, texts, tagger.spans(pa.array(texts)))
    ]
    assert sum(detected) >= 0.9 * len(keys)


def test_job_returns_all_rule_based_spans_for_edge_case_rows(spark, tmp_path):
    rng = random.Random(8)
    fragments = [
        "token",
        "API_key",
        "paſſwd",
        "toKen",
        ":",
        "=",
        " ",
        '"',
        "é😀",
        "abc12",
        "AKIA",
        "Z" * 8,
    ]
    texts = [
        "".join(rng.choices([*fragments, "0f" * 6], k=rng.randrange(30)))
        for _ in range(600)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"{generate_text(1, 300_000)} password={random_alphanumeric(1, 12)}",
    ]
    doc_ids = [None, 1, 1, *range(3, len(texts))]
    make_documents_df(spark, texts, doc_ids).write.parquet(
        table_path(tmp_path, "documents")
    )

    def build_expected_row(doc_id, text):
        spans = find_rule_based_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind, *_ in RULES]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    assert to_multiset(
        (
            *row[:5],
            ",".join(
                span
                for span in row.spans.split(",")
                if not span.startswith(TAGGED_KIND)
            ),
        )
        for row in jobs.secret_spans(spark, tmp_path).collect()
    ) == to_multiset(map(build_expected_row, doc_ids, texts))


def test_finds_and_redacts_rule_based_and_tagged_spans(spark, tagger):
    filler = generate_text(3, 30)
    hex_digits = "0f" * 16
    key = f"ghp_{random_alphanumeric(2, 36)}"
    text = f'é {filler} token = "{hex_digits}" {filler} {key} end'
    documents_df = make_documents_df(spark, [text, None])
    secret_row, null_row = documents_df.select(
        find_secrets("text", tagger), redact_secrets("text", tagger)
    ).collect()
    assert [(span.kind, text[span.start : span.end]) for span in secret_row[0]] == [
        ("assign", f'token = "{hex_digits}'),
        ("hex", hex_digits),
        (TAGGED_KIND, key),
    ]
    assert secret_row[
        1
    ] == f'é {filler} [SECRET]" {filler} [SECRET] end' and null_row == ([], "")


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(table_path(tmp_path, "documents"))
    assert jobs.secret_spans(spark, tmp_path).collect() == []
