"""Tests for toxicity scoring. All insults and their obfuscated forms are synthetic."""

import random

import pyarrow as pa
import pytest

from serialis.llm.lexicon import Lexicon, fold
from serialis.llm.toxicity import TOXICITY_THRESHOLD, assess_toxicity, learn_lexicon
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    make_labels_df,
    generate_text,
)

LEXICON = Lexicon(
    {"loser": 1.0, "idiot*": 0.8, "idiotic": 0.9, "trash": 0.5, "shut up": 0.6},
    ["trash can"],
)


def assess(text, lexicon=LEXICON):
    return lexicon.assess(pa.array([text]))[0].as_py()


def find_matched_terms(text):
    return [match["term"] for match in assess(text)["matches"]]


@pytest.mark.parametrize(
    "disguise",
    [
        "LOSER!",
        "l0s3r",
        "1o$er",
        "lоsеr",
        "ｌｏｓｅｒ",
        "lo\u200bser",
        "“𝐥𝐨𝐬𝐞𝐫”",
        "loser$$$",
    ],
)
def test_matches_obfuscated_terms(disguise):
    assert find_matched_terms(f"what a {disguise} today") == ["loser"]


def test_fold_preserves_numbers_and_accents():
    assert fold("Año 2014,  costs $5!") == "año 2014 costs 5"


def test_terms_match_whole_words_stems_and_phrases():
    assert find_matched_terms("closer losers trashed") == []
    assert find_matched_terms("Idiots! Shut\n up, idiotic loser loser") == [
        "idiot*",
        "shut up",
        "idiotic",
        "loser",
        "loser",
    ]


def test_matches_agree_with_brute_force():
    weights = {"a": 0.1, "ab*": 0.2, "a b": 0.3, "b a*": 0.4, "abc": 0.5, "b b b": 0.6}
    exceptions = ["c a", "a b c"]
    rng = random.Random(6)

    def matches_at(entry, words, start):
        text = " ".join(words[start : start + len(entry.split())])
        return text.startswith(entry[:-1]) if entry.endswith("*") else text == entry

    def is_covered_by_exception(term, words, start):
        stop = start + len(term.split())
        return any(
            matches_at(phrase, words, phrase_start)
            for phrase in exceptions
            for phrase_start in range(max(stop - len(phrase.split()), 0), start + 1)
        )

    lexicon = Lexicon(weights, exceptions)
    for _ in range(500):
        words, expected = (
            rng.choices(["a", "b", "c", "ab", "abc"], k=rng.randrange(12)),
            [],
        )
        for start in range(len(words)):
            matched_terms = [term for term in weights if matches_at(term, words, start)]
            if matched_terms := [
                term
                for term in matched_terms
                if not is_covered_by_exception(term, words, start)
            ]:
                expected.append(
                    {
                        "term": matched_terms[-1],
                        "weight": weights[matched_terms[-1]],
                        "word_no": start,
                    }
                )
        assert assess(" ".join(words), lexicon)["matches"] == expected


def test_exception_suppresses_only_matches_within_its_span():
    (match,) = assess("The trash  can is full, you trash")["matches"]
    assert match == {"term": "trash", "weight": 0.5, "word_no": 6}


def test_score_decreases_with_length_and_text_is_not_truncated():
    scores = [
        assess(f"{generate_text(1, num_words)} loser")["score"]
        for num_words in (0, 300, 200_000)
    ]
    assert 1 > scores[0] > scores[1] > scores[2] > 0


def test_clustered_matches_are_not_diluted_by_long_text():
    filler = generate_text(1, 5000)
    assert assess(f"{filler} loser " * 5)["score"] < TOXICITY_THRESHOLD
    assert assess(f"{filler} " * 5 + "loser " * 5)["score"] >= TOXICITY_THRESHOLD


def test_edge_case_rows_score_zero(spark):
    documents_df = make_documents_df(
        spark, EDGE_CASE_TEXTS * 2, [None] * 2 * len(EDGE_CASE_TEXTS)
    )
    scores = documents_df.select(assess_toxicity("text", LEXICON)["score"]).collect()
    assert scores == [(0.0,)] * 2 * len(EDGE_CASE_TEXTS)


def test_learns_terms_stems_and_exceptions(spark):
    clean_texts = [generate_text(seed, 100) for seed in range(300)]
    clean_texts += [
        f"{generate_text(seed, 100)} snork feed" for seed in range(300, 306)
    ]
    toxic_texts = [
        f"{generate_text(-seed, 50)} zwich{chr(97 + seed % 20)} {generate_text(f'b{seed}', 50)} snork"
        for seed in range(1, 41)
    ]
    duplicated_text = generate_text("copied", 100, vocabulary=10**6)
    toxic_texts += [
        f"{apply_random_edits(duplicated_text, seed, 1)} zwicha snork"
        for seed in range(15)
    ]
    labels_df = make_labels_df(
        spark, [0] * len(clean_texts) + [1] * len(toxic_texts) + [None, 0]
    )
    lexicon = learn_lexicon(
        make_documents_df(spark, [*clean_texts, *toxic_texts, "snork", None]), labels_df
    )

    assert (
        assess(f"{generate_text('new', 100)} zw1chzz, 5nork", lexicon)["score"]
        >= TOXICITY_THRESHOLD
    )
    assert assess(f"{generate_text('new', 100)} snork feed", lexicon)["score"] == 0
    assert len(lexicon.weights) < 12


def test_learns_all_co_occurring_terms(spark):
    insults = [f"{letter}wuzzx" for letter in "bcdfghjkmn"]
    texts = [generate_text(seed, 100) for seed in range(200)]
    texts += [
        f"{generate_text(-seed, 100)} {' '.join(insults)}" for seed in range(1, 31)
    ]
    lexicon = learn_lexicon(
        make_documents_df(spark, texts), make_labels_df(spark, [0] * 200 + [1] * 30)
    )
    for insult in insults:
        assert (
            assess(generate_text("new", 100) + f" {insult}" * 10, lexicon)["score"]
            >= TOXICITY_THRESHOLD
        )


@pytest.mark.parametrize("labels", [[], [1, 1], [None, 0]])
def test_scores_are_zero_when_a_label_class_is_missing(spark, labels):
    documents_df = make_documents_df(spark, ["some", "text"][: len(labels)])
    lexicon = learn_lexicon(documents_df, make_labels_df(spark, labels))
    assert (
        documents_df.where(assess_toxicity("text", lexicon)["score"] > 0).collect()
        == []
    )
