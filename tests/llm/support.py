"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re
import string
from itertools import combinations

from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "label",
    "digest",
    "node",
    "row_no",
    "ids",
    "tokens",
    "row",
    "payload",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two words",
    "Ünïcödé İ ß 漢字かな 😀 e\u0301 \u00a0 \u2028 ▁ \x00\x1c end",
    "x" * 3000,
    "again and " * 500,
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    stop_words = ["the", "a", "of", "is", "and"]
    return " ".join(
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else number_to_word(rng.randrange(vocabulary))
        )
        for _ in range(num_words)
    )


def number_to_word(number):
    syllables = ["ba", "de", "fo", "gu", "ka", "me", "no", "pu", "ra", "ve"]
    return "".join(syllables[int(digit)] for digit in str(number))


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [
            number_to_word(rng.randrange(10**6))
        ]
    return " ".join(words)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("other") for name in CONFLICTING_COLUMN_NAMES})


def make_documents_df(spark, texts, ids=None, sources=("web",)):
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (doc_id, text, "en", sources[i % len(sources)])
        for i, (doc_id, text) in enumerate(zip(ids, texts))
    ]
    return with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))


def make_labels_df(spark, labels):
    return make_df(spark, "doc_id bigint, label int", enumerate(labels))


def tokenize_words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def shingle_set(text, size):
    words = tokenize_words(text)
    starts = range(max(len(words) - size + 1, bool(words)))
    return frozenset(tuple(words[start : start + size]) for start in starts)


def find_similar_pairs(sets, threshold):
    similarities = {
        (left, right): len(sets[left] & sets[right]) / len(sets[left] | sets[right])
        for left, right in combinations(sorted(sets), 2)
        if sets[left] and sets[right]
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }


def compute_component_ids(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
