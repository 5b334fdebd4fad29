"""Document quality classifier using boosted trees over language-agnostic text statistics."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from serialis.llm.batches import (
    EncodedWords,
    apply_kernel,
    to_struct_array,
    encode_non_empty_words,
    offsets_to_parent_indices,
    split_words,
    to_byte_buffer,
)
from serialis.llm.boosting import BoostedTrees, fit_boosted_trees
from serialis.llm.tables import sample_labelled_texts

# Minimum score for a document to be classified as high quality.
QUALITY_THRESHOLD = 0.3

# Each class yields one feature: the fraction of a text's bytes that belong to it.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "stop": b".,;:",
    "exclamation": b"!?",
    "symbol": b"#$%&*+=@^_~\\",
    "markup": b"|<>[]{}/",
    "non_ascii": bytes(range(128, 256)),
}

STATISTICS = (
    *(f"{byte_class}_share" for byte_class in BYTE_CLASSES),
    "log_words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "letterless_word_share",
    "stutter_share",
    "distinct_word_share",
    "top_word_share",
    "log_line_length",
    "finished_line_share",
    "distinct_line_share",
)


def _group_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the mean of each group delimited by ``offsets``, or 0 for an empty group."""
    sizes = np.diff(offsets)
    sums = np.zeros(len(sizes))
    sums[sizes > 0] = np.add.reduceat(values, offsets[:-1][sizes > 0], dtype=np.int64)
    return sums / np.maximum(sizes, 1)


def _diversity_ratios(items: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct item count and top item frequency, divided by its item count."""
    sizes = np.diff(items.bounds)
    text_item_keys, counts = np.unique(
        offsets_to_parent_indices(items.bounds) << 32 | items.codes, return_counts=True
    )
    max_counts = np.zeros(len(sizes), np.int64)
    np.maximum.at(max_counts, text_item_keys >> 32, counts)
    distinct_counts = np.bincount(text_item_keys >> 32, minlength=len(sizes))
    return distinct_counts / np.maximum(sizes, 1), max_counts / np.maximum(sizes, 1)


def _matching_fraction(items: EncodedWords, pattern: str) -> np.ndarray:
    is_match = pc.match_substring_regex(items.vocabulary, pattern).to_numpy(
        zero_copy_only=False
    )
    return _group_means(is_match[items.codes], items.bounds)


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row of ``STATISTICS`` per text."""
    data, offsets = to_byte_buffer(texts)
    raw_bytes, stats = data.tobytes(), {}
    for byte_class, members in BYTE_CLASSES.items():
        is_member = raw_bytes.translate(bytes(byte in members for byte in range(256)))
        stats[f"{byte_class}_share"] = _group_means(
            np.frombuffer(is_member, np.uint8), offsets
        )

    words = split_words(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    repeats_previous = (
        np.diff(offsets_to_parent_indices(words.bounds) << 32 | words.codes, prepend=-1)
        == 0
    )
    stats["log_words"] = np.log1p(np.diff(words.bounds))
    stats["mean_word_length"] = _group_means(word_lengths, words.bounds)
    stats["short_word_share"] = _group_means(word_lengths <= 3, words.bounds)
    stats["long_word_share"] = _group_means(word_lengths >= 25, words.bounds)
    stats["letterless_word_share"] = _matching_fraction(words, r"^\PL+$")
    stats["stutter_share"] = _group_means(repeats_previous, words.bounds)
    stats["distinct_word_share"], stats["top_word_share"] = _diversity_ratios(words)

    lines = encode_non_empty_words(pc.split_pattern(texts, "\n"))
    line_lengths = pc.binary_length(lines.vocabulary).to_numpy()[lines.codes]
    stats["log_line_length"] = np.log1p(_group_means(line_lengths, lines.bounds))
    stats["finished_line_share"] = _matching_fraction(lines, r'[.!?"。]\s*$')
    stats["distinct_line_share"], _ = _diversity_ratios(lines)
    return np.column_stack([stats[name] for name in STATISTICS]).astype(np.float32)


def document_statistics(text: Column | str) -> Column:
    """Return a struct of ``STATISTICS`` for the full text; all are 0 for null or empty text."""

    def compute_batch(texts: pa.Array) -> pa.Array:
        return to_struct_array(**dict(zip(STATISTICS, _compute_statistics(texts).T)))

    fields = ", ".join(f"{name} float" for name in STATISTICS)
    return apply_kernel(text, compute_batch, f"struct<{fields}>")


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    most_labelled: int = 100_000,
    num_trees: int = 80,
    max_depth: int = 4,
    learning_rate: float = 0.2,
) -> BoostedTrees:
    """Fit boosted trees to the statistics of at most ``most_labelled`` labelled documents.

    ``documents`` has ``doc_id`` and ``text``, and ``labels`` has ``doc_id`` and ``label`` (1 for
    high quality). Identical texts are deduplicated, and null ids and labels are ignored. Ties
    between splits go to the first statistic. With no labelled documents, every score is 0.5.
    """
    sample = sample_labelled_texts(documents, labels, most_labelled)
    labelled_stats = sample.select("label", document_statistics("text").alias("found"))
    table = labelled_stats.select("label", "found.*").distinct().toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    features = np.column_stack([table[name].to_numpy() for name in STATISTICS]).astype(
        float
    )
    return fit_boosted_trees(
        features, table["label"].to_numpy(), num_trees, max_depth, learning_rate
    )


def quality_score(text: Column | str, model: BoostedTrees) -> Column:
    """Return the probability that a text is high quality.

    Null is treated as empty, and identical texts get identical scores.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_compute_statistics(texts)))

    return apply_kernel(text, score_batch, "double")
