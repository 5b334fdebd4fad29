"""License detection by exact phrase matching and a containment join against notice templates.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A *token* is a word
bigram. *Containment* is the fraction of a template's tokens that occur in a text block. Blocks
overlap by half and are at least twice as long as any template, so every notice fits entirely within
one block, regardless of line wrapping.
"""

import math
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serialis.llm.batches import (
    ALPHANUMERIC_TABLE,
    apply_kernel,
    to_list_array,
    to_struct_array,
    offsets_to_parent_indices,
    split_words,
)
from serialis.llm.license_notices import PHRASES, TEMPLATES
from serialis.sources.workspace import materialize

_MIN_BLOCK_STRIDE = 32
# Shorter templates have so few bigrams that they could match a block by chance.
_MIN_LOOSE_MATCH_WORDS = 5
_SCAN_RESULT_SCHEMA = (
    "struct<n_words bigint, places array<struct<word bigint, label string, phrase_no bigint>>, "
    "blocks array<struct<block_word bigint, tokens array<int>>>>"
)
_TEMPLATE_POSTINGS_SCHEMA = "token int, remaining int, needed int, wanted array<int>, template string, label string"


def _words(text: str) -> list[str]:
    return [
        word.decode() for word in text.encode().translate(ALPHANUMERIC_TABLE).split()
    ]


class _LicenseScanner:
    """Extracts exact phrase matches and per-block template tokens from texts."""

    def __init__(self, phrases: Mapping[str, str], templates: Mapping[str, str]):
        words_by_text = {text: _words(text) for text in (*phrases, *templates)}
        if any(
            len(words) < 1 + (text in templates)
            for text, words in words_by_text.items()
        ):
            raise ValueError("a phrase needs a word, and a template two")
        self._known = sorted(
            {word for words in words_by_text.values() for word in words}
        )
        word_to_id = {word: word_id for word_id, word in enumerate(self._known)}
        encoded = {
            text: [word_to_id[word] for word in words]
            for text, words in words_by_text.items()
        }
        self._phrases = [encoded[phrase] for phrase in phrases]
        self._labels = list(phrases.values())

        bigrams = {
            text: {self._key(*pair) for pair in pairwise(encoded[text])}
            for text in templates
        }
        self._keys = np.array(sorted(set().union(*bigrams.values())), np.int64)
        self._stride = max(
            [_MIN_BLOCK_STRIDE, *(len(encoded[text]) for text in templates)]
        )
        self.token_count = len(self._keys)
        self.tokens = {
            text: np.searchsorted(self._keys, [*keys]) for text, keys in bigrams.items()
        }

    def _key(
        self, word_id: int | np.ndarray, next_word_id: int | np.ndarray
    ) -> int | np.ndarray:
        return word_id * (len(self._known) + 1) + next_word_id

    def _places(
        self, word_ids: np.ndarray, text_ids: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        hits = [np.zeros((2, 0), np.int64)]
        for phrase_id, phrase in enumerate(self._phrases):
            starts = np.flatnonzero(word_ids == phrase[0])
            starts = starts[starts + len(phrase) <= offsets[text_ids[starts] + 1]]
            for i, word_id in enumerate(phrase):
                starts = starts[word_ids[starts + i] == word_id]
            hits.append(np.stack([starts, np.full(len(starts), phrase_id)]))
        hits = np.concatenate(hits, axis=1)
        starts, phrase_ids = hits[:, np.argsort(hits[0], kind="stable")]
        labels = pa.array(self._labels, pa.string()).take(phrase_ids)
        matches = to_struct_array(
            word=starts - offsets[text_ids[starts]], label=labels, phrase_no=phrase_ids
        )
        return to_list_array(matches, np.searchsorted(starts, offsets))

    def _blocks(
        self, word_ids: np.ndarray, text_ids: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        keys = self._key(word_ids[:-1], word_ids[1:])
        hits = np.flatnonzero(
            np.isin(keys, self._keys) & (text_ids[:-1] == text_ids[1:])
        )
        block_ids = (hits - offsets[text_ids[hits]]) // self._stride
        tokens = np.searchsorted(self._keys, keys[hits])
        overlapping = [
            [text_ids[hits], np.maximum(block_ids - lag, 0), tokens] for lag in (0, 1)
        ]
        entries = np.unique(np.concatenate(overlapping, axis=1), axis=1)
        (block_text_ids, block_ids), starts = np.unique(
            entries[:2], axis=1, return_index=True
        )
        token_lists = to_list_array(
            entries[2].astype(np.int32), np.append(starts, entries.shape[1])
        )
        blocks = to_struct_array(
            block_word=block_ids * self._stride, tokens=token_lists
        )
        return to_list_array(
            blocks, np.searchsorted(block_text_ids, np.arange(len(offsets)))
        )

    def read(self, texts: pa.Array) -> pa.Array:
        """Return one ``_SCAN_RESULT_SCHEMA`` struct per text."""
        vocabulary, codes, offsets = split_words(texts, ALPHANUMERIC_TABLE)
        id_map = pc.index_in(vocabulary, pa.array(self._known, pa.string())).fill_null(
            -1
        )
        word_ids = id_map.to_numpy().astype(np.int64)[codes]
        text_ids = offsets_to_parent_indices(offsets)
        return to_struct_array(
            n_words=np.diff(offsets),
            places=self._places(word_ids, text_ids, offsets),
            blocks=self._blocks(word_ids, text_ids, offsets),
        )


def _read(documents: DataFrame, scanner: _LicenseScanner) -> DataFrame:
    scan_col = apply_kernel("text", scanner.read, _SCAN_RESULT_SCHEMA).alias("reading")
    numbered = documents.select(
        "doc_id", scan_col, F.monotonically_increasing_id().alias("row_no")
    )
    return materialize(numbered.select("row_no", "doc_id", "reading.*"))


def _containment_join(
    scan_results: DataFrame,
    scanner: _LicenseScanner,
    templates: Mapping[str, str],
    threshold: float,
) -> DataFrame:
    """Join blocks to templates using a prefix filter (rarest tokens first), then verify exactly.

    Only the counts and postings of template tokens are collected and broadcast.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    blocks = scan_results.select("row_no", "doc_id", F.inline("blocks"))
    token_counts = dict(
        blocks.select(F.explode("tokens")).groupBy("col").count().collect()
    )
    order = sorted(
        range(scanner.token_count), key=lambda token: token_counts.get(token, 0)
    )
    ranks = np.argsort(order)

    postings = []
    for template, label in templates.items():
        tokens = sorted(ranks[scanner.tokens[template]].tolist())
        required_overlap = math.ceil(round(threshold * len(tokens), 9))
        for pos, token in enumerate(tokens[: len(tokens) - required_overlap + 1]):
            postings.append(
                (token, len(tokens) - pos, required_overlap, tokens, template, label)
            )
    min_overlap = min((posting[2] for posting in postings), default=1)
    inverted_index = scan_results.sparkSession.createDataFrame(
        postings, _TEMPLATE_POSTINGS_SCHEMA
    )

    rank_lookup = F.lit(ranks.astype(np.int32))
    size = F.size("tokens")
    ranked_tokens = F.sort_array(
        F.transform("tokens", lambda token: F.get(rank_lookup, token))
    )
    prefix = F.posexplode(F.slice("tokens", 1, size - min_overlap + 1)).alias(
        "place", "token"
    )
    overlap = F.array_intersect("wanted", "tokens")
    return (
        blocks.where(size >= min_overlap)
        .withColumn("tokens", ranked_tokens)
        .select("*", prefix)
        .join(F.broadcast(inverted_index), "token")
        # Length and positional filter: both sides need enough tokens from this position onward.
        .where(F.least(size - F.col("place"), "remaining") >= F.col("needed"))
        # Keep each pair only at its first shared token, so no deduplication is needed.
        .where(
            (F.get(overlap, 0) == F.col("token")) & (F.size(overlap) >= F.col("needed"))
        )
        .withColumn("containment", F.size(overlap) / F.size("wanted"))
    )


def find_matching_blocks(
    documents: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return every (block, template) pair whose containment is at least ``threshold``.

    ``documents`` must have ``doc_id`` and ``text``. The output columns are ``doc_id``,
    ``block_word`` (the zero-based index of the block's first word), ``template``, ``label`` and
    ``containment``. Duplicate input rows produce duplicate matches.
    """
    scanner = _LicenseScanner({}, templates)
    matches = _containment_join(
        _read(documents, scanner), scanner, templates, threshold
    )
    return matches.select("doc_id", "block_word", "template", "label", "containment")


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def scan_licenses(
    documents: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Label each document (``doc_id``, ``text``) with the licenses it mentions.

    ``n_base`` is the number of phrase matches, ``first_word`` and ``last_word`` are their minimum
    and maximum start positions (null if there are none), and ``base_labels`` lists their labels.
    ``labels`` also includes template matches, as in ``find_matching_blocks``. Tied templates are
    all included, but templates under five words require an exact match. ``score`` is the highest
    containment of any match, where an exact match counts as 1, or 0 if nothing matches.

    All input rows are preserved, including duplicates and rows with a null id. Null or empty text
    has no words and no labels. Empty input produces empty output.
    """
    fuzzy = {
        text: templates[text]
        for text in templates
        if len(_words(text)) >= _MIN_LOOSE_MATCH_WORDS
    }
    exact = {
        text: templates[text] for text in templates if text not in {*fuzzy, *phrases}
    }
    scanner = _LicenseScanner({**phrases, **exact}, fuzzy)
    scan_results = _read(documents, scanner)
    template_matches = (
        _containment_join(scan_results, scanner, fuzzy, threshold)
        .groupBy("row_no")
        .agg(
            F.collect_set("label").alias("matched"),
            F.max("containment").alias("containment"),
        )
    )
    phrase_matches = F.filter("places", lambda match: match["phrase_no"] < len(phrases))
    return scan_results.join(template_matches, "row_no", "left").select(
        "doc_id",
        "n_words",
        F.size(phrase_matches).cast("bigint").alias("n_base"),
        F.array_min(phrase_matches["word"]).alias("first_word"),
        F.array_max(phrase_matches["word"]).alias("last_word"),
        _format_labels(phrase_matches["label"]).alias("base_labels"),
        _format_labels(
            F.concat("places.label", F.coalesce("matched", F.array()))
        ).alias("labels"),
        F.greatest((F.size("places") > 0).cast("double"), "containment").alias("score"),
    )
