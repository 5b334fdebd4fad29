"""Detect credentials in text with high-precision regexes, plus a tagger for what they miss.

The tagger is a conditional random field over the tokens of the full text. It uses token shape,
surrounding words and file type as features, so it also detects secrets in unknown formats.
"""

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serialis.llm.batches import apply_kernel, find_runs, valid_text
from serialis.llm.crf import BEGIN, INSIDE, OUTSIDE, LinearChainCRF, fit_crf
from serialis.llm.secret_examples import Span, inject_synthetic_secrets
from serialis.llm.tables import bounded_sample
from serialis.llm.token_features import Tokens, extract_token_features, tokenize
from serialis.sources.workspace import materialize, release

# Maps each kind to (regex, minimum secret length). The last capture group is the secret itself.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
TAGGED_KIND = "tagged"
SECRET_KINDS = (*PATTERNS, TAGGED_KIND)

SPANS_SCHEMA = "array<struct<kind string, start bigint, end bigint, is_tagged boolean>>"
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "is_tagged": pa.bool_(),
    }
)
# Each token has about twenty features, so the tagger uses smaller slices than other kernels.
_SLICE_BYTES = 512 << 10
_MIN_WORD_COUNT = 8
_VOCABULARY_SIZE = 1_500
_CONTEXT_TOKENS = 4
_PLAIN_TOKENS_PER_SAMPLE = 100


def _find_pattern_matches(
    text: str, kinds: Sequence[str] = tuple(PATTERNS)
) -> Iterator[tuple[str, re.Match]]:
    for kind in kinds:
        pattern, min_length = PATTERNS[kind]
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[match.lastindex]) >= min_length:
                yield kind, match


class SecretTagger(NamedTuple):
    """A fitted CRF and the vocabulary used for its word features."""

    known_words: Sequence[str]
    model: LinearChainCRF

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's secret spans as character offsets, using the most likely tagging."""
        tokens = tokenize(texts)
        tags = self.model.decode(
            extract_token_features(tokens, self.known_words)[0], tokens.bounds
        )
        boundaries = np.append(tokens.bounds, np.flatnonzero(tags == BEGIN))
        run_starts, run_stops = find_runs(tags != OUTSIDE, boundaries)
        text_indices = np.searchsorted(tokens.bounds, run_starts, "right") - 1
        offsets = np.stack(
            [
                tokens.text_bounds[text_indices],
                tokens.starts[run_starts],
                tokens.stops[run_stops - 1],
            ]
        )
        spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
        for text_index, text_start, start, end in zip(
            text_indices, *tokens.code_points(offsets).tolist()
        ):
            spans_by_text[text_index].append((start - text_start, end - text_start))
        return spans_by_text


def _spans_to_tags(
    tokens: Tokens, spans_by_text: Sequence[Sequence[Span]]
) -> np.ndarray:
    tags = np.zeros(len(tokens.starts), np.int8)
    starts, stops, text_offsets = map(
        tokens.code_points, (tokens.starts, tokens.stops, tokens.text_bounds)
    )
    for text_start, text_end, spans in zip(
        text_offsets, text_offsets[1:], spans_by_text
    ):
        for start, end in sorted(spans, reverse=True):
            start_token = np.searchsorted(stops, text_start + start, "right")
            stop_token = np.searchsorted(starts, min(text_start + end, text_end))
            tags[start_token:stop_token] = INSIDE
            tags[start_token:stop_token][:1] = BEGIN
    return tags


def fit_tagger(examples: Sequence[tuple[str, Sequence[Span]]]) -> SecretTagger:
    """Fit a tagger to texts labelled with the spans of all their secrets.

    Features are extracted from the full texts. Nearly all tokens are ordinary words, so the model
    is trained on context windows around secrets, digits and long tokens, plus a sample of the rest.
    """
    tokens = tokenize(pa.array([text for text, _ in examples], pa.string()))
    tags = _spans_to_tags(tokens, [spans for _, spans in examples])
    is_unusual = pc.match_substring_regex(tokens.vocabulary, r"[\d=_$<*]|.{14}")
    train_mask = (tags != OUTSIDE) | is_unusual.to_numpy(zero_copy_only=False)[
        tokens.codes
    ]
    train_mask[::_PLAIN_TOKENS_PER_SAMPLE] = True
    for _ in range(_CONTEXT_TOKENS):
        train_mask |= np.roll(train_mask, 1) | np.roll(train_mask, -1)

    counts = Counter(
        pc.ascii_lower(tokens.vocabulary).take(tokens.codes[train_mask]).to_pylist()
    )
    known_words = [
        word
        for word, count in counts.most_common(_VOCABULARY_SIZE)
        if count >= _MIN_WORD_COUNT
    ]
    features, feature_count = extract_token_features(tokens, known_words)
    train_ranges = find_runs(train_mask, tokens.bounds)
    return SecretTagger(
        known_words, fit_crf(features, tags, *train_ranges, feature_count)
    )


def train_tagger(
    documents: DataFrame, num_examples: int = 2_000, max_text_length: int = 3_000
) -> SecretTagger:
    """Train a tagger on a bounded sample of an unlabelled corpus (``text``).

    Samples up to ``num_examples`` distinct texts of at most ``max_text_length`` characters. Matches
    of ``PATTERNS`` are labelled as secrets, as are synthetic credentials injected alongside hard
    negatives. A small corpus is oversampled, and an empty one yields a tagger trained only on
    synthetic data. Training is deterministic for a given set of texts.
    """
    texts = documents.select(valid_text("text").alias("text"))
    short_texts = texts.where(F.length("text").between(1, max_text_length))
    # Sample hashes rather than texts, so deduplication doesn't shuffle the text column.
    short_texts = short_texts.withColumn("hash", F.xxhash64("text"))
    hashes = materialize(short_texts.select("hash").distinct())
    sample = short_texts.join(
        F.broadcast(bounded_sample(hashes, "hash", num_examples)), "hash"
    )
    base_texts = sorted(
        text for (text,) in sample.select("text").distinct().collect()
    ) or [""]
    release(hashes)

    def make_example(seed: int) -> tuple[str, list[Span]]:
        text = base_texts[seed % len(base_texts)]
        known_spans = [
            match.span(match.lastindex) for _, match in _find_pattern_matches(text)
        ]
        return inject_synthetic_secrets(text, known_spans, seed)

    return fit_tagger(list(map(make_example, range(num_examples))))


def _find_secret_spans(
    tagger: SecretTagger, texts: pa.Array
) -> list[list[tuple[str, int, int, bool]]]:
    candidate_kinds: list[list[str]] = [[] for _ in range(len(texts))]
    for kind, (pattern, _) in PATTERNS.items():
        for text_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            candidate_kinds[text_index].append(kind)

    spans_by_text = []
    for text, kinds, tagged_spans in zip(texts, candidate_kinds, tagger.spans(texts)):
        matches = _find_pattern_matches(text.as_py(), kinds) if kinds else ()
        spans_by_text.append(
            _merged([(kind, *match.span()) for kind, match in matches], tagged_spans)
        )
    return spans_by_text


def _merged(
    pattern_spans: list[tuple[str, int, int]], tagged_spans: list[Span]
) -> list[tuple[str, int, int, bool]]:
    """Merge and sort pattern and tagged spans, dropping tagged spans contained in a pattern span."""
    starts, ends = ([span[i] for span in tagged_spans] for i in (0, 1))
    spans, extra_spans = [], set(tagged_spans)
    for kind, start, end in pattern_spans:
        overlapping = tagged_spans[bisect_right(ends, start) : bisect_left(starts, end)]
        extra_spans -= {
            span for span in overlapping if start <= span[0] and span[1] <= end
        }
        spans.append((kind, start, end, bool(overlapping)))
    spans += [(TAGGED_KIND, *span, True) for span in extra_spans]
    return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))


def find_secrets(text: Column | str, tagger: SecretTagger) -> Column:
    """Return the character spans of the secrets in a text, as ``SPANS_SCHEMA``.

    Spans are sorted by start, then in ``SECRET_KINDS`` order. Each of the ``PATTERNS`` contributes
    its leftmost non-overlapping matches, with ``is_tagged`` set if a tagger span overlaps the match.
    Tagger spans not contained in a match are added with kind ``tagged``. A null or empty text has
    no spans, and identical texts have identical spans. Long texts are never truncated.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_find_secret_spans(tagger, texts), pa.list_(_SPAN_TYPE))

    return apply_kernel(text, scan_batch, SPANS_SCHEMA, _SLICE_BYTES)


def redact_secrets(
    text: Column | str, tagger: SecretTagger, mask: str = "[SECRET]"
) -> Column:
    """Replace each span from ``find_secrets`` with ``mask``; overlapping spans share one mask."""

    def mask_spans(text: str, spans: list[tuple]) -> str:
        unmasked_parts, cursor = [], 0
        for _, start, end, _ in spans:
            if start >= cursor:
                unmasked_parts.append(text[cursor:start])
            cursor = max(cursor, end)
        return mask.join([*unmasked_parts, text[cursor:]])

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(mask_spans, texts.to_pylist(), _find_secret_spans(tagger, texts)),
            pa.string(),
        )

    return apply_kernel(text, redact_batch, "string", _SLICE_BYTES)
