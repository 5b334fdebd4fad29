"""Score toxicity with a weighted lexicon, and learn that lexicon from labelled documents."""

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serialis.llm.batches import (
    SLICE_BYTES,
    apply_kernel,
    to_list_array,
    to_struct_array,
    combine_hashes,
    hash_strings,
    offsets_to_parent_indices,
    split_words,
    slice_by_text_bytes,
)
from serialis.llm.lexicon import (
    MATCHES_SCHEMA,
    PASSAGE_WORDS,
    PRIOR_WORDS,
    Lexicon,
    fold_texts,
)
from serialis.llm.tables import sample_labelled_texts, lookup_join
from serialis.sources.workspace import materialize, releasing_steps

# Documents scoring at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.7

_ASSESSMENT_SCHEMA = f"struct<score double, density double, matches {MATCHES_SCHEMA}>"
_STEM_LENGTHS = (4, 5, 6)
# Cap the term frequency per document, since further repeats add no evidence.
_MAX_COUNTED_REPEATS = 3
_MIN_TERM_WEIGHT = 0.5
# The log-likelihood ratio that about one term in 100,000 reaches by chance.
_MIN_TERM_SIGNIFICANCE = 11.5
_SKETCH_SIZE = 12
_MIN_EXCEPTION_DOCUMENTS = 3
_STEPS_PER_DOUBLING = 8
# Terms are selected for being rare in the labelled clean texts, which therefore understate the
# false positive rate on unseen texts. Two spurious matches must never make a passage toxic.
_MIN_DENSITY_THRESHOLD = 2 / (PASSAGE_WORDS + PRIOR_WORDS)


def assess_toxicity(text: Column | str, lexicon: Lexicon) -> Column:
    """Return a struct of the text's toxicity ``score`` (0 to 1), ``density`` and ``matches``.

    The whole text is normalized and matched without truncation. Null or empty texts score 0, and
    identical texts get the same score. If several terms start at the same word, the one with the
    highest weight is used, with ties going to the longest.
    """
    return apply_kernel(text, lexicon.assess, _ASSESSMENT_SCHEMA)


def _fold_and_sketch(texts: pa.Array) -> pa.Array:
    """Return each normalized text (``folded``) and a MinHash ``sketch`` of its word trigrams."""
    folded = fold_texts(texts)
    vocabulary, codes, offsets = split_words(folded)
    word_hashes = hash_strings(vocabulary)[codes]
    text_indices = offsets_to_parent_indices(offsets)
    trigram_hashes = combine_hashes(np.uint64(0), word_hashes)
    for shift in (1, 2):
        in_bounds = np.arange(len(word_hashes)) + shift < offsets[text_indices + 1]
        trigram_hashes = combine_hashes(
            trigram_hashes, np.roll(word_hashes, -shift) * in_bounds
        )
    sketches = np.zeros((len(texts), _SKETCH_SIZE), np.uint64)
    has_words = np.diff(offsets) > 0
    for seed in range(_SKETCH_SIZE):
        hashes = combine_hashes(
            trigram_hashes, combine_hashes(np.full(1, seed, np.uint64), np.uint64(1))
        )
        sketches[has_words, seed] = np.minimum.reduceat(hashes, offsets[:-1][has_words])
    sketch_offsets = np.arange(len(texts) + 1) * _SKETCH_SIZE
    return to_struct_array(
        folded=folded,
        sketch=to_list_array(sketches.ravel().view(np.int64), sketch_offsets),
    )


def _deduplicate_texts(sample: DataFrame) -> DataFrame:
    """Return the ``folded`` texts and their labels, with near-duplicates removed.

    A text is dropped if it shares at least half its sketch with earlier texts of the same label.
    Otherwise, harmless words in a frequently duplicated toxic text would be learned as toxic.
    """
    sketched = apply_kernel(
        "text", _fold_and_sketch, "struct<folded string, sketch array<bigint>>"
    )
    texts = sample.select("label", sketched.alias("found")).select("label", "found.*")
    texts = materialize(texts.withColumn("row_no", F.monotonically_increasing_id()))
    minhashes = texts.select(
        "label", "row_no", F.xxhash64("folded").alias("rank"), F.posexplode("sketch")
    )
    first_row_no = F.min(F.struct("rank", "row_no"))["row_no"].alias("row_no")
    originals = (
        minhashes.groupBy("label", "pos", "col")
        .agg(first_row_no)
        .groupBy("row_no")
        .count()
    )
    originals = originals.where(F.col("count") > _SKETCH_SIZE / 2).select("row_no")
    return lookup_join(texts, originals, "row_no").select("folded", "label")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the occurrences of each word and stem in toxic texts and in all texts, per slice."""
    for batch in batches:
        for chunk in slice_by_text_bytes(batch["folded"], 4 * SLICE_BYTES):
            labels = batch["label"][chunk].to_numpy()
            vocabulary, codes, offsets = split_words(batch["folded"][chunk])
            word_keys, word_counts = np.unique(
                offsets_to_parent_indices(offsets) << 32 | codes, return_counts=True
            )
            for stem_length in (None, *_STEM_LENGTHS):
                terms = vocabulary
                if stem_length:
                    stems = pc.utf8_replace_slice(vocabulary, stem_length, 2**31, "*")
                    terms = pc.if_else(
                        pc.less(pc.utf8_length(vocabulary), stem_length), "", stems
                    )
                terms = terms.dictionary_encode()
                term_keys = (
                    word_keys >> 32 << 32
                    | terms.indices.to_numpy()[word_keys & 0xFFFFFFFF]
                )
                term_keys, inverse = np.unique(term_keys, return_inverse=True)
                counts = np.minimum(
                    np.bincount(inverse, word_counts), _MAX_COUNTED_REPEATS
                )
                toxic = np.bincount(
                    term_keys & 0xFFFFFFFF, counts * labels[term_keys >> 32]
                )
                total = np.bincount(term_keys & 0xFFFFFFFF, counts)
                columns = [
                    terms.dictionary,
                    toxic.astype(np.int64),
                    total.astype(np.int64),
                ]
                yield pa.record_batch(columns, ["term", "toxic", "total"])


def _select_candidate_terms(texts: DataFrame, toxic_rate: float) -> dict[str, float]:
    """Return terms significantly associated with toxic texts, weighted by association strength."""
    counts = texts.mapInArrow(_count_terms, "term string, toxic bigint, total bigint")
    counts = (
        counts.where("term != ''").groupBy("term").sum().toDF("term", "toxic", "total")
    )
    toxic, total = F.col("toxic"), F.col("total")
    log_likelihood_ratio = sum(
        F.when(observed > 0, observed * F.log(observed / (prior * total))).otherwise(0)
        for observed, prior in ((toxic, toxic_rate), (total - toxic, 1 - toxic_rate))
    )
    weight = ((toxic + toxic_rate) / (total + 1) - toxic_rate) / (1 - toxic_rate)
    candidates = counts.where(
        (weight >= _MIN_TERM_WEIGHT) & (log_likelihood_ratio >= _MIN_TERM_SIGNIFICANCE)
    )
    return dict(sorted(candidates.select("term", weight).collect()))


def _assess_texts(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    assessment = apply_kernel("folded", lexicon.assess_folded, _ASSESSMENT_SCHEMA)
    return texts.select("*", assessment.alias("found")).select(
        "folded", "label", "found.*"
    )


def _learn_exception_phrases(
    texts: DataFrame, lexicon: Lexicon, toxic_rate: float
) -> list[str]:
    """Return the bigrams around matches whose toxic rate does not exceed that of the corpus."""

    def get_context_bigrams(match: Column) -> Column:
        starts = F.greatest(match.word_no, F.lit(1)), match.word_no + 1
        return F.array(
            *(F.array_join(F.slice("words", start, 2), " ") for start in starts)
        )

    phrases = F.array_distinct(F.flatten(F.transform("matches", get_context_bigrams)))
    benign_phrases = (
        _assess_texts(texts, lexicon)
        .where(F.size("matches") > 0)
        .select("label", "matches", F.split("folded", " ").alias("words"))
        .select("label", F.explode(phrases).alias("phrase"))
        .where(F.col("phrase").contains(" "))
        .groupBy("phrase")
        .agg(F.count("*").alias("texts"), F.avg("label").alias("share"))
        .where(
            (F.col("texts") >= _MIN_EXCEPTION_DOCUMENTS)
            & (F.col("share") <= toxic_rate)
        )
    )
    return sorted(row.phrase for row in benign_phrases.collect())


def _fit_density_threshold(texts: DataFrame, lexicon: Lexicon) -> float:
    """Return the midpoint of the density thresholds that minimize classification errors."""
    density_bin = F.floor(F.log2("density") * _STEPS_PER_DOUBLING)
    matched = _assess_texts(texts, lexicon).where("density > 0")
    histogram = sorted(
        matched.groupBy(density_bin).agg(F.sum(2 * F.col("label") - 1)).collect()
    )
    if not histogram:
        return 0.0
    bins, net_toxic_counts = np.array(histogram).T
    errors = np.append(0, np.cumsum(net_toxic_counts))
    best_splits = np.flatnonzero(errors == errors.min())
    lower_bound = np.append(-np.inf, bins + 1)[best_splits[0]]
    upper_bound = np.append(bins, bins[-1] + 1)[best_splits[-1]]
    return float(
        np.mean(np.exp2(np.array([lower_bound, upper_bound]) / _STEPS_PER_DOUBLING))
    )


def learn_lexicon(
    documents: DataFrame, labels: DataFrame, max_labelled: int = 200_000
) -> Lexicon:
    """Learn terms, weights, exception phrases and the density that scores ``TOXICITY_THRESHOLD``.

    ``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``label`` (1 for
    toxic). Training uses at most ``max_labelled`` documents and keeps every term and exception
    with enough evidence. Exact and near-duplicate texts count once, and null ids and labels are
    ignored. Returns an empty lexicon unless both classes are present.
    """
    with releasing_steps():
        texts = _deduplicate_texts(
            sample_labelled_texts(documents, labels, max_labelled)
        )
        toxic_rate = texts.agg(F.avg("label")).first()[0]
        if toxic_rate in (None, 0, 1):
            return Lexicon({})
        lexicon = Lexicon(_select_candidate_terms(texts, toxic_rate))
        lexicon = replace(
            lexicon, exceptions=_learn_exception_phrases(texts, lexicon, toxic_rate)
        )
        density = max(_fit_density_threshold(texts, lexicon), _MIN_DENSITY_THRESHOLD)
        return replace(
            lexicon, half_density=density / -math.log2(1 - TOXICITY_THRESHOLD)
        )
