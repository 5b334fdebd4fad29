"""Spot signatures: fingerprint a text's prose by the content words that follow common words.

Embedded links and captions contain few articles and auxiliary verbs, so they contribute few
signatures (Theobald, Siddharth and Paepcke, "SpotSigs", 2008).
"""

import uuid
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serialis.llm.batches import (
    ALPHANUMERIC_TABLE,
    apply_kernel,
    apply_kernel_to_each,
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    combine_hashes,
    hash_strings,
    offsets_to_parent_indices,
    sorted_distinct_per_group,
    split_words,
)
from serialis.llm.linking import (
    BLOCK_BYTES,
    jaccard_matrix,
    find_similarity_components,
    to_dense_ids,
    with_component_id,
    with_first_copy_id,
)
from serialis.llm.shingles import size_bands
from serialis.operators.keyed import skew_join
from serialis.sources.workspace import materialize, release, releasing_steps

# Articles and auxiliary verbs of English, German, French and Spanish.
ANCHOR_WORDS = (
    "a an the is are was were be been has have had do does did can will "
    "der die das den dem des ein eine ist sind war hat wird "
    "le la les un une du est sont ont "
    "el los las una del al es son"
).split()
# Prepositions, conjunctions and pronouns of the same languages, skipped when building chains.
STOP_WORDS = (
    "of and to in that it for on with as by this at from or not "
    "und von zu mit sich auf für im nicht "
    "de et en que qui dans pour par sur avec au pas "
    "y se por con para su no"
).split()
# In ordinary prose, anchors are rarely more than this many words apart.
MAX_ANCHOR_DISTANCE = 40

_FINGERPRINT_SCHEMA = "struct<signatures array<bigint>, fingerprint string>"


def spot_signatures(
    text: Column | str | list[Column | str],
    chain_length: int = 2,
    spot_distance: int = 1,
    anchor_words: Sequence[str] = ANCHOR_WORDS,
    stop_words: Sequence[str] = STOP_WORDS,
    max_anchor_distance: int = MAX_ANCHOR_DISTANCE,
) -> Column:
    """Return a struct of the full text's distinct ``signatures`` and its hex ``fingerprint``.

    A signature hashes an anchor word and the next ``chain_length`` content words, taken at a stride
    of ``spot_distance`` content words; chains are truncated at the end of the text. Case and ASCII
    punctuation are ignored. A word with no anchor in the preceding ``max_anchor_distance`` words is
    treated as an anchor, so lists and text in other languages are covered wherever they appear. A
    text that is null or has no words gets no signatures and an empty fingerprint. Identical texts
    have identical fingerprints.

    Passing a list of text columns returns an array of these structs.
    """
    anchors = list(anchor_words)
    common_words = [*anchor_words, *stop_words]

    def compute_signatures(texts: pa.Array) -> pa.Array:
        vocabulary, codes, offsets = split_words(texts, ALPHANUMERIC_TABLE)
        vocabulary, text_indices = pc.utf8_lower(vocabulary), offsets_to_parent_indices(
            offsets
        )
        is_anchor, is_common = (
            pc.is_in(vocabulary, pa.array(words, pa.string())).to_numpy(
                zero_copy_only=False
            )[codes]
            for words in (anchors, common_words)
        )
        word_positions = np.arange(len(codes))
        last_anchor = np.maximum.accumulate(np.where(is_anchor, word_positions, -1))
        is_fallback_anchor = last_anchor < np.maximum(
            word_positions - max_anchor_distance, offsets[text_indices]
        )
        spots = np.flatnonzero(is_anchor | is_fallback_anchor)
        content_positions = np.append(np.flatnonzero(~is_common), len(codes))
        next_content = np.cumsum(~is_common)[spots]
        text_ends = offsets[text_indices[spots] + 1]

        word_hashes = np.append(hash_strings(vocabulary)[codes], np.uint64(0))
        hashes = combine_hashes(np.uint64(0), word_hashes[spots])
        for step in range(1, chain_length + 1):
            positions = content_positions.take(
                next_content + step * spot_distance - 1, mode="clip"
            )
            hashes = combine_hashes(
                hashes, word_hashes[np.where(positions < text_ends, positions, -1)]
            )
        sets = sorted_distinct_per_group(
            hashes.view(np.int64), np.searchsorted(spots, offsets)
        )
        return to_struct_array(
            signatures=to_list_array(
                np.concatenate(sets), sizes_to_offsets([len(sigs) for sigs in sets])
            ),
            fingerprint=pa.array([sigs.astype(">i8").tobytes().hex() for sigs in sets]),
        )

    apply = apply_kernel_to_each if isinstance(text, list) else apply_kernel
    return apply(text, compute_signatures, _FINGERPRINT_SCHEMA)


def signature_similarity(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two signature sets, or 0 if it is below ``threshold``.

    Two empty sets have similarity 1. The intersection is skipped when the set sizes alone rule out
    reaching ``threshold``.
    """
    sizes = F.size(left), F.size(right)
    min_size = F.least(*sizes)
    max_size = F.greatest(*sizes)
    overlap = F.size(F.array_intersect(left, right))
    jaccard = overlap / (min_size + max_size - overlap)
    similarity = (
        F.when(jaccard >= threshold, jaccard).otherwise(0.0) if threshold else jaccard
    )
    return (
        F.when(max_size == 0, 1.0)
        .when(min_size / max_size < threshold, 0.0)
        .otherwise(similarity)
    )


def compare_versions(
    df: DataFrame, text: Column | str, versions: Mapping[str, Column | str]
) -> DataFrame:
    """Add a text's ``fingerprint`` and, per version, ``<name>_fingerprint`` and ``near_<name>``.

    ``near_<name>`` is the ``signature_similarity`` of the full text and that version. Rows are
    processed independently, so duplicate rows and null ids are preserved, and empty input produces
    empty output. A null text is treated as empty. Existing columns with one of the new names are
    overwritten; all others pass through.
    """
    temp_col = f"spots_{uuid.uuid4().hex}"
    base = F.col(temp_col)[0]
    new_cols = {"fingerprint": base["fingerprint"]}
    for index, name in enumerate(versions, 1):
        version = F.col(temp_col)[index]
        new_cols[f"{name}_fingerprint"] = version["fingerprint"]
        new_cols[f"near_{name}"] = signature_similarity(
            base["signatures"], version["signatures"]
        )
    with_signatures = df.withColumn(
        temp_col, spot_signatures([text, *versions.values()])
    )
    return with_signatures.withColumns(new_cols).drop(temp_col)


def _prefix_buckets(sets: DataFrame, threshold: float) -> DataFrame:
    """Bucket each ``node`` by its rarest signatures in every size band where it can have a match.

    This is prefix filtering: two similar sets share one of the first
    ``(1 - threshold) * length + 1`` signatures of each. Signatures unique to one set count towards
    its prefix but need no bucket.
    """
    postings = sets.select(
        "node", F.size("payload").alias("size"), F.explode("payload")
    )
    postings = postings.withColumnRenamed("col", "signature")
    doc_freqs = (
        postings.groupBy("signature")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    # Materialize the counts to free their shuffle data before the postings are shuffled again.
    doc_freqs = materialize(doc_freqs)
    rarest_first = F.sort_array(F.collect_list(F.struct("holders", "signature")))[
        "signature"
    ]
    by_node = skew_join(postings, doc_freqs, ["signature"]).groupBy("node", "size")

    min_overlap = F.ceil(F.col("size") * threshold - 1e-6)
    prefix_length = (F.size("shared") - min_overlap + 1).cast("int")
    upper_bounds = F.lit(size_bands(threshold))

    def get_band(size: Column) -> Column:
        return F.size(F.filter(upper_bounds, lambda bound: bound < size))

    def get_buckets(band: Column) -> Column:
        prefix = F.slice("shared", 1, prefix_length)
        return F.transform(prefix, lambda signature: F.xxhash64(band, signature))

    bands = F.sequence(get_band(min_overlap), get_band(F.col("size")))
    return (
        by_node.agg(rarest_first.alias("shared"))
        .where(prefix_length > 0)
        .select("node", F.flatten(F.transform(bands, get_buckets)).alias("probed"))
        .withColumn("indexed", F.col("probed"))
    )


def spot_groups(
    documents: DataFrame, threshold: float = 0.8, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Cluster near-duplicate documents (``doc_id``, ``text``) into connected components.

    Every pair with a ``signature_similarity`` of at least ``threshold`` is linked, with no false
    negatives. Every input row is returned, including duplicates, with ``component_id`` set to the
    smallest id in its component. A text without signatures is never linked; neither is a null id,
    which gets a null component. Empty input produces empty output.
    """

    def compute_similarities(sets: pa.Array) -> np.ndarray:
        set_indices = offsets_to_parent_indices(
            sizes_to_offsets(sets.value_lengths().to_numpy())
        )
        signature_ids = to_dense_ids(sets.flatten().to_numpy())
        return jaccard_matrix(signature_ids, set_indices, len(sets), threshold)

    signatures = documents.select(
        F.col("doc_id").cast("bigint"), spot_signatures("text").alias("spot")
    )
    digest = F.md5(F.nullif(F.col("spot.fingerprint"), F.lit(""))).alias("digest")
    with releasing_steps() as keep:
        signatures = materialize(signatures.select("doc_id", "spot.signatures", digest))
        doc_mapping = materialize(
            with_first_copy_id(signatures.drop("signatures"), "doc_id").drop("digest")
        )
        distinct_sets = materialize(
            signatures.dropna()
            .groupBy("digest")
            .agg(F.min("doc_id").alias("node"), F.first("signatures").alias("payload"))
            .select("node", "payload", (8 * F.size("payload")).alias("weight"))
        )
        release(signatures)
        nodes = materialize(
            materialize(_prefix_buckets(distinct_sets, threshold)).join(
                distinct_sets, "node"
            )
        )
        release(distinct_sets)
        clustered = with_component_id(
            doc_mapping,
            find_similarity_components(nodes, compute_similarities, block_bytes),
        )
        return keep(materialize(clustered.select("doc_id", "component_id")))
