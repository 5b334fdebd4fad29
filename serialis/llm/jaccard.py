"""An exact self-join of documents on the Jaccard similarity of their word n-grams.

Candidates are filtered by the pigeonhole principle over a partition of the hash universe (Deng, Li,
Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins", 2015). Each set
allocates 0, 1 or 2 units to each of its segments, ``reach + 1`` in total, where ``reach`` bounds
its distance to a similar set. Any similar set then has an identical segment where at least 1 unit
was allocated, or a segment one deletion away where 2 were. Units are allocated to the segments with
the shortest inverted lists, which avoids probing on boilerplate.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from serialis.llm.batches import apply_kernel, valid_text
from serialis.llm.linking import (
    BLOCK_BYTES,
    find_similarity_components,
    find_similar_pairs,
    with_component_id,
    with_first_copy_id,
)
from serialis.llm.shingles import BAND_BITS, Shingler
from serialis.llm.tables import lookup_join
from serialis.operators.keyed import skew_join
from serialis.sources.workspace import materialize, materialize_and_count, release

_PLACEMENT_FIELDS = "band bigint, reach bigint"
_SET_SUMMARY_SCHEMA = f"struct<n_shingles bigint, digest string, placements array<struct<{_PLACEMENT_FIELDS}>>>"
_NEIGHBOURHOODS_SCHEMA = (
    f"array<struct<{_PLACEMENT_FIELDS}, segments array<array<bigint>>>>"
)
_SIGNATURE_BAND_EXPR = f"signature & {2**BAND_BITS - 1} AS band"


def _summarize_sets(texts: DataFrame, shingler: Shingler) -> DataFrame:
    """Compute each row's shingle count, band placements and ``first_copy_id``."""
    summary = apply_kernel("text", shingler.describe, _SET_SUMMARY_SCHEMA)
    sets = materialize(
        texts.select("doc_id", summary.alias("set")).select("doc_id", "set.*")
    )
    summaries = materialize(with_first_copy_id(sets, "doc_id").drop("digest"))
    release(sets)
    return summaries


def _prefilter_sets(texts: DataFrame, sets: DataFrame, shingler: Shingler) -> DataFrame:
    """Return the distinct sets that may have a match, with their text and the ``bands`` to probe.

    A segment unique to one set cannot match any other set's. Most sets have more unique segments
    than their ``reach``, giving a zero-cost allocation with no candidates, so they are pruned here.
    """
    duplicate_ids = sets.where(F.col("doc_id") != F.col("first_copy_id")).select(
        "doc_id"
    )
    deduplicated = lookup_join(texts, duplicate_ids, "doc_id", "left_anti")
    signatures = apply_kernel("text", shingler.signatures, "array<bigint>")
    unique_segment_counts = (
        deduplicated.select("doc_id", signatures.alias("signatures"))
        .select("doc_id", F.explode("signatures").alias("signature"))
        .groupBy("signature")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .where(F.col("holders") == 1)
        .groupBy("doc_id", F.expr(_SIGNATURE_BAND_EXPR))
        .agg(F.count("*").alias("unshared"))
    )
    candidate_bands = (
        sets.where(F.col("doc_id") == F.col("first_copy_id"))
        .select("doc_id", F.inline("placements"))
        .join(unique_segment_counts, ["doc_id", "band"], "left")
        .where(F.coalesce("unshared", F.lit(0)) <= F.col("reach"))
        .groupBy("doc_id")
        .agg(F.collect_set("band").alias("bands"))
    )
    grouped = lookup_join(texts, candidate_bands, "doc_id").groupBy(
        F.col("doc_id").alias("node"), "bands"
    )
    return materialize(grouped.agg(F.max(valid_text("text")).alias("payload")))


def _build_postings(candidates: DataFrame, shingler: Shingler) -> DataFrame:
    """Build postings for all full segments and for one-deletion neighbours that equal one of them.

    ``wholes`` is the length of the signature's inverted list of full segments.
    """
    neighbourhoods = apply_kernel(
        "payload", shingler.neighbourhoods, _NEIGHBOURHOODS_SCHEMA
    )
    segments = (
        candidates.select("node", "bands", neighbourhoods.alias("placements"))
        .select("node", "bands", F.inline("placements"))
        .where(F.array_contains("bands", F.col("band")))
        .select(
            "node", "reach", F.posexplode("segments").alias("segment", "signatures")
        )
    )
    inverted_lists = segments.groupBy(F.get("signatures", 0).alias("signature"))
    postings = segments.select(
        "node",
        "reach",
        "segment",
        F.posexplode("signatures").alias("variant", "signature"),
    ).select(
        "node",
        "reach",
        "segment",
        "signature",
        (F.col("variant") == 0).alias("is_whole"),
    )
    return materialize(
        skew_join(
            postings, inverted_lists.agg(F.count("*").alias("wholes")), ["signature"]
        )
    )


def _allocate_buckets(postings: DataFrame) -> DataFrame:
    """Return each ``node``'s minimum-cost ``probed`` buckets and the buckets it is ``indexed`` in.

    Full segments are keyed by their signature, and one-deletion neighbours by its bitwise NOT.
    """
    is_whole = F.col("is_whole")
    signature = F.col("signature")
    deletion_counts = (
        postings.where(~is_whole)
        .groupBy("signature")
        .agg(F.count("*").alias("shortened"))
    )
    segments = (
        skew_join(postings, deletion_counts, ["signature"], "left")
        .select("*", F.expr(_SIGNATURE_BAND_EXPR))
        .repartition("node")
        .groupBy("node", "band", "reach", "segment")
        .agg(
            F.max(F.when(is_whole, signature)).alias("whole"),
            F.collect_list(F.when(~is_whole, signature)).alias("deletions"),
            F.max(F.when(is_whole, F.col("wholes") - 1)).alias("equal"),
            F.coalesce(F.max(F.when(is_whole, F.col("shortened"))), F.lit(0)).alias(
                "longer"
            ),
            F.sum(F.when(is_whole, 0).otherwise(F.col("wholes"))).alias("shorter"),
        )
    )
    # A segment's second unit requires its first, so its cost is floored at the first unit's cost.
    first_unit = F.struct(
        F.col("equal").alias("cost"),
        F.array_compact(F.array(F.when(F.col("equal") > 0, F.col("whole")))).alias(
            "probed"
        ),
        F.array_compact(
            F.array(F.when(F.expr("equal + longer > 0"), F.col("whole")))
        ).alias("own"),
    )
    superset_bucket = F.when(F.col("longer") > 0, F.bitwise_not("whole"))
    second_unit = F.struct(
        F.greatest("equal", F.col("longer") + F.col("shorter")).alias("cost"),
        F.array_compact(F.array_append("deletions", superset_bucket)).alias("probed"),
        F.transform("deletions", F.bitwise_not).alias("own"),
    )
    units = F.posexplode(F.array(first_unit, second_unit)).alias("unit_no", "unit")
    cost_window = Window.partitionBy("node", "band").orderBy(
        "unit.cost", "unit_no", "segment"
    )
    return (
        segments.select("node", "band", "reach", "segment", units)
        .withColumn("is_spent", F.row_number().over(cost_window) <= F.col("reach") + 1)
        .groupBy("node")
        .agg(
            F.flatten(F.collect_list(F.expr("if(is_spent, unit.probed, NULL)"))).alias(
                "probed"
            ),
            F.flatten(F.collect_list("unit.own")).alias("indexed"),
        )
        .where(F.size("probed") > 0)
    )


def _generate_candidates(
    documents: DataFrame, shingler: Shingler
) -> tuple[DataFrame, DataFrame]:
    """Return the set summaries of all rows and the candidate nodes that need verification."""
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    sets = _summarize_sets(texts, shingler)
    candidates = _prefilter_sets(texts, sets, shingler)
    postings = _build_postings(candidates, shingler)
    payloads = candidates.select(
        "node", "payload", F.octet_length("payload").alias("weight")
    )
    nodes = materialize(_allocate_buckets(postings).join(payloads, "node"))
    release(candidates, postings)
    return sets, nodes


def jaccard_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) into connected components by Jaccard similarity.

    Text is split on ASCII whitespace, and A-Z is lowercased. A document's shingle set contains its
    distinct n-grams of ``shingle_words`` words, or the entire text if it is shorter. Two sets are
    linked if their Jaccard similarity is greater than or equal to ``threshold``. Set sizes are
    computed from 64-bit shingle hashes.

    Every input row, including duplicates, is returned with ``n_shingles``, ``component_id`` (the
    smallest id in its component) and ``first_copy_id`` (the smallest id with the same set). A text
    without words has no links. A row with a null id also has none, and both its output ids are
    null. Different texts must have different ids. Long texts are not truncated, and empty input
    produces empty output.
    """
    shingler = Shingler(shingle_words, threshold)
    sets, nodes = _generate_candidates(documents, shingler)
    grouped = with_component_id(
        sets, find_similarity_components(nodes, shingler.similarities, block_bytes)
    )
    release(nodes)
    return grouped.select("doc_id", "n_shingles", "component_id", "first_copy_id")


def jaccard_pairs(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Find the similar pairs underlying ``jaccard_groups``, with identical sets deduplicated.

    Returns the pairs of first copies (``left_id``, ``right_id``, ``similarity``) and the mapping
    from each document to its first copy (``doc_id``, ``first_copy_id``).
    """
    shingler = Shingler(shingle_words, threshold)
    sets, nodes = _generate_candidates(documents, shingler)
    pairs = find_similar_pairs(nodes, shingler.similarities, block_bytes)
    return pairs, sets.select("doc_id", "first_copy_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_groups`` group, preserving all columns.

    Duplicate rows are kept once. Rows without links are kept, including those with a null id.
    """
    groups = jaccard_groups(documents, shingle_words, threshold).where(
        F.isnotnull("doc_id")
    )
    is_canonical = F.col("doc_id") == F.col("component_id")
    id_stats = groups.groupBy("doc_id").agg(
        F.max(is_canonical).alias("stays"), F.count("*").alias("rows")
    )
    duplicates = id_stats.where("NOT stays OR rows > 1")
    duplicates, repeated_id_count = materialize_and_count(duplicates, F.col("stays"))

    rows = documents.select("doc_id", F.struct("*").alias("row"))
    deduplicated = lookup_join(rows, duplicates.select("doc_id"), "doc_id", "left_anti")
    if repeated_id_count:
        repeated_rows = lookup_join(
            rows, duplicates.where("stays").select("doc_id"), "doc_id"
        )
        deduplicated = deduplicated.unionByName(
            repeated_rows.dropDuplicates(["doc_id"])
        )
    return deduplicated.select("row.*")
