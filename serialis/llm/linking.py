"""Turn the candidate buckets of a similarity filter into verified pairs and connected components.

The input has one row per ``node``, with its ``payload``, the payload size in bytes (``weight``),
the buckets it is stored in (``indexed``) and the buckets it looks up (``probed``). The filter must
be symmetric: for every similar pair, each node must probe a bucket that contains the other.

Candidate pairs are never materialized, because a cluster of near-duplicates produces too many.
Instead, nodes that share buckets are grouped into *blocks* of bounded size. Two blocks with
candidate pairs between them form a *tile*, which a single task compares as a similarity matrix.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from serialis.llm.batches import sorted_distinct
from serialis.operators.keyed import skew_join
from serialis.operators.network_tasks import find_component_roots
from serialis.operators.networks import connected_components
from serialis.sources.tables import empty_table
from serialis.sources.workspace import materialize, materialize_and_count, release

# Maps payloads to their pairwise similarity matrix, with 0 for pairs below the threshold.
SimilarityFn = Callable[[pa.Array], np.ndarray]

BLOCK_BYTES = 4 << 20
# Lower bound on a node's weight, which limits the number of nodes per block.
_MIN_NODE_BYTES = 4096
_BLOCKS_PER_ROW = 1024
_LABEL_PROPAGATION_PASSES = 2
# Tokens in at most this many sets are counted pairwise; the rest use matrix multiplication.
_MAX_RARE_TOKEN_FREQUENCY = 16
_MAX_MATRIX_ELEMENTS = 4 << 20


def _intersection_sizes(
    tokens: np.ndarray, set_ids: np.ndarray, n_sets: int
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes, with the set sizes on the diagonal."""
    tokens, set_ids = np.divmod(
        sorted_distinct(tokens.astype(np.int64) * n_sets + set_ids), n_sets
    )
    is_rare = np.bincount(tokens)[tokens] <= _MAX_RARE_TOKEN_FREQUENCY
    overlaps = np.zeros(n_sets * n_sets, np.int64)
    rare_tokens = tokens[is_rare]
    rare_set_ids = set_ids[is_rare]
    for lag in range(1, min(n_sets, _MAX_RARE_TOKEN_FREQUENCY)):
        matches = np.flatnonzero(rare_tokens[lag:] == rare_tokens[:-lag])
        np.add.at(
            overlaps, rare_set_ids[matches] * n_sets + rare_set_ids[matches + lag], 1
        )
    overlaps = overlaps.reshape(n_sets, n_sets)
    overlaps = overlaps + overlaps.T

    columns = np.cumsum(np.diff(tokens[~is_rare], prepend=-1) > 0) - 1
    rows = set_ids[~is_rare]
    chunk_size = _MAX_MATRIX_ELEMENTS // n_sets
    n_columns = columns.max(initial=-1) + 1
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        matrix = np.zeros((n_sets, min(chunk_size, n_columns - start)), np.float32)
        matrix[rows[chunk], columns[chunk] - start] = 1
        overlaps += (matrix @ matrix.T).astype(np.int32)
    np.fill_diagonal(overlaps, np.bincount(set_ids, minlength=n_sets))
    return overlaps


def to_dense_ids(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode values as dense integer ids."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def jaccard_matrix(
    tokens: np.ndarray, set_ids: np.ndarray, n_sets: int, threshold: float
) -> np.ndarray:
    """Return the Jaccard similarity matrix of ``n_sets`` non-empty sets of dense token ids.

    Similarities below ``threshold`` are set to 0, as ``SimilarityFn`` requires.
    """
    overlaps = _intersection_sizes(tokens, set_ids, n_sets)
    sizes = overlaps.diagonal()
    similarity = overlaps / (sizes[:, None] + sizes - overlaps)
    similarity[similarity < threshold] = 0
    return similarity


def _assign_home_partitions(nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``weight`` and a ``home`` partition shared with most of its candidates.

    Each bucket is represented by its minimum node hash (``head``). In each label propagation pass,
    a node takes the lowest home among the nodes that share one of its heads. This merges in the
    periphery of a large cluster, where each small partition would otherwise need a tile with the
    whole cluster. The assignment affects only performance, never the result.
    """
    node_hash = F.xxhash64("node")
    heads = nodes.select(F.explode("indexed").alias("bucket"), node_hash.alias("head"))
    heads = heads.groupBy("bucket").agg(F.min("head").alias("head"))
    weight = F.greatest("weight", F.lit(_MIN_NODE_BYTES)).alias("weight")
    probes = nodes.select("node", weight, F.explode("probed").alias("bucket"))
    heads_col = F.array_union(F.collect_set("head"), F.array(node_hash)).alias("heads")
    node_heads = materialize(
        skew_join(probes, heads, ["bucket"]).groupBy("node", "weight").agg(heads_col)
    )

    homes = node_heads.withColumn("home", F.array_min("heads"))
    for _ in range(_LABEL_PROPAGATION_PASSES):
        edges = homes.select("node", "weight", "home", F.explode("heads").alias("head"))
        min_homes = edges.groupBy("head").agg(F.min("home").alias("home"))
        by_node = skew_join(edges.drop("home"), min_homes, ["head"]).groupBy(
            "node", "weight"
        )
        homes = by_node.agg(
            F.collect_list("head").alias("heads"), F.min("home").alias("home")
        )
    homes = materialize(homes.drop("heads"))
    release(node_heads)
    return homes


def _with_salt_counts(rows: DataFrame, key: str, target_bytes: int) -> DataFrame:
    """Add ``shares``, the number of salts needed to split each key into ``target_bytes`` parts."""
    salt_counts = rows.groupBy(key).agg(
        F.ceil(F.sum("weight") / target_bytes).alias("shares")
    )
    return skew_join(rows, salt_counts, [key])


def _compare_tiles(
    members: DataFrame, nodes: DataFrame, task: Callable, schema: str
) -> DataFrame:
    with_payloads = skew_join(members, nodes.select("node", "payload"), ["node"])
    return with_payloads.groupBy("tile").applyInArrow(task, schema)


def _components_per_tile(
    members: DataFrame, nodes: DataFrame, similarity_fn: SimilarityFn
) -> DataFrame:
    """Return each tile's components as ``nodes`` arrays, which preserve its edges' connectivity."""

    def find_components(tile: pa.Table) -> pa.Table:
        ids = tile["node"].to_numpy()
        edges = np.nonzero(
            np.triu(similarity_fn(tile["payload"].combine_chunks()) > 0, 1)
        )
        roots = find_component_roots(*edges, len(ids))
        components = [
            ids[roots == root] for root in np.flatnonzero(np.bincount(roots) > 1)
        ]
        return pa.table({"nodes": pa.array(components, pa.list_(pa.int64()))})

    return materialize(
        _compare_tiles(members, nodes, find_components, "nodes array<bigint>")
    )


def _find_cores(
    homes: DataFrame, nodes: DataFrame, similarity_fn: SimilarityFn, block_bytes: int
) -> DataFrame:
    """Return the ``core`` id of each ``node`` in a connected group larger than one block.

    Nodes in an oversized home partition are salted into tiles twice, with independent hashes. The
    two sets of tiles overlap, so a large cluster of near-duplicates is connected with linear work.
    """
    oversized = _with_salt_counts(homes, "home", block_bytes).where(F.col("shares") > 2)
    oversized = oversized.withColumn("deal", F.explode(F.lit([0, 1])))
    tile = F.xxhash64("home", F.pmod(F.xxhash64("node", "deal"), "shares"))
    members, count = materialize_and_count(oversized.select(tile.alias("tile"), "node"))
    cores = empty_table(homes.sparkSession, "node bigint, core bigint")
    if count:
        tile_components = _components_per_tile(members, nodes, similarity_fn)
        components = materialize(
            connected_components(tile_components)
            .toDF("node", "core")
            .join(homes, "node")
        )
        large = _with_salt_counts(components, "core", block_bytes).where(
            F.col("shares") > 1
        )
        cores = materialize(large.select("node", "core"))
        release(tile_components, components)
    release(members)
    return cores


def _assign_tiles(
    homes: DataFrame, nodes: DataFrame, cores: DataFrame, block_bytes: int
) -> DataFrame:
    """Return ``tile``, ``block`` and ``node`` for all candidate pairs not within the same core."""
    homes = homes.join(cores, "node", "left").withColumn(
        "home", F.coalesce("core", "home")
    )
    salt = F.pmod(F.xxhash64("node"), "shares")
    blocks = _with_salt_counts(homes, "home", block_bytes).select(
        "node",
        "core",
        F.xxhash64("home", salt).alias("block"),
        F.xxhash64("home", F.floor(salt / _BLOCKS_PER_ROW)).alias("shelf"),
    )
    node_blocks = materialize(
        nodes.select("node", "probed", "indexed").join(blocks, "node")
    )

    probes = node_blocks.select(
        F.explode("probed").alias("bucket"), "core", "block"
    ).distinct()
    # Pack many blocks into each row, so one comparison skips all those in the probe's own core.
    bucket_index = (
        node_blocks.withColumn("bucket", F.explode("indexed"))
        .groupBy("bucket", F.col("core").alias("other_core"), "shelf")
        .agg(F.collect_set("block").alias("others"))
    )
    block_pairs = (
        skew_join(probes, bucket_index, ["bucket"])
        .where(F.coalesce(F.col("core") != F.col("other_core"), F.lit(True)))
        .withColumn("other", F.explode("others"))
        .groupBy("block", "other")
        .agg(F.collect_set("bucket").alias("buckets"))
        .withColumn("tile", F.sort_array(F.array("block", "other")))
    )
    side_count = F.count("*").over(Window.partitionBy("tile"))
    mutual_pairs = block_pairs.withColumn("sides", side_count).where(
        "sides = 2 OR block = other"
    )
    members = skew_join(
        mutual_pairs, node_blocks.select("node", "block", "probed"), ["block"]
    )
    members = members.where(F.arrays_overlap("probed", "buckets"))
    members = materialize(members.select("tile", "block", "node"))
    release(node_blocks)
    return members


def find_similarity_components(
    nodes: DataFrame, similarity_fn: SimilarityFn, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the ``component`` of each ``node`` that is similar to at least one other node.

    A component is identified by its smallest node id. All candidate pairs are compared except those
    already known to be connected.
    """
    homes = _assign_home_partitions(nodes)
    cores = _find_cores(homes, nodes, similarity_fn, block_bytes)
    members = _assign_tiles(homes, nodes, cores, block_bytes)
    tile_components = _components_per_tile(members, nodes, similarity_fn)
    release(homes, members)
    return connected_components(
        tile_components.union(cores.select(F.array("node", "core")))
    )


def find_similar_pairs(
    nodes: DataFrame, similarity_fn: SimilarityFn, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each similar pair once, with ``left_id`` < ``right_id`` and its ``similarity``."""

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        ids = tile["node"].to_numpy()
        block_ids = tile["block"].to_numpy()
        similarity = similarity_fn(tile["payload"].combine_chunks())
        pair_mask = (similarity > 0) & (ids[:, None] < ids)
        if len(set(tile["tile"][0].as_py())) == 2:
            pair_mask &= block_ids[:, None] != block_ids
        left, right = np.nonzero(pair_mask)
        return pa.table(
            {
                "left_id": ids[left],
                "right_id": ids[right],
                "similarity": similarity[left, right],
            }
        )

    homes = _assign_home_partitions(nodes)
    empty_cores = empty_table(nodes.sparkSession, "node bigint, core bigint")
    members = _assign_tiles(homes, nodes, empty_cores, block_bytes)
    release(homes)
    schema = "left_id bigint, right_id bigint, similarity double"
    return _compare_tiles(members, nodes, find_tile_pairs, schema)


def with_first_copy_id(rows: DataFrame, key: str) -> DataFrame:
    """Add ``first_copy_id``, the minimum ``key`` among rows with the same ``digest``.

    Rows with a null digest or key use their own key.
    """
    non_null_rows = rows.where(F.isnotnull("digest") & F.isnotnull(key))
    first_ids = non_null_rows.groupBy("digest").agg(F.min(key).alias("first_copy_id"))
    null_rows = rows.where(F.isnull("digest") | F.isnull(key)).withColumn(
        "first_copy_id", F.col(key)
    )
    return skew_join(non_null_rows, first_ids, ["digest"]).unionByName(null_rows)


def with_component_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component_id`` from ``components`` by ``first_copy_id``, defaulting to that id."""
    lookup = components.toDF("first_copy_id", "component_id")
    joined = skew_join(rows, lookup, ["first_copy_id"], "left")
    return joined.withColumn(
        "component_id", F.coalesce("component_id", "first_copy_id")
    )
