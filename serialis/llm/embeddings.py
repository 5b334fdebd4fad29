"""Near-duplicate vector detection by blockwise comparison within spherical k-means cells.

Vectors within half the threshold angle of the same centroid are all pairwise linked. A large enough
set of them forms a *core*, whose internal links are counted without pairwise comparison.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serialis.llm.batches import to_list_array, to_struct_array
from serialis.llm.cells import (
    CellIndex,
    find_nearest_cells,
    to_padded_matrix,
    to_unit_vectors,
)
from serialis.llm.linking import with_component_id, with_first_copy_id
from serialis.operators.keyed import skew_join
from serialis.operators.network_tasks import find_component_roots
from serialis.operators.networks import connected_components
from serialis.sources.workspace import materialize, materialize_and_count, release

_NO_CORE = -1


def _assign_cells(centroids: np.ndarray, k: int, threshold: float) -> Column:
    """Return a vector's ``k`` nearest ``cells`` and its ``centre``.

    ``centre`` is the nearest centroid if it is within half the threshold angle, otherwise null.
    """
    k, dim = min(k, len(centroids)), centroids.shape[1]
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9

    def assign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            unit_vectors = to_unit_vectors(vectors, dim)
            cells = find_nearest_cells(unit_vectors, centroids, k)
            nearest = centroids[cells[:, 0]].astype(float)
            cosines = (unit_vectors * nearest).sum(axis=1) / np.linalg.norm(
                nearest, axis=1
            )
            is_close = (cosines >= half_angle_cosine) & (
                vectors.value_lengths().to_numpy() == dim
            )
            yield to_struct_array(
                cells=to_list_array(
                    cells.ravel(), np.arange(len(unit_vectors) + 1) * k
                ),
                centre=pa.array(cells[:, 0], mask=~is_close),
            )

    return F.arrow_udf(assign, "struct<cells array<int>, centre int>")("embedding")


def _with_cores(assigned: DataFrame, least_rows: int) -> DataFrame:
    """Add ``core``, ``core_rows`` and ``root``. Vectors in no core get ``_NO_CORE`` and nulls."""
    cores = (
        assigned.dropna(subset="centre")
        .groupBy("centre")
        .agg(F.count("*"), F.sum("copies"), F.min("node"))
        .toDF("centre", "vectors", "core_rows", "root")
        .where(F.col("vectors") >= least_rows)
        .select("centre", F.col("centre").alias("core"), "core_rows", "root")
    )
    # The broadcast side has at most one row per centroid.
    return assigned.join(F.broadcast(cores), "centre", "left").fillna(
        {"core": _NO_CORE}
    )


def _build_tiles(assigned: DataFrame, block_rows: int) -> DataFrame:
    """Hash each cell into blocks and replicate each vector to every tile (block pair) of its block.

    Each core has its own blocks, which are not paired with each other.
    """
    members = assigned.selectExpr(
        "node", "copies", "embedding", "cells", "core", "size(embedding) AS width"
    ).withColumn("cell", F.explode("cells"))
    block_counts = (
        members.groupBy("cell", "width", "core")
        .agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
        .groupBy("cell", "width")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("core", "blocks"))).alias(
                "blocks"
            )
        )
    )
    return (
        skew_join(members, block_counts, ["cell", "width"])
        .selectExpr("*", "pmod(xxhash64(node), blocks[core]) AS own_no")
        .selectExpr("*", "shiftleft(bigint(core), 32) + own_no AS block")
        .selectExpr("*", "explode(blocks) AS (other_core, other_blocks)")
        .where(f"core = {_NO_CORE} OR core != other_core")
        .selectExpr("*", "explode(sequence(0, other_blocks - 1)) AS other_no")
        .selectExpr("*", "shiftleft(bigint(other_core), 32) + other_no AS other")
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*members.columns, "block", "low", "high")
    )


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the linked row count and local component root of each linked vector in a tile."""
    cell, dim, low, high = (
        tile[name][0].as_py() for name in ("cell", "width", "low", "high")
    )
    tile = tile.sort_by("node")
    ids, copies, block_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    vectors = to_unit_vectors(tile["embedding"].combine_chunks(), dim)
    low_indices = np.flatnonzero(block_ids == low)
    high_indices = np.flatnonzero(block_ids == high)
    is_linked = vectors[low_indices] @ vectors[high_indices].T >= threshold
    left, right = np.nonzero(np.triu(is_linked, 1) if low == high else is_linked)
    left = low_indices[left]
    right = high_indices[right]

    # Deduplicate pairs that share several cells by counting them only in the lowest-numbered one.
    cells = to_padded_matrix(tile["cells"].combine_chunks(), filler=cell)
    for cell_ids in cells.T:
        is_duplicate = (cell_ids[left] < cell) & (
            cell_ids[left, None] == cells[right]
        ).any(axis=1)
        left = left[~is_duplicate]
        right = right[~is_duplicate]
    degrees = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    roots = ids[find_component_roots(left, right, len(ids))]
    return pa.table(
        {"node": ids, "links": degrees.astype(np.int64), "root": roots}
    ).filter(degrees > 0)


def _is_finite_nonzero(vector: Column) -> Column:
    min_value = F.array_min(vector)
    max_value = F.array_max(vector)
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    # Spark orders NaN above infinity, so the upper bound also rejects NaN.
    return (
        has_no_nulls
        & (min_value > -math.inf)
        & (max_value < math.inf)
        & ((min_value != 0) | (max_value != 0))
    )


def group_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    cells_per_vector: int = 4,
    cell_rows: int = 1000,
    block_rows: int = 1500,
    most_sample_values: int = 8 << 20,
) -> DataFrame:
    """Group vectors (``vec_id``, ``embedding``) into connected components by cosine similarity.

    Two vectors are linked if their similarity is at least ``threshold``. The number of cells is
    chosen to give about ``cell_rows`` members each. Cells are fitted on a sample of at most
    ``most_sample_values`` scalar values, with at least four vectors per cell, which also bounds the
    size of the centroids sent to tasks. Each vector is assigned to its ``cells_per_vector`` nearest
    cells. An oversized cell is split the same way, using its own sample. All links within a cell
    are found, with no limit on their number. There are no false positives, but a pair that shares
    no cell is missed.

    Each row is returned with ``n_links`` (the number of other rows directly linked to it),
    ``component_id`` (the smallest id in its component) and ``kept`` (whether it has that id).
    Identical vectors and duplicate rows are linked; vectors of different dimensions are not. A
    vector that is null, empty or zero, or contains a null or non-finite value, has no links. A row
    with a null id also has no links; it is kept and has a null component. Empty input produces
    empty output.
    """

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, threshold)

    vector = F.col("embedding")
    digest = F.concat_ws(":", F.xxhash64(vector), F.xxhash64(F.size(vector), vector))
    rows = embeddings.select(F.col("vec_id").cast("bigint"), vector)
    rows = rows.withColumn("digest", F.when(_is_finite_nonzero(vector), digest))
    distinct_vectors, vector_count = materialize_and_count(
        rows.dropna(subset=["vec_id", "digest"])
        .groupBy("digest")
        .agg(F.min("vec_id"), F.count("*"), F.first(vector))
        .drop("digest")
        .toDF("node", "copies", "embedding")
    )
    index = CellIndex(threshold, cells_per_vector, cell_rows, most_sample_values)
    centroids = index.fit(distinct_vectors, vector_count)
    with_cells = distinct_vectors.withColumn(
        "found", _assign_cells(centroids, cells_per_vector, threshold)
    )
    assigned = materialize(with_cells.select(*distinct_vectors.columns, "found.*"))
    with_cores = _with_cores(assigned, least_rows=block_rows // 4)
    core_links = with_cores.dropna(subset="root").selectExpr(
        "node", "core_rows - copies", "root"
    )
    links = materialize(
        _build_tiles(index.split_crowded(with_cores, centroids.shape[1]), block_rows)
        .groupBy("cell", "width", "low", "high")
        .applyInArrow(link_tile, "node bigint, links bigint, root bigint")
        .union(core_links)
    )
    release(assigned)

    duplicate_links = distinct_vectors.where("copies > 1").select(
        "node", F.col("copies") - 1
    )
    degrees = (
        links.select("node", "links")
        .union(duplicate_links)
        .groupBy("node")
        .sum("links")
    )
    components = connected_components(
        links.select(F.array("node", "root").alias("nodes"))
    )
    grouped = with_component_id(
        with_first_copy_id(rows.drop("embedding"), "vec_id"), components
    )
    with_degrees = skew_join(
        grouped, degrees.toDF("first_copy_id", "links"), ["first_copy_id"], "left"
    )
    return with_degrees.select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )
