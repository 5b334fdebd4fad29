"""Spherical k-means cells that partition vectors by direction.

A bounded sample can only support a limited number of cells. Oversized cells are therefore split by
a second-level k-means, each fitted in its own task, which squares the number of possible cells.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serialis.llm.batches import to_list_array
from serialis.llm.tables import bounded_sample
from serialis.sources.workspace import materialize, materialize_and_count, release

_KMEANS_ITERATIONS = 8
_SAMPLES_PER_CELL = 32
_MIN_SAMPLES_PER_CELL = 4
_MAX_MATMUL_ELEMENTS = 4 << 20
_REASSIGNMENT_SCHEMA = pa.schema(
    {"node": pa.int64(), "cell": pa.int32(), "parts": pa.list_(pa.int64())}
)


def to_padded_matrix(
    lists: pa.ListArray, filler: float, min_width: int = 0
) -> np.ndarray:
    """Convert lists to matrix rows padded with ``filler``, which also determines the dtype."""
    lengths = lists.value_lengths().to_numpy()
    matrix = np.full((len(lists), max(min_width, lengths.max())), filler)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def to_unit_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``dim`` and L2-normalize them in double precision."""
    matrix = to_padded_matrix(vectors, 0.0, dim)[:, :dim]
    # Prescaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 0.5)


def find_nearest_cells(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each vector's ``k`` nearest centroids, with the nearest one first."""
    batch_size = max(1, _MAX_MATMUL_ELEMENTS // len(centroids))
    nearest = []
    for start in range(0, len(vectors), batch_size):
        distances = (
            -vectors[start : start + batch_size].astype(np.float32) @ centroids.T
        )
        order = np.argpartition(distances, (0, k - 1), axis=1)
        nearest.append(order[:, :k].astype(np.int32))
    return np.concatenate(nearest)


def _deduplicate_centroids(centroids: np.ndarray, max_cosine: float) -> np.ndarray:
    """Drop centroids whose cosine similarity to an earlier one exceeds ``max_cosine``."""
    batch_size = max(1, _MAX_MATMUL_ELEMENTS // len(centroids))
    duplicate_masks = []
    for start in range(0, len(centroids), batch_size):
        is_close = (
            centroids[start : start + batch_size] @ centroids[: start + batch_size].T
            > max_cosine
        )
        duplicate_masks.append(np.tril(is_close, start - 1).any(axis=1))
    return centroids[~np.concatenate(duplicate_masks)]


def spherical_kmeans(vectors: np.ndarray, k: int, max_cosine: float) -> np.ndarray:
    """Fit up to ``k`` deduplicated unit centroids to unit vectors given in random order.

    Without deduplication, a large cluster of near duplicates would be split across many centroids.
    """
    centroids = _deduplicate_centroids(vectors[:k].astype(np.float32), max_cosine)
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros(centroids.shape)
        np.add.at(sums, find_nearest_cells(vectors, centroids, 1)[:, 0], vectors)
        norms = np.linalg.norm(sums, axis=1)
        centroids[norms > 0] = sums[norms > 0] / norms[norms > 0, None]
        centroids = _deduplicate_centroids(centroids, max_cosine)
    return centroids


def _normalized_residuals(vectors: np.ndarray) -> np.ndarray:
    """Project out the mean direction of a cell's vectors and L2-normalize the residuals."""
    eps = np.finfo(float).tiny
    mean = vectors.mean(axis=0)
    residuals = vectors - np.outer(vectors @ mean / max(mean @ mean, eps), mean)
    return residuals / np.maximum(np.linalg.norm(residuals, axis=1, keepdims=True), eps)


@dataclass(frozen=True)
class CellIndex:
    """An index of vectors (``node``, ``embedding``) in overlapping cells of about ``cell_rows``.

    Each k-means fit, on the driver or in a task, uses at most ``most_sample_values`` scalar values.
    """

    threshold: float
    cells_per_vector: int
    cell_rows: int
    most_sample_values: int

    def _centroids(self, vectors: np.ndarray, num_cells: int) -> np.ndarray:
        double_angle_cosine = 2 * max(self.threshold, 0) ** 2 - 1
        max_cells = math.ceil(len(vectors) / _MIN_SAMPLES_PER_CELL)
        return spherical_kmeans(vectors, min(num_cells, max_cells), double_angle_cosine)

    def _most_rows(self, dim: int) -> int:
        return max(1, self.most_sample_values // dim)

    def fit(self, vectors: DataFrame, vector_count: int) -> np.ndarray:
        """Fit the first-level centroids, using the most common vector dimension."""
        dim = vectors.agg(F.mode(F.size("embedding"), True)).first()[0]
        if dim is None:
            return np.ones((1, 1), np.float32)
        num_cells = math.ceil(vector_count * self.cells_per_vector / self.cell_rows)
        max_rows = min(num_cells * _SAMPLES_PER_CELL, self._most_rows(dim))
        sample = bounded_sample(vectors, "node", max_rows)
        sample = sample.select(
            F.xxhash64("node").alias("draw"), F.slice("embedding", 1, dim)
        )
        unit_vectors = to_unit_vectors(
            sample.toArrow().sort_by("draw")[1].combine_chunks(), dim
        )
        return self._centroids(unit_vectors, num_cells)

    def _fit_parts(self, members: DataFrame, dim: int) -> DataFrame:
        """Fit subcell ``centroids`` per ``cell``, omitting cells with too few to reduce the work."""
        max_rows = self._most_rows(dim)

        def fit_cell(sample: pa.Table) -> pa.Table:
            sample = sample.sort_by("draw")[:max_rows]
            residuals = _normalized_residuals(
                to_unit_vectors(sample["embedding"].combine_chunks(), dim)
            )
            centroids = self._centroids(residuals, sample["parts"][0].as_py())
            result = pa.table(
                {"cell": sample["cell"][:1], "centroids": [centroids.tobytes()]}
            )
            return result if len(centroids) > self.cells_per_vector**2 else result[:0]

        num_subcells = F.ceil(F.col("loose") * self.cells_per_vector / self.cell_rows)
        sample_size = F.least(num_subcells * _SAMPLES_PER_CELL, F.lit(max_rows))
        uniform_hash = F.xxhash64("node", "cell") / 2.0**64 + 0.5
        return (
            members.where(
                F.isnull("centre") & (uniform_hash < sample_size / F.col("loose"))
            )
            .select(
                "cell",
                "embedding",
                num_subcells.alias("parts"),
                uniform_hash.alias("draw"),
            )
            .groupBy("cell")
            .applyInArrow(fit_cell, "cell int, centroids binary")
        )

    def _moves(
        self, members: DataFrame, subcell_centroids: DataFrame, dim: int
    ) -> DataFrame:
        """Return each ``node``'s replaced cells (``left``) and new subcells (``entered``).

        Each cell is hashed into shards of bounded size, with its centroids replicated to each shard.
        """

        def reassign(shard: pa.Table, model: pa.Table) -> pa.Table:
            if not len(shard) or not len(model):
                return _REASSIGNMENT_SCHEMA.empty_table()
            centroids = np.frombuffer(
                model["centroids"][0].as_py(), np.float32
            ).reshape(-1, dim)
            vectors = to_unit_vectors(shard["embedding"].combine_chunks(), dim)
            nearest = find_nearest_cells(
                vectors, centroids, self.cells_per_vector
            ).astype(np.int64)
            subcell_ids = nearest.ravel() | (model["cell"][0].as_py() + 1) << 32
            subcells = to_list_array(
                subcell_ids, np.arange(len(vectors) + 1) * self.cells_per_vector
            )
            return pa.table(
                [shard["node"], shard["cell"], subcells], schema=_REASSIGNMENT_SCHEMA
            )

        shard_id = F.pmod(F.xxhash64("node"), "shares").alias("share")
        sharded = members.select("cell", shard_id, "node", "embedding")
        replicated = subcell_centroids.selectExpr(
            "cell", "explode(sequence(0, shares - 1)) share", "centroids"
        )
        return (
            sharded.groupBy("cell", "share")
            .cogroup(replicated.groupBy("cell", "share"))
            .applyInArrow(reassign, "node bigint, cell int, parts array<bigint>")
            .groupBy("node")
            .agg(F.collect_list("cell"), F.flatten(F.collect_list("parts")))
            .toDF("node", "left", "entered")
        )

    def split_crowded(self, assigned: DataFrame, dim: int) -> DataFrame:
        """Replace each oversized cell in a vector's ``cells`` with that cell's nearest subcells.

        Vectors with a ``centre`` do not count towards the size limit, as no split can separate them.
        """
        members = assigned.select(
            "node", "embedding", "centre", F.explode("cells").alias("cell")
        )
        cell_sizes = members.groupBy("cell").agg(
            F.count_if(F.isnull("centre")).alias("loose"),
            F.ceil(F.count("*") / self._most_rows(dim)).alias("shares"),
        )
        is_oversized = F.col("loose") > self.cells_per_vector**2 * self.cell_rows
        oversized_cells, oversized_count = materialize_and_count(
            cell_sizes.where(is_oversized)
        )
        if oversized_count:
            # The broadcast side has at most one row per first-level centroid.
            members = members.join(F.broadcast(oversized_cells), "cell")
            subcell_centroids = materialize(
                self._fit_parts(members, dim).join(oversized_cells, "cell")
            )
            reassignments = materialize(self._moves(members, subcell_centroids, dim))
            release(subcell_centroids)
            new_cells = F.coalesce(
                F.concat(F.array_except("cells", "left"), "entered"), "cells"
            )
            reassigned = assigned.join(reassignments, "node", "left").withColumn(
                "cells", new_cells
            )
            assigned = reassigned.select(*assigned.columns)
        release(oversized_cells)
        return assigned
