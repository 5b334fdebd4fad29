import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from serialis.llm.cells import CellIndex
from serialis.llm.embeddings import group_near_duplicate_vectors
from tests.llm.support import compute_component_ids, with_conflicting_columns
from tests.support import to_multiset, make_df


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id bigint, embedding array<double>", rows)
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosines, rng):
    """Return random unit vectors with the given cosine similarities to the input unit vectors."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def brute_force_adjacency(vectors):
    return (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )


@pytest.mark.parametrize(
    "sizes",
    [{"cell_rows": 100}, {"cell_rows": 20, "most_sample_values": 8192}],
    ids=["one level", "split cells"],
)
def test_high_recall_near_threshold_without_false_positives(spark, sizes):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(2500, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            3 * rotate_vectors(base_vectors, rng.uniform(0.945, 0.96, 2500), rng),
        ]
    )
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    rows = (
        group_near_duplicate_vectors(embeddings_df, **sizes).orderBy("vec_id").collect()
    )

    degrees = np.array([row.n_links for row in rows])
    expected = brute_force_adjacency(vectors).sum(axis=1)
    assert (degrees <= expected).all()
    assert degrees.sum() / expected.sum() >= 0.97


def test_splits_only_oversized_cells_of_unclustered_vectors(spark):
    rng = np.random.default_rng(3)
    center = np.tile(l2_normalize(rng.normal(size=(1, 64))), (3000, 1))
    vectors = rotate_vectors(center, np.full(3000, 0.6), rng).tolist()
    rows = [
        (node, vector, None, [0, 1] if node < 50 else [0])
        for node, vector in enumerate(vectors)
    ]
    rows += [(node, vectors[0], 2, [2]) for node in range(3000, 6000)]
    schema = "node bigint, embedding array<double>, centre int, cells array<int>"

    index = CellIndex(
        0.95, cells_per_vector=4, cell_rows=100, most_sample_values=64_000
    )
    split_df = index.split_crowded(make_df(spark, schema, rows), 64)
    cell_sizes = dict(
        split_df.select(F.explode("cells")).groupBy("col").count().collect()
    )
    assert (cell_sizes.pop(1), cell_sizes.pop(2)) == (50, 3000)
    assert sum(cell_sizes.values()) == 4 * 3000
    assert max(cell_sizes.values()) < 200


def test_oversized_cell_split_into_blocks_counts_each_pair_once(spark):
    rng = np.random.default_rng(1)
    center = np.tile(l2_normalize(rng.normal(size=(1, 8))), (300, 1))
    cluster = rotate_vectors(center, rng.uniform(0.8, 1, 300), rng)
    vectors = np.vstack([cluster, cluster[:20], cluster[:5]])
    adjacency = brute_force_adjacency(vectors)
    component_ids = compute_component_ids(
        range(len(vectors)), zip(*adjacency.nonzero())
    )

    groups_df = group_near_duplicate_vectors(
        make_embeddings_df(spark, enumerate(vectors.tolist())), block_rows=40
    )
    assert to_multiset(groups_df) == to_multiset(
        (vec_id, adjacency[vec_id].sum(), component_id, vec_id == component_id)
        for vec_id, component_id in component_ids.items()
    )


def test_finds_all_edges_when_a_third_of_rows_are_near_duplicates(spark):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.normal(size=(2000, 64)))
    cosines = np.append(rng.uniform(0.99, 1, 900), rng.uniform(0.93, 0.99, 100))
    vectors = np.vstack(
        [
            base_vectors,
            rotate_vectors(np.tile(base_vectors[0], (1000, 1)), cosines, rng),
        ]
    )
    vectors = np.vstack([vectors, vectors[2000:2010]])
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    groups_df = group_near_duplicate_vectors(
        embeddings_df, cell_rows=100, block_rows=200
    ).orderBy("vec_id")
    assert [row.n_links for row in groups_df.collect()] == brute_force_adjacency(
        vectors
    ).sum(axis=1).tolist()


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    singletons = [*enumerate(invalid_vectors * 2, 100), (50, [1.0, 1.0, 0.0])]
    duplicates = [
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (1, [1e300, 1e300]),
        (3, [1e-300, 1e-300]),
    ]
    groups_df = group_near_duplicate_vectors(
        make_embeddings_df(spark, [*singletons, *duplicates, (None, [1.0, 1.0])])
    )
    assert to_multiset(groups_df) == to_multiset(
        [(vec_id, 0, vec_id, True) for vec_id, _ in [*singletons, (None, None)]]
        + [(vec_id, 3, 1, vec_id == 1) for vec_id, _ in duplicates]
    )


def test_similarity_threshold_is_inclusive(spark):
    embeddings_df = make_embeddings_df(
        spark, [(1, [1.0, 1.0, 1.0, 1.0]), (2, [1.0, 0.0, 0.0, 0.0])]
    )
    assert to_multiset(group_near_duplicate_vectors(embeddings_df, 0.5)) == to_multiset(
        [(1, 1, 1, True), (2, 1, 1, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []
