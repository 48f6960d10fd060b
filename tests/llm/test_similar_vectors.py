import math

import numpy as np

from tests.comparison import assert_same_rows
from tests.llm.corpora import brute_force_component_ids, table, with_edge_case_ids
from tests.rows import FORCE_LARGE_DATA_CONFIG
from tickloom.llm.cells import CellSettings, spherical_k_means
from tickloom.llm.similar_vectors import find_similar_vectors
from tickloom.session import temporary_settings

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_dense_cluster_gets_single_centroid():
    rng = np.random.default_rng(0)
    centre = normalize(rng.normal(size=32))
    cluster = rotate_vectors(rng, np.tile(centre, (300, 1)), 0.99)
    points = rng.permutation(
        np.vstack([cluster, normalize(rng.normal(size=(600, 32)))])
    )
    centroids = spherical_k_means(points, 30, 8, merge_above=0.95)
    assert np.allclose(np.linalg.norm(centroids, axis=1), 1) and len(centroids) > 10
    assert (centroids @ centre > 0.95).sum() == 1


def test_links_match_brute_force_search(spark):
    rng = np.random.default_rng(1)
    centre, *others = normalize(rng.normal(size=(40, 16)))
    clusters = [
        rotate_vectors(rng, np.tile(centre, (50, 1)), cosine)
        for cosine in (0.999, 0.965)
    ]
    vectors_2d = [[1.0, 0.0], [2.0, 0.1], [-1.0, 0.0]]
    vectors = np.vstack([*clusters, others, others[:3]]).tolist() + vectors_2d
    invalid = [
        None,
        [],
        [0.0] * 16,
        *([bad, *centre[1:]] for bad in (None, math.nan, math.inf)),
    ]
    extreme = [(centre * scale).tolist() for scale in (1e300, 1e-300)]
    ids, vectors = zip(*with_edge_case_ids([*vectors, *invalid, *invalid, *extreme]))

    def to_unit_vector(vector: list | None) -> np.ndarray:
        values = np.array(vector or [0], float)
        is_valid = np.isfinite(values).all() and values.any()
        return normalize(values / np.abs(values).max()) if is_valid else np.zeros(1)

    normalized = [to_unit_vector(vector) for vector in vectors]
    adjacency = np.array(
        [[len(a) == len(b) and a @ b >= 0.95 for b in normalized] for a in normalized]
    )
    np.fill_diagonal(adjacency, False)
    component_ids = brute_force_component_ids(ids, lambda i, j: adjacency[i, j])
    with temporary_settings(spark, FORCE_LARGE_DATA_CONFIG):
        vectors_df = table(spark, VECTOR_SCHEMA, list(zip(ids, vectors)))
        result_df = find_similar_vectors(
            vectors_df, cells=CellSettings(cell_rows=10), block_rows=20
        )
    link_counts = adjacency.sum(axis=1).tolist()
    assert_same_rows(
        result_df,
        [(i, n, c, i == c) for i, n, c in zip(ids, link_counts, component_ids)],
    )


def test_hierarchical_cells_have_high_recall_near_threshold(spark):
    rng = np.random.default_rng(2)
    originals = normalize(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [
            originals,
            *(rotate_vectors(rng, originals, cosine) for cosine in (0.951, 0.949)),
        ]
    )
    vectors_df = table(spark, VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    two_level_settings = CellSettings(cell_rows=20, branching=20, sample_rows=500)
    result_df = find_similar_vectors(vectors_df, cells=two_level_settings)
    link_counts = result_df.orderBy("vec_id").toArrow()["n_links"].to_numpy()
    exact_counts = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    assert (
        link_counts <= exact_counts
    ).all() and link_counts.sum() >= 0.95 * exact_counts.sum()


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(table(spark, VECTOR_SCHEMA, [])).isEmpty()
