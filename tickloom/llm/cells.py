"""Assign vectors to cells (clusters) using spherical k-means.

Cell size stays roughly constant as the number of vectors grows. If that requires more centroids
than fit in one task, clustering is hierarchical: each cell is split by a separate task to form the
next level. Centroids are never collected or broadcast.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns
from tickloom.llm.arrays import chunk_slices
from tickloom.llm.text import positions
from tickloom.operators.components import local_components
from tickloom.operators.joins import join_materialized_lookup
from tickloom.sources.storage import materialize

_ASSIGN_BATCH_ROWS = 4096
_MAX_MATRIX_ELEMENTS = 2**21


@dataclass(frozen=True)
class CellSettings:
    cell_rows: int = 256  # Target number of vectors per centroid.
    probes: int = 5  # Number of nearest cells each vector is assigned to.
    branching: int = 1024  # Maximum number of centroids fitted per task.
    sample_rows: int = (
        16_384  # Approximate sample size per fit. All vectors are still assigned.
    )
    iterations: int = 8


def assign_cells(
    vectors: DataFrame, merge_above: float, settings: CellSettings
) -> DataFrame:
    """Return each node's ``nearest`` cells as (similarity, cell), by descending similarity.

    ``vectors`` is a materialized table of (node, embedding). Vectors of different dimensions never
    share a cell. Centroids with cosine similarity above ``merge_above`` are merged, so a dense
    cluster of near-duplicates is not split across cells that are never compared.
    """
    num_cells = max(math.ceil(vectors.count() / settings.cell_rows), 2)
    num_levels = math.ceil(math.log(num_cells, settings.branching))
    assigned = vectors.select(
        "node", "embedding", F.size("embedding").cast("long").alias("cell")
    )
    k = math.ceil(num_cells ** (1 / num_levels))
    for _ in range(num_levels):
        nearest = materialize(_split_cells(assigned, k, merge_above, settings))
        assigned = vectors.join(nearest, "node").select(
            "node", "embedding", F.explode("nearest.cell").alias("cell")
        )
    return nearest


def to_scaled_matrix(embeddings: pa.ChunkedArray) -> np.ndarray:
    """Stack vectors of equal dimension into a float64 matrix.

    Each row is scaled by a power of two to prevent overflow when squaring.
    """
    matrix = (
        embeddings.combine_chunks().flatten().to_numpy().reshape(len(embeddings), -1)
    )
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix.astype(np.float64), -exponents)


def spherical_k_means(
    points: np.ndarray, k: int, iterations: int, merge_above: float
) -> np.ndarray:
    """Fit up to ``k`` unit-norm centroids to unit vectors, seeded with the first ``k`` points."""
    centroids = points[:k]
    for _ in range(iterations):
        chunks = chunk_slices(
            np.full(len(points), len(centroids)), _MAX_MATRIX_ELEMENTS
        )
        labels = np.concatenate(
            [(points[chunk] @ centroids.T).argmax(axis=1) for chunk in chunks]
        )
        centroids = _mean_directions(points, labels)
        merge_pairs = np.nonzero(centroids @ centroids.T > merge_above)
        centroids = _mean_directions(
            centroids, local_components(len(centroids), *merge_pairs)
        )
    return centroids


def _split_cells(
    assigned: DataFrame, k: int, merge_above: float, settings: CellSettings
) -> DataFrame:
    """Fit up to ``k`` centroids per cell and find each node's nearest across all of its cells."""

    def fit_centroids(sample: pa.Table) -> pa.Table:
        points = _normalize_rows(to_scaled_matrix(sample.sort_by("draw")["embedding"]))
        centroids = spherical_k_means(points, k, settings.iterations, merge_above)
        return pa.table(
            {"cell": sample["cell"][:1], "centroids": [centroids.tobytes()]}
        )

    def assign_to_centroids(rows: pa.Table, model: pa.Table) -> pa.Table:
        nodes = np.empty(0, np.int64)
        cells = np.empty(0, np.int64)
        similarities = np.empty(0)
        if len(rows):
            points = _normalize_rows(to_scaled_matrix(rows["embedding"]))
            centroids = np.frombuffer(model["centroids"][0].as_py()).reshape(
                -1, points.shape[1]
            )
            cosines = points @ centroids.T
            num_probes = min(settings.probes, len(centroids))
            top_indices = np.argpartition(cosines, -num_probes, axis=1)[:, -num_probes:]
            nodes = np.repeat(rows["node"].to_numpy(), num_probes)
            cells = rows["cell"][0].as_py() * k + top_indices.ravel()
            similarities = np.take_along_axis(cosines, top_indices, axis=1).ravel()
        return pa.table({"node": nodes, "similarity": similarities, "cell": cells})

    num_chunks = F.ceil(F.count("*") / _ASSIGN_BATCH_ROWS)
    cell_stats = materialize(
        assigned.groupBy("cell").agg(
            *alias_columns(rows=F.count("*"), chunks=num_chunks, first=F.min("node"))
        )
    )
    assigned = join_materialized_lookup(
        assigned, cell_stats, ["cell"], "node"
    ).withColumn("draw", F.xxhash64("node"))
    is_sampled = (F.pmod("draw", "rows") < settings.sample_rows) | (
        F.col("node") == F.col("first")
    )
    cell_centroids = materialize(
        assigned.filter(is_sampled)
        .groupBy("cell")
        .applyInArrow(fit_centroids, "cell long, centroids binary")
    )
    replicated_centroids = cell_centroids.join(cell_stats, "cell").select(
        "cell", F.explode(positions(F.col("chunks"))).alias("chunk"), "centroids"
    )
    members = assigned.select(
        "cell", F.pmod("draw", "chunks").alias("chunk"), "node", "embedding"
    )
    ranked_cells = F.sort_array(
        F.collect_list(F.struct("similarity", "cell")), asc=False
    )
    return (
        members.groupBy("cell", "chunk")
        .cogroup(replicated_centroids.groupBy("cell", "chunk"))
        .applyInArrow(assign_to_centroids, "node long, similarity double, cell long")
        .groupBy("node")
        .agg(F.slice(ranked_cells, 1, settings.probes).alias("nearest"))
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _mean_directions(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each cluster's normalized mean, using its first point if the sum is near zero."""
    _, first_indices, labels = np.unique(labels, return_index=True, return_inverse=True)
    sums = np.zeros((len(first_indices), points.shape[1]))
    np.add.at(sums, labels, points)
    return _normalize_rows(
        np.where(
            np.abs(sums).max(axis=1, keepdims=True) > 1e-9, sums, points[first_indices]
        )
    )
