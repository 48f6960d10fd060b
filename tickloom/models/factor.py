"""Market factor estimated as the first principal component of per-symbol returns."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.returns import build_return_matrix

_WEIGHTS_SCHEMA = "symbol string, return_count long, weight double"
_BLOCK_CELLS = 4_000_000


def compute_factor_weights(
    vectors: DataFrame, subspace_dim: int = 32, tolerance: float = 1e-3
) -> DataFrame:
    """Compute symbol weights in the leading factor, with unit L2 norm and a non-negative sum.

    Runs subspace iteration on the row-normalized symbols-by-buckets matrix, which stays on the
    executors. Only a few vectors with one entry per bucket are collected, so driver memory does
    not grow with the number of symbols.
    """
    vectors = vectors.where(F.exists("returns", lambda x: x != 0))
    distinct_buckets = vectors.select(F.explode("buckets").alias("bucket")).distinct()
    buckets = np.sort(distinct_buckets.toArrow()["bucket"].to_numpy())
    if not len(buckets):
        return vectors.sparkSession.createDataFrame([], _WEIGHTS_SCHEMA)

    product = np.random.default_rng(0).normal(
        size=(len(buckets), min(subspace_dim, len(buckets)))
    )
    while True:
        basis = np.linalg.qr(product).Q
        product, row_sum = _compute_gram_product(vectors, buckets, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        eigenvalue = eigenvalues[-1]
        component = basis @ eigenvectors[:, -1]
        if (
            np.linalg.norm(product @ eigenvectors[:, -1] - eigenvalue * component)
            <= tolerance * eigenvalue
        ):
            break
    loading = np.copysign(1 / np.sqrt(eigenvalue), row_sum @ component) * component

    def compute_weights(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, rows in _iter_normalized_blocks(batches, buckets):
            counts = block["returns"].map(len)
            yield block[["symbol"]].assign(return_count=counts, weight=rows @ loading)

    return vectors.mapInPandas(compute_weights, _WEIGHTS_SCHEMA)


def _compute_gram_product(
    vectors: DataFrame, buckets: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``X.T @ X @ basis`` and the sum of the rows of ``X`` in a single pass."""
    width = basis.shape[1] + 1

    def compute_partial_product(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        product = np.zeros((len(buckets), width))
        for _, rows in _iter_normalized_blocks(batches, buckets):
            product += rows.T @ np.column_stack([rows @ basis, np.ones(len(rows))])
        yield pd.DataFrame({"bucket": buckets, "terms": list(product)})

    sums = (
        vectors.mapInPandas(compute_partial_product, "bucket long, terms array<double>")
        .select("bucket", F.posexplode("terms"))
        .groupBy("bucket", "pos")
        .agg(F.sum("col").alias("sum"))
        .toArrow()
        .sort_by([("bucket", "ascending"), ("pos", "ascending")])
    )
    product = sums["sum"].to_numpy().reshape(len(buckets), width)
    return product[:, :-1], product[:, -1]


def _iter_normalized_blocks(
    batches: Iterator[pd.DataFrame], buckets: np.ndarray
) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Yield blocks of symbols with dense, L2-normalized return rows. Missing returns are zero."""
    block_size = max(1, _BLOCK_CELLS // len(buckets))
    for batch in batches:
        for start in range(0, len(batch), block_size):
            block = batch.iloc[start : start + block_size]
            rows = np.nan_to_num(build_return_matrix(block, buckets))
            yield block, rows / np.linalg.norm(rows, axis=1, keepdims=True)
