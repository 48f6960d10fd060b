"""Exact pairwise correlation of symbol returns over each pair's common buckets.

Each pair has its own common buckets, so the correlations are not a distance metric and an index
cannot prune them without missing pairs. Instead, symbols are partitioned into blocks, and each pair
of blocks forms a tile that one task computes with a few matrix products. Pairs are never expanded
into rows: a tile emits only its symbols' top peers, or a spanning forest of its edges. History is
processed one chunk of buckets at a time, so neither task memory nor the number of tiles a symbol
is replicated to grows with the length of the history.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns
from tickloom.functions.times import floor_to_multiple
from tickloom.operators.components import connected_components, local_components
from tickloom.operators.joins import join_lookup
from tickloom.operators.moments import PairMoments
from tickloom.operators.ordering import top_n_per_key, with_row_number
from tickloom.operators.returns import MIN_RETURNS, build_return_matrix
from tickloom.session import get_shuffle_partitions
from tickloom.sources.storage import materialize

BLOCK_SYMBOLS = 1000
CHUNK_BUCKETS = 2048

_TILE_CHUNK_KEYS = ["left", "right", "chunk"]


class CorrelationTile:
    """Correlation matrix between two sorted blocks of symbols; NaN for incomparable pairs."""

    def __init__(
        self, left: range, right: range, chunks: Iterable[pd.DataFrame], min_common: int
    ):
        self.is_diagonal = left == right
        self.left = np.empty(len(left), object)
        self.right = np.empty(len(right), object)
        moments = PairMoments.of_nothing(len(left), len(right))
        for chunk in chunks:
            returns = build_return_matrix(
                chunk, np.unique(np.concatenate(chunk["buckets"].to_list()))
            )
            symbol_indices = chunk["number"].to_numpy()
            block_returns = []
            for block, symbols in ((left, self.left), (right, self.right)):
                in_block = (symbol_indices >= block.start) & (
                    symbol_indices < block.stop
                )
                offsets = symbol_indices[in_block] - block.start
                symbols[offsets] = chunk["symbol"].to_numpy()[in_block]
                block_returns.append(np.full((len(block), returns.shape[1]), np.nan))
                block_returns[-1][offsets] = returns[in_block]
            moments = moments.merge(PairMoments.of(*block_returns))
        self.common = moments.count
        self.correlation = moments.correlation(min_common)
        if self.is_diagonal:
            np.fill_diagonal(self.correlation, np.nan)


def find_top_correlated_peers(
    vectors: DataFrame,
    num_peers: int = 3,
    min_common: int = MIN_RETURNS,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Return each symbol's most positively correlated peers, breaking ties by ascending peer."""

    def find_tile_top_peers(tile: CorrelationTile) -> list[pd.DataFrame]:
        views = [(tile.left, tile.right, tile.common, tile.correlation)]
        if not tile.is_diagonal:
            views.append((tile.right, tile.left, tile.common.T, tile.correlation.T))
        top_peers = []
        for symbols, peers, common_counts, correlation in views:
            remaining = np.where(np.isnan(correlation), -np.inf, correlation)
            for _ in range(num_peers):
                max_indices = np.arange(len(symbols)), remaining.argmax(axis=1)
                columns = {
                    "symbol": symbols,
                    "peer": peers[max_indices[1]],
                    "common_buckets": common_counts[max_indices].astype(np.int64),
                    "correlation": remaining[max_indices],
                }
                top_peers.append(
                    pd.DataFrame(columns)[np.isfinite(remaining[max_indices])]
                )
                remaining[max_indices] = -np.inf
        return top_peers

    schema = "symbol string, peer string, common_buckets long, correlation double"
    candidates = _map_tiles(
        vectors, find_tile_top_peers, schema, min_common, block_symbols
    )
    return top_n_per_key(
        candidates, ["symbol"], [F.desc("correlation"), "peer"], num_peers
    ).select("symbol", "position", "peer", "common_buckets", "correlation")


def group_correlated_symbols(
    vectors: DataFrame,
    min_correlation: float = 0.85,
    min_common: int = MIN_RETURNS,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Find connected components of highly correlated symbols, labelled by their minimum symbol."""

    def build_tile_forest(tile: CorrelationTile) -> list[pd.DataFrame]:
        sources, targets = np.nonzero(tile.correlation >= min_correlation)
        if tile.is_diagonal:
            symbols = tile.left
            in_upper_triangle = sources < targets
            sources = sources[in_upper_triangle]
            targets = targets[in_upper_triangle]
        else:
            symbols = np.concatenate([tile.left, tile.right])
            targets = targets + len(tile.left)
        degrees = np.bincount(
            np.concatenate([sources, targets]), minlength=len(symbols)
        )
        roots = local_components(len(symbols), sources, targets)
        forest = pd.DataFrame(
            {"symbol": symbols, "root": symbols[roots], "links": degrees}
        )
        return [forest[degrees > 0]]

    schema = "symbol string, root string, links long"
    forests = materialize(
        _map_tiles(vectors, build_tile_forest, schema, min_common, block_symbols)
    )
    link_counts = forests.groupBy("symbol").agg(F.sum("links").alias("link_count"))
    groups = connected_components(forests.select("symbol", "root")).toDF(
        "symbol", "group_symbol"
    )
    members = (
        vectors.select("symbol")
        .join(groups, "symbol", "left")
        .join(link_counts, "symbol", "left")
        .withColumn("group_symbol", F.coalesce("group_symbol", "symbol"))
    )
    non_root_counts = groups.groupBy("group_symbol").count()
    return join_lookup(
        members, non_root_counts, ["group_symbol"], "symbol", "left"
    ).select(
        "symbol",
        "group_symbol",
        (F.zeroifnull("count") + 1).alias("group_size"),
        F.zeroifnull("link_count").alias("link_count"),
    )


def _map_tiles(
    vectors: DataFrame,
    summarize: Callable[[CorrelationTile], list[pd.DataFrame]],
    schema: str,
    min_common: int,
    block_symbols: int,
) -> DataFrame:
    num_symbols = vectors.count()
    chunk_buckets = CHUNK_BUCKETS
    num_blocks = max(1, math.ceil(num_symbols / block_symbols))

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups = (
            group for batch in batches for group in batch.groupby(_TILE_CHUNK_KEYS)
        )
        for starts, tile_groups in groupby(groups, lambda group: group[0][:2]):
            left, right = (
                range(start, min(start + block_symbols, num_symbols))
                for start in starts
            )
            by_chunk = groupby(tile_groups, lambda group: group[0])
            chunks = (
                pd.concat([pdf for _, pdf in chunk_groups])
                for _, chunk_groups in by_chunk
            )
            yield from summarize(CorrelationTile(left, right, chunks, min_common))

    def get_chunk_start(bucket: Column) -> Column:
        return floor_to_multiple(bucket, chunk_buckets)

    entries = F.arrays_zip("buckets", "returns")
    in_chunk = F.filter(
        entries, lambda entry: get_chunk_start(entry.buckets) == F.col("chunk")
    )
    numbered_symbols = with_row_number(vectors.select("symbol"), [], ["symbol"])
    own_block = floor_to_multiple("number", block_symbols)
    all_blocks = F.sequence(
        F.lit(0), F.lit((num_blocks - 1) * block_symbols), F.lit(block_symbols)
    )
    tile_keys = {
        "left": F.least(own_block, "partner"),
        "right": F.greatest(own_block, "partner"),
    }
    # Tiles are small but compute-heavy, so their partitions must not be coalesced by size.
    num_partitions = get_shuffle_partitions(vectors.sparkSession)
    return (
        vectors.join(numbered_symbols, "symbol")
        .withColumn(
            "chunk",
            F.explode(F.array_distinct(F.transform("buckets", get_chunk_start))),
        )
        .select(
            "symbol",
            "chunk",
            *alias_columns(number=F.col("position") - 1, moves=in_chunk)
        )
        .select("symbol", "chunk", "number", "moves.buckets", "moves.returns")
        .withColumn("partner", F.explode(all_blocks))
        .withColumns(tile_keys)
        .repartition(min(num_partitions, num_blocks * num_blocks), "left", "right")
        .sortWithinPartitions(*_TILE_CHUNK_KEYS)
        .mapInPandas(process_partition, schema)
    )
