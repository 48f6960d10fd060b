"""Find near-duplicate embeddings by blockwise cosine similarity within k-means cells.

Each vector is assigned to several cells so that neighbours across a cell boundary are still
compared. A pair that shares several cells is counted in the one with the lowest id. Two kinds of
skew are handled in linear time. Identical vectors are deduplicated into one node. Vectors within
half the threshold angle of a centroid (its *core*) are all within the threshold of each other, so
their links are counted without computing dot products.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns
from tickloom.llm.cells import CellSettings, assign_cells, to_scaled_matrix
from tickloom.llm.tiles import find_linked_pairs, build_tiles, with_component_ids
from tickloom.operators.components import connected_components, local_components
from tickloom.operators.joins import join_lookup
from tickloom.sources.storage import materialize, materialize_result

THRESHOLD = 0.95
BLOCK_ROWS = 1536

_ROUNDING_MARGIN = 1e-9


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    cells: CellSettings = CellSettings(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster (vec_id, embedding) rows and return (vec_id, n_links, component_id, kept) for each.

    Vectors that share a cell are linked if their double-precision cosine similarity is at least
    ``threshold``. ``component_id`` is the minimum vec_id in the connected component, and ``kept``
    is true for rows with that id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Vectors of different lengths are not linked to each other. Links depend only on the vectors, so
    duplicate rows link to each other and are all returned. Null ids are skipped when taking the
    minimum. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be in (0, 1]")

    def build_result() -> DataFrame:
        prepared = materialize(_prepare_embeddings(embeddings))
        nodes = materialize(
            prepared.filter(F.col("content").isNotNull())
            .groupBy("content")
            .agg(
                *alias_columns(
                    node=F.min("row"), vec_id=F.min("vec_id"), copies=F.count("*")
                ),
                F.first("embedding").alias("embedding"),
            )
        )
        links = materialize(_find_links(nodes, threshold, cells, block_rows))
        components = connected_components(
            materialize(links.select("node", "parent").distinct())
        )
        linked_nodes = nodes.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node"
        )
        clusters = with_component_ids(
            linked_nodes.drop("embedding"), components, "vec_id"
        )
        clusters = clusters.select("content", "links", "component_id")
        component_id = F.coalesce("component_id", "vec_id")
        return join_lookup(
            prepared.drop("embedding"), clusters, ["content"], "row", "left"
        ).select(
            "vec_id",
            *alias_columns(n_links=F.zeroifnull("links"), component_id=component_id),
            F.col("vec_id").eqNullSafe(component_id).alias("kept"),
        )

    return materialize_result(embeddings.sparkSession, build_result)


def _prepare_embeddings(embeddings: DataFrame) -> DataFrame:
    """Add a unique row id and, for valid vectors, a 128-bit ``content`` digest."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    digest = F.struct(
        *alias_columns(
            one=F.xxhash64("embedding"), other=F.xxhash64(F.lit(1), "embedding")
        )
    )
    return embeddings.select(
        "vec_id",
        "embedding",
        *alias_columns(
            row=F.monotonically_increasing_id(), content=F.when(is_valid, digest)
        ),
    )


def _find_links(
    nodes: DataFrame, threshold: float, cells: CellSettings, block_rows: int
) -> DataFrame:
    """Return (node, parent, links) rows: edges spanning each component and partial link counts."""
    core_threshold = math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN
    cores = F.filter("nearest", lambda cell: cell.similarity >= core_threshold)
    membership_cols = alias_columns(cells="nearest.cell", core=F.array_min(cores.cell))
    assignments = nodes.join(assign_cells(nodes, threshold, cells), "node")
    assignments = materialize(assignments.select("node", "copies", *membership_cols))
    duplicate_links = assignments.filter(F.col("copies") > 1).select(
        "node", "node", F.col("copies") - 1
    )

    core_members = assignments.filter(F.col("core").isNotNull()).select(
        "core", "node", "copies"
    )
    core_totals = core_members.groupBy("core").agg(
        *alias_columns(first=F.min("node"), rows=F.sum("copies"))
    )
    core_links = join_lookup(core_members, core_totals, ["core"], "node").select(
        "node", "first", F.col("rows") - F.col("copies")
    )

    label = F.coalesce("core", -1 - F.col("node"))
    cell_members = assignments.select(
        "node", *alias_columns(group=F.explode("cells"), label=label, weight=F.lit(1))
    )
    node_vectors = nodes.select("node", "embedding").join(
        assignments.drop("core"), "node"
    )
    cell_links = build_tiles(cell_members, node_vectors, block_rows).applyInArrow(
        lambda tile: _find_tile_links(tile, threshold),
        "node long, parent long, links long",
    )
    return cell_links.union(core_links).union(duplicate_links)


def _find_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    def match_pairs(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        vectors = to_scaled_matrix(tile["embedding"])
        norms = np.linalg.norm(vectors, axis=1)
        similarities = (
            vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        )
        return (similarities >= threshold) & ~_share_earlier_cell(tile, left, right)

    left, right = find_linked_pairs(tile, match_pairs)
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    # Index nodes in sorted order so that every cell picks the same parent for the same component.
    sorted_nodes, node_idx = np.unique(nodes, return_inverse=True)
    parents = sorted_nodes[
        local_components(len(nodes), node_idx[left], node_idx[right])[node_idx]
    ]
    return pa.table({"node": nodes, "parent": parents, "links": link_counts}).filter(
        link_counts > 0
    )


def _share_earlier_cell(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return whether each pair also shares a cell with a lower id than this tile's cell."""
    cells = tile["cells"].combine_chunks()
    row_idx = cells.value_parent_indices().to_numpy()
    cells = cells.flatten().to_numpy()
    is_earlier = cells < tile["group"][0].as_py()
    earlier_cells, cell_idx = np.unique(cells[is_earlier], return_inverse=True)
    is_member = np.zeros((len(tile), len(earlier_cells)), np.float32)
    is_member[row_idx[is_earlier], cell_idx] = 1
    return is_member[left] @ is_member[right].T > 0
