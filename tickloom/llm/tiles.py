"""Pairwise comparison within arbitrarily large groups, split into tiles that each fit in a task.

Each group is hash-partitioned into blocks of bounded weight. A *tile* is one block or a pair of
blocks. Member pairs exist only as a matrix inside a tile, which returns at most one row per member.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns
from tickloom.llm.text import positions
from tickloom.operators.components import connected_components, local_components
from tickloom.operators.joins import join_lookup
from tickloom.sources.storage import materialize

# Takes a tile and its left and right row indexes, and returns a boolean matrix of linked pairs.
Comparison = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]

_TILE_KEYS = ("group", "left_block", "right_block")
# One in this many members of a block is an anchor, replicated to the group's other blocks.
_MEMBERS_PER_ANCHOR = 16
# Large blocks only reduce replication when paired with many others. Otherwise, blocks are limited
# to this fraction of the full weight, which balances a huge group better and compares fewer pairs.
_SMALL_BLOCK_FRACTION = 1 / 6


def build_tiles(members: DataFrame, items: DataFrame, block_weight: int) -> GroupedData:
    """Build tiles that cover each pair of differently labelled members of a group exactly once.

    ``members`` has group, node, label and weight columns; ``items`` is joined on node to add more.
    Members with the same label need no comparison, so blocks of a group's dominant label (by weight)
    are not paired with each other. A huge set of duplicates with few outliers takes linear work.
    """
    weight = F.col("weight")
    dominant_weight = F.col("usual_weight")
    other_weight = weight - dominant_weight
    small_weight = block_weight * _SMALL_BLOCK_FRACTION
    # Isolating a low-weight label would save little and replicate all other rows to an extra tile.
    is_isolated = dominant_weight > small_weight
    dominant_block_weight = F.greatest(
        F.least(other_weight, F.lit(block_weight)), F.lit(small_weight)
    )
    mixed_blocks = F.ceil(
        F.when(is_isolated, other_weight).otherwise(weight) / block_weight
    )
    dominant_blocks = F.when(
        is_isolated, F.ceil(dominant_weight / dominant_block_weight)
    ).otherwise(0)
    layouts = (
        members.groupBy("group", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            *alias_columns(
                weight=F.sum("weight"),
                usual_weight=F.max("weight"),
                usual=F.max_by("label", "weight"),
            )
        )
        .filter(weight > dominant_weight)
        .select(
            "group",
            "usual",
            *alias_columns(open_blocks=mixed_blocks, usual_blocks=dominant_blocks)
        )
    )
    n_mixed = F.col("open_blocks")
    n_dominant = F.col("usual_blocks")
    is_dominant = (n_dominant > 0) & (F.col("label") == F.col("usual"))
    block = F.when(is_dominant, n_mixed + _assign_block(n_dominant)).otherwise(
        _assign_block(n_mixed)
    )
    n_partners = F.when(is_dominant, n_mixed).otherwise(n_mixed + n_dominant)
    return (
        join_lookup(members, layouts, ["group"], "node")
        .select(
            *members.drop("weight").columns,
            *alias_columns(block=block, partners=n_partners)
        )
        .join(items, "node")
        .withColumn("partner", F.explode(positions(F.col("partners"))))
        .withColumn("left_block", F.least("block", "partner"))
        .withColumn("right_block", F.greatest("block", "partner"))
        .drop("partner", "partners")
        .groupBy(*_TILE_KEYS)
    )


def find_linked_pairs(
    tile: pa.Table, compare: Comparison
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indexes of the linked, differently labelled pairs assigned to this tile."""
    blocks = tile["block"].to_numpy()
    labels = tile["label"].to_numpy()
    left_block = tile["left_block"][0].as_py()
    right_block = tile["right_block"][0].as_py()
    left = np.flatnonzero(blocks == left_block)
    right = np.flatnonzero(blocks == right_block)
    is_linked = labels[left, None] != labels[right]
    if left_block == right_block:
        is_linked &= left[:, None] < right
    if is_linked.any():
        is_linked &= compare(tile, left, right)
    rows, columns = np.nonzero(is_linked)
    return left[rows], right[columns]


def find_linked_components(
    members: DataFrame,
    items: DataFrame,
    compare: Comparison,
    block_weight: int,
    prune: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return (node, parent) connected components of all within-group links found by ``compare``.

    ``members`` holds materialized (group, node, leader, weight) rows, where the leader is the
    group's minimum node. The first pass groups nodes by their minimum leader and compares them
    within blocks, which resolves most groups. Groups that still span multiple components go through
    :func:`build_tiles`, with each member's current ``root`` as its ``label``. Before that pass,
    ``prune`` may drop members that cannot have links, or give the same label to members that cannot
    link to each other.
    """

    def build_forests(tiles: GroupedData) -> DataFrame:
        schema = "node long, parent long"
        return materialize(
            tiles.applyInArrow(lambda tile: _spanning_forest(tile, compare), schema)
        )

    leader_tiles = _build_leader_tiles(
        members, items.withColumn("root", F.col("node")), block_weight
    )
    components = connected_components(build_forests(leader_tiles))
    root = F.coalesce("parent", "node")
    members = members.join(components, "node", "left").select(
        "group", "node", "weight", *alias_columns(root=root, label=root)
    )
    remaining_edges = build_forests(
        build_tiles(prune(materialize(members)), items, block_weight)
    )
    return connected_components(components.unionByName(remaining_edges))


def with_component_ids(
    items: DataFrame, components: DataFrame, id_column: str
) -> DataFrame:
    """Add each node's component ``root``, and the component's minimum id as ``component_id``."""
    items = materialize(
        items.join(components, "node", "left")
        .withColumn("root", F.coalesce("parent", "node"))
        .drop("parent")
    )
    # Singletons fall back to their own id, so only multi-node components need a lookup row.
    min_ids = (
        items.groupBy("root")
        .agg(*alias_columns(least=F.min(id_column), nodes=F.count("*")))
        .filter(F.col("nodes") > 1)
        .drop("nodes")
    )
    return (
        join_lookup(items, min_ids, ["root"], "node", "left")
        .withColumn("component_id", F.coalesce("least", id_column))
        .drop("least")
    )


def _build_leader_tiles(
    members: DataFrame, items: DataFrame, block_weight: int
) -> GroupedData:
    """Group nodes by minimum leader into single-block tiles that share anchor nodes."""
    small_weight = block_weight * _SMALL_BLOCK_FRACTION
    # Cap weights so even the heaviest nodes fit two per block, or they would never be compared.
    weight = F.least(F.max("weight"), F.lit(small_weight / 2))
    nodes = materialize(
        members.groupBy("node").agg(
            *alias_columns(group=F.min("leader"), weight=weight)
        )
    )
    layouts = (
        nodes.groupBy("group")
        .agg(
            *alias_columns(
                blocks=F.ceil(F.sum("weight") / small_weight), nodes=F.count("*")
            )
        )
        .filter(F.col("nodes") > 1)
        .drop("nodes")
    )
    n_blocks = F.col("blocks")
    is_anchor = (F.col("node") == F.col("group")) | (
        _assign_block(n_blocks * _MEMBERS_PER_ANCHOR) == 0
    )
    block_ids = F.when(is_anchor, positions(n_blocks)).otherwise(
        F.array(_assign_block(n_blocks))
    )
    return (
        join_lookup(nodes, layouts, ["group"], "node")
        .join(items, "node")
        .withColumn("block", F.explode(block_ids))
        .select(
            "*", *alias_columns(label="node", left_block="block", right_block="block")
        )
        .drop("blocks", "weight")
        .groupBy(*_TILE_KEYS)
    )


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _spanning_forest(tile: pa.Table, compare: Comparison) -> pa.Table:
    """Return spanning forest edges between member roots that preserve the tile's connectivity."""
    roots, root_indexes = np.unique(tile["root"].to_numpy(), return_inverse=True)
    left, right = find_linked_pairs(tile, compare)
    parents = roots[
        local_components(len(roots), root_indexes[left], root_indexes[right])
    ]
    is_child = parents != roots
    return pa.table({"node": roots[is_child], "parent": parents[is_child]})
