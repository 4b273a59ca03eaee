"""Convert star graphs of candidate duplicates into verified edges without enumerating all pairs in a star.

A star consists of a hub and all nodes in the buckets it represents. Each node is first compared only with its
best hub, so a group of n near duplicates takes n comparisons. This can miss an edge between two members, so
a star that still has multiple connected components (the `part` column) is resolved exactly: each node outside
the largest component acts as a hub in turn, in tasks that each process one bounded-size tile of the star.
"""

import logging

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from hiremill.llm.words import sizes_to_offsets
from hiremill.operators.joins import SizedTable, measured
from hiremill.sources.workspace import materialise

log = logging.getLogger(__name__)

# A tile holds two slices of a star. A node's weight is its shingle count plus a fixed overhead, which bounds
# both the shingles and the nodes per slice.
SLICE_WEIGHT = 1 << 19
_NODE_WEIGHT = 512


def find_verified_edges(
    stars: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return edges (a, b) that form the same connected components as all similar pairs within `stars` would.

    `stars` has columns (hub, hub_reach, node, size), with each hub also listed as one of its own nodes.
    `shingle_sets` has columns (node, shingles).
    """
    best_hubs = stars.groupBy("node").agg(
        max_by("hub", struct("hub_reach", "hub")).alias("part")
    )
    hub_edges = _verify_edges(
        best_hubs.filter("part != node"), shingle_sets, threshold_pct
    )
    # Nodes with the same `part` are known to be connected.
    members = hub_edges.look_up(stars, ["node"], ["hub"]).withColumn(
        "part", coalesce("part", "node")
    )
    unresolved = _unresolved_members(members)
    is_large_star = col("outer_slices") > 1
    large_star_nodes = measured(
        unresolved.filter(is_large_star).select("node", "part").distinct()
    )
    if large_star_nodes.count:
        candidates = _prune_candidates(
            unresolved.filter(is_large_star),
            large_star_nodes,
            shingle_sets,
            threshold_pct,
        )
        unresolved = unresolved.filter(~is_large_star).unionByName(
            _unresolved_members(candidates)
        )
    return hub_edges.rows.toDF("a", "b").union(
        _find_edges_in_tiles(unresolved, shingle_sets, threshold_pct)
    )


def _is_similar(overlap, total_size, threshold_pct: int):
    """Check whether two sets whose sizes sum to `total_size` meet the Jaccard threshold. Accepts columns or arrays."""
    return (100 + threshold_pct) * overlap >= threshold_pct * total_size


def _verify_edges(
    edges: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> SizedTable:
    """Return the edges (node, part) whose full shingle sets are similar. Adaptive execution splits skewed hubs."""
    pairs = edges.join(shingle_sets.toDF("part", "hub_shingles"), "part").join(
        shingle_sets, "node"
    )
    overlap = size(array_intersect("shingles", "hub_shingles")).cast("long")
    total_size = size("shingles").cast("long") + size("hub_shingles")
    return measured(
        pairs.filter(_is_similar(overlap, total_size, threshold_pct)).select(
            "node", "part"
        )
    )


def _unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of stars with multiple components, with each star's `largest` component and slice counts."""
    members = members.select("hub", "node", "size", "part")
    weight = F.sum(col("size") + _NODE_WEIGHT).alias("weight")
    components = members.groupBy("hub", "part").agg(weight, F.min("size").alias("size"))
    star_stats = components.groupBy("hub").agg(
        max_by("part", "weight").alias("largest"),
        ceil(F.max("weight") / SLICE_WEIGHT).alias("inner_slices"),
        ceil((F.sum("weight") - F.max("weight")) / SLICE_WEIGHT).alias("outer_slices"),
        F.min("size").alias("least_size"),
    )
    return measured(star_stats.filter("outer_slices > 0")).look_up(
        members, ["hub"], ["node"], "inner"
    )


def _prune_candidates(
    members: DataFrame, nodes: SizedTable, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Drop members that provably have no edge to another component.

    A node's `shared` count, the number of its shingles that occur in any other component, is an upper bound on
    its overlap with any node there. This prunes the many documents that only share a common passage.
    """
    node_sets = nodes.look_up(shingle_sets, ["node"], ["node"], "inner")
    shingles = node_sets.select("node", "part", explode("shingles").alias("shingle"))
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("part") < F.max("part")).alias("crosses")
    )
    shared_shingles = measured(
        shingle_flags.filter("crosses").select("shingle")
    ).look_up(shingles, ["shingle"], ["node"], "left_semi")
    shared_counts = measured(
        shared_shingles.groupBy("node").agg(count("*").alias("shared"))
    )
    can_match = _is_similar(
        col("shared"), col("size") + greatest("least_size", "shared"), threshold_pct
    )
    return shared_counts.look_up(members, ["node"], ["hub"], "inner").filter(can_match)


def _find_edges_in_tiles(
    members: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Find edges by comparing each slice outside a star's largest component with every other slice.

    The largest component is never compared with itself.
    """
    n_outer = col("outer_slices")
    n_inner = col("inner_slices")
    node_hash = xxhash64("node")
    is_outer = col("part") != col("largest")
    slice_id = when(is_outer, pmod(node_hash, n_outer)).otherwise(
        n_outer + pmod(node_hash, n_inner)
    )
    other_slices = array_remove(
        sequence(lit(0), when(is_outer, n_outer + n_inner).otherwise(n_outer) - 1),
        slice_id,
    )
    tile_ids = transform(
        other_slices,
        lambda other: least(slice_id, other) * (n_outer + n_inner)
        + greatest(slice_id, other),
    )
    assignments = measured(
        members.select(
            "hub",
            "node",
            "part",
            is_outer.alias("outsider"),
            explode(tile_ids).alias("tile"),
        )
    )
    log.info("Finishing the stars takes %d sets in tiles", assignments.count)

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
        shingle_ids = (
            pc.list_flatten(tile["shingles"])
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
        )
        offsets = sizes_to_offsets(sizes)
        components = tile["part"].to_numpy().copy()
        edges = []
        for hub in np.flatnonzero(tile["outsider"]):
            in_hub = np.zeros(len(shingle_ids), bool)
            in_hub[shingle_ids[offsets[hub] : offsets[hub + 1]]] = True
            overlap = np.add.reduceat(
                in_hub.take(shingle_ids), offsets[:-1], dtype=np.int64
            )
            matches = np.flatnonzero(
                _is_similar(overlap, sizes + sizes[hub], threshold_pct)
                & (components != components[hub])
            )
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            edges += [(hub, neighbour) for neighbour in matches[first_indices]]
            components[np.isin(components, matched_components)] = components[hub]
        return pa.table(
            list(tile["node"].to_numpy()[np.array(edges, int).reshape(-1, 2).T]),
            names=["a", "b"],
        )

    tiled_sets = shingle_sets.join(assignments.for_join, "node")
    # Materialise so that the caller's next step doesn't start a second Python worker in each of these tasks.
    return materialise(
        tiled_sets.groupBy("hub", "tile").applyInArrow(
            find_spanning_edges, "a long, b long"
        )
    )
