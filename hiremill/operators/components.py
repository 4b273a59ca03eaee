"""Connected components, by randomised contraction (after Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, least, struct, xxhash64

from hiremill.operators.joins import SizedTable, measured


def connected_components(edges: DataFrame) -> SizedTable:
    """Return (node, component) for undirected edges (a, b), labelling each component with one of its nodes.

    Nodes that have only self-loops are excluded.

    Each iteration contracts every node into the neighbour with the lowest hash, until no edge remains. This
    shrinks both chains and hubs by a constant factor, so the number of iterations is logarithmic in the
    graph size rather than proportional to its diameter.
    """
    star_edges = _to_star_edges(edges)
    merges: list[SizedTable] = []
    while star_edges.count:
        merges.append(_merge_targets(star_edges.rows))
        star_edges = _to_star_edges(
            _relabel_endpoint(
                _relabel_endpoint(star_edges.rows, merges[-1], "a"), merges[-1], "b"
            )
        )

    labels = (
        merges.pop()
        if merges
        else SizedTable(star_edges.rows.toDF("node", "component"), 0, 0)
    )
    for merge in reversed(merges):
        joined_df = labels.look_up(
            merge.rows.toDF("merged", "node"), ["node"], ["merged"]
        )
        # A merge target without a label already represents its whole component.
        labels = measured(
            joined_df.select("merged", coalesce("component", "node")).toDF(
                "node", "component"
            )
        )
    return labels


def _node_priority(endpoint: str) -> Column:
    return struct(xxhash64(endpoint).alias("hash"), col(endpoint).alias("node"))


def _merge_targets(edges: DataFrame) -> SizedTable:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    min_endpoint = least(_node_priority("a"), _node_priority("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return measured(
        candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))
    )


def _relabel_endpoint(edges: DataFrame, merge: SizedTable, endpoint: str) -> DataFrame:
    other_endpoint = "b" if endpoint == "a" else "a"
    joined_df = merge.look_up(
        edges.withColumnRenamed(endpoint, "node"), ["node"], [other_endpoint], "inner"
    )
    return joined_df.select(col("component").alias(endpoint), other_endpoint)


def _to_star_edges(edges: DataFrame) -> SizedTable:
    """Reduce each batch of edges to stars with the same connectivity. Like a map-side combine, this needs no shuffle."""
    non_loop_edges = edges.filter(col("a") != col("b")).select("a", "b")
    hashed_edges = non_loop_edges.select(
        "*", xxhash64("a").alias("a_hash"), xxhash64("b").alias("b_hash")
    )
    return measured(hashed_edges.mapInArrow(_flatten_batches, non_loop_edges.schema))


def _flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node directly to the lowest-hash node reachable within its batch, using union-find."""
    for edges in batches:
        hashes = np.concatenate(
            [edges["a_hash"].to_numpy(), edges["b_hash"].to_numpy()]
        )
        nodes = (
            pa.concat_arrays([edges["a"], edges["b"]]).take(hashes.argsort()).unique()
        )
        a, b = (pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in "ab")
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        leaves = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch({"a": nodes.take(root[leaves]), "b": nodes.take(leaves)})
