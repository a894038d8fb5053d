"""Cluster symbols that are transitively connected by high correlation, and so do not diversify each other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.operators.arrays import to_batch
from tickframe.operators.tiles import Tile, Tiles
from tickframe.session import materialize


def correlation_clusters(
    tiles: Tiles, threshold: float = 0.8, min_observations: int = 30
) -> DataFrame:
    """Return each symbol's cluster (labelled by its minimum symbol), the cluster size and the symbol's degree.

    A dense cluster has quadratically many edges, so edges are reduced within each tile. A tile emits one row per
    connected symbol: its local degree (`links`), and the minimum symbol of its local component (`root`).
    """

    def find_local_components(tile: Tile) -> Iterator[pa.RecordBatch]:
        correlation, observations = tile.correlate("returns")
        is_edge = (np.abs(correlation) > threshold) & (observations >= min_observations)
        edges = np.stack([tile.first[is_edge], tile.second[is_edge]])
        degrees = np.bincount(edges.ravel(), minlength=len(tile.symbols))
        root = np.arange(len(tile.symbols))
        while (root[edges[0]] != root[edges[1]]).any():
            np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
            while (root != root[root]).any():
                root = root[root]
        nodes = np.flatnonzero(degrees)
        yield to_batch(
            symbol=tile.symbols.take(nodes),
            root=tile.symbols.take(root[nodes]),
            links=degrees[nodes],
        )

    local_components = materialize(
        tiles.map(find_local_components, "symbol string, root string, links bigint")
    )
    members = (
        tiles.histories.select("symbol")
        .join(
            local_components.groupBy("symbol").agg(F.sum("links").alias("links")),
            "symbol",
            "left",
        )
        .join(
            connected_components(local_components.select("symbol", "root")).toDF(
                "symbol", "root"
            ),
            "symbol",
            "left",
        )
        .select(
            "symbol",
            F.coalesce("root", "symbol").alias("cluster"),
            F.coalesce("links", F.lit(0)).alias("links"),
        )
    )
    cluster_sizes = members.groupBy("cluster").agg(F.count("*").alias("cluster_size"))
    return members.join(cluster_sizes, "cluster").select(
        "symbol", "cluster", "cluster_size", "links"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every non-root node of a two-column edge list. A root is its component's minimum node.

    Implements the alternating star contraction of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). A node's neighbours are only aggregated to their minimum, so high-degree nodes need no skew handling.
    """
    node, root, min_neighbour = map(F.col, ("node", "root", "least"))

    def with_min_neighbour(pairs: DataFrame) -> DataFrame:
        return pairs.join(
            pairs.groupBy(node).agg(F.least(node, F.min(root)).alias("least")), "node"
        )

    def normalize_edges(pairs: DataFrame) -> DataFrame:
        oriented = pairs.select(
            F.greatest(*pairs.columns).alias("node"),
            F.least(*pairs.columns).alias("root"),
        )
        return materialize(oriented.filter(node != root).distinct())

    edges = normalize_edges(edges)
    while True:
        symmetric = edges.union(edges.select(root, node))
        degrees = symmetric.groupBy(node).agg(
            F.count("*").alias("degree"), F.min(root).alias("least")
        )
        # Converged once the graph is a star forest: every node with a smaller neighbour has degree 1.
        if degrees.filter((min_neighbour < node) & (F.col("degree") > 1)).isEmpty():
            return edges
        large_star = (
            with_min_neighbour(symmetric)
            .filter(root > node)
            .select(root, min_neighbour)
            .toDF("node", "root")
        )
        edges = normalize_edges(
            with_min_neighbour(large_star).select(
                F.explode(F.array(node, root)), min_neighbour
            )
        )
