"""Connected components for graphs with integer ids, including graphs with high-degree nodes and long paths."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.joins import estimate_partitions
from tickframe.session import materialize

EDGE_SCHEMA = "node bigint, root bigint"

_BATCHES_AT_ONCE = 50


def find_component_roots(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest id in each node's component, for an in-memory graph with `edges` of shape (2, n_edges)."""
    roots = np.arange(n_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots


def build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce a (2, n_edges) array to one edge from each non-root id to its component's smallest id, sorted by id."""
    ids, local_ids = np.unique(edges, return_inverse=True)
    roots = ids[find_component_roots(len(ids), local_ids.reshape(2, -1))]
    return pa.record_batch({"node": ids[ids != roots], "root": roots[ids != roots]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root id in a two-column edge list. A component's root is its smallest id.

    Each iteration contracts the edges within each partition to stars, then applies pointer jumping. Only pointer
    jumping brings a high-degree node's edges together, and it is a join, so Spark can split the skewed partitions.
    """
    edges = materialize(edges.toDF("node", "root"))
    n_partitions = estimate_partitions(edges)
    if not n_partitions:
        return edges
    edges = edges.coalesce(n_partitions).mapInArrow(_contract_edges, EDGE_SCHEMA)
    while True:
        by_node = (
            edges.repartition("node")
            .sortWithinPartitions("node")
            .coalesce(n_partitions)
        )
        edges = materialize(by_node.mapInArrow(_contract_edges, EDGE_SCHEMA))
        parents = edges.groupBy("node").agg(
            F.min("root").alias("parent"), F.max("root").alias("rival")
        )
        parents = materialize(parents.coalesce(n_partitions))
        root_parents = parents.select(F.col("node").alias("root"), "parent")
        joined = materialize(
            edges.join(root_parents, "root", "left").coalesce(n_partitions)
        )
        updated = joined.filter("parent IS NOT NULL")
        conflicts = parents.filter("parent < rival")
        if updated.select("node").union(conflicts.select("node")).isEmpty():
            return parents.select("node", F.col("parent").alias("root"))
        edges = joined.select("node", F.coalesce("parent", "root").alias("root"))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges to stars in bounded chunks. The last edge is carried over, since its node may span chunks."""
    batches, carryover = iter(batches), []
    while chunk := list(islice(batches, _BATCHES_AT_ONCE)):
        stars = build_star_edges(
            np.hstack(
                [
                    [batch["node"].to_numpy(), batch["root"].to_numpy()]
                    for batch in [*carryover, *chunk]
                ]
            )
        )
        carryover = [stars[-1:]]
        yield stars[:-1]
    yield from carryover
