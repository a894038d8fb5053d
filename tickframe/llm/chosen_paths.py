"""Chosen Path candidate search, based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join".

Each tree node samples positions of the MinHash signature and buckets its sets into child nodes by the tokens at those
positions. Two sets with similarity s agree on a token with probability s, so similar sets tend to share a bucket.
Small nodes are compared exhaustively, and enough independent trees are built to reach the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    find_component_roots,
    build_star_edges,
)
from tickframe.llm.joins import skew_aware_join, estimate_partitions
from tickframe.llm.shingles import SIGNATURE_TOKENS, TOKEN_BYTES, signature_matrix
from tickframe.session import materialize, get_target_parallelism

LEAF_SETS = 64

_PLANNED_LEVELS = 4
_DENSITY_SAMPLE = 32


@dataclass(frozen=True)
class ForestConfig:
    """Forest parameters. Signatures that agree on at least `min_agreement` tokens form a candidate pair."""

    trees: int
    branches: int
    tokens_per_level: int
    min_agreement: int

    @classmethod
    def plan(cls, threshold: float, recall: float) -> ForestConfig:
        """Choose the fewest trees that find a pair of similarity `threshold` with probability `recall` at depth 4."""
        if not (0.3 <= threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "threshold must lie from 0.3 to 1, and recall between 0 and 1."
            )
        tokens = min(max(round(math.log(0.45) / math.log(min(threshold, 0.99))), 1), 8)
        branches = math.ceil(1.6 / threshold**tokens)

        agreement = np.arange(SIGNATURE_TOKENS + 1)
        binomial_coeffs = np.array(
            [math.comb(SIGNATURE_TOKENS, n) for n in agreement], np.float64
        )
        pmf = (
            binomial_coeffs
            * threshold**agreement
            * (1 - threshold) ** (SIGNATURE_TOKENS - agreement)
        )
        min_agreement = int(np.searchsorted(np.cumsum(pmf), (1 - recall) / 100))

        collision_prob = survival_prob = (agreement / SIGNATURE_TOKENS) ** tokens * (
            agreement >= min_agreement
        )
        for _ in range(_PLANNED_LEVELS - 1):
            survival_prob = collision_prob * (1 - (1 - survival_prob) ** branches)
        trees = 1
        while pmf @ (1 - survival_prob) ** trees > 1 - recall:
            trees += 1
        return cls(trees, branches, tokens, min_agreement)


def find_candidates(sets: DataFrame, forest: ForestConfig, seed: int = 0) -> DataFrame:
    """Build the forest over (id, signature), and return (id, group, centrality) for sets with a candidate match.

    A group is a connected component of candidate pairs. A dense node, a large one whose sets are mostly similar, would
    never split, so its sets are grouped without pairwise comparison. `centrality` counts a set's dense nodes.
    """
    signatures = sets.select("id", "signature")
    frontier = signatures.withColumn("node", F.lit(seed).cast("bigint"))
    branches = forest.trees
    leaves = []
    dense = []
    n_partitions = max(
        get_target_parallelism(sets.sparkSession), estimate_partitions(sets)
    )
    while True:
        assignments = _assign_child_nodes(frontier, branches, forest.tokens_per_level)
        sizes = (
            assignments.groupBy("node")
            .agg(F.count("*").alias("size"), F.min("id").alias("least"))
            .filter("size > 1")
        )
        members = skew_aware_join(
            assignments, sizes.coalesce(n_partitions), "node"
        ).coalesce(n_partitions)
        members = materialize(members.join(signatures, "id").coalesce(n_partitions))
        leaves.append(members.filter(F.col("size") <= LEAF_SETS))
        large = members.filter(F.col("size") > LEAF_SETS)
        n_partitions = estimate_partitions(large)
        if not n_partitions:
            break
        large = large.coalesce(n_partitions)
        large = materialize(
            skew_aware_join(
                large, _mean_agreement(large, n_partitions), "node", "left"
            ).coalesce(n_partitions)
        )
        is_dense = F.coalesce("agreement", F.lit(0)) >= forest.min_agreement
        dense.append(large.filter(is_dense).select("id", "least"))
        frontier = large.filter(~is_dense)
        branches = forest.branches
        signatures = (
            frontier.select("id", "signature").distinct().coalesce(n_partitions)
        )

    dense_edges = reduce(DataFrame.union, dense, large.select("id", "least").limit(0))
    leaf_members = reduce(DataFrame.union, leaves)
    components = connected_components(
        _compare_leaves(leaf_members, forest.min_agreement).union(dense_edges)
    )
    grouped = components.select(
        F.explode(F.array("node", "root")).alias("id"), "root", F.lit(0).alias("dense")
    )
    return (
        grouped.union(dense_edges.select("id", F.lit(None), F.lit(1)))
        .groupBy("id")
        .agg(F.max("root").alias("group"), F.sum("dense").alias("centrality"))
    )


def _assign_child_nodes(members: DataFrame, branches: int, tokens: int) -> DataFrame:
    """Hash each set to one child node per branch of its current node, and return (id, node)."""
    positions = (
        F.pmod(F.xxhash64("node", "branch", F.lit(n)), SIGNATURE_TOKENS).cast("int")
        for n in range(tokens)
    )
    sampled_tokens = (
        F.substring("signature", TOKEN_BYTES * pos + 1, F.lit(TOKEN_BYTES))
        for pos in positions
    )
    branched = members.withColumn(
        "branch", F.explode(F.sequence(F.lit(1), F.lit(branches)))
    )
    return branched.select(
        "id", F.xxhash64("node", "branch", *sampled_tokens).alias("node")
    )


def _pairwise_agreements(
    nodes: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield both flattened indices and the matching token count for all signature pairs within each list."""
    node_idx = pc.list_parent_indices(nodes).to_numpy()
    tokens = signature_matrix(nodes.flatten())
    left = np.arange(len(node_idx))
    last_idx = np.searchsorted(node_idx, node_idx, side="right") - 1
    offset = 1
    while len(left := left[left + offset <= last_idx[left]]):
        yield left, left + offset, np.count_nonzero(
            tokens[left] == tokens[left + offset], axis=1
        )
        offset += 1


def _mean_agreement(members: DataFrame, n_partitions: int) -> DataFrame:
    """Return (node, agreement): the mean matching token count per pair, estimated from a sample of the node's sets."""

    def mean_per_node(nodes: pa.Array) -> pa.Array:
        node_idx = pc.list_parent_indices(nodes).to_numpy()
        totals = np.zeros(len(nodes))
        n_pairs = np.zeros(len(nodes))
        for left, _, agreement in _pairwise_agreements(nodes):
            totals += np.bincount(node_idx[left], agreement, len(nodes))
            n_pairs += np.bincount(node_idx[left], minlength=len(nodes))
        return pa.array(totals / np.maximum(n_pairs, 1))

    sampled = members.filter(
        F.pmod(F.xxhash64("id", "node"), F.col("size")) < _DENSITY_SAMPLE
    )
    nodes = (
        sampled.groupBy("node")
        .agg(F.collect_list("signature").alias("signatures"))
        .coalesce(n_partitions)
    )
    return nodes.select(
        "node", F.arrow_udf(mean_per_node, "double")("signatures").alias("agreement")
    )


def _compare_leaves(members: DataFrame, min_agreement: int) -> DataFrame:
    """Return star edges connecting the candidate pairs in all leaves. The pairs themselves are never shuffled."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].flatten().to_numpy()
            roots = np.arange(len(ids))
            for left, right, agreement in _pairwise_agreements(batch["signature"]):
                candidates = np.stack([left, right])[:, agreement >= min_agreement]
                roots = find_component_roots(len(ids), roots[candidates])[roots]
            yield build_star_edges(np.stack([ids, ids[roots]]))

    nodes = members.groupBy("node").agg(
        F.collect_list(F.struct("id", "signature")).alias("sets")
    )
    return nodes.select("sets.id", "sets.signature").mapInArrow(
        compare_batches, EDGE_SCHEMA
    )
