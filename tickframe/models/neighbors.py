"""Approximate nearest neighbor search over symbols, using an inverted file (IVF) index.

Spherical k-means clusters the profiles into about sqrt(n) cells, and each symbol probes only the cells with the
nearest centers. The probe count is calibrated by running an exact search on a sample of symbols and choosing the
smallest count that reaches the target recall. Clustered markets need few probes. Pure noise requires probing nearly
every cell, which increases runtime rather than reducing recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.models.vectors import Profiles
from tickframe.operators.arrays import (
    safe_divide,
    to_batch,
    to_matrix,
    to_numpy,
    to_vectors,
)
from tickframe.session import run_in_parallel, materialize, get_target_parallelism

# Each shard compares about this many query symbols with this many members of one cell.
SHARD_SYMBOLS = 2048

_KMEANS_PASSES = 2

_NEIGHBOR_SCHEMA = "symbol string, neighbor string, similarity double, cell bigint"


def nearest_neighbors(
    profiles: Profiles,
    k: int = 5,
    recall: float = 0.97,
    shard_symbols: int = SHARD_SYMBOLS,
) -> DataFrame:
    """Find each symbol's `k` nearest neighbors, excluding itself, at approximately the given `recall`.

    The search is approximate, but the reported similarities are exact.
    """
    spark = profiles.rows.sparkSession
    sample_size = calibration_size(recall)
    if profiles.symbols < 2:
        return spark.createDataFrame(
            [], "symbol string, rank int, neighbor string, similarity double"
        )
    n_cells = math.isqrt(profiles.symbols)
    sample_df = profiles.rows.orderBy(F.xxhash64("symbol"), "symbol").limit(
        max(n_cells, sample_size)
    )
    sample = sample_df.select("symbol", "profile").toArrow()
    centers = to_matrix(sample["profile"])[:n_cells]
    for _ in range(_KMEANS_PASSES):
        sums = profiles.total(partial(_cell_sums, centers)).reshape(centers.shape)
        centers = safe_divide(sums, np.linalg.norm(sums, axis=1, keepdims=True), 0.0)

    def assign_cells(matrix: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
        return to_batch(
            symbol=batch["symbol"],
            profile=batch["profile"],
            cell=(matrix @ centers.T).argmax(axis=1),
        )

    members = materialize(
        profiles.map(assign_cells, "symbol string, profile array<double>, cell bigint")
    )
    sizes, n_probes = run_in_parallel(
        spark,
        lambda: _cell_counts(members, n_cells),
        lambda: _estimate_probe_count(members, sample, centers, k, recall),
    )

    def select_probes(matrix: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
        order = _rank_centers(matrix, centers)
        # Probe additional cells if needed to get at least k candidates besides the query itself.
        is_probed = (np.arange(n_cells) < n_probes) | (
            sizes[order].cumsum(axis=1) - sizes[order] <= k
        )
        probe_cells = np.where(is_probed & (sizes[order] > 0), order, -1)[
            :, is_probed.any(axis=0)
        ]
        return to_batch(
            symbol=batch["symbol"],
            profile=batch["profile"],
            cells=to_vectors(probe_cells),
        )

    probes = materialize(
        profiles.map(
            select_probes, "symbol string, profile array<double>, cells array<bigint>"
        )
    )
    queries = probes.select(
        "symbol", "profile", F.explode(F.array_remove("cells", -1)).alias("cell")
    )
    candidates = _search_cells(
        queries, _cell_counts(queries, n_cells), members, sizes, k, shard_symbols
    )
    return _top_k_neighbors(candidates, k).select(
        "symbol", "rank", "neighbor", "similarity"
    )


def calibration_size(recall: float) -> int:
    """Return the sample size needed to estimate `recall` with a standard error of `(1 - recall) / 4`."""
    if not 0 < recall < 1:
        raise ValueError("recall must lie between 0 and 1")
    return math.ceil(16 * recall / (1 - recall))


def _rank_centers(matrix: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.argsort(-(matrix @ centers.T), axis=1, kind="stable")


def _cell_sums(
    centers: np.ndarray, matrix: np.ndarray, _: pa.RecordBatch
) -> np.ndarray:
    sums = np.zeros_like(centers)
    np.add.at(sums, (matrix @ centers.T).argmax(axis=1), matrix)
    return sums


def _cell_counts(df: DataFrame, n_cells: int) -> np.ndarray:
    counts = dict(df.groupBy("cell").count().collect())
    return np.array([counts.get(cell, 0) for cell in range(n_cells)])


def _find_neighbor_candidates(
    queries: pa.Table, members: pa.Table, k: int
) -> list[pa.RecordBatch]:
    """Return candidates that include each query's `k` most similar members, excluding self-matches."""
    similarity = to_matrix(queries["profile"]) @ to_matrix(members["profile"]).T
    n_candidates = min(k + 1, len(members))
    member_idx = np.argpartition(-similarity, n_candidates - 1, axis=1)[
        :, :n_candidates
    ].ravel()
    query_idx = np.repeat(np.arange(len(queries)), n_candidates)
    pairs = {
        "symbol": queries["symbol"].take(query_idx),
        "neighbor": members["symbol"].take(member_idx),
        "similarity": similarity[query_idx, member_idx],
        "cell": members["cell"].take(member_idx),
    }
    return (
        pa.table(pairs)
        .filter(to_numpy(pairs["symbol"]) != to_numpy(pairs["neighbor"]))
        .to_batches()
    )


def _top_k_neighbors(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("similarity"), "neighbor")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)


def _estimate_probe_count(
    members: DataFrame, sample: pa.Table, centers: np.ndarray, k: int, recall: float
) -> int:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_neighbor_candidates(sample, pa.table(batch), k)

    ground_truth = (
        _top_k_neighbors(members.mapInArrow(search, _NEIGHBOR_SCHEMA), k)
        .select("symbol", "cell")
        .collect()
    )
    ranks = np.argsort(_rank_centers(to_matrix(sample["profile"]), centers), axis=1)
    cell_ranks = dict(zip(sample["symbol"].to_pylist(), ranks))
    return 1 + int(
        np.quantile(
            [cell_ranks[symbol][cell] for symbol, cell in ground_truth],
            recall,
            method="higher",
        )
    )


def _search_cells(
    queries: DataFrame,
    n_queries: np.ndarray,
    members: DataFrame,
    n_members: np.ndarray,
    k: int,
    shard_symbols: int,
) -> DataFrame:
    """Compare each cell's queries with its members. Large cells are split into a grid of shards to limit skew."""

    def shard_count(counts: np.ndarray) -> Column:
        shards_per_cell = ", ".join(
            str(max(1, math.ceil(count / shard_symbols))) for count in counts
        )
        return F.expr(f"get(array({shards_per_cell}), CAST(cell AS int))")

    def hash_shard(counts: np.ndarray) -> Column:
        return F.pmod(F.hash("symbol"), shard_count(counts))

    def all_shards(counts: np.ndarray) -> Column:
        return F.explode(F.sequence(F.lit(0), shard_count(counts) - 1))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(batches)
        is_member = to_numpy(shard["is_member"])
        if is_member.any() and not is_member.all():
            yield from _find_neighbor_candidates(
                shard.filter(~is_member), shard.filter(is_member), k
            )

    shard_keys = ("cell", "row", "column")
    query_df = queries.withColumns(
        {
            "row": hash_shard(n_queries),
            "column": all_shards(n_members),
            "is_member": F.lit(False),
        }
    )
    member_df = members.withColumns(
        {
            "row": all_shards(n_queries),
            "column": hash_shard(n_members),
            "is_member": F.lit(True),
        }
    )
    shuffled = query_df.unionByName(member_df).repartition(
        get_target_parallelism(members.sparkSession), *shard_keys
    )
    return shuffled.groupBy(*shard_keys).applyInArrow(search, _NEIGHBOR_SCHEMA)
