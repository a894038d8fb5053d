"""Near-duplicate detection using Chosen Path candidate search over MinHash signatures and exact Jaccard verification.

Identical shingle sets are deduplicated before comparison, and only texts with a candidate match are shuffled.
The full edge list is never materialized: for each text, a task returns the minimum `doc_id` in its local component.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.chosen_paths import ForestConfig, find_candidates
from tickframe.llm.components import connected_components, find_component_roots
from tickframe.llm.corpus import row_key
from tickframe.llm.joins import compact, skew_aware_join, split_by_bloom_filter
from tickframe.llm.prefix_filter import find_prefix_tokens
from tickframe.llm.shingles import ShingleSets
from tickframe.llm.tokens import chunked_udf
from tickframe.session import materialize, broadcast_if_small, get_target_parallelism

# Approximate block size in texts or bytes, whichever limit is reached first. Tile sides are measured in blocks.
BLOCK_TEXTS = 128
BLOCK_BYTES = 2 << 20
_BLOCKS_PER_SIDE = 4
_BLOCKS_PER_TASK = 16

_TILE_KEY = ("group", "down", "across")
_LINKED_SCHEMA = "id bigint, doc_id bigint, root bigint, loose boolean"


def near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate documents and return (doc_id, n_shingles, component_id, kept) for each row.

    A text's shingle set is its distinct n-grams of `width` words, with A-Z lowercased; a shorter text is a single
    shingle. Two documents match if the Jaccard similarity of their sets is at least `threshold`. `component_id` is
    the minimum `doc_id` in the connected component, and that document is marked `kept`. There are no false
    positives. A pair exactly at the threshold is found with probability `recall`, and more similar pairs with
    higher probability.

    Null and empty texts never match. Neither do rows with a null id, which are kept with a null component.
    Rows that share an id count as one document with the matches of all its texts, and each row is returned.
    Texts are never truncated, empty input produces no rows, and other columns are ignored.
    """
    forest = ForestConfig.plan(threshold, recall)
    sketches = materialize(_compute_sketches(docs, width))
    valid = sketches.filter("n_shingles > 0 AND key.doc_id IS NOT NULL").withColumn(
        "check", F.xxhash64("signature")
    )
    first_doc = F.min(F.struct("key", "n_bytes")).alias("first")
    unique_sets = materialize(
        valid.groupBy("id", "check", "signature")
        .agg(first_doc)
        .select("*", "first.*")
        .drop("first")
    )

    canonical_docs = unique_sets.select(
        "id", "check", F.col("key.doc_id").alias("root")
    )
    exact_edges = (
        valid.select("id", "check", "key.doc_id")
        .join(canonical_docs, ["id", "check"])
        .select("doc_id", "root")
    )
    candidates = materialize(
        find_candidates(unique_sets, forest, seed).join(
            unique_sets.select("id", "key", "n_bytes"), "id"
        )
    )
    fuzzy_edges = _verified_edges(
        docs, candidates, width, Fraction(str(threshold)).limit_denominator(10**6)
    )
    roots = connected_components(
        fuzzy_edges.union(exact_edges).filter("doc_id != root")
    ).toDF("doc_id", "root")

    rows = sketches.select("key.doc_id", "n_shingles").join(roots, "doc_id", "left")
    component = F.coalesce("root", "doc_id").alias("component_id")
    return rows.select(
        "doc_id", "n_shingles", component, F.col("root").isNull().alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, recall: float = 0.999
) -> DataFrame:
    """Return the rows that `near_duplicates` keeps. For duplicate ids, keep the row whose text sorts first."""
    results = near_duplicates(docs, width, threshold, recall).dropna(subset="doc_id")
    duplicate_ids = materialize(
        results.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    candidates, unaffected = split_by_bloom_filter(
        docs, F.col("doc_id"), duplicate_ids.select("doc_id")
    )
    retained = candidates.dropna(subset="doc_id").join(
        duplicate_ids.filter("NOT kept"), "doc_id", "left_anti"
    )
    deduped = (
        retained.groupBy("doc_id")
        .agg(F.min_by(F.struct("*"), F.struct("text")).alias("row"))
        .select("row.*")
    )
    return unaffected.unionByName(deduped).unionByName(
        candidates.filter("doc_id IS NULL")
    )


def _compute_sketches(docs: DataFrame, width: int) -> DataFrame:
    """Return (key, n_bytes, n_shingles, id, signature) for each row, where `id` is a hash of the full shingle set."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = ShingleSets.of(texts, width)
        signatures = pa.array([row.tobytes() for row in sets.signatures()], pa.binary())
        return pa.StructArray.from_arrays(
            [sets.sizes, sets.digests(), signatures], ["n_shingles", "id", "signature"]
        )

    sketch = chunked_udf(
        sketch_batch, "n_shingles bigint, id bigint, signature binary"
    )("text").alias("sketch")
    rows = docs.select(
        row_key().alias("key"), F.octet_length("text").alias("n_bytes"), sketch
    )
    return rows.select("key", "n_bytes", "sketch.*")


def _verified_edges(
    docs: DataFrame, candidates: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return (doc_id, root) edges with the same connected components as the verified candidate pairs.

    Large groups are split into blocks, and the group's most central text (the pivot) is replicated to each block.
    Texts connected to the pivot share a component and need no further comparison with each other, so a group of
    near-identical texts takes linear time. The remaining texts are flagged `loose`. If there are few, they are
    compared with their whole group; otherwise, only with texts that share a prefix token (`clue`).
    """
    n_tasks = _candidate_task_count(candidates)
    candidates = candidates.coalesce(n_tasks)
    pivot = F.max_by("id", F.struct("centrality", "id")).alias("pivot")
    block_plan = (
        candidates.groupBy("group")
        .agg(_partition_count(1).alias("blocks"), pivot)
        .coalesce(n_tasks)
    )
    candidate_docs, _ = split_by_bloom_filter(
        docs.select(row_key().alias("key"), "text"),
        F.col("key"),
        candidates.select("key"),
    )
    texts = compact(
        skew_aware_join(candidates, block_plan, "group").join(
            candidate_docs.dropDuplicates(["key"]), "key"
        ),
        n_tasks,
    )

    def compare_tiles(tiled_texts: DataFrame) -> DataFrame:
        tiles = tiled_texts.select(
            *_TILE_KEY, "id", "key.doc_id", "text", "blocks", "pivot", "probe"
        )
        shuffled = tiles.repartition(
            get_target_parallelism(docs.sparkSession), *_TILE_KEY
        )
        return materialize(
            shuffled.groupBy(*_TILE_KEY).applyInArrow(
                _linker(width, threshold), _LINKED_SCHEMA
            )
        ).coalesce(n_tasks)

    block_index = _explode_partitions(
        "blocks", everywhere=F.col("id") == F.col("pivot")
    )
    block_edges = compare_tiles(
        texts.withColumns(
            {"down": block_index, "across": F.lit(0), "probe": F.lit(True)}
        )
    )
    if block_edges.filter("loose").isEmpty():
        return block_edges.select("doc_id", "root")

    unresolved = compact(
        candidates.join(block_edges.filter("loose"), "id", "left_semi"), n_tasks
    )
    stripe_counts = compact(
        unresolved.groupBy("group").agg(
            _partition_count(_BLOCKS_PER_SIDE).alias("height")
        ),
        n_tasks,
    )
    blocking_keys = candidates.join(
        stripe_counts.filter("height = 1"), "group"
    ).selectExpr("id", "group AS clue", "true AS is_early")
    if not (large_groups := stripe_counts.filter("height > 1")).isEmpty():
        blocks = texts.join(broadcast_if_small(large_groups), "group").withColumn(
            "block", F.pmod("id", "blocks")
        )
        blocking_keys = blocking_keys.union(
            find_prefix_tokens(blocks, width, threshold, n_tasks)
        )
    blocking_keys = compact(blocking_keys, 2 * n_tasks)
    assignments = _assign_tiles(
        compact(unresolved.join(blocking_keys, "id", "left_semi"), n_tasks),
        candidates,
        blocking_keys,
        n_tasks,
    )
    return block_edges.union(
        compare_tiles(texts.drop("group").join(assignments, "id"))
    ).select("doc_id", "root")


def _assign_tiles(
    loose: DataFrame, candidates: DataFrame, clues: DataFrame, n_tasks: int
) -> DataFrame:
    """Return (group, down, across, id, probe) tile assignments that co-locate each `loose` text with its neighbours.

    Neighbours are found through the blocking keys in `clues`. A group's `loose` texts are partitioned into stripes,
    and each stripe gets only as many tiles as its own neighbours require. This keeps the work linear rather than
    quadratic for a chain of document versions or for pages that share a template.
    """
    stripe_key = ["group", "down"]
    n_partitions = _partition_count(_BLOCKS_PER_SIDE)
    probes = skew_aware_join(
        loose,
        loose.groupBy("group").agg(n_partitions.alias("height")).coalesce(n_tasks),
        "group",
    )
    probes = compact(
        probes.select("group", F.pmod("id", "height").alias("down"), "id"), n_tasks
    )
    probe_keys = (
        probes.join(clues, "id")
        .groupBy(*stripe_key, "clue")
        .agg(F.bool_or("is_early").alias("asks_early"))
    )
    neighbours = skew_aware_join(clues, probe_keys.coalesce(n_tasks), "clue").filter(
        "is_early OR asks_early"
    )
    neighbours = neighbours.select(*stripe_key, "id").distinct()
    targets = materialize(
        neighbours.join(candidates.select("group", "id", "n_bytes"), ["group", "id"])
    )

    members = probes.withColumn("probe", F.lit(True)).union(
        targets.select(*stripe_key, "id", F.lit(False))
    )
    members = skew_aware_join(
        members,
        targets.groupBy(*stripe_key)
        .agg(n_partitions.alias("breadth"))
        .coalesce(n_tasks),
        stripe_key,
    )
    return members.select(
        *stripe_key,
        _explode_partitions("breadth", everywhere=F.col("probe")).alias("across"),
        "id",
        "probe",
    )


def _candidate_task_count(candidates: DataFrame) -> int:
    """Return the task count for steps that are linear in the candidates, usually a small fraction of the corpus.

    Potentially superlinear steps (comparisons and the neighbour search) use the session's parallelism instead.
    """
    required_tasks = candidates.agg(_partition_count(_BLOCKS_PER_TASK)).first()[0] or 0
    return max(candidates.sparkSession.sparkContext.defaultParallelism, required_tasks)


def _partition_count(blocks_per_partition: int) -> Column:
    """Return an aggregate expression for the number of partitions needed, at `blocks_per_partition` blocks each."""
    return F.ceil(
        F.sum(F.greatest(F.lit(1 / BLOCK_TEXTS), F.col("n_bytes") / BLOCK_BYTES))
        / blocks_per_partition
    )


def _explode_partitions(count_col: str, everywhere: Column) -> Column:
    """Emit one row for a text's hash partition, or one row for every partition when `everywhere` is true."""
    hash_partition = F.array(F.pmod(F.xxhash64("id"), count_col))
    return F.explode(
        F.when(everywhere, F.sequence(F.lit(0), F.col(count_col) - 1)).otherwise(
            hash_partition
        )
    )


def _linker(width: int, threshold: Fraction) -> Callable[[pa.Table], pa.Table]:
    """Build a function that clusters a tile by the exact Jaccard similarity between its probes and all its texts."""

    def cluster_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        sets = ShingleSets.of(tile["text"].combine_chunks(), width)
        probes = np.flatnonzero(tile["probe"].to_numpy())
        intersection = sets.overlaps(probes)
        union = sets.sizes[probes, None] + sets.sizes - intersection
        probe_idx, match_idx = np.nonzero(
            intersection * threshold.denominator >= union * threshold.numerator
        )
        roots = find_component_roots(
            len(tile), np.stack([probes[probe_idx], match_idx])
        )

        ids = tile["id"].to_numpy()
        doc_ids = tile["doc_id"].to_numpy()
        is_unresolved = (tile["blocks"].to_numpy() > 1) & ~np.isin(
            roots, roots[ids == tile["pivot"].to_numpy()]
        )
        return pa.table(
            {
                "id": ids,
                "doc_id": doc_ids,
                "root": doc_ids[roots],
                "loose": is_unresolved,
            }
        )

    return cluster_tile
