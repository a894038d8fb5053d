"""Prefix filtering for set similarity joins, based on Xiao, Wang, Lin and Yu (2008). There are no false negatives.

Each set is sorted by ascending shingle frequency. The overlap of two sets is bounded by the suffix of each that
starts at their first common shingle. For a Jaccard similarity of t, that suffix must cover at least t of each set,
and 2t / (1 + t) of the smaller one. Pages that share only a template are never compared, because its frequent
shingles sort after the prefix.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.joins import compact, skew_aware_join
from tickframe.llm.shingles import ShingleSets
from tickframe.session import get_target_parallelism

_BLOCK_KEYS = ("group", "block")


def find_prefix_tokens(
    blocks: DataFrame, width: int, threshold: Fraction, n_tasks: int | None = None
) -> DataFrame:
    """Return the prefix tokens (id, clue, is_early) of the (group, block, id, text) rows in `blocks`.

    A token (`clue`) is a shingle hash scoped to its group. Similar texts in a group share a token that is in the
    shorter indexing prefix (`is_early`) of at least one of them. Texts with no possible match have no tokens.
    Shingle counts are pre-aggregated, so template shingles are shuffled once per block rather than once per text.
    Each intermediate result is stored in at most `n_tasks` partitions.
    """
    n_tasks = n_tasks or get_target_parallelism(blocks.sparkSession)

    def tokenize_block(block: pa.Table) -> tuple[ShingleSets, np.ndarray]:
        sets = ShingleSets.of(block["text"].combine_chunks(), width)
        return sets, sets.hashes.view(np.int64) ^ block["group"][0].as_py()

    def count_tokens(block: pa.Table) -> pa.Table:
        tokens, counts = np.unique(tokenize_block(block)[1], return_counts=True)
        return pa.table(
            {
                **{
                    name: pa.repeat(block[name][0], len(tokens)) for name in _BLOCK_KEYS
                },
                "clue": tokens,
                "uses": counts,
            }
        )

    def extract_prefixes(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        sets, tokens = tokenize_block(block)
        text_idx = np.repeat(np.arange(len(block)), sets.sizes)
        counts = (
            frequencies["uses"]
            .take(pc.index_in(pa.array(tokens), frequencies["clue"].combine_chunks()))
            .fill_null(1)
        )
        order = np.lexsort((tokens, counts.to_numpy(), text_idx))
        suffix_lengths = sets.offsets[text_idx + 1] - np.arange(len(text_idx))

        def is_in_prefix(min_overlap: Fraction) -> np.ndarray:
            return (
                suffix_lengths * min_overlap.denominator
                >= sets.sizes[text_idx] * min_overlap.numerator
            )

        in_index_prefix = is_in_prefix(2 * threshold / (1 + threshold))
        shingles = pa.table(
            {
                "id": block["id"].take(text_idx),
                "clue": tokens[order],
                "is_early": in_index_prefix,
            }
        )
        return shingles.filter(is_in_prefix(threshold))

    by_block = blocks.select(*_BLOCK_KEYS, "id", "text").groupBy(*_BLOCK_KEYS)
    partial_counts = compact(
        by_block.applyInArrow(
            count_tokens, "group bigint, block bigint, clue bigint, uses bigint"
        ),
        n_tasks,
    )
    totals = (
        partial_counts.groupBy("clue")
        .agg(F.sum("uses").alias("uses"))
        .filter("uses > 1")
        .coalesce(n_tasks)
    )
    with_totals = by_block.cogroup(
        skew_aware_join(partial_counts.drop("uses"), totals, "clue").groupBy(
            *_BLOCK_KEYS
        )
    )
    prefix_tokens = compact(
        with_totals.applyInArrow(
            extract_prefixes, "id bigint, clue bigint, is_early boolean"
        ),
        n_tasks,
    )
    shared_tokens = (
        prefix_tokens.groupBy("clue")
        .agg(F.expr("count(*) > 1 AND bool_or(is_early) AS joins"))
        .filter("joins")
    )
    return skew_aware_join(
        prefix_tokens, shared_tokens.select("clue").coalesce(n_tasks), "clue"
    ).select(*prefix_tokens.columns)
