"""Join helpers for text corpora, where join keys can be heavily skewed and the text is expensive to shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.session import materialize, unique_name

# Maximum number of 64-bit blocks in a Bloom filter. The false positive rate stays low up to about ten million keys.
FILTER_BLOCKS = 1 << 20
_BITS_PER_KEY = 3

_ROWS_PER_TASK = 50_000


def estimate_partitions(df: DataFrame) -> int:
    """Estimate the partition count for a materialized table of narrow rows: one per core, more if large, 0 if empty.

    Without this, a loop over a shrinking corpus would run as many tasks in every iteration as the full corpus needs.
    """
    n_rows = df.count()
    return (
        max(df.sparkSession.sparkContext.defaultParallelism, n_rows // _ROWS_PER_TASK)
        if n_rows
        else 0
    )


def compact(df: DataFrame, n_partitions: int) -> DataFrame:
    """Materialize `df` in at most `n_partitions` partitions, which sets the task count of stages that read it."""
    return materialize(df.coalesce(n_partitions))


def skew_aware_join(
    df: DataFrame, agg_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate with one row per key, allowing Spark to split skewed partitions.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. An aggregate on
    the join key does not, unless it is materialized first.
    """
    return df.join(materialize(agg_df), keys, how)


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `key` may be in the single-column `keys_df`, and the rest.

    Uses a bounded-size Bloom filter stored as a table. More keys only add false positives to the first result.
    """
    block_col = unique_name("block")
    bits_col = unique_name("bits")

    def get_block_and_mask(value: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(value)
        positions = (
            F.shiftrightunsigned(hashed, 58 - 6 * n).bitwiseAND(63).cast("int")
            for n in range(_BITS_PER_KEY)
        )
        bit_masks = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            for position in positions
        )
        return hashed.bitwiseAND(FILTER_BLOCKS - 1), reduce(
            lambda left, right: left.bitwiseOR(right), bit_masks
        )

    index, mask = get_block_and_mask(keys_df[0])
    bloom_filter = materialize(
        keys_df.groupBy(index.alias(block_col)).agg(F.bit_or(mask).alias(bits_col))
    )
    index, mask = get_block_and_mask(key)
    probed = df.join(F.broadcast(bloom_filter), index == F.col(block_col), "left")
    may_match = F.coalesce(F.col(bits_col).bitwiseAND(mask) == mask, F.lit(False))
    return probed.filter(may_match).drop(block_col, bits_col), probed.filter(
        ~may_match
    ).drop(block_col, bits_col)


def annotate(
    docs: DataFrame,
    key: Column,
    annotations_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add the columns from `build_columns(array)` to every document, given (key, array) rows in `annotations_df`.

    Unmatched documents use an empty array. Only documents that may have an annotation are shuffled.
    """
    key_col = unique_name("key")
    array_col = unique_name("note")
    annotations_df = materialize(annotations_df.toDF(key_col, array_col))
    empty_array = F.array().cast(annotations_df.schema[array_col].dataType)
    candidates, unmatched = split_by_bloom_filter(
        docs, key, annotations_df.select(key_col)
    )
    candidates = candidates.join(annotations_df, key == F.col(key_col), "left").drop(
        key_col
    )
    df = candidates.withColumn(array_col, F.coalesce(array_col, empty_array)).union(
        unmatched.withColumn(array_col, empty_array)
    )
    return df.withColumns(dict(build_columns(F.col(array_col)))).drop(array_col)
