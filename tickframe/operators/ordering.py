"""Order-dependent operators that stay parallel under heavy key skew."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickframe.session import materialize

# Number of low bits that `monotonically_increasing_id` uses for the row's offset within its partition.
_ROW_BITS = 33


def first_by(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key in ascending `order_by`. Partial aggregation deduplicates before the shuffle.

    If set, `count_as` names an extra column with the input row count per key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    count_cols = [F.count("*").alias(count_as)] if count_as else []
    first_rows = df.groupBy(*keys).agg(
        F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_first"),
        *count_cols,
    )
    return first_rows.select(*keys, "_first.*", *([count_as] if count_as else []))


def top_k(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the first `k` rows sorted by `order_by`, with a 1-based `rank`. Each task emits only its local top `k`."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def with_rank(
    df: DataFrame, *order_by: Column | str, within: str | None = None
) -> DataFrame:
    """Add a 1-based `rank`, restarting for each value of the optional low-cardinality column `within`.

    `order_by` must define a total order. A window would sort an entire group in one task, so this uses a
    range-partitioned sort instead. A row's rank is its position in its partition plus the sizes of the preceding
    partitions.
    """
    group = F.col(within) if within else F.lit("")
    # Range partitioning samples its input first. Shuffling before the sort avoids computing `df` twice.
    sorted_df = df.hint("rebalance").orderBy(group, *order_by)
    indexed_df = materialize(
        sorted_df.withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    row_offset = F.col("_id") % 2**_ROW_BITS
    partition_sizes = [0] * indexed_df.rdd.getNumPartitions()
    group_sizes = Counter()
    if within or len(partition_sizes) > 1:
        for index, name, size in (
            indexed_df.groupBy(partition_id, group).count().collect()
        ):
            partition_sizes[index] += size
            group_sizes[name] += size

    starts = ", ".join(f"{start}L" for start in accumulate(partition_sizes, initial=1))
    group_offset = sum(
        F.when(group > name, size).otherwise(0).cast("bigint")
        for name, size in group_sizes.items()
    )
    return indexed_df.withColumn(
        "rank",
        F.get(F.expr(f"array({starts})"), partition_id) + row_offset - group_offset,
    ).drop("_id")


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    span: Column,
    columns: Mapping[str, str],
) -> DataFrame:
    """Add lagged `columns`, given as `{new name: source column}`, per `keys` and sorted by a unique `order_by`.

    `span` must be non-decreasing in `order_by`. It splits each key's rows into buckets for parallel processing, and
    only the first and last row of each bucket go through a window over the whole key. Both branches reuse the same
    shuffle.
    """
    span_window, key_window = (
        Window.partitionBy(*keys, *extra).orderBy(order_by) for extra in (["_span"], [])
    )

    def lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            target: F.lag(source).over(window) for target, source in columns.items()
        }

    boundaries = {
        "_opens": F.lag(order_by).over(span_window).isNull(),
        "_closes": F.lead(order_by).over(span_window).isNull(),
    }
    flagged = df.withColumn("_span", span).withColumns(
        {**lag_columns(span_window), **boundaries}
    )
    first_rows = (
        flagged.filter("_opens OR _closes")
        .withColumns(lag_columns(key_window))
        .filter("_opens")
    )
    return flagged.filter("NOT _opens").union(first_rows).drop("_span", *boundaries)


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    span: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Fill nulls in `columns` with the last non-null value, per non-null `keys` and sorted by a unique `order_by`.

    This is equivalent to an as-of self-join. See `with_lag` for `span`.
    """
    df = df.withColumn("_span", span)
    span_keys = [*keys, "_span"]
    last_values = df.groupBy(*span_keys).agg(
        *(
            F.max_by(name, F.when(F.col(name).isNotNull(), F.col(order_by))).alias(
                f"_{name}"
            )
            for name in columns
        )
    )
    key_window = (
        Window.partitionBy(*keys)
        .orderBy("_span")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span_window = (
        Window.partitionBy(*span_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_values = last_values.withColumns(
        {f"_{name}": F.last(f"_{name}", True).over(key_window) for name in columns}
    )
    filled = {
        name: F.coalesce(F.last(name, True).over(span_window), f"_{name}")
        for name in columns
    }
    return (
        df.join(prior_values, span_keys, "left")
        .withColumns(filled)
        .drop("_span", *(f"_{name}" for name in columns))
    )
