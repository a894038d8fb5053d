"""Distributed running totals that avoid moving an entire table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.session import materialize


def with_exclusive_prefix_sum(
    df: DataFrame, amount: Column, order_by: Sequence[str], name: str
) -> DataFrame:
    """Add column `name` with the sum of `amount` over all preceding rows.

    The input is range-partitioned, and only one total per partition is collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
    )
    totals = dict(partitioned.groupBy("range").agg(F.sum(amount)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    partition_offset = F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"),
        F.col("range"),
    )
    window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.withColumn(
        name, partition_offset + F.sum(amount).over(window) - amount
    ).drop("range")


def with_group_running_total(
    df: DataFrame, amount: Column, key: str, order_by: Sequence[str], name: str
) -> DataFrame:
    """Add column `name` with the inclusive running total of `amount` grouped by `key`, which must not be null.

    Range partitioning splits large groups across partitions. Only the first group in a partition can start in an
    earlier one, so at most one carry-over total per partition is broadcast.
    """
    partitioned = materialize(
        df.repartitionByRange(key, *order_by).withColumn(
            "range", F.spark_partition_id()
        )
    )
    preceding_partitions = (
        Window.partitionBy(key)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = partitioned.groupBy("range", key).agg(
        F.sum(F.sum(amount)).over(preceding_partitions).alias("carried")
    )
    joined = partitioned.join(
        F.broadcast(materialize(offsets.dropna(subset="carried"))),
        ["range", key],
        "left",
    )
    window = (
        Window.partitionBy("range", key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return joined.withColumn(
        name, F.zeroifnull("carried") + F.sum(amount).over(window)
    ).drop("range", "carried")
