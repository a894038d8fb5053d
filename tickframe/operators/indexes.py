"""Point-in-time index membership and index reconstruction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Salt the join key by day so that a symbol with many membership intervals does not overload a single task.
_SALT_BUCKETS = 16


def index_members_at(
    daily_bars: DataFrame, constituents: DataFrame, *columns: str
) -> DataFrame:
    """Return one row per bar and index containing its symbol that day, with the weight and the given bar `columns`.

    Membership intervals are half-open: [date_added, date_removed). When intervals overlap, the weight comes from
    the most recently recorded one, with ties broken by the highest weight.
    """
    ts, added, removed = map(F.col, ("ts", "date_added", "date_removed"))
    memberships = (
        constituents.dropna(subset=["index_name", "symbol", "date_added"])
        .groupBy("index_name", "symbol", added, removed)
        .agg(F.max(F.struct("recorded_at", "weight_percent")).alias("record"))
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1))))
    )
    return (
        daily_bars.withColumn("share", F.dayofyear(ts) % _SALT_BUCKETS)
        .repartition("symbol", "share")
        .join(memberships, ["symbol", "share"])
        .filter((added <= ts) & (removed.isNull() | (ts < removed)))
        .groupBy("index_name", "symbol", "ts", "share")
        .agg(
            F.max("record")["weight_percent"].alias("weight_percent"),
            *(F.first(name).alias(name) for name in columns),
        )
        .drop("share")
    )


def index_daily_returns(
    returns: DataFrame, constituents: DataFrame, base_level: float = 100
) -> DataFrame:
    """Compute each index's daily weighted average of non-null member returns and compound it into an index level."""
    weight = F.col("weight_percent")
    members = index_members_at(
        returns.filter(F.col("returns").isNotNull()), constituents, "returns"
    )
    daily_returns = (
        members.filter(weight > 0)
        .groupBy("index_name", "ts")
        .agg(
            F.count("*").alias("members"),
            F.sum(weight).alias("total_weight"),
            (F.sum(weight * F.col("returns")) / F.sum(weight)).alias("index_return"),
        )
    )
    window = (
        Window.partitionBy("index_name")
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_returns.withColumn(
        "index_level", base_level * F.product(1 + F.col("index_return")).over(window)
    )
