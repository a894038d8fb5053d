"""Execution cost estimates from recorded order book depth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.conventions import BOOK_KEY
from tickframe.operators.quotes import top_of_book

# Floating-point tolerance when checking whether the summed level sizes cover the order quantity.
_ROUNDING_TOLERANCE = 1e-9


def fill_costs(
    events: DataFrame, quantities: Sequence[int] = (1, 10, 100)
) -> DataFrame:
    """Compute market order fill counts and costs, in basis points of the mid price, per book, side and quantity."""

    def build_side(name: str, levels_col: str, sign: int) -> Column:
        valid_levels = F.filter(
            levels_col, lambda level: (level["price"] > 0) & (level["size"] > 0)
        )
        return F.struct(
            F.lit(name).alias("side"),
            valid_levels.alias("levels"),
            F.lit(sign).alias("sign"),
        )

    def fill_at_level(acc: Column, level: Column) -> Column:
        fill_size = F.least(level["size"], F.col("quantity") - acc[0])
        return F.array(acc[0] + fill_size, acc[1] + fill_size * level["price"])

    fill_price = F.aggregate(
        "levels",
        F.lit([0.0, 0.0]).cast("array<double>"),
        fill_at_level,
        lambda acc: acc[1] / acc[0],
    )
    is_fillable = F.col("depth") >= F.col("quantity") - _ROUNDING_TOLERANCE
    cost_bps = F.when(
        is_fillable,
        F.col("sign") * (fill_price - F.col("mid_price")) / F.col("mid_price") * 10_000,
    )
    orders = (
        top_of_book(events)
        .dropna(subset="mid_price")
        .select(
            *BOOK_KEY,
            "mid_price",
            F.inline(
                F.array(build_side("buy", "asks", 1), build_side("sell", "bids", -1))
            ),
        )
        .withColumn(
            "depth",
            F.aggregate("levels.size", F.lit(0.0), lambda total, size: total + size),
        )
        .withColumn("quantity", F.explode(F.lit(list(quantities))))
        .withColumn("cost", cost_bps)
    )
    return orders.groupBy(*BOOK_KEY, "side", "quantity").agg(
        F.count("*").alias("quotes"),
        F.count("cost").alias("fills"),
        F.avg("cost").alias("avg_cost_bps"),
        F.max("cost").alias("max_cost_bps"),
        F.avg("depth").alias("avg_depth"),
    )
