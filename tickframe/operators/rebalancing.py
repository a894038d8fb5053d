"""Backtest of the fund ranking (highest volatility, then lowest fee) using quantile portfolios rebalanced monthly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.finance import annualize
from tickframe.operators.bars import daily_window, simple_returns, trailing_window
from tickframe.operators.ordering import with_rank
from tickframe.session import broadcast_if_small


def monthly_holdings(
    daily_bars: DataFrame, funds: DataFrame, groups: int = 5, window: int = 21
) -> DataFrame:
    """Return (month, symbol, expense_ratio, volatility, rank, group, growth) for each fund held in each month.

    Funds are ranked on their last `window` returns before the month, and need a full window and a prior-month bar.
    `growth` is the month's last close divided by the prior month's, or 1 if the fund has no bar that month. Only
    positive closes are used, and months where no fund has one are excluded. `daily_bars` must have unique keys.
    """
    bars = daily_bars.filter(F.col("close") > 0).join(
        funds.select("symbol", "expense_ratio"), "symbol"
    )
    month = F.trunc("ts", "month")
    next_month = F.add_months(F.trunc("ts", "month"), 1)
    volatility = F.round(
        annualize(F.stddev_samp("returns").over(trailing_window(window))) * 100, 2
    )
    bars_with_volatility = simple_returns(bars).withColumns(
        {
            "volatility": F.when(
                F.count("returns").over(trailing_window(window)) == window, volatility
            ),
            "is_last": ~month.eqNullSafe(F.lead(month).over(daily_window())),
        }
    )
    growth = F.when(
        F.lead(month).over(daily_window()) == next_month,
        F.lead("close").over(daily_window()) / F.col("close"),
    )
    candidates = (
        bars_with_volatility.filter("is_last")
        .withColumn("growth", growth.otherwise(1.0))
        .select(
            next_month.alias("month"), "symbol", "expense_ratio", "volatility", "growth"
        )
        .dropna(subset="volatility")
        .join(broadcast_if_small(bars.select(month.alias("month")).distinct()), "month")
    )

    # Rank all months in one range-partitioned sort to avoid shuffling each month's funds into a single task.
    ranked = with_rank(
        candidates,
        "month",
        F.desc("volatility"),
        F.asc_nulls_last("expense_ratio"),
        "symbol",
    )
    month_stats = ranked.groupBy("month").agg(
        F.min("rank").alias("first"), F.count("*").alias("held")
    )
    rank_exprs = (
        "rank - first + 1 AS rank",
        f"int({groups} * (rank - first) div held) + 1 AS `group`",
    )
    return ranked.join(broadcast_if_small(month_stats), "month").selectExpr(
        *candidates.columns[:-1], *rank_exprs, "growth"
    )


def group_performance(holdings: DataFrame) -> DataFrame:
    """Compute the monthly performance of each `monthly_holdings` group, equally weighted and without transaction costs.

    `entered` counts the funds that were not in the group the previous month, and `equity` compounds `month_growth`.
    """
    fund_window = Window.partitionBy("symbol").orderBy("month")
    membership = F.struct("month", "group")
    is_retained = (
        F.lag(F.struct(F.add_months("month", 1).alias("month"), "group"))
        .over(fund_window)
        .eqNullSafe(membership)
    )
    monthly_stats = (
        holdings.withColumn("stayed", is_retained)
        .groupBy("month", "group")
        .agg(
            F.count("*").alias("holdings"),
            F.count_if(~F.col("stayed")).alias("entered"),
            F.avg("expense_ratio").alias("avg_fee"),
            F.avg("growth").alias("month_growth"),
        )
    )
    return monthly_stats.withColumn(
        "equity",
        F.product("month_growth").over(Window.partitionBy("group").orderBy("month")),
    )
