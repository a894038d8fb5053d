"""Rolling statistics over daily bars. Window lengths are measured in bars, not calendar days."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickframe.conventions import TRADING_DAYS
from tickframe.functions.finance import (
    annualize,
    stable_stddev,
    price_ratio,
    difference_or_zero,
)
from tickframe.operators.arrays import chunk_rows, safe_divide, to_batch, to_numpy
from tickframe.operators.bars import (
    daily_window,
    simple_returns,
    expanding_window,
    trailing_window,
)
from tickframe.session import get_target_parallelism

_STATISTICS_SCHEMA = (
    "symbol string, ts timestamp, window_days int, mean_return double, std_dev double, sharpe_ratio double, "
    "max_drawdown double, var_95 double, skewness double, kurtosis double"
)

# Spark re-aggregates a sliding frame for every row, which is the fastest approach up to about this many bars.
_SHORT_FRAME = 64

# Relative tolerance for comparing moving averages, so that floating-point error cannot open a position.
_CROSSOVER_MARGIN = 1e-9


def repartition_by_symbol(daily_bars: DataFrame) -> DataFrame:
    """Repartition by symbol, as windows require anyway, at full parallelism because long frames are expensive."""
    return daily_bars.repartition(
        get_target_parallelism(daily_bars.sparkSession), "symbol"
    )


def trailing_volatility(window: int) -> Column:
    """Return the annualized volatility of the last `window` values of `returns`, or null if any is missing.

    Missing returns propagate through their frames as NaN, which avoids a count per frame. This also handles the
    partial frames at the start of a series, since they include the first bar, which has no return.
    """
    std_dev = F.stddev_samp(F.coalesce("returns", F.lit(math.nan))).over(
        trailing_window(window)
    )
    return annualize(F.nanvl(std_dev, F.lit(None)))


def rolling_volatility(
    daily_bars: DataFrame, windows: Sequence[int] = (20, 252)
) -> DataFrame:
    """Add `returns`, and `volatility_Nd` for each window length."""
    returns = simple_returns(repartition_by_symbol(daily_bars))
    returns = returns.withColumns(
        {
            f"volatility_{n}d": trailing_volatility(n)
            for n in windows
            if n <= _SHORT_FRAME
        }
    )
    return reduce(
        _with_long_volatility, (n for n in windows if n > _SHORT_FRAME), returns
    )


def _with_long_volatility(returns: DataFrame, n: int) -> DataFrame:
    """Add the equivalent of `trailing_volatility` at a per-bar cost that is independent of `n`.

    Each series is split into blocks of `n` bars. A bar's window is then a prefix of its own block plus the suffix of
    the previous block that follows the bar `n` rows back. Both are computed as running sums.
    """
    value = F.coalesce("returns", F.lit(math.nan))
    block_window = Window.partitionBy("symbol", "_block")
    prefix_frame = block_window.orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    suffix_frame = block_window.orderBy(F.desc("ts")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def compute_sums(frame: WindowSpec) -> Column:
        return F.array(
            *(
                F.coalesce(F.sum(term).over(frame), F.lit(0.0))
                for term in (value, value * value)
            )
        )

    total, sum_squares = (F.col("_head")[i] + F.col("_tail")[i] for i in (0, 1))
    std_dev = F.sqrt(difference_or_zero(sum_squares, total * total / n) / (n - 1))
    return (
        returns.withColumn("_block", F.floor(F.row_number().over(daily_window()) / n))
        .withColumns(
            {"_head": compute_sums(prefix_frame), "_tail": compute_sums(suffix_frame)}
        )
        .withColumn("_tail", F.lag("_tail", n).over(daily_window()))
        .withColumn(f"volatility_{n}d", annualize(F.nanvl(std_dev, F.lit(None))))
        .drop("_block", "_head", "_tail")
    )


def latest_rolling_volatility(
    returns: DataFrame, window: int = TRADING_DAYS
) -> DataFrame:
    """Return each symbol's `volatility` over its latest `window` consecutive non-null returns, or null without such a run.

    Only that window is computed, rather than one per bar.
    """
    row_num, end_row = F.col("place"), F.col("end")
    last_null_row = F.coalesce(
        F.max(F.when(F.col("returns").isNull(), row_num)).over(expanding_window()),
        F.lit(0),
    )
    return (
        returns.withColumn("place", F.row_number().over(daily_window()))
        .withColumn("run", row_num - last_null_row)
        .withColumn(
            "end",
            F.max(F.when(F.col("run") >= window, row_num)).over(
                Window.partitionBy("symbol")
            ),
        )
        .groupBy("symbol")
        .agg(
            annualize(
                stable_stddev(
                    F.when(
                        row_num.between(end_row - window + 1, end_row), F.col("returns")
                    )
                )
            ).alias("volatility")
        )
    )


def moving_averages(
    daily_bars: DataFrame, windows: Sequence[int] = (20, 50)
) -> DataFrame:
    """Add `sma_N` of the close for each window length. Partial windows are used at the start of a series."""
    return repartition_by_symbol(daily_bars).withColumns(
        {f"sma_{n}": F.avg("close").over(trailing_window(n)) for n in windows}
    )


def crossover_backtest(
    daily_bars: DataFrame, fast: int = 20, slow: int = 50
) -> DataFrame:
    """Backtest going long each symbol while its fast SMA is above its slow SMA, and compare with buy-and-hold.

    Positions open at the signal bar's close and earn returns from the next bar. Transaction costs are ignored.
    """
    close, is_long, was_long, equity = map(
        F.col, ("close", "is_long", "was_long", "equity")
    )
    sma_diff = F.col(f"sma_{fast}") - F.col(f"sma_{slow}")
    slow_sma = F.col(f"sma_{slow}")
    return (
        moving_averages(daily_bars.filter(close > 0), (fast, slow))
        .withColumn("is_long", sma_diff > _CROSSOVER_MARGIN * slow_sma)
        .withColumns(
            {
                "was_long": F.lag(is_long, 1, False).over(daily_window()),
                "before": F.lag(close).over(daily_window()),
            }
        )
        .withColumn(
            "equity",
            F.product(F.when(was_long, close / F.col("before")).otherwise(1.0)).over(
                expanding_window()
            ),
        )
        .withColumn("drawdown", 1 - equity / F.max(equity).over(expanding_window()))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("bars"),
            F.count_if(is_long).alias("long_bars"),
            F.count_if(is_long & ~was_long).alias("trades"),
            F.max_by(equity, "ts").alias("strategy_growth"),
            price_ratio(F.max_by(close, "ts"), F.min_by(close, "ts")).alias(
                "hold_growth"
            ),
            F.max("drawdown").alias("max_drawdown"),
        )
    )


def rolling_statistics(
    daily_bars: DataFrame, windows: Sequence[int] = (30, 90, 252)
) -> DataFrame:
    """Compute moments, Sharpe ratio, drawdown and 95% value at risk for each bar and window with no missing returns.

    Spark would recompute the percentile and drawdown from objects for every frame, so NumPy sliding windows run over
    the sorted partitions instead, batch by batch. No grouping is needed: each symbol's first return is null, so a
    complete window never crosses a symbol boundary.
    """
    overlap = max(windows) - 1

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        overlap_buffer: list[pa.RecordBatch] = []
        for batch in batches:
            bars = pa.concat_batches([*overlap_buffer, batch])
            for n in windows:
                yield from _compute_window_stats(
                    bars.slice(max(len(bars) - len(batch) - n + 1, 0)), n
                )
            overlap_buffer = [bars.slice(max(len(bars) - overlap, 0))]

    returns = simple_returns(
        repartition_by_symbol(daily_bars.select("symbol", "ts", "close"))
    )
    return returns.sortWithinPartitions("symbol", "ts").mapInArrow(
        compute_partition_stats, _STATISTICS_SCHEMA
    )


def _compute_window_stats(bars: pa.RecordBatch, n: int) -> Iterator[pa.RecordBatch]:
    if len(bars) < n:
        return
    returns, closes = (
        sliding_window_view(to_numpy(bars[name]), n) for name in ("returns", "close")
    )
    nan_cumsum = np.concatenate([[0], np.isnan(to_numpy(bars["returns"])).cumsum()])
    lower_idx, fraction = divmod(0.05 * (n - 1), 1)
    for starts in chunk_rows(np.flatnonzero(nan_cumsum[n:] == nan_cumsum[:-n]), n):
        sorted_returns = np.sort(returns[starts], axis=1)
        prices = closes[starts]
        mean = sorted_returns.mean(axis=1)
        centered = (sorted_returns - mean[:, None]) * (
            sorted_returns[:, :1] < sorted_returns[:, -1:]
        )
        squares = centered * centered
        second_moment = squares.mean(axis=1)
        third_moment, fourth_moment = (
            np.einsum("ij,ij->i", squares, power) / n for power in (centered, squares)
        )
        std_dev = np.sqrt(second_moment * n / (n - 1))
        lower = sorted_returns[:, int(lower_idx)]
        upper = sorted_returns[:, int(lower_idx) + 1]
        yield to_batch(
            symbol=bars["symbol"].take(starts + n - 1),
            ts=bars["ts"].take(starts + n - 1),
            window_days=np.full(len(starts), n, dtype=np.int32),
            mean_return=mean,
            std_dev=std_dev,
            sharpe_ratio=safe_divide(mean, std_dev) * np.sqrt(TRADING_DAYS),
            max_drawdown=1
            - (prices / np.maximum.accumulate(prices, axis=1)).min(axis=1),
            var_95=lower + fraction * (upper - lower),
            skewness=safe_divide(third_moment, second_moment**1.5),
            kurtosis=safe_divide(fourth_moment, second_moment**2) - 3,
        )
