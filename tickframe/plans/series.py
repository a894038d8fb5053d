"""Queries for bar lookups and time series analytics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickframe.conventions import BENCHMARK, MINUTE, OHLCV, SERIES_KEY
from tickframe.jobs.analytics import store_indicators, store_rolling_statistics
from tickframe.operators import (
    bars,
    coverage,
    events,
    indexes,
    lookups,
    restatements,
    rolling,
)
from tickframe.plans.inputs import (
    RUN_DATE,
    read_daily_bars,
    daily_returns,
    stored_bars,
    stored_minutes,
)
from tickframe.sources.tables import read_table
from tickframe.storage.warehouse import Warehouse


def bar_lookup(
    spark: SparkSession,
    data_dir: str,
    symbols: Sequence[str] | None = (BENCHMARK,),
    timeframe: str | None = MINUTE,
    start: datetime | None = datetime(2025, 6, 1),
    end: datetime | None = datetime(2025, 6, 30, 23, 59),
    limit: int | None = 100,
) -> DataFrame:
    """Return the latest stored bars for the given symbols, timeframe and time range."""
    return lookups.query_bars(
        bars.deduplicate_bars(stored_bars(spark, data_dir)),
        symbols,
        timeframe,
        start,
        end,
        limit,
    )


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bar per series, flagged if it has the latest timestamp in its timeframe."""
    return lookups.latest_per_symbol(stored_bars(spark, data_dir))


def latest_market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily bars for the latest stored date."""
    snapshot = lookups.latest_market_snapshot(read_table(spark, data_dir, "daily_bars"))
    return bars.deduplicate_bars(snapshot).select("symbol", "ts", *OHLCV)


def recent_bars(spark: SparkSession, data_dir: str, count: int = 30) -> DataFrame:
    """Return the latest `count` bars per series."""
    return lookups.last_n_bars(
        bars.deduplicate_bars(stored_bars(spark, data_dir)), count
    )


def bars_at_latest_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all daily bars whose date matches any symbol's latest date."""
    return lookups.bars_at_latest_times(read_daily_bars(spark, data_dir))


def volume_spikes(
    spark: SparkSession, data_dir: str, factor: float = 2, k: int = 20
) -> DataFrame:
    """Return the top `k` daily bars by volume among those above `factor` times their symbol's mean volume."""
    return lookups.volume_spikes(read_daily_bars(spark, data_dir), factor, k)


def price_volume_stats(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, period: str = "1M"
) -> DataFrame:
    """Summarize each symbol's price level, price dispersion and volume over a trailing period."""
    return coverage.price_volume_stats(
        lookups.trailing_period(read_daily_bars(spark, data_dir), run_date, period)
    )


def monthly_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's highest and lowest price per calendar month."""
    return coverage.monthly_high_low(read_daily_bars(spark, data_dir))


def bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the simple return, log return and typical price of each bar across all timeframes."""
    returns_df = bars.bar_returns(bars.deduplicate_bars(stored_bars(spark, data_dir)))
    return returns_df.select(
        *SERIES_KEY, "ts", "close", "returns", "log_returns", "vwap"
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualized 20-day and 252-day rolling volatility for each daily bar."""
    volatilities = rolling.rolling_volatility(read_daily_bars(spark, data_dir))
    return volatilities.select("symbol", "ts", "volatility_20d", "volatility_252d")


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-bar and 50-bar simple moving averages of the daily close."""
    return rolling.moving_averages(read_daily_bars(spark, data_dir)).select(
        "symbol", "ts", "close", "sma_20", "sma_50"
    )


def sma_crossover_backtest(
    spark: SparkSession, data_dir: str, fast: int = 20, slow: int = 50
) -> DataFrame:
    """Backtest a moving-average crossover strategy against buy-and-hold for each symbol."""
    return rolling.crossover_backtest(read_daily_bars(spark, data_dir), fast, slow)


def rolling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moments, Sharpe ratio, drawdown and value at risk over rolling windows of 30, 90 and 252 bars."""
    return store_rolling_statistics(
        Warehouse.scratch(spark), read_table(spark, data_dir, "daily_bars")
    ).rows


def significant_events(
    spark: SparkSession, data_dir: str, event_type: str | None = None
) -> DataFrame:
    """Return daily moves larger than 3%, optionally filtered to `SPIKE_UP` or `SPIKE_DOWN` events."""
    moves = events.significant_events(daily_returns(spark, data_dir))
    return moves.filter(moves.event_type == event_type) if event_type else moves


def top_moves(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the `k` largest daily moves across all symbols."""
    return events.top_moves(daily_returns(spark, data_dir), k)


def event_study(spark: SparkSession, data_dir: str, span: int = 3) -> DataFrame:
    """Compute the mean return in the windows before and after each large move."""
    return events.event_study(daily_returns(spark, data_dir), span=span)


def event_context(spark: SparkSession, data_dir: str, days: int = 5) -> DataFrame:
    """Return the daily prices around each large move."""
    return events.event_context(daily_returns(spark, data_dir), days=days)


def index_members_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each daily close to its symbol's point-in-time index memberships and weights."""
    return indexes.index_members_at(
        read_daily_bars(spark, data_dir),
        read_table(spark, data_dir, "index_constituents"),
        "close",
    )


def index_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each index's daily return and level from its point-in-time constituents."""
    constituents = read_table(spark, data_dir, "index_constituents")
    return indexes.index_daily_returns(daily_returns(spark, data_dir), constituents)


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EMAs, MACD, RSI and on-balance volume for each bar across all timeframes."""
    return store_indicators(Warehouse.scratch(spark), stored_bars(spark, data_dir)).rows


def adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust daily bars for splits and dividends, flagging the dates on which they took effect."""
    return restatements.adjusted_bars(read_daily_bars(spark, data_dir))


def minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free minute series per symbol and day, with forward-filled prices and cumulative VWAP."""
    return restatements.minute_grid(
        bars.deduplicate_bars(stored_minutes(spark, data_dir))
    )
