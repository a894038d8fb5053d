"""Query bars by symbol, time, recency or volume."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.conventions import OHLCV, SERIES_KEY
from tickframe.functions.dates import timestamp_literal, period_start
from tickframe.operators.ordering import top_k, with_rank


def query_bars(
    bars: DataFrame,
    symbols: Sequence[str] | None = None,
    timeframe: str | None = None,
    start: date | None = None,
    end: date | None = None,
    limit: int | None = 100,
) -> DataFrame:
    """Return the latest bars that match all given filters, with a 1-based `rank`.

    Both time bounds are inclusive. A `limit` of 0 or None returns all matching bars.
    """
    if symbols:
        bars = bars.filter(F.col("symbol").isin(*symbols))
    if timeframe:
        bars = bars.filter(F.col("timeframe") == timeframe)
    if start:
        bars = bars.filter(F.col("ts") >= timestamp_literal(start))
    if end:
        bars = bars.filter(F.col("ts") <= timestamp_literal(end))
    bars = bars.select(*SERIES_KEY, "ts", *OHLCV)
    order_by = (F.desc("ts"), *SERIES_KEY)
    return top_k(bars, limit, *order_by) if limit else with_rank(bars, *order_by)


def trailing_period(bars: DataFrame, run_date: date, period: str) -> DataFrame:
    """Filter bars to a lookback period: `1M`, `3M`, `1Y` or `5Y`."""
    return bars.filter(F.col("ts") >= timestamp_literal(period_start(run_date, period)))


def last_n_bars(bars: DataFrame, n: int) -> DataFrame:
    """Return the latest `n` bars per series, with a 1-based `recency`.

    Each task keeps only `n` rows per series before the shuffle.
    """
    recency = F.row_number().over(Window.partitionBy(*SERIES_KEY).orderBy(F.desc("ts")))
    return bars.select(*SERIES_KEY, recency.alias("recency"), "ts", *OHLCV).filter(
        F.col("recency") <= n
    )


def latest_per_symbol(stored_bars: DataFrame) -> DataFrame:
    """Return the latest bar per series, resolving duplicates by the earliest `inserted_at`.

    `is_current` is false if another symbol has a later bar in the same timeframe.
    """
    priority = F.struct("ts", -F.unix_micros("inserted_at"))
    latest_bars = stored_bars.groupBy(*SERIES_KEY).agg(
        F.max_by(F.struct("ts", *OHLCV), priority).alias("bar")
    )
    market_latest = stored_bars.groupBy("timeframe").agg(F.max("ts").alias("market_ts"))
    is_current = F.col("bar.ts") == F.col("market_ts")
    return latest_bars.join(market_latest, "timeframe").select(
        *SERIES_KEY, "bar.*", is_current.alias("is_current")
    )


def latest_market_snapshot(bars: DataFrame) -> DataFrame:
    """Return the rows at the table's latest timestamp, which excludes stale symbols."""
    return bars.filter(F.col("ts") == bars.agg(F.max("ts")).scalar())


def bars_at_latest_times(daily_bars: DataFrame) -> DataFrame:
    """Return all bars that fall on any symbol's last date, with the number of symbols ending on that date."""
    last_ts_by_symbol = daily_bars.groupBy("symbol").agg(F.max("ts").alias("last_ts"))
    last_days = last_ts_by_symbol.groupBy(F.col("last_ts").alias("ts")).agg(
        F.count("*").alias("symbols_ending")
    )
    return (
        daily_bars.join(last_ts_by_symbol, "symbol")
        .join(last_days, "ts")
        .withColumn("is_own_last", F.col("ts") == F.col("last_ts"))
        .select("symbol", "ts", "close", "volume", "symbols_ending", "is_own_last")
    )


def volume_spikes(daily_bars: DataFrame, factor: float = 2, k: int = 20) -> DataFrame:
    """Return the top `k` bars by volume among those above `factor` times their symbol's average volume."""
    avg_volume = F.avg("volume").over(Window.partitionBy("symbol"))
    bars = daily_bars.select(
        "symbol", "ts", "volume", "close", avg_volume.alias("avg_volume")
    )
    return top_k(
        bars.filter(F.col("volume") > factor * F.col("avg_volume")),
        k,
        F.desc("volume"),
        "symbol",
        "ts",
    )
