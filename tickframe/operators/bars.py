"""Deduplicate and resample bar series, and compute their returns.

Stored tables contain duplicate keys, so analytics use the earliest load of each bar. After deduplication a daily
series has at most one row per calendar day, so windows over daily bars can be partitioned by symbol alone.
Intraday series are far longer, and are further partitioned by month or year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickframe.conventions import DAY, HOUR, MINUTE, SERIES_KEY
from tickframe.functions.finance import log_return, simple_return, typical_price
from tickframe.operators.conform import combine_bars
from tickframe.operators.ordering import with_lag
from tickframe.session import broadcast_if_small

_CLOCK_UNITS = {HOUR: "hour", DAY: "day"}


def daily_window() -> WindowSpec:
    """Return a window over daily bars, partitioned by symbol and ordered by timestamp."""
    return Window.partitionBy("symbol").orderBy("ts")


def trailing_window(num_bars: int) -> WindowSpec:
    """Return a rolling window of `num_bars` daily bars, ending at the current row."""
    return daily_window().rowsBetween(1 - num_bars, 0)


def expanding_window() -> WindowSpec:
    return daily_window().rowsBetween(Window.unboundedPreceding, 0)


def series_period_start() -> Column:
    """Return the start date of a bar's time partition: its month for minute bars, otherwise its year."""
    return F.when(F.col("timeframe") == MINUTE, F.trunc("ts", "month")).otherwise(
        F.trunc("ts", "year")
    )


def union_timeframes(daily_bars: DataFrame, intraday_bars: DataFrame) -> DataFrame:
    return combine_bars(daily_bars.withColumn("timeframe", F.lit(DAY)), intraday_bars)


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Keep the row with the earliest `inserted_at` for each bar.

    Rows that tie on `inserted_at` are exact duplicates, so each column can be aggregated independently. This lets
    Spark prune unused columns and run a partial hash aggregation before the shuffle.
    """
    key_cols = [name for name in (*SERIES_KEY, "ts") if name in bars.columns]
    aggs = [
        F.expr(f"min_by(`{name}`, inserted_at) AS `{name}`")
        for name in bars.columns
        if name not in key_cols
    ]
    # Downstream joins would otherwise push this filter to one side only, preventing shuffle reuse.
    return (
        bars.filter("symbol IS NOT NULL AND ts IS NOT NULL")
        .groupBy(*key_cols)
        .agg(*aggs)
    )


def simple_returns(daily_bars: DataFrame) -> DataFrame:
    """Add `returns`, the simple return of the unadjusted close since the symbol's previous daily bar."""
    return daily_bars.withColumn(
        "returns", simple_return(F.col("close"), F.lag("close").over(daily_window()))
    )


def bar_returns(bars: DataFrame, basis_col: str = "close") -> DataFrame:
    """Add `returns`, `log_returns` and `vwap` to bars of any timeframe. Time gaps are ignored.

    Returns compare each close with the previous bar's `basis_col`.
    """
    close = F.col("close")
    previous_close = F.col("previous_close")
    lagged = with_lag(
        bars, SERIES_KEY, "ts", series_period_start(), {"previous_close": basis_col}
    )
    derived_cols = {
        "returns": simple_return(close, previous_close),
        "log_returns": log_return(close, previous_close),
        "vwap": typical_price(),
    }
    return lagged.withColumns(derived_cols).drop("previous_close")


def incremental_returns(bars: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Compute `bar_returns` for incoming bars as if they were already merged into the stored series.

    Stored bars are immutable, so their closes are used as the basis whether they precede the incoming bars, are
    interleaved with them, or share a key with one.
    """
    time_ranges = bars.groupBy(*SERIES_KEY).agg(
        F.min("ts").alias("start"), F.max("ts").alias("end")
    )
    # All bars before `start` form one group. Take each group's latest bar, breaking ties by earliest load.
    latest_bar = F.max_by(
        F.struct("ts", "close"), F.struct("ts", -F.unix_micros("inserted_at"))
    )
    stored_closes = (
        stored_bars.join(broadcast_if_small(time_ranges), list(SERIES_KEY))
        .filter(F.col("ts") <= F.col("end"))
        .groupBy(*SERIES_KEY, F.when(F.col("ts") >= F.col("start"), F.col("ts")))
        .agg(latest_bar.alias("stored"))
        .select(*SERIES_KEY, "stored.ts", "stored")
    )
    merged = bars.withColumn("is_incoming", F.lit(True)).join(
        stored_closes, [*SERIES_KEY, "ts"], "full"
    )
    basis = F.when(F.col("stored").isNotNull(), F.col("stored.close")).otherwise(
        F.col("close")
    )
    with_returns = bar_returns(merged.withColumn("basis", basis), "basis")
    return with_returns.filter("is_incoming").drop("is_incoming", "stored", "basis")


def downsample_bars(
    minute_bars: DataFrame, timeframes: Sequence[str] = (HOUR, DAY)
) -> DataFrame:
    """Resample minute bars to clock hours or days, aggregating each timeframe from the previous, finer one.

    Open and close are the first and last non-null values. `minutes` counts the source minute bars.
    """
    bars = minute_bars.withColumn("minutes", F.lit(1))
    resampled = []
    for timeframe in sorted(timeframes, key=list(_CLOCK_UNITS).index):
        bars = bars.groupBy(
            "symbol", F.date_trunc(_CLOCK_UNITS[timeframe], "ts").alias("ts")
        ).agg(
            F.min_by("open", F.when(F.col("open").isNotNull(), F.col("ts"))).alias(
                "open"
            ),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", F.when(F.col("close").isNotNull(), F.col("ts"))).alias(
                "close"
            ),
            F.sum("volume").alias("volume"),
            F.sum("minutes").alias("minutes"),
        )
        resampled.append(bars.withColumn("timeframe", F.lit(timeframe)))
    return combine_bars(*resampled)
