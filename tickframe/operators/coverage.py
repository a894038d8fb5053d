"""Profile bar tables: row counts, time ranges and basic price and volume statistics."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.conventions import SERIES_KEY, TIMEFRAMES, UNKNOWN
from tickframe.functions.dates import micros_between
from tickframe.functions.finance import annualize, stable_stddev
from tickframe.operators.ordering import top_k, with_rank
from tickframe.operators.quality import is_fresh

# Grouping sets used by `record_counts`.
LEVELS = {
    "total": (),
    "asset_class": ("asset_class",),
    "timeframe": ("timeframe",),
    "symbol_class": ("symbol", "asset_class"),
    "symbol_timeframe": ("symbol", "timeframe"),
}

_MICROS_PER_DAY = timedelta(days=1) // timedelta(microseconds=1)


def extent_aggregates() -> list[Column]:
    """Return aggregate expressions for `records`, `first_ts` and `last_ts`."""
    return [
        F.count("*").alias("records"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ]


def checksums() -> list[Column]:
    """Return aggregate expressions for reconciling two copies of the same bars."""
    records, *time_range = extent_aggregates()
    null_closes = F.count_if(F.col("close").isNull()).alias("null_closes")
    return [
        records,
        null_closes,
        *time_range,
        F.sum("volume").alias("total_volume"),
        F.sum("close").alias("close_sum"),
    ]


def table_profile(bars: DataFrame) -> DataFrame:
    """Return a single row with the row count, time range and exact distinct symbol count."""
    return bars.agg(*extent_aggregates(), F.count_distinct("symbol").alias("symbols"))


def distinct_symbols(bars: DataFrame) -> DataFrame:
    return bars.select("symbol").distinct().orderBy("symbol")


def coverage_by_symbol(bars: DataFrame) -> DataFrame:
    """Return the row count, time range, span in whole days and total volume per symbol."""
    span = F.floor(micros_between(F.min("ts"), F.max("ts")) / _MICROS_PER_DAY).cast(
        "int"
    )
    return bars.groupBy("symbol").agg(
        *extent_aggregates(),
        span.alias("span_days"),
        F.sum("volume").alias("total_volume"),
    )


def top_symbols_by_records(bars: DataFrame, k: int = 10) -> DataFrame:
    counts = (
        bars.fillna({"asset_class": UNKNOWN})
        .groupBy("symbol", "asset_class")
        .agg(F.count("*").alias("records"))
    )
    return top_k(counts, k, F.desc("records"), "symbol", "asset_class")


def record_counts(bars: DataFrame) -> DataFrame:
    """Return row counts, symbol counts and time ranges for each of `LEVELS`, ranked by row count within the level.

    Bars are pre-aggregated at the finest grain, so only the aggregated rows are expanded for each grouping set.
    """
    grain = ("symbol", "asset_class", "timeframe")
    base_counts = (
        bars.fillna({"asset_class": UNKNOWN}).groupBy(*grain).agg(*extent_aggregates())
    )

    def is_level(level: str) -> Column:
        return F.grouping_id() == int(
            "".join("0" if name in LEVELS[level] else "1" for name in grain), 2
        )

    counts = (
        base_counts.withColumn("member", F.col("symbol"))
        .groupingSets(list(LEVELS.values()), *grain)
        .agg(
            F.coalesce(*(F.when(is_level(level), level) for level in LEVELS)).alias(
                "level"
            ),
            F.sum("records").alias("records"),
            F.count_distinct("member").alias("symbols"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )
    ranked = with_rank(counts, F.desc("records"), *grain, within="level")
    return ranked.select(
        "level", "rank", *grain, "records", "symbols", "first_ts", "last_ts"
    )


def approximate_coverage(bars: DataFrame, precision: int = 14) -> DataFrame:
    """Count rows and estimate distinct symbols and bars per timeframe and month, with totals labelled 'all'.

    Theta sketches of 2**precision entries are built once per month and merged for the totals. They are exact up
    to capacity, have about 0.8% error beyond it at the default, and are insensitive to row order and duplicates.
    """
    monthly_sketches = bars.groupBy(
        "timeframe", F.trunc("ts", "month").alias("start")
    ).agg(
        F.count("*").alias("records"),
        F.theta_sketch_agg(F.xxhash64("symbol"), precision).alias("symbols"),
        F.theta_sketch_agg(F.xxhash64(*SERIES_KEY, "ts"), precision).alias("bars"),
    )
    return (
        monthly_sketches.withColumn("month", F.date_format("start", "yyyy-MM"))
        .rollup("timeframe", "month")
        .agg(
            F.sum("records").alias("records"),
            F.theta_sketch_estimate(F.theta_union_agg("symbols", precision)).alias(
                "approx_symbols"
            ),
            F.theta_sketch_estimate(F.theta_union_agg("bars", precision)).alias(
                "approx_bars"
            ),
        )
        .fillna("all")
    )


def price_volume_stats(bars: DataFrame) -> DataFrame:
    """Return the mean, range and standard deviation of the close, and mean and total volume, per symbol.

    `scaled_price_std` annualizes the standard deviation of prices as if they were returns. It is not a volatility.
    """
    close_stddev = stable_stddev(F.col("close"))
    return bars.groupBy("symbol").agg(
        F.count("*").alias("bars"),
        F.avg("close").alias("avg_close"),
        (F.max("close") - F.min("close")).alias("price_range"),
        close_stddev.alias("price_std"),
        (annualize(close_stddev) * 100).alias("scaled_price_std"),
        F.avg("volume").alias("avg_volume"),
        F.sum("volume").alias("total_volume"),
    )


def monthly_high_low(bars: DataFrame) -> DataFrame:
    return bars.groupBy("symbol", F.trunc("ts", "month").alias("month")).agg(
        F.max("high").alias("monthly_high"),
        F.min("low").alias("monthly_low"),
        F.count("*").alias("bars"),
    )


def symbol_metadata(bars: DataFrame, listings: DataFrame, run_date: date) -> DataFrame:
    """Return each listed symbol's attributes, date range, bar count per timeframe and data freshness flag."""
    counts = {
        f"total_records_{timeframe}": F.count_if(F.col("timeframe") == timeframe)
        for timeframe in TIMEFRAMES
    }
    coverage = (
        bars.select(*SERIES_KEY, "ts")
        .distinct()
        .groupBy("symbol")
        .agg(
            F.min("ts").alias("data_start_date"),
            F.max("ts").alias("data_end_date"),
            *(count.alias(name) for name, count in counts.items()),
        )
        .withColumn("is_active", is_fresh(F.to_date("data_end_date"), F.lit(run_date)))
    )
    attributes = listings.select(
        "symbol", "name", "sector", "industry", "asset_class", "index_membership"
    )
    return attributes.join(coverage, "symbol", "left").fillna(
        {**dict.fromkeys(counts, 0), "is_active": False}
    )
