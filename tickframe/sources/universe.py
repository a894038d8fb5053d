"""Expand the manually maintained symbol universe into vendor fetch requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.conventions import (
    ASSET_CLASSES,
    CRYPTO_VENDOR,
    DAY,
    HOUR,
    MINUTE,
    STOCK_VENDOR,
    TIMEFRAMES,
)
from tickframe.operators.ordering import first_by
from tickframe.sources.payloads import DAILY_ENVELOPE, INTRADAY_LIST, KLINES

# Maps each timeframe to the crypto vendor's interval name.
_CRYPTO_INTERVALS = {MINUTE: "1m", HOUR: "1h", DAY: "1d"}

# How far back the stock vendor serves minute bars.
_MINUTE_HISTORY_DAYS = 365


def get_listed_symbols(
    universe: DataFrame, priority: int | None = None, limit: int | None = None
) -> DataFrame:
    """Return each symbol's first entry, optionally filtered to priorities <= `priority`, then to the first `limit`."""
    entries = first_by(universe, ["symbol"], ["entry_id"])
    if priority is not None:
        entries = entries.filter(F.col("priority") <= priority)
    return entries.orderBy("entry_id").limit(limit) if limit else entries


def get_requested_series(
    universe: DataFrame, priority: int | None = None, limit: int | None = None
) -> DataFrame:
    """Return one row per listed symbol and timeframe with its vendor, skipping unknown asset classes and timeframes."""
    requested_timeframes = F.transform(
        F.split("timeframes", ","), lambda timeframe: F.trim(timeframe)
    )
    return (
        get_listed_symbols(universe, priority, limit)
        .filter(F.col("asset_class").isin(*ASSET_CLASSES))
        .select(
            "symbol",
            F.explode(
                F.array_intersect(requested_timeframes, F.lit(list(TIMEFRAMES)))
            ).alias("timeframe"),
            "asset_class",
            "index_membership",
            "years",
            F.when(F.col("asset_class") == "crypto", CRYPTO_VENDOR)
            .otherwise(STOCK_VENDOR)
            .alias("data_source"),
        )
    )


def expand_universe(
    universe: DataFrame,
    run_date: date,
    priority: int | None = None,
    limit: int | None = None,
    years: int | None = None,
) -> DataFrame:
    """Build the fetch requests for one crawl: endpoint, vendor interval and date range per series.

    `years` overrides the history length configured in the universe.
    """
    history_years = F.col("years") if years is None else F.lit(years)
    timeframe = F.col("timeframe")
    is_crypto = F.col("asset_class") == "crypto"
    interval = F.coalesce(
        *(
            F.when(timeframe == name, vendor_name)
            for name, vendor_name in _CRYPTO_INTERVALS.items()
        )
    )
    endpoint = (
        F.when(is_crypto, KLINES)
        .when(timeframe == DAY, DAILY_ENVELOPE)
        .otherwise(INTRADAY_LIST)
    )
    lookback_days = F.when(
        ~is_crypto & (timeframe == MINUTE), _MINUTE_HISTORY_DAYS
    ).otherwise(history_years * 365)
    return (
        get_requested_series(universe, priority, limit)
        .filter(history_years > 0)
        .select(
            "symbol",
            "timeframe",
            "asset_class",
            "data_source",
            endpoint.alias("endpoint"),
            F.when(is_crypto, interval).otherwise(timeframe).alias("vendor_interval"),
            F.date_sub(F.lit(run_date), lookback_days).alias("start_date"),
            F.lit(run_date).alias("end_date"),
        )
    )
