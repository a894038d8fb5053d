"""Queries for planning vendor requests and for decoding and validating the responses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.conventions import DAY, OHLCV, SERIES_KEY
from tickframe.operators import quality
from tickframe.operators.funds import fund_fees
from tickframe.operators.reconciliation import reconcile
from tickframe.plans.inputs import RUN_DATE, read_daily_bars, read_tables
from tickframe.sources import payloads
from tickframe.sources.tables import read_table, stream_table
from tickframe.sources.universe import expand_universe
from tickframe.storage.layouts import FETCH_ALERTS
from tickframe.storage.warehouse import Warehouse
from tickframe.streaming.alerts import watch_fetches


def crawl_plan(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    priority: int | None = 1,
    limit: int | None = None,
    years: int | None = None,
) -> DataFrame:
    """Expand the symbol universe into fetch requests, each with a source and date range."""
    return expand_universe(
        read_table(spark, data_dir, "universe"), run_date, priority, limit, years
    )


def vendor_bars_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the stock vendor's three response formats into typed bars, without deduplicating or filtering."""
    endpoints = (payloads.DAILY_ENVELOPE, payloads.EOD_LIST, payloads.INTRADAY_LIST)
    bars = payloads.decode_bars(read_table(spark, data_dir, "payloads"), *endpoints)
    return bars.select(
        *payloads.FETCH_ORDER,
        *SERIES_KEY,
        "endpoint",
        "ts",
        *OHLCV,
        "adj_close",
        "vwap",
    )


def klines_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and merge overlapping pages of crypto candles into one series per symbol and timeframe."""
    return payloads.decode_klines(read_table(spark, data_dir, "payloads"))


def fund_fee_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each fund's fee in the vendor profiles, falling back to the fund list."""
    funds, responses = read_tables(spark, data_dir, "funds", "payloads")
    return fund_fees(funds, payloads.decode_fund_profiles(responses))


def payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status, format, keys and bar count of each daily response."""
    return quality.validate_payloads(read_table(spark, data_dir, "payloads"))


def bar_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per validation rule violated by each fetched daily bar."""
    validated_bars = quality.validate_bars(
        payloads.decode_daily_envelope(read_table(spark, data_dir, "payloads"))
    )
    return validated_bars.select(
        *payloads.FETCH_ORDER, F.inline("faults"), "symbol", "ts"
    )


def symbol_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report end-of-day history availability and the latest fetch outcome for each symbol in the universe."""
    return quality.available_symbols(
        *read_tables(spark, data_dir, "universe", "payloads")
    )


def vendor_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bars from the latest vendor responses that are missing or have different values in the store."""
    daily_responses = read_table(spark, data_dir, "payloads").filter(
        F.col("timeframe") == DAY
    )
    fetched_bars = payloads.decode_bars(
        daily_responses, payloads.DAILY_ENVELOPE, payloads.EOD_LIST, payloads.KLINES
    )
    return reconcile(read_daily_bars(spark, data_dir), fetched_bars)


def fetch_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream vendor responses and return the stored alerts for each feed's consecutive failures and recoveries."""
    warehouse = Warehouse.scratch(spark)
    watch_fetches(
        warehouse, stream_table(spark, data_dir, "payloads")
    ).awaitTermination()
    return warehouse.read(FETCH_ALERTS).drop("stream")
