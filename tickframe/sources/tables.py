"""Schemas and readers for the input tables. Each is a Parquet file or directory `NAME.parquet` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.functions.books import LEVELS_TYPE
from tickframe.session import path_exists, configure_session, repartition_small_scan

OHLCV_COLUMNS = "open double, high double, low double, close double, volume bigint"

SCHEMAS = {
    "universe": (
        "entry_id bigint, symbol string, name string, asset_class string, index_membership string, "
        "sector string, industry string, timeframes string, years int, priority int"
    ),
    "funds": "symbol string, name string, expense_ratio double, index_tracked string",
    "index_constituents": (
        "index_name string, symbol string, date_added timestamp, date_removed timestamp, "
        "weight_percent double, recorded_at timestamp"
    ),
    "daily_bars": (
        f"symbol string, asset_class string, ts timestamp, {OHLCV_COLUMNS}, adj_close double, "
        "data_source string, inserted_at timestamp"
    ),
    "intraday_bars": (
        f"symbol string, asset_class string, timeframe string, ts timestamp, {OHLCV_COLUMNS}, "
        "data_source string, inserted_at timestamp"
    ),
    "payloads": (
        "response_id bigint, symbol string, timeframe string, endpoint string, status_code int, "
        "fetched_at timestamp, body string"
    ),
    "bar_files": "path string, modified_at timestamp, content string",
    "subscriptions": "exchange string, symbol string, venue_symbol string",
    "frames": "arrival bigint, exchange string, venue_symbol string, recv_ts timestamp, payload string",
    "book_events": (
        "event_no bigint, exchange string, symbol string, venue_symbol string, event_ts timestamp, "
        f"recv_ts timestamp, seq bigint, bids {LEVELS_TYPE}, asks {LEVELS_TYPE}, raw string"
    ),
}

# Raw text tables and the unique column to repartition each by. Parsing them costs far more than reading them.
_TEXT_TABLES = {"payloads": "response_id", "bar_files": "path", "frames": "arrival"}


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return path_exists(spark, f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    df = (
        configure_session(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )
    return (
        repartition_small_scan(df, _TEXT_TABLES[name]) if name in _TEXT_TABLES else df
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, oldest file first.

    By default a micro-batch includes all pending files, so a backlog may be in any order. For an order-dependent
    job, set `files_per_batch` only if later files contain later rows.
    """
    reader = configure_session(spark).readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The braces make the path a glob pattern, which lets a stream read a single file as well as a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
