"""Queries for profiling, maintaining and exporting the bar store."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickframe.jobs import analytics, upkeep
from tickframe.jobs.status import report_status
from tickframe.operators import coverage, quality
from tickframe.operators.bars import deduplicate_bars
from tickframe.plans.inputs import (
    RUN_DATE,
    RUN_TIME,
    stored_bars,
    stored_minutes,
    create_scratch_warehouse,
)
from tickframe.sources.tables import read_table, stream_table
from tickframe.storage.database import Connection
from tickframe.storage.layouts import BARS, LIVE_BARS, MINUTE_BARS
from tickframe.storage.warehouse import Warehouse
from tickframe.streaming.bars import ingest_bars
from tickframe.streaming.consumers import consume_events


def store_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, symbol counts and time ranges, overall and by asset class, timeframe and symbol."""
    return coverage.record_counts(stored_bars(spark, data_dir))


def store_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's row count, time range and exact distinct symbol count."""
    return coverage.table_profile(stored_bars(spark, data_dir))


def stored_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct symbols in the bar store, sorted."""
    return coverage.distinct_symbols(stored_bars(spark, data_dir))


def largest_symbols(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` symbols by row count."""
    return coverage.top_symbols_by_records(stored_bars(spark, data_dir), k)


def minute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, time range, days spanned and volume of stored minute bars per symbol."""
    return coverage.coverage_by_symbol(stored_minutes(spark, data_dir))


def coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of symbols and bars by timeframe and month."""
    return coverage.approximate_coverage(stored_bars(spark, data_dir))


def series_freshness(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, days: int = 7
) -> DataFrame:
    """Check daily bar freshness per symbol on each of the last `days` days, allowing for weekends."""
    check_dates = [run_date - timedelta(days=days_ago) for days_ago in range(days)]
    return quality.freshness(read_table(spark, data_dir, "daily_bars"), check_dates)


def integrity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pass rates of the price, volume and high-low checks for each series."""
    return quality.integrity_profile(stored_bars(spark, data_dir))


def data_quality_scores(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return missing days, gaps, anomalies and a quality score for each series."""
    return analytics.record_data_quality(
        Warehouse.scratch(spark), stored_bars(spark, data_dir), run_date
    ).rows


def symbol_metadata(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the attributes, data range and active status of each symbol in the universe."""
    bars = stored_bars(spark, data_dir)
    universe = read_table(spark, data_dir, "universe")
    return analytics.refresh_symbol_metadata(
        Warehouse.scratch(spark), bars, universe, run_date
    ).rows


def minute_retention(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    days: int = 30,
    symbol: str | None = None,
) -> DataFrame:
    """Apply a retention period of `days` days to minute bars and report deleted and retained rows per symbol."""
    warehouse = create_scratch_warehouse(MINUTE_BARS, stored_minutes(spark, data_dir))
    return upkeep.apply_retention(warehouse, run_date, days, symbol).rows


def partition_expiry(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME, days: int = 30
) -> DataFrame:
    """Drop fully expired daily partitions of minute bars and report the outcome for each partition."""
    return upkeep.expire_partitions(
        create_scratch_warehouse(MINUTE_BARS, stored_minutes(spark, data_dir)),
        run_time,
        days,
    ).rows


def downsample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample minute bars to hourly and daily bars."""
    return upkeep.roll_up_minute_bars(
        Warehouse.scratch(spark), stored_minutes(spark, data_dir)
    ).rows


def bars_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store to CSV and Parquet, then return checksums of the data read back from each."""
    return upkeep.export_store(
        Warehouse.scratch(spark), stored_bars(spark, data_dir)
    ).rows


def database_round_trip(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    parallelism: int | None = None,
) -> DataFrame:
    """Write daily bars to the JDBC table `daily_bars_copy`, then return checksums of the data read back."""
    jdbc_config = Connection(url) if url else Connection.from_session(spark)
    jdbc_config = replace(
        jdbc_config, parallelism=parallelism or jdbc_config.parallelism
    )
    return upkeep.copy_to_database(
        read_table(spark, data_dir, "daily_bars"), jdbc_config, "daily_bars_copy"
    ).rows


def store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the store and report before and after row counts, duplicates and conflicts per month."""
    return upkeep.compact_store(
        create_scratch_warehouse(BARS, stored_bars(spark, data_dir))
    ).rows


def warehouse_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a batch load and two streams, then report on every bar and quote series using only warehouse data."""
    warehouse = create_scratch_warehouse(
        LIVE_BARS, deduplicate_bars(stored_bars(spark, data_dir))
    )
    bars_query = ingest_bars(warehouse, stream_table(spark, data_dir, "payloads"))
    consume_events(
        warehouse, stream_table(spark, data_dir, "book_events"), "quotes"
    ).awaitTermination()
    bars_query.awaitTermination()
    return report_status(warehouse).rows
