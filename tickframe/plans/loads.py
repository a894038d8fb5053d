"""Queries that run load jobs end to end."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.conventions import SERIES_KEY
from tickframe.jobs import etl, file_loads, nightly
from tickframe.operators.bars import deduplicate_bars
from tickframe.operators.conform import combine_bars
from tickframe.operators.coverage import extent_aggregates
from tickframe.plans.inputs import (
    RUN_DATE,
    read_daily_bars,
    read_tables,
    stored_bars,
    stored_minutes,
    create_scratch_warehouse,
)
from tickframe.sources.csv_files import filter_by_directory
from tickframe.sources.tables import read_table, stream_table
from tickframe.storage.layouts import BARS, DAILY_BARS, LIVE_BARS, MINUTE_BARS
from tickframe.storage.warehouse import Warehouse
from tickframe.streaming.bars import ingest_bars, read_live_bars

_FORMATS = ("csv", "parquet")


def unified_bar_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bar table, including returns, from vendor responses for the full symbol universe."""
    return etl.run_bar_etl(
        Warehouse.scratch(spark), *read_tables(spark, data_dir, "payloads", "universe")
    ).rows


def staged_csv_load(
    spark: SparkSession, data_dir: str, asset_class: str | None = None
) -> DataFrame:
    """Load staged CSV files and report inserted, skipped and rejected rows per file."""
    files = read_table(spark, data_dir, "bar_files")
    return file_loads.load_staged_csv(Warehouse.scratch(spark), files, asset_class).rows


def bar_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage bars as CSV and Parquet without loading them, then read back each format and summarize per series."""
    warehouse = Warehouse.scratch(spark)
    etl.run_bar_etl(
        warehouse, *read_tables(spark, data_dir, "payloads", "universe"), load=False
    )
    csv_df, parquet_df = (
        etl.staged_bars(warehouse, fmt).withColumn("format", F.lit(fmt))
        for fmt in _FORMATS
    )
    totals = F.sum("volume").alias("total_volume"), F.sum("close").alias("close_sum")
    by_series = csv_df.union(parquet_df).groupBy("format", *SERIES_KEY, "asset_class")
    return by_series.agg(
        *extent_aggregates(), *totals, F.count("returns").alias("with_returns")
    )


def staged_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload staged CSV files and return only the newly inserted bars."""
    existing_bars = stored_bars(spark, data_dir)
    warehouse = create_scratch_warehouse(BARS, deduplicate_bars(existing_bars))
    file_loads.reload_staged_csv(
        warehouse,
        filter_by_directory(read_table(spark, data_dir, "bar_files"), "staged"),
    )
    return (
        warehouse.read(BARS)
        .join(existing_bars, list(BARS.key), "left_anti")
        .drop("returns", "log_returns")
    )


def staging_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files staged by both the main ETL job and external tools in one run, and return the bar table."""
    warehouse = Warehouse.scratch(spark)
    external_files = filter_by_directory(
        read_table(spark, data_dir, "bar_files"), "staged"
    )
    etl.run_bar_etl(
        warehouse, *read_tables(spark, data_dir, "payloads", "universe"), load=False
    )
    file_loads.reload_staged_csv(
        warehouse, combine_bars(etl.read_staged_files(warehouse), external_files)
    )
    return (
        warehouse.read(BARS)
        .select(*dict.fromkeys((*BARS.key, *BARS.names)))
        .drop("inserted_at")
    )


def etf_folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bar table from the fund directory's CSV files, filling in missing columns."""
    return file_loads.load_fund_folder(
        Warehouse.scratch(spark), read_table(spark, data_dir, "bar_files")
    ).rows


def daily_table_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily table from history files and report its coverage and latest prices."""
    return file_loads.rebuild_daily_table(
        Warehouse.scratch(spark), read_table(spark, data_dir, "bar_files")
    ).rows


def harmonize_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize legacy bar table dumps with conflicting schemas to a single schema."""
    return file_loads.harmonize_dumps(
        Warehouse.scratch(spark), read_table(spark, data_dir, "bar_files")
    ).rows


def nightly_daily_update(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, days: int = 5
) -> DataFrame:
    """Incrementally load new daily bars within the lookback window and return a per-symbol report."""
    warehouse = create_scratch_warehouse(DAILY_BARS, read_daily_bars(spark, data_dir))
    return nightly.incremental_refresh(
        warehouse, read_table(spark, data_dir, "payloads"), run_date, days
    ).rows


def nightly_minute_update(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Merge fetched minute bars into the existing ones and return a per-symbol audit."""
    warehouse = create_scratch_warehouse(MINUTE_BARS, stored_minutes(spark, data_dir))
    return nightly.update_minute_bars(
        warehouse, read_table(spark, data_dir, "payloads"), run_date
    ).rows


def history_replace_load(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Overwrite each symbol's history with its latest fetch, then rank funds and stocks separately."""
    warehouse = create_scratch_warehouse(
        DAILY_BARS, read_table(spark, data_dir, "daily_bars")
    )
    return nightly.replace_history(
        warehouse, *read_tables(spark, data_dir, "payloads", "funds"), run_date
    ).rows


def validated_ingest(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load only the symbols whose bars pass all checks and return the data quality scorecard."""
    return nightly.validated_ingest(
        Warehouse.scratch(spark), read_table(spark, data_dir, "payloads"), run_date
    ).rows


def bar_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream vendor responses and return the newly inserted bars, with returns continuing from stored history."""
    warehouse = create_scratch_warehouse(
        LIVE_BARS, deduplicate_bars(stored_bars(spark, data_dir))
    )
    ingest_bars(warehouse, stream_table(spark, data_dir, "payloads")).awaitTermination()
    streamed_bars = read_live_bars(warehouse).filter(F.col("response_id").isNotNull())
    return streamed_bars.select(*LIVE_BARS.names, "returns").drop("inserted_at")
