"""Shared input readers and default dates for the built-in queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.conventions import MINUTE
from tickframe.operators.bars import union_timeframes, deduplicate_bars, simple_returns
from tickframe.sources.tables import read_table
from tickframe.storage.table import Table
from tickframe.storage.warehouse import Warehouse

# Default time and date of the nightly run.
RUN_TIME = datetime(2025, 7, 2, 2)
RUN_DATE = RUN_TIME.date()


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored bars for all timeframes, including duplicates."""
    return union_timeframes(
        *read_tables(spark, data_dir, "daily_bars", "intraday_bars")
    )


def stored_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "intraday_bars").filter(
        F.col("timeframe") == MINUTE
    )


def read_daily_bars(
    spark: SparkSession, data_dir: str, asset_class: str | None = None
) -> DataFrame:
    """Read daily bars, optionally filter by asset class, and deduplicate, keeping the earliest-loaded version."""
    df = read_table(spark, data_dir, "daily_bars")
    return deduplicate_bars(
        df.filter(F.col("asset_class") == asset_class) if asset_class else df
    )


def daily_returns(
    spark: SparkSession, data_dir: str, asset_class: str | None = None
) -> DataFrame:
    return simple_returns(read_daily_bars(spark, data_dir, asset_class))


def create_scratch_warehouse(table: Table, df: DataFrame) -> Warehouse:
    """Create a scratch warehouse with `table` seeded from `df`, for jobs that modify the table."""
    warehouse = Warehouse.scratch(df.sparkSession)
    warehouse.append(table, df)
    return warehouse
