"""Queries for ETF prices, fees and rankings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickframe.jobs import funds as jobs
from tickframe.jobs.analytics import write_fund_reports
from tickframe.operators import funds, rebalancing
from tickframe.operators.bars import simple_returns
from tickframe.plans.inputs import RUN_DATE, read_daily_bars, read_tables
from tickframe.sources.csv_files import read_latest_snapshot
from tickframe.sources.tables import read_table
from tickframe.storage.warehouse import Warehouse


def _job_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, DataFrame, DataFrame]:
    return Warehouse.scratch(spark), *read_tables(spark, data_dir, "payloads", "funds")


def nightly_fund_ranking(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, period: str = "1M"
) -> DataFrame:
    """Rank funds by trailing volatility (one month by default), then by fee."""
    return jobs.rank_funds_nightly(*_job_inputs(spark, data_dir), run_date, period).rows


def fund_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fund table with each fund's daily bars, fee, returns and rolling volatility."""
    return jobs.load_fund_snapshot(*_job_inputs(spark, data_dir)).rows


def fund_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each fund's volatility, volume and price range, with the name and fee from its vendor profile."""
    return jobs.summarize_fund_history(*_job_inputs(spark, data_dir)).rows


def fund_volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank funds by latest one-year volatility, then by vendor-reported fee."""
    return jobs.rank_funds_by_yearly_volatility(*_job_inputs(spark, data_dir)).rows


def fund_performance_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report status, volatility, total return and Sharpe ratio for every listed fund, including failed fetches."""
    return jobs.report_fund_performance(*_job_inputs(spark, data_dir)).rows


def fund_fee_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the funds in the latest snapshot by volatility-to-fee ratio."""
    snapshot = read_latest_snapshot(read_table(spark, data_dir, "bar_files"))
    return jobs.score_fund_fees(Warehouse.scratch(spark), snapshot).rows


def etf_analytics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of fund betas, regressions, correlations, pair trades and large moves."""
    return write_fund_reports(
        Warehouse.scratch(spark), read_table(spark, data_dir, "daily_bars")
    ).rows


def fund_screen(
    spark: SparkSession, data_dir: str, max_fee: float = 0.20, index: str | None = None
) -> DataFrame:
    """Screen for low-fee funds and the cheapest fund tracking each index."""
    return funds.screen_funds(read_table(spark, data_dir, "funds"), max_fee, index)


def index_fund_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tracked indexes by their funds' mean total return and report the dispersion of fund volatilities."""
    fund_bars = read_daily_bars(spark, data_dir).join(
        read_table(spark, data_dir, "funds"), "symbol"
    )
    return funds.index_performance(funds.fee_adjusted_score(simple_returns(fund_bars)))


def fund_ranking_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest return and turnover of fund quintiles, rebalanced monthly by highest volatility, then lowest fee."""
    holdings = rebalancing.monthly_holdings(
        read_daily_bars(spark, data_dir), read_table(spark, data_dir, "funds"), groups=5
    )
    return rebalancing.group_performance(holdings).withColumnRenamed(
        "group", "quintile"
    )
