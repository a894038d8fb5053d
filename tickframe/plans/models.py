"""Queries that fit a model to the daily returns of all symbols."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickframe.models import factors, forecasts, neighbors, portfolio
from tickframe.models.vectors import Profiles
from tickframe.plans.inputs import read_daily_bars, daily_returns

# Default train/test split: forecasts train on data before this date and are evaluated from this date onward.
TRAINING_CUTOFF = date(2025, 4, 1)


def max_sharpe_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the long-only fund portfolio that maximizes the Sharpe ratio."""
    return portfolio.max_sharpe_portfolio(daily_returns(spark, data_dir, "etf"))


def correlated_neighbors_approx(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Find each symbol's approximate nearest neighbors by returns, without comparing every pair."""
    return neighbors.nearest_neighbors(Profiles.of(daily_returns(spark, data_dir)), k)


def return_factors(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Compute each symbol's loadings on the top common factors and the share of its variance they explain."""
    return factors.return_factors(Profiles.of(daily_returns(spark, data_dir)), count)


def volatility_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast 20-day forward volatility from recent volatility and return it with the realized value."""
    return forecasts.volatility_forecast(read_daily_bars(spark, data_dir), cutoff)


def big_move_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each symbol's probability of a next-day move larger than 3%."""
    return forecasts.big_move_probabilities(read_daily_bars(spark, data_dir), cutoff)
