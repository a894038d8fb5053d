"""Queries for pairwise comparison of symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.conventions import BENCHMARK
from tickframe.jobs.analytics import store_peer_correlations
from tickframe.operators import clusters, correlations, spreads
from tickframe.operators.correlations import with_price
from tickframe.operators.ordering import with_rank
from tickframe.operators.tiles import Tiles
from tickframe.plans.inputs import read_daily_bars, daily_returns, read_tables
from tickframe.storage.warehouse import Warehouse
from tickframe.views import register_views

PAIR_SCREENS = """
    SELECT explode(array_compact(array(
               IF(correlation > :threshold, 'high_positive', NULL),
               IF(:symbol IN (symbol1, symbol2), 'holds_symbol', NULL)
           ))) AS screen,
           symbol1, symbol2, correlation, observations
    FROM correlation_matrix
"""


def _build_return_tiles(
    spark: SparkSession, data_dir: str, asset_class: str | None = None
) -> Tiles:
    return Tiles.of(daily_returns(spark, data_dir, asset_class), ["returns"])


def _build_fund_price_tiles(spark: SparkSession, data_dir: str) -> Tiles:
    return Tiles.of(with_price(read_daily_bars(spark, data_dir, "etf")), ["price"])


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return correlation of every symbol pair, marking the five strongest with `top_rank`."""
    return correlations.ranked_correlations(_build_return_tiles(spark, data_dir))


def top_correlations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top `k` symbol pairs by absolute correlation."""
    return correlations.top_correlations(_build_return_tiles(spark, data_dir), k)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full fund correlation matrices for daily returns and price levels, with one row per cell."""
    tiles = Tiles.of(
        with_price(daily_returns(spark, data_dir, "etf")), ["returns", "price"]
    )
    return correlations.correlation_matrix(
        tiles, return_correlation="returns", price_correlation="price"
    )


def high_correlation_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return fund pairs with a strong positive or negative return correlation."""
    return correlations.high_correlation_pairs(
        _build_return_tiles(spark, data_dir, "etf"), threshold
    )


def correlated_pair_prices(
    spark: SparkSession, data_dir: str, min_correlation: float = 0.9
) -> DataFrame:
    """Return both symbols' daily closes for every highly correlated pair."""
    tiles = Tiles.of(daily_returns(spark, data_dir), ["returns", "close"])
    return correlations.correlated_pair_prices(tiles, min_correlation)


def rolling_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling return correlations between funds that track the same index."""
    return store_peer_correlations(
        Warehouse.scratch(spark), *read_tables(spark, data_dir, "daily_bars", "funds")
    ).rows


def correlation_clusters(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Cluster symbols into connected components linked by high return correlation."""
    return clusters.correlation_clusters(
        _build_return_tiles(spark, data_dir), threshold
    )


def pair_spread_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the level, z-score and half-life of each fund pair's price ratio."""
    return spreads.pair_spread_stats(_build_fund_price_tiles(spark, data_dir))


def pair_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate trade signals for correlated fund pairs whose price ratio has diverged and mean-reverts quickly."""
    return spreads.pair_signals(_build_fund_price_tiles(spark, data_dir))


def pair_trade_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly pair signals generated from point-in-time data, tracking each trade to its exit."""
    return spreads.pair_trades(_build_fund_price_tiles(spark, data_dir))


def pair_screens(
    spark: SparkSession, data_dir: str, symbol: str = BENCHMARK
) -> DataFrame:
    """The strongly positive pairs and the pairs that hold one symbol, by SQL over the view `correlation_matrix`."""
    register_views(spark, data_dir)
    matched_pairs = spark.sql(
        PAIR_SCREENS, {"symbol": symbol, "threshold": correlations.HIGH_CORRELATION}
    )
    return with_rank(
        matched_pairs,
        F.abs("correlation").desc_nulls_last(),
        "symbol1",
        "symbol2",
        within="screen",
    )
