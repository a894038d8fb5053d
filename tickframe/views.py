"""Temporary views with stable names for ad hoc SQL analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.conventions import DAY
from tickframe.jobs.analytics import analytics_runs
from tickframe.jobs.upkeep import loaded_bars
from tickframe.operators.bars import (
    union_timeframes,
    bar_returns,
    deduplicate_bars,
    simple_returns,
)
from tickframe.operators.correlations import return_correlations
from tickframe.operators.events import significant_events
from tickframe.operators.quotes import quote_rows
from tickframe.operators.risk import market_beta, volatility_metrics
from tickframe.operators.tiles import Tiles
from tickframe.sources.tables import SCHEMAS, has_table, read_table
from tickframe.sources.universe import get_listed_symbols
from tickframe.storage.layouts import ANALYTICS_RUNS, DAILY_BARS, QUOTES, RESULT_TABLES
from tickframe.storage.table import create_empty_df
from tickframe.storage.warehouse import Warehouse

_INPUT_TABLES = (
    "daily_bars",
    "intraday_bars",
    "book_events",
    "universe",
    "funds",
    "index_constituents",
)
_RESULT_VIEWS = tuple(
    table.name + suffix for table in RESULT_TABLES for suffix in ("", "_runs")
)
_VIEW_NAMES = (
    *_INPUT_TABLES,
    *_RESULT_VIEWS,
    ANALYTICS_RUNS.name,
    "bars",
    "bar_returns",
    "daily_returns",
    "quotes",
    "symbols",
)


def register_views(
    spark: SparkSession, data_dir: str | None = None, warehouse: Warehouse | None = None
) -> list[str]:
    """Register lazily evaluated temporary views for `spark.sql` and return their names.

    Input tables found in `data_dir` are registered under their own names, along with these derived views:

    - `bars`: deduplicated bars for all timeframes
    - `bar_returns` and `daily_returns`: bars with returns, for all timeframes and daily only, respectively
    - `quotes`: book events with normalized symbols, best prices, mid and spread
    - `beta_results`, `correlation_matrix`, `volatility_metrics` and `significant_events`
    - `symbols`: the deduplicated symbol list

    With a warehouse, all derived views except `symbols` read the stored output of its batch and streaming jobs, and
    are empty if there is none. The four result views then show the completed run with the latest run time. The same
    names with a `_runs` suffix cover all completed runs, and `analytics_runs` lists those runs.

    A view whose input is missing is not registered, and is dropped if an earlier call registered it.
    """
    available_tables = [
        name for name in _INPUT_TABLES if data_dir and has_table(spark, data_dir, name)
    ]
    views = {name: read_table(spark, data_dir, name) for name in available_tables}
    views |= (
        _build_warehouse_views(warehouse)
        if warehouse
        else _build_computed_views(spark, views)
    )
    if "universe" in views:
        views["symbols"] = get_listed_symbols(views["universe"])
    for name in _VIEW_NAMES:
        if name in views:
            views[name].createOrReplaceTempView(name)
        else:
            spark.catalog.dropTempView(name)
    return list(views)


def _build_warehouse_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    bars = loaded_bars(warehouse)
    runs = analytics_runs(warehouse).finished()
    return {
        **_build_bar_views(
            bars, bars.filter(F.col("timeframe") == DAY).select(*DAILY_BARS.names)
        ),
        **{table.name: runs.current(table) for table in RESULT_TABLES},
        **{f"{table.name}_runs": runs.all(table) for table in RESULT_TABLES},
        ANALYTICS_RUNS.name: runs.all(ANALYTICS_RUNS),
        "quotes": warehouse.read_if_present(QUOTES),
    }


def _build_computed_views(
    spark: SparkSession, inputs: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    views = {}
    bar_tables = ("daily_bars", "intraday_bars")
    if "book_events" in inputs:
        views["quotes"] = QUOTES.conform(quote_rows(inputs["book_events"])).select(
            *QUOTES.names
        )
    if inputs.keys() & bar_tables:
        daily, intraday = (
            inputs[name] if name in inputs else create_empty_df(spark, SCHEMAS[name])
            for name in bar_tables
        )
        views |= _build_bar_views(union_timeframes(daily, intraday), daily)
        returns = views["daily_returns"]
        views.update(
            beta_results=market_beta(returns),
            correlation_matrix=return_correlations(
                Tiles.of(returns, ["returns"], lazy=True), min_observations=1
            ),
            volatility_metrics=volatility_metrics(returns),
            significant_events=significant_events(returns),
        )
    return views


def _build_bar_views(bars: DataFrame, daily: DataFrame) -> dict[str, DataFrame]:
    bars = deduplicate_bars(bars)
    return {
        "bars": bars,
        "bar_returns": bar_returns(bars),
        "daily_returns": simple_returns(deduplicate_bars(daily)),
    }
