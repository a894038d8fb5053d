"""Tests for the daily analytics, covering hand-computed cases and options the built-in queries leave at their defaults."""

import math
from datetime import date, datetime

import pytest

from tests.support import (
    assert_same_rows,
    at,
    connect_duckdb,
    make_df,
    collect_tuples,
    series,
)
from tickframe.operators import lookups, rolling
from tickframe.operators.bars import deduplicate_bars, simple_returns
from tickframe.plans import funds, inputs, sql, vendors
from tickframe.plans.series import bar_lookup


def returns_from_closes(spark, **closes_by_symbol):
    rows = [
        row
        for symbol, prices in closes_by_symbol.items()
        for row in series(symbol, prices)
    ]
    return simple_returns(deduplicate_bars(make_df(spark, "daily_bars", rows)))


def test_invalid_close_nulls_current_and_next_return(spark):
    returns_df = returns_from_closes(spark, A=[4, 5, 0, 5, 10])
    assert [value for _, value in collect_tuples(returns_df, "ts", "returns")] == [
        None,
        0.25,
        None,
        None,
        1.0,
    ]


def test_latest_volatility_falls_back_to_last_complete_window(spark):
    returns_df = returns_from_closes(spark, A=[1, 5, 10, 10, None, 7, 8], B=[1, 2])
    volatility = dict(rolling.latest_rolling_volatility(returns_df, window=2).collect())
    assert volatility == {"A": pytest.approx(math.sqrt(0.5 * 252)), "B": None}


def test_long_window_volatility_matches_sliding_frames(spark, awkward_dir):
    steady_growth_df = deduplicate_bars(
        make_df(spark, "daily_bars", series("STEADY", [4.0**day for day in range(200)]))
    )
    result_df = rolling.rolling_volatility(
        inputs.read_daily_bars(spark, awkward_dir).union(steady_growth_df),
        windows=(65, 100),
    )
    sliding_cols = {
        f"volatility_{n}d": rolling.trailing_volatility(n) for n in (65, 100)
    }
    assert_same_rows(
        result_df,
        result_df.withColumns(sliding_cols).select("symbol", "ts", *sliding_cols),
    )


def test_backtest_position_lags_signal_by_one_bar(spark):
    (result,) = rolling.crossover_backtest(
        returns_from_closes(spark, A=[1, 2, 4, 1, 8]), fast=1, slow=2
    ).collect()
    assert result[1:] == (5, 3, 2, 0.5, 8.0, 0.75)


def test_rolling_statistics_do_not_depend_on_batch_size(spark, awkward_dir, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 17})
    expected = (
        connect_duckdb(awkward_dir)
        .sql(sql.statement("rolling_statistics"))
        .to_arrow_table()
    )
    assert_same_rows(
        rolling.rolling_statistics(inputs.read_daily_bars(spark, awkward_dir)), expected
    )


@pytest.mark.parametrize("limit", [0, None])
def test_lookup_without_filters_or_limit_ranks_all_bars(spark, awkward_dir, limit):
    bars_df = deduplicate_bars(inputs.stored_bars(spark, awkward_dir))
    actual = collect_tuples(lookups.query_bars(bars_df, limit=limit), "rank", "ts")
    assert [rank for rank, _ in actual] == list(range(1, bars_df.count() + 1))
    assert all(newer >= older for (_, newer), (_, older) in zip(actual, actual[1:]))


def test_lookup_bounds_are_inclusive(spark, awkward_dir):
    result_df = bar_lookup(
        spark,
        awkward_dir,
        ["FLAT", "SPY"],
        "1day",
        datetime(2025, 6, 1),
        datetime(2025, 6, 2),
        3,
    )
    assert collect_tuples(result_df, "rank", "symbol", "ts") == [
        (1, "FLAT", at("2025-06-02")),
        (2, "SPY", at("2025-06-02")),
        (3, "FLAT", at("2025-06-01")),
    ]


def test_crawl_plan_limits_in_list_order_and_accepts_custom_lookback(
    spark, awkward_dir
):
    plan_df = vendors.crawl_plan(
        spark, awkward_dir, date(2023, 1, 1), priority=None, limit=1, years=2
    )
    assert collect_tuples(plan_df, "symbol", "timeframe", "start_date") == [
        ("SPY", "1day", date(2021, 1, 1)),
        ("SPY", "1min", date(2022, 1, 1)),
    ]


def test_fund_screen_filters_by_index(spark, awkward_dir):
    result_df = funds.fund_screen(spark, awkward_dir, max_fee=0, index="Broad")
    assert collect_tuples(result_df, "symbol", "cheapest_in_index") == [
        ("DOUBLING", True),
        ("TWICE", False),
    ]
