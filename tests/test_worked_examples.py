"""Boundary tests for each rule, with hand-calculated expected results."""

from datetime import date
from math import sqrt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_arrow_table,
    at,
    make_df,
    collect_tuples,
    make_response,
    series,
    make_vendor_bar,
)
from tickframe.operators import funds
from tickframe.operators.bars import simple_returns
from tickframe.plans import books, pairs, store, vendors
from tickframe.plans import funds as fund_queries
from tickframe.plans import series as series_queries
from tickframe.sources.tables import SCHEMAS


@pytest.fixture
def ask(spark, tmp_path):
    """Run a query on the given tables. All others are empty."""

    def run_query(query, **tables: list[dict]):
        for name in SCHEMAS:
            pq.write_table(
                make_arrow_table(name, tables.get(name, [])),
                tmp_path / f"{name}.parquet",
            )
        return query(spark, str(tmp_path))

    return run_query


def make_step_series(spark, *lengths: int):
    """Build series that step from 50 to 100. One return of 1 among n has a standard deviation of sqrt(1 / n)."""
    return make_df(
        spark,
        "daily_bars",
        [bar for n in lengths for bar in series(f"N{n}", [50] + [100] * (n - 1))],
    )


def approx_rows(*rows: tuple) -> list:
    return [pytest.approx(row) for row in rows]


def test_monthly_metrics_from_19_to_23_bars(spark):
    assert collect_tuples(
        funds.monthly_metrics(
            simple_returns(make_step_series(spark, 19, 20, 21, 22, 23))
        )
    ) == [
        ("N19", 19, None, None, None, None, None),
        ("N20", 20, 364.19, 364.19, 0, 100, 100),
        ("N21", 21, 354.96, 354.96, 0, 100, 100),
        ("N22", 22, 346.41, 346.41, 0, 100, 100),
        ("N23", 23, 0, 338.45, 0, 100, 100),
    ]
    rising = simple_returns(
        make_df(
            spark, "daily_bars", series("A", range(1, 22)) + series("B", range(1, 23))
        )
    )
    assert collect_tuples(
        funds.monthly_metrics(rising), "symbol", "price_change_1m"
    ) == [("A", 0), ("B", 1000)]


def test_volatility_window_is_30_returns_in_summaries_and_29_in_daily_report(spark):
    bars = make_step_series(spark, 19, 30, 31, 32)
    daily_rows = collect_tuples(funds.daily_report(bars), "records", "volatility_30d")
    assert daily_rows == [(19, 374.17), (30, 294.78), (31, 0), (32, 0)]
    assert collect_tuples(
        funds.symbol_summary(simple_returns(bars)),
        "date_range",
        "volatility",
        "volatility_30d",
    ) == [
        ("2024-01-01 to 2024-01-19", None, None),
        ("2024-01-01 to 2024-01-30", 294.78, 294.78),
        ("2024-01-01 to 2024-01-31", 289.83, 289.83),
        ("2024-01-01 to 2024-02-01", 285.11, 0),
    ]
    as_fractions = collect_tuples(
        funds.fund_summary(simple_returns(bars)),
        "total_records",
        "volatility_30d",
        "price_range",
    )
    assert as_fractions == [
        (19, None, None),
        (30, 2.9478, 50),
        (31, 2.8983, 50),
        (32, 0, 50),
    ]


def test_performance_requires_30_bars_and_flat_fund_has_zero_sharpe_ratio(spark):
    bars = make_step_series(spark, 29, 30).union(
        make_df(spark, "daily_bars", series("FLAT", [5] * 30))
    )
    assert collect_tuples(
        funds.performance_summary(simple_returns(bars))
    ) == approx_rows(
        ("FLAT", 30, 0, 0, 100, 0, 0),
        ("N29", 29, None, None, None, None, None),
        ("N30", 30, sqrt(252 / 29), sqrt(252 / 29), 100, 50, 1),
    )


def test_fee_adjusted_score_rounds_daily_metrics_before_annualizing(spark):
    bars = make_step_series(spark, 4).withColumns(
        {"index_tracked": F.lit("X"), "expense_ratio": F.lit(0.09)}
    )
    scores = funds.fee_adjusted_score(simple_returns(bars))
    assert collect_tuples(
        scores, "volatility_annual", "annual_return", "total_return", "score"
    ) == approx_rows((0.5774 * sqrt(252), 0.3333 * 252, 100, 5.774 * sqrt(252)))


def test_index_fund_profile_interpolates_quartiles(ask):
    bars = (
        series("A", [5] * 5)
        + series("B", [5, 10, 10, 10, 10])
        + series("SHORT", [1, 9])
    )
    fund_rows = [
        {"symbol": symbol, "index_tracked": "X", "expense_ratio": 0.1}
        for symbol in ("A", "B", "SHORT")
    ]
    quartiles = [quantile * 50 * sqrt(252) for quantile in (0, 0.25, 0.5, 0.75, 1)]
    result = ask(fund_queries.index_fund_profile, daily_bars=bars, funds=fund_rows)
    assert collect_tuples(result) == approx_rows(("X", 2, 50, *quartiles, 1))


def test_series_freshness_allows_for_weekends(ask):
    bars = series("FRIDAY", [1], "2025-06-27") + series("THURSDAY", [1], "2025-06-26")
    checks = ask(store.series_freshness, daily_bars=bars).filter(
        "check_date BETWEEN '2025-06-27' AND '2025-06-30'"
    )
    assert collect_tuples(
        checks, "symbol", "days_old", "allowed_age", "is_fresh", "warning"
    ) == [
        ("FRIDAY", 0, 0, True, False),
        ("FRIDAY", 1, 1, True, False),
        ("FRIDAY", 2, 2, True, False),
        ("FRIDAY", 3, 0, False, True),
        ("THURSDAY", 1, 0, True, True),
        ("THURSDAY", 2, 1, True, True),
        ("THURSDAY", 3, 2, True, True),
        ("THURSDAY", 4, 0, False, True),
    ]


def test_index_membership_includes_date_added_and_excludes_date_removed(ask):
    membership = {
        "index_name": "X",
        "symbol": "A",
        "date_added": at("2024-01-02"),
        "date_removed": at("2024-01-04"),
    }
    memberships = [
        {**membership, "weight_percent": 9, "recorded_at": at("2024-01-01")},
        {
            **membership,
            "weight_percent": 2,
            "recorded_at": at("2024-02-01"),
            "date_added": at("2024-01-03"),
        },
        {
            **membership,
            "weight_percent": 7,
            "recorded_at": at("2024-03-01"),
            "date_added": None,
        },
    ]
    result = ask(
        series_queries.index_members_at,
        daily_bars=series("A", [1, 2, 3, 4, 5]),
        index_constituents=memberships,
    )
    assert collect_tuples(result, "ts", "weight_percent") == [
        (at("2024-01-02"), 9),
        (at("2024-01-03"), 2),
    ]


def test_event_context_spans_five_calendar_days_on_each_side(ask):
    bars = [
        bar
        for bar in series("A", [100] * 7 + [110] * 7)
        if bar["ts"].day not in (5, 6, 10)
    ]
    result = collect_tuples(
        ask(series_queries.event_context, daily_bars=bars),
        "event_date",
        "day_offset",
        "return_pct",
    )
    assert result == [
        (at("2024-01-08"), offset, 10) for offset in (-5, -4, -1, 0, 1, 3, 4, 5)
    ]


def test_event_study_uses_three_bar_window_and_requires_following_bar(ask):
    bars = series("A", [50, 100, 100, 100, 102, 204, 408])
    result = ask(series_queries.event_study, daily_bars=bars).withColumn(
        "event_date", F.day("event_date")
    )
    assert collect_tuples(result) == approx_rows(
        ("A", 2, 1, None, 0.02 / 3), ("A", 6, 1, 0.02 / 3, 1)
    )


def test_volume_spike_must_exceed_twice_the_mean(ask):
    volumes = {"AT": [0, 10], "ABOVE": [-1, 0, 10]}
    bars = [
        {**bar, "volume": v}
        for symbol in volumes
        for bar, v in zip(series(symbol, [1, 1, 1]), volumes[symbol])
    ]
    assert collect_tuples(ask(series_queries.volume_spikes, daily_bars=bars)) == [
        (1, "ABOVE", at("2024-01-03"), 10, 1, 3)
    ]


def test_latest_bars_for_current_and_stale_symbols(ask):
    bars = (
        series("A", [1, 2, None])
        + series("B", [4, 5])
        + series("B", [8, 9], inserted_at=at("2025-07-02"))
    )
    latest_prices = ask(series_queries.latest_prices, daily_bars=bars)
    assert collect_tuples(latest_prices, "symbol", "close", "is_current") == [
        ("A", None, True),
        ("B", 5, False),
    ]
    latest_bars = ask(series_queries.bars_at_latest_times, daily_bars=bars)
    assert collect_tuples(latest_bars, "symbol", "is_own_last", "close") == [
        ("A", False, 2),
        ("A", True, None),
        ("B", True, 5),
    ]


def test_price_stats_use_trailing_30_days_and_high_low_uses_calendar_months(ask):
    bars = series("A", [7, 99, 1, None, 3], "2025-05-31")
    trailing_stats = ask(series_queries.price_volume_stats, daily_bars=bars)
    assert collect_tuples(trailing_stats) == approx_rows(
        ("A", 3, 2, 2, sqrt(2), sqrt(2 * 252) * 100, 100, 300)
    )
    monthly_stats = ask(series_queries.monthly_high_low, daily_bars=bars)
    assert collect_tuples(monthly_stats) == [
        ("A", date(2025, 5, 1), 7, 7, 1),
        ("A", date(2025, 6, 1), 99, 1, 4),
    ]


def test_integrity_profile_and_row_counts_include_duplicates(ask):
    (bar,) = series("A", [10])
    bars = [
        bar,
        bar,
        {**bar, "high": 9, "volume": -1},
        {**bar, "open": None, "asset_class": None},
    ]
    profile = ask(store.integrity_profile, daily_bars=bars)
    assert collect_tuples(profile) == [
        ("A", "1day", 4, 3, 3, 2, 75, 75, 50, 10, -1, 100)
    ]
    counts = ask(store.store_verification, daily_bars=bars).filter(
        "level IN ('total', 'asset_class')"
    )
    assert collect_tuples(
        counts, "level", "rank", "asset_class", "records", "symbols"
    ) == [
        ("asset_class", 1, "etf", 3, 1),
        ("asset_class", 2, "N/A", 1, 1),
        ("total", 1, None, 4, 1),
    ]


def test_weekend_gaps_count_as_missing_only_for_crypto(ask):
    closes = {"2025-06-27": 1, "2025-06-30": 0, "2025-07-02": 1}
    bars = [
        series(asset_class, [closes[day]], day, asset_class=asset_class)[0]
        for asset_class in ("crypto", "etf")
        for day in closes
    ]
    result = ask(store.data_quality_scores, daily_bars=bars).drop(
        "timeframe", "check_date"
    )
    assert collect_tuples(result) == approx_rows(
        ("crypto", 3, 3, 2, 1, 100 / 3), ("etf", 3, 1, 1, 1, 50)
    )


def test_symbol_is_active_if_latest_bar_is_at_most_one_day_old(ask):
    bars = series("FRESH", [1], "2025-07-01") * 2 + series("STALE", [1], "2025-06-30")
    universe = [
        {"entry_id": n, "symbol": symbol}
        for n, symbol in enumerate(["FRESH", "NONE", "STALE", "FRESH"])
    ]
    metadata = ask(store.symbol_metadata, daily_bars=bars, universe=universe)
    result = collect_tuples(metadata, "symbol", "total_records_1day", "is_active")
    assert result == [("FRESH", 1, True), ("NONE", 0, False), ("STALE", 1, False)]


def test_downsample_bars_ignores_null_prices(ask):
    closes = {"09:58": None, "09:59": 5, "10:00": 2, "10:01": 7, "10:02": None}
    minute_bars = [
        series("A", [close], f"2025-07-01 {time}", timeframe="1min")[0]
        for time, close in closes.items()
    ]
    assert collect_tuples(ask(store.downsample_bars, intraday_bars=minute_bars)) == [
        ("A", "1day", at("2025-07-01"), 5, 7, 2, 7, 500, 5),
        ("A", "1hour", at("2025-07-01 09:00"), 5, 5, 5, 5, 200, 2),
        ("A", "1hour", at("2025-07-01 10:00"), 2, 7, 2, 7, 300, 3),
    ]


def test_payload_validation_requires_json_object_with_both_keys_and_a_bar(ask):
    valid_body = '{"symbol":"é","historical":[{}]}'
    # All but the first body are intentionally invalid.
    bodies = [
        valid_body,
        '{"symbol":null,"historical":null}',
        '{"Symbol":1,"historical":[1]}',
        valid_body + '],"x":[1',
        None,
    ]
    responses = [
        make_response(n, "A", "daily_envelope", body) for n, body in enumerate(bodies)
    ]
    assert collect_tuples(
        ask(vendors.payload_validation, payloads=responses).drop(
            "symbol", "status_code"
        )
    ) == [
        (0, 33, True, True, 1, True),
        (1, 33, True, True, 0, False),
        (2, 29, True, False, 1, False),
        (3, 41, False, False, 0, False),
        (4, 0, False, False, 0, False),
    ]


def test_symbol_is_available_if_any_fetch_succeeded(ask):
    attempts = [
        ("A", "[{}]", 200),
        ("A", "[{}]", 402),
        ("B", "[]", 200),
        ("B", None, None),
    ]
    responses = [
        make_response(n, symbol, "eod_list", body, status_code=code)
        for n, (symbol, body, code) in enumerate(attempts)
    ]
    universe = [{"entry_id": n, "symbol": symbol} for n, symbol in enumerate("ABC")]
    assert collect_tuples(
        ask(vendors.symbol_availability, payloads=responses, universe=universe).drop(
            "last_fetched_at"
        )
    ) == [
        ("A", 2, 1, True, True, 402),
        ("B", 2, 0, False, False, None),
        ("C", 0, 0, False, False, None),
    ]


def test_missing_adjustment_is_forward_filled_then_backward_filled(ask):
    closes = [100, 100, 50, 0, 50, 50, 50]
    adj_closes = [None, 40, 40, 40, -1, 40.1, 41]
    bars = [
        bar | {"adj_close": value}
        for bar, value in zip(series("A", closes), adj_closes)
    ] + series("B", [7])
    result = collect_tuples(
        ask(series_queries.adjusted_bars, daily_bars=bars),
        "symbol",
        "ts",
        "estimated",
        "action",
        "growth",
    )
    assert [row[2:] for row in result] == approx_rows(
        *[
            (True, "none", 1),
            (False, "none", 1),
            (False, "split", 1),
            (True, "none", 1),
        ],
        *[(False, "none", 1.0025), (False, "payout", 1.025), (True, "none", 1)],
    )


def test_minute_grid_forward_fills_within_session_but_not_across_midnight(ask):
    closes = {
        "01 23:55": 10,
        "01 23:56": 0,
        "01 23:56:30": 99,
        "01 23:58": 40,
        "02 00:01": 5,
    }
    bars = [
        series("A", [close], f"2025-06-{time}", timeframe="1min")[0]
        for time, close in closes.items()
    ]
    bars[3]["volume"], bars[4]["volume"] = 200, 0
    grid = ask(series_queries.minute_grid, intraday_bars=bars)
    assert [
        row[1:]
        for row in collect_tuples(
            grid, "ts", "filled", "open", "volume", "stale_minutes", "session_vwap"
        )
    ] == [
        (False, 10, 100, 0, 10),
        (True, 10, 0, 1, 10),
        (True, 10, 0, 2, 10),
        (False, 40, 200, 0, 30),
        (False, 5, 0, 0, None),
    ]


def test_fund_backtest_ranks_on_21_returns_and_holds_through_month_without_bars(ask):
    bars = (
        series("CALM", [100] * 22)
        + series("WILD", [50] + [100] * 21)
        + series("SHORT", [50] + [100] * 20)
    )
    bars += series("WILD", [110], "2024-02-10") + series("WILD", [55], "2024-03-10")
    fund_rows = [
        {"symbol": symbol, "expense_ratio": fee}
        for symbol, fee in (("CALM", None), ("WILD", 0.5), ("SHORT", 0.1))
    ]
    assert collect_tuples(
        ask(fund_queries.fund_ranking_backtest, daily_bars=bars, funds=fund_rows)
    ) == [
        (date(2024, 2, 1), 1, 1, 1, 0.5, 1.1, 1.1),
        (date(2024, 2, 1), 3, 1, 1, None, 1, 1),
        (date(2024, 3, 1), 1, 1, 0, 0.5, 0.5, 0.55),
    ]


@pytest.mark.parametrize(
    ("days_stretched", "outcome", "gain"),
    [(30, "reverted", 1 - 1 / 1.01), (31, "timeout", 0)],
)
def test_pair_trade_times_out_unless_it_reverts_within_30_days(
    ask, days_stretched, outcome, gain
):
    ratios = [1.001, 0.999] * 15 + [1.01] * (1 + days_stretched) + [1]
    closes = [100 + 10 * day for day in range(len(ratios))]
    bars = series(
        "A", [ratio * close for ratio, close in zip(ratios, closes)]
    ) + series("B", closes)
    (trade,) = collect_tuples(
        ask(pairs.pair_trade_backtest, daily_bars=bars).filter("cutoff = '2024-02-01'")
    )
    assert (trade[3], *trade[6:9]) == (
        "Short",
        at("2024-02-01"),
        at("2024-03-02"),
        outcome,
    )
    assert (trade[5], trade[9]) == pytest.approx((1 + 0.01 / 31, gain * 710 / 410))


def test_order_equal_to_available_depth_fills_completely(ask):
    sides = {
        "bids": [(99, 9.9)],
        "asks": [(101, 0.1), (101, 0.7), (101, 0.2), (102, 0), (111, 9)],
    }
    event = {
        side: [{"price": price, "size": size} for price, size in levels]
        for side, levels in sides.items()
    }
    costs = ask(
        books.depth_fill_cost,
        book_events=[{"event_no": 1, "exchange": "okx", "symbol": "A-B", **event}],
    )
    assert collect_tuples(
        costs, "side", "quantity", "fills", "avg_cost_bps"
    ) == approx_rows(
        *[("buy", 1, 1, 100), ("buy", 10, 1, 1000), ("buy", 100, 0, None)],
        *[("sell", 1, 1, 100), ("sell", 10, 0, None), ("sell", 100, 0, None)],
    )


def test_vendor_reconciliation_reports_gaps_only_within_stored_range(ask):
    stored_bars = series("A", [10], "2025-06-02") + series("A", [10], "2025-06-04")
    closes = {1: 10, 2: 10.0000005, 3: 10, 4: 10.000002, 5: 10}
    response = make_response(
        1,
        "A",
        "eod_list",
        [make_vendor_bar(f"2025-06-0{day}", closes[day], open=None) for day in closes],
    )
    result = collect_tuples(
        ask(vendors.vendor_reconciliation, daily_bars=stored_bars, payloads=[response]),
        "ts",
        "finding",
        "fields",
    )
    assert [(ts.day, *rest) for ts, *rest in result] == [
        (1, "outside", ""),
        (3, "hole", ""),
        (4, "differs", "high,low,close"),
        (5, "outside", ""),
    ]
