"""Tests that incremental runs keep warehouse tables correct and that views reflect the stored data."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    make_df,
    collect_tuples,
    make_response,
    series,
    make_vendor_bar,
)
from tickframe.jobs import analytics, etl, funds, nightly
from tickframe.plans import sql
from tickframe.sources.tables import read_table
from tickframe.storage import layouts
from tickframe.streaming.consumers import write_quotes
from tickframe.streaming.runner import BatchContext
from tickframe.views import register_views

RUN_DATE = date(2025, 7, 2)


@pytest.fixture
def fetch(spark):
    """Return a factory that builds one endpoint's payloads from each symbol's closes, keyed by day of June.

    Pass None for a symbol to simulate a failed request.
    """

    def make_payloads_df(
        endpoint: str = "daily_envelope", **closes_by_symbol: dict | None
    ):
        bodies = [
            closes
            and [make_vendor_bar(f"2025-06-{day:02}", closes[day]) for day in closes]
            for closes in closes_by_symbol.values()
        ]
        return make_df(
            spark,
            "payloads",
            [
                make_response(n, symbol, endpoint, bodies[n])
                for n, symbol in enumerate(closes_by_symbol)
            ],
        )

    return make_payloads_df


@pytest.fixture
def universe(spark):
    entry = {
        "entry_id": 1,
        "symbol": "A",
        "asset_class": "etf",
        "timeframes": "1day",
        "index_membership": 'x,\n"y"',
    }
    return make_df(spark, "universe", [entry])


def test_validated_ingest_appends_only_new_bars_for_same_run_date(warehouse, fetch):
    runs = [
        {"A": {2: 10}},
        {"B": {2: 20}},
        {"B": {2: 20}},
        {"A": None},
        {"A": {2: 99, 3: 11}},
    ]
    passed = [
        nightly.validated_ingest(warehouse, fetch(**closes), RUN_DATE).passed
        for closes in runs
    ]
    assert passed == [True, True, True, False, True]
    assert collect_tuples(
        warehouse.read(layouts.VALIDATED_BARS), "symbol", "close"
    ) == [("A", 10), ("A", 11), ("B", 20)]


def test_new_returns_use_previous_stored_close(warehouse, fetch, universe):
    for closes in ({3: 10, 10: 50}, {3: 20, 4: 30}, {5: 60, 11: 75, 12: 150}):
        stored_df = etl.run_bar_etl(warehouse, fetch(A=closes), universe).rows
    assert collect_tuples(
        stored_df.select(
            F.day("ts"), "close", "returns", F.round(F.exp("log_returns"), 9)
        )
    ) == [
        (3, 10, None, None),
        (4, 30, 2.0, 3.0),
        (5, 60, 1.0, 2.0),
        (10, 50, 4.0, 5.0),
        (11, 75, 0.5, 1.5),
        (12, 150, 1.0, 2.0),
    ]


def test_stage_only_run_can_be_reloaded_from_csv(
    spark, warehouse, fetch, universe, caplog
):
    assert (
        etl.run_bar_etl(warehouse, fetch(), universe, "reload").facts["inserted"] == 0
    )
    assert "Nothing is staged" in caplog.text
    staging_run = etl.run_bar_etl(
        warehouse, fetch(A={2: 10, 3: None}), universe, load=False
    )
    assert staging_run.facts == {"staged": 2} and staging_run.rows.isEmpty()
    reload_run = etl.run_bar_etl(
        warehouse, fetch(), universe, "reload", staged_as="csv"
    )
    parquet_df = spark.read.parquet(
        warehouse.folder("staged_bars"), pathGlobFilter="*.parquet"
    )
    assert_same_rows(reload_run.rows, parquet_df.select(*layouts.BARS.names))


def test_loaded_bars_preserve_asset_class_and_appear_in_fund_reports(
    spark, warehouse, fetch
):
    existing_rows = series("OLD", [1, 2], "2025-06-01") + series(
        "STOCK", [1], "2025-06-01", asset_class="stock"
    )
    funds_df = make_df(
        spark,
        "funds",
        [{"symbol": symbol, "name": symbol} for symbol in ("NEW", "RANKED")],
    )
    warehouse.append(layouts.DAILY_BARS, make_df(spark, "daily_bars", existing_rows))
    nightly.incremental_refresh(
        warehouse,
        fetch("eod_list", STOCK={30: 2}, NEW={30: 5}),
        RUN_DATE,
        funds=funds_df,
    )
    nightly.replace_history(
        warehouse,
        fetch("eod_list", OLD={9: 3, 10: 4}, UNKNOWN={9: 1}),
        funds_df,
        RUN_DATE,
    )
    funds.rank_funds_nightly(warehouse, fetch(RANKED={9: 1}), funds_df, RUN_DATE)

    bars_df = warehouse.read(layouts.DAILY_BARS)
    expected_classes = {
        ("OLD", "etf"),
        ("NEW", "etf"),
        ("RANKED", "etf"),
        ("STOCK", "stock"),
        ("UNKNOWN", None),
    }
    assert set(collect_tuples(bars_df, "symbol", "asset_class")) == expected_classes
    assert collect_tuples(
        analytics.write_fund_reports(warehouse, bars_df).rows, "symbols", "last_ts"
    ) == [(3, at("2025-06-30"))]


def test_register_views_triggers_no_spark_jobs(spark, awkward_dir):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    job_ids_before = set(get_job_ids())
    register_views(spark, awkward_dir)
    assert set(get_job_ids()) <= job_ids_before


def test_views_reflect_warehouse_tables(spark, warehouse, awkward_dir, fetch, universe):
    etl.run_bar_etl(warehouse, fetch(A={2: 10, 3: 15}), universe)
    write_quotes(
        BatchContext(warehouse, "live", 0, False),
        read_table(spark, awkward_dir, "book_events").limit(3),
    )
    register_views(spark, awkward_dir, warehouse)
    for view in ("bars", "bar_returns", "daily_returns"):
        assert collect_tuples(spark.table(view), "symbol", "close", "returns") == [
            ("A", 10, None),
            ("A", 15, 0.5),
        ]
    assert collect_tuples(spark.table("quotes"), "stream") == [("live",)] * 3
