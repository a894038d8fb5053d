"""Tests for the tables, files and metrics that jobs produce on initial runs and reruns."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    list_csv_files,
    make_df,
    local_path,
    read_csv,
    collect_tuples,
    make_response,
    make_vendor_bar,
)
from tickframe.jobs import analytics, etl, file_loads, funds, nightly
from tickframe.plans import inputs
from tickframe.sources.csv_files import read_latest_snapshot
from tickframe.sources.tables import read_table
from tickframe.storage import layouts
from tickframe.views import register_views

RUN_DATE = date(2025, 7, 2)


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


@pytest.fixture
def minutes(spark, warehouse, awkward_dir):
    """Seed the warehouse's minute table and return the inserted bars."""
    bars_df = inputs.stored_minutes(spark, awkward_dir)
    warehouse.append(layouts.MINUTE_BARS, bars_df)
    return bars_df


def column(folder: str, name: str) -> list[str]:
    return [row[name] for row in read_csv(folder)]


def list_minute_files(warehouse, since: str = "") -> set:
    files = local_path(warehouse.location).glob("minute_bars/*/*.parquet")
    return {file for file in files if file.parent.name >= f"day={since}"}


def test_etl_stages_both_formats_reports_missing_series_and_is_idempotent(
    warehouse, table
):
    first_run = etl.run_bar_etl(warehouse, table("payloads"), table("universe"))
    stored_rows = collect_tuples(first_run.rows)
    assert first_run.passed and first_run.facts["inserted"] == first_run.facts[
        "records"
    ] == len(stored_rows)
    assert len(read_csv(warehouse.folder("staged_bars"))) == len(stored_rows)
    assert list(
        local_path(warehouse.folder("staged_bars")).glob(
            "*/format=parquet/asset_class=crypto/*.parquet"
        )
    )
    missing_series = sorted(
        tuple(row.values()) for row in read_csv(f"{first_run.folder}/missing_series")
    )
    assert missing_series == [("COIN", "1hour"), ("COIN", "1min"), ("UNSEEN", "1hour")]

    second_run = etl.run_bar_etl(warehouse, table("payloads"), table("universe"))
    assert (
        second_run.facts["inserted"] == 0
        and collect_tuples(second_run.rows) == stored_rows
    )

    warehouse.replace(layouts.BARS, second_run.rows.filter("timeframe != '1min'"))
    reload_run = etl.run_bar_etl(
        warehouse, table("payloads").limit(0), table("universe"), "reload"
    )
    assert (
        reload_run.facts["inserted"] > 0
        and collect_tuples(reload_run.rows) == stored_rows
    )


@pytest.mark.parametrize(
    ("mode", "symbols"), [("test", "HGEDC"), ("priority1", "HGEDCBA")]
)
def test_etl_modes_select_symbols_by_priority_and_entry_order(
    spark, warehouse, mode, symbols
):
    common_fields = {"asset_class": "stock", "timeframes": "1day"}
    entries = [
        {"entry_id": n, "symbol": s, "priority": 1 + (s == "F"), **common_fields}
        for n, s in enumerate("HGFEDCBA")
    ]
    responses = [
        make_response(n, symbol, "daily_envelope", [make_vendor_bar("2025-07-01")])
        for n, symbol in enumerate("ABCDEFGH")
    ]
    result = etl.run_bar_etl(
        warehouse,
        make_df(spark, "payloads", responses),
        make_df(spark, "universe", entries),
        mode,
    )
    assert {row.symbol for row in result.rows.collect()} == set(symbols)


def test_incremental_etl_computes_returns_from_stored_bars(spark, warehouse, table):
    for day, close in (("2025-05-30", 10), ("2025-07-01", 15)):
        payloads_df = make_df(
            spark,
            "payloads",
            [make_response(1, "SPY", "daily_envelope", [make_vendor_bar(day, close)])],
        )
        result = etl.run_bar_etl(warehouse, payloads_df, table("universe"))
    assert collect_tuples(result.rows, "ts", "returns") == [
        (at("2025-05-30"), None),
        (at("2025-07-01"), 0.5),
    ]


def test_csv_load_filters_by_asset_class_and_reports_failed_files(warehouse, table):
    stock_run = file_loads.load_staged_csv(warehouse, table("bar_files"), "stock")
    assert stock_run.facts == {
        "failed_files": 1,
        "inserted": 2,
        "skipped": 0,
        "errors": 0,
    }
    assert column(f"{stock_run.folder}/failed_files", "path") == [
        "staged/stock/BARE_1day_a_b.csv"
    ]
    full_run, rerun = (
        file_loads.load_staged_csv(warehouse, table("bar_files")) for _ in range(2)
    )
    assert rerun.facts["inserted"] == 0
    assert warehouse.read(layouts.BARS).count() == 2 + full_run.facts["inserted"]


def test_fund_folder_load_reports_stored_row_counts(warehouse, table):
    result = file_loads.load_fund_folder(warehouse, table("bar_files"))
    assert (
        sum(map(int, column(f"{result.folder}/stored_rows", "records")))
        == result.rows.count()
        > 0
    )


def test_rebuild_overwrites_daily_table(warehouse, table):
    expected = collect_tuples(
        file_loads.rebuild_daily_table(warehouse, table("bar_files")).rows
    )
    warehouse.append(layouts.DAILY_BARS, table("daily_bars"))
    assert (
        collect_tuples(
            file_loads.rebuild_daily_table(warehouse, table("bar_files")).rows
        )
        == expected
    )


def test_harmonize_dumps_reports_schema_conflicts(warehouse, table):
    layout_rows = read_csv(
        f"{file_loads.harmonize_dumps(warehouse, table('bar_files')).folder}/layouts"
    )
    assert sorted((row["column_count"], row["conflicts"]) for row in layout_rows) == [
        ("11", "column_count,time_columns,adjusted_close,fund_metadata"),
        ("8", ""),
    ]


def test_minute_update_exports_files_and_is_idempotent(
    spark, warehouse, table, minutes
):
    first_run = nightly.update_minute_bars(warehouse, table("payloads"), RUN_DATE)
    inserted_count = sum(row.inserted for row in first_run.rows.collect())
    assert "20250702" in first_run.folder
    exported_df = spark.read.parquet(f"{first_run.folder}/bars/format=parquet")
    assert len(read_csv(first_run.folder)) == exported_df.count() > inserted_count > 0
    nightly.update_minute_bars(warehouse, table("payloads"), RUN_DATE)
    assert (
        warehouse.read(layouts.MINUTE_BARS).count() == minutes.count() + inserted_count
    )


def test_replace_history_preserves_unavailable_symbols(warehouse, table):
    warehouse.append(layouts.DAILY_BARS, table("daily_bars"))
    result = nightly.replace_history(
        warehouse, table("payloads"), table("funds"), RUN_DATE
    )
    assert sorted(column(f"{result.folder}/unavailable", "symbol")) == [
        "DAMAGED",
        "TWICE",
    ]
    summary = read_csv(f"{result.folder}/summary")
    assert result.facts["top_fund"] == summary[0]["symbol"]
    assert (
        result.facts["top_stocks"]
        == [row["symbol"] for row in summary if row["type"] == "Stock"][:5]
    )

    stored_df = warehouse.read(layouts.DAILY_BARS)
    is_replaced = F.col("symbol").isin([row["symbol"] for row in summary])
    assert_same_rows(
        stored_df.filter(~is_replaced), table("daily_bars").filter(~is_replaced)
    )
    new_counts_df = stored_df.filter(is_replaced).groupBy("symbol").count()
    assert collect_tuples(new_counts_df) == collect_tuples(
        result.rows, "symbol", "total_records"
    )
    rows_before = collect_tuples(stored_df.drop("inserted_at"))
    nightly.replace_history(warehouse, table("payloads"), table("funds"), RUN_DATE)
    assert (
        collect_tuples(warehouse.read(layouts.DAILY_BARS).drop("inserted_at"))
        == rows_before
    )


@pytest.mark.parametrize(("failed_calls", "passes"), [(1, True), (2, False)])
def test_validated_ingest_requires_80_percent_fetch_success_rate(
    spark, warehouse, failed_calls, passes
):
    bodies = {
        "FRESH": [make_vendor_bar("2025-07-01"), make_vendor_bar("2025-06-30")],
        "STALE": [make_vendor_bar("2025-06-30")],
        "FAULTY": [
            make_vendor_bar("2025-07-01"),
            make_vendor_bar("2025-06-30", high=1),
        ],
        "GARBLED": [make_vendor_bar("2025-07-01", volume="N/A")],
        **{f"DOWN{n}": None for n in range(failed_calls)},
    }
    responses = [
        make_response(n, symbol, "daily_envelope", bodies[symbol])
        for n, symbol in enumerate(bodies)
    ]
    for _ in range(2):
        result = nightly.validated_ingest(
            warehouse, make_df(spark, "payloads", responses), RUN_DATE
        )
    assert result.passed == passes
    assert collect_tuples(warehouse.read(layouts.VALIDATED_BARS), "symbol") == [
        ("FRESH",),
        ("FRESH",),
        ("STALE",),
    ]
    assert column(f"{result.folder}/stale", "symbol") == ["STALE"]


@pytest.mark.parametrize(
    ("job", "stored_in", "count", "order"),
    [
        (
            lambda *args: funds.rank_funds_nightly(*args, RUN_DATE, "3M"),
            layouts.DAILY_BARS,
            "bars",
            "rank",
        ),
        (funds.summarize_fund_history, layouts.DAILY_BARS, "total_records", "rank"),
        (
            funds.rank_funds_by_yearly_volatility,
            layouts.FUND_DAILY_BARS,
            "data_points",
            "rank",
        ),
        (funds.report_fund_performance, layouts.FUND_PRICES, "records", "symbol"),
    ],
)
def test_fund_jobs_are_idempotent_and_write_single_sorted_report(
    warehouse, table, job, stored_in, count, order
):
    for _ in range(2):
        result = job(warehouse, table("payloads"), table("funds"))
    bar_count = sum(row[count] for row in result.rows.collect())
    assert (
        warehouse.read(stored_in).count()
        == len(read_csv(f"{result.folder}/bars"))
        == bar_count
        > 0
    )
    assert len(list_csv_files(f"{result.folder}/report")) == 1
    sorted_symbols = [
        symbol for _, symbol in collect_tuples(result.rows, order, "symbol")
    ]
    assert column(f"{result.folder}/report", "symbol") == sorted_symbols


def test_snapshot_load_retains_exports_with_nulls_and_overwrites_table(
    spark, warehouse, table
):
    first_run, second_run = (
        funds.load_fund_snapshot(warehouse, table("payloads"), table("funds"))
        for _ in range(2)
    )
    assert (
        first_run.facts
        == second_run.facts
        == {"columns": layouts.FUND_SNAPSHOT.names, "records": second_run.rows.count()}
    )
    assert second_run.rows.dropna().count() == second_run.facts["records"]
    for result in (first_run, second_run):
        snapshot_df = spark.read.parquet(f"{result.folder}/format=parquet")
        assert (
            snapshot_df.count()
            == result.facts["records"]
            > snapshot_df.dropna().count()
        )


def test_scores_fees_from_latest_stored_snapshot_only(warehouse, table):
    for funds_df in (table("funds"), table("funds").filter("symbol = 'SPY'")):
        funds.load_fund_snapshot(warehouse, table("payloads"), funds_df)
    assert collect_tuples(
        funds.score_fund_fees(warehouse, funds.latest_fund_snapshot(warehouse)).rows,
        "symbol",
    ) == [("SPY",)]


def test_fee_scoring_reports_snapshot_metrics_and_top_funds(warehouse, table):
    result = funds.score_fund_fees(warehouse, read_latest_snapshot(table("bar_files")))
    assert (result.facts["records"], result.facts["symbols"]) == (16, 3)
    ranked_symbols = [
        symbol for _, symbol in collect_tuples(result.rows, "rank", "symbol")
    ]
    assert column(f"{result.folder}/top_scores", "symbol") == ranked_symbols
    assert len(read_csv(f"{result.folder}/most_volatile")) == len(ranked_symbols)


def test_analytics_appends_new_runs_and_reruns_are_idempotent(
    spark, warehouse, table, awkward_dir
):
    june = datetime(2025, 6, 30, 2)
    july = datetime(2025, 7, 2, 2)
    june_rows = collect_tuples(
        analytics.materialize_analytics(warehouse, table("daily_bars"), june).rows
    )
    analytics.materialize_analytics(warehouse, table("daily_bars"), july)
    warehouse.drop_partitions(layouts.BETA_RESULTS, [date(2025, 7, 1)])
    all_runs_df = analytics.materialize_analytics(
        warehouse, table("daily_bars"), july
    ).rows
    assert all_runs_df.count() == 2 * len(june_rows)
    assert (
        collect_tuples(all_runs_df.filter(F.month("calculated_at") == 6)) == june_rows
    )
    register_views(spark, awkward_dir, warehouse)
    assert set(collect_tuples(spark.table("correlation_matrix"), "calculated_at")) == {
        (at("2025-07-02 02:00"),)
    }


def test_fund_reports_match_summary_counts(warehouse, table):
    result = analytics.write_fund_reports(warehouse, table("daily_bars"))
    summary = result.rows.first()
    expected_counts = {
        "correlation_matrix": summary.symbols,
        "events": summary.significant_events,
    }
    for name in (
        "betas",
        "regressions",
        "correlation_matrix",
        "pair_signals",
        "events",
    ):
        assert (
            len(read_csv(f"{result.folder}/{name}"))
            == (expected_counts.get(name) or summary[name])
            > 0
        )
    assert {
        "symbol": "SPY",
        "beta": "1.0",
        "r_squared": "",
        "correlation": "",
    } in read_csv(f"{result.folder}/betas")
    matrix = read_csv(f"{result.folder}/correlation_matrix")
    assert list(matrix[0]) == ["symbol", *(row["symbol"] for row in matrix)]


def test_data_quality_results_are_stored_once_per_day(spark, warehouse, awkward_dir):
    for day in (date(2025, 6, 30), RUN_DATE, RUN_DATE):
        result = analytics.record_data_quality(
            warehouse, inputs.stored_bars(spark, awkward_dir), day
        )
    assert warehouse.read(layouts.DATA_QUALITY).count() == 2 * result.rows.count()
