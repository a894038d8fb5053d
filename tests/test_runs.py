"""Analytics runs are published atomically, and views expose only data stored in the warehouse."""

from dataclasses import replace
from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    at,
    corrupt_parquet_files,
    make_df,
    local_path,
    collect_tuples,
    make_response,
    series,
    make_vendor_bar,
)
from tickframe.jobs import analytics
from tickframe.jobs.status import report_status
from tickframe.plans import pairs
from tickframe.sources.tables import stream_table
from tickframe.storage import layouts
from tickframe.storage.warehouse import Warehouse
from tickframe.streaming.bars import ingest_bars
from tickframe.views import register_views

MAY, JUNE, JULY = (datetime(2025, month, 2, 2) for month in (5, 6, 7))


def bars(spark, closes: list[float]):
    return make_df(
        spark, "daily_bars", series("SPY", [100, 101, 103]) + series("A", closes)
    )


def publish_events(warehouse, *run_times: datetime) -> None:
    """Publish one run per timestamp, each containing a single event whose return is the run's month number."""
    for run_time in run_times:
        events = warehouse.spark.sql(f"SELECT {run_time.month} AS return_pct")
        results = {
            table.name: partial(events.limit, 0) for table in layouts.RESULT_TABLES
        }
        results[layouts.SIGNIFICANT_EVENTS.name] = partial(events.limit, 1)
        analytics.analytics_runs(warehouse).publish(run_time, results)


def visible_run_times(spark) -> dict[str, list]:
    selects = [
        f"SELECT '{table.name}' AS name, calculated_at FROM {table.name}"
        for table in layouts.RESULT_TABLES
    ]
    return dict(collect_tuples(spark.sql(" UNION ".join(selects))))


def test_failed_run_stays_invisible_and_is_overwritten_on_retry(
    spark, warehouse, monkeypatch
):
    def fail_before_manifest_write(table, df):
        if table is layouts.ANALYTICS_RUNS:
            raise OSError("a failure that is made up for the test")
        Warehouse.append(warehouse, table, df)

    analytics.materialize_analytics(warehouse, bars(spark, [10, 20, 10]), JUNE)
    monkeypatch.setattr(warehouse, "append", fail_before_manifest_write)
    with pytest.raises(OSError, match="made up"):
        analytics.materialize_analytics(warehouse, bars(spark, [10, 30, 10]), JULY)

    reopened = Warehouse(spark, warehouse.name)
    register_views(spark, warehouse=reopened)
    assert visible_run_times(spark) == {
        table.name: at("2025-06-02 02:00") for table in layouts.RESULT_TABLES
    }
    assert spark.table("significant_events_runs").count() == 2

    analytics.materialize_analytics(reopened, bars(spark, [10, 10, 11]), JULY)
    corrupt_parquet_files(warehouse, "significant_events/month=2025-06-01")
    register_views(spark, warehouse=reopened)
    assert visible_run_times(spark) == {
        table.name: at("2025-07-02 02:00") for table in layouts.RESULT_TABLES
    }
    assert collect_tuples(spark.table("significant_events"), "return_pct") == [(10.0,)]


def test_backfill_is_point_in_time_and_idempotent(spark, warehouse):
    loads = [
        ("01", 10, "06-01"),
        ("02", 20, "06-02 02:00"),
        ("03", 10, "07-01"),
        ("04", 10, "06-01"),
    ]
    rows = [
        series("A", [close], f"2024-01-{day}", inserted_at=at(f"2025-{loaded_at}"))[0]
        for day, close, loaded_at in loads
    ]
    bars_df = make_df(spark, "daily_bars", rows)
    first_run, rerun = (
        analytics.backfill_analytics(warehouse, bars_df, run_times)
        for run_times in ([JULY, MAY, JUNE], [MAY])
    )
    assert (first_run.facts, rerun.facts) == ({"stored_runs": 3}, {"stored_runs": 0})
    changes = collect_tuples(rerun.rows)
    assert len(changes) == 12
    assert [row[2:] for row in changes if row[1] == "significant_events"] == [
        (0, 0, None, 0, 0, None, False),
        (2, 2, 75.0, 2, 0, None, False),
        (2, 2, 75.0, 1, 1, 0.0, True),
    ]


def test_rollback_restores_previous_run(spark, warehouse):
    publish_events(warehouse, JUNE, JULY)
    assert not analytics.roll_back_run(warehouse, MAY).passed
    result = analytics.roll_back_run(warehouse, JULY)
    assert result.passed and set(collect_tuples(result.rows, "calculated_at")) == {
        (at("2025-06-02 02:00"),)
    }
    register_views(spark, warehouse=warehouse)
    assert collect_tuples(spark.table("significant_events"), "return_pct") == [(6.0,)]
    assert analytics.roll_back_run(warehouse, JUNE).rows.isEmpty()


def test_expiry_does_not_read_or_delete_old_result_files(spark, warehouse):
    assert analytics.expire_runs(warehouse).rows.isEmpty()
    with pytest.raises(ValueError, match="current run"):
        analytics.expire_runs(warehouse, keep=0)

    publish_events(warehouse, JUNE, MAY)
    uncommitted_rows = [
        {"return_pct": float(month), "calculated_at": at(f"2025-0{month}-02")}
        for month in (4, 7)
    ]
    warehouse.append(
        layouts.SIGNIFICANT_EVENTS,
        make_df(spark, layouts.SIGNIFICANT_EVENTS.columns, uncommitted_rows),
    )
    corrupt_parquet_files(warehouse, "significant_events/month=2025-0[45]-01")
    reopened = Warehouse(spark, warehouse.name)
    result = analytics.expire_runs(reopened, keep=1)
    assert result.facts == {"kept": 1, "expired": 1, "abandoned": 1}
    assert collect_tuples(
        result.rows.filter("records > 0"), "calculated_at", "fate"
    ) == [
        (at("2025-05-02 02:00"), "expired"),
        (at("2025-06-02 02:00"), "kept"),
    ]
    assert collect_tuples(reopened.read(layouts.SIGNIFICANT_EVENTS), "return_pct") == [
        (6.0,),
        (7.0,),
    ]
    assert (
        len(
            list(
                local_path(reopened.folder("retired")).glob(
                    "*/significant_events/**/*.parquet"
                )
            )
        )
        == 2
    )


def test_interrupted_expiry_hides_run_and_completes_on_retry(
    spark, warehouse, monkeypatch
):
    def fail_after_manifest_drop(table, values):
        if table is not layouts.ANALYTICS_RUNS:
            raise OSError("a failure that is made up for the test")
        Warehouse.drop_partitions(warehouse, table, values)

    publish_events(warehouse, JUNE, JULY)
    monkeypatch.setattr(warehouse, "drop_partitions", fail_after_manifest_drop)
    with pytest.raises(OSError, match="made up"):
        analytics.expire_runs(warehouse, keep=1)

    reopened = Warehouse(spark, warehouse.name)
    register_views(spark, warehouse=reopened)
    assert collect_tuples(spark.table("significant_events_runs"), "return_pct") == [
        (7.0,)
    ]
    assert analytics.expire_runs(reopened, keep=1).facts == {
        "kept": 1,
        "expired": 0,
        "abandoned": 1,
    }
    assert collect_tuples(reopened.read(layouts.SIGNIFICANT_EVENTS), "return_pct") == [
        (7.0,)
    ]


def test_status_deduplicates_loaded_and_streamed_bars_and_ignores_input_tables(
    spark, warehouse, awkward_dir, tmp_path
):
    register_views(spark, awkward_dir, warehouse)
    assert all(
        spark.table(name).isEmpty()
        for name in ("bars", "quotes", "beta_results", "analytics_runs")
    )
    assert collect_tuples(report_status(warehouse).rows) == [] and not warehouse.exists(
        layouts.BARS
    )

    loaded_df = make_df(
        spark, "intraday_bars", series("A", [1, None], "2025-06-01", timeframe="1day")
    )
    warehouse.append(layouts.BARS, loaded_df)
    responses = [
        make_response(n, symbol, "eod_list", [make_vendor_bar("2025-06-02", 7)])
        for n, symbol in enumerate("AB")
    ]
    pq.write_table(
        make_arrow_table("payloads", responses), tmp_path / "payloads.parquet"
    )
    ingest_bars(
        warehouse, stream_table(spark, str(tmp_path), "payloads")
    ).awaitTermination()
    assert collect_tuples(report_status(warehouse).rows) == [
        ("bars", "A", "1day", 2, at("2025-06-01"), at("2025-06-02"), 2, 1, None),
        ("bars", "B", "1day", 1, at("2025-06-02"), at("2025-06-02"), 1, 0, 7),
    ]
    assert not spark.catalog.tableExists("daily_bars")


def test_pair_screens_require_only_daily_bars(spark, tmp_path):
    rows = series("SPY", [1, 2, 3]) + series("A", [2, 4, 6])
    pq.write_table(
        make_arrow_table("daily_bars", rows), tmp_path / "daily_bars.parquet"
    )
    actual = collect_tuples(
        pairs.pair_screens(spark, str(tmp_path)), "screen", "symbol1", "correlation"
    )
    assert actual == [("high_positive", "A", 1), ("holds_symbol", "A", 1)]
