"""Tests that nightly jobs read and write only the partitions needed for the fetched data.

Files that should be pruned are corrupted up front, so scanning them fails the test.
"""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    at,
    corrupt_parquet_files,
    make_df,
    local_path,
    collect_tuples,
    make_response,
    series,
    make_vendor_bar,
)
from tickframe.jobs import etl, nightly
from tickframe.storage.layouts import BARS, DAILY_BARS, MINUTE_BARS
from tickframe.storage.warehouse import Warehouse

RUN_DATE = date(2025, 7, 2)


def make_payloads_df(
    spark, endpoint: str, closes_by_symbol: dict[str, dict[str, float]], **columns
):
    bodies = {
        symbol: [make_vendor_bar(*bar) for bar in closes.items()]
        for symbol, closes in closes_by_symbol.items()
    }
    responses = [
        make_response(n, symbol, endpoint, bodies[symbol], **columns)
        for n, symbol in enumerate(bodies)
    ]
    return make_df(spark, "payloads", responses)


def stored_file_sizes(warehouse) -> dict:
    return {
        file: file.stat().st_size
        for file in local_path(warehouse.location).glob("daily_bars/**/*.parquet")
    }


def test_daily_update_scans_only_target_month_partition(spark, warehouse):
    history = series(
        "A", [50] * 60 + [100], "2025-03-01", asset_class="stock"
    ) + series("STALE", [1, 2], "2020-01-01")
    history += series("A", [100], "2025-07-01", asset_class=None)
    warehouse.append(DAILY_BARS, make_df(spark, "daily_bars", history))
    corrupt_parquet_files(warehouse, "daily_bars/month=202?-0[1-6]-01")
    payloads_df = make_payloads_df(
        spark, "eod_list", {"A": {"2025-07-01": 7, "2025-07-02": 100}}
    )
    assert collect_tuples(
        nightly.incremental_refresh(
            Warehouse(spark, warehouse.name), payloads_df, RUN_DATE
        ).rows
    ) == [
        ("A", 1, 63, at("2025-03-01"), at("2025-07-02"), 100, 100, 294.78),
        ("STALE", 0, 2, at("2020-01-01"), at("2020-01-02"), 2, 100, None),
    ]
    assert collect_tuples(warehouse.read(DAILY_BARS, RUN_DATE), "asset_class") == [
        ("stock",)
    ]


def test_minute_update_scans_only_target_day_partition(spark, warehouse):
    warehouse.append(
        MINUTE_BARS,
        make_df(
            spark, "intraday_bars", series("A", [1, 2], "2025-06-20", timeframe="1min")
        ),
    )
    corrupt_parquet_files(warehouse, "minute_bars/day=*")
    payloads_df = make_payloads_df(
        spark, "intraday_list", {"A": {"2025-07-01 09:30:00": 3}}, timeframe="1min"
    )
    audit_df = nightly.update_minute_bars(warehouse, payloads_df, RUN_DATE).rows
    assert collect_tuples(audit_df) == [
        ("A", True, 1, 0, 0, 3, 300, at("2025-06-20"), at("2025-07-01 09:30"))
    ]


def test_etl_looks_up_previous_closes_without_full_table_scan(spark, warehouse):
    stored_closes = [
        ("A", "2020-01-15", 1),
        ("A", "2021-01-15", 10),
        ("B", "2020-01-15", 1),
        ("B", "2022-01-15", 4),
    ]
    rows = [
        bar
        for symbol, day, close in [*stored_closes, ("B", "2024-01-15", 9)]
        for bar in series(symbol, [close], day)
    ]
    warehouse.append(
        BARS, make_df(spark, "daily_bars", rows).withColumn("timeframe", F.lit("1day"))
    )
    corrupt_parquet_files(warehouse, "bars/*/month=202[014]-01-01")
    entries = [
        {"entry_id": n, "symbol": s, "asset_class": "etf", "timeframes": "1day"}
        for n, s in enumerate("AB")
    ]
    payloads_df = make_payloads_df(
        spark, "daily_envelope", {"A": {"2025-07-01": 15}, "B": {"2023-05-01": 8}}
    )
    etl.run_bar_etl(warehouse, payloads_df, make_df(spark, "universe", entries))
    inserted_df = warehouse.read_partitions(
        BARS, month=[date(2025, 7, 1), date(2023, 5, 1)]
    )
    assert collect_tuples(inserted_df, "symbol", "returns") == [("A", 0.5), ("B", 1.0)]


def test_insert_prunes_partitions_by_timeframe_and_month_pair(
    spark, warehouse, settings
):
    def make_bars_df(daily_dates: list[str], minute_dates: list[str]):
        keys = [
            *(("1day", day) for day in daily_dates),
            *(("1min", day) for day in minute_dates),
        ]
        return make_df(
            spark,
            "intraday_bars",
            [series("A", [1], day, timeframe=timeframe)[0] for timeframe, day in keys],
        )

    old_date, new_date = "2005-07-01", "2025-07-01"
    warehouse.append(
        BARS, make_bars_df(daily_dates=[old_date], minute_dates=[old_date, new_date])
    )
    corrupt_parquet_files(warehouse, "bars/timeframe=1min/month=2005-07-01")
    incoming_df = make_bars_df(
        daily_dates=[old_date, new_date], minute_dates=[new_date]
    )
    assert collect_tuples(
        warehouse.insert_if_absent(BARS, incoming_df), "timeframe", "ts"
    ) == [("1day", at(new_date))]

    settings({"spark.sql.maxMetadataStringLength": 2000})
    plan = (
        warehouse.read_alongside(BARS, incoming_df, BARS.key)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    pushed_filters = plan.partition("PushedFilters")[2]
    assert (
        "GreaterThanOrEqual(symbol,A)" in pushed_filters
        and "LessThanOrEqual(ts," in pushed_filters
    )


def test_incremental_summary_matches_full_recompute(spark, warehouse, monkeypatch):
    batches = [
        series("A", range(1, 41))
        + series(None, [1])
        + series("B", [5], "0001-01-01", volume=2**63 - 1) * 2,
        series(
            "A", [7, 8], "2024-02-09", inserted_at=at("2020-01-01"), asset_class="stock"
        ),
        series("A", [9], "2023-06-01") + [{"symbol": "UNDATED"}],
    ]
    for rows in batches:
        warehouse.append(DAILY_BARS, make_df(spark, "daily_bars", rows))
    summary_rows = collect_tuples(warehouse.summary(DAILY_BARS))
    assert summary_rows == collect_tuples(
        DAILY_BARS.summary.of(warehouse.read(DAILY_BARS))
    )
    symbol, n_rows, _, _, _, months, labeled_bar, recent_bars = next(
        row for row in summary_rows if row[0] == "A"
    )
    assert (n_rows, len(months), labeled_bar["asset_class"]) == (43, 3, "stock")
    assert [bar["close"] for bar in recent_bars] == [8, 7, *range(39, 11, -1)]

    def write_then_fail(*args):
        Warehouse._write(warehouse, *args)
        raise OSError("a failure that is made up for the test")

    monkeypatch.setattr(warehouse, "_write", write_then_fail)
    with pytest.raises(OSError, match="made up"):
        warehouse.append(DAILY_BARS, make_df(spark, "daily_bars", series("LATE", [1])))
    assert ("LATE", 1) in collect_tuples(
        Warehouse(spark, warehouse.name).summary(DAILY_BARS), "symbol", "records"
    )


def test_purge_does_not_invalidate_summary(spark, warehouse):
    warehouse.append(
        DAILY_BARS,
        make_df(spark, "daily_bars", series("A", [1, 2, 3]) + series("B", [1, 2])),
    )
    warehouse.replace_symbols(
        DAILY_BARS, make_df(spark, "daily_bars", series("A", [9]))
    )
    assert warehouse.purge_replaced(DAILY_BARS) == 3
    corrupt_parquet_files(warehouse, "daily_bars/month=*")
    assert collect_tuples(
        Warehouse(spark, warehouse.name).summary(DAILY_BARS), "symbol", "records"
    ) == [("A", 1), ("B", 2)]
