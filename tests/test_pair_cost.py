"""Pairwise results are far larger than their input, so their shuffle and storage costs must stay low."""

import math
from datetime import datetime
from functools import partial

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, make_df, local_path, collect_tuples
from tickframe.jobs import analytics
from tickframe.operators.arrays import to_batch
from tickframe.operators.tiles import Tiles
from tickframe.storage import layouts

MAY, JUNE, JULY = (datetime(2025, month, 2, 2) for month in (5, 6, 7))


def count_shuffled_rows(df) -> int:
    """Return the total shuffle records written for a DataFrame, which must already have been collected."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def publish_pairs(warehouse, run_time: datetime, pairs) -> None:
    results = {table.name: partial(pairs.limit, 0) for table in layouts.RESULT_TABLES}
    analytics.analytics_runs(warehouse).publish(
        run_time, results | {layouts.CORRELATION_MATRIX.name: lambda: pairs}
    )


def run_pair_report(warehouse) -> tuple[list[tuple], int]:
    """Return the run-over-run correlation changes and the number of rows shuffled by the full report."""
    report = analytics.run_changes(analytics.analytics_runs(warehouse).finished())
    rows = sorted(
        row
        for row in report.collect()
        if row.result_table == layouts.CORRELATION_MATRIX.name
    )
    return [row[2:] for row in rows], count_shuffled_rows(report)


def test_pairs_are_matched_to_previous_run_even_with_null_values(spark, warehouse):
    runs = {
        JULY: {"AB": 0.25, "AC": 0.5, "BC": -0.75},
        MAY: {"AB": 0.5, "AC": 1.0, "BC": -0.75},
        JUNE: {"AB": -0.5, "AC": None, "AD": 1.0, "CD": None},
    }
    for run_time, values in runs.items():
        rows = [
            dict(symbol1=a, symbol2=b, correlation=value, observations=2)
            for (a, b), value in values.items()
        ]
        publish_pairs(
            warehouse,
            run_time,
            make_df(spark, layouts.CORRELATION_MATRIX.columns, rows),
        )
    assert run_pair_report(warehouse)[0] == [
        (3, 6, 0.75, 3, 0, None, False),
        (4, 8, 0.75, 2, 1, 1.0, False),
        (3, 6, 0.5, 1, 2, 0.75, True),
    ]


def test_history_is_shuffled_once_per_band_not_per_block(spark):
    num_bands = math.ceil(2 * math.sqrt(spark.sparkContext.defaultParallelism))
    num_symbols = 80 * num_bands
    bars = spark.range(num_symbols).selectExpr(
        "string(id) AS symbol", "timestamp_seconds(0) AS ts"
    )
    tile_sizes = Tiles.of(bars, [], block_symbols=10).map(
        lambda tile: [to_batch(pairs=[len(tile.first)])], "pairs bigint"
    )
    assert sum(row.pairs for row in tile_sizes.collect()) == math.comb(num_symbols, 2)
    assert count_shuffled_rows(tile_sizes) <= num_symbols * num_bands


def list_pair_files(warehouse) -> list:
    return sorted(
        local_path(warehouse.location).glob(
            "correlation_matrix/month=2025-07-01/run=*/*.parquet"
        )
    )


def test_pairs_are_written_without_repartitioning_and_can_expire(spark, warehouse):
    pairs = spark.range(9, 0, -1, 3).selectExpr(
        "'A' AS symbol1", "string(id) AS symbol2"
    )
    for run_time in (JUNE, JULY, JULY):
        publish_pairs(warehouse, run_time, pairs)
    symbols_per_file = [
        pq.ParquetFile(file).read()["symbol2"].to_pylist()
        for file in list_pair_files(warehouse)
    ]
    assert symbols_per_file == [list("987"), list("654"), list("321")]
    assert analytics.expire_runs(warehouse, keep=1).facts == {
        "kept": 1,
        "expired": 1,
        "abandoned": 0,
    }
    assert_same_rows(warehouse.read(layouts.CORRELATION_MATRIX), pairs)


def make_correlated_funds(spark, num_funds: int, num_days: int):
    """Closes that are made up for the test, a common trend with noise, both by day and fund and as daily bars."""
    closes = (
        100
        + np.arange(num_days)[:, None]
        + np.random.default_rng(0).normal(size=(num_days, num_funds))
    )
    wide_pdf = pd.DataFrame(closes, columns=[f"F{i:03}" for i in range(num_funds)])
    long_df = make_df(
        spark,
        "index int, variable string, value double",
        wide_pdf.reset_index().melt("index").to_dict("records"),
    )
    bars = long_df.selectExpr(
        "variable AS symbol", "timestamp_seconds(index * 86400) AS ts", "value AS close"
    )
    return wide_pdf, bars.selectExpr("*", "ts AS inserted_at", "'etf' AS asset_class")


def test_storage_is_under_two_bytes_per_pair(spark, warehouse):
    analytics.materialize_analytics(
        warehouse, make_correlated_funds(spark, 900, 40)[1], JULY
    )
    files = list_pair_files(warehouse)
    assert collect_tuples(
        warehouse.read(layouts.CORRELATION_MATRIX).groupBy().count()
    ) == [(math.comb(900, 2),)]
    assert sum(file.stat().st_size for file in files) < 2 * math.comb(900, 2)
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_large_fund_reports_are_complete_sorted_and_compressed(
    spark, warehouse, monkeypatch, settings
):
    def read_report(name: str) -> pd.DataFrame:
        files = sorted(local_path(result.folder).glob(f"{name}/*.csv.gz"))
        return pd.concat(
            pd.read_csv(file, index_col=0, float_precision="round_trip")
            for file in files
        )

    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(analytics, "PLAIN_REPORT_FUNDS", 100)
    closes, bars = make_correlated_funds(spark, 120, 40)
    result = analytics.write_fund_reports(warehouse, bars)
    summary = result.rows.first()
    matrix = read_report("correlation_matrix")
    signals = read_report("pair_signals")
    expected = closes.pct_change().corr()
    assert list(matrix.index) == list(matrix.columns) == list(closes.columns)
    np.testing.assert_allclose(matrix, expected, rtol=0, atol=1e-12)
    assert summary.pair_signals > 100 and list(signals["rank"]) == list(
        range(1, summary.pair_signals + 1)
    )
    assert signals["z_score"].abs().is_monotonic_decreasing
