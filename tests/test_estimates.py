"""Tests that approximate aggregates match exact results within their error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import connect_duckdb, collect_tuples
from tickframe.operators.coverage import approximate_coverage
from tickframe.plans import books, inputs, sql, store

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["large_sample_dir", "awkward_dir"]
)


@parametrize_datasets
def test_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = connect_duckdb(data_dir).sql(
        f"""SELECT coalesce(timeframe, 'all') AS timeframe, coalesce(month, 'all') AS month, count(*) AS records,
                   count(DISTINCT symbol) AS symbols, count(DISTINCT bar) AS bars
            FROM (SELECT *, strftime(ts, '%Y-%m') AS month, (symbol, timeframe, ts) AS bar
                  FROM ({sql.statement("parts/stored")}))
            GROUP BY ROLLUP (timeframe, month)"""
    )
    for approx_row, exact_row in zip(
        collect_tuples(store.coverage_approx(spark, data_dir)),
        sorted(exact.fetchall()),
        strict=True,
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05)


def test_estimates_do_not_depend_on_duplicates_or_row_order(spark, large_sample_dir):
    bars_df = inputs.stored_bars(spark, large_sample_dir)
    baseline_df, duplicated_df = (
        approximate_coverage(df).drop("records")
        for df in (bars_df, bars_df.union(bars_df).repartition(5))
    )
    assert collect_tuples(baseline_df) == collect_tuples(duplicated_df)
    assert baseline_df.agg(F.max("approx_bars")).first()[0] > 2**15


@parametrize_datasets
def test_quantiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = connect_duckdb(data_dir).sql(
        f"""SELECT metric, exchange, coalesce(symbol, '*'), list(value ORDER BY value)
            FROM (SELECT *, (epoch_us(recv_ts) - epoch_us(event_ts)) / 1000 AS latency_ms
                  FROM ({sql.statement("parts/quotes")}))
            UNPIVOT (value FOR metric IN (latency_ms, spread_bps))
            GROUP BY metric, exchange, ROLLUP (symbol)"""
    )
    approx_rows = collect_tuples(books.spread_latency_quantiles(spark, data_dir))
    exact_rows = sorted(exact.fetchall())
    for (*group_key, n, min_value, p50, p95, p99, max_value), (
        *expected_key,
        values,
    ) in zip(approx_rows, exact_rows, strict=True):
        assert (group_key, n, min_value, max_value) == (
            expected_key,
            len(values),
            values[0],
            values[-1],
        )
        for q, estimate in ((0.5, p50), (0.95, p95), (0.99, p99)):
            min_rank = max(math.floor((q - 0.002) * n), 1)
            max_rank = min(math.ceil((q + 0.002) * n), n)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
