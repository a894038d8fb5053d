"""Physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame

from tickframe.operators.funds import daily_report
from tickframe.operators.tiles import Tiles
from tickframe.plans import books, catalog, pairs, series, vendors
from tickframe.session import broadcast_if_small
from tickframe.sources.tables import read_table


@pytest.fixture
def plan_of(capsys, settings):
    settings(
        {
            "spark.sql.maxMetadataStringLength": 1000,
            "spark.sql.debug.maxToStringFields": 1000,
        }
    )

    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "bar_returns",
        "correlation_matrix",
        "cross_venue_best_quotes",
        "event_context",
        "frame_audit",
        "full_book_at_instant",
        "index_daily_returns",
        "regional_implied_rate",
        "series_freshness",
        "store_verification",
    ],
)
def test_plan_avoids_cross_joins_single_partitions_and_row_udfs(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(catalog.queries()[name](spark, sample_dir))
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plan
    )


def test_bar_lookup_pushes_down_all_predicates(spark, sample_dir, plan_of):
    (pushed_filters,) = re.findall(
        r"PushedFilters: \[(.*?)\], ReadSchema",
        plan_of(series.bar_lookup(spark, sample_dir)),
    )
    for predicate in (
        "EqualTo(symbol,SPY)",
        "EqualTo(timeframe,1min)",
        "GreaterThanOrEqual(ts",
        "LessThanOrEqual(ts",
    ):
        assert predicate in pushed_filters


@pytest.mark.parametrize(("query", "scans"), [(series.bar_returns, 2)])
def test_bar_scan_is_reused_across_plan_branches(
    spark, sample_dir, plan_of, query, scans
):
    df = query(spark, sample_dir)
    df.collect()
    assert plan_of(df).split("== Initial Plan ==")[0].count("FileScan") == scans


def test_best_price_scans_prune_size_and_raw_columns(spark, sample_dir, plan_of):
    schemas = re.findall(
        r"ReadSchema: (.*)", plan_of(books.regional_implied_rate(spark, sample_dir))
    )
    assert schemas and not any(
        "size" in schema or "raw" in schema for schema in schemas
    )


def test_tiling_shuffles_histories_once(spark, sample_dir, plan_of):
    assert (
        plan_of(pairs.high_correlation_pairs(spark, sample_dir)).count("Exchange") == 1
    )


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(10, True), (9, False)])
def test_join_side_is_broadcast_only_within_row_limit(
    spark, plan_of, settings, max_rows, is_broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    joined_df = spark.range(100).join(
        broadcast_if_small(spark.range(10), max_rows), "id"
    )
    assert ("BroadcastHashJoin" in plan_of(joined_df)) == is_broadcast


def test_recent_bars_applies_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(series.recent_bars(spark, sample_dir))
    )


def test_daily_report_applies_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(daily_report(read_table(spark, sample_dir, "daily_bars")))
    assert (
        "Exchange"
        not in re.search(r"(?s)WindowGroupLimit[^\n]*Partial.*?FileScan", plan)[0]
    )


def test_ranked_correlations_compute_each_tile_once(
    spark, sample_dir, plan_of, monkeypatch
):
    map_calls, original_map = [], Tiles.map
    monkeypatch.setattr(
        Tiles, "map", lambda *args: map_calls.append(args) or original_map(*args)
    )
    assert (
        "InArrow" not in plan_of(pairs.return_correlations(spark, sample_dir))
        and len(map_calls) == 1
    )


@pytest.mark.parametrize(
    ("query", "schemas"),
    [
        (books.frames_decode, 8),
        (books.snapshot_books, 5),
        (vendors.bar_violations, 1),
        (vendors.klines_decode, 1),
    ],
)
def test_filters_do_not_duplicate_json_parsing(
    spark, sample_dir, plan_of, query, schemas
):
    assert plan_of(query(spark, sample_dir)).count("from_json(") == schemas
