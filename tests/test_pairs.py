"""Pair analytics return the same results regardless of how symbols are partitioned into tiles."""

import math
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_df,
    collect_tuples,
    series,
)
from tickframe.operators import clusters, correlations, pivots, spreads
from tickframe.operators.arrays import to_batch
from tickframe.operators.correlations import with_price
from tickframe.operators.tiles import Tiles
from tickframe.plans import inputs, sql
from tickframe.sources.tables import read_table


def return_and_price_correlations(tiles):
    return correlations.correlation_matrix(
        tiles, return_correlation="returns", price_correlation="price"
    )


def test_large_index_is_split_without_losing_pairs(spark, awkward_dir):
    index_funds = read_table(spark, awkward_dir, "funds").dropna(
        subset=["index_tracked"]
    )
    returns = inputs.daily_returns(spark, awkward_dir).join(index_funds, "symbol")
    tiles = Tiles.of(returns, ["returns"], within="index_tracked", block_symbols=2)
    expected = (
        connect_duckdb(awkward_dir)
        .sql(sql.statement("rolling_pair_correlation"))
        .to_arrow_table()
    )
    assert_same_rows(correlations.rolling_pair_correlation(tiles), expected)


def test_tiles_have_bounded_size_and_cover_each_pair_once(spark):
    bars = spark.range(600).selectExpr(
        "string(id) AS symbol", "timestamp_seconds(0) AS ts"
    )
    tile_sizes = Tiles.of(bars, [], block_symbols=30).map(
        lambda tile: [to_batch(symbols=[len(tile.symbols)], pairs=[len(tile.first)])],
        "symbols bigint, pairs bigint",
    )
    max_symbols, total_pairs = tile_sizes.agg(F.max("symbols"), F.sum("pairs")).first()
    assert max_symbols < 100
    assert total_pairs == math.comb(600, 2)


@pytest.mark.parametrize("holes", [0, 2])
def test_pruning_clustered_symbols_skips_most_pairs_and_keeps_high_correlations(
    spark, monkeypatch, holes
):
    rng = np.random.default_rng(0)
    signs = rng.choice([-1, 1], (600, 1))
    noise = rng.uniform(0.2, 0.6, (600, 1))
    returns = signs * np.repeat(
        rng.normal(size=(20, 500)), 30, axis=0
    ) + noise * rng.normal(size=(600, 500))
    # Edge cases: long gaps, a constant series, a symbol between two clusters, and two correlated only with each other.
    returns[::75, 5:30], returns[1], returns[2] = (
        np.nan,
        0.25,
        returns[3] + 0.6 * returns[33],
    )
    returns[4:6] = rng.normal(size=500) + 0.1 * rng.normal(size=(2, 500))
    returns[np.arange(600)[:, None], rng.integers(500, size=(600, holes))] = np.nan
    wide_pdf = pd.DataFrame(returns.T, columns=[f"S{n:03}" for n in range(600)])
    long_df = spark.createDataFrame(
        pa.Table.from_pandas(wide_pdf.reset_index().melt("index"))
    )
    bars = long_df.selectExpr(
        "variable AS symbol",
        "timestamp_seconds(index * 86400) AS ts",
        "value AS returns",
    )
    expected = {
        pair: value
        for pair, value in wide_pdf.corr().stack().items()
        if pair[0] < pair[1]
    }

    tiles = Tiles.of(bars, ["returns"], block_symbols=20)
    mapped_tiles = []
    original_map = Tiles.map
    monkeypatch.setattr(pivots, "BLOCK_SYMBOLS", 300)
    monkeypatch.setattr(
        Tiles,
        "map",
        lambda tiles, *args: mapped_tiles.append(tiles) or original_map(tiles, *args),
    )
    high_pairs = collect_tuples(
        correlations.high_correlation_pairs(tiles), "symbol1", "symbol2"
    )
    assert high_pairs == sorted(
        pair for pair, value in expected.items() if abs(value) > 0.8
    )
    top_pairs = [
        pair
        for _, *pair in collect_tuples(
            correlations.top_correlations(tiles, 7), "rank", "symbol1", "symbol2"
        )
    ]
    assert [*map(tuple, top_pairs)] == sorted(
        expected, key=lambda pair: (-round(abs(expected[pair]), 3), pair)
    )[:7]
    for pruned in mapped_tiles:
        pair_count_df = original_map(
            pruned, lambda tile: [to_batch(pairs=[len(tile.first)])], "pairs bigint"
        ).agg(F.sum("pairs"))
        assert pair_count_df.first()[0] < 0.15 * math.comb(600, 2)


def test_pruning_keeps_pairs_whose_outliers_fall_on_each_others_missing_days(spark):
    rng = np.random.default_rng(1)
    returns = rng.normal(size=200) + 0.01 * rng.normal(size=(4, 8, 200))
    returns[2:] = rng.normal(size=(2, 1, 200))
    # An outlier in each of the first two groups makes them look dissimilar, but it falls on a day the other is missing.
    returns[0, :, :2], returns[1, :, :2] = [7, np.nan], [np.nan, 7]
    returns[1, :, 2:] += 0.62 * rng.normal(size=198)
    rows = [
        bar
        for n, values in enumerate(returns.reshape(32, -1))
        for bar in series(f"S{n:02}", values.tolist())
    ]
    bars = make_df(spark, "daily_bars", rows).withColumn(
        "returns", F.nanvl("close", F.lit(None))
    )
    high_pairs = correlations.high_correlation_pairs(Tiles.of(bars, ["returns"]))
    assert high_pairs.count() == math.comb(16, 2) + 2 * math.comb(8, 2)


def test_half_life_of_spread_decaying_20_percent_per_day(spark):
    decaying_closes = [3 + 0.8**day for day in range(40)]
    # The fit starts on the third day, so the first close must not affect the result.
    rows = (
        series("A", [50, *decaying_closes])
        + series("B", [1] * 41)
        + series("C", [2] * 41)
    )
    stats = spreads.pair_spread_stats(
        Tiles.of(with_price(make_df(spark, "daily_bars", rows)), ["price"])
    )
    stats_by_pair = {(row.symbol1, row.symbol2): row for row in stats.collect()}
    assert stats_by_pair["A", "B"].half_life == pytest.approx(math.log(2) / 0.2)
    assert stats_by_pair["B", "C"][3:] == (None, 0.5, 0, 0.5, 0, 0, math.inf)


def test_connected_components_of_long_random_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(100, 400), 300)
    edges = [*zip(chain, chain[1:]), *((99, leaf) for leaf in range(1, 99)), (500, 500)]
    components = clusters.connected_components(
        spark.createDataFrame(edges, "a int, b int")
    )
    assert collect_tuples(components) == [
        *((node, 1) for node in range(2, 100)),
        *((node, 100) for node in range(101, 400)),
    ]
