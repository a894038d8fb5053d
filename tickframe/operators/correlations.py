"""Correlations between symbols, using pairwise-complete observations: the days where both have a value."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.finance import positive_or_null
from tickframe.operators.arrays import (
    chunk_rows,
    correlations_from_sums,
    row_correlations,
    to_batch,
    window_sums,
)
from tickframe.operators.ordering import top_k
from tickframe.operators.pivots import sample_tile, prune_tiles
from tickframe.operators.tiles import Tile, Tiles
from tickframe.session import materialize

HIGH_CORRELATION = 0.8

# Tolerance that exceeds the maximum error from rounding a correlation to three decimal places.
_ROUNDING_MARGIN = 0.001

_PAIR_SCHEMA = "symbol1 string, symbol2 string"

# Returns the indices of a tile's pairs to keep, given their correlations and observation counts.
_PairFilter = Callable[[Tile, np.ndarray, np.ndarray], np.ndarray]


def with_price(daily_bars: DataFrame) -> DataFrame:
    """Add `price`, the close if positive and otherwise null, for tiles that compare price levels."""
    return daily_bars.withColumn("price", positive_or_null(F.col("close")))


def _round_to_three_places(values: np.ndarray) -> np.ndarray:
    # Adding 0 turns -0.0 into 0.0.
    return np.round(values, 3) + 0.0


def _filter_pairs(
    tiles: Tiles, pair_filter: _PairFilter, rounded: bool = True
) -> DataFrame:
    def process_tile(tile: Tile) -> Iterator[pa.RecordBatch]:
        correlation, observations = tile.correlate("returns")
        if rounded:
            correlation = _round_to_three_places(correlation)
        for pairs in chunk_rows(pair_filter(tile, correlation, observations), 1):
            yield to_batch(
                **tile.names(pairs),
                correlation=correlation[pairs],
                observations=observations[pairs],
            )

    return tiles.map(
        process_tile, f"{_PAIR_SCHEMA}, correlation double, observations bigint"
    )


def return_correlations(tiles: Tiles, min_observations: int = 10) -> DataFrame:
    """Compute the correlation of `returns`, to 3 decimal places, for every pair with at least `min_observations`."""

    def select_eligible_pairs(
        tile: Tile, correlation: np.ndarray, observations: np.ndarray
    ) -> np.ndarray:
        pairs = np.flatnonzero(observations >= min_observations)
        return pairs[np.argsort(tile.first[pairs], kind="stable")]

    return _filter_pairs(tiles, select_eligible_pairs)


def top_correlations(tiles: Tiles, k: int = 5, min_observations: int = 10) -> DataFrame:
    """Return the top `k` of `return_correlations` by absolute value, with `rank`. A tile emits only its top `k`.

    The top `k` of a sample give a lower bound, which is used to prune tiles that cannot reach it.
    """

    def select_top_pairs(
        tile: Tile, correlation: np.ndarray, observations: np.ndarray
    ) -> np.ndarray:
        pairs = np.flatnonzero(
            (observations >= min_observations) & ~np.isnan(correlation)
        )
        abs_correlation = np.abs(correlation)
        if len(pairs) > k:
            pairs = pairs[
                abs_correlation[pairs] >= np.partition(abs_correlation[pairs], -k)[-k]
            ]
        return pairs[
            np.lexsort(
                (tile.second[pairs], tile.first[pairs], -abs_correlation[pairs])
            )[:k]
        ]

    sample = sample_tile(tiles)
    if len(sample.first):
        correlation, observations = sample.correlate("returns")
        sample_top_k = np.abs(
            correlation[select_top_pairs(sample, correlation, observations)]
        )
        if len(sample_top_k) == k > 0:
            tiles = prune_tiles(
                tiles,
                _round_to_three_places(sample_top_k.min()) - _ROUNDING_MARGIN,
                sample,
            )
    return _top_k_pairs(_filter_pairs(tiles, select_top_pairs), k)


def _top_k_pairs(pairs: DataFrame, k: int) -> DataFrame:
    return top_k(
        pairs.dropna(subset="correlation"),
        k,
        F.abs("correlation").desc(),
        "symbol1",
        "symbol2",
    )


def ranked_correlations(
    tiles: Tiles, k: int = 5, min_observations: int = 10
) -> DataFrame:
    """Compute `return_correlations` and add `top_rank` to the `k` strongest pairs, broadcasting only those rows."""
    pairs = materialize(return_correlations(tiles, min_observations))
    top_pairs = _top_k_pairs(pairs, k).selectExpr(
        "symbol1", "symbol2", "rank AS top_rank"
    )
    return pairs.join(F.broadcast(top_pairs), ["symbol1", "symbol2"], "left")


def high_correlation_pairs(
    tiles: Tiles, threshold: float = HIGH_CORRELATION
) -> DataFrame:
    """Return pairs whose absolute correlation of `returns` exceeds `threshold`, so inverse funds are included."""
    tiles = prune_tiles(tiles, threshold)
    return _filter_pairs(
        tiles,
        lambda tile, correlation, _: np.flatnonzero(abs(correlation) > threshold),
        rounded=False,
    )


def correlation_matrix(tiles: Tiles, **columns: str) -> DataFrame:
    """Compute full symmetric correlation matrices, one row per cell, with an output column per `name=column`."""

    def process_tile(tile: Tile) -> Iterator[pa.RecordBatch]:
        diag = np.arange(len(tile.symbols) if tile.is_diagonal else 0)
        rows = np.concatenate([tile.first, tile.second, diag])
        cols = np.concatenate([tile.second, tile.first, diag])
        cells = {}
        row_order = np.argsort(rows, kind="stable")
        for name, column in columns.items():
            off_diag = tile.correlate(column)[0]
            values = tile.matrix(column)[diag]
            cells[name] = np.concatenate(
                [off_diag, off_diag, np.sign(row_correlations(values, values))]
            )[row_order]
        yield to_batch(
            row_symbol=tile.symbols.take(rows[row_order]),
            column_symbol=tile.symbols.take(cols[row_order]),
            **cells,
        )

    schema = ", ".join(
        [
            "row_symbol string",
            "column_symbol string",
            *(f"{name} double" for name in columns),
        ]
    )
    return tiles.map(process_tile, schema)


def correlated_pair_prices(tiles: Tiles, min_correlation: float = 0.9) -> DataFrame:
    """Return both closes on every overlapping day for highly correlated pairs.

    A pair qualifies if its correlation of `returns`, rounded to 3 decimal places, exceeds `min_correlation`.
    """

    def process_tile(tile: Tile) -> Iterator[pa.RecordBatch]:
        correlation = _round_to_three_places(tile.correlate("returns")[0])
        closes = tile.matrix("close")
        has_bar = ~np.isnan(tile.matrix("time"))
        for chunk in chunk_rows(
            np.flatnonzero(correlation > min_correlation), len(tile.times)
        ):
            row_idx, day_idx = np.nonzero(
                has_bar[tile.first[chunk]] & has_bar[tile.second[chunk]]
            )
            pairs = chunk[row_idx]
            yield to_batch(
                **tile.names(pairs),
                ts=tile.times[day_idx],
                close1=closes[tile.first[pairs], day_idx],
                close2=closes[tile.second[pairs], day_idx],
                correlation=correlation[pairs],
            )

    schema = (
        f"{_PAIR_SCHEMA}, ts bigint, close1 double, close2 double, correlation double"
    )
    tiles = prune_tiles(tiles, min_correlation - _ROUNDING_MARGIN)
    return tiles.map(process_tile, schema).withColumn("ts", F.timestamp_micros("ts"))


def rolling_pair_correlation(
    tiles: Tiles, windows: Sequence[int] = (30, 90, 252)
) -> DataFrame:
    """Compute each pair's correlation of `returns` over its last N overlapping days, as `correlation_Nd` per window.

    Rows start once the shortest window is full, and `covariance` is computed over that window.
    """
    min_window = min(windows)

    def process_tile(tile: Tile) -> Iterator[pa.RecordBatch]:
        returns = tile.matrix("returns")
        for chunk in chunk_rows(np.arange(len(tile.first)), len(tile.times)):
            left, right = returns[tile.first[chunk]], returns[tile.second[chunk]]
            overlap = ~np.isnan(left + right)
            # Flatten the overlapping days of all pairs. `running_count` restarts for each pair.
            (row_idx, day_idx), running_count = (
                np.nonzero(overlap),
                overlap.cumsum(axis=1)[overlap],
            )
            stats = {
                n: _trailing_correlation(
                    left[overlap], right[overlap], running_count, n
                )
                for n in windows
            }
            has_full_window = running_count >= min_window
            yield to_batch(
                **tile.names(chunk[row_idx[has_full_window]]),
                ts=tile.times[day_idx[has_full_window]],
                **{
                    f"correlation_{n}d": correlation[has_full_window]
                    for n, (correlation, _) in stats.items()
                },
                covariance=stats[min_window][1][has_full_window],
            )

    schema = ", ".join(
        [
            _PAIR_SCHEMA,
            "ts bigint",
            *(f"correlation_{n}d double" for n in windows),
            "covariance double",
        ]
    )
    return tiles.map(process_tile, schema).withColumn("ts", F.timestamp_micros("ts"))


def _trailing_correlation(
    x: np.ndarray, y: np.ndarray, counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute rolling correlation and covariance over `n` values, NaN where the running `counts` are below `n`."""
    correlation, covariance = np.full((2, len(x)), np.nan)
    ends = np.flatnonzero(counts >= n)
    if len(ends):
        starts = ends - n + 1
        sx, sy, sxx, syy, sxy = window_sums(np.stack([x, y, x * x, y * y, x * y]), n)[
            :, starts
        ]
        correlation[ends], inexact = correlations_from_sums(
            np.array(n), sx, sy, sxx, syy, sxy
        )
        covariance[ends] = (sxy - sx * sy / n) / (n - 1)
        for chunk in chunk_rows(starts[inexact], n):
            correlation[chunk + n - 1] = row_correlations(
                *(sliding_window_view(series, n)[chunk] for series in (x, y))
            )
    return np.clip(correlation, -1, 1), covariance
