"""Pairs trading: z-scores and mean-reversion speed of the price ratio between two symbols."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.operators.arrays import chunk_rows, safe_divide, to_batch
from tickframe.operators.ordering import with_rank
from tickframe.operators.tiles import Tile, Tiles

# Signal thresholds: overlapping days, price correlation, absolute z-score of the price ratio, and half-life in days.
MIN_DAYS = 30
MIN_CORRELATION = 0.7
MIN_Z_SCORE = 1.5
MAX_HALF_LIFE = 30

_RATIO_STATS = ("ratio_mean", "ratio_std", "ratio_last", "z_score", "reversion_slope")
_SCHEMA = (
    "symbol1 string, symbol2 string, observations bigint, correlation double, "
    + ", ".join(f"{name} double" for name in _RATIO_STATS)
)


def pair_spread_stats(
    tiles: Tiles, min_observations: int = MIN_DAYS, min_correlation: float | None = None
) -> DataFrame:
    """Compute summary statistics, the latest z-score and the half-life of each pair's `price` ratio.

    `reversion_slope` regresses the ratio's change on its lagged value, starting from the third overlapping day. The
    half-life is infinite unless that slope is negative. `min_correlation` filters pairs before this expensive step.
    """
    if min_observations < 3:
        raise ValueError("A reversion slope needs at least 3 shared days")

    def compute_tile_stats(tile: Tile) -> Iterator[pa.RecordBatch]:
        prices, (correlation, day_counts) = tile.matrix("price"), tile.correlate(
            "price"
        )
        is_eligible = (day_counts >= min_observations) & (
            min_correlation is None or correlation > min_correlation
        )
        for pairs in chunk_rows(np.flatnonzero(is_eligible), 1):
            chunks = chunk_rows(pairs, len(tile.times))
            stats = np.hstack(
                [
                    _compute_ratio_stats(
                        prices[tile.first[chunk]] / prices[tile.second[chunk]]
                    )
                    for chunk in chunks
                ]
            )
            yield to_batch(
                **tile.names(pairs),
                observations=day_counts[pairs],
                correlation=correlation[pairs],
                **dict(zip(_RATIO_STATS, stats)),
            )

    slope = F.col("reversion_slope")
    half_life = F.when(slope < 0, -math.log(2) / slope).otherwise(math.inf)
    return tiles.map(compute_tile_stats, _SCHEMA).withColumn("half_life", half_life)


def _compute_ratio_stats(ratios: np.ndarray) -> np.ndarray:
    """Compute the `_RATIO_STATS` for each row, ignoring NaNs."""
    is_valid = ~np.isnan(ratios)
    values, n = ratios[is_valid], is_valid.sum(axis=1)
    ends = n.cumsum() - 1
    starts = ends - n + 1
    # Subtract the first value used in the regression, so a constant ratio is exactly 0 and the differences
    # (the dependent variable) sum to the last offset.
    baseline = values[starts + 1]
    offsets = values - np.repeat(baseline, n)
    first, last = offsets[starts], offsets[ends]
    diffs = np.diff(offsets, append=0.0)
    offsets[starts] = offsets[ends] = 0.0
    sums = (
        np.add.reduceat(terms, starts)
        for terms in (offsets, offsets * offsets, offsets * diffs)
    )
    mean, std, z_score, slope = _stats_from_sums(n, first, last, *sums)
    return np.stack([baseline + mean, std, values[ends], z_score, slope])


def _compute_prefix_stats(
    values: np.ndarray, n: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the mean, z-score and slope of each row's first `n` values from running sums, for multiple `n` >= 3."""
    offsets = values - values[:, 1:2]
    x = offsets[:, 1:-1]
    diffs = np.diff(offsets)[:, 1:]
    sums = (
        np.take_along_axis(terms.cumsum(axis=1), n - 3, axis=1)
        for terms in (x, x * x, x * diffs)
    )
    mean, _, z_score, slope = _stats_from_sums(
        n, offsets[:, :1], np.take_along_axis(offsets, n - 1, axis=1), *sums
    )
    return values[:, 1:2] + mean, z_score, slope


def _stats_from_sums(
    n: np.ndarray, first: np.ndarray, last: np.ndarray, *sums: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute the mean, standard deviation, z-score and slope of `n` offsets from sums that exclude the first and last."""
    sx, sxx, sxy = sums
    slope = safe_divide(sxy - sx * last / (n - 2), sxx - sx * sx / (n - 2), 0.0)
    mean = (first + sx + last) / n
    std = np.sqrt(
        np.maximum(first * first + sxx + last * last - n * mean * mean, 0) / (n - 1)
    )
    return mean, std, safe_divide(last - mean, std, 0.0), slope


def pair_signals(
    tiles: Tiles,
    min_correlation: float = MIN_CORRELATION,
    min_z_score: float = MIN_Z_SCORE,
    max_half_life: float = MAX_HALF_LIFE,
) -> DataFrame:
    """Return correlated pairs with a large absolute z-score and a short half-life, ranked by descending absolute z-score.

    'Long' means that the first symbol is undervalued relative to the second.
    """
    abs_z_score = F.abs("z_score")
    spreads = pair_spread_stats(tiles, min_correlation=min_correlation)
    signals = spreads.filter(
        (abs_z_score > min_z_score) & (F.col("half_life") < max_half_life)
    )
    pair_cols = ("symbol1", "symbol2")
    stat_cols = ("correlation", "z_score", "half_life")
    return with_rank(
        signals.select(*pair_cols, *stat_cols), abs_z_score.desc(), *pair_cols
    ).select(
        *pair_cols,
        F.concat_ws("-", *pair_cols).alias("pair"),
        *stat_cols,
        F.when(F.col("z_score") < 0, "Long").otherwise("Short").alias("signal"),
        "rank",
    )


def pair_trades(tiles: Tiles, max_days: int = 30) -> DataFrame:
    """Backtest the signals known at the start of each month, entering on the pair's first overlapping day that month.

    The outcome is `reverted` once the ratio returns to its pre-entry mean, `timeout` after `max_days` overlapping
    days, or `open` if the history ends first. Running sums carry over between months, so the cost is linear
    rather than quadratic in the length of the history.
    """

    def simulate_trades(tile: Tile) -> Iterator[pa.RecordBatch]:
        prices = tile.matrix("price")
        months = tile.times.astype("datetime64[us]").astype("datetime64[M]")
        cutoffs = np.flatnonzero(months[1:] != months[:-1]) + 1
        for pairs, is_correlated in _correlated_pairs(tile, cutoffs):
            ratios = prices[tile.first[pairs]] / prices[tile.second[pairs]]
            # Move each pair's overlapping days to the front. `n` counts them before each cutoff and in total.
            day_indices = np.argsort(np.isnan(ratios), axis=1, kind="stable")
            running_counts = np.cumsum(~np.isnan(ratios), axis=1)
            ratios = np.take_along_axis(ratios, day_indices, axis=1)
            n = running_counts[:, [*(cutoffs - 1), -1]]
            target, z_score, slope = _compute_prefix_stats(
                ratios, np.maximum(n[:, :-1], 3)
            )
            is_signal = (
                is_correlated
                & (np.abs(z_score) > MIN_Z_SCORE)
                & (slope < -math.log(2) / MAX_HALF_LIFE)
            )
            row, month = np.nonzero(is_signal & (np.diff(n) > 0))

            target = target[row, month]
            z_score = z_score[row, month]
            entry_idx = n[row, month]
            direction = -np.sign(z_score)
            padded = np.pad(ratios, ((0, 0), (0, max_days)), constant_values=np.nan)
            forward_ratios = padded[
                row[:, None], entry_idx[:, None] + np.arange(max_days + 1)
            ]
            holding_days, outcome = _trade_outcomes(
                direction[:, None] * (forward_ratios - target[:, None])
            )
            entry_day = day_indices[row, entry_idx]
            exit_day = day_indices[row, entry_idx + holding_days]
            legs = np.stack([tile.first[pairs[row]], tile.second[pairs[row]]])
            gross_returns = prices[legs, exit_day] / prices[legs, entry_day]
            yield to_batch(
                cutoff=months[cutoffs[month]].astype("datetime64[D]"),
                **tile.names(pairs[row]),
                signal=np.where(direction > 0, "Long", "Short"),
                z_score=z_score,
                target=target,
                entry_ts=tile.times[entry_day],
                exit_ts=tile.times[exit_day],
                outcome=outcome,
                trade_return=direction * (gross_returns[0] - gross_returns[1]),
            )

    schema = (
        "cutoff date, symbol1 string, symbol2 string, signal string, z_score double, target double, "
        "entry_ts bigint, exit_ts bigint, outcome string, trade_return double"
    )
    return tiles.map(simulate_trades, schema).withColumns(
        {name: F.timestamp_micros(name) for name in ("entry_ts", "exit_ts")}
    )


def _correlated_pairs(
    tile: Tile, cutoffs: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of pairs that pass the overlap and correlation thresholds at any cutoff, with a mask of those cutoffs."""
    masks = (
        (day_counts >= MIN_DAYS) & (corr > MIN_CORRELATION)
        for corr, day_counts in tile.correlate_until("price", cutoffs)
    )
    if len(cutoffs):
        bitmaps = np.stack([np.packbits(mask, bitorder="little") for mask in masks])
        for pairs in chunk_rows(
            np.flatnonzero(
                np.unpackbits(np.bitwise_or.reduce(bitmaps), bitorder="little")
            ),
            cutoffs[-1],
        ):
            yield pairs, (bitmaps[:, pairs // 8] >> pairs % 8 & 1).T > 0


def _trade_outcomes(target_overshoot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each trade's holding days and outcome from its daily overshoot, entry to timeout (NaN after the data ends)."""
    max_holding_days = (~np.isnan(target_overshoot)).sum(axis=1) - 1
    target_reached = target_overshoot >= 0
    target_reached[:, 0] = False
    reverted = target_reached.any(axis=1)
    timed_out = max_holding_days == target_overshoot.shape[1] - 1
    outcome = np.select([reverted, timed_out], ["reverted", "timeout"], "open")
    return np.where(reverted, target_reached.argmax(axis=1), max_holding_days), outcome
