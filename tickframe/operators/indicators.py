"""EMA, MACD, RSI and on-balance volume over full price histories.

Each indicator is a linear recurrence, so a long series can be split across tasks as a parallel scan. Every period
(month or year) is first evaluated from a zero state. Those few results determine each period's true initial state,
and all periods are then re-evaluated in parallel. Each pass streams sorted Arrow batches and is vectorized across
the periods in a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.conventions import SERIES_KEY
from tickframe.operators.arrays import (
    decayed_sums,
    safe_divide,
    to_batch,
    to_matrix,
    to_numpy,
    to_vectors,
    rebatch_by_key,
)
from tickframe.operators.bars import series_period_start
from tickframe.operators.conform import combine_bars
from tickframe.operators.ordering import with_lag
from tickframe.session import materialize

_FAST = 2 / 13
_SLOW = 2 / 27
_SIGNAL = 0.2
_STRENGTH = 1 / 14

# State transition matrix for a bar with no price change.
# The state vector is (fast EMA - close, slow EMA - close, MACD signal, average gain, average loss).
_DECAY = np.diag(1 - np.array([_FAST, _SLOW, _SIGNAL, _STRENGTH, _STRENGTH]))
_DECAY[2, :2] = _SIGNAL * (1 - _FAST), -_SIGNAL * (1 - _SLOW)

_PERIOD_KEYS = [*SERIES_KEY, "span"]
_PERIOD_COLUMNS = "symbol string, timeframe string, span int"

INDICATOR_COLUMNS = (
    "symbol string, timeframe string, ts timestamp, close double, ema_12 double, ema_26 double, macd double, "
    "macd_signal double, rsi_14 double, obv bigint"
)


def technical_indicators(bars: DataFrame) -> DataFrame:
    """Compute the indicators for every bar with a positive close. `bars` must be deduplicated by key."""
    valid_bars = bars.filter(F.col("close") > 0).select(
        *SERIES_KEY, "ts", "close", "volume"
    )
    change = F.col("close") - F.col("previous")
    signed_volume = (
        F.when(change > 0, F.col("volume"))
        .when(change < 0, -F.col("volume"))
        .otherwise(0)
    )
    lagged = with_lag(
        valid_bars, SERIES_KEY, "ts", series_period_start(), {"previous": "close"}
    )
    derived = {
        "span": F.unix_date(series_period_start()),
        "ts": F.unix_micros("ts"),
        "change": change,
        "flow": signed_volume,
    }
    deltas = materialize(lagged.withColumns(derived).drop("previous", "volume"))

    state_ddl = "flow bigint, state array<double>"
    periods = _map_sorted_groups(
        deltas,
        _PERIOD_KEYS,
        "ts",
        _summarize_periods,
        f"{_PERIOD_COLUMNS}, bars bigint, change double, {state_ddl}",
    )
    initial_states = _map_sorted_groups(
        periods,
        SERIES_KEY,
        "span",
        _compute_opening_states,
        f"{_PERIOD_COLUMNS}, {state_ddl}",
    )
    # Initial state rows have a null `ts`, so they sort first within their period.
    rows = combine_bars(deltas, initial_states)
    schema = INDICATOR_COLUMNS.replace("timestamp", "bigint")
    return _map_sorted_groups(
        rows, _PERIOD_KEYS, "ts", _compute_indicators, schema
    ).withColumn("ts", F.timestamp_micros("ts"))


def _map_sorted_groups(
    rows: DataFrame, keys: Sequence[str], order_by: str, func: Callable, schema: str
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (func(batch, starts) for batch, starts in rebatch_by_key(batches, keys))

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, order_by)
        .mapInArrow(map_batches, schema)
    )


def _compute_states(
    change: np.ndarray, starts: np.ndarray, initial_states: np.ndarray | None = None
) -> np.ndarray:
    """Compute the state at every row. Periods start from zero unless `initial_states` seeds their first rows."""

    def smooth(component: int, inputs: np.ndarray) -> np.ndarray:
        decay = np.full(len(inputs), _DECAY[component, component])
        decay[starts] = 0
        if initial_states is not None:
            inputs[starts] = initial_states[:, component]
        return decayed_sums(decay, inputs)

    change = np.nan_to_num(change)
    fast = smooth(0, (_FAST - 1) * change)
    slow = smooth(1, (_SLOW - 1) * change)
    gain = smooth(3, _STRENGTH * change.clip(0))
    loss = smooth(4, _STRENGTH * (-change).clip(0))
    return np.stack([fast, slow, smooth(2, _SIGNAL * (fast - slow)), gain, loss])


def _first_valid(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return each group's first value, or its second if the first is NaN. Only a series' first bar has a NaN change."""
    second_idx = np.minimum(starts + 1, np.append(starts[1:], len(values)) - 1)
    return np.where(np.isnan(values[starts]), values[second_idx], values[starts])


def _summarize_periods(bars: pa.RecordBatch, starts: np.ndarray) -> pa.RecordBatch:
    """Compute each period's first price change, net volume, and final state assuming a zero initial state."""
    change = to_numpy(bars["change"])
    sizes = np.diff(starts, append=len(bars))
    return to_batch(
        **{name: bars[name].take(starts) for name in _PERIOD_KEYS},
        bars=sizes,
        change=_first_valid(change, starts),
        flow=np.add.reduceat(to_numpy(bars["flow"]), starts),
        state=to_vectors(_compute_states(change, starts)[:, starts + sizes - 1].T),
    )


def _compute_opening_states(
    periods: pa.RecordBatch, starts: np.ndarray
) -> pa.RecordBatch:
    """Compute each period's initial state and on-balance volume.

    The first period of a series is seeded so that average gain and loss start at their first input values.
    """
    increments = to_matrix(periods["state"])
    sizes = np.diff(starts, append=len(periods))
    lengths, length_idx = np.unique(to_numpy(periods["bars"]), return_inverse=True)
    decays = np.stack([np.linalg.matrix_power(_DECAY, length) for length in lengths])
    states = np.zeros_like(increments)
    change = np.nan_to_num(_first_valid(to_numpy(periods["change"]), starts))
    states[starts, 3:] = np.column_stack([change, -change]).clip(0) / (1 - _STRENGTH)
    for offset in range(1, sizes.max()):
        prev = starts[sizes > offset] + offset - 1
        states[prev + 1] = (
            np.einsum("nij,nj->ni", decays[length_idx[prev]], states[prev])
            + increments[prev]
        )
    net_volume = to_numpy(periods["flow"])
    state_columns = {
        "flow": _running_totals(net_volume, starts) - net_volume,
        "state": to_vectors(states),
    }
    return to_batch(**{name: periods[name] for name in _PERIOD_KEYS}, **state_columns)


def _compute_indicators(rows: pa.RecordBatch, starts: np.ndarray) -> pa.RecordBatch:
    close = to_numpy(rows["close"])
    change = to_numpy(rows["change"])
    fast, slow, signal, gain, loss = _compute_states(
        change, starts, to_matrix(rows["state"].take(starts))
    )
    indicators = to_batch(
        **{name: rows[name] for name in (*SERIES_KEY, "ts", "close")},
        ema_12=close + fast,
        ema_26=close + slow,
        macd=fast - slow,
        macd_signal=signal,
        rsi_14=np.where(np.isnan(change), np.nan, 100 * safe_divide(gain, gain + loss)),
        obv=_running_totals(to_numpy(rows["flow"]), starts),
    )
    return indicators.filter(rows["ts"].is_valid())


def _running_totals(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    totals = values.cumsum()
    return totals - np.repeat(
        (totals - values)[starts], np.diff(starts, append=len(values))
    )
