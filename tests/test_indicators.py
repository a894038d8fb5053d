"""Tests that indicators computed per period match a single-pass calculation over each full series."""

import numpy as np
import pandas as pd
import pytest

from tests.support import at, connect_duckdb, make_df, collect_tuples
from tickframe.operators.indicators import technical_indicators
from tickframe.plans import series, sql

KEY = ["symbol", "timeframe", "ts"]


def reference_indicators(bars: pd.DataFrame) -> np.ndarray:
    def ema(values: pd.Series, alpha: float) -> pd.Series:
        return values.ewm(alpha=alpha, adjust=False).mean()

    close = bars["close"]
    change = bars["close"].diff()
    fast_ema = ema(close, 2 / 13)
    slow_ema = ema(close, 2 / 27)
    rsi = 100 * ema(change.clip(lower=0), 1 / 14) / ema(change.abs(), 1 / 14)
    obv = (np.sign(change).fillna(0).astype("int64") * bars["volume"]).cumsum()
    return np.column_stack(
        [
            close,
            fast_ema,
            slow_ema,
            fast_ema - slow_ema,
            ema(fast_ema - slow_ema, 0.2),
            rsi,
            obv,
        ]
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_indicators_match_pandas_reference(spark, request, settings, tables):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 97})
    data_dir = request.getfixturevalue(tables)
    bars = (
        connect_duckdb(data_dir)
        .sql(sql.statement("parts/bars"))
        .filter("close > 0")
        .df()
        .sort_values(KEY)
    )
    expected = np.vstack(
        [reference_indicators(group) for _, group in bars.groupby(KEY[:2])]
    )
    actual = (
        series.technical_indicators(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values(KEY)
    )
    np.testing.assert_allclose(actual.drop(columns=KEY), expected, rtol=1e-9, atol=1e-8)


def test_indicators_handle_sentinel_dates(spark):
    closes = {"0001-01-01": 13.0, "1600-01-01": 26.0, "9999-12-31": 13.0}
    rows = [
        {
            "symbol": "A",
            "timeframe": "1day",
            "ts": at(day),
            "close": closes[day],
            "volume": 5,
        }
        for day in closes
    ]
    actual = collect_tuples(
        technical_indicators(make_df(spark, "intraday_bars", rows)),
        "ts",
        "ema_12",
        "rsi_14",
        "obv",
    )
    assert [row[0] for row in actual] == list(map(at, closes))
    expected = [(13, None, 0), (15, 100, 5), (15 - 4 / 13, 100 * 13 / 14, 0)]
    assert [row[1:] for row in actual] == list(map(pytest.approx, expected))
