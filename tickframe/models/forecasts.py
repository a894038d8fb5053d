"""Risk forecasts, trained on all symbols before a cutoff date and applied from that date onward.

To avoid look-ahead bias, a row is only used for training if its outcome was also known before the cutoff.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickframe.conventions import LARGE_MOVE_THRESHOLD
from tickframe.functions.dates import timestamp_literal
from tickframe.operators.bars import (
    daily_window,
    simple_returns,
    expanding_window,
    trailing_window,
)
from tickframe.operators.events import is_large_move
from tickframe.operators.rolling import rolling_volatility
from tickframe.session import materialize

# Features are treated as collinear if the determinant of their scaled covariance matrix is below this.
_SINGULAR_TOLERANCE = 1e-12

# Range of moves that the classifier resolves, in multiples of the threshold. Stock splits are clipped to the maximum.
_MOVE_RANGE = (0.02, 3.0)

# Bins per unit of log move. Over `_MOVE_RANGE`, this gives at most about 10,000 grid cells.
_FEATURE_STEPS = 20


def volatility_forecast(daily_bars: DataFrame, cutoff: date) -> DataFrame:
    """Predict the next 20 bars' volatility from trailing 5- and 20-bar volatility with a pooled OLS regression.

    `predicted` is null if the fit is underdetermined.
    """
    volatilities = rolling_volatility(daily_bars, (5, 20)).select(
        "symbol",
        "ts",
        F.col("volatility_5d").alias("vol_5"),
        F.col("volatility_20d").alias("vol_20"),
        F.lead("volatility_20d", 20).over(daily_window()).alias("actual"),
        F.lead("ts", 20).over(daily_window()).alias("known_at"),
    )
    features = materialize(volatilities.filter(F.col("vol_20").isNotNull()))
    train_df = features.filter(
        F.col("actual").isNotNull() & (F.col("known_at") < timestamp_literal(cutoff))
    )
    predicted = _fit_least_squares(train_df, ("vol_5", "vol_20"), "actual")
    test_df = features.filter(F.col("ts") >= timestamp_literal(cutoff))
    return test_df.select(
        "symbol", "ts", "vol_5", "vol_20", predicted.alias("predicted"), "actual"
    )


def _fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> Column:
    """Fit OLS with an intercept from one aggregation of means and covariances, and return the prediction column."""
    columns = [*feature_cols, target_col]
    means, covariances = df.agg(
        F.array(*map(F.avg, columns)),
        F.array(*(F.covar_pop(x, y) for x in feature_cols for y in columns)),
    ).first()
    means = np.array(means, dtype=float)
    moments = np.array(covariances, dtype=float).reshape(len(feature_cols), -1)
    cov_x = moments[:, :-1]
    if (
        np.isnan(cov_x).any()
        or np.linalg.det(cov_x)
        <= _SINGULAR_TOLERANCE * (np.diag(cov_x) + means[:-1] ** 2).prod()
    ):
        return F.lit(None).cast("double")
    coefs = np.linalg.solve(cov_x, moments[:, -1])
    return _linear_predictor(means[-1] - coefs @ means[:-1], coefs, feature_cols)


def _linear_predictor(
    intercept: float, coefs: Sequence[float], feature_cols: Sequence[str]
) -> Column:
    return sum(
        (float(coef) * F.col(name) for coef, name in zip(coefs, feature_cols)),
        F.lit(float(intercept)),
    )


def big_move_probabilities(
    daily_bars: DataFrame,
    cutoff: date,
    threshold: float = LARGE_MOVE_THRESHOLD,
    lookback_bars: int = 10,
) -> DataFrame:
    """Predict the probability that each bar is followed by a large move. `label` holds the actual outcome.

    The model is a logistic regression on a symbol's log mean absolute return over a trailing and an expanding
    window. Spark counts outcomes in fixed bins of these two features, so training is single-pass and deterministic.
    """
    min_move, max_move = _MOVE_RANGE
    move = F.abs("returns") / threshold

    def log_mean_move(window: WindowSpec) -> Column:
        mean = F.avg(F.when(move > max_move, max_move).otherwise(move)).over(window)
        return F.log(F.coalesce(mean, F.lit(math.sqrt(min_move * max_move))) + min_move)

    windows = {
        "recent_move": trailing_window(lookback_bars),
        "usual_move": expanding_window(),
    }
    feature_cols = list(windows)
    features = materialize(
        simple_returns(daily_bars).select(
            "symbol",
            "ts",
            F.lead(is_large_move(threshold)).over(daily_window()).alias("label"),
            F.lead("ts").over(daily_window()).alias("known_at"),
            *(log_mean_move(window).alias(name) for name, window in windows.items()),
        )
    )
    bin_counts = (
        features.filter(
            F.col("label").isNotNull() & (F.col("known_at") < timestamp_literal(cutoff))
        )
        .groupBy(
            *(
                F.rint(F.col(name) * _FEATURE_STEPS) / _FEATURE_STEPS
                for name in feature_cols
            )
        )
        .agg(F.count_if("label"), F.count("*"))
    )
    bins = np.array(sorted(bin_counts.collect()), dtype=float).reshape(
        -1, len(feature_cols) + 2
    )
    intercept, *coefs = _fit_logistic(bins[:, :-2], bins[:, -2], bins[:, -1])
    probability = 1 / (1 + F.exp(-_linear_predictor(intercept, coefs, feature_cols)))
    test_df = features.filter(F.col("ts") >= timestamp_literal(cutoff))
    return test_df.select("symbol", "ts", "label", probability.alias("probability"))


def _fit_logistic(
    features: np.ndarray,
    successes: np.ndarray,
    trials: np.ndarray,
    penalty: float = 1.0,
) -> np.ndarray:
    """Fit the intercept and coefficients by Newton's method. The L2 penalty keeps them finite, even on empty input."""
    design = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(design.shape[1])
    for _ in range(100):
        probs = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (trials * probs * (1 - probs)) @ design + penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (successes - trials * probs) - penalty * weights
        )
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-10:
            break
    return weights
