"""Long-only maximum Sharpe ratio portfolio optimization.

The full covariance matrix is never materialized. After shrinking the off-diagonal covariances, volatility-scaled
holdings have the covariance `shrinkage * I + (1 - shrinkage) * P Pᵀ`, where the rows of P are the profiles.
Given the portfolio's own daily profile `z`, each symbol's optimal holding has a closed form:

    holding = max(0, sharpe - (1 - shrinkage) * profile · z) / shrinkage

The optimization therefore runs over `z`, which has one element per day. The problem is convex and piecewise
quadratic, so Newton's method converges in a few iterations, each taking one pass over the symbols.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.conventions import BENCHMARK, TRADING_DAYS
from tickframe.models.vectors import BASIS_SIZE, Profiles
from tickframe.operators.arrays import to_batch, to_numpy

_SCHEMA = "symbol string, mean_return double, weight double"
_MAX_PASSES = 200


@dataclass(frozen=True)
class _Iterate:
    """Solver state at `z`. `ceiling` is an upper bound on the daily Sharpe ratio of any portfolio."""

    z: np.ndarray
    sharpe: float
    ceiling: float
    invested: float
    step: np.ndarray


def max_sharpe_portfolio(
    returns: DataFrame,
    benchmark: str = BENCHMARK,
    shrinkage: float = 0.5,
    tolerance: float = 1e-4,
    basis_size: int = BASIS_SIZE,
) -> DataFrame:
    """Return non-negative weights that sum to 1, with a Sharpe ratio guaranteed within `tolerance` of the optimum.

    Missing returns are treated as zero. The result is empty if no symbol has a positive mean return.
    """
    profiles = Profiles.of(returns, benchmark, missing_as_zero=True)
    basis = profiles.leading_basis(basis_size)
    scale = math.sqrt(max(profiles.days - 1, 1))
    corr_weight = 1 - shrinkage

    def compute_positions(
        matrix: np.ndarray, batch: pa.RecordBatch, z: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's volatility-scaled holding and its notional amount before normalization."""
        volatility = to_numpy(batch["length"]) / scale
        holding = (
            np.maximum(
                to_numpy(batch["mean_return"]) / volatility
                - corr_weight * (matrix @ z),
                0,
            )
            / shrinkage
        )
        return holding, holding / volatility

    def evaluate(z: np.ndarray) -> _Iterate:
        def compute_moments(matrix: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
            holding, notional = compute_positions(matrix, batch, z)
            totals = [
                notional.sum(),
                notional @ to_numpy(batch["mean_return"]),
                shrinkage * holding @ holding,
            ]
            active_loadings = matrix[holding > 0] @ basis
            return np.concatenate(
                [
                    totals,
                    holding @ matrix,
                    (active_loadings.T @ active_loadings).ravel(),
                ]
            )

        (invested, mean, specific_variance), exposure, gram = np.split(
            profiles.total(compute_moments), [3, 3 + len(z)]
        )
        variance = specific_variance + corr_weight * exposure @ exposure
        hessian = np.eye(basis.shape[1]) + corr_weight / shrinkage * gram.reshape(
            basis.shape[1], -1
        )
        return _Iterate(
            z,
            sharpe=mean / math.sqrt(variance) if variance > 0 else 0.0,
            ceiling=math.sqrt(specific_variance + corr_weight * z @ z),
            invested=invested,
            step=_newton_step(exposure - z, basis, hessian),
        )

    best = _minimize(evaluate, profiles.days, tolerance) if profiles.symbols else None
    if best is None or best.invested == 0:
        return returns.sparkSession.createDataFrame(
            [], f"{_SCHEMA}, portfolio_sharpe double"
        )
    z, invested = best.z, best.invested

    def compute_weights(matrix: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
        _, notional = compute_positions(matrix, batch, z)
        return to_batch(
            symbol=batch["symbol"],
            mean_return=batch["mean_return"],
            weight=notional / invested,
        )

    annual_sharpe = float(best.sharpe) * math.sqrt(TRADING_DAYS)
    return profiles.map(compute_weights, _SCHEMA).withColumn(
        "portfolio_sharpe", F.lit(annual_sharpe)
    )


def _newton_step(
    neg_grad: np.ndarray, basis: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Compute the Newton step in the span of `basis`, using the smallest Hessian eigenvalue as curvature outside it."""
    coords = basis.T @ neg_grad
    return (
        basis @ np.linalg.solve(hessian, coords)
        + (neg_grad - basis @ coords) / np.linalg.eigvalsh(hessian)[0]
    )


def _minimize(
    evaluate: Callable[[np.ndarray], _Iterate], n_days: int, tolerance: float
) -> _Iterate:
    """Minimize the Sharpe ratio upper bound with backtracking until the optimality gap is within `tolerance`."""
    best, step_size = evaluate(np.zeros(n_days)), 1.0
    for _ in range(_MAX_PASSES):
        if best.sharpe >= (1 - tolerance) * best.ceiling:
            return best
        trial = evaluate(best.z + step_size * best.step)
        best, step_size = (
            (trial, min(2 * step_size, 1))
            if trial.ceiling <= best.ceiling
            else (best, step_size / 2)
        )
    raise RuntimeError(f"The portfolio did not converge in {_MAX_PASSES} passes")
