"""Principal component factor model of daily returns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickframe.models.vectors import BASIS_SIZE, Profiles
from tickframe.operators.arrays import to_batch
from tickframe.session import run_in_parallel


def return_factors(
    profiles: Profiles, n_factors: int = 3, basis_size: int = BASIS_SIZE
) -> DataFrame:
    """Compute each symbol's loadings on the top `n_factors` factors, and the fraction of its variance they explain.

    The factors are the principal components of the profiles, with eigenvalues accurate to within 0.1%. Each
    factor's sign is chosen so that the sum of its loadings is non-negative.
    """
    loading_cols = [f"loading_{i + 1}" for i in range(n_factors)]
    factors = np.zeros((profiles.days, n_factors))
    components, profile_sum = run_in_parallel(
        profiles.rows.sparkSession,
        lambda: profiles.leading_basis(max(basis_size, n_factors), settled=n_factors)[
            :, :n_factors
        ],
        lambda: profiles.total(lambda matrix, _: matrix.sum(axis=0)),
    )
    factors[:, : components.shape[1]] = components * np.where(
        profile_sum @ components < 0, -1, 1
    )

    def compute_loadings(matrix: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
        loadings = matrix @ factors
        return to_batch(
            symbol=batch["symbol"],
            observations=batch["observations"],
            **dict(zip(loading_cols, loadings.T)),
            explained=(loadings * loadings).sum(axis=1),
        )

    double_fields = ", ".join(f"{name} double" for name in (*loading_cols, "explained"))
    return profiles.map(
        compute_loadings, f"symbol string, observations bigint, {double_fields}"
    )
