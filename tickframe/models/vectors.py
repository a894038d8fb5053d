"""Dense per-symbol return vectors aligned to the benchmark's calendar, and distributed aggregations over them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.conventions import BENCHMARK
from tickframe.functions.finance import is_non_constant
from tickframe.operators.arrays import (
    chunk_rows,
    center_rows,
    to_batch,
    to_matrix,
    to_numpy,
    to_vectors,
)
from tickframe.operators.bars import daily_window
from tickframe.session import materialize

# Maximum number of basis vectors that a model holds as a dense matrix.
BASIS_SIZE = 512
_MAX_PASSES = 500

_SCHEMA = "symbol string, observations bigint, mean_return double, length double, profile array<double>"


@dataclass(frozen=True)
class Profiles:
    """One row per symbol, where `profile` holds its mean-centered, L2-normalized returns.

    The dot product of two profiles equals their symbols' correlation if neither has missing days. `mean_return` and
    `length` are the mean and the L2 norm used for normalization.
    """

    rows: DataFrame
    symbols: int
    days: int

    @classmethod
    def of(
        cls,
        returns: DataFrame,
        benchmark: str = BENCHMARK,
        min_observations: int = 30,
        missing_as_zero: bool = False,
    ) -> Profiles:
        """Build profiles over the days on which the benchmark has a return.

        Symbols with constant returns or fewer than `min_observations` returns on those days are dropped. Missing
        days are imputed with the symbol's mean, or with zero if `missing_as_zero` is set.
        """
        valid_returns = returns.select("symbol", "ts", "returns").filter(
            F.col("returns").isNotNull()
        )
        calendar = valid_returns.filter(F.col("symbol") == benchmark).select(
            "ts",
            (F.row_number().over(daily_window()) - 1).alias("day"),
            F.count("*").over(Window.partitionBy("symbol")).alias("days"),
        )
        sparse_df = (
            valid_returns.join(calendar, "ts")
            .groupBy("symbol", "days")
            .agg(
                F.collect_list(F.struct("day", "returns")).alias("cells"),
                is_non_constant(F.col("returns")).alias("varies"),
            )
            .filter((F.size("cells") >= min_observations) & F.col("varies"))
        )

        def densify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                entries = batch["cells"].flatten()
                counts = to_numpy(batch["cells"].value_lengths())
                values = np.full(
                    (len(batch), batch["days"][0].as_py()),
                    0.0 if missing_as_zero else np.nan,
                )
                indices = np.repeat(np.arange(len(batch)), counts), to_numpy(
                    entries.field("day")
                )
                values[indices] = to_numpy(entries.field("returns"))
                centered = center_rows(values, ~np.isnan(values))
                norms = np.linalg.norm(centered, axis=1)
                yield to_batch(
                    symbol=batch["symbol"],
                    observations=counts.astype(np.int64),
                    mean_return=np.nanmean(values, axis=1),
                    length=norms,
                    profile=to_vectors(centered / norms[:, None]),
                )

        dense_df = materialize(sparse_df.mapInArrow(densify, _SCHEMA))
        n_symbols, n_days = dense_df.agg(F.count("*"), F.max(F.size("profile"))).first()
        return cls(dense_df, n_symbols, n_days or 0)

    def map(
        self, func: Callable[[np.ndarray, pa.RecordBatch], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply `func(profile_matrix, batch)` to each batch of symbols."""
        return self.rows.mapInArrow(
            lambda batches: (func(to_matrix(b["profile"]), b) for b in batches), schema
        )

    def total(
        self, func: Callable[[np.ndarray, pa.RecordBatch], np.ndarray]
    ) -> np.ndarray:
        """Sum `func(profile_matrix, batch)` over all batches into a flat array. `func` must return a fixed shape.

        Each task computes a partial sum of its batches, and the executors then merge the partial sums in chunks.
        """

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_sum = sum(
                func(to_matrix(batch["profile"]), batch) for batch in batches
            )
            if isinstance(partial_sum, np.ndarray):
                chunks = list(chunk_rows(partial_sum.ravel(), 1))
                yield to_batch(piece=np.arange(len(chunks)), cells=pa.array(chunks))

        sum_expr = vector_to_array(
            Summarizer.sum(array_to_vector(F.col("cells")))
        ).alias("cells")
        totals = (
            self.rows.mapInArrow(sum_partition, "piece bigint, cells array<double>")
            .groupBy("piece")
            .agg(sum_expr)
        )
        return to_numpy(
            totals.toArrow().sort_by("piece")["cells"].combine_chunks().flatten()
        )

    def leading_basis(
        self, size: int = BASIS_SIZE, settled: int = 3, tolerance: float = 1e-3
    ) -> np.ndarray:
        """Return up to `size` principal components of the profiles as orthonormal columns, by descending eigenvalue.

        Uses subspace iteration with one pass over the symbols per iteration, which avoids building a days-by-days
        matrix. Stops when the residuals of the first `settled` components bound their eigenvalues within `tolerance`.
        """
        product = np.random.default_rng(0).normal(
            size=(self.days, min(size, self.days))
        )
        if not self.symbols:
            return product
        for _ in range(_MAX_PASSES):
            basis = np.linalg.qr(product).Q
            product = self.total(
                lambda matrix, _, q=basis: matrix.T @ (matrix @ q)
            ).reshape(basis.shape)
            eigenvalues, rotation = (
                array[..., ::-1] for array in np.linalg.eigh(basis.T @ product)
            )
            basis, product = basis @ rotation, product @ rotation
            residuals = np.linalg.norm(product - basis * eigenvalues, axis=0)
            # The second term lets components with a zero eigenvalue converge despite rounding error.
            if (residuals <= tolerance * eigenvalues + 1e-10 * eigenvalues[0])[
                :settled
            ].all():
                return basis
        raise RuntimeError(
            f"The leading directions did not converge in {_MAX_PASSES} passes"
        )
