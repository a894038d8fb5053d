"""Pivot-based pruning of tiles that cannot contain a strongly correlated pair.

For symbols observed on the same days, correlation is the cosine of an angle, and angles satisfy the triangle
inequality. Symbols are therefore clustered into cells by nearest pivot, and blocks are formed within each cell. Each
cell tracks its minimum and maximum angle to every pivot. If two cells' angle ranges for any pivot are further apart
than the threshold allows, no pair across those cells can reach it. A series and its negation are treated as the same
direction.

Symbols with a few missing days are mean-imputed. A pair's dot product is then nearly the same as over its shared
days, but each series loses the variance on the days that the other is missing. This `loss` is bounded by the share
of variance in the series' largest deviations, and the threshold is lowered accordingly. Symbols with too many missing
days, values outside the calendar or too high a loss are compared with every block.

The pivots and calendar come from a bounded sample, which affects how much is pruned but never the results.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.operators.arrays import (
    chunk_rows,
    center_rows,
    sizes_to_offsets,
    safe_divide,
    to_numpy,
    to_vectors,
)
from tickframe.operators.tiles import BLOCK_SYMBOLS, Tile, Tiles
from tickframe.session import materialize

# Minimum absolute correlation to join a pivot's cell, and minimum number of such sampled symbols to form a pivot.
_NEAR, _LEAST_NEIGHBOURS = 0.7, 4

# Maximum fraction of missing calendar days, and maximum variance loss, for a symbol to be eligible for pruning.
_MOST_HOLES, _MOST_LOSS = 0.02, 0.25

# In radians. Well above the floating-point error of arccos.
_PRUNING_TOLERANCE = 1e-5


def sample_tile(tiles: Tiles) -> Tile:
    """Build one tile from a hash-based sample of at most `BLOCK_SYMBOLS` symbols."""
    sample = tiles.histories.orderBy(F.xxhash64("symbol")).limit(BLOCK_SYMBOLS)
    sample = sample.selectExpr(
        "`group`", "symbol", "days", "0 AS block", "0 AS low"
    ).toArrow()
    return Tile(
        sample.filter(pc.is_in(sample["group"], sample["group"][:1].combine_chunks())),
        is_diagonal=True,
    )


def prune_tiles(
    tiles: Tiles, threshold: float, sample: Tile | None = None, column: str = "returns"
) -> Tiles:
    """Return tiles covering a superset of the pairs whose absolute correlation in `column` is at least `threshold`."""
    pivots = _Pivots.of(sample or sample_tile(tiles), column) if threshold > 0 else None
    if pivots is None:
        return tiles
    locate_udf = F.arrow_udf(
        pivots.locate, "struct<cell: bigint, loss: double, angles: array<double>>"
    )
    histories = materialize(
        tiles.histories.drop("partners").withColumn("place", locate_udf("days"))
    )
    n_blocks, loss, min_angles, max_angles = _measure_cells(
        histories, len(pivots.directions)
    )

    gaps = np.stack([(min_angles - bounds).max(axis=1) for bounds in max_angles])
    is_candidate = (
        np.maximum(gaps, gaps.T)
        <= pivots.widest_angles(threshold, loss) + _PRUNING_TOLERANCE
    ) & (n_blocks > 0)
    cells = [
        {"first": offset, "blocks": size, "meets": np.flatnonzero(mask).tolist()}
        for offset, size, mask in zip(
            sizes_to_offsets(n_blocks).tolist(), n_blocks.tolist(), is_candidate
        )
    ]
    cells = F.from_json(
        F.lit(json.dumps(cells)),
        "array<struct<first: bigint, blocks: bigint, meets: array<int>>>",
    )
    assigned_cell = F.get(cells, F.col("place.cell").cast("int"))
    candidates = F.transform(assigned_cell["meets"], lambda cell: F.get(cells, cell))
    partners = F.flatten(
        F.transform(
            candidates,
            lambda cell: F.sequence(cell["first"], cell["first"] + cell["blocks"] - 1),
        )
    )
    block = assigned_cell["first"] + F.pmod(
        F.xxhash64("symbol"), assigned_cell["blocks"]
    )
    return replace(
        tiles,
        histories=histories.withColumns({"block": block, "partners": partners}).drop(
            "place"
        ),
    )


@dataclass(frozen=True)
class _Pivots:
    """Pivot unit vectors (`directions`) over the calendar `times`, for symbols with at most `holes` missing days.

    There is one cell per pivot, followed by one for symbols not near any pivot and one for symbols that cannot be
    pruned.
    """

    column: str
    times: np.ndarray
    holes: int
    directions: np.ndarray

    @classmethod
    def of(cls, sample: Tile, column: str) -> _Pivots | None:
        """Select pivots by greedily clustering the sample, or return None if it has no dense cluster.

        The calendar consists of the days on which most sampled symbols have a value.
        """
        values = sample.matrix(column)
        present = ~np.isnan(values)
        in_calendar = 2 * present.sum(axis=0) > len(values)
        n_missing = (in_calendar & ~present).sum(axis=1)
        is_eligible = (n_missing <= _MOST_HOLES * in_calendar.sum()) & ~(
            present & ~in_calendar
        ).any(axis=1)
        if in_calendar.sum() < 3 or not is_eligible.any():
            return None
        unit_vectors = _normalize_rows(values[is_eligible][:, in_calendar])
        directions = []
        cosines = unit_vectors @ unit_vectors.T
        is_neighbour = np.abs(cosines) >= _NEAR
        while (
            is_neighbour[centre := is_neighbour.sum(axis=1).argmax()].sum()
            >= _LEAST_NEIGHBOURS
        ):
            in_cluster = is_neighbour[centre].copy()
            directions.append(
                np.sign(cosines[centre, in_cluster]) @ unit_vectors[in_cluster]
            )
            is_neighbour[:, in_cluster] = False
        max_missing = int(np.quantile(n_missing[is_eligible], 0.95, method="higher"))
        return (
            cls(
                column,
                sample.times[in_calendar],
                max_missing,
                _normalize_rows(np.array(directions)),
            )
            if directions
            else None
        )

    def locate(self, histories: pa.Array) -> pa.Array:
        """Return each history's assigned cell, variance loss and angles to all pivots."""
        chunks = chunk_rows(np.arange(len(histories)), len(self.times))
        return pa.concat_arrays(
            [self._places(self._units(histories.take(indices))) for indices in chunks]
        )

    def widest_angles(self, threshold: float, loss: np.ndarray) -> np.ndarray:
        """For each pair of losses, return the maximum angle at which the correlation can still reach `threshold`."""
        cosines = threshold * np.sqrt(
            np.outer(1 - loss, 1 - loss)
        ) - self._drift * np.sqrt(np.outer(loss, loss))
        return np.arccos(cosines.clip(0, 1))

    @property
    def _drift(self) -> float:
        """Maximum reduction in a sum of squares due to the mean shifting, relative to the dropped days' contribution."""
        return self.holes / (len(self.times) - 2 * self.holes)

    def _places(self, unit_vectors: np.ndarray) -> pa.Array:
        cosines = np.abs(unit_vectors @ self.directions.T)
        n_pivots = len(self.directions)
        loss = (1 + self._drift) * np.sort(unit_vectors**2, axis=1)[:, ::-1][
            :, : self.holes
        ].sum(axis=1)
        is_unbounded = ~unit_vectors.any(axis=1) | (loss > _MOST_LOSS)
        cell = np.select(
            [is_unbounded, cosines.max(axis=1) < _NEAR],
            [n_pivots + 1, n_pivots],
            cosines.argmax(axis=1),
        )
        fields = [cell, np.minimum(loss, 1), to_vectors(np.arccos(cosines.clip(0, 1)))]
        return pa.StructArray.from_arrays(fields, ["cell", "loss", "angles"])

    def _units(self, histories: pa.Array) -> np.ndarray:
        """Convert each history to a centered unit vector, or zeros if it is constant or does not match the calendar."""
        days = histories.flatten()
        value = to_numpy(days.field(self.column))
        time = to_numpy(days.field("time"))
        row_idx = np.repeat(
            np.arange(len(histories)), to_numpy(histories.value_lengths())
        )
        day_idx = np.searchsorted(self.times, time).clip(0, len(self.times) - 1)
        in_calendar = self.times[day_idx] == time
        values = np.full((len(histories), len(self.times)), np.nan)
        values[row_idx[in_calendar], day_idx[in_calendar]] = value[in_calendar]
        is_eligible = np.isnan(values).sum(axis=1) <= self.holes
        is_eligible[row_idx[~in_calendar & ~np.isnan(value)]] = False
        return _normalize_rows(np.where(is_eligible[:, None], values, 0.0))


def _normalize_rows(values: np.ndarray) -> np.ndarray:
    centered = center_rows(values, ~np.isnan(values))
    return np.nan_to_num(
        safe_divide(centered, np.linalg.norm(centered, axis=1)[:, None], 0.0)
    )


def _measure_cells(histories: DataFrame, n_pivots: int) -> tuple[np.ndarray, ...]:
    """Collect each cell's block count, maximum loss, and minimum and maximum angle to every pivot.

    The sample size bounds the amount of data collected to the driver.
    """
    angles = histories.select(
        "place.cell", "place.loss", "block_size", F.posexplode("place.angles")
    )
    aggregates = (
        F.count("*") / F.max("block_size"),
        F.max("loss"),
        F.min("col"),
        F.max("col"),
    )
    cell, pivot, size_in_blocks, *bounds = map(
        to_numpy, angles.groupBy("cell", "pos").agg(*aggregates).toArrow().columns
    )
    n_blocks = np.zeros(n_pivots + 2, np.int64)
    loss = np.zeros(n_pivots + 2)
    min_angles, max_angles = np.zeros((2, n_pivots + 2, n_pivots))
    n_blocks[cell], loss[cell], min_angles[cell, pivot], max_angles[cell, pivot] = (
        np.ceil(size_in_blocks),
        *bounds,
    )
    min_angles[-1], max_angles[-1] = 0, math.pi / 2
    return n_blocks, loss, min_angles, max_angles
