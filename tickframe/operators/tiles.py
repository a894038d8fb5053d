"""Tiled all-pairs comparison of symbols that avoids a self-join on bars.

A self-join on date shuffles one row per pair per day. Instead, each symbol's daily history (bounded by the number of
calendar days) is collected into one row, and symbols are hashed into blocks of bounded size. A tile is a pair of
blocks. A task loads a tile as dense matrices and reduces its pairs locally, so only histories and results are
shuffled. Every pair belongs to exactly one tile, and large groups are split across many tiles.

Adjacent blocks are grouped into bands for the shuffle. A task receives two bands and processes their tiles
sequentially, so each history is replicated once per band rather than once per block.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.operators.arrays import (
    chunk_rows,
    correlations_from_sums,
    sizes_to_offsets,
    row_correlations,
    to_numpy,
)
from tickframe.session import materialize, get_target_parallelism

# Approximate maximum symbols per block. Blocks shrink if their matrix would exceed _BLOCK_VALUES values.
BLOCK_SYMBOLS = 1024
_BLOCK_VALUES = 2**21

# Lower bound on block size when shrinking blocks only to increase parallelism.
_MIN_BLOCK_SYMBOLS = 32

# Maximum values per band. Use just enough bands to keep all cores busy, unless this limit requires more.
_BAND_VALUES = 2**23


def block_id(symbol_col: str, num_blocks: Column) -> Column:
    """Return a symbol's block ID. Blocks are hash ranges, so locality is preserved when the block count changes."""
    return F.shiftright(
        F.shiftrightunsigned(F.xxhash64(symbol_col), 32) * num_blocks, 32
    )


class Tile:
    """Two blocks of symbols as symbol-by-day matrices, with NaN for missing days.

    Rows are sorted by symbol. Pair `k` consists of rows `first[k]` and `second[k]`, where `first[k] < second[k]`.
    """

    def __init__(self, histories: pa.Table, is_diagonal: bool):
        histories = histories.sort_by("symbol")
        days = histories["days"].combine_chunks()
        self.is_diagonal = is_diagonal
        self.symbols = histories["symbol"].combine_chunks()
        self._days = days.flatten()
        self.times, col_indices = np.unique(
            to_numpy(self._days.field("time")), return_inverse=True
        )
        self._places = (
            np.repeat(np.arange(len(days)), to_numpy(days.value_lengths())),
            col_indices,
        )

        is_low = to_numpy(histories["block"]) == to_numpy(histories["low"])
        self._left = np.flatnonzero(is_low)
        self._right = np.flatnonzero(is_low if is_diagonal else ~is_low)
        left, right = np.broadcast_arrays(self._left[:, None], self._right)
        self._is_pair = left < right if is_diagonal else left != right
        self.first, self.second = (
            np.minimum(left, right)[self._is_pair],
            np.maximum(left, right)[self._is_pair],
        )

    def matrix(self, column: str) -> np.ndarray:
        values = np.full((len(self.symbols), len(self.times)), np.nan)
        values[self._places] = to_numpy(self._days.field(column))
        return values

    def names(self, pairs: np.ndarray) -> dict[str, pa.Array]:
        return {
            "symbol1": self.symbols.take(self.first[pairs]),
            "symbol2": self.symbols.take(self.second[pairs]),
        }

    def correlate(self, column: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's Pearson correlation and observation count over the days where both have a value."""
        return next(self.correlate_until(column, [len(self.times)]))

    def correlate_until(
        self, column: str, cutoffs: Sequence[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield `correlate` results for the days before each ascending cutoff, in one pass using running sums."""
        values = self.matrix(column)
        totals = np.zeros((6, len(self.first)))
        present = ~np.isnan(values)
        # Center on the median to reduce precision loss in the sums and make constant series exactly 0.
        median = np.sort(values, axis=1)[
            np.arange(len(values)), present.sum(axis=1) // 2, None
        ]
        centered = np.where(present, values - median, 0.0)
        mask = present.astype(float)
        for start, end in pairwise([0, *cutoffs]):
            x, has_x = (matrix[self._left, start:end] for matrix in (centered, mask))
            y, has_y = (matrix[self._right, start:end].T for matrix in (centered, mask))
            factors = (
                (has_x, has_y),
                (x, has_y),
                (has_x, y),
                (x * x, has_y),
                (has_x, y * y),
                (x, y),
            )
            for total, (left, right) in zip(totals, factors):
                total += (left @ right)[self._is_pair]
            correlation, inexact = correlations_from_sums(*totals)
            for pairs in chunk_rows(np.flatnonzero(inexact), end):
                correlation[pairs] = row_correlations(
                    values[self.first[pairs], :end], values[self.second[pairs], :end]
                )
            yield np.clip(correlation, -1, 1), totals[0].astype(np.int64)


@dataclass(frozen=True)
class Tiles:
    """Per-symbol histories, each with its `block` and the blocks it is paired with (`partners`) in its `group`.

    Each band contains `band_size` blocks. An instance can be reused across `map` calls.
    """

    histories: DataFrame
    tasks: int

    @classmethod
    def of(
        cls,
        daily_bars: DataFrame,
        columns: Sequence[str],
        within: str | None = None,
        block_symbols: int = BLOCK_SYMBOLS,
        lazy: bool = False,
    ) -> Tiles:
        """Build tiles of `columns` for all symbol pairs, or only for pairs with the same value in column `within`.

        `lazy` defers all work until a result is read, which suits views, but rebuilds the tiles for each result.
        """
        group = (F.col(within) if within else F.lit("")).alias("group")
        days = F.collect_list(F.struct(F.unix_micros("ts").alias("time"), *columns))
        histories = daily_bars.groupBy(group, "symbol").agg(days.alias("days"))
        histories = histories if lazy else materialize(histories)

        num_tasks = get_target_parallelism(daily_bars.sparkSession)
        num_symbols = F.count_if(F.col("place") == 0)
        target_size = F.greatest(
            F.lit(_MIN_BLOCK_SYMBOLS), F.ceil(num_symbols / math.sqrt(8 * num_tasks))
        )
        num_days = F.greatest(F.size(F.collect_set("time")), F.lit(1))
        block_size = F.greatest(
            F.lit(1),
            F.least(
                target_size, F.lit(block_symbols), F.floor(_BLOCK_VALUES / num_days)
            ),
        )
        sizing_expr = F.array(
            num_symbols, block_size, F.floor(_BAND_VALUES / num_days / block_size)
        )
        sizing_df = histories.select(
            F.posexplode("days.time").alias("place", "time")
        ).agg(sizing_expr)
        sizing = sizing_df.scalar() if lazy else F.lit(sizing_df.first()[0])

        if within:
            histories = histories.join(
                histories.groupBy("group").agg(F.count("*").alias("members")), "group"
            )
        else:
            histories = histories.withColumn("members", sizing[0])
        histories = histories.withColumns(
            {"block_size": sizing[1], "blocks": F.ceil(F.col("members") / sizing[1])}
        )
        num_blocks = F.col("blocks")
        target_bands = 2 * math.sqrt(
            daily_bars.sparkSession.sparkContext.defaultParallelism
        )
        block_columns = {
            "block": block_id("symbol", num_blocks),
            "partners": F.sequence(F.lit(0), num_blocks - 1),
            "band_size": F.greatest(
                F.lit(1), F.least(F.ceil(num_blocks / target_bands), sizing[2])
            ),
        }
        return cls(histories.withColumns(block_columns), num_tasks)

    def only(self, column: str) -> Tiles:
        """Project the tiles to a single value column to avoid shuffling the others."""
        days = F.arrays_zip(
            *(F.col("days")[name].alias(name) for name in ("time", column))
        )
        return Tiles(self.histories.withColumn("days", days), self.tasks)

    def map(
        self, compute: Callable[[Tile], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Run `compute` on every tile."""

        def process_band_pair(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = _group_by_block(batches)
            for low, low_rows in blocks.items():
                for high in low_rows["partners"][0].as_py():
                    if high >= low and high in blocks:
                        rows = (
                            low_rows
                            if high == low
                            else pa.concat_tables([low_rows, blocks[high]])
                        )
                        yield from compute(
                            Tile(
                                rows.append_column("low", pa.repeat(low, len(rows))),
                                high == low,
                            )
                        )

        def band_id(block: Column) -> Column:
            return F.floor(block / F.col("band_size"))

        # A struct of arrays is smaller to shuffle, and the timestamps shared by most histories compress well.
        columns = self.histories.schema["days"].dataType.elementType.names
        own_band = band_id(F.col("block"))
        partner_band = F.col("other")
        band_columns = {
            "low": F.least(own_band, partner_band),
            "high": F.greatest(own_band, partner_band),
            "partners": F.filter(
                "partners", lambda block: band_id(block) == partner_band
            ),
        }
        # Assign band pairs round-robin: they are few and similar in cost, so hash partitioning would cause skew.
        task_id = F.expr(
            f"int(pmod(hash(`group`) + high * (high + 1) div 2 + low, {self.tasks}))"
        )
        group_keys = ("task", "group", "low", "high")
        return (
            self.histories.withColumn(
                "days", F.struct(*(F.col("days")[name].alias(name) for name in columns))
            )
            .withColumn(
                "other", F.explode(F.array_distinct(F.transform("partners", band_id)))
            )
            .withColumns(band_columns)
            .withColumn("task", task_id)
            .select(*group_keys, "block", "partners", "symbol", "days")
            .repartitionById(self.tasks, "task")
            .groupBy(*group_keys)
            .applyInArrow(process_band_pair, schema)
        )


def _group_by_block(batches: Iterator[pa.RecordBatch]) -> dict[int, pa.Table]:
    """Group shuffled histories by block ID, converting `days` back to an array of structs."""
    batches_by_block = defaultdict(list)
    for batch in batches:
        columns, block_ids = batch["days"].flatten(), to_numpy(batch["block"])
        days = pa.StructArray.from_arrays(
            [column.flatten() for column in columns], batch["days"].type.names
        )
        days = pa.ListArray.from_arrays(
            sizes_to_offsets(to_numpy(columns[0].value_lengths())), days
        )
        rows = batch.select(["block", "partners", "symbol"]).append_column("days", days)
        for block in np.unique(block_ids).tolist():
            batches_by_block[block].append(rows.filter(block_ids == block))
    return {
        block: pa.Table.from_batches(batches_by_block[block])
        for block in sorted(batches_by_block)
    }
