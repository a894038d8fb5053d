"""NumPy and Arrow helpers for operators that do dense arithmetic inside Spark tasks. NaN marks missing values."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Number of elements per working matrix, small enough to fit in the CPU cache.
_CHUNK_CELLS = 2**16

_TARGET_BATCH_ROWS = 2**20


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def to_matrix(vectors: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return to_numpy(vectors.flatten()).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """Build a record batch from the given columns, converting NaN to null."""
    return pa.record_batch(
        {name: pa.array(values, from_pandas=True) for name, values in columns.items()}
    )


def chunk_rows(rows: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Split `rows` into chunks of about `_CHUNK_CELLS` elements, assuming `width` elements per row."""
    chunk_size = max(1, _CHUNK_CELLS // max(width, 1))
    return (
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    )


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coalesce small batches into batches of about a million rows. Intended for narrow rows."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _TARGET_BATCH_ROWS:
            yield pa.concat_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.concat_batches(buffer)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `keys` so that no group spans batches. Yield each batch with its group start offsets."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*buffer, batch])
        codes = np.stack(
            [to_numpy(rows[key].dictionary_encode("encode").indices) for key in keys]
        )
        *starts, last_start = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))
        buffer = [rows[last_start:]]
        if starts:
            yield rows[:last_start], np.array(starts)
    yield from ((rows, np.zeros(1, np.int64)) for rows in buffer)


def decayed_sums(decay: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Evaluate `y[i] = decay[i] * y[i - 1] + inputs[i]`, starting from 0, with a recursive-doubling prefix scan."""
    decay = decay.copy()
    sums = inputs.copy()
    stride = 1
    while decay[stride:].any():
        sums[stride:] += np.where(
            decay[stride:] > 0, decay[stride:] * sums[:-stride], 0
        )
        decay[stride:] = decay[stride:] * decay[:-stride]
        stride *= 2
    return sums


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def safe_divide(
    numerator: np.ndarray, denominator: np.ndarray, fill_value: float = np.nan
) -> np.ndarray:
    """Divide element-wise where the denominator is positive, and return `fill_value` elsewhere."""
    quotient = np.full(
        np.broadcast(numerator, denominator).shape, fill_value, dtype=float
    )
    return np.divide(numerator, denominator, out=quotient, where=denominator > 0)


def center_rows(values: np.ndarray, is_valid: np.ndarray) -> np.ndarray:
    """Mean-center the valid values in each row and set the rest to 0. Constant rows give exact zeros."""
    first_valid = values[np.arange(len(values)), is_valid.argmax(axis=1), None]
    shifted = np.where(is_valid, values - first_valid, 0.0)
    return (
        shifted - safe_divide(shifted.sum(axis=1), is_valid.sum(axis=1), 0.0)[:, None]
    ) * is_valid


def row_correlations(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise Pearson correlation of `left` and `right` over pairwise-complete observations."""
    both_valid = ~np.isnan(left + right)
    x = center_rows(left, both_valid)
    y = center_rows(right, both_valid)
    return safe_divide(
        (x * y).sum(axis=1), np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    )


def correlations_from_sums(
    n: np.ndarray, *sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return correlations from the sums of x, y, x², y² and xy, and a mask flagging catastrophic cancellation.

    Recompute the flagged entries with `row_correlations`. They include every constant series, unless it is
    all zeros.
    """
    sx, sy, sxx, syy, sxy = sums
    mean_x = safe_divide(sx, n, 0.0)
    mean_y = safe_divide(sy, n, 0.0)
    centered_sxx = sxx - sx * mean_x
    centered_syy = syy - sy * mean_y
    correlation = safe_divide(
        sxy - sx * mean_y, np.sqrt(np.abs(centered_sxx * centered_syy)) * (n > 1)
    )
    return correlation, (n > 1) & (
        (centered_sxx < 1e-4 * sxx) | (centered_syy < 1e-4 * syy)
    )


def window_sums(values: np.ndarray, n: int) -> np.ndarray:
    """Compute rolling sums of `n` values along each row in linear time. Rows must have at least `n` values.

    Each window is a suffix sum of one block of size `n` plus a prefix sum of the next. Unlike differencing
    cumulative sums, this keeps an outlier's rounding error out of the windows that do not contain it.
    """
    n_rows, n_cols = values.shape
    blocks = np.hstack([values, np.zeros((n_rows, n - n_cols % n))]).reshape(
        n_rows, -1, n
    )
    sums = blocks[:, :-1, ::-1].cumsum(axis=2)[:, :, ::-1]
    sums[:, :, 1:] += blocks[:, 1:, :-1].cumsum(axis=2)
    return sums.reshape(n_rows, -1)[:, : n_cols - n + 1]
