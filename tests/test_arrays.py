"""Tests that the NumPy helpers match naive reference implementations."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tickframe.operators.arrays import (
    chunk_rows,
    correlations_from_sums,
    center_rows,
    row_correlations,
    window_sums,
)

_NUMBERS = st.integers(-1000, 1000).map(lambda number: number / 7)


@settings(deadline=None, database=None)
@given(st.lists(_NUMBERS, min_size=1, max_size=60), st.data())
def test_window_sums(values, data):
    n = data.draw(st.integers(1, len(values)))
    expected = [sum(values[start : start + n]) for start in range(len(values) - n + 1)]
    np.testing.assert_allclose(
        window_sums(np.array([values]), n)[0], expected, atol=1e-9
    )


def test_outlier_does_not_cause_precision_loss_in_later_windows():
    assert (window_sums(np.array([[1e30, *[0.25] * 20]]), 4)[0, 1:] == 1).all()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.none() | _NUMBERS, st.none() | _NUMBERS), min_size=1, max_size=20
    )
)
def test_correlation_uses_pairwise_complete_observations(pairs):
    x, y = np.array(pairs, dtype=float).T
    valid_mask = ~np.isnan(x + y)
    is_defined = len(set(x[valid_mask])) > 1 and len(set(y[valid_mask])) > 1
    expected = np.corrcoef(x[valid_mask], y[valid_mask])[0, 1] if is_defined else np.nan
    np.testing.assert_allclose(
        row_correlations(x[None], y[None]), [expected], atol=1e-9
    )


@settings(deadline=None, database=None)
@given(_NUMBERS.filter(bool), st.integers(2, 300))
def test_constant_series_is_flagged_inexact_and_centers_to_zero(value, n):
    x = np.full(n, value)
    y = np.arange(n, dtype=float)
    _, inexact = correlations_from_sums(
        np.array(n), x.sum(), y.sum(), x @ x, y @ y, x @ y
    )
    assert inexact
    assert not center_rows(x[None], np.ones((1, n), dtype=bool)).any()


def test_oversized_rows_are_chunked_individually():
    assert [chunk.tolist() for chunk in chunk_rows(np.arange(3), 10**9)] == [
        [0],
        [1],
        [2],
    ]
