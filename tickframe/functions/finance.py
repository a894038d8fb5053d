"""Column expressions for returns, volatility and other price calculations."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickframe.conventions import TRADING_DAYS

_ROUNDING_TOLERANCE = 1e-13


def positive_or_null(price: Column) -> Column:
    """Return the price, or null if it is missing, zero or negative."""
    return F.when(price > 0, price)


def price_ratio(close: Column, prev_close: Column) -> Column:
    """Return `close / prev_close`, or null unless both are positive, so that invalid prices propagate as nulls."""
    return positive_or_null(close) / positive_or_null(prev_close)


def simple_return(close: Column, prev_close: Column) -> Column:
    return price_ratio(close, prev_close) - 1


def log_return(close: Column, prev_close: Column) -> Column:
    return F.log(price_ratio(close, prev_close))


def typical_price() -> Column:
    """Return the mean of high, low and close. Stored as a proxy for `vwap`, since bars have no trade-level data."""
    return (F.col("high") + F.col("low") + F.col("close")) / 3


def annualize(daily_stddev: Column) -> Column:
    return daily_stddev * math.sqrt(TRADING_DAYS)


def percent_move(change: Column) -> Column:
    """Convert a fraction to a percentage with two decimal places, rounding ties toward positive infinity."""
    return F.floor(change * 10000 + 0.5) / 100


def difference_or_zero(total: Column, explained: Column) -> Column:
    """Return the difference of two sums, or exactly 0 if it is within floating-point tolerance."""
    return F.when(
        F.abs(total - explained) < _ROUNDING_TOLERANCE * F.abs(total), 0.0
    ).otherwise(total - explained)


def is_non_constant(value: Column) -> Column:
    """Aggregate function: return whether the group has more than one distinct value."""
    return F.min(value) < F.max(value)


def stable_stddev(value: Column) -> Column:
    """Aggregate function: return the sample standard deviation, exactly 0 for constant input under any partitioning."""
    return F.stddev_samp(value) * is_non_constant(value).cast("int")


def total_return() -> Column:
    """Aggregate function: compute the simple return from the first to the last positive `close`, ordered by `ts`."""
    valid_close_ts = F.when(F.col("close") > 0, F.col("ts"))
    return simple_return(
        F.max_by("close", valid_close_ts), F.min_by("close", valid_close_ts)
    )
