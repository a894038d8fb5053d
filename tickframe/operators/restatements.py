"""Series normalized for comparison: daily bars adjusted for splits and dividends, and gap-filled minute bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.conventions import PRICE_COLUMNS
from tickframe.functions.finance import positive_or_null, typical_price
from tickframe.operators.bars import daily_window, expanding_window

# A ratio of consecutive adjustment factors is a split if outside the split bounds, else a payout if above PAYOUT_ABOVE.
SPLIT_BELOW = 0.8
SPLIT_ABOVE = 1.2
PAYOUT_ABOVE = 1.003

_MICROS_PER_MINUTE = 60_000_000


def adjusted_bars(daily_bars: DataFrame) -> DataFrame:
    """Multiply the prices of each bar with a positive close by its adjustment `factor`, `adj_close / close`.

    A bar without a positive `adj_close` is flagged `estimated`: its factor is forward-filled, else backfilled, else 1.
    `growth` is the adjusted close divided by the symbol's first adjusted close, and `action` is the corporate action
    (split or payout) inferred from the change in the factor. `daily_bars` must have unique keys.
    """
    raw_factor, factor = F.col("own"), F.col("factor")
    full_window = daily_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    filled_factor = F.coalesce(
        F.last(raw_factor, True).over(expanding_window()),
        F.first(raw_factor, True).over(full_window),
        F.lit(1.0),
    )
    bars = daily_bars.filter(F.col("close") > 0).withColumn(
        "own", positive_or_null(F.col("adj_close")) / F.col("close")
    )

    adjusted_close = F.col("close") * factor
    factor_ratio = F.try_divide(factor, F.lag(factor).over(daily_window()))
    action = F.when(
        (factor_ratio > SPLIT_ABOVE) | (factor_ratio < SPLIT_BELOW), "split"
    ).when(factor_ratio > PAYOUT_ABOVE, "payout")
    return bars.withColumn("factor", filled_factor).select(
        *("symbol", "ts", "factor", raw_factor.isNull().alias("estimated")),
        *((F.col(name) * factor).alias(f"adjusted_{name}") for name in PRICE_COLUMNS),
        F.try_divide(
            adjusted_close, F.first(adjusted_close).over(expanding_window())
        ).alias("growth"),
        action.otherwise("none").alias("action"),
    )


def minute_grid(minute_bars: DataFrame) -> DataFrame:
    """Return one row per minute from the first through the last bar of each session (symbol and UTC day).

    Only minute-aligned bars with a positive close are used. Missing minutes are flagged `filled` and get the
    forward-filled close and zero volume; `stale_minutes` is the age of that close. `session_vwap` is the cumulative
    volume-weighted typical price over bars with a positive high, low and volume. `minute_bars` must have unique keys,
    so a session has at most 1,440 rows regardless of trading activity.
    """
    session_window = Window.partitionBy("symbol", F.to_date("ts")).orderBy("ts")
    micros = F.unix_micros("ts")
    running_window = session_window.rowsBetween(Window.unboundedPreceding, 0)
    weight = F.when(
        (F.col("high") > 0) & (F.col("low") > 0),
        positive_or_null(F.col("volume")).cast("double"),
    )
    bars = minute_bars.filter(
        (F.col("close") > 0) & (micros % _MICROS_PER_MINUTE == 0)
    ).withColumns(
        {
            "session_vwap": F.sum(weight * typical_price()).over(running_window)
            / F.sum(weight).over(running_window),
            "gap": F.zeroifnull(
                (
                    (F.lead(micros).over(session_window) - micros) / _MICROS_PER_MINUTE
                ).cast("int")
                - 1
            ),
        }
    )
    stale_minutes = F.col("stale_minutes")
    return bars.withColumn(
        "stale_minutes", F.explode(F.sequence(F.lit(0), "gap"))
    ).select(
        "symbol",
        F.timestamp_add("MINUTE", stale_minutes, "ts").alias("ts"),
        (stale_minutes > 0).alias("filled"),
        *(
            F.when(stale_minutes > 0, F.col("close")).otherwise(F.col(name)).alias(name)
            for name in PRICE_COLUMNS
        ),
        F.when(stale_minutes > 0, 0).otherwise(F.col("volume")).alias("volume"),
        *("stale_minutes", "session_vwap"),
    )
