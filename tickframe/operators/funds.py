"""Per-symbol summaries, fund fees, and rankings that favor high volatility and low fees.

Summaries take daily bars with a `returns` column and produce one row per symbol. Statistics ignore null inputs,
and are null when a symbol has too few bars for a reliable estimate.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.conventions import TRADING_DAYS
from tickframe.functions.finance import (
    annualize,
    stable_stddev,
    simple_return,
    total_return,
)
from tickframe.functions.parsing import truncate
from tickframe.operators.bars import simple_returns
from tickframe.operators.ordering import top_k, with_rank
from tickframe.operators.rolling import latest_rolling_volatility
from tickframe.operators.summaries import Summary, recent_bars
from tickframe.sources.payloads import FUND_INFO, PROFILE

_TRADING_MONTH = 21

# Added to the fee in the score's denominator to avoid division by zero for zero-fee funds.
_FEE_FLOOR = 0.01


def _with_recency(returns: DataFrame) -> DataFrame:
    return returns.withColumn(
        "recency",
        F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("ts"))),
    )


def _recent_values(column: str, lookback: int) -> Column:
    return F.when(F.col("recency") <= lookback, F.col(column))


def _volatility(lookback: int | None = None) -> Column:
    return annualize(
        stable_stddev(
            _recent_values("returns", lookback) if lookback else F.col("returns")
        )
    )


def _require_min_bars(min_bars: int, statistics: Mapping[str, Column]) -> list[Column]:
    return [
        F.when(F.count("*") >= min_bars, value).alias(name)
        for name, value in statistics.items()
    ]


def monthly_metrics(returns: DataFrame, min_bars: int = 20) -> DataFrame:
    """Compute volatility over the last trading month and the full history, and the monthly price change, in percent."""
    latest = F.max_by("close", "ts")
    month_ago = F.max(F.when(F.col("recency") == _TRADING_MONTH, F.col("close")))
    pct_change = F.when(
        F.count("*") > _TRADING_MONTH, simple_return(latest, month_ago) * 100
    ).otherwise(0.0)
    statistics = {
        "volatility_monthly": F.round(_volatility(_TRADING_MONTH) * 100, 2),
        "volatility_annual": F.round(_volatility() * 100, 2),
        "price_change_1m": F.round(pct_change, 2),
        "avg_volume": truncate(F.avg("volume")),
        "latest_price": latest,
    }
    return (
        _with_recency(returns)
        .groupBy("symbol")
        .agg(F.count("*").alias("bars"), *_require_min_bars(min_bars, statistics))
    )


def symbol_summary(returns: DataFrame, min_bars: int = 20) -> DataFrame:
    """Summarize each symbol's date range and its full-history and 30-bar volatility in percent."""
    date_range = F.concat_ws(
        " to ",
        *(F.date_format(agg_func("ts"), "yyyy-MM-dd") for agg_func in (F.min, F.max)),
    )
    statistics = {
        "volatility": F.round(_volatility() * 100, 2),
        "volatility_30d": F.round(_volatility(30) * 100, 2),
        "avg_volume": truncate(F.avg("volume")),
        "latest_price": F.max_by("close", "ts"),
    }
    coverage = (F.count("*").alias("total_records"), date_range.alias("date_range"))
    return (
        _with_recency(returns)
        .groupBy("symbol")
        .agg(*coverage, *_require_min_bars(min_bars, statistics))
    )


def fund_summary(returns: DataFrame, min_bars: int = 20) -> DataFrame:
    """Summarize each fund's closing price range and its full-history and 30-bar volatility as a fraction."""
    statistics = {
        "volatility_annual": F.round(_volatility(), 4),
        "volatility_30d": F.round(_volatility(30), 4),
        "avg_volume": truncate(F.avg("volume")),
        "price_range": F.max("close") - F.min("close"),
        "latest_price": F.max_by("close", "ts"),
    }
    record_count = F.count("*").alias("total_records")
    return (
        _with_recency(returns)
        .groupBy("symbol")
        .agg(record_count, *_require_min_bars(min_bars, statistics))
    )


def yearly_summary(returns: DataFrame) -> DataFrame:
    """Summarize each symbol's average volume, latest price and latest one-year rolling volatility."""
    totals = returns.groupBy("symbol").agg(
        F.count("*").alias("data_points"),
        truncate(F.avg("volume")).alias("avg_volume"),
        F.max_by("close", "ts").alias("latest_price"),
    )
    return totals.join(latest_rolling_volatility(returns), "symbol").withColumn(
        "volatility", F.round("volatility", 4)
    )


def performance_summary(returns: DataFrame, min_bars: int = 30) -> DataFrame:
    """Compute unrounded volatility, Sharpe ratio (0 if volatility is 0), high-low range and total return."""
    volatility = _volatility()
    statistics = {
        "volatility": volatility,
        "sharpe_ratio": F.when(volatility == 0, 0.0).otherwise(
            F.avg("returns") * TRADING_DAYS / volatility
        ),
        "avg_volume": F.avg("volume"),
        "price_range": F.max("high") - F.min("low"),
        "total_return": total_return(),
    }
    return returns.groupBy("symbol").agg(
        F.count("*").alias("records"), *_require_min_bars(min_bars, statistics)
    )


def daily_report(stored_bars: DataFrame, lookback: int = 30) -> DataFrame:
    """Report overall row count and date range, plus volume and percent volatility of the last `lookback` bars only."""
    return report_from_summary(Summary(("symbol",), lookback).of(stored_bars), lookback)


def report_from_summary(summary: DataFrame, lookback: int) -> DataFrame:
    """Build the `daily_report` from a per-symbol summary that retains the last `lookback` bars."""
    statistics = {
        "latest_price": F.max_by("close", "ts"),
        f"avg_volume_{lookback}d": truncate(F.avg("volume")),
        f"volatility_{lookback}d": F.round(_volatility() * 100, 2),
    }
    by_symbol = simple_returns(recent_bars(summary)).groupBy(
        "symbol", "records", "first_ts", "last_ts"
    )
    return by_symbol.agg(*(value.alias(name) for name, value in statistics.items()))


def enrich_with_funds(df: DataFrame, funds: DataFrame) -> DataFrame:
    """Left join fund name, fee and tracked index on symbol. `type` is 'ETF' if the fee is known, else 'Stock'."""
    asset_type = F.when(F.col("expense_ratio").isNotNull(), "ETF").otherwise("Stock")
    return df.join(funds, "symbol", "left").withColumn("type", asset_type)


def vendor_fees(profiles: DataFrame) -> DataFrame:
    """Select one fee per symbol from decoded profiles, preferring the fund endpoint, then the latest response."""
    fee_record = F.struct(
        "expense_ratio", F.col("endpoint").alias("fee_source"), "response_id"
    )
    priority = F.struct(F.col("endpoint") == FUND_INFO, "response_id")
    with_fees = profiles.filter(F.col("expense_ratio").isNotNull())
    return (
        with_fees.groupBy("symbol")
        .agg(F.max_by(fee_record, priority).alias("offer"))
        .select("symbol", "offer.*")
    )


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """Return each symbol's name and fee from its latest general profile response."""
    latest = F.max_by(F.struct("name", "expense_ratio"), "response_id").alias("newest")
    return (
        profiles.filter(F.col("endpoint") == PROFILE)
        .groupBy("symbol")
        .agg(latest)
        .select("symbol", "newest.*")
    )


def fund_fees(funds: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each fund's fee and its source, preferring the vendor and falling back to the static list."""
    static_fees = funds.select("symbol", F.col("expense_ratio").alias("listed_fee"))
    fallback_source = F.when(F.col("listed_fee").isNotNull(), "static").otherwise(
        "none"
    )
    return static_fees.join(vendor_fees(profiles), "symbol", "left").select(
        "symbol",
        F.coalesce("expense_ratio", "listed_fee").alias("expense_ratio"),
        F.coalesce("fee_source", fallback_source).alias("fee_source"),
        "response_id",
    )


def rank_by_volatility_and_fee(
    summary: DataFrame, volatility_col: str, within: str | None = None
) -> DataFrame:
    """Add `rank`, ordering by `volatility_col` descending, then by fee ascending, with nulls last."""
    order_by = (
        F.desc_nulls_last(volatility_col),
        F.asc_nulls_last("expense_ratio"),
        "symbol",
    )
    return with_rank(summary, *order_by, within=within)


def rank_within_type(summary: DataFrame, funds: DataFrame) -> DataFrame:
    """Rank the funds and stocks in a `symbol_summary` separately."""
    enriched = enrich_with_funds(summary, funds).select(
        "symbol", "type", "expense_ratio", *summary.columns[1:]
    )
    return rank_by_volatility_and_fee(enriched, "volatility", within="type")


def cheapest_fund_per_index(funds: DataFrame) -> DataFrame:
    """Add `cheapest_in_index`, flagging the lowest known fee per index. Ties are broken by ascending symbol."""
    sort_key = F.struct("expense_ratio", "symbol")
    with_fees = funds.filter(F.col("expense_ratio").isNotNull())
    cheapest = with_fees.groupBy("index_tracked").agg(F.min(sort_key).alias("cheapest"))
    is_cheapest = sort_key.eqNullSafe(F.col("cheapest")).alias("cheapest_in_index")
    return funds.join(cheapest, "index_tracked", "left").select(
        *funds.columns, is_cheapest
    )


def screen_funds(
    funds: DataFrame, max_fee: float = 0.20, index: str | None = None
) -> DataFrame:
    """Return funds that cost at most `max_fee` percent a year or are the cheapest for their index."""
    if index is not None:
        funds = funds.filter(F.col("index_tracked") == index)
    low_fee = (F.col("expense_ratio") <= max_fee).alias("low_fee")
    flagged = cheapest_fund_per_index(
        funds.select("symbol", "name", "index_tracked", "expense_ratio", low_fee)
    )
    return flagged.filter(F.col("low_fee") | F.col("cheapest_in_index"))


def fee_adjusted_score(fund_returns: DataFrame) -> DataFrame:
    """Score funds by annual volatility per unit of fee. Bars with a null index or fee are dropped.

    The daily standard deviation and mean are rounded to 4 decimal places before they are annualized.
    """
    volatility = annualize(F.round(stable_stddev(F.col("returns")), 4))
    return (
        fund_returns.dropna(subset=["index_tracked", "expense_ratio"])
        .groupBy("symbol", "index_tracked", "expense_ratio")
        .agg(
            volatility.alias("volatility_annual"),
            (F.round(F.avg("returns"), 4) * TRADING_DAYS).alias("annual_return"),
            (total_return() * 100).alias("total_return"),
            F.avg("volume").alias("avg_volume"),
            F.try_divide(volatility, F.col("expense_ratio") + _FEE_FLOOR).alias(
                "score"
            ),
        )
    )


def top_funds(scores: DataFrame, by: str, k: int) -> DataFrame:
    return top_k(
        scores.drop("rank"),
        k,
        F.desc_nulls_last(by),
        "symbol",
        "index_tracked",
        "expense_ratio",
    )


def index_performance(scores: DataFrame) -> DataFrame:
    """Rank tracked indexes by their funds' average total return, and add volatility quartiles in percent.

    Exact percentiles store one count per distinct value. That is cheap here because volatility has low
    cardinality: it is derived from standard deviations rounded to 4 decimal places.
    """
    quartiles = F.percentile(
        F.col("volatility_annual") * 100, [0.0, 0.25, 0.5, 0.75, 1.0]
    )
    index_stats = (
        scores.filter(F.col("volatility_annual").isNotNull())
        .groupBy("index_tracked")
        .agg(
            F.count("*").alias("fund_count"),
            F.avg("total_return").alias("avg_total_return"),
            *(
                quartiles[i].alias(f"vol_{name}")
                for i, name in enumerate(("min", "q1", "median", "q3", "max"))
            ),
        )
    )
    return with_rank(index_stats, F.desc("avg_total_return"), "index_tracked")
