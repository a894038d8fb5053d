"""Decode raw vendor responses into bars and fund profiles.

Every scalar is declared as a string and cast afterwards, because vendors quote numbers inconsistently and one bad
value must not invalidate the rest of its bar. A body that is truncated or does not match the schema yields no rows.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.conventions import OHLCV, SERIES_KEY
from tickframe.functions.parsing import (
    read_epoch_millis,
    parse_strict_json,
    read_number,
    read_timestamp,
)
from tickframe.operators.ordering import first_by
from tickframe.session import broadcast_if_small

DAILY_ENVELOPE = "daily_envelope"
EOD_LIST = "eod_list"
INTRADAY_LIST = "intraday_list"
KLINES = "klines"
FUND_INFO = "fund_info"
PROFILE = "profile"

# Columns that sort bars in fetch order. Where fetches overlap, deduplication keeps the first bar.
FETCH_ORDER = ("response_id", "position")

# Maps each numeric bar column to the vendor's JSON key.
_VENDOR_KEYS = {
    **{name: name for name in OHLCV},
    "adj_close": "adjClose",
    "vwap": "vwap",
    "change": "change",
    "change_percent": "changePercent",
}
_BAR_KEYS = ("date", *_VENDOR_KEYS.values())
_KLINE_FIELDS = ("date", *OHLCV)

_BAR_SCHEMA = f"struct<{','.join(f'{key}:string' for key in _BAR_KEYS)}>"
ENVELOPE_SCHEMA = f"struct<historical:array<{_BAR_SCHEMA}>>"
LIST_SCHEMA = f"array<{_BAR_SCHEMA}>"
KLINES_SCHEMA = "array<array<string>>"
PROFILE_SCHEMA = (
    "array<struct<companyName:string,expenseRatio:string,managementFee:string>>"
)


def _kline_to_struct(slots: Column) -> Column:
    values = {key: F.get(slots, index) for index, key in enumerate(_KLINE_FIELDS)}
    return F.struct(
        *(values.get(key, F.lit(None).cast("string")).alias(key) for key in _BAR_KEYS)
    )


# Per-endpoint parsers that convert a response body to an array of bars.
_BAR_READERS = {
    DAILY_ENVELOPE: lambda body: parse_strict_json(body, ENVELOPE_SCHEMA)["historical"],
    EOD_LIST: lambda body: parse_strict_json(body, LIST_SCHEMA),
    INTRADAY_LIST: lambda body: parse_strict_json(body, LIST_SCHEMA),
    KLINES: lambda body: F.transform(
        parse_strict_json(body, KLINES_SCHEMA), _kline_to_struct
    ),
}
BAR_ENDPOINTS = tuple(_BAR_READERS)


def succeeded() -> Column:
    """Return whether the response has status 200. A timeout has a null status and counts as a failure."""
    return F.col("status_code").eqNullSafe(200)


@cache
def _parse_body_bars(endpoint: str) -> Column:
    return F.when(F.col("endpoint") == endpoint, _BAR_READERS[endpoint](F.col("body")))


@cache
def _cast_bar_columns() -> tuple[Column, ...]:
    bar = F.col("bar")
    ts = F.when(F.col("endpoint") == KLINES, read_epoch_millis(bar["date"])).otherwise(
        read_timestamp(bar["date"])
    )
    return ts.alias("ts"), *(
        read_number(bar[key]).alias(name) for name, key in _VENDOR_KEYS.items()
    )


def decode_bars(payloads: DataFrame, *endpoints: str) -> DataFrame:
    """Decode successful responses from `endpoints` into one typed row per bar, in a single scan.

    Bars are not deduplicated or filtered. `position` is the bar's index within its response.
    """
    response_columns = ("response_id", *SERIES_KEY, "endpoint")
    return (
        payloads.filter(succeeded() & F.col("endpoint").isin(*endpoints))
        .select(
            *response_columns,
            F.posexplode(F.coalesce(*map(_parse_body_bars, endpoints))).alias(
                "position", "bar"
            ),
        )
        .select(*response_columns, "position", *_cast_bar_columns())
    )


def decode_daily_envelope(payloads: DataFrame) -> DataFrame:
    """Decode daily bars nested under the `historical` key of a JSON object."""
    return decode_bars(payloads, DAILY_ENVELOPE)


def decode_eod_list(payloads: DataFrame) -> DataFrame:
    """Decode daily bars from a top-level JSON array."""
    return decode_bars(payloads, EOD_LIST)


def decode_intraday_list(payloads: DataFrame) -> DataFrame:
    """Decode minute and hour bars from a top-level JSON array."""
    return decode_bars(payloads, INTRADAY_LIST)


def decode_klines(payloads: DataFrame) -> DataFrame:
    """Decode and deduplicate paginated crypto candle arrays. `copies` counts each candle's occurrences across pages."""
    candles = decode_bars(payloads, KLINES).dropna(subset=["timeframe", "ts"])
    key = [*SERIES_KEY, "ts"]
    deduplicated = first_by(
        candles.select(*key, *FETCH_ORDER, *OHLCV), key, FETCH_ORDER, count_as="copies"
    )
    return deduplicated.drop(*FETCH_ORDER)


def deduplicate_by_fetch_order(bars: DataFrame, *series_key: str) -> DataFrame:
    """Keep the first fetched bar for each series and timestamp, dropping bars with a null timestamp."""
    return first_by(
        bars.filter(F.col("ts").isNotNull()), [*series_key, "ts"], FETCH_ORDER
    )


def decode_fund_profiles(payloads: DataFrame) -> DataFrame:
    """Extract the name and expense ratio from the first element of each successful, non-empty profile response.

    The vendor sends 0 for an unknown fee, so a zero expense ratio falls back to the management fee, and a
    zero management fee becomes null.
    """
    profile = F.col("profile")
    fees = [
        F.nullif(read_number(profile[key]), F.lit(0.0))
        for key in ("expenseRatio", "managementFee")
    ]
    first_element = F.slice(parse_strict_json(F.col("body"), PROFILE_SCHEMA), 1, 1)
    return (
        payloads.filter(succeeded() & F.col("endpoint").isin(FUND_INFO, PROFILE))
        .select(
            "response_id",
            "symbol",
            "endpoint",
            F.explode(first_element).alias("profile"),
        )
        .withColumns(
            {"name": profile["companyName"], "expense_ratio": F.coalesce(*fees)}
        )
        .drop("profile")
    )


def filter_latest_responses(df: DataFrame) -> DataFrame:
    """Keep the rows with the highest `response_id` for each symbol. Accepts responses or decoded bars."""
    latest = df.groupBy("symbol").agg(F.max("response_id").alias("response_id"))
    return df.join(
        broadcast_if_small(latest.drop("symbol")), "response_id", "left_semi"
    )
