"""Column expressions for order-book sides, which are arrays of (price, size), and for venue symbols."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickframe.functions.finance import positive_or_null

LEVELS_TYPE = "array<struct<price:double,size:double>>"

KOREAN_EXCHANGES = ("upbit", "bithumb", "korbit", "coinone")

# Pair format per exchange: (regex for the upper-cased symbol, base capture group, quote capture group).
_SYMBOL_FORMATS = {
    "upbit": (r"([^-]*)-([^-]*)", 2, 1),
    "bithumb": (r"([^_]*)_([^_]*)", 1, 2),
    "korbit": (r"([^_]*)_([^_]*)", 1, 2),
    "coinone": (r"([^-]*)-([^-]*)", 1, 2),
    "binance": (r"(.*)(USDT)", 1, 2),
    "bybit": (r"(.*)(USDT)", 1, 2),
    "okx": (r"([^-]*)-(USDT)", 1, 2),
}


def empty_levels() -> Column:
    return F.array().cast(LEVELS_TYPE)


def deduplicate_levels(levels: Column) -> Column:
    """Deduplicate levels by price, keeping the last occurrence. Few messages contain duplicate prices."""
    prices, count = levels["price"], F.size(levels)
    deduplicated = F.filter(
        levels,
        lambda level, i: ~F.array_contains(
            F.slice(prices, i + 2, count), level["price"]
        ),
    )
    return F.when(F.size(F.array_distinct(prices)) == count, levels).otherwise(
        deduplicated
    )


def best_price(side: str) -> Column:
    """Return the price of a sorted side's first level, or null if the side is empty."""
    return F.get(side, 0)["price"]


def mid_price(bid: Column, ask: Column) -> Column:
    """Return the bid-ask midpoint if both prices are positive, otherwise null."""
    return (positive_or_null(bid) + positive_or_null(ask)) / 2


def spread_bps(bid: Column, ask: Column) -> Column:
    """Return the spread in basis points of the mid price. A crossed book gives a negative spread."""
    return (ask - bid) / mid_price(bid, ask) * 10000


def split_pair(exchange: Column, venue_symbol: Column) -> Column:
    """Parse an exchange-specific pair symbol into a (symbol, base, quote) struct.

    USDT pairs on non-Korean exchanges are normalized to `BASE-USD`. A symbol in an unrecognized format is
    returned unchanged, with an empty quote currency.
    """
    upper_symbol = F.upper(venue_symbol)
    candidates = []
    for name, (pattern, base_group, quote_group) in _SYMBOL_FORMATS.items():
        anchored_pattern = rf"(?s)\A{pattern}\z"
        base, quote = (
            F.regexp_extract(upper_symbol, anchored_pattern, group)
            for group in (base_group, quote_group)
        )
        symbol = F.concat_ws(
            "-", base, quote if name in KOREAN_EXCHANGES else F.lit("USD")
        )
        candidates.append(
            F.when(
                (exchange == name) & upper_symbol.rlike(anchored_pattern),
                _pair_struct(symbol, base, quote),
            )
        )
    return F.coalesce(*candidates, _pair_struct(venue_symbol, venue_symbol, F.lit("")))


def _pair_struct(symbol: Column, base: Column, quote: Column) -> Column:
    return F.struct(symbol.alias("symbol"), base.alias("base"), quote.alias("quote"))


def region(exchange: Column) -> Column:
    return F.when(exchange.isin(*KOREAN_EXCHANGES), "KR").otherwise("GLOBAL")
