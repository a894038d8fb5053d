"""Decode raw messages from seven exchanges into a unified feed of order book updates.

An update is a `snapshot` (the full book), a `delta` (changed levels) or a `reset` (a full book that seeds
later deltas and is not published). To add an exchange, register its schema and decoder in `VENUES`. All functions
are stateless and work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.books import LEVELS_TYPE
from tickframe.functions.parsing import (
    all_numbers,
    bind,
    parse_json_with_validity,
    is_json_object,
    read_epoch_millis,
    parse_integer,
)

SNAPSHOT = "snapshot"
DELTA = "delta"
RESET = "reset"

# Most exchanges encode each level as an array whose first two elements are price and size.
_SIDE_SCHEMA = "array<array<string>>"


@dataclass(frozen=True)
class Message:
    """Message fields as strings, before casting. `kind` is null for anything other than an order book message.

    `bids` and `asks` are each a struct of two arrays, `price` and `size`.
    """

    kind: Column
    venue_symbol: Column
    time: Column
    sequence: Column
    bids: Column
    asks: Column


@dataclass(frozen=True)
class Venue:
    """An exchange's frame schema and decoder. Frames not recognized as book messages fall back to `other_form`."""

    schema: str
    read: Callable[[Column], Message]
    sends_deltas: bool = False
    other_form: Venue | None = None


def _has_keys(value: Column, *keys: str) -> Column:
    all_present = F.lit(True)
    for key in keys:
        all_present &= value[key].isNotNull()
    return all_present


def _build_side(prices: Column, sizes: Column) -> Column:
    return F.struct(
        F.coalesce(prices, F.array()).alias("price"),
        F.coalesce(sizes, F.array()).alias("size"),
    )


def _parse_positional_sides(
    book: Column, bids_key: str = "bids", asks_key: str = "asks"
) -> list[Column]:
    """Extract the bid and ask sides from a book whose levels follow `_SIDE_SCHEMA`."""

    def extract_field(levels: Column, index: int) -> Column:
        return F.transform(levels, lambda level: F.get(level, index))

    return [
        _build_side(extract_field(book[key], 0), extract_field(book[key], 1))
        for key in (bids_key, asks_key)
    ]


def _build_timestamped_snapshot(
    is_book: Column, venue_symbol: Column, time: Column, bids: Column, asks: Column
) -> Message:
    """Build a snapshot using the timestamp as the sequence number, for exchanges that do not provide one."""
    return Message(F.when(is_book, SNAPSHOT), venue_symbol, time, time, bids, asks)


def decode_binance(frame: Column) -> Message:
    data = frame["data"]
    kind = F.when(_has_keys(data, "b", "a", "E", "u"), DELTA)
    return Message(
        kind,
        F.col("venue_symbol"),
        data["E"],
        data["u"],
        *_parse_positional_sides(data, "b", "a"),
    )


def decode_bybit(frame: Column) -> Message:
    """Decode a Bybit WebSocket order book message as a delta, regardless of its `type` field."""
    kind = F.when(frame["topic"].startswith("orderbook."), DELTA)
    book = frame["data"]
    return Message(
        kind,
        F.col("venue_symbol"),
        book["t"],
        book["u"],
        *_parse_positional_sides(book, "b", "a"),
    )


def decode_bybit_reply(frame: Column) -> Message:
    """Decode a successful Bybit REST response as a book reset with no timestamp."""
    kind = F.when(frame["topic"].isNull() & (frame["retCode"] == "0"), RESET)
    book = frame["result"]
    return Message(
        kind,
        F.col("venue_symbol"),
        F.lit(None).cast("string"),
        book["u"],
        *_parse_positional_sides(book, "b", "a"),
    )


def decode_okx(frame: Column) -> Message:
    book = F.get(frame["data"], 0)
    is_book = (
        frame["event"].isNull()
        & (frame["arg"]["channel"] == "books5")
        & _has_keys(book, "bids", "asks", "ts")
    )
    sequence = F.coalesce(book["seqId"], F.lit("0"))
    return Message(
        F.when(is_book, SNAPSHOT),
        frame["arg"]["instId"],
        book["ts"],
        sequence,
        *_parse_positional_sides(book),
    )


def decode_upbit(frame: Column) -> Message:
    """Decode an Upbit snapshot. Each unit holds one bid and one ask; zero or missing prices pad the shorter side."""

    def extract_side(price_key: str, size_key: str) -> Column:
        def has_price(unit: Column) -> Column:
            return unit[price_key].isNotNull() & ~unit[price_key].try_cast(
                "double"
            ).eqNullSafe(0.0)

        return bind(
            F.filter(frame["orderbook_units"], has_price),
            lambda units: _build_side(units[price_key], units[size_key]),
        )

    bids = extract_side("bid_price", "bid_size")
    asks = extract_side("ask_price", "ask_size")
    return _build_timestamped_snapshot(
        frame["type"] == "orderbook", frame["code"], frame["timestamp"], bids, asks
    )


def decode_bithumb(frame: Column) -> Message:
    is_book = frame["type"] == "orderbookdepth"
    book = frame["content"]
    return _build_timestamped_snapshot(
        is_book, book["symbol"], book["datetime"], *_parse_positional_sides(book)
    )


def decode_coinone(frame: Column) -> Message:
    is_book = (frame["response_type"] == "DATA") & (frame["channel"] == "ORDERBOOK")
    book = frame["data"]
    pair = F.concat(
        frame["topic"]["target_currency"], F.lit("-"), frame["topic"]["quote_currency"]
    )
    bids, asks = (
        _build_side(book[key]["price"], book[key]["qty"]) for key in ("bids", "asks")
    )
    return _build_timestamped_snapshot(is_book, pair, book["timestamp"], bids, asks)


def decode_korbit(frame: Column) -> Message:
    prefix, book = "orderbook:", frame["data"]
    pair = F.substr(frame["channel"], F.lit(len(prefix) + 1))
    return _build_timestamped_snapshot(
        frame["channel"].startswith(prefix),
        pair,
        book["timestamp"],
        *_parse_positional_sides(book),
    )


_COINONE_SIDE_SCHEMA = "array<struct<price:string,qty:string>>"

VENUES = {
    "binance": Venue(
        f"struct<data:struct<b:{_SIDE_SCHEMA},a:{_SIDE_SCHEMA},E:string,u:string>>",
        decode_binance,
        sends_deltas=True,
    ),
    "bybit": Venue(
        f"struct<topic:string,data:struct<b:{_SIDE_SCHEMA},a:{_SIDE_SCHEMA},t:string,u:string>>",
        decode_bybit,
        sends_deltas=True,
        other_form=Venue(
            f"struct<topic:string,retCode:string,result:struct<b:{_SIDE_SCHEMA},a:{_SIDE_SCHEMA},u:string>>",
            decode_bybit_reply,
        ),
    ),
    "okx": Venue(
        "struct<event:string,arg:struct<channel:string,instId:string>,"
        f"data:array<struct<bids:{_SIDE_SCHEMA},asks:{_SIDE_SCHEMA},ts:string,seqId:string>>>",
        decode_okx,
    ),
    "upbit": Venue(
        "struct<type:string,code:string,timestamp:string,"
        "orderbook_units:array<struct<bid_price:string,bid_size:string,ask_price:string,ask_size:string>>>",
        decode_upbit,
    ),
    "bithumb": Venue(
        f"struct<type:string,content:struct<symbol:string,datetime:string,bids:{_SIDE_SCHEMA},asks:{_SIDE_SCHEMA}>>",
        decode_bithumb,
    ),
    "coinone": Venue(
        "struct<response_type:string,channel:string,topic:struct<target_currency:string,quote_currency:string>,"
        f"data:struct<timestamp:string,bids:{_COINONE_SIDE_SCHEMA},asks:{_COINONE_SIDE_SCHEMA}>>",
        decode_coinone,
    ),
    "korbit": Venue(
        f"struct<channel:string,data:struct<timestamp:string,bids:{_SIDE_SCHEMA},asks:{_SIDE_SCHEMA}>>",
        decode_korbit,
    ),
}
EXCHANGES = tuple(VENUES)
DELTA_EXCHANGES = tuple(name for name, venue in VENUES.items() if venue.sends_deltas)
SNAPSHOT_EXCHANGES = tuple(
    name for name, venue in VENUES.items() if not venue.sends_deltas
)


@cache
def _parse_message(venue: Venue) -> Column:
    def build_message_struct(frame: Column, is_valid: Column) -> Column:
        fields = {**vars(venue.read(frame)), "sound": is_valid}
        message = F.struct(*(field.alias(name) for name, field in fields.items()))
        if venue.other_form:
            return F.when(fields["kind"].isNotNull(), message).otherwise(
                _parse_message(venue.other_form)
            )
        return message

    return parse_json_with_validity(
        F.col("payload"), venue.schema, build_message_struct
    )


@cache
def _cast_message() -> Column:
    raw_arrays = [
        F.col(side)[field] for side in ("bids", "asks") for field in ("price", "size")
    ]
    numeric_arrays = [raw_array.try_cast("array<double>") for raw_array in raw_arrays]
    time = read_epoch_millis(F.col("time"))
    sequence = parse_integer(F.col("sequence"))
    event_ts = F.coalesce(time, F.date_trunc("millisecond", "recv_ts"))
    time_and_seq_valid = (F.col("time").isNull() | time.isNotNull()) & (
        F.col("sequence").isNull() | sequence.isNotNull()
    )
    return F.struct(
        event_ts.alias("event_ts"),
        F.coalesce(sequence, F.unix_millis(event_ts)).alias("seq"),
        F.arrays_zip(*numeric_arrays[:2]).cast(LEVELS_TYPE).alias("bids"),
        F.arrays_zip(*numeric_arrays[2:]).cast(LEVELS_TYPE).alias("asks"),
        (
            all_numbers(F.concat(*raw_arrays), F.concat(*numeric_arrays))
            & time_and_seq_valid
            & F.col("sound")
        ).alias("well_formed"),
    )


def parse_frames(frames: DataFrame, exchanges: Sequence[str] = EXCHANGES) -> DataFrame:
    """Parse each frame into typed columns, with a `well_formed` flag indicating whether all fields parsed.

    A missing timestamp defaults to the receive time, and a missing sequence number to the event time.
    """
    passthrough_cols = ("arrival", "exchange", "recv_ts", "payload")
    message = F.coalesce(
        *(
            F.when(F.col("exchange") == name, _parse_message(VENUES[name]))
            for name in exchanges
        )
    )
    # The single-row generator blocks predicate pushdown, which would otherwise make filters re-parse the payload.
    return (
        frames.select(*passthrough_cols, message.alias("message"))
        .select(*passthrough_cols, "message.*")
        .select(
            *passthrough_cols,
            F.struct("kind", "venue_symbol", _cast_message().alias("typed")).alias(
                "parts"
            ),
        )
        .select(*passthrough_cols, F.inline(F.array("parts")))
        .select(*passthrough_cols, "kind", "venue_symbol", "typed.*")
    )


def _with_symbol(messages: DataFrame, subscriptions: DataFrame, how: str) -> DataFrame:
    """Add the unified symbol by joining to subscriptions on exchange and case-insensitive venue symbol."""
    join_key = F.upper("venue_symbol").alias("spelling")
    symbol_lookup = subscriptions.groupBy("exchange", join_key).agg(
        F.min("symbol").alias("symbol")
    )
    return (
        messages.select("*", join_key)
        .join(symbol_lookup, ["exchange", "spelling"], how)
        .drop("spelling")
    )


def merge_feeds(
    frames: DataFrame, subscriptions: DataFrame, exchanges: Sequence[str] = EXCHANGES
) -> DataFrame:
    """Return one update per well-formed order book message for a subscribed symbol, preserving level order."""
    messages = parse_frames(
        frames.filter(F.col("exchange").isin(*exchanges)), exchanges
    )
    updates = _with_symbol(
        messages.filter(F.col("kind").isNotNull() & F.col("well_formed")),
        subscriptions,
        "inner",
    )
    return updates.select(
        "arrival",
        "exchange",
        "symbol",
        "venue_symbol",
        "kind",
        "recv_ts",
        "event_ts",
        "seq",
        "bids",
        "asks",
        F.col("payload").alias("raw"),
    )


def audit_frames(frames: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Aggregate frame counts, payload bytes and duplicate counts by exchange and outcome."""
    is_object = F.col("well_formed").eqNullSafe(True) & F.col(
        "kind"
    ).isNotNull() | is_json_object(F.col("payload"))
    outcome = (
        F.when(~is_object, "not_json")
        .when(F.col("kind").isNull(), "control")
        .when(~F.col("well_formed"), "malformed")
        .when(F.col("symbol").isNull(), "unsubscribed")
        .otherwise("accepted")
    )
    # Group by SHA-256 hash to shuffle 32 bytes per frame instead of the full payload.
    payload_stats = (
        _with_symbol(parse_frames(frames), subscriptions, "left")
        .groupBy("exchange", outcome.alias("outcome"), F.unhex(F.sha2("payload", 256)))
        .agg(
            F.count("*").alias("copies"),
            F.sum(F.octet_length("payload")).alias("bytes"),
            F.min("arrival").alias("first"),
            F.max("arrival").alias("last"),
        )
    )
    return payload_stats.groupBy("exchange", "outcome").agg(
        F.sum("copies").alias("frames"),
        F.sum("bytes").alias("payload_bytes"),
        F.sum(F.col("copies") - 1).alias("repeats"),
        F.min("first").alias("first_arrival"),
        F.max("last").alias("last_arrival"),
    )
