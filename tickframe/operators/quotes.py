"""Analytics on published order book events: top of book, feed health and cross-exchange comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.conventions import BOOK_KEY
from tickframe.functions.books import (
    best_price,
    mid_price,
    region,
    split_pair,
    spread_bps,
)
from tickframe.functions.dates import micros_between, seconds_between
from tickframe.functions.finance import positive_or_null
from tickframe.operators.ordering import forward_fill, with_lag

# Events are bucketed into `event_no` ranges of this size, which bounds window partitions even for high-volume books.
EVENTS_PER_BUCKET = 2**16

# An event is late if it is received more than this many seconds after its exchange timestamp.
LATE_SECONDS = 5


def _span(size: int) -> Column:
    return F.expr(f"event_no div {size}")


def top_of_book(books: DataFrame) -> DataFrame:
    """Add `best_bid`, `best_ask`, `mid_price` and `spread_bps`. Bids and asks must already be sorted."""
    bid, ask = F.col("best_bid"), F.col("best_ask")
    quotes = books.withColumns(
        {"best_bid": best_price("bids"), "best_ask": best_price("asks")}
    )
    return quotes.withColumns(
        {"mid_price": mid_price(bid, ask), "spread_bps": spread_bps(bid, ask)}
    )


def normalize_symbols(events: DataFrame) -> DataFrame:
    """Derive `symbol`, `base`, `quote` and `region` from the exchange and its native pair symbol."""
    parsed = events.withColumn(
        "pair", split_pair(F.col("exchange"), F.col("venue_symbol"))
    )
    pair_cols = {name: F.col("pair")[name] for name in ("symbol", "base", "quote")}
    return parsed.withColumns({**pair_cols, "region": region(F.col("exchange"))}).drop(
        "pair"
    )


def quote_rows(
    events: DataFrame, venue_type: str = "SPOT", instance: str = "A"
) -> DataFrame:
    """Convert events to quote table rows. `instance` distinguishes redundant capture processes."""
    return normalize_symbols(
        top_of_book(events).withColumn("subscribed_symbol", F.col("symbol"))
    ).withColumns(
        {
            "venue_type": F.lit(venue_type),
            "instance": F.lit(instance),
            "recv_ts_s": F.unix_micros("recv_ts") / 1e6,
            "depth_json": F.to_json(F.struct("bids", "asks")),
            "raw_json": F.col("raw"),
            "ts": F.col("event_ts"),
        }
    )


def event_totals(events: DataFrame) -> DataFrame:
    """Compute control totals per book and receive date, covering each part of an event to verify a copy is complete."""
    sizes = F.concat("bids.size", "asks.size")
    return events.groupBy(*BOOK_KEY, F.to_date("recv_ts").alias("day")).agg(
        F.count("*").alias("events"),
        F.min("event_no").alias("first_event_no"),
        F.max("event_no").alias("last_event_no"),
        F.max("event_ts").alias("last_event_ts"),
        F.max("recv_ts").alias("last_recv_ts"),
        F.sum(F.size(sizes)).alias("levels"),
        F.sum(F.aggregate(sizes, F.lit(0.0), lambda total, size: total + size)).alias(
            "total_size"
        ),
        F.sum(F.octet_length("raw")).alias("raw_bytes"),
    )


def update_intervals(
    events: DataFrame, last_seen: DataFrame | None = None, span: int = EVENTS_PER_BUCKET
) -> DataFrame:
    """Compute the seconds since each book's previous event, for events with both a best bid and a best ask.

    A book's first event is measured from `last_seen` (exchange, symbol, last_recv_ts), or defaults to 0.
    """
    quotes = top_of_book(events).select(
        "event_no", *BOOK_KEY, "recv_ts", "best_bid", "best_ask"
    )
    lagged = with_lag(
        quotes, BOOK_KEY, "event_no", _span(span), {"previous": "recv_ts"}
    )
    prev_ts_cols = ["previous"]
    if last_seen is not None:
        lagged = lagged.join(last_seen, list(BOOK_KEY), "left")
        prev_ts_cols = ["previous", "last_recv_ts"]
    interval = seconds_between(F.coalesce(*prev_ts_cols, "recv_ts"), "recv_ts")
    two_sided = lagged.withColumn("interval_s", interval).filter(
        (F.col("best_bid") != 0) & (F.col("best_ask") != 0)
    )
    return two_sided.select(
        "event_no", *BOOK_KEY, "recv_ts", "interval_s", "best_bid", "best_ask"
    )


def cross_venue_best_quotes(
    events: DataFrame,
    exchanges: Sequence[str] | None = None,
    span: int = EVENTS_PER_BUCKET,
) -> DataFrame:
    """Return the symbol's best bid and ask across all exchanges' latest quotes, as of each event.

    Each exchange's latest quote is forward-filled in its own column. Pass `exchanges` to skip the scan that
    collects their names. Ties go to the exchange whose name sorts first.
    """
    exchange_names = sorted(
        exchanges or events.agg(F.collect_set("exchange")).first()[0]
    ) or [""]
    quote = F.struct(
        positive_or_null(best_price("bids")).alias("bid"),
        positive_or_null(best_price("asks")).alias("ask"),
    )
    venues = {f"venue_{i}": name for i, name in enumerate(exchange_names)}
    venue_quotes = events.select(
        "event_no", "symbol", "exchange", quote.alias("offer")
    ).select(
        "event_no",
        "symbol",
        *(
            F.when(F.col("exchange") == name, F.col("offer")).alias(venue)
            for venue, name in venues.items()
        ),
    )

    def get_venue_prices(side: str) -> Column:
        return F.array(*(F.col(venue)[side] for venue in venues))

    def find_quoting_exchange(side: str, price: Column) -> Column:
        return F.coalesce(
            *(
                F.when(F.col(venue)[side] == price, name)
                for venue, name in venues.items()
            )
        )

    best_price_cols = {
        "best_bid": F.array_max(get_venue_prices("bid")),
        "best_ask": F.array_min(get_venue_prices("ask")),
    }
    latest_quotes = forward_fill(
        venue_quotes, ["symbol"], "event_no", _span(span), list(venues)
    )
    return latest_quotes.withColumns(best_price_cols).select(
        "event_no",
        "symbol",
        sum(F.col(venue).isNotNull().cast("int") for venue in venues).alias("venues"),
        "best_bid",
        find_quoting_exchange("bid", F.col("best_bid")).alias("bid_exchange"),
        "best_ask",
        find_quoting_exchange("ask", F.col("best_ask")).alias("ask_exchange"),
        (F.col("best_bid") > F.col("best_ask")).eqNullSafe(True).alias("crossed"),
    )


def regional_implied_rate(
    events: DataFrame, span: int = EVENTS_PER_BUCKET
) -> DataFrame:
    """Compute the KRW-per-USD rate implied by each KRW quote and the same asset's latest USD quote on any exchange."""
    symbol = F.col("symbol")
    usd_quote = F.col("dollar")
    is_krw = symbol.endswith("-KRW")
    is_usd = symbol.endswith("-USD")
    quotes = top_of_book(events).filter(
        F.col("mid_price").isNotNull() & (is_krw | is_usd)
    )
    quotes_by_currency = quotes.select(
        "event_no",
        "exchange",
        "recv_ts",
        F.left(symbol, F.length(symbol) - len("-KRW")).alias("base"),
        F.when(is_krw, F.col("mid_price")).alias("krw_mid"),
        F.when(is_usd, F.struct("event_no", "mid_price", "recv_ts")).alias("dollar"),
    )
    matched = forward_fill(
        quotes_by_currency, ["base"], "event_no", _span(span), ["dollar"]
    )
    return matched.filter(F.col("krw_mid").isNotNull()).select(
        "event_no",
        "exchange",
        "base",
        "krw_mid",
        usd_quote["event_no"].alias("usd_event_no"),
        usd_quote["mid_price"].alias("usd_mid"),
        (F.col("krw_mid") / usd_quote["mid_price"]).alias("implied_rate"),
        seconds_between(usd_quote["recv_ts"], "recv_ts").alias("age_s"),
    )


def spread_latency_quantiles(events: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute p50, p95 and p99 of spread and feed latency per book, with a rollup per exchange under the symbol '*'.

    Quantiles are approximated with mergeable sketches whose relative rank error is at most 1/accuracy.
    """
    quantiles = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    metrics = (
        top_of_book(events)
        .withColumn("latency_ms", micros_between("event_ts", "recv_ts") / 1000)
        .unpivot(list(BOOK_KEY), ["latency_ms", "spread_bps"], "metric", "value")
        .filter(F.col("value").isNotNull())
    )
    grouped = metrics.groupingSets(
        [("metric", *BOOK_KEY), ("metric", "exchange")], "metric", *BOOK_KEY
    )
    return grouped.agg(
        F.count("*").alias("observations"),
        F.min("value").alias("min_value"),
        *(quantiles[i].alias(name) for i, name in enumerate(("p50", "p95", "p99"))),
        F.max("value").alias("max_value"),
    ).fillna({"symbol": "*"})


def quote_bar_parts(events: DataFrame) -> DataFrame:
    """Convert each event with a mid price to a partial bar for its event-time minute, for `merge_quote_bars`."""
    sort_key = F.struct("event_ts", "event_no")
    return (
        top_of_book(events)
        .filter(F.col("mid_price").isNotNull())
        .select(
            *BOOK_KEY,
            F.date_trunc("minute", "event_ts").alias("minute"),
            *(
                F.col("mid_price").alias(name)
                for name in ("open", "high", "low", "close")
            ),
            F.lit(1).cast("bigint").alias("quotes"),
            F.col("spread_bps").alias("spread_sum"),
            (F.col("spread_bps") < 0).cast("bigint").alias("crossed_quotes"),
            sort_key.alias("opened"),
            sort_key.alias("closed"),
        )
    )


def merge_quote_bars(parts: DataFrame) -> DataFrame:
    """Merge partial bars into one bar per book and minute. The result can be merged again."""
    return parts.groupBy(*BOOK_KEY, "minute").agg(
        F.min_by("open", "opened").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "closed").alias("close"),
        *(
            F.sum(name).alias(name)
            for name in ("quotes", "spread_sum", "crossed_quotes")
        ),
        F.min("opened").alias("opened"),
        F.max("closed").alias("closed"),
    )


def finish_quote_bars(bars: DataFrame) -> DataFrame:
    """Finalize merged bars by adding the mean spread and dropping the intermediate aggregation columns."""
    mean_spread = (F.col("spread_sum") / F.col("quotes")).alias("avg_spread_bps")
    return bars.select(
        *BOOK_KEY,
        "minute",
        "open",
        "high",
        "low",
        "close",
        "quotes",
        mean_spread,
        "crossed_quotes",
    )


def activity_parts(events: DataFrame) -> DataFrame:
    """Convert each event to a partial activity aggregate for the minute it was received, for `merge_activity`."""
    return events.select(
        *BOOK_KEY,
        F.date_trunc("minute", "recv_ts").alias("minute"),
        F.col("recv_ts").alias("first_recv_ts"),
        F.col("recv_ts").alias("last_recv_ts"),
        F.lit(1).cast("bigint").alias("events"),
        (seconds_between("event_ts", "recv_ts") > LATE_SECONDS)
        .cast("bigint")
        .alias("late_events"),
        (best_price("bids").isNull() | best_price("asks").isNull())
        .cast("bigint")
        .alias("empty_books"),
    )


def _activity_totals() -> list[Column]:
    counts = [
        F.sum(name).alias(name) for name in ("events", "late_events", "empty_books")
    ]
    return [
        F.min("first_recv_ts").alias("first_recv_ts"),
        F.max("last_recv_ts").alias("last_recv_ts"),
        *counts,
    ]


def merge_activity(parts: DataFrame) -> DataFrame:
    """Merge partial activity aggregates into one row per book and minute. The result can be merged again."""
    return parts.groupBy(*BOOK_KEY, "minute").agg(*_activity_totals())


def feed_sessions(activity: DataFrame, gap_seconds: float = 60) -> DataFrame:
    """Sessionize each book's per-minute activity, starting a new session after a gap of more than `gap_seconds`.

    Such a gap cannot occur within a minute, so a book's window needs at most 1,440 rows a day at any event volume.
    """
    if gap_seconds < 60:
        raise ValueError("Minutes of activity cannot show gaps of under 60 seconds")
    book_window = Window.partitionBy(*BOOK_KEY).orderBy("minute")
    is_new_session = (
        seconds_between(F.lag("last_recv_ts").over(book_window), "first_recv_ts")
        > gap_seconds
    )
    return (
        activity.withColumn("resumes", is_new_session)
        .withColumn(
            "session",
            F.count_if("resumes").over(
                book_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*BOOK_KEY, "session")
        .agg(*_activity_totals())
        .withColumnsRenamed(
            {"first_recv_ts": "session_start", "last_recv_ts": "session_end"}
        )
        .drop("session")
    )
