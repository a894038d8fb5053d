"""Consumers of published order book events. Any combination of them can share one stream."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe.conventions import BOOK_KEY
from tickframe.operators import quotes
from tickframe.session import run_in_parallel, repartition_small_scan
from tickframe.storage import layouts
from tickframe.storage.warehouse import Warehouse
from tickframe.streaming.runner import (
    BatchContext,
    BatchHandler,
    StateSpec,
    start_stream,
)

# These exchanges update too frequently for a human-readable monitor.
FAST_EXCHANGES = ("binance", "okx")

_LAST_SEEN_STATE = StateSpec(
    "last_seen", "exchange string, symbol string, last_recv_ts timestamp"
)


def write_quotes(batch: BatchContext, events: DataFrame) -> None:
    """Write one quote row per event, partitioned by the date of its exchange timestamp, however late it arrives."""
    batch.append(layouts.QUOTES, quotes.quote_rows(events))


def archive_events(batch: BatchContext, events: DataFrame) -> None:
    """Archive each full event as one line of JSON."""
    batch.append(layouts.EVENT_ARCHIVE, events)


def monitor_intervals(batch: BatchContext, events: DataFrame) -> None:
    """Record the time since each book's previous update, excluding `FAST_EXCHANGES`."""
    monitored_events = events.filter(~F.col("exchange").isin(*FAST_EXCHANGES))
    previous_state = batch.inherited(_LAST_SEEN_STATE)
    next_state = monitored_events.groupBy(*BOOK_KEY).agg(
        F.max_by("recv_ts", "event_no").alias("last_recv_ts")
    )
    if previous_state is not None:
        next_state = next_state.unionByName(
            previous_state.join(next_state, list(BOOK_KEY), "left_anti")
        )
    run_in_parallel(
        events.sparkSession,
        lambda: batch.append(
            layouts.UPDATE_INTERVALS,
            quotes.update_intervals(monitored_events, previous_state),
        ),
        lambda: batch.hand_on(_LAST_SEEN_STATE, next_state),
    )


def build_quote_bars(batch: BatchContext, events: DataFrame) -> None:
    """Maintain one-minute bars of mid price and spread. A late event updates the bar for its event time."""
    batch.merge(
        layouts.QUOTE_BARS, quotes.quote_bar_parts(events), quotes.merge_quote_bars
    )


def track_activity(batch: BatchContext, events: DataFrame) -> None:
    """Maintain per-minute activity for each book, which `feed_sessions` uses to detect outages."""
    batch.merge(
        layouts.FEED_ACTIVITY, quotes.activity_parts(events), quotes.merge_activity
    )


CONSUMERS: dict[str, BatchHandler] = {
    "quotes": write_quotes,
    "archive": archive_events,
    "intervals": monitor_intervals,
    "bars": build_quote_bars,
    "activity": track_activity,
}

# Consumers that require batches in publication order. The others are order-independent.
ORDER_SENSITIVE_CONSUMERS = ("intervals",)

_FULL_EVENT_CONSUMERS = ("quotes", "archive")


def fan_out(consumers: Sequence[str], batch: BatchContext, events: DataFrame) -> None:
    """Run the named consumers in parallel on the same events."""
    run_in_parallel(
        events.sparkSession,
        *(partial(CONSUMERS[name], batch, events) for name in consumers),
    )


def consume_events(
    warehouse: Warehouse, events: DataFrame, consumer: str, every: str | None = None
) -> StreamingQuery:
    """Stream book events to a single consumer."""
    needs_full_events = consumer in _FULL_EVENT_CONSUMERS
    if not needs_full_events:
        # Column pruning in a batch handler is not pushed down to the stream's scan, so drop unused data up front.
        events = events.drop("raw").withColumns(
            {side: F.slice(side, 1, 1) for side in ("bids", "asks")}
        )

    def process_batch(batch: BatchContext, batch_df: DataFrame) -> None:
        CONSUMERS[consumer](
            batch,
            (
                repartition_small_scan(batch_df, "event_no")
                if needs_full_events
                else batch_df
            ),
        )

    order_column = "event_no" if consumer in ORDER_SENSITIVE_CONSUMERS else None
    return start_stream(
        warehouse, f"{consumer}_stream", events, process_batch, every, order_column
    )


def log_events(
    warehouse: Warehouse,
    events: DataFrame,
    every: str | None = None,
    rows_per_commit: int | None = None,
) -> StreamingQuery:
    """Write one stream of book events to both the quote table and the archive, committing one range at a time."""
    handler = partial(fan_out, _FULL_EVENT_CONSUMERS)
    return start_stream(
        warehouse, "log_stream", events, handler, every, "event_no", rows_per_commit
    )
