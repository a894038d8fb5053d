"""Maintain live order books from a stream of raw frames, which must be delivered in arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe.functions.books import LEVELS_TYPE
from tickframe.operators.books import CLOSING, apply_book_deltas, apply_book_snapshots
from tickframe.session import cached, run_in_parallel, repartition_small_scan
from tickframe.sources.frames import DELTA_EXCHANGES, EXCHANGES, merge_feeds
from tickframe.storage.layouts import BOOK_DEPTHS
from tickframe.storage.warehouse import Warehouse
from tickframe.streaming.consumers import fan_out
from tickframe.streaming.runner import (
    BatchContext,
    BatchHandler,
    StateSpec,
    start_stream,
)

DEFAULT_CONSUMERS = ("quotes", "archive", "intervals")

# Delta-based books are stored at full depth because deeper levels become visible when better ones are removed.
_OPEN_BOOKS_STATE = StateSpec(
    "open_books",
    f"exchange string, symbol string, bids {LEVELS_TYPE}, asks {LEVELS_TYPE}",
)


def _rebuild_books(updates: DataFrame, initial_books: DataFrame | None) -> DataFrame:
    return apply_book_deltas(updates, initial_books).unionByName(
        apply_book_snapshots(updates)
    )


def _make_book_handler(
    subscriptions: DataFrame, exchanges: Sequence[str], publish: BatchHandler
) -> BatchHandler:
    """Build a batch handler for frames that passes the book state after each snapshot and delta to `publish`."""

    def process_batch(batch: BatchContext, frames: DataFrame) -> None:
        with (
            cached(
                merge_feeds(
                    repartition_small_scan(frames, "arrival"), subscriptions, exchanges
                )
            ) as updates,
            cached(
                _rebuild_books(updates, batch.inherited(_OPEN_BOOKS_STATE))
            ) as rebuilt_df,
        ):
            # Materialize the books, then unpersist the updates to avoid caching every message twice.
            rebuilt_df.count()
            updates.unpersist()
            books = rebuilt_df.filter(F.col("kind") != CLOSING)
            final_books = rebuilt_df.filter(F.col("kind") == CLOSING)
            run_in_parallel(
                frames.sparkSession,
                lambda: publish(batch, books),
                lambda: batch.hand_on(_OPEN_BOOKS_STATE, final_books),
            )

    return process_batch


def run_book_pipeline(
    warehouse: Warehouse,
    frames: DataFrame,
    subscriptions: DataFrame,
    consumers: Sequence[str] = DEFAULT_CONSUMERS,
    every: str | None = None,
) -> StreamingQuery:
    """Decode all exchange feeds, maintain their books, and publish each change as an event to the named consumers."""

    def publish(batch: BatchContext, books: DataFrame) -> None:
        fan_out(consumers, batch, books.withColumnRenamed("arrival", "event_no"))

    handler = _make_book_handler(subscriptions, EXCHANGES, publish)
    return start_stream(
        warehouse, "book_stream", frames, handler, every, order="arrival"
    )


def record_delta_depths(
    warehouse: Warehouse,
    frames: DataFrame,
    subscriptions: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Store the visible book depth after each message from exchanges that send only deltas."""

    def publish(batch: BatchContext, books: DataFrame) -> None:
        batch.append(BOOK_DEPTHS, books)

    delta_frames = frames.filter(F.col("exchange").isin(*DELTA_EXCHANGES))
    handler = _make_book_handler(subscriptions, DELTA_EXCHANGES, publish)
    return start_stream(
        warehouse, "depth_stream", delta_frames, handler, every, order="arrival"
    )
