"""Order book queries. Those ending in `_stream` run a stream over all available input and return its stored output."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.conventions import BOOK_KEY
from tickframe.functions.dates import timestamp_literal
from tickframe.jobs.logs import compact_logs
from tickframe.operators import books, liquidity, quotes
from tickframe.plans.inputs import read_tables
from tickframe.sources.frames import SNAPSHOT_EXCHANGES, audit_frames, merge_feeds
from tickframe.sources.tables import read_table, stream_table
from tickframe.storage import layouts
from tickframe.storage.table import Table
from tickframe.storage.warehouse import Warehouse
from tickframe.streaming.books import record_delta_depths, run_book_pipeline
from tickframe.streaming.consumers import (
    ORDER_SENSITIVE_CONSUMERS,
    consume_events,
    log_events,
)

_FILES_PER_BATCH = 1000
_DEPTH_COLUMNS = ("arrival", *BOOK_KEY, "bids", "asks", "bid_levels", "ask_levels")


def _read_batch_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "frames", "subscriptions")


def _read_stream_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        stream_table(spark, data_dir, "frames"),
        read_table(spark, data_dir, "subscriptions"),
    ]


def _run_consumer(
    spark: SparkSession, data_dir: str, consumer: str, table: Table
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    # Input files are unordered, so order-sensitive consumers read them in one micro-batch and commit by range.
    events = stream_table(
        spark,
        data_dir,
        "book_events",
        None if consumer in ORDER_SENSITIVE_CONSUMERS else _FILES_PER_BATCH,
    )
    consume_events(warehouse, events, consumer).awaitTermination()
    return warehouse.read(table).drop("stream")


def frames_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode frames from all exchanges into a single feed of book updates with normalized symbols."""
    return merge_feeds(*_read_batch_inputs(spark, data_dir)).drop("raw")


def frame_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and dropped frames per exchange, broken down by drop reason."""
    return audit_frames(*_read_batch_inputs(spark, data_dir))


def snapshot_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted top book levels for each message from exchanges that send full snapshots."""
    return books.apply_book_snapshots(
        merge_feeds(*_read_batch_inputs(spark, data_dir), SNAPSHOT_EXCHANGES)
    ).select(*_DEPTH_COLUMNS)


def full_book_at_instant(
    spark: SparkSession, data_dir: str, at: datetime = datetime(2025, 7, 1, 0, 30)
) -> DataFrame:
    """Reconstruct every order book at full depth as of the given timestamp."""
    frames, subscriptions = _read_batch_inputs(spark, data_dir)
    return books.active_levels(
        merge_feeds(
            frames.filter(F.col("recv_ts") <= timestamp_literal(at)), subscriptions
        )
    )


def orderbook_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full live pipeline, including archiving and monitoring, and return quotes with subscribed symbols."""
    warehouse = Warehouse.scratch(spark)
    run_book_pipeline(
        warehouse, *_read_stream_inputs(spark, data_dir)
    ).awaitTermination()
    id_columns = (
        "event_no AS arrival",
        "exchange",
        "subscribed_symbol AS symbol",
        "ts",
        "seq",
    )
    return warehouse.read(layouts.QUOTES).selectExpr(
        *id_columns, "best_bid", "best_ask", "mid_price", "spread_bps"
    )


def delta_books_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top book levels after each message from exchanges that send deltas."""
    warehouse = Warehouse.scratch(spark)
    record_delta_depths(
        warehouse, *_read_stream_inputs(spark, data_dir)
    ).awaitTermination()
    return warehouse.read(layouts.BOOK_DEPTHS).select(*_DEPTH_COLUMNS)


def quote_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream book events into quote rows with normalized symbols, region, best prices, mid price and spread."""
    return _run_consumer(spark, data_dir, "quotes", layouts.QUOTES).drop(
        "subscribed_symbol"
    )


def event_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive book events as JSON, then read them back and compute totals per book and day."""
    return quotes.event_totals(
        _run_consumer(spark, data_dir, "archive", layouts.EVENT_ARCHIVE)
    )


def update_interval_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time since the previous update and the best prices for each slower-updating book."""
    return _run_consumer(spark, data_dir, "intervals", layouts.UPDATE_INTERVALS)


def quote_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each book's mid price and spread into one-minute bars by exchange time."""
    return quotes.finish_quote_bars(
        _run_consumer(spark, data_dir, "bars", layouts.QUOTE_BARS)
    )


def feed_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each book's feed, splitting on outages and reconnects."""
    return quotes.feed_sessions(
        _run_consumer(spark, data_dir, "activity", layouts.FEED_ACTIVITY)
    )


def cross_venue_best_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best bid and ask across exchanges at each event, flagging crossed markets."""
    return quotes.cross_venue_best_quotes(read_table(spark, data_dir, "book_events"))


def regional_implied_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exchange rate implied by each KRW quote and the latest USD quote for the same coin."""
    return quotes.regional_implied_rate(read_table(spark, data_dir, "book_events"))


def spread_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spread and feed latency quantiles per exchange and book."""
    return quotes.spread_latency_quantiles(read_table(spark, data_dir, "book_events"))


def depth_fill_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fill rate and cost of market orders of 1, 10 and 100 units in each book."""
    return liquidity.fill_costs(read_table(spark, data_dir, "book_events"))


def quote_log_compaction(
    spark: SparkSession,
    data_dir: str,
    run_date: date = date(2025, 6, 27),
    batches: int = 4,
) -> DataFrame:
    """Write the quote table and archive in batches, compact completed days, and return per-day statistics."""
    warehouse = Warehouse.scratch(spark)
    batch_size = read_table(spark, data_dir, "book_events").count() // batches + 1
    log_events(
        warehouse,
        stream_table(spark, data_dir, "book_events"),
        rows_per_commit=batch_size,
    ).awaitTermination()
    report = compact_logs(warehouse, run_date).rows

    quote_log = warehouse.read(layouts.QUOTES).selectExpr(
        "'quotes' AS log", "ts", "event_no", "raw_json", "best_bid"
    )
    archive = warehouse.read(layouts.EVENT_ARCHIVE)
    events = quote_log.union(
        archive.selectExpr(
            "'archive'", "recv_ts", "event_no", "raw", "get(bids, 0).price"
        )
    )
    totals = events.groupBy("log", F.to_date("ts").alias("day")).agg(
        F.count("*").alias("events"),
        F.count_distinct("event_no").alias("distinct_events"),
        F.min("event_no").alias("first_event_no"),
        F.max("event_no").alias("last_event_no"),
        F.sum(F.octet_length("raw_json")).alias("raw_bytes"),
        F.zeroifnull(F.sum("best_bid")).alias("bid_sum"),
    )
    return report.join(totals, ["log", "day"]).select(
        *report.columns[:3], *totals.columns[2:], *report.columns[3:]
    )
