"""Streaming results match a single batch run, regardless of micro-batch boundaries, restarts and replays."""

import gzip
import json
import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import awkward
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    corrupt_parquet_files,
    connect_duckdb,
    local_path,
    collect_tuples,
    make_response,
)
from tickframe.jobs.logs import compact_logs
from tickframe.operators import quotes
from tickframe.operators.bars import deduplicate_bars
from tickframe.plans import sql
from tickframe.sources.tables import read_table, stream_table
from tickframe.storage import layouts
from tickframe.storage.warehouse import Warehouse
from tickframe.streaming import consumers, runner
from tickframe.streaming.alerts import watch_fetches
from tickframe.streaming.books import record_delta_depths, run_book_pipeline


class FileFeed:
    """A landing folder that receives a table's rows in three files, one at a time."""

    def __init__(
        self, warehouse: Warehouse, folder: Path, table: str, rows: list[dict]
    ):
        self.warehouse = warehouse
        self.folder = folder
        self.table = table
        chunk_size = len(rows) // 3
        self.files = iter(
            enumerate(
                [
                    rows[:chunk_size],
                    rows[chunk_size : 2 * chunk_size],
                    rows[2 * chunk_size :],
                ],
                start=1,
            )
        )
        (folder / f"{table}.parquet").mkdir()

    def land(self) -> None:
        file_number, rows = next(self.files)
        path = self.folder / f"{self.table}.parquet" / f"{file_number}.parquet"
        staging_path = self.folder / path.name
        pq.write_table(make_arrow_table(self.table, rows[::-1]), staging_path)
        os.utime(staging_path, (file_number, file_number))
        staging_path.rename(path)

    def source(self):
        return stream_table(
            self.warehouse.spark, str(self.folder), self.table, files_per_batch=1
        )

    def forget_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash just after a batch wrote all its output."""
        commit = max(
            local_path(self.warehouse.folder("checkpoints")).glob("*/commits/[0-9]")
        )
        commit.unlink()
        commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)

    def run_with_repeats(self, start_query) -> None:
        """Run three micro-batches, replaying the first two. Each restart is a new run on the same warehouse."""
        for is_last in (False, False, True):
            self.land()
            start_query(
                Warehouse(self.warehouse.spark, self.warehouse.name), self.source()
            ).awaitTermination()
            if not is_last:
                self.forget_last_commit()


@pytest.fixture
def expected(awkward_dir):
    return (
        lambda name: connect_duckdb(awkward_dir)
        .sql(sql.statement(name))
        .to_arrow_table()
    )


@pytest.mark.parametrize(
    ("consumer", "table", "finish", "query"),
    [
        ("quotes", layouts.QUOTES, lambda rows: rows, "quote_table_stream"),
        ("archive", layouts.EVENT_ARCHIVE, quotes.event_totals, "event_archive_stream"),
        (
            "intervals",
            layouts.UPDATE_INTERVALS,
            lambda rows: rows,
            "update_interval_stream",
        ),
        ("bars", layouts.QUOTE_BARS, quotes.finish_quote_bars, "quote_bars_stream"),
        (
            "activity",
            layouts.FEED_ACTIVITY,
            quotes.feed_sessions,
            "feed_sessions_stream",
        ),
    ],
)
def test_consumers_process_each_event_exactly_once(
    warehouse, tmp_path, expected, consumer, table, finish, query
):
    feed = FileFeed(warehouse, tmp_path, "book_events", awkward.book_events())
    feed.run_with_repeats(
        lambda run_warehouse, events: consumers.consume_events(
            run_warehouse, events, consumer
        )
    )
    assert_same_rows(finish(warehouse.read(table)), expected(query))


def test_archive_and_quotes_preserve_full_events(spark, warehouse, awkward_dir):
    source = stream_table(spark, awkward_dir, "book_events")
    for consumer in ("archive", "quotes"):
        consumers.consume_events(warehouse, source, consumer).awaitTermination()
    events = awkward.book_events()
    assert collect_tuples(
        warehouse.read(layouts.EVENT_ARCHIVE).drop("stream")
    ) == collect_tuples(make_arrow_table("book_events", events))
    files = local_path(warehouse.location).glob("event_archive/*/*/*.json.gz")
    texts = [gzip.decompress(file.read_bytes()).decode("utf-8") for file in files]
    assert len(
        [json.loads(line) for text in texts for line in text.splitlines()]
    ) == len(events)
    depths = [
        json.loads(text)
        for _, text in collect_tuples(
            warehouse.read(layouts.QUOTES), "event_no", "depth_json"
        )
    ]
    assert depths == [
        {"bids": event["bids"], "asks": event["asks"]} for event in events
    ]


def test_archive_compresses_json_lines(spark, warehouse):
    events = [awkward.book_events()[0]] * 500
    events_df = spark.createDataFrame(make_arrow_table("book_events", events)).coalesce(
        1
    )
    batch = runner.BatchContext(warehouse, "archive_stream", 0, may_repeat=False)
    consumers.archive_events(
        batch, events_df.withColumn("event_no", F.monotonically_increasing_id())
    )
    (file,) = local_path(warehouse.location).glob("event_archive/*/*/part-*")
    lines = gzip.decompress(file.read_bytes())
    assert [json.loads(line)["event_no"] for line in lines.splitlines()] == list(
        range(500)
    )
    assert file.stat().st_size < len(lines) / 5


def test_books_resume_at_full_depth(spark, warehouse, tmp_path, awkward_dir, expected):
    subscriptions = read_table(spark, awkward_dir, "subscriptions")
    feed = FileFeed(warehouse, tmp_path, "frames", awkward.frames())
    feed.run_with_repeats(
        lambda run_warehouse, frames: record_delta_depths(
            run_warehouse, frames, subscriptions
        )
    )
    assert_same_rows(
        warehouse.read(layouts.BOOK_DEPTHS), expected("delta_books_stream")
    )
    versions = local_path(warehouse.location).glob("depth_stream_open_books/batch_id=*")
    assert sorted(folder.name for folder in versions) == ["batch_id=1", "batch_id=2"]


def test_outputs_are_consistent_after_consumer_failure(
    spark, warehouse, tmp_path, awkward_dir, expected, monkeypatch
):
    def start_pipeline():
        return run_book_pipeline(
            warehouse, feed.source(), read_table(spark, awkward_dir, "subscriptions")
        )

    def failing_archive(batch, events):
        consumers.archive_events(
            batch,
            events if batch.id == 0 else events.filter(F.col("exchange") == "bybit"),
        )
        if batch.id == 1:
            raise OSError("a failure that is made up for the test")

    feed = FileFeed(warehouse, tmp_path, "frames", awkward.frames())
    for _ in range(3):
        feed.land()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setitem(consumers.CONSUMERS, "archive", failing_archive)
        start_pipeline().awaitTermination()
    start_pipeline().awaitTermination()

    quotes_df = warehouse.read(layouts.QUOTES)
    archive_df = warehouse.read(layouts.EVENT_ARCHIVE)
    subscribed_quotes_df = quotes_df.withColumns(
        {"arrival": F.col("event_no"), "symbol": F.col("subscribed_symbol")}
    )
    assert_same_rows(subscribed_quotes_df, expected("orderbook_stream"))
    assert_same_rows(quotes.quote_rows(archive_df), quotes_df)
    slow_exchange_df = archive_df.filter(
        ~F.col("exchange").isin(*consumers.FAST_EXCHANGES)
    )
    assert_same_rows(
        warehouse.read(layouts.UPDATE_INTERVALS),
        quotes.update_intervals(slow_exchange_df),
    )


def test_unordered_backlog_is_committed_in_ranges(
    spark, warehouse, awkward_dir, expected, monkeypatch
):
    session = spark.newSession()
    original_append = runner.BatchContext.append
    batch_ids = []
    session.conf.set(
        runner.ROWS_PER_COMMIT_SETTING, len(expected("delta_books_stream")) // 2
    )

    def fail_once_on_second_range(batch, table, rows):
        original_append(batch, table, rows)
        batch_ids.append(batch.id)
        if batch_ids == [0, 1]:
            raise OSError("a failure that is made up for the test")

    def run_stream():
        tables = stream_table(session, awkward_dir, "frames"), read_table(
            session, awkward_dir, "subscriptions"
        )
        record_delta_depths(
            Warehouse(session, warehouse.name), *tables
        ).awaitTermination()

    monkeypatch.setattr(runner.BatchContext, "append", fail_once_on_second_range)
    with pytest.raises(StreamingQueryException, match="made up"):
        run_stream()
    run_stream()
    assert batch_ids == [0, 1, 1, 2, 3]
    assert_same_rows(
        warehouse.read(layouts.BOOK_DEPTHS), expected("delta_books_stream")
    )


@pytest.mark.parametrize(
    ("consumer", "table"),
    [
        ("quotes", layouts.QUOTES),
        ("archive", layouts.EVENT_ARCHIVE),
        ("activity", layouts.FEED_ACTIVITY),
    ],
)
def test_two_streams_with_the_same_event_numbers_share_a_table(
    spark, warehouse, awkward_dir, consumer, table
):
    events = read_table(spark, awkward_dir, "book_events")

    def run_consumer(stream: str) -> list[tuple]:
        consumers.CONSUMERS[consumer](
            runner.BatchContext(Warehouse(spark, warehouse.name), stream, 0, True),
            events,
        )
        return collect_tuples(
            warehouse.read(table).filter(F.col("stream") == stream).drop("stream")
        )

    assert (
        run_consumer("first") == run_consumer("second") == run_consumer("first") != []
    )


def test_running_stream_processes_new_files(warehouse, tmp_path, expected):
    feed = FileFeed(warehouse, tmp_path, "book_events", awkward.book_events())
    query = consumers.consume_events(
        warehouse, feed.source(), "intervals", every="100 milliseconds"
    )
    try:
        for _ in range(3):
            feed.land()
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        warehouse.read(layouts.UPDATE_INTERVALS), expected("update_interval_stream")
    )


def test_alerts_stay_open_across_batches_and_replays(warehouse, tmp_path):
    calls = [
        *[("A", 429, "[1]"), ("B", 200, "[1]"), ("C", 200, "[]")],
        *[("A", None, None), ("B", 402, "[1]"), ("B", 200, "[{}]")],
        *[("A", 200, "[1]"), ("A", 200, "[1"), ("A", 500, "[1]")],
    ]
    rows = [
        make_response(
            n << 17,
            symbol,
            "profile",
            body,
            status_code=status,
            timeframe=None,
            fetched_at=at(f"2025-07-0{n}"),
        )
        for n, (symbol, status, body) in enumerate(calls, start=1)
    ]
    FileFeed(warehouse, tmp_path, "payloads", rows).run_with_repeats(watch_fetches)
    assert collect_tuples(
        warehouse.read(layouts.FETCH_ALERTS).drop("endpoint", "timeframe", "stream")
    ) == [
        (1 << 17, "A", at("2025-07-01"), 2, "timeout", 7 << 17, at("2025-07-07")),
        (3 << 17, "C", at("2025-07-03"), 1, "no_data", None, None),
        (
            5 << 17,
            "B",
            at("2025-07-05"),
            1,
            "payment_required",
            6 << 17,
            at("2025-07-06"),
        ),
        (8 << 17, "A", at("2025-07-08"), 2, "http_error", None, None),
    ]


def test_closed_day_compaction_handles_failures_replays_and_late_events(
    spark, warehouse, tmp_path, monkeypatch
):
    def reopen_warehouse() -> Warehouse:
        return Warehouse(spark, warehouse.name)

    def run_log_compaction(
        run_warehouse: Warehouse, events_per_file: int = 250
    ) -> set[tuple]:
        day_stats = compact_logs(
            run_warehouse, date(2025, 6, 27), events_per_file=events_per_file
        ).rows
        return set(collect_tuples(day_stats, "closed", "files_before", "files_after"))

    def fail_after_old_files_removed(source: str, target: str) -> None:
        if "_staging" in source:
            raise OSError("a failure that is made up for the test")
        Warehouse._move(warehouse, source, target)

    timestamps = (
        dict.fromkeys(("event_ts", "recv_ts"), at(f"2025-06-{26 + (n % 4 == 0)} 12:00"))
        for n in range(600)
    )
    events = [
        event | overrides for event, overrides in zip(awkward.book_events(), timestamps)
    ]
    feed = FileFeed(warehouse, tmp_path, "book_events", events)
    failing_warehouse = reopen_warehouse()
    for _ in range(2):
        feed.land()
    consumers.log_events(reopen_warehouse(), feed.source()).awaitTermination()
    open_day_files = set(local_path(warehouse.location).glob("*/*/day=2025-06-27/*"))
    quotes_before = collect_tuples(reopen_warehouse().read(layouts.QUOTES))

    monkeypatch.setattr(failing_warehouse, "_move", fail_after_old_files_removed)
    with pytest.raises(OSError, match="made up"):
        run_log_compaction(failing_warehouse, events_per_file=300)
    assert run_log_compaction(reopen_warehouse()) == {(True, 1, 1), (False, 2, 2)}
    assert collect_tuples(
        reopen_warehouse().read(layouts.QUOTES)
    ) == quotes_before and all(file.exists() for file in open_day_files)

    feed.forget_last_commit()
    feed.land()
    consumers.log_events(reopen_warehouse(), feed.source()).awaitTermination()
    assert run_log_compaction(reopen_warehouse(), events_per_file=450) == {
        (True, 2, 1),
        (False, 3, 3),
    }
    assert collect_tuples(
        reopen_warehouse().read(layouts.EVENT_ARCHIVE).drop("stream")
    ) == collect_tuples(make_arrow_table("book_events", events))


def test_large_partition_is_compacted_into_ranges_and_not_reread(spark, warehouse):
    def run_log_compaction() -> tuple:
        return tuple(
            compact_logs(
                warehouse, date(2025, 6, 27), events_per_file=400
            ).facts.values()
        )

    quotes_df = spark.range(0, 1000, numPartitions=9).selectExpr(
        "id * 7 % 1000 AS event_no", "DATE '2025-06-26' AS ts"
    )
    runner.BatchContext(warehouse, "live", 0, False).append(layouts.QUOTES, quotes_df)
    assert run_log_compaction() == (9, 3)
    files = sorted(local_path(warehouse.location).glob("quotes/*/*/*.parquet"))
    assert [
        n for file in files for n in pq.ParquetFile(file).read()["event_no"].to_pylist()
    ] == list(range(1000))
    corrupt_parquet_files(warehouse, "quotes")
    assert run_log_compaction() == (3, 3)
