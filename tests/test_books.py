"""Tests that order book reconstruction matches a dictionary-based reference replay."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, connect_duckdb, make_df, collect_tuples
from tickframe.functions.books import LEVELS_TYPE
from tickframe.operators import books, quotes
from tickframe.plans import sql
from tickframe.sources.tables import read_table

UPDATES_SCHEMA = f"arrival bigint, exchange string, symbol string, kind string, bids {LEVELS_TYPE}, asks {LEVELS_TYPE}"
DEPTH = 3


def make_updates(count: int = 500) -> list[dict]:
    """Generate a skewed feed in which one order book receives most of the updates."""
    rng = random.Random(0)

    def make_levels() -> list[dict]:
        levels = range(rng.choice([0, 1, 1, 2, 6]))
        return [
            {"price": float(rng.randrange(25)), "size": float(rng.randrange(4))}
            for _ in levels
        ]

    return [
        {
            "arrival": arrival,
            "exchange": "venue",
            "symbol": rng.choice(["BUSY"] * 15 + ["CALM"] * 4 + [f"RARE{arrival % 5}"]),
            "kind": "reset" if rng.random() < 0.03 else "delta",
            "bids": make_levels(),
            "asks": make_levels(),
        }
        for arrival in sorted(
            rng.sample([*range(-300, 300), *range(2000, 2200)], count)
        )
    ]


def replay(updates: list[dict]) -> tuple[list[tuple], list[tuple]]:
    """Return a snapshot of the top `DEPTH` levels after each delta, and the final full-depth book for each symbol."""
    state = defaultdict(lambda: ({}, {}))
    snapshots = []

    def get_sorted_levels(symbol: str, depth: int | None) -> list[list[dict]]:
        return [
            [
                {"price": price, "size": side[price]}
                for price in sorted(side, reverse=is_bid)[:depth]
            ]
            for side, is_bid in zip(state[symbol], (True, False))
        ]

    for update in updates:
        for side, levels in zip(
            state[update["symbol"]], (update["bids"], update["asks"])
        ):
            if update["kind"] == "reset":
                side.clear()
            for level in levels:
                side[level["price"]] = level["size"]
                if update["kind"] == "delta" and not level["size"]:
                    del side[level["price"]]
        if update["kind"] == "delta":
            snapshots.append(
                (
                    update["arrival"],
                    *get_sorted_levels(update["symbol"], DEPTH),
                    *map(len, state[update["symbol"]]),
                )
            )
    return snapshots, [
        (symbol, *get_sorted_levels(symbol, None)) for symbol in sorted(state)
    ]


def split(replayed_df) -> tuple[list[tuple], list[tuple]]:
    table = replayed_df.toArrow()
    is_delta = table["kind"].to_numpy() == "delta"
    snapshots = collect_tuples(
        table.filter(is_delta), "arrival", "bids", "asks", "bid_levels", "ask_levels"
    )
    return snapshots, collect_tuples(table.filter(~is_delta), "symbol", "bids", "asks")


@pytest.mark.parametrize("segment_updates", [1, 9, 150, 10_000])
def test_replay_does_not_depend_on_segment_size(spark, settings, segment_updates):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    updates = make_updates()
    replayed_df = books.apply_book_deltas(
        make_df(spark, UPDATES_SCHEMA, updates[::-1]), None, DEPTH, segment_updates
    )
    assert split(replayed_df) == replay(updates)


def test_replay_handles_large_batch(spark):
    updates = [
        {**update, "arrival": arrival}
        for arrival, update in enumerate(make_updates() * 9)
    ]
    assert split(
        books.apply_book_deltas(make_df(spark, UPDATES_SCHEMA, updates), None, DEPTH)
    ) == replay(updates)


def test_segments_stay_below_twice_target_size_with_skewed_arrivals(spark, monkeypatch):
    arrivals = [*range(5000), *range(10**6, 10**6 + 15_000, 3), 10**15]
    base_update = {
        "exchange": "venue",
        "symbol": "BUSY",
        "kind": "delta",
        "bids": [],
        "asks": [],
    }
    original_in_segments = books._in_segments
    captured_dfs = []
    monkeypatch.setattr(
        books,
        "_in_segments",
        lambda *args: captured_dfs.append(original_in_segments(*args))
        or captured_dfs[0],
    )
    books.apply_book_deltas(
        make_df(
            spark, UPDATES_SCHEMA, [{"arrival": n, **base_update} for n in arrivals]
        ),
        segment_updates=1000,
    )
    sizes = [
        size
        for _, size in captured_dfs[0]
        .filter("kind = 'delta'")
        .groupBy("segment")
        .count()
        .collect()
    ]
    assert sum(sizes) == len(arrivals) and max(sizes) < 2000


@pytest.mark.parametrize("segment_updates", [5, 10_000])
def test_replay_resumes_from_closing_books(spark, segment_updates):
    updates = make_updates()
    first_replay_df = books.apply_book_deltas(
        make_df(spark, UPDATES_SCHEMA, updates[:470]), None, DEPTH, segment_updates
    )
    closing_books = (
        first_replay_df.filter(F.col("kind") == books.CLOSING)
        .select("exchange", "symbol", "bids", "asks")
        .toArrow()
    )
    remaining_df = make_df(spark, UPDATES_SCHEMA, updates[470:])
    resumed_snapshots, final_books = split(
        books.apply_book_deltas(
            remaining_df, spark.createDataFrame(closing_books), DEPTH, segment_updates
        )
    )
    assert (split(first_replay_df)[0] + resumed_snapshots, final_books) == replay(
        updates
    )


def test_active_levels_match_final_book_state(spark):
    updates = make_updates()
    expected = [
        (symbol, side, rank, level["price"], level["size"])
        for symbol, bids, asks in replay(updates)[1]
        for side, levels in (("ask", asks), ("bid", bids))
        for rank, level in enumerate(levels, start=1)
    ]
    active_levels_df = books.active_levels(
        make_df(spark, UPDATES_SCHEMA, updates).repartition(4)
    )
    assert (
        collect_tuples(active_levels_df, "symbol", "side", "level", "price", "size")
        == expected
    )


@pytest.mark.parametrize("span", [1, 9000])
@pytest.mark.parametrize("name", ["cross_venue_best_quotes", "regional_implied_rate"])
def test_active_quotes_carry_forward_across_short_spans(spark, awkward_dir, name, span):
    result_df = getattr(quotes, name)(
        read_table(spark, awkward_dir, "book_events"), span=span
    )
    assert_same_rows(
        result_df, connect_duckdb(awkward_dir).sql(sql.statement(name)).to_arrow_table()
    )
