"""Rebuild order books from decoded updates.

A snapshot or reset replaces a book and keeps levels of size 0. A delta upserts each level that it lists, and size 0
deletes the level. Updates are applied in arrival order, including late and duplicate ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.conventions import BOOK_KEY, BOOK_DEPTH
from tickframe.functions.books import deduplicate_levels, empty_levels
from tickframe.operators.arrays import to_numpy
from tickframe.operators.ladders import Ladder
from tickframe.session import broadcast_if_small, get_target_parallelism
from tickframe.sources.frames import DELTA, RESET, SNAPSHOT

# The `kind` of the row that holds a book's full depth after its last update.
CLOSING = "closing"

# Books with more updates than this are split into segments of about this size and replayed in parallel.
SEGMENT_UPDATES = 100_000

# Number of updates needed to justify the overhead of another replay task.
_TASK_UPDATES = 5000

# Sentinel arrival numbers that sort first and last within a segment.
_BEFORE_ALL, _AFTER_ALL = -(2**63), 2**63 - 1

# Sentinel `side` in `_net_changes` for the row that records when a book was last replaced.
_CLEARED = "cleared"


def apply_book_snapshots(updates: DataFrame, depth: int = BOOK_DEPTH) -> DataFrame:
    """Return each snapshot's best `depth` levels per side and its level counts before truncation. Does not shuffle."""
    snapshots = updates.filter(F.col("kind") == SNAPSHOT)
    return book_depth(
        snapshots.withColumns(
            {side: deduplicate_levels(F.col(side)) for side in ("bids", "asks")}
        ),
        depth,
    )


def book_depth(books: DataFrame, depth: int = BOOK_DEPTH) -> DataFrame:
    """Count each side's levels, sort them best price first and truncate to `depth`."""
    return books.withColumns(
        {
            "bids": F.slice(F.sort_array("bids", asc=False), 1, depth),
            "asks": F.slice(F.sort_array("asks"), 1, depth),
            "bid_levels": F.size("bids"),
            "ask_levels": F.size("asks"),
        }
    )


def _net_changes(updates: DataFrame, *groups: str) -> DataFrame:
    """Return each level's latest `size` (null if deleted) and arrival number (`set_by`), per book and `groups`."""
    reset_marker = F.when(
        F.col("kind") != DELTA,
        F.array(F.struct(F.lit(0.0).alias("price"), F.lit(0.0).alias("size"))),
    )
    sides = {
        "bid": deduplicate_levels(F.col("bids")),
        "ask": deduplicate_levels(F.col("asks")),
        _CLEARED: reset_marker,
    }
    side_structs = [
        F.struct(F.lit(side).alias("side"), levels.alias("levels"))
        for side, levels in sides.items()
    ]
    size = F.when((F.col("kind") != DELTA) | (F.col("size") != 0), F.col("size"))
    return (
        updates.select("*", F.inline(F.array(*side_structs)))
        .select("*", F.inline("levels"))
        .groupBy(*BOOK_KEY, *groups, "side", "price")
        .agg(F.max_by(size, "arrival").alias("size"), F.max("arrival").alias("set_by"))
    )


def _is_active_level() -> Column:
    """Return a predicate for levels that were neither deleted nor set before the book's last reset (`cleared`)."""
    is_level = (F.col("side") != _CLEARED) & F.col("size").isNotNull()
    return is_level & (
        F.col("cleared").isNull() | (F.col("set_by") >= F.col("cleared"))
    )


def active_levels(updates: DataFrame) -> DataFrame:
    """Return each book's active levels after all `updates`, ranked best price first, with cumulative size.

    No replay is needed. Each task pre-aggregates its updates to the latest change per price, so it shuffles only
    one row per price, even for the highest-volume book.
    """
    side, price = F.col("side"), F.col("price")
    last_reset = F.max(F.when(side == _CLEARED, F.col("set_by"))).over(
        Window.partitionBy(*BOOK_KEY)
    )
    price_window = Window.partitionBy(*BOOK_KEY, "side").orderBy(
        F.when(side == "bid", -price).otherwise(price)
    )
    return (
        _net_changes(updates)
        .withColumn("cleared", last_reset)
        .filter(_is_active_level())
        .select(
            *BOOK_KEY,
            "side",
            F.row_number().over(price_window).alias("level"),
            "price",
            "size",
            "set_by",
            F.sum("size")
            .over(price_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("cumulative_size"),
        )
    )


def apply_book_deltas(
    updates: DataFrame,
    initial_books: DataFrame | None = None,
    depth: int = BOOK_DEPTH,
    segment_updates: int = SEGMENT_UPDATES,
) -> DataFrame:
    """Replay deltas and resets on top of `initial_books` (exchange, symbol, bids, asks), or on empty books.

    Returns one row per delta with the best `depth` levels of the resulting book and its total level counts.
    Each book also emits one full-depth row of kind `CLOSING`, which can initialize the next replay. `updates` is
    read several times, so cache it.

    Replay is sequential within a segment, but large books are split into several. Each segment's initial state is
    computed by aggregation, so all segments run in parallel.
    """
    steps = updates.filter(F.col("kind") != SNAPSHOT)
    if initial_books is not None:
        steps = steps.unionByName(
            _as_reset_updates(initial_books), allowMissingColumns=True
        )
    counts = steps.groupBy(*BOOK_KEY).agg(F.count("*").alias("steps"))
    total_steps, has_large_book = counts.agg(
        F.sum("steps"), F.max("steps") > segment_updates
    ).first()
    closing_rows = counts.select(*BOOK_KEY).withColumns(
        {
            "kind": F.lit(CLOSING),
            "arrival": F.lit(_AFTER_ALL),
            "bids": empty_levels(),
            "asks": empty_levels(),
        }
    )
    steps = steps.unionByName(closing_rows, allowMissingColumns=True)
    segmented = (
        _in_segments(steps, segment_updates)
        if has_large_book
        else steps.withColumn("segment", F.lit(0))
    )
    num_partitions = min(
        get_target_parallelism(updates.sparkSession),
        1 + (total_steps or 0) // _TASK_UPDATES,
    )

    segment_key = (*BOOK_KEY, "segment")
    sorted_steps = (
        segmented.repartition(num_partitions, *segment_key)
        .withColumn(
            "opens",
            F.row_number().over(Window.partitionBy(*segment_key).orderBy("arrival"))
            == 1,
        )
        .sortWithinPartitions(*segment_key, "arrival")
        .select(*updates.columns, "opens")
    )
    schema = ", ".join(
        [
            *(f"{name} {dtype}" for name, dtype in updates.dtypes),
            "bid_levels int",
            "ask_levels int",
        ]
    )
    return sorted_steps.mapInArrow(lambda batches: _replay(batches, depth), schema)


def _as_reset_updates(books: DataFrame) -> DataFrame:
    return books.withColumns({"kind": F.lit(RESET), "arrival": F.lit(_BEFORE_ALL)})


def _in_segments(steps: DataFrame, segment_updates: int) -> DataFrame:
    """Assign each step a `segment`, and start every segment after the first with a reset to its initial state.

    Segments are assigned from each book's running count over spans of arrival numbers. Arrival numbers are unique
    and a span is no wider than a segment, so no segment reaches twice its target size, even with bursts and gaps.
    """
    segment = F.col("segment")
    last_segment = F.col("last_segment")
    book_window = Window.partitionBy(*BOOK_KEY)
    steps_with_span = steps.withColumn(
        "span", F.shiftright("arrival", segment_updates.bit_length() - 1)
    )
    preceding_count = F.sum("count").over(book_window.orderBy("span")) - F.col("count")
    segment_lookup = (
        steps_with_span.groupBy(*BOOK_KEY, "span")
        .count()
        .select(
            *BOOK_KEY,
            "span",
            F.floor(preceding_count / segment_updates).cast("int").alias("segment"),
        )
        .withColumn("last_segment", F.max(segment).over(book_window))
        .filter(last_segment > 0)
    )
    segmented = steps_with_span.join(
        broadcast_if_small(segment_lookup), [*BOOK_KEY, "span"], "left"
    ).fillna(0, ["segment", "last_segment"])

    non_final_segments = segmented.filter(segment < last_segment)
    lookahead_window = (
        Window.partitionBy(*BOOK_KEY)
        .orderBy(segment.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    resets = (
        non_final_segments.groupBy(*BOOK_KEY, "segment")
        .agg(F.max(F.when(F.col("kind") == RESET, F.col("arrival"))).alias("cleared"))
        .withColumn(
            "next_reset",
            F.min(F.when(F.col("cleared").isNotNull(), segment)).over(lookahead_window),
        )
    )
    next_change = F.lead(segment).over(
        Window.partitionBy(*BOOK_KEY, "side", "price").orderBy(segment)
    )

    def collect_side_levels(side: str) -> Column:
        return F.collect_list(
            F.when(F.col("side") == side, F.struct("price", "size"))
        ).alias(f"{side}s")

    # Forward-fill each level still active at the end of its segment, through the segment that changes or clears it.
    initial_books = (
        _net_changes(non_final_segments, "segment", "last_segment")
        .withColumn("next_change", next_change)
        .join(resets, [*BOOK_KEY, "segment"])
        .filter(_is_active_level())
        .withColumn(
            "opened",
            F.explode(
                F.sequence(
                    segment + 1, F.least("next_change", "next_reset", last_segment)
                )
            ),
        )
        .groupBy(*BOOK_KEY, F.col("opened").alias("segment"))
        .agg(collect_side_levels("bid"), collect_side_levels("ask"))
    )
    return segmented.select(*steps.columns, "segment").unionByName(
        _as_reset_updates(initial_books), allowMissingColumns=True
    )


def _replay(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    """Replay a partition sorted by segment and arrival, holding one book and one batch in memory at a time.

    Only the levels are processed. All other columns pass through unchanged, which avoids a join to restore them.
    """
    ladders = {"bid": Ladder(-1, depth), "ask": Ladder(1, depth)}
    for batch in batches:
        is_reset, is_closing = (
            to_numpy(pc.equal(batch["kind"], kind)) for kind in (RESET, CLOSING)
        )
        flags = to_numpy(batch["opens"]) | is_reset, is_reset, is_closing
        columns = {name: batch[name] for name in batch.column_names if name != "opens"}
        for name, ladder in ladders.items():
            columns[f"{name}s"], columns[f"{name}_levels"] = ladder.replay(
                batch[f"{name}s"], *flags
            )
        yield pa.record_batch(columns).filter(pa.array(~is_reset))
