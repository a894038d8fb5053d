"""Write a stream to warehouse tables with exactly-once semantics.

Each micro-batch is processed as a static DataFrame, and state is persisted in warehouse tables between batches.
Spark's built-in state store would assign each key to one task, causing skew when one order book can be a third of
the feed. It also needs a watermark to evict state, and late events must never be dropped.

An order-sensitive job must read a backlog of unordered files as a single micro-batch. That batch is split into
ranges of its ordering column, which are processed and committed sequentially, so an interruption loses only one
range of work.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe.session import (
    cached,
    draft_folder,
    list_dir,
    resolve_hadoop_path,
    materialize,
)
from tickframe.storage.table import Table
from tickframe.storage.warehouse import Warehouse

# Approximate number of rows per backlog range. A stream interrupted mid-batch must resume with the same value.
ROWS_PER_COMMIT_SETTING = "spark.tickframe.stream.rowsPerCommit"
_DEFAULT_ROWS_PER_COMMIT = 20_000_000
_SAMPLES_PER_RANGE = 64


@dataclass(frozen=True)
class StateSpec:
    """The name and schema of state persisted between batches."""

    name: str
    columns: str


@dataclass(frozen=True)
class BatchContext:
    """Warehouse access for one micro-batch. Only the first batch after a start can be a replay (`may_repeat`)."""

    warehouse: Warehouse
    stream: str
    id: int
    may_repeat: bool

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows whose keys are unique to this batch. Existing keys are checked only if it may be a replay."""
        df = df.withColumn("stream", F.lit(self.stream))
        if self.may_repeat:
            self.warehouse.insert_if_absent(table, df)
        else:
            self.warehouse.append(table, df)

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert rows by key. They must be determined solely by this batch and the previous batch's state."""
        self.warehouse.upsert(table, df.withColumn("stream", F.lit(self.stream)))

    def merge(
        self,
        table: Table,
        partial_aggregates: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge `partial_aggregates` into a table of running aggregates, rewriting only the affected partitions.

        `combine` aggregates rows by the table's key. A row's `last_batch` prevents a batch from being applied twice.
        """
        metadata_columns = {"stream": F.lit(self.stream), "last_batch": F.lit(self.id)}
        if self.warehouse.is_empty(table):
            self.warehouse.append(
                table, combine(partial_aggregates).withColumns(metadata_columns)
            )
            return
        with cached(
            combine(partial_aggregates).withColumns(metadata_columns)
        ) as incoming_df:
            existing_df = self.warehouse.read_alongside(table, incoming_df)
            unapplied_df = incoming_df.join(
                existing_df, [*table.key, "last_batch"], "left_anti"
            )
            self.warehouse.rewrite_partitions(
                table,
                combine(unapplied_df.unionByName(existing_df)).withColumns(
                    metadata_columns
                ),
            )

    def inherited(self, state: StateSpec) -> DataFrame | None:
        """Return the previous batch's state, materialized so `hand_on` cannot affect it, or None for the first batch."""
        if self.id == 0:
            return None
        state_df = self.warehouse.read(self._table(state))
        return materialize(
            state_df.filter(F.col("batch_id") == self.id - 1).drop("batch_id")
        )

    def hand_on(self, state: StateSpec, df: DataFrame) -> None:
        """Save state for the next batch. Only the previous version is also retained, in case this batch is replayed."""
        table = self._table(state)
        self.warehouse.drop_partitions(table, [self.id - 2, self.id])
        self.warehouse.append(table, df.withColumn("batch_id", F.lit(self.id)))

    def _table(self, state: StateSpec) -> Table:
        return Table(
            f"{self.stream}_{state.name}",
            f"{state.columns}, batch_id bigint",
            split_by=("batch_id",),
        )


BatchHandler = Callable[[BatchContext, DataFrame], None]


def start_stream(
    warehouse: Warehouse,
    name: str,
    source: DataFrame,
    handler: BatchHandler,
    every: str | None = None,
    order: str | None = None,
    rows_per_commit: int | None = None,
) -> StreamingQuery:
    """Start or resume the stream `name`.

    `every` is the trigger interval, e.g. "500 milliseconds". If omitted, the stream processes the available data and
    stops. Large batches are committed in ranges of the integer column `order`, and `handler` receives each range as a
    separate batch. `rows_per_commit` sets the range size, overriding the session setting.
    """
    batch_counter = count()
    checkpoint_dir = warehouse.folder("checkpoints", name)
    commit_log = _RangeCommitLog(warehouse.spark, f"{checkpoint_dir}/ranges")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ranges = (
            _split_into_ranges(
                batch_df, order, commit_log.within(batch_id), rows_per_commit
            )
            if order
            else [batch_df]
        )
        for range_index, range_df in enumerate(ranges):
            if range_index:
                commit_log.add(batch_id)
            handler(
                BatchContext(
                    warehouse,
                    name,
                    batch_id + commit_log.up_to(batch_id),
                    may_repeat=next(batch_counter) == 0,
                ),
                range_df,
            )

    writer = source.writeStream.foreachBatch(process_batch).queryName(
        f"{warehouse.name}.{name}"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint_dir).start()


class _RangeCommitLog:
    """Track completed ranges with empty marker files. A batch's last range needs none because Spark commits the batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._batches = [
            int(marker.partition("-")[0]) for marker in list_dir(spark, folder)
        ]

    def within(self, batch_id: int) -> int:
        return self._batches.count(batch_id)

    def up_to(self, batch_id: int) -> int:
        return sum(logged_batch_id <= batch_id for logged_batch_id in self._batches)

    def add(self, batch_id: int) -> None:
        fs, marker_path = resolve_hadoop_path(
            self._spark, f"{self._folder}/{batch_id}-{self.within(batch_id)}"
        )
        fs.create(marker_path, False).close()
        self._batches.append(batch_id)


def _split_into_ranges(
    df: DataFrame, order: str, num_committed: int, rows_per_range: int | None
) -> Iterator[DataFrame]:
    """Yield a batch's ranges after the first `num_committed`. Hash-based sampling keeps boundaries stable on replay."""
    spark = df.sparkSession
    rows_per_range = rows_per_range or int(
        spark.conf.get(ROWS_PER_COMMIT_SETTING, str(_DEFAULT_ROWS_PER_COMMIT))
    )
    stride = max(rows_per_range // _SAMPLES_PER_RANGE, 1)
    samples = sorted(
        {
            float(value)
            for (value,) in df.select(order)
            .filter(F.xxhash64(order) % stride == 0)
            .collect()
        }
    )
    boundaries = samples[rows_per_range // stride :: rows_per_range // stride]
    if not boundaries:
        yield df
        return

    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol=order, outputCol="range"
    )
    pending_df = (
        bucketizer.transform(df)
        .withColumn("range", F.col("range").cast("int"))
        .filter(F.col("range") >= num_committed)
    )
    with draft_folder(spark, "backlog") as staging_dir:
        pending_df.hint("rebalance", "range").write.partitionBy("range").parquet(
            staging_dir
        )
        for range_index in range(num_committed, len(boundaries) + 1):
            yield spark.read.schema(df.schema).parquet(
                f"{staging_dir}/range={range_index}"
            )
