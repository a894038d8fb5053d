"""Shuffle rows as batched binary payloads. One Spark row per token would be several times the size of the corpus.

Each task sorts its rows by `shard` and serializes each shard's rows as a single compressed Arrow IPC stream.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BATCH_ROWS = 1 << 20


def map_to_shard_payloads(
    df: DataFrame,
    map_func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.Table]],
    passthrough_fields: Iterable[str] = (),
) -> DataFrame:
    """Map Arrow batches to tables with `map_func`, serializing tables that have a `shard` column into payloads.

    Each payload row has its `shard`, the serialized data (`parcel`) and the payload's column names (`holds`).
    Other tables are emitted as regular rows, with the columns defined by the DDL strings in `passthrough_fields`.
    """
    schema = StructType.fromDDL(
        ", ".join(
            [*passthrough_fields, "shard int", "holds array<string>", "parcel binary"]
        )
    )
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for table in _serialize_tables(map_func(batches)):
            columns = [
                table[name] if name in table.column_names else pa.nulls(len(table))
                for name in arrow_schema.names
            ]
            yield from pa.table(columns, arrow_schema.names).cast(
                arrow_schema
            ).to_batches()

    return df.mapInArrow(map_partition, schema)


def deserialize_table(payload: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def deserialize_in_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Deserialize all payloads into tables of about `MAX_BATCH_ROWS` rows, filling missing columns with nulls."""
    buffer, n_rows = [], 0
    for payload in (payload for batch in batches for payload in batch["parcel"]):
        buffer.append(deserialize_table(payload))
        n_rows += len(buffer[-1])
        if n_rows >= MAX_BATCH_ROWS:
            yield _concat_and_clear(buffer)
            n_rows = 0
    if buffer:
        yield _concat_and_clear(buffer)


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS.

    They use separate allocators, so a worker would otherwise retain the peak usage of both.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _serialize_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    buffers = defaultdict(list)
    for table in tables:
        if "shard" not in table.column_names:
            yield table
            continue
        buffer = buffers[tuple(table.column_names)]
        buffer.append(table)
        if sum(map(len, buffer)) >= MAX_BATCH_ROWS:
            yield _serialize_by_shard(_concat_and_clear(buffer))
    yield from (
        _serialize_by_shard(_concat_and_clear(buffer))
        for buffer in buffers.values()
        if any(map(len, buffer))
    )


def _concat_and_clear(tables: list[pa.Table]) -> pa.Table:
    """Concatenate the tables and clear the input list to avoid keeping two copies in memory."""
    combined = pa.concat_tables(tables, promote_options="default").combine_chunks()
    tables.clear()
    release_memory()
    return combined


def _serialize_by_shard(table: pa.Table) -> pa.Table:
    order = pc.sort_indices(table["shard"])
    shards = table["shard"].take(order).to_numpy()
    table = table.drop_columns("shard")
    payloads = []
    starts = np.flatnonzero(np.diff(shards, prepend=-1))
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for start, end in pairwise([*starts, len(table)]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
            stream.write(table.take(order[start:end]))
        payloads.append(sink.getvalue().to_pybytes())
    return pa.table(
        {
            "shard": shards[starts],
            "holds": [table.column_names] * len(payloads),
            "parcel": payloads,
        }
    )
