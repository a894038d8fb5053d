"""Compact the live feed's logs. Streams write one file per task and micro-batch, so past days need compaction."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import functions as F

from tickframe.jobs.outcome import Outcome
from tickframe.session import resolve_hadoop_path, run_in_parallel, path_exists
from tickframe.storage.layouts import LOG_TABLES
from tickframe.storage.table import Table
from tickframe.storage.warehouse import Partition, Warehouse

EVENTS_PER_FILE = 100_000

_COMPACTION_REPORT_SCHEMA = pa.schema(
    {
        "log": "string",
        "day": "string",
        "closed": "bool",
        "files_before": "int64",
        "files_after": "int64",
    }.items()
)


def compact_logs(
    warehouse: Warehouse,
    run_date: date,
    logs: Mapping[str, Table] = LOG_TABLES,
    events_per_file: int = EVENTS_PER_FILE,
) -> Outcome:
    """Compact all partitions dated before `run_date`, and return before and after file counts per log and day.

    Run this while the streams are stopped; they resume from their checkpoints. Each partition ends up with at most
    ceil(events / `events_per_file`) files, each holding a sorted range of events. Row contents are unchanged.
    A partition is swapped in only once fully written, so an interruption loses one day's compaction and a rerun
    resumes from there. Compacted partitions are not read again unless a late event adds a file. Missing log tables
    are skipped.
    """
    existing_logs = {
        name: table for name, table in logs.items() if warehouse.exists(table)
    }

    def compact_table(name: str, table: Table) -> list[dict]:
        stats = []
        for partition in warehouse.partitions(table):
            day = partition.values["day"]
            before = partition.count_files()
            is_closed = _is_before(day, run_date)
            after = (
                _compact_partition(warehouse, table, partition, before, events_per_file)
                if is_closed
                else before
            )
            stats.append(
                dict(
                    zip(
                        _COMPACTION_REPORT_SCHEMA.names,
                        (name, day, is_closed, before, after),
                    )
                )
            )
        return stats

    stats_by_log = run_in_parallel(
        warehouse.spark,
        *(partial(compact_table, *log) for log in existing_logs.items()),
    )
    stats = [row for log_stats in stats_by_log for row in log_stats]
    count_cols = _COMPACTION_REPORT_SCHEMA.names[-2:]
    report = warehouse.spark.createDataFrame(
        pa.Table.from_pylist(stats, _COMPACTION_REPORT_SCHEMA)
    )
    report = report.groupBy("log", F.col("day").try_cast("date").alias("day"), "closed")
    metrics = {name: sum(row[name] for row in stats) for name in count_cols}
    return Outcome(
        report.agg(*(F.sum(name).alias(name) for name in count_cols)), facts=metrics
    )


def _compact_partition(
    warehouse: Warehouse,
    table: Table,
    partition: Partition,
    n_files: int,
    events_per_file: int,
) -> int:
    """Compact a partition and return its file count. A marker file records that count so reruns can skip it."""
    if n_files <= 1 or path_exists(
        warehouse.spark, f"{partition.path}/_merged_{n_files}"
    ):
        return n_files
    events = warehouse.read_partitions(
        table, **{name: [value] for name, value in partition.values.items()}
    )
    target_files = max(math.ceil(events.count() / events_per_file), 1)
    if target_files < n_files:
        warehouse.rewrite_partitions(
            table, events.repartitionByRange(target_files, *table.key)
        )
    n_files = partition.count_files()
    fs, marker_path = resolve_hadoop_path(
        warehouse.spark, f"{partition.path}/_merged_{n_files}"
    )
    fs.create(marker_path).close()
    return n_files


def _is_before(day: str, run_date: date) -> bool:
    """Compare ISO date strings. They sort chronologically, except for years after 9999, which start with "+"."""
    return day < run_date.isoformat() and not day.startswith("+")
