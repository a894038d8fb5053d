"""Spark session configuration and helpers for shared storage, checkpointing, caching and parallelism."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# All day and month boundaries are UTC. Microsecond timestamps enable the Parquet statistics used by time filters.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # These two settings reduce fixed planning overhead, which streaming queries incur on every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Below this many directories, listing on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}

MAX_BROADCAST_ROWS = 500_000

_TASKS_PER_SPLIT = 8

# Exceeds the size estimate in bytes of any plan with only a few joins, but is small enough to keep arithmetic cheap.
_RUNAWAY_ESTIMATE = 2**512


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("tickframe")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**DEFAULT_SETTINGS, **(settings or {}), **REQUIRED_SETTINGS}
    ).getOrCreate()


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach: `spark.checkpoint.dir`.

    Only a session on one machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="tickframe-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and fully qualified Path for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, qualified_path = resolve_hadoop_path(spark, path)
    return fs.exists(qualified_path)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    fs, qualified_path = resolve_hadoop_path(spark, directory)
    return (
        [entry.getPath().getName() for entry in fs.listStatus(qualified_path)]
        if fs.exists(qualified_path)
        else []
    )


def unique_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:12]}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{unique_name(label)}"


@contextmanager
def draft_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch directory path and recursively delete it on exit."""
    scratch_dir = new_scratch_path(spark, label)
    try:
        yield scratch_dir
    finally:
        fs, path = resolve_hadoop_path(spark, scratch_dir)
        fs.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the data survives executor loss.

    A checkpoint inherits its plan's size estimate, and Spark estimates a join as the product of its inputs. With
    iterative self-joins, the estimate's digit count doubles each iteration until the multiplication exhausts driver
    CPU and memory. Such estimates are reset to "unknown". The data and its partitions are unchanged.
    """
    spark = rows.sparkSession
    get_shared_dir(spark)
    checkpointed = rows.checkpoint()
    if estimate_size_bytes(checkpointed) < _RUNAWAY_ESTIMATE:
        return checkpointed
    plan = checkpointed._jdf.queryExecution().analyzed()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False),
        spark,
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate for `rows`, which must be a plain table or checkpoint scan."""
    return rows._jdf.queryExecution().analyzed().stats().sizeInBytes()


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a join input with few columns and add a broadcast hint if it has at most `max_rows` rows.

    Spark estimates an aggregate to be as large as its input, so without the hint it shuffles the other join side
    before runtime statistics are available.
    """
    materialized = materialize(rows)
    return (
        materialized.hint("broadcast")
        if materialized.count() <= max_rows
        else materialized
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the context and unpersist on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_small_scan(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan that would leave at least half the cores idle, ahead of expensive per-row work.

    Large scans already have enough partitions and are not shuffled.
    """
    num_splits = rows.rdd.getNumPartitions()
    target_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism, _TASKS_PER_SPLIT * num_splits
    )
    return (
        rows.repartition(target_partitions, *keys)
        if 0 < 2 * num_splits <= target_partitions
        else rows
    )


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the partition count for a CPU-bound stage, which AQE would otherwise coalesce by data size alone."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
