"""Read directory trees of Parquet bar files with inconsistent column names and types.

Schema merging fails when `volume` is an integer in one file and a double in another. Instead, executors read
the footers and each distinct schema is scanned separately. Footers that PyArrow cannot access are fetched through
Hadoop, using the cluster's file systems and credentials. Only footers are read in Python.
"""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.conventions import DAY
from tickframe.operators.conform import BAR_COLUMNS, harmonize_layouts
from tickframe.session import resolve_hadoop_path, materialize, configure_session

log = logging.getLogger(__name__)

_PARQUET_GLOB = "*.parquet"

# Sentinel `layout` values for files that are not valid Parquet or that PyArrow cannot access.
_BROKEN, _UNREACHABLE = "broken", "unreachable"

_MAX_CONCURRENT_FETCHES = 32


def read_bars_parquet(
    spark: SparkSession, root: str, columns: Mapping[str, str] = BAR_COLUMNS
) -> DataFrame:
    """Read all bars under `root` into one schema. Timeframe defaults to daily; corrupt files are logged and skipped.

    If a file has nanosecond timestamps, as written by pandas, `spark.sql.legacy.parquet.nanosAsLong` is enabled for
    the session. It must remain enabled while the result is in use.
    """
    files = (
        configure_session(spark)
        .read.format("binaryFile")
        .load(root, recursiveFileLookup=True, pathGlobFilter=_PARQUET_GLOB)
    )
    file_schemas = _with_file_schema(files.select("path", "length"))
    unreachable = (
        file_schemas.filter(F.col("layout") == _UNREACHABLE).drop("layout").toArrow()
    )
    if len(unreachable):
        file_schemas = file_schemas.filter(F.col("layout") != _UNREACHABLE).union(
            _with_file_schema_via_hadoop(spark, unreachable)
        )

    paths_by_schema = defaultdict(list)
    for schema, path in _resolve_scan_paths(file_schemas).collect():
        paths_by_schema[schema].append(path)
    for path in paths_by_schema.pop(_BROKEN, ()):
        log.warning("Skipping %s, which is not a whole Parquet file", path)

    scans = [
        _scan(spark, schema, paths) for schema, paths in paths_by_schema.items()
    ] or [spark.range(0)]
    return harmonize_layouts(*scans, columns=columns).fillna({"timeframe": DAY})


def _resolve_scan_paths(files: DataFrame) -> DataFrame:
    """Return (layout, path) rows, collapsing a directory to one row if its glob matches only files of one schema."""
    files = files.withColumn("folder", F.regexp_replace("path", "[^/]+$", ""))
    # The glob would also match a subdirectory named `*.parquet`, so its parent must not be collapsed.
    parents = files.select(F.split("folder", "/").alias("names")).select(
        "names", F.posexplode("names")
    )
    parents = parents.filter(F.col("col").endswith(".parquet"))
    parents = parents.select(
        F.concat(F.array_join(F.slice("names", 1, "pos"), "/"), F.lit("/")),
        F.lit(_BROKEN),
    )
    can_glob = (F.min("layout") == F.max("layout")) & (F.min("layout") != _BROKEN)
    directories = (
        files.select("folder", "layout")
        .union(parents)
        .groupBy("folder")
        .agg(can_glob.alias("is_plain"))
    )
    scan_path = F.when(F.col("is_plain"), F.col("folder")).otherwise(F.col("path"))
    return files.join(directories, "folder").select("layout", scan_path).distinct()


def _with_file_schema(files: DataFrame) -> DataFrame:
    def read_file_schema(path: str, length: int) -> str:
        try:
            fs, fs_path = FileSystem.from_uri(
                quote(re.sub(r"\As3[an]:", "s3:", path), safe=":/@")
            )
            with fs.open_input_file(fs_path) as file:
                footer = _fetch_footer(file.read_at, length)
        except (OSError, pa.ArrowException):
            return _UNREACHABLE
        return _parse_footer_schema(footer)

    def add_schema_column(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "layout",
                pa.array(
                    [read_file_schema(**file) for file in batch.to_pylist()],
                    pa.string(),
                ),
            )

    return materialize(
        files.mapInArrow(add_schema_column, "path string, length bigint, layout string")
    )


def _with_file_schema_via_hadoop(spark: SparkSession, files: pa.Table) -> DataFrame:
    """Read footer schemas on the driver, which already holds the file listing. Python workers have no Hadoop client."""

    def read_file_schema(path: pa.StringScalar, length: pa.Int64Scalar) -> str:
        fs, fs_path = resolve_hadoop_path(spark, path.as_py())
        with closing(fs.open(fs_path)) as file:

            def read_at(size: int, offset: int) -> bytes:
                file.seek(offset)
                return bytes(file.readNBytes(size))

            return _parse_footer_schema(_fetch_footer(read_at, length.as_py()))

    with ThreadPoolExecutor(_MAX_CONCURRENT_FETCHES) as pool:
        schemas = [
            pa.array(pool.map(read_file_schema, *batch.columns))
            for batch in files.to_batches(10_000)
            if len(batch)
        ]
    return spark.createDataFrame(
        files.append_column("layout", pa.chunked_array(schemas))
    )


def _fetch_footer(read_at: Callable[[int, int], bytes], file_size: int) -> bytes:
    """Return the Parquet footer with its trailing 4-byte length and magic number, or empty bytes if not Parquet."""
    tail = read_at(min(file_size, 8), max(file_size - 8, 0))
    footer_size = int.from_bytes(tail[:4], "little") + 8
    return (
        read_at(footer_size, file_size - footer_size)
        if tail[4:] == b"PAR1" and footer_size <= file_size
        else b""
    )


def _parse_footer_schema(footer: bytes) -> str:
    """Return the footer's schema as a string, or `_BROKEN` if it cannot be parsed.

    Parsing is separate from fetching so that an I/O failure is never mistaken for a corrupt file.
    """
    try:
        return "".join(
            f"{field.name} {field.type}\n"
            for field in pq.read_schema(pa.BufferReader(footer))
        )
    except (OSError, pa.ArrowException):
        return _BROKEN


def _scan(spark: SparkSession, layout: str, paths: list[str]) -> DataFrame:
    """Read Parquet files that share a schema. Paths ending in a slash are directories, read non-recursively."""
    nanosecond_cols = re.findall(r"(?m)^(\w+) timestamp\[ns", layout)
    if nanosecond_cols:
        spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    patterns = (
        re.sub(r"([\\*?\[\]{}])", r"\\\1", path) + _PARQUET_GLOB * path.endswith("/")
        for path in paths
    )
    bars = spark.read.parquet(*patterns)
    bigint_ts_cols = [
        name
        for name, dtype in bars.dtypes
        if name in nanosecond_cols and dtype == "bigint"
    ]
    return bars.withColumns(
        {
            name: F.timestamp_micros(F.expr(f"`{name}` div 1000"))
            for name in bigint_ts_cols
        }
    )
