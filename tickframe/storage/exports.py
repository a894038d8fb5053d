"""File exports for users and downstream tools. Every export writes to a new directory and fails if it exists."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.operators.arrays import coalesce_batches, to_numpy
from tickframe.operators.ordering import with_rank
from tickframe.session import (
    draft_folder,
    list_dir,
    resolve_hadoop_path,
    run_in_parallel,
    broadcast_if_small,
)

# Cell limit per matrix file. Each file holds as many complete rows as fit, and at least one.
CELLS_PER_FILE = 2_000_000

_COPY_BUFFER_BYTES = 1 << 20

_TIMESTAMP_FORMAT_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# By default Spark's text formats truncate timestamps to milliseconds, and its CSV writer trims whitespace.
FILE_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "timestampFormat": _TIMESTAMP_FORMAT_MICROS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"timestampFormat": _TIMESTAMP_FORMAT_MICROS},
    "parquet": {"compression": "snappy"},
}

# With these options, CSV also distinguishes empty strings from nulls and preserves newlines within a field.
LOSSLESS_FILE_OPTIONS = FILE_OPTIONS | {
    "csv": FILE_OPTIONS["csv"]
    | {"nullValue": "\\N", "multiLine": "true", "lineSep": "\n"}
}

# Numeric text has few repeated sequences, so Huffman-only gzip compresses just as well and is much faster.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.strategy": "HUFFMAN_ONLY"}


def export_bars(
    bars: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    formats: Sequence[str] = ("csv", "parquet"),
) -> None:
    """Write the same bars to `folder/format=NAME` for each format, partitioned by the `partition_by` columns."""

    def write(file_format: str) -> None:
        writer = (
            bars.write.format(file_format)
            .options(**FILE_OPTIONS[file_format])
            .partitionBy(*partition_by)
        )
        writer.save(f"{folder}/format={file_format}")

    run_in_parallel(
        bars.sparkSession, *(partial(write, file_format) for file_format in formats)
    )


def export_list(rows: DataFrame, folder: str, gzip: bool = False) -> None:
    """Write a DataFrame of any size as CSV files with headers, preserving its row order."""
    rows.write.options(**FILE_OPTIONS["csv"], **(_GZIP_OPTIONS if gzip else {})).csv(
        folder
    )


def export_sorted(rows: DataFrame, folder: str, *order_by: Column | str) -> None:
    """Write a DataFrame of any size as sorted CSV files with headers, numbered in sort order.

    `rows` is evaluated twice, so materialize it first if it is expensive to compute.
    """
    export_list(rows.orderBy(*order_by), folder)


def export_report(rows: DataFrame, folder: str, *order_by: Column | str) -> None:
    """Write a sorted report as a single `report.csv` file with a header.

    Executors sort and write the part files, which are then streamed into a temporary file that is renamed on completion.
    """
    spark = rows.sparkSession
    hadoop = rows.sparkSession._jvm.org.apache.hadoop
    fs, temp_path = resolve_hadoop_path(spark, f"{folder}/_unfinished")
    if fs.exists(temp_path.getParent()):
        raise FileExistsError(f"{folder} already exists")

    with draft_folder(spark, "report") as staging_dir, closing(
        fs.create(temp_path, False)
    ) as report:
        export_sorted(rows, staging_dir, *order_by)
        part_names = (
            name for name in list_dir(spark, staging_dir) if name.startswith("part-")
        )
        for index, name in enumerate(
            sorted(part_names, key=lambda name: int(name.split("-")[1]))
        ):
            staging_fs, part_path = resolve_hadoop_path(spark, f"{staging_dir}/{name}")
            with closing(staging_fs.open(part_path)) as part:
                header_bytes = hadoop.util.LineReader(part).readLine(hadoop.io.Text())
                part.seek(header_bytes if index else 0)
                hadoop.io.IOUtils.copyBytes(part, report, _COPY_BUFFER_BYTES)
    if not fs.rename(temp_path, resolve_hadoop_path(spark, f"{folder}/report.csv")[1]):
        raise OSError(f"Could not publish the report in {folder}")


def export_matrix(
    cells: DataFrame,
    value_column: str,
    folder: str,
    cells_per_file: int = CELLS_PER_FILE,
    symbols: DataFrame | None = None,
    gzip: bool = False,
) -> None:
    """Write a dense matrix of (row_symbol, column_symbol, `value_column`) as square CSV, with a header in every file.

    `cells` is scanned once if `symbols` (one column of distinct symbols) is given, and twice otherwise. Values are
    shuffled as arrays of columns adjacent in hash order, so tiles in row-major order shuffle the least data.
    """

    def quote_csv(symbol: Column) -> Column:
        return F.concat(
            F.lit('"'), F.replace(symbol, F.lit('"'), F.lit('""')), F.lit('"')
        )

    if symbols is None:
        symbols = cells.filter("row_symbol = column_symbol").select("row_symbol")
    ranked_by_name = with_rank(symbols.toDF("symbol"), "symbol").selectExpr(
        "symbol", "int(rank) AS line"
    )
    symbol_index = broadcast_if_small(
        with_rank(ranked_by_name, F.xxhash64("symbol"), "line").selectExpr(
            "line", "symbol", "int(rank) AS slot"
        )
    )
    n_symbols = max(symbol_index.count(), 1)
    lines_per_file = max(cells_per_file // n_symbols, 1)
    n_files = math.ceil(n_symbols / lines_per_file)

    body = (
        cells.select("row_symbol", "column_symbol", F.col(value_column).alias("value"))
        .join(symbol_index.selectExpr("symbol AS row_symbol", "line"), "row_symbol")
        .join(
            symbol_index.selectExpr("symbol AS column_symbol", "slot"), "column_symbol"
        )
        .select("line", "slot", "value")
        .mapInArrow(
            _merge_consecutive_cells,
            f"line int, slot int, strip array<{dict(cells.dtypes)[value_column]}>",
        )
        .withColumn("file", F.expr(f"int((line - 1) div {lines_per_file})"))
    )
    # The header is line 0 of each file.
    header = cells.sparkSession.range(n_files).selectExpr(
        "int(id) AS file", "0 AS line"
    )
    columns = F.sort_array(F.collect_list(F.struct("line", "symbol", "slot")))
    lines = (
        body.unionByName(header, allowMissingColumns=True)
        .repartitionById(n_files, "file")
        .groupBy("file", "line")
        .agg(
            F.flatten(
                F.sort_array(F.collect_list(F.struct("slot", "strip")))["strip"]
            ).alias("by_slot")
        )
        .sortWithinPartitions("line")
        .withColumns(
            {
                f"{name}s": symbol_index.agg(columns[name]).scalar()
                for name in ("symbol", "slot")
            }
        )
    )
    value_strings = F.transform(
        "slots", lambda slot: F.try_element_at("by_slot", slot)
    ).cast("array<string>")
    header_line = F.concat_ws(",", F.lit("symbol"), F.transform("symbols", quote_csv))
    data_line = F.concat_ws(
        ",",
        quote_csv(F.get("symbols", F.col("line") - 1)),
        F.array_join(value_strings, ",", ""),
    )
    line = F.when(F.col("line") == 0, header_line).otherwise(data_line).alias("line")
    lines.select(line).write.options(
        quote="", sep="\t", **(_GZIP_OPTIONS if gzip else {})
    ).csv(folder)


def _merge_consecutive_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack each run of consecutive slots in a line into an array of values, keyed by its starting slot."""
    for cells in coalesce_batches(batches):
        cells = cells.take(
            np.argsort(
                to_numpy(cells["line"]).astype(np.int64) << 32 | to_numpy(cells["slot"])
            )
        )
        line = to_numpy(cells["line"])
        slot = to_numpy(cells["slot"])
        run_starts = np.flatnonzero(
            np.append(True, (np.diff(line) != 0) | (np.diff(slot) != 1))
        )
        run_values = pa.ListArray.from_arrays(
            np.append(run_starts, len(cells)), cells["value"]
        )
        yield pa.record_batch(
            {"line": line[run_starts], "slot": slot[run_starts], "strip": run_values}
        )
