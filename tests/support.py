"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import csv
import json
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickframe.sources.tables import SCHEMAS
from tickframe.storage.warehouse import Warehouse


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(schema: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table. `schema` is an input table name or a DDL string. Missing columns default to null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def series(
    symbol: str, closes: Sequence[float | None], start: str = "2024-01-01", **columns
) -> list[dict]:
    """Build daily bars for consecutive days, with all OHLC prices set to the close."""
    common_fields = {
        "symbol": symbol,
        "asset_class": "etf",
        "volume": 100,
        "inserted_at": at("2025-07-01"),
        **columns,
    }
    return [
        {
            **dict.fromkeys(("open", "high", "low", "close"), close),
            "ts": at(start) + timedelta(days=day),
            **common_fields,
        }
        for day, close in enumerate(closes)
    ]


def make_vendor_bar(date: str, close: object = 10, **overrides) -> dict:
    prices = dict.fromkeys(("open", "high", "low", "close", "adjClose"), close)
    return {"date": date, **prices, "volume": 100, **overrides}


def make_response(
    response_id: int, symbol: str, endpoint: str, body: object, **columns
) -> dict:
    """Build a raw response row. Bar lists for `daily_envelope` are wrapped in an envelope; strings are used as is."""
    if endpoint == "daily_envelope" and isinstance(body, list):
        body = {"symbol": symbol, "historical": body}
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    defaults = {"timeframe": "1day", "status_code": 200, "fetched_at": at("2025-07-02")}
    return {
        "response_id": response_id,
        "symbol": symbol,
        "endpoint": endpoint,
        "body": text,
        **defaults,
        **columns,
    }


def collect_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    # Sort by exact values first, since floats may differ by rounding error between two correct results.
    exact_values = [
        (type(value).__name__, value)
        for value in row
        if not isinstance(value, (float, list, dict, type(None)))
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else str(value is None)
        for value in row
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same rows, ignoring order and comparing only the columns in `expected`."""
    columns = (
        expected.columns if isinstance(expected, DataFrame) else expected.column_names
    )
    actual_rows = collect_tuples(actual, *columns)
    expected_rows = collect_tuples(expected, *columns)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if left != right and not all(map(_values_match, left, right))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ in {columns}, first\n{mismatches[0][0]}\nexpected\n{mismatches[0][1]}"


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def local_path(location: str | Path) -> Path:
    return Path(str(location).removeprefix("file:"))


def corrupt_parquet_files(warehouse: Warehouse, dir_pattern: str) -> None:
    """Corrupt the Parquet files under directories matching the glob pattern so that any read of them fails."""
    files = list(local_path(warehouse.location).glob(f"{dir_pattern}/**/*.parquet"))
    assert files
    for file in files:
        file.write_text("damaged for the test")


def list_csv_files(directory: str | Path) -> list[Path]:
    return sorted(local_path(directory).rglob("*.csv"))


def read_csv(directory: str | Path) -> list[dict]:
    """Read the rows of all CSV files under a directory, in file path order."""
    return [
        row
        for path in list_csv_files(directory)
        for row in csv.DictReader(path.read_text("utf-8").splitlines())
    ]
