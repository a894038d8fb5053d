"""Integration tests for reading directory trees and writing files and database tables."""

from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests import awkward
from tests.support import (
    assert_same_rows,
    at,
    list_csv_files,
    connect_duckdb,
    make_df,
    read_csv,
    collect_tuples,
)
from tickframe.jobs.file_loads import load_staged_csv, load_staged_parquet
from tickframe.plans import sql
from tickframe.sources import parquet_files
from tickframe.sources.csv_files import read_file_tree
from tickframe.sources.tables import read_table
from tickframe.storage import exports, layouts
from tickframe.storage.database import Connection, read_jdbc, write_jdbc


@pytest.fixture
def csv_tree(tmp_path) -> Path:
    root = tmp_path / "bar files"
    for file in awkward.bar_files():
        (root / file["path"]).parent.mkdir(parents=True, exist_ok=True)
        (root / file["path"]).write_bytes(file["content"].encode())
    return root


def test_read_file_tree_returns_paths_and_contents(spark, csv_tree):
    actual = collect_tuples(read_file_tree(spark, str(csv_tree)), "path", "content")
    assert actual == sorted(
        (file["path"], file["content"]) for file in awkward.bar_files()
    )


def test_csv_load_from_disk_matches_reference_sql(
    spark, warehouse, csv_tree, awkward_dir
):
    result = load_staged_csv(warehouse, read_file_tree(spark, str(csv_tree)))
    assert_same_rows(
        result.rows,
        connect_duckdb(awkward_dir)
        .sql(sql.statement("staged_csv_load"))
        .to_arrow_table(),
    )


def test_csv_load_tolerates_bom_and_invalid_utf8(spark, warehouse, tmp_path):
    (tmp_path / "staged").mkdir()
    # The second data row deliberately contains invalid UTF-8.
    content = b"\xef\xbb\xbfdate,open,high,low,close,volume\n2025-01-02,1,1,1,1,5\n\xff\xfe,1\n"
    (tmp_path / "staged" / "A_1day.csv").write_bytes(content)
    audit_df = load_staged_csv(warehouse, read_file_tree(spark, str(tmp_path))).rows
    assert collect_tuples(audit_df) == [("staged/A_1day.csv", True, 1, 0, 1, 5)]


def test_loads_pandas_parquet_files_with_different_schemas(warehouse, tmp_path):
    day = pd.Timestamp("2025-01-02")
    hour = pd.Timestamp("2025-01-02 10:00", tz="UTC")
    files = {
        "A [1].parquet": {
            "symbol": "A",
            "date": [day, pd.NaT],
            "close": np.nan,
            "volume": 7,
            "adjClose": 1.5,
        },
        "COIN.parquet": {
            "symbol": "COIN",
            "timeframe": "1hour",
            "datetime": [hour] * 2,
            "close": 2,
            "volume": 9.9,
        },
    }
    for name, columns in files.items():
        pd.DataFrame(columns).to_parquet(tmp_path / name)
    (tmp_path / "broken.parquet").write_text("damaged for the test")

    audit_cols = ("symbol", "timeframe", "inserted", "skipped")
    first, second = (
        collect_tuples(load_staged_parquet(warehouse, str(tmp_path)).rows, *audit_cols)
        for _ in range(2)
    )
    assert first == [("A", "1day", 1, 0), ("COIN", "1hour", 1, 1)]
    assert second == [("A", "1day", 0, 1), ("COIN", "1hour", 0, 2)]
    assert collect_tuples(
        warehouse.read(layouts.BARS), "symbol", "ts", "close", "volume", "adj_close"
    ) == [
        ("A", at("2025-01-02"), None, 7, 1.5),
        ("COIN", at("2025-01-02 10:00"), 2.0, 9, None),
    ]


def test_parquet_file_with_corrupt_footer_is_logged_and_skipped(
    spark, tmp_path, caplog
):
    for name in ("good", "bad"):
        pd.DataFrame({"symbol": [name]}).to_parquet(tmp_path / f"{name}.parquet")
    content = (tmp_path / "bad.parquet").read_bytes()
    footer_length = int.from_bytes(content[-8:-4], "little")
    # Corrupt the footer but leave its length field and the trailing magic bytes intact.
    (tmp_path / "bad.parquet").write_bytes(
        content[: -footer_length - 8] + b"\xff" * footer_length + content[-8:]
    )
    assert collect_tuples(
        parquet_files.read_bars_parquet(spark, str(tmp_path)), "symbol"
    ) == [("good",)]
    assert "bad.parquet" in caplog.text


def test_only_mixed_schema_directories_are_scanned_per_file(
    spark, tmp_path, monkeypatch
):
    volumes = {
        "alike [1]/a": 1,
        "alike [1]/b": 2,
        "mixed/a": 3,
        "mixed/b": 4.5,
        "outer/a": 5,
        "outer/x.parquet/a": 6.5,
    }
    for name, volume in volumes.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        pd.DataFrame({"volume": [volume]}).to_parquet(tmp_path / f"{name}.parquet")
    scan_spy = Mock(wraps=parquet_files._scan)
    monkeypatch.setattr(parquet_files, "_scan", scan_spy)
    assert collect_tuples(
        parquet_files.read_bars_parquet(spark, str(tmp_path)), "volume"
    ) == [(n,) for n in range(1, 7)]
    scanned_paths = sorted(
        path.partition(f"{tmp_path.name}/")[2]
        for call in scan_spy.call_args_list
        for path in call.args[2]
    )
    assert scanned_paths == [
        "alike [1]/",
        "mixed/a.parquet",
        "mixed/b.parquet",
        "outer/a.parquet",
        "outer/x.parquet/",
    ]


def test_reads_parquet_from_hadoop_only_filesystem(spark, tmp_path, settings, caplog):
    pd.DataFrame({"symbol": ["A"], "volume": [1]}).to_parquet(tmp_path / "a.parquet")
    pd.DataFrame({"symbol": ["B"], "volume": [2.5]}).to_parquet(
        tmp_path / "b c.parquet"
    )
    (tmp_path / "broken.parquet").write_text("damaged for the test")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.landing.link./bars", tmp_path.as_uri()
    )
    # Fail any plan that loads an entire file through the binaryFile source.
    settings({"spark.sql.sources.binaryFile.maxLength": 1})
    bars_df = parquet_files.read_bars_parquet(spark, "viewfs://landing/bars")
    assert (
        collect_tuples(bars_df, "symbol", "volume") == [("A", 1), ("B", 2)]
        and "broken.parquet" in caplog.text
    )


@pytest.mark.parametrize("size", [0, 100, 1_100_000])
def test_export_report_writes_single_sorted_file(spark, tmp_path, settings, size):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    exports.export_report(spark.range(size), str(tmp_path / "report"), F.desc("id"))
    (file,) = list_csv_files(tmp_path)
    assert file.read_text().splitlines() == ["id", *map(str, reversed(range(size)))]


def test_export_matrix_writes_header_in_every_part_file(spark, tmp_path):
    symbol_exprs = (
        "format_string('S%03d', id div 700) AS row_symbol",
        "format_string('S%03d', id % 700) AS column_symbol",
    )
    exports.export_matrix(
        spark.range(700**2).selectExpr(*symbol_exprs, "id"),
        "id",
        str(tmp_path / "matrix"),
        150_000,
    )
    parts = [pd.read_csv(file, index_col="symbol") for file in list_csv_files(tmp_path)]
    matrix = pd.concat(parts)
    assert len(parts) == 4 and list(matrix.index) == list(matrix.columns)
    np.testing.assert_array_equal(matrix, np.arange(700**2).reshape(700, 700))


def test_export_matrix_quotes_symbols_and_leaves_null_cells_empty(spark, tmp_path):
    values = {
        ("B", "B"): 1.0,
        ("B", 'A,"x"'): 0.5,
        ('A,"x"', "B"): 0.5,
        ('A,"x"', 'A,"x"'): None,
    }
    rows = [
        {"row_symbol": row, "column_symbol": column, "value": value}
        for (row, column), value in values.items()
    ]
    cells_df = make_df(
        spark, "row_symbol string, column_symbol string, value double", rows
    )
    exports.export_matrix(cells_df, "value", str(tmp_path / "square"))
    assert read_csv(tmp_path / "square") == [
        {"symbol": 'A,"x"', 'A,"x"': "", "B": "0.5"},
        {"symbol": "B", 'A,"x"': "0.5", "B": "1.0"},
    ]


def test_exports_do_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("kept")
    with pytest.raises(AnalysisException):
        exports.export_list(spark.range(1), str(tmp_path))
    with pytest.raises(FileExistsError):
        exports.export_report(spark.range(1), str(tmp_path), "id")
    assert (tmp_path / "precious.txt").exists()


def test_jdbc_round_trip_returns_latest_write(spark, awkward_dir):
    bars_df = read_table(spark, awkward_dir, "daily_bars")
    jdbc_config = Connection.from_session(spark)
    write_jdbc(bars_df.limit(3).drop("close"), jdbc_config, "bars")
    write_jdbc(bars_df, jdbc_config, "bars")
    assert collect_tuples(read_jdbc(spark, jdbc_config, "bars")) == collect_tuples(
        bars_df
    )


def test_jdbc_write_retries_after_duplicate_task_commit(spark, monkeypatch):
    original_save = DataFrameWriter.save

    def save_twice(writer: DataFrameWriter) -> None:
        monkeypatch.undo()
        original_save(writer)
        original_save(writer.mode("append"))
        writer.mode("overwrite")

    monkeypatch.setattr(DataFrameWriter, "save", save_twice)
    jdbc_config = Connection.from_session(spark)
    write_jdbc(spark.range(5), jdbc_config, "numbers")
    assert read_jdbc(spark, jdbc_config, "numbers").count() == 5
