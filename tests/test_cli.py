"""Tests that every job can be run from the CLI."""

import inspect
import json

import pyarrow.parquet as pq
import pytest

from tests.support import make_arrow_table, make_response
from tickframe import cli
from tickframe.jobs import analytics, etl


@pytest.fixture
def run(spark, warehouse, awkward_dir, capsys):
    def run_command(*argv: str, data_dir: str = awkward_dir) -> tuple[int, str]:
        exit_code = cli.main(
            [*argv, "--data", data_dir, "--warehouse", warehouse.name], spark
        )
        return exit_code, capsys.readouterr().out

    return run_command


def test_failed_validation_returns_nonzero_exit_code(run, tmp_path):
    timeout_response = make_response(1, "SPY", "daily_envelope", None, status_code=None)
    pq.write_table(
        make_arrow_table("payloads", [timeout_response]), tmp_path / "payloads.parquet"
    )
    exit_code, output = run(
        "validated-ingest",
        "--run-date",
        "2025-07-02",
        "--show",
        "0",
        data_dir=str(tmp_path),
    )
    assert exit_code == 1 and json.loads(output)["passed"] is False


def test_commands_share_warehouse(run, warehouse):
    assert (
        run("import-store")[0]
        == run("retention", "--run-date", "2025-07-02", "--keep", "1")[0]
        == 0
    )
    _, output = run(
        "sql", f"SELECT concat('rows: ', count(*)) FROM {warehouse.name}.minute_bars"
    )
    assert "rows: 5|" in output


def test_analytics_run_on_etl_output(run, spark, warehouse):
    assert (
        run("bar-etl", "--mode", "full")[0]
        == run("refresh-analytics", "--source", "warehouse")[0]
        == 0
    )
    metrics_df = spark.table(f"{warehouse.name}.volatility_metrics")
    assert {row.symbol for row in metrics_df.collect()} == {
        "LEN21",
        "LEN22",
        "SPY",
        "TWICE",
    }


def test_reload_from_missing_directory_warns_and_succeeds(run, tmp_path, caplog):
    assert (
        run(
            "bar-etl",
            "--mode",
            "reload",
            "--root",
            str(tmp_path / "missing"),
            data_dir="",
        )[0]
        == 0
    )
    assert "Nothing is staged" in caplog.text


def test_query_saves_results_to_parquet(run, spark, tmp_path):
    assert run("query", "top_moves", "--save", str(tmp_path / "moves"))[0] == 0
    assert spark.read.parquet(str(tmp_path / "moves")).count() == 10


def test_stream_terminates_after_processing_available_data(run, spark, warehouse):
    assert run("stream-events", "quotes") == (0, "")
    assert spark.table(f"{warehouse.name}.quotes").count() == 600
