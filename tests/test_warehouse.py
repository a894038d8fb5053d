"""Warehouse writes are idempotent and recover from a crash at any step."""

import shutil
from contextlib import nullcontext
from dataclasses import replace
from datetime import date, datetime
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import at, make_df, local_path, collect_tuples
from tickframe.session import materialize, get_shared_dir
from tickframe.storage.table import Table
from tickframe.storage.warehouse import SchemaMismatchError, Warehouse

PRICES = Table(
    "prices",
    "symbol string, ts timestamp, close double",
    ("symbol", "ts"),
    period="month",
)


class SimulatedCrash(Exception):
    """Raised to simulate a killed process."""


@pytest.fixture
def prices(spark):
    def make_prices_df(*rows):
        records = [
            {"symbol": symbol, "ts": at(f"2025-0{month}-15"), "close": close}
            for symbol, month, close in rows
        ]
        return make_df(spark, PRICES.columns, records)

    return make_prices_df


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.name)


def crash_before_applying(warehouse: Warehouse, monkeypatch) -> None:
    original_sql = warehouse.spark.sql

    def patched_sql(statement: str):
        result = original_sql(statement)
        if "SET TBLPROPERTIES" in statement:
            monkeypatch.undo()
            raise SimulatedCrash
        return result

    monkeypatch.setattr(warehouse.spark, "sql", patched_sql)


def test_insert_if_absent_skips_existing_keys_including_null_keys(warehouse, prices):
    warehouse.insert_if_absent(PRICES, prices(("A", 1, 1), (None, 1, 1)))
    inserted = warehouse.insert_if_absent(
        PRICES, prices(("A", 1, 9), (None, 1, 9), ("A", 2, 2))
    )
    assert collect_tuples(inserted) == collect_tuples(prices(("A", 2, 2)))
    assert collect_tuples(warehouse.read(PRICES)) == collect_tuples(
        prices(("A", 1, 1), (None, 1, 1), ("A", 2, 2))
    )


def test_insert_if_absent_is_idempotent_for_sentinel_dates(spark, warehouse):
    df = make_df(
        spark,
        PRICES.columns,
        [{"symbol": "A", "ts": at(day)} for day in ("0001-01-01", "9999-12-31")],
    )
    for _ in range(2):
        warehouse.insert_if_absent(PRICES, df)
    assert collect_tuples(warehouse.read(PRICES)) == collect_tuples(df)


def test_time_range_read_prunes_partitions(warehouse, prices):
    warehouse.append(PRICES, prices(("A", 1, 1), ("A", 2, 2), ("A", 3, 3)))
    for file in local_path(warehouse.location).glob(
        "prices/month=2025-0[13]-01/*.parquet"
    ):
        file.write_text("damaged for the test")
    assert collect_tuples(
        warehouse.read(PRICES, date(2025, 2, 15), datetime(2025, 2, 15))
    ) == collect_tuples(prices(("A", 2, 2)))


def test_replace_symbols_removes_old_rows_from_all_partitions(warehouse, prices):
    warehouse.append(PRICES, prices(("A", 1, 1), ("A", 2, 1), ("B", 2, 1), ("B", 2, 1)))
    warehouse.replace_symbols(PRICES, prices(("A", 3, 7)))
    assert collect_tuples(warehouse.read(PRICES)) == collect_tuples(
        prices(("A", 3, 7), ("B", 2, 1), ("B", 2, 1))
    )


@pytest.mark.parametrize("stop", [None, "before the commit", "after the commit"])
def test_generational_replace_is_atomic_and_preserves_existing_files(
    warehouse, prices, monkeypatch, stop
):
    table = replace(PRICES, generational=True)
    other_rows = [(symbol, 2, 1) for symbol in "BCDEFGHIJK"]
    old_rows = [("A", 1, 1), ("A", 2, 1)]
    table_dir = local_path(warehouse.location) / "prices"
    later_run = reopen_warehouse(warehouse)
    warehouse.append(table, prices(*old_rows, *other_rows))
    original_files = set(table_dir.rglob("*.parquet"))

    if stop == "before the commit":
        monkeypatch.setattr(later_run, "_set", Mock(side_effect=SimulatedCrash))
    elif stop:
        crash_before_applying(warehouse, monkeypatch)
    with pytest.raises(SimulatedCrash) if stop else nullcontext():
        later_run.replace_symbols(table, prices(("A", 3, 7)))
    committed_rows = old_rows if stop == "before the commit" else [("A", 3, 7)]
    assert collect_tuples(reopen_warehouse(warehouse).read(table)) == collect_tuples(
        prices(*committed_rows, *other_rows)
    )

    # Later inserts and generations must not expose replaced or uncommitted rows.
    reopen_warehouse(warehouse).insert_if_absent(
        table, prices(("A", 1, 1), ("B", 2, 9))
    )
    reopen_warehouse(warehouse).replace_symbols(table, prices(("K", 1, 5)))
    assert collect_tuples(warehouse.read(table)) == collect_tuples(
        prices(*{*committed_rows, ("A", 1, 1)}, *other_rows[:-1], ("K", 1, 5))
    )
    assert original_files < set(table_dir.rglob("*.parquet"))


def test_upsert_recovers_from_crash_between_partition_moves(
    warehouse, prices, monkeypatch
):
    def move_and_crash(source: str, target: str) -> None:
        Warehouse._move(warehouse, source, target)
        raise SimulatedCrash

    warehouse.append(PRICES, prices(("A", 1, 1), ("A", 2, 1), ("B", 2, 1), ("A", 3, 1)))
    monkeypatch.setattr(warehouse, "_move", move_and_crash)
    with pytest.raises(SimulatedCrash):
        warehouse.upsert(PRICES, prices(("A", 1, 5), ("A", 2, 5)))
    expected = prices(("A", 1, 5), ("A", 2, 5), ("B", 2, 1), ("A", 3, 1))
    assert collect_tuples(reopen_warehouse(warehouse).read(PRICES)) == collect_tuples(
        expected
    )


@pytest.mark.parametrize(
    ("change", "remaining"),
    [
        (
            lambda run, df: run.drop_partitions(PRICES, [date(2025, 1, 1)]),
            [("A", 2, 1)],
        ),
        (
            lambda run, df: run.rewrite_partitions(PRICES, df),
            [("B", 1, 5), ("A", 2, 1)],
        ),
        (lambda run, df: run.replace(PRICES, df), [("B", 1, 5)]),
    ],
    ids=["drop", "rewrite", "replace"],
)
def test_removed_files_from_earlier_run_are_archived(
    warehouse, prices, change, remaining
):
    def list_parquet_files(directory: str) -> set[str]:
        return {
            f"{file.parent.name}/{file.name}"
            for file in local_path(directory).rglob("*.parquet")
        }

    warehouse.append(PRICES, prices(("A", 1, 1), ("A", 2, 1)))
    original_files = list_parquet_files(warehouse.location)
    later_run = reopen_warehouse(warehouse)
    for _ in range(2):
        change(later_run, prices(("B", 1, 5)))
    assert collect_tuples(reopen_warehouse(warehouse).read(PRICES)) == collect_tuples(
        prices(*remaining)
    )
    assert (
        list_parquet_files(warehouse.folder("retired"))
        == original_files - list_parquet_files(f"{warehouse.location}/prices")
        != set()
    )


def test_schema_mismatch_fails_append_but_allows_replace(warehouse, prices):
    warehouse.append(
        replace(PRICES, columns="symbol string, ts timestamp, close string"),
        prices(("A", 1, 1)),
    )
    with pytest.raises(SchemaMismatchError, match="close double"):
        reopen_warehouse(warehouse).append(PRICES, prices(("A", 1, 1)))
    reopen_warehouse(warehouse).replace(PRICES, prices(("B", 1, 1)))
    assert collect_tuples(reopen_warehouse(warehouse).read(PRICES)) == collect_tuples(
        prices(("B", 1, 1))
    )


def test_failed_replace_preserves_existing_table(warehouse, prices):
    warehouse.append(PRICES, prices(("A", 1, 1)))
    with pytest.raises(Exception, match="made up"):
        warehouse.replace(
            PRICES,
            prices(("B", 1, 1)).withColumn(
                "close", F.raise_error("made up for the test")
            ),
        )
    assert collect_tuples(reopen_warehouse(warehouse).read(PRICES)) == collect_tuples(
        prices(("A", 1, 1))
    )
    reopen_warehouse(warehouse).replace(PRICES, prices(("C", 2, 1)))
    assert collect_tuples(warehouse.read(PRICES)) == collect_tuples(prices(("C", 2, 1)))


def test_next_read_recovers_from_crash_between_drop_and_rename(
    warehouse, prices, monkeypatch
):
    warehouse.append(PRICES, prices(("A", 1, 1), ("B", 1, 1)))
    crash_before_applying(warehouse, monkeypatch)
    with pytest.raises(SimulatedCrash):
        warehouse.replace_symbols(PRICES, prices(("A", 2, 2)))
    warehouse.spark.sql(f"DROP TABLE {warehouse.qualified(PRICES)}")
    assert collect_tuples(reopen_warehouse(warehouse).read(PRICES)) == collect_tuples(
        prices(("A", 2, 2), ("B", 1, 1))
    )


def test_rewrite_recovers_from_crash_after_partition_drop(
    warehouse, prices, monkeypatch
):
    warehouse.append(PRICES, prices(("A", 1, 1), ("B", 1, 1), ("A", 2, 1)))
    crash_before_applying(warehouse, monkeypatch)
    with pytest.raises(SimulatedCrash):
        warehouse.rewrite_partitions(
            PRICES, warehouse.read(PRICES).filter("symbol = 'B'")
        )
    warehouse.spark.sql(
        f"ALTER TABLE {warehouse.qualified(PRICES)} DROP PARTITION (month = '2025-01-01')"
    )
    assert collect_tuples(reopen_warehouse(warehouse).read(PRICES)) == collect_tuples(
        prices(("B", 1, 1), ("A", 2, 1))
    )


@pytest.mark.parametrize(
    "left_in",
    ["", "_temporary/0/task_202501010000_0001_m_000000"],
    ids=["published", "pending"],
)
def test_orphan_files_from_interrupted_append_do_not_create_duplicates(
    spark, warehouse, prices, left_in
):
    scratch_warehouse = Warehouse.scratch(spark)
    scratch_warehouse.append(PRICES, prices(("A", 1, 1)))
    warehouse.open(PRICES)
    source, target = (
        local_path(wh.location) / "prices" for wh in (scratch_warehouse, warehouse)
    )
    shutil.copytree(source / "month=2025-01-01", target / left_in / "month=2025-01-01")
    reopen_warehouse(warehouse).insert_if_absent(
        PRICES, prices(("A", 1, 1), ("B", 1, 1))
    )
    assert collect_tuples(warehouse.read(PRICES)) == collect_tuples(
        prices(("A", 1, 1), ("B", 1, 1))
    )


def test_replace_preserves_partition_values_that_need_escaping(warehouse, prices):
    partitioned_table = replace(PRICES, split_by=("symbol",))
    warehouse.replace(partitioned_table, prices(("N/A", 1, 1), ("A B%", 1, 1)))
    assert collect_tuples(warehouse.read(partitioned_table)) == collect_tuples(
        prices(("N/A", 1, 1), ("A B%", 1, 1))
    )


def test_scratch_data_uses_configured_checkpoint_dir(spark, warehouse):
    checkpoint_dir = local_path(spark.conf.get("spark.checkpoint.dir"))
    materialized = materialize(spark.range(3))
    assert list(checkpoint_dir.glob("*/rdd-*")) and materialized.count() == 3
    assert local_path(warehouse.location).parent == checkpoint_dir


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
