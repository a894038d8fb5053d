"""Main ETL job: decode vendor responses for the symbol universe, stage them as files and load the bar table."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.conventions import OHLCV, SERIES_KEY
from tickframe.functions.dates import load_time
from tickframe.functions.parsing import escape_newlines
from tickframe.jobs.file_loads import reload_staged_csv
from tickframe.jobs.outcome import Outcome, collect_metrics
from tickframe.operators.bars import bar_returns, incremental_returns
from tickframe.operators.conform import BAR_COLUMNS, label_bars, whole_volume
from tickframe.operators.coverage import table_profile
from tickframe.operators.ordering import first_by
from tickframe.operators.summaries import recent_bars
from tickframe.session import list_dir, run_in_parallel, materialize, broadcast_if_small
from tickframe.sources.csv_files import read_bars_csv, read_file_tree
from tickframe.sources.payloads import (
    DAILY_ENVELOPE,
    FETCH_ORDER,
    INTRADAY_LIST,
    KLINES,
    decode_bars,
    deduplicate_by_fetch_order,
)
from tickframe.sources.tables import SCHEMAS
from tickframe.sources.universe import get_requested_series
from tickframe.storage.exports import export_bars, export_list
from tickframe.storage.layouts import BARS
from tickframe.storage.table import create_empty_df
from tickframe.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Symbol universe filters for each fetch mode.
_MODE_FILTERS = {
    "test": {"priority": 1, "limit": 5},
    "priority1": {"priority": 1},
    "full": {},
}
MODES = (*_MODE_FILTERS, "reload")

_STAGING_DIR = "staged_bars"

# Staged files preserve the vendor's fractional volumes, whereas the table stores integers.
_STAGED_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in (BAR_COLUMNS | {"volume": "double"}).items()
)


def run_bar_etl(
    warehouse: Warehouse,
    payloads: DataFrame | None,
    universe: DataFrame | None,
    mode: str = "full",
    load: bool = True,
    staged_as: str = "csv",
    root: str | None = None,
) -> Outcome:
    """Stage bars for the requested series as Parquet and CSV, load them if `load` is set, and return the bar table.

    `reload` mode needs no input DataFrames. It reads the files staged in the `staged_as` format under `root`, which
    defaults to the warehouse's staging directory. CSV files may also come from external tools, and are audited as
    described in `reload_staged_csv`. The other modes also export series with no bars to `missing_series`, and their
    metrics cover the partitions that the staged bars belong to. Only new keys are inserted, so loads are idempotent.
    """
    if mode not in MODES:
        raise ValueError(f"The mode must be one of {', '.join(MODES)}")
    warehouse.open(BARS)
    output_dir, export_tasks = None, []
    if mode == "reload" and staged_as == "csv" and load:
        return replace(
            reload_staged_csv(warehouse, read_staged_files(warehouse, root)),
            rows=warehouse.read(BARS),
        )
    if mode == "reload":
        staged = materialize(staged_bars(warehouse, staged_as, root))
    else:
        staging = warehouse.run_folder(_STAGING_DIR)
        output_dir = warehouse.run_folder("bar_etl")
        requested_series = broadcast_if_small(
            get_requested_series(universe, **_MODE_FILTERS[mode])
        )
        export_bars(
            _decode_listed_bars(warehouse, payloads, requested_series),
            staging,
            ["asset_class"],
            formats=["parquet"],
        )
        staged = warehouse.spark.read.schema(_STAGED_SCHEMA).parquet(
            f"{staging}/format=parquet"
        )
        missing_series = requested_series.select(*SERIES_KEY).exceptAll(
            staged.select(*SERIES_KEY)
        )
        export_tasks = [
            partial(_copy_as_csv, staged, staging),
            partial(export_list, missing_series, f"{output_dir}/missing_series"),
        ]

    def load_and_profile() -> dict[str, object]:
        is_first_load = warehouse.is_empty(BARS)
        inserted = warehouse.insert_if_absent(
            BARS, staged.withColumn("volume", whole_volume())
        )
        affected_partitions = (
            warehouse.read(BARS)
            if is_first_load
            else warehouse.read_alongside(BARS, staged)
        )
        count, profile = run_in_parallel(
            warehouse.spark,
            inserted.count,
            lambda: collect_metrics(table_profile(affected_partitions)),
        )
        return {"inserted": count, **profile}

    metrics, staged_count, *_ = run_in_parallel(
        warehouse.spark, load_and_profile if load else dict, staged.count, *export_tasks
    )
    passed = not load or metrics["records"] >= staged_count
    return Outcome(
        warehouse.read(BARS), output_dir, {"staged": staged_count, **metrics}, passed
    )


def read_staged_files(warehouse: Warehouse, root: str | None = None) -> DataFrame:
    """Read the CSV files under `root` (default: the staging directory). A missing directory yields no rows."""
    spark = warehouse.spark
    root = root or warehouse.folder(_STAGING_DIR)
    return (
        read_file_tree(spark, root)
        if list_dir(spark, root)
        else create_empty_df(spark, SCHEMAS["bar_files"])
    )


def staged_bars(
    warehouse: Warehouse, file_format: str, root: str | None = None
) -> DataFrame:
    """Read the bars staged in `file_format` across all runs, deduplicated to the earliest record per key."""
    spark = warehouse.spark
    root = root or warehouse.folder(_STAGING_DIR)
    if not list_dir(spark, root):
        log.warning("Nothing is staged in %s", root)
        return create_empty_df(spark, _STAGED_SCHEMA)
    if file_format == "csv":
        bars = read_bars_csv(read_file_tree(spark, root)).filter("readable")
        bars = bars.withColumn("inserted_at", F.coalesce("staged_at", load_time()))
    else:
        bars = spark.read.schema(_STAGED_SCHEMA).parquet(
            root, pathGlobFilter="*.parquet"
        )
    return first_by(bars.select(*BARS.names), BARS.key, ["inserted_at"])


def _copy_as_csv(staged: DataFrame, staging: str) -> None:
    """Write staged bars as CSV per asset class, since a partitioned write would omit `asset_class` from the files."""
    escaped_bars = staged.withColumns(
        {
            name: escape_newlines(F.col(name))
            for name, dtype in staged.dtypes
            if dtype == "string"
        }
    )

    def write_partition(partition_dir: str) -> None:
        partition_bars = escaped_bars.filter(
            F.col("asset_class") == partition_dir.partition("=")[2]
        )
        export_list(
            partition_bars.select(*BAR_COLUMNS), f"{staging}/format=csv/{partition_dir}"
        )

    partition_dirs = (
        name
        for name in list_dir(staged.sparkSession, f"{staging}/format=parquet")
        if "=" in name
    )
    run_in_parallel(
        staged.sparkSession,
        *(partial(write_partition, partition_dir) for partition_dir in partition_dirs),
    )


def _decode_listed_bars(
    warehouse: Warehouse, payloads: DataFrame, requested_series: DataFrame
) -> DataFrame:
    """Decode bars and add returns for the requested series, using only responses from each asset class's vendor."""
    is_crypto = (F.col("endpoint") == KLINES).alias("is_crypto")
    series_lookup = requested_series.withColumn(
        "is_crypto", F.col("asset_class") == "crypto"
    )
    join_keys = [*SERIES_KEY, "is_crypto"]
    requested_payloads = payloads.select("*", is_crypto).join(
        series_lookup, join_keys, "left_semi"
    )
    decoded = decode_bars(requested_payloads, DAILY_ENVELOPE, INTRADAY_LIST, KLINES)
    deduplicated = deduplicate_by_fetch_order(
        decoded.select(*SERIES_KEY, "ts", *FETCH_ORDER, *OHLCV, "adj_close"),
        *SERIES_KEY,
    )
    bars = deduplicated.join(requested_series, list(SERIES_KEY))
    if warehouse.is_empty(BARS):
        return label_bars(bar_returns(bars)).select(*BARS.names)
    bars = materialize(bars)
    return label_bars(
        incremental_returns(bars, _read_adjacent_bars(warehouse, bars))
    ).select(*BARS.names)


def _read_adjacent_bars(warehouse: Warehouse, bars: DataFrame) -> DataFrame:
    """Read a superset of the stored bars needed to compute returns for the incoming `bars`.

    A series that only receives newer bars needs just its latest stored bar, which the summary holds. For other
    series, the summary identifies the months to read: those spanned by the incoming bars, plus the latest earlier
    month with data.
    """
    time_ranges = bars.groupBy(*SERIES_KEY).agg(
        F.min("ts").alias("start"), F.max("ts").alias("end")
    )
    series = time_ranges.join(warehouse.summary(BARS), list(SERIES_KEY))
    first_month = F.trunc("start", "month")
    lookback_month = F.coalesce(
        F.array_max(F.filter("months", lambda month: month < first_month)), first_month
    )
    required_months = F.filter(
        "months", lambda month: month.between(F.col("since"), F.to_date("end"))
    )
    partitions = (
        series.filter("start <= last_ts")
        .withColumn("since", lookback_month)
        .select("timeframe", F.explode(required_months))
    )
    columns = [*SERIES_KEY, "ts", "close", "inserted_at"]
    stored_bars = warehouse.read_alongside(BARS, partitions.toDF("timeframe", "ts"))
    return stored_bars.select(*columns).union(recent_bars(series).select(*columns))
