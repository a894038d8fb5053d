"""Jobs that load CSV and Parquet directories. Malformed rows and files are counted and skipped without raising."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.conventions import OHLCV, SERIES_KEY, STOCK_VENDOR
from tickframe.functions.dates import load_time
from tickframe.functions.parsing import read_text, truncate
from tickframe.jobs.outcome import Outcome, collect_metrics
from tickframe.operators.conform import (
    coerce_bars,
    combine_bars,
    conform_bars,
    conform_bars_with_defaults,
)
from tickframe.operators.coverage import coverage_by_symbol, extent_aggregates
from tickframe.operators.lookups import latest_market_snapshot
from tickframe.operators.ordering import first_by
from tickframe.operators.quality import load_audit
from tickframe.session import run_in_parallel, materialize
from tickframe.sources import csv_files
from tickframe.sources.csv_files import FILE_ORDER, file_name_token, filter_by_directory
from tickframe.sources.parquet_files import read_bars_parquet
from tickframe.storage.exports import export_list
from tickframe.storage.layouts import BARS, DAILY_BARS
from tickframe.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

HISTORY_SUFFIX = "_ohlcv_5y.csv"

_COUNT_COLUMNS = ("inserted", "skipped", "errors")


def load_csv_files(warehouse: Warehouse, files: DataFrame) -> Outcome:
    """Insert new bars from CSV files written by the main ETL job or external tools, and return a per-file audit.

    Duplicate keys are resolved by preferring the ETL job's files, then the first path, then the first line. A file
    is `loaded` if it has a bar header and data rows. Files that are not loaded, or have no valid rows, are exported
    to `failed_files`.
    """
    parsed_rows = conform_bars(csv_files.read_bars_csv(files))
    output_dir = warehouse.run_folder("staged_csv")
    parsed_rows = parsed_rows.withColumn(
        "inserted_at", F.coalesce("staged_at", "inserted_at")
    )
    deduplicated, line_counts = _deduplicate_and_count_lines(
        parsed_rows.fillna({"data_source": STOCK_VENDOR})
    )
    inserted = warehouse.insert_if_absent(BARS, deduplicated).selectExpr(
        "path", "volume", "1L AS inserted"
    )
    counts = combine_bars(
        csv_files.list_files(files).select("path"), line_counts, inserted
    ).fillna(0)
    audit = materialize(
        counts.groupBy("path").agg(
            (F.sum("lines") > 0).alias("loaded"),
            F.sum("inserted").alias("inserted"),
            (F.sum("readable") - F.sum("inserted")).alias("skipped"),
            (F.sum("lines") - F.sum("readable")).alias("errors"),
            F.sum("volume").alias("volume_inserted"),
        )
    )
    has_failed = F.col("inserted") + F.col("skipped") == 0
    reason = (
        F.when(F.col("loaded"), "no readable line")
        .otherwise("no line under a header of bars")
        .alias("reason")
    )
    sum_exprs = (F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS)
    totals = audit.agg(F.count_if(has_failed).alias("failed_files"), *sum_exprs)
    metrics, _ = run_in_parallel(
        warehouse.spark,
        lambda: collect_metrics(totals),
        lambda: export_list(
            audit.filter(has_failed).select("path", reason),
            f"{output_dir}/failed_files",
        ),
    )
    return Outcome(audit, output_dir, metrics)


def _deduplicate_and_count_lines(parsed_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first valid row per bar key and the `lines` and `readable` counts per file, parsing the input once.

    Every row is grouped by file, and valid rows are also grouped by bar key in the same aggregation.
    """
    value_columns = ", ".join(name for name in BARS.names if name not in BARS.key)
    order_columns = ", ".join(FILE_ORDER)
    group_exprs = [
        "IF(is_bar, NULL, path) AS file",
        *(f"IF(is_bar, {name}, NULL) AS {name}" for name in BARS.key),
    ]
    first_row_expr = f"min_by(IF(is_bar, struct(path, {value_columns}), NULL), IF(is_bar, struct({order_columns}), NULL)) AS first"
    exploded = parsed_rows.withColumn("is_bar", F.explode(F.lit([False, True]))).filter(
        "readable OR NOT is_bar"
    )
    agg_exprs = first_row_expr, "count(*) AS lines", "count_if(readable) AS readable"
    aggregated = materialize(
        exploded.groupBy(*map(F.expr, group_exprs)).agg(*map(F.expr, agg_exprs))
    )
    line_counts = aggregated.filter("file IS NOT NULL").selectExpr(
        "file AS path", "lines", "readable"
    )
    return aggregated.filter("file IS NULL").select(*BARS.key, "first.*"), line_counts


def load_staged_csv(
    warehouse: Warehouse, files: DataFrame, asset_class: str | None = None
) -> Outcome:
    """Run `load_csv_files` on the `staged/` directory, or on one of its asset class subdirectories."""
    return load_csv_files(warehouse, filter_by_directory(files, "staged", asset_class))


def reload_staged_csv(warehouse: Warehouse, files: DataFrame) -> Outcome:
    """Run `load_csv_files` on an entire staging directory, excluding `history/`, `snapshots/` and `legacy/`.

    The run passes if the bar table grew by the audited insert count, unless every input row was malformed.
    """
    initial_count = warehouse.read(BARS).count()
    result = load_csv_files(
        warehouse, files.filter(~F.col("path").rlike("^(history|snapshots|legacy)/"))
    )
    if not any(result.facts.values()):
        log.warning("Nothing is staged")
    profile, (inserted, skipped, errors) = collect_metrics(
        warehouse.read(BARS).agg(*extent_aggregates())
    ), map(result.facts.get, _COUNT_COLUMNS)
    passed = profile["records"] == initial_count + inserted and (
        inserted + skipped > 0 or errors == 0
    )
    return Outcome(result.rows, result.folder, {**result.facts, **profile}, passed)


def load_staged_parquet(warehouse: Warehouse, root: str) -> Outcome:
    """Insert new bars from all Parquet files under `root`, and return statistics for each affected series.

    Duplicate keys are resolved by keeping the row with the earliest `inserted_at`.
    """
    bars = read_bars_parquet(warehouse.spark, root).withColumns(
        {
            "readable": F.col("symbol").isNotNull() & F.col("ts").isNotNull(),
            "inserted_at": F.coalesce("inserted_at", load_time()),
        }
    )
    deduplicated = materialize(
        conform_bars(first_by(bars.filter("readable"), BARS.key, ["inserted_at"]))
    )
    counts = load_audit(
        bars, warehouse.insert_if_absent(BARS, deduplicated), SERIES_KEY
    ).select(*SERIES_KEY, "inserted", "skipped")
    series_stats = (
        warehouse.read(BARS)
        .groupBy(*SERIES_KEY)
        .agg(
            *extent_aggregates(),
            F.sum("volume").alias("total_volume"),
            F.count("adj_close").alias("adjusted_rows"),
        )
    )
    return Outcome(counts.join(series_stats.drop("records"), list(SERIES_KEY), "left"))


def load_fund_folder(warehouse: Warehouse, files: DataFrame) -> Outcome:
    """Append the valid rows from `staged/etf/` without deduplicating, and return the bar table.

    Missing columns are filled with defaults. The resulting row counts per series are exported to `stored_rows`.
    """
    optional_columns = (
        "asset_class",
        "index_membership",
        "data_source",
        "adjClose",
        "vwap",
        "returns",
        "log_returns",
    )
    parsed_rows = coerce_bars(
        csv_files.parse_csv_rows(
            filter_by_directory(files, "staged", "etf"),
            ["date", *OHLCV, "timeframe", *optional_columns],
        )
    )
    valid_rows = (
        parsed_rows.filter(F.col("readable") & F.col("volume").isNotNull())
        .withColumns(
            {
                "symbol": file_name_token(0),
                "timeframe": read_text(F.coalesce("timeframe", file_name_token(1))),
            }
        )
        .withColumnRenamed("adjClose", "adj_close")
    )
    warehouse.append(BARS, conform_bars_with_defaults(valid_rows))
    stored_bars = warehouse.read(BARS)
    output_dir = warehouse.run_folder("fund_folder")
    export_list(
        stored_bars.groupBy(*SERIES_KEY).agg(*extent_aggregates()),
        f"{output_dir}/stored_rows",
    )
    return Outcome(stored_bars, output_dir)


def rebuild_daily_table(warehouse: Warehouse, files: DataFrame) -> Outcome:
    """Overwrite the daily table from the history files without deduplicating, and return its coverage per symbol.

    `latest_close` is the close on the table's latest date, so it is null for a stale symbol.
    """
    parsed_rows = csv_files.read_bars_csv(
        filter_by_directory(files, "history").filter(
            F.col("path").endswith(HISTORY_SUFFIX)
        )
    )
    valid_rows = parsed_rows.filter(F.col("readable") & F.col("volume").isNotNull())
    warehouse.replace(
        DAILY_BARS,
        valid_rows.withColumns(
            {"volume": truncate(F.col("volume")), "inserted_at": load_time()}
        ),
    )
    daily_bars = warehouse.read(DAILY_BARS)
    latest_closes = (
        latest_market_snapshot(daily_bars)
        .groupBy("symbol")
        .agg(F.max("close").alias("latest_close"))
    )
    return Outcome(
        coverage_by_symbol(daily_bars)
        .drop("span_days")
        .join(latest_closes, "symbol", "left")
    )


def harmonize_dumps(warehouse: Warehouse, files: DataFrame) -> Outcome:
    """Return the table dumps under `legacy/` in a unified schema, and export a report of their header conflicts."""
    dumps = filter_by_directory(files, "legacy")
    output_dir = warehouse.run_folder("legacy_dumps")
    export_list(csv_files.profile_headers(dumps), f"{output_dir}/layouts")
    return Outcome(csv_files.read_table_dumps(dumps), output_dir)
