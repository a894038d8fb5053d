"""Nightly jobs that update the daily and minute bar tables. A failed symbol never blocks the others.

Historical statistics come from the table summaries, so a run's cost scales with the amount of data fetched.
"""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.conventions import (
    FUND_ASSET_CLASS,
    MINUTE,
    OHLCV,
    PRICE_COLUMNS,
    STOCK_VENDOR,
)
from tickframe.functions.dates import timestamp_literal, load_time
from tickframe.jobs.outcome import Outcome, collect_metrics
from tickframe.operators import funds as fund_operators
from tickframe.operators import quality
from tickframe.operators.bars import simple_returns
from tickframe.operators.conform import all_present, whole_volume
from tickframe.operators.lookups import trailing_period
from tickframe.session import run_in_parallel, materialize
from tickframe.sources import payloads as responses
from tickframe.storage.exports import export_bars, export_list, export_report
from tickframe.storage.layouts import DAILY_BARS, MINUTE_BARS, VALIDATED_BARS
from tickframe.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def to_storage_schema(vendor_bars: DataFrame) -> DataFrame:
    """Convert the stock vendor's decoded bars to the schema of the daily and minute tables."""
    storage_cols = {
        "volume": whole_volume(),
        "data_source": F.lit(STOCK_VENDOR),
        "inserted_at": load_time(),
    }
    return vendor_bars.withColumns(storage_cols)


def with_asset_class(
    vendor_bars: DataFrame, summary: DataFrame, funds: DataFrame | None = None
) -> DataFrame:
    """Add `asset_class`, which the vendor omits, from the symbol's latest stored bar. Funds default to `etf`."""
    bars = vendor_bars.join(
        summary.select("symbol", "labelled.asset_class"), "symbol", "left"
    )
    if funds is None:
        return bars
    bars = bars.join(
        funds.select("symbol", F.lit(FUND_ASSET_CLASS).alias("listed_as")).distinct(),
        "symbol",
        "left",
    )
    return bars.withColumn("asset_class", F.coalesce("asset_class", "listed_as")).drop(
        "listed_as"
    )


def _requested_symbols(payloads: DataFrame, endpoint: str) -> DataFrame:
    return payloads.filter(F.col("endpoint") == endpoint).select("symbol").distinct()


def _count_by_symbol(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy("symbol").agg(F.count("*").alias(count_col))


def incremental_refresh(
    warehouse: Warehouse,
    payloads: DataFrame,
    run_date: date,
    days: int = 5,
    funds: DataFrame | None = None,
) -> Outcome:
    """Insert new, complete bars from the last `days` days into the daily table, and report on all its symbols.

    `funds` supplies the asset class for funds that are not in the table yet.
    """
    since = timestamp_literal(run_date - timedelta(days=days))
    recent = responses.decode_eod_list(payloads).filter(
        (F.col("ts") >= since) & all_present(OHLCV)
    )
    fetched = to_storage_schema(responses.deduplicate_by_fetch_order(recent, "symbol"))
    incoming = materialize(
        with_asset_class(fetched, warehouse.summary(DAILY_BARS), funds)
    )
    insert_counts = _count_by_symbol(
        warehouse.insert_if_absent(DAILY_BARS, incoming), "inserted"
    )
    folder = warehouse.run_folder("daily_update", run_date)

    def write_report() -> DataFrame:
        summary = fund_operators.report_from_summary(
            warehouse.summary(DAILY_BARS), DAILY_BARS.summary.recent_bars
        )
        joined = summary.join(insert_counts, "symbol", "left").fillna({"inserted": 0})
        report = materialize(joined.select("symbol", "inserted", *summary.columns[1:]))
        export_report(report, f"{folder}/report", "symbol")
        return report

    fetches = _requested_symbols(payloads, responses.EOD_LIST).join(
        _count_by_symbol(incoming, "bars"), "symbol", "left"
    )
    fetch_stats = fetches.agg(
        F.count("bars").alias("succeeded"),
        F.count_if(F.col("bars").isNull()).alias("failed"),
    )
    report, metrics = run_in_parallel(
        warehouse.spark, write_report, lambda: collect_metrics(fetch_stats)
    )
    return Outcome(report, folder, metrics)


def update_minute_bars(
    warehouse: Warehouse, payloads: DataFrame, run_date: date
) -> Outcome:
    """Export the fetched minute bars, insert the new ones into the minute table, and audit every requested symbol."""
    minute_payloads = payloads.filter(F.col("timeframe") == MINUTE)
    decoded = responses.decode_intraday_list(minute_payloads).select(
        "symbol", "timeframe", "ts", *responses.FETCH_ORDER, *OHLCV
    )
    bars = materialize(
        decoded.withColumn("readable", all_present(["ts", *PRICE_COLUMNS]))
    )
    fetched = to_storage_schema(
        responses.deduplicate_by_fetch_order(bars.filter("readable"), "symbol")
    )
    incoming = materialize(with_asset_class(fetched, warehouse.summary(MINUTE_BARS)))
    folder = warehouse.run_folder("minute_update", run_date)
    inserted, _ = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.insert_if_absent(MINUTE_BARS, incoming),
        lambda: export_bars(incoming.select("symbol", "ts", *OHLCV), f"{folder}/bars"),
    )
    count_cols = ["inserted", "skipped", "errors", "records", "total_volume"]
    audit = (
        _requested_symbols(minute_payloads, responses.INTRADAY_LIST)
        .join(quality.load_audit(bars, inserted, ["symbol"]), "symbol", "left")
        .join(warehouse.summary(MINUTE_BARS), "symbol", "left")
        .withColumn("total_volume", F.col("total_volume").cast("bigint"))
        .selectExpr(
            "symbol",
            "inserted IS NOT NULL AS available",
            *count_cols,
            "first_ts AS earliest",
            "last_ts AS latest",
        )
    )
    return Outcome(audit.fillna(0, subset=count_cols), folder)


def replace_history(
    warehouse: Warehouse, payloads: DataFrame, funds: DataFrame, run_date: date
) -> Outcome:
    """Replace each available symbol's daily history with its latest five-year fetch, and rank the loaded symbols.

    Symbols whose fetches returned no data keep their existing rows and are listed under `unavailable`.
    """
    five_year_bars = trailing_period(
        responses.decode_eod_list(payloads), run_date, "5Y"
    )
    fetched = materialize(
        five_year_bars.select("symbol", "ts", *responses.FETCH_ORDER, *OHLCV)
    )
    bars = materialize(
        responses.deduplicate_by_fetch_order(
            responses.filter_latest_responses(fetched), "symbol"
        )
    )
    folder = warehouse.run_folder("history_replace", run_date)
    summary = fund_operators.symbol_summary(simple_returns(bars))
    table_summary = warehouse.summary(DAILY_BARS)
    stats = summary.join(
        table_summary.selectExpr("symbol", "records AS removed"), "symbol", "left"
    ).fillna({"removed": 0})
    ranking = fund_operators.rank_within_type(
        stats.select("symbol", "removed", *summary.columns[1:]), funds
    )

    incoming = with_asset_class(to_storage_schema(bars), table_summary, funds)
    unavailable = _requested_symbols(payloads, responses.EOD_LIST).join(
        ranking, "symbol", "left_anti"
    )
    top_rows, *_ = run_in_parallel(
        warehouse.spark,
        ranking.filter(F.col("rank") <= 5).select("rank", "type", "symbol").collect,
        lambda: warehouse.replace_symbols(DAILY_BARS, incoming),
        lambda: export_bars(bars.select("symbol", "ts", *OHLCV), f"{folder}/bars"),
        lambda: export_list(unavailable, f"{folder}/unavailable"),
        lambda: export_report(ranking, f"{folder}/summary", "type", "rank"),
    )
    top_symbols = {
        kind: [row.symbol for row in sorted(top_rows) if row.type == kind]
        for kind in ("ETF", "Stock")
    }
    return Outcome(
        ranking,
        folder,
        {
            "top_fund": next(iter(top_symbols["ETF"]), None),
            "top_stocks": top_symbols["Stock"],
        },
    )


def validated_ingest(
    warehouse: Warehouse, payloads: DataFrame, run_date: date
) -> Outcome:
    """Ingest symbols whose latest daily response is valid, run integrity checks, and report whether the run passed.

    Stale symbols are listed under `stale` and logged, but still stored.
    """
    warehouse.open(VALIDATED_BARS)
    latest = responses.filter_latest_responses(
        payloads.filter(F.col("endpoint") == responses.DAILY_ENVELOPE)
    )
    decoded = responses.decode_daily_envelope(latest).select(
        "symbol", "ts", *OHLCV, "adj_close"
    )
    payload_checks, bars = run_in_parallel(
        warehouse.spark,
        lambda: materialize(quality.validate_payloads(latest)),
        lambda: materialize(quality.validate_bars(decoded)),
    )
    summary = materialize(
        quality.validation_summary(bars).join(
            payload_checks.filter("is_valid"), "symbol", "left_semi"
        )
    )
    scorecard = quality.ingest_scorecard(payload_checks, summary, run_date)
    folder = warehouse.run_folder("validated", run_date)
    stale = summary.filter(
        ~quality.is_fresh(F.col("latest_date"), F.lit(run_date))
    ).select("symbol", "latest_date")

    def write_and_profile() -> dict[str, object]:
        expected_count = append_valid_symbols(warehouse, bars, summary, run_date)
        stored = _read_validated_bars(warehouse, run_date).join(
            summary.filter("is_valid"), "symbol", "left_semi"
        )
        return {
            "expected_records": expected_count,
            **collect_metrics(quality.integrity_profile(stored, by=())),
        }

    run_summary = scorecard.agg(
        F.bool_and("run_passed").alias("run_passed"),
        F.sum("inserted").alias("inserted"),
    )
    integrity, run_metrics, stale_count, _ = run_in_parallel(
        warehouse.spark,
        write_and_profile,
        lambda: collect_metrics(run_summary),
        stale.count,
        lambda: export_list(stale, f"{folder}/stale"),
    )
    if stale_count:
        log.warning("%d symbols are stale; see %s/stale", stale_count, folder)
    counts = {
        integrity[name]
        for name in ("expected_records", "total_records", "valid_volumes", "valid_ohlc")
    }
    metrics = {**run_metrics, **integrity, "stale_symbols": stale_count}
    return Outcome(
        scorecard,
        folder,
        metrics,
        passed=bool(run_metrics["run_passed"]) and len(counts) == 1,
    )


def append_valid_symbols(
    warehouse: Warehouse, bars: DataFrame, summary: DataFrame, run_date: date
) -> int:
    """Append all bars for the symbols marked valid in `summary`, and return those symbols' expected total row count.

    Existing rows for `run_date` are preserved, and their keys are not inserted again. The write is atomic, so an
    interruption never leaves a symbol partially loaded.
    """
    symbols = summary.filter("is_valid").select("symbol")
    existing = _read_validated_bars(warehouse, run_date)
    valid_bars = bars.join(symbols, "symbol", "left_semi").join(
        existing, list(VALIDATED_BARS.key), "left_anti"
    )
    new_bars = valid_bars.withColumns(
        {"volume": whole_volume(), "run_date": F.lit(run_date)}
    ).select(*VALIDATED_BARS.names)
    existing_count, new_count = run_in_parallel(
        warehouse.spark,
        existing.join(symbols, "symbol", "left_semi").count,
        new_bars.count,
    )
    if new_count:
        warehouse.rewrite_partitions(VALIDATED_BARS, existing.union(new_bars))
    return existing_count + new_count


def _read_validated_bars(warehouse: Warehouse, run_date: date) -> DataFrame:
    return warehouse.read(VALIDATED_BARS).filter(F.col("run_date") == run_date)
