"""Jobs that store the daily bars of exchange-traded funds and rank the funds."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.conventions import FUND_ASSET_CLASS
from tickframe.functions.parsing import truncate
from tickframe.jobs.nightly import to_storage_schema
from tickframe.jobs.outcome import Outcome, collect_metrics
from tickframe.operators import funds as fund_operators
from tickframe.operators.bars import simple_returns
from tickframe.operators.conform import conform_fund_bars, whole_volume
from tickframe.operators.coverage import table_profile
from tickframe.operators.funds import rank_by_volatility_and_fee
from tickframe.operators.lookups import trailing_period
from tickframe.operators.ordering import with_rank
from tickframe.operators.rolling import trailing_volatility
from tickframe.session import list_dir, run_in_parallel, materialize, path_exists
from tickframe.sources.payloads import (
    FETCH_ORDER,
    decode_daily_envelope,
    decode_fund_profiles,
    deduplicate_by_fetch_order,
)
from tickframe.storage.exports import export_bars, export_list, export_report
from tickframe.storage.layouts import (
    DAILY_BARS,
    FUND_DAILY_BARS,
    FUND_PRICES,
    FUND_SNAPSHOT,
)
from tickframe.storage.table import Table
from tickframe.storage.warehouse import Warehouse

_SNAPSHOTS_DIR = "fund_snapshots"


def fund_bars(payloads: DataFrame, funds: DataFrame) -> DataFrame:
    """Decode daily bars, deduplicated by symbol and date. Responses for symbols not in `funds` are not decoded."""
    bars = decode_daily_envelope(payloads.join(funds, "symbol", "left_semi"))
    return deduplicate_by_fetch_order(
        bars.drop("timeframe", "endpoint"), "symbol"
    ).drop(*FETCH_ORDER)


def _to_fund_storage_schema(bars: DataFrame) -> DataFrame:
    return to_storage_schema(bars).withColumn("asset_class", F.lit(FUND_ASSET_CLASS))


def _with_fund_names(bars: DataFrame, funds: DataFrame) -> DataFrame:
    return bars.join(funds.select("symbol", "name"), "symbol").withColumn(
        "volume", whole_volume()
    )


def _save_and_report(
    warehouse: Warehouse,
    output_dir: str,
    table: Table,
    bars: DataFrame,
    build_report: Callable[[], DataFrame],
    order_by: str,
) -> Outcome:
    """Export `bars`, insert the new ones into `table` and write the report, all in parallel."""

    def write_report() -> DataFrame:
        report = build_report()
        export_report(report, f"{output_dir}/report", order_by)
        return report

    report, *_ = run_in_parallel(
        warehouse.spark,
        write_report,
        lambda: export_bars(bars, f"{output_dir}/bars"),
        lambda: warehouse.insert_if_absent(table, bars),
    )
    return Outcome(report, output_dir)


def rank_funds_nightly(
    warehouse: Warehouse,
    payloads: DataFrame,
    funds: DataFrame,
    run_date: date,
    period: str = "1M",
) -> Outcome:
    """Insert the trailing period's fund bars into the daily table, and rank funds by one-month volatility, then fee."""
    bars = materialize(trailing_period(fund_bars(payloads, funds), run_date, period))

    def build_ranking() -> DataFrame:
        metrics = fund_operators.monthly_metrics(simple_returns(bars))
        fund_metadata = funds.select("symbol", "name", "expense_ratio")
        return rank_by_volatility_and_fee(
            fund_metadata.join(metrics, "symbol"), "volatility_monthly"
        )

    output_dir = warehouse.run_folder("fund_ranking", run_date)
    return _save_and_report(
        warehouse,
        output_dir,
        DAILY_BARS,
        _to_fund_storage_schema(bars),
        build_ranking,
        "rank",
    )


def summarize_fund_history(
    warehouse: Warehouse, payloads: DataFrame, funds: DataFrame
) -> Outcome:
    """Store each fund's full history and rank the funds, taking names and fees from their vendor profiles."""
    bars = materialize(fund_bars(payloads, funds))

    def build_ranking() -> DataFrame:
        profiles = fund_operators.latest_profiles(decode_fund_profiles(payloads))
        summary = profiles.join(
            fund_operators.fund_summary(simple_returns(bars)), "symbol", "right"
        )
        return rank_by_volatility_and_fee(
            summary.fillna({"name": ""}), "volatility_annual"
        )

    output_dir = warehouse.run_folder("fund_history")
    return _save_and_report(
        warehouse,
        output_dir,
        DAILY_BARS,
        _to_fund_storage_schema(bars),
        build_ranking,
        "rank",
    )


def rank_funds_by_yearly_volatility(
    warehouse: Warehouse, payloads: DataFrame, funds: DataFrame
) -> Outcome:
    """Store bars enriched with fund names, and rank the funds by one-year volatility, then vendor-reported fee."""
    bars = materialize(fund_bars(payloads, funds))

    def build_ranking() -> DataFrame:
        fees = fund_operators.vendor_fees(decode_fund_profiles(payloads)).select(
            "symbol", "expense_ratio"
        )
        summary = funds.select("symbol", "name").join(
            fund_operators.yearly_summary(simple_returns(bars)), "symbol"
        )
        return rank_by_volatility_and_fee(
            summary.join(fees, "symbol", "left"), "volatility"
        )

    output_dir = warehouse.run_folder("fund_volatility")
    return _save_and_report(
        warehouse,
        output_dir,
        FUND_DAILY_BARS,
        _with_fund_names(bars, funds),
        build_ranking,
        "rank",
    )


def report_fund_performance(
    warehouse: Warehouse, payloads: DataFrame, funds: DataFrame
) -> Outcome:
    """Store fund prices, and report performance for every fund in `funds`, including those whose fetches all failed."""
    bars = materialize(fund_bars(payloads, funds))

    def build_summary() -> DataFrame:
        metrics = fund_operators.performance_summary(simple_returns(bars))
        status = (
            F.when(F.col("records").isNotNull(), "SUCCESS")
            .otherwise("FAILED")
            .alias("status")
        )
        summary = funds.join(metrics, "symbol", "left").select(
            "symbol", "name", status, *metrics.columns[1:]
        )
        return materialize(summary.fillna({"records": 0}))

    enriched_bars = _with_fund_names(bars, funds).withColumn(
        "adj_close", F.coalesce("adj_close", "close")
    )
    prices = enriched_bars.fillna(0, subset=["change", "change_percent"])
    return _save_and_report(
        warehouse,
        warehouse.run_folder("fund_performance"),
        FUND_PRICES,
        prices,
        build_summary,
        "symbol",
    )


def load_fund_snapshot(
    warehouse: Warehouse, payloads: DataFrame, funds: DataFrame
) -> Outcome:
    """Write a new snapshot of all funds' bars, fees and volatility, and overwrite the fund table with it.

    Earlier snapshots are retained. Snapshot files preserve nulls; the table fills them with zeros and empty strings.
    """
    derived_columns = {
        "volatility_20d": trailing_volatility(20),
        "volume": truncate(F.col("volume")),
    }
    bars = simple_returns(fund_bars(payloads, funds)).withColumns(derived_columns)
    column_renames = {"name": "etf_name", "returns": "daily_return"}
    snapshot = materialize(
        fund_operators.enrich_with_funds(bars, funds)
        .withColumnsRenamed(column_renames)
        .select(*FUND_SNAPSHOT.names)
    )
    output_dir = warehouse.run_folder(_SNAPSHOTS_DIR)
    run_in_parallel(
        warehouse.spark,
        lambda: export_bars(snapshot, output_dir),
        lambda: warehouse.replace(FUND_SNAPSHOT, conform_fund_bars(snapshot)),
    )
    stored_snapshot = warehouse.read(FUND_SNAPSHOT)
    return Outcome(
        stored_snapshot,
        output_dir,
        {"columns": stored_snapshot.columns, "records": stored_snapshot.count()},
    )


def latest_fund_snapshot(warehouse: Warehouse) -> DataFrame:
    """Read the latest complete snapshot written by `load_fund_snapshot`, without listing older snapshots' files."""
    spark = warehouse.spark
    root = warehouse.folder(_SNAPSHOTS_DIR)
    for run_dir in sorted(list_dir(spark, root), reverse=True):
        if path_exists(spark, f"{root}/{run_dir}/format=parquet/_SUCCESS"):
            return spark.read.schema(FUND_SNAPSHOT.columns).parquet(
                f"{root}/{run_dir}/format=parquet"
            )
    return spark.createDataFrame([], FUND_SNAPSHOT.columns)


def score_fund_fees(warehouse: Warehouse, snapshot: DataFrame) -> Outcome:
    """Rank the funds in a snapshot by volatility per unit of fee, and flag the cheapest fund for each index.

    The top ten scores are exported to `top_scores`, and the five most volatile funds to `most_volatile`.
    """
    snapshot = materialize(snapshot)
    scores = fund_operators.fee_adjusted_score(simple_returns(snapshot))
    ranked = with_rank(
        scores, F.desc_nulls_last("score"), "symbol", "index_tracked", "expense_ratio"
    )
    output_dir = warehouse.run_folder("fund_fee_scores")
    metrics, *_ = run_in_parallel(
        warehouse.spark,
        lambda: collect_metrics(table_profile(snapshot)),
        lambda: export_list(
            fund_operators.top_funds(ranked, "score", 10), f"{output_dir}/top_scores"
        ),
        lambda: export_list(
            fund_operators.top_funds(ranked, "volatility_annual", 5),
            f"{output_dir}/most_volatile",
        ),
    )
    return Outcome(fund_operators.cheapest_fund_per_index(ranked), output_dir, metrics)
