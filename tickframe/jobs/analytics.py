"""Jobs that compute analytics from stored bars and persist the results."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.conventions import BENCHMARK
from tickframe.functions.dates import epoch_micros, timestamp_literal
from tickframe.jobs.outcome import Outcome
from tickframe.operators import correlations, coverage, quality, risk, rolling
from tickframe.operators.bars import deduplicate_bars, simple_returns
from tickframe.operators.conform import combine_bars
from tickframe.operators.events import significant_events
from tickframe.operators.indicators import technical_indicators
from tickframe.operators.pair_changes import pair_changes
from tickframe.operators.spreads import pair_signals
from tickframe.operators.tiles import Tiles
from tickframe.session import run_in_parallel, materialize
from tickframe.sources.universe import get_listed_symbols
from tickframe.storage import layouts
from tickframe.storage.exports import export_list, export_matrix
from tickframe.storage.runs import FinishedRuns, RunLog
from tickframe.storage.table import Table
from tickframe.storage.warehouse import Warehouse

# Pairwise reports are compressed above this fund count, at which the matrix is about 80 MB of text.
PLAIN_REPORT_FUNDS = 2000


def analytics_runs(warehouse: Warehouse) -> RunLog:
    return RunLog(warehouse, layouts.ANALYTICS_RUNS, layouts.RESULT_TABLES)


def materialize_analytics(
    warehouse: Warehouse,
    daily_bars: DataFrame,
    run_time: datetime,
    benchmark: str = BENCHMARK,
) -> Outcome:
    """Atomically publish one run of betas, correlations, volatilities and significant events to the result tables.

    Other runs are unaffected. A run that already finished is skipped, and an interrupted one is rewritten. Returns
    the key metric of every row across all finished runs.
    """
    run_log = analytics_runs(warehouse)
    _store_run(run_log, daily_bars, run_time, benchmark)
    return Outcome(_key_metrics(run_log.finished()))


def backfill_analytics(
    warehouse: Warehouse,
    daily_bars: DataFrame,
    run_times: Iterable[datetime],
    benchmark: str = BENCHMARK,
) -> Outcome:
    """Backfill a run for each run time, in any order, from the bars loaded as of that time. Returns `run_changes`."""
    run_log = analytics_runs(warehouse)
    stored_count = 0
    for run_time in run_times:
        stored_count += _store_run(
            run_log,
            daily_bars.filter(F.col("inserted_at") <= timestamp_literal(run_time)),
            run_time,
            benchmark,
        )
    return Outcome(run_changes(run_log.finished()), facts={"stored_runs": stored_count})


def roll_back_run(warehouse: Warehouse, run_time: datetime) -> Outcome:
    """Roll back a finished run, e.g. one computed from bad data, and return the manifest of the now-current run.

    If there is no finished run for `run_time`, nothing changes and the result has `passed=False`.
    """
    run_log = analytics_runs(warehouse)
    if is_finished := epoch_micros(run_time) in run_log.finished().times:
        run_log.drop([epoch_micros(run_time)])
    return Outcome(run_log.finished().current(run_log.manifest), passed=is_finished)


def expire_runs(warehouse: Warehouse, keep: int = 30) -> Outcome:
    """Retain the latest `keep` finished runs, and report each finished run's row counts and retention status (`fate`).

    Interrupted runs older than the oldest retained run are also deleted. Newer ones are retained because they may
    still be resumed. Only the manifest is read, so the cost does not depend on the size of a run.
    """
    if keep < 1:
        raise ValueError("At least the current run has to be kept.")
    run_log = analytics_runs(warehouse)
    finished = run_log.finished()
    retained = finished.times[-keep:]
    expired = set(finished.times[:-keep])
    abandoned = {
        time
        for time in run_log.stored_times() - expired
        if retained and time < retained[0]
    }
    status = (
        F.when(F.unix_micros("calculated_at").isin(*retained), "kept")
        .otherwise("expired")
        .alias("fate")
    )
    report = materialize(
        finished.all(run_log.manifest).select(
            "calculated_at", "result_table", "records", status
        )
    )
    run_log.drop(expired | abandoned)
    return Outcome(
        report,
        facts={
            "kept": len(retained),
            "expired": len(expired),
            "abandoned": len(abandoned),
        },
    )


def run_changes(runs: FinishedRuns) -> DataFrame:
    """Summarize each finished run per result table, including empty ones, and compare it with the previous run.

    `added` and `removed` count the unmatched rows between the two runs, and `mean_abs_change` is computed over the
    key metrics of the matched rows. `is_current` flags the run exposed by the views.
    """
    run_key = ["calculated_at", "result_table"]
    table_window = Window.partitionBy("result_table").orderBy("calculated_at")
    manifest = runs.all(layouts.ANALYTICS_RUNS).select(
        *run_key,
        F.lag("calculated_at").over(table_window).alias("previous_at"),
        F.lag("records", default=0).over(table_window).alias("previous_records"),
        F.lead("calculated_at").over(table_window).isNull().alias("is_current"),
    )
    agg_exprs = (
        "count(*) AS n_rows",
        "sum(observations) AS observations",
        "avg(abs(value)) AS mean_abs_value",
    )
    totals = _key_metrics(runs).groupBy(*run_key).agg(*map(F.expr, agg_exprs))
    match_stats = (
        _symbol_matches(runs)
        .join(manifest, [*run_key, "previous_at"], "left_semi")
        .drop("previous_at")
        .unionByName(_pair_matches(runs))
        .groupBy(*run_key)
        .agg(
            F.sum("matches").alias("matches"),
            F.try_divide(F.sum("change_sum"), F.sum("changes")).alias("change"),
        )
    )
    metric_exprs = (
        "nvl(n_rows, 0) AS records",
        "nvl(observations, 0) AS observations",
        "mean_abs_value",
        "nvl(n_rows, 0) - nvl(matches, 0) AS added",
        "previous_records - nvl(matches, 0) AS removed",
        "change AS mean_abs_change",
        "is_current",
    )
    return (
        manifest.join(totals, run_key, "left")
        .join(match_stats, run_key, "left")
        .selectExpr(*run_key, *metric_exprs)
    )


def _symbol_matches(runs: FinishedRuns) -> DataFrame:
    """Aggregate changes in the per-symbol tables by run, table and the latest earlier run containing the same key."""
    key_window = Window.partitionBy("result_table", "symbol", "detail").orderBy(
        "calculated_at"
    )
    change = F.col("value") - F.lag("value").over(key_window)
    return (
        _key_metrics(runs)
        .filter(F.col("result_table") != layouts.CORRELATION_MATRIX.name)
        .withColumns(
            {"previous_at": F.lag("calculated_at").over(key_window), "change": change}
        )
        .groupBy("calculated_at", "result_table", "previous_at")
        .agg(
            *map(
                F.expr,
                (
                    "count(*) AS matches",
                    "count(change) AS changes",
                    "sum(abs(change)) AS change_sum",
                ),
            )
        )
    )


def _pair_matches(runs: FinishedRuns) -> DataFrame:
    """Return partial aggregates of correlation changes for the pairs also present in the previous run."""
    table = layouts.CORRELATION_MATRIX
    manifest = runs.all(layouts.ANALYTICS_RUNS).filter(
        F.col("result_table") == table.name
    )
    pairs = runs.all(table).withColumns(
        {"run": F.unix_micros("calculated_at"), "value": F.col("correlation")}
    )
    partial_sums = pair_changes(
        pairs, sorted(runs.times), manifest.agg(F.max("records")).first()[0] or 0
    )
    return partial_sums.withColumns(
        {"calculated_at": F.timestamp_micros("run"), "result_table": F.lit(table.name)}
    ).drop("run")


def _store_run(
    run_log: RunLog, daily_bars: DataFrame, run_time: datetime, benchmark: str
) -> bool:
    """Compute and publish a run unless it is already fully stored. Return whether it was published."""
    if run_log.is_intact(run_time):
        return False
    returns = materialize(
        simple_returns(deduplicate_bars(daily_bars).select("symbol", "ts", "close"))
    )

    def compute_correlations() -> DataFrame:
        return correlations.return_correlations(
            Tiles.of(returns, ["returns"]), min_observations=1
        )

    result_builders = {
        layouts.BETA_RESULTS.name: lambda: risk.market_beta(returns, benchmark),
        layouts.CORRELATION_MATRIX.name: compute_correlations,
        layouts.VOLATILITY_METRICS.name: lambda: risk.volatility_metrics(returns),
        layouts.SIGNIFICANT_EVENTS.name: lambda: significant_events(returns),
    }
    run_log.publish(run_time, result_builders)
    return True


def _key_metrics(runs: FinishedRuns) -> DataFrame:
    def select_metric(
        table: Table,
        symbol: str,
        detail: str,
        value: str,
        observations: str = "observations",
    ) -> DataFrame:
        return runs.all(table).selectExpr(
            f"'{table.name}' AS result_table",
            f"{symbol} AS symbol",
            f"{detail} AS detail",
            f"{value} AS value",
            f"{observations} AS observations",
            "calculated_at",
        )

    return combine_bars(
        select_metric(layouts.BETA_RESULTS, "symbol", "''", "beta"),
        select_metric(layouts.CORRELATION_MATRIX, "symbol1", "symbol2", "correlation"),
        select_metric(
            layouts.VOLATILITY_METRICS, "symbol", "''", "annual_volatility_pct"
        ),
        select_metric(
            layouts.SIGNIFICANT_EVENTS,
            "symbol",
            "date_format(event_date, 'yyyy-MM-dd')",
            "return_pct",
            "1L",
        ),
    )


def write_fund_reports(
    warehouse: Warehouse, daily_bars: DataFrame, benchmark: str = BENCHMARK
) -> Outcome:
    """Write five CSV reports on the funds in the daily table, and return a single summary row.

    The reports are `betas`, `regressions`, `correlation_matrix`, `pair_signals` and `events`. The two pairwise
    reports are gzipped if there are more than `PLAIN_REPORT_FUNDS` funds.
    """
    bars = deduplicate_bars(daily_bars.filter(F.col("asset_class") == "etf")).select(
        "symbol", "ts", "close"
    )
    returns = materialize(simple_returns(bars))
    output_dir = warehouse.run_folder("fund_study")

    def export_and_summarize(
        name: str, rows: DataFrame, *agg_exprs: Column
    ) -> DataFrame:
        export_list(rows, f"{output_dir}/{name}")
        return rows.agg(*agg_exprs)

    def write_betas() -> DataFrame:
        betas = risk.guarded_beta(returns, benchmark).drop("observations")
        return export_and_summarize(
            "betas", betas, F.count("*").alias("betas"), F.avg("beta").alias("avg_beta")
        )

    def write_regressions() -> DataFrame:
        counts = F.count("*").alias("regressions"), F.count_if(
            F.col("alpha") > 0
        ).alias("positive_alphas")
        return export_and_summarize(
            "regressions", risk.capm_regression(returns, benchmark), *counts
        )

    def write_pair_reports() -> DataFrame:
        tiles = Tiles.of(correlations.with_price(returns), ["returns", "price"])
        symbols = tiles.histories.select("symbol")
        use_gzip = symbols.count() > PLAIN_REPORT_FUNDS

        def write_matrix() -> DataFrame:
            # Recomputing the matrix cells is cheaper than persisting them.
            cells = correlations.correlation_matrix(
                tiles.only("returns"), correlation="returns"
            )
            export_matrix(
                cells,
                "correlation",
                f"{output_dir}/correlation_matrix",
                symbols=symbols,
                gzip=use_gzip,
            )
            is_highly_correlated = F.abs("correlation") > correlations.HIGH_CORRELATION
            return cells.filter("row_symbol < column_symbol").agg(
                F.count_if(is_highly_correlated).alias("high_correlation_pairs")
            )

        def write_signals() -> DataFrame:
            # The rows are already sorted by the ranking step.
            signals = pair_signals(tiles.only("price"))
            export_list(signals, f"{output_dir}/pair_signals", use_gzip)
            return signals.agg(F.count("*").alias("pair_signals"))

        return combine_bars(
            *run_in_parallel(warehouse.spark, write_matrix, write_signals)
        )

    def write_events() -> DataFrame:
        direction = (
            F.when(F.col("event_return") > 0, "UP").otherwise("DOWN").alias("direction")
        )
        events = significant_events(returns).select(
            "symbol", "event_date", "event_return", "close_price", direction
        )
        return export_and_summarize(
            "events", events, F.count("*").alias("significant_events")
        )

    profile = coverage.table_profile(returns).select("symbols", "first_ts", "last_ts")
    metrics = combine_bars(
        profile,
        *run_in_parallel(
            warehouse.spark,
            write_betas,
            write_regressions,
            write_pair_reports,
            write_events,
        ),
    )
    return Outcome(
        metrics.agg(*(F.max(name).alias(name) for name in metrics.columns)), output_dir
    )


def store_rolling_statistics(warehouse: Warehouse, daily_bars: DataFrame) -> Outcome:
    """Rebuild the table of rolling return statistics."""
    return _overwrite_table(
        warehouse,
        layouts.ROLLING_STATISTICS,
        rolling.rolling_statistics(deduplicate_bars(daily_bars)),
    )


def store_indicators(warehouse: Warehouse, bars: DataFrame) -> Outcome:
    """Rebuild the table of technical indicators for bars of all timeframes."""
    return _overwrite_table(
        warehouse, layouts.INDICATORS, technical_indicators(deduplicate_bars(bars))
    )


def store_peer_correlations(
    warehouse: Warehouse, daily_bars: DataFrame, funds: DataFrame
) -> Outcome:
    """Rebuild the table of rolling correlations between funds that track the same index."""
    index_funds = funds.select("symbol", "index_tracked").dropna()
    returns = simple_returns(deduplicate_bars(daily_bars).join(index_funds, "symbol"))
    tiles = Tiles.of(returns, ["returns"], within="index_tracked")
    return _overwrite_table(
        warehouse,
        layouts.PAIRWISE_CORRELATION,
        correlations.rolling_pair_correlation(tiles),
    )


def refresh_symbol_metadata(
    warehouse: Warehouse, bars: DataFrame, universe: DataFrame, run_date: date
) -> Outcome:
    """Rebuild the table of metadata and data coverage for every symbol in the universe."""
    metadata = coverage.symbol_metadata(bars, get_listed_symbols(universe), run_date)
    return _overwrite_table(warehouse, layouts.SYMBOL_METADATA, metadata)


def record_data_quality(
    warehouse: Warehouse, bars: DataFrame, run_date: date
) -> Outcome:
    """Insert each series' data quality score for `run_date` if absent, and return the rows for that date."""
    warehouse.insert_if_absent(
        layouts.DATA_QUALITY, materialize(quality.data_quality_scores(bars, run_date))
    )
    return Outcome(warehouse.read(layouts.DATA_QUALITY, run_date, run_date))


def _overwrite_table(warehouse: Warehouse, table: Table, rows: DataFrame) -> Outcome:
    warehouse.replace(table, rows)
    return Outcome(warehouse.read(table))
