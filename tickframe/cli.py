"""Command-line interface: one subcommand per job or stream, plus `query` and `sql` for exploring data."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe.conventions import ASSET_CLASSES, DAY, PERIOD_DAYS
from tickframe.jobs import analytics, etl, file_loads, funds, nightly, upkeep
from tickframe.jobs.logs import EVENTS_PER_FILE, compact_logs
from tickframe.jobs.outcome import Outcome
from tickframe.jobs.status import report_status
from tickframe.plans import catalog, inputs
from tickframe.session import build_session
from tickframe.sources.csv_files import read_file_tree, read_latest_snapshot
from tickframe.sources.tables import read_table, stream_table
from tickframe.sources.universe import expand_universe
from tickframe.storage import layouts
from tickframe.storage.database import Connection
from tickframe.storage.warehouse import Warehouse
from tickframe.streaming.alerts import watch_fetches
from tickframe.streaming.bars import ingest_bars
from tickframe.streaming.books import (
    DEFAULT_CONSUMERS,
    record_delta_depths,
    run_book_pipeline,
)
from tickframe.streaming.consumers import CONSUMERS, consume_events
from tickframe.views import register_views


@dataclass
class Run:
    """The Spark session, parsed arguments and input sources for one CLI invocation."""

    spark: SparkSession
    args: argparse.Namespace

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse, self.args.location)

    @property
    def data_dir(self) -> str:
        if not self.args.data:
            raise SystemExit(
                "This command reads input tables. Name their folder with --data."
            )
        return self.args.data

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.data_dir, name, self.args.files_per_batch)

    def files(self) -> DataFrame:
        return (
            read_file_tree(self.spark, self.args.root)
            if self.args.root
            else self.table("bar_files")
        )

    def bars(self) -> DataFrame:
        if self.args.source == "data":
            return inputs.stored_bars(self.spark, self.data_dir)
        return upkeep.loaded_bars(self.warehouse)

    def daily_bars(self) -> DataFrame:
        return (
            self.bars()
            .filter(F.col("timeframe") == DAY)
            .select(*layouts.DAILY_BARS.names)
        )

    def snapshot(self) -> DataFrame:
        if self.args.source == "data":
            return read_latest_snapshot(self.files())
        return funds.latest_fund_snapshot(self.warehouse)

    def fund_inputs(self) -> tuple[Warehouse, DataFrame, DataFrame]:
        return self.warehouse, self.table("payloads"), self.table("funds")


Command = Callable[[Run], Outcome | StreamingQuery]

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _option_specs(now: datetime) -> dict[str, dict]:
    return {
        "--run-date": {
            "type": date.fromisoformat,
            "default": now.date(),
            "help": "default: today, in UTC",
        },
        "--run-time": {
            "type": datetime.fromisoformat,
            "default": now,
            "help": "default: now; repeat it to resume",
        },
        "--mode": {"choices": etl.MODES, "default": "test"},
        "--stage-only": {
            "action": "store_true",
            "help": "write the staged files, and load nothing",
        },
        "--staged-as": {
            "choices": ("csv", "parquet"),
            "default": "csv",
            "help": "the files that a reload reads",
        },
        "--parallelism": {
            "type": int,
            "default": Connection.parallelism,
            "help": "connections to hold at once",
        },
        "--priority": {"type": int, "help": "only symbols of this priority or better"},
        "--limit": {"type": int, "help": "only the first symbols of the list"},
        "--years": {
            "type": int,
            "help": "history to fetch, in place of what the list says",
        },
        "--period": {"choices": PERIOD_DAYS, "default": "1M"},
        "--lookback": {
            "type": int,
            "default": 5,
            "help": "days of fetched bars to consider",
        },
        "--keep": {"type": int, "default": 30, "help": "days of minute bars to keep"},
        "--keep-runs": {
            "type": int,
            "default": 30,
            "help": "finished analytics runs to keep",
        },
        "--symbol": {"help": "leave all other symbols alone"},
        "--asset-class": {
            "choices": ASSET_CLASSES,
            "help": "load only this class's folder",
        },
        "--root": {
            "help": "a folder tree of CSV files, in place of the table bar_files"
        },
        "--source": {
            "choices": ("data", "warehouse"),
            "default": "data",
            "help": "input tables, or what jobs loaded",
        },
        "--every": {
            "help": "keep running with a batch this often, say '30 seconds'; default: stop when caught up"
        },
        "--files-per-batch": {
            "type": int,
            "help": "limit each batch; needs later files to hold later rows",
        },
        "--consumers": {
            "choices": CONSUMERS,
            "nargs": "+",
            "default": DEFAULT_CONSUMERS,
        },
        "--computed": {
            "action": "store_true",
            "help": "compute the views from --data, not from the warehouse",
        },
        "--events-per-file": {"type": int, "default": EVENTS_PER_FILE},
        "run_times": {
            "type": datetime.fromisoformat,
            "nargs": "+",
            "metavar": "TIME",
            "help": "the runs to fill in",
        },
        "run_time": {
            "type": datetime.fromisoformat,
            "metavar": "TIME",
            "help": "the run's calculated_at",
        },
        "consumer": {"choices": CONSUMERS},
        "folder": {"help": "a folder tree of Parquet files"},
        "url": {"help": "the JDBC address of the database"},
        "table": {"help": "the database table to drop and create again"},
        "name": {
            "choices": catalog.queries(),
            "metavar": "NAME",
            "help": "one of: %(choices)s",
        },
        "statement": {"help": "Spark SQL over the views of tickframe.views"},
    }


def _command(*options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[command.__name__.replace("_", "-")] = command, options
        return command

    return register


@_command("--run-date", "--priority", "--limit", "--years")
def crawl_plan(run: Run) -> Outcome:
    """List the fetch requests for the symbol universe."""
    args = run.args
    return Outcome(
        expand_universe(
            run.table("universe"), args.run_date, args.priority, args.limit, args.years
        )
    )


@_command("--mode", "--stage-only", "--staged-as", "--root")
def bar_etl(run: Run) -> Outcome:
    """Stage and load the vendor responses for the symbol universe."""
    args = run.args
    tables = (
        (None, None)
        if args.mode == "reload"
        else (run.table("payloads"), run.table("universe"))
    )
    return etl.run_bar_etl(
        run.warehouse,
        *tables,
        args.mode,
        not args.stage_only,
        args.staged_as,
        args.root,
    )


@_command()
def import_store(run: Run) -> Outcome:
    """Import existing daily and minute bars into the warehouse."""
    return upkeep.import_store(
        run.warehouse,
        run.table("daily_bars"),
        inputs.stored_minutes(run.spark, run.data_dir),
    )


@_command()
def upgrade(run: Run) -> Outcome:
    """Migrate tables written by an earlier version to the current layouts."""
    return upkeep.upgrade_layouts(run.warehouse)


@_command("--root", "--asset-class")
def load_csv(run: Run) -> Outcome:
    """Load staged CSV files into the bar table, and audit every file."""
    return file_loads.load_staged_csv(run.warehouse, run.files(), run.args.asset_class)


@_command("folder")
def load_parquet(run: Run) -> Outcome:
    """Load Parquet files with any schema into the bar table."""
    return file_loads.load_staged_parquet(run.warehouse, run.args.folder)


@_command("--root")
def load_fund_folder(run: Run) -> Outcome:
    """Append the staged fund files to the bar table, with defaults for missing columns."""
    return file_loads.load_fund_folder(run.warehouse, run.files())


@_command("--root")
def rebuild_daily(run: Run) -> Outcome:
    """Rebuild the daily table from the history files."""
    return file_loads.rebuild_daily_table(run.warehouse, run.files())


@_command("--root")
def harmonize(run: Run) -> Outcome:
    """Merge legacy table dumps into a common schema, and list their conflicts."""
    return file_loads.harmonize_dumps(run.warehouse, run.files())


@_command("--run-date", "--lookback")
def update_daily(run: Run) -> Outcome:
    """Incrementally load recent bars into the daily table, and report on every symbol."""
    warehouse, payloads, fund_list = run.fund_inputs()
    return nightly.incremental_refresh(
        warehouse, payloads, run.args.run_date, run.args.lookback, fund_list
    )


@_command("--run-date")
def update_minutes(run: Run) -> Outcome:
    """Load fetched minute bars into the minute table."""
    return nightly.update_minute_bars(
        run.warehouse, run.table("payloads"), run.args.run_date
    )


@_command("--run-date")
def replace_history(run: Run) -> Outcome:
    """Replace each symbol's daily history with its latest five-year fetch."""
    return nightly.replace_history(*run.fund_inputs(), run.args.run_date)


@_command("--run-date")
def validated_ingest(run: Run) -> Outcome:
    """Ingest only symbols that pass validation. Exits with status 1 if the run does not pass."""
    return nightly.validated_ingest(
        run.warehouse, run.table("payloads"), run.args.run_date
    )


@_command("--run-date", "--period")
def rank_funds(run: Run) -> Outcome:
    """Store a period's fund bars, and rank the funds by volatility and fee."""
    return funds.rank_funds_nightly(
        *run.fund_inputs(), run.args.run_date, run.args.period
    )


@_command()
def fund_history(run: Run) -> Outcome:
    """Store and summarize each fund's full history."""
    return funds.summarize_fund_history(*run.fund_inputs())


@_command()
def fund_volatility(run: Run) -> Outcome:
    """Rank the funds by one-year volatility and vendor-reported fee."""
    return funds.rank_funds_by_yearly_volatility(*run.fund_inputs())


@_command()
def fund_performance(run: Run) -> Outcome:
    """Report every fund's status and performance."""
    return funds.report_fund_performance(*run.fund_inputs())


@_command()
def fund_snapshot(run: Run) -> Outcome:
    """Write a snapshot of all funds and load it into the fund table."""
    return funds.load_fund_snapshot(*run.fund_inputs())


@_command("--source", "--root")
def fund_scores(run: Run) -> Outcome:
    """Score the funds in the latest snapshot by volatility per unit of fee."""
    return funds.score_fund_fees(run.warehouse, run.snapshot())


@_command("--source")
def fund_study(run: Run) -> Outcome:
    """Write the five reports of the fund study."""
    return analytics.write_fund_reports(run.warehouse, run.daily_bars())


@_command("--run-time", "--source")
def refresh_analytics(run: Run) -> Outcome:
    """Append one analytics run to the four result tables."""
    return analytics.materialize_analytics(
        run.warehouse, run.daily_bars(), run.args.run_time
    )


@_command("run_times", "--source")
def backfill_analytics(run: Run) -> Outcome:
    """Backfill past runs from the bars loaded as of each run time, and show how the results changed."""
    return analytics.backfill_analytics(
        run.warehouse, run.daily_bars(), run.args.run_times
    )


@_command("run_time")
def withdraw_run(run: Run) -> Outcome:
    """Roll back a completed analytics run. Exits with status 1 if none matches the given time."""
    return analytics.roll_back_run(run.warehouse, run.args.run_time)


@_command("--keep-runs")
def expire_runs(run: Run) -> Outcome:
    """Remove all but the latest analytics runs from the result tables."""
    return analytics.expire_runs(run.warehouse, run.args.keep_runs)


@_command("--source")
def rolling_statistics(run: Run) -> Outcome:
    """Rebuild the table of rolling statistics."""
    return analytics.store_rolling_statistics(run.warehouse, run.daily_bars())


@_command("--source")
def peer_correlations(run: Run) -> Outcome:
    """Rebuild the table of rolling correlations between funds that track the same index."""
    return analytics.store_peer_correlations(
        run.warehouse, run.daily_bars(), run.table("funds")
    )


@_command("--run-date", "--source")
def data_quality(run: Run) -> Outcome:
    """Record the data quality score of every series for the run date."""
    return analytics.record_data_quality(run.warehouse, run.bars(), run.args.run_date)


@_command("--run-date", "--source")
def symbol_metadata(run: Run) -> Outcome:
    """Rebuild the metadata table for the symbol universe."""
    return analytics.refresh_symbol_metadata(
        run.warehouse, run.bars(), run.table("universe"), run.args.run_date
    )


@_command("--source")
def indicators(run: Run) -> Outcome:
    """Rebuild the table of trading indicators."""
    return analytics.store_indicators(run.warehouse, run.bars())


@_command()
def compact(run: Run) -> Outcome:
    """Deduplicate the bar table by key, and quarantine conflicting versions."""
    return upkeep.compact_store(run.warehouse)


@_command()
def purge_history(run: Run) -> Outcome:
    """Purge superseded history from the daily table's files."""
    return upkeep.purge_replaced_history(run.warehouse)


@_command("--run-date", "--events-per-file")
def close_day(run: Run) -> Outcome:
    """Compact small streaming output files for the days before the run date."""
    return compact_logs(
        run.warehouse, run.args.run_date, events_per_file=run.args.events_per_file
    )


@_command()
def status(run: Run) -> Outcome:
    """List every stored series of bars and quotes."""
    return report_status(run.warehouse)


@_command()
def roll_up(run: Run) -> Outcome:
    """Aggregate the warehouse's minute bars into hourly and daily bars."""
    return upkeep.roll_up_minute_bars(
        run.warehouse, run.warehouse.read(layouts.MINUTE_BARS)
    )


@_command("--run-date", "--keep", "--symbol")
def retention(run: Run) -> Outcome:
    """Remove rows older than the retention period from the minute table."""
    return upkeep.apply_retention(
        run.warehouse, run.args.run_date, run.args.keep, run.args.symbol
    )


@_command("--run-time", "--keep")
def expire(run: Run) -> Outcome:
    """Drop expired daily partitions from the minute table."""
    return upkeep.expire_partitions(run.warehouse, run.args.run_time, run.args.keep)


@_command("--source")
def export(run: Run) -> Outcome:
    """Export all bars as CSV and as Parquet."""
    return upkeep.export_store(run.warehouse, run.bars())


@_command("url", "table", "--source", "--parallelism")
def copy_to_database(run: Run) -> Outcome:
    """Copy the daily bars into a SQL database table."""
    jdbc_config = Connection(run.args.url, parallelism=run.args.parallelism)
    return upkeep.copy_to_database(run.daily_bars(), jdbc_config, run.args.table)


@_command("--consumers", "--every", "--files-per-batch")
def stream_books(run: Run) -> StreamingQuery:
    """Maintain all order books from raw frames, and publish events to the consumers."""
    frames = run.stream("frames")
    subscriptions = run.table("subscriptions")
    return run_book_pipeline(
        run.warehouse, frames, subscriptions, run.args.consumers, run.args.every
    )


@_command("--every", "--files-per-batch")
def stream_depths(run: Run) -> StreamingQuery:
    """Store the order-book depth after every message from exchanges that send deltas."""
    return record_delta_depths(
        run.warehouse, run.stream("frames"), run.table("subscriptions"), run.args.every
    )


@_command("consumer", "--every", "--files-per-batch")
def stream_events(run: Run) -> StreamingQuery:
    """Stream published book events to one consumer."""
    return consume_events(
        run.warehouse, run.stream("book_events"), run.args.consumer, run.args.every
    )


@_command("--every", "--files-per-batch")
def stream_bars(run: Run) -> StreamingQuery:
    """Ingest vendor responses as they arrive."""
    return ingest_bars(run.warehouse, run.stream("payloads"), run.args.every)


@_command("--every", "--files-per-batch")
def stream_alerts(run: Run) -> StreamingQuery:
    """Raise and resolve alerts for failing vendor feeds as responses arrive."""
    return watch_fetches(run.warehouse, run.stream("payloads"), run.args.every)


@_command("name")
def query(run: Run) -> Outcome:
    """Run a predefined query."""
    return Outcome(catalog.queries()[run.args.name](run.spark, run.data_dir))


@_command("statement", "--computed")
def sql(run: Run) -> Outcome:
    """Run ad hoc SQL against the warehouse views, and against the input tables if --data is set."""
    if run.args.computed:
        register_views(run.spark, run.data_dir)
    else:
        register_views(run.spark, run.args.data, run.warehouse)
    return Outcome(run.spark.sql(run.args.statement))


def command_names() -> list[str]:
    return list(_COMMANDS)


def build_parser() -> argparse.ArgumentParser:
    parent_parser = argparse.ArgumentParser(add_help=False)
    parent_parser.add_argument("--data", help="the folder with the input tables")
    parent_parser.add_argument(
        "--warehouse",
        default="tickframe",
        help="the catalog database that jobs write to",
    )
    parent_parser.add_argument(
        "--location",
        help="where to create that database; default: the catalog's choice",
    )
    parent_parser.add_argument(
        "--show", type=int, default=20, help="result rows to print"
    )
    parent_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="also write the result as Parquet to this new folder",
    )

    parser = argparse.ArgumentParser(
        prog="tickframe", description="Market-data jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    options = _option_specs(datetime.now(timezone.utc))
    for name, (command, option_names) in _COMMANDS.items():
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, parents=[parent_parser], help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for option in option_names:
            subparser.add_argument(option, **options[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    # Tables must persist across runs, so use a Hive metastore: the cluster's if available, otherwise an embedded one.
    result = args.command(
        Run(
            spark
            or build_session(settings={"spark.sql.catalogImplementation": "hive"}),
            args,
        )
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
        return 0
    if args.save:
        result.rows.write.parquet(args.save)
    if args.show:
        result.rows.show(args.show)
    print(
        json.dumps(
            {"passed": result.passed, "folder": result.folder, **result.facts},
            default=str,
        )
    )
    return 0 if result.passed else 1
