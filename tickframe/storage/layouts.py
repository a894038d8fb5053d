"""Warehouse table definitions: schemas, keys and partitioning."""

from dataclasses import replace
from typing import Any

from tickframe.conventions import SERIES_KEY
from tickframe.functions.books import LEVELS_TYPE
from tickframe.operators.alerts import ALERT_COLUMNS
from tickframe.operators.conform import BAR_COLUMNS
from tickframe.operators.indicators import INDICATOR_COLUMNS
from tickframe.operators.summaries import Summary
from tickframe.sources.tables import OHLCV_COLUMNS, SCHEMAS
from tickframe.storage.exports import LOSSLESS_FILE_OPTIONS, FILE_OPTIONS
from tickframe.storage.table import Table

_SYMBOL_TS_KEY = ("symbol", "ts")
_SERIES_TS_KEY = ("symbol", "timeframe", "ts")

# Prices

BARS = Table(
    "bars",
    ", ".join(f"{name} {data_type}" for name, data_type in BAR_COLUMNS.items()),
    _SERIES_TS_KEY,
    period="month",
    split_by=("timeframe",),
    summary=Summary(SERIES_KEY),
)
QUARANTINED_BARS = replace(BARS, name="quarantined_bars", summary=None)
DAILY_BARS = Table(
    "daily_bars",
    SCHEMAS["daily_bars"],
    _SYMBOL_TS_KEY,
    period="month",
    generational=True,
    summary=Summary(("symbol",), recent_bars=30),
)
MINUTE_BARS = Table(
    "minute_bars",
    SCHEMAS["intraday_bars"],
    _SYMBOL_TS_KEY,
    period="day",
    summary=Summary(("symbol",)),
)
VALIDATED_BARS = Table(
    "validated_bars",
    f"symbol string, ts timestamp, {OHLCV_COLUMNS}, adj_close double, run_date date",
    _SYMBOL_TS_KEY,
    split_by=("run_date",),
)
ROLLED_UP_BARS = Table(
    "rolled_up_bars",
    f"symbol string, timeframe string, ts timestamp, {OHLCV_COLUMNS}, minutes bigint",
    _SERIES_TS_KEY,
    period="month",
    split_by=("timeframe",),
)
LIVE_BARS = Table(
    "live_bars",
    f"symbol string, timeframe string, ts timestamp, response_id bigint, {OHLCV_COLUMNS}, inserted_at timestamp",
    _SERIES_TS_KEY,
    period="month",
    split_by=("timeframe",),
)

# A partition path cannot represent an empty asset class, so the class is also stored in the data files.
BAR_EXPORTS = {
    file_format: Table(
        f"bars_{file_format}",
        f"{SCHEMAS['daily_bars']}, class string, timeframe string",
        _SYMBOL_TS_KEY,
        split_by=("class", "timeframe"),
        format=file_format,
        options=LOSSLESS_FILE_OPTIONS[file_format],
    )
    for file_format in ("csv", "parquet")
}

# Funds

FUND_SNAPSHOT = Table(
    "fund_snapshot",
    "ts timestamp, symbol string, etf_name string, index_tracked string, expense_ratio double, open double, "
    "high double, low double, close double, adj_close double, volume bigint, daily_return double, "
    "volatility_20d double, change double, change_percent double, vwap double",
    _SYMBOL_TS_KEY,
    period="month",
)
FUND_DAILY_BARS = Table(
    "fund_daily_bars",
    f"symbol string, name string, ts timestamp, {OHLCV_COLUMNS}, adj_close double",
    _SYMBOL_TS_KEY,
    period="month",
)
FUND_PRICES = Table(
    "fund_prices",
    f"{FUND_DAILY_BARS.columns}, change double, change_percent double",
    _SYMBOL_TS_KEY,
    period="month",
)

# Analytics. The four result tables retain every run, and their manifest records which runs have completed.


def _define_result_table(name: str, columns: str, *key: str) -> Table:
    time_column = "calculated_at"
    return Table(
        name,
        f"{columns}, {time_column} timestamp",
        (time_column, *key),
        "month",
        time_column,
        per_run=True,
    )


BETA_RESULTS = _define_result_table(
    "beta_results",
    "symbol string, beta double, r_squared double, correlation double, observations bigint",
    "symbol",
)
# Pairs far outnumber their input bars, so each task writes the tiles it computes, avoiding a shuffle.
CORRELATION_MATRIX = replace(
    _define_result_table(
        "correlation_matrix",
        "symbol1 string, symbol2 string, correlation double, observations bigint",
        "symbol1",
        "symbol2",
    ),
    is_log=True,
    # A tile repeats the same paired symbols for every symbol. They compress very well when a page holds a whole tile.
    options={
        "compression": "zstd",
        "parquet.page.size": str(2**23),
        "parquet.page.row.count.limit": str(2**20),
    },
)
VOLATILITY_METRICS = _define_result_table(
    "volatility_metrics",
    "symbol string, annual_volatility_pct double, annual_return_pct double, sharpe_ratio double, observations bigint",
    "symbol",
)
SIGNIFICANT_EVENTS = _define_result_table(
    "significant_events",
    "symbol string, event_date timestamp, return_pct double, close_price double, event_type string",
    "symbol",
    "event_date",
)
RESULT_TABLES = (
    BETA_RESULTS,
    CORRELATION_MATRIX,
    VOLATILITY_METRICS,
    SIGNIFICANT_EVENTS,
)
ANALYTICS_RUNS = replace(
    _define_result_table(
        "analytics_runs",
        "result_table string, records bigint, finished_at timestamp",
        "result_table",
    ),
    is_log=True,
)

INDICATORS = Table(
    "technical_indicators",
    INDICATOR_COLUMNS,
    _SERIES_TS_KEY,
    period="month",
    split_by=("timeframe",),
)
ROLLING_STATISTICS = Table(
    "rolling_statistics",
    "symbol string, ts timestamp, window_days int, mean_return double, std_dev double, sharpe_ratio double, "
    "max_drawdown double, var_95 double, skewness double, kurtosis double",
    (*_SYMBOL_TS_KEY, "window_days"),
    period="month",
)
PAIRWISE_CORRELATION = Table(
    "pairwise_correlation",
    "symbol1 string, symbol2 string, ts timestamp, correlation_30d double, correlation_90d double, "
    "correlation_252d double, covariance double",
    ("symbol1", "symbol2", "ts"),
    period="month",
)
DATA_QUALITY = Table(
    "data_quality",
    "symbol string, timeframe string, check_date date, total_records bigint, missing_days bigint, "
    "data_gaps bigint, anomalies bigint, quality_score double",
    ("check_date", "symbol", "timeframe"),
    period="month",
    time="check_date",
)
SYMBOL_METADATA = Table(
    "symbol_metadata",
    "symbol string, name string, sector string, industry string, asset_class string, index_membership string, "
    "data_start_date timestamp, data_end_date timestamp, total_records_1min bigint, total_records_1hour bigint, "
    "total_records_1day bigint, is_active boolean",
    ("symbol",),
)

# Order books. Each stream numbers its events and batches independently, so the stream name is part of every key.


def _define_stream_table(
    name: str, columns: str, key: tuple[str, ...], **layout: Any
) -> Table:
    return Table(
        name,
        f"{columns}, stream string",
        ("stream", *key),
        split_by=("stream",),
        **layout,
    )


QUOTES = _define_stream_table(
    "quotes",
    "event_no bigint, exchange string, symbol string, base string, quote string, region string, venue_type string, "
    "instance string, seq bigint, best_bid double, best_ask double, mid_price double, spread_bps double, "
    "recv_ts_s double, depth_json string, raw_json string, ts timestamp, subscribed_symbol string",
    ("event_no",),
    period="day",
    is_log=True,
    options={"compression": "zstd"},
)
EVENT_ARCHIVE = _define_stream_table(
    "event_archive",
    SCHEMAS["book_events"],
    ("event_no",),
    period="day",
    time="recv_ts",
    is_log=True,
    format="json",
    # Order book events repeat most price levels, so even a low compression level shrinks the output severalfold.
    options=FILE_OPTIONS["json"]
    | {"compression": "gzip", "zlib.compress.level": "THREE"},
)
UPDATE_INTERVALS = _define_stream_table(
    "update_intervals",
    "event_no bigint, exchange string, symbol string, recv_ts timestamp, interval_s double, best_bid double, "
    "best_ask double",
    ("event_no",),
    period="day",
    time="recv_ts",
    is_log=True,
)
BOOK_DEPTHS = _define_stream_table(
    "book_depths",
    f"arrival bigint, exchange string, symbol string, bids {LEVELS_TYPE}, asks {LEVELS_TYPE}, bid_levels int, "
    "ask_levels int, recv_ts timestamp",
    ("arrival",),
    period="day",
    time="recv_ts",
    is_log=True,
)

LOG_TABLES = {
    "quotes": QUOTES,
    "archive": EVENT_ARCHIVE,
    "intervals": UPDATE_INTERVALS,
    "depths": BOOK_DEPTHS,
}

FETCH_ALERTS = _define_stream_table(
    "fetch_alerts",
    ALERT_COLUMNS,
    ("first_response_id",),
    period="day",
    time="opened_at",
)

# Per-minute aggregates maintained by streams. `last_batch` is the ID of the last micro-batch merged into the row.

_EVENT_ORDER_TYPE = "struct<event_ts:timestamp,event_no:bigint>"

QUOTE_BARS = _define_stream_table(
    "quote_bars",
    "exchange string, symbol string, minute timestamp, open double, high double, low double, close double, "
    f"quotes bigint, spread_sum double, crossed_quotes bigint, opened {_EVENT_ORDER_TYPE}, closed {_EVENT_ORDER_TYPE}, "
    "last_batch bigint",
    ("exchange", "symbol", "minute"),
    period="day",
    time="minute",
    hourly=True,
)
FEED_ACTIVITY = _define_stream_table(
    "feed_activity",
    "exchange string, symbol string, minute timestamp, first_recv_ts timestamp, last_recv_ts timestamp, "
    "events bigint, late_events bigint, empty_books bigint, last_batch bigint",
    ("exchange", "symbol", "minute"),
    period="day",
    time="minute",
    hourly=True,
)
