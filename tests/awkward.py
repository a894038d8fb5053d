"""A small set of input tables in which nearly every row is an edge case.

All data is synthetic, including the deliberately corrupted text.
"""

from __future__ import annotations

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table, at, make_response, series, make_vendor_bar
from tickframe.conventions import PRICE_COLUMNS

# Series lengths around each statistic's minimum number of observations.
SERIES_LENGTHS = (1, 2, 3, 19, 20, 21, 22, 29, 30, 31, 32, 252, 253, 254)

INVALID_NUMBERS = (
    "",
    "NaN",
    "Infinity",
    "N/A",
    "1,204.5",
    " 5",
    "5 ",
    "0x10",
    "1f",
    "2d",
    "1e999",
    "--",
    "1..2",
)
INVALID_DATES = (
    "",
    "pending",
    "2025-02-30",
    "2025-6-1",
    "2025-06-01T10:00:00",
    "2025-06-01 24:00:00",
    "2025-06",
)


def random_walk(rng: random.Random, days: int, volatility: float = 0.02) -> list[float]:
    prices = [100.0]
    for _ in range(days - 1):
        prices.append(prices[-1] * (1 + rng.gauss(0.001, volatility)))
    return prices


def _series_ending_in_july(symbol: str, closes: list, **columns) -> list[dict]:
    return series(
        symbol, closes, str(date(2025, 7, 2) - timedelta(days=len(closes))), **columns
    )


def daily_bars() -> list[dict]:
    rng = random.Random(1)
    market = random_walk(rng, 330)
    corrupted = random_walk(rng, 330)
    corrupted[10], corrupted[20], corrupted[21], corrupted[40], corrupted[-1] = (
        None,
        0.0,
        -5.0,
        1e7,
        None,
    )
    closes = {
        "SPY": [*market[:50], None, *market[51:]],
        "TWICE": [2 * close for close in market],
        "INVERSE": [1e4 / close for close in market],
        "ZZ/é.A": [close * rng.gauss(1, 0.003) for close in market],
        ' PADDED, "Q" ': [close * rng.gauss(1, 0.01) for close in market[:-1]]
        + [market[-1] * 1.03],
        "FLAT": [0.1] * 300,
        "DOUBLING": [2.0**day for day in range(40)],
        "STALE": [*random_walk(rng, 200), *[77.7] * 130],
        "DAMAGED": corrupted,
        "NOTHING": [None] * 5,
        **{f"LEN{days}": random_walk(rng, days) for days in SERIES_LENGTHS},
    }
    rows = [
        row
        for symbol, prices in closes.items()
        for row in _series_ending_in_july(symbol, prices)
    ]
    rows = [
        row
        for row in rows
        if row["symbol"] not in ("ZZ/é.A", "INVERSE") or rng.random() > 0.05
    ]
    rows += series(
        "EARLY", random_walk(rng, 40), "1969-12-10", asset_class=None, volume=-7
    )
    rows += _series_ending_in_july(
        "COIN", random_walk(rng, 120, 0.05), asset_class="crypto"
    )[::2]
    for row in rng.sample(rows, 60):
        row.update(
            rng.choice(
                [
                    {"volume": 2**40},
                    {"volume": 0},
                    {"high": None},
                    {"low": 1e6},
                    {"open": 0.0},
                ]
            )
        )
    reloads = [
        {**row, "close": 1.0, "inserted_at": at("2025-07-02")}
        for row in rng.sample(rows, 100)
    ]
    misclassified = [
        {**row, "asset_class": "stock", "inserted_at": at("2025-01-01")}
        for row in rows[400:405]
    ]
    return rows + rng.sample(rows, 100) + reloads + misclassified


def intraday_bars() -> list[dict]:
    rng, rows = random.Random(2), []
    starts = (
        "2025-05-20 10:00",
        "2025-05-31 23:55",
        "2025-06-01 23:55",
        "2025-06-02 01:55",
        "2025-06-30 23:55",
    )
    for symbol, timeframe, count in (
        ("SPY", "1min", 5),
        ("SPY", "1hour", 1),
        ("COIN", "1min", 3),
        ("GONE", "1min", 1),
    ):
        for start in starts[:count]:
            for step in range(10):
                prices = {
                    name: rng.choice([None, 0.0, *random_walk(rng, 6)])
                    for name in PRICE_COLUMNS
                }
                rows.append(
                    {
                        "symbol": symbol,
                        "asset_class": {"SPY": "etf", "COIN": "crypto"}.get(symbol),
                        "timeframe": timeframe,
                        "ts": at(start)
                        + step * timedelta(minutes=1 if timeframe == "1min" else 60),
                        "volume": rng.randrange(-5, 1000),
                        "inserted_at": at("2025-07-01 00:00:00.000001"),
                        **prices,
                    }
                )
    return (
        rows
        + rows[::7]
        + [{**row, "close": 3.0, "inserted_at": at("2025-07-02")} for row in rows[::5]]
    )


def payloads() -> list[dict]:
    rng = random.Random(3)

    def make_bars(days: int) -> list[dict]:
        closes = enumerate(random_walk(rng, days), start=1)
        return [
            make_vendor_bar(
                str(date(2025, 7, 2) - timedelta(n)), close, volume=n + 0.75
            )
            for n, close in closes
        ]

    def make_kline(millis: object, close: object = "2.5") -> list:
        return [millis, "1", "3", "0.5", close, "10.9", 0, "0", 0, "0", "0", "0"]

    edge_case_bars = [
        *(
            make_vendor_bar(f"2025-06-{day + 10}", high=text)
            for day, text in enumerate(INVALID_NUMBERS)
        ),
        *(make_vendor_bar(text) for text in INVALID_DATES),
        make_vendor_bar("2025-06-28", "+1.5e1", volume="12.9", changePercent=-0.5),
        make_vendor_bar("2025-06-28", 99),
        make_vendor_bar("2025-06-29", open=0, volume=-1.5, high=5, low=11),
        make_vendor_bar("2025-06-30", volume=None, adjClose=True, vwap={"nested": 1}),
        make_vendor_bar("2020-07-02"),
        make_vendor_bar("2020-07-03"),
        {},
    ]
    minute_bars = [
        make_vendor_bar(f"2025-06-01 23:5{n}:00", n, volume=[7.7, "x"][n % 2])
        for n in range(10)
    ] + edge_case_bars
    invalid_bodies = (
        None,
        "",
        "null",
        "[]",
        "{}",
        "17",
        "<html>",
        '{"historical":[{"date":"2025-06-30"}',
        '[{"date":1}] x',
    )
    endpoints = ("daily_envelope", "eod_list", "klines", "profile")
    calls = [
        *(
            (f"LEN{days}", name, make_bars(days), {})
            for days in SERIES_LENGTHS
            for name in ("daily_envelope", "eod_list")
        ),
        (
            "FLAT",
            "daily_envelope",
            [{**bar, "close": 3.3} for bar in make_bars(40)],
            {},
        ),
        (
            "STALE",
            "daily_envelope",
            [make_vendor_bar("2025-07-02", None), *make_bars(260)],
            {},
        ),
        ("SPY", "daily_envelope", make_bars(25), {"status_code": 429}),
        ("SPY", "daily_envelope", edge_case_bars, {}),
        ("SPY", "daily_envelope", {"historical": make_bars(45)}, {"timeframe": None}),
        ("TWICE", "daily_envelope", {"symbol": None, "historical": edge_case_bars}, {}),
        ("INVERSE", "daily_envelope", {"symbol": "x", "historical": "[1]"}, {}),
        (
            "INVERSE",
            "daily_envelope",
            {"Symbol": "x", "historical": []},
            {"status_code": None},
        ),
        ("SPY", "eod_list", make_bars(30), {}),
        ("SPY", "eod_list", edge_case_bars, {}),
        ("SPY", "eod_list", [make_vendor_bar("2019-01-01")], {}),
        ("NEW", "eod_list", edge_case_bars, {}),
        ("TWICE", "eod_list", make_bars(3), {"status_code": 402}),
        ("TWICE", "eod_list", make_vendor_bar("2025-07-01"), {}),
        ("TWICE", "eod_list", None, {"status_code": None}),
        *(
            ("SPY", "intraday_list", minute_bars, {"timeframe": timeframe})
            for timeframe in ("1min", "1min", "1hour")
        ),
        (
            "GONE",
            "intraday_list",
            minute_bars,
            {"timeframe": "1min", "status_code": 500},
        ),
        ("NEW", "intraday_list", [make_vendor_bar("pending")], {"timeframe": "1min"}),
        (
            "COIN",
            "klines",
            [
                make_kline(1751328000000, None),
                make_kline("1751241600000"),
                make_kline(1.5),
                make_kline(None),
                [],
            ],
            {},
        ),
        (
            "COIN",
            "klines",
            [
                make_kline(1751328000000),
                make_kline(1751414400000, "NaN"),
                [1751500800000, "4"],
            ],
            {},
        ),
        ("COIN", "klines", [make_kline(1751328000000)], {"timeframe": None}),
        ("COIN", "daily_envelope", make_bars(5), {}),
        ("SPY", "klines", [make_kline(1751328000000)], {}),
        (
            "SPY",
            "profile",
            [{"companyName": 'Wide, "Broad" 펀드', "expenseRatio": "0.09"}],
            {},
        ),
        (
            "SPY",
            "profile",
            [{"expenseRatio": 0, "managementFee": "N/A"}, {"expenseRatio": 1}],
            {},
        ),
        ("SPY", "profile", [], {}),
        ("LEN20", "fund_info", [{"expenseRatio": 0, "managementFee": 0.3}], {}),
        ("LEN20", "profile", [{"companyName": "Twenty", "expenseRatio": 0.7}], {}),
        ("LEN21", "fund_info", {"expenseRatio": 0.5}, {}),
        *(("DAMAGED", name, body, {}) for name in endpoints for body in invalid_bodies),
    ]
    return [
        make_response(3 * i, *call, **columns)
        for i, (*call, columns) in enumerate(calls)
    ]


def bar_files() -> list[dict]:
    base_header = "date,open,high,low,close,volume"
    edge_case_lines = [
        *(
            f'2025-06-{day + 10},1,"{text}",1,1,1'
            for day, text in enumerate(INVALID_NUMBERS)
        ),
        *(f"{text},1,2,1,2,5" for text in INVALID_DATES),
        '"2025-06-01","1","2","0.5","1.5e0","9.9"',
        "2025-06-01,7,7,7,7,7",
        "",
        "2025-06-02,,,,,",
        "2025-06-03,1",
        "2025-06-04 09:30:00,1,2,1,,-3.7,surplus",
        " ",
    ]
    edge_case_csv = "\r\n".join([base_header, *edge_case_lines])
    full_header = "symbol,date,low,high,open,close,volume,timeframe,asset_class,index_membership,data_source,adjClose,vwap"
    fund_header = "date,symbol,etf_name,index_tracked,expense_ratio,open,high,low,close,adjClose,volume"

    def make_snapshot(symbol: str, index: str, fees: list, closes: list) -> str:
        days = enumerate(zip(fees, closes), start=1)
        lines = [
            f'2025-06-0{n},{symbol},"A, B",{index},{fee},1,1,1,{close},1,{n}.5'
            for n, (fee, close) in days
        ]
        return "\n".join([fund_header, *lines])

    contents = {
        "staged/etf/SPY_1day_a_b.csv": edge_case_csv,
        "staged/etf/QQQ_1hour_a_b.csv": (
            f"{full_header}\nSPY,2025-06-01,1,2,3,4,5,1day,,,,,x\n,2025-06-01,1,2,3,4,5,,etf,I,V,6,7\n"
        ),
        "staged/etf/EMPTY_1day_a_b.csv": "",
        "staged/stock/BARE_1day_a_b.csv": f"{base_header}\n\n",
        "staged/stock/SPY_1day_c_d.csv": f"{base_header}\n2025-06-01,1,1,1,1,1\n2025-06-05,1,1,1,1,\n",
        "history/BRK_B_ohlcv_5y.csv": edge_case_csv,
        "history/X_ohlcv_5y.csv": (
            f"symbol,{base_header}\nBRK-B,2025-07-01,1,1,1,2,3\nBRK-B,2025-07-01,1,1,1,4,3\n,2025-07-01,,,,,1"
        ),
        "history/notes.csv": edge_case_csv,
        "snapshots/20250101/OLD.csv": make_snapshot("OLD", "I", [0.01] * 3, [1, 2, 3]),
        "snapshots/20250630/A.csv": make_snapshot(
            "A", "I", [0.1, 0.1, 0.1, 0.2, 0.2, ""], [1, 1.37, 1.2, 1.9, "x", 2]
        ),
        "snapshots/20250630/B.csv": make_snapshot("B", "I", [0.1] * 4, [3, 3, 3, 3]),
        "snapshots/20250630/C.csv": make_snapshot(
            "B", '"J, K"', [-0.01] * 7, [1, 2, 3, 4, 5.1, 6.3, 7]
        ),
        "snapshots/20250630/D.csv": make_snapshot("D", "", [0.1] * 3, [1, 2, 3]),
        "snapshots/20250630/E.csv": make_snapshot("", "I", [0] * 3, [1, 2, 3]),
        "legacy/basic/A.csv": (
            f"symbol,{base_header},timestamp\nA,2025-01-01,1,2,3,4,5.5,2025-01-02\nA,2025-01-03,1,2,3,4,5,\n"
        ),
        "legacy/named/B.csv": (
            '"ts",name,etf_name,symbol,adjClose,adj_close,open,high,low,close,volume\n'
            '2025-01-01," Ünï, ""Q"" ",other,B,1,,1,1,1,N/A,\n2025-01-01,"",other\n2025-01-02,5" disk,,B'
        ),
        "legacy/named/EMPTY.csv": "",
    }
    return [
        {"path": path, "modified_at": at("2025-07-01"), "content": text}
        for path, text in contents.items()
    ]


EXCHANGE_SYMBOLS = {
    "binance": "btcusdt",
    "bybit": "BTCUSDT",
    "okx": "BTC-USDT",
    "upbit": "KRW-BTC",
    "bithumb": "BTC_KRW",
    "coinone": "btc-krw",
    "korbit": "btc_krw",
}


def subscriptions() -> list[dict]:
    rows = [
        {
            "exchange": name,
            "symbol": "BTC-USD" if "usd" in pair.lower() else "BTC-KRW",
            "venue_symbol": pair,
        }
        for name, pair in EXCHANGE_SYMBOLS.items()
    ]
    return [
        *rows,
        {"exchange": "binance", "symbol": "XBT-USD", "venue_symbol": "BTCUSDT"},
    ]


def frames(count: int = 900) -> list[dict]:
    rng = random.Random(4)

    def make_levels(min_price: int) -> list[list]:
        prices = [
            rng.randrange(min_price, min_price + 40)
            for _ in range(rng.choice([0, 1, 2, 3, 5, 30]))
        ]
        sizes = ["0", "0.000", "1.5", 2, "3e0"] * 60 + ["n/a"]
        return [
            [rng.choice([price, f"{price}.0", f"{price}"]), rng.choice(sizes), "extra"]
            for price in prices
        ]

    def fuzz_int(value: int) -> object:
        return rng.choice([value] * 12 + [str(value)] * 12 + [None, None, "soon", 1.5])

    def make_message(exchange: str, pair: str, millis: int) -> dict:
        bids = make_levels(0)
        asks = make_levels(35)
        time = fuzz_int(millis)
        sequence = fuzz_int(millis % 1000)
        if exchange == "binance":
            return {
                "data": {
                    "e": "depthUpdate",
                    "E": time,
                    "U": 1,
                    "u": sequence,
                    "b": bids,
                    "a": asks,
                }
            }
        if exchange == "bybit" and rng.random() < 0.1:
            return {
                "retCode": rng.choice([0, 0, 7]),
                "result": {"b": bids, "a": asks or None, "u": sequence},
            }
        if exchange == "bybit":
            return {
                "topic": "orderbook.50",
                "type": "snapshot",
                "data": {"b": bids or None, "a": asks, "t": time},
            }
        if exchange == "okx":
            book = {"bids": bids, "asks": asks, "ts": time, "seqId": sequence}
            return {
                "arg": {"channel": "books5", "instId": pair},
                "data": [book],
                "event": None,
            }
        if exchange == "upbit":
            keys = ("bid_price", "bid_size", "ask_price", "ask_size")
            units = [dict(zip(keys, bid[:2] + ask[:2])) for bid, ask in zip(bids, asks)]
            ask_only_unit = {"ask_price": 99, "ask_size": 1}
            return {
                "type": "orderbook",
                "code": pair,
                "timestamp": time,
                "orderbook_units": [*units, ask_only_unit],
            }
        if exchange == "bithumb":
            return {
                "type": "orderbookdepth",
                "content": {
                    "symbol": pair,
                    "datetime": time,
                    "bids": bids,
                    "asks": asks,
                },
            }
        if exchange == "coinone":
            topic = dict(zip(("target_currency", "quote_currency"), pair.split("-")))
            book = {
                "bids": [{"price": price, "qty": size} for price, size, _ in bids],
                "timestamp": time,
            }
            return {
                "response_type": "DATA",
                "channel": "ORDERBOOK",
                "topic": topic,
                "data": book,
            }
        return {
            "channel": f"orderbook:{pair}",
            "data": {"bids": bids, "asks": asks, "timestamp": time},
        }

    rows = []
    for i in range(count):
        exchange = rng.choice(
            [*EXCHANGE_SYMBOLS, "binance", "binance", "bybit", "bybit", "elsewhere"]
        )
        default_pair = EXCHANGE_SYMBOLS.get(exchange, "x")
        pair = rng.choice([default_pair] * 12 + [default_pair.swapcase(), "OTHER"])
        recv_ts = at("2025-06-30 23:40") + timedelta(
            seconds=4 * i, microseconds=rng.randrange(9_000_000)
        )
        text = json.dumps(
            make_message(
                exchange, pair, int(recv_ts.timestamp() * 1000) - rng.choice([5, 10**6])
            )
        )
        noise = [
            "",
            "pong",
            "[]",
            "null",
            "{}",
            '{"data":"ok"}',
            '{"event":"subscribe"}',
            text[:-1],
            text + "}",
        ]
        row = {
            "arrival": 5 * i - 50,
            "exchange": exchange,
            "venue_symbol": (
                pair
                if exchange in ("binance", "bybit") and rng.random() > 0.02
                else None
            ),
            "recv_ts": recv_ts,
            "payload": rng.choice(noise) if rng.random() < 0.1 else text,
        }
        rows += (
            [row, {**row, "arrival": row["arrival"] + 7}]
            if rng.random() < 0.05
            else [row]
        )
    return sorted(rows, key=lambda row: row["arrival"])


def book_events(count: int = 600) -> list[dict]:
    rng = random.Random(5)
    rows = []
    recv_ts = at("2025-06-26 23:30")

    def make_levels(best_price: int) -> list[dict]:
        price = rng.choice([0, -1, *range(best_price - 3, best_price + 4)])
        return [{"price": float(price), "size": rng.random()}] * rng.choice(
            [0, 1, 1, 1, 2, 20]
        )

    for i in range(count):
        exchange = rng.choice(
            [*EXCHANGE_SYMBOLS, "bybit", "bybit", "bybit", "elsewhere"]
        )
        default_pair = EXCHANGE_SYMBOLS.get(exchange, "x")
        recv_ts += timedelta(
            seconds=rng.choice([0, -5, 5, 5, 10, 20]), microseconds=rng.random() < 0.05
        )
        rows.append(
            {
                "event_no": 1000 * i - 70_000,
                "exchange": exchange,
                "symbol": rng.choice(
                    ["BTC-USD", "BTC-USD", "BTC-KRW", "ETH-KRW", "BTC-EUR"]
                ),
                "venue_symbol": rng.choice(
                    [
                        default_pair,
                        default_pair.swapcase(),
                        "a-b-usdt",
                        "usdt",
                        "-",
                        "_",
                        "btc-eur",
                        "",
                    ]
                ),
                "event_ts": recv_ts
                - timedelta(seconds=rng.choice([0.25, 5, 5.000001, 900, -1])),
                "recv_ts": recv_ts,
                "seq": i // 3,
                "bids": make_levels(100),
                "asks": make_levels(102),
                "raw": rng.choice(['{"note": "구독\\n"}', '{\n"two": "lines"}', ""]),
            }
        )
    return rows


def universe() -> list[dict]:
    columns = (
        "symbol",
        "asset_class",
        "index_membership",
        "timeframes",
        "years",
        "priority",
    )
    entries = [
        ("SPY", "etf", "BROAD", " 1day ,1min,1min,5min,", 3, 1),
        ("SPY", "crypto", None, "1hour", 9, 1),
        ("COIN", "crypto", None, "1day,1min,1hour", 2, 0),
        ("LEN20", "ETF", None, "1day", 1, 1),
        ("LEN21", "stock", None, "1day", 0, 1),
        ("LEN22", "commodity", "", "1day,\t1hour", 1, 2),
        ("LEN29", "stock", None, None, 1, 1),
        ("LEN30", None, None, "1day", None, None),
        ("TWICE", "etf", None, "1day", 1, 1),
        ("UNSEEN", "stock", None, "1hour", 1, 1),
    ]
    return [
        {"entry_id": entry_id, **dict(zip(columns, entry))}
        for entry_id, entry in enumerate(entries)
    ][::-1]


def funds() -> list[dict]:
    index_funds = [
        "SPY",
        "TWICE",
        "INVERSE",
        "ZZ/é.A",
        "FLAT",
        "DOUBLING",
        "STALE",
        "DAMAGED",
        "UNSEEN",
    ]
    symbols = [(symbol, "Broad") for symbol in index_funds] + [
        (f"LEN{n}", ["broad", None, "é"][n % 3]) for n in SERIES_LENGTHS
    ]
    fees = [0.2, 0.0, None, 0.75]
    return [
        {
            "symbol": symbol,
            "name": f'"{symbol}", 펀드',
            "expense_ratio": fees[n % 4],
            "index_tracked": index,
        }
        for n, (symbol, index) in enumerate(symbols)
    ]


def index_constituents() -> list[dict]:
    rng = random.Random(6)
    dates = [None, *(at(f"2025-0{month}-01") for month in range(1, 8))]
    return [
        {
            "index_name": rng.choice(["Broad", "Broad", "Narrow", None]),
            "symbol": rng.choice(["SPY", "DAMAGED", "FLAT", "COIN", "UNSEEN", None]),
            "date_added": rng.choice(dates),
            "date_removed": rng.choice(dates),
            "weight_percent": rng.choice([None, 0.0, -1.0, 2.5, 10.0, 30.0]),
            "recorded_at": rng.choice(dates[1:3]),
        }
        for _ in range(120)
    ]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write each input table as a directory of two Parquet files, distributing its rows round-robin."""
    builders = (
        universe,
        funds,
        index_constituents,
        daily_bars,
        intraday_bars,
        payloads,
        bar_files,
    )
    for build in (*builders, subscriptions, frames, book_events):
        table_dir = output_dir / f"{build.__name__}.parquet"
        rows = build()
        table_dir.mkdir()
        for part in range(2):
            pq.write_table(
                make_arrow_table(build.__name__, rows[part::2]),
                table_dir / f"part-{part}.parquet",
            )
