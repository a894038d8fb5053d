"""Column expressions, on text that is made up and damaged for the tests."""

import csv
import json
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.awkward import INVALID_DATES, INVALID_NUMBERS
from tests.support import at, make_df, collect_tuples
from tickframe.functions import parsing
from tickframe.functions.books import split_pair, spread_bps
from tickframe.functions.dates import period_start, weekdays_between
from tickframe.functions.finance import stable_stddev, percent_move
from tickframe.sources.frames import parse_frames


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, settings, request):
    """Return a helper that asserts an expression maps each key of a dictionary to its value."""
    settings({"spark.sql.ansi.enabled": request.param})

    def assert_cases(build_expr, cases: dict, data_type: str = "string") -> None:
        df = make_df(spark, f"value {data_type}", [{"value": value} for value in cases])
        assert (
            dict(
                zip(
                    cases,
                    df.select(build_expr(F.col("value"))).toArrow()[0].to_pylist(),
                )
            )
            == cases
        )

    return assert_cases


def test_read_number_accepts_only_finite_decimals(check):
    valid_cases = {
        "7": 7.0,
        "-0.25": -0.25,
        "+1.5E3": 1500.0,
        "007": 7.0,
        "1e-999": 0.0,
    }
    check(
        parsing.read_number,
        {**valid_cases, **dict.fromkeys([*INVALID_NUMBERS, "1\n", "e", None])},
    )


def test_read_timestamp_accepts_only_valid_dates_in_supported_formats(check):
    valid_cases = {
        "2024-02-29": at("2024-02-29"),
        "2025-06-01 23:59:59": at("2025-06-01 23:59:59"),
    }
    check(
        parsing.read_timestamp,
        {
            **valid_cases,
            **dict.fromkeys([*INVALID_DATES, "2025-06-01\n", "0000-01-01"]),
        },
    )


def test_read_epoch_millis_returns_null_for_invalid_or_out_of_range_values(check):
    valid_cases = {
        "-1000": at("1969-12-31 23:59:59"),
        "1751328000001": at("2025-07-01 00:00:00.001"),
    }
    check(
        parsing.read_epoch_millis,
        {**valid_cases, **dict.fromkeys(["1.0", "1e3", "9" * 18, "9" * 30])},
    )


def test_truncate_rounds_toward_zero(check):
    check(parsing.truncate, {2.9: 2, -2.9: -2, 5e15: 5 * 10**15, 1e30: None}, "double")


def test_parse_strict_json_rejects_malformed_input_and_schema_mismatches(check):
    malformed = [
        '[{"a":1}',
        '[{"a":1}] x',
        '[{"a":1}]]',
        "[],[]",
        '[{"a":1},]',
        "[{'a':1}]",
        '[{"a":NaN}]',
        "",
        None,
    ]
    wrong_schema = ['{"a":1}', "[1]", '"[]"', "null"]
    valid_cases = {
        ' [ {"b": [], "a": 1.50}, {} ]\n': [{"a": "1.5"}, {"a": None}],
        "[]": [],
    }
    check(
        lambda text: parsing.parse_strict_json(text, "array<struct<a:string>>"),
        valid_cases | dict.fromkeys(malformed + wrong_schema),
    )


def test_is_json_object_rejects_wrapper_injection(check):
    injection_payloads = [
        '{"symbol":"A","historical":[{}]}],"x":[1',
        '{},"x":1',
        '{},"value":{}',
        '{}},"x":{"y":1',
        "{}}}",
    ]
    check(
        parsing.is_json_object,
        {'{"a":"}]"}': True, **dict.fromkeys(injection_payloads, False)},
    )


def test_parse_frames_validates_only_fields_used_by_message_type(spark):
    book = {"b": [["1", "2"]], "a": [], "u": 1}
    messages = [
        {"retCode": 0, "result": book, "data": [1]},
        {"result": "none", "topic": "orderbook.50", "data": book},
        {"topic": "orderbook.50", "data": [1], "retCode": 0, "result": book},
    ]
    common_fields = {"exchange": "bybit", "recv_ts": at("2025-07-01")}
    frames_df = make_df(
        spark,
        "frames",
        [
            {"arrival": n, "payload": json.dumps(m), **common_fields}
            for n, m in enumerate(messages)
        ],
    )
    actual = collect_tuples(parse_frames(frames_df), "arrival", "kind", "well_formed")
    assert actual == [(0, "reset", True), (1, "delta", True), (2, "delta", False)]


def test_split_csv_matches_stdlib_reader(check):
    lines = [
        "a,,c,",
        '"a,b","say ""hi""",""',
        '5" disk,x',
        ' a , "b" ',
        "," * 300,
        '"' + "long" * 20_000 + '",end',
    ]
    check(parsing.split_csv, {line: next(csv.reader([line])) for line in lines})


def test_percent_move_rounds_ties_toward_positive_infinity(check):
    check(percent_move, {0.03125: 3.13, -0.03125: -3.12}, "double")


def test_spread_bps_requires_positive_prices(check):
    check(
        lambda bid: spread_bps(bid, F.lit(101.0)),
        {99.0: 200.0, 299.0: -9900.0, 0.0: None, None: None},
        "double",
    )


def test_split_pair_uses_exchange_specific_format(check):
    def parse_pair(text):
        pair = split_pair(
            F.substring_index(text, " ", 1), F.substring_index(text, " ", -1)
        )
        return F.concat_ws("|", pair["symbol"], pair["base"], pair["quote"])

    cases = {
        "upbit krw-btc": "BTC-KRW|BTC|KRW",
        "korbit eth_krw": "ETH-KRW|ETH|KRW",
        "binance solusdt": "SOL-USD|SOL|USDT",
        "okx BTC-EUR": "BTC-EUR|BTC-EUR|",
        "bithumb btc-krw": "btc-krw|btc-krw|",
    }
    check(parse_pair, cases)


def test_weekdays_between_matches_brute_force_count(spark):
    days = [date(1969, 12, 20) + timedelta(days=n) for n in range(25)]
    date_ranges = [
        {
            "start": days[i],
            "end": days[j],
            "counted": sum(day.weekday() < 5 for day in days[i + 1 : j]),
        }
        for j in range(len(days))
        for i in range(j)
    ]
    df = make_df(spark, "start date, end date, counted int", date_ranges)
    assert df.filter(
        weekdays_between(F.col("start"), F.col("end")) != F.col("counted")
    ).isEmpty()


def test_stable_stddev_is_zero_for_constant_values_across_partitions(spark):
    assert (
        spark.range(0, 1000, 1, 7).agg(stable_stddev(F.col("id") * 0 + 0.1)).first()[0]
        == 0
    )


def test_unknown_period_defaults_to_five_years():
    assert period_start(date(2025, 7, 2), "3M") == date(2025, 4, 3)
    assert period_start(date(2025, 7, 2), "ever") == date(2020, 7, 3)
