"""Alerts for consecutive failed responses per feed. A feed is keyed by symbol, endpoint and timeframe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.parsing import parse_strict_json
from tickframe.operators.ordering import forward_fill
from tickframe.session import materialize
from tickframe.sources.payloads import DAILY_ENVELOPE, succeeded

ALERT_COLUMNS = (
    "first_response_id bigint, symbol string, endpoint string, timeframe string, opened_at timestamp, "
    "failures bigint, cause string, resolved_by bigint, resolved_at timestamp"
)

# Failure cause by HTTP status code. A null status is a timeout, and any unlisted status is a generic HTTP error.
CAUSES = {200: "no_data", 402: "payment_required", 429: "rate_limited"}

_FEED = "struct(symbol, endpoint, timeframe) AS feed"

# Number of low-order ID bits dropped to form the partition key that spreads a feed's responses across tasks.
_PARTITION_BITS = 18


def is_successful_response() -> Column:
    """Check for status 200 and a well-formed, non-empty JSON array (nested under `historical` in an envelope)."""
    body = F.col("body")
    is_envelope = F.col("endpoint") == DAILY_ENVELOPE
    historical = parse_strict_json(body, "struct<historical:array<string>>")[
        "historical"
    ]
    n_elements = F.array_size(
        F.when(is_envelope, historical).otherwise(
            parse_strict_json(body, "array<string>")
        )
    )
    return succeeded() & (F.zeroifnull(n_elements) > 0)


def fetch_alerts(
    payloads: DataFrame, open_alerts: DataFrame | None = None
) -> DataFrame:
    """Return one alert per run of consecutive failures in a feed, by `response_id`, with the latest failure's cause.

    The feed's next successful response resolves the alert. `open_alerts` from earlier responses are carried forward,
    with `has_changed` set to false if their feed has no response in `payloads`.
    """
    status = F.col("status_code")
    cause = F.when(status.isNull(), "timeout")
    for code, name in CAUSES.items():
        cause = cause.when(status == code, name)
    classified = payloads.withColumns(
        {
            "failures": (~is_successful_response()).cast("bigint"),
            "cause": cause.otherwise("http_error"),
        }
    )
    calls = materialize(
        classified.selectExpr(
            _FEED, "response_id", "fetched_at", "failures", "cause", "true AS is_new"
        )
    )
    if open_alerts is not None:
        prior_failures = open_alerts.selectExpr(
            _FEED, "first_response_id", "opened_at", "failures", "cause", "false"
        )
        calls = calls.union(prior_failures)

    # Backfill each failure with the ID of the next successful response by forward-filling in reverse order.
    calls = calls.selectExpr(
        "*",
        "~response_id AS backwards",
        "IF(failures = 0, response_id, NULL) AS resolved_by",
    )
    calls = forward_fill(
        calls,
        ["feed"],
        "backwards",
        F.shiftright("backwards", _PARTITION_BITS),
        ["resolved_by"],
    )
    runs = calls.groupBy("feed", "resolved_by").agg(
        F.min("response_id").alias("first_response_id"),
        F.min_by("fetched_at", "response_id").alias("opened_at"),
        F.sum("failures").alias("failures"),
        F.expr("max_by(cause, response_id) FILTER (WHERE failures > 0) AS cause"),
        F.expr("max(fetched_at) FILTER (WHERE failures = 0) AS resolved_at"),
        F.bool_or("is_new").alias("has_changed"),
    )
    detail_cols = (
        "opened_at",
        "failures",
        "cause",
        "resolved_by",
        "resolved_at",
        "has_changed",
    )
    return runs.filter("failures > 0").select(
        "first_response_id", "feed.*", *detail_cols
    )
