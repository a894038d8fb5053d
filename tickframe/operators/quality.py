"""Data quality checks for vendor responses, fetched bars, loads and stored series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.conventions import OHLCV, PRICE_COLUMNS, SERIES_KEY
from tickframe.functions.dates import weekdays_between
from tickframe.functions.parsing import parse_strict_json
from tickframe.operators.conform import all_present
from tickframe.sources.payloads import DAILY_ENVELOPE, EOD_LIST, succeeded

# Validation rules for complete bars: rule name -> (category, SQL condition that flags a violation).
RULES = {
    "open_not_positive": ("constraint", "open <= 0"),
    "negative_volume": ("constraint", "volume < 0"),
    "high_too_low": ("business", "high < greatest(open, close)"),
    "low_too_high": ("business", "low > least(open, close)"),
}

# Minimum percentage of symbols that must be fetched successfully for a run to pass.
MIN_FETCH_RATE = 80


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Check that each daily response succeeded and is a JSON object with the required keys and at least one bar."""
    body = F.col("body")
    body_metadata = F.struct(
        F.map_keys(parse_strict_json(body, "map<string,string>")).alias("keys"),
        F.array_size(
            parse_strict_json(body, "struct<historical:array<string>>")["historical"]
        ).alias("length"),
    )
    has_required_keys = F.array_contains("keys", "symbol") & F.array_contains(
        "keys", "historical"
    )
    return (
        payloads.filter(F.col("endpoint") == DAILY_ENVELOPE)
        .select("*", F.inline(F.array(body_metadata)))
        .select(
            "response_id",
            "symbol",
            "status_code",
            F.coalesce(F.octet_length(body), F.lit(0))
            .cast("bigint")
            .alias("response_size"),
            F.col("keys").isNotNull().alias("json_valid"),
            has_required_keys.eqNullSafe(True).alias("required_fields"),
            F.coalesce("length", F.lit(0)).alias("data_count"),
        )
        .withColumn(
            "is_valid",
            succeeded() & F.col("required_fields") & (F.col("data_count") > 0),
        )
    )


def available_symbols(
    universe: DataFrame, payloads: DataFrame, endpoint: str = EOD_LIST
) -> DataFrame:
    """Report whether `endpoint` ever returned a non-empty array for each symbol in `universe`, and the latest status."""
    has_data = succeeded() & (
        F.array_size(parse_strict_json(F.col("body"), "array<string>")) > 0
    )
    request_stats = (
        payloads.filter(F.col("endpoint") == endpoint)
        .withColumn("delivered", has_data)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if("delivered").alias("successes"),
            F.bool_or("delivered").alias("available"),
            F.bool_or(F.col("status_code") == 402).alias("payment_required"),
            F.max_by("status_code", "response_id").alias("last_status"),
            F.max_by("fetched_at", "response_id").alias("last_fetched_at"),
        )
    )
    defaults = {
        "attempts": 0,
        "successes": 0,
        "available": False,
        "payment_required": False,
    }
    return (
        universe.select("symbol")
        .distinct()
        .join(request_stats, "symbol", "left")
        .fillna(defaults)
    )


def validate_bars(bars: DataFrame) -> DataFrame:
    """Add `faults`, an array of the (rule, category) violations for each decoded bar.

    A bar with an unparseable date or number gets a single `unreadable` violation and skips the other rules.
    """

    def build_violation(rule: str, category: str) -> Column:
        return F.struct(F.lit(rule).alias("rule"), F.lit(category).alias("category"))

    checks = F.array(
        *(
            F.when(F.expr(sql), build_violation(rule, category))
            for rule, (category, sql) in RULES.items()
        )
    )
    violations = F.when(
        all_present(["ts", *OHLCV, "adj_close"]), F.array_compact(checks)
    )
    return bars.withColumn(
        "faults", violations.otherwise(F.array(build_violation("unreadable", "type")))
    )


def validation_summary(validated_bars: DataFrame) -> DataFrame:
    """Count bars and violations per symbol. `is_valid` is true only if every bar passes validation."""
    total_rows = F.count("*")
    valid_rows = F.count_if(F.size("faults") == 0)

    def count_violations(category: str) -> Column:
        return F.sum(
            F.size(
                F.filter("faults", lambda violation: violation["category"] == category)
            )
        )

    return validated_bars.groupBy("symbol").agg(
        total_rows.alias("total_rows"),
        valid_rows.alias("valid_rows"),
        count_violations("type").alias("type_errors"),
        count_violations("constraint").alias("constraint_violations"),
        count_violations("business").alias("rule_violations"),
        (valid_rows / total_rows * 100).alias("validation_rate"),
        (valid_rows == total_rows).alias("is_valid"),
        F.to_date(F.max("ts")).alias("latest_date"),
    )


def ingest_scorecard(
    validated_responses: DataFrame, summary: DataFrame, run_date: date
) -> DataFrame:
    """Return one row per response with its symbol's validation counts and the run's pass/fail status.

    The run passes if the fetch rate reaches `MIN_FETCH_RATE` and at least one symbol passed every check.
    """
    metric_cols = [
        "total_rows",
        "valid_rows",
        "type_errors",
        "constraint_violations",
        "rule_violations",
        "validation_rate",
    ]
    symbol_metrics = (
        validated_responses.select("symbol", F.col("is_valid").alias("fetched"))
        .join(summary, "symbol", "left")
        .select(
            "symbol",
            "fetched",
            *metric_cols,
            F.when(F.col("is_valid"), F.col("total_rows")).alias("inserted"),
            F.datediff(F.lit(run_date), "latest_date").alias("days_old"),
        )
        .fillna(0, subset=[*metric_cols, "inserted"])
    )
    run_passed = (F.count_if("fetched") * 100 >= F.count("*") * MIN_FETCH_RATE) & (
        F.sum("inserted") > 0
    )
    return symbol_metrics.withColumn(
        "run_passed", symbol_metrics.agg(run_passed).scalar()
    )


def load_audit(
    incoming: DataFrame, inserted: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count a load's rows as `inserted`, `skipped` (duplicate key) or `errors` (`readable` is false)."""
    audit_rows = incoming.select(*by, "readable").unionByName(
        inserted.select(*by, "volume"), allowMissingColumns=True
    )
    inserted_count = F.count_if(F.col("readable").isNull())
    return audit_rows.groupBy(*by).agg(
        inserted_count.alias("inserted"),
        (F.count_if("readable") - inserted_count).alias("skipped"),
        F.count_if(~F.col("readable")).alias("errors"),
        F.coalesce(F.sum("volume"), F.lit(0)).alias("volume_inserted"),
    )


def allowed_age(check_date: Column) -> Column:
    """Return the days the latest bar may lag because markets are closed: 1 on Saturday, 2 on Sunday, otherwise 0."""
    return F.greatest(F.weekday(check_date) - 4, F.lit(0))


def is_fresh(latest_date: Column, check_date: Column) -> Column:
    """Check that the latest bar is within `allowed_age` plus a one-day grace period, as bars arrive after the close."""
    return F.datediff(check_date, latest_date) <= allowed_age(check_date) + 1


def freshness(bars: DataFrame, check_dates: Sequence[date]) -> DataFrame:
    """Compute the age of each symbol's latest bar as of each of `check_dates`, in a single pass over the bars."""
    bar_date = F.to_date("ts")
    check_date = F.col("check_date")
    latest_date = F.col("latest_date")

    def get_latest_as_of(cutoff: Column) -> Column:
        return F.struct(
            cutoff.alias("check_date"),
            F.max(F.when(bar_date <= cutoff, bar_date)).alias("latest_date"),
        )

    checks = bars.groupBy("symbol").agg(
        F.array(*(get_latest_as_of(F.lit(day)) for day in check_dates)).alias("checks")
    )
    freshness_cols = {
        "days_old": F.datediff(check_date, latest_date),
        "allowed_age": allowed_age(check_date),
        "is_fresh": is_fresh(latest_date, check_date),
        "warning": F.datediff(check_date, latest_date) > allowed_age(check_date),
    }
    return (
        checks.select("symbol", F.inline("checks"))
        .filter(latest_date.isNotNull())
        .withColumns(freshness_cols)
    )


def _violates_any(*rules: str) -> Column:
    return F.expr(" OR ".join(RULES[rule][1] for rule in rules))


def integrity_profile(bars: DataFrame, by: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Count the stored rows that pass each check: positive prices, non-negative volume and consistent OHLC."""
    has_all_prices = all_present(PRICE_COLUMNS)
    total_rows = F.count("*")
    valid_price_count = F.count_if(has_all_prices & (F.least(*PRICE_COLUMNS) > 0))
    valid_volume_count = F.count_if(~_violates_any("negative_volume"))
    valid_ohlc_count = F.count_if(
        has_all_prices & ~_violates_any("high_too_low", "low_too_high")
    )
    return bars.groupBy(*by).agg(
        total_rows.alias("total_records"),
        valid_price_count.alias("valid_prices"),
        valid_volume_count.alias("valid_volumes"),
        valid_ohlc_count.alias("valid_ohlc"),
        (F.try_divide(valid_price_count, total_rows) * 100).alias("price_rate"),
        (F.try_divide(valid_volume_count, total_rows) * 100).alias("volume_rate"),
        (F.try_divide(valid_ohlc_count, total_rows) * 100).alias("ohlc_rate"),
        F.avg("close").alias("avg_close"),
        F.min("volume").alias("min_volume"),
        F.max("volume").alias("max_volume"),
    )


def data_quality_scores(stored_bars: DataFrame, check_date: date) -> DataFrame:
    """Score each series from 0 to 100 based on its invalid bars and missing days.

    Crypto is expected every day, other assets Monday to Friday. Bars are deduplicated by earliest `inserted_at`.
    """
    flags = {
        "faulty": ~all_present(PRICE_COLUMNS) | _violates_any(*RULES),
        "crypto": F.col("asset_class").eqNullSafe("crypto"),
    }
    daily_counts = (
        stored_bars.groupBy(*SERIES_KEY, "ts")
        .agg(
            *(F.min_by(flag, "inserted_at").alias(name) for name, flag in flags.items())
        )
        .groupBy(*SERIES_KEY, F.to_date("ts").alias("day"))
        .agg(
            F.count("*").alias("bars"),
            F.count_if("faulty").alias("faulty"),
            F.bool_or("crypto").alias("crypto"),
        )
    )
    series_window = Window.partitionBy(*SERIES_KEY)
    day = F.col("day")
    prev_day = F.lag("day").over(series_window.orderBy("day"))
    crypto_gap_days = F.when(
        F.bool_or("crypto").over(series_window), F.datediff(day, prev_day) - 1
    )
    bar_count = F.sum("bars")
    invalid_count = F.sum("faulty")
    missing_days = F.coalesce(F.sum("missed"), F.lit(0))
    return (
        daily_counts.withColumn(
            "missed", crypto_gap_days.otherwise(weekdays_between(prev_day, day))
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.lit(check_date).alias("check_date"),
            bar_count.alias("total_records"),
            missing_days.alias("missing_days"),
            F.count_if(F.col("missed") > 0).alias("data_gaps"),
            invalid_count.alias("anomalies"),
            (100 * (bar_count - invalid_count) / (bar_count + missing_days)).alias(
                "quality_score"
            ),
        )
    )
