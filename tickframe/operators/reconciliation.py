"""Reconciliation to detect what first-write-wins loading misses: gaps in stored data and later vendor corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.conventions import OHLCV
from tickframe.functions.parsing import truncate
from tickframe.operators.ordering import first_by


def reconcile(
    stored: DataFrame, fetched: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Return the latest fetched daily bars that differ from stored data, fill a gap (`hole`) or are `outside` its range."""
    join_keys = ["symbol", "ts"]
    incoming = fetched.dropna(subset="ts").withColumn(
        "volume", truncate(F.col("volume"))
    )
    incoming = incoming.select(
        *join_keys, "response_id", "position", F.struct(*OHLCV).alias("fetched")
    )
    latest_fetched = first_by(
        incoming.withColumn("age", -F.col("response_id")),
        join_keys,
        ["age", "position"],
    )
    stored_ranges = stored.groupBy("symbol").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )

    def has_changed(name: str) -> Column:
        new = F.col("fetched")[name]
        old = F.col("stored")[name]
        return new.isNotNull() & (old.isNull() | (F.abs(new - old) > tolerance))

    is_stored = F.col("stored").isNotNull()
    changed_fields = F.concat_ws(
        ",", *(F.when(is_stored & has_changed(name), name) for name in OHLCV)
    )
    finding = (
        F.when(is_stored, "differs")
        .when(F.expr("first_ts < ts AND ts < last_ts"), "hole")
        .otherwise("outside")
    )
    value_exprs = (
        f"{side}.{name} AS {side}_{name}"
        for name in ("close", "volume")
        for side in ("stored", "fetched")
    )
    return (
        latest_fetched.join(
            stored.select(*join_keys, F.struct(*OHLCV).alias("stored")),
            join_keys,
            "left",
        )
        .filter(~is_stored | (changed_fields != ""))
        .join(stored_ranges, "symbol", "left")
        .select(
            *join_keys,
            finding.alias("finding"),
            changed_fields.alias("fields"),
            "response_id",
            *map(F.expr, value_exprs),
        )
    )
