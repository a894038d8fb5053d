"""Per-series summary statistics that let nightly jobs avoid scanning the full bar history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.operators.conform import combine_bars

# Sorting these structs in descending order puts the latest bar first, with ties broken by earliest load time.
_BAR_STRUCT = "struct(ts, -unix_micros(inserted_at) AS earliness, close, volume)"

# Column name -> (data type, SQL to aggregate bars, SQL to merge partial summaries).
_AGGREGATES = {
    "records": ("bigint", "count(*)", "sum(records)"),
    "first_ts": ("timestamp", "min(ts)", "min(first_ts)"),
    "last_ts": ("timestamp", "max(ts)", "max(last_ts)"),
    "total_volume": (
        "decimal(38, 0)",
        "sum(CAST(volume AS decimal(28, 0)))",
        "sum(total_volume)",
    ),
    "months": (
        "array<date>",
        "sort_array(collect_set(trunc(ts, 'month')))",
        "sort_array(array_distinct(flatten(collect_list(months))))",
    ),
    "labelled": (
        "struct<ts: timestamp, asset_class: string>",
        "max(struct(ts, asset_class)) FILTER (WHERE asset_class IS NOT NULL)",
        "max(labelled)",
    ),
    "recent": (
        "array<struct<ts: timestamp, earliness: bigint, close: double, volume: bigint>>",
        f"array_compact(array(max({_BAR_STRUCT}) FILTER (WHERE ts IS NOT NULL)))",
        "sort_array(flatten(collect_list(recent)), false)",
    ),
}


@dataclass(frozen=True)
class Summary:
    """Aggregates bars by the `series` key. Summaries are mergeable, so they can be updated incrementally.

    - `records`, `first_ts`, `last_ts` and `total_volume` cover all rows, including duplicates.
    - `months` lists the months that have data.
    - `labelled` holds the timestamp and asset class of the latest row with a non-null asset class.
    - `recent` holds the earliest-loaded version of each of the latest `recent_bars` bars, newest first.
    """

    series: tuple[str, ...]
    recent_bars: int = 1

    @property
    def columns(self) -> str:
        agg_columns = (
            f"{name} {data_type}" for name, (data_type, _, _) in _AGGREGATES.items()
        )
        return ", ".join([*(f"{name} string" for name in self.series), *agg_columns])

    def of(self, bars: DataFrame, previous: DataFrame | None = None) -> DataFrame:
        """Summarize `bars` and merge in the `previous` summary, if given, without shuffling the full history."""
        partials = [
            bars.groupBy(*self.series).agg(
                *(F.expr(f"{sql} {name}") for name, (_, sql, _) in _AGGREGATES.items())
            )
        ]
        if previous is not None:
            partials.append(previous)
        if self.recent_bars > 1:
            rank_expr = f"dense_rank() OVER (PARTITION BY {', '.join(self.series)} ORDER BY ts DESC) AS age"
            ranked = bars.filter("ts IS NOT NULL").selectExpr(
                *self.series, "ts", f"{_BAR_STRUCT} AS bar", rank_expr
            )
            latest_by_ts = ranked.filter(f"age <= {self.recent_bars}").groupBy(
                *self.series, "ts"
            )
            partials.append(latest_by_ts.agg(F.expr("array(max(bar)) AS recent")))
        if len(partials) == 1:
            return partials[0]
        merge_exprs = (
            F.expr(f"{sql} {name}") for name, (_, _, sql) in _AGGREGATES.items()
        )
        dedup_expr = "filter(recent, (bar, i) -> NOT bar.ts <=> get(recent, i - 1).ts)"
        recent = F.expr(f"slice({dedup_expr}, 1, {self.recent_bars})")
        return (
            combine_bars(*partials)
            .groupBy(*self.series)
            .agg(*merge_exprs)
            .withColumn("recent", recent)
        )


def recent_bars(summary: DataFrame) -> DataFrame:
    """Explode a summary into one row per recent bar, with `ts`, `close`, `volume`, `inserted_at` and series totals."""
    bars = summary.selectExpr("* EXCEPT (recent, months)", "inline(recent)")
    return bars.selectExpr(
        "* EXCEPT (earliness)", "timestamp_micros(-earliness) AS inserted_at"
    )
