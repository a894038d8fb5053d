"""Ingest bars from streaming vendor responses, which must arrive in ID order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe.conventions import OHLCV, SERIES_KEY
from tickframe.functions.dates import load_time
from tickframe.operators.bars import bar_returns
from tickframe.operators.conform import whole_volume
from tickframe.session import cached, repartition_small_scan
from tickframe.sources.payloads import (
    BAR_ENDPOINTS,
    FETCH_ORDER,
    decode_bars,
    deduplicate_by_fetch_order,
)
from tickframe.storage.layouts import LIVE_BARS
from tickframe.storage.warehouse import Warehouse
from tickframe.streaming.runner import BatchContext, start_stream


def ingest_bars(
    warehouse: Warehouse, payloads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Insert each response's new bars into the live bar table. The first write for each key wins."""

    def process_batch(batch: BatchContext, responses: DataFrame) -> None:
        decoded = decode_bars(
            repartition_small_scan(responses, "response_id").filter(
                F.col("timeframe").isNotNull()
            ),
            *BAR_ENDPOINTS,
        )
        bars = deduplicate_by_fetch_order(
            decoded.select(*SERIES_KEY, "ts", *FETCH_ORDER, *OHLCV), *SERIES_KEY
        )
        with cached(
            bars.withColumns({"volume": whole_volume(), "inserted_at": load_time()})
        ) as incoming_bars:
            batch.warehouse.insert_if_absent(LIVE_BARS, incoming_bars)

    return start_stream(
        warehouse, "bar_stream", payloads, process_batch, every, order="response_id"
    )


def read_live_bars(warehouse: Warehouse) -> DataFrame:
    """Read the live bar table and add returns.

    Returns are computed on read because backfilling a missing bar changes the return of the next stored bar.
    """
    return bar_returns(warehouse.read(LIVE_BARS))
