"""Maintain a table of vendor feed failure alerts from streaming responses, which must arrive in ID order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickframe.operators.alerts import ALERT_COLUMNS, fetch_alerts
from tickframe.session import run_in_parallel, materialize, repartition_small_scan
from tickframe.storage.layouts import FETCH_ALERTS
from tickframe.storage.warehouse import Warehouse
from tickframe.streaming.runner import BatchContext, StateSpec, start_stream

_OPEN_ALERTS_STATE = StateSpec("open_alerts", ALERT_COLUMNS)


def watch_fetches(
    warehouse: Warehouse, payloads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Open an alert when a feed starts failing, count subsequent failures, and resolve it when data resumes."""

    def process_batch(batch: BatchContext, responses: DataFrame) -> None:
        alerts = materialize(
            fetch_alerts(
                repartition_small_scan(responses, "response_id"),
                batch.inherited(_OPEN_ALERTS_STATE),
            )
        )
        run_in_parallel(
            responses.sparkSession,
            lambda: batch.upsert(FETCH_ALERTS, alerts.filter("has_changed")),
            lambda: batch.hand_on(
                _OPEN_ALERTS_STATE, alerts.filter("resolved_by IS NULL")
            ),
        )

    return start_stream(
        warehouse, "alert_stream", payloads, process_batch, every, order="response_id"
    )
